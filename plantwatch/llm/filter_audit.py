"""Audit of filters that run one after the other: what each removes, repeats and loses in every order of them.

Each filter's failing documents are stored as a relation of their ids. What a row of filters leaves over depends on which
filters it holds, not on their order. So left-semi and left-anti joins with these relations give the survivors of every set of
filters, and the step from one set to the next gives what a filter removes there.
"""

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, functions as F

from plantwatch.llm.files import materialize

WORD = r"[^\x20\x09-\x0D]+"
KEY = ["doc_id", "text_hash"]


def text_filters(text: Column, words: Column) -> dict[str, Column]:
    """Conditions under which a whole text fails: short, repetitive, many capitals, or with characters of markup and code."""
    n_capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))
    return {"A": F.size(words) < 100,
            "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
            "C": 100 * n_capitals.cast("long") > 10 * F.length(text),
            "D": text.rlike("[#$%&*|]")}


def repeats(rows: DataFrame) -> DataFrame:
    """The rows of ``doc_id, text_hash, digest`` whose text a smaller id has too; many equal texts don't meet in one task."""
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id", F.col("digest").alias("first_digest"))
    return rows.join(first, (rows.doc_id == first.doc_id) & (rows.digest == first.first_digest), "left_anti")


def failing_ids(documents: DataFrame, filters=text_filters, repeat: str | None = "E") -> tuple[DataFrame, DataFrame]:
    """Run the filters once over ``doc_id, text, lang`` and store who fails them; a filter's name is one letter.

    Returns the documents as ``doc_id, text_hash, part`` and their failures as ``doc_id, text_hash, filter``, one folder per filter.
    Rows with equal ids and texts are one document for the filters, and are counted as often as they occur. A missing id counts as
    the smallest, a missing text as empty. ``part`` is the language, or an empty string.
    """
    judged = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)).alias("doc_id"),
                              F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("")).alias("part"))
    judged = judged.withColumns({"words": F.regexp_extract_all("text", F.lit(WORD), F.lit(0))})
    failed = F.concat_ws("", *(F.when(fails, F.lit(name)) for name, fails in filters(F.col("text"), F.col("words")).items()))
    judged = materialize(judged.select("doc_id", F.xxhash64("text").alias("text_hash"), F.unhex(F.sha2("text", 256)).alias("digest"),
                                       "part", failed.alias("failed")), "judged-documents")
    found = judged.where("failed != ''").select(*KEY, F.explode(F.split("failed", "")).alias("filter"))
    if repeat:
        found = found.union(repeats(judged).select(*KEY, F.lit(repeat)))
    return judged.select(*KEY, "part"), materialize(found.hint("rebalance", "filter"), "failing-ids", partition_by=["filter"])


def survivors(documents: DataFrame, failures: DataFrame, names: str) -> DataFrame:
    """Count by part, for every set of filters, the documents that pass all of them: part, passed (a bit per filter), and sums.

    ``documents`` holds ``doc_id, text_hash, part, good, toxic``. Filter by filter, a left-semi join takes the documents that fail
    it and a left-anti join those that pass. In the end all that fail the same filters are together, and what a set of filters leaves over
    is the sum of those that fail none of the set.
    """
    split = documents.withColumn("failed", F.lit(0))
    for i, name in enumerate(names):
        relation = failures.where(F.col("filter") == name).select(*KEY)
        fails = split.join(relation, KEY, "left_semi").withColumn("failed", F.col("failed") + F.lit(1 << i))
        split = materialize(fails.unionByName(split.join(relation, KEY, "left_anti")), "documents-by-failures")
    alike = split.groupBy("part", "failed").agg(F.count("*").alias("n"), F.sum("good").alias("n_good"), F.sum("toxic").alias("n_toxic"))
    every_set = F.explode(F.sequence(F.lit(0), F.lit((1 << len(names)) - 1))).alias("passed")
    passes = F.col("failed").bitwiseAND(F.col("passed")) == 0
    return alike.select("*", every_set).groupBy("part", "passed").agg(
        *(F.sum(F.when(passes, F.col(c)).otherwise(0)).alias(c) for c in ("n", "n_good", "n_toxic")))


def audit(documents: DataFrame, labels: DataFrame, filters=text_filters, repeat: str | None = "E") -> DataFrame:
    """For each part of ``documents``, each order of the filters and each step in it, count what the step's filter does.

    Returns part, filter_order, step (from 1) and the documents kept after the step, removed by it, redundant (failing its
    filter, but removed before), unique_fails (failing no other filter), good_lost and toxic_lost (removed, and labelled so in
    ``doc_id, quality, toxic``), and shapley: its filter's removals summed over all orders. A part without removals has zeros. If a
    document has several labels, one of them is enough; labels without an id count for none. Extra columns of the tables do no harm.
    """
    names = "".join(filters(F.col("text"), F.col("words"))) + (repeat or "")
    found, failures = failing_ids(documents, filters, repeat)
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    marked = found.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    by_set = materialize(survivors(marked, failures, names), "survivors")
    return removals(by_set, names)


def removals(by_set: DataFrame, names: str) -> DataFrame:
    """Turn the survivors of every set of filters into the counts of every step of every order."""
    spark, n, every = by_set.sparkSession, len(names), (1 << len(names)) - 1
    # What one filter removes after each set of others, and how many orders begin with that set and then the filter.
    steps = [(before, names[f], before | 1 << f, factorial(before.bit_count()) * factorial(n - 1 - before.bit_count()))
             for before in range(every) for f in range(n) if not before >> f & 1]
    after = by_set.select("part", F.col("passed").alias("after"), F.col("n").alias("kept"), F.col("n_good").alias("kept_good"),
                          F.col("n_toxic").alias("kept_toxic"))
    done = (by_set.join(F.broadcast(spark.createDataFrame(steps, "passed int, filter string, after int, orders long")), "passed")
            .join(after, ["part", "after"])
            .select("part", "filter", "passed", "kept", (F.col("n") - F.col("kept")).alias("removed"), "orders",
                    (F.col("n_good") - F.col("kept_good")).alias("good_lost"), (F.col("n_toxic") - F.col("kept_toxic")).alias("toxic_lost")))
    done = materialize(done, "filter-steps")
    per_filter = done.groupBy("part", "filter").agg(
        F.max("removed").alias("fails"), F.min("removed").alias("unique_fails"),  # first of all, and after all others
        F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    orders = [("".join(order), step + 1, sum(1 << names.index(f) for f in order[:step]), order[step])
              for order in permutations(names) for step in range(n)]
    orders = F.broadcast(spark.createDataFrame(orders, "filter_order string, step int, passed int, filter string"))
    return done.join(per_filter, ["part", "filter"]).join(orders, ["passed", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", (F.col("fails") - F.col("removed")).alias("redundant"), "unique_fails",
        "good_lost", "toxic_lost", "shapley")
