"""Removal of benchmark passages from training text, by DataFrame functions alone.

The benchmark is cut into windows of consecutive words. A hash of each window's first words is looked up at every word
of every document, and the few hits are verified word by word.
"""

from pyspark.sql import Column, DataFrame, functions as F

from plantwatch.llm.files import materialize

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WINDOW, KEY_WORDS = 13, 4
MAX_BROADCAST_BYTES = 256 << 20


def words(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; none for a missing text."""
    return F.coalesce(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def key(all_words: Column, start: Column, n: int) -> Column:
    """A hash of the ``n`` words from the 0-based ``start``."""
    return F.xxhash64(*(F.get(all_words, start + i) for i in range(n)))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """All different windows of ``item_id, text`` with the items they occur in: key_words, key, window_words, items.

    An item of fewer words, but not none, is one window.
    """
    cut = (benchmark.select("item_id", words(F.col("text")).alias("w")).where(F.size("w") > 0)
           .select("item_id", F.explode(F.transform(F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1))),
                                                    lambda i: F.slice(F.col("w"), i, window))).alias("window_words")))
    short = [F.when(F.size("window_words") == n, key(F.col("window_words"), F.lit(0), n)) for n in range(1, KEY_WORDS)]
    return cut.groupBy("window_words").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")).select(
        F.least(F.size("window_words"), F.lit(KEY_WORDS)).alias("key_words"),
        F.coalesce(*short, key(F.col("window_words"), F.lit(0), KEY_WORDS)).alias("key"), "window_words", "items")


def find_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of ``doc_id, text``: its words, which of them benchmark windows cover, and the items these come from.

    Returns doc_id, text_hash, n_words, spans (sorted, disjoint structs of the first word and the word after the last), n_hit and items
    (sorted strings). Rows with equal ids and texts are one document; ids may be null. Items without an id count as hits but
    are not listed. The windows are broadcast if their measured size allows, else joined by key.
    """
    windows = materialize(benchmark_windows(benchmark, window), "benchmark-windows")
    found = windows.agg(F.collect_set("key_words").alias("lengths"),
                        F.sum(F.length(F.array_join("window_words", " ")) * 2 + F.size("items") * 24 + 100).alias("bytes")).first()
    lengths = sorted(found.lengths) or [KEY_WORDS]
    if (found.bytes or 0) <= MAX_BROADCAST_BYTES:
        windows = F.broadcast(windows)
    at = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("w")).select(
        "doc_id", "text_hash", "w", F.size("w").cast("long").alias("n_words"), F.explode(F.sequence(F.lit(0), F.greatest(F.size("w") - 1, F.lit(0)))).alias("at"))
    keys = [F.struct(F.lit(n).alias("key_words"), key(F.col("w"), F.col("at"), n).alias("key")) for n in lengths]
    keyed = at.select("*", F.explode(F.array(*keys)).alias("k")) if len(keys) > 1 else at.withColumn("k", keys[0])
    same = ((F.col("k.key_words") == windows.key_words) & (F.col("k.key") == windows.key)
            & (F.slice("w", F.col("at") + 1, F.size("window_words")) == F.col("window_words")))
    hits = keyed.join(windows, same, "left").where("at = 0 or window_words is not null")
    span = F.when(F.col("window_words").isNotNull(),
                  F.struct(F.col("at").alias("first"), (F.col("at") + F.size("window_words")).alias("last")))
    # The words stay behind here: grouping keeps its rows in memory, and a text's words take several times the room of the text.
    per_row = hits.select("doc_id", "text_hash", "n_words", span.alias("span"), "items").groupBy("doc_id", "text_hash").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.collect_set("span")).alias("spans"), F.collect_set("items").alias("items"))
    return per_row.select("doc_id", "text_hash", "n_words", merged(F.col("spans")).alias("spans"),
                          F.array_sort(F.array_distinct(F.flatten("items"))).alias("items")).withColumn(
        "n_hit", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"]))


def merged(spans: Column) -> Column:
    """Join sorted spans that overlap or touch."""
    none = F.array().cast("array<struct<first:int,last:int>>")
    longer = lambda done, s: F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
        F.element_at(done, -1)["first"].alias("first"), F.greatest(F.element_at(done, -1)["last"], s["last"]).alias("last"))))
    return F.aggregate(spans, none, lambda done, s: F.when(
        (F.size(done) > 0) & (F.get(done, F.size(done) - 1)["last"] >= s["first"]), longer(done, s)).otherwise(F.concat(done, F.array(s))))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of the words lie in benchmark windows."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents that repeat benchmark text, and leave the others as they are."""
    hit = materialize(find_hits(documents, benchmark).where(is_contaminated(F.col("n_hit"), F.col("n_words"))).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")), "contaminated")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    return documents.join(hit, same, "left_anti")


def cut_out(text: Column, spans: Column) -> Column:
    """The words of a text that lie outside the given spans, joined by spaces."""
    keep = F.filter(words(text), lambda w, i: ~F.exists(spans, lambda s: (i >= s["first"]) & (i < s["last"])))
    return F.array_join(keep, " ")
