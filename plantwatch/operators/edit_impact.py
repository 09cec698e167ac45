"""How many readings each change of a rule starts or stops flagging."""

from pyspark.sql import DataFrame, Window, functions as F

from plantwatch.operators import thresholds as TH
from plantwatch.operators.joins import join_small
from plantwatch.operators.rules import distinct_edits, normalized_columns
from plantwatch.schemas import LIMITS, METRICS, RULE_COLUMNS

SIDES = ("before", "after")


def edited_versions(rules: DataFrame, edits: DataFrame) -> DataFrame:
    """Each edit with the versions of its rule around it: change_seq, side (before or after), point_id and thresholds.

    A side on which the rule did not exist, or had no point, has no row.
    """
    start = rules.select(F.lit(0).cast("long").alias("change_seq"), F.lit(None).cast("timestamp").alias("change_ts"), F.lit("I").alias("op"), *RULE_COLUMNS)
    in_order = Window.partitionBy("idAlert").orderBy(F.col("change_ts").asc_nulls_first(), "change_seq")
    version = F.when(F.col("op") != "D", F.struct(*RULE_COLUMNS))
    log = start.unionByName(distinct_edits(edits).select("change_seq", "change_ts", "op", *RULE_COLUMNS)).select(
        "change_seq", "change_ts", F.lag(version).over(in_order).alias("before"), version.alias("after"))
    sides = F.explode(F.array(*[F.struct(F.lit(s).alias("side"), F.col(s).alias("rule")) for s in SIDES]))
    rows = log.where("change_ts is not null").select("change_seq", sides.alias("v")).where("v.rule.idPom is not null")
    return rows.select("change_seq", "v.side", "v.rule.*").select("change_seq", "side", *normalized_columns())


def alike_readings(readings: DataFrame, versions: DataFrame) -> DataFrame:
    """Count the readings of each point that no version can tell apart: point_id, cell, one reading's metrics, and ``n``.

    The thresholds of all versions of a point cut each metric into intervals. Readings in the same intervals get the same flags from every
    version, so one of them stands for all. There are far fewer of these cells than readings.
    """
    limits = lambda m: F.array_sort(F.array_distinct(F.filter(F.flatten(F.collect_set(F.array(*[f"{m}_{k}" for k in LIMITS]))), lambda t: ~F.isnan(t))))
    bounds = versions.groupBy("point_id").agg(*[limits(m).alias(f"{m}_limits") for m in METRICS])
    placed = join_small(readings.select("point_id", *METRICS), bounds, "point_id")
    for m in METRICS:
        # The number of limits at or below the value, by a binary search, and whether the last of them equals it.
        placed = placed.withColumn("_n", F.expr(f"""aggregate(transform(sequence(length(bin(size({m}_limits))) - 1, 0, -1), i -> shiftleft(1, i)), 0,
            (n, step) -> if(n + step <= size({m}_limits) and get({m}_limits, n + step - 1) <= {m}, n + step, n))"""))
        placed = placed.withColumn(f"{m}_cell", F.when(~F.isnan(m), 2 * F.col("_n") - F.expr(f"int(_n > 0 and get({m}_limits, _n - 1) <=> {m})")))
    cell = F.struct(*[f"{m}_cell" for m in METRICS]).alias("cell")
    return placed.groupBy("point_id", cell).agg(*[F.first(m).alias(m) for m in METRICS], F.count("*").alias("n"))


def edit_impact(readings: DataFrame, rules: DataFrame, edits: DataFrame) -> DataFrame:
    """Per edit, the readings flagged by the rule before and after it, and those flagged by only one of the two.

    Every edit is tried on all ``readings`` (with numeric metrics), whenever they were sent.
    """
    versions = edited_versions(rules, edits)
    tried = TH.flag_pairs(join_small(versions, alike_readings(readings, versions), "point_id"))
    hits = tried.where(TH.any_flag()).groupBy("change_seq", "point_id", "cell").agg(
        F.first("n").alias("n"), *[F.max(F.col("side") == s).alias(s) for s in SIDES])
    total = lambda when: F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0))
    before, after = map(F.col, SIDES)
    counts = {"flagged_before": before, "flagged_after": after, "newly_flagged": after & ~before, "no_longer_flagged": before & ~after}
    found = hits.groupBy("change_seq").agg(*[total(when).alias(name) for name, when in counts.items()])
    return distinct_edits(edits).select("change_seq", "idAlert", "op").join(found, "change_seq", "left").fillna(0, list(counts))
