"""Time spans in which a point sent readings but no rule watched it."""

from pyspark.sql import DataFrame, Window, functions as F

from plantwatch.operators.joins import join_small


def uncovered_spans(history: DataFrame) -> DataFrame:
    """Per point that ever had a rule, the spans ``gap_from <= t < gap_to`` without any; a null end is open.

    ``history`` holds rule_history rows. A running count of rules in force falls to zero where a gap begins. Changes at one
    instant are summed first, so a rule that replaces another leaves no gap.
    """
    spans = history.where("idPom is not null and (valid_from is null or valid_to is null or valid_from < valid_to)")
    changes = spans.select(F.col("idPom").alias("point_id"), F.inline(F.array(
        F.struct(F.col("valid_from").alias("at"), F.lit(1).alias("change"), F.lit(True).alias("happens")),
        F.struct(F.col("valid_to").alias("at"), F.lit(-1).alias("change"), F.col("valid_to").isNotNull().alias("happens")))))
    net = changes.where("happens").groupBy("point_id", "at").agg(F.sum("change").alias("change")).where("change <> 0")
    in_order = Window.partitionBy("point_id").orderBy(F.col("at").asc_nulls_first())
    steps = net.select("point_id", "at", F.sum("change").over(in_order).alias("rules"), F.lead("at").over(in_order).alias("next"),
                       (F.row_number().over(in_order) == 1).alias("first"))
    before = F.when(F.col("first") & F.col("at").isNotNull(), F.struct(F.lit(None).cast("timestamp").alias("gap_from"), F.col("at").alias("gap_to")))
    after = F.when(F.col("rules") == 0, F.struct(F.col("at").alias("gap_from"), F.col("next").alias("gap_to")))
    return steps.groupBy("point_id").agg(F.flatten(F.collect_list(F.array_compact(F.array(before, after)))).alias("gaps"))


def rule_coverage_gaps(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Gaps in a point's rules that hold readings, with their number and first and last sending time.

    A point that never had a rule has one gap, open at both ends. Each point has one row of gaps, as many as its rules had
    breaks, so the join neither repeats readings nor grows with them.
    """
    t = F.col("timestamp")
    spans = uncovered_spans(history)
    inside = F.filter("gaps", lambda g: (g["gap_from"].isNull() | (g["gap_from"] <= t)) & (g["gap_to"].isNull() | (t < g["gap_to"])))
    endless = F.array(F.struct(F.lit(None).cast("timestamp").alias("gap_from"), F.lit(None).cast("timestamp").alias("gap_to")))
    found = join_small(readings.select("point_id", "timestamp"), spans, "point_id", how="left").select(
        "point_id", "timestamp", F.inline(F.when(F.col("gaps").isNull(), endless).otherwise(inside)))
    return found.groupBy("point_id", "gap_from", "gap_to").agg(
        F.min("timestamp").alias("first_sent"), F.max("timestamp").alias("last_sent"), F.count("*").alias("readings"))
