"""When a metric will reach its upper alert limit if it goes on as it has."""

from pyspark.sql import DataFrame, functions as F

from plantwatch.operators.joins import join_small
from plantwatch.operators.stats import finite
from plantwatch.schemas import METRICS
from plantwatch.session import checkpoint_root

MICROS_PER_DAY = 86_400_000_000


def metric_trends(readings: DataFrame) -> DataFrame:
    """The least-squares line of each point's finite metric values over time: values_n, slope_per_day and its level at the latest one.

    Time counts from the point's own first reading, so that microseconds still tell values apart. Points with values at one time only have
    no line.
    """
    checkpoint_root(readings.sparkSession)
    values = readings.select("point_id", F.unix_micros("timestamp").alias("at"), *METRICS).checkpoint()
    first = values.groupBy("point_id").agg(F.min("at").alias("first"))
    days = ((F.col("at") - F.col("first")) / F.lit(float(MICROS_PER_DAY))).alias("day")
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS])).alias("v")
    timed = join_small(values, first, "point_id").select("point_id", days, each).where(finite(F.col("v.value"))).select(
        "point_id", "day", "v.metric", F.col("v.value").cast("double").alias("value"))
    lines = timed.groupBy("point_id", "metric").agg(
        F.count("*").alias("values_n"), F.min("day").alias("from"), F.max("day").alias("to"), F.min("value").alias("least"), F.max("value").alias("most"),
        F.regr_slope("value", "day").alias("slope"), F.avg("value").alias("mean"), F.regr_avgx("value", "day").alias("middle")).where("from < to")
    flat = F.col("least") == F.col("most")
    return lines.select("point_id", "metric", "values_n", F.when(flat, 0.0).otherwise(F.col("slope")).alias("slope_per_day"),
                        F.when(flat, F.col("least")).otherwise(F.col("mean") + F.col("slope") * (F.col("to") - F.col("middle"))).alias("level"))


def limit_forecast(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule and metric with a trend, the days until the line reaches the upper alert limit; null if it never does.

    ``readings`` holds readings with numeric metrics and ``timestamp``, ``rules`` normalized rules.
    """
    limits = rules.where("point_id is not null").select("rule_id", "point_id", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"{m}_alert_max").cast("double").alias("limit")) for m in METRICS])).alias("r")).select(
        "rule_id", "point_id", "r.*")
    reached = ~F.isnan("limit") & (F.col("level") >= F.col("limit"))
    left = F.when(reached, 0.0).when((F.col("slope_per_day") > 0) & finite(F.col("limit")), (F.col("limit") - F.col("level")) / F.col("slope_per_day"))
    return limits.join(metric_trends(readings), ["point_id", "metric"]).select(
        "rule_id", "metric", "point_id", "values_n", "slope_per_day", "level", left.alias("days_to_limit"))
