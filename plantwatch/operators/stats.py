"""Aggregates for dashboards, data-quality watch and threshold tuning.

All are grouped aggregations that Spark combines map-side before the shuffle, so
a point that sends a large share of the readings costs no more than its bytes.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, functions as F

from plantwatch.functions.text import truncate_hour
from plantwatch.operators.thresholds import FLAG_ORDER, any_flag
from plantwatch.schemas import IDENTITY, METRICS


def finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def hourly_point_sums(metrics: DataFrame) -> DataFrame:
    """Per point and hour of sending: reading count, and the extremes, number and sum of each metric's finite values.

    ``metrics`` holds extract_metrics rows without a reason, with ``timestamp``.
    """
    aggs = [F.count(F.lit(1)).alias("readings")]
    for m in METRICS:
        v = F.when(finite(F.col(m)), F.col(m))
        aggs += [F.min(v).alias(f"{m}_min"), F.max(v).alias(f"{m}_max"), F.count(v).alias(f"{m}_n"), F.sum(v.cast("double")).alias(f"{m}_sum")]
    return metrics.groupBy("point_id", truncate_hour(F.col("timestamp")).alias("hour")).agg(*aggs)


def merged_hourly_sums(parts: DataFrame) -> DataFrame:
    """Rows of hourly_point_sums over separate readings, merged into one per point and hour."""
    aggs = [F.sum("readings").alias("readings")]
    for m in METRICS:
        aggs += [f(f"{m}_{c}").alias(f"{m}_{c}") for c, f in (("min", F.min), ("max", F.max), ("n", F.sum), ("sum", F.sum))]
    return parts.groupBy("point_id", "hour").agg(*aggs)


def with_means(sums: DataFrame) -> DataFrame:
    return sums.select("point_id", "hour", "readings", *[c for m in METRICS for c in (
        F.col(f"{m}_min"), F.col(f"{m}_max"), F.try_divide(f"{m}_sum", f"{m}_n").alias(f"{m}_avg"))])


def hourly_point_stats(metrics: DataFrame) -> DataFrame:
    """Per point and hour of sending: reading count and min, max and mean of each finite metric."""
    return with_means(hourly_point_sums(metrics))


def sliding_rms_average(metrics: DataFrame, length: str = "1 hour", slide: str = "10 minutes") -> DataFrame:
    """Count, mean and peak of finite RMS per point over sliding windows aligned to the epoch."""
    finite_rms = metrics.where(finite(F.col("rms")))
    win = F.window(F.col("timestamp"), length, slide)
    return (finite_rms.groupBy("point_id", win.alias("w"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("rms").cast("double")).alias("rms_avg"),
                 F.max("rms").alias("rms_max"))
            .select("point_id", F.col("w.start").alias("window_start"), "n", "rms_avg", "rms_max"))


def metric_values(metrics: DataFrame) -> DataFrame:
    """One row per (reading, metric) with a finite value."""
    stacked = metrics.select("point_id", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS])).alias("mv"))
    return stacked.select("point_id", "mv.metric", "mv.value").where(finite(F.col("value")))


def point_metric_percentiles(metrics: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 of each finite metric per point.

    ``percentile_approx`` returns one of the values, with rank error at most
    n / accuracy, and merges its sketches map-side.
    """
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy)
    return (metric_values(metrics).groupBy("point_id", "metric")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("point_id", "metric", "n", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")))


def approx_points_per_hour(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Readings and an HyperLogLog estimate of distinct points per topic and hour."""
    return (readings.groupBy("topic", truncate_hour(F.col("timestamp")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.approx_count_distinct("point_id", rsd).alias("points_est")))


def message_outcomes(classified: DataFrame) -> DataFrame:
    """Each distinct message with its reject reason, or bad_number, or null when usable."""
    from plantwatch.operators.readings import distinct_messages, with_metrics
    d = distinct_messages(classified.select(*IDENTITY, "timestamp", F.col("reason").alias("rejected"), *METRICS))
    return with_metrics(d).select(*IDENTITY, "timestamp", F.col("rejected").alias("reason"),
                                  F.when(F.col("rejected").isNull(), F.col("reason")).alias("metric_reason"))


def reject_counts(outcomes: DataFrame) -> DataFrame:
    """Rejected messages per topic and reason."""
    reason = F.coalesce(F.col("reason"), F.col("metric_reason"))
    return (outcomes.where(reason.isNotNull())
            .groupBy("topic", reason.alias("reason")).agg(F.count(F.lit(1)).alias("n")))


def reject_rate_per_hour(outcomes: DataFrame) -> DataFrame:
    """Per topic and hour: messages, rejects, bad numbers and the unusable share."""
    agg = outcomes.groupBy("topic", truncate_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.col("reason")).alias("rejected"),
        F.count(F.col("metric_reason")).alias("bad_number"))
    return agg.withColumn("unusable_share",
                          (F.col("rejected") + F.col("bad_number")).cast("double") / F.col("records"))


def breach_counts_per_point(flagged: DataFrame) -> DataFrame:
    """Per rule: matched readings, how often each limit was crossed, and rows with any flag."""
    aggs = [F.count(F.lit(1)).alias("readings")]
    aggs += [F.sum(F.col(f)).cast("bigint").alias(f.replace("_flag", "_n")) for f in FLAG_ORDER]
    aggs.append(F.count(F.when(any_flag(), F.lit(1))).alias("any_n"))
    return flagged.groupBy("rule_id", "point_id").agg(*aggs)


def flag_counts_per_hour(flagged: DataFrame) -> DataFrame:
    """Per point and hour: pairs, flagged pairs, and those flagged by alert or emergency limits."""
    return flagged.groupBy("point_id", truncate_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count(F.when(any_flag(), F.lit(1))).alias("flagged"),
        F.count(F.when(any_flag(["_alert_"]), F.lit(1))).alias("alert_flagged"),
        F.count(F.when(any_flag(["_emerg_"]), F.lit(1))).alias("emerg_flagged"))


def merged_flag_counts(parts: DataFrame) -> DataFrame:
    """Rows of flag_counts_per_hour over separate pairs, merged into one per point and hour."""
    return parts.groupBy("point_id", "hour").agg(*[F.sum(c).alias(c) for c in ("pairs", "flagged", "alert_flagged", "emerg_flagged")])


def top_breaching_points(flagged: DataFrame, k: int = 10) -> DataFrame:
    """The k points with the most flagged pairs, ties by point id; ranks are unique."""
    per_point = flagged.groupBy("point_id").agg(
        F.count(F.when(any_flag(), F.lit(1))).alias("flagged"), F.count(F.lit(1)).alias("pairs"))
    order = [F.col("flagged").desc(), F.col("point_id").asc()]
    top = per_point.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "point_id", "flagged", "pairs")


def latest_reading_per_point(metrics: DataFrame) -> DataFrame:
    """The newest reading of each point: greatest timestamp, then topic, partition, offset."""
    newest = metrics.groupBy("point_id").agg(F.max(F.struct(
        "timestamp", "topic", "partition", "offset", "end_date", *METRICS)).alias("r"))
    return newest.select("point_id", "r.topic", "r.partition", "r.offset", "r.timestamp",
                         "r.end_date", *[F.col(f"r.{m}") for m in METRICS])


def stale_points(messages: DataFrame, latest: DataFrame, window: timedelta = timedelta(hours=24)) -> DataFrame:
    """Points silent for longer than ``window`` before the newest message of any kind.

    ``latest`` holds latest_reading_per_point rows: only a valid reading ends a silence.
    """
    newest = messages.agg(F.unix_micros(F.max("timestamp"))).scalar()
    silence = latest.select("point_id", F.col("timestamp").alias("last_sent"),
                            (newest - F.unix_micros("timestamp")).alias("silence_us"))
    return silence.where(F.col("silence_us") > window // timedelta(microseconds=1))


def point_activity(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Per point seen in readings or rules: reading count, first and last sending time, rule count."""
    r = readings.groupBy("point_id").agg(F.count(F.lit(1)).alias("readings"),
                                         F.min("timestamp").alias("first_sent"),
                                         F.max("timestamp").alias("last_sent"))
    k = (rules.where(F.col("idPom").isNotNull()).groupBy(F.col("idPom").alias("point_id"))
         .agg(F.count(F.lit(1)).alias("rules")))
    out = r.join(k, "point_id", "full")
    return out.select("point_id", F.coalesce("readings", F.lit(0)).alias("readings"),
                      "first_sent", "last_sent", F.coalesce("rules", F.lit(0)).alias("rules"))
