"""Runs of flagged readings merged into alert episodes.

The work is cut into hours: first the runs of each point and hour, then runs that go on over the border of an hour are joined. An hour can be
worked out again on its own when late readings arrive, which may extend, join or split its runs.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

from plantwatch.functions.text import truncate_hour
from plantwatch.operators.thresholds import FLAG_ORDER
from plantwatch.schemas import IDENTITY, METRICS, THRESHOLD_COLUMNS
from plantwatch.session import checkpoint_root


def extreme(limit: str, value: Column) -> Column:
    """The aggregate that keeps the value farthest beyond a limit."""
    return F.max(value) if limit.endswith("_max") else F.min(value)


def point_moments(flagged: DataFrame) -> DataFrame:
    """One row per point and sending time: for each limit the flagged messages and their most extreme value."""
    messages = flagged.groupBy("point_id", "timestamp", *IDENTITY).agg(
        *[F.first(m).alias(m) for m in METRICS], *[F.max(f).alias(f) for f in FLAG_ORDER])
    limits = []
    for limit, flag in zip(THRESHOLD_COLUMNS, FLAG_ORDER):
        value = F.when(F.col(flag) == 1, F.col(limit.split("_")[0]))
        limits.append(F.struct(F.sum(flag).alias("readings"), extreme(limit, value).alias("peak")).alias(limit))
    return messages.groupBy("point_id", "timestamp").agg(*limits).withColumn("hour", truncate_hour(F.col("timestamp")))


def merged_moments(moments: DataFrame) -> DataFrame:
    """Moments whose messages came in several batches, as if all had come at once."""
    return moments.groupBy("point_id", "hour", "timestamp").agg(*[
        F.struct(F.sum(f"{limit}.readings").alias("readings"), extreme(limit, F.col(f"{limit}.peak")).alias("peak")).alias(limit)
        for limit in THRESHOLD_COLUMNS])


def hourly_runs(moments: DataFrame) -> DataFrame:
    """One row per point and hour: ``quiet``, the unflagged moments by limit, and ``runs``, the runs of flagged ones.

    Flagged moments with equally many unflagged ones before them in the hour (``quiet_before``) form a run.
    """
    quiet = {limit: (F.col(f"{limit}.readings") == 0).cast("long") for limit in THRESHOLD_COLUMNS}
    so_far = Window.partitionBy("point_id", "hour").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, 0)
    counted = moments.select("*", *[F.sum(q).over(so_far).alias(f"{limit}_quiet") for limit, q in quiet.items()])
    marks = F.array(*[F.struct(F.lit(limit).alias("limit_name"), f"{limit}.readings", f"{limit}.peak", F.col(f"{limit}_quiet").alias("quiet_before"))
                      for limit in quiet])
    marked = counted.select("point_id", "hour", "timestamp", *[f"{limit}_quiet" for limit in quiet],
                            F.inline_outer(F.filter(marks, lambda m: m["readings"] > 0)))
    runs = marked.groupBy("point_id", "hour", "limit_name", "quiet_before").agg(
        F.min("timestamp").alias("started"), F.max("timestamp").alias("ended"), most_extreme(), F.sum("readings").alias("readings"),
        *[F.max(f"{limit}_quiet").alias(limit) for limit in quiet])
    run = F.struct("limit_name", "quiet_before", "started", "ended", "peak", "readings")
    return runs.groupBy("point_id", "hour").agg(F.struct(*[F.max(limit).alias(limit) for limit in quiet]).alias("quiet"),
                                                F.collect_list(F.when(F.col("limit_name").isNotNull(), run)).alias("runs"))


def most_extreme() -> Column:
    return F.when(F.col("limit_name").endswith("_max"), F.max("peak")).otherwise(F.min("peak")).alias("peak")


def joined_runs(hours: DataFrame) -> DataFrame:
    """Episodes out of hourly_runs rows: runs without an unflagged moment between them, in whichever hours, are one episode."""
    earlier = Window.partitionBy("point_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = F.create_map(*[c for limit in THRESHOLD_COLUMNS for c in (F.lit(limit), F.coalesce(F.sum(f"quiet.{limit}").over(earlier), F.lit(0)))])
    borders = hours.select("point_id", "hour", "quiet").select("point_id", "hour", before.alias("before"))
    runs = hours.where("size(runs) > 0").join(borders, ["point_id", "hour"]).select("point_id", "before", F.inline("runs"))
    return (runs.groupBy("point_id", "limit_name", (F.try_element_at("before", F.col("limit_name")) + F.col("quiet_before")).alias("run"))
            .agg(F.min("started").alias("started"), F.max("ended").alias("ended"), most_extreme(), F.sum("readings").alias("readings")).drop("run"))


def alert_episodes(flagged: DataFrame) -> DataFrame:
    """Longest runs of flagged moments of one point and limit, with start, end, peak value and flagged readings."""
    checkpoint_root(flagged.sparkSession)
    return joined_runs(hourly_runs(point_moments(flagged)).checkpoint())
