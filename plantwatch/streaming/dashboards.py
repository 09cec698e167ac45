"""Dashboard tables that follow the stream of readings.

Each batch adds only its own part to a table: counts, sums and extremes that can be merged with those of other batches. A batch that runs
again replaces its part. Reading a table merges the parts. Episodes can't be merged that way, as a late reading may split one. So a batch also works
out anew the runs of the points and hours that it touches, and reading takes the newest state of each.
"""

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from plantwatch.operators import episodes as E, stats as S
from plantwatch.sinks.folders import read_folder, write_epoch

TABLES = ("hourly_stats", "latest_readings", "flag_counts", "episodes")
MERGED = {"hourly_stats": S.merged_hourly_sums, "flag_counts": S.merged_flag_counts, "latest_readings": S.latest_reading_per_point}


def update_dashboards(readings: DataFrame, flagged: DataFrame, folder: str, epoch: int, tables: Iterable[str] = TABLES) -> None:
    """Add a batch to the named tables in ``folder``.

    ``readings`` holds the batch's readings with numeric metrics, ``flagged`` their pairs with rules and flags. Each table reads them anew, so
    persist them first.
    """
    parts = {"hourly_stats": lambda: S.hourly_point_sums(readings), "latest_readings": lambda: S.latest_reading_per_point(readings),
             "flag_counts": lambda: S.flag_counts_per_hour(flagged)}
    for table in tables:
        if table == "episodes":
            update_runs(flagged, folder, epoch)
        else:
            write_epoch(parts[table](), f"{folder}/{table}", epoch)


def update_runs(flagged: DataFrame, folder: str, epoch: int) -> None:
    """Store a batch's moments, and the runs of each point and hour that has new ones."""
    # Parts that are ranges of time serve both groupings of point_moments, and leave few files for each hour.
    spark, moments = flagged.sparkSession, E.point_moments(flagged.repartitionByRange("timestamp", "point_id"))
    write_epoch(moments.withColumn("on_hour", F.unix_seconds("hour")), f"{folder}/moments", epoch, partition_by=["on_hour"])
    known = read_folder(spark, f"{folder}/moments", schema=moments.schema.add("epoch", "long").add("on_hour", "long")).where(F.col("epoch") <= int(epoch))
    if known.where(F.col("epoch") < int(epoch)).isEmpty():  # nothing to merge with
        write_epoch(E.hourly_runs(known), f"{folder}/runs", epoch)
        return
    new = known.where(F.col("epoch") == int(epoch)).select("point_id", "hour").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        hours = [r[0] for r in new.select(F.unix_seconds("hour")).distinct().collect()]  # folders to read, as many as the batch spans
        touched = known.where(F.col("on_hour").isin(hours)).join(new, ["point_id", "hour"], "left_semi")
        write_epoch(E.hourly_runs(E.merged_moments(touched)), f"{folder}/runs", epoch)
    finally:
        new.unpersist()


def read_merged(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """``hourly_stats``, ``flag_counts`` or ``latest_readings`` over all batches so far."""
    merged = MERGED[table](read_folder(spark, f"{folder}/{table}"))
    return S.with_means(merged) if table == "hourly_stats" else merged


def read_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """The alert episodes of all batches so far."""
    # joined_runs uses this state twice and drops null keys. With them dropped here, Spark reads and shuffles the runs once for both uses.
    runs = read_folder(spark, f"{folder}/runs").where("point_id IS NOT NULL AND hour IS NOT NULL")
    state = runs.groupBy("point_id", "hour").agg(F.max_by(F.struct("quiet", "runs"), "epoch").alias("s"))
    return E.joined_runs(state.select("point_id", "hour", "s.*"))
