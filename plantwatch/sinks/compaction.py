"""Merging an archive's many small batch folders into one folder per day.

A run copies the files of all folders that are not merged yet into ``day=<date>/run=<n>``, and then writes down which ones they were, in a single file.
That file decides: before it exists the batch folders hold the lines, after it the day folders do. A run that stops midway leaves
nothing that counts, and the next one takes its number and writes over what it left. No folder is deleted; once listed, a batch folder is
no longer read and may be cleaned up by whoever keeps the storage.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from plantwatch.functions.text import MICROS_PER_BATCH
from plantwatch.sinks.archives import FOLDER, archived_text, batch_of_utc_folder

SOURCE = [FOLDER, "epoch"]
MERGED = f"{FOLDER} string, epoch long, run long"
BATCHES_PER_DAY = 86_400_000_000 // MICROS_PER_BATCH


def day_of_batch(batch: Column) -> Column:
    """The UTC date on which a 30-second batch starts."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(batch / BATCHES_PER_DAY).cast("int"))


def merged_folders(spark: SparkSession, target: str) -> DataFrame:
    """The batch folders merged so far, with the run that did it."""
    try:
        return spark.read.schema(MERGED).parquet(f"{target}/merged")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], MERGED)


def waiting(spark: SparkSession, root: str, target: str, whole_files: bool) -> DataFrame:
    """Lines, or whole files, of the batch folders that are not merged yet."""
    return archived_text(spark, root, wholetext=whole_files).join(merged_folders(spark, target).select(*SOURCE), SOURCE, "left_anti")


def merge_days(spark: SparkSession, root: str, target: str, batch_of=batch_of_utc_folder) -> bool:
    """Merge the archive at ``root`` into day folders at ``target``; returns whether there was anything to merge.

    Files are copied whole, so the lines of a message stay together and in order. A file must fit in a task's memory. Don't run
    this while the archive job writes to folders that it has already begun.
    """
    done = merged_folders(spark, target)
    run = (done.agg(F.max("run")).first()[0] or 0) + 1
    files = waiting(spark, root, target, whole_files=True)
    sources = files.select(*SOURCE).distinct().coalesce(1).persist()  # fixed now: a folder that appears later waits for the next run
    try:
        if sources.isEmpty():
            return False
        ends_in_line_break = F.expr("substring(value, 1, length(value) - 1)")  # writing adds the last line break again
        copied = files.join(sources, SOURCE, "left_semi").where("value != ''").select(
            ends_in_line_break.alias("value"), day_of_batch(batch_of(F.col(FOLDER))).alias("day"), F.lit(run).alias("run"))
        (copied.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "run").text(f"{target}/days"))
        sources.coalesce(1).write.mode("overwrite").parquet(f"{target}/merged/run={run}")
        return True
    finally:
        sources.unpersist()


def read_days(spark: SparkSession, root: str, target: str, batch_of=batch_of_utc_folder) -> DataFrame:
    """All lines of an archive with their ``day``, merged or not."""
    rest = waiting(spark, root, target, whole_files=False).select(day_of_batch(batch_of(F.col(FOLDER))).alias("day"), F.col("value").alias("line"))
    runs = [r.run for r in merged_folders(spark, target).select("run").distinct().collect()]
    if not runs:
        return rest
    merged = spark.read.schema("value string, day date, run long").text(f"{target}/days").where(F.col("run").isin(runs))
    return merged.select("day", F.col("value").alias("line")).unionByName(rest)
