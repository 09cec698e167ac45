"""Text archives of raw messages, one folder per batch.

Two line layouts: ``(key,value)`` tuples and ``key<TAB>value``. Each batch goes
to its own folder; inside it, each micro-batch writes its own ``epoch=<n>``
part, replaced when that micro-batch is replayed. A batch whose messages
arrive in several micro-batches therefore keeps all of them, and a replay
never doubles a line.
"""

import re
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from plantwatch.functions.text import MICROS_PER_BATCH, batch_id, decode_utf8
from plantwatch.stores import NewFile

FOLDER = "batch"
LINES_FILE = "lines.txt"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
UNSAFE = re.compile(r"""[\x00-\x1F"#%'*/:=?\\\x7F{\[\]^]""")  # characters that Spark escapes in the names of partition folders


def tuple_line(key: Column, value: Column) -> Column:
    """``(key,value)`` with a null part printed as ``null``."""
    return F.concat(F.lit("("), F.coalesce(key, F.lit("null")), F.lit(","),
                    F.coalesce(value, F.lit("null")), F.lit(")"))


def key_value_line(key: Column, value: Column) -> Column:
    """key, tab, value; a null part is left out with its tab, both null give no line."""
    return F.when(key.isNotNull() | value.isNotNull(), F.concat_ws("\t", key, value))


def utc_folder(batch: Column) -> Column:
    """Folder name of a batch: its UTC start time and its id, e.g. ``20260302T000030Z-58907521``."""
    start = F.timestamp_micros(batch * F.lit(MICROS_PER_BATCH))
    utc_wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), start.cast("timestamp_ntz"))
    return F.concat(F.date_format(utc_wall, "yyyyMMdd'T'HHmmss'Z'"),
                    F.lit("-"), batch.cast("string"))


def millis_folder(batch: Column, prefix: str, suffix: str | None = None) -> Column:
    """Folder name ``prefix-<batch start in epoch milliseconds>[.suffix]``."""
    millis = (batch * F.lit(MICROS_PER_BATCH // 1000)).cast("string")
    parts = [F.lit(f"{prefix}-"), millis] + ([F.lit(f".{suffix}")] if suffix else [])
    return F.concat(*parts)


def archive_lines(messages: DataFrame, layout: str, folder=utc_folder) -> DataFrame:
    """Rows ``(folder, line)`` of one layout; ``messages`` are distinct raw messages."""
    key, value = decode_utf8(F.col("key")), decode_utf8(F.col("value"))
    line = tuple_line(key, value) if layout == "tuple" else key_value_line(key, value)
    b = batch_id(F.col("timestamp"))
    return messages.select(folder(b).alias(FOLDER), line.alias("line")).where(F.col("line").isNotNull())


def folder_path(root: str, folder: str, epoch: int) -> str:
    """Where a batch folder keeps the lines of one micro-batch, spelled as Spark spells partition folders."""
    return f"{root.rstrip('/')}/{FOLDER}={UNSAFE.sub(lambda c: f'%{ord(c[0]):02X}', folder)}/epoch={epoch}"


def write_archive(lines: DataFrame, root: str, epoch: int, codec: str | None = None) -> None:
    """Write ``(folder, line)`` rows as text under ``root/batch=<folder>/epoch=<epoch>``.

    A retried batch overwrites its own output and nothing else. An archive has a folder for every 30 seconds, so each task
    writes the folders dealt to it one after the other, a single file in each, which takes the place of its predecessor once
    it is complete. Compressed files (``codec``) go through Spark's text writer, which takes far longer for each folder.
    """
    epoch = int(epoch)
    if codec:
        (lines.repartitionByRange(FOLDER, "line").withColumn("epoch", F.lit(epoch)).select(FOLDER, "epoch", "line").write
         .mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(FOLDER, "epoch").option("compression", codec).text(root))
        return

    def write(batches):
        name = out = None
        for batch in batches:
            for folder, rows in groupby(zip(*(column.to_pylist() for column in batch.columns)), itemgetter(0)):
                if folder != name:
                    if out:
                        yield finished(name, out)
                    name, out = folder, NewFile(folder_path(root, folder, epoch), LINES_FILE)
                out.write(b"".join(line + b"\n" for _, line in rows))
        if out:
            yield finished(name, out)

    def finished(name: str, out: NewFile) -> pa.RecordBatch:
        out.finish()
        return pa.record_batch({FOLDER: [name], "bytes": [out.size]})

    rows = lines.select(FOLDER, F.encode("line", "UTF-8").alias("line")).repartition(FOLDER).sortWithinPartitions(FOLDER)
    rows.mapInArrow(write, f"{FOLDER} string, bytes long").agg(F.sum("bytes")).collect()


def archived_text(spark: SparkSession, root: str, **options) -> DataFrame:
    """The text of an archive's files as ``value, batch, epoch``; ``options`` are those of Spark's text reader.

    Spark lists folders in one task each, up to 10,000 at a time. That takes longer than reading them, so here a task lists many.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, 4 * spark.sparkContext.defaultParallelism)
    try:
        return spark.read.schema(f"value string, {FOLDER} string, epoch long").text(root, **options)
    finally:
        spark.conf.set(LISTING_TASKS, before)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archived text lines with the folder they sit in; line breaks inside a value split lines."""
    return archived_text(spark, root).select(FOLDER, F.col("value").alias("line"))


def batch_of_utc_folder(folder: Column) -> Column:
    return F.substring_index(folder, "-", -1).cast("bigint")


def batch_of_millis_folder(folder: Column) -> Column:
    millis = F.regexp_extract(folder, r"-([0-9]+)(\.[^.]*)?$", 1).cast("bigint")
    return (millis / F.lit(MICROS_PER_BATCH // 1000)).cast("bigint")


def messages_from_tuples(spark: SparkSession, root: str, topic: str = "archive") -> DataFrame:
    """Messages rebuilt from a tuple-layout archive, in the message layout.

    Records are parted where one tuple closes and the next opens, so line breaks
    inside a value stay in it. ``null`` stands for a missing key or value; the key
    runs to the first comma. The sending time is the start of the batch whose
    folder holds the record, and the identity is the archive ``topic`` with a
    unique offset per record.
    """
    records = archived_text(spark, root, lineSep=")\n(")
    inner = F.regexp_replace(F.regexp_replace("value", r"\A\(", ""), r"\)\n?\z", "")
    parts = records.select(FOLDER, F.split(inner, ",", 2).alias("part")).where(F.size("part") == 2)

    def part(i):
        text = F.col("part")[i]
        return F.when(text != F.lit("null"), F.encode(text, "UTF-8"))
    batch = batch_of_utc_folder(F.col(FOLDER).cast("string"))
    return parts.select(
        part(0).alias("key"), part(1).alias("value"), F.lit(topic).alias("topic"),
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.timestamp_micros(batch * F.lit(MICROS_PER_BATCH)).alias("timestamp"),
        F.lit(0).alias("timestampType"))
