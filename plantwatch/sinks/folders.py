"""Folder tables written one micro-batch at a time.

Each batch writes its own ``epoch=<n>`` partition and overwrites only that
partition, so replaying a batch after a failure replaces its output instead of
adding to it, while other batches stay untouched.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_epoch(df: DataFrame, folder: str, epoch: int, fmt: str = "parquet", options: dict | None = None,
                partition_by: Iterable[str] = ()) -> None:
    """Write one batch's rows to ``folder/epoch=<epoch>``, replacing what a previous try left."""
    (df.write.mode("overwrite").format(fmt).options(**(options or {})).partitionBy(*partition_by)
     .save(f"{folder.rstrip('/')}/epoch={int(epoch)}"))


def read_folder(spark: SparkSession, folder: str, fmt: str = "parquet", schema: StructType | None = None) -> DataFrame:
    """All batches of a folder table, with the ``epoch`` each row was written in."""
    reader = spark.read.format(fmt)
    return (reader.schema(schema) if schema else reader).load(folder)
