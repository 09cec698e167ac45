"""Tables kept between steps, and rows handed to and from Python in bounded batches."""

import ctypes
from collections.abc import Callable, Iterable
from contextlib import suppress
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from plantwatch.session import new_work_dir


def materialize(df: DataFrame, name: str, partition_by: Iterable[str] = ()) -> DataFrame:
    """Write a table into the shared work folder and read it back: later steps neither repeat it nor depend on its tasks."""
    path = new_work_dir(df.sparkSession, name) + "/table"
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hand_over_in_small_batches(spark: SparkSession, max_bytes: str = "8m") -> None:
    """Let the session pass at most about ``max_bytes`` of rows to Python at once; by default it passes 10,000 texts of any length."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", max_bytes)


def in_batches(rows: Iterable[tuple], size_of, max_bytes: int = 8 << 20):
    """Gather rows into lists of about ``max_bytes``."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += size_of(row)
        if size >= max_bytes:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def returning_memory(work: Callable) -> Callable:
    """Make a ``mapInPandas`` function give freed memory back to the system when a task ends.

    Spark keeps Python processes for later tasks, and what they hold on to is missing in the executor's next stage.
    """
    @wraps(work)
    def run(batches):
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        with suppress(AttributeError, OSError):  # only the GNU C library has this call
            ctypes.CDLL(None).malloc_trim(0)

    return run
