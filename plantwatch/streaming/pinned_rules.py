"""Rules that stay the same when a batch is run again.

A batch may be retried after a stop, and the rule database may have changed since. So the rules of each batch are kept as a numbered
version in a folder, next to a record of which version the batch used. While the rules don't change, batches share a version: what was
written to compare them is overwritten by the next one.
"""

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, functions as F

from plantwatch.sinks.folders import write_epoch

USED = "version bigint, rows bigint, checksum decimal(38,0)"


class PinnedRules:
    """Calls ``load`` once for each batch, and gives a batch that runs again the rules it had at first."""

    def __init__(self, spark: SparkSession, load: Callable[[], DataFrame], folder: str):
        self.spark, self.load, self.folder = spark, load, folder.rstrip("/")
        self.newest: Row | None = None

    def _used(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(USED).parquet(f"{self.folder}/used{path}")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return None
            raise

    def _version(self, number: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/version={number}")

    def __call__(self, epoch: int) -> DataFrame:
        """The rules of batch ``epoch``."""
        before = self._used(f"/epoch={int(epoch)}")
        if before is not None and (used := before.first()):
            return self._version(used.version)
        if self.newest is None and (all_used := self._used("")) is not None:
            self.newest = all_used.orderBy(F.desc("version")).first()
        number = 0 if self.newest is None else self.newest.version + 1
        self.load().write.mode("overwrite").parquet(f"{self.folder}/version={number}")
        rules = self._version(number)
        rows, checksum = rules.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64(*rules.columns).cast("decimal(38,0)")), F.lit(0))).first()
        if self.newest is None or (self.newest.rows, self.newest.checksum) != (rows, checksum):
            self.newest = Row(version=number, rows=rows, checksum=checksum)
        write_epoch(self.spark.createDataFrame([tuple(self.newest)], USED), f"{self.folder}/used", epoch)
        return self._version(self.newest.version)
