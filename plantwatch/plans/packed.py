"""Jobs on the xz-packed sensor topic."""

from pyspark.sql import DataFrame, SparkSession

from plantwatch.operators import packed as P
from plantwatch.plans import inputs as I


def decompress_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct packed message with its unpacked payload, or the reason it cannot be unpacked."""
    return P.decompress_payloads(I.messages(spark, tables_dir, "packed_messages"))
