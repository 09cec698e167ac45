"""A folder table keyed by message identity, merged one load at a time.

Rows are stored under ``topic=/partition=/offset_block=`` folders, a block being
a fixed range of offsets. A load touches only the blocks its keys fall in:
those blocks are read, the load's rows replace the rows with the same key, and
only those folders are overwritten. Finding the rows of those blocks may scan the
whole table. The same load merged again, or loads in another split or order,
leave the same table.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from plantwatch.schemas import IDENTITY
from plantwatch.session import checkpoint_root

# Offsets per storage block of one topic partition.
OFFSETS_PER_BLOCK = 1 << 20

BLOCK_COLUMNS = ["topic", "partition", "offset_block"]


def _existing(spark: SparkSession, root: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(root)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def upsert(spark: SparkSession, root: str, rows: DataFrame, keys=IDENTITY,
           offsets_per_block: int = OFFSETS_PER_BLOCK) -> None:
    """Merge ``rows`` into the table at ``root``: new keys are added, existing keys replaced.

    Rows sharing a key within one load are copies of one message; one is kept.
    The merged blocks are checkpointed to the shared checkpoint folder before
    they are written back, because a folder cannot be overwritten while it is
    being read.
    """
    staged = (rows.dropDuplicates(keys)
              .withColumn("offset_block", F.floor(F.col("offset") / F.lit(offsets_per_block)).cast("bigint")))
    existing = _existing(spark, root, staged.schema)
    if existing is not None:
        touched = staged.select(*BLOCK_COLUMNS).distinct()
        kept = (existing.join(touched, BLOCK_COLUMNS, "left_semi")
                .join(staged.select(*keys), keys, "left_anti"))
        checkpoint_root(spark)
        staged = kept.unionByName(staged).checkpoint()
    (staged.repartition(*BLOCK_COLUMNS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*BLOCK_COLUMNS).parquet(root))


def read_table(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(root).select(*columns)
