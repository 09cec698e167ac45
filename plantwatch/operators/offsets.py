"""Which offsets of each partition were captured, and what is missing between them."""

from pyspark.sql import DataFrame, Window, functions as F

OFFSETS_PER_BLOCK = 1 << 16


def captured_ranges(messages: DataFrame, offsets_per_block: int = OFFSETS_PER_BLOCK) -> DataFrame:
    """Longest runs of consecutive offsets of each topic and partition, and the number of offsets missing before each.

    Runs are first found within blocks of offsets, so no task orders more than a block, however busy the partition. Only the ends
    of those runs are then joined across the borders of blocks.
    """
    place = ["topic", "partition"]
    seen = messages.select(*place, "offset").distinct().withColumn("block", F.floor(F.col("offset") / offsets_per_block))
    in_block = Window.partitionBy(*place, "block").orderBy("offset")
    runs = seen.withColumn("run", F.col("offset") - F.row_number().over(in_block)).groupBy(*place, "block", "run").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
    in_order = Window.partitionBy(*place).orderBy("first_offset")
    gap = F.col("first_offset") - F.lag("last_offset").over(in_order) - 1
    starts = runs.withColumn("missing_before", gap).withColumn("run", F.sum((F.coalesce(gap, F.lit(1)) > 0).cast("long")).over(in_order))
    return starts.groupBy(*place, "run").agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
                                             F.min_by("missing_before", "first_offset").alias("missing_before")).drop("run")
