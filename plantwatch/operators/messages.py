"""Message-log audits: producer resends and out-of-order sending times."""

from pyspark.sql import DataFrame, Window, functions as F

from plantwatch.operators.joins import join_small
from plantwatch.operators.readings import distinct_messages

# Offsets per chunk in the prefix scan of out_of_order_messages; bounds the rows
# one task orders, however busy a partition is.
OFFSET_CHUNK = 1 << 16


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One row per send: equal topic, partition, key, value and timestamp, null equal to null.

    Keeps the copy with the smallest offset and counts the distinct offsets. The
    grouping aggregates map-side first, so a send repeated many times is merged
    before the shuffle.
    """
    distinct = distinct_messages(messages.select("key", "value", "topic", "partition", "offset", "timestamp"))
    sends = distinct.groupBy("topic", "partition", "key", "value", "timestamp").agg(
        F.min("offset").alias("offset"), F.count(F.lit(1)).alias("copies"))
    return sends.select("key", "value", "topic", "partition", "offset", "timestamp", "copies")


def out_of_order_messages(messages: DataFrame, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Messages sent earlier than some message before them in their partition.

    ``prior_max`` is a running maximum over offsets. It is computed as a two-level
    prefix scan: the maximum of each chunk of offsets, a running maximum over the
    chunks of a partition, and a running maximum inside each chunk. No window ever
    holds more than one chunk, so a partition holding most of the log is still
    spread over many tasks.
    """
    d = distinct_messages(messages.select("topic", "partition", "offset", "timestamp")) \
        .withColumn("chunk", F.floor(F.col("offset") / F.lit(chunk)))
    chunks = d.groupBy("topic", "partition", "chunk").agg(F.max("timestamp").alias("chunk_max"))
    before = Window.partitionBy("topic", "partition").orderBy("chunk") \
        .rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("topic", "partition", "chunk", F.max("chunk_max").over(before).alias("earlier_max"))
    inside = Window.partitionBy("topic", "partition", "chunk").orderBy("offset") \
        .rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("inside_max", F.max("timestamp").over(inside))
    d = join_small(d, chunks, ["topic", "partition", "chunk"])
    prior = F.greatest(F.col("earlier_max"), F.col("inside_max"))
    return (d.withColumn("prior_max", prior)
            .where(F.col("timestamp") < F.col("prior_max"))
            .select("topic", "partition", "offset", "timestamp", "prior_max",
                    (F.unix_micros("prior_max") - F.unix_micros("timestamp")).alias("lag_us")))
