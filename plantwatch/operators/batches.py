"""Per-batch counts over fixed 30-second batches of sending time."""

from pyspark.sql import DataFrame, functions as F

from plantwatch.functions.text import batch_id
from plantwatch.operators.thresholds import any_flag
from plantwatch.schemas import IDENTITY


def batch_records(messages: DataFrame) -> DataFrame:
    """Distinct message identities with their batch number."""
    return messages.select(*IDENTITY, batch_id(F.col("timestamp")).alias("batch_id")).dropDuplicates(IDENTITY)


def count_batch_records(messages: DataFrame) -> DataFrame:
    """Distinct messages per non-empty batch, rejects and null payloads included."""
    return batch_records(messages).groupBy("batch_id").agg(F.count(F.lit(1)).alias("records"))


def batch_summary(outcomes: DataFrame, flagged: DataFrame) -> DataFrame:
    """Per batch: records, parsed readings, rejects, bad numbers, reading-rule pairs and flagged pairs."""
    msgs = outcomes.withColumn("batch_id", batch_id(F.col("timestamp"))).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("parsed"),
        F.count(F.col("reason")).alias("rejected"),
        F.count(F.col("metric_reason")).alias("bad_number"))
    pairs = flagged.withColumn("batch_id", batch_id(F.col("timestamp"))).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.count(F.when(any_flag(), F.lit(1))).alias("flagged"))
    out = msgs.join(pairs, "batch_id", "left")
    return out.select("batch_id", "records", "parsed", "rejected", "bad_number",
                      F.coalesce("pairs", F.lit(0)).alias("pairs"),
                      F.coalesce("flagged", F.lit(0)).alias("flagged"))
