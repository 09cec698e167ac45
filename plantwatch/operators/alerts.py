"""Alert lines and the per-reading and per-batch messages built from them."""

from pyspark.sql import DataFrame, functions as F

from plantwatch.functions.text import batch_id
from plantwatch.operators.joins import join_small
from plantwatch.operators.thresholds import FLAG_ORDER, any_flag
from plantwatch.schemas import IDENTITY


def alert_line(df: DataFrame):
    """point_id, end_date and the twelve flags joined by commas."""
    return F.concat_ws(",", F.col("point_id"), F.col("end_date"),
                       *[F.col(f).cast("string") for f in FLAG_ORDER])


def format_alert_lines(flagged: DataFrame, keys=None) -> DataFrame:
    """One alert line per flagged reading-rule pair."""
    keys = keys or IDENTITY + ["rule_id"]
    return flagged.select(*keys, alert_line(flagged).alias("alert_line"))


def flagged_alerts_only(flagged: DataFrame, keys=None) -> DataFrame:
    """Alert lines of the pairs that crossed at least one limit."""
    return format_alert_lines(flagged.where(any_flag()), keys)


def concat_rule_alerts(lines: DataFrame, record_keys=None) -> DataFrame:
    """All alert lines of one record run together in rule_id order, with no separator."""
    record_keys = record_keys or IDENTITY
    ordered = F.array_sort(F.collect_list(F.struct("rule_id", "alert_line")))
    return (lines.groupBy(*record_keys)
            .agg(F.array_join(F.transform(ordered, lambda x: x["alert_line"]), "").alias("alerts")))


def last_records(messages: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Identity of the greatest (topic, partition, offset) of each batch; copies do not matter to a max."""
    last = messages.groupBy(batch_col).agg(F.max(F.struct(*IDENTITY)).alias("last"))
    return last.select(batch_col, *[F.col(f"last.{c}").alias(c) for c in IDENTITY])


def last_alert_per_batch(messages: DataFrame, alerts_for, max_broadcast_rows: int | None = None) -> DataFrame:
    """The one message the live job sends per non-empty batch: its last record's alerts, or ''.

    ``messages`` holds every message with a ``batch_id``, rejects included.
    ``alerts_for(records)`` returns concat_rule_alerts rows for the given record
    identities; only the last records are flagged, so the pairing work is one
    record per batch rather than the whole input. Each row names its last record.
    """
    last = last_records(messages)
    alerts = alerts_for(last.select(*IDENTITY))
    out = join_small(alerts, last, IDENTITY, max_broadcast_rows, how="right")
    return out.select("batch_id", *IDENTITY, F.coalesce(F.col("alerts"), F.lit("")).alias("alert_message"))


def newest_per_batch(records: DataFrame) -> DataFrame:
    """One message per batch when parts of it came in several deliveries: that of the greatest record identity."""
    return records.groupBy("batch_id").agg(F.max_by("value", F.struct(*IDENTITY)).alias("alert_message"))


def with_batch_id(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    return df.withColumn("batch_id", batch_id(F.col(ts)))
