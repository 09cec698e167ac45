"""Messages whose values are xz containers: unpacking and setting aside what cannot be unpacked."""

from pyspark.sql import DataFrame, functions as F

from plantwatch.functions.packed import unpack_values
from plantwatch.operators.readings import classify_payloads, distinct_messages
from plantwatch.functions.text import decode_utf8
from plantwatch.schemas import IDENTITY


def decompress_payloads(messages: DataFrame) -> DataFrame:
    """One row per distinct message with the unpacked ``payload`` or a ``reason``.

    Copies are merged before unpacking, so each container is unpacked once.
    """
    d = distinct_messages(messages.select("key", *IDENTITY, "timestamp", "value"))
    u = d.withColumn("_u", unpack_values(F.col("value")))
    reason = (F.when(F.col("value").isNull(), F.lit("null_payload"))
              .when(~F.col("_u.ok"), F.lit("corrupt_payload")))
    return u.select("key", *IDENTITY, "timestamp",
                    F.when(reason.isNull(), F.col("_u.payload")).alias("payload"),
                    reason.alias("reason"))


def classify_packed(unpacked: DataFrame) -> DataFrame:
    """decompress_payloads rows classified like plain messages; unpacking reasons come first."""
    base = unpacked.select(*IDENTITY, "timestamp", F.col("reason").alias("_unpack_reason"), "payload")
    out = classify_payloads(base.withColumnRenamed("payload", "_bytes"), decode_utf8(F.col("_bytes")))
    return (out.withColumn("reason", F.coalesce(F.col("_unpack_reason"), F.col("reason")))
            .drop("_unpack_reason", "_bytes"))
