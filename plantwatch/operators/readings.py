"""From raw messages to flat readings, rejects with a reason, event lines and float metrics."""

from pyspark.sql import Column, DataFrame, functions as F

from plantwatch.functions import json_leaves as J
from plantwatch.functions.raw_numbers import raw_leaves
from plantwatch.functions.text import decode_utf8, to_float32
from plantwatch.schemas import IDENTITY, METRICS, READING_FIELDS

READING_COLUMNS = IDENTITY + ["timestamp"] + READING_FIELDS

# Reasons a message cannot be flattened, in the order they are tested.
REJECT_REASONS = ["null_payload", "malformed_json", "missing_field", "wrong_type"]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message identity: rows equal in topic, partition and offset are copies."""
    return messages.dropDuplicates(IDENTITY)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text, one row per distinct message."""
    decoded = messages.select(*IDENTITY, "timestamp",
                              decode_utf8(F.col("key")).alias("key_text"),
                              decode_utf8(F.col("value")).alias("value_text"))
    return distinct_messages(decoded)


def _once(value: Column) -> Column:
    """Compute a value in a generator, which the optimizer does not copy into later expressions."""
    return F.explode(F.array(value))


def _reason(kinds: list[Column], accepted: tuple[str, ...]) -> Column:
    """First failing leaf decides: absent gives missing_field, any other kind wrong_type."""
    reason = (F.when(F.col("payload").isNull(), F.lit("null_payload"))
              .when(F.col("doc").isNull(), F.lit("malformed_json")))
    for kind in kinds:
        reason = (reason.when(kind == F.lit("absent"), F.lit("missing_field"))
                  .when(~kind.isin(*accepted), F.lit("wrong_type")))
    return reason


def classify_payloads(df: DataFrame, payload: Column, lenient: bool = False) -> DataFrame:
    """Add ``reason`` (null when the payload flattens) and the eight reading leaves.

    ``payload`` is the decoded text. The JSON is parsed and each leaf read once per
    row: generators produce them, so later filters on ``reason`` cannot copy the work
    into each of their branches. With ``lenient`` a leaf may also be a JSON number,
    kept as spelled in the payload.
    """
    closed = df.withColumn("payload", payload).select("*", _once(J.parse_closed(F.col("payload"))).alias("_closed"))
    parsed = closed.select("*", _once(J.single_object(F.col("_closed"), F.col("payload"))).alias("doc"))
    nodes = parsed.select("*", _once(F.struct(*[J.leaf(F.col("doc"), f).alias(f) for f in READING_FIELDS])).alias("_node"))
    kinds = [F.col(f"_kind_{f}") for f in READING_FIELDS]
    typed = nodes.select("*", _once(F.struct(
        *[J.leaf_kind(F.col(f"_node.{f}")).alias(f"_kind_{f}") for f in READING_FIELDS],
        *[J.leaf_text(F.col(f"_node.{f}")).alias(f"_text_{f}") for f in READING_FIELDS])).alias("_typed")).select("*", "_typed.*")
    accepted = ("string", "number") if lenient else ("string",)
    typed = typed.withColumn("reason", _reason(kinds, accepted))
    if lenient:
        has_number = F.lit(False)
        for kind in kinds:
            has_number = has_number | (kind == F.lit("number"))
        needs_raw = F.col("reason").isNull() & has_number
        typed = typed.withColumn("_raw", raw_leaves(F.when(needs_raw, F.col("payload"))))
        leaves = [F.when(F.col(f"_kind_{f}") == F.lit("number"), F.col(f"_raw.{f}"))
                  .otherwise(F.col(f"_text_{f}")).alias(f) for f in READING_FIELDS]
    else:
        leaves = [F.col(f"_text_{f}").alias(f) for f in READING_FIELDS]
    keep = [c for c in df.columns if c not in READING_FIELDS and c not in ("payload", "reason")]
    return typed.select(*keep, "reason", F.col("payload"),
                        *[F.when(F.col("reason").isNull(), leaf).alias(name)
                          for leaf, name in zip(leaves, READING_FIELDS)])


def classify_messages(messages: DataFrame, lenient: bool = False) -> DataFrame:
    """Every message with its identity, timestamp, reject reason and reading leaves.

    Copies of one identity are not yet merged; callers de-duplicate after narrowing
    the columns, so the shuffle carries the leaves and not the raw payloads.
    """
    base = messages.select(*IDENTITY, "timestamp", "value")
    out = classify_payloads(base, decode_utf8(F.col("value")), lenient)
    return out.drop("value")


def readings_of(classified: DataFrame) -> DataFrame:
    return distinct_messages(classified.where(F.col("reason").isNull()).select(*READING_COLUMNS))


def rejects_of(classified: DataFrame) -> DataFrame:
    return distinct_messages(classified.where(F.col("reason").isNotNull())
                             .select(*IDENTITY, "reason", "payload"))


def parse_readings(messages: DataFrame, lenient: bool = False) -> DataFrame:
    """Flatten each well-formed JSON reading into its eight string leaves, one row per message."""
    return readings_of(classify_messages(messages, lenient))


def split_rejects(messages: DataFrame) -> DataFrame:
    """Messages that cannot be flattened, with the reason and the decoded payload."""
    return rejects_of(classify_messages(messages))


def format_event_lines(readings: DataFrame) -> DataFrame:
    """The eight leaves joined by commas, unquoted and untrimmed."""
    return readings.select(*IDENTITY, F.concat_ws(",", *READING_FIELDS).alias("event_line"))


def with_metrics(readings: DataFrame) -> DataFrame:
    """Add float32 ``temperature``, ``gpk`` and ``rms`` (null when not a number) and ``reason``."""
    floats = _once(F.struct(*[to_float32(F.col(m)).alias(m) for m in METRICS]))
    df = readings.withColumn("_floats", floats).withColumns({m: F.col(f"_floats.{m}") for m in METRICS}).drop("_floats")
    bad = F.lit(False)
    for m in METRICS:
        bad = bad | F.col(m).isNull()
    return df.withColumn("reason", F.when(bad, F.lit("bad_number")))


def extract_metrics(readings: DataFrame) -> DataFrame:
    """Metrics of each reading as 32-bit floats; ``reason`` is bad_number when one is not a number."""
    return with_metrics(readings).select(*IDENTITY, "point_id", "end_date", *METRICS, "reason")
