"""Alerting from already-flattened event lines: tokens, fields and their rejects."""

from pyspark.sql import DataFrame, functions as F

from plantwatch.functions.text import decode_utf8, to_float32
from plantwatch.operators.readings import distinct_messages
from plantwatch.schemas import IDENTITY, METRICS

TOKEN_KEYS = IDENTITY + ["token_pos"]

# Position of each field in an event line.
LINE_FIELDS = {"status": 0, "end_date": 1, "gpk": 2, "rms": 3, "point_id": 4, "temperature": 5}


def tokenize_lines(messages: DataFrame) -> DataFrame:
    """Split each line on single spaces after removing trailing spaces, one row per token."""
    lines = distinct_messages(messages.select(*IDENTITY, "value")).where(F.col("value").isNotNull())
    text = F.rtrim(decode_utf8(F.col("value")))
    return lines.select(*IDENTITY, F.posexplode(F.split(text, " ", -1)).alias("token_pos", "token"))


def split_fields(tokens: DataFrame) -> DataFrame:
    """Split tokens on commas after removing trailing commas; keep those with five or more fields."""
    fields = F.split(F.regexp_replace(F.col("token"), r",+\z", ""), ",", -1)
    return (tokens.select(*TOKEN_KEYS, "token", fields.alias("fields"))
            .where(F.size("fields") > 4))


def line_records(fields: DataFrame) -> DataFrame:
    """Fields of each token by position, metrics as floats, and a reason when it cannot be alerted on."""
    df = fields.select(*TOKEN_KEYS, "token", "fields",
                       *[F.get(F.col("fields"), i).alias(name) for name, i in LINE_FIELDS.items()])
    df = df.withColumns({m: to_float32(F.col(m)) for m in METRICS})
    bad = F.lit(False)
    for m in METRICS:
        bad = bad | F.col(m).isNull()
    reason = (F.when(F.size("fields") < 6, F.lit("short_record"))
              .when(bad, F.lit("bad_number")))
    return df.withColumn("reason", reason)


def line_rejects(fields: DataFrame) -> DataFrame:
    """Tokens that pass the field count but are too short or hold a metric that is not a number."""
    return (line_records(fields).where(F.col("reason").isNotNull())
            .select(*TOKEN_KEYS, "reason", "token"))
