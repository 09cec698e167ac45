"""Text decoding, number recognition and time bucketing as Column expressions."""

from pyspark.sql import Column, functions as F

# Decimal syntax accepted for metrics: optional sign, digits, optional fraction,
# optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Spellings of the special float values accepted for metrics, exactly as written.
SPECIAL_FLOATS = {"NaN": float("nan"), "Infinity": float("inf"),
                  "+Infinity": float("inf"), "-Infinity": float("-inf")}

# ASCII whitespace trimmed around a metric before it is read.
_ASCII_SPACE = " \t\n\r\f\x0B"

MICROS_PER_BATCH = 30_000_000
MICROS_PER_HOUR = 3_600_000_000


def decode_utf8(col: Column) -> Column:
    """Bytes to text; each invalid UTF-8 sequence becomes U+FFFD, null stays null."""
    return F.make_valid_utf8(col.cast("string"))


def trim_ascii(col: Column) -> Column:
    return F.btrim(col, F.lit(_ASCII_SPACE))


def to_float32(col: Column) -> Column:
    """Read a metric string as the nearest 32-bit float, or null if it is not a number.

    Spark's string-to-float cast rounds straight to float32, so 89.999999 reads as 90.
    Words Spark would also accept (``inf``, ``nan``, a ``d`` or ``f`` suffix) are
    refused by the pattern check first.
    """
    text = trim_ascii(col)
    special = None
    for spelling, value in SPECIAL_FLOATS.items():
        cond = text == F.lit(spelling)
        special = (F.when(cond, F.lit(value).cast("float")) if special is None
                   else special.when(cond, F.lit(value).cast("float")))
    return special.when(text.rlike(DECIMAL_PATTERN), text.try_cast("float"))


def batch_id(ts: Column, micros: int = MICROS_PER_BATCH) -> Column:
    """Number of the fixed-length time batch holding ``ts``, counted from 1970-01-01 UTC."""
    return F.floor(F.unix_micros(ts) / F.lit(micros)).cast("bigint")


def batch_start(batch: Column, micros: int = MICROS_PER_BATCH) -> Column:
    return F.timestamp_micros(batch * F.lit(micros))


def truncate_hour(ts: Column) -> Column:
    """Hour of ``ts`` in UTC, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))
