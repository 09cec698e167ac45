"""Jobs on the captured events topic: alerting from already-flattened event lines."""

from pyspark.sql import DataFrame, SparkSession

from plantwatch.operators import lines as L
from plantwatch.plans import inputs as I


def event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.messages(spark, tables_dir, "event_lines")


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event line split on single spaces, one row per token."""
    return L.tokenize_lines(event_lines(spark, tables_dir))


def split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens split on commas, those with five or more fields."""
    return L.split_fields(L.tokenize_lines(event_lines(spark, tables_dir))).select(*L.TOKEN_KEYS, "fields")


def line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens that cannot be alerted on, with the reason."""
    return L.line_rejects(L.split_fields(L.tokenize_lines(event_lines(spark, tables_dir))))
