"""Shared first steps of the jobs: reading the tables and the common derived frames."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from plantwatch.operators import readings as R, rules as RU, thresholds as TH
from plantwatch.tables import read_table

# Topics the plant gateways publish readings to, as the deployment subscribes them.
PLANT_TOPICS = ["plant-north.vibration", "plant-south.vibration", "plant-east.vibration"]

# Topic of the flattened event lines.
EVENTS_TOPIC = "events"


def messages(spark: SparkSession, tables_dir: str, name: str = "sensor_messages") -> DataFrame:
    return read_table(spark, tables_dir, name)


def rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "alert_rules")


def edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rule_edits")


def classified(spark: SparkSession, tables_dir: str, lenient: bool = False) -> DataFrame:
    return R.classify_messages(messages(spark, tables_dir), lenient)


def readings(spark: SparkSession, tables_dir: str, lenient: bool = False) -> DataFrame:
    return R.readings_of(classified(spark, tables_dir, lenient))


def metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with float metrics, timestamp kept."""
    return R.with_metrics(readings(spark, tables_dir))


def good_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics(spark, tables_dir).where(F.col("reason").isNull())


def pairs(spark: SparkSession, tables_dir: str, nulls: str = "zero") -> DataFrame:
    return TH.match_rules(good_metrics(spark, tables_dir), RU.normalize_rules(rules(spark, tables_dir), nulls))


def flagged(spark: SparkSession, tables_dir: str, emergency: str = "bands", nulls: str = "zero") -> DataFrame:
    return TH.flag_pairs(pairs(spark, tables_dir, nulls), emergency)
