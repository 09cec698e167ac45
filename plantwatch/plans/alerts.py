"""Jobs that pair readings with threshold rules and report the limits crossed."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from plantwatch.operators import alerts as A, batches as B, stats as S, thresholds as TH
from plantwatch.operators import readings as R, rules as RU
from plantwatch.plans import inputs as I
from plantwatch.schemas import IDENTITY, METRICS, THRESHOLD_COLUMNS

PAIR_KEYS = IDENTITY + ["rule_id"]
FLAGGED_COLUMNS = PAIR_KEYS + ["point_id", "end_date", *METRICS, *TH.FLAG_ORDER]


def match_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with numeric metrics paired with every rule of its point."""
    p = I.pairs(spark, tables_dir)
    return p.select(*IDENTITY, "point_id", "end_date", *METRICS, "rule_id", *THRESHOLD_COLUMNS)


def _flags(spark, tables_dir, names, emergency="bands") -> DataFrame:
    return I.flagged(spark, tables_dir, emergency).select(*PAIR_KEYS, *names)


def flag_alert_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert-limit flags of each reading-rule pair."""
    return _flags(spark, tables_dir, [f"{m}_alert_{s}_flag" for m in METRICS for s in ("max", "min")])


def flag_emergency_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emergency-band flags of each reading-rule pair."""
    return _flags(spark, tables_dir, [f"{m}_emerg_{s}_flag" for m in METRICS for s in ("max", "min")])


def flag_emergency_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emergency-limit flags of the alternative rule set."""
    return _flags(spark, tables_dir, [f"{m}_emerg_{s}_flag" for m in METRICS for s in ("max", "min")],
                  emergency="limits")


def flag_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All twelve flags of every reading-rule pair."""
    return I.flagged(spark, tables_dir).select(*FLAGGED_COLUMNS)


def flag_readings_emergency_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As flag_readings with the emergency flags of the alternative rule set."""
    return I.flagged(spark, tables_dir, emergency="limits").select(*FLAGGED_COLUMNS)


def flag_readings_ignore_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As flag_readings, a missing threshold being an absent bound."""
    return I.flagged(spark, tables_dir, nulls="ignore").select(*FLAGGED_COLUMNS)


def format_alert_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert line of every reading-rule pair."""
    return A.format_alert_lines(I.flagged(spark, tables_dir))


def flagged_alerts_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert lines of the pairs with at least one flag."""
    return A.flagged_alerts_only(I.flagged(spark, tables_dir))


def concat_rule_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reading, the alert lines of all its rules run together."""
    return A.concat_rule_alerts(A.format_alert_lines(I.flagged(spark, tables_dir)))


def last_alert_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 30-second batch, the alert message of its last record."""
    msgs = A.with_batch_id(I.messages(spark, tables_dir).select(*IDENTITY, "timestamp"))
    rules = RU.normalize_rules(I.rules(spark, tables_dir))

    def alerts_for(records: DataFrame) -> DataFrame:
        chosen = I.messages(spark, tables_dir).join(F.broadcast(records), IDENTITY, "left_semi")
        good = R.with_metrics(R.parse_readings(chosen)).where(F.col("reason").isNull())
        lines = A.format_alert_lines(TH.flag_pairs(TH.match_rules(good, rules)))
        return A.concat_rule_alerts(lines)

    return A.last_alert_per_batch(msgs, alerts_for).select("batch_id", "alert_message")


def batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 30-second batch: records, readings, rejects, bad numbers, pairs and flagged pairs."""
    return B.batch_summary(S.message_outcomes(I.classified(spark, tables_dir)), I.flagged(spark, tables_dir))


def breach_counts_per_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule: matched readings and how often each limit was crossed."""
    return S.breach_counts_per_point(I.flagged(spark, tables_dir))


def top_breaching_points(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k points with the most flagged pairs."""
    return S.top_breaching_points(I.flagged(spark, tables_dir), k)


def readings_without_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with numeric metrics whose point has no rule."""
    points = I.rules(spark, tables_dir).where(F.col("idPom").isNotNull()).select(F.col("idPom").alias("point_id"))
    good = I.good_metrics(spark, tables_dir).select(*IDENTITY, "point_id")
    return good.join(points, "point_id", "left_anti").select(*IDENTITY, "point_id")


def rules_without_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules whose point sent no readable message."""
    points = I.readings(spark, tables_dir).select(F.col("point_id").alias("idPom")).distinct()
    rules = I.rules(spark, tables_dir).select("idAlert", "idPom")
    return rules.join(points, "idPom", "left_anti").select("idAlert", "idPom")


def point_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per point: readings, first and last sending time, and rules."""
    return S.point_activity(I.readings(spark, tables_dir), I.rules(spark, tables_dir))
