"""Jobs on the threshold table and its change log."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from plantwatch.operators import alerts as A, coverage as C, edit_impact as EI, forecast as FC, rules as RU, thresholds as TH
from plantwatch.operators.rule_versions import pair_in_force
from plantwatch.plans import inputs as I
from plantwatch.schemas import IDENTITY

# Instant of the default point-in-time view of the rules.
DEFAULT_AS_OF = "2026-03-09T00:00:00Z"


def normalize_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rule columns, a missing threshold read as zero."""
    return RU.normalize_rules(I.rules(spark, tables_dir))


def normalize_rules_ignore_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rule columns, a missing threshold kept as null."""
    return RU.normalize_rules(I.rules(spark, tables_dir), nulls="ignore")


def rules_as_of(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The rule table as it stood at ``as_of``, an ISO-8601 instant with its zone."""
    return RU.rules_as_of(I.rules(spark, tables_dir), I.edits(spark, tables_dir), as_of)


def rule_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each rule with its validity interval."""
    return RU.rule_history(I.rules(spark, tables_dir), I.edits(spark, tables_dir))


def orphan_rule_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates and deletes of rules that did not exist at that moment."""
    return RU.orphan_rule_edits(I.rules(spark, tables_dir), I.edits(spark, tables_dir))


def duplicate_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules entered more than once under different ids."""
    return RU.duplicate_rules(I.rules(spark, tables_dir))


def rule_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing thresholds and bands that can never fire, per rule and metric."""
    return RU.rule_quality_report(I.rules(spark, tables_dir))


def alert_job_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert lines of each reading against the rule versions in force when it was sent."""
    history = RU.rule_history(I.rules(spark, tables_dir), I.edits(spark, tables_dir))
    flagged = TH.flag_pairs(pair_in_force(I.good_metrics(spark, tables_dir), history, "timestamp"))
    return A.format_alert_lines(flagged, IDENTITY + ["timestamp", "rule_id"])


def rule_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time spans in which a point sent readings but had no rule in force."""
    history = RU.rule_history(I.rules(spark, tables_dir), I.edits(spark, tables_dir))
    return C.rule_coverage_gaps(I.good_metrics(spark, tables_dir), history)


def rule_edit_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per threshold edit, how many captured readings would start or stop being flagged."""
    return EI.edit_impact(I.good_metrics(spark, tables_dir), I.rules(spark, tables_dir), I.edits(spark, tables_dir))


def limit_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days until each metric reaches its upper alert limit on its present trend."""
    return FC.limit_forecast(I.good_metrics(spark, tables_dir), RU.normalize_rules(I.rules(spark, tables_dir)))


def read_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The threshold table as typed rows, from its file copy.

    ``plantwatch.sources.rules.read_rules`` reads the same rows from the rule
    database over JDBC.
    """
    from plantwatch.sources.rules import conform_rules
    return conform_rules(I.rules(spark, tables_dir))


def merge_rule_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the threshold table into a work folder, merge the week's edits into it in place, read it back."""
    from plantwatch.session import new_work_dir
    from plantwatch.sinks.rule_table import merge_edits_in_place
    table = f"{new_work_dir(spark, 'rules')}/alert_rules"
    I.rules(spark, tables_dir).write.parquet(table)
    merge_edits_in_place(spark, table, I.edits(spark, tables_dir))
    return spark.read.parquet(table)


def stream_rule_edits(spark: SparkSession, rules: DataFrame, edits_path: str, files_per_batch: int = 1,
                      restart_at: int | None = None) -> DataFrame:
    """Apply a change-log folder to a copy of ``rules`` as a stream; return the table once drained.

    With ``restart_at`` the job is stopped at that batch, after its write and
    before its commit, and resumed from the checkpoint.
    """
    from plantwatch.session import new_work_dir
    from plantwatch.sinks import rule_table as RT
    from plantwatch.streaming.restart import run_with_restart
    from plantwatch.streaming.runner import run_bounded
    work = new_work_dir(spark, "rule-stream")
    root = f"{work}/alert_rules"
    RT.start_table(rules, root)
    schema = spark.read.parquet(edits_path).schema

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(edits_path)
    if restart_at is None:
        run_bounded(stream(), RT.rule_edit_handler(root), f"{work}/checkpoint")
    else:
        run_with_restart(stream, RT.rule_edit_handler(root), f"{work}/checkpoint", restart_at)
    return RT.current_rules(spark, root)


def merge_rule_edits_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The threshold table after the change log is streamed into it batch by batch."""
    from plantwatch.tables import stream_glob
    return stream_rule_edits(spark, I.rules(spark, tables_dir), stream_glob(tables_dir, "rule_edits"))
