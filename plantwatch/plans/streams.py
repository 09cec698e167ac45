"""The streaming jobs run as bounded replays of captured topics, with their output read back.

Each function streams a captured table through the job's micro-batch handler
(Spark's available-now trigger: everything present, then stop), writes to
folder sinks under a fresh work folder in the shared checkpoint location, and
returns what the job published. In production the same handlers run on Kafka
topics with a processing-time trigger and Kafka or folder sinks.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from plantwatch.operators import alerts as A, batches as B, rules as RU
from plantwatch.plans import inputs as I
from plantwatch.schemas import IDENTITY, MESSAGE_SCHEMA, THRESHOLD_COLUMNS
from plantwatch.session import new_work_dir
from plantwatch.sinks import archives as AR
from plantwatch.sinks.compaction import merge_days, read_days
from plantwatch.sinks.folders import read_folder
from plantwatch.sinks.topics import TopicSink
from plantwatch.sources.messages import read_messages
from plantwatch.sources.rules import rule_loader
from plantwatch.streaming import jobs as J
from plantwatch.streaming.dashboards import read_episodes, read_merged
from plantwatch.streaming.pinned_rules import PinnedRules
from plantwatch.streaming.restart import run_with_restart
from plantwatch.streaming.runner import run_bounded
from plantwatch.streaming.seen_offsets import first_deliveries
from plantwatch.tables import stream_glob, table_path

# Folder-name settings of archive_batches.
ARCHIVE_PREFIX = "sensor-archive"
ARCHIVE_SUFFIX = "txt"

# Files of a capture that one micro-batch of a replay takes, so that a batch does not grow with the capture.
REPLAY_FILES = 256


def replay(spark: SparkSession, tables_dir: str, name: str = "sensor_messages", topics=None,
           files_per_batch: int = REPLAY_FILES) -> DataFrame:
    """A captured topic table as a message stream, each identity handed over once."""
    topics = topics or (I.PLANT_TOPICS if name != "event_lines" else [I.EVENTS_TOPIC])
    stream = read_messages(spark, topics, path=stream_glob(tables_dir, name), stream=True,
                           max_files_per_trigger=files_per_batch)
    return first_deliveries(stream)


def file_rules(spark: SparkSession, tables_dir: str):
    return rule_loader(spark, path=table_path(tables_dir, "alert_rules"))


def folder_sinks(work: str) -> J.AlertSinks:
    return J.AlertSinks(events=TopicSink("events", folder=f"{work}/events"),
                        alerts=TopicSink("alerts", folder=f"{work}/alerts"),
                        quarantine=f"{work}/quarantine")


def run_alert_job(spark: SparkSession, tables_dir: str, *, packed: bool = False, emergency: str = "bands",
                  last_per_batch: bool = False, batch_by: str = "sent", files_per_batch: int = REPLAY_FILES,
                  load_rules=None, rules_at: str = "now") -> J.AlertSinks:
    """Run the alert job over a captured topic until it is drained; returns its sinks."""
    work = new_work_dir(spark, "alert-job")
    sinks = folder_sinks(work)
    source = "packed_messages" if packed else "sensor_messages"
    query = J.start_alert_job(spark, I.PLANT_TOPICS, load_rules or file_rules(spark, tables_dir), sinks, f"{work}/checkpoint",
                              path=stream_glob(tables_dir, source), files_per_batch=files_per_batch, bounded=True,
                              emergency=emergency, packed=packed, last_per_batch=last_per_batch, batch_by=batch_by, rules_at=rules_at)
    query.awaitTermination()
    return sinks


def _alert_rows(spark: SparkSession, sinks: J.AlertSinks) -> DataFrame:
    return sinks.alerts.read(spark).select(*IDENTITY, "rule_id", F.col("value").alias("alert_line"))


def alert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert lines the streaming alert job publishes, one per reading and matching rule."""
    return _alert_rows(spark, run_alert_job(spark, tables_dir))


def packed_alert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert lines of the xz-packed stream, with the emergency-limit rule set."""
    return _alert_rows(spark, run_alert_job(spark, tables_dir, packed=True, emergency="limits"))


def edited_rules(spark: SparkSession, tables_dir: str):
    """A loader of the rule table with its change log, as far as it was written when a batch runs."""
    return lambda: RU.rule_history(I.rules(spark, tables_dir), I.edits(spark, tables_dir))


def alert_job_current_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert lines of the alert job while rules are edited: each 30-second batch meets the rules that stood at its end."""
    return _alert_rows(spark, run_alert_job(spark, tables_dir, load_rules=edited_rules(spark, tables_dir), rules_at="batch_end"))


def match_current_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each streamed reading with the rules of its point as they stood at the end of its 30-second batch."""
    work = new_work_dir(spark, "current-rules")
    rules = PinnedRules(spark, edited_rules(spark, tables_dir), f"{work}/rules")
    run_bounded(replay(spark, tables_dir), J.pair_handler(rules, f"{work}/pairs", "batch_end"), f"{work}/checkpoint")
    return read_folder(spark, f"{work}/pairs").select(*IDENTITY, "batch_id", "point_id", "rule_id", *THRESHOLD_COLUMNS)


def run_dashboards(spark: SparkSession, tables_dir: str, table: str, files_per_batch: int = REPLAY_FILES) -> str:
    """Keep one dashboard table over a replay of the capture; returns the folder that holds it."""
    work = new_work_dir(spark, "dashboards")
    stream = replay(spark, tables_dir, files_per_batch=files_per_batch)
    run_bounded(stream, J.dashboard_handler(file_rules(spark, tables_dir), f"{work}/tables", [table]), f"{work}/checkpoint")
    return f"{work}/tables"


def hourly_point_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per point and hour: reading count and min, max, mean of each metric, as the stream keeps them."""
    return read_merged(spark, run_dashboards(spark, tables_dir, "hourly_stats"), "hourly_stats")


def flag_counts_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per point and hour: pairs and flagged pairs, as the stream keeps them."""
    return read_merged(spark, run_dashboards(spark, tables_dir, "flag_counts"), "flag_counts")


def latest_reading_per_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest valid reading of each point, as the stream keeps it."""
    return read_merged(spark, run_dashboards(spark, tables_dir, "latest_readings"), "latest_readings")


def alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of flagged readings of one point and limit, as the stream keeps them."""
    return read_episodes(spark, run_dashboards(spark, tables_dir, "episodes"))


def alert_job_last_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert message per 30-second batch, that of the batch's last record."""
    sinks = run_alert_job(spark, tables_dir, last_per_batch=True)
    return A.newest_per_batch(sinks.alerts.read(spark))


def alert_job_arrival_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert message per arrival batch (micro-batch), that of the batch's last record."""
    sinks = run_alert_job(spark, tables_dir, last_per_batch=True, batch_by="arrival")
    return A.newest_per_batch(sinks.alerts.read(spark))


def publish_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The events topic after the alert job: one event line per parsed reading."""
    return run_alert_job(spark, tables_dir).events.read(spark).select(
        F.col("key").cast("string"), F.col("value").cast("string"))


def publish_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alerts topic after the alert job: one alert line per reading and matching rule."""
    return run_alert_job(spark, tables_dir).alerts.read(spark).select(
        F.col("key").cast("string"), F.col("value").cast("string"))


def backfill_alert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert job's handler applied once to the whole capture as a single bounded batch."""
    work = new_work_dir(spark, "alert-backfill")
    sinks = folder_sinks(work)
    messages = read_messages(spark, I.PLANT_TOPICS, path=table_path(tables_dir, "sensor_messages"), stream=False)
    J.alert_handler(file_rules(spark, tables_dir), sinks)(messages, 0)
    return _alert_rows(spark, sinks)


def run_landing_job(spark: SparkSession, tables_dir: str, packed: bool = False) -> tuple[str, str]:
    work = new_work_dir(spark, "landing-job")
    readings, rejects = f"{work}/readings", f"{work}/rejects"
    source = "packed_messages" if packed else "sensor_messages"
    run_bounded(replay(spark, tables_dir, source), J.landing_handler(readings, rejects, packed),
                f"{work}/checkpoint")
    return readings, rejects


def landing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed readings table: typed readings with numeric metrics."""
    readings, _ = run_landing_job(spark, tables_dir)
    return read_folder(spark, readings).select(*J.LANDED_COLUMNS)


def packed_landing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed readings table of the xz-packed stream."""
    readings, _ = run_landing_job(spark, tables_dir, packed=True)
    return read_folder(spark, readings).select(*J.LANDED_COLUMNS)


def run_archive_job(spark: SparkSession, tables_dir: str, key_values_folder=AR.utc_folder) -> tuple[str, str]:
    work = new_work_dir(spark, "archive-job")
    tuples, key_values = f"{work}/tuples", f"{work}/key_values"
    run_bounded(replay(spark, tables_dir), J.archive_handler(tuples, key_values, key_values_folder=key_values_folder),
                f"{work}/checkpoint")
    return tuples, key_values


def _archived(spark: SparkSession, root: str, batch_of=AR.batch_of_utc_folder) -> DataFrame:
    lines = AR.read_archive(spark, root)
    return lines.select(batch_of(F.col(AR.FOLDER)).alias("batch_id"), "line")


def archive_tuples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tuple-layout archive read back, one row per text line with its batch."""
    tuples, _ = run_archive_job(spark, tables_dir)
    return _archived(spark, tuples)


def archive_key_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key-tab-value archive read back, one row per text line with its batch."""
    _, key_values = run_archive_job(spark, tables_dir)
    return _archived(spark, key_values)


def archive_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key-tab-value archive under prefix-millis.suffix folder names, read back."""
    _, key_values = run_archive_job(
        spark, tables_dir, key_values_folder=lambda b: AR.millis_folder(b, ARCHIVE_PREFIX, ARCHIVE_SUFFIX))
    return _archived(spark, key_values, AR.batch_of_millis_folder)


def archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both archives of one run, labelled by layout."""
    tuples, key_values = run_archive_job(spark, tables_dir)
    return (_archived(spark, tuples).select(F.lit("tuple").alias("layout"), "batch_id", "line")
            .unionByName(_archived(spark, key_values).select(F.lit("key_value").alias("layout"), "batch_id", "line")))


def compact_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the capture in both layouts, merge the batch folders into one per day, and read the merged archive."""
    merged = []
    for layout, root in zip(("tuple", "key_value"), run_archive_job(spark, tables_dir)):
        target = new_work_dir(spark, "archive-days")
        merge_days(spark, root, target)
        merged.append(read_days(spark, root, target).select(F.lit(layout).alias("layout"), "day", "line"))
    return merged[0].unionByName(merged[1])


def line_alert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert lines from the captured events topic, one per line record and matching rule."""
    work = new_work_dir(spark, "line-alert-job")
    alerts = TopicSink("alerts", folder=f"{work}/alerts")
    handler = J.line_alert_handler(file_rules(spark, tables_dir), alerts, f"{work}/quarantine")
    run_bounded(replay(spark, tables_dir, "event_lines"), handler, f"{work}/checkpoint")
    return alerts.read(spark).select(*IDENTITY, "token_pos", "rule_id", F.col("value").alias("alert_line"))


def run_micro_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message handed to a batch handler, with the number of the batch that carried it."""
    work = new_work_dir(spark, "micro-batches")
    run_bounded(replay(spark, tables_dir), J.capture_handler(f"{work}/handed"), f"{work}/checkpoint")
    cols = ["key", "value", "topic", "partition", "offset", "timestamp", "batch_id"]
    return read_folder(spark, f"{work}/handed").select(*cols)


def skip_empty_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 30-second batch from the first to the last: distinct messages and whether the alert sink wrote."""
    counts = B.count_batch_records(I.messages(spark, tables_dir))
    first, last = counts.agg(F.min("batch_id"), F.max("batch_id")).first()
    span = (spark.range(0) if first is None else spark.range(first, last + 1)).toDF("batch_id")
    written = (run_alert_job(spark, tables_dir, last_per_batch=True).alerts.read(spark)
               .select("batch_id").distinct().withColumn("wrote", F.lit(1)))
    out = span.join(counts, "batch_id", "left").join(written, "batch_id", "left")
    return out.select("batch_id", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                      F.coalesce("wrote", F.lit(0)).cast("int").alias("wrote"))


def read_messages_replay(spark: SparkSession, tables_dir: str, topics=None) -> DataFrame:
    """Distinct messages of the named topics (all plant topics by default), columns unchanged."""
    df = read_messages(spark, topics or I.PLANT_TOPICS, path=table_path(tables_dir, "sensor_messages"),
                       stream=False)
    return df.dropDuplicates(IDENTITY).select(*MESSAGE_SCHEMA.fieldNames())


def replay_folder(spark: SparkSession, path: str, topics=None, files_per_batch: int | None = 1) -> DataFrame:
    """A folder of captured message files as a stream, ``files_per_batch`` files per micro-batch."""
    stream = read_messages(spark, topics or I.PLANT_TOPICS, path=path, stream=True,
                           max_files_per_trigger=files_per_batch)
    return first_deliveries(stream)


def _line_copies(parts: list[tuple[str, DataFrame]], label: str) -> DataFrame:
    """Rows ``(label, line, copies)``: how often each line occurs in each labelled output."""
    lines = None
    for name, df in parts:
        part = df.select(F.lit(name).alias(label), F.col("line"))
        lines = part if lines is None else lines.unionByName(part)
    return lines.groupBy(label, "line").agg(F.count(F.lit(1)).alias("copies"))


def alert_job_restart(spark: SparkSession, messages_path: str, rules_path: str, stop_epoch: int,
                      after_writes: bool = True, files_per_batch: int = 1) -> DataFrame:
    """The alert job stopped at batch ``stop_epoch`` and resumed from its checkpoint.

    Returns how often each line occurs in the events and alerts folders once the
    input is drained; with per-batch replaced output it equals one uninterrupted run.
    """
    work = new_work_dir(spark, "alert-restart")
    sinks = folder_sinks(work)
    handler = J.alert_handler(rule_loader(spark, path=rules_path), sinks)
    run_with_restart(lambda: replay_folder(spark, messages_path, files_per_batch=files_per_batch),
                     handler, f"{work}/checkpoint", stop_epoch, after_writes)
    return _line_copies([("events", sinks.events.read(spark).select(F.col("value").alias("line"))),
                         ("alerts", sinks.alerts.read(spark).select(F.col("value").alias("line")))], "sink")


def archive_job_restart(spark: SparkSession, messages_path: str, stop_epoch: int, after_writes: bool = True,
                        files_per_batch: int = 1) -> DataFrame:
    """The archive job stopped at batch ``stop_epoch`` and resumed; copies of each archived line per layout."""
    work = new_work_dir(spark, "archive-restart")
    tuples, key_values = f"{work}/tuples", f"{work}/key_values"
    run_with_restart(lambda: replay_folder(spark, messages_path, files_per_batch=files_per_batch),
                     J.archive_handler(tuples, key_values), f"{work}/checkpoint", stop_epoch, after_writes)
    return _line_copies([("tuple", AR.read_archive(spark, tuples)),
                         ("key_value", AR.read_archive(spark, key_values))], "layout")


def upsert_readings(spark: SparkSession, loads: list[DataFrame]) -> DataFrame:
    """Merge message loads, in the order given, into keyed readings and rejects tables.

    Returns the readings table after the last load: one row per message
    identity however the loads overlap or repeat.
    """
    from plantwatch.sinks.keyed_table import read_table
    work = new_work_dir(spark, "upsert-readings")
    readings, rejects = f"{work}/readings", f"{work}/rejects"
    for load in loads:
        J.merge_load(spark, load, readings, rejects)
    return read_table(spark, readings, J.LANDED_COLUMNS)


def replay_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the capture, rebuild messages from the tuple archive, and run them through the alert job."""
    tuples, _ = run_archive_job(spark, tables_dir)
    rebuilt = AR.messages_from_tuples(spark, tuples).persist()
    try:
        work = new_work_dir(spark, "archive-replay")
        sinks = folder_sinks(work)
        J.alert_handler(file_rules(spark, tables_dir), sinks)(rebuilt, 0)
    finally:
        rebuilt.unpersist()
    return _alert_rows(spark, sinks)
