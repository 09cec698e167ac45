"""The streaming jobs: alerting, landing and archiving, as micro-batch handlers.

Each job is a handler of ``(batch, epoch)`` built from the same DataFrame
operators the bounded queries use, so a live run, a bounded replay of a capture
and a one-shot backfill give the same rows. Handlers skip empty batches before
touching rules or sinks, persist the parsed batch once for all of its outputs,
and write file output keyed by the batch number, which makes a retried batch
replace its own output.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from plantwatch.functions.text import batch_start
from plantwatch.operators import alerts as A, lines as L, packed as P, readings as R
from plantwatch.operators import rules as RU, thresholds as TH
from plantwatch.operators.rule_versions import pair_in_force
from plantwatch.schemas import IDENTITY, METRICS, READING_FIELDS
from plantwatch.sinks import archives as AR
from plantwatch.sinks.folders import write_epoch
from plantwatch.sinks.topics import TopicSink
from plantwatch.sources.messages import read_messages
from plantwatch.streaming.dashboards import TABLES, update_dashboards
from plantwatch.streaming.pinned_rules import PinnedRules
from plantwatch.streaming.runner import ALERT_INTERVAL, skip_empty, start_batches
from plantwatch.streaming.seen_offsets import first_deliveries

# Columns of the landed readings table.
LANDED_COLUMNS = IDENTITY + ["timestamp", "status", "end_date", "point_id", "task_id", "factor", *METRICS]

RuleLoader = Callable[[int], DataFrame]  # the rules of a batch, by its number


@dataclass
class AlertSinks:
    """Where the alert job writes: events and alerts topics, the quarantine folder, and the dashboard tables if wanted."""
    events: TopicSink
    alerts: TopicSink
    quarantine: str
    dashboards: str | None = None


def classify_batch(batch: DataFrame, packed: bool = False) -> DataFrame:
    """Distinct messages of a batch with reason and reading leaves; packed values are unpacked first.

    Only rejects keep their payload: jobs hold these rows in memory, and a reading's payload would be most of its size.
    """
    classified = P.classify_packed(P.decompress_payloads(batch)) if packed else R.classify_messages(R.distinct_messages(batch))
    return classified.withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload")))


def quarantine_rows(classified: DataFrame, readings_with_metrics: DataFrame) -> DataFrame:
    """Rejected messages and readings with a metric that is not a number, each with its reason."""
    rejects = classified.where(F.col("reason").isNotNull()).select(*IDENTITY, "timestamp", "reason", "payload")
    bad = (readings_with_metrics.where(F.col("reason").isNotNull())
           .select(*IDENTITY, "timestamp", "reason", F.concat_ws(",", *READING_FIELDS).alias("payload")))
    return rejects.unionByName(bad)


def alert_records(flagged: DataFrame) -> DataFrame:
    """Alert topic records: the line as value, identity and rule kept beside it."""
    return A.format_alert_lines(flagged).select(*IDENTITY, "rule_id", F.col("alert_line").alias("value"))


def rule_pairs(readings: DataFrame, rules: DataFrame, rules_at: str = "now") -> DataFrame:
    """Readings with numeric metrics, paired with the rules of their point.

    With ``rules_at="now"`` these are all ``rules``. Otherwise ``rules`` holds rule_history rows, of which those count that were in force when
    the reading was ``"sent"`` or when its 30-second batch ended (``"batch_end"``).
    """
    if rules_at == "now":
        return TH.match_rules(readings, RU.normalize_rules(rules))
    if rules_at == "sent":
        return pair_in_force(readings, rules, "timestamp")
    if rules_at != "batch_end":
        raise ValueError("rules_at must be 'now', 'sent' or 'batch_end'")
    ended = A.with_batch_id(readings).withColumn("_ended", batch_start(F.col("batch_id") + 1))
    return pair_in_force(ended, rules, "_ended").drop("_ended")


def alert_handler(load_rules: RuleLoader, sinks: AlertSinks, *, emergency: str = "bands", packed: bool = False,
                  last_per_batch: bool = False, batch_by: str = "sent", rules_at: str = "now"):
    """The alert job's handler.

    Per batch: quarantine rejects, publish the event line of every parsed
    reading, load the rules as they are now, pair readings having numeric
    metrics with the rules of their point, and publish one alert line per pair.
    With ``last_per_batch`` only one message per batch goes out, the
    concatenated alert lines of the batch's last record (empty when it has
    none); batches are arrival batches (``batch_by="arrival"``, the batch
    number) or 30-second groups of sending time (``"sent"``). ``rules_at`` is passed to rule_pairs.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        messages = batch.select(*IDENTITY, "timestamp", "value", "key")
        classified = classify_batch(messages, packed).persist(StorageLevel.MEMORY_AND_DISK)
        held = [classified]
        try:
            readings = classified.where(F.col("reason").isNull()).select(*R.READING_COLUMNS)
            metrics = R.with_metrics(readings)
            write_epoch(quarantine_rows(classified, metrics), sinks.quarantine, epoch)
            events = R.format_event_lines(readings).select(*IDENTITY, F.col("event_line").alias("value"))
            sinks.events.write(events, epoch)
            rules = load_rules(epoch).persist(StorageLevel.MEMORY_AND_DISK)
            held.append(rules)
            good = metrics.where(F.col("reason").isNull())
            if batch_by == "arrival":
                good = good.withColumn("batch_id", F.lit(int(epoch)).cast("bigint"))
            flagged = TH.flag_pairs(rule_pairs(good, rules, rules_at), emergency)
            if sinks.dashboards:
                flagged = flagged.persist(StorageLevel.MEMORY_AND_DISK)
                held.append(flagged)
                update_dashboards(good, flagged, sinks.dashboards, epoch)
            if not last_per_batch:
                sinks.alerts.write(alert_records(flagged), epoch)
                return
            ids = classified.select(*IDENTITY, "timestamp")
            ids = (ids.withColumn("batch_id", F.lit(int(epoch)).cast("bigint")) if batch_by == "arrival"
                   else A.with_batch_id(ids))
            per_record = A.concat_rule_alerts(A.format_alert_lines(flagged))
            message = A.last_alert_per_batch(ids, lambda records: per_record.join(records, IDENTITY, "left_semi"))
            sinks.alerts.write(message.select("batch_id", *IDENTITY, F.col("alert_message").alias("value")), epoch)
        finally:
            for df in held:
                df.unpersist()
    return skip_empty(handle)


def start_alert_job(spark: SparkSession, topics, load_rules: Callable[[], DataFrame], sinks: AlertSinks, checkpoint: str, *,
                    brokers: str | None = None, path: str | None = None, files_per_batch: int | None = None,
                    starting_offsets: str = "latest", interval: str = ALERT_INTERVAL, bounded: bool = False,
                    **mode) -> StreamingQuery:
    """Start the alert job on live topics (``brokers``) or on a capture of them (``path``).

    It runs until stopped, one batch per ``interval``, or with ``bounded`` until the input is drained. ``load_rules`` is
    called once per batch, so rule edits apply from the next batch on; a batch that runs again after a stop keeps the rules it had. ``mode``
    is passed to alert_handler.
    """
    stream = read_messages(spark, topics, brokers=brokers, path=path, starting_offsets=starting_offsets,
                           max_files_per_trigger=files_per_batch)
    return start_batches(first_deliveries(stream), alert_handler(PinnedRules(spark, load_rules, f"{checkpoint}/rules"), sinks, **mode),
                         checkpoint,
                         interval=interval, bounded=bounded)


def landed_rows(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed readings and rejects of classified messages; each message is in exactly one of them."""
    readings = classified.where(F.col("reason").isNull()).select(*R.READING_COLUMNS)
    metrics = R.with_metrics(readings)
    return (metrics.where(F.col("reason").isNull()).select(*LANDED_COLUMNS),
            quarantine_rows(classified, metrics))


def landing_handler(readings_folder: str, rejects_folder: str, packed: bool = False):
    """Land each batch as typed readings and rejects; every distinct message lands in exactly one."""
    def handle(batch: DataFrame, epoch: int) -> None:
        classified = classify_batch(batch.select(*IDENTITY, "timestamp", "value", "key"), packed)
        classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            readings, rejects = landed_rows(classified)
            write_epoch(readings, readings_folder, epoch)
            write_epoch(rejects, rejects_folder, epoch)
        finally:
            classified.unpersist()
    return skip_empty(handle)


def merge_load(spark: SparkSession, load: DataFrame, readings_root: str, rejects_root: str,
               packed: bool = False) -> None:
    """Merge one load of messages into the keyed readings and rejects tables."""
    from plantwatch.sinks.keyed_table import upsert
    classified = classify_batch(load.select(*IDENTITY, "timestamp", "value", "key"), packed)
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        readings, rejects = landed_rows(classified)
        upsert(spark, readings_root, readings)
        upsert(spark, rejects_root, rejects)
    finally:
        classified.unpersist()


def archive_handler(tuples_root: str, key_values_root: str, codec: str | None = None,
                    key_values_folder=AR.utc_folder):
    """Write each batch in both text layouts from one read of it.

    Every message of a batch is written, so repeated deliveries must have been dropped from the stream (first_deliveries).
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        AR.write_archive(AR.archive_lines(batch, "tuple"), tuples_root, epoch, codec)
        AR.write_archive(AR.archive_lines(batch, "key_value", key_values_folder), key_values_root, epoch, codec)
    return skip_empty(handle)


def line_alert_handler(load_rules: RuleLoader, alerts: TopicSink, quarantine: str):
    """Alert from event lines: tokens with enough fields and numeric metrics, paired with the rules of their point."""
    def handle(batch: DataFrame, epoch: int) -> None:
        records = L.line_records(L.split_fields(L.tokenize_lines(batch))).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_epoch(records.where(F.col("reason").isNotNull()).select(*L.TOKEN_KEYS, "reason", "token"),
                        quarantine, epoch)
            good = records.where(F.col("reason").isNull()).select(*L.TOKEN_KEYS, "point_id", "end_date", *METRICS)
            rules = RU.normalize_rules(load_rules(epoch))
            pairs = TH.match_rules(good, rules, keys=L.TOKEN_KEYS)
            flagged = TH.flag_pairs(pairs)
            keys = L.TOKEN_KEYS + ["rule_id"]
            out = A.format_alert_lines(flagged, keys).select(*keys, F.col("alert_line").alias("value"))
            alerts.write(out, epoch)
        finally:
            records.unpersist()
    return skip_empty(handle)


def pair_handler(load_rules: RuleLoader, folder: str, rules_at: str = "now"):
    """Keep every reading with numeric metrics together with each rule of its point, thresholds included."""
    def handle(batch: DataFrame, epoch: int) -> None:
        readings = R.with_metrics(R.parse_readings(batch)).where(F.col("reason").isNull())
        write_epoch(rule_pairs(A.with_batch_id(readings), load_rules(epoch), rules_at), folder, epoch)
    return skip_empty(handle)


def dashboard_handler(load_rules: RuleLoader, folder: str, tables: Iterable[str] = TABLES):
    """Keep dashboard tables alone, without publishing anything."""
    def handle(batch: DataFrame, epoch: int) -> None:
        readings = R.with_metrics(R.parse_readings(batch)).where(F.col("reason").isNull()).persist(StorageLevel.MEMORY_AND_DISK)
        flagged = TH.flag_pairs(rule_pairs(readings, load_rules(epoch))).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            update_dashboards(readings, flagged, folder, epoch, tables)
        finally:
            flagged.unpersist()
            readings.unpersist()
    return skip_empty(handle)


def capture_handler(folder: str):
    """Keep every row handed over, with the number of the batch that carried it."""
    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch.withColumn("batch_id", F.lit(int(epoch)).cast("bigint")), folder, epoch)
    return handle


def read_topic(spark: SparkSession, sink: TopicSink, columns: list[str]) -> DataFrame:
    return sink.read(spark).select(*columns)
