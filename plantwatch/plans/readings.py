"""Jobs on the raw sensor messages: decoding, flattening, rejects and log audits."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from plantwatch.operators import batches as B, messages as M, offsets as O, readings as R, stats as S
from plantwatch.plans import inputs as I
from plantwatch.schemas import IDENTITY, METRICS, READING_FIELDS


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message key and value as UTF-8 text."""
    return R.decode_messages(I.messages(spark, tables_dir))


def parse_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed readings flattened to their eight string leaves."""
    return I.readings(spark, tables_dir)


def parse_readings_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As parse_readings, also admitting JSON numbers as leaves, spelled as sent."""
    return I.readings(spark, tables_dir, lenient=True)


def split_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot be flattened, with the reason."""
    return R.rejects_of(I.classified(spark, tables_dir))


def format_event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event line published for each flattened reading."""
    return R.format_event_lines(I.readings(spark, tables_dir))


def extract_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Float metrics of each reading, marking those that are not numbers."""
    return R.extract_metrics(I.readings(spark, tables_dir))


def count_batch_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages per 30-second batch."""
    return B.count_batch_records(I.messages(spark, tables_dir))


def reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages per topic and reason."""
    return S.reject_counts(S.message_outcomes(I.classified(spark, tables_dir)))


def reject_rate_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of unusable messages per topic and hour."""
    return S.reject_rate_per_hour(S.message_outcomes(I.classified(spark, tables_dir)))


def dedupe_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per send, with its number of copies."""
    return M.dedupe_messages(I.messages(spark, tables_dir))


def out_of_order_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages sent earlier than a message before them in their partition."""
    return M.out_of_order_messages(I.messages(spark, tables_dir))


def captured_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured runs of offsets per partition, with the number of messages missing between them."""
    return O.captured_ranges(I.messages(spark, tables_dir))


def approx_points_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and estimated distinct points per topic and hour."""
    return S.approx_points_per_hour(I.readings(spark, tables_dir))


def sliding_rms_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMS mean and peak per point over one-hour windows sliding every ten minutes."""
    return S.sliding_rms_average(I.good_metrics(spark, tables_dir))


def point_metric_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate metric percentiles per point."""
    return S.point_metric_percentiles(I.good_metrics(spark, tables_dir))


def stale_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points without a valid reading in the last 24 hours of the data."""
    return S.stale_points(I.messages(spark, tables_dir), S.latest_reading_per_point(I.good_metrics(spark, tables_dir)))
