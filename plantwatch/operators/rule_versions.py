"""Pairing readings with the rule versions in force at an instant."""

from pyspark.sql import DataFrame, functions as F

from plantwatch.operators.joins import join_small
from plantwatch.operators.rules import normalized_columns
from plantwatch.schemas import RULE_COLUMNS, THRESHOLD_COLUMNS


def version_arrays(history: DataFrame) -> DataFrame:
    """One row per rule and point with the rule's versions in order of time: point_id, rule_id, starts and versions.

    ``history`` holds rule_history rows. ``starts`` are microseconds. Missing thresholds read as zero; versions that never held and those
    without a point are left out.
    """
    held = history.where("idPom is not null and (valid_from is null or valid_to is null or valid_from < valid_to)")
    bounds = held.select(F.coalesce(F.unix_micros("valid_from"), F.lit(-1 << 63)).alias("start"),
                         F.coalesce(F.unix_micros("valid_to"), F.lit((1 << 63) - 1)).alias("end"), *RULE_COLUMNS)
    versions = F.array_sort(F.collect_list(F.struct("start", "end", *THRESHOLD_COLUMNS)))
    return bounds.select("start", "end", *normalized_columns()).groupBy("point_id", "rule_id").agg(versions.alias("versions")).select(
        "point_id", "rule_id", F.transform("versions", lambda v: v["start"]).alias("starts"), "versions")


def pair_in_force(readings: DataFrame, history: DataFrame, at: str, max_broadcast_rows: int | None = None) -> DataFrame:
    """Pair readings with the rules of their point as they stood at the instant in column ``at``.

    Each rule is one row of the join however often it was edited. The version is found by a binary search: going through the powers
    of two from the largest, a step forward is taken if the version it leads to had started by then.
    """
    rules = version_arrays(history).withColumn(
        "steps", F.expr("transform(sequence(length(bin(size(starts))) - 1, 0, -1), i -> shiftleft(1, i))"))
    found = join_small(readings.withColumn("_at", F.unix_micros(at)), rules, "point_id", max_broadcast_rows)
    started = "aggregate(steps, 0, (n, step) -> if(n + step <= size(starts) and get(starts, n + step - 1) <= _at, n + step, n))"
    version = found.withColumn("_version", F.expr(f"get(versions, {started} - 1)"))
    return version.where("_at < _version.end").select(*readings.columns, "rule_id", *(f"_version.{c}" for c in THRESHOLD_COLUMNS))
