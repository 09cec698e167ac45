"""Pairing readings with the rules of their point, and the twelve limit flags.

Comparisons are made between 32-bit floats. Spark orders NaN above every number
and equal to itself; here any comparison involving NaN is false, so both
operands are guarded.
"""

from pyspark.sql import Column, DataFrame, functions as F

from plantwatch.operators.joins import join_small
from plantwatch.schemas import IDENTITY, LIMITS, METRICS, THRESHOLD_COLUMNS

FLAG_ORDER = [f"{m}_{k}_flag" for m in METRICS for k in LIMITS]


def _num(c: Column) -> Column:
    return ~F.isnan(c)


def _ge(v: Column, t: Column) -> Column:
    return _num(v) & _num(t) & (v >= t)


def _le(v: Column, t: Column) -> Column:
    return _num(v) & _num(t) & (v <= t)


def _lt(v: Column, t: Column) -> Column:
    return _num(v) & _num(t) & (v < t)


def _gt(v: Column, t: Column) -> Column:
    return _num(v) & _num(t) & (v > t)


def _flag(cond: Column) -> Column:
    """1 or 0; a comparison with a null bound (absent threshold) gives 0."""
    return F.coalesce(cond, F.lit(False)).cast("int")


def alert_limit_flags(metrics=METRICS) -> dict[str, Column]:
    """``v >= alert_max`` and ``v <= alert_min`` per metric."""
    out = {}
    for m in metrics:
        v = F.col(m)
        out[f"{m}_alert_max_flag"] = _flag(_ge(v, F.col(f"{m}_alert_max")))
        out[f"{m}_alert_min_flag"] = _flag(_le(v, F.col(f"{m}_alert_min")))
    return out


def emergency_band_flags(metrics=METRICS) -> dict[str, Column]:
    """``emerg_max <= v < alert_max`` and ``alert_min < v <= emerg_min`` per metric.

    The band is closed at the emergency threshold and open at the alert limit, so it
    never fires together with the alert flag on the same side.
    """
    out = {}
    for m in metrics:
        v = F.col(m)
        out[f"{m}_emerg_max_flag"] = _flag(_ge(v, F.col(f"{m}_emerg_max")) & _lt(v, F.col(f"{m}_alert_max")))
        out[f"{m}_emerg_min_flag"] = _flag(_le(v, F.col(f"{m}_emerg_min")) & _gt(v, F.col(f"{m}_alert_min")))
    return out


def emergency_limit_flags(metrics=METRICS) -> dict[str, Column]:
    """``v >= emerg_max`` and ``v <= emerg_min`` per metric, regardless of the alert limits."""
    out = {}
    for m in metrics:
        v = F.col(m)
        out[f"{m}_emerg_max_flag"] = _flag(_ge(v, F.col(f"{m}_emerg_max")))
        out[f"{m}_emerg_min_flag"] = _flag(_le(v, F.col(f"{m}_emerg_min")))
    return out


def match_rules(metrics: DataFrame, rules: DataFrame, max_broadcast_rows: int | None = None,
                keys=None) -> DataFrame:
    """Inner one-to-many join of readings to the normalized rules of their point.

    ``metrics`` holds extract_metrics rows without a reason, identified by
    ``keys`` (the message identity by default); a ``timestamp`` or ``batch_id``
    column is carried along. ``rules`` holds normalized rules. Point ids must be
    equal exactly; a null id matches nothing. The rule side is broadcast when its
    row count is under the bound, so the readings are never shuffled; a larger
    table falls back to a shuffle join whose hot points adaptive execution splits.
    """
    keys = keys or IDENTITY
    carried = [c for c in ("timestamp", "batch_id") if c in metrics.columns]
    rule_side = rules.select("point_id", "rule_id", *THRESHOLD_COLUMNS).where(F.col("point_id").isNotNull())
    joined = join_small(metrics.select(*keys, *carried, "point_id", "end_date", *METRICS),
                        rule_side, "point_id", max_broadcast_rows)
    return joined.select(*keys, *carried, "point_id", "end_date", *METRICS, "rule_id", *THRESHOLD_COLUMNS)


def flag_pairs(pairs: DataFrame, emergency: str = "bands") -> DataFrame:
    """The twelve flags of each reading-rule pair.

    ``emergency="bands"`` uses the emergency bands inside the alert limits,
    ``"limits"`` the alternative rule set that compares with the emergency
    thresholds alone.
    """
    if emergency not in ("bands", "limits"):
        raise ValueError("emergency must be 'bands' or 'limits'")
    flags = alert_limit_flags()
    flags.update(emergency_band_flags() if emergency == "bands" else emergency_limit_flags())
    return pairs.withColumns({name: flags[name] for name in FLAG_ORDER})


def any_flag(prefixes=None) -> Column:
    """True when at least one flag (of the given kinds) is set."""
    names = [n for n in FLAG_ORDER if prefixes is None or any(p in n for p in prefixes)]
    out = F.lit(False)
    for n in names:
        out = out | (F.col(n) == F.lit(1))
    return out
