"""Threshold rules: typed projection, point-in-time views from the change log, and audits."""

from pyspark.sql import Column, DataFrame, Window, functions as F

from plantwatch.schemas import LIMITS, METRICS, RULE_COLUMNS, RULE_PREFIX, RULE_SUFFIX

RULE_VALUE_COLUMNS = RULE_COLUMNS[1:]


def threshold_source(metric: str, kind: str) -> str:
    """Rule table column holding one threshold, e.g. ``TempAlertMax``."""
    return RULE_PREFIX[metric] + RULE_SUFFIX[kind]


def normalize_rules(rules: DataFrame, nulls: str = "zero") -> DataFrame:
    """Typed rule columns; a null threshold reads as 0.0 (``nulls="zero"``) or stays null (``"ignore"``).

    The cast to float comes last: coalescing with a double literal would widen the
    column and change comparisons such as ``0.7 >= 0.7f``.
    """
    return rules.select(*normalized_columns(nulls))


def normalized_columns(nulls: str = "zero") -> list[Column]:
    """Column expressions of normalize_rules over the rule table's columns."""
    if nulls not in ("zero", "ignore"):
        raise ValueError("nulls must be 'zero' or 'ignore'")
    zero = F.lit(0.0).cast("float")
    cols = [F.col("idAlert").cast("bigint").alias("rule_id"),
            F.col("idPom").alias("point_id"),
            F.col("dateAlert").alias("rule_date")]
    for m in METRICS:
        for k in LIMITS:
            c = F.col(threshold_source(m, k)).cast("float")
            cols.append((F.coalesce(c, zero) if nulls == "zero" else c).alias(f"{m}_{k}"))
    return cols


def distinct_edits(edits: DataFrame) -> DataFrame:
    """Rows equal in change_seq are repeated deliveries of one change."""
    return edits.dropDuplicates(["change_seq"])


def _edit_order() -> Column:
    return F.struct(F.col("change_ts"), F.col("change_seq"))


def rules_as_of(rules: DataFrame, edits: DataFrame, as_of=None) -> DataFrame:
    """The rule table as it stood at ``as_of`` (all edits when None).

    Per rule, the applying edit with the greatest (change_ts, change_seq) decides:
    a delete removes the rule, an insert or update sets all fifteen columns. The
    winner is found with a partial max aggregate, so a rule with many edits is
    combined map-side and never gathered into one task.
    """
    applying = distinct_edits(edits)
    if as_of is not None:
        applying = applying.where(F.col("change_ts") <= F.lit(as_of).cast("timestamp"))
    last = (applying.groupBy("idAlert")
            .agg(F.max(F.struct(_edit_order().alias("order"), F.col("op"),
                                *[F.col(c) for c in RULE_VALUE_COLUMNS])).alias("w")))
    edited = last.select("idAlert", "w.op", *[F.col(f"w.{c}").alias(c) for c in RULE_VALUE_COLUMNS])
    untouched = rules.select(*RULE_COLUMNS).join(edited.select("idAlert"), "idAlert", "left_anti")
    kept = edited.where(F.col("op") != F.lit("D")).select(*RULE_COLUMNS)
    return untouched.unionByName(kept)


def rule_history(rules: DataFrame, edits: DataFrame) -> DataFrame:
    """Every version of each rule with the interval [valid_from, valid_to) in which it held.

    The starting row is version 0 with an open start; each insert or update opens a
    version that the rule's next edit of any kind closes.
    """
    e = distinct_edits(edits).select("change_seq", "change_ts", "op", *RULE_COLUMNS)
    starting = rules.select(F.lit(0).cast("bigint").alias("change_seq"),
                            F.lit(None).cast("timestamp").alias("change_ts"),
                            F.lit(None).cast("string").alias("op"), *RULE_COLUMNS)
    w = Window.partitionBy("idAlert").orderBy(F.col("change_ts").asc_nulls_first(), "change_seq")
    versions = starting.unionByName(e).withColumn(
        "valid_to", F.lead("change_ts").over(w))
    versions = versions.where(F.col("op").isNull() | (F.col("op") != F.lit("D")))
    return versions.select(F.col("change_seq").alias("from_seq"),
                           F.col("change_ts").alias("valid_from"), "valid_to", "op", *RULE_COLUMNS)


def orphan_rule_edits(rules: DataFrame, edits: DataFrame) -> DataFrame:
    """Updates and deletes of a rule that did not exist just before them."""
    e = distinct_edits(edits).select("change_seq", "change_ts", "op", "idAlert")
    w = Window.partitionBy("idAlert").orderBy("change_ts", "change_seq")
    e = e.withColumn("prev_op", F.lag("op").over(w))
    known = rules.select("idAlert", F.lit(True).alias("in_table")).distinct()
    e = e.join(known, "idAlert", "left")
    existed = F.when(F.col("prev_op").isNotNull(), F.col("prev_op") != F.lit("D")) \
        .otherwise(F.coalesce(F.col("in_table"), F.lit(False)))
    return (e.where(F.col("op").isin("U", "D") & ~existed)
            .select("change_seq", "change_ts", "op", "idAlert"))


def duplicate_rules(rules: DataFrame) -> DataFrame:
    """Rules entered more than once under different ids, with the group's smallest id and size.

    Grouping treats null as equal to null and NaN as equal to NaN, which is the
    copy relation wanted here.
    """
    keys = ["idPom", "dateAlert"] + [threshold_source(m, k) for m in METRICS for k in LIMITS]
    groups = (rules.groupBy(*keys)
              .agg(F.min("idAlert").alias("group_first"), F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") >= 2))
    cond = [rules[k].eqNullSafe(groups[k]) for k in keys]
    return (rules.join(groups, cond, "inner")
            .select(rules["idAlert"], "group_first", "copies"))


def _nonempty(low: Column, high: Column) -> Column:
    """Whether some float lies in the band; NaN bounds make it empty."""
    ok = ~F.isnan(low) & ~F.isnan(high)
    return ok & (low < high)


def rule_quality_report(rules: DataFrame) -> DataFrame:
    """Per rule and metric: missing thresholds and emergency bands that can never fire.

    With nulls read as 0, ``emerg_max <= v < alert_max`` has a float solution exactly
    when ``emerg_max < alert_max`` (take v = emerg_max), and likewise for the lower band.
    """
    zero = F.lit(0.0).cast("float")
    per_metric = []
    for m in METRICS:
        raw = {k: F.col(threshold_source(m, k)) for k in LIMITS}
        val = {k: F.coalesce(raw[k], zero) for k in LIMITS}
        nulls = sum((raw[k].isNull().cast("int") for k in LIMITS), F.lit(0))
        per_metric.append(F.struct(
            F.lit(m).alias("metric"),
            nulls.cast("int").alias("nulls"),
            (~_nonempty(val["emerg_max"], val["alert_max"])).cast("int").alias("max_band_empty"),
            (~_nonempty(val["alert_min"], val["emerg_min"])).cast("int").alias("min_band_empty")))
    return (rules.select("idAlert", "idPom", F.explode(F.array(*per_metric)).alias("q"))
            .select("idAlert", "q.metric", "idPom", "q.nulls", "q.max_band_empty", "q.min_band_empty"))
