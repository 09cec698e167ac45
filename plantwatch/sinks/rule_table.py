"""The threshold table kept as a folder table and updated from the change log.

Rewritten whole at each update: the table has one row per measurement point's
rule, so it stays small next to the readings however long the plant runs.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from plantwatch.operators.rules import rules_as_of
from plantwatch.schemas import RULE_COLUMNS
from plantwatch.session import checkpoint_root


def merge_edits_in_place(spark: SparkSession, table: str, edits: DataFrame) -> None:
    """Apply ``edits`` to the rule table at ``table`` and write the result over it.

    Each rule takes the values of its latest edit (greatest change_ts, then
    change_seq) and deleted rules are removed, so merging the same edits again,
    or in runs split at any change_ts, leaves the same table. The merged rows are
    checkpointed to the shared checkpoint folder first: a table cannot be
    overwritten while its own rows are being read.
    """
    checkpoint_root(spark)
    merged = rules_as_of(spark.read.parquet(table), edits).select(*RULE_COLUMNS).checkpoint()
    merged.write.mode("overwrite").parquet(table)


# Bookkeeping kept beside each rule in the streamed table: the change that set
# it, and whether that change was a delete. A deleted rule stays as a marker so
# that an older edit arriving later cannot bring it back.
APPLIED_COLUMNS = ["applied_ts", "applied_seq", "deleted"]


def starting_state(rules: DataFrame) -> DataFrame:
    """The rule table as the first version of the streamed table: nothing applied yet."""
    return rules.select(*RULE_COLUMNS, F.lit(None).cast("timestamp").alias("applied_ts"),
                        F.lit(None).cast("bigint").alias("applied_seq"), F.lit(False).alias("deleted"))


def apply_edit_batch(state: DataFrame, edits: DataFrame) -> DataFrame:
    """The next version of the streamed table after one batch of edits.

    Per rule, the batch's latest edit (greatest change_ts, then change_seq; found
    by a partial max, so a rule with many edits is combined map-side) replaces
    the stored row only if it is newer than the change that set that row.
    Repeated or older edits therefore change nothing, whatever batch they come in.
    """
    values = [c for c in RULE_COLUMNS if c != "idAlert"]
    latest = (edits.groupBy("idAlert")
              .agg(F.max(F.struct(F.col("change_ts"), F.col("change_seq"), F.col("op"),
                                  *[F.col(c) for c in values])).alias("e")))
    s, b = state.alias("s"), latest.alias("b")
    joined = s.join(b, F.col("s.idAlert") == F.col("b.idAlert"), "full_outer")
    bts, bseq = F.col("b.e.change_ts"), F.col("b.e.change_seq")
    sts, sseq = F.col("s.applied_ts"), F.col("s.applied_seq")
    never_applied = F.col("s.idAlert").isNull() | (sts.isNull() & sseq.isNull())
    later = F.coalesce((bts > sts) | ((bts == sts) & (bseq > sseq)), F.lit(False))
    newer = F.col("b.idAlert").isNotNull() & (never_applied | later)
    out = [F.coalesce(F.col("s.idAlert"), F.col("b.idAlert")).alias("idAlert")]
    out += [F.when(newer, F.col(f"b.e.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in values]
    out += [F.when(newer, bts).otherwise(sts).alias("applied_ts"),
            F.when(newer, bseq).otherwise(sseq).alias("applied_seq"),
            F.when(newer, F.col("b.e.op") == F.lit("D")).otherwise(F.col("s.deleted")).alias("deleted")]
    return joined.select(*out)


def version_path(root: str, epoch: int) -> str:
    return f"{root.rstrip('/')}/epoch={int(epoch)}"


def start_table(rules: DataFrame, root: str) -> None:
    """Write the starting version (number -1) of a streamed rule table, unless one exists."""
    starting_state(rules).write.mode("ignore").parquet(version_path(root, -1))


def previous_version(spark: SparkSession, root: str, epoch: int) -> DataFrame:
    """The newest version written before batch ``epoch``."""
    versions = spark.read.parquet(root).where(F.col("epoch") < F.lit(int(epoch)))
    last = versions.agg(F.max("epoch")).first()[0]
    last = -1 if last is None else last  # no version has rows yet, and the starting one is as good as any
    return spark.read.parquet(version_path(root, last))


def rule_edit_handler(root: str):
    """Micro-batch handler: merge the batch's edits into the newest version, writing version ``epoch``.

    A replayed batch reads the same previous version and overwrites its own, so
    a restart neither loses an edit nor applies one twice or out of order.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        nxt = apply_edit_batch(previous_version(spark, root, epoch), batch)
        nxt.write.mode("overwrite").parquet(version_path(root, epoch))
    return handle


def current_rules(spark: SparkSession, root: str) -> DataFrame:
    """The rules present in the newest version of a streamed rule table."""
    last = spark.read.parquet(root).agg(F.max("epoch")).first()[0]
    return (spark.read.parquet(version_path(root, last))
            .where(~F.col("deleted")).select(*RULE_COLUMNS))
