"""The threshold table, read from the rule database over JDBC or from files."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from plantwatch.schemas import RULE_COLUMNS, RULE_SCHEMA


def read_rules(spark: SparkSession, url: str, table: str = "Alert", user: str | None = None,
               password: str | None = None, options: dict | None = None) -> DataFrame:
    """Typed rule rows from a database table; address, table and credentials are parameters.

    Spark's JDBC source pushes column pruning and literal filters into the query.
    Each action re-runs the query, so a loader built on this sees edits.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if user is not None:
        reader = reader.option("user", user)
    if password is not None:
        reader = reader.option("password", password)
    df = reader.options(**(options or {})).load()
    return conform_rules(df)


def conform_rules(df: DataFrame) -> DataFrame:
    """Rule rows in the fifteen typed columns, whatever the source's spelling of types."""
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in RULE_SCHEMA.fields])


def rule_loader(spark: SparkSession, *, url: str | None = None, table: str = "Alert", path: str | None = None,
                user: str | None = None, password: str | None = None, options: dict | None = None):
    """A function returning the rule table as it is now; call it once per batch, whose number it accepts.

    File-backed rules are listed again at each call, so a rewritten table is seen.
    """
    def load(epoch: int | None = None) -> DataFrame:
        if url is not None:
            return read_rules(spark, url, table, user, password, options)
        return conform_rules(spark.read.parquet(path)).select(*RULE_COLUMNS)
    return load
