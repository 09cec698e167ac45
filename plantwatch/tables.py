"""Access to captured tables kept as Parquet in one folder, one file or folder per table."""

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one captured table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_glob(tables_dir: str, name: str) -> str:
    """A path that Spark's file stream source accepts for a table stored as one file.

    The file source wants a directory or a glob; a glob whose last character is a
    class matches exactly the table's file or folder.
    """
    path = table_path(tables_dir, name)
    return f"{path[:-1]}[{path[-1]}]"
