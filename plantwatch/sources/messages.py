"""Message topics as DataFrames in the Kafka source's layout, streamed or bounded.

Production reads Kafka. Captured topics stored as Parquet files in the same
layout can be replayed through the same code, as a stream or at once.
"""

import re

from pyspark.sql import DataFrame, SparkSession, functions as F

from plantwatch.schemas import MESSAGE_SCHEMA


def parse_topics(topics) -> list[str]:
    """Topic names from a list or from one string separated by spaces or commas.

    Repeated names count once and empty names are ignored; order of first
    appearance is kept.
    """
    if isinstance(topics, str):
        names = re.split(r"[ ,]+", topics)
    else:
        names = [n for t in topics for n in re.split(r"[ ,]+", t)]
    return list(dict.fromkeys(n for n in names if n))


def kafka_options(brokers: str, topics, starting_offsets: str = "latest", extra: dict | None = None) -> dict:
    """Options of Spark's Kafka source for the named topics."""
    opts = {"kafka.bootstrap.servers": brokers,
            "subscribe": ",".join(parse_topics(topics)),
            "startingOffsets": starting_offsets}
    opts.update(extra or {})
    return opts


def read_messages(spark: SparkSession, topics, *, brokers: str | None = None, path: str | None = None,
                  stream: bool = True, starting_offsets: str = "latest",
                  max_files_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """Messages of the named topics in the message layout.

    With ``brokers`` the topics are subscribed in Kafka from ``starting_offsets``
    (``earliest`` or ``latest``). With ``path`` a capture in the same layout is
    replayed; a stream takes ``max_files_per_trigger`` files per batch. The topic
    filter is pushed into the Parquet scan.
    """
    names = parse_topics(topics)
    if brokers is not None:
        reader = spark.readStream if stream else spark.read
        opts = kafka_options(brokers, names, starting_offsets, options)
        if not stream:
            opts.setdefault("endingOffsets", "latest")
            if starting_offsets == "latest":
                opts["startingOffsets"] = "earliest"
        return reader.format("kafka").options(**opts).load().select(*MESSAGE_SCHEMA.fieldNames())
    if path is None:
        raise ValueError("either brokers or path is required")
    if stream:
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        df = reader.options(**(options or {})).parquet(path)
    else:
        df = spark.read.options(**(options or {})).parquet(path)
    return df.where(F.col("topic").isin(*names)).select(*MESSAGE_SCHEMA.fieldNames())
