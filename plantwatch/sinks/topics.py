"""Publishing records to a message topic.

Production writes Kafka with the producer settings the plant's brokers expect.
Without brokers, a topic is a folder table, one partition per micro-batch,
which makes file output idempotent per batch and lets a job's output be read
back and checked.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from plantwatch.sinks.folders import read_folder, write_epoch

# Producer settings of the alert and event topics: acknowledged by all replicas,
# three retries, no compression.
PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.retries": "3", "kafka.compression.type": "none"}


class TopicSink:
    """One output topic. Records carry ``value`` and optionally ``key``; other columns are kept in folders."""

    def __init__(self, topic: str, *, brokers: str | None = None, folder: str | None = None,
                 producer_options: dict | None = None):
        if (brokers is None) == (folder is None):
            raise ValueError("give exactly one of brokers or folder")
        self.topic, self.brokers, self.folder = topic, brokers, folder
        self.producer_options = {**PRODUCER_OPTIONS, **(producer_options or {})}

    def kafka_options(self) -> dict:
        return {"kafka.bootstrap.servers": self.brokers, "topic": self.topic, **self.producer_options}

    def write(self, records: DataFrame, epoch: int) -> None:
        """Publish one batch. Kafka delivery is at least once; folder output is replaced on replay."""
        if self.brokers is not None:
            cols = [F.col("value").cast("string")]
            cols.append(F.col("key").cast("string") if "key" in records.columns
                        else F.lit(None).cast("string").alias("key"))
            records.select(*cols).write.format("kafka").options(**self.kafka_options()).save()
        else:
            if "key" not in records.columns:
                records = records.withColumn("key", F.lit(None).cast("string"))
            write_epoch(records, self.folder, epoch)

    def read(self, spark: SparkSession) -> DataFrame:
        """What was published, for folder topics."""
        if self.folder is None:
            raise ValueError("only folder topics can be read back here")
        return read_folder(spark, self.folder)
