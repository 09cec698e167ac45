"""Dropping repeated deliveries from a message stream, with state that stays small.

A log hands out offsets in order, so what has been seen of it is nearly always one unbroken range. The state therefore keeps
disjoint ranges of offsets instead of single ones, grouped by topic, partition and a block of offsets. A log without gaps takes one
range per block, and a copy is still told after weeks and restarts.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from plantwatch.schemas import MESSAGE_SCHEMA

OFFSETS_PER_BLOCK = 1 << 16
RANGES = "firsts array<bigint>, lasts array<bigint>"
STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class OffsetRanges:
    """A set of offsets as sorted ranges that neither overlap nor touch; both ends belong to a range."""

    def __init__(self, firsts=(), lasts=()):
        self.firsts, self.lasts = np.array(firsts, np.int64), np.array(lasts, np.int64)

    def add(self, offsets: np.ndarray) -> np.ndarray:
        """Add offsets and mark those that were not in the set, each only at its first place."""
        new = np.zeros(len(offsets), bool)
        new[np.unique(offsets, return_index=True)[1]] = True
        if len(self.firsts):
            at = np.searchsorted(self.firsts, offsets, "right") - 1
            new &= (at < 0) | (offsets > self.lasts[at])
        if new.any():
            firsts = np.concatenate([self.firsts, offsets[new]])
            order = np.argsort(firsts)
            firsts, lasts = firsts[order], np.concatenate([self.lasts, offsets[new]])[order]
            parted = firsts[1:] > lasts[:-1] + 1
            self.firsts, self.lasts = firsts[np.append(True, parted)], lasts[np.append(parted, True)]
        return new


class FirstDeliveries(StatefulProcessor):
    """Hands over each offset's first delivery, for one topic, partition and block of offsets."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", RANGES)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        ranges = OffsetRanges(*(self.seen.get() or ()))
        for batch in rows:
            new = ranges.add(batch["offset"].to_numpy())
            if new.any():
                yield batch.loc[new, MESSAGE_SCHEMA.fieldNames()]
        self.seen.update((ranges.firsts.tolist(), ranges.lasts.tolist()))

    def close(self) -> None:
        pass


def first_deliveries(stream: DataFrame, offsets_per_block: int = OFFSETS_PER_BLOCK) -> DataFrame:
    """Keep the first delivery of each topic, partition and offset of a stream in the message layout.

    Needs the RocksDB state store, which it sets for queries that the session starts from now on.
    """
    stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STORE)
    # Times travel as numbers, which the session's time zone can't change.
    sent = stream.select(*MESSAGE_SCHEMA.fieldNames()).withColumn("timestamp", F.unix_micros("timestamp"))
    blocks = sent.withColumn("offset_block", F.floor(F.col("offset") / offsets_per_block)).groupBy("topic", "partition", "offset_block")
    kept = blocks.transformWithStateInPandas(FirstDeliveries(), sent.schema, "Append", "None")
    return kept.withColumn("timestamp", F.timestamp_micros("timestamp"))
