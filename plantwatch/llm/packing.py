"""Packing of tokenized documents into training sequences of a fixed length."""

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from plantwatch.llm.files import in_batches, returning_memory
from plantwatch.llm.tokens import text_encoder, tokenizer_path

GATHERED_ROWS = 1000  # documents whose pieces are sorted together
PIECE_SCHEMA = "doc_id long, piece int, start long, ids binary, sequence_id long, offset long"
PIECE_TYPES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("ids", pa.binary()),
                         ("sequence_id", pa.int64()), ("offset", pa.int64())])


class BestFitBins:
    """Best fit among a fixed number of open bins.

    Bit f of ``free`` is set while an open bin has f places left, so the fullest bin that still takes an item is one shift
    and one lowest-bit search away. When a new bin is needed and all are open, the fullest one closes.
    """

    def __init__(self, capacity: int, open_bins: int, first_bin: int = 0):
        self.capacity, self.open_bins, self.next_bin = capacity, open_bins, first_bin
        self.free, self.opened = 0, 0
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, free: int) -> int:
        found = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free &= ~(1 << free)
        self.opened -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The bin of an item of 1 to ``capacity`` tokens, and its offset there."""
        fitting = self.free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            chosen = self._take(free)
        else:
            if self.opened == self.open_bins:
                self._take((self.free & -self.free).bit_length() - 1)
            chosen, free, self.next_bin = self.next_bin, self.capacity, self.next_bin + 1
        left = free - length
        if left:
            self.by_free[left].append(chosen)
            self.free |= 1 << left
            self.opened += 1
        return chosen, self.capacity - free


def cut(ids: bytes, capacity: int) -> list[tuple[int, bytes]]:
    """Cut a document into (start, ids) pieces of ``capacity`` tokens, of which the first may be shorter."""
    n = len(ids) // 4
    starts = [0, *range(n % capacity or capacity, n, capacity)]
    return [(a, ids[4 * a:4 * b]) for a, b in zip(starts, [*starts[1:], n])]


def pack_documents(documents: DataFrame, capacity: int = 1024, end_id: int = 2, open_bins: int = 8192,
                   tokenizer: str | None = None) -> DataFrame:
    """Encode ``doc_id, text``, end each document with ``end_id`` and pack all of them into sequences.

    Returns a row per piece: its place in the document (``piece``, ``start``), its ids, and its place in a sequence
    (``sequence_id``, ``offset``). Only documents longer than a sequence are cut. A missing or empty text is the end id
    alone, and repeated documents are packed as often as they occur. Every partition packs its own sequences in one pass
    and sorts the pieces of 1000 documents at once; of these the longest pieces go first, which wastes least.
    """
    path, end = tokenizer or tokenizer_path(), np.array([end_id], "<u4").tobytes()

    @returning_memory
    def pack(batches):
        encoder = bins = None
        for batch in batches:
            if encoder is None:
                encoder, bins = text_encoder(path), BestFitBins(capacity, open_bins, TaskContext.get().partitionId() << 40)
            for first in range(0, batch.num_rows, GATHERED_ROWS):
                some = batch.slice(first, GATHERED_ROWS)
                pieces = [(doc_id, k, start, ids) for doc_id, text in zip(some["doc_id"].to_pylist(), encoder.encode(some["text"].to_pylist()))
                          for k, (start, ids) in enumerate(cut(text + end, capacity))]
                pieces.sort(key=lambda p: -len(p[3]))
                for rows in in_batches((p + bins.place(len(p[3]) // 4) for p in pieces), lambda p: len(p[3])):
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), PIECE_TYPES.types)], schema=PIECE_TYPES)

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(pack, PIECE_SCHEMA)
