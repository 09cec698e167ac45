"""Online packing of tokenized documents into windows, of which only a fixed number is open at a time."""

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from plantwatch.llm.files import in_batches, materialize, returning_memory
from plantwatch.llm.tokens import lower_case_encoder, tokenizer_path

WORD_TOKENIZER = "word_bpe_49k.json"
MERGED_PARTITIONS = 4096  # partitions whose last windows one task merges: at most 32 MB of ids
PIECE_SCHEMA = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
PIECE_TYPES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                         ("sequence_id", pa.int64()), ("offset", pa.int64()), ("leftover", pa.int64())])

Piece = tuple[int | None, int, bytes, int]  # doc_id, start, ids, doc_tokens


class OpenWindows:
    """At most ``limit`` open windows of ``capacity`` tokens, kept in the order of their free space."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit, self.made = capacity, limit, 0
        self.open: list[tuple[int, int]] = []  # (free places, window)
        self.pieces: dict[int, list[Piece]] = {}

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[list[Piece]]:
        """Place a document and yield the windows that it fills.

        It goes whole into the fullest window that still takes it, else into a new one. If none may be opened, its first
        tokens fill up the fullest window, which is thereby done, and the rest is placed in the same way.
        """
        total = len(ids) // 4
        done = 0
        while done < total:
            at = bisect_left(self.open, (total - done, -1))
            if at < len(self.open):
                free, window = self.open.pop(at)
            elif len(self.open) < self.limit:
                free, window, self.made = self.capacity, self.made, self.made + 1
            else:
                free, window = self.open.pop(0)
            took = min(free, total - done)
            held = self.pieces.setdefault(window, [])
            held.append((doc_id, done, ids[4 * done:4 * (done + took)], total))
            if took < free:
                insort(self.open, (free - took, window))
            else:
                yield self.pieces.pop(window)
            done += took

    def rest(self) -> list[Piece]:
        """The pieces of all windows that are still open, fullest first."""
        return [p for _, window in self.open for p in self.pieces[window]]


def laid_out(pieces: list[Piece], sizes: list[int]) -> Iterator[list[Piece]]:
    """Lay pieces end to end into windows of the given sizes, cutting them at the borders."""
    left, rest = 0, iter(pieces)
    for size in sizes:
        window = []
        while size:
            if not left:
                doc_id, start, ids, total = next(rest)
                left = len(ids) // 4
            took, used = min(left, size), len(ids) // 4 - left
            window.append((doc_id, start + used, ids[4 * used:4 * (used + took)], total))
            left, size = left - took, size - took
        yield window


def powers_of_two(n: int) -> list[int]:
    """The different powers of two that add up to ``n``, largest first."""
    return [1 << b for b in reversed(range(n.bit_length())) if n >> b & 1]


def numbered(windows: Iterator[list[Piece]], first: int, leftover: int = -1) -> Iterator[tuple]:
    """Give each window a number and each piece its place in it."""
    for number, window in enumerate(windows, first):
        offset = 0
        for piece in window:
            yield *piece, number, offset, leftover
            offset += len(piece[2]) // 4


def pack_windows(documents: DataFrame, capacity: int = 2048, end_id: int = 1, open_windows: int = 256,
                 tokenizer: str | None = None) -> DataFrame:
    """Encode ``doc_id, text``, end each document with ``end_id`` and pack all of them without padding.

    Returns a row per piece: ``start`` in its document, its ids, the document's length ``doc_tokens``, and its place in a sequence
    (``sequence_id``, ``offset``). All sequences are full but for a few, whose lengths are powers of two. A missing or empty
    text is the end id alone, and repeated documents are packed as often as they occur.

    Every partition packs its documents in one pass. What its open windows hold at the end is merged into full ones, and the
    last piece of less than a window joins those of other partitions, 4096 to a task.
    """
    path, end = tokenizer or tokenizer_path(WORD_TOKENIZER), np.array([end_id], "<u4").tobytes()

    @returning_memory
    def pack(batches):
        windows, part, encoder = OpenWindows(capacity, open_windows), TaskContext.get().partitionId(), lower_case_encoder(path)

        def full():
            for batch in batches:
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist())):
                    yield from windows.add(doc_id, ids + end)

        def merged():
            rest = windows.rest()
            n = sum(len(p[2]) // 4 for p in rest)
            *done, last = [*laid_out(rest, [capacity] * (n // capacity) + [n % capacity])]
            yield from numbered(done, (part << 32) + (1 << 31))
            yield from numbered([last], -1, part)

        for source in (numbered(full(), part << 32), merged()):
            for rows in in_batches(source, lambda p: len(p[2]) + 100):
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), PIECE_TYPES.types)], schema=PIECE_TYPES)

    def merge(group: pa.Table) -> pa.Table:
        group = group.sort_by([("leftover", "ascending"), ("offset", "ascending")])
        pieces = [*zip(*(group[name].to_pylist() for name in PIECE_TYPES.names[:4]))]
        n = sum(len(p[2]) // 4 for p in pieces)
        first = -1 - (group["leftover"][0].as_py() // MERGED_PARTITIONS + 1 << 32)
        rows = numbered(laid_out(pieces, [capacity] * (n // capacity) + powers_of_two(n % capacity)), first)
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), PIECE_TYPES.types)], schema=PIECE_TYPES).drop(["leftover"])

    packed = materialize(documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(pack, PIECE_SCHEMA + ", leftover long"), "windows")
    last = packed.where("leftover >= 0").groupBy(F.expr(f"leftover div {MERGED_PARTITIONS}")).applyInArrow(merge, PIECE_SCHEMA)
    return packed.where("leftover < 0").drop("leftover").union(last)
