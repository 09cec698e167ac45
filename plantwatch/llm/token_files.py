"""Files of token ids in which each document is a zstandard frame of its own.

A file holds, one after the other: a frame per document with its ids as little-endian unsigned 32-bit integers; a
skippable frame with the documents' ids; and a skippable frame with the seek table of the public seekable zstandard
format, which gives each frame's packed size, plain size and checksum. A reader that wants a few documents reads the two
tables at the end and unpacks the frames of those documents only. Any zstandard tool can unpack a whole file.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from plantwatch.llm.files import in_batches
from plantwatch.llm.tokens import text_encoder, tokenizer_path
from plantwatch.stores import NewFile, open_store

SKIPPABLE_IDS, SKIPPABLE_SEEK, SEEK_FOOTER = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
NO_ID = -(1 << 63)  # how a missing document id is written
FILE_SCHEMA = "path string, part int, n_documents long, n_tokens long"
FILE_TYPES = pa.schema([("path", pa.string()), ("part", pa.int32()), ("n_documents", pa.int64()), ("n_tokens", pa.int64())])
DOCUMENT_SCHEMA = "doc_id long, start long, ids binary"


class DamagedFile(ValueError):
    pass


def checksum(plain: bytes) -> int:
    return xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF


class TokenFileWriter:
    def __init__(self, folder: str, name: str, level: int = 3):
        self.file, self.pack = NewFile(folder, name), zstandard.ZstdCompressor(level=level).compress
        self.doc_ids, self.entries, self.n_tokens = [], [], 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        packed = self.pack(ids)
        self.file.write(packed)
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)
        self.entries.append((len(packed), len(ids), checksum(ids)))
        self.n_tokens += len(ids) // 4

    def finish(self) -> str:
        names = np.array(self.doc_ids, "<i8").tobytes()
        self.file.write(struct.pack("<II", SKIPPABLE_IDS, len(names)) + names)
        entries = [*self.entries, (8 + len(names), 0, checksum(b""))]
        table = np.array(entries, ENTRY).tobytes() + struct.pack("<IBI", len(entries), 0x80, SEEK_FOOTER)
        self.file.write(struct.pack("<II", SKIPPABLE_SEEK, len(table)) + table)
        return self.file.finish()


def read_token_file(path: str, wanted: set[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """Yield (doc_id, tokens before it in the file, ids) of all documents, or unpack only the wanted ones.

    Raises DamagedFile if the tables or the checksum of a frame that is read do not fit.
    """
    store, inner = open_store(path)
    with store.open_input_file(inner) as f:
        size = f.size()
        n, flags, magic = struct.unpack("<IBI", f.read_at(9, size - 9)) if size >= 9 else (0, 0, 0)
        if magic != SEEK_FOOTER or flags != 0x80:
            raise DamagedFile(f"{path} has no seek table")
        entries = np.frombuffer(f.read_at(n * ENTRY.itemsize, size - 9 - n * ENTRY.itemsize), ENTRY)
        ends = np.cumsum(entries["packed"], dtype=np.int64)
        names = np.frombuffer(f.read_at(int(entries["packed"][-1]) - 8, int(ends[-1] - entries["packed"][-1]) + 8), "<i8")
        before = np.cumsum(entries["plain"], dtype=np.int64) // 4
        unpack = zstandard.ZstdDecompressor().decompress
        for doc_id, entry, end, tokens in zip(names.tolist(), entries[:-1], ends.tolist(), before.tolist()):
            if wanted is None or doc_id in wanted:
                length = int(entry["packed"])
                try:
                    ids = unpack(f.read_at(length, end - length), max_output_size=int(entry["plain"]))
                except zstandard.ZstdError as e:
                    raise DamagedFile(f"{path}: document {doc_id}: {e}") from e
                if checksum(ids) != entry["checksum"]:
                    raise DamagedFile(f"{path}: document {doc_id} has another checksum")
                yield None if doc_id == NO_ID else doc_id, tokens - len(ids) // 4, ids


def write_documents(documents: DataFrame, folder: str, end_id: int = 0, tokenizer: str | None = None) -> DataFrame:
    """Encode ``doc_id, text`` into token files in ascending doc_id order, one file per range of ids.

    Each document's ids end with ``end_id``; a missing or empty text is that id alone. Documents without an id come first,
    documents with equal ids stand in the order of their texts. Returns a row per file; ``part`` gives the order.
    Running the result writes the files, so materialize it before use.
    """
    path, end = tokenizer or tokenizer_path(), np.array([end_id], "<u4").tobytes()

    def write(batches):
        writer = None
        for batch in batches:
            if writer is None:
                part = TaskContext.get().partitionId()
                encoder, writer = text_encoder(path), TokenFileWriter(folder, f"tokens-{part:06d}.zst")
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist())):
                writer.add(doc_id, ids + end)
        if writer:
            row = {"path": writer.finish(), "part": part, "n_documents": len(writer.doc_ids), "n_tokens": writer.n_tokens}
            yield pa.RecordBatch.from_pylist([row], schema=FILE_TYPES)

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(write, FILE_SCHEMA)


def read_documents(files: DataFrame) -> DataFrame:
    """Read token files back: each document's ids and ``start``, the number of ids before it in all files.

    The list of files goes through the driver; it has a row per file, not per document.
    """
    spark, listed, start = files.sparkSession, [], 0
    for f in sorted(files.collect(), key=lambda f: f.part):
        listed.append((f.path, start))
        start += f.n_tokens

    def read(batches):
        for batch in batches:
            for path, start in zip(batch.path, batch.start):
                rows = ((doc_id, int(start) + before, ids) for doc_id, before, ids in read_token_file(path))
                for some in in_batches(rows, lambda r: len(r[2])):
                    doc_ids, starts, ids = zip(*some)
                    yield pd.DataFrame({"doc_id": pd.array(doc_ids, "Int64"), "start": starts, "ids": ids})

    todo = spark.createDataFrame(listed, "path string, start long").repartition(max(1, len(listed)), "path")
    return todo.mapInPandas(read, DOCUMENT_SCHEMA)
