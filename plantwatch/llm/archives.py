"""Web archives in WARC/1.0: writing pages, and reading archives back even where they are damaged."""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from plantwatch.llm.files import in_batches, materialize
from plantwatch.stores import NewFile, open_store

FILE_SCHEMA = "path string, n_records long, n_bytes long"
RECORD_SCHEMA = ("path string, position long, n_bytes long, damage string, record_type string, record_id string, url string, "
                 "refers_to string, payload_bytes long, payload_digest string, payload binary")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
GZIP, VERSION, BREAK = b"\x1f\x8b\x08", b"WARC/1.", b"\r\n\r\n"
NEXT_RECORD = re.compile(re.escape(GZIP) + b"|" + re.escape(VERSION))
READ_BYTES, HEADER_BYTES = 1 << 20, 1 << 16


class Damaged(ValueError):
    pass


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def one_line(value) -> str:
    return re.sub(r"[\r\n]+", " ", str(value)).strip()


def record(record_id: str, url: str | None, date: str, payload: bytes, refers_to: str | None = None) -> bytes:
    """One record: the page as an HTTP response or, with ``refers_to``, only its headers and a pointer to an equal page."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to else http + payload
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
              "WARC-Target-URI": one_line(url) if url else record_id, "Content-Type": "application/http; msgtype=response",
              "WARC-Payload-Digest": f"sha1:{digest(payload)}", "WARC-Block-Digest": f"sha1:{digest(block)}"}
    if refers_to:
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    lines = ["WARC/1.0", *(f"{k}: {v}" for k, v in fields.items()), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + BREAK + block + BREAK


@dataclass
class ArchiveReader:
    """Reads the records of one archive, plain or with a gzip member for each record, in a single pass.

    Each record is checked: its version line, length, end mark and block digest and, in a gzip member, the member's own
    checksum. After a failed check the reader searches for the next gzip member or version line that starts a sound record
    and goes on there; the bytes between are reported as a gap, so nothing is lost unseen.
    """

    file: object  # of pyarrow, opened for random access
    max_record: int = 1 << 30

    def __iter__(self) -> Iterator[tuple[int, int, dict[str, str] | str, bytes]]:
        """Yield (position, bytes, headers, block) for a record and (position, bytes, reason, b"") for a gap."""
        size, at, gap, reason = self.file.size(), 0, None, ""
        while at < size:
            try:
                headers, block, end = self._record(at)
            except Damaged as e:
                if gap is None:
                    gap, reason = at, str(e)
                at = self._next_start(at + 1, size)
                continue
            if gap is not None:
                yield gap, at - gap, reason, b""
                gap = None
            yield at, end - at, headers, block
            at = end
        if gap is not None:
            yield gap, size - gap, reason, b""

    def _next_start(self, at: int, size: int) -> int:
        while at < size:
            found = NEXT_RECORD.search(self.file.read_at(READ_BYTES, at))
            if found:
                return at + found.start()
            at += READ_BYTES - len(VERSION)
        return size

    def _record(self, at: int) -> tuple[dict[str, str], bytes, int]:
        start = self.file.read_at(HEADER_BYTES, at)
        if start.startswith(GZIP):
            data, end = self._member(at)
            headers, block, used = self._parse(data, lambda n, skip: data[skip:skip + n])
            if used != len(data):
                raise Damaged("a gzip member holds more than one record")
            return headers, block, end
        headers, block, used = self._parse(self._header(start, at), lambda n, skip: self.file.read_at(n, at + skip))
        return headers, block, at + used

    def _header(self, start: bytes, at: int) -> bytes:
        """Read on from the start of a plain record until its header ends."""
        data, seen = bytearray(start), 0
        while data.startswith(VERSION) and data.find(BREAK, seen) < 0 and len(data) <= self.max_record:
            more = self.file.read_at(READ_BYTES, at + len(data))
            if not more:
                break
            seen = len(data) - len(BREAK) + 1
            data += more
        return bytes(data)

    def _member(self, at: int) -> tuple[bytes, int]:
        unpack, parts, size = zlib.decompressobj(31), [], 0
        while not unpack.eof:
            raw = self.file.read_at(READ_BYTES // 8, at)
            if not raw:
                raise Damaged("a gzip member is cut short")
            try:
                parts.append(unpack.decompress(raw))
            except zlib.error as e:
                raise Damaged(f"a gzip member is damaged: {e}") from e
            at += len(raw)
            size += len(parts[-1])
            if size > self.max_record:
                raise Damaged("a record is longer than allowed")
        return b"".join(parts), at - len(unpack.unused_data)

    def _parse(self, start: bytes, read) -> tuple[dict[str, str], bytes, int]:
        if not start.startswith(VERSION):
            raise Damaged("no version line")
        if (ends := start.find(BREAK)) < 0:
            raise Damaged("the header has no end")
        head = start[:ends]
        lines = head.decode("utf-8", "replace").split("\r\n")[1:]
        headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        length = headers.get("content-length", "")
        if not re.fullmatch(r"[0-9]{1,18}", length) or int(length) > self.max_record:
            raise Damaged("no usable Content-Length")
        first, n = len(head) + 4, int(length)
        body = read(n + 4, first)
        if len(body) < n + 4 or body[n:] != BREAK:
            raise Damaged("the record does not end where its length says")
        block = body[:n]
        if (told := headers.get("warc-block-digest", "")).startswith("sha1:") and told != f"sha1:{digest(block)}":
            raise Damaged("the block has another digest")
        return headers, block, first + n + 4


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to`` to ``page_id, url, html``: the smallest id among equal pages of at least ``least_bytes``, if another.

    A missing page counts as an empty one. One page may hold a third of all rows: only digests are grouped, and the join
    back reads two written tables, so that Spark can split a hot digest.
    """
    sized = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    repeated = (sized.where(F.octet_length("html") >= least_bytes).groupBy("digest")
                .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").select("digest", "first_id"))
    return sized.join(materialize(repeated, "repeated-pages"), "digest", "left").select(
        "page_id", "url", "html", F.when(F.col("page_id") != F.col("first_id"), F.col("first_id")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", max_bytes: int = 256 << 20) -> DataFrame:
    """Write ``page_id, url, html, refers_to`` as gzipped WARC files, a member for each record; returns a row per file.

    Running the result writes the files, so materialize it before use.
    """
    name = lambda page_id: f"urn:page:{int(page_id)}" if pd.notna(page_id) else "urn:page:"

    def write(batches):
        part, out, n, k = TaskContext.get().partitionId(), None, 0, 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(batch.page_id, batch.url, batch.html, batch.refers_to):
                if out is None:
                    out, n, k = NewFile(folder, f"pages-{part:06d}-{k:04d}.warc.gz"), 0, k + 1
                data = record(name(page_id), url, date, html.encode(), name(refers_to) if pd.notna(refers_to) else None)
                out.write(gzip.compress(data, 5, mtime=0))
                n += 1
                if out.size >= max_bytes:
                    yield pd.DataFrame({"path": [out.finish()], "n_records": [n], "n_bytes": [out.size]})
                    out = None
        if out:
            yield pd.DataFrame({"path": [out.finish()], "n_records": [n], "n_bytes": [out.size]})

    return pages.select("page_id", "url", "html", "refers_to").mapInPandas(write, FILE_SCHEMA)


def read_archives(files: DataFrame) -> DataFrame:
    """Read the archives at ``path``: a row per record, and a row with ``damage`` for each gap that could not be read.

    For a revisit, the size and digest of the payload are those that its headers give for the full page, and the payload is
    null.
    """
    inside = lambda value: value.strip("<>") if value else None

    def rows(path: str):
        store, inner = open_store(path)
        with store.open_input_file(inner) as f:
            for at, size, headers, block in ArchiveReader(f):
                if isinstance(headers, str):
                    yield path, at, size, headers, *[None] * 7
                    continue
                http, _, payload = block.partition(BREAK)
                kind = headers.get("warc-type")
                told = re.search(rb"(?im)^content-length: *([0-9]+)", http)
                whole = kind != "revisit"
                yield (path, at, size, None, kind, inside(headers.get("warc-record-id")), headers.get("warc-target-uri"),
                       inside(headers.get("warc-refers-to")), len(payload) if whole else int(told[1]) if told else None,
                       digest(payload) if whole else headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                       payload if whole else None)

    def read(batches):
        for batch in batches:
            for path in batch.path:
                for some in in_batches(rows(path), lambda r: len(r[-1] or b"") + 500):
                    out = pd.DataFrame(some, columns=[c.split()[0] for c in RECORD_SCHEMA.split(", ")])
                    yield out.astype({"payload_bytes": "Int64"})

    n_files = max(1, files.count())  # named, so that Spark doesn't put the short list of files into one task
    return files.select("path").repartition(n_files, "path").mapInPandas(read, RECORD_SCHEMA)
