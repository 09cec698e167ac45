"""Token files, packing, web archives and vector links: exact round trips and brute-force versions. All data is made up."""

import gzip
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st

from plantwatch.llm import archives, attention, packing, token_files, vectors
from plantwatch.llm.files import materialize
from plantwatch.llm.tokens import text_encoder, tokenizer_path

DOCS = [(5, "one two"), (3, None), (None, "no id"), (4, ""), (4, "same id"), (9, "long text, " * 4000), (1, "a  b\n\nc <|endoftext|>")]


def direct(text):
    tokenizer = text_encoder(tokenizer_path()).tokenizer
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["a", "b's", "ß,", "..!", " ", "  ", "\n", " ", "7", "<|endoftext|>", " the", "\x1c", "漢", "😀", "\t"])).map("".join))
def test_encoding_by_words_is_exact(text):
    assert np.frombuffer(next(text_encoder(tokenizer_path()).encode([text])), "<u4").tolist() == direct(text)


def test_token_files_round_trip(texts, tmp_path):
    files = materialize(token_files.write_documents(texts(DOCS), str(tmp_path / "files")), "files")
    got = sorted(token_files.read_documents(files).collect(), key=lambda r: r.start)
    wanted = sorted(DOCS, key=lambda d: (d[0] is not None, d[0] or 0, d[1] or ""))
    assert [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got] == [(i, direct(t) + [0]) for i, t in wanted]
    assert [r.start for r in got] == np.cumsum([0, *(len(r.ids) // 4 for r in got)])[:-1].tolist()
    path = max(files.collect(), key=lambda f: f.n_tokens).path
    assert [d for d, _, _ in token_files.read_token_file(path, {9})] == [9]
    raw = bytearray(open(path, "rb").read())
    raw[len(raw) // 3] ^= 255
    open(tmp_path / "damaged", "wb").write(raw)
    with pytest.raises(token_files.DamagedFile):
        list(token_files.read_token_file(str(tmp_path / "damaged")))
    assert token_files.write_documents(texts([]), str(tmp_path / "none")).count() == 0


def test_packing_places_every_token_once(texts):
    rows = packing.pack_documents(texts(DOCS * 5), capacity=64).collect()
    bins = {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append((r.offset, len(r.ids) // 4))
    for pieces in bins.values():
        pieces.sort()
        assert [o for o, _ in pieces] == np.cumsum([0, *(n for _, n in pieces)])[:-1].tolist() and sum(n for _, n in pieces) <= 64
    whole = b"".join(r.ids for r in sorted((r for r in rows if r.doc_id == 9), key=lambda r: (r.start, r.sequence_id)))
    assert len(whole) // 4 == 5 * (len(direct(DOCS[5][1])) + 1)
    assert sum(len(r.ids) // 4 for r in rows) == 5 * sum(len(direct(t)) + 1 for _, t in DOCS)


def test_fullest_open_bin_closes_first():
    bins = packing.BestFitBins(10, open_bins=2)
    assert [bins.place(n) for n in (6, 7, 8, 4, 3, 1)] == [(0, 0), (1, 0), (2, 0), (0, 6), (3, 0), (2, 8)]


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/\r\nx", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "WARC/1.0\r\n\r\n" * 9), (None, "u", "z"), (5, "u", "t")]
    table = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, payload int")
    files = materialize(archives.write_archives(archives.mark_revisits(table), str(tmp_path / "w")), "archives")
    got = archives.read_archives(files).collect()
    told = sorted(str((r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest)) for r in got)
    first = {"<p>é</p>": 1, "": 3}
    wanted = [(f"urn:page:{i or ''}", "revisit" if first.get(h or "", i) != i else "response", f"urn:page:{first[h or '']}" if first.get(h or "", i) != i else None,
               len((h or "").encode()), archives.digest((h or "").encode())) for i, _, h in pages]
    assert told == sorted(map(str, wanted))
    assert all(r.damage is None for r in got)
    listed = spark.createDataFrame([(f"{files.first().path}",)] * 3, "path string")
    assert archives.read_archives(listed).rdd.getNumPartitions() == 3


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_reader_recovers_after_damage(tmp_path, pack):
    records = [pack(archives.record(f"urn:page:{i}", "u", "2000-01-01T00:00:00Z", bytes([65 + i]) * 300)) for i in range(6)]
    records[1] = records[1][:len(records[1]) // 2]  # deliberately cut short
    records[3] = records[3][:-60] + b"#" + records[3][-59:]  # deliberately changed
    path = tmp_path / "a.warc"
    path.write_bytes(b"junk" + b"".join(records))
    with pa.OSFile(str(path)) as f:
        seen = list(archives.ArchiveReader(f))
    assert [h["warc-record-id"][-2] for _, _, h, _ in seen if isinstance(h, dict)] == ["0", "2", "4", "5"]
    assert sum(isinstance(h, str) for _, _, h, _ in seen) == 3
    assert [at for at, *_ in seen] == np.cumsum([0, *(n for _, n, _, _ in seen)])[:-1].tolist()


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_reader_takes_headers_of_any_length(tmp_path, pack):
    urls = ["data:text/html," + "x" * n for n in (10, 65_400, 70_000, 3_000_000)]
    path = tmp_path / "a.warc"
    path.write_bytes(b"".join(pack(archives.record(f"urn:page:{i}", u, "2000-01-01T00:00:00Z", b"page")) for i, u in enumerate(urls)))
    with pa.OSFile(str(path)) as f:
        assert [h["warc-target-uri"] for _, _, h, _ in archives.ArchiveReader(f)] == urls


def test_vector_links_match_all_pairs(spark):
    rng, rows = np.random.default_rng(1), []
    for size in (64, 10):
        centers = rng.normal(size=(40, size))
        for c in centers:
            rows += [(c + rng.normal(size=size) * rng.uniform(0, 0.4)).tolist() for _ in range(rng.integers(1, 9))]
    rows += [rows[0], rows[0], [0.0] * 64, None, [], [float("nan")] * 64, [None, *rows[0][1:]], [float("inf"), *rows[0][1:]]]
    ids = random.Random(1).sample(range(10_000), len(rows))
    got = {r.vec_id: r for r in vectors.linked_vectors(spark.createDataFrame(list(zip(ids, rows)), "vec_id long, embedding array<double>")).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in zip(ids[:-6], rows[:-6])}
    near = {i: {j for j, b in unit.items() if j != i and len(a) == len(b) and a @ b >= 0.95} for i, a in unit.items()} | {i: set() for i in ids[-6:]}
    name = dict(zip(ids, ids))
    while (new := {i: min([name[i], *(name[j] for j in near[i])]) for i in ids}) != name:
        name = new
    assert {i: (r.n_links, r.component_id) for i, r in got.items()} == {i: (len(near[i]), name[i]) for i in ids}


def test_attention_gradients():
    rng = np.random.default_rng(2)
    p = {k: rng.normal(0, 0.5, s) for k, s in {"tokens": (7, 4), "places": (attention.WINDOW, 4), "query": (4, 4), "key": (4, 4), "value": (4, 4),
                                               "out": (4, 4), "to_class": (4, 3), "bias": (3,)}.items()}
    ids, classes, counts = rng.integers(0, 7, (2, attention.WINDOW)), rng.integers(0, 3, (2, attention.WINDOW)), rng.random((2, attention.WINDOW)) < 0.7

    def loss():
        table = lambda x: np.concatenate([x @ p["query"] / 2, x @ p["key"], x @ p["value"] @ p["out"], x], 1)
        m = attention.AttentionModel(np.arange(3), np.zeros(3), table(p["tokens"]), table(p["places"]), p["to_class"], p["bias"])
        return -(m.log_probs(ids, classes) * counts).sum() / counts.sum()
    for name, grad in attention.gradients(p, ids, classes, counts).items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        p[name][at] += 1e-5
        up = loss()
        p[name][at] -= 2e-5
        assert (up - loss()) / 2e-5 == pytest.approx(grad[at], rel=1e-3)
        p[name][at] += 1e-5
