"""Near-duplicate documents by order-preserving minimum hashing.

A document is its shingles, runs of five words, each labelled with how often it occurred before. A sample takes the three
shingles with the least hash values and keeps them in text order. Documents that agree in samples are candidates, and an
alignment of their shingles decides. Two texts are near duplicates if the shingles that they share in the same order are at
least 0.8 of all their different shingles.

Very many texts may agree in a sample because they hold one long passage. Such a group is first compared with its most typical
text; texts that this leaves apart are grouped anew by their rarest shingles, of which near duplicates must share one.
"""

from bisect import bisect_left
from functools import lru_cache
from hashlib import blake2b
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from plantwatch.llm.files import materialize, returning_memory
from plantwatch.llm.graph import components
from plantwatch.llm.words import chunks, mix, shingle_hashes, word_hashes

SHINGLE_WORDS, SIMILARITY = 5, 0.8
SAMPLES, TAKEN = 16, 3
SMALL_GROUP = 64
OVERLAP = SIMILARITY / (1 + SIMILARITY)  # least shared part of the shingles of two near duplicates, counted in both
COUNTER_BITS, COUNTER_PARTS = 18, 32
MULTIPLIERS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)
COUNT_SCHEMA = "part int, counts binary"
SKETCH_SCHEMA = "doc_id long, fingerprint binary, n int, samples array<long>"


def labelled_shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The shingles of a text in order, made different from each other by counting repeats."""
    shingles = shingle_hashes(words, size)
    order = np.argsort(shingles, kind="stable")
    ordered, place = shingles[order], np.arange(len(shingles))
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(ordered)]
    repeats = place - np.maximum.accumulate(np.where(first, place, 0)) if len(place) else place
    out = np.empty_like(shingles)
    out[order] = mix(ordered + repeats.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return out


def samples(shingles: np.ndarray) -> np.ndarray:
    """One hash per sample of the shingles with least values under its hash function, in text order."""
    values = shingles[None, :] * MULTIPLIERS[:, None]
    if len(shingles) > TAKEN:
        chosen = shingles[np.sort(np.argpartition(values, TAKEN - 1, axis=1)[:, :TAKEN], axis=1)]
    else:
        chosen = np.repeat(shingles[None, :], SAMPLES, axis=0)
    out = np.arange(SAMPLES, dtype=np.uint64)
    for column in chosen.T:
        out = mix(out * np.uint64(3) + column)
    return out


def alignment(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles shared in the same order, as a share of all different shingles of two texts; 0 if it is below ``least``.

    To reach ``least`` only so many shingles may be missing on either side, so no shared one can stand further apart in the
    two texts than that: the search keeps to this band.
    """
    total = len(a) + len(b)
    need = ceil(least / (1 + least) * total - 1e-9)
    if not total or min(len(a), len(b)) < need:
        return 0.0
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= total - 2 * need
    i, j = i[near], j[near]
    if len(i) < need:
        return 0.0
    ends: list[int] = []  # least last place of a rising run, by its length
    for place in j[np.argsort(i)].tolist():
        k = bisect_left(ends, place)
        ends[k:k + 1] = [place]
    return len(ends) / (total - len(ends)) if len(ends) >= need else 0.0


def sketch(documents: DataFrame) -> DataFrame:
    """Fingerprint of the words, number of shingles and samples of each document that has an id and words."""
    @returning_memory
    def build(batches):
        for batch in batches:
            ids, texts = batch.doc_id.tolist(), batch.text.fillna("").tolist()
            for first, last in chunks(texts, 2 << 20):
                words, bounds = word_hashes(texts[first:last])
                rows = []
                for doc_id, a, b in zip(ids[first:last], bounds.tolist(), bounds[1:].tolist()):
                    if b > a:
                        own = labelled_shingles(words[a:b])
                        rows.append((doc_id, blake2b(words[a:b].tobytes(), digest_size=16).digest(), len(own), samples(own).view(np.int64)))
                yield pd.DataFrame(rows, columns=["doc_id", "fingerprint", "n", "samples"])

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").where("doc_id is not null").mapInPandas(build, SKETCH_SCHEMA)


def alike(a: str, b: str) -> Column:
    """Whether two structs of ``n, samples`` are of similar length and agree in two samples or more."""
    return F.expr(f"least({a}.n, {b}.n) >= {SIMILARITY} * greatest({a}.n, {b}.n) and "
                  f"size(array_intersect({a}.samples, {b}.samples)) >= least(2, size(array_distinct({a}.samples)))")


def in_order(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("least(a.doc_id, b.doc_id) a", "greatest(a.doc_id, b.doc_id) b").distinct()


def candidates(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) of different texts that agree in two samples or more and are of similar length, and the crowded groups.

    Texts with a sample in common form a group. In a group of up to 64, all pairs are looked at. In a larger, crowded one, each
    text is paired with the group's most typical one: that whose samples are shared most. The rows of crowded groups are
    ``sample`` and the struct ``a`` of doc_id, n, samples and shared.
    """
    grouped = texts.select("doc_id", F.explode("samples").alias("sample"))
    sizes = materialize(grouped.groupBy("sample").agg(F.count("*").alias("size")).where("size > 1"), "sample-sizes")
    members = materialize(grouped.join(sizes, "sample"), "sample-members")
    known = materialize(members.groupBy("doc_id").agg(F.sum("size").alias("shared")).join(
        texts.select("doc_id", "n", "samples"), "doc_id"), "sample-texts")
    rows = materialize(members.join(known, "doc_id").select("sample", "size", F.struct("doc_id", "n", "samples", "shared").alias("a")), "sample-rows")
    small, crowded = rows.where(F.col("size") <= SMALL_GROUP), rows.where(F.col("size") > SMALL_GROUP).select("sample", "a")
    pairs = [small.join(small.select("sample", F.col("a").alias("b")), "sample").where((F.col("a.doc_id") < F.col("b.doc_id")) & alike("a", "b")),
             crowded.join(typical(crowded, "sample"), "sample").where((F.col("a.doc_id") != F.col("b.doc_id")) & alike("a", "b"))]
    return in_order(pairs[0].select("a", "b").union(pairs[1].select("a", "b"))), crowded


def typical(groups: DataFrame, key: str) -> DataFrame:
    """The most typical text ``b`` of each group of texts ``a``."""
    return materialize(groups.groupBy(key).agg(F.max_by("a", F.struct("a.shared", -F.col("a.doc_id"))).alias("b")), "typical-texts")


def rarest_shingles(texts: DataFrame) -> DataFrame:
    """The number of shingles of each text and its rarest ones, the rarest first: ``doc_id, n, shingles``.

    All texts put shingles in one order, by counts that some shingles may share. Two near duplicates then have one in common
    among as many of their first as may be missing, plus one.
    """
    shift = np.uint64(64 - COUNTER_BITS)

    def shingles(batches):
        for batch in batches:
            ids, all_texts = batch.doc_id.tolist(), batch.text.fillna("").tolist()
            for first, last in chunks(all_texts, 2 << 20):
                words, bounds = word_hashes(all_texts[first:last])
                yield [(i, labelled_shingles(words[a:b])) for i, a, b in zip(ids[first:last], bounds.tolist(), bounds[1:].tolist()) if b > a]

    @returning_memory
    def count(batches):
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for some in shingles(batches):
            for _, own in some:
                different, n = np.unique(own >> shift, return_counts=True)
                total[different.astype(np.int64)] += n
        yield pd.DataFrame({"part": range(COUNTER_PARTS), "counts": [part.tobytes() for part in np.split(total, COUNTER_PARTS)]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros((1 << COUNTER_BITS) // COUNTER_PARTS, np.int64)
        for counts in rows.counts:
            total += np.frombuffer(counts, np.int64)
        return pd.DataFrame({"part": rows.part.iloc[:1], "counts": [total.tobytes()]})

    # A task hands over its counters in a few packed rows, not in a row for each: there may be many tasks.
    found = texts.mapInPandas(count, COUNT_SCHEMA).groupBy("part").applyInPandas(add, COUNT_SCHEMA).orderBy("part").collect()
    counts = np.frombuffer(b"".join(row.counts for row in found), np.int64)

    @returning_memory
    def choose(batches):
        for some in shingles(batches):
            rarest = [own[np.lexsort((own, counts[(own >> shift).astype(np.int64)]))[:len(own) - ceil(SIMILARITY * len(own) - 1e-9) + 1]]
                      for _, own in some]
            yield pd.DataFrame({"doc_id": [i for i, _ in some], "n": [len(own) for _, own in some], "shingles": [r.view(np.int64) for r in rarest]})

    return texts.mapInPandas(choose, "doc_id long, n int, shingles array<long>")


def merged_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """The classes ``doc_id, class_id`` after joining those that new links connect; only these links are looked at."""
    side = lambda end: classes.select(F.col("doc_id").alias(end), F.col("class_id").alias(f"class_{end}"))
    between = links.join(side("a"), "a").join(side("b"), "b").where("class_a <> class_b").selectExpr("class_a a", "class_b b")
    found = components(between).select(F.col("node").alias("class_id"), "component")
    return materialize(classes.join(found, "class_id", "left").select("doc_id", F.coalesce("component", "class_id").alias("class_id")), "text-classes")


def split_groups(rows: DataFrame, key: str) -> DataFrame:
    """The groups whose texts are in several classes, with their ``size`` and the class ``main`` of most of their texts."""
    return materialize(rows.groupBy(key, "class_id").agg(F.count("*").alias("k")).groupBy(key).agg(
        F.sum("k").alias("size"), F.max_by("class_id", "k").alias("main"), F.count("*").alias("classes")).where("classes > 1").drop("classes"), "split-groups")


def link_crowded(classes: DataFrame, crowded: DataFrame, documents: DataFrame) -> DataFrame:
    """Join the classes of near duplicates in crowded groups that comparing with typical texts leaves apart.

    The passage that crowds a group is frequent, so the rarest shingles of its texts lie outside of it. Where these are shared by
    many too, texts are first compared with a typical one again; then all pairs still apart are looked at. Classes are joined to
    whole texts, before these are split into one row per sample or shingle.
    """
    texts = crowded.groupBy("a.doc_id").agg(F.first("a").alias("a"), F.collect_set("sample").alias("crowds"))
    placed = materialize(texts.join(classes, "doc_id"), "crowded-texts")
    samples_of = placed.select("doc_id", "class_id", F.explode("crowds").alias("sample"))
    apart = materialize(placed.select("doc_id", "a").join(
        samples_of.join(split_groups(samples_of, "sample"), "sample", "left_semi"), "doc_id", "left_semi"), "texts-apart")
    if apart.isEmpty():
        return classes
    rarest = materialize(rarest_shingles(materialize(
        documents.select(F.col("doc_id").cast("long"), "text").join(apart, "doc_id", "left_semi"), "apart-documents")), "rarest-shingles")

    def grouped(classes):
        rows = rarest.join(classes, "doc_id").select("doc_id", "n", "class_id", F.posexplode("shingles").alias("place", "shingle"))
        return materialize(rows.join(split_groups(rows, "shingle"), "shingle"), "shingle-groups")

    def compared(classes, pairs):
        return merged_classes(classes, materialize(aligned(materialize(pairs, "candidates"), documents), "links"))

    rows = grouped(classes)
    large = rows.where(F.col("size") > SMALL_GROUP).join(apart, "doc_id").select("shingle", "a")
    if not large.isEmpty():
        classes = compared(classes, in_order(large.join(typical(large, "shingle"), "shingle").where((F.col("a.doc_id") != F.col("b.doc_id")) & alike("a", "b"))))
        rows = grouped(classes)
    # Of two texts, the shorter one can miss fewer shingles. One of them is outside the group's main class.
    short = rows.where(F.col("place") <= F.col("n") * (1 - 2 * OVERLAP) + 1e-6)
    outside = F.col("class_id") != F.col("main")
    near = F.expr(f"""x.class_id <> y.class_id and x.n <= y.n and x.n >= {SIMILARITY} * y.n
                      and least(x.n - x.place, y.n - y.place) >= {OVERLAP} * (x.n + y.n) - 1e-6""")
    pairs = [x.alias("x").join(y.alias("y"), "shingle").where(near).selectExpr("x.doc_id x", "y.doc_id y")
             for x, y in ((short.where(outside), rows), (short.where(~outside), rows.where(outside)))]
    side = lambda name, to: apart.select(F.col("doc_id").alias(name), F.col("a").alias(to))
    found = materialize(pairs[0].union(pairs[1]).distinct(), "pairs-apart")
    return compared(classes, in_order(found.join(side("x", "a"), "x").join(side("y", "b"), "y").where(alike("a", "b"))))


def aligned(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Keep the pairs (a, b) whose texts align, with their ``similarity``."""
    wanted = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "paired-ids")
    texts = materialize(documents.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id", "left_semi"), "paired-texts")

    @returning_memory
    def align(batches):
        shingles = lru_cache(64)(lambda text: labelled_shingles(word_hashes([text])[0]))
        for batch in batches:
            found = [alignment(shingles(x), shingles(y)) for x, y in zip(batch.text_a, batch.text_b)]
            yield batch[["a", "b"]].assign(similarity=found)[np.array(found, float) > 0]

    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInPandas(
        align, "a long, b long, similarity double")


def classes(documents: DataFrame) -> DataFrame:
    """The duplicate class of each document with an id and words: doc_id, class_id (the smallest id in it).

    Texts with the same words, of which there may be very many, count as one from the start. Classes are the connected
    components of the links. Documents without an id or without words are in no class and get no row; repeated ids are one
    document.
    """
    sketches = materialize(sketch(documents), "sketches")
    texts = materialize(sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("samples").alias("samples")), "texts")
    pairs, crowded = candidates(texts)
    links = materialize(aligned(materialize(pairs, "candidates"), documents), "links")
    found = link_crowded(merged_classes(texts.selectExpr("doc_id", "doc_id class_id"), links), crowded, documents)
    named = materialize(texts.select("fingerprint", "doc_id").join(found, "doc_id").select("fingerprint", "class_id"), "fingerprint-classes")
    return sketches.select("fingerprint", "doc_id").join(named, "fingerprint").select("doc_id", "class_id")


def drop_duplicates(documents: DataFrame) -> DataFrame:
    """Keep the document with the smallest id of each class, and all documents that are in none."""
    extra = materialize(classes(documents).where("doc_id <> class_id").select("doc_id"), "duplicates")
    return documents.join(extra, "doc_id", "left_anti").select(documents.columns)
