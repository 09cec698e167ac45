"""Scoring of texts by two language models: word counts of the whole corpus, and a self-attention model over subwords.

Word counts never meet in one place. Words are hashed into buckets; every task sends each bucket one packed list of its
words, already counted, and frequent words, whose number is bounded, are handed to all tasks beforehand. So neither a common
word nor a large corpus fills a task.
"""

import base64
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from plantwatch.llm.attention import AttentionModel, Vocabulary, count_neighbours, random_signs, train
from plantwatch.llm.files import materialize, returning_memory
from plantwatch.llm.tokens import tokenizer_path
from plantwatch.llm.words import NON_SPACE, chunks, word_hashes

RANKS = "byte_bpe_50k.tiktoken"
END_ID, VOCABULARY = 50256, 50257
# How this vocabulary's tokenizer cuts a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_WORD = np.uint64(0)  # stands for the end of a text among hashed words
SHARD_TEXTS = 8192  # texts that one task learns from at a time
ROUNDS = 3  # how often the tasks' models are averaged
PARTS = 256  # in which long rows of numbers are added up
FREQUENT_SHARE = 1 << 20  # a word is frequent from this part of all words on, so there are at most as many
BUCKET_TEXTS = 4096

NO_ID = np.iinfo(np.int64).min

# Lists of numbers travel as packed bytes of these types.
KINDS = {"words": np.uint64, "counts": np.int64, "place": np.int32, "doc_id": np.int64, "held_out": np.bool_, "n_tokens": np.int64,
         "n_known": np.int64, "log_sum": np.float64, "score": np.float64}
COUNT_SCHEMA = "bucket int, total long, words binary, counts binary"
PACK_SCHEMA = ("pack long, bucket int, place binary, words binary, doc_id binary, held_out binary, n_tokens binary, n_known binary, "
               "log_sum binary, score binary")
REPLY_SCHEMA = "pack long, place binary, n_known binary, log_sum binary"
SUM_SCHEMA = "part int, numbers binary"
SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, log_sum double, score double"


def table(rows: list[dict], schema: str) -> pd.DataFrame:
    """Rows whose lists of numbers are packed; a missing list is empty."""
    packed = lambda row, name: np.ascontiguousarray(row.get(name, ()), KINDS[name]).tobytes()
    names = [c.split() for c in schema.split(", ")]
    return pd.DataFrame({name: [packed(r, name) if kind == "binary" else r[name] for r in rows] for name, kind in names})


def unpacked(row, *names: str) -> list[np.ndarray]:
    return [np.frombuffer(getattr(row, name), KINDS[name]) for name in names]


@lru_cache(1)
def subword_encoding(path: str):
    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}
    return tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def subwords(text: str | None, path: str) -> np.ndarray:
    """The ids of a text between two end marks."""
    own = subword_encoding(path).encode_to_numpy(text) if text else []
    return np.concatenate([[END_ID], own, [END_ID]]).astype(np.uint16)


def with_subwords(documents: DataFrame, path: str) -> DataFrame:
    """Documents with the ids of their whole texts as ``ids``, two bytes each."""
    def encode(batches):
        for batch in batches:
            ids = [subwords(t, path).tobytes() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], [*batch.schema.names, "ids"])

    return documents.mapInArrow(encode, documents.withColumn("ids", F.lit(b"")).schema)


def added_up(rows: DataFrame) -> np.ndarray:
    """The sum of long rows of numbers, each of them given in parts as ``part, numbers``."""
    def add(some: pd.DataFrame) -> pd.DataFrame:
        total = 0.0
        for numbers in sorted(some.numbers):  # always in this order, so that rounding is the same in every run
            total = total + np.frombuffer(numbers, np.float32).astype(float)
        return pd.DataFrame({"part": some.part.iloc[:1], "numbers": [total.tobytes()]})

    found = rows.groupBy("part").applyInPandas(add, SUM_SCHEMA).toPandas().sort_values("part")
    return np.concatenate([np.frombuffer(n) for n in found.numbers] or [np.empty(0)])


def in_parts(numbers: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"part": range(PARTS), "numbers": [p.tobytes() for p in np.array_split(numbers.astype(np.float32), PARTS)]})


def learn_vocabulary(texts: DataFrame) -> Vocabulary:
    """Count the subwords and their neighbours in all texts, and group them."""
    @returning_memory
    def count(batches):
        signs, total = random_signs(VOCABULARY), None
        for batch in batches:
            for first, last in chunks(batch.ids.tolist(), 8 << 20):
                found = count_neighbours(np.frombuffer(b"".join(batch.ids.iloc[first:last]), np.uint16), VOCABULARY, signs)
                total = found if total is None else total + found
        if total is not None:
            yield in_parts(total)

    total = added_up(texts.select("ids").mapInPandas(count, SUM_SCHEMA))
    return Vocabulary.of(total.reshape(-1, VOCABULARY) if len(total) else np.zeros((1, VOCABULARY)))


def learn_attention(texts: DataFrame, n: int) -> AttentionModel:
    """Train the attention model on every window of the texts ``doc_id, ids``, of which there are ``n`` at most.

    Texts are dealt into shards. The first one gives a model to start from. Then tasks improve copies of it, each on a shard of its
    own, and the next round starts from their average, until every shard has had its turn.
    """
    known, shards = learn_vocabulary(texts), max(1, -(-n // SHARD_TEXTS))
    dealt = texts.select(F.pmod(F.xxhash64("doc_id", "ids"), F.lit(shards)).alias("shard"), "ids")

    def improved(flat: np.ndarray, some: DataFrame, **how) -> np.ndarray:
        def learn(rows: pd.DataFrame) -> pd.DataFrame:
            own = train(flat, known, [np.frombuffer(ids, np.uint16) for ids in sorted(rows.ids)], **how)
            return in_parts(np.append(own, 1))

        total = added_up(some.groupBy("shard").applyInPandas(learn, SUM_SCHEMA))
        return (total[:-1] / total[-1]).astype(np.float32) if len(total) else flat

    flat = improved(known.untrained(), dealt.where("shard = 0"), rate=0.02, batch=128, least_steps=400)
    for k in range(min(ROUNDS, shards - 1)):
        flat = improved(flat, dealt.where(f"shard > 0 and shard % {ROUNDS} = {(k + 1) % ROUNDS}"), rate=0.01, batch=1024)
    return known.model(flat)


def counted_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words of each text and its end, and the text each belongs to."""
    words, bounds = word_hashes(texts, NON_SPACE)
    place = np.repeat(np.arange(len(texts)), np.diff(bounds))
    return np.concatenate([words, np.full(len(texts), END_WORD)]), np.concatenate([place, np.arange(len(texts))])


def by_bucket(words: np.ndarray, buckets: int):
    """Yield (bucket, positions) of the words, by the top bits of their hashes."""
    bucket = (words >> np.uint64(40)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    return ((k, order[a:b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a)


def summed(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    different, at = np.unique(words, return_inverse=True)
    return different, np.bincount(at, counts, len(different)).astype(np.int64)


def count_words(texts: DataFrame, buckets: int) -> DataFrame:
    """Counts of all words of ``text`` and of text ends: a row per bucket with its sorted word hashes and their counts."""
    def count(batches):
        for batch in batches:
            words, counts = np.unique(counted_words(batch.text.tolist())[0], return_counts=True)
            yield table([{"bucket": k, "total": 0, "words": words[at], "counts": counts[at]} for k, at in by_bucket(words, buckets)], COUNT_SCHEMA)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        words, counts = (np.concatenate(x) for x in zip(*(unpacked(r, "words", "counts") for r in rows.itertuples())))
        words, counts = summed(words, counts)
        return table([{"bucket": rows.bucket.iloc[0], "total": counts.sum(), "words": words, "counts": counts}], COUNT_SCHEMA)

    return texts.select("text").mapInPandas(count, COUNT_SCHEMA).groupBy("bucket").applyInPandas(merge, COUNT_SCHEMA)


@dataclass
class WordCounts:
    """Counts by bucket, their totals, and the frequent words."""

    table: DataFrame
    buckets: int
    total: int
    different: int
    words: np.ndarray
    log_counts: np.ndarray

    @staticmethod
    def learn(texts: DataFrame, buckets: int) -> "WordCounts":
        counted = materialize(count_words(texts, buckets), "word-counts")
        total, different = counted.agg(F.sum("total"), F.sum(F.octet_length("words")) / 8).first()
        least = max(2, (total or 0) / FREQUENT_SHARE)

        def frequent(batches):
            for rows in batches:
                for row in rows.itertuples():
                    words, counts = unpacked(row, "words", "counts")
                    yield pd.DataFrame({"w": words[counts >= least].view(np.int64), "n": counts[counts >= least]})

        found = counted.mapInPandas(frequent, "w long, n long").toPandas()
        words = found.w.to_numpy(np.int64).view(np.uint64)
        order = np.argsort(words)
        return WordCounts(counted, buckets, int(total or 0), int(different or 0), words[order], np.log10(found.n.to_numpy(float)[order] + 1))


def lookup(words: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word its position among sorted known ones, and whether it is there."""
    if not len(known):
        return np.zeros(len(words), int), np.zeros(len(words), bool)
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return at, known[at] == words


def score_packs(documents: DataFrame, counts: WordCounts, model: AttentionModel) -> DataFrame:
    """Score texts by the attention model and by frequent words; one row per pack of texts, and one per bucket of other words."""
    known, log_counts, buckets = counts.words, counts.log_counts, counts.buckets

    def score(batches):
        from pyspark import TaskContext

        pack = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, last in chunks(batch.text.fillna("").tolist(), 8 << 20):
                own = batch.iloc[first:last]
                texts, n = own.text.tolist(), last - first
                words, place = counted_words(texts)
                at, found = lookup(words, known)
                ids = [np.frombuffer(i, np.uint16) for i in own.ids]
                scores = [model.score(ids[a:b]) for a, b in chunks(ids)]
                whole = {"pack": pack, "bucket": -1, "doc_id": own.doc_id.astype("Int64").fillna(NO_ID), "held_out": own.held_out,
                         "n_tokens": np.bincount(place, minlength=n), "n_known": np.bincount(place[found], minlength=n),
                         "log_sum": np.bincount(place[found], log_counts[at[found]], n), "score": np.concatenate(scores)}
                rare, place = words[~found], place[~found]
                asked = [{"pack": pack, "bucket": k, "place": place[at], "words": rare[at]} for k, at in by_bucket(rare, buckets)]
                yield table([whole, *asked], PACK_SCHEMA)
                pack += 1

    return documents.selectExpr("cast(doc_id as long) doc_id", "held_out", "text", "ids").mapInPandas(score, PACK_SCHEMA)


def answer(asked: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """Per pack, what the words of one bucket add to each text."""
    known, n = unpacked(counts.iloc[0], "words", "counts") if len(counts) else (np.empty(0, np.uint64), np.empty(0))
    logs, rows = np.log10(n + 1.0), []
    for row in asked.itertuples():
        place, words = unpacked(row, "place", "words")
        at, found = lookup(words, known)
        texts, to = np.unique(place[found], return_inverse=True)
        rows.append({"pack": row.pack, "place": texts, "n_known": np.bincount(to), "log_sum": np.bincount(to, logs[at[found]])})
    return table(rows, REPLY_SCHEMA)


def gather(packs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """The texts of a pack, each with what all buckets add."""
    doc_id, held_out, n_tokens, n_known, log_sum, score = unpacked(packs.iloc[0], "doc_id", "held_out", "n_tokens", "n_known", "log_sum", "score")
    n_known, log_sum = n_known.copy(), log_sum.copy()
    for row in answers.itertuples():
        place, more_known, more = unpacked(row, "place", "n_known", "log_sum")
        n_known[place] += more_known
        log_sum[place] += more
    return pd.DataFrame({"doc_id": pd.array(doc_id, "Int64"), "held_out": held_out, "n_tokens": n_tokens, "n_known": n_known,
                         "log_sum": log_sum, "score": score}).assign(doc_id=lambda t: t.doc_id.mask(t.doc_id == NO_ID))


def score_texts(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Score all texts of ``doc_id, text, held_out``, learning from those that are not held out.

    Returns doc_id, held_out, n_tokens (words and the end), n_known, train_tokens, base_score (log10 probability by word counts
    with one added to each) and score (log10 probability by the attention model). Both models learn from all learning texts, from
    their first word to their last. A missing text is an empty one.
    """
    path = tokenizer or tokenizer_path(RANKS)
    documents = documents.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    documents = materialize(with_subwords(documents, path), "subwords")
    learning = documents.where("not held_out")
    n = documents.count()
    model = learn_attention(learning, n)
    counts = WordCounts.learn(learning, max(8, 1 << (n // BUCKET_TEXTS).bit_length()))
    packs = materialize(score_packs(documents, counts, model), "scored-packs")
    answers = packs.where("bucket >= 0").select("pack", "bucket", "place", "words").groupBy("bucket").cogroup(
        counts.table.groupBy("bucket")).applyInPandas(answer, REPLY_SCHEMA)
    whole = packs.where("bucket < 0").groupBy("pack").cogroup(answers.groupBy("pack")).applyInPandas(gather, SCORE_SCHEMA)
    unseen = float(np.log10(counts.total + counts.different + 1))
    return whole.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(counts.total).cast("long").alias("train_tokens"),
                        (F.col("log_sum") - F.col("n_tokens") * unseen).alias("base_score"), "score")
