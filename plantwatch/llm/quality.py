"""Choice of good documents by importance resampling.

Two generative models of hashed n-grams, one of text that reviewers called good and one of all text, give each document
an importance: how much likelier the first model makes it. A weighted sample without replacement then takes the
documents with the greatest sum of log importance and Gumbel noise.

A few insults hardly change a document's mean, so toxic text is told by each document's most telling word instead, and
never drawn.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from plantwatch.llm.files import materialize, returning_memory
from plantwatch.llm.words import WORDS_AND_MARKS, chunks, mix, word_hashes

BUCKETS = 1 << 14
WORD_BUCKETS = 1 << 18
PRIOR = 0.02  # weight of the model of all text within that of good text
TYPICAL_TOKENS = 200
MAX_REVIEWED = 100_000
PIECE_BYTES = 2 << 20  # of text held as n-grams at once
SCORES = ["n_tokens", "own", "other", "whole"]
WORST = ["own", "other", "both"]


def ngram_counts(texts: list[str | None]):
    """Buckets of all words, marks and pairs of them, and the text that each comes from."""
    hashes, bounds = word_hashes(texts, WORDS_AND_MARKS, lower=False)
    doc = np.repeat(np.arange(len(texts)), np.diff(bounds))
    pairs = np.flatnonzero(doc[1:] == doc[:-1])
    both = np.concatenate([hashes, mix(hashes[pairs] * np.uint64(3) + hashes[pairs + 1])])
    return (both >> np.uint64(50)).astype(np.int64), np.concatenate([doc, doc[pairs]]), np.diff(bounds)


def rated(text: Column, names: list[str], *rates: Callable[[list[str]], np.ndarray]) -> Column:
    """A struct of doubles for each text, from functions that give a row of numbers per name and a column per text."""
    @F.pandas_udf(", ".join(f"{name} double" for name in names))
    @returning_memory
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, parts = batch.fillna("").tolist(), [np.empty((len(names), 0))]
            for first, last in chunks(texts, PIECE_BYTES):
                parts.append(np.concatenate([r(texts[first:last]) for r in rates]))
            yield pd.DataFrame(np.concatenate(parts, 1).T, columns=names)

    return rate(text)


def reviewed(documents: DataFrame, labels: DataFrame, max_reviewed: int = MAX_REVIEWED) -> DataFrame:
    """Mark documents by ``doc_id, quality, toxic`` labels.

    Returns the document as struct ``document``, its doc_id and text, and half (0 or 1), good, poor, toxic and clean. Good means
    quality 1 and not toxic, poor means quality 0, clean means reviewed and not toxic. At most ``max_reviewed`` labels are used,
    chosen by a hash of the id, so their table is small enough to broadcast. Repeated labels of a document count as its worst.
    """
    known = (labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_reviewed).select(F.struct("*").alias("label")))
    is_toxic = F.coalesce("label.toxic", F.lit(0)) != 0
    is_good = (F.col("label.quality") == 1) & ~is_toxic
    return documents.select(F.struct("*").alias("document")).join(F.broadcast(known), F.col("document.doc_id") == F.col("label.doc_id"), "left").select(
        "document", "document.doc_id", "document.text", F.pmod(F.xxhash64("label.doc_id"), F.lit(2)).cast("int").alias("half"),
        F.coalesce(is_good, F.lit(False)).alias("good"), F.coalesce(F.col("label.quality") == 0, F.lit(False)).alias("poor"),
        is_toxic.alias("toxic"), (F.col("label.doc_id").isNotNull() & ~is_toxic).alias("clean"))


@dataclass
class ImportanceModel:
    """Log ratios per n-gram bucket, learned from the good documents of either half and of both."""

    ratios: np.ndarray  # 3 x buckets

    @staticmethod
    def fit(marked: DataFrame) -> "ImportanceModel":
        """Count the n-grams of all documents and of the good ones, from the columns that ``reviewed`` gives."""
        @returning_memory
        def count(batches):
            totals = np.zeros((3, BUCKETS), np.int64)
            for batch in batches:
                texts, half = batch.text.fillna("").tolist(), np.where(batch.good, batch.half.fillna(0), 2).astype(int)
                for first, last in chunks(texts, PIECE_BYTES):
                    buckets, doc, _ = ngram_counts(texts[first:last])
                    totals += np.bincount(half[first:last][doc] * BUCKETS + buckets, minlength=3 * BUCKETS).reshape(3, BUCKETS)
            yield pd.DataFrame({"bucket": np.arange(BUCKETS), "first": totals[0], "second": totals[1], "rest": totals[2]})

        sums = marked.select("text", "half", "good").mapInPandas(count, "bucket int, first long, second long, rest long").groupBy("bucket").agg(
            *(F.sum(c).alias(c) for c in ("first", "second", "rest"))).toPandas()
        counts = np.zeros((3, BUCKETS))
        counts[:, sums.bucket] = sums[["first", "second", "rest"]].T
        everything = (counts.sum(0) + 0.5) / (counts.sum() + 0.5 * BUCKETS)
        good = np.stack([counts[0], counts[1], counts[0] + counts[1]])
        prior = PRIOR * good.sum(1, keepdims=True) + 1e-9
        return ImportanceModel(np.log((good + prior * everything) / (good.sum(1, keepdims=True) + prior) / everything))

    def rate(self, texts: list[str]) -> np.ndarray:
        """Per text its tokens and the mean log ratio of its n-grams by the models of half 0, half 1 and both."""
        buckets, doc, n = ngram_counts(texts)
        grams = np.maximum(np.bincount(doc, minlength=len(n)), 1)
        return np.stack([n, *(np.bincount(doc, r[buckets], len(n)) / grams for r in self.ratios)])


@dataclass
class ToxicityModel:
    """Log ratios per word: how much more of the toxic than of the clean documents of either half hold it."""

    ratios: np.ndarray  # 2 x buckets
    most: float = float("inf")  # documents with a word beyond it in both halves are toxic

    @staticmethod
    def fit(marked: DataFrame) -> "ToxicityModel":
        """Count the reviewed documents that hold each word, and fit the limit on documents judged by the half without them."""
        known = marked.where("toxic or clean")

        @returning_memory
        def count(batches):
            totals = np.zeros(4 * (WORD_BUCKETS + 1), np.int64)  # the last bucket counts documents
            for batch in batches:
                texts, kind = batch.text.fillna("").tolist(), (batch.half * 2 + batch.toxic).to_numpy(np.int64)
                for first, last in chunks(texts, PIECE_BYTES):
                    words, bounds = word_hashes(texts[first:last])
                    for k, a, b in zip(kind[first:last], bounds, bounds[1:]):
                        totals[k * (WORD_BUCKETS + 1) + np.unique(words[a:b] >> np.uint64(46)).astype(np.int64)] += 1
                        totals[k * (WORD_BUCKETS + 1) + WORD_BUCKETS] += 1
            used = np.flatnonzero(totals)
            yield pd.DataFrame({"place": used, "n": totals[used]})

        sums = known.select("text", "half", "toxic").mapInPandas(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(4 * (WORD_BUCKETS + 1))
        counts[sums["place"].to_numpy()] = sums["n"].to_numpy()
        counts = counts.reshape(2, 2, -1)
        shares = np.log((counts[..., :-1] + 0.5) / (counts[..., -1:] + 1))
        model = ToxicityModel((shares[:, 1] - shares[:, 0]).astype(np.float32))
        judged = materialize(known.select("half", F.col("clean").alias("good"), F.col("toxic").alias("poor"), rated(F.col("text"), WORST, model.rate).alias("s")), "toxicity")
        model.most = -fit_cut(judged.selectExpr("half", "good", "poor", "1 n_tokens", "-s.own own", "-s.other other"))
        return model

    def rate(self, texts: list[str]) -> np.ndarray:
        """Per text its greatest log ratio of a word by half 0, by half 1, and by the lower of both."""
        words, bounds = word_hashes(texts)
        found, some = np.full((3, len(texts)), -100.0), np.diff(bounds) > 0
        if some.any():
            ratios = self.ratios[:, (words >> np.uint64(46)).astype(np.int64)]
            found[:, some] = np.maximum.reduceat(np.stack([*ratios, ratios.min(0)]), bounds[:-1][some], axis=1)
        return found


def fit_cut(scored: DataFrame) -> float:
    """The mean log ratio that best parts good from poor reviewed documents, each judged by the half without it.

    Losing a good document weighs as much as keeping ten poor ones. Without poor documents everything is above the cut.
    """
    unseen = F.when(F.col("half") == 0, F.col("other")).otherwise(F.col("own"))
    steps = (scored.where("(good or poor) and n_tokens > 0").groupBy(F.floor(unseen * 200).alias("step"))
             .agg(F.sum(F.col("good").cast("long")).alias("good"), F.sum(F.col("poor").cast("long")).alias("poor"))
             .orderBy("step").toPandas())
    if not len(steps) or not steps.poor.sum() or not steps.good.sum():
        return -float("inf")
    lost = np.concatenate([[0], steps.good.cumsum() / steps.good.sum()])
    kept = np.concatenate([[1], 1 - steps.poor.cumsum() / steps.poor.sum()])
    cost = 10 * lost + kept
    best = int(np.flatnonzero(cost <= cost.min() + 1e-12)[0])
    return float(steps.step.iloc[best] / 200) if best < len(steps) else float(steps.step.iloc[-1] / 200)


def kth_largest(values: DataFrame, k: int, few: int = 10_000) -> float:
    """The k-th largest of the non-null doubles in column ``v``: narrow a range by counts until few values are left in it."""
    if k <= 0:
        return float("inf")
    low, high = values.agg(F.min("v"), F.max("v")).first()
    above = 0
    while True:
        inside = values.where(F.col("v").between(low, high))
        step = (high - low) / 1000
        if step == 0 or low + step == low or high - step == high:
            return low
        counts = inside.groupBy(F.least(F.floor((F.col("v") - low) / step), F.lit(999)).alias("b")).agg(
            F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).orderBy(F.desc("b")).collect()
        for c in counts:
            if above + c.n >= k:
                break
            above += c.n
        low, high = c.low, c.high
        if c.n <= few:
            left = [r.v for r in values.where(F.col("v").between(low, high)).orderBy(F.desc("v")).collect()]
            return left[min(k - above, len(left)) - 1]


def sample_key(doc_id: Column, mean: Column, seed: int = 1) -> Column:
    """Log importance plus Gumbel noise that depends on the document's id alone, so a repeated task draws the same.

    The importance is that of a text of typical length with the document's mean, so long documents have no advantage.
    """
    uniform = (F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return mean * TYPICAL_TOKENS - F.log(-F.log(uniform))


@dataclass
class DocumentSampler:
    """A drawn sample: the documents that are not toxic and whose key reaches ``least_key`` belong to it."""

    model: ImportanceModel
    toxicity: ToxicityModel
    least_key: float

    def judge(self, documents: DataFrame) -> DataFrame:
        """Add to each document the struct ``drawn``: n_tokens, log_importance, sample_key and selected."""
        return documents.withColumn("drawn", score(self.model, self.toxicity)).withColumn("drawn", self.decide(F.col("drawn")))

    def decide(self, score: Column) -> Column:
        key = F.when(score.n_tokens > 0, sample_key(F.col("doc_id"), score.whole))
        return F.struct(score.n_tokens.cast("long").alias("n_tokens"), (score.whole * TYPICAL_TOKENS).alias("log_importance"), key.alias("sample_key"),
                        F.coalesce((key >= F.lit(self.least_key)) & (score.both <= self.toxicity.most), F.lit(False)).alias("selected"))


def score(model: ImportanceModel, toxicity: ToxicityModel) -> Column:
    """The scores of ``text`` by both models."""
    return rated(F.col("text"), SCORES + ["both"], model.rate, lambda texts: toxicity.rate(texts)[2:])


def draw(documents: DataFrame, labels: DataFrame, share: float | None, max_reviewed: int, keep: list[str]) -> tuple[DocumentSampler, DataFrame]:
    """Score every document once and draw the sample: the sampler, and rows of the structs ``document``, with the columns to keep, and ``drawn``."""
    marked = reviewed(documents, labels, max_reviewed)
    model, toxicity = ImportanceModel.fit(marked), ToxicityModel.fit(marked)
    scored = materialize(marked.select(F.struct(*(F.col("document")[c].alias(c) for c in keep)).alias("document"), "doc_id", "half", "good", "poor",
                                       score(model, toxicity).alias("s")), "importance")
    flat = scored.select("doc_id", "half", "good", "poor", "s.*").where("n_tokens > 0")
    clean = flat.where(F.col("both") <= toxicity.most)
    k = clean.where(F.col("whole") >= fit_cut(flat)).count() if share is None else round(share * scored.count())
    least = kth_largest(clean.select(sample_key(F.col("doc_id"), F.col("whole")).alias("v")), k)
    sampler = DocumentSampler(model, toxicity, least)
    return sampler, scored.select("document", sampler.decide(F.col("s")).alias("drawn"))


def draw_sample(documents: DataFrame, labels: DataFrame, share: float | None = None,
                max_reviewed: int = MAX_REVIEWED) -> tuple[DocumentSampler, DataFrame]:
    """Score every document of ``doc_id, text`` and draw the weighted sample; returns it and a row per document.

    The sample takes ``share`` of the documents or, without it, as many as lie above the cut that best parts the reviewed
    good and poor ones. Toxic documents and those without any token are never drawn. Repeated rows are drawn together. Without good or
    without poor labels every document with a token is drawn.
    """
    sampler, judged = draw(documents, labels, share, max_reviewed, ["doc_id"])
    return sampler, judged.select("document.doc_id", "drawn.*")


def keep_sample(documents: DataFrame, labels: DataFrame, share: float | None = None, max_reviewed: int = MAX_REVIEWED) -> DataFrame:
    """The documents that the sample of ``draw_sample`` takes, with all their columns, whatever these are called."""
    return draw(documents, labels, share, max_reviewed, documents.columns)[1].where("drawn.selected").select("document.*")
