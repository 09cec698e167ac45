"""Language identification by error-correcting output codes over byte n-grams.

Each language has a codeword of bits. One binary classifier per bit tells from a text's n-grams whether the bit is set;
the language whose codeword fits all the answers best wins, so a few wrong bits do no harm.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from plantwatch.llm.files import returning_memory
from plantwatch.llm.words import chunks

UNKNOWN = "und"
BUCKETS = 1 << 15
SIZES = (3, 4)  # bytes per n-gram
AT_ONCE = 1 << 19  # n-grams whose weights are held at once
ASCII_LETTER = re.compile("[A-Za-z]")
# A-Z become a-z; other ASCII characters that are no letters become spaces.
LETTERS_ONLY = bytes(b if b >= 0x80 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))
PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean"


def has_letter(text: str | None) -> bool:
    return bool(text) and bool(ASCII_LETTER.search(text) or any(map(str.isalpha, text)))


def ngram_buckets(texts: list[str]):
    """For runs of texts: (first text, bucket of every n-gram of each size, where each text starts among them)."""
    for first, last in chunks(texts, 1 << 18):
        raw = [b" " + t.encode("utf-8", "replace").translate(LETTERS_ONLY) + b"   " for t in texts[first:last]]
        buf = np.frombuffer(b"".join(raw) + b"   ", np.uint8).astype(np.uint32)
        starts = np.cumsum([0, *map(len, raw)])
        n, gram, found = int(starts[-1]), np.zeros(int(starts[-1]), np.uint32), []
        for i in range(max(SIZES)):
            gram = gram | (buf[i:i + n] << np.uint32(8 * i))
            if i + 1 in SIZES:
                x = (gram ^ (gram >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * i)
                found.append((x ^ (x >> np.uint32(13))) * np.uint32(0x297A2D39) >> np.uint32(17))
        yield first, found, starts[:-1]


def count_ngrams(labelled: DataFrame) -> DataFrame:
    """How often each n-gram bucket occurs in all texts of each language, from ``text, lang``."""
    @returning_memory
    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang").text:
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for _, found, _ in ngram_buckets(texts.tolist()):
                    for grams in found:
                        total += np.bincount(grams, minlength=BUCKETS)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": total[used]})

    usable = labelled.select("text", "lang").where("text is not null and lang is not null")
    return usable.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def codewords(n: int) -> np.ndarray:
    """A row of -1 and 1 for each of ``n`` languages; no column is constant, repeated or another's opposite.

    Up to five languages get all such columns; more get the best of many random codes by least distance between rows.
    """
    if n < 2:
        return np.ones((n, 1))
    if n <= 5:
        return np.array([(1, *c) for c in product((-1, 1), repeat=n - 1) if -1 in c], float).T
    rng, bits, best, widest = np.random.default_rng(7), 8 + 4 * int(np.ceil(np.log2(n))), None, -1
    for _ in range(200):
        code = rng.choice((-1.0, 1.0), (n, bits))
        near = (bits - code @ code.T) / 2 + np.eye(n) * bits
        if np.abs(code.sum(0)).max() < n and near.min() > widest:
            best, widest = code, near.min()
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray      # languages x bits
    weights: np.ndarray   # buckets x bits: log-odds that an n-gram speaks for the bit
    scale: np.ndarray     # languages x bits: the mean margin on a language's own texts
    least_lead: float = 0.05

    def summed(self, grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The summed weights of each text's n-grams; a long text is added up in parts."""
        sums = np.zeros((len(starts), self.weights.shape[1]))
        for first in range(0, len(grams), AT_ONCE):
            part = grams[first:first + AT_ONCE]
            own = slice(np.searchsorted(starts, first, "right") - 1, np.searchsorted(starts, first + len(part)))
            sums[own] += np.add.reduceat(self.weights[part], np.maximum(starts[own] - first, 0))
        return sums

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """The language of each whole text, how sure it is (0 to 1), and whether the runner-up is nearly as good.

        A missing text, or one without letters, is ``und``, as is every text if no language was learned.
        """
        known = np.array([has_letter(t) for t in texts], bool) & bool(self.languages)
        out = pd.DataFrame({"lang_pred": np.full(len(texts), UNKNOWN, object), "score": 0.0, "ambiguous": False})
        kept = [texts[i] for i in np.flatnonzero(known)]
        if kept:
            margins = np.concatenate([sum(self.summed(g, starts) for g in found)
                                      / np.diff([*starts, len(found[0])])[:, None]
                                      for _, found, starts in ngram_buckets(kept)])
            # A clear bit on a language's own texts counts in full; one that hardly differs from the others' counts little.
            steady = np.maximum(self.code * self.scale, 1e-3)
            loss = np.stack([(np.logaddexp(0, -4 * self.code[k] * margins / steady[k]) * steady[k]).sum(1) / steady[k].sum()
                             for k in range(len(self.languages))], 1)
            fit = np.exp(-4 * (loss - loss.min(1, keepdims=True)))
            fit /= fit.sum(1, keepdims=True)
            ranked = np.sort(fit, 1)
            out.loc[known, "lang_pred"] = np.array(self.languages, object)[fit.argmax(1)]
            out.loc[known, "score"] = ranked[:, -1]
            out.loc[known, "ambiguous"] = ranked[:, -1] - (ranked[:, -2] if len(self.languages) > 1 else 0) < self.least_lead
        return out


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn all languages of ``text, lang`` from every labelled text; what reaches the driver is bounded by their number."""
    rows = count_ngrams(labelled).toPandas()
    languages = sorted(rows.lang.unique()) if len(rows) else []
    counts = np.zeros((len(languages), BUCKETS))
    for k, lang in enumerate(languages):
        own = rows[rows.lang == lang]
        counts[k, own.bucket] = own.n
    code = codewords(len(languages))
    if not languages:
        return LanguageModel([], code, np.zeros((BUCKETS, 1), np.float32), code)
    shares = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)  # each language weighs the same, however many texts it has
    mean = lambda chosen: (chosen[:, :, None] * shares[:, None, :]).sum(0) / np.maximum(chosen.sum(0), 1)[:, None]
    odds = np.log(mean(code > 0) + 1e-12) - np.log(mean(code < 0) + 1e-12) if len(languages) > 1 else np.ones((1, BUCKETS))
    return LanguageModel(languages, code, odds.T.astype(np.float32), len(SIZES) * shares @ odds.T)


def predict_language(model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang_pred``, ``score`` and ``ambiguous`` for each text."""
    @F.pandas_udf(PREDICTION_SCHEMA)
    @returning_memory
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield model.predict(texts.tolist())

    return predict(text)
