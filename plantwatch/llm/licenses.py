"""License notices in text: fixed phrases, and an exact set-similarity join of text blocks with known notices."""

import re
from collections import Counter
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from plantwatch.llm.words import chunks, word_hashes

# Phrases that name a license outright.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Opening sentences and short notices of common public licenses.
NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
]
# Variants of one notice.
FAMILIES = {"cc-by-sa": "cc-by", "cc-by-nc": "cc-by"}
THRESHOLD = 0.8
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
PARAGRAPH = re.compile(r"\n[^\S\n]*\n")
RESULT_SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
                 "score double")


def words(text: str) -> list[str]:
    return WORD.findall(text.translate(LOWER))


def hashes(some: list[str]) -> np.ndarray:
    return word_hashes([" ".join(some)])[0]


def blocks(text: str) -> set[str]:
    """The paragraphs of a text and their single lines."""
    paragraphs = PARAGRAPH.split(text)
    return {b for p in paragraphs for b in (p, *p.split("\n"))}


@dataclass
class NoticeIndex:
    """Known notices as sets of words, rarest first by the whole corpus, with an index of their prefixes.

    A block matches a notice if it holds at least ``threshold`` of its different words. It then must hold one of the notice's
    rarest words, as many as may be missing plus one; only these are indexed.
    """

    notices: list[tuple[str, list[str], int]]  # label, words rarest first, how many must be found
    rank: dict[str, int]
    prefixes: dict[str, list[tuple[int, int]]]

    @staticmethod
    def build(notices: list[tuple[str, str]], counts: dict[str, int], threshold: float = THRESHOLD) -> "NoticeIndex":
        vocabulary = {w for _, text in notices for w in words(text)}
        rank = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (counts.get(w, 0), w)))}
        listed, prefixes = [], {}
        for k, (label, text) in enumerate(notices):
            own = sorted(set(words(text)), key=rank.get)
            need = ceil(threshold * len(own) - 1e-9)
            listed.append((label, own, need))
            for i, w in enumerate(own[:len(own) - need + 1]):
                prefixes.setdefault(w, []).append((k, i))
        return NoticeIndex(listed, rank, prefixes)

    def match(self, block: str) -> dict[int, float]:
        """The notices that a block holds, with the share of their words found there."""
        own = set(words(block)) & self.rank.keys()
        ordered, seen, found = sorted(own, key=self.rank.get), set(), {}
        for j, w in enumerate(ordered):
            for k, i in self.prefixes.get(w, ()):
                _, notice, need = self.notices[k]
                # Words come in one order on both sides, so after a first shared word only later ones can follow.
                if k not in seen and len(ordered) >= need and min(len(notice) - i, len(ordered) - j) >= need:
                    shared = len(own.intersection(notice))
                    if shared >= need:
                        found[k] = shared / len(notice)
                seen.add(k)
        return found

    def labels(self, text: str) -> tuple[set[str], float]:
        """Labels of all notices in the blocks of a text, and the greatest share found."""
        out, best = set(), 0.0
        for block in blocks(text):
            found = self.match(block)
            if found:
                out |= self.explained(block, found)
                best = max(best, *found.values())
        return out, best

    def explained(self, block: str, found: dict[int, float]) -> set[str]:
        """Labels of the notices found in a block. Variants of one notice hold nearly the same words, so of those at
        the same place only the fullest and then longest counts."""
        families = {}
        for k in found:
            families.setdefault(FAMILIES.get(self.notices[k][0], self.notices[k][0]), []).append(k)
        out, own = set(), None
        for members in families.values():
            if len({self.notices[k][0] for k in members}) == 1:
                out.add(self.notices[members[0]][0])
                continue
            own = own or words(block)
            places = sorted((p for k in members for p in self.places(own, k, found[k])), reverse=True)
            taken = []
            for share, size, first, last, label in places:
                if all(last <= a or b <= first or (share, size, first, last) == (s, n, a, b) for s, n, a, b in taken):
                    taken.append((share, size, first, last))
                    out.add(label)
        return out

    def places(self, own: list[str], k: int, share: float) -> list[tuple[float, int, int, int, str]]:
        """Where words of a block hold a notice in one run: (share, size, first, last + 1, label); the whole block if nowhere."""
        label, notice, need = self.notices[k]
        wanted, size, counts, held, out = set(notice), len(notice), Counter(), 0, []
        for i, w in enumerate(own):
            if w in wanted:
                counts[w] += 1
                held += counts[w] == 1
            if i >= size and (gone := own[i - size]) in wanted:
                counts[gone] -= 1
                held -= counts[gone] == 0
            if held >= need:
                out.append((held / size, size, max(i + 1 - size, 0), i + 1, label))
        return out or [(share, size, 0, len(own), label)]


def phrase_places(text_words: list[str], phrases: dict[str, str]) -> list[tuple[int, str]]:
    """Where the words of each phrase stand one after the other: (index of the first word, label)."""
    found = []
    for phrase, label in phrases.items():
        wanted = phrase.split()
        at = -1
        while True:
            try:
                at = text_words.index(wanted[0], at + 1)
            except ValueError:
                break
            if text_words[at:at + len(wanted)] == wanted:
                found.append((at, label))
    return found


def count_words(documents: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """How often each of a few given words occurs in all texts."""
    wanted = hashes(vocabulary)
    order = np.argsort(wanted)

    def count(batches):
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            found = word_hashes(batch.text.tolist())[0]
            at = np.searchsorted(wanted, found, sorter=order).clip(max=len(wanted) - 1)
            total += np.bincount(order[at[wanted[order[at]] == found]], minlength=len(wanted))
        yield pd.DataFrame({"word": vocabulary, "n": total})

    return {r.word: r.n for r in documents.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}


def find_licenses(documents: DataFrame, notices: list[tuple[str, str]] = NOTICES, phrases: dict[str, str] = PHRASES,
                  threshold: float = THRESHOLD) -> DataFrame:
    """Per row of ``doc_id, text``: its words, the places of license phrases, and the labels of phrases and notices.

    ``score`` is 1 where a phrase was found, else the greatest share of a notice's words in one block, 0 if none reaches the
    threshold. A missing text is an empty one; repeated rows are answered each.
    """
    vocabulary = sorted({w for _, text in notices for w in words(text)})
    index = NoticeIndex.build(notices, count_words(documents, vocabulary), threshold)
    # A text without any of these words has neither a phrase nor a notice.
    telling = hashes(sorted({*index.prefixes, *(p.split()[0] for p in phrases)}))

    def find(batches):
        for batch in batches:
            ids, texts, rows = batch.doc_id.tolist(), batch.text.fillna("").tolist(), []
            for first, last in chunks(texts, 2 << 20):
                found, bounds = word_hashes(texts[first:last])
                some = np.concatenate([[0], np.cumsum(np.isin(found, telling))])[bounds]
                for doc_id, text, n, told in zip(ids[first:last], texts[first:last], np.diff(bounds).tolist(), np.diff(some).tolist()):
                    places, labels, score = [], set(), 0.0
                    if told:
                        places = phrase_places(words(text), phrases)
                        labels, score = index.labels(text)
                    starts, base = [p for p, _ in places], {label for _, label in places}
                    rows.append((doc_id, n, len(places), min(starts, default=None), max(starts, default=None),
                                 ",".join(sorted(base)), ",".join(sorted(base | labels)), 1.0 if places else score))
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in RESULT_SCHEMA.split(", ")])
            yield out.astype({c: "Int64" for c in ("doc_id", "first_word", "last_word")})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(find, RESULT_SCHEMA)
