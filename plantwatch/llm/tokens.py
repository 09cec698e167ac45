"""Encoding of whole texts into the ids of a public byte-level tokenizer."""

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from struct import pack
from unicodedata import is_normalized

import numpy as np

from plantwatch.llm.words import chunks

TOKENIZER = "byte_bpe_50k.json"
MAX_CACHED_WORDS = 250_000
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
# Byte-level vocabularies write each byte as one character: itself if that is visible, else the next one from 256 on.
_HIDDEN = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE)]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(_HIDDEN)}
SPACE = chr(BYTE_LETTERS[0x20])
_SPACE_RUN = re.compile(r"\s\s")


def tokenizer_path(name: str = TOKENIZER, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Gives the ids of whole texts, encoding each different word only once.

    For byte-level BPE, which cuts a text before every single space and around every single line end: the ids of a text are
    those of its words, one after the other. Texts with runs of white space go to the tokenizer whole. The strings of special tokens count as ordinary text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.id_bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.endings: dict[str, bytes] = {}  # ids of the marks that words end in
        self.line_end = self._ids("\n").tobytes()
        self.words: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: list[str]) -> None:
        """Encode new words. Letters, and marks after them, are pieces that the model takes as they are."""
        others, tokenize, id_bytes = [], self.tokenizer.model.tokenize, self.id_bytes
        for w in words:
            if w.isalpha():
                piece = SPACE + (w if w.isascii() else w.encode().decode("latin-1").translate(BYTE_LETTERS))
                self.words[w] = b"".join([id_bytes[t.id] for t in tokenize(piece)])
                continue
            before, space, letters = (self.line_end, "", w[1:]) if w[0] == "\n" else (b"", SPACE, w)
            ending = b""
            if not letters.isalpha():
                word, letters = letters, letters.rstrip(MARKS)
                if not letters.isalpha():
                    others.append(w)
                    continue
                marks = word[len(letters):]
                ending = self.endings.get(marks) or self.endings.setdefault(marks, self._ids(marks).tobytes())
            if not letters.isascii():
                letters = letters.encode().decode("latin-1").translate(BYTE_LETTERS)
            self.words[w] = before + b"".join([id_bytes[t.id] for t in tokenize(space + letters)]) + ending
        whole = [w if w[0] == "\n" else " " + w for w in others]
        for w, e in zip(others, self.tokenizer.encode_batch_fast(whole, add_special_tokens=False)):
            self.words[w] = pack(f"<{len(e.ids)}I", *e.ids)

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """For each text its ids as little-endian unsigned 32-bit integers; none for a missing text."""
        for first, last in chunks([t or "" for t in texts]):
            cut = [None if not t or t[0].isspace() or t[-1].isspace() or _SPACE_RUN.search(t) else t.replace("\n", " \n").split(" ")
                   for t in texts[first:last]]
            new = list(set().union(*(c[1:] for c in cut if c)).difference(self.words))
            self._learn(new)
            openings = iter(self.tokenizer.encode_batch_fast([c[0] for c in cut if c], add_special_tokens=False))
            for text, c in zip(texts[first:last], cut):
                if c:
                    yield np.array(next(openings).ids, "<u4").tobytes() + b"".join(map(self.words.__getitem__, c[1:]))
                else:
                    yield self._ids(text).tobytes() if text else b""
            if len(self.words) > MAX_CACHED_WORDS:  # common words came early, so the latest ones go
                for w in new:
                    del self.words[w]


@lru_cache(1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this process: later tasks find the words that earlier ones learned."""
    return TextEncoder(path)


class LowerCaseEncoder:
    """Gives the ids of whole texts for a vocabulary that drops white space and letter case, learning each different word once.

    Such a vocabulary cuts a text into runs of letters, single digits and runs of marks, none of which goes across a space or a
    line end. The strings of special tokens count as ordinary text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.letters = lru_cache(MAX_CACHED_WORDS)(self._letters)
        self.words, self.marks = {"": b""}, {"": b""}

    def _letters(self, low: str) -> bytes:
        ids = [t.id for t in self.tokenizer.model.tokenize(low if low.isascii() else low.encode().decode("latin-1").translate(BYTE_LETTERS))]
        return pack(f"<{len(ids)}I", *ids)

    def _any(self, words: list[str]) -> list[bytes]:
        return [pack(f"<{len(e.ids)}I", *e.ids) for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        """Encode new words. Letters, and ASCII marks after them, are pieces that the model takes as they are."""
        others = []
        for w in words:
            letters = w.rstrip(MARKS)
            low, marks = letters.lower(), w[len(letters):]
            if not low.isalpha() or not (low.isascii() or is_normalized("NFC", letters) and "Σ" not in letters):
                others.append(w)
                continue
            if marks not in self.marks:
                self.marks[marks] = self._any([marks])[0]
            self.words[w] = self.letters(low) + self.marks[marks]
        self.words.update(zip(others, self._any(others)))

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """For each text its ids as little-endian unsigned 32-bit integers; none for a missing text."""
        texts = [t or "" for t in texts]
        for first, last in chunks(texts):
            cut = [t.replace("\n", " ").split(" ") for t in texts[first:last]]
            new = set().union(*cut).difference(self.words)
            self._learn(new)
            for words in cut:
                yield b"".join(map(self.words.__getitem__, words))
            if len(self.words) > MAX_CACHED_WORDS:  # common words came early, so the latest ones go
                for w in new:
                    del self.words[w]


@lru_cache(1)
def lower_case_encoder(path: str) -> LowerCaseEncoder:
    """The encoder of this process, as ``text_encoder`` keeps it."""
    return LowerCaseEncoder(path)
