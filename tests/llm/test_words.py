import random

import numpy as np
import pytest

from plantwatch.llm import words


@pytest.mark.parametrize("classes", [words.ALPHANUMERIC, words.NON_SPACE, words.WORDS_AND_MARKS])
def test_long_texts_have_the_hashes_of_their_words(classes):
    rng = random.Random(2)
    some = ["alpha", "Straße", "x", "1,5", "...", "中文字", "b" * 700_000]
    long = "".join(rng.choice(some[:6]) + rng.choice([" ", "\n", "  ", " - "]) for _ in range(300_000)) + some[6] + " end"
    texts = ["", long, None, "alpha end", some[6]]
    hashes, bounds = words.word_hashes(texts, classes)
    lines = [part for part in long.replace("\n", " ").split(" ") if part]
    plain = words.word_hashes(lines, classes)[0]
    assert np.array_equal(hashes[bounds[1]:bounds[2]], plain)
    assert bounds[1] == 0 and bounds[3] == bounds[2] and bounds[4] == bounds[3] + 2 and hashes[-1] == hashes[bounds[2] - 2]


def test_parts_end_between_words():
    raw = b"ab cd  efg " + b"h" * 200_000 + b" i"
    parts = list(words.parts_of(raw, words.ALPHANUMERIC, 4))
    assert b"".join(parts) == raw and b" ".join(parts).split() == raw.split()
    assert list(words.parts_of(b"", words.ALPHANUMERIC)) == [b""]
