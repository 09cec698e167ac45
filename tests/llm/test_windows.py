"""Packing into open windows: every token once, no padding, and the same placing as a plain search. All texts are made up."""

import numpy as np
from hypothesis import given, settings, strategies as st

from plantwatch.llm import windows
from plantwatch.llm.tokens import lower_case_encoder, tokenizer_path

DOCS = [(5, "One two"), (3, None), (None, "no id"), (4, ""), (4, "same id"), (9, "long text, " * 4000), (1, "a  b\n\nc <|endoftext|>")]
PATH = tokenizer_path(windows.WORD_TOKENIZER)


def direct(text):
    return lower_case_encoder(PATH).tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["a", "B's", "ß,", "..!", " ", "  ", "\n", "\xa0", "42", "<|endoftext|>", " The", "\x1c", "漢", "😀", "\t", "É", "é",
                                 "ΑΣ", "İ", "̸", "'", "'s", "…", "가", "Å", "-"])).map("".join))
def test_encoding_by_words_is_exact(text):
    assert np.frombuffer(next(lower_case_encoder(PATH).encode([text])), "<u4").tolist() == direct(text)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 40), max_size=40), st.integers(1, 4))
def test_placing_matches_a_plain_search(lengths, limit):
    packer, free, filled, wanted = windows.OpenWindows(16, limit), {}, [], []
    for doc, n in enumerate(lengths):
        filled += [[(d, s, len(i) // 4) for d, s, i, _ in w] for w in packer.add(doc, bytes(4 * n))]
        done = 0
        while done < n:  # free: window -> (free places, pieces)
            fits = [(f, w) for w, (f, _) in free.items() if f >= n - done]
            if not fits and len(free) < limit:
                w = max([*free, *(w for w, _ in wanted), -1]) + 1
                free[w] = (16, [])
            else:
                w = min(fits or [(f, w) for w, (f, _) in free.items()])[1]
            room, held = free.pop(w)
            took = min(room, n - done)
            held = [*held, (doc, done, took)]
            if took < room:
                free[w] = (room - took, held)
            else:
                wanted.append((w, held))
            done += took
    assert filled == [held for _, held in wanted]


def check(rows, docs, capacity):
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, len(r.ids) // 4))
    for pieces in by_sequence.values():
        pieces.sort()
        total = sum(n for _, n in pieces)
        assert [o for o, _ in pieces] == np.cumsum([0, *(n for _, n in pieces)])[:-1].tolist()
        assert total == capacity or total & (total - 1) == 0
    assert sorted((r.doc_id or 0, r.doc_tokens) for r in rows if r.start == 0) == sorted((i or 0, len(direct(t)) + 1) for i, t in docs)
    return by_sequence


def test_every_token_lies_in_one_sequence(texts):
    rows = windows.pack_windows(texts(DOCS).repartition(3), capacity=64, open_windows=2).collect()
    check(rows, DOCS, 64)
    for i, t in DOCS:
        if i in (9, 5, 1):
            assert np.frombuffer(b"".join(r.ids for r in sorted(rows, key=lambda r: r.start) if r.doc_id == i), "<u4").tolist() == [*direct(t), 1]
    assert windows.pack_windows(texts([])).count() == 0


def test_few_sequences_are_short(texts):
    docs = [(i, "word " * (i * 37 % 300)) for i in range(400)]
    rows = windows.pack_windows(texts(docs).repartition(7), capacity=128).collect()
    made = check(rows, docs, 128)
    assert len([s for s in made.values() if sum(n for _, n in s) < 128]) <= 7
