"""Fast hashing of the words and byte n-grams of many texts at once, with numpy."""

import numpy as np

# Classes of bytes; a word is a longest run of bytes of one class, and class 0 parts words. Every byte of a non-ASCII
# character is 0x80 or more, so classes of bytes and of characters agree.
ALPHANUMERIC = np.zeros(256, np.uint8)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    ALPHANUMERIC[_first:_last + 1] = 1
NON_SPACE = np.ones(256, np.uint8)
NON_SPACE[[0x20, *range(0x09, 0x0E)]] = 0
WORDS_AND_MARKS = np.where(ALPHANUMERIC == 1, 1, 2 * NON_SPACE).astype(np.uint8)

CHUNK_BYTES = 1 << 19
_ROOT = 0x9E3779B97F4A7C15 | 1
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, at least ``n`` of each."""
    size = max(CHUNK_BYTES * 2, 1 << int(n - 1).bit_length())
    if size not in _powers:
        if size > CHUNK_BYTES * 2:
            return _build_powers(size)
        _powers[size] = _build_powers(size)
    return _powers[size]


def _build_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)
    return powers(_ROOT), powers(pow(_ROOT, -1, 1 << 64))


def chunks(texts: list[str], max_bytes: int = CHUNK_BYTES):
    """Cut a list of texts into runs of about ``max_bytes``; a longer text stands alone. Yields (first, last + 1)."""
    first = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t) > max_bytes:
            yield first, i
            first, size = i, 0
        size += len(t)
    if first < len(texts):
        yield first, len(texts)


def parts_of(raw: bytes, classes: np.ndarray, max_bytes: int = CHUNK_BYTES):
    """Cut a long text between words into parts of about ``max_bytes``; a word that is longer stays whole."""
    first, step = 0, 1 << 16
    while len(raw) - first > max_bytes:
        gaps = (at + k for at in range(first + max_bytes, len(raw), step)
                for k in np.flatnonzero(classes[np.frombuffer(raw[at:at + step], np.uint8)] == 0)[:1].tolist())
        last = next(gaps, len(raw))
        yield raw[first:last]
        first = last
    yield raw[first:]


def word_hashes(texts: list[str | None], classes: np.ndarray = ALPHANUMERIC, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased if asked, and the bounds of each text's words among them.

    Text i owns ``hashes[bounds[i]:bounds[i + 1]]``. A missing text has no words. Long texts are read in parts, so that only
    their hashes take memory in proportion to their length.
    """
    def hashed(raw: list[bytes]) -> np.ndarray:
        joined = b" " + b" ".join(raw) + b" "
        buf = np.frombuffer(joined.lower() if lower else joined, np.uint8)
        kind = classes[buf]
        edges = np.flatnonzero(kind[1:] != kind[:-1]) + 1
        starts, ends = edges[kind[edges] > 0], edges[kind[edges - 1] > 0]
        up, down = _power_tables(len(buf))
        sums = np.zeros(len(buf) + 1, np.uint64)
        np.cumsum((buf + np.uint64(1)) * up[:len(buf)], out=sums[1:])
        found.append(mix((sums[ends] - sums[starts]) * down[starts]))
        places = 1 + np.cumsum([0, *(len(r) + 1 for r in raw)])
        return np.diff(np.searchsorted(starts, places))

    texts = [t or "" for t in texts]
    found, counts = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)]
    for first, last in chunks(texts):
        raw = [t.encode("utf-8", "replace") for t in texts[first:last]]
        counts.append(hashed(raw) if len(raw) > 1 else sum(hashed([part]) for part in parts_of(raw[0], classes)))
    return np.concatenate(found), np.cumsum(np.concatenate(counts))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words of one text; a shorter text, unless empty, is one shingle."""
    if not len(words):
        return words
    n = max(1, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(min(size, len(words))):
        out = mix(out * np.uint64(_ROOT) + words[i:i + n])
    return out
