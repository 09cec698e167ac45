"""A small causal self-attention model over subword ids, trained and run in numpy.

The model reads a window of ids and predicts the class of the next one; classes hold ids that occur in like surroundings.
The probability of an id is that of its class times its share of the class.
"""

from dataclasses import dataclass

import numpy as np

WINDOW, OVERLAP = 32, 8
CLASSES, WIDTH, SIGNS = 64, 16, 24
AT_ONCE = 64
MOST = np.float32(30)  # scores above it count as it, in training and use
BEFORE = np.tril(np.ones((WINDOW, WINDOW), np.float32))  # each place looks at itself and those before it


def turned(x: np.ndarray) -> np.ndarray:
    """Each matrix transposed, laid out for fast products."""
    return np.ascontiguousarray(x.swapaxes(1, 2))


def exp_below(x: np.ndarray) -> None:
    """Replace scores by their exponentials; those above ``MOST`` count as it."""
    if x.max() > MOST:
        np.minimum(x, MOST, out=x)
    np.exp(x, out=x)


def shares(scores: np.ndarray) -> np.ndarray:
    """How much each place of a window attends to each other, from their scores."""
    exp_below(scores)
    scores *= BEFORE
    scores /= (scores @ np.ones(WINDOW, scores.dtype))[..., None]
    return scores


def windows(ids: np.ndarray, overlap: int = OVERLAP) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut one text into windows of inputs, next ids, and which of these count here.

    Windows overlap so that each id but those at the start has some context; each counts once, where it has most.
    """
    n = len(ids) - 1
    starts = np.arange(0, max(n - overlap, 1), WINDOW - overlap)
    at = starts[:, None] + np.arange(WINDOW)
    counts = (at < n) & ((at - starts[:, None] >= overlap) | (starts[:, None] == 0))
    at = np.minimum(at, n - 1)
    return ids[at], ids[at + 1], counts


def random_signs(vocabulary: int) -> np.ndarray:
    """1 or -1 for each id in each of ``SIGNS`` dimensions; whole numbers add up to the same sum in any order."""
    return np.random.default_rng(3).choice(np.array([-1, 1], np.int8), (SIGNS, vocabulary))


def count_neighbours(ids: np.ndarray, vocabulary: int, signs: np.ndarray) -> np.ndarray:
    """How often each id occurs, and the sums of the signs of the ids before and after it: a row each, a column per id."""
    pairs, n = np.unique(ids[:-1].astype(np.int64) * vocabulary + ids[1:], return_counts=True)
    first, second = np.divmod(pairs, vocabulary)
    add = lambda to, of: [np.bincount(to, n * s[of], vocabulary) for s in signs]
    return np.stack([np.bincount(ids, minlength=vocabulary), *add(second, first), *add(first, second)])


def group_ids(seen: np.ndarray, around: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """A class for each id by k-means over its neighbours; ids that never occur form the last class."""
    known = np.flatnonzero(seen)
    out = np.full(len(seen), classes - 1)
    if not len(known):
        return out
    points = (around[:, known].T / (seen[known, None] + 2)).astype(np.float32)
    points -= np.average(points, axis=0, weights=seen[known])
    centers = points[np.argsort(-seen[known], kind="stable")[:classes - 1]]
    for _ in range(12):
        near = ((centers ** 2).sum(1) - 2 * points @ centers.T).argmin(1)
        weight = np.bincount(near, seen[known], len(centers))
        sums = np.stack([np.bincount(near, seen[known] * p, len(centers)) for p in points.T], 1)
        centers = np.where(weight[:, None] > 0, sums / np.maximum(weight, 1)[:, None], centers).astype(np.float32)
    out[known] = near
    return out


@dataclass
class AttentionModel:
    token_class: np.ndarray     # class of each id
    log_share: np.ndarray       # log of each id's share of its class
    token_table: np.ndarray     # per id: query, key, value and residual
    place_table: np.ndarray     # the same per place in a window
    to_class: np.ndarray
    bias: np.ndarray

    def log_probs(self, inputs: np.ndarray, nexts: np.ndarray) -> np.ndarray:
        """Natural log of the probability of each next id, for a batch of windows."""
        d = self.to_class.shape[0]
        rows = self.token_table[inputs]
        rows += self.place_table
        mixed = shares(rows[..., :d] @ turned(rows[..., d:2 * d])) @ rows[..., 2 * d:3 * d]
        mixed += rows[..., 3 * d:]
        logits = mixed.reshape(-1, d) @ self.to_class
        logits += self.bias
        flat = nexts.ravel()
        chosen = np.minimum(logits[np.arange(len(flat)), self.token_class[flat]], MOST)
        exp_below(logits)
        return (chosen - np.log(logits @ np.ones(logits.shape[1], logits.dtype)) + self.log_share[flat]).reshape(nexts.shape)

    def score(self, texts: list[np.ndarray], batch: int = 64) -> np.ndarray:
        """Log10 of the probability of each text, whose first id is context only."""
        cut = [windows(t) for t in texts]
        owner = np.repeat(np.arange(len(texts)), [len(c[0]) for c in cut])
        inputs, nexts, counts = (np.concatenate([c[k] for c in cut]) for k in range(3))
        sums = np.concatenate([(self.log_probs(inputs[i:i + batch], nexts[i:i + batch]) * counts[i:i + batch]).sum(1, dtype=float)
                               for i in range(0, len(inputs), batch)])
        return np.bincount(owner, sums, len(texts)) / np.log(10)


@dataclass
class Vocabulary:
    """What is counted before training: the class of each id, and its number of occurrences."""

    token_class: np.ndarray
    seen: np.ndarray

    @staticmethod
    def of(counted: np.ndarray) -> "Vocabulary":
        """From the sum of what ``count_neighbours`` gives for all texts."""
        return Vocabulary(group_ids(counted[0], counted[1:]), counted[0] + 0.1)

    def shapes(self) -> dict[str, tuple[int, ...]]:
        d = WIDTH
        return {"tokens": (len(self.seen), d), "places": (WINDOW, d), "query": (d, d), "key": (d, d), "value": (d, d), "out": (d, d),
                "to_class": (d, CLASSES), "bias": (CLASSES,)}

    def parameters(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """The named parts of all parameters in one row."""
        shapes = self.shapes()
        cuts = np.cumsum([np.prod(s) for s in shapes.values()])
        return {k: part.reshape(s) for (k, s), part in zip(shapes.items(), np.split(flat, cuts[:-1]))}

    def untrained(self) -> np.ndarray:
        """Random parameters that give each class its share of all ids."""
        rng, shapes = np.random.default_rng(5), self.shapes()
        p = {k: rng.normal(0, 0.3 / np.sqrt(1 if k == "tokens" else s[0]), s) for k, s in shapes.items()}
        share = np.log(np.bincount(self.token_class, self.seen, CLASSES) / self.seen.sum() + 1e-7)
        p |= {"places": np.zeros(shapes["places"]), "bias": share - share.mean()}
        return np.concatenate([v.ravel() for v in p.values()]).astype(np.float32)

    def model(self, flat: np.ndarray) -> AttentionModel:
        p = self.parameters(flat)
        table = lambda x: np.concatenate([x @ p["query"] / np.float32(np.sqrt(WIDTH)), x @ p["key"], x @ p["value"] @ p["out"], x], 1)
        log_share = np.log(self.seen / np.bincount(self.token_class, self.seen, CLASSES)[self.token_class])
        return AttentionModel(self.token_class, log_share.astype(np.float32), table(p["tokens"]), table(p["places"]), p["to_class"], p["bias"])


def train(flat: np.ndarray, known: Vocabulary, texts: list[np.ndarray], rate: float, batch: int, least_steps: int = 0) -> np.ndarray:
    """Improve parameters by Adam on the cross-entropy of the next id's class, over every window of the texts once or more."""
    cut = [windows(t, 0) for t in texts if len(t) > 1]
    if not cut:
        return flat
    inputs, nexts, counts = (np.concatenate([c[k] for c in cut]) for k in range(3))
    del cut
    flat = flat.copy()
    p = known.parameters(flat)
    first, second, changes, scratch = (np.zeros_like(flat) for _ in range(4))
    change = known.parameters(changes)
    order = np.random.default_rng(5).permutation(len(inputs))
    steps = max(least_steps, -(-len(inputs) // batch))
    for step in range(1, steps + 1):
        some = order[np.arange((step - 1) * batch, step * batch) % len(order)]
        grads = gradients(p, inputs[some], known.token_class[nexts[some]], counts[some])
        now = rate * min(1, step / 20) * (1 - step / (steps + 1)) / (1 - 0.9 ** step)
        for k, g in grads.items():
            change[k][...] = g
        first *= np.float32(0.9)
        first += np.multiply(changes, np.float32(0.1), out=scratch)
        second *= np.float32(0.99)
        second += np.multiply(np.multiply(changes, changes, out=scratch), np.float32(0.01), out=scratch)
        np.sqrt(np.multiply(second, np.float32(1 / (1 - 0.99 ** step)), out=scratch), out=scratch)
        scratch += np.float32(1e-8)
        np.divide(first, scratch, out=scratch)
        scratch *= np.float32(now)
        flat -= scratch
    return flat


def gradients(p: dict[str, np.ndarray], inputs: np.ndarray, classes: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy of the counted next classes.

    A few windows are worked on at a time, as many as fit in a processor's cache.
    """
    weights = counts / np.float32(max(counts.sum(), 1))
    parts = [inputs_gradients(p, *(x[i:i + AT_ONCE] for x in (inputs, classes, weights))) for i in range(0, len(inputs), AT_ONCE)]
    total = {k: sum(part[k] for part in parts) for k in parts[0] if k != "inputs"}
    ids, by_column = inputs.ravel().astype(np.int64), np.concatenate([part["inputs"] for part in parts]).T.astype(float)
    tokens = np.stack([np.bincount(ids, column, len(p["tokens"])) for column in by_column])
    return {"tokens": tokens.T, **total}


def inputs_gradients(p: dict[str, np.ndarray], inputs: np.ndarray, classes: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the weighted cross-entropy by all parameters but the ids' own, and by each place of the ``inputs``."""
    d = p["tokens"].shape[1]
    shape, root = (*inputs.shape, d), np.float32(np.sqrt(d))
    flat = lambda m: m.reshape(-1, m.shape[-1])
    x = p["tokens"][inputs]
    x += p["places"]
    x = flat(x)
    q, k, v = ((x @ p[name]).reshape(shape) for name in ("query", "key", "value"))
    q /= root
    a = q @ turned(k)
    flattened = a >= MOST if a.max() >= MOST else None
    a = shares(a)
    mixed = flat(a @ v)
    h = np.ones((len(x), d + 1), x.dtype)  # the last column takes the bias
    np.add(x, mixed @ p["out"], out=h[:, :d])
    g = h @ np.vstack([p["to_class"], p["bias"]])
    high = g >= MOST if g.max() >= MOST else None
    exp_below(g)
    weights = weights.ravel()
    g *= (weights / (g @ np.ones(g.shape[1], g.dtype)))[:, None]
    g[np.arange(len(g)), classes.ravel()] -= weights
    if high is not None:
        g[high] = 0
    dh = g @ p["to_class"].T
    dmixed = dh @ p["out"].T
    ds = dmixed.reshape(shape) @ turned(v)
    ds -= ((dmixed * mixed) @ np.ones(d, x.dtype)).reshape(*inputs.shape, 1)
    ds *= a
    if flattened is not None:
        ds[flattened] = 0
    changes = np.concatenate([flat(ds @ k) / root, flat(ds.swapaxes(1, 2) @ q), flat(a.swapaxes(1, 2) @ dmixed.reshape(shape))], 1)
    dx = changes @ np.concatenate([p["query"], p["key"], p["value"]], 1).T
    dx += dh
    query, key, value = np.split(x.T @ changes, 3, 1)
    to_class = h.T @ g
    return {"inputs": dx, "places": dx.reshape(shape).sum(0), "query": query, "key": key, "value": value,
            "out": mixed.T @ dh, "to_class": to_class[:d], "bias": to_class[d]}
