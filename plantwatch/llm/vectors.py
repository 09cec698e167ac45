"""Near-duplicate vectors by a pigeonhole join over subspaces.

For unit vectors a cosine of 0.95 is a squared distance of 0.1. Rotated vectors are cut into blocks of eight coordinates. Two
vectors within the distance are, in at least one block, within that block's share of it. So each block is joined by range on
its own, over a grid of its first coordinates, and whatever meets there is verified over all coordinates.
"""

from functools import lru_cache
from itertools import product
from math import ceil, log, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from plantwatch.llm.files import materialize
from plantwatch.llm.graph import components

COSINE, BLOCK, CELL_ROWS = 0.95, 8, 4096
CELL_SCHEMA = "block int, cell long, part int, probe boolean, home boolean, node long, copies long, vector binary"
LINK_SCHEMA = "node long, n_links long, other long"


@lru_cache(8)
def rotation(size: int) -> np.ndarray:
    """A fixed random rotation, which spreads any difference between vectors evenly over the coordinates."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def unit(vectors: list[bytes], kind: str) -> np.ndarray:
    found = np.frombuffer(b"".join(vectors), kind).reshape(len(vectors), -1).astype(float)
    found /= np.abs(found).max(1, keepdims=True)
    return found / np.sqrt((found * found).sum(1, keepdims=True))


def block_starts(size: int) -> list[int]:
    return list(range(0, size, BLOCK))


def budgets(size: int, least: float) -> np.ndarray:
    """Each block's share of the squared distance, by its number of coordinates, with room for rounding."""
    return (2 - 2 * least) * np.diff([*block_starts(size), size]) / size + 1e-9


def grid_cells(rows: np.ndarray, radius: float) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The cell of each row in a grid twice as wide as ``radius``, and (rows, cells) of later cells within its reach."""
    width = 2 * radius
    at = np.floor(rows / width)
    inside = rows - at * width
    side = np.where(inside < radius, -1, 1)  # only the nearer wall of a cell can be within reach
    gap = np.where(inside < radius, inside, width - inside) ** 2
    scale = (2 * ceil(1 / width) + 5) ** np.arange(rows.shape[1])[::-1]
    home, reached = (at @ scale).astype(np.int64), []
    for crossed in product((0, 1), repeat=rows.shape[1]):
        cells = home + (side * crossed @ scale).astype(np.int64)
        near = np.flatnonzero((gap @ crossed <= radius ** 2 * (1 + 1e-9)) & (cells > home))
        reached.append((near, cells[near]))
    return home, reached


def place(vectors: DataFrame, kind: str, axes: int, least: float, parts: dict[tuple[int, int], int] | None) -> DataFrame:
    """Send each vector to its cell in every block and to the later cells within reach.

    A cell of very many vectors has several parts. Each of its vectors lives in one of them and visits all. Without
    ``parts`` only the homes are given, without their vectors, to count them.
    """
    def send(batches):
        for batch in batches:
            for size, own in batch.groupby(batch.vector.str.len()):
                size = size // np.dtype(kind).itemsize
                turned = unit(own.vector.tolist(), kind) @ rotation(size)
                for b, (first, budget) in enumerate(zip(block_starts(size), budgets(size, least))):
                    home, reached = grid_cells(turned[:, first:first + min(axes, size - first)], sqrt(budget))
                    block = size * 1000 + b
                    if parts is None:
                        yield pd.DataFrame({"block": block, "cell": home, "part": 0, "probe": False, "home": True, "node": own.node.values,
                                            "copies": 0, "vector": b""})
                        continue
                    everyone = np.arange(len(own))
                    visits = [(everyone, home, True), *((rows, cells, False) for rows, cells in reached)]
                    for rows, cells, at_home in visits:
                        n = np.array([parts.get((block, c), 1) for c in cells.tolist()], int)
                        to = np.repeat(np.arange(len(rows)), n)
                        part = np.arange(len(to)) - np.repeat(np.cumsum(n) - n, n)
                        sent = own.iloc[rows[to]]
                        out = pd.DataFrame({"block": block, "cell": cells[to], "part": part, "probe": True, "home": at_home,
                                            "node": sent.node.values, "copies": sent.copies.values, "vector": sent.vector.values})
                        yield out
                        if at_home:
                            yield out[out.node % n[to] == out.part].assign(probe=False)

    return vectors.mapInPandas(send, CELL_SCHEMA)


def link(cells: DataFrame, kind: str, least: float) -> DataFrame:
    """Compare what meets in each part of a cell; a link counts only in the first block that could find it.

    Gives, per batch, how many vectors each node links to, and enough links (node, other) to connect what is connected.
    """
    def first_block(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        size = a.shape[1]
        apart = np.add.reduceat(((a - b) @ rotation(size)) ** 2, block_starts(size), axis=1)
        return (apart <= budgets(size, least)).argmax(1)

    def compare(own: pd.DataFrame, homes: np.ndarray, ids: np.ndarray, copies: np.ndarray, group: np.ndarray, block: int):
        probes = unit(own.vector.tolist(), kind)
        i, j = np.nonzero(probes.astype(np.float32) @ homes.astype(np.float32).T >= least - 1e-4)
        names, times, at_home = own.node.values, own.copies.values, own.home.values
        once = ~at_home[i] | (names[i] < ids[j])  # two vectors at home in one cell meet twice
        i, j = i[once], j[once]
        for k in range(0, len(i), 100_000):
            a, b = i[k:k + 100_000], j[k:k + 100_000]
            true = (np.einsum("ij,ij->i", probes[a], homes[b]) >= least) & (first_block(probes[a], homes[b]) == block % 1000)
            a, b = a[true], b[true]
            if len(a):
                yield pd.DataFrame({"node": np.concatenate([names[a], ids[b]]), "n_links": np.concatenate([copies[b], times[a]])}).groupby(
                    "node", as_index=False).n_links.sum().assign(other=None)
                joined = []
                for probe in np.unique(a):
                    groups, at = np.unique(group[b[a == probe]], return_index=True)
                    joined += [(names[probe], 0, ids[x]) for x in b[a == probe][at]]
                    group[np.isin(group, groups)] = groups[0]
                yield pd.DataFrame(joined, columns=["node", "n_links", "other"])

    def meet(batches):
        now, kept = None, []
        for batch in batches:
            for key, own in batch.groupby(["block", "cell", "part"], sort=False):
                if key != now:
                    now, kept, homes = key, [], None
                kept.append(own[~own.probe])
                own = own[own.probe]
                if len(own):
                    if homes is None:  # all homes come before the first probe
                        living = pd.concat(kept)
                        homes = unit(living.vector.tolist(), kind) if len(living) else np.empty((0, 0))
                        ids, copies, group = living.node.values, living.copies.values, np.arange(len(living))
                    if len(ids):
                        for k in range(0, len(own), 2048):
                            for out in compare(own.iloc[k:k + 2048], homes, ids, copies, group, key[0]):
                                yield out.astype({"other": "Int64"})

    keys = ["block", "cell", "part"]
    return cells.repartition(*keys).sortWithinPartitions(*keys, "probe").mapInPandas(meet, LINK_SCHEMA)


def linked_vectors(embeddings: DataFrame, least: float = COSINE) -> DataFrame:
    """Link all vectors of ``vec_id, embedding`` whose cosine is at least ``least``: vec_id, n_links, component_id.

    Equal vectors, of which there may be very many, are compared once. Vectors that are null or zero or hold a null or
    non-finite number link with nothing, and neither do vectors of different length. An id is taken to name one vector; rows
    without an id are linked with nothing.
    """
    kind = "<f4" if dict(embeddings.dtypes)["embedding"] == "array<float>" else "<f8"
    sound = ("vec_id is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0) and "
             "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")

    @F.pandas_udf("binary")
    def packed(arrays: pd.Series) -> pd.Series:
        return arrays.map(lambda a: (np.asarray(a, kind) + 0).tobytes())

    rows = materialize(embeddings.where(sound).select(F.col("vec_id").cast("long"), packed("embedding").alias("vector")), "vectors")
    different = materialize(rows.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "different-vectors")
    n = different.count()
    # More vectors get a finer grid, so that cells stay about as full.
    axes = int(np.clip(round(log(max(n, 1) / 2000 + 1) / log(3)), 1, BLOCK))
    full = (place(different, kind, axes, least, None).groupBy("block", "cell").count()
            .where(F.col("count") > CELL_ROWS).collect())  # a few entries for each 4096 vectors
    parts = {(r.block, r.cell): ceil(r["count"] / CELL_ROWS) for r in full}
    found = materialize(link(place(different, kind, axes, least, parts), kind, least), "vector-links")
    named = components(found.where("other is not null").selectExpr("node a", "other b"))
    counts = found.where("other is null").groupBy("node").agg(F.sum("n_links").alias("n"))
    known = materialize(different.join(counts, "node", "left").join(named, "node", "left").select(
        "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")), "vector-classes")
    told = rows.join(known, "vector").select("vec_id", "n_links", "component_id")
    alone = embeddings.where(f"not coalesce({sound}, false)").select(
        F.col("vec_id").cast("long"), F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"))
    return told.union(alone)
