"""Connected components of large graphs."""

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from plantwatch.llm.files import materialize

LINKS_AT_ONCE = 200_000


def contract(links: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Join some links to stars: each node that is not the smallest of those it is linked with, and that smallest one."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        top = node
        while parent.get(top, top) != top:
            top = parent[top]
        while node != top:
            parent[node], node = top, parent.get(node, top)
        return top

    for a, b in links:
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {node: root(node) for node in list(parent) if root(node) != node}


def shorten(batches, at_once: int):
    """Replace the links of a task by stars, ``at_once`` links at a time, so that its chains need no rounds of their own."""
    def stars(held):
        rows = pd.concat(held)
        found = contract(zip(rows.u.tolist(), rows.v.tolist()))
        return pd.DataFrame({"u": found.keys(), "v": found.values()}, dtype="int64")

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= at_once:
            yield stars(held)
            held, size = [], 0
    if held:
        yield stars(held)


def are_stars(edges: DataFrame) -> bool:
    """Whether each node is linked either with one smaller node or with greater ones alone."""
    ends = edges.selectExpr("u node", "1 up").union(edges.selectExpr("v", "0"))
    return ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("least")).where("ups > 1 or (ups = 1 and least = 0)").count() == 0


def components(links: DataFrame, at_once: int = LINKS_AT_ONCE) -> DataFrame:
    """Give each node of ``a, b`` links its component, named by the smallest node: columns node, component.

    Each task first joins its own links to stars. Then nodes are hooked to the smallest node they see, from both ends in turn,
    until only stars are left. Few rounds are needed, links never leave the cluster, and the joins read written tables, so that Spark
    can split a node with very many links. Nodes linked only with themselves are left out.
    """
    save = lambda df: materialize(df, "components")
    edges = save(links.selectExpr("greatest(a, b) u", "least(a, b) v").where("u > v").distinct().mapInPandas(
        lambda batches: shorten(batches, at_once), "u long, v long"))
    while not are_stars(edges):
        both = edges.union(edges.selectExpr("v", "u"))
        least = save(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
        edges = save(both.join(least, "u").where("v > u").selectExpr("v u", "m v").distinct())
        least = save(edges.groupBy("u").agg(F.min("v").alias("m")))
        edges = save(edges.join(least, "u").where("v > m").selectExpr("v u", "m v").union(least).distinct())
    return edges.selectExpr("u node", "v component").union(edges.selectExpr("v", "v").distinct())
