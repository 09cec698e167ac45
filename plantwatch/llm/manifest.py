"""Merkle manifest of a dataset: one root hash for all rows, and for every row a proof that it belongs to it.

A group's rows are leaves in a fixed order, and each two neighbours are hashed into their parent until one node is left. Nodes are
stored by aligned blocks of 1024. A block keeps each level of its small tree as one string of 64 hex digits per node, so parents are hashes
of substrings of fixed width, and the siblings along a path are the substrings beside it. The roots of the blocks are the
nodes of the next rank.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from plantwatch.llm.files import materialize

BLOCK_LEVELS = 10
BLOCK = 1 << BLOCK_LEVELS
HEX = 64  # digits of a hash


def sized(value: Column) -> Column:
    """A value as text after its length in UTF-8 bytes, or ``-`` if it is missing, so that no two rows of values look alike."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(values: Iterable[Column]) -> Column:
    """The hash of a row of values, as lower-case hex digits."""
    return F.sha2(F.concat(*map(sized, values)), 256)


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Give each row its place within its group (``_at``, from 0) and the group's size (``_size``).

    Rows are sorted over all machines by ranges, so a large group is spread over many tasks; only counts per range are added up.
    Rows with equal order columns stand in any order.
    """
    placed = materialize(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn(
        "_row", F.monotonically_increasing_id()).withColumn("_part", F.spark_partition_id()), "sorted-rows")
    parts = placed.groupBy(group, "_part").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(group, "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                         F.sum("_n").over(Window.partitionBy(group)).alias("_size"))
    return placed.join(parts, [group, "_part"]).withColumn("_at", F.col("_row") - F.col("_first") + F.col("_before")).drop(
        "_row", "_part", "_first", "_before")


def blocks(nodes: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Hash each block of nodes up to its own root: _group, _block, _size, _levels (a string of hashes each), _kept.

    A block that is its whole group stops at one node; otherwise all blocks have ten levels above the nodes.
    """
    entry = F.struct("_at", "_hash", *keep)
    gathered = nodes.groupBy("_group", F.expr(f"_at div {BLOCK}").alias("_block")).agg(
        F.first("_size").alias("_size"), F.array_sort(F.collect_list(entry)).alias("_kept"))
    steps = F.expr(f"if(_size = 1, 0, length(bin(least(_size, {BLOCK}) - 1)))")
    parents = f"""transform(sequence(0, (octet_length(done[size(done) - 1]) - 1) div {2 * HEX}),
                  i -> sha2(substring(done[size(done) - 1], {2 * HEX} * i + 1, {2 * HEX}), 256))"""
    return (gathered.withColumn("_steps", steps)
            .withColumn("_level", F.expr("cast(array_join(transform(_kept, x -> cast(x._hash as string)), '') as binary)"))
            .withColumn("_levels", F.expr(f"""aggregate(slice(sequence(1, {BLOCK_LEVELS}), 1, _steps), array(_level),
                (done, step) -> concat(done, array(cast(array_join({parents}, '') as binary))))"""))
            .drop("_steps", "_level"))


def roots(made: DataFrame) -> DataFrame:
    """The roots of blocks as the nodes of the next rank."""
    return made.select("_group", F.col("_block").alias("_at"), F.expr(f"(_size - 1) div {BLOCK} + 1").alias("_size"),
                       F.element_at("_levels", -1).alias("_hash"))


def paths(made: DataFrame) -> DataFrame:
    """The siblings of every node of blocks, from its own level up: _group, _at, _path, _top and what the nodes kept.

    ``made`` has the siblings above each block as ``_above``, and ``_top`` is passed on. Of each pair the node lies in, ``before`` and ``after`` hold the other node's
    hash; a node without a partner has neither.
    """
    beside = f"""transform(slice(sequence(0, {BLOCK_LEVELS}), 1, size(_levels) - 1), level -> named_struct(
        'before', substring(_levels[level], {HEX} * (shiftright(_i, level) - 1) + 1, {HEX} * (shiftright(_i, level) % 2)),
        'after', substring(_levels[level], {HEX} * (shiftright(_i, level) + 1) + 1, {HEX} * (1 - shiftright(_i, level) % 2))))"""
    return made.select("_group", "_levels", "_above", "_top", F.posexplode("_kept").alias("_i", "_node")).select(
        "_group", "_top", "_node.*", F.expr(f"concat({beside}, _above)").alias("_path"))


def tree(nodes: DataFrame, keep: Iterable[str] = ()) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Hash the nodes of every group up to one root: the roots, and a function that gives all nodes their paths.

    The function takes a table ``_group, _above, _top`` with the siblings above each group's root, and anything to pass on.
    """
    ranks = [materialize(blocks(nodes, keep), "hash-blocks")]
    while (ranks[-1].agg(F.max("_size")).first()[0] or 0) > BLOCK:
        ranks.append(materialize(blocks(roots(ranks[-1])), "hash-blocks"))

    def down(tops: DataFrame) -> DataFrame:
        found = ranks[-1].join(tops, "_group")
        for made in reversed(ranks[:-1]):
            upper = paths(found).select("_group", F.col("_at").alias("_block"), F.col("_path").alias("_above"), "_top")
            found = made.join(upper, ["_group", "_block"])
        return paths(found)

    return roots(ranks[-1]), down


def manifest(documents: DataFrame, columns: Iterable[str] = ("doc_id", "source", "lang", "n_chars", "text"), group: str = "lang",
             order: str = "doc_id", keep: dict[str, Column] | None = None) -> DataFrame:
    """Hash a table into one root by way of a subroot for each value of ``group``, and prove that each row belongs to it.

    A leaf is the hash of all ``columns`` of a row. Leaves stand in ascending ``order`` within their group, and subroots in the order of
    the groups' names, a missing one first. Returns ``order``, leaf, subroot, root, path (the siblings from the leaf to the root) and the
    ``keep`` columns, which may be computed from all columns of the table. Repeated rows are leaves of their own; rows of one group with equal
    ``order`` stand in the order of their hashes. A table without rows has no root.
    """
    keep = {order: F.col(order)} | (keep or {})
    branch = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = materialize(documents.select(branch.alias("_group"), leaf(map(F.col, columns)).cast("binary").alias("_hash"),
                                          F.struct(*(c.alias(name) for name, c in keep.items())).alias("_row_kept")), "leaves")
    subroots, leaf_paths = tree(numbered(leaves, "_group", [f"_row_kept.`{order}`", "_hash"]), ["_row_kept"])
    branches = materialize(subroots.select(F.lit("").alias("_group"), F.col("_group").alias("_branch"), "_hash"), "subroots")
    top, branch_paths = tree(numbered(branches, "_group", ["_branch"]), ["_branch"])
    none = F.array().cast("array<struct<before:binary,after:binary>>")
    tops = branch_paths(top.select("_group", none.alias("_above"), F.col("_hash").cast("string").alias("_top"))).select(
        F.col("_branch").alias("_group"), F.col("_path").alias("_above"),
        F.struct(F.col("_hash").cast("string").alias("subroot"), F.col("_top").alias("root")).alias("_top"))
    return leaf_paths(tops).select("_row_kept.*", F.col("_hash").cast("string").alias("leaf"), "_top.*", F.col("_path").alias("path"))


def folded(node: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings of its path."""
    return F.aggregate(path, node, lambda x, beside: F.sha2(F.concat(beside["before"], x.cast("binary"), beside["after"]), 256))


def path_digest(path: Column) -> Column:
    """The hash of all siblings of a path, from the leaf upwards and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["before"], beside["after"]).cast("string")), ""), 256)
