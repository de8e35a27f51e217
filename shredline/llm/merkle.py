"""Hash-tree manifest of a dataset, with a proof for every row that it belongs to it.

Rows are the leaves of one tree per group (a language, say), in the order of a column; the
groups' roots are the leaves of the tree that gives the dataset's root. A leaf and the nodes
beside its way up are enough to compute the root again, so one row can be checked without the
others.

The leaves of a tree are cut into aligned blocks. Each block hashes its own part of the tree.
Then blocks swap subtree roots in rounds, as in a butterfly network: in round r a block sends
the root it knows to the blocks that stand at the same place of the neighbouring subtrees, and
each of them hashes the common parent for itself. After the last round every block knows the
tree's root and all nodes beside its way up, with no pass back down. Only digests are
exchanged, never texts, and no task holds more than one block.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .inputs import written

FANOUT = 8
#: Levels of the tree inside one block: 4 with a fanout of 8 make blocks of 4096 leaves.
BLOCK_LEVELS = 4
PATH = "array<struct<before: string, after: string>>"
PROOF_COLUMNS = ("leaf", "subroot", "root", "path")


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row in lowercase hex. Each value counts as its length in UTF-8 bytes, ``:`` and
    its text, a null as ``-``, so that no two different rows give the same input."""
    parts = []
    for column in columns:
        text = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along a path; it is the dataset's root if the row is unchanged."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(
        F.concat(beside["before"], node, beside["after"]).cast("binary"), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all digests on a path, from the leaf's neighbours up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["before"], beside["after"])), "")
                  .cast("binary"), 256)


def _numbered(nodes: DataFrame) -> DataFrame:
    """``nodes`` with their ``number`` in the tree, by ``place`` and digest, and the tree's ``total``.

    Rows are dealt out by ranges, so one large tree spreads over many tasks; a task's rows are
    numbered from the sizes of the tasks before it.
    """
    order = ["tree", "place", "digest"]
    nodes = written(nodes.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "at", F.monotonically_increasing_id()), "ordered").withColumn("task", F.expr("shiftright(at, 33)"))
    tasks = nodes.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy("tree")
    # a row for each task and tree; written, so that Spark knows its size when it picks the join
    tasks = written(tasks.select(
        "tree", "task", (F.sum("rows").over(whole.orderBy("task")) - F.col("rows") - F.col("first")).alias("shift"),
        F.sum("rows").over(whole).alias("total")), "tasks")
    return nodes.join(tasks, ["tree", "task"]).select(
        "tree", "row", "digest", (F.col("at") + F.col("shift")).alias("number"), "total")


def _levels(digests: list[str], fanout: int, at_least: int) -> list[list[str]]:
    """The nodes of a block from its leaves up to one node, and ``at_least`` so many levels above them."""
    levels = [digests]
    while len(levels[-1]) > 1 or len(levels) <= at_least:
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i:i + fanout]).encode()).hexdigest()
                       for i in range(0, len(below), fanout)])
    return levels


def _block_levels(block: pa.Table, fanout: int, levels: int) -> tuple[pa.Table, list[list[str]]]:
    block = block.sort_by("number")
    larger = block["total"][0].as_py() > fanout ** levels
    return block, _levels(block["digest"].to_pylist(), fanout, levels if larger else 0)


def _exchange(blocks: DataFrame, width: int, fanout: int) -> DataFrame:
    """One round between subtrees of ``width`` blocks: each block learns its neighbours' roots.

    An incomplete subtree has fewer blocks than its neighbours; they take turns in sending to
    the places that have no counterpart.
    """
    sent = (
        blocks.withColumn("start", F.expr(f"block - block % {width}"))
        .withColumn("offset", F.explode(F.expr(f"sequence(block - start, {width - 1}L, least({width}L, blocks - start))")))
        .withColumn("group", F.expr(f"start - start % {width * fanout}"))
        .withColumn("to", F.explode(F.expr(f"transform(sequence(0L, {fanout - 1}L), i -> group + i * {width} + offset)")))
        .where("to < blocks")
    )
    met = sent.groupBy("tree", F.col("to").alias("block")).agg(
        F.first("blocks").alias("blocks"), F.sort_array(F.collect_list(F.struct("start", "node"))).alias("run"),
        F.first(F.when(F.col("block") == F.col("to"), F.col("path")), ignorenulls=True).alias("path"))

    def joined(which: str) -> str:
        return f"array_join(transform(filter(run, x -> {which}), x -> x.node), '')"

    own = f"block - block % {width}"
    return met.select(
        "tree", "block", "blocks", F.sha2(F.expr(joined("true")).cast("binary"), 256).alias("node"),
        F.expr(f"concat(path, array(named_struct('before', {joined(f'x.start < {own}')}, "
               f"'after', {joined(f'x.start > {own}')})))").alias("path"))


def _blocks(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """``tree, block, node, path``: the root that each block's tree has, and the way up from the block."""
    def block_root(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        total = block["total"][0].as_py()
        node = _block_levels(block, fanout, levels)[1][-1][0]
        return pa.table({"tree": [key[0]], "block": [key[1]], "blocks": [-(-total // fanout ** levels)], "node": [node]})

    blocks = written(
        nodes.groupBy("tree", "block").applyInArrow(block_root, "tree string, block long, blocks long, node string")
        .withColumn("path", F.expr(f"cast(array() as {PATH})")), "blocks")
    most = blocks.agg(F.max("blocks")).first()[0] or 0
    width, done = 1, []
    while width < most:
        done.append(blocks.where(F.col("blocks") <= width))
        blocks = written(_exchange(blocks.where(F.col("blocks") > width), width, fanout), "exchange")
        width *= fanout
    for finished in done:
        blocks = blocks.unionByName(finished)
    return blocks.drop("blocks")


def _paths(nodes: DataFrame, blocks: DataFrame, fanout: int, levels: int) -> DataFrame:
    """``row, digest, node, path`` of every leaf: its way up inside the block, then the block's."""
    def leaf_paths(block: pa.Table, above: pa.Table) -> pa.Table:
        block, inside = _block_levels(block, fanout, levels)
        before, after = [], []
        for level in inside[:-1]:
            runs = [level[i:i + fanout] for i in range(0, len(level), fanout)]
            before.append(["".join(run[:i]) for run in runs for i in range(len(run))])
            after.append(["".join(run[i + 1:]) for run in runs for i in range(len(run))])
        steps = above["path"][0].as_py()
        leaves = range(len(block))
        ways = [
            pa.array([x for leaf in leaves for x in (*(level[leaf // fanout ** i] for i, level in enumerate(side)), *upper)],
                     pa.string())
            for side, upper in ((before, [s["before"] for s in steps]), (after, [s["after"] for s in steps]))]
        ends = np.arange(len(block) + 1, dtype=np.int32) * (len(before) + len(steps))
        path = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(ways, ["before", "after"]))
        return pa.table({"row": block["row"], "digest": block["digest"],
                         "node": pa.array([above["node"][0].as_py()] * len(block)), "path": path})

    row = nodes.schema["row"].dataType.simpleString()
    return nodes.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(
        leaf_paths, f"row {row}, digest string, node string, path {PATH}")


def inclusion_proofs(rows: DataFrame, columns: list[str], order_by: str = "doc_id", group_by: str = "lang",
                     carry: list[str] | None = None, fanout: int = FANOUT, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Every row's ``leaf`` (digest of ``columns``), ``subroot``, ``root`` and ``path``.

    Adds them to the columns in ``carry`` (default: ``order_by``); input columns with these names
    are replaced. ``path`` lists, level by level, the joined digests before and after the row's
    own node (see :func:`folded_root`). Leaves stand in ascending order of ``order_by``, nulls
    first, equal values by their digest; groups by the UTF-8 bytes of their text, the null group
    first. Equal rows are leaves of their own. A lone row is its group's root, and a lone group's
    root that of the dataset. An empty table gives no rows.
    """
    carry = [c for c in (carry or [order_by]) if c not in PROOF_COLUMNS]
    # written first: numbering reads its input twice, and should not read and hash whole rows again
    leaves = written(rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(f"`{group_by}`").cast("string")), F.lit("")).alias("tree"),
        F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), F.col(f"`{order_by}`").alias("place"),
        row_digest(*[F.col(f"`{c}`") for c in columns]).alias("digest")), "leaves")

    def cut(nodes: DataFrame) -> DataFrame:
        return _numbered(nodes).withColumn("block", F.expr(f"number div {fanout ** block_levels}"))

    leaves = cut(leaves)
    blocks = _blocks(leaves, fanout, block_levels)
    subroots = cut(blocks.where("block = 0").select(
        F.lit("").alias("tree"), F.struct("tree").alias("row"), F.col("tree").alias("place"), F.col("node").alias("digest")))
    upper = _paths(subroots, _blocks(subroots, fanout, block_levels), fanout, block_levels)
    roots = written(upper.select("row.tree", F.col("node").alias("root"), F.col("path").alias("upper")), "roots")
    blocks = blocks.join(roots, "tree").select(
        "tree", "block", F.concat("node", "root").alias("node"), F.concat("path", "upper").alias("path"))
    return _paths(leaves, blocks, fanout, block_levels).select(
        "row.*", F.col("digest").alias("leaf"), F.substring("node", 1, 64).alias("subroot"),
        F.substring("node", 65, 64).alias("root"), "path")
