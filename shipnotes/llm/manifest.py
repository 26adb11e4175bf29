"""Merkle manifests of tables: one digest for a whole table, and proofs that a row belongs to it.

Rows fall into trees by a key, in a fixed order. Every eight consecutive nodes have a
parent, until one node remains; the nodes that remain of all trees are the leaves of
one last tree, whose top is the table's root.

Only every few levels are stored. A proof needs the levels between them too, so the
task that writes the proofs of an aligned subtree computes its missing nodes from the
stored ones below, takes the siblings and forgets the nodes.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipnotes.llm.common import written

FANOUT = 8
# Levels from one stored level to the next. A task holds FANOUT ** LEVELS nodes at a time.
LEVELS = 3
# Where a node stands among its siblings in a step of a proof.
NODE = "*"


def leaf_digest(*columns: str) -> Column:
    """The digest of a row's values: ``-`` for a null, else the bytes of the value's text after their number."""

    def field(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[field(c) for c in columns]), 256)


def parents(nodes: list[str]) -> list[str]:
    """The digest of each run of eight nodes; the last run may be shorter."""
    runs = ("".join(nodes[i : i + FANOUT]) for i in range(0, len(nodes), FANOUT))
    return [hashlib.sha256(r.encode()).hexdigest() for r in runs]


def subtree(nodes: list[str], size: int, levels: int) -> list[list[str]]:
    """``nodes`` and the nodes above them, up to the next stored level or the top.

    ``size`` is the number of nodes that the whole tree has beside and including
    ``nodes``: it alone tells where the top is.
    """
    found = [nodes]
    while len(found) <= levels and size > 1:
        found.append(parents(found[-1]))
        size = math.ceil(size / FANOUT)
    return found


def steps(nodes: list[str]) -> list[str]:
    """For each node its run of siblings, in which :data:`NODE` takes its place."""
    found = []
    for i in range(len(nodes)):
        start = i - i % FANOUT
        found.append("".join([*nodes[start:i], NODE, *nodes[i + 1 : start + FANOUT]]))
    return found


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by the steps of its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.replace(step, F.lit(NODE), node), 256))


def siblings(proof: Column) -> Column:
    """The digests that a proof consists of, from the lowest level up and from left to right, as one text."""
    return F.replace(F.array_join(proof, ""), F.lit(NODE), F.lit(""))


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``index`` (from 0) within their ``tree`` and its ``size``.

    The rows are stored in order, a tree spread over as many tasks as it needs; counts
    for each task then tell how many nodes of a tree come before a task's own.
    """
    ordered = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = written(ordered.withColumn("at", F.monotonically_increasing_id()), "ordered-nodes")
    rows = rows.withColumn("task", F.shiftright("at", 33))
    counts = rows.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select(
        F.col("tree").alias("of_tree"),
        F.col("task").alias("of_task"),
        (F.coalesce(before, F.lit(0)) - F.col("first")).alias("offset"),
        F.sum("n").over(tree).alias("size"),
    )
    found = rows.join(counts, F.col("tree").eqNullSafe(F.col("of_tree")) & (F.col("task") == F.col("of_task")))
    return written(found.select(*nodes.columns, (F.col("at") + F.col("offset")).alias("index"), "size"), "nodes")


def _stored_levels(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """``leaves`` and the stored levels above them, up to one node for each tree."""
    span = FANOUT**levels

    def above(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("index")
        index, size = nodes.column("index")[0].as_py(), nodes.column("size")[0].as_py()
        node = subtree(nodes.column("node").to_pylist(), size, levels)[-1]
        row = {"index": [index // span], "size": [math.ceil(size / span)], "node": node}
        return pa.table({"tree": nodes.column("tree")[:1], **row})

    found = [leaves]
    while len(found) == 1 or (found[-1].agg(F.max("size")).first()[0] or 0) > 1:
        groups = found[-1].select("tree", "index", "size", "node").groupBy("tree", F.expr(f"index div {span}"))
        found.append(written(groups.applyInArrow(above, "tree string, index bigint, size bigint, node string"), "nodes"))
    return found


def _proven(stored: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The leaves of ``stored`` levels with their ``proof``, and the ``subroot`` that ``above`` has for their tree.

    ``above`` has the ``proof`` of each tree's top.
    """
    span = FANOUT**levels

    def prove(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("index")
        inner = subtree(nodes.column("node").to_pylist(), nodes.column("size")[0].as_py(), levels)
        own, rest = [steps(level) for level in inner[:-1]], above.column("proof")[0].as_py()
        proofs = [[s[i // FANOUT**k] for k, s in enumerate(own)] + rest for i in range(len(nodes))]
        nodes = nodes.append_column("proof", pa.array(proofs, pa.list_(pa.string())))
        return nodes.append_column("subroot", pa.array(above.column("subroot").to_pylist() * len(nodes), pa.string()))

    for nodes in reversed(stored[:-1]):
        schema = T.StructType([*nodes.schema, *above.select("proof", "subroot").schema])
        groups = nodes.groupBy("tree", F.expr(f"index div {span}"))
        above = groups.cogroup(above.groupBy("tree", "index")).applyInArrow(prove, schema)
    return above


@dataclass(frozen=True)
class Manifest:
    """The stored levels of a table's trees, and of the tree over them, from the leaves up."""

    trees: list[DataFrame]
    top: list[DataFrame]
    levels: int
    # The digest of the whole table, or None if it is empty.
    root: str | None

    def proofs(self) -> DataFrame:
        """Each ``row`` with its ``leaf``, the ``subroot`` of its tree and its ``proof``.

        A proof has a step for each level from the leaf to the root: the digests of the
        node's run, with ``*`` in its own place. ``folded(leaf, proof)`` gives the root.
        """
        none = F.array().cast("array<string>").alias("proof")
        tops = _proven(self.top, self.top[-1].select("tree", "index", none, F.lit("").alias("subroot")), self.levels)
        above = tops.select("row.tree", F.lit(0).cast("bigint").alias("index"), "proof", F.col("node").alias("subroot"))
        return _proven(self.trees, above, self.levels).select("row", F.col("node").alias("leaf"), "subroot", "proof")


def build(rows: DataFrame, tree: str, order: list[str], leaf: Column, levels: int = LEVELS) -> Manifest:
    """The manifest of ``rows``: a tree for each value of ``tree``, its leaves by ``order``.

    ``leaf`` is a row's digest, and decides between rows that are equal in ``order``.
    Nulls come first, in a tree of their own where ``tree`` is null. All columns of ``rows``
    stay together in a column ``row``, so their names are free. Every ``levels`` levels one
    is stored. The digests are stored before they are ordered, as ordering reads them twice.
    """
    row = F.struct("*").alias("row")
    leaves = rows.select(F.col(tree).cast("string").alias("tree"), leaf.alias("node"), row)
    trees = _stored_levels(_numbered(written(leaves, "leaves"), [*(f"row.`{c}`" for c in order), "node"]), levels)
    subroots = trees[-1].select(F.lit("").alias("tree"), "node", F.struct("tree").alias("row"))
    top = _stored_levels(_numbered(subroots, ["row.tree"]), levels)
    found = top[-1].select("node").first()
    return Manifest(trees, top, levels, found and found["node"])
