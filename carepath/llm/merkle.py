"""A Merkle tree over the rows of a dataset: one digest for all of it, and a proof for every row.

Every group of rows (such as a language) has a tree of its own, and the roots of the groups are the
leaves of one more tree, so a group can be checked without the others. Parents are built by pivot:
conditional aggregates spread the children of a parent into columns, one per slot. Hashing the
joined columns gives the parent; leaving out a child's own column gives its siblings. A pivot takes
a few levels at once, so a tree of a billion rows needs ten shuffles, each of an eighth of the one before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.ordering import placed
from carepath.session import Scratch

FANOUT = 2
#: A pivot spreads the nodes below an ancestor over about this many columns.
SLOTS = 8


def leaf_digest(*columns: str | Column) -> Column:
    """The digest of a row's values: each with its length in bytes before it, so that none can pass for another."""

    def field(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def proof_text(siblings: str | Column) -> Column:
    """The digests of a proof, joined from the leaf's level up and from left to right."""
    return F.array_join(F.transform(siblings, lambda run: F.concat(run["left"], run["right"])), "")


def folded_root(leaf: str | Column, siblings: str | Column) -> Column:
    """The root that follows from a leaf and its proof. It is the dataset's root only if the leaf is unchanged."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(siblings, start, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]), 256))


def _levels(fanout: int) -> int:
    levels = 1
    while fanout ** (levels + 1) <= SLOTS:
        levels += 1
    return levels


def _joined(columns: list[str]) -> str:
    return f"concat_ws('', {', '.join(columns)})" if columns else "''"


def _pivoted(nodes: DataFrame, fanout: int) -> DataFrame:
    """The nodes below each ancestor in columns node_0, node_1, ..., with all digests up to the ancestor.

    Column ``digest_l_i`` is the i-th node l levels up. A tree that is down to one node stays as it is.
    """
    levels = _levels(fanout)
    slots = fanout**levels
    children = [F.expr(f"first(if(place % {slots} = {k}, node, null), true) AS node_{k}") for k in range(slots)]
    blocks = nodes.groupBy("tree", "size", F.expr(f"place div {slots} AS place")).agg(*children)
    blocks = blocks.selectExpr("*", *[f"node_{k}.digest AS digest_0_{k}" for k in range(slots)])
    for level in range(1, levels + 1):
        below = [f"digest_{level - 1}_{k}" for k in range(fanout ** (levels - level + 1))]
        runs = [below[i : i + fanout] for i in range(0, len(below), fanout)]
        blocks = blocks.selectExpr("*", *[
            f"if(size > {fanout ** (level - 1)} AND {run[0]} IS NOT NULL, sha2({_joined(run)}, 256), {run[0]}) AS digest_{level}_{i}"
            for i, run in enumerate(runs)])
    return blocks


def _siblings(slot: int, fanout: int) -> str:
    """What stands beside the node in a slot, and beside its ancestors, level by level."""
    runs = []
    for level in range(_levels(fanout)):
        own = slot // fanout**level
        first = own - own % fanout
        left = _joined([f"digest_{level}_{k}" for k in range(first, own)])
        right = _joined([f"digest_{level}_{k}" for k in range(own + 1, first + fanout)])
        runs.append(f"if(size > {fanout**level}, struct({left} AS left, {right} AS right), null)")
    return f"array_compact(array({', '.join(runs)}))"


def _raised(nodes: DataFrame, scratch: Scratch, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The pivots from the leaves up, and the top (tree, digest) of each tree.

    ``nodes`` has tree, size, place and node, a struct with the digest and whatever goes with it.
    """
    levels = _levels(fanout)
    tiers, left = [], nodes.agg(F.max("size")).first()[0] or 0
    while not tiers or left > 1:
        tiers.append(scratch.store(_pivoted(nodes, fanout)))
        left = -(-left // fanout**levels)
        nodes = tiers[-1].select(
            "tree", F.ceil(F.col("size") / fanout**levels).alias("size"), "place", F.struct(F.col(f"digest_{levels}_0").alias("digest")).alias("node"))
    return tiers, nodes.select("tree", F.col("node.digest").alias("digest"))


def _lowered(tiers: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """(tree, node, siblings, above) of every leaf.

    ``tops`` has, for the top of each tree, the siblings on its own way up and ``above``, which every leaf gets.
    """
    rows = tops.select("tree", F.lit(0).cast("long").alias("place"), "siblings", "above")
    for tier in reversed(tiers):
        slots = fanout ** _levels(fanout)
        children = F.expr(", ".join(
            f"if(node_{k} IS NULL, null, struct(place * {slots} + {k} AS place, node_{k} AS node, {_siblings(k, fanout)} AS beside))"
            for k in range(slots)).join(["array(", ")"]))
        found = tier.join(rows, ["tree", "place"]).select("tree", F.explode(F.array_compact(children)).alias("child"), "siblings", "above")
        rows = found.select("tree", "child.place", "child.node", F.concat("child.beside", "siblings").alias("siblings"), "above")
    return rows.select("tree", "node", "siblings", "above")


def manifest(
    spark: SparkSession, rows: DataFrame, columns: list[str], group: str, order: str, fanout: int = FANOUT, keep: list[str] | None = None
) -> DataFrame:
    """The Merkle tree of a dataset: one row per row of ``rows``, with its proof.

    Returns ``order``, the ``keep`` columns, leaf (the digest of ``columns``), subroot (the top of the
    row's ``group``), root, and siblings: the digests to the left and right of the leaf and of each
    ancestor, for ``folded_root``. Leaves stand in the order of ``order`` within their group, groups
    in their own order, nulls first. Rows equal in ``order`` stand in the order of their leaves, so
    repeated rows each have a place. A lone node is its own parent. An empty table has no rows and no root.
    """
    scratch = Scratch(spark, "merkle")
    kept = F.struct(F.col(order).alias("order"), *[F.col(c).alias(f"keep_{i}") for i, c in enumerate(keep or [])])
    leaves = scratch.store(rows.select(F.col(group).alias("group"), F.col(order).alias("order"), leaf_digest(*columns).alias("digest"), kept.alias("item")))
    nodes = placed(leaves, scratch, "group", "order", "digest").select("tree", "size", "place", F.struct("digest", "item").alias("node"))
    tiers, subroots = _raised(nodes, scratch, fanout)

    groups = scratch.store(subroots.select(F.lit(0).alias("whole"), F.col("tree").alias("group"), "digest"))
    nodes = placed(groups, scratch, "whole", "group").select("tree", "size", "place", F.struct("digest", "group").alias("node"))
    group_tiers, root = _raised(nodes, scratch, fanout)
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    tops = _lowered(group_tiers, root.select("tree", nothing.alias("siblings"), F.col("digest").alias("above")), fanout)
    tops = tops.select(F.col("node.group").alias("tree"), "siblings", F.struct(F.col("node.digest").alias("subroot"), F.col("above").alias("root")).alias("above"))

    found = _lowered(tiers, scratch.store(tops), fanout).select(
        F.col("node.item.order").alias(order), *[F.col(f"node.item.keep_{i}").alias(c) for i, c in enumerate(keep or [])],
        F.col("node.digest").alias("leaf"), "above.subroot", "above.root", "siblings")
    scratch.release(found)
    return found
