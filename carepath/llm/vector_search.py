"""Exact search for the vectors with the largest inner products, by pairs of cover trees.

Candidates are cut into blocks of bounded size, as few as keep all cores busy. The task of a block
builds cover trees over it once. Then all queries stream past, in groups with a tree of their own that
is walked together with each of the block's trees. A pair of tree nodes cannot hold a product above

    q.c + |q| r + |c| s + r s

for centres q and c with covering radii s and r, so it is skipped when that is below the worst kth
score among the node's queries. Each query's best of every block then meet in one short list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Numbers in a block of candidates, at most and (unless there are fewer) at least. Every query is sent to each block.
MOST_NUMBERS = 4_000_000
FEWEST_NUMBERS = 250_000
#: Vectors in a tree of candidates and of queries, and in a tree node that is not divided.
CANDIDATE_BLOCK = 4096
QUERY_BLOCK = 512
LEAF = 64
#: Every so many vectors by id is a query.
QUERY_EVERY = 50
NEIGHBOURS = 5


@dataclass
class Node:
    """A ball around ``centre`` that covers the rows ``members``; children cover them at half the radius."""

    centre: np.ndarray
    radius: float
    members: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, members: np.ndarray | None = None, centre: np.ndarray | None = None) -> Node:
    """A tree whose nodes halve the covering radius level by level, with centres apart by as much."""
    members = np.arange(len(points)) if members is None else members
    centre = points[members].mean(axis=0) if centre is None else centre
    distance = np.linalg.norm(points[members] - centre, axis=1)
    node = Node(centre, float(distance.max(initial=0)), members)
    if len(members) <= LEAF or node.radius == 0:
        return node
    loose: list[np.ndarray] = []
    # Where so many balls were nearly empty, the vectors left are too far apart to be worth more of them.
    while len(members) and len(loose) < LEAF:
        near = np.linalg.norm(points[members] - points[members[0]], axis=1) <= node.radius / 2
        group = members[near]
        if len(group) > LEAF // 4:
            node.children.append(cover_tree(points, group, points[members[0]]))
        else:
            loose.append(group)
        members = members[~near]
    rest = np.concatenate([*loose, members])
    for start in range(0, len(rest), LEAF):
        part = rest[start : start + LEAF]
        middle = points[part].mean(axis=0)
        node.children.append(Node(middle, float(np.linalg.norm(points[part] - middle, axis=1).max()), part))
    return node


def best_products(
    queries: np.ndarray, query_ids: np.ndarray, held: list[tuple[np.ndarray, np.ndarray, Node]], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """(scores, ids) of the ``k`` largest products per query, ties to the smaller id, never its own id.

    ``held`` lists the candidates as points, ids and the points' cover tree. Values are whole numbers
    held as doubles, exact up to 2**53. Missing places score -inf.
    """
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def score(q: Node, members: np.ndarray) -> None:
        new = queries[q.members] @ points[members].T
        new[query_ids[q.members][:, None] == ids[members][None, :]] = -np.inf
        # Few queries find a better one in a node once they have seen some.
        better = new.max(axis=1) >= scores[q.members, -1]
        rows, new = q.members[better], new[better]
        if len(rows):
            new = np.concatenate([scores[rows], new], axis=1)
            names = np.concatenate([found[rows], np.broadcast_to(ids[members], (len(rows), len(members)))], axis=1)
            order = np.lexsort((names, -new), axis=1)[:, :k]
            scores[rows], found[rows] = np.take_along_axis(new, order, 1), np.take_along_axis(names, order, 1)

    def bounds(q: Node, nodes: list[Node]) -> np.ndarray:
        centres, radii = np.stack([n.centre for n in nodes]), np.array([n.radius for n in nodes])
        length = np.linalg.norm(q.centre)
        most = centres @ q.centre + length * radii + np.linalg.norm(centres, axis=1) * q.radius + q.radius * radii
        return most + 1e-9 * np.abs(most) + 1e-3

    def visit(q: Node, c: Node) -> None:
        if q.children and (q.radius > c.radius or not c.children):
            for part in q.children:
                if bounds(part, [c])[0] >= scores[part.members, -1].min():
                    visit(part, c)
        elif c.children:
            most = bounds(q, c.children)
            for i in np.argsort(-most):
                if most[i] < scores[q.members, -1].min():
                    break
                visit(q, c.children[i])
        else:
            score(q, c.members)

    asked = cover_tree(queries)
    for points, ids, tree in held:
        visit(asked, tree)
    return scores, found


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, int], bool, np.ndarray, np.ndarray]]:
    """The stretches of a batch with one block and one role: (block, are they queries, points, ids)."""
    length, block, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "block", "asks"))
    ends = np.flatnonzero((np.diff(length) != 0) | (np.diff(block) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
    for first, last in zip([0, *ends], [*ends, len(block)], strict=True):
        rows = batch.slice(first, last - first)
        points = rows.column("vector").flatten().to_numpy().astype(float).reshape(len(rows), -1)
        yield (length[first], block[first]), bool(asks[first]), points, rows.column("vec_id").to_numpy()


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, waiting, held = None, [], []
        for block, asks, points, ids in (r for batch in batches if len(batch) for r in _runs(batch)):
            if block != here:
                here, waiting, held = block, [], []
            if not asks:
                waiting.append((points, ids))
                continue
            if waiting:
                # The first queries of a block come after all of its candidates.
                all_points, all_ids = (np.concatenate(parts) for parts in zip(*waiting, strict=True))
                cuts = [slice(i, i + CANDIDATE_BLOCK) for i in range(0, len(all_ids), CANDIDATE_BLOCK)]
                waiting, held = [], [(all_points[c], all_ids[c], cover_tree(all_points[c])) for c in cuts]
            for i in range(0, len(ids), QUERY_BLOCK):
                some = ids[i : i + QUERY_BLOCK]
                scores, found = best_products(points[i : i + QUERY_BLOCK], some, held, k)
                real = np.isfinite(scores)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(some, real.sum(axis=1))), pa.array(found[real]), pa.array(scores[real].astype(np.int64))],
                    ["query_id", "vec_id", "score"])

    return run


def nearest_by_product(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` largest inner products of each query.

    Both tables hold vec_id and ``vector``, an array of whole numbers. Ties go to the smaller
    vec_id, and rows with the query's own id are no candidates. Only vectors of equal length meet.
    Null and empty vectors and those with a null take no part. Other columns are ignored.
    """

    def usable(rows: DataFrame) -> DataFrame:
        clean = rows.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"), F.size("vector").alias("length"))
        return clean.filter((F.col("length") > 0) & ~F.exists("vector", F.isnull))

    held = usable(vectors)
    numbers = held.agg(F.sum("length")).first()[0] or 0
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    count = 1 + max(numbers // MOST_NUMBERS, min(numbers // FEWEST_NUMBERS, 4 * cores))
    block = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(count)).cast("int")
    # Every query visits every block of candidates.
    rows = held.select("length", block.alias("block"), F.lit(False).alias("asks"), "vec_id", "vector").unionByName(
        usable(queries).select("length", F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("block"), F.lit(True).alias("asks"),
                               "vec_id", "vector"))
    met = rows.repartition("length", "block").sortWithinPartitions("length", "block", "asks")
    best = met.mapInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest embeddings of every 50th one, with components in steps of 1/256."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    finite = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    vectors = rows.filter(finite).select("vec_id", F.transform("x", lambda v: F.floor(v * 256)).alias("vector"))
    return nearest_by_product(vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0))
