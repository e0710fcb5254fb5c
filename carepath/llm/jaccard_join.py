"""Similarity join of documents on the Jaccard overlap of their word-shingle sets.

Two documents link when their sets overlap by at least the threshold. The join finds every group
of documents connected by links, without comparing or listing all pairs of a group:

1. Documents with equal sets become one node. Shingles that only one set holds cannot be shared;
   a set with more of them than a link may miss has no partner and is done.
2. The rest order their shingles from rare to frequent and index a prefix of them. A rare shingle
   is a signature by itself. Frequent shingles are signatures in combinations of two, for which
   the prefix is extended until some signature must survive whatever a link may miss.
3. All nodes under a signature are verified against the smallest of them, the pivot. What their
   overlaps with the pivot allow is then an upper bound for their overlap with each other, and
   only pairs within that bound that are not yet connected are verified too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.components import connected_components
from carepath.llm.shingles import SHINGLE_WORDS, mix, shingle_set, slices
from carepath.session import Scratch

THRESHOLD_PERCENT = 75
#: A shingle in more sets than this is frequent: it is indexed only in combination with another.
RARE_SETS = 8
#: Frequent shingles are dealt into classes of about this many per document before combining.
CLASS_SHINGLES = 8
#: Sets smaller than this have too few shingles to combine, and index each by itself.
SMALL_SET = 8
#: Up to this many ids (8 MB) are broadcast; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def _needed(size: int, percent: int) -> int:
    """The least overlap that a set of this size must have with any partner."""
    return -(-size * percent // 100)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *arrays])))


def _set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sets(docs: DataFrame, words: int, keep: str) -> DataFrame:
    """(doc_id, set_id, size, shingles) of every text; ``keep`` says which shingles to list.

    "none", "all", or "third": the lowest third of the hash range, the same one in every document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = {"none": lambda s: s[:0], "all": lambda s: s, "third": lambda s: s[: np.searchsorted(s, np.uint64(2**64 // 3))]}
        for batch in batches:
            for some in slices(batch.column("text")):
                found = [shingle_set(text.as_py(), words) for text in batch.column("text")[some]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[some], pa.array(map(_set_id, found), pa.int64()), pa.array(map(len, found), pa.int64()),
                     _lists([parts[keep](s).astype(np.int64) for s in found])],
                    ["doc_id", "set_id", "size", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, set_id long, size long, shingles array<long>")


def signatures(size: int, shingles: np.ndarray, counts: np.ndarray, percent: int = THRESHOLD_PERCENT) -> np.ndarray:
    """The signatures of a set; two sets that link have one in common.

    ``shingles`` are the set's shingles that other sets hold too, ``counts`` how many sets hold
    each. A partner may lack ``size - needed`` of the set's shingles. Rare ones cover one such
    loss each; a class of c combined ones covers c - 1, since it takes two survivors to make a
    pair. The prefix stops once it covers one loss more than a partner may have. Classes depend
    on the size only through bands, and every set uses its own band and the next, so that sets
    of different sizes that may link use one in common.
    """
    order = np.lexsort((shingles, counts))
    shingles, frequent = shingles[order], counts[order] > RARE_SETS
    band = int(np.log(size) / np.log(100 / percent))
    found: list[np.ndarray] = []
    for tag in (band, band + 1):
        largest = (100 / percent) ** tag
        combine = largest >= SMALL_SET
        classes = max(1, int(largest) // CLASS_SHINGLES)
        left = size - _needed(size, percent) + 1 - (size - len(shingles))
        single: list[int] = []
        dealt: dict[int, list[int]] = {}
        for shingle, often in zip(shingles.tolist(), frequent.tolist(), strict=True):
            if left <= 0:
                break
            if often and combine:
                members = dealt.setdefault(shingle % classes, [])
                members.append(shingle)
                left -= len(members) > 1
            else:
                single.append(shingle)
                left -= 1
        pairs = np.array([p for members in dealt.values() for p in combinations(members, 2)], np.int64).reshape(-1, 2)
        keys = np.concatenate([np.array(single, np.int64).view(np.uint64), mix(pairs[:, 0].view(np.uint64)) + pairs[:, 1].view(np.uint64)])
        found.append(mix(keys + np.uint64(tag)))
    return np.unique(np.concatenate(found)).view(np.int64)


def _signature_rows(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                node, size = batch.column("set_id")[i].as_py(), batch.column("size")[i].as_py()
                common = batch.column("common")[i].values
                keys = signatures(size, common.field("shingle").to_numpy(), common.field("n_sets").to_numpy(), percent)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(np.full(len(keys), node)), pa.array(np.full(len(keys), size - len(common)))],
                    ["signature", "node", "own"])

    return run


def _with_partners(sets: DataFrame, docs: DataFrame, words: int, percent: int, scratch: Scratch) -> DataFrame:
    """The sets that may have a partner, with all their shingles.

    A shingle whose smallest and largest set are the same lies in one set only. Counting these
    over a third of the hash range already rules out nearly every set without a near copy, and
    never one that has a partner: a partner lacks every shingle that the set holds alone.
    """
    thirds = _sets(docs, words, "third").select("set_id", F.explode("shingles").alias("shingle"))
    alone = (
        thirds.groupBy("shingle").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last"))
        .filter("set_id = last").groupBy("set_id").agg(F.count("*").alias("alone"))
    )
    may_miss = F.col("size") - F.ceil(F.col("size") * percent / 100)
    left = sets.join(alone, "set_id", "left").filter(F.coalesce("alone", F.lit(0)) <= may_miss)
    left = scratch.store(left.select("set_id", "doc_id"))
    ids = left.select("doc_id").distinct()
    # Sending few ids to every executor spares a shuffle of all texts.
    texts = docs.join(F.broadcast(ids) if left.count() <= BROADCAST_IDS else ids, "doc_id")
    found = _sets(texts, words, "all").join(left.select("set_id"), "set_id", "left_semi")
    return found.select("set_id", "size", "shingles").dropDuplicates(["set_id"])


def _overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Adds both sizes, the overlap and what b lacks of a to pairs of sets (a, b)."""
    a = sets.select(F.col("set_id").alias("a"), F.col("size").alias("size_a"), F.col("shingles").alias("in_a"))
    b = sets.select(F.col("set_id").alias("b"), F.col("size").alias("size_b"), F.col("shingles").alias("in_b"))
    overlap = F.size(F.array_intersect("in_a", "in_b")).cast("long").alias("overlap")
    return pairs.join(a, "a").join(b, "b").select(*pairs.columns, "size_a", "size_b", overlap, *_lacks("in_a", "in_b"))


#: Bits that say which parts of a pivot's set a node lacks, in words of 64.
LACK_WORDS = 8


def _lacks(pivot: str, node: str) -> list[Column]:
    """Which classes of shingles, by hash, hold one that the pivot has and the node lacks, one bit each."""
    lacking = F.array_except(pivot, node)

    def word(k: int) -> Column:
        inside = F.filter(lacking, lambda x: F.shiftright(x, 6).bitwiseAND(F.lit(LACK_WORDS - 1)) == k)
        one, place = F.lit(1).cast("long"), F.lit(63)
        return F.aggregate(
            inside, F.lit(0).cast("long"),
            lambda bits, x: bits.bitwiseOR(F.call_function("shiftleft", one, x.bitwiseAND(place).cast("int"))))

    return [word(k).alias(f"lacks_{k}") for k in range(LACK_WORDS)]


def jaccard_groups(
    spark: SparkSession, docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = THRESHOLD_PERCENT
) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    ``component_id`` is the smallest doc_id reachable over links, the document's own included.
    A text that is null or has no words has no shingles and links with nothing. Rows that repeat
    a doc_id each get a row. Other columns of ``docs`` are ignored.
    """
    scratch = Scratch(spark, "jaccard-groups")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    described = scratch.store(_sets(docs, words, "none").drop("shingles"))
    sets = scratch.store(described.filter("size > 0").groupBy("set_id", "size").agg(F.min("doc_id").alias("doc_id")))
    near = scratch.store(_with_partners(sets, docs, words, percent, scratch))

    held = near.select("set_id", "size", F.explode("shingles").alias("shingle"))
    common = held.groupBy("shingle").agg(F.count("*").alias("n_sets")).filter("n_sets > 1")
    prefixes = held.join(common, "shingle").groupBy("set_id", "size").agg(F.collect_list(F.struct("shingle", "n_sets")).alias("common"))
    signed = scratch.store(prefixes.mapInArrow(_signature_rows(percent), "signature long, node long, own long"))

    # The set with the fewest shingles of its own stands nearest to the others of its group.
    pivots = (
        signed.groupBy("signature").agg(F.min(F.struct("own", "node")).alias("pivot"), F.count("*").alias("n"))
        .filter("n > 1").select("signature", F.col("pivot.node").alias("a"))
    )
    pairs = signed.join(pivots, "signature").select("a", F.col("node").alias("b"), "own").filter("a <> b").distinct()
    linked = F.col("overlap") * 100 >= (F.col("size_a") + F.col("size_b") - F.col("overlap")) * percent
    tested = scratch.store(_overlaps(pairs, near))
    links = tested.filter(linked).select("a", "b")
    tops = connected_components(links, scratch)

    def top_of(frame: DataFrame, node: str, name: str) -> DataFrame:
        named = tops.select(F.col("node").alias(node), F.col("component").alias(name))
        return frame.join(named, node, "left").withColumn(name, F.coalesce(name, node))

    spare = F.col("size_b") - F.col("own") - F.col("overlap")
    lacks = [f"lacks_{k}" for k in range(LACK_WORDS)]
    members = tested.select("a", "b", "size_a", F.col("size_b").alias("size"), "overlap", spare.alias("spare"), *lacks)
    members = scratch.store(top_of(top_of(members, "a", "pivot_top"), "b", "top"))
    x, y = members.filter("top <> pivot_top").alias("x"), members.alias("y")
    # Two nodes share at most what neither lacks of the pivot, and what both have beside it.
    lost = sum((F.bit_count(F.col(f"x.{c}").bitwiseOR(F.col(f"y.{c}"))) for c in lacks), F.lit(0))
    most = F.least("x.overlap", "y.overlap", F.col("x.size_a") - lost) + F.least("x.spare", "y.spare")
    rest = x.join(
        y,
        (F.col("x.a") == F.col("y.a")) & (F.col("x.top") != F.col("y.top"))
        & ((F.col("y.top") == F.col("y.pivot_top")) | (F.col("x.b") < F.col("y.b")))
        & (most * (100 + percent) >= (F.col("x.size") + F.col("y.size")) * percent),
    ).select(F.least("x.b", "y.b").alias("a"), F.greatest("x.b", "y.b").alias("b")).distinct()
    links = links.union(_overlaps(rest, near).filter(linked).select("a", "b"))
    tops = connected_components(links, scratch)

    grouped = scratch.store(top_of(sets.select("set_id", "doc_id"), "set_id", "top"))
    firsts = grouped.groupBy("top").agg(F.min("doc_id").alias("component_id"))
    components = grouped.join(firsts, "top").select("set_id", "component_id")
    result = scratch.store(
        described.join(components, "set_id", "left").select(
            "doc_id", F.col("size").alias("n_shingles"),
            F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
    )
    scratch.release(result)
    return result


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The groups of near-duplicate texts in the whole ``documents`` table."""
    return jaccard_groups(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
