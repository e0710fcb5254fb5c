"""A trie of the openings that conversations share, to see and save what a model would read twice.

Each turn becomes an id, and the ids of a few turns stand side by side in columns, so that one SQL
ROLLUP over these columns groups the conversations by all their prefixes at once; grouping_id tells
the depth. Long conversations continue in further rows of columns, keyed by the node that the row
before ended in. A node's id combines the hashes of its turns, so any row can tell where it starts
without waiting for the others, and all rows are rolled up together.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.ordering import join_to_one, placed, with_earlier
from carepath.session import Scratch

#: Turns side by side in one row. Every row is grouped once more for each of them.
TURNS = 8
_COLUMNS = [f"turn_{k}" for k in range(TURNS)]
#: Ids that are joined into one text before the texts of a node are hashed in order.
JOINED_IDS = 256


def _blocks(said: DataFrame) -> DataFrame:
    """Rows of ``TURNS`` turns (conv_id, start, turn_0, turn_1, ...) with the node where each row starts.

    A turn or node is told by two 64-bit hashes, a and b, and has its length in bytes. A node's
    hashes are those of its turns, each with its place, combined by exclusive or.
    """
    said = said.selectExpr(
        "conv_id", f"place div {TURNS} AS block", f"place % {TURNS} AS slot", "bytes", "xxhash64(place, a) AS a", "xxhash64(place, b) AS b")
    spread = [F.expr(f"max(if(slot = {k}, {c}, null)) AS {c}_{k}") for k in range(TURNS) for c in ("a", "b", "bytes")]
    rows = said.groupBy("conv_id", "block").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("bytes").alias("bytes"), *spread)
    rows = with_earlier(rows, "conv_id", "block", start_a=(F.bit_xor, "a"), start_b=(F.bit_xor, "b"), start_bytes=(F.sum, "bytes"))
    turns = [f"if(a_{k} IS NULL, null, struct(a_{k} AS a, b_{k} AS b, bytes_{k} AS bytes)) AS {c}" for k, c in enumerate(_COLUMNS)]
    return rows.selectExpr("conv_id", f"struct(block * {TURNS} AS depth, start_a AS a, start_b AS b, start_bytes AS bytes) AS start", *turns)


def _nodes(blocks: DataFrame, *totals: Column) -> DataFrame:
    """Every node with its id, its parent's id, the bytes above its last turn, and ``totals`` over its conversations."""
    rolled = blocks.rollup("start", *_COLUMNS).agg(F.grouping_id().alias("rolled"), *totals)
    filled = " + ".join(f"int({c} IS NOT NULL)" for c in _COLUMNS)
    last = f"coalesce({', '.join(reversed(_COLUMNS))})"

    def mixed(field: str, sign: str) -> str:
        return f" {sign} ".join([f"start.{field}", *[f"coalesce({c}.{field}, 0)" for c in _COLUMNS]])

    rolled = rolled.selectExpr("*", f"{TURNS} - bit_count(rolled) AS below", f"{last} AS last", f"{mixed('a', '^')} AS a", f"{mixed('b', '^')} AS b")
    # Shorter conversations leave columns empty, which makes groups that are no nodes. A row's start is the last node of the row before it.
    found = rolled.filter(f"{filled} = below AND (below > 0 OR start.depth = 0)")
    names = [c for c in rolled.columns if c not in ("start", "rolled", "below", "last", "a", "b", *_COLUMNS)]
    return found.selectExpr(
        "start.depth + below AS depth", "struct(start.depth + below AS depth, a, b) AS id",
        "if(last IS NULL, null, struct(start.depth + below - 1 AS depth, a ^ last.a AS a, b ^ last.b AS b)) AS parent",
        f"{mixed('bytes', '+')} - coalesce(last.bytes, 0) AS above", *names)


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring conversations that end in one node as a text of their ids."""
    for batch in batches:
        keys = np.stack([batch.column(i).to_numpy() for i in range(3)])
        changes = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        starts = np.unique(np.concatenate([np.arange(0, batch.num_rows, JOINED_IDS), changes])).astype(int)
        ids = batch.column(3).to_pylist()
        texts = [",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(ids)], strict=True)]
        yield pa.RecordBatch.from_arrays([*[c.take(pa.array(starts)) for c in batch.columns], pa.array(texts, pa.string())], ["depth", "a", "b", "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's texts, which follow each other, over any number of batches."""

    def row(key: tuple, digest) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"depth": key[0], "a": key[1], "b": key[2], "digest": digest.hexdigest()}])

    last, digest = None, sha256()
    for batch in batches:
        done = []
        for *key, ids in zip(*[batch.column(i).to_pylist() for i in (0, 1, 2, 4)], strict=True):
            if key == last:
                digest.update(b"," + ids.encode())
            else:
                if last is not None:
                    done.append(row(last, digest))
                last, digest = key, sha256(ids.encode())
        yield from done and [pa.Table.from_batches(done).combine_chunks().to_batches()[0]]
    if last is not None:
        yield row(last, digest)


def _ends(conversations: DataFrame) -> DataFrame:
    """(id, ends_sha256) of every node in which a conversation ends."""
    rows = conversations.select("id.depth", "id.a", "id.b", "conv_id")
    ids = rows.repartitionByRange("depth", "a", "b", "conv_id").sortWithinPartitions("depth", "a", "b", "conv_id")
    ids = ids.mapInArrow(_joined_ids, "depth long, a long, b long, first long, ids string")
    ids = ids.repartition("depth", "a", "b").sortWithinPartitions("depth", "a", "b", "first")
    return ids.mapInArrow(_digests, "depth long, a long, b long, digest string").selectExpr("struct(depth, a, b) AS id", "digest AS ends_sha256")


def prefix_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    A node stands for the first ``depth`` turns, equal in role and text, and has:

    - conv_id, the smallest conversation that starts with them, and parent_conv_id, that of the node above;
    - n_convs, conversations that start with them; n_children; n_leaves, ends of the trie at or below it;
    - saved_tokens, bytes of text that need not be read again here and below when each node is read once;
    - ends_sha256, the digest of the ids of the conversations that end here, ascending, with commas between.

    Turns stand in the order of ``turn``, nulls first; equal ones in an order that depends on what they
    say. A null role or text counts as empty, and rows without a conv_id are no conversation's.
    ``conversations`` (conv_id) may name some that have no turns; they start and end at the root.
    Without any conversation there is no node. Other columns are ignored.
    """
    scratch = Scratch(spark, "prefix-trie")
    said = turns.filter("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id", "turn", "bigint(octet_length(coalesce(text, ''))) AS bytes",
        *[f"xxhash64({seed}, coalesce(role, ''), coalesce(text, '')) AS {name}" for seed, name in enumerate("ab")])
    said = placed(scratch.store(said), scratch, "conv_id", "turn", "a", "b")
    blocks = scratch.store(_blocks(said))
    if conversations is not None:
        silent = conversations.selectExpr("bigint(conv_id) AS conv_id").filter("conv_id IS NOT NULL").distinct().join(blocks.select("conv_id"), "conv_id", "left_anti")
        silent = silent.selectExpr("conv_id", "struct(0L AS depth, 0L AS a, 0L AS b, 0L AS bytes) AS start", *[f"null AS {c}" for c in _COLUMNS])
        blocks = scratch.store(blocks.union(silent))

    nodes = scratch.store(_nodes(blocks, F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")))
    children = nodes.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("n_children"))
    nodes = scratch.store(nodes.join(children, "id", "left").fillna(0, ["n_children"]))

    # A conversation repeats the turns above the first node of which it is the smallest conversation; one that is nowhere the smallest repeats all.
    own = nodes.groupBy("conv_id").agg(F.min("above").alias("shared"), F.expr("max(int(n_children = 0)) AS leaf"))
    length = " + ".join(f"coalesce({c}.bytes, 0)" for c in _COLUMNS)
    ends = [f"bit_xor({'^'.join([f'coalesce({c}.{h}, 0)' for c in _COLUMNS])}) AS {h}" for h in "ab"]
    whole = blocks.groupBy("conv_id").agg(
        F.expr(f"sum({length}) AS bytes"), F.expr(f"sum({' + '.join(f'int({c} IS NOT NULL)' for c in _COLUMNS)}) AS depth"), *map(F.expr, ends))
    whole = scratch.store(whole.join(own, "conv_id", "left").selectExpr(
        "conv_id", "struct(depth, a, b) AS id", "coalesce(shared, bytes) AS shared", "coalesce(leaf, 0) AS leaf"))

    totals = _nodes(
        blocks.join(whole.select("conv_id", "shared", "leaf"), "conv_id"),
        F.sum("shared").alias("shared"), F.min_by("shared", "conv_id").alias("first_shared"), F.sum("leaf").alias("n_leaves"))
    found = nodes.join(totals.drop("depth", "parent", "above"), "id").join(_ends(whole), "id", "left")
    found = scratch.store(found.selectExpr(
        "parent AS id", "conv_id", "depth", "n_convs", "n_children", "n_leaves",
        "shared - first_shared - (n_convs - 1) * above AS saved_tokens", "coalesce(ends_sha256, sha2('', 256)) AS ends_sha256"))
    parents = nodes.filter("n_children > 0").select("id", F.col("conv_id").alias("parent_conv_id"), "n_children")
    result = join_to_one(found.withColumnRenamed("n_children", "children"), parents, "id", "n_children")
    result = result.selectExpr(
        "conv_id", "depth", "parent_conv_id", "n_convs", "children AS n_children", "n_leaves", "saved_tokens", "ends_sha256")
    scratch.release(result)
    return result
