"""Mixing of sources to target weights, with exact quotas in every output shard.

Each source gets a share of the mixture by its weight, up to a number of passes over its own words.
Its documents stand in a seeded order; the mix takes whole passes and then the start of the order
until the share is full. The order is cut into blocks of equal size, and a splitting tree deals the
blocks to the output shards: at each node a seeded draw sends half of them left and half right. As
blocks of a source are exchangeable, the draw splits the node's quotas of all sources by a
multivariate hypergeometric law, so shards hold disjoint blocks and match the mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.llm.ordering import unit_hash, with_position
from carepath.session import Scratch

#: Weights of the sources in their order, repeating.
WEIGHTS = (5, 2, 1)
#: Size of the mixture as a multiple of all words, and the most passes over one source.
MIX_RATIO = 1.5
MAX_PASSES = 2
SHARDS = 24
#: Blocks that a shard gets on average; more make shards more alike.
SHARD_BLOCKS = 64

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], ratio: float, passes: int) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    Sources take the weights by code point order, null last. Targets are proportional to the
    weights, but none is above ``passes`` times its source; what that leaves over goes to the
    others by weight. One level does it: with the sources in the order in which they fill up, the
    level that the rest could share peaks where no further source fills up. The table of sources
    meets in one task, so their number must be far below that of documents.
    """
    order = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (order % len(weights) + 1).cast("int"))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    most = F.col("source_size") * passes
    filled = Window.orderBy(most / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * ratio - F.coalesce(F.sum(most).over(filled), F.lit(0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0)))
    return totals.withColumn("level", level).select(
        "source", "source_size", F.least(most.cast("double"), F.col("weight") * F.max("level").over(everything)).alias("target"))


def _deal_blocks(blocks: DataFrame, shards: int, seed: int) -> DataFrame:
    """Adds the shard of every block by walking all of them down the splitting tree together."""
    dealt = blocks.withColumn("first", F.lit(0)).withColumn("leaves", F.lit(shards))
    for level in range((shards - 1).bit_length()):
        node = Window.partitionBy("first")
        drawn = F.row_number().over(node.orderBy(F.xxhash64(F.lit(seed), F.lit(level), "stratum", "block"), "stratum", "block"))
        half = F.floor((F.col("leaves") + 1) / 2).cast("int")
        goes_left = F.col("drawn") <= F.round(F.col("n") * half / F.col("leaves"))
        dealt = dealt.withColumns({"drawn": drawn, "n": F.count("*").over(node)}).select(
            "stratum", "block", F.when(goes_left, F.col("first")).otherwise(F.col("first") + half).alias("first"),
            F.when(goes_left, half).otherwise(F.greatest(F.col("leaves") - half, F.lit(1))).alias("leaves"))
    return dealt.select("stratum", "block", F.col("first").alias("shard"))


def mixture_plan(
    docs: DataFrame, scratch: Scratch, weights: tuple[int, ...] = WEIGHTS, ratio: float = MIX_RATIO,
    passes: int = MAX_PASSES, shards: int = SHARDS, seed: int = 0,
) -> DataFrame:
    """What the mix takes of each document: doc_id, version, size, source_size, target and draws.

    ``draws`` lists a shard and a place (a random order within the shard) for every time the mix
    takes the document; it is empty for documents left out. ``version`` is a hash of the text.
    Rows that repeat a doc_id, text and source share one row here and are drawn alike. Nulls
    count as an empty text and as a source of their own. The whole plan is native SQL.
    """
    stratum = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    rows = docs.select("doc_id", F.xxhash64("text").alias("version"), "source", word_count("text").alias("size"))
    rows = rows.groupBy("doc_id", "version", "source", "size").agg(F.count("*").alias("copies"))
    rows = scratch.store(rows.withColumns({"stratum": stratum, "weight": F.col("size") * F.col("copies")}))
    targets = source_targets(rows.select("source", F.col("weight").alias("size")), weights, ratio, passes)
    targets = scratch.store(targets.select(stratum.alias("stratum"), "source_size", "target"))

    placed = with_position(rows.withColumn("place", unit_hash("doc_id", "version", F.lit(seed))), "stratum", "place", "weight", "doc_id")
    placed = placed.drop("n_rows", "total").join(targets, "stratum")
    whole = F.floor(F.col("target") / F.col("source_size"))
    part = F.col("target") - whole * F.col("source_size")
    times = F.when(F.col("source_size") > 0, whole + (F.col("before") + F.col("weight") / 2 < part).cast("long")).otherwise(0)
    taken = placed.withColumn("times", times.cast("int"))

    words = targets.agg(F.sum("target").alias("words")).select((F.col("words") / (shards * SHARD_BLOCKS) + 1).alias("block_words"))
    block = F.floor((F.col("pass") * F.col("source_size") + F.col("before")) / F.col("block_words"))
    draws = (
        taken.filter("times > 0").withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("times") - 1)))
        .join(F.broadcast(words)).withColumn("block", block)
        .select("doc_id", "version", "stratum", "pass", "block")
    )
    dealt = scratch.store(_deal_blocks(draws.select("stratum", "block").distinct(), shards, seed))
    place = F.xxhash64(F.lit(seed), "doc_id", "version", "pass")
    drawn = draws.join(dealt, ["stratum", "block"]).groupBy("doc_id", "version", "stratum").agg(
        F.array_sort(F.collect_list(F.struct("pass", "shard", place.alias("place")))).alias("draws"))
    none = F.array().cast("array<struct<pass:int,shard:int,place:bigint>>")
    return placed.select("doc_id", "version", "stratum", "size", "source_size", "target").join(
        drawn, ["doc_id", "version", "stratum"], "left").withColumn("draws", F.coalesce("draws", none))


def mixed(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """The mixture itself: each row of ``docs`` as often as the mix takes it, with shard and place.

    Options are those of ``mixture_plan``. Columns named shard or place are replaced. To write
    the shards, partition by ``shard`` and sort by ``place`` within each.
    """
    scratch = Scratch(spark, "mixture")
    plan = mixture_plan(docs, scratch, **options).filter(F.size("draws") > 0)
    plan = scratch.store(plan.select("doc_id", "version", F.col("stratum"), "draws"))
    scratch.release(plan)
    stratum = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    columns = [c for c in docs.columns if c not in ("shard", "place")]
    rows = docs.select("doc_id", F.xxhash64("text").alias("version"), stratum.alias("stratum"), F.struct(*columns).alias("row"))
    return (
        rows.join(plan, ["doc_id", "version", "stratum"]).select("row", F.explode("draws").alias("draw"))
        .select("row.*", "draw.shard", "draw.place"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mixture takes of each document, next to its source's size and target."""
    scratch = Scratch(spark, "source-mixture")
    plan = mixture_plan(spark.read.parquet(f"{data_dir}/documents.parquet"), scratch)
    result = scratch.store(plan.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("draws")).alias("taken"),
        F.col("draws.shard").alias("shards")))
    scratch.release(result)
    return result
