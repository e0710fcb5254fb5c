"""Dealing of documents into shards that all match the corpus mixture.

The rows of each source are shuffled by a seeded hash and ranked. A row's rank as a fraction of its
source says how far through the source it stands. In the order of that fraction every stretch holds
all sources in proportion, so cutting the order into equal stretches gives shards of equal row counts
that each match the mixture, large sources and small ones alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.ordering import unit_hash, with_position

SHARDS = 24


def interleaved_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (the row's place in its shard, from 0).

    Row counts of any two shards differ by one at most. Rows need the columns doc_id and source;
    a null source is a source of its own. Columns named shard or slot are replaced. Rows equal in
    doc_id and source are interchangeable: a rerun deals the same places among them. The rows
    pass through three shuffles, so leave wide columns out and join them back on the id.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    rows = docs.select(
        F.struct(*[c for c in docs.columns if c not in ("shard", "slot")]).alias("row"), source.alias("stratum"),
        unit_hash("doc_id", F.lit(seed)).alias("place"), F.lit(1).alias("one"))
    inside = with_position(rows, "stratum", "place", "one")
    spread = inside.select(
        "row", F.col("place").alias("tie"), "one", F.lit(0).alias("all"), ((F.col("rank") + 0.5) / F.col("n_rows")).alias("place"))
    placed = with_position(spread, "all", "place", "one", "tie")
    shard = F.expr(f"(rank * {shards}) div n_rows")
    first = F.expr(f"((rank * {shards}) div n_rows * n_rows + {shards - 1}) div {shards}")
    return placed.select("row.*", shard.cast("int").alias("shard"), (F.col("rank") - first).alias("slot"))


def mixture_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, with its size and the checksum of its text.

    ``law`` names what the shards promise: equal row counts. ``grown_shard``, where a document
    would go with one more shard, is null, since another cut moves rows between all shards.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return interleaved_shards(sized).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
