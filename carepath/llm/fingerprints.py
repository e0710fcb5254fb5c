"""Fixed-size document fingerprints whose likeness estimates how many shingles two texts share.

One-permutation MinHash: every shingle of five words is hashed once, the top bits of the hash choose
a bin, and each bin keeps its smallest hash. An empty bin borrows from a filled one that a hash of
the bin numbers chooses, the same way for all documents (optimal densification). A fingerprint stores
only the low eight bits of each bin; the likeness of two fingerprints is corrected for the bins that
agree by chance. Everything is native SQL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
#: Bins are numbered by the top bits of a signed hash, so from -BINS/2.
BIN_BITS = 7
BINS = 1 << BIN_BITS
STORED_BITS = 8

_INSIDE = (1 << (64 - BIN_BITS)) - 1
_CHANCE = 1 / (1 << STORED_BITS)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _shingle_hashes(words: Column) -> Column:
    """Hashes of the runs of five words; fewer words, or none, make one shingle together."""
    last = F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(1))
    return F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, F.lit(SHINGLE_WORDS))))


def _bin(value: Column) -> Column:
    return F.shiftright(value, 64 - BIN_BITS)


def _smallest_per_bin(hashes: Column) -> Column:
    """One hash for each bin in order. Every bin gets the largest hash it can hold as a stand-in."""
    stand_ins = F.transform(
        F.sequence(F.lit(-BINS // 2).cast("long"), F.lit(BINS // 2 - 1).cast("long")),
        lambda b: F.shiftleft(b, 64 - BIN_BITS).bitwiseOR(F.lit(_INSIDE)))
    return _let(
        F.array_sort(F.concat(hashes, stand_ins)),
        lambda s: F.filter(s, lambda x, i: ~_bin(x).eqNullSafe(_bin(F.get(s, i - 1)))))


def _is_filled(value: Column) -> Column:
    return value.bitwiseAND(F.lit(_INSIDE)) != _INSIDE


def _densified(smallest: Column) -> Column:
    def borrowed(number: Column, filled: Column) -> Column:
        return F.array_min(F.transform(filled, lambda f: F.struct(F.xxhash64(number, _bin(f)).alias("draw"), f.alias("value"))))["value"]

    return _let(
        F.filter(smallest, _is_filled),
        lambda filled: F.transform(smallest, lambda x, i: F.when(_is_filled(x), x).otherwise(borrowed(i, filled))))


def fingerprint_bins(text: Column) -> Column:
    """The fingerprint as an array of small integers, one per bin. Null counts as an empty text."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    smallest = _let(words, lambda w: _smallest_per_bin(_shingle_hashes(w)))
    low = (1 << STORED_BITS) - 1
    return F.transform(
        _let(smallest, _densified), lambda x: (x.bitwiseAND(F.lit(low)) - (low + 1) // 2).cast("tinyint"))


def packed(bins: Column) -> Column:
    """The fingerprint as hexadecimal text, two digits a bin."""
    return F.array_join(F.transform(bins, lambda b: F.lpad(F.hex(b.cast("int") + (1 << STORED_BITS) // 2), 2, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The estimated Jaccard overlap of two texts' shingles, from 0 to 1."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / BINS
    return F.greatest((equal - _CHANCE) / (1 - _CHANCE), F.lit(0.0))


def _with_next(docs: DataFrame, columns: list[str], buckets: int) -> DataFrame:
    """Adds ``next``, a struct of ``columns`` of the row with the next doc_id; the first follows the last.

    The ids are cut into ranges that start at ids found in the table. The first row of a range is
    also sent to the range before it, so each range is finished by one task and texts move once.
    """
    shares = [i / buckets for i in range(1, buckets)]
    found = docs.agg(F.min("doc_id").alias("first"), F.percentile_approx("doc_id", shares, 10 * max(buckets, 1000)).alias("later"))
    starts = found.select(F.array_sort(F.array_distinct(F.concat(F.array("first"), "later"))).alias("starts"))
    n, bits = F.size("starts"), max(buckets, 2).bit_length()

    def halve(low: Column, step: Column) -> Column:
        return F.when(F.get("starts", low + step) <= F.col("doc_id"), low + step).otherwise(low)

    own = F.aggregate(F.array(*[F.lit(1 << b) for b in reversed(range(bits))]), F.lit(0), halve)
    homes = F.when(
        F.get("starts", F.col("own")) == F.col("doc_id"),
        F.array(F.struct(F.col("own").alias("range"), F.lit(False).alias("guest")),
                F.struct(((F.col("own") + n - 1) % n).alias("range"), F.lit(True).alias("guest"))),
    ).otherwise(F.array(F.struct(F.col("own").alias("range"), F.lit(False).alias("guest"))))
    rows = docs.join(F.broadcast(starts)).withColumn("own", own).select(*docs.columns, F.explode(homes).alias("home"))
    order = Window.partitionBy("home.range").orderBy("home.guest", "doc_id", *columns)
    following = rows.withColumn("next", F.lead(F.struct(*columns)).over(order))
    return following.filter(~F.col("home.guest")).drop("home")


def fingerprint_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, with their estimated likeness.

    The edit replaces the second half of a text by the start of the next document. ``near_edited``
    compares the text with its edit, ``near_next`` with the next document.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("bins", fingerprint_bins(F.col("text")))
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next.text", F.lit(1), half))
    rows = _with_next(docs, ["text", "bins"], buckets).withColumn("n_chars", F.length("text").cast("long"))
    rows = rows.select("doc_id", "n_chars", "bins", F.col("next.bins").alias("next_bins"), edited.alias("edited"))
    rows = rows.withColumn("edited_bins", fingerprint_bins(F.col("edited")))
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), packed(F.col("bins")).alias("fingerprint"),
        packed(F.col("edited_bins")).alias("edited_fingerprint"), likeness(F.col("bins"), F.col("edited_bins")).alias("near_edited"),
        likeness(F.col("bins"), F.col("next_bins")).alias("near_next"))
