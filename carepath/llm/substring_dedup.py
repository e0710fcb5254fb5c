"""Detection and removal of passages that several documents share.

Texts are cut where a rolling gear hash of the last few bytes is smallest nearby, so the cuts depend on
the content around them and fall on the same places of a shared passage whatever stands before it.
The chunks are compared by digest. A chunk is repeated when a document with a smaller id holds it too;
repeated chunks in a row make a span. The document with the smallest id keeps its copy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepath.llm.ordering import join_to_one
from carepath.llm.shingles import mix, span_hashes, text_bytes
from carepath.session import Scratch

#: No chunk is longer than this many bytes, and most have about half. The hash sees the last 16 bytes.
WINDOW = 64
#: A repeated unit is cut after about this many bytes.
RUN_BYTES = 32
#: A shared passage loses the parts of chunks at both its ends, some 80 characters in all, so this
#: finds passages of 50 words and leaves out lines and phrases.
MIN_CHARS = 140

#: Chunks below this length recur by chance, so a span neither starts nor ends with one.
MIN_EDGE = 12

_GEAR = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """The end of each chunk of a text in UTF-8. No chunk ends inside a character.

    A text is cut at the smallest hash of every window, so no chunk is longer than the window and a
    passage has cuts of its own wherever it stands. Where a unit repeats, all its hashes come again
    and cut it too finely: such a run is cut after about ``RUN_BYTES`` of whole units.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    hashes = _GEAR[data]
    for width in (1, 2, 4, 8):
        # The hash of 2w bytes is that of the last w plus the w before them, shifted on.
        hashes[width:] = hashes[width:] + (hashes[:-width] << np.uint16(width))
    inside = np.append((data[1:] & 0xC0) == 0x80, False)
    # Hash and place in one number: the smallest one tells both, and the first place wins a tie.
    least = (hashes.astype(np.int64) + (inside.astype(np.int64) << 16) << 32) + np.arange(len(data))
    for width in (1, 2, 4, 8, 16, 32):
        if width < WINDOW and width < len(least):
            least = np.minimum(least[:-width], least[width:])
    least = least[least < 1 << 48] & 0xFFFFFFFF
    cuts = least[np.append(True, least[1:] != least[:-1])] if len(least) else least
    gaps = np.diff(cuts, prepend=-WINDOW)
    again = (gaps < RUN_BYTES) & np.append(False, hashes[cuts[1:]] == hashes[cuts[:-1]])
    number = np.arange(len(cuts))
    number = number - np.maximum.accumulate(np.where(again, 0, number))
    ends = cuts[~again | (number * gaps // RUN_BYTES > (number - 1) * gaps // RUN_BYTES)] + 1
    return ends if len(ends) and ends[-1] == len(data) else np.append(ends, len(data))


_CHUNK = T.StructType().add("digest", "long").add("start", "integer").add("chars", "integer")
_SPAN = T.StructType().add("start", "integer").add("chars", "integer").add("kept_in", "long")


@F.arrow_udf(T.ArrayType(_CHUNK))
def _chunks(texts: pa.Array) -> pa.Array:
    counts, parts = [0], [(np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32))]
    for text in texts:
        data = text_bytes(text.as_py())
        if len(data):
            ends = chunk_ends(data)
            starts = np.append(0, ends[:-1])
            places = np.append(0, np.cumsum((data & 0xC0) != 0x80)).astype(np.int32)
            parts.append((span_hashes(data, starts, ends).view(np.int64), places[starts], places[ends] - places[starts]))
        counts.append(len(parts[-1][0]) if len(data) else 0)
    rows = pa.StructArray.from_arrays([pa.array(np.concatenate(column)) for column in zip(*parts, strict=True)], ["digest", "start", "chars"])
    return pa.ListArray.from_arrays(pa.array(np.cumsum(counts).astype(np.int32)), rows)


def _joined(min_chars: int):
    """Chunks (start, chars, kept_in) of a document as the spans they make, without the short ones."""

    def run(chunks: pa.Array) -> pa.Array:
        found = []
        for row in chunks:
            start, chars, kept_in = (row.values.field(i).to_numpy() for i in range(3))
            order = np.argsort(start)
            start, chars, kept_in = start[order], chars[order], kept_in[order]
            spans = []
            for part in np.split(np.arange(len(start)), np.flatnonzero(start[1:] != start[:-1] + chars[:-1]) + 1):
                solid = part[chars[part] >= MIN_EDGE]
                if len(solid) and (n := int(start[solid[-1]] + chars[solid[-1]] - start[solid[0]])) >= min_chars:
                    longest = solid[np.argmax(chars[solid])]
                    spans.append({"start": int(start[solid[0]]), "chars": n, "kept_in": int(kept_in[longest])})
            found.append(spans)
        return pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("chars", pa.int32()), ("kept_in", pa.int64())])))

    return F.arrow_udf(run, T.ArrayType(_SPAN))


def repeated_spans(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, version, spans) of each document that repeats passages of others.

    A span has its ``start`` (in characters, from 0), its length ``chars`` and ``kept_in``, a
    document that holds its longest chunk and keeps it. ``version`` is a hash of the text. Passages are
    compared by their bytes, up to the case of A-Z. Null and empty texts have no passages, and
    what repeats only within rows of one doc_id is left alone.
    """
    chunks = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), F.explode(_chunks("text")).alias("chunk"))
    chunks = chunks.select("doc_id", "version", "chunk.*")
    holders = chunks.groupBy("digest").agg(F.min("doc_id").alias("kept_in"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
    holders = Scratch(docs.sparkSession, "repeated-spans").store(holders.filter("kept_in < last").drop("last"))
    repeated = join_to_one(chunks, holders, "digest", "n", "inner").filter("doc_id > kept_in")
    grouped = repeated.groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "chars", "kept_in")).alias("chunks"))
    return grouped.select("doc_id", "version", _joined(min_chars)("chunks").alias("spans")).filter(F.size("spans") > 0)


def drop_repeated_spans(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with the repeated spans cut out of the texts; all other columns and rows stay."""

    def keep(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept = []
        for text, cuts in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            at, parts = 0, []
            for cut in cuts or []:
                parts.append(text[at : cut["start"]])
                at = cut["start"] + cut["chars"]
            kept.append("".join([*parts, text[at:]]) if cuts else text)
        return pa.array(kept, pa.string())

    spans = repeated_spans(docs, min_chars).select("doc_id", "version", "spans")
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), F.struct(*docs.columns).alias("row"))
    joined = rows.join(spans, ["doc_id", "version"], "left").withColumn("kept", F.arrow_udf(keep, "string")("row.text", "spans"))
    return joined.select(*[F.col("kept").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of a document that a document with a smaller id holds too."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return repeated_spans(docs).select("doc_id", F.explode("spans").alias("span")).select("doc_id", "span.kept_in", "span.start", "span.chars")
