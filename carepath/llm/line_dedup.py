"""Removal of lines that many documents share, such as menus, notices and licence headers.

Lines are compared by key: stripped of white space at both ends, A-Z in lower case. The keys of
each document are exploded as hashes, counted over documents, and a document is put together
again from its other lines, in their old order. Counts are combined before the shuffle, so a line
that stands in every document costs one row a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepath.llm.ordering import join_to_one
from carepath.llm.shingles import line_hashes
from carepath.session import Scratch

MIN_DOCUMENTS = 10


@F.arrow_udf(T.ArrayType(T.LongType()))
def _line_keys(texts: pa.Array) -> pa.Array:
    """The distinct keys of each text; blank lines have none."""
    keys = []
    for text in texts:
        hashes, blank = line_hashes(text.as_py())
        keys.append(np.unique(hashes[~blank]).view(np.int64))
    return pa.array(keys, pa.list_(pa.int64()))


@F.arrow_udf(T.StructType().add("text", "string").add("n_lines", "long").add("n_dropped", "long"))
def _without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """Each text without the lines whose key is listed, with its line counts."""
    rows = []
    for text, keys in zip(texts, dropped, strict=True):
        text = text.as_py()
        lines = (text or "").split("\n")
        if keys.is_valid:
            hashes, blank = line_hashes(text)
            kept = blank | ~np.isin(hashes.view(np.int64), keys.values.to_numpy())
            text = "\n".join(line for line, keep in zip(lines, kept.tolist(), strict=True) if keep)
            rows.append((text, len(lines), len(lines) - int(kept.sum())))
        else:
            rows.append((text, len(lines), 0))
    names = {"text": pa.string(), "n_lines": pa.int64(), "n_dropped": pa.int64()}
    return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(names.values())], list(names))


def drop_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` without the lines whose key stands in at least ``min_documents`` rows.

    Adds n_lines (lines before) and n_dropped; all other columns stay, except that columns with
    those two names are replaced. An empty text is one blank line, blank lines are never dropped,
    and a null text stays null. A text that loses all its lines becomes empty. Every row counts
    as a document, rows that repeat another one included.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_lines", "n_dropped")]
    version = F.xxhash64("text").alias("version")
    keys = docs.select("doc_id", version, F.explode(_line_keys("text")).alias("key"))
    common = keys.groupBy("key").agg(F.count("*").alias("n")).filter(F.col("n") >= min_documents)
    common = Scratch(docs.sparkSession, "common-lines").store(common)
    # Which lines go depends on the text alone, so rows that repeat an id are told apart by it.
    dropped = join_to_one(keys, common, "key", "n", "inner").groupBy("doc_id", "version").agg(F.collect_set("key").alias("keys"))
    rows = docs.select("doc_id", version, "text", F.struct(F.lit(0).alias("row"), *others).alias("others"))
    joined = rows.join(dropped, ["doc_id", "version"], "left")
    new = joined.select("doc_id", "others", _without_lines("text", "keys").alias("new"))
    shown = {c: F.col("new.text") if c == "text" else F.col(c if c == "doc_id" else f"others.`{c}`") for c in docs.columns
             if c not in ("n_lines", "n_dropped")}
    return new.select(*[column.alias(c) for c, column in shown.items()], "new.n_lines", "new.n_dropped")


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What dropping common lines does to each text of ``documents``, with a digest of what is kept."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    kept = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", kept)
