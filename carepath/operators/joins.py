"""Join helpers that keep dimension lookups off the shuffle path only when their size is proven."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension side is broadcast only when its values take at most this many bytes.
BROADCAST_MAX_BYTES = 64 << 20


def value_bytes(df: DataFrame) -> int:
    """The bytes that a table's values take: eight for each fixed-width one, its length for text."""
    texts = [F.coalesce(F.octet_length(c), F.lit(0)) for c, t in df.dtypes if t == "string"]
    size = sum(texts, F.lit(8 * len(df.columns)))
    return df.agg(F.sum(size.cast("long"))).first()[0] or 0


def broadcast_if_small(dim: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``dim`` for broadcast after measuring it; larger sides are left to a shuffle join.

    Lookups such as visit-type or race names have very hot keys on the fact side (most visits are
    outpatient), so a shuffle join would send a third of the rows to one task. A measured dimension
    avoids that; beyond ``max_bytes`` the join falls back to a sort-merge join, which adaptive
    execution can still split when one key is skewed. Both ways give the same rows.
    """
    return F.broadcast(dim) if value_bytes(dim) <= max_bytes else dim


def lookup(df: DataFrame, dim: DataFrame, left_key: str, right_key: str, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Left lookup of ``dim`` (unique on ``right_key``) by ``df[left_key]``; ``right_key`` is dropped."""
    side = broadcast_if_small(dim, max_bytes)
    joined = df.join(side, df[left_key] == side[right_key], "left")
    return joined.drop(side[right_key])
