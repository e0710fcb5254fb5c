"""Idempotent micro-batch sinks for Structured Streaming jobs.

A replayed micro-batch (after a stop or a lost executor) carries the same batch id and the same
rows, so every sink here writes each batch into a partition named by its batch id and replaces
that partition whole. A replay therefore overwrites instead of doubling, and together with the
query's checkpoint this gives exactly-once results without a transactional table format.

``KeyedLog`` is an updatable table keyed by some columns: each batch appends the new versions of
the keys it touched, and ``current`` reads back the latest version of every key with one hash
aggregation (partial aggregation runs before the shuffle, so a hot key costs one row per task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from carepath.session import path_exists

BATCH = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] = ()) -> None:
    """Replace the partitions of ``batch_id`` under ``path`` with ``df``."""
    out = df.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, BATCH).parquet(path))


def has_data(spark: SparkSession, path: str) -> bool:
    """True once some batch has been written under ``path``."""
    return path_exists(spark, f"{path}/*=*")


class KeyedLog:
    """An updatable table: one row per key, newest batch wins."""

    def __init__(self, path: str, keys: list[str]):
        self.path = path
        self.keys = keys

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_batch(df, self.path, batch_id)

    def current(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """The latest version of every key, in ``schema``'s column order."""
        if not has_data(spark, self.path):
            return spark.createDataFrame([], schema)
        log = spark.read.schema(StructType([*schema.fields, StructField(BATCH, LongType())])).parquet(self.path)
        values = [f.name for f in schema.fields if f.name not in self.keys]
        latest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
        return latest.select(*[F.col(k) for k in self.keys], *[F.col(f"_v.{c}").alias(c) for c in values]).select(
            *[f.name for f in schema.fields])

