"""Writers: clustered warehouse tables, feature matrices and predictions.

Every writer replaces its target whole (``mode('overwrite')``), so a job rerun after a stop
never appends to a half-written output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Headed CSV that reads back exactly: blanks, quotes and line breaks in names survive.
CSV = {"header": "true", "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def materialize_table(df: DataFrame, path: str, cluster_by: str, fmt: str = "parquet") -> str:
    """Write ``df`` ordered by ``cluster_by`` across and within files.

    Range partitioning uses a row hash as a second key, so one very large key (a patient with a
    third of all rows) is spread over several files while the files stay in key order.
    """
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    (df.repartitionByRange(F.col(cluster_by), spread).sortWithinPartitions(cluster_by)
     .write.mode("overwrite").format(fmt).save(path))
    return path


def stored_table(df: DataFrame, path: str, cluster_by: str) -> DataFrame:
    """Write ``df`` like ``materialize_table`` and return the stored rows."""
    return df.sparkSession.read.schema(df.schema).parquet(materialize_table(df, path, cluster_by))


def write_matrix(df: DataFrame, path: str) -> str:
    """Write a feature matrix as headed gzip CSV; array columns are joined with commas."""
    flat = df.select(*[F.array_join(F.col(c).cast("array<string>"), ",").alias(c) if t.startswith("array") else F.col(c)
                       for c, t in df.dtypes])
    flat.write.mode("overwrite").options(**CSV, compression="gzip").csv(path)
    return path


def read_matrix(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of a written feature matrix with the column types of ``schema``.

    The file form has no null array and no empty text: these come back as an empty array and null.
    """
    arrays = {f.name: f.dataType.simpleString() for f in schema if f.dataType.typeName() == "array"}
    flat = StructType([StructField(f.name, StringType()) if f.name in arrays else f for f in schema])
    rows = spark.read.options(**CSV).schema(flat).csv(path)

    def typed(name: str) -> Column:
        kind, text = arrays[name], F.col(name)
        return F.when(text.isNull(), F.array().cast(kind)).otherwise(F.split(text, ",").cast(kind)).alias(name)

    return rows.select(*[typed(f.name) if f.name in arrays else F.col(f.name) for f in schema])


def stored_matrix(df: DataFrame, path: str, rows_path: str) -> DataFrame:
    """Write a feature matrix to ``path`` and return its rows, so that later steps don't compute it again.

    The returned rows are read from a Parquet copy in ``rows_path``, by column and in parallel. They
    equal those of the written file: no null array and no empty text.
    """
    def as_written(name: str, kind: str) -> Column:
        if kind.startswith("array"):
            return F.coalesce(name, F.array().cast(kind)).alias(name)
        return F.nullif(F.col(name), F.lit("")).alias(name) if kind == "string" else F.col(name)

    df.select(*[as_written(*column) for column in df.dtypes]).write.parquet(rows_path)
    rows = df.sparkSession.read.schema(df.schema).parquet(rows_path)
    write_matrix(rows, path)
    return rows


def write_predictions(df: DataFrame, path: str) -> str:
    """Write ``person_id,score`` with a header."""
    df.select("person_id", "score").write.mode("overwrite").options(**CSV).csv(path)
    return path
