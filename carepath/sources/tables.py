"""Readers for the clinical tables.

``ClinicalTables`` opens one folder of tables (one Parquet file or CSV file per table) and hands out
DataFrames by name. Columns are always bound by name, never by position, so exports with a
different column order load the same way. ``typed`` returns a table in its declared schema, with
float-typed codes retyped to int and declared columns missing from the file filled with nulls.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.schemas import FLOAT_CODE_COLUMNS, TABLE_SCHEMAS
from carepath.session import path_exists


def _table_path(data_dir: str, name: str, fmt: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def headed_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder, from Parquet or from text with a header, all of it read as text then.

    Text files end in .csv, .tsv or .txt. Their separator is a tab if the header holds one, else a
    comma. Names in the header become lower-case words joined by underscores.
    """
    for ending in ("parquet", "csv", "tsv", "txt"):
        path = _table_path(data_dir, name, ending)
        if path_exists(spark, path):
            break
    else:
        raise FileNotFoundError(f"{data_dir} has no table {name}")
    if ending == "parquet":
        return spark.read.parquet(path)
    header = spark.read.text(path).first()
    separator = "\t" if header and "\t" in header[0] else ","
    rows = spark.read.csv(path, header=True, sep=separator, escape='"', multiLine=True)
    return rows.toDF(*["_".join(re.findall(r"[^\W_]+", c.lower())) for c in rows.columns])


class ClinicalTables:
    """Lazy access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        """The table as stored."""
        if name not in self._cache:
            path = _table_path(self.data_dir, name, self.fmt)
            if self.fmt == "parquet":
                df = self.spark.read.parquet(path)
            elif self.fmt in ("csv", "csv.gz"):
                df = self.spark.read.csv(path, header=True, inferSchema=False)
            else:
                raise ValueError(f"unknown table format {self.fmt}")
            self._cache[name] = df
        return self._cache[name]

    def typed(self, name: str) -> DataFrame:
        """The table in its declared schema (see ``conform``)."""
        return conform(self.raw(name), name)

    def exists(self, name: str) -> bool:
        path = _table_path(self.data_dir, name, self.fmt)
        return os.path.exists(path) if "://" not in path else True


def conform(df: DataFrame, name: str, keep: Sequence[str] = ()) -> DataFrame:
    """Bind ``df`` by column name to the declared schema of table ``name``.

    Float-typed code columns are rounded half to even into int; other columns are cast to their
    declared type (strings through ``try_cast`` so bad values become null rather than failing).
    A declared column absent from ``df`` is null. Extra columns are dropped, but for those in ``keep``.
    No row is dropped.
    """
    schema = TABLE_SCHEMAS[name]
    present = {c.lower(): c for c in df.columns}
    float_codes = set(FLOAT_CODE_COLUMNS.get(name, []))
    out = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        c = F.col(src)
        dtype = dict(df.dtypes)[src]
        integral = field.dataType.typeName() in ("integer", "long")
        if integral and (field.name in float_codes or dtype in ("double", "float")):
            out.append(F.bround(c.cast("double"), 0).try_cast(field.dataType).alias(field.name))
        elif integral and dtype == "string":
            # Text ids such as '8527.0' go through decimal so large ids keep every digit.
            exact = F.trim(c).try_cast("decimal(38,10)")
            out.append(F.bround(exact, 0).try_cast(field.dataType).alias(field.name))
        elif dtype == "string" and field.dataType.typeName() != "string":
            out.append(F.trim(c).try_cast(field.dataType).alias(field.name))
        else:
            out.append(c.cast(field.dataType).alias(field.name))
    return df.select(*out, *keep)
