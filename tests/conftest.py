"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from carepath.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    """A test-data folder by name: 'sf0.001', 'sf0.01', 'sf0.1' or 'odd'."""
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    s = local_session("carepath-tests", cores="4", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        # Tests run locally, so a temporary checkpoint folder stands in for the shared one.
        folder = tempfile.mkdtemp(prefix="carepath-test-")
        s.conf.set("spark.checkpoint.dir", folder)
        s.sparkContext.setCheckpointDir(folder)
    yield s


_DUCK: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    if folder not in _DUCK:
        con = duckdb.connect()
        for f in sorted(os.listdir(folder)):
            if f.endswith(".parquet"):
                con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
        _DUCK[folder] = con
    return _DUCK[folder]


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, round(v, 6))
    if isinstance(v, (list, tuple)):
        return (2, tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return (3, tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if hasattr(v, "item"):
        return _norm(v.item())
    return (1, v)


def normalize_rows(rows) -> list:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, sql: str, folder: str):
    """The Spark result and the DuckDB result hold the same rows (order-free, doubles rounded)."""
    got = normalize_rows(spark_rows(spark_df))
    con = duck(folder)
    rel = con.sql(sql)
    expected = normalize_rows(rel.fetchall())
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in rel.columns]
    assert len(got) == len(expected), (len(got), len(expected))
    diffs = [(a, b) for a, b in zip(got, expected) if a != b]
    assert not diffs, diffs[:5]
