"""Loads under the declared keys and of useful columns."""

from __future__ import annotations

import os

import pytest

from carepath.plans import loading, warehouse
from carepath.schemas import CLINICAL_TABLES, TABLE_SCHEMAS
from carepath.session import Scratch
from tests.conftest import normalize_rows, scale_dir, spark_rows


def test_loaded_tables_pass_both_audits(spark, tmp_path):
    folder, target = scale_dir("sf0.001"), str(tmp_path)
    for source in (folder, f"{target}/tables"):
        rows = loading.constraint_checked_load(spark, source, target if source == folder else f"{target}/again").collect()
        assert [r.table_name for r in rows] == CLINICAL_TABLES
        for r in rows:
            assert r.written + r.quarantined + r.duplicates == r.rows_read == spark.read.parquet(f"{source}/{r.table_name}.parquet").count()
            assert spark.read.parquet(f"{target}/quarantine/{r.table_name}.parquet").filter("constraint IS NULL").count() == 0
    assert sum(r.quarantined + r.duplicates for r in rows) == 0 < sum(r.written for r in rows)
    assert warehouse.primary_key_violations(spark, f"{target}/tables").count() == 0
    assert warehouse.foreign_key_orphans(spark, f"{target}/tables").count() == 0


def test_refusals_are_passed_on(spark, tmp_path):
    """Visits 1 to 6 follow each other; the third names a person that is not there. 8 and 9 name each other."""
    values = {
        "concept": [{"concept_id": 5}, {"concept_id": 6}, {"concept_id": 6, "concept_name": "again"}],
        "person": [{"person_id": 1, "gender_concept_id": 5}, {"person_id": 2, "gender_concept_id": 6}],
        "visit_occurrence": [{"visit_occurrence_id": v, "person_id": 7 if v == 3 else 1, "preceding_visit_occurrence_id": v - 1 or None} for v in range(1, 7)]
        + [{"visit_occurrence_id": 8, "person_id": 1, "preceding_visit_occurrence_id": 9}, {"visit_occurrence_id": 9, "person_id": 1, "preceding_visit_occurrence_id": 8}] * 2,
        "observation": [{"observation_id": o, "person_id": 1, "visit_occurrence_id": v} for o, v in enumerate((2, 6, 8, None))],
        "death": [{"person_id": 99}, {"person_id": 99}],
    }
    for name in CLINICAL_TABLES:
        rows = [tuple(row.get(f.name) for f in TABLE_SCHEMAS[name]) for row in values.get(name, [])]
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = {r.table_name: tuple(r)[1:] for r in loading.constraint_checked_load(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert found["concept"] == (3, 0, 2, 1) and found["person"] == (2, 0, 1, 1)
    assert found["visit_occurrence"] == (10, 2, 4, 4) and found["observation"] == (4, 0, 1, 3) and found["death"] == (2, 1, 0, 1)


@pytest.mark.parametrize("most", [0, 10**6])
def test_repeats_are_dropped_without_moving_all_rows(spark, monkeypatch, most):
    monkeypatch.setattr(loading, "BROADCAST_MAX_BYTES", most)
    # The second and third row differ, but their hash is the same, as it passes over nulls.
    values = [(1, 1, 0.0), (2, None, 1.0), (None, 2, 1.0), (1, 1, -0.0), (None, None, None), (None, None, None), (3, 3, float("nan")), (3, 3, float("nan"))]
    table = spark.createDataFrame(values, "a int, b int, x double")
    scratch = Scratch(spark, "distinct-rows-test")
    found = loading.distinct_rows(table, scratch)
    assert normalize_rows(spark_rows(found)) == normalize_rows([*values[:3], values[4], values[6]])
    if most:
        # Only rows that may be repeats are grouped; the others stay in their task.
        assert "LeftAnti" in found._jdf.queryExecution().optimizedPlan().toString()
    scratch.release()


def test_useful_columns_follow_the_manifest(spark, tmp_path):
    folder = scale_dir("sf0.001")
    manifest = [("person", "PERSON_ID", True), ("person", "location_id", False), ("death", "death_date", True), ("death", "absent", True)]
    table = spark.createDataFrame(manifest, "table string, column string, useful boolean")
    found = loading.useful_columns_warehouse(spark, folder, table, str(tmp_path / "lean")).collect()
    assert [(r.table_name, r.columns) for r in found] == [("person", ["person_id"]), ("death", ["death_date"])]
    assert sorted(os.listdir(tmp_path / "lean")) == ["death.parquet", "person.parquet"]
    for r in loading.useful_columns_warehouse(spark, folder, target_dir=str(tmp_path / "all")).collect():
        assert r.row_count == spark.read.parquet(f"{folder}/{r.table_name}.parquet").count() and "person_id" in r.columns
