"""Written outputs, the commands, the shared work folder and the digest that tells rows apart."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest

from carepath import session
from carepath.__main__ import main
from carepath.operators.events import exact_row_key
from carepath.plans import features, profiling, reports, streams, warehouse
from carepath.sources.sinks import CSV, read_matrix, stored_matrix
from carepath.sources.tables import ClinicalTables
from tests.conftest import normalize_rows, scale_dir, spark_rows


def test_rows_a_microsecond_apart_differ(spark):
    at = dt.datetime(2015, 3, 1, 12)
    rows = [(1, at, 0.0), (1, at, -0.0), (1, at + dt.timedelta(microseconds=1), 0.0), (1, None, 0.0)]
    for kind in ("timestamp", "timestamp_ntz"):
        table = spark.createDataFrame(rows, f"id int, at {kind}, x double")
        assert table.select(exact_row_key(table)).distinct().count() == 3


def test_estimates_of_many_small_groups(spark, tmp_path):
    for name, code, date in (("condition_occurrence", "condition_concept_id", "condition_start_date"),):
        rows = spark.range(15 * 4000).selectExpr("id as person_id", f"cast(id % 4000 as int) as {code}", f"date'2015-01-01' as {date}")
        rows.union(rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    folder = scale_dir("sf0.001")
    for other in ("procedure_occurrence", "drug_exposure", "observation", "measurement"):
        spark.read.parquet(f"{folder}/{other}.parquet").write.parquet(str(tmp_path / f"{other}.parquet"))
    found = profiling.approx_code_patient_counts(spark, str(tmp_path)).filter("table_name = 'condition_occurrence'")
    assert found.count() == 4000 and found.filter("patients <> 15").count() == 0


def test_matrix_reads_back_as_written(spark, tmp_path):
    rows = [(1, [1, 2], ' a"b,\n c', 0.1), (2, [], None, None), (3, [7], " x ", -1e-300)]
    matrix = spark.createDataFrame(rows, "i int, codes array<int>, name string, x double")
    for run in range(2):  # a rerun replaces the file
        stored = stored_matrix(matrix, str(tmp_path / "m"), str(tmp_path / f"rows-{run}"))
        assert sorted(tuple(r) for r in stored.collect()) == rows


def test_results_outlive_later_runs(spark):
    folder = scale_dir("sf0.001")
    jobs = [features.scoring_features, warehouse.visit_timeline]
    with ThreadPoolExecutor() as side_by_side:
        first, second = ([f.result() for f in [side_by_side.submit(job, spark, folder) for job in jobs]] for _ in range(2))
    for a, b in zip(first, second):
        assert normalize_rows(spark_rows(a)) == normalize_rows(spark_rows(b))


@pytest.mark.parametrize("step", ["train", "test"])
def test_feature_command_writes_the_matrix(spark, tmp_path, step):
    folder, path = scale_dir("sf0.001"), str(tmp_path / "matrix")
    make = features.windowed_training_features if step == "train" else features.scoring_features
    expected = make(spark, folder)
    main(["features", step, folder, path])
    assert normalize_rows(spark_rows(read_matrix(spark, path, expected.schema))) == normalize_rows(spark_rows(expected))


def test_wide_export_has_a_column_per_code(spark, tmp_path):
    folder, path = scale_dir("sf0.001"), str(tmp_path / "wide")
    main(["features", "train", folder, path, "--wide"])
    wide = spark.read.csv(path, header=True, inferSchema=True)
    codes = {r[0] for r in profiling.multi_hot_code_matrix(spark, folder).select("feature").distinct().collect()}
    flags = [c for c in wide.columns if "_id_list_" in c]
    assert set(flags) == codes
    total = wide.selectExpr(f"sum({' + '.join(f'`{c}`' for c in flags)})").first()[0]
    assert total == profiling.multi_hot_code_matrix(spark, folder).count()


def test_wide_events_keep_persons_and_visits_without_events(spark):
    folder = scale_dir("sf0.001")
    wide = warehouse.denormalized_events(spark, folder)
    events = sum(spark.read.parquet(f"{folder}/{t}.parquet").count() for t in (
        "condition_occurrence", "procedure_occurrence", "drug_exposure", "observation", "measurement"))
    assert wide.filter("domain is not null").count() == events
    for table, key in (("person", "person_id"), ("visit_occurrence", "visit_occurrence_id")):
        known = spark.read.parquet(f"{folder}/{table}.parquet").select(key).distinct()
        assert known.join(wide.select(key).distinct(), key, "left_anti").count() == 0


def test_the_work_folder_stays_the_same(spark):
    first = session.shared_dir(spark)
    session.checkpoint_ready(spark)
    assert session.shared_dir(spark) == first
    scratch = session.Scratch(spark, "scratch-test")
    kept, gone = scratch.store(spark.range(3)), scratch.store(spark.range(4))
    scratch.release(kept)
    assert kept.count() == 3 and not session.path_exists(spark, gone.inputFiles()[0])


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_live_counts_equal_the_report_wherever_they_are_kept(spark, tmp_path, scheme):
    folder = scale_dir("sf0.001")
    live = streams.stream_deaths_by_month(spark, folder, f"{scheme}{tmp_path}/counts", f"{scheme}{tmp_path}/checkpoint")
    assert normalize_rows(spark_rows(live)) == normalize_rows(spark_rows(reports.deaths_by_month(spark, folder)))


def test_headed_text_tables_load_like_parquet(spark, tmp_path):
    folder = scale_dir("sf0.001")
    for name in ("person", "death", "measurement"):
        rows = spark.read.parquet(f"{folder}/{name}.parquet")
        # Columns are bound by name, so their order in the file does not matter.
        rows.select(*reversed(rows.columns)).write.options(**CSV).csv(str(tmp_path / f"{name}.csv"))
        columns = ["person_id", *[c for c in rows.columns if c.endswith(("concept_id", "_date", "of_birth", "_number"))]]
        text, stored = (ClinicalTables(spark, str(d), f).typed(name).select(columns) for d, f in ((tmp_path, "csv"), (folder, "parquet")))
        assert normalize_rows(spark_rows(text)) == normalize_rows(spark_rows(stored))
