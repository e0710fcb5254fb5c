"""Cohorts, splits, encodings, profiles and metrics: reference SQL where it states the result, else brute force."""

import math

import numpy as np
import pytest
from carepath.plans import evaluation as ev
from carepath.plans import profiling as pr
from tests.conftest import assert_same_rows, duck, scale_dir

FOLDERS = ["sf0.01", "odd"]

WITH_SQL = [
    
    (pr, "class_balance_by_window"), (pr, "outcome_by_age"),
    (pr, "multi_hot_code_matrix"), (pr, "short_name_code_indicators"), (pr, "frequent_codes_vocabulary"),
    (pr, "annotate_feature_names"), (pr, "feature_vocabulary_coverage"), (pr, "numeric_column_profile"),
    (pr, "drug_quantity_histogram"), (ev, "roc_curve"), (ev, "roc_auc"), (ev, "pr_curve"),
    (ev, "average_precision"), (ev, "error_and_log_loss"),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("module,name", WITH_SQL, ids=[n for _, n in WITH_SQL])
def test_matches_reference_sql(spark, folder, module, name):
    d = scale_dir(folder)
    assert_same_rows(getattr(module, name)(spark, d), getattr(module, name.upper() + "_SQL"), d)


def _np_mean_roc(rows):
    grid = np.linspace(0, 1, 100)
    tprs, aucs = [], []
    for f in range(3):
        part = [(s, y) for pid, y, s in rows if pid % 3 == f]
        P = sum(y for _, y in part)
        N = len(part) - P
        pts = [(0.0, 0.0)]
        for t in sorted({s for s, _ in part}, reverse=True):
            tp = sum(1 for s, y in part if s >= t and y == 1)
            fp = sum(1 for s, y in part if s >= t and y == 0)
            pts.append((fp / N, tp / P))
        pts.sort()
        xs = np.array([p[0] for p in pts])
        ys = np.array([p[1] for p in pts])
        interp = []
        for x in grid:
            same = ys[np.isclose(xs, x)]
            if len(same):
                interp.append(same.max())
            else:
                interp.append(np.interp(x, xs, ys))
        interp[0] = 0.0
        tprs.append(interp)
        pos = [s for s, y in part if y == 1]
        neg = [s for s, y in part if y == 0]
        aucs.append(sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg)))
    mean = np.mean(tprs, axis=0)
    mean[-1] = 1.0
    return mean, np.std(tprs, axis=0), np.mean(aucs), np.std(aucs)


def test_mean_roc_matches_numpy(spark):
    d = scale_dir("sf0.001")
    rows = [(r.person_id, r.label, r.score) for r in ev._scored(spark, d).collect()]
    mean, std, auc_mean, auc_std = _np_mean_roc(rows)
    got = sorted(ev.mean_roc_by_fold(spark, d).collect(), key=lambda r: r.grid_index)
    assert len(got) == 100
    assert np.allclose([r.mean_tpr for r in got], mean, atol=1e-9)
    assert np.allclose([r.std_tpr for r in got], std, atol=1e-9)
    assert math.isclose(got[0].auc_mean, auc_mean) and math.isclose(got[0].auc_std, auc_std, abs_tol=1e-12)


@pytest.mark.parametrize("folder", FOLDERS)
def test_column_type_narrowing_is_lossless(spark, folder):
    d = scale_dir(folder)
    got = {(r.table_name, r.column_name): r.narrowed_type for r in pr.column_type_narrowing(spark, d).collect()}
    con = duck(d)
    ranges = {"tinyint": 2 ** 7, "smallint": 2 ** 15, "int": 2 ** 31, "bigint": 2 ** 63}
    for (table, column), typ in got.items():
        vals = [r[0] for r in con.sql(f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL").fetchall()]
        if typ == "boolean":
            assert set(vals) <= {0, 1}
        elif typ in ranges:
            assert all(float(v).is_integer() and -ranges[typ] <= v < ranges[typ] for v in vals)
        elif typ == "float":
            assert all(float(np.float32(v)) == v for v in vals)
    assert got[("person", "year_of_birth")] == "smallint"


def test_recoded_duplicates_example(spark):
    from carepath.operators.profiling import duplicate_columns

    df = spark.createDataFrame([(1, 1, 4), (2, 2, 5), (3, 3, 6)], "a int, b int, c int")
    assert duplicate_columns(df, ["a", "b", "c"]) == [("b", "a"), ("c", "a")]
    nulls = spark.createDataFrame([(1, None), (2, 7), (None, 8)], "a int, b int")
    assert duplicate_columns(nulls, ["a", "b"]) == [("b", "a")]


def test_recoded_duplicates_match_brute_force(spark):
    """Random made-up columns with planted recodings, nulls, -0.0 and NaN against a direct pair check."""
    import random

    from carepath.operators.profiling import duplicate_columns

    rng = random.Random(11)
    rows = []
    for _ in range(400):
        a = rng.choice([0, 1, 2, None])
        b = None if a is None else {0: 7, 1: 3, 2: 9}[a]
        c = rng.choice([0, 1])
        d = 1 - c
        e = rng.choice([0.0, -0.0, 1.5, float("nan"), None])
        f = {0.0: "z", 1.5: "y", None: None}.get(e, "n" if e == e else "nan")
        g = rng.choice([0, 1])
        rows.append((a, b, c, d, e, f, g))
    df = spark.createDataFrame(rows, "a int, b int, c int, d int, e double, f string, g int")
    cols = df.columns

    def key(v):
        if isinstance(v, float):
            return "nan" if v != v else 0.0 if v == 0 else v
        return v

    data = [tuple(key(v) for v in r) for r in rows]
    expected = []
    for j, b in enumerate(cols):
        for i, a in enumerate(cols[:j]):
            da = len({r[i] for r in data})
            if da == len({r[j] for r in data}) == len({(r[i], r[j]) for r in data}):
                expected.append((b, a))
                break
    assert duplicate_columns(df, cols) == expected
    assert ("b", "a") in expected and ("d", "c") in expected and ("f", "e") in expected


def test_recoded_duplicate_columns_runs(spark):
    rows = pr.recoded_duplicate_columns(spark, scale_dir("sf0.001")).collect()
    assert all(r.column_name != r.duplicate_of for r in rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_counts_within_bounds(spark, folder):
    d = scale_dir(folder)
    con = duck(d)
    got = {(r.table_name, r.concept_id): r.patients for r in pr.approx_code_patient_counts(spark, d).collect()}
    for table, col in [("condition_occurrence", "condition_concept_id"), ("procedure_occurrence", "procedure_concept_id"),
                       ("drug_exposure", "drug_concept_id"), ("observation", "observation_concept_id"),
                       ("measurement", "measurement_concept_id")]:
        exact = dict(con.sql(f"SELECT {col}, count(DISTINCT person_id) FROM {table} WHERE {col} IS NOT NULL GROUP BY 1").fetchall())
        assert {k for t, k in got if t == table} == set(exact)
        for code, n in exact.items():
            assert abs(got[(table, code)] - n) <= max(0.05 * n, 0 if n > 1 else 0), (table, code, n, got[(table, code)])
    quart = pr.approx_column_quartiles(spark, d).collect()
    for r in quart:
        vals = np.array([v[0] for v in con.sql(
            f"SELECT {r.column_name}::DOUBLE FROM {r.table_name} WHERE {r.column_name} IS NOT NULL").fetchall()])
        assert r["count"] == len(vals)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            if len(vals):
                assert (vals < v).sum() <= (q + 0.01) * len(vals) and (vals <= v).sum() >= (q - 0.01) * len(vals)


def test_model_input_preparation_fills_and_encodes(spark):
    d = scale_dir("odd")
    prepared = pr.model_input_preparation(spark, d)
    assert "race_code" in prepared.columns and "race_concept_name" not in prepared.columns
    row_nulls = prepared.select([__import__("pyspark.sql.functions", fromlist=["F"]).count_if(
        __import__("pyspark.sql.functions", fromlist=["F"]).col(c).isNull()).alias(c) for c in prepared.columns]).first()
    assert all(v == 0 for v in row_nulls)
    assert dict(prepared.dtypes)["old"] == "int"
