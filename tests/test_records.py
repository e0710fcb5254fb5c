"""Laboratory values, gaps in the records, matched patients and drift between two groups of patients."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from carepath.plans import features, records
from tests.conftest import assert_same_rows, scale_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["lab_value_features", "matched_risk_sets", "domain_gap_report"])
def test_record_jobs_match_their_sql(spark, folder, name):
    path = scale_dir(folder)
    assert_same_rows(getattr(records, name)(spark, path), getattr(records, f"{name.upper()}_SQL"), path)


def test_matched_pairs_are_not_gathered(spark):
    plan = records.matched_risk_sets(spark, scale_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [case_id" in plan and not re.search(r"Aggregate \[case_id[^\]]*control_id", plan)


def test_drift_from_nobody_is_unknown(spark):
    rows = features.scoring_features(spark, scale_dir("sf0.001"))
    found = records.feature_drift(rows, rows.where("false"))
    assert found.count() > 0 and found.where("train_mean is null or scoring_mean is not null or distance is not null").count() == 0
