"""Feature jobs against their reference SQL, on a normal and an irregular copy of the tables."""

import pytest

from carepath.plans import features as fp
from tests.conftest import assert_same_rows, scale_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_window_visit_summary(spark, folder):
    d = scale_dir(folder)
    assert_same_rows(fp.window_visit_summary(spark, d), fp.WINDOW_VISIT_SUMMARY_SQL, d)


@pytest.mark.parametrize("folder", FOLDERS)
def test_window_domain_features(spark, folder):
    d = scale_dir(folder)
    assert_same_rows(fp.window_domain_features(spark, d), fp.WINDOW_DOMAIN_FEATURES_SQL, d)


@pytest.mark.parametrize("folder", FOLDERS)
def test_windowed_training_features(spark, folder):
    d = scale_dir(folder)
    assert_same_rows(fp.windowed_training_features(spark, d), fp.WINDOWED_TRAINING_FEATURES_SQL, d)


@pytest.mark.parametrize("folder", FOLDERS)
def test_feature_allow_list(spark, folder):
    d = scale_dir(folder)
    assert_same_rows(fp.feature_allow_list(spark, d), fp.FEATURE_ALLOW_LIST_SQL, d)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", ["lookback_features", "case_control_features", "history_features",
                                  "history_scoring_features", "scoring_features", "event_window_assignment",
                                  "case_control_by_person", "history_features_days_to_outcome"])
def test_feature_job_matches_sql(spark, folder, name):
    d = scale_dir(folder)
    assert_same_rows(getattr(fp, name)(spark, d), getattr(fp, name.upper() + "_SQL"), d)


def test_daily_pre_aggregation_equals_direct_aggregation(spark):
    """Aggregating per day first, then per person, gives exactly the direct per-person aggregates.

    The events are made up for the test: one person holds most rows, and there are null codes,
    null quantities, a day whose quantities are all null, exact repeats and a disallowed code.
    """
    import datetime as dt

    from carepath.operators.events import EVENT_COLUMNS, daily_aggregates, wide_aggregates, wide_from_daily
    from carepath.schemas import FEATURE_DOMAINS

    day = dt.date(2020, 1, 1)
    rows = []
    for i in range(300):
        d = day + dt.timedelta(days=i % 17)
        rows.append((1, "drug_exposure", d, 100 + i % 5, 7, None, None if i % 3 == 0 else float(i % 4), i % 5 != 4))
        rows.append((1, "condition_occurrence", d, None if i % 7 == 0 else 200 + i % 3, 9, i % 4, None, True))
    rows += [(2, "drug_exposure", day, 5, None, None, None, True), (2, "drug_exposure", day, 5, None, None, None, True),
             (3, "procedure_occurrence", day, 8, 1, None, None, False), (4, "observation", None, 1, 1, None, None, True)]
    events = spark.createDataFrame(rows, "person_id long, domain string, event_date date, concept_id int, "
                                         "type_concept_id int, status int, quantity double, allowed boolean")
    assert events.columns == EVENT_COLUMNS
    direct = wide_aggregates(events, ["person_id"], FEATURE_DOMAINS)
    staged = wide_from_daily(daily_aggregates(events, ["person_id"]), ["person_id"], FEATURE_DOMAINS)
    assert direct.columns == staged.columns
    assert sorted(direct.collect()) == sorted(staged.collect())


def test_lookback_does_not_sort_all_days_to_meet_the_last_visits(spark):
    plan = fp.lookback(fp.FeatureInputs(spark, scale_dir("sf0.001")))._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("ShuffledHashJoin [person_id") == 2
