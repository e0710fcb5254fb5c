"""Warehouse, report and audit jobs against their reference SQL."""

import pytest

from carepath.plans import reports as rp
from carepath.plans import warehouse as wh
from tests.conftest import assert_same_rows, scale_dir

FOLDERS = ["sf0.01", "odd"]

WAREHOUSE = ["visit_timeline", "normalize_float_ids", "visit_durations", "person_visit_death_aggregate",
             "primary_key_violations", "concept_rule_violations", "table_profiles", "foreign_key_orphans"]
REPORTS = ["deaths_by_race", "death_count", "deaths_by_type", "deaths_by_year", "deaths_by_month", "visits_by_type",
           "top_visitors", "longest_care_spans", "care_span_histogram", "age_at_death_histogram",
           "cause_of_death_ranking"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", WAREHOUSE)
def test_warehouse_job(spark, folder, name):
    d = scale_dir(folder)
    assert_same_rows(getattr(wh, name)(spark, d), getattr(wh, name.upper() + "_SQL"), d)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", REPORTS)
def test_report(spark, folder, name):
    d = scale_dir(folder)
    assert_same_rows(getattr(rp, name)(spark, d), getattr(rp, name.upper() + "_SQL"), d)


def test_ordered_reports_keep_their_order(spark):
    d = scale_dir("sf0.01")
    rows = rp.deaths_by_year(spark, d).collect()
    assert [r.deaths for r in rows] == sorted((r.deaths for r in rows), reverse=True)
    top = rp.top_visitors(spark, d).collect()
    assert len(top) == 20 and all(a.number_of_visits >= b.number_of_visits for a, b in zip(top, top[1:]))


def test_warehouse_load_counts_every_row(spark, tmp_path):
    d = scale_dir("odd")
    got = {r.table_name: r.row_count for r in wh.warehouse_load(spark, d, str(tmp_path / "wh")).collect()}
    raw = {n: spark.read.parquet(f"{d}/{n}.parquet").count() for n in got}
    assert got == raw and len(got) == 10
    person = spark.read.parquet(str(tmp_path / "wh" / "person"))
    assert dict(person.dtypes)["race_concept_id"] == "int"


def _walk(links: dict, start):
    seen, node, hops = {start}, start, 0
    while links.get(node) is not None and links[node] in links:
        node = links[node]
        hops += 1
        if node in seen:
            return None, None
        seen.add(node)
    return node, hops


@pytest.mark.parametrize("folder", FOLDERS)
def test_visit_chain_roots_match_a_direct_walk(spark, folder):
    d = scale_dir(folder)
    got = {r.visit_occurrence_id: (r.root_visit_occurrence_id, r.chain_length)
           for r in wh.visit_chain_roots(spark, d).collect()}
    rows = spark.read.parquet(f"{d}/visit_occurrence.parquet").select(
        "visit_occurrence_id", "preceding_visit_occurrence_id").collect()
    links = {r[0]: r[1] for r in rows}
    want = {v: _walk(links, v) for v in links}
    assert got == want


def test_chain_roots_handle_cycles_and_missing_links(spark):
    from carepath.operators.chains import chain_roots

    # Made-up links: 1<-2<-3 is a chain, 4->99 points at a missing visit, 5<->6 is a cycle feeding 7.
    df = spark.createDataFrame(
        [(1, None, 1), (2, 1, 1), (3, 2, 1), (4, 99, 2), (5, 6, 3), (6, 5, 3), (7, 6, 3), (8, 8, 4)],
        "visit_occurrence_id long, preceding_visit_occurrence_id long, person_id long")
    got = {r.visit_occurrence_id: (r.root_visit_occurrence_id, r.chain_length) for r in chain_roots(df).collect()}
    assert got == {1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (4, 0), 5: (None, None), 6: (None, None),
                   7: (None, None), 8: (None, None)}
