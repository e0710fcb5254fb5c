"""Warehouse report jobs over one folder of clinical tables, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepath.operators import clinical, reports
from carepath.plans.warehouse import _TIMELINE_CTES, timeline
from carepath.sources.tables import ClinicalTables, headed_table


def deaths_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct persons of the timeline per race name (captioned deaths; not restricted to decedents)."""
    t = ClinicalTables(spark, data_dir)
    return reports.deaths_by_race(clinical.named_persons(t.raw("person"), t.raw("concept")))


def death_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct persons with a death record."""
    return reports.death_count(ClinicalTables(spark, data_dir).raw("death"))


def deaths_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct decedents per death type code."""
    return reports.deaths_by_type(ClinicalTables(spark, data_dir).raw("death"))


def deaths_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct decedents per calendar year of death time, most first."""
    return reports.deaths_by_part(ClinicalTables(spark, data_dir).raw("death"), "year")


def deaths_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct decedents per calendar month of death time, most first."""
    return reports.deaths_by_part(ClinicalTables(spark, data_dir).raw("death"), "month")


def visits_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visits per visit-type name over the timeline, most first."""
    return reports.visits_by_type(timeline(ClinicalTables(spark, data_dir)))


def _care(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ClinicalTables(spark, data_dir)
    return reports.care_by_person(t.raw("person"), t.raw("visit_occurrence"))


def top_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 persons with the most visits."""
    return reports.top_persons(_care(spark, data_dir), "number_of_visits")


def longest_care_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 persons with the longest span from first visit start to last visit end."""
    return reports.top_persons(_care(spark, data_dir), "days_of_visitations")


def care_span_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine equal-width buckets of per-person care span with range, frequency and a text bar."""
    return reports.care_span_histogram(_care(spark, data_dir))


def age_at_death_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine equal-width buckets of age at death, counted in visits, with a null bucket for survivors."""
    return reports.age_at_death_histogram(timeline(ClinicalTables(spark, data_dir)))


def cause_of_death_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mortality statistics export, as Parquet or text with a header, cleaned and with its rankable causes ranked by deaths."""
    return reports.rank_causes(headed_table(spark, data_dir, "death_cause_stats"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

DEATHS_BY_RACE_SQL = f"WITH {_TIMELINE_CTES} SELECT race_concept_name, count(DISTINCT person_id) AS deaths FROM tl GROUP BY 1"

DEATH_COUNT_SQL = "SELECT count(DISTINCT person_id) AS deaths FROM death"

DEATHS_BY_TYPE_SQL = "SELECT death_type_concept_id, count(DISTINCT person_id) AS deaths FROM death GROUP BY 1"

DEATHS_BY_YEAR_SQL = ("SELECT CAST(year(death_datetime) AS INTEGER) AS year, count(DISTINCT person_id) AS deaths "
                      "FROM death GROUP BY 1 ORDER BY deaths DESC, year ASC NULLS LAST")

DEATHS_BY_MONTH_SQL = ("SELECT CAST(month(death_datetime) AS INTEGER) AS month, count(DISTINCT person_id) AS deaths "
                       "FROM death GROUP BY 1 ORDER BY deaths DESC, month ASC NULLS LAST")

VISITS_BY_TYPE_SQL = (f"WITH {_TIMELINE_CTES} SELECT visit_concept_name, count(DISTINCT visit_occurrence_id) AS number_of_visits "
                      "FROM tl GROUP BY 1 ORDER BY number_of_visits DESC, visit_concept_name ASC NULLS LAST")

TOP_VISITORS_SQL = (f"WITH {_TIMELINE_CTES} SELECT person_id, count(visit_occurrence_id) AS number_of_visits "
                    "FROM tl GROUP BY 1 ORDER BY number_of_visits DESC, person_id LIMIT 20")

_SPANS_SQL = ("spans AS (SELECT person_id, CAST(coalesce(max(visit_end_date) - min(visit_start_date), 0) AS INTEGER) "
              "AS days_of_visitations FROM tl GROUP BY person_id)")

LONGEST_CARE_SPANS_SQL = (f"WITH {_TIMELINE_CTES}, {_SPANS_SQL} SELECT * FROM spans "
                          "ORDER BY days_of_visitations DESC, person_id LIMIT 20")


def _histogram_sql(values_cte: str, value: str, freq: str) -> str:
    return f"""
WITH {_TIMELINE_CTES}, {values_cte},
st AS (SELECT min({value}) AS lo, max({value}) AS hi FROM vals),
b AS (SELECT vals.*, CASE WHEN {value} IS NULL THEN NULL WHEN hi = lo THEN 1
                          ELSE CAST(floor(({value} - lo) * 9 / (hi - lo)) AS INTEGER) + 1 END AS bucket
      FROM vals, st),
h AS (SELECT bucket, CAST(min({value}) AS INTEGER) AS range_low, CAST(max({value}) AS INTEGER) AS range_high,
             {freq} AS freq FROM b GROUP BY bucket)
SELECT bucket, range_low, range_high, freq,
       CASE WHEN max(freq) OVER () = 0 THEN ''
            ELSE repeat('■', CAST(round_even(freq / max(freq) OVER () * 30, 0) AS INTEGER)) END AS bar
FROM h ORDER BY bucket NULLS LAST"""


CARE_SPAN_HISTOGRAM_SQL = _histogram_sql(_SPANS_SQL.replace("spans AS", "vals AS"), "days_of_visitations", "count(*)")

AGE_AT_DEATH_HISTOGRAM_SQL = _histogram_sql(
    "vals AS (SELECT CAST(year(death_datetime) - year_of_birth AS INTEGER) AS age, visit_occurrence_id FROM tl)",
    "age", "count(visit_occurrence_id)")

CAUSE_OF_DEATH_RANKING_SQL = """
WITH c AS (
  SELECT cause_code, trim(regexp_replace(cause, '^#', '')) AS cause, deaths, population,
         TRY_CAST(trim(crude_rate) AS DOUBLE) AS crude_rate
  FROM death_cause_stats WHERE cause_code IS NOT NULL AND starts_with(cause, '#'))
SELECT c.*, CAST(rank() OVER (ORDER BY deaths DESC NULLS LAST) AS INTEGER) AS rank FROM c
"""
