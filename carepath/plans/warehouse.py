"""Warehouse jobs: typed load, the person-visit-death timeline, summaries, audits and profiles.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that store tables
write them under the shared work folder (see ``carepath.session.work_path``), replacing earlier
output of the same job over the same input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.columns import to_int_code
from carepath.operators import clinical, integrity, reports
from carepath.operators.chains import chain_roots
from carepath.schemas import CLINICAL_TABLES, EVENT_DOMAINS, PRIMARY_KEYS
from carepath.session import run_path, work_path
from carepath.sources.sinks import materialize_table, stored_table
from carepath.sources.tables import ClinicalTables, conform


def timeline(tables: ClinicalTables) -> DataFrame:
    return clinical.visit_timeline(tables.raw("person"), tables.raw("visit_occurrence"), tables.raw("concept"),
                                   tables.raw("death"))


def visit_timeline(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every person with each distinct visit, race and visit-type names, and their earliest death.

    Stored as a table ordered by person_id, which replaces any earlier copy.
    """
    return stored_table(timeline(ClinicalTables(spark, data_dir)), path or run_path(spark, "visit_timeline", data_dir), "person_id")


def normalize_float_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person table's float-typed birth year, race and ethnicity codes as nullable ints."""
    person = ClinicalTables(spark, data_dir).raw("person")
    return person.select("person_id", *[to_int_code(c).alias(c) for c in ("year_of_birth", "race_concept_id",
                                                                            "ethnicity_concept_id")])


def visit_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct visit's length in days (null when a date is missing) and its filled end date."""
    v = clinical.distinct_visits(ClinicalTables(spark, data_dir).raw("visit_occurrence"),
                                 ["visit_occurrence_id", "person_id", "visit_start_date", "visit_end_date"])
    return v.select("visit_occurrence_id", "person_id", "visit_start_date",
                    F.coalesce("visit_end_date", "visit_start_date").alias("visit_end_date_filled"),
                    F.datediff("visit_end_date", "visit_start_date").alias("visit_duration"))


def person_visit_death_aggregate(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Per person: demographics, visits by type, visit days in the year before death, age at death; stored by person_id."""
    t = ClinicalTables(spark, data_dir)
    summary = reports.person_summary(t.raw("person"), t.raw("visit_occurrence"), t.raw("concept"), t.raw("death"))
    return stored_table(summary, path or run_path(spark, "person_visit_death_aggregate", data_dir), "person_id")


def warehouse_load(spark: SparkSession, data_dir: str, target_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Load the ten raw clinical tables into typed tables clustered by person; report rows per table.

    Tables are read by column name into their declared schema; float-typed codes become ints.
    No row is dropped, merged or deduplicated. Each table is written whole (overwrite), then its
    row count is read back from the written files.
    """
    tables = ClinicalTables(spark, data_dir, fmt)
    base = target_dir or work_path(spark, "warehouse", data_dir)
    counts = []
    for name in CLINICAL_TABLES:
        typed = conform(tables.raw(name), name)
        path = f"{base}/{name}"
        materialize_table(typed, path, "person_id" if "person_id" in typed.columns else "concept_id")
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


#: Event columns of the wide table beside the common ones; null where a domain lacks them.
EVENT_DETAILS = {"quantity": "double", "days_supply": "int", "refills": "int", "value_as_number": "double",
                 "value_as_concept_id": "int", "unit_concept_id": "int", "range_low": "double", "range_high": "double"}


def _wide_events(t: ClinicalTables) -> DataFrame:
    parts = []
    for d in EVENT_DOMAINS:
        e = t.raw(d.table)
        own = d.concept.removesuffix("_concept_id")
        details = [(F.col(c) if c in e.columns else F.lit(None)).cast(kind).alias(c) for c, kind in EVENT_DETAILS.items()]
        parts.append(e.select(
            F.lit(d.table).alias("domain"), F.col(d.event_id).cast("long").alias("event_id"),
            F.col("person_id").cast("long").alias("person_id"), F.col(d.date).alias("event_date"),
            F.col(d.date.replace("_date", "_datetime")).cast("timestamp_ntz").alias("event_datetime"),
            F.col(d.concept).cast("int").alias("concept_id"), F.col(d.type_concept).cast("int").alias("type_concept_id"),
            F.col(f"{own}_source_value").cast("string").alias("source_value"), F.col("provider_id").cast("long").alias("provider_id"),
            F.col("visit_occurrence_id").cast("long").alias("visit_occurrence_id"), *details))
    events = parts[0]
    for p in parts[1:]:
        events = events.unionByName(p)
    return events


def denormalized_events(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """One wide row per event of the five event tables, with its person, visit, coverage and death.

    Each event appears once, with its visit attached by person and visit id. Visits without events
    and persons without either keep a row with null event columns. All that is known per person
    (demographics, observation periods, death) is one table, so events meet a person's key once.
    The table is stored ordered by person_id and replaces any earlier copy.
    """
    t = ClinicalTables(spark, data_dir)
    events = _wide_events(t)
    visits = clinical.distinct_visits(t.raw("visit_occurrence"),
                                      ["visit_occurrence_id", "person_id", "visit_concept_id", "visit_start_date",
                                       "visit_end_date"])
    visit = ["person_id", "visit_occurrence_id"]
    quiet = visits.join(events.select(*visit).distinct(), visit, "left_anti")
    rows = events.join(visits, visit, "left").unionByName(quiet, allowMissingColumns=True)
    periods = t.raw("observation_period").groupBy("person_id").agg(
        F.min("observation_period_start_date").alias("observation_period_start_date"),
        F.max("observation_period_end_date").alias("observation_period_end_date"),
        F.count(F.lit(1)).alias("observation_periods"))
    people = clinical.normalize_person(t.raw("person")).select(
        "person_id", "year_of_birth", "gender_concept_id", "race_concept_id", "ethnicity_concept_id")
    known = people.join(periods, "person_id", "full").join(clinical.death_dates(t.raw("death")), "person_id", "full")
    absent = people.select("person_id").join(rows.select("person_id").distinct(), "person_id", "left_anti")
    wide = rows.unionByName(absent, allowMissingColumns=True).join(known, "person_id", "left")
    return stored_table(wide, path or run_path(spark, "denormalized_events", data_dir), "person_id")


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every null or repeated value of the nine declared primary keys, with its row count."""
    t = ClinicalTables(spark, data_dir)
    return integrity.check_primary_keys({n: t.raw(n) for n in PRIMARY_KEYS}, PRIMARY_KEYS)


# Tables whose references the foreign-key audit checks.
FK_TABLES = ["person", "observation_period", "visit_occurrence", "condition_occurrence", "procedure_occurrence",
             "drug_exposure", "observation", "measurement"]
FK_EVENT_TABLES = [d.table for d in EVENT_DOMAINS]


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null references to person, visit and concept with no parent row, per checked column.

    Every child table is read once for all of its references, and all references meet the
    three parent key sets in a single anti join.
    """
    t = ClinicalTables(spark, data_dir)
    parents = integrity.parent_keys({"person": t.raw("person").select("person_id"),
                                     "visit": t.raw("visit_occurrence").select("visit_occurrence_id"),
                                     "concept": t.raw("concept").select("concept_id")})
    floats = {"race_concept_id", "ethnicity_concept_id", "discharge_to_concept_id", "year_of_birth"}
    parts = []
    for name in FK_TABLES:
        df = t.raw(name)
        parts.append(integrity.reference_values(df, name, integrity.references_of(name, df.columns), floats))
    refs_all = parts[0]
    for p in parts[1:]:
        refs_all = refs_all.unionByName(p)
    return integrity.orphans(refs_all, parents)


def concept_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the vocabulary violating each of its 16 declared NOT NULL, length and CHECK rules."""
    return integrity.check_rules(ClinicalTables(spark, data_dir).raw("concept"), integrity.concept_rules())


# The main date of each profiled table.
PROFILE_DATES = {
    "person": "birth_datetime",
    "visit_occurrence": "visit_start_date",
    "death": "death_date",
    "observation_period": "observation_period_start_date",
    "condition_occurrence": "condition_start_date",
    "procedure_occurrence": "procedure_date",
    "drug_exposure": "drug_exposure_start_date",
    "observation": "observation_date",
    "measurement": "measurement_date",
}


def table_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clinical table: rows, distinct rows, distinct persons and the range of its main date."""
    t = ClinicalTables(spark, data_dir)
    parts = [integrity.table_profile(t.raw(n), n, F.to_date(F.col(d))) for n, d in PROFILE_DATES.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def visit_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visit's first visit of care, following preceding-visit links, and the links followed."""
    return chain_roots(ClinicalTables(spark, data_dir).raw("visit_occurrence"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_TIMELINE_CTES = """
pp AS (
  SELECT person_id, TRY_CAST(round_even(year_of_birth, 0) AS INTEGER) AS year_of_birth, month_of_birth, day_of_birth,
         birth_datetime, gender_concept_id,
         TRY_CAST(round_even(race_concept_id, 0) AS INTEGER) AS race_concept_id,
         TRY_CAST(round_even(ethnicity_concept_id, 0) AS INTEGER) AS ethnicity_concept_id
  FROM person),
pn AS (
  SELECT pp.*, rc.concept_name AS race_concept_name
  FROM pp LEFT JOIN (SELECT concept_id, concept_name FROM concept WHERE vocabulary_id = 'Race') rc
    ON rc.concept_id = pp.race_concept_id),
vd AS (
  SELECT DISTINCT visit_occurrence_id, person_id, visit_concept_id, visit_start_date, visit_end_date,
         visit_type_concept_id, TRY_CAST(round_even(discharge_to_concept_id, 0) AS INTEGER) AS discharge_to_concept_id,
         preceding_visit_occurrence_id
  FROM visit_occurrence),
vn AS (
  SELECT vd.*, vc.concept_name AS visit_concept_name
  FROM vd LEFT JOIN (SELECT concept_id, concept_name FROM concept WHERE vocabulary_id = 'Visit') vc
    ON vc.concept_id = vd.visit_concept_id),
de AS (SELECT person_id, min(death_date) AS death_date FROM death GROUP BY person_id),
dx AS (
  SELECT d.person_id, de.death_date, min(d.death_datetime) AS death_datetime,
         min(d.death_type_concept_id) AS death_type_concept_id
  FROM death d JOIN de ON d.person_id = de.person_id AND d.death_date = de.death_date
  GROUP BY d.person_id, de.death_date),
tl AS (
  SELECT pn.person_id, pn.year_of_birth, pn.month_of_birth, pn.day_of_birth, pn.birth_datetime, pn.gender_concept_id,
         pn.race_concept_id, pn.ethnicity_concept_id, pn.race_concept_name, vn.visit_occurrence_id, vn.visit_concept_id,
         vn.visit_concept_name, vn.visit_start_date, vn.visit_end_date, vn.visit_type_concept_id,
         vn.discharge_to_concept_id, vn.preceding_visit_occurrence_id, dx.death_date, dx.death_datetime,
         dx.death_type_concept_id
  FROM pn LEFT JOIN vn ON vn.person_id = pn.person_id LEFT JOIN dx ON dx.person_id = pn.person_id)
"""

VISIT_TIMELINE_SQL = f"WITH {_TIMELINE_CTES} SELECT * FROM tl"

NORMALIZE_FLOAT_IDS_SQL = """
SELECT person_id, TRY_CAST(round_even(year_of_birth, 0) AS INTEGER) AS year_of_birth,
       TRY_CAST(round_even(race_concept_id, 0) AS INTEGER) AS race_concept_id,
       TRY_CAST(round_even(ethnicity_concept_id, 0) AS INTEGER) AS ethnicity_concept_id
FROM person
"""

VISIT_DURATIONS_SQL = """
SELECT visit_occurrence_id, person_id, visit_start_date, coalesce(visit_end_date, visit_start_date) AS visit_end_date_filled,
       CAST(visit_end_date - visit_start_date AS INTEGER) AS visit_duration
FROM (SELECT DISTINCT visit_occurrence_id, person_id, visit_start_date, visit_end_date FROM visit_occurrence)
"""

PERSON_VISIT_DEATH_AGGREGATE_SQL = f"""
WITH {_TIMELINE_CTES},
per_visit AS (
  SELECT person_id, visit_concept_name AS kind,
         CASE WHEN date_diff('day', visit_start_date, death_date) < 365
              THEN date_diff('day', visit_start_date, visit_end_date) END AS late_days
  FROM tl WHERE visit_occurrence_id IS NOT NULL),
care AS (
  SELECT person_id, count(*) AS visits, count_if(kind = 'Inpatient Visit') AS inpatient,
         count_if(kind = 'Outpatient Visit') AS outpatient, count_if(kind = 'Emergency Room Visit') AS emergency,
         sum(late_days) AS late_days
  FROM per_visit GROUP BY person_id),
people AS (
  SELECT DISTINCT person_id, year_of_birth, month_of_birth, day_of_birth, birth_datetime, gender_concept_id,
         race_concept_id, ethnicity_concept_id, race_concept_name, death_datetime
  FROM tl)
SELECT p.* EXCLUDE (death_datetime), coalesce(visits, 0) AS number_of_visits, coalesce(inpatient, 0) AS inpatient_visit_count,
       coalesce(outpatient, 0) AS outpatient_visit_count, coalesce(emergency, 0) AS er_visit_count,
       CAST(coalesce(late_days, 0) AS BIGINT) AS days_of_visit_one_year_before_death,
       coalesce(late_days, 0) / 3.65 AS percentage_of_visits_one_year_before_death,
       CAST(year(death_datetime) - year_of_birth AS INTEGER) AS age_at_death
FROM people p LEFT JOIN care USING (person_id)
"""

PRIMARY_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, count(*) AS row_count FROM {t} GROUP BY {k} "
    f"HAVING {k} IS NULL OR count(*) > 1" for t, k in PRIMARY_KEYS.items())

CONCEPT_RULE_VIOLATIONS_SQL = """
SELECT * FROM (UNPIVOT (SELECT
  count(*) FILTER (WHERE concept_id IS NULL) AS not_null_concept_id,
  count(*) FILTER (WHERE concept_name IS NULL) AS not_null_concept_name,
  count(*) FILTER (WHERE vocabulary_id IS NULL) AS not_null_vocabulary_id,
  count(*) FILTER (WHERE table_name IS NULL) AS not_null_table_name,
  count(*) FILTER (WHERE length(concept_name) > 2000) AS length_concept_name,
  count(*) FILTER (WHERE length(domain_id) > 20) AS length_domain_id,
  count(*) FILTER (WHERE length(vocabulary_id) > 20) AS length_vocabulary_id,
  count(*) FILTER (WHERE length(table_name) > 20) AS length_table_name,
  count(*) FILTER (WHERE length(concept_class_id) > 20) AS length_concept_class_id,
  count(*) FILTER (WHERE length(standard_concept) > 1) AS length_standard_concept,
  count(*) FILTER (WHERE length(invalid_reason) > 1) AS length_invalid_reason,
  count(*) FILTER (WHERE length(concept_code) > 50) AS length_concept_code,
  count(*) FILTER (WHERE concept_name = '') AS chk_c_concept_name,
  count(*) FILTER (WHERE coalesce(standard_concept, 'C') NOT IN ('C', 'S')) AS chk_c_standard_concept,
  count(*) FILTER (WHERE concept_code = '') AS chk_c_concept_code,
  count(*) FILTER (WHERE coalesce(invalid_reason, 'D') NOT IN ('D', 'U')) AS chk_c_invalid_reason
FROM concept) ON COLUMNS(*) INTO NAME rule VALUE violating_rows)
"""

_PROFILE_DATE_SQL = {"person": "CAST(birth_datetime AS DATE)", "visit_occurrence": "visit_start_date",
                     "death": "death_date", "observation_period": "observation_period_start_date",
                     "condition_occurrence": "condition_start_date", "procedure_occurrence": "procedure_date",
                     "drug_exposure": "drug_exposure_start_date", "observation": "observation_date",
                     "measurement": "measurement_date"}

TABLE_PROFILES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"count(DISTINCT person_id) AS distinct_persons, min({d}) AS min_date, max({d}) AS max_date FROM {t}"
    for t, d in _PROFILE_DATE_SQL.items())


def _fk_sql() -> str:
    """Reference SQL for the foreign-key audit, one SELECT per checked column."""
    checks = []
    concept_cols = {
        "person": ["gender_concept_id", "race_concept_id", "ethnicity_concept_id", "gender_source_concept_id",
                   "race_source_concept_id", "ethnicity_source_concept_id"],
        "observation_period": ["period_type_concept_id"],
        "visit_occurrence": ["visit_concept_id", "visit_type_concept_id", "visit_source_concept_id",
                             "discharge_to_concept_id"],
        "condition_occurrence": ["condition_concept_id", "condition_type_concept_id", "condition_status_concept_id",
                                 "condition_source_concept_id"],
        "procedure_occurrence": ["procedure_concept_id", "procedure_type_concept_id", "modifier_concept_id",
                                 "procedure_source_concept_id"],
        "drug_exposure": ["drug_concept_id", "drug_type_concept_id", "route_concept_id", "drug_source_concept_id"],
        "observation": ["observation_concept_id", "observation_type_concept_id", "value_as_concept_id",
                        "qualifier_concept_id", "unit_concept_id", "observation_source_concept_id"],
        "measurement": ["measurement_concept_id", "measurement_type_concept_id", "operator_concept_id",
                        "value_as_concept_id", "unit_concept_id", "measurement_source_concept_id"],
    }
    for t, cols in concept_cols.items():
        for c in cols:
            checks.append((t, c, "concept", "concept_id"))
    for t in ["observation_period", "visit_occurrence"] + FK_EVENT_TABLES:
        checks.append((t, "person_id", "person", "person_id"))
    for t in FK_EVENT_TABLES:
        checks.append((t, "visit_occurrence_id", "visit_occurrence", "visit_occurrence_id"))
    checks.append(("visit_occurrence", "preceding_visit_occurrence_id", "visit_occurrence", "visit_occurrence_id"))
    parts = []
    for t, c, parent, key in checks:
        v = f"CAST(round_even({c}, 0) AS BIGINT)" if c in ("race_concept_id", "ethnicity_concept_id",
                                                           "discharge_to_concept_id") else f"CAST({c} AS BIGINT)"
        parts.append(
            f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS orphan_rows, count(DISTINCT v) AS orphan_values "
            f"FROM (SELECT {v} AS v FROM {t}) x WHERE v IS NOT NULL AND v NOT IN (SELECT CAST({key} AS BIGINT) FROM {parent} "
            f"WHERE {key} IS NOT NULL) HAVING count(*) > 0")
    return " UNION ALL ".join(parts)


FOREIGN_KEY_ORPHANS_SQL = _fk_sql()
