"""Feature-matrix jobs over one folder of clinical tables.

Each public function takes ``(spark, data_dir)``. Jobs that make a feature matrix write it, under the
shared work folder unless a path is given, and return the stored rows.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.functions.columns import seeded_key, window_index, window_start
from carepath.operators import framings
from carepath.operators.events import AllowList, all_domain_events, exact_row_key, long_aggregates
from carepath.operators.joins import broadcast_if_small
from carepath.operators.sampling import smallest_by_key
from carepath.operators.vocabulary import allow_list_dict, parse_allow_list
from carepath.schemas import EVENT_DOMAINS, FEATURE_DOMAINS
from carepath.session import run_path
from carepath.sources.sinks import stored_matrix
from carepath.sources.tables import ClinicalTables

SURVIVOR_SAMPLE = 30_000
SAMPLE_SEED = 42


class FeatureInputs:
    """The inputs shared by the feature jobs over one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.tables = ClinicalTables(spark, data_dir, fmt)

    def raw(self, name: str) -> DataFrame:
        return self.tables.raw(name)

    @cached_property
    def visits(self) -> DataFrame:
        """Distinct dated visits with type names (persons are matched after aggregation)."""
        return framings.feature_visits(self.raw("visit_occurrence"), self.raw("concept"))

    @cached_property
    def origin(self) -> dt.date | None:
        return framings.earliest_visit(self.visits, self.raw("person"))

    @cached_property
    def allow(self) -> dict[str, list[int]]:
        return allow_list_dict(parse_allow_list(self.raw("feature_list")))

    def events(self, allow: AllowList) -> DataFrame:
        return all_domain_events({d.table: self.raw(d.table) for d in FEATURE_DOMAINS}, FEATURE_DOMAINS, allow)


def _stored(spark: SparkSession, data_dir: str, job: str, matrix: DataFrame, path: str | None) -> DataFrame:
    """Write a job's matrix as headed, compressed CSV, and return its rows. Without a ``path`` each run has its own."""
    run = run_path(spark, job, data_dir)
    return stored_matrix(matrix, path or f"{run}/matrix", f"{run}/rows")


def _summary(inp: FeatureInputs, labelled: bool) -> DataFrame:
    death = inp.raw("death") if labelled else None
    return framings.tumbling_visit_summary(inp.visits, inp.raw("person"), inp.raw("concept"), death, inp.origin)


def window_visit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person and 180-day window with a visit: demographics, visit counts and days, age, label."""
    return _summary(FeatureInputs(spark, data_dir), labelled=True)


def windowed_features(inp: FeatureInputs, labelled: bool = True, allow: AllowList | str = "list") -> DataFrame:
    """The tumbling-window feature matrix (labelled for training, or without the label for scoring)."""
    allow_list = inp.allow if allow == "list" else allow
    summary = _summary(inp, labelled)
    return framings.tumbling_features(summary, inp.events(allow_list), inp.origin)


def windowed_training_features(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The training matrix: one labelled row per person and window, code sets allow-listed."""
    return _stored(spark, data_dir, "windowed_training_features", windowed_features(FeatureInputs(spark, data_dir)), path)


def last_window_per_person(features: DataFrame) -> DataFrame:
    """Keep each person's row with the largest window_id (a person has one row per window, few per person)."""
    w = Window.partitionBy("person_id").orderBy(F.col("window_id").desc())
    return features.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def scoring_features(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The scoring matrix: windowed features without death or label, each person's last window only."""
    rows = last_window_per_person(windowed_features(FeatureInputs(spark, data_dir), labelled=False))
    return _stored(spark, data_dir, "scoring_features", rows, path)


def window_domain_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person, window and event domain: recency, allow-listed codes, type codes, status, quantity."""
    inp = FeatureInputs(spark, data_dir)
    keys = ["person_id", "window_id"]
    origin = F.lit(inp.origin).cast("date")
    spine = (inp.visits.where(F.col("visit_start_date") >= origin)
             .select("person_id", window_index("visit_start_date", origin, framings.WINDOW_DAYS).alias("window_id"))
             .distinct().join(inp.raw("person").select("person_id"), "person_id", "left_semi"))
    agg = long_aggregates(framings.windowed_events(inp.events(inp.allow), inp.origin), keys)
    kept = agg.join(spine, keys, "left_semi")
    ws_end = F.date_add(origin, (F.col("window_id") + F.lit(1)) * F.lit(framings.WINDOW_DAYS))
    return kept.select(*keys, "domain", F.datediff(ws_end, F.col("latest_date")).alias("days_since_latest"),
                       "concept_ids", "type_concept_ids", "condition_status_concept_id", "total_quantity")


def event_window_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct dated event of the five event tables, placed in its tumbling window."""
    inp = FeatureInputs(spark, data_dir)
    origin = F.lit(inp.origin).cast("date")
    parts = []
    for d in EVENT_DOMAINS:
        t = inp.raw(d.table)
        p = (t.withColumn("_row", exact_row_key(t))
             .where(F.col(d.date).isNotNull() & (F.col(d.date) >= origin))
             .select(F.lit(d.table).alias("domain"), F.col(d.event_id).cast("long").alias("event_id"),
                     F.col("person_id").cast("long").alias("person_id"), F.col(d.concept).cast("int").alias("concept_id"),
                     F.col(d.date).alias("event_date"), "_row")
             .dropDuplicates(["_row"]).drop("_row"))
        parts.append(p)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    wid = window_index("event_date", origin, framings.WINDOW_DAYS)
    return (out.withColumn("window_id", wid)
            .withColumn("window_start", window_start(origin, "window_id", framings.WINDOW_DAYS)))


def feature_allow_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (domain, concept_id) pairs named anywhere in the ranked-feature text."""
    return parse_allow_list(ClinicalTables(spark, data_dir).raw("feature_list"))


def lookback(inp: FeatureInputs, visits: DataFrame | None = None, labelled: bool = True,
             allow: AllowList | str = "list") -> DataFrame:
    allow_list = inp.allow if allow == "list" else allow
    death = inp.raw("death") if labelled else None
    return framings.lookback_features(visits if visits is not None else inp.visits, inp.events(allow_list),
                                      inp.raw("person"), inp.raw("concept"), death)


def lookback_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of ``lookback_features`` without the columns that come from events, which are not read."""
    inp = FeatureInputs(spark, data_dir)
    return framings.lookback_features(inp.visits, None, inp.raw("person"), inp.raw("concept"), inp.raw("death"))


def lookback_features(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """One labelled row per person over the 180 days up to and including their last visit."""
    return _stored(spark, data_dir, "lookback_features", lookback(FeatureInputs(spark, data_dir)), path)


def sample_survivor_visits(visits: DataFrame, death: DataFrame, person: DataFrame, n: int = SURVIVOR_SAMPLE,
                           seed: int = SAMPLE_SEED) -> DataFrame:
    """All visits of known decedents plus the ``n`` known-survivor visits first in seeded order; adds ``decedent``.

    The sample is of visit rows, not persons, as the feature-selection data was built. The
    decedent ids (one row per person, size checked before broadcast) are matched against visit
    rows; the person-table filter for survivors runs only on the candidate rows below the
    sampling threshold, which the optimizer filters before the join.
    """
    known = person.select("person_id")
    decedents = broadcast_if_small(death.select("person_id").distinct().join(known, "person_id", "left_semi"))
    dead = visits.join(decedents, "person_id", "left_semi").withColumn("decedent", F.lit(1))
    alive = (visits.withColumn("_k", seeded_key(seed, "visit_occurrence_id"))
             .join(decedents, "person_id", "left_anti").join(known, "person_id", "left_semi")
             .withColumn("decedent", F.lit(0)))
    chosen = smallest_by_key(alive, "_k", "visit_occurrence_id", n).drop("_k")
    return dead.unionByName(chosen)


def case_control_features(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Lookback features over decedents' visits plus a seeded sample of survivor visits, every code kept."""
    inp = FeatureInputs(spark, data_dir)
    kept = sample_survivor_visits(inp.visits, inp.raw("death"), inp.raw("person")).drop("decedent")
    return _stored(spark, data_dir, "case_control_features", lookback(inp, visits=kept, allow=None), path)


def cases_and_sampled_survivors(visits: DataFrame, death: DataFrame, person: DataFrame, n: int = SURVIVOR_SAMPLE,
                                seed: int = SAMPLE_SEED) -> DataFrame:
    """The ids of all persons with a visit and a death record, and of ``n`` of those without one, in seeded order."""
    visitors = visits.select("person_id").distinct().join(person.select("person_id"), "person_id", "left_semi")
    dead = death.select("person_id").distinct()
    survivors = visitors.join(dead, "person_id", "left_anti").withColumn("_k", seeded_key(seed, "person_id"))
    return visitors.join(dead, "person_id", "left_semi").unionByName(smallest_by_key(survivors, "_k", "person_id", n).drop("_k"))


def case_control_by_person(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Lookback features of all decedents and of a seeded sample of survivors, every code kept.

    Unlike in ``case_control_features``, the sample is of persons, so survivors keep all their visits.
    """
    inp = FeatureInputs(spark, data_dir)
    kept = broadcast_if_small(cases_and_sampled_survivors(inp.visits, inp.raw("death"), inp.raw("person")))
    rows = lookback(inp, visits=inp.visits.join(kept, "person_id", "left_semi"), allow=None)
    return _stored(spark, data_dir, "case_control_by_person", rows, path)


def history(inp: FeatureInputs, labelled: bool = True, days_to_outcome: bool = False) -> DataFrame:
    death = inp.raw("death") if labelled else None
    return framings.history_features(inp.visits, inp.events(inp.allow), inp.raw("person"), inp.raw("concept"), death,
                                     days_to_outcome=days_to_outcome)


def history_features(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """One labelled row per person over their whole history (persons without visits included)."""
    return _stored(spark, data_dir, "history_features", history(FeatureInputs(spark, data_dir)), path)


def history_features_days_to_outcome(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """``history_features`` with the days from the last visit and events to death, which tell the label: for comparisons only."""
    rows = history(FeatureInputs(spark, data_dir), days_to_outcome=True)
    return _stored(spark, data_dir, "history_features_days_to_outcome", rows, path)


def history_scoring_features(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Whole-history features for scoring: one unlabelled row per person; death is not read."""
    return _stored(spark, data_dir, "history_scoring_features", history(FeatureInputs(spark, data_dir), labelled=False), path)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Plain SQL statements of what the jobs above return, over the raw tables registered as views
# under their own names. The tests run them in DuckDB and compare with the Spark results.

_PATTERN = "(condition|procedure|drug|observation)_concept_([0-9]+)"

_CLEAN_INPUTS_SQL = f"""
v AS (
  SELECT DISTINCT visit_occurrence_id, person_id, visit_concept_id, visit_start_date, visit_end_date
  FROM visit_occurrence
  WHERE visit_start_date IS NOT NULL AND person_id IN (SELECT person_id FROM person)),
org AS (SELECT min(visit_start_date) AS origin FROM v),
vn AS (
  SELECT v.*, c.concept_name AS visit_concept_name
  FROM v LEFT JOIN (SELECT concept_id, concept_name FROM concept WHERE vocabulary_id = 'Visit') c
    ON c.concept_id = v.visit_concept_id),
pp AS (
  SELECT person_id, gender_concept_id,
         TRY_CAST(round_even(year_of_birth, 0) AS INTEGER) AS year_of_birth,
         TRY_CAST(round_even(race_concept_id, 0) AS INTEGER) AS race_concept_id,
         TRY_CAST(round_even(ethnicity_concept_id, 0) AS INTEGER) AS ethnicity_concept_id
  FROM person),
pn AS (
  SELECT pp.*, coalesce(rc.concept_name, 'Unknown') AS race_concept_name
  FROM pp LEFT JOIN (SELECT concept_id, concept_name FROM concept WHERE vocabulary_id = 'Race') rc
    ON rc.concept_id = pp.race_concept_id),
dd AS (SELECT person_id, min(death_date) AS death_date FROM death GROUP BY person_id),
al AS (
  SELECT DISTINCT regexp_extract(m, '{_PATTERN}', 1) AS domain,
         TRY_CAST(regexp_extract(m, '{_PATTERN}', 2) AS INTEGER) AS concept_id
  FROM (SELECT unnest(regexp_extract_all(line, '{_PATTERN}', 0)) AS m FROM feature_list)),
ev0 AS (
  SELECT person_id, 'condition' AS domain, condition_start_date AS event_date, condition_concept_id AS concept_id,
         condition_type_concept_id AS type_concept_id, condition_status_concept_id AS status, NULL::DOUBLE AS quantity
  FROM condition_occurrence WHERE condition_start_date IS NOT NULL
  UNION ALL
  SELECT person_id, 'procedure', procedure_date, procedure_concept_id, procedure_type_concept_id, NULL, NULL
  FROM procedure_occurrence WHERE procedure_date IS NOT NULL
  UNION ALL
  SELECT person_id, 'drug_exposure', drug_exposure_start_date, drug_concept_id, drug_type_concept_id, NULL, quantity
  FROM (SELECT DISTINCT * FROM drug_exposure) WHERE drug_exposure_start_date IS NOT NULL
  UNION ALL
  SELECT person_id, 'observation', observation_date, observation_concept_id, observation_type_concept_id, NULL, NULL
  FROM observation WHERE observation_date IS NOT NULL),
ev AS (
  SELECT ev0.*, EXISTS (SELECT 1 FROM al WHERE al.concept_id = ev0.concept_id
                        AND al.domain = CASE ev0.domain WHEN 'drug_exposure' THEN 'drug' ELSE ev0.domain END) AS allowed
  FROM ev0)
"""

_WINDOWED_SQL = """
vw AS (SELECT vn.*, CAST(floor((visit_start_date - origin) / 180) AS INTEGER) AS window_id, origin FROM vn, org),
summary AS (
  SELECT vw.person_id, window_id,
         min(CAST(origin + 180 * (window_id + 1) AS DATE) - visit_start_date) AS days_since_latest_visit,
         count(DISTINCT visit_occurrence_id) AS number_of_visits,
         count(visit_concept_name) AS visit_concept_name,
         CAST(coalesce(sum(visit_end_date - visit_start_date), 0) AS BIGINT) AS visit_duration,
         max(CASE WHEN dd.death_date - visit_start_date BETWEEN 0 AND 179 THEN 1 ELSE 0 END) AS death_in_next_window,
         year(CAST(origin + 180 * window_id AS DATE)) AS ws_year,
         count(*) FILTER (WHERE visit_concept_name = 'Inpatient Visit') AS inpatient_visit_count,
         count(*) FILTER (WHERE visit_concept_name = 'Outpatient Visit') AS outpatient_visit_count,
         count(*) FILTER (WHERE visit_concept_name = 'Emergency Room Visit') AS er_visit_count
  FROM vw LEFT JOIN dd ON dd.person_id = vw.person_id
  GROUP BY vw.person_id, window_id, origin),
wsum AS (
  SELECT s.person_id, s.window_id, pn.ethnicity_concept_id, pn.race_concept_id, pn.gender_concept_id,
         pn.race_concept_name, s.days_since_latest_visit, s.number_of_visits, s.visit_concept_name, s.visit_duration,
         s.death_in_next_window, CAST(s.ws_year - pn.year_of_birth AS INTEGER) AS old,
         s.inpatient_visit_count, s.outpatient_visit_count, s.er_visit_count
  FROM summary s JOIN pn ON pn.person_id = s.person_id),
ew AS (
  SELECT ev.*, CAST(floor((event_date - origin) / 180) AS INTEGER) AS window_id, origin
  FROM ev, org WHERE event_date >= origin),
dagg AS (
  SELECT person_id, window_id, domain,
         CAST(origin + 180 * (window_id + 1) AS DATE) - max(event_date) AS days_since_latest,
         coalesce(list_sort(list_distinct(list(concept_id) FILTER (WHERE allowed AND concept_id IS NOT NULL))), []::INTEGER[]) AS concept_ids,
         coalesce(list_sort(list_distinct(list(type_concept_id) FILTER (WHERE type_concept_id IS NOT NULL))), []::INTEGER[]) AS type_concept_ids,
         max(status) AS condition_status_concept_id,
         CASE WHEN domain = 'drug_exposure' THEN coalesce(sum(quantity), 0) END AS total_quantity
  FROM ew GROUP BY person_id, window_id, domain, origin
  HAVING (person_id, window_id) IN (SELECT person_id, window_id FROM vw))
"""

WINDOW_VISIT_SUMMARY_SQL = f"WITH {_CLEAN_INPUTS_SQL}, {_WINDOWED_SQL} SELECT * FROM wsum"

WINDOW_DOMAIN_FEATURES_SQL = f"WITH {_CLEAN_INPUTS_SQL}, {_WINDOWED_SQL} SELECT * FROM dagg"

_WIDE_SELECT = """
  {spine}.*,
  c.days_since_latest AS days_since_latest_condition, c.condition_status_concept_id,
  p.days_since_latest AS days_since_latest_procedure,
  d.days_since_latest AS days_since_latest_drug_exposure, d.total_quantity AS total_quantity_of_drugs,
  o.days_since_latest AS days_since_latest_observation,
  coalesce(c.concept_ids, []::INTEGER[]) AS condition_concept_ids,
  coalesce(c.type_concept_ids, []::INTEGER[]) AS condition_type_concept_ids,
  coalesce(p.concept_ids, []::INTEGER[]) AS procedure_concept_ids,
  coalesce(p.type_concept_ids, []::INTEGER[]) AS procedure_type_concept_ids,
  coalesce(d.concept_ids, []::INTEGER[]) AS drug_exposure_concept_ids,
  coalesce(d.type_concept_ids, []::INTEGER[]) AS drug_exposure_type_concept_ids,
  coalesce(o.concept_ids, []::INTEGER[]) AS observation_concept_ids,
  coalesce(o.type_concept_ids, []::INTEGER[]) AS observation_type_concept_ids
"""


def _wide_join(spine: str, keys: list[str], source: str = "dagg") -> str:
    def on(a: str) -> str:
        return " AND ".join(f"{a}.{k} = {spine}.{k}" for k in keys)

    joins = " ".join(
        f"LEFT JOIN (SELECT * FROM {source} WHERE domain = '{dom}') {a} ON {on(a)}"
        for a, dom in (("c", "condition"), ("p", "procedure"), ("d", "drug_exposure"), ("o", "observation")))
    return f"SELECT {_WIDE_SELECT.format(spine=spine)} FROM {spine} {joins}"


WINDOWED_TRAINING_FEATURES_SQL = (f"WITH {_CLEAN_INPUTS_SQL}, {_WINDOWED_SQL} "
                                  + _wide_join("wsum", ["person_id", "window_id"]))

FEATURE_ALLOW_LIST_SQL = f"WITH {_CLEAN_INPUTS_SQL} SELECT domain, concept_id FROM al WHERE concept_id IS NOT NULL"

_DOMAIN_SETS_SQL = """
         coalesce(list_sort(list_distinct(list(concept_id) FILTER (WHERE {allowed} AND concept_id IS NOT NULL))), []::INTEGER[]) AS concept_ids,
         coalesce(list_sort(list_distinct(list(type_concept_id) FILTER (WHERE type_concept_id IS NOT NULL))), []::INTEGER[]) AS type_concept_ids,
         max(status) AS condition_status_concept_id,
         CASE WHEN domain = 'drug_exposure' THEN coalesce(sum(quantity), 0) END AS total_quantity"""

_VISIT_COUNTS_SQL = """
         count(DISTINCT visit_occurrence_id) AS number_of_visits,
         count(visit_concept_name) AS visit_concept_name,
         CAST(coalesce(sum(visit_end_date - visit_start_date), 0) AS BIGINT) AS visit_duration,
         count(*) FILTER (WHERE visit_concept_name = 'Inpatient Visit') AS inpatient_visit_count,
         count(*) FILTER (WHERE visit_concept_name = 'Outpatient Visit') AS outpatient_visit_count,
         count(*) FILTER (WHERE visit_concept_name = 'Emergency Room Visit') AS er_visit_count"""


def _lookback_sql(visits: str = "vn", allowed: str = "allowed", extra_ctes: str = "") -> str:
    return f"""
WITH {_CLEAN_INPUTS_SQL}{extra_ctes},
anc AS (SELECT person_id, max(visit_start_date) AS anchor FROM {visits} GROUP BY person_id),
lv AS (SELECT x.*, anchor FROM {visits} x JOIN anc USING (person_id)
       WHERE visit_start_date > anchor - 180 AND visit_start_date <= anchor),
lsum AS (SELECT person_id, anchor, {_VISIT_COUNTS_SQL} FROM lv GROUP BY person_id, anchor),
lspine AS (
  SELECT l.person_id, pn.ethnicity_concept_id, pn.race_concept_id, pn.gender_concept_id, pn.race_concept_name,
         l.number_of_visits, l.visit_concept_name, l.visit_duration,
         CASE WHEN dd.death_date - l.anchor BETWEEN 0 AND 179 THEN 1 ELSE 0 END AS death_in_next_window,
         CAST(year(l.anchor) - pn.year_of_birth AS INTEGER) AS old,
         l.inpatient_visit_count, l.outpatient_visit_count, l.er_visit_count, l.anchor
  FROM lsum l JOIN pn USING (person_id) LEFT JOIN dd USING (person_id)),
le AS (SELECT ev.*, anchor FROM ev JOIN anc USING (person_id)
       WHERE event_date > anchor - 180 AND event_date <= anchor),
lagg AS (SELECT person_id, domain, anchor - max(event_date) AS days_since_latest,
         {_DOMAIN_SETS_SQL.format(allowed=allowed)}
         FROM le GROUP BY person_id, domain, anchor)
SELECT * EXCLUDE (anchor) FROM ({_wide_join("lspine", ["person_id"], "lagg")})"""


LOOKBACK_FEATURES_SQL = _lookback_sql()

CASE_CONTROL_FEATURES_SQL = _lookback_sql("kv", "TRUE", """,
dec AS (SELECT DISTINCT person_id FROM death),
sv AS (SELECT * FROM vn WHERE person_id NOT IN (SELECT person_id FROM dec)
       ORDER BY ('0x' || substr(md5('42:' || visit_occurrence_id::VARCHAR), 1, 15))::BIGINT, visit_occurrence_id
       LIMIT 30000),
kv AS (SELECT * FROM vn WHERE person_id IN (SELECT person_id FROM dec) UNION ALL SELECT * FROM sv)""")

CASE_CONTROL_BY_PERSON_SQL = _lookback_sql("kv", "TRUE", """,
sp AS (SELECT DISTINCT person_id FROM vn WHERE person_id NOT IN (SELECT person_id FROM death)
       ORDER BY ('0x' || substr(md5('42:' || person_id::VARCHAR), 1, 15))::BIGINT, person_id LIMIT 30000),
kv AS (SELECT * FROM vn WHERE person_id IN (SELECT person_id FROM death UNION SELECT person_id FROM sp))""")


def _history_sql(labelled: bool) -> str:
    drop = "days_since_latest_condition, days_since_latest_procedure, days_since_latest_drug_exposure, days_since_latest_observation"
    if not labelled:
        drop += ", death_in_next_window"
    return f"""
WITH {_CLEAN_INPUTS_SQL},
hsum AS (SELECT vn.person_id, {_VISIT_COUNTS_SQL},
         max(year(visit_start_date)) AS last_year,
         max(CASE WHEN dd.death_date - visit_start_date BETWEEN 0 AND 179 THEN 1 ELSE 0 END) AS lab
         FROM vn LEFT JOIN dd USING (person_id) GROUP BY vn.person_id),
hspine AS (
  SELECT pn.person_id, pn.ethnicity_concept_id, pn.race_concept_id, pn.gender_concept_id, pn.race_concept_name,
         coalesce(h.number_of_visits, 0) AS number_of_visits, coalesce(h.visit_concept_name, 0) AS visit_concept_name,
         coalesce(h.visit_duration, 0) AS visit_duration, coalesce(h.lab, 0) AS death_in_next_window,
         CAST(h.last_year - pn.year_of_birth AS INTEGER) AS old,
         coalesce(h.inpatient_visit_count, 0) AS inpatient_visit_count,
         coalesce(h.outpatient_visit_count, 0) AS outpatient_visit_count,
         coalesce(h.er_visit_count, 0) AS er_visit_count
  FROM pn LEFT JOIN hsum h USING (person_id)),
hagg AS (SELECT person_id, domain, NULL::INTEGER AS days_since_latest,
         {_DOMAIN_SETS_SQL.format(allowed="allowed")}
         FROM ev GROUP BY person_id, domain)
SELECT * EXCLUDE ({drop}) FROM ({_wide_join("hspine", ["person_id"], "hagg")})"""


HISTORY_FEATURES_SQL = _history_sql(True)
HISTORY_SCORING_FEATURES_SQL = _history_sql(False)

_SETS = [f"{d.name}_{kind}" for d in FEATURE_DOMAINS for kind in ("concept_ids", "type_concept_ids")]

_DAYS_TO_OUTCOME = """CASE WHEN {latest} IS NOT NULL THEN
  CAST(least(coalesce(dd.death_date - {latest}, 1000), 1000) AS INTEGER) END AS days_to_outcome_{name}"""

HISTORY_FEATURES_DAYS_TO_OUTCOME_SQL = f"""
WITH {_CLEAN_INPUTS_SQL},
h AS ({HISTORY_FEATURES_SQL}),
seen AS (SELECT person_id, 'visit' AS domain, visit_start_date AS day FROM vn
         UNION ALL SELECT person_id, domain, event_date FROM ev),
latest AS (PIVOT seen ON domain IN ('visit', 'condition', 'procedure', 'drug_exposure', 'observation')
           USING max(day) GROUP BY person_id)
SELECT h.* EXCLUDE ({", ".join(_SETS)}),
       {", ".join(_DAYS_TO_OUTCOME.format(latest=f"latest.{n}", name=n)
                  for n in ("visit", "condition", "procedure", "drug_exposure", "observation"))},
       {", ".join(f"h.{c}" for c in _SETS)}
FROM h LEFT JOIN latest USING (person_id) LEFT JOIN dd USING (person_id)
"""

SCORING_FEATURES_SQL = (f"WITH {_CLEAN_INPUTS_SQL}, {_WINDOWED_SQL} SELECT * EXCLUDE (death_in_next_window) FROM ("
                        + _wide_join("wsum", ["person_id", "window_id"])
                        + ") QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY window_id DESC) = 1")

EVENT_WINDOW_ASSIGNMENT_SQL = """
WITH v AS (
  SELECT DISTINCT visit_occurrence_id, person_id, visit_start_date FROM visit_occurrence
  WHERE visit_start_date IS NOT NULL AND person_id IN (SELECT person_id FROM person)),
org AS (SELECT min(visit_start_date) AS origin FROM v),
e AS (
  SELECT 'condition_occurrence' AS domain, condition_occurrence_id AS event_id, person_id,
         condition_concept_id AS concept_id, condition_start_date AS event_date FROM (SELECT DISTINCT * FROM condition_occurrence)
  UNION ALL SELECT 'procedure_occurrence', procedure_occurrence_id, person_id, procedure_concept_id, procedure_date
  FROM (SELECT DISTINCT * FROM procedure_occurrence)
  UNION ALL SELECT 'drug_exposure', drug_exposure_id, person_id, drug_concept_id, drug_exposure_start_date
  FROM (SELECT DISTINCT * FROM drug_exposure)
  UNION ALL SELECT 'observation', observation_id, person_id, observation_concept_id, observation_date
  FROM (SELECT DISTINCT * FROM observation)
  UNION ALL SELECT 'measurement', measurement_id, person_id, measurement_concept_id, measurement_date
  FROM (SELECT DISTINCT * FROM measurement))
SELECT domain, event_id, person_id, concept_id, event_date,
       CAST(floor((event_date - origin) / 180) AS INTEGER) AS window_id,
       CAST(origin + 180 * CAST(floor((event_date - origin) / 180) AS INTEGER) AS DATE) AS window_start
FROM e, org WHERE event_date IS NOT NULL AND event_date >= origin
"""
