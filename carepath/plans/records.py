"""What patients' records hold and lack: laboratory values, stretches without records, and patients to compare with."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.operators import framings
from carepath.operators.clinical import distinct_visits
from carepath.operators.encoding import feature_names
from carepath.operators.events import exact_row_key
from carepath.operators.joins import broadcast_if_small
from carepath.plans import cohorts, features
from carepath.schemas import EVENT_DOMAINS, MEASUREMENT
from carepath.sources.tables import ClinicalTables

MATCH_DAYS = 180
OPEN_END = "9999-12-31"


def lab_value_features(spark: SparkSession, data_dir: str, lookback: int = framings.WINDOW_DAYS) -> DataFrame:
    """Level, range and change of each laboratory value in the half year up to a person's last visit.

    There is one row per person, measurement and unit; values in different units are never combined.
    Measurements are reduced to one row a day before they meet the last visits, so a person with
    very many of them burdens no task.
    """
    inp = features.FeatureInputs(spark, data_dir)
    anchors = framings.person_anchors(inp.visits).join(inp.raw("person").select("person_id"), "person_id", "left_semi")
    rows, value = inp.raw(MEASUREMENT.table), F.col("value_as_number")
    used = rows.withColumn("_row", exact_row_key(rows)).where(value.isNotNull() & (F.col(MEASUREMENT.concept) != 0)).select(
        "person_id", *[F.col(c).cast("int").alias(c) for c in (MEASUREMENT.concept, "unit_concept_id")], MEASUREMENT.date,
        value.cast("double").alias("value"), "range_low", "range_high", "_row").dropDuplicates(["_row"])
    key = ["person_id", MEASUREMENT.concept, "unit_concept_id"]
    outside = (F.col("value") < F.col("range_low")) | (F.col("value") > F.col("range_high"))
    daily = used.groupBy(*key, F.col(MEASUREMENT.date).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high"), F.avg("value").alias("mean"),
        F.count_if(outside).alias("outside"))
    # Rounding may carry the mean of equal values past them.
    daily = daily.withColumn("mean", F.greatest("low", F.least("high", "mean")))
    recent = daily.join(anchors, "person_id").where(
        (F.col("day") > F.date_sub("anchor", lookback)) & (F.col("day") <= F.col("anchor")))
    latest = F.max_by("mean", "day")
    return recent.groupBy(*key).agg(
        F.sum("n").alias("measurements"), F.min("low").alias("lowest"), F.max("high").alias("highest"), latest.alias("latest_value"),
        (latest - F.min_by("mean", "day")).alias("change"), F.min(F.datediff("anchor", "day")).alias("days_since_latest"),
        F.sum("outside").alias("outside_range"))


def matched_risk_sets(spark: SparkSession, data_dir: str, days: int = MATCH_DAYS) -> DataFrame:
    """Each patient who died soon after care with all comparable ones who did not.

    Comparable are patients of the same sex and birth year with a visit at most ``days`` days from the
    case's prediction date; the nearest such visit dates the control. A case without any keeps one row.
    Visit days are cut into stretches of ``days`` days. A control has one row per stretch with all visits
    that can be the nearest to a day in it, so each pair is found once, and pairs are never gathered.
    """
    t = ClinicalTables(spark, data_dir)
    visits = cohorts.dated_visits(t)
    people = t.raw("person").select("person_id", F.col("gender_concept_id").alias("gender"), F.col("year_of_birth").alias("born"))
    cohort = cohorts.index_dates(visits, t.raw("death")).join(people, "person_id")
    cases = cohort.where("death = 1").select(F.col("person_id").alias("case_id"), F.col("prediction_date").alias("case_date"), "gender", "born")

    def stretch(date: str):
        return F.floor(F.unix_date(date) / days)

    stays = visits.groupBy("person_id", stretch("visit_start_date").alias("stretch")).agg(F.collect_set("visit_start_date").alias("dates"))
    # Of the visits in the stretch before, only the last can be the nearest, and of those in the next, the first.
    places = [(F.col("stretch"), F.col("dates")), (F.col("stretch") + 1, F.array(F.array_max("dates"))), (F.col("stretch") - 1, F.array(F.array_min("dates")))]
    known = stays.join(cohort.where("death = 0").select("person_id", "gender", "born"), "person_id")
    controls = known.select("person_id", "gender", "born", F.inline(F.array(*[F.struct(at.alias("stretch"), dates.alias("dates")) for at, dates in places])))
    controls = controls.groupBy("person_id", "gender", "born", "stretch").agg(F.flatten(F.collect_list("dates")).alias("dates"))
    near = F.transform("dates", lambda d: F.struct(F.abs(F.datediff(d, "case_date")).alias("away"), d.alias("date")))
    dated = broadcast_if_small(cases.withColumn("stretch", stretch("case_date")))
    matched = (controls.join(dated, ["gender", "born", "stretch"])
               .select("case_id", "case_date", F.col("person_id").alias("control_id"), F.array_min(near).alias("nearest"))
               .where(F.col("nearest.away") <= days).select("case_id", "case_date", "control_id", F.col("nearest.date").alias("control_date")))
    alone = cases.select("case_id", "case_date").join(matched.select("case_id").distinct(), "case_id", "left_anti")
    return matched.unionByName(alone, allowMissingColumns=True)


def _observed(periods: DataFrame) -> DataFrame:
    """A person's observation periods, merged where they overlap. A missing end means that it goes on."""
    p = periods.select("person_id", F.col("observation_period_start_date").alias("start"),
                       F.coalesce("observation_period_end_date", F.lit(OPEN_END).cast("date")).alias("end")).where("end >= start")
    p = p.groupBy("person_id", "start").agg(F.max("end").alias("end"))
    by_start = Window.partitionBy("person_id").orderBy("start")
    opens = F.coalesce(F.col("start") > F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    runs = p.withColumn("opens", opens.cast("int")).withColumn("run", F.sum("opens").over(by_start))
    return runs.groupBy("person_id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))


def domain_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person and event table, the longest stretch of their time on record without a row.

    Many visits inside it suggest missing records; many observed days with few visits suggest good
    health. All tables are first reduced to one row per person and day.
    """
    t = ClinicalTables(spark, data_dir)
    visits = distinct_visits(t.raw("visit_occurrence"), ["visit_occurrence_id", "person_id", "visit_start_date"])
    stays = visits.where("visit_start_date is not null").groupBy("person_id", F.col("visit_start_date").alias("day")).agg(
        F.count(F.lit(1)).alias("visits"))
    events = reduce(DataFrame.unionByName, [
        t.raw(d.table).select("person_id", F.lit(d.table).alias("domain"), F.col(d.date).alias("day")) for d in EVENT_DOMAINS])
    events = events.where("day is not null").distinct()
    spans = (events.select("person_id", "day").unionByName(stays.select("person_id", "day"))
             .groupBy("person_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
             .join(t.raw("person").select("person_id"), "person_id", "left_semi"))
    # The days before and after the span close its first and last gap in every table.
    edges = spans.select("person_id", F.explode(F.array(F.date_sub("first", 1), F.date_add("last", 1))).alias("day"))
    edges = edges.select("person_id", F.explode(F.array(*[F.lit(d.table) for d in EVENT_DOMAINS])).alias("domain"), "day")
    known = events.join(spans.select("person_id"), "person_id", "left_semi").unionByName(edges)
    before = F.lag("day").over(Window.partitionBy("person_id", "domain").orderBy("day"))
    gaps = known.withColumn("before", before).where("before is not null").groupBy("person_id", "domain").agg(
        F.max(F.struct((F.datediff("day", "before") - 1).alias("days"), (-F.unix_date("day")).alias("earliest"), "before", "day")).alias("gap"))
    is_gap = F.col("gap.days") > 0
    gaps = gaps.select("person_id", "domain", F.when(is_gap, F.date_add("gap.before", 1)).alias("gap_start"),
                       F.when(is_gap, F.date_sub("gap.day", 1)).alias("gap_end"), F.col("gap.days").alias("gap_days"))
    key = ["person_id", "domain"]
    inside = gaps.join(stays, "person_id").where(F.col("day").between(F.col("gap_start"), F.col("gap_end"))).groupBy(*key).agg(
        F.sum("visits").alias("visits"))
    shared = F.datediff(F.least("end", "gap_end"), F.greatest("start", "gap_start")) + 1
    watched = gaps.join(_observed(t.raw("observation_period")), "person_id").where(
        (F.col("start") <= F.col("gap_end")) & (F.col("end") >= F.col("gap_start"))).groupBy(*key).agg(
        F.sum(shared).cast("int").alias("observed_days"))
    return gaps.join(inside, key, "left").join(watched, key, "left").fillna(0, ["visits", "observed_days"])


def _feature_counts(matrix: DataFrame, side: str) -> DataFrame:
    """Persons per feature and value. Codes count as features of value 1, and persons without them have no row."""
    def pair(name, value):
        return F.struct(name.alias("feature"), value.cast("double").alias("value"))

    one = F.lit(1)
    numbers, codes = [], []
    for c, kind in matrix.dtypes:
        if c.endswith("_concept_id"):
            codes.append(pair(F.concat(F.lit(f"{c}_"), F.coalesce(F.col(c).cast("string"), F.lit("null"))), one))
        elif kind in ("int", "bigint", "double") and c not in ("person_id", "window_id"):
            numbers.append(pair(F.lit(c), F.coalesce(F.col(c), F.lit(0))))
    sets = F.transform(feature_names(matrix), lambda name: pair(name, one))
    long = matrix.select(F.explode(F.concat(F.array(*numbers, *codes), sets)).alias("f")).select("f.feature", "f.value")
    return long.groupBy("feature", "value").agg(F.count(one).alias(side))


def feature_drift(train: DataFrame, scoring: DataFrame) -> DataFrame:
    """How far the features of patients to score lie from those that a model was trained on.

    ``distance`` is the largest difference between the shares of persons up to any value. It is computed
    from the shares at or above a value, which differ equally, so that a code's absence needs no rows.
    """
    counts = _feature_counts(train, "train").join(_feature_counts(scoring, "scoring"), ["feature", "value"], "full").fillna(0, ["train", "scoring"])
    rows = train.agg(F.count(F.lit(1)).alias("all_train")).join(scoring.agg(F.count(F.lit(1)).alias("all_scoring")))
    counts = counts.join(F.broadcast(rows))
    from_top = Window.partitionBy("feature").orderBy(F.col("value").desc())

    def share(side: str):
        return F.try_divide(F.sum(side).over(from_top), F.col(f"all_{side}"))

    def mean(side: str):
        return F.try_divide(F.sum(F.col("value") * F.col(side)), F.first(f"all_{side}")).alias(f"{side}_mean")

    return counts.withColumn("apart", F.abs(share("train") - share("scoring"))).groupBy("feature").agg(
        mean("train"), mean("scoring"), F.max("apart").alias("distance"))


def scoring_data_drift(spark: SparkSession, train_dir: str, score_dir: str) -> DataFrame:
    """``feature_drift`` of the scoring features of two folders, each person counting once."""
    return feature_drift(features.scoring_features(spark, train_dir), features.scoring_features(spark, score_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

LAB_VALUE_FEATURES_SQL = """
WITH anc AS (
  SELECT person_id, max(visit_start_date) AS anchor FROM visit_occurrence
  WHERE person_id IN (SELECT person_id FROM person) GROUP BY person_id HAVING max(visit_start_date) IS NOT NULL),
m AS (
  SELECT m.*, anchor, max(measurement_date) OVER k AS newest, min(measurement_date) OVER k AS oldest
  FROM (SELECT DISTINCT * FROM measurement) m JOIN anc USING (person_id)
  WHERE value_as_number IS NOT NULL AND measurement_concept_id <> 0
    AND measurement_date > anchor - 180 AND measurement_date <= anchor
  WINDOW k AS (PARTITION BY person_id, measurement_concept_id, unit_concept_id))
SELECT person_id, measurement_concept_id, unit_concept_id, count(*) AS measurements,
       min(value_as_number) AS lowest, max(value_as_number) AS highest,
       avg(value_as_number) FILTER (WHERE measurement_date = newest) AS latest_value,
       avg(value_as_number) FILTER (WHERE measurement_date = newest)
         - avg(value_as_number) FILTER (WHERE measurement_date = oldest) AS change,
       min(anchor - newest) AS days_since_latest,
       count(*) FILTER (WHERE value_as_number < range_low OR value_as_number > range_high) AS outside_range
FROM m GROUP BY person_id, measurement_concept_id, unit_concept_id
"""

MATCHED_RISK_SETS_SQL = f"""
WITH coh AS ({cohorts.INDEX_DATE_COHORT_SQL}),
p AS (SELECT coh.*, gender_concept_id AS gender, year_of_birth AS born FROM coh JOIN person USING (person_id)),
near AS (
  SELECT c.person_id AS case_id, s.person_id AS control_id, v.visit_start_date AS control_date
  FROM p c JOIN p s ON c.death = 1 AND s.death = 0 AND c.gender = s.gender AND c.born = s.born
  JOIN visit_occurrence v ON v.person_id = s.person_id AND abs(v.visit_start_date - c.prediction_date) <= 180
  QUALIFY row_number() OVER (PARTITION BY c.person_id, s.person_id
            ORDER BY abs(v.visit_start_date - c.prediction_date), v.visit_start_date) = 1)
SELECT p.person_id AS case_id, prediction_date AS case_date, control_id, control_date
FROM p LEFT JOIN near ON case_id = person_id WHERE death = 1
"""

DOMAIN_GAP_REPORT_SQL = f"""
WITH v AS (SELECT DISTINCT visit_occurrence_id, person_id, visit_start_date AS day FROM visit_occurrence
           WHERE visit_start_date IS NOT NULL),
e AS ({" UNION ".join(f"SELECT person_id, '{d.table}' AS domain, {d.date} AS day FROM {d.table} WHERE {d.date} IS NOT NULL"
                      for d in EVENT_DOMAINS)}),
span AS (
  SELECT person_id, min(day) AS lo, max(day) AS hi FROM (SELECT person_id, day FROM v UNION ALL SELECT person_id, day FROM e)
  WHERE person_id IN (SELECT person_id FROM person) GROUP BY person_id),
empty_days AS (
  SELECT person_id, domain, CAST(day AS DATE) AS day
  FROM (SELECT person_id, domain, unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS day
        FROM span, (VALUES {", ".join(f"('{d.table}')" for d in EVENT_DOMAINS)}) AS domains(domain)) AS days
  ANTI JOIN e USING (person_id, domain, day)),
runs AS (
  SELECT person_id, domain, min(day) AS gap_start, max(day) AS gap_end, count(*) AS gap_days
  FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY person_id, domain ORDER BY day) AS INTEGER) AS run FROM empty_days)
  GROUP BY person_id, domain, run
  QUALIFY row_number() OVER (PARTITION BY person_id, domain ORDER BY gap_days DESC, gap_start) = 1)
SELECT person_id, domain, gap_start, gap_end, coalesce(gap_days, 0) AS gap_days,
       (SELECT count(*) FROM v WHERE v.person_id = span.person_id AND v.day BETWEEN gap_start AND gap_end) AS visits,
       (SELECT count(DISTINCT x.day) FROM empty_days x JOIN observation_period o USING (person_id)
        WHERE x.person_id = span.person_id AND x.domain = domains.domain AND x.day BETWEEN gap_start AND gap_end
          AND x.day >= observation_period_start_date
          AND (observation_period_end_date IS NULL OR x.day <= observation_period_end_date)) AS observed_days
FROM span CROSS JOIN (VALUES {", ".join(f"('{d.table}')" for d in EVENT_DOMAINS)}) AS domains(domain)
LEFT JOIN runs USING (person_id, domain)
"""
