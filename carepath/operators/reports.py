"""Warehouse reports over the person-visit-death timeline.

The reports keep the semantics of the warehouse SQL they replace, including its captions: the
"deaths" reports over the timeline are not restricted to decedents, because the timeline
left-joins death. Apply ``decedents`` to the timeline first to restrict them to decedents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepath.functions.columns import text_bar
from carepath.operators import clinical
from carepath.schemas import EMERGENCY, INPATIENT, OUTPATIENT


def decedents(timeline: DataFrame) -> DataFrame:
    """Timeline rows of persons with a recorded death."""
    return timeline.where(F.col("death_date").isNotNull())


def deaths_by_race(persons_named: DataFrame) -> DataFrame:
    """Distinct persons per race name.

    Race is a person attribute and the timeline holds every person, so counting named persons
    directly gives the timeline's distinct-person counts without building it.
    """
    return persons_named.groupBy("race_concept_name").agg(F.count_distinct("person_id").alias("deaths"))


def death_count(death: DataFrame) -> DataFrame:
    return death.agg(F.count_distinct("person_id").alias("deaths"))


def deaths_by_type(death: DataFrame) -> DataFrame:
    return death.groupBy(F.col("death_type_concept_id").cast("int").alias("death_type_concept_id")).agg(
        F.count_distinct("person_id").alias("deaths"))


def deaths_by_part(death: DataFrame, part: str) -> DataFrame:
    """Distinct decedents per year or month of ``death_datetime``, most first, null last."""
    fn = {"year": F.year, "month": F.month}[part]
    return (death.groupBy(fn("death_datetime").alias(part)).agg(F.count_distinct("person_id").alias("deaths"))
            .orderBy(F.col("deaths").desc(), F.col(part).asc_nulls_last()))


def visits_by_type(timeline: DataFrame) -> DataFrame:
    """Distinct visits per visit-type name, most first, null name last."""
    return (timeline.groupBy("visit_concept_name").agg(F.count("visit_occurrence_id").alias("number_of_visits"))
            .orderBy(F.col("number_of_visits").desc(), F.col("visit_concept_name").asc_nulls_last()))


def care_by_person(person: DataFrame, visits: DataFrame) -> DataFrame:
    """Per person the number of visits and days_of_visitations, the days from the first start to the last end.

    The days are 0 when either date is missing. Visits are totalled per person, combined before the
    shuffle, and only then matched with ``person``, so nobody's raw visits meet in one task.
    """
    distinct = clinical.distinct_visits(visits, ["visit_occurrence_id", "person_id", "visit_start_date", "visit_end_date"])
    totals = distinct.groupBy("person_id").agg(
        F.count("visit_occurrence_id").alias("visits"), F.datediff(F.max("visit_end_date"), F.min("visit_start_date")).alias("days"))
    return person.select(F.col("person_id").cast("long").alias("person_id")).join(totals, "person_id", "left").select(
        "person_id", F.coalesce("visits", F.lit(0)).cast("long").alias("number_of_visits"),
        F.coalesce("days", F.lit(0)).cast("int").alias("days_of_visitations"))


def top_persons(care: DataFrame, column: str, k: int = 20) -> DataFrame:
    """The ``k`` persons with the largest value of a column, ties by smaller person_id."""
    return care.select("person_id", column).orderBy(F.col(column).desc(), "person_id").limit(k)


def equal_width_histogram(values: DataFrame, value: str, weight: Column | None, buckets: int = 9) -> DataFrame:
    """Equal-width buckets 1..buckets over [min, max] (the maximum lands in bucket buckets+1).

    ``weight`` counts rows by default; a null value forms a null bucket. Bounds come from one
    aggregate (two numbers); equal bounds put every value in bucket 1. Each bucket reports the
    smallest and largest value seen, the frequency, and a text bar scaled to the largest frequency.
    """
    lo, hi = values.agg(F.min(value), F.max(value)).first()
    v = F.col(value)
    if lo is None:
        bucket = F.lit(None).cast("int")
    elif hi == lo:
        bucket = F.when(v.isNotNull(), F.lit(1))
    else:
        bucket = (F.floor((v - F.lit(lo)) * F.lit(buckets) / F.lit(hi - lo)) + 1).cast("int")
    freq = F.count(F.lit(1)) if weight is None else F.count(weight)
    hist = values.groupBy(bucket.alias("bucket")).agg(
        F.min(value).cast("int").alias("range_low"), F.max(value).cast("int").alias("range_high"),
        freq.alias("freq"))
    # The histogram has at most buckets + 2 rows, so a window over all of it is tiny.
    largest = F.max("freq").over(Window.partitionBy())
    return hist.withColumn("bar", text_bar(F.col("freq"), largest)).orderBy(F.col("bucket").asc_nulls_last())


def care_span_histogram(care: DataFrame, buckets: int = 9) -> DataFrame:
    return equal_width_histogram(care, "days_of_visitations", None, buckets)


def age_at_death_histogram(timeline: DataFrame, buckets: int = 9) -> DataFrame:
    """Buckets of age at death counted in visits (as the warehouse report does); survivors are the null bucket."""
    ages = timeline.select((F.year("death_datetime") - F.col("year_of_birth")).cast("int").alias("age"),
                           "visit_occurrence_id")
    return equal_width_histogram(ages, "age", F.col("visit_occurrence_id"), buckets)


def person_summary(person: DataFrame, visits: DataFrame, concept: DataFrame, death: DataFrame) -> DataFrame:
    """Per person: demographics, visit counts by type, visit days in the year before death, age at death.

    The same rows as grouping the person-visit-death timeline by person, computed without carrying
    person columns on every visit: distinct visits are first reduced to one row per person and
    start date (a person with an outsized history is spread over their dates, and map-side partial
    aggregation shrinks it further), those rows meet the one-row-per-person death date, and only
    the per-person totals meet the demographics. Every aggregate is over fixed-width values, so all
    of them run as hash aggregations.

    Visits count toward the year before death when death comes less than 365 days after their
    start, with no lower bound (visits after death count), as the warehouse summary defines it.
    """
    people = clinical.named_persons(person, concept).join(clinical.earliest_death(death), "person_id", "left")
    name = F.col("visit_concept_name")
    vis = clinical.named_visits(clinical.distinct_visits(visits), concept)
    daily = vis.groupBy("person_id", "visit_start_date").agg(
        F.count("visit_occurrence_id").alias("_n"),
        F.count_if(name == F.lit(INPATIENT)).alias("_in"),
        F.count_if(name == F.lit(OUTPATIENT)).alias("_out"),
        F.count_if(name == F.lit(EMERGENCY)).alias("_er"),
        F.sum(F.coalesce(F.datediff("visit_end_date", "visit_start_date"), F.lit(0))).alias("_days"))
    # The inner join keeps visits of known persons only, as the timeline does.
    gap = F.datediff("death_date", "visit_start_date")
    per = daily.join(people.select("person_id", "death_date"), "person_id", "inner").groupBy("person_id").agg(
        F.sum("_n").alias("number_of_visits"), F.sum("_in").alias("inpatient_visit_count"),
        F.sum("_out").alias("outpatient_visit_count"), F.sum("_er").alias("er_visit_count"),
        F.sum(F.when(gap < 365, F.col("_days")).otherwise(F.lit(0))).alias("days_of_visit_one_year_before_death"))
    out = people.join(per, "person_id", "left")
    counts = ["number_of_visits", "inpatient_visit_count", "outpatient_visit_count", "er_visit_count",
              "days_of_visit_one_year_before_death"]
    for c in counts:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("long"))
    return out.select(
        "person_id", "year_of_birth", "month_of_birth", "day_of_birth", "birth_datetime", "gender_concept_id",
        "race_concept_id", "ethnicity_concept_id", "race_concept_name", *counts[:4], counts[4],
        (F.col("days_of_visit_one_year_before_death").cast("double") / F.lit(3.65))
        .alias("percentage_of_visits_one_year_before_death"),
        (F.year("death_datetime") - F.col("year_of_birth")).cast("int").alias("age_at_death"))


def rank_causes(causes: DataFrame) -> DataFrame:
    """Clean a mortality statistics export and rank its rankable causes ('#' rows) by deaths.

    Rows without a cause code (footer and totals) are dropped; group headings are neither summed
    nor ranked. Ties share a rank. The cause table is a small fixed export, so one window ranks it.
    """
    rows = causes.where(F.col("cause_code").isNotNull() & F.col("cause").startswith("#"))
    cleaned = rows.select(
        "cause_code",
        F.trim(F.regexp_replace("cause", r"^#", "")).alias("cause"),
        F.col("deaths").cast("long").alias("deaths"),
        F.col("population").cast("long").alias("population"),
        F.trim(F.col("crude_rate")).try_cast("double").alias("crude_rate"),
    )
    return cleaned.withColumn("rank", F.rank().over(Window.orderBy(F.col("deaths").desc_nulls_last())).cast("int"))
