"""Clinical building blocks: clean persons and visits, earliest death, vocabulary names, the timeline.

Every operator here reduces a table to one row per key before it is joined, so joins on
``person_id`` always meet a unique side and a patient with an outsized history cannot pile up
a join in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.functions.columns import to_int_code
from carepath.operators.joins import lookup

PERSON_COLUMNS = ["person_id", "year_of_birth", "month_of_birth", "day_of_birth", "birth_datetime",
                  "gender_concept_id", "race_concept_id", "ethnicity_concept_id"]


def normalize_person(person: DataFrame) -> DataFrame:
    """Person demographics with float-typed birth year, race and ethnicity turned into nullable ints."""
    return person.select(
        "person_id",
        to_int_code("year_of_birth").alias("year_of_birth"),
        F.col("month_of_birth").cast("int").alias("month_of_birth"),
        F.col("day_of_birth").cast("int").alias("day_of_birth"),
        F.col("birth_datetime").cast("timestamp_ntz").alias("birth_datetime"),
        F.col("gender_concept_id").cast("int").alias("gender_concept_id"),
        to_int_code("race_concept_id").alias("race_concept_id"),
        to_int_code("ethnicity_concept_id").alias("ethnicity_concept_id"),
    )


def vocabulary_slice(concept: DataFrame, vocabulary: str, id_alias: str, name_alias: str) -> DataFrame:
    """The concepts of one vocabulary (exact match on vocabulary_id), renamed for a role."""
    return (concept.where(F.col("vocabulary_id") == F.lit(vocabulary))
            .select(F.col("concept_id").alias(id_alias), F.col("concept_name").alias(name_alias))
            .dropDuplicates([id_alias]))


def named_persons(person: DataFrame, concept: DataFrame) -> DataFrame:
    """Normalised persons with the name of their race code from the 'Race' vocabulary (null when none)."""
    races = vocabulary_slice(concept, "Race", "_race_id", "race_concept_name")
    return lookup(normalize_person(person), races, "race_concept_id", "_race_id")


def distinct_visits(visits: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per visit: exact repeats of a visit row collapse to one.

    Rows sharing a visit id are copies of each other, so deduplicating on the id alone is exact and
    shuffles only the projected columns, spread by visit id rather than by person.
    """
    cols = columns or ["visit_occurrence_id", "person_id", "visit_concept_id", "visit_start_date", "visit_end_date",
                       "visit_type_concept_id", "discharge_to_concept_id", "preceding_visit_occurrence_id"]
    projected = []
    for c in cols:
        if c in ("discharge_to_concept_id", "admitting_source_concept_id"):
            projected.append(to_int_code(c).alias(c))
        else:
            projected.append(F.col(c))
    return visits.select(*projected).dropDuplicates(["visit_occurrence_id"])


def known_person_visits(visits: DataFrame, person: DataFrame) -> DataFrame:
    """Keep visits whose person exists (a semi join against the unique person ids)."""
    return visits.join(person.select("person_id"), "person_id", "left_semi")


def earliest_death(death: DataFrame) -> DataFrame:
    """One row per decedent: the earliest death_date, and the smallest non-null death time and type on that date."""
    # Ordering structs by (date, value is null, value) picks, in one partial aggregation, the
    # smallest non-null value among the rows on the earliest date.
    def first_on_earliest(c: str):
        return F.min(F.struct(F.col("death_date").alias("d"), F.col(c).isNull().alias("n"), F.col(c).alias("v")))

    agg = death.groupBy("person_id").agg(first_on_earliest("death_datetime").alias("t"),
                                         first_on_earliest("death_type_concept_id").alias("k"))
    return agg.select(
        "person_id",
        F.col("t.d").alias("death_date"),
        F.col("t.v").cast("timestamp_ntz").alias("death_datetime"),
        F.col("k.v").cast("int").alias("death_type_concept_id"),
    )


def death_dates(death: DataFrame) -> DataFrame:
    """One row per decedent with the earliest death_date (map-side combined, skew-safe)."""
    return death.groupBy("person_id").agg(F.min("death_date").alias("death_date"))


def named_visits(visits: DataFrame, concept: DataFrame) -> DataFrame:
    """Visits with the name of their type from the 'Visit' vocabulary (null when unmapped)."""
    kinds = vocabulary_slice(concept, "Visit", "_visit_kind_id", "visit_concept_name")
    return lookup(visits, kinds, "visit_concept_id", "_visit_kind_id")


TIMELINE_COLUMNS = ["person_id", "year_of_birth", "month_of_birth", "day_of_birth", "birth_datetime",
                    "gender_concept_id", "race_concept_id", "ethnicity_concept_id", "race_concept_name",
                    "visit_occurrence_id", "visit_concept_id", "visit_concept_name", "visit_start_date",
                    "visit_end_date", "visit_type_concept_id", "discharge_to_concept_id",
                    "preceding_visit_occurrence_id", "death_date", "death_datetime", "death_type_concept_id"]


def visit_timeline(person: DataFrame, visits: DataFrame, concept: DataFrame, death: DataFrame) -> DataFrame:
    """Every person with each of their distinct visits, race and visit-type names, and their death.

    A person without visits gets one row with null visit columns; visits of unknown persons are
    left out. The person side (names and death, one row per person) is joined to the visits with
    an inner join, whose skewed side adaptive execution can split, and visitless persons are added
    by an anti join against the distinct visiting person ids.
    """
    people = named_persons(person, concept).join(earliest_death(death), "person_id", "left")
    vis = named_visits(distinct_visits(visits), concept)
    with_visits = vis.join(people, "person_id", "inner")
    visitors = vis.select("person_id").distinct()
    without = people.join(visitors, "person_id", "left_anti")
    for c in vis.columns:
        if c != "person_id":
            without = without.withColumn(c, F.lit(None).cast(dict(vis.dtypes)[c]))
    return with_visits.select(*TIMELINE_COLUMNS).unionByName(without.select(*TIMELINE_COLUMNS))
