"""The framings of time that turn visits and events into one feature row per key.

* tumbling: 180-day half-open windows counted from the earliest visit of anyone (``origin``);
  one row per person and window with a visit.
* lookback: the 180 days up to and including each person's last visit (``anchor``).
* history: everything a person has, no windows.

Each framing only decides the grouping keys and the reference date; visit and event aggregates
are shared. Aggregation happens before any join, so every join meets one row per key.

Label caveat (kept on purpose): ``death_in_next_window`` is measured forward from each *visit*,
while features cover the whole window, so the two periods overlap; persons without a recorded
death count as survivors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.functions.columns import window_index
from carepath.operators.events import daily_aggregates, wide_aggregates, wide_from_daily
from carepath.operators.clinical import death_dates, distinct_visits, known_person_visits, named_persons, named_visits
from carepath.schemas import EMERGENCY, FEATURE_DOMAINS, INPATIENT, OUTPATIENT, Domain

WINDOW_DAYS = 180
HORIZON_DAYS = 180
NO_OUTCOME_DAYS = 1000

VISIT_COLUMNS = ["visit_occurrence_id", "person_id", "visit_concept_id", "visit_start_date", "visit_end_date"]
DEMOGRAPHICS = ["ethnicity_concept_id", "race_concept_id", "gender_concept_id", "race_concept_name"]
VISIT_COUNTS = ["number_of_visits", "visit_concept_name", "visit_duration"]
TYPE_COUNTS = ["inpatient_visit_count", "outpatient_visit_count", "er_visit_count"]


def feature_visits(visits: DataFrame, concept: DataFrame) -> DataFrame:
    """Distinct dated visits with their visit-type name.

    Visits of persons missing from the person table are not removed here: every framing meets the
    person table after reducing visits to one row per key, which drops them there. Filtering raw
    visit rows by person would be a join keyed on person alone, where one person with a large
    share of all visits would land in a single task.
    """
    v = distinct_visits(visits, VISIT_COLUMNS).where(F.col("visit_start_date").isNotNull())
    return named_visits(v, concept)


def earliest_visit(visits: DataFrame, person: DataFrame) -> dt.date | None:
    """The origin of the tumbling windows: the earliest visit start of a known person.

    Visits are reduced to one earliest date per person (map-side combined) before the person
    filter, then to a single statistic.
    """
    firsts = visits.groupBy("person_id").agg(F.min("visit_start_date").alias("_first"))
    return known_person_visits(firsts, person).agg(F.min("_first")).first()[0]


def visit_aggregates(visits: DataFrame, keys: list[str], extra: list[Column] = ()) -> DataFrame:
    """Visit counts per key: distinct visits, named visits, days in visits, counts by type.

    ``start_dates`` holds the sorted distinct start dates of the group; a window spans at most
    180 calendar days, so it stays small, and it lets the label be decided after the join with
    the one-row-per-person death table.
    """
    name = F.col("visit_concept_name")
    return visits.groupBy(*keys).agg(
        F.max("visit_start_date").alias("latest_visit"),
        F.count(F.lit(1)).alias("number_of_visits"),
        F.count(name).alias("visit_concept_name"),
        F.coalesce(F.sum(F.datediff("visit_end_date", "visit_start_date")), F.lit(0)).cast("long").alias("visit_duration"),
        F.count_if(name == F.lit(INPATIENT)).alias("inpatient_visit_count"),
        F.count_if(name == F.lit(OUTPATIENT)).alias("outpatient_visit_count"),
        F.count_if(name == F.lit(EMERGENCY)).alias("er_visit_count"),
        F.array_sort(F.collect_set("visit_start_date")).alias("start_dates"),
        *extra,
    )


def visit_label(start_dates: Column, death_date: Column, days: int = HORIZON_DAYS) -> Column:
    """1 when some visit start lies 0 to days-1 days before death, else 0."""
    hit = F.exists(start_dates, lambda s: F.datediff(death_date, s).between(0, days - 1))
    return F.when(death_date.isNotNull() & hit, F.lit(1)).otherwise(F.lit(0))


def with_person(agg: DataFrame, person: DataFrame, concept: DataFrame, death: DataFrame | None, how: str = "inner") -> DataFrame:
    people = named_persons(person, concept).select("person_id", "year_of_birth", *DEMOGRAPHICS)
    out = agg.join(people, "person_id", how) if how == "inner" else people.join(agg, "person_id", "left")
    if death is not None:
        out = out.join(death_dates(death), "person_id", "left")
    return out.withColumn("race_concept_name", F.coalesce(F.col("race_concept_name"), F.lit("Unknown")))


def _domain_columns(domains: list[Domain], recency: bool) -> list[str]:
    cols = []
    for d in domains:
        if recency:
            cols.append(f"days_since_latest_{d.name}")
        if d.status:
            cols.append("condition_status_concept_id")
        if d.quantity:
            cols.append("total_quantity_of_drugs")
    return cols


def _set_columns(domains: list[Domain]) -> list[str]:
    return [c for d in domains for c in (f"{d.name}_concept_ids", f"{d.name}_type_concept_ids")]


def _attach_domains(spine: DataFrame, wide: DataFrame, keys: list[str], domains: list[Domain],
                    reference: Column | None) -> DataFrame:
    """Left-join per-key domain aggregates to the spine; recency is counted back from ``reference``."""
    out = spine.join(wide, keys, "left")
    for d in domains:
        if reference is not None:
            out = out.withColumn(f"days_since_latest_{d.name}", F.datediff(reference, F.col(f"latest_{d.name}")))
        for c in (f"{d.name}_concept_ids", f"{d.name}_type_concept_ids"):
            out = out.withColumn(c, F.coalesce(F.col(c), F.array().cast("array<int>")))
    return out


# ---------------------------------------------------------------- tumbling


def tumbling_visit_summary(visits: DataFrame, person: DataFrame, concept: DataFrame, death: DataFrame | None,
                           origin: dt.date | None, days: int = WINDOW_DAYS, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Per person and tumbling window with a visit: demographics, visit counts, age and label.

    ``visits`` are feature visits (see ``feature_visits``). Without ``death`` there is no label column.
    """
    origin_col = F.lit(origin).cast("date")
    windowed = visits.where(F.col("visit_start_date") >= origin_col).withColumn(
        "window_id", window_index("visit_start_date", origin_col, days))
    agg = visit_aggregates(windowed, ["person_id", "window_id"])
    out = with_person(agg, person, concept, death)
    ws = F.date_add(origin_col, F.col("window_id") * F.lit(days))
    out = (out.withColumn("days_since_latest_visit", F.datediff(F.date_add(ws, days), F.col("latest_visit")))
              .withColumn("old", (F.year(ws) - F.col("year_of_birth")).cast("int")))
    cols = ["person_id", "window_id", *DEMOGRAPHICS, "days_since_latest_visit", *VISIT_COUNTS]
    if death is not None:
        out = out.withColumn("death_in_next_window", visit_label(F.col("start_dates"), F.col("death_date"), horizon))
        cols.append("death_in_next_window")
    cols += ["old", *TYPE_COUNTS]
    return out.select(*cols)


def windowed_events(events: DataFrame, origin: dt.date | None, days: int = WINDOW_DAYS) -> DataFrame:
    """Events on or after the origin, tagged with their tumbling window."""
    origin_col = F.lit(origin).cast("date")
    return (events.where(F.col("event_date") >= origin_col)
            .withColumn("window_id", window_index("event_date", origin_col, days)))


def tumbling_features(summary: DataFrame, events: DataFrame, origin: dt.date | None, days: int = WINDOW_DAYS,
                      domains: list[Domain] = FEATURE_DOMAINS) -> DataFrame:
    """The windowed feature matrix: the visit summary plus per-domain recency, code sets, status, quantity.

    Events join by person and window only (never by visit id); events in a window where the
    person has no visit fall away in the left join to the visit summary.
    """
    keys = ["person_id", "window_id"]
    wide = wide_aggregates(windowed_events(events, origin, days), keys, domains)
    ws_end = F.date_add(F.lit(origin).cast("date"), (F.col("window_id") + F.lit(1)) * F.lit(days))
    out = _attach_domains(summary, wide, keys, domains, ws_end)
    return out.select(*summary.columns, *_domain_columns(domains, True), *_set_columns(domains))


# ---------------------------------------------------------------- lookback


def person_anchors(visits: DataFrame) -> DataFrame:
    """Each person's last visit start (one row per person)."""
    return visits.groupBy("person_id").agg(F.max("visit_start_date").alias("anchor"))


def daily_visit_counts(visits: DataFrame) -> DataFrame:
    """Per person and visit start date: visits, named visits, summed days and counts by type.

    The map-side combined first step of visit aggregates that need a per-person comparison
    before the final grouping (see ``visit_totals``).
    """
    name = F.col("visit_concept_name")
    return visits.groupBy("person_id", "visit_start_date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(name).alias("_named"),
        F.sum(F.datediff("visit_end_date", "visit_start_date")).alias("_days"),
        F.count_if(name == F.lit(INPATIENT)).alias("_in"),
        F.count_if(name == F.lit(OUTPATIENT)).alias("_out"),
        F.count_if(name == F.lit(EMERGENCY)).alias("_er"),
    )


def visit_totals(daily: DataFrame, keys: list[str], extra: list[Column] = ()) -> DataFrame:
    """``visit_aggregates`` over the rows of ``daily_visit_counts``: the same columns and values."""
    return daily.groupBy(*keys).agg(
        F.max("visit_start_date").alias("latest_visit"),
        F.sum("_n").alias("number_of_visits"),
        F.sum("_named").alias("visit_concept_name"),
        F.coalesce(F.sum("_days"), F.lit(0)).cast("long").alias("visit_duration"),
        F.sum("_in").alias("inpatient_visit_count"),
        F.sum("_out").alias("outpatient_visit_count"),
        F.sum("_er").alias("er_visit_count"),
        F.array_sort(F.collect_set("visit_start_date")).alias("start_dates"),
        *extra,
    )


def lookback_features(visits: DataFrame, events: DataFrame | None, person: DataFrame, concept: DataFrame,
                      death: DataFrame | None, lookback: int = WINDOW_DAYS, horizon: int = HORIZON_DAYS,
                      domains: list[Domain] = FEATURE_DOMAINS) -> DataFrame:
    """One row per person from the ``lookback`` days up to and including their last visit.

    Visits and events with ``anchor - lookback < date <= anchor`` are kept; recency counts days
    back from the anchor (0 to lookback-1); the label looks ``horizon`` days forward from the anchor.
    Visits and events are reduced to one row per person, domain and date before they meet the
    anchors, so the join never receives a person's raw history. Without ``events`` the columns end
    with those of the visits.
    """
    # One short row per person is held in memory, so that the rows of all days need not be sorted to meet it.
    anchors = person_anchors(visits).hint("shuffle_hash")

    def in_range(d: str) -> Column:
        return (F.col(d) > F.date_sub(F.col("anchor"), lookback)) & (F.col(d) <= F.col("anchor"))

    kept_visits = daily_visit_counts(visits).join(anchors, "person_id", "inner").where(in_range("visit_start_date"))
    agg = visit_totals(kept_visits, ["person_id"], [F.max("anchor").alias("anchor")])
    out = with_person(agg, person, concept, death)
    out = out.withColumn("old", (F.year("anchor") - F.col("year_of_birth")).cast("int"))
    cols = ["person_id", *DEMOGRAPHICS, *VISIT_COUNTS]
    if death is not None:
        gap = F.datediff(F.col("death_date"), F.col("anchor"))
        out = out.withColumn("death_in_next_window",
                             F.when(gap.between(0, horizon - 1), F.lit(1)).otherwise(F.lit(0)))
        cols.append("death_in_next_window")
    cols += ["old", *TYPE_COUNTS]
    if events is None:
        return out.select(*cols)
    spine = out.select(*cols, "anchor")
    kept_events = (daily_aggregates(events, ["person_id"]).join(anchors, "person_id", "inner")
                   .where(in_range("event_date")).drop("anchor"))
    wide = wide_from_daily(kept_events, ["person_id"], domains)
    joined = _attach_domains(spine, wide, ["person_id"], domains, F.col("anchor"))
    return joined.select(*cols, *_domain_columns(domains, True), *_set_columns(domains))


# ---------------------------------------------------------------- history


def history_features(visits: DataFrame, events: DataFrame, person: DataFrame, concept: DataFrame,
                     death: DataFrame | None, horizon: int = HORIZON_DAYS,
                     domains: list[Domain] = FEATURE_DOMAINS, days_to_outcome: bool = False) -> DataFrame:
    """One row per person over their whole history (persons without visits included, counts 0).

    ``days_to_outcome`` adds the days from the latest visit and from each domain's latest event to
    death, at most ``NO_OUTCOME_DAYS``, which also stands for no death. These columns give the label
    away, so they serve comparisons only.
    """
    agg = visit_aggregates(visits, ["person_id"], [F.max(F.year("visit_start_date")).alias("_last_year")])
    out = with_person(agg, person, concept, death, how="left")
    for c in VISIT_COUNTS + TYPE_COUNTS:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast("long")))
    out = out.withColumn("old", (F.col("_last_year") - F.col("year_of_birth")).cast("int"))
    cols = ["person_id", *DEMOGRAPHICS, *VISIT_COUNTS]
    if death is not None:
        label = visit_label(F.coalesce(F.col("start_dates"), F.array().cast("array<date>")), F.col("death_date"), horizon)
        out = out.withColumn("death_in_next_window", label)
        cols.append("death_in_next_window")
    cols += ["old", *TYPE_COUNTS]
    spine = out.select(*cols, *(["latest_visit", "death_date"] if days_to_outcome else []))
    wide = wide_aggregates(events, ["person_id"], domains)
    joined = _attach_domains(spine, wide, ["person_id"], domains, None)
    outcome = [_days_to_death(name).alias(f"days_to_outcome_{name}") for name in ["visit", *[d.name for d in domains]]]
    return joined.select(*cols, *_domain_columns(domains, False), *(outcome if days_to_outcome else []), *_set_columns(domains))


def _days_to_death(name: str) -> Column:
    latest, longest = F.col(f"latest_{name}"), F.lit(NO_OUTCOME_DAYS)
    return F.when(latest.isNotNull(), F.least(F.coalesce(F.datediff("death_date", latest), longest), longest))
