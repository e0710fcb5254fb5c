"""Declared clinical-model schemas and the event-domain specs.

The schemas are the typed warehouse layout: ids are long, codes int, dates date, times
timestamp without zone, free text string. Raw exports may store some codes as floats;
``FLOAT_CODE_COLUMNS`` lists the ones the loader retypes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

L, I, D, S, TS, DBL = (T.LongType(), T.IntegerType(), T.DateType(), T.StringType(),
                       T.TimestampNTZType(), T.DoubleType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "concept": _schema(
        ("concept_id", I), ("concept_name", S), ("domain_id", S), ("vocabulary_id", S), ("table_name", S),
        ("concept_class_id", S), ("standard_concept", S), ("concept_code", S), ("valid_start_date", D),
        ("valid_end_date", D), ("invalid_reason", S)),
    "person": _schema(
        ("person_id", L), ("gender_concept_id", I), ("year_of_birth", I), ("month_of_birth", I),
        ("day_of_birth", I), ("birth_datetime", TS), ("race_concept_id", I), ("ethnicity_concept_id", I),
        ("location_id", L), ("provider_id", L), ("care_site_id", L), ("person_source_value", S),
        ("gender_source_value", S), ("gender_source_concept_id", I), ("race_source_value", S),
        ("race_source_concept_id", I), ("ethnicity_source_value", S), ("ethnicity_source_concept_id", I)),
    "death": _schema(
        ("person_id", L), ("death_date", D), ("death_datetime", TS), ("death_type_concept_id", I),
        ("cause_concept_id", I), ("cause_source_value", I), ("cause_source_concept_id", I)),
    "observation_period": _schema(
        ("observation_period_id", L), ("person_id", L), ("observation_period_start_date", D),
        ("observation_period_end_date", D), ("period_type_concept_id", I)),
    "visit_occurrence": _schema(
        ("visit_occurrence_id", L), ("person_id", L), ("visit_concept_id", I), ("visit_start_date", D),
        ("visit_start_datetime", TS), ("visit_end_date", D), ("visit_end_datetime", TS),
        ("visit_type_concept_id", I), ("provider_id", L), ("care_site_id", L), ("visit_source_value", S),
        ("visit_source_concept_id", I), ("admitting_source_concept_id", I), ("admitting_source_value", S),
        ("discharge_to_source_value", S), ("discharge_to_concept_id", I), ("preceding_visit_occurrence_id", L)),
    "procedure_occurrence": _schema(
        ("procedure_occurrence_id", L), ("person_id", L), ("procedure_concept_id", I), ("procedure_date", D),
        ("procedure_datetime", TS), ("procedure_type_concept_id", I), ("modifier_concept_id", I),
        ("quantity", I), ("provider_id", L), ("visit_occurrence_id", L), ("visit_detail_id", L),
        ("procedure_source_value", S), ("procedure_source_concept_id", I), ("modifier_source_value", S)),
    "drug_exposure": _schema(
        ("drug_exposure_id", L), ("person_id", L), ("drug_concept_id", I), ("drug_exposure_start_date", D),
        ("drug_exposure_start_datetime", TS), ("drug_exposure_end_date", D), ("drug_exposure_end_datetime", TS),
        ("verbatim_end_date", D), ("drug_type_concept_id", I), ("stop_reason", S), ("refills", I),
        ("quantity", DBL), ("days_supply", I), ("sig", S), ("route_concept_id", I), ("lot_number", S),
        ("provider_id", L), ("visit_occurrence_id", L), ("visit_detail_id", L), ("drug_source_value", S),
        ("drug_source_concept_id", I), ("route_source_value", S), ("dose_unit_source_value", S)),
    "condition_occurrence": _schema(
        ("condition_occurrence_id", L), ("person_id", L), ("condition_concept_id", I),
        ("condition_start_date", D), ("condition_start_datetime", TS), ("condition_end_date", D),
        ("condition_end_datetime", TS), ("condition_type_concept_id", I), ("condition_status_concept_id", I),
        ("stop_reason", S), ("provider_id", L), ("visit_occurrence_id", L), ("visit_detail_id", L),
        ("condition_source_value", S), ("condition_source_concept_id", I), ("condition_status_source_value", S)),
    "measurement": _schema(
        ("measurement_id", L), ("person_id", L), ("measurement_concept_id", I), ("measurement_date", D),
        ("measurement_datetime", TS), ("measurement_time", S), ("measurement_type_concept_id", I),
        ("operator_concept_id", I), ("value_as_number", DBL), ("value_as_concept_id", I), ("unit_concept_id", I),
        ("range_low", DBL), ("range_high", DBL), ("provider_id", L), ("visit_occurrence_id", L),
        ("visit_detail_id", L), ("measurement_source_value", S), ("measurement_source_concept_id", I),
        ("unit_source_value", S), ("value_source_value", S)),
    "observation": _schema(
        ("observation_id", L), ("person_id", L), ("observation_concept_id", I), ("observation_date", D),
        ("observation_datetime", TS), ("observation_type_concept_id", I), ("value_as_number", DBL),
        ("value_as_string", S), ("value_as_concept_id", I), ("qualifier_concept_id", I), ("unit_concept_id", I),
        ("provider_id", L), ("visit_occurrence_id", L), ("visit_detail_id", L), ("observation_source_value", S),
        ("observation_source_concept_id", I), ("unit_source_value", S), ("qualifier_source_value", S),
        ("observation_event_id", L), ("obs_event_field_concept_id", I), ("value_as_datetime", TS)),
}

# The ten clinical tables, in load order.
CLINICAL_TABLES = ["concept", "person", "visit_occurrence", "death", "observation_period",
                   "condition_occurrence", "procedure_occurrence", "drug_exposure", "observation", "measurement"]

# Code columns that raw exports store as floats (e.g. 8527.0) and the loader turns into int.
FLOAT_CODE_COLUMNS = {
    "person": ["year_of_birth", "race_concept_id", "ethnicity_concept_id"],
    "visit_occurrence": ["admitting_source_concept_id", "discharge_to_concept_id"],
}

# Declared primary keys (death has none).
PRIMARY_KEYS = {
    "concept": "concept_id",
    "person": "person_id",
    "visit_occurrence": "visit_occurrence_id",
    "observation_period": "observation_period_id",
    "condition_occurrence": "condition_occurrence_id",
    "procedure_occurrence": "procedure_occurrence_id",
    "drug_exposure": "drug_exposure_id",
    "observation": "observation_id",
    "measurement": "measurement_id",
}

# Visit-type names that the feature jobs count separately.
INPATIENT, OUTPATIENT, EMERGENCY = "Inpatient Visit", "Outpatient Visit", "Emergency Room Visit"


@dataclass(frozen=True)
class Domain:
    """One coded event table as the feature jobs see it.

    ``name`` is the domain label used in long outputs and in feature column names
    (``days_since_latest_<name>``, ``<name>_concept_ids``); ``short`` is the prefix of
    indicator names and of allow-list entries (``drug_concept_123``).
    """

    name: str
    table: str
    event_id: str
    date: str
    concept: str
    type_concept: str
    short: str
    status: str | None = None
    quantity: str | None = None


CONDITION = Domain("condition", "condition_occurrence", "condition_occurrence_id", "condition_start_date",
                   "condition_concept_id", "condition_type_concept_id", "condition",
                   status="condition_status_concept_id")
PROCEDURE = Domain("procedure", "procedure_occurrence", "procedure_occurrence_id", "procedure_date",
                   "procedure_concept_id", "procedure_type_concept_id", "procedure")
DRUG = Domain("drug_exposure", "drug_exposure", "drug_exposure_id", "drug_exposure_start_date",
              "drug_concept_id", "drug_type_concept_id", "drug", quantity="quantity")
OBSERVATION = Domain("observation", "observation", "observation_id", "observation_date",
                     "observation_concept_id", "observation_type_concept_id", "observation")
MEASUREMENT = Domain("measurement", "measurement", "measurement_id", "measurement_date",
                     "measurement_concept_id", "measurement_type_concept_id", "measurement")

# The four domains the feature matrix is built from, in output order.
FEATURE_DOMAINS = [CONDITION, PROCEDURE, DRUG, OBSERVATION]
# All five event tables.
EVENT_DOMAINS = [CONDITION, PROCEDURE, DRUG, OBSERVATION, MEASUREMENT]


_EVENT_EXTRAS = {
    "drug_exposure": ["quantity"],
    "observation": ["value_as_string", "value_as_concept_id", "unit_concept_id"],
    "measurement": ["measurement_time", "value_as_number", "unit_concept_id", "range_low", "range_high"],
}

# Columns that analyses use; the others hold only nulls, codes of the source system or repeated information.
USEFUL_COLUMNS = {
    "person": ["person_id", "year_of_birth", "month_of_birth", "day_of_birth", "gender_concept_id", "race_concept_id",
               "ethnicity_concept_id"],
    "visit_occurrence": ["visit_occurrence_id", "person_id", "visit_concept_id", "visit_start_date", "visit_end_date",
                         "visit_type_concept_id"],
    "death": ["person_id", "death_date", "death_type_concept_id"],
    "observation_period": ["observation_period_id", "person_id", "observation_period_start_date",
                           "observation_period_end_date", "period_type_concept_id"],
    **{d.table: [d.event_id, "person_id", d.concept, d.date, d.type_concept, "visit_occurrence_id", *_EVENT_EXTRAS.get(d.table, [])]
       for d in EVENT_DOMAINS},
}
