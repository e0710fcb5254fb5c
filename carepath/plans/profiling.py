"""Encodings, vocabulary and profiling jobs over one folder of clinical tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.columns import to_int_code
from carepath.operators import encoding, profiling
from carepath.operators.joins import lookup
from carepath.operators.vocabulary import annotate_features, feature_lines, vocabulary_coverage
from carepath.plans import features as fp
from carepath.schemas import EVENT_DOMAINS
from carepath.session import run_path
from carepath.sources.sinks import CSV
from carepath.sources.tables import ClinicalTables


def multi_hot_code_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight code sets of the windowed training matrix as long-form 0/1 indicators."""
    return encoding.multi_hot_long(fp.windowed_training_features(spark, data_dir), ["person_id", "window_id"])


def short_name_code_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-history code indicators under the short names the ranked-feature text uses."""
    return encoding.multi_hot_long(fp.history_features(spark, data_dir), ["person_id"], style="short")


def model_input_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The windowed training matrix ready for fitting: nulls to 0, whole-day ints, race name encoded."""
    matrix = fp.windowed_training_features(spark, data_dir)
    labels = encoding.fit_sorted_labels(matrix, "race_concept_name")
    return encoding.prepare_model_input(matrix, labels).select(*encoding.SCALAR_COLUMNS)


def class_balance(df: DataFrame, label: str = "death_in_next_window", by: str = "window_id") -> DataFrame:
    """Rows, positives and round(rows / positives) per group plus an overall row with a null group."""
    agg = df.rollup(by).agg(F.count(F.lit(1)).alias("row_count"), F.sum(label).cast("long").alias("positives"))
    imbalance = F.bround(F.try_divide(F.col("row_count").cast("double"), F.col("positives").cast("double")), 0)
    return agg.select(by, "row_count", "positives",
                      F.when(F.col("positives") > 0, imbalance.cast("long")).alias("imbalance"))


def class_balance_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance of the windowed training matrix per window and overall."""
    return class_balance(fp.window_visit_summary(spark, data_dir))


def column_type_narrowing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The narrowest lossless type of every numeric column of person, visit_occurrence and drug_exposure."""
    t = ClinicalTables(spark, data_dir)
    rows = [(name, c, typ) for name in ("person", "visit_occurrence", "drug_exposure")
            for c, typ in profiling.narrow_types(t.raw(name))]
    return spark.createDataFrame(rows, "table_name string, column_name string, narrowed_type string")


def frequent_codes(t: ClinicalTables, threshold: int = 100) -> DataFrame:
    """Per table, codes recorded for more than ``threshold`` distinct patients, with name and vocabulary."""
    sources = [("person", to_int_code("race_concept_id")), ("visit_occurrence", F.col("visit_concept_id"))]
    sources += [(d.table, F.col(d.concept)) for d in EVENT_DOMAINS]
    parts = []
    for name, code in sources:
        df = t.raw(name).select(F.lit(name).alias("table_name"), code.cast("int").alias("concept_id"), "person_id")
        df = df.where(F.col("concept_id").isNotNull() & (F.col("concept_id") != 0))
        parts.append(df.groupBy("table_name", "concept_id").agg(F.count_distinct("person_id").alias("patients")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    frequent = out.where(F.col("patients") > F.lit(threshold))
    names = t.raw("concept").select(F.col("concept_id").alias("_cid"), "concept_name", "vocabulary_id").dropDuplicates(["_cid"])
    return lookup(frequent, names, "concept_id", "_cid").select(
        "table_name", "concept_id", "concept_name", "vocabulary_id", "patients")


def frequent_codes_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The working vocabulary, written as files: per clinical table, codes of more than 100 distinct patients."""
    path = f"{write_frequent_codes(spark, data_dir)}/all_concepts"
    schema = "table_name string, concept_id int, concept_name string, vocabulary_id string, patients bigint"
    return spark.read.options(**CSV).schema(schema).csv(path)


def write_frequent_codes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Write one vocabulary CSV per table and one combined file; returns their folder."""
    base = out_dir or run_path(spark, "frequent_codes_vocabulary", data_dir)
    vocab = frequent_codes(ClinicalTables(spark, data_dir))
    vocab.write.mode("overwrite").options(**CSV).partitionBy("table_name").csv(f"{base}/per_table")
    vocab.coalesce(1).write.mode("overwrite").options(**CSV).csv(f"{base}/all_concepts")
    return base


def annotate_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature line of the ranked-feature text with the concept its trailing id points to."""
    t = ClinicalTables(spark, data_dir)
    return annotate_features(feature_lines(t.raw("feature_list")), t.raw("concept")).select(
        "line_no", "feature", "concept_id", "concept_name", "domain_id", "vocabulary_id")


def feature_vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the ranked-feature list maps onto the vocabulary, and the ids that do not."""
    t = ClinicalTables(spark, data_dir)
    return vocabulary_coverage(annotate_feature_names(spark, data_dir), t.raw("concept"))


# The main numeric columns that the profiles describe.
PROFILED_COLUMNS = [("person", "year_of_birth"), ("drug_exposure", "quantity"), ("drug_exposure", "refills"),
                    ("drug_exposure", "days_supply"), ("measurement", "value_as_number"),
                    ("measurement", "range_high"), ("observation", "value_as_number")]


def numeric_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of the main numeric columns."""
    t = ClinicalTables(spark, data_dir)
    rows = []
    for table, column in PROFILED_COLUMNS:
        d = profiling.describe_column(t.raw(table), column)
        rows.append((table, column, d["count"], d["mean"], d["stddev"], d["min"], d["p25"], d["p50"], d["p75"], d["max"]))
    return spark.createDataFrame(rows, "table_name string, column_name string, count bigint, mean double, "
                                       "stddev double, min double, p25 double, p50 double, p75 double, max double")


TEXT_PROFILE_TABLES = ("concept", "person", "visit_occurrence", *[d.table for d in EVENT_DOMAINS])


def text_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled and distinct values of every text column, and the most frequent value with its count."""
    t = ClinicalTables(spark, data_dir)
    return reduce(DataFrame.unionByName, [
        profiling.describe_texts(t.raw(name)).select(F.lit(name).alias("table_name"), "*") for name in TEXT_PROFILE_TABLES])


def approx_column_quartiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles (rank error at most 1/accuracy) of the main numeric columns, exact counts."""
    t = ClinicalTables(spark, data_dir)
    parts = []
    for table, column in PROFILED_COLUMNS:
        x = F.col(column).cast("double")
        q = F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy)
        parts.append(t.raw(table).where(x.isNotNull()).agg(F.count(F.lit(1)).alias("count"), q.alias("q")).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "count",
            F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_code_patient_counts(spark: SparkSession, data_dir: str, precision: int = 14) -> DataFrame:
    """Estimated distinct patients per concept code of each event table (HyperLogLog, duplicate-proof)."""
    t = ClinicalTables(spark, data_dir)
    parts = []
    for d in EVENT_DOMAINS:
        df = t.raw(d.table).where(F.col(d.concept).isNotNull())
        parts.append(df.groupBy(F.col(d.concept).cast("int").alias("concept_id")).agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("person_id", F.lit(precision))).alias("patients")).select(
            F.lit(d.table).alias("table_name"), "concept_id", "patients"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def drug_quantity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of dispensed drug quantity, last bin closed."""
    return profiling.value_histogram(ClinicalTables(spark, data_dir).raw("drug_exposure"), "quantity", 10)


def outcome_by_value(df: DataFrame, column: str, label: str = "death_in_next_window") -> DataFrame:
    """Rows, deaths and death rate per value of a feature (null as its own group)."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"), F.sum(label).cast("long").alias("deaths")).withColumn(
        "death_rate", F.col("deaths") / F.col("row_count"))


def outcome_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per value of age in the windowed training matrix."""
    return outcome_by_value(fp.window_visit_summary(spark, data_dir), "old")


def recoded_duplicate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scalar columns of the windowed training matrix that only recode an earlier column."""
    matrix = fp.windowed_training_features(spark, data_dir)
    scalars = [c for c, t in matrix.dtypes if not t.startswith("array")]
    pairs = profiling.duplicate_columns(matrix, scalars)
    return spark.createDataFrame(pairs, "column_name string, duplicate_of string")


# ---------------------------------------------------------------- reference SQL (DuckDB)

CLASS_BALANCE_BY_WINDOW_SQL = f"""
WITH m AS ({fp.WINDOWED_TRAINING_FEATURES_SQL}),
g AS (SELECT window_id, count(*) AS row_count, CAST(sum(death_in_next_window) AS BIGINT) AS positives
      FROM m GROUP BY ROLLUP (window_id))
SELECT window_id, row_count, positives,
       CASE WHEN positives > 0 THEN CAST(round_even(row_count / positives, 0) AS BIGINT) END AS imbalance FROM g
"""

OUTCOME_BY_AGE_SQL = f"""
WITH m AS ({fp.WINDOWED_TRAINING_FEATURES_SQL})
SELECT old, count(*) AS row_count, CAST(sum(death_in_next_window) AS BIGINT) AS deaths,
       sum(death_in_next_window) / count(*) AS death_rate
FROM m GROUP BY old
"""

MULTI_HOT_CODE_MATRIX_SQL = f"""
WITH m AS ({fp.WINDOWED_TRAINING_FEATURES_SQL})
SELECT person_id, window_id, feature, 1 AS value FROM (
  SELECT person_id, window_id, unnest(
    list_transform(condition_concept_ids, lambda c: 'condition_concept_id_list_' || c) ||
    list_transform(condition_type_concept_ids, lambda c: 'condition_type_concept_id_list_' || c) ||
    list_transform(procedure_concept_ids, lambda c: 'procedure_concept_id_list_' || c) ||
    list_transform(procedure_type_concept_ids, lambda c: 'procedure_type_concept_id_list_' || c) ||
    list_transform(drug_exposure_concept_ids, lambda c: 'drug_concept_id_list_' || c) ||
    list_transform(drug_exposure_type_concept_ids, lambda c: 'drug_type_concept_id_list_' || c) ||
    list_transform(observation_concept_ids, lambda c: 'observation_concept_id_list_' || c) ||
    list_transform(observation_type_concept_ids, lambda c: 'observation_type_concept_id_list_' || c)) AS feature
  FROM m)
"""

SHORT_NAME_CODE_INDICATORS_SQL = f"""
WITH m AS ({fp.HISTORY_FEATURES_SQL})
SELECT person_id, feature, 1 AS value FROM (
  SELECT person_id, unnest(
    list_transform(condition_concept_ids, lambda c: 'condition_concept_' || c) ||
    list_transform(condition_type_concept_ids, lambda c: 'condition_type_' || c) ||
    list_transform(procedure_concept_ids, lambda c: 'procedure_concept_' || c) ||
    list_transform(procedure_type_concept_ids, lambda c: 'procedure_type_' || c) ||
    list_transform(drug_exposure_concept_ids, lambda c: 'drug_concept_' || c) ||
    list_transform(drug_exposure_type_concept_ids, lambda c: 'drug_type_' || c) ||
    list_transform(observation_concept_ids, lambda c: 'observation_concept_' || c) ||
    list_transform(observation_type_concept_ids, lambda c: 'observation_type_' || c)) AS feature
  FROM m)
"""

_FREQ_PARTS = [("person", "TRY_CAST(round_even(race_concept_id, 0) AS INTEGER)"), ("visit_occurrence", "visit_concept_id")]
_FREQ_PARTS += [(d.table, d.concept) for d in EVENT_DOMAINS]

FREQUENT_CODES_VOCABULARY_SQL = "WITH f AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({c} AS INTEGER) AS concept_id, count(DISTINCT person_id) AS patients FROM {t} "
    f"WHERE {c} IS NOT NULL AND {c} <> 0 GROUP BY 2 HAVING count(DISTINCT person_id) > 100" for t, c in _FREQ_PARTS
) + """) SELECT f.table_name, f.concept_id, c.concept_name, c.vocabulary_id, f.patients
FROM f LEFT JOIN concept c ON c.concept_id = f.concept_id"""

ANNOTATE_FEATURE_NAMES_SQL = """
WITH fl AS (SELECT line_no, trim(line) AS feature FROM feature_list),
k AS (SELECT line_no, feature, TRY_CAST(regexp_extract(feature, '([0-9]+)$', 1) AS INTEGER) AS concept_id FROM fl
      WHERE feature <> '' AND NOT starts_with(feature, '#'))
SELECT k.line_no, k.feature, k.concept_id, c.concept_name, c.domain_id, c.vocabulary_id
FROM k LEFT JOIN concept c ON c.concept_id = k.concept_id
"""

FEATURE_VOCABULARY_COVERAGE_SQL = f"""
WITH a AS ({ANNOTATE_FEATURE_NAMES_SQL}),
m AS (SELECT a.*, a.concept_id IN (SELECT concept_id FROM concept) AS mapped FROM a)
SELECT count(*) AS features, count(concept_id) AS with_id, count(*) FILTER (WHERE mapped) AS mapped,
       count(concept_id) - count(*) FILTER (WHERE mapped) AS unmapped,
       count(*) FILTER (WHERE concept_name IS NULL) AS null_names,
       coalesce(list_sort(list_distinct(list(concept_id) FILTER (WHERE concept_id IS NOT NULL AND NOT mapped))), []::INTEGER[])
         AS unmapped_ids,
       coalesce(list_sort(list_distinct(list(vocabulary_id) FILTER (WHERE mapped AND vocabulary_id IS NOT NULL))), []::VARCHAR[])
         AS vocabularies
FROM m
"""

NUMERIC_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean, "
    f"stddev_samp({c}::DOUBLE) AS stddev, min({c})::DOUBLE AS min, quantile_cont({c}::DOUBLE, 0.25) AS p25, "
    f"quantile_cont({c}::DOUBLE, 0.5) AS p50, quantile_cont({c}::DOUBLE, 0.75) AS p75, max({c})::DOUBLE AS max FROM {t}"
    for t, c in PROFILED_COLUMNS)

DRUG_QUANTITY_HISTOGRAM_SQL = """
WITH v AS (SELECT quantity AS x FROM drug_exposure WHERE quantity IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
bins AS (SELECT range::INTEGER AS bin FROM range(10)),
c AS (SELECT least(9, CAST(floor((x - lo) * 10 / (hi - lo)) AS INTEGER)) AS bin, count(*) AS n FROM v, s GROUP BY 1)
SELECT bins.bin, lo + bins.bin * (hi - lo) / 10 AS bin_low, lo + (bins.bin + 1) * (hi - lo) / 10 AS bin_high,
       coalesce(c.n, 0) AS count
FROM bins CROSS JOIN s LEFT JOIN c ON c.bin = bins.bin
"""
