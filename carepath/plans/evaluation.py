"""Metric jobs on a deterministic stand-in scored set, so curves and summaries can be checked exactly.

The stand-in scores every person with a known birth year by age, ``(2019 - year_of_birth) / 100``
clamped to [0, 1], labelled 1 when the person has any death row. Scores tie heavily, which
exercises the tie rules of every metric.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.columns import to_int_code
from carepath.operators import metrics
from carepath.sources.tables import ClinicalTables


def age_scored_set(person: DataFrame, death: DataFrame) -> DataFrame:
    """(person_id, label, score) for persons with a birth year."""
    dead = death.select("person_id").distinct().withColumn("_d", F.lit(1))
    p = person.select("person_id", to_int_code("year_of_birth").alias("yob")).where(F.col("yob").isNotNull())
    score = F.least(F.greatest((F.lit(2019) - F.col("yob")) / F.lit(100.0), F.lit(0.0)), F.lit(1.0))
    return p.join(dead, "person_id", "left").select(
        "person_id", F.coalesce("_d", F.lit(0)).alias("label"), score.cast("double").alias("score"))


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ClinicalTables(spark, data_dir)
    return age_scored_set(t.raw("person"), t.raw("death"))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """False- and true-positive rate at every distinct score of the stand-in scored set."""
    return metrics.roc_curve(_scored(spark, data_dir)).select("threshold", "fpr", "tpr")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the stand-in scored set, ties counting half."""
    return metrics.roc_auc(_scored(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at every distinct score of the stand-in scored set."""
    return metrics.pr_curve(_scored(spark, data_dir)).select("threshold", "precision", "recall")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision (precision summed over recall steps) of the stand-in scored set."""
    return metrics.average_precision(_scored(spark, data_dir))


def error_and_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error at 0.5 and log loss of the stand-in scored set."""
    return metrics.error_and_log_loss(_scored(spark, data_dir)).select("rows", "error", "log_loss")


def mean_roc_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ROC curve over three folds (person_id mod 3) on a 100-point grid, with band and AUC spread."""
    scored = _scored(spark, data_dir).withColumn("fold", F.pmod(F.col("person_id"), F.lit(3)).cast("int"))
    return metrics.mean_roc(scored)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SCORED = """s AS (
  SELECT p.person_id, CASE WHEN p.person_id IN (SELECT person_id FROM death) THEN 1 ELSE 0 END AS label,
         least(greatest((2019 - TRY_CAST(round_even(p.year_of_birth, 0) AS INTEGER)) / 100.0, 0.0), 1.0)::DOUBLE AS score
  FROM person p WHERE TRY_CAST(round_even(p.year_of_birth, 0) AS INTEGER) IS NOT NULL),
tot AS (SELECT sum(label) AS P, count(*) - sum(label) AS N FROM s),
c AS (SELECT score AS threshold, sum(label) AS pos, count(*) - sum(label) AS neg FROM s GROUP BY score),
cum AS (SELECT c.*, sum(pos) OVER (ORDER BY threshold DESC) AS tp, sum(neg) OVER (ORDER BY threshold DESC) AS fp,
               tot.P, tot.N FROM c, tot)"""

ROC_CURVE_SQL = f"""WITH {_SCORED}
SELECT threshold, CASE WHEN N > 0 THEN fp / N END AS fpr, CASE WHEN P > 0 THEN tp / P END AS tpr FROM cum"""

ROC_AUC_SQL = f"""WITH {_SCORED}
SELECT CASE WHEN any_value(P) > 0 AND any_value(N) > 0
            THEN sum(neg * (tp - pos + 0.5 * pos)) / (any_value(P)::DOUBLE * any_value(N)) END AS roc_auc,
       CAST(any_value(P) AS BIGINT) AS positives, CAST(any_value(N) AS BIGINT) AS negatives FROM cum"""

PR_CURVE_SQL = f"""WITH {_SCORED}
SELECT threshold, tp / (tp + fp) AS precision, CASE WHEN P > 0 THEN tp / P END AS recall FROM cum"""

AVERAGE_PRECISION_SQL = f"""WITH {_SCORED}
SELECT CASE WHEN any_value(P) > 0 THEN sum(pos / P * tp / (tp + fp)) END AS average_precision FROM cum"""

ERROR_AND_LOG_LOSS_SQL = """
WITH s AS (
  SELECT CASE WHEN p.person_id IN (SELECT person_id FROM death) THEN 1 ELSE 0 END AS label,
         least(greatest((2019 - TRY_CAST(round_even(p.year_of_birth, 0) AS INTEGER)) / 100.0, 0.0), 1.0)::DOUBLE AS score
  FROM person p WHERE TRY_CAST(round_even(p.year_of_birth, 0) AS INTEGER) IS NOT NULL)
SELECT count(*) AS rows, avg(CASE WHEN (score > 0.5) <> (label = 1) THEN 1.0 ELSE 0.0 END) AS error,
       avg(-(CASE WHEN label = 1 THEN ln(least(greatest(score, 1e-15), 1 - 1e-15))
                  ELSE ln(1 - least(greatest(score, 1e-15), 1 - 1e-15)) END)) AS log_loss
FROM s
"""
