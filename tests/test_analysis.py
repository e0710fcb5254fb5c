"""Eras, code association, decedents' reports and the stacked vocabulary."""

from __future__ import annotations

import numpy as np
import pytest

from carepath.operators import profiling
from carepath.plans import features, reports
from carepath.sources.sinks import CSV
from tests.conftest import  normalize_rows, scale_dir, spark_rows


def test_causes_rank_alike_from_a_tab_separated_export(spark, tmp_path):
    folder = scale_dir("sf0.01")
    rows = spark.read.parquet(f"{folder}/death_cause_stats.parquet")
    rows.toDF(*[c.replace("_", " ").title() for c in rows.columns]).coalesce(1).write.options(**CSV, sep="\t").csv(str(tmp_path / "death_cause_stats.tsv"))
    got, expected = (normalize_rows(spark_rows(reports.cause_of_death_ranking(spark, str(d)))) for d in (tmp_path, folder))
    assert got == expected


def test_text_profile_equals_a_plain_count(spark):
    # Composed and decomposed letters, blanks and case make different values.
    texts = ["b", "b", "a", "a", "A", "a ", "", None, "é", "e\u0301", "x" * 5000, "x" * 5000]
    table = spark.createDataFrame([(t, None, i) for i, t in enumerate(texts)], "t string, empty string, n int")
    found = {r.column_name: tuple(r)[1:] for r in profiling.describe_texts(table).collect()}
    assert found == {"t": (11, 8, "a", 2), "empty": (0, 0, None, None)}
