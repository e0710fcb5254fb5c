"""Model layer: the booster's held-out accuracy, its persistence and node tables, and the search draw.

The rows here are made up for the tests: two informative columns and one noise column, with a
label that follows the first two.
"""

from __future__ import annotations

import random
import statistics
import threading

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType
from carepath.plans import features, modeling
from tests.conftest import scale_dir


def _made_up_rows(spark, n=600, seed=7):
    rng = random.Random(seed)
    data = []
    for i in range(n):
        a, b, noise = rng.random(), rng.random(), rng.random()
        y = 1 if a + 0.5 * b + rng.gauss(0, 0.1) > 0.9 else 0
        data.append((i, a, b, noise, y, "test" if i % 5 == 0 else "train"))
    df = spark.createDataFrame(data, "person_id long, a double, b double, noise double, y int, split string")
    rows = VectorAssembler(inputCols=["a", "b", "noise"], outputCol="features").transform(df)
    return rows.select("person_id", "split", "features", F.col("y").cast("double").alias("label"),
                       F.lit(1.0).alias("weight"), F.lit(0.0).alias("margin"))


def test_shipped_budget_is_the_default():
    assert (modeling.SHIPPED.max_rounds, modeling.SHIPPED.patience, modeling.SHIPPED.max_depth) == (500, 100, 15)


def test_forest_search_ranks_every_candidate(spark):
    space = {"numTrees": ("choice", [3]), "maxDepth": ("int", 1, 5), "featureSubsetStrategy": ("choice", ["sqrt", "onethird"])}
    board = modeling.forest_search_leaderboard(spark, scale_dir("sf0.001"), n=3, space=space).collect()
    assert [r.candidate for r in sorted(board)] == [0, 1, 2] and min(r["rank"] for r in board) == 1
    assert all(0 <= r.mean_test_auc <= 1 and 0 <= r.std_test_auc <= 0.5 and r.mean_train_auc > 0.5 for r in board)
    assert len({tuple(sorted(r.params)) for r in board}) == 1 and "numTrees" not in board[0].params
