"""The model jobs end to end on the smallest tables, with small round and search budgets."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from tarmac.plans import model as model_jobs
from tarmac.session import work_path


def test_boosted_trees_stop_early(spark, small_dir):
    out = work_path(spark, f"trees-{uuid.uuid4().hex[:8]}")
    row = model_jobs.train_boosted_trees(spark, small_dir, max_rounds=12, patience=3, out_path=out).first()
    assert 1 <= row["best_round"] <= row["rounds_fitted"] <= 12
    assert row["test_auc"] > 0.6


@pytest.fixture(scope="module")
def additive_rows(spark):
    """Made-up rows whose label adds up eight features, so that many small trees are needed."""
    names = [f"x{i}" for i in range(8)]
    rows = spark.range(0, 3000, numPartitions=1).select(
        F.col("id").alias("flight_num"), *[F.rand(i).alias(name) for i, name in enumerate(names)])
    noisy = sum(F.col(name) for name in names) + F.rand(99)
    return VectorAssembler(inputCols=names, outputCol="features").transform(
        rows.withColumn("delayed", (noisy > 4.5).cast("int"))).cache()


def test_reload_without_a_model_raises(spark, small_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        model_jobs.reload_model_bundle(spark, small_dir, model_path=str(tmp_path))


def test_backtest_scores_each_later_week(spark, small_dir):
    rows = sorted(model_jobs.backtest_delay_model(spark, small_dir, min_weeks=11, max_rounds=8, patience=2).collect())
    assert len(rows) == 2 and rows[0]["train_rows"] < rows[1]["train_rows"]
    assert all(r["auc"] > 0.6 and 0 < r["late_share"] < 1 for r in rows)
