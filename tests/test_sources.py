"""Scans, streams and model loading fail loudly instead of returning too little."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.operators.smoothing import sheather_jones
from tarmac.plans.model import score_upcoming_departures
from tarmac.sources.tables import  read_feed_pages, read_table

QUOTED = {"header": True, "quoteAll": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def test_missing_or_mistyped_columns_raise(spark, small_dir, tmp_path):
    pages = read_feed_pages(spark, small_dir)
    for name, changed in {"missing": pages.drop("body"), "renamed": pages.withColumnRenamed("hub", "airport"),
                          "typed": pages.withColumn("http_status", F.col("http_status").cast("string"))}.items():
        changed.write.parquet(f"{tmp_path}/{name}/feed_pages.parquet")
        with pytest.raises(ValueError, match="does not fit"):
            read_table(spark, f"{tmp_path}/{name}", "feed_pages")


def test_scoring_without_the_named_model_raises(spark, small_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        score_upcoming_departures(spark, small_dir, bundle_path=f"{tmp_path}/none")


def test_bandwidth_solves_its_equation():
    values = np.random.default_rng(3).normal(0, 120, 400).round()
    values = np.append(values, [values.min() + 1000])
    counts = np.bincount(np.minimum(values - values.min(), 999).astype(int), minlength=1000)
    sd, iqr, n = float(values.std(ddof=1)), float(np.subtract(*np.percentile(values, [75, 25]))), len(values)
    x = values[:, None] - values[None, :]
    normal = lambda u: np.exp(-u * u / 2) / math.sqrt(2 * math.pi)
    fourth = lambda g: ((u := x / g) ** 4 - 6 * u**2 + 3).__mul__(normal(x / g)).sum() / (n * (n - 1) * g**5)
    sixth = lambda g: ((u := x / g) ** 6 - 15 * u**4 + 45 * u**2 - 15).__mul__(normal(x / g)).sum() / (n * (n - 1) * g**7)
    scale = min(iqr, 1.349 * sd)
    ratio = 1.357 * (fourth(0.92 * scale * n ** (-1 / 7)) / -sixth(0.912 * scale * n ** (-1 / 9))) ** (1 / 7)
    h = sheather_jones(n, 1.0, counts, sd, iqr)
    assert h == pytest.approx((1 / (2 * math.sqrt(math.pi) * n * fourth(ratio * h ** (5 / 7)))) ** 0.2, rel=1e-3)
