"""Penalised smooths: closer to a planted effect than plain splines, and flat where there is none."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.operators import smoothing as sm


@pytest.fixture(scope="module", params=["gaussian", "binomial"])
def effects(spark, request):
    """The true hour effect, then plain and penalised (weekday, hour) effects of four sets of made-up delays.

    They depend smoothly on the hour, and not at all on the weekday.
    """
    truth = np.sin(2 * np.pi * np.arange(24) / 24) * (3 if request.param == "gaussian" else 0.5)
    found = {False: [], True: []}
    for seed in range(4):
        dice = np.random.default_rng(seed)
        n = 3000
        weekday, hour = dice.integers(1, 8, n), dice.integers(0, 24, n)
        y = truth[hour] + dice.normal(0, 12, n)
        if request.param == "binomial":
            y = (dice.random(n) < 1 / (1 + np.exp(-truth[hour]))).astype(float)
        rows = [(bool(i % 2), bool(i % 3 == 0), int(w), int(h), float(v)) for i, (w, h, v) in enumerate(zip(weekday, hour, y, strict=True))]
        df = spark.createDataFrame(rows, "arrival boolean, cargo boolean, weekday int, hour int, y double").cache()
        for penalised, into in found.items():
            table = sm.smooth_effects(sm.fit_additive(df, request.param, F.col("y"), penalised=penalised), "x")
            into.append([np.array([row[3] for row in table if row[1] == name]) for name in ("weekday", "hour")])
    return truth, found[False], found[True]


def test_a_planted_effect_is_found_more_closely(effects):
    truth, plain, penalised = effects
    error = lambda fits: np.sqrt(np.mean([(hour - hour.mean() - truth) ** 2 for _, hour in fits]))
    assert error(penalised) < 0.85 * error(plain)
    assert error(penalised) < 0.35 * truth.std()


def test_noise_gives_a_nearly_flat_curve(effects):
    _, plain, penalised = effects
    height = lambda fits: np.mean([np.ptp(weekday) for weekday, _ in fits])
    assert height(penalised) < 0.3 * height(plain)
