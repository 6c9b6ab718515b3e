"""Properties checked against brute force: splits, samples, sketches, densities, models and replays.

Synthetic rows here are made up for the tests.
"""

from __future__ import annotations

import math
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.operators import evaluation as ev
from tarmac.operators import profile as prof
from tarmac.operators import smoothing as sm
from tarmac.operators.history import clean_movement_history
from tarmac.sources.tables import read_movements
from tarmac.sources.feed import ingest_feed_responses


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def test_sample_is_repeatable(spark, small_dir):
    hist = clean_movement_history(read_movements(spark, small_dir)).cache()
    a = prof.sample_flights(hist, 7, seed=11)
    b = prof.sample_flights(hist.repartition(5), 7, seed=11)
    assert _rows(a, prof.MOVEMENT_OUTPUT) == _rows(b, prof.MOVEMENT_OUTPUT)
    assert a.count() == 7


def test_approx_quantiles_within_rank_error(spark, small_dir):
    hist = clean_movement_history(read_movements(spark, small_dir))
    approx = {(r["flight_date"], r["arrival"]): r for r in prof.approx_delay_quantiles(hist).collect()}
    values = (hist.where(F.col("actual").isNotNull())
                  .groupBy("flight_date", "arrival")
                  .agg(F.collect_list(prof.delay_minutes()).alias("v")).collect())
    for r in values:
        v = sorted(r["v"])
        n = len(v)
        a = approx[(r["flight_date"], r["arrival"])]
        assert a["n"] == n
        for p, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(p * n)
            tol = math.ceil(0.01 * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == a[name]]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_cardinality_close_and_exact_when_small(spark, small_dir):
    moves = read_movements(spark, small_dir)
    got = {(r["hub"], r["week"]): r for r in prof.approx_flight_cardinality(moves).collect()}
    exact = (moves.groupBy("hub", prof.week_start("flight_date").alias("week"))
                  .agg(F.count_distinct("flight_num").alias("f"), F.count_distinct("airline").alias("a")).collect())
    for r in exact:
        g = got[(r["hub"], r["week"])]
        for want, have in ((r["f"], g["flights"]), (r["a"], g["airlines"])):
            assert have == want if want < 100 else abs(have - want) <= 0.05 * want


def test_density_matches_direct_sum(spark):
    vals = [float(x) for x in np.random.default_rng(1).integers(-20, 60, 300)]
    df = spark.createDataFrame([("g", v) for v in vals], "g string, v double")
    bws = sm.density_bandwidth(df, ["g"], "v")
    bw = bws.first()["bw"]
    assert bw is not None and bw > 0
    dens = sorted((r["point"], r["x"], r["density"]) for r in sm.kernel_density(df, bws, ["g"], "v").collect())
    assert len(dens) == 512
    arr = np.array(vals)
    for _, x, d in dens[::50]:
        want = np.exp(-((x - arr) / bw) ** 2 / 2).sum() / (len(arr) * bw * math.sqrt(2 * math.pi))
        assert d == pytest.approx(want, rel=1e-9, abs=1e-15)


def test_bandwidth_of_normal_sample_is_plausible(spark):
    vals = np.random.default_rng(5).normal(0, 1, 2000)
    df = spark.createDataFrame([("g", float(v)) for v in vals], "g string, v double")
    bw = sm.density_bandwidth(df, ["g"], "v").first()["bw"]
    assert 0.15 < bw < 0.45
    const = spark.createDataFrame([("g", 1.0), ("g", 1.0)], "g string, v double")
    assert sm.density_bandwidth(const, ["g"], "v").first()["bw"] is None


def test_gaussian_additive_model_equals_least_squares(spark):
    rng = np.random.default_rng(2)
    n = 3000
    arrival = rng.integers(0, 2, n)
    cargo = rng.integers(0, 2, n)
    weekday = rng.integers(1, 8, n)
    hour = rng.integers(0, 24, n)
    y = 5 + 20 * cargo - 3 * arrival + np.sin(hour / 4) * 4 + rng.normal(0, 10, n)
    rows = [(bool(a), bool(c), int(w), int(h), float(v)) for a, c, w, h, v in zip(arrival, cargo, weekday, hour, y)]
    df = spark.createDataFrame(rows, "arrival boolean, cargo boolean, weekday int, hour int, y double")
    fit = sm.fit_additive(df, "gaussian", F.col("y"))
    wd, hr = fit["smooths"]
    x = np.column_stack([np.ones(n), arrival, cargo, np.array([wd.rows(int(w)) for w in weekday]),
                         np.array([hr.rows(int(h)) for h in hour])])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert np.allclose(fit["beta"], beta, atol=1e-6)
    terms = {t[0]: t for t in fit["terms"]}
    assert terms["cargo"][1] == pytest.approx(20, abs=1.5)
    logit = sm.fit_additive(df, "binomial", (F.col("y") > 15).cast("double"))
    assert {t[0]: t for t in logit["terms"]}["cargo"][1] > 0


def test_best_threshold_of_each_group_equals_its_own(spark):
    """Made-up scores with ties: the thresholds found together are those found group by group."""
    rows = spark.range(0, 600, numPartitions=3).select(
        (F.col("id") % 3).alias("week"), F.round(F.rand(1), 2).alias("score"), (F.rand(2) < F.rand(1)).cast("int").alias("late"))
    rows = rows.where("week < 2 OR late = 0").cache()
    found = {row["week"]: (row["threshold"], row["f"]) for row in ev.best_thresholds(rows, "week").collect()}
    for week in (0, 1, 2):
        alone = ev.best_threshold(ev.pr_curve(rows.where(F.col("week") == week))).first()
        assert found[week] == pytest.approx((alone["threshold"], alone["f"]), abs=1e-12)
