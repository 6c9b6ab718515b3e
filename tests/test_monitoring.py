"""Comparing, calibrating and watching logged scores, against plain Python on made-up logs."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from itertools import combinations

import pytest

from tarmac.operators.monitoring import calibrate_forecast, compare_model_versions, prediction_shift_alarms

LOG = ("run_date date, hub string, flight_num string, scheduled_departure timestamp_ntz, prediction_type string, "
       "prediction_prob double, prediction int, model_version string")
HISTORY = "hub string, flight_num string, scheduled timestamp_ntz, actual timestamp_ntz, arrival boolean"
START = dt.datetime(2025, 3, 1, 12)


@pytest.fixture(scope="module")
def logged(spark):
    """Three versions that score overlapping departures, with ties, and the history behind them."""
    dice = random.Random(8)
    log, late = [], {}
    for i in range(150):
        when = START + dt.timedelta(days=i % 10)
        late[f"XY {i}"] = int(dice.random() < 0.4)
        for version, noise in (("m1", 4), ("m2", 2), ("m3", 1)):
            for run in (1, 3):
                if dice.random() < 0.6:
                    score = float(min(max((2 + late[f"XY {i}"] * 3 + dice.randint(-noise, noise)) / 8, 0), 1))
                    log.append(((START + dt.timedelta(days=run)).date(), "HUB", f"XY {i}", when, "Actual", score, 0, version))
    history = [("HUB", number, START + dt.timedelta(days=int(number[3:]) % 10), START + dt.timedelta(days=int(number[3:]) % 10, minutes=30 * x), False)
               for number, x in late.items() if int(number[3:]) % 7]
    return log, {h[1]: late[h[1]] for h in history}, spark.createDataFrame(log + log[:20], LOG), spark.createDataFrame(history, HISTORY)


def test_versions_are_compared_as_by_direct_calculation(logged):
    rows, late, log, history = logged
    found = {(r["version_a"], r["version_b"]): r for r in compare_model_versions(log, history).collect()}
    assert set(found) == {("m1", "m2"), ("m1", "m3"), ("m2", "m3")}
    for a, b in combinations(["m1", "m2", "m3"], 2):
        old = {r[2]: r[5] for r in sorted(rows) if r[7] == a}
        new = {r[2]: r[5] for r in sorted(rows, reverse=True) if r[7] == b}
        both = sorted(set(old) & set(new) & set(late))
        above = lambda x, y: (x > y) + (x == y) / 2
        ones, zeros = [f for f in both if late[f]], [f for f in both if not late[f]]
        outscored = [[statistics.fmean(above(s[i], s[j]) for j in zeros) for i in ones] for s in (old, new)]
        beaten_by = [[statistics.fmean(above(s[i], s[j]) for i in ones) for j in zeros] for s in (old, new)]
        spread = lambda x: statistics.variance(x[0]) + statistics.variance(x[1]) - 2 * statistics.covariance(*x)
        error = math.sqrt(spread(outscored) / len(ones) + spread(beaten_by) / len(zeros))
        auc = [statistics.fmean(x) for x in outscored]
        row = found[a, b]
        assert (row["departures"], row["late"]) == (len(both), len(ones))
        assert [row["auc_a"], row["auc_b"], row["std_error"]] == pytest.approx([*auc, error])
        assert row["p_value"] == pytest.approx(2 * (1 - statistics.NormalDist().cdf(abs(auc[1] - auc[0]) / error)))


def test_a_version_equal_to_another_has_no_p_value(spark, logged):
    log = logged[2].where("model_version = 'm1'")
    row = compare_model_versions(log.union(log.replace("m1", "m2", "model_version").where("day(run_date) < 3")).where("day(run_date) < 3"), logged[3]).first()
    assert (row["difference"], row["std_error"], row["p_value"]) == (0, 0, None)


def pooled(points: list[tuple[float, int]]) -> dict[float, float]:
    """Least-squares rising values at each score, by pooling neighbours that fall."""
    blocks = []
    for score in sorted({s for s, _ in points}):
        own = [y for s, y in points if s == score]
        blocks.append([sum(own), len(own), [score]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [x + y for x, y in zip(blocks[-1], last, strict=True)]
    return {score: total / n for total, n, scores in blocks for score in scores}


def test_calibrated_chances(logged):
    rows, late, log, history = logged
    final = max(r[0] for r in rows)
    last = {r[2]: max(x[0] for x in rows if x[2] == r[2]) for r in rows}
    cases = {(r[2], r[7]): r for r in rows if r[0] == last[r[2]]}
    curves = {v: pooled([(r[5], late[r[2]]) for r in cases.values() if r[7] == v and r[2] in late and r[3].date() < final]) for v in ("m1", "m2", "m3")}
    found = {(r["flight_num"], r["model_version"]): r for r in calibrate_forecast(log, history).collect()}
    assert set(found) == {key for key, r in cases.items() if r[0] == final}
    for (_, version), r in found.items():
        curve = curves[version]
        if r["score"] in curve:
            assert r["chance"] == pytest.approx(curve[r["score"]])
        else:
            below, above = max((s for s in curve if s < r["score"]), default=None), min((s for s in curve if s > r["score"]), default=None)
            ends = [curve[s] for s in (below, above) if s is not None]
            assert min(ends) - 1e-9 <= r["chance"] <= max(ends) + 1e-9


def test_a_planted_shift_is_flagged_within_days(spark):
    """Made-up errors: the same each week at one hub, larger from day 20 at the next, and always equal at the third."""
    rows, errors = [], {}
    for hub in ("CALM", "MOVED", "SAME"):
        for i in range(30):
            worse = 0.25 if hub == "MOVED" and i >= 20 else 0
            scores = [0.5 if hub == "SAME" else 0.3 + worse + 0.01 * (i % 7) + 0.002 * j for j in range(20)]
            rows += [(hub, START + dt.timedelta(days=i), score, 0) for score in scores]
            errors[hub, i] = statistics.fmean(score ** 2 for score in scores)
    outcomes = spark.createDataFrame(rows, "hub string, scheduled_departure timestamp_ntz, score double, late int")
    found = {(r["hub"], (r["day"] - START.date()).days): r for r in prediction_shift_alarms(outcomes, (START + dt.timedelta(days=28)).date()).collect()}
    assert set(found) == {(hub, i) for hub in ("CALM", "MOVED", "SAME") for i in range(7, 28)}
    for hub in ("CALM", "MOVED"):
        base, drift = [errors[hub, i] for i in range(7)], 0.0
        for i in range(7, 28):
            drift = max(0, drift + (errors[hub, i] - statistics.fmean(base)) / statistics.stdev(base) - 0.5)
            row = found[hub, i]
            assert row["drift"] == pytest.approx(drift, abs=1e-6) and row["alarm"] == (drift > 5) and row["departures"] == 20
            drift = 0 if drift > 5 else drift
    assert any(found["MOVED", i]["alarm"] for i in (20, 21, 22)) and not any(found["MOVED", i]["alarm"] for i in range(7, 20))
    assert not any(found["CALM", i]["alarm"] for i in range(7, 28))
    assert all(found["SAME", i]["drift"] is None and found["SAME", i]["alarm"] is None for i in range(7, 28))
