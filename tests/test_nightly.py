"""The nightly run, the weighing of assumed inbound delays and the importance of features."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tarmac.operators.scenarios import weigh_inbound_scenarios

DAY = dt.date(2025, 5, 11)


def test_scenarios_are_weighed_by_past_delays(spark):
    """Made-up arrivals: AA was late by 0, 10 and 100 minutes, BB by 22.5; CC never arrived."""
    when = dt.datetime(2025, 5, 12, 9)
    log = [(DAY, "HUB", number, when, "Tentative", float(delay), score) for number in ("AA 1", "BB 1", "CC 1")
           for delay, score in ((0, 0.1), (45, 0.2), (90, 0.6))]
    log += [(DAY, "HUB", "AA 2", when, "Actual", 5.0, 0.3), (DAY - dt.timedelta(days=1), "HUB", "AA 3", when, "Actual", 5.0, 0.9)]
    past = dt.datetime(2025, 5, 1, 9)
    history = [(past.date(), past, past + dt.timedelta(minutes=late), number, True)
               for number, late in (("AA 7", 0), ("AA 8", 10), ("AA 9", 100), ("BB 9", 22.5))]
    history += [(DAY, past, past + dt.timedelta(minutes=90), "AA 7", True), (past.date(), past, None, "AA 7", True)]
    log = spark.createDataFrame(log + log[:2], "run_date date, hub string, flight_num string, scheduled_departure timestamp_ntz, "
                                               "prediction_type string, arrival_delay double, prediction_prob double")
    history = spark.createDataFrame(history, "flight_date date, scheduled timestamp_ntz, actual timestamp_ntz, flight_num string, arrival boolean")
    found = {r["flight_num"]: (r["tentative"], r["plain_score"], r["weighted_score"]) for r in weigh_inbound_scenarios(log, history).collect()}
    assert found == {"AA 1": (True, pytest.approx(0.3), pytest.approx((2 * 0.1 + 0.6) / 3)), "BB 1": (True, pytest.approx(0.3), 0.1),
                     "CC 1": (True, pytest.approx(0.3), pytest.approx((3 * 0.1 + 0.6) / 4)), "AA 2": (False, 0.3, 0.3)}
    nothing = [r["weighted_score"] for r in weigh_inbound_scenarios(log, history.limit(0)).collect()]
    assert nothing == pytest.approx([0.3] * 4)


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up rows whose label follows ``strong`` closely, ``weak`` a little and ``noise`` not at all."""
    rows = spark.range(2000).select(F.rand(1).alias("strong"), F.rand(2).alias("weak"), F.rand(3).alias("noise"), F.lit("x").alias("same"))
    return rows.withColumn("late", (F.col("strong") + F.col("weak") / 4 > 0.6).cast("int")).cache()
