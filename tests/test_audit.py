"""Small hand-made cases for the jobs that tell what has changed."""

from __future__ import annotations

import datetime as dt
import math

from tarmac.operators import audit
from tarmac.sources.schemas import MOVEMENT_KEY

HISTORY = ("hub string, flight_date date, scheduled timestamp_ntz, flight_num string, airline string, "
           "origin string, destination string, arrival boolean, cargo boolean, actual timestamp_ntz")


def flight(day: int, airline: str | None = "AAA", destination: str | None = "XYZ", arrival: bool = False, actual: int | None = None,
           number: str | None = "AA 1"):
    at = dt.datetime(2025, 3, 1, 12) + dt.timedelta(days=day)
    return ("HUB", at.date(), at, number, airline, "HUB", destination, arrival, False,
            None if actual is None else at + dt.timedelta(minutes=actual))


def test_routes_left_joined_and_kept(spark):
    rows = [flight(0), flight(12), flight(19), flight(5, "LEFT"), flight(15, "NEW"), flight(20, None), flight(20, "AAA", None),
            flight(20, arrival=True)]
    got = {r["airline"]: (r["recent"], r["previous"], r["change"])
           for r in audit.carrier_route_changes(spark.createDataFrame(rows, HISTORY), days=7).collect()}
    assert got == {"AAA": (1, 1, "kept"), "LEFT": (0, 0, "left"), "NEW": (1, 0, "joined")}


def test_history_and_feed_disagree(spark):
    loaded = [flight(0), flight(1, actual=5), flight(2, number=None), flight(3, actual=1), flight(3, number="AA 2")]
    fed = [flight(1), flight(1, actual=5), flight(2, number=None), flight(3), flight(3, number="AA 3"), flight(4)]
    got = {r["flight_date"].day: tuple(r)[4:] for r in audit.reconcile_history(
        spark.createDataFrame(loaded, HISTORY), spark.createDataFrame(fed, HISTORY)).collect()}
    assert got == {2: (1, 0, 0, 0), 3: (1, 0, 0, 0), 4: (1, 1, 1, 1)}
    nothing = spark.createDataFrame([], HISTORY)
    assert audit.reconcile_history(nothing, nothing).select(MOVEMENT_KEY[0]).count() == 0


def test_stability_index_of_two_groups(spark):
    week = dt.date(2025, 4, 7)
    counts = spark.createDataFrame([(None, "cargo", "0", None, 9), (None, "cargo", "1", None, 1), (week, "cargo", "0", None, 5),
                                    (week, "cargo", None, None, 5)], "week date, feature string, label string, number double, n long")
    row = audit.population_stability(counts).first()
    before, now = [9.5, 1.5, 0.5], [5.5, 0.5, 5.5]
    expected = sum((q - p) / 11.5 * math.log(q / p) for p, q in zip(before, now, strict=True))
    assert (row["rows"], round(row["psi"], 9)) == (10, round(expected, 9))
