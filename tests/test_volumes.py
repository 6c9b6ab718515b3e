"""How much the widely shared steps move between tasks and hold in them, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from tarmac.operators.features import route_options
from tarmac.operators.history import ROUTE_OPTIONS, clean_history_with_route_options, clean_movement_history
from tarmac.operators.linking import previous_flight
from tarmac.operators.profile import approx_flight_cardinality
from tarmac.sources.schemas import TABLES


@pytest.fixture(scope="module")
def movements(spark, tmp_path_factory):
    start = dt.datetime(2025, 3, 3, 6)
    rows = []
    for i in range(400):
        at = start + dt.timedelta(hours=7 * i)
        known = {"hub": "HUB", "flight_date": at.date(), "scheduled": at, "actual": at - dt.timedelta(minutes=i % 9), "airline": "AA",
                 "flight_num": f"AA {i % 50}", "arrival": i % 3 > 0, "cargo": False, "loaded_at": at, "origin": "XXX", "destination": "XXX"}
        rows.append(tuple(known.get(field.name) for field in TABLES["movements"]))
    path = f"{tmp_path_factory.mktemp('volumes')}/movements"
    spark.createDataFrame(rows, TABLES["movements"]).write.parquet(path)
    return spark.read.schema(TABLES["movements"]).parquet(path)


def plan_after_running(rows) -> str:
    rows.collect()
    return rows._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_linking_moves_the_flights_once(movements):
    assert plan_after_running(previous_flight(movements)).count("REPARTITION_BY_COL") == 1


def test_route_options_send_one_row_for_a_route(movements):
    assert "Expand" not in plan_after_running(route_options(movements))


def test_cardinality_sketches_grow_with_what_they_have_seen(movements):
    rows = approx_flight_cardinality(movements)
    assert "approx_count_distinct" not in plan_after_running(rows)
    assert all(1 <= row["flights"] <= 50 and row["airlines"] == 1 for row in rows.collect())


def test_history_with_route_options_moves_the_movements_once(movements):
    """Cleaning and counting the choices on a route share one shuffle, and the counts are those of ``route_options``."""
    history = clean_history_with_route_options(movements)
    assert plan_after_running(history).count("Exchange") == 1
    counted = history.where("NOT arrival").select("hub", "flight_date", "destination", *ROUTE_OPTIONS).distinct()
    assert sorted(counted.collect()) == sorted(route_options(clean_movement_history(movements)).collect())
