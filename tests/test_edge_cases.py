"""Hand-written edge cases: status parsing, inbound linking bounds, scenarios, lookups, trims, thresholds.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.status import actual_time
from tarmac.functions.timecols import weekday_monday_first, weekday_sunday_first
from tarmac.operators import evaluation as ev
from tarmac.operators import features as feat
from tarmac.operators import profile as prof
from tarmac.operators.linking import previous_flight

STATUS_CASES = [
    ("Dep 09:42", dt.datetime(2022, 4, 12, 9, 42)),
    ("At gate 00:20 (13/04/2022)", dt.datetime(2022, 4, 13, 0, 20)),
    ("Landed 23:50 (11/04/2022)", dt.datetime(2022, 4, 11, 23, 50)),
    ("Est at 14:05", dt.datetime(2022, 4, 12, 14, 5)),
    ("Cancelled", None),
    ("Dep 09:42 (31/02/2022)", None),
    ("Dep 25:10", None),
    ("", None),
    ("  dep   7:05  ", dt.datetime(2022, 4, 12, 7, 5)),
    (None, None),
]


def test_status_parsing(spark):
    df = spark.createDataFrame([(s,) for s, _ in STATUS_CASES], "status string")
    got = [r[0] for r in df.select(actual_time("status", F.lit("2022-04-12"))).collect()]
    assert got == [want for _, want in STATUS_CASES]


FLIGHT_SCHEMA = T.StructType([
    T.StructField("hub", T.StringType()), T.StructField("flight_date", T.DateType()),
    T.StructField("scheduled", T.TimestampNTZType()), T.StructField("actual", T.TimestampNTZType()),
    T.StructField("flight_num", T.StringType()), T.StructField("airline", T.StringType()),
    T.StructField("origin", T.StringType()), T.StructField("destination", T.StringType()),
    T.StructField("arrival", T.BooleanType()), T.StructField("cargo", T.BooleanType())])

DEP = dt.datetime(2025, 1, 10, 12, 0)


def _flights(spark, arrivals, departure_airline="AB", departures=1):
    rows = []
    for i, (sched_before, act_before) in enumerate(arrivals):
        sa = DEP - dt.timedelta(minutes=sched_before)
        aa = None if act_before is None else DEP - dt.timedelta(minutes=act_before)
        rows.append(("HUB", sa.date(), sa, aa, f"AB {100 + i}", "AB", "XXX", "HUB", True, False))
    for j in range(departures):
        rows.append(("HUB", DEP.date(), DEP, None, f"AB {900 + j}", departure_airline, "HUB", "XXX", False, False))
    return spark.createDataFrame(rows, FLIGHT_SCHEMA)


@pytest.mark.parametrize("arrivals,winner", [
    ([(15, 15)], 0),
    ([(14, 20)], None),
    ([(10800, 10800)], 0),
    ([(10801, 10790)], None),
    ([(60, None)], 0),
    ([(60, 10), (300, 290)], 1),
    ([(100, 95), (200, 30)], 0),
    ([(10790, 10810), (10795, 10780)], 1),
    ([(60, 55), (60, 50)], 1),
])
def test_previous_flight_rules(spark, arrivals, winner):
    linked = previous_flight(_flights(spark, arrivals)).collect()
    assert len(linked) == 1
    got = linked[0]["arrival_flight_num"]
    assert got == (None if winner is None else f"AB {100 + winner}")


def test_previous_flight_keys_and_sharing(spark):
    other_airline = previous_flight(_flights(spark, [(60, 60)], departure_airline="CD")).collect()
    assert other_airline[0]["arrival_flight_num"] is None
    shared = previous_flight(_flights(spark, [(60, 60)], departures=2)).collect()
    assert [r["arrival_flight_num"] for r in shared] == ["AB 100", "AB 100"]
    null_key = _flights(spark, [(60, 60)]).withColumn(
        "origin", F.when(F.col("arrival"), F.lit(None)).otherwise(F.col("origin")))
    assert previous_flight(null_key).collect()[0]["arrival_flight_num"] is None


def test_scenarios_expand_tentative_only(spark):
    linked = spark.createDataFrame([
        ("A 1", None, None),
        ("A 2", dt.datetime(2025, 1, 1, 10), dt.datetime(2025, 1, 1, 10, 30)),
        ("A 3", dt.datetime(2025, 1, 1, 10), None),
    ], "flight_num string, scheduled_arrival timestamp_ntz, actual_arrival timestamp_ntz").withColumn(
        "arrival_flight_num", F.when(F.col("scheduled_arrival").isNotNull(), F.lit("X 1")))
    out = feat.expand_scenarios(linked).collect()
    assert len(out) == 6
    kinds = sorted((r["flight_num"], r["prediction_type"], r["arrival_delay"]) for r in out)
    assert kinds[0] == ("A 1", "Actual", None)
    assert kinds[1] == ("A 2", "Actual", 30.0)
    assert [k[2] for k in kinds[2:]] == [0.0, 45.0, 90.0, 180.0]
    late = [r for r in out if r["flight_num"] == "A 3" and r["arrival_delay"] == 180.0][0]
    assert late["actual_arrival"] == dt.datetime(2025, 1, 1, 13)


def test_fleet_size_one_row_per_code(spark):
    carriers = spark.createDataFrame([("AAA", "Q4", "x", 12), ("BBB", "Q4", "y", 11), ("CCC", "Q1", "z", 3)],
                                     "icao string, iata string, airline_name string, aircrafts int")
    moves = spark.createDataFrame([("Q4 1",), ("Q5 1",), (None,)], "flight_num string").select(
        F.lit("H").alias("hub"), F.lit(None).cast("timestamp_ntz").alias("scheduled"), "flight_num",
        F.lit("A").alias("airline"), F.lit(True).alias("arrival"), F.lit(False).alias("cargo"))
    out = {r["flight_num"]: r["fleet_size"] for r in feat.fleet_size_lookup(moves, carriers).collect()}
    assert out == {"Q4 1": 12.0, "Q5 1": None, None: None}


def test_weekday_numbering(spark):
    df = spark.createDataFrame([(dt.datetime(2022, 6, 12, 8),)], "t timestamp_ntz")
    row = df.select(weekday_monday_first("t"), weekday_sunday_first("t")).first()
    assert tuple(row) == (7, 1)


def test_trim_arrival_delay_keeps_nulls(spark):
    df = spark.createDataFrame([(float(v),) for v in range(101)] + [(None,)], "arrival_delay double")
    out = prof.trim_arrival_delay(df).collect()
    kept = [r[0] for r in out]
    assert len(kept) == 100 and None in kept and min(v for v in kept if v is not None) == 1.0


def test_threshold_metrics_example(spark):
    outcomes = spark.createDataFrame([(0.9, 1), (0.7, 0), (0.6, 1), (0.2, 0)], "score double, late int").withColumn(
        "model_version", F.lit("m"))
    auc = {r["model_version"]: r["auc"] for r in ev.roc_auc(outcomes).collect()}
    assert auc["all"] == pytest.approx(0.75) and auc["m"] == pytest.approx(0.75)
    best = ev.best_threshold(ev.pr_curve(outcomes)).first()
    assert best["threshold"] == 0.6 and best["f"] == pytest.approx(0.8)
    cm = ev.confusion_matrix(outcomes, best["threshold"]).first()
    assert (cm["tp"], cm["fp"], cm["fn"], cm["tn"]) == (2, 1, 0, 1)


def test_roc_keeps_ties_half(spark):
    outcomes = spark.createDataFrame([(0.5, 1), (0.5, 0)], "score double, late int").withColumn(
        "model_version", F.lit("m"))
    assert ev.roc_auc(outcomes).where("model_version = 'all'").first()["auc"] == pytest.approx(0.5)


def test_curves_of_clustered_scores(spark):
    # Made-up scores: nearly all lie within a millionth of each other.
    scores = [0.0, 1.0] + [0.5 + (i * 37 % 1000) * 1e-9 for i in range(3000)]
    late = [i * i % 7 % 2 for i in range(len(scores))]
    outcomes = spark.createDataFrame(list(zip(scores, late, ["m"] * len(scores))),
                                     "score double, late int, model_version string")
    curve = {r["threshold"]: (r["tp"], r["fp"]) for r in ev.pr_curve(outcomes).collect()}
    assert curve == {t: (sum(y for s, y in zip(scores, late) if s >= t),
                         sum(1 - y for s, y in zip(scores, late) if s >= t)) for t in set(scores)}


@pytest.mark.parametrize("count", [1, 2, 6, 7, 255])
def test_edges_passed_by_a_score(spark, count):
    edges = [i * 7 // count for i in range(count)]  # with ties
    rows = spark.range(-1, 9).select((F.col("id") / 1).alias("score"), F.array(*map(F.lit, edges)).alias("_edges"))
    found = ev.with_edges_passed(rows, "score", count, "passed").collect()
    assert [r["passed"] for r in found] == [sum(edge <= r["score"] for edge in edges) for r in found]


def test_rolling_days_fill_gaps(spark):
    # Made-up movements: two days apart, departures only.
    history = spark.sql("""
        SELECT 'AAA' AS hub, false AS arrival, d AS flight_date, CAST(d AS TIMESTAMP_NTZ) AS scheduled,
               CAST(d AS TIMESTAMP_NTZ) + make_dt_interval(0, 0, m) AS actual
        FROM VALUES (DATE'2025-01-01', 20), (DATE'2025-01-01', 0), (DATE'2025-01-03', NULL), (NULL, 5) AS t(d, m)""")
    rows = {(r["flight_date"].day, r["arrival"]): (r["movements"], r["known"], r["late"], r["late_share_7d"])
            for r in prof.daily_punctuality_rolling(history).collect()}
    assert rows == {(1, False): (2, 2, 1, 0.5), (2, False): (0, 0, 0, 0.5), (3, False): (1, 0, 0, 0.5),
                    **{(day, True): (0, 0, 0, None) for day in (1, 2, 3)}}


def test_distinct_counts_are_exact_when_small(spark):
    # Made-up movements: many flight numbers of few airlines.
    rows = spark.range(3000).selectExpr("'AAA' AS hub", "DATE'2025-01-01' AS flight_date",
                                        "concat('X', id) AS flight_num", "if(id % 4 = 0, NULL, concat('A', id % 4)) AS airline")
    row = prof.approx_flight_cardinality(rows).first()
    assert row["airlines"] == 3
    assert abs(row["flights"] - 3000) < 150
