"""Linking each departure to the inbound flight that feeds it.

The rule is a left, backward, bounded as-of join. An arrival qualifies for
a departure when hub, airline and cargo flag are equal, the arrival's
origin is the departure's destination (nulls never match), and the
departure is ``lo`` to ``hi`` minutes after the arrival's scheduled time
and, when known, after its actual time. Of the qualifying arrivals the
latest *scheduled* one wins (then the greater flight number, then the later
actual time, nulls lowest). Every departure appears once.

Plan, without emitting pairs of flights:

1. An arrival can serve departures from ``greatest(sa, aa) + lo`` on. Put
   arrivals at that position and departures at their scheduled time in one
   table keyed by route (hub, airline, cargo flag, remote airport) and a
   time bucket.
2. A busy route is split by the time bucket. Each bucket is joined with what
   it carries over: the best arrival of all earlier buckets of the route, from
   a per-bucket aggregate and a prefix maximum over the (few) buckets.
3. A running ``max(struct(sa, flight_num, aa))`` within route and bucket,
   or what is carried over if that is later, gives, for each departure, the latest-scheduled arrival that has started.
   If that one is too old, nothing qualifies. If only its actual time is
   more than ``hi`` minutes back (an arrival that landed far ahead of
   schedule), the departure is resolved exactly in a fallback that looks
   only at arrivals scheduled between ``t - hi`` and that winner, joined on
   route and hour bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.timecols import add_minutes, minutes_between

ROUTE = ["hub", "airline", "cargo", "remote"]
DEPARTURE_COLUMNS = ["hub", "flight_date", "flight_num", "airline", "origin", "destination",
                     "cargo", "scheduled", "actual"]
LINKED_COLUMNS = ["hub", "flight_date", "flight_num", "airline", "origin", "destination", "cargo",
                  "scheduled_departure", "actual_departure", "arrival_flight_num",
                  "scheduled_arrival", "actual_arrival"]

def _epoch() -> F.Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _minute_bucket(ts: F.Column, width_minutes: int) -> F.Column:
    return F.floor(F.timestamp_diff("MINUTE", _epoch(), ts) / F.lit(width_minutes)).cast("long")


def _candidate(sa: str, fn: str, aa: str) -> F.Column:
    return F.struct(F.col(sa).alias("sa"), F.col(fn).alias("fn"), F.col(aa).alias("aa"))


def previous_flight(flights: DataFrame, lo: float = 15, hi: float = 10800,
                    bucket_minutes: int = 10080, fallback_bucket_minutes: int = 60,
                    keep: Sequence[str] = ()) -> DataFrame:
    """Attach ``arrival_flight_num``, ``scheduled_arrival`` and ``actual_arrival`` to every departure.

    ``flights`` has the movement columns (``hub``, ``flight_date``,
    ``scheduled``, ``actual``, ``flight_num``, ``airline``, ``origin``,
    ``destination``, ``arrival``, ``cargo``). Returns one row per departure
    row, repeats included, with ``LINKED_COLUMNS`` and the columns to ``keep``.
    """
    columns = [*DEPARTURE_COLUMNS, *keep]
    dep_struct = F.struct(*[F.col(c) for c in columns])
    cand_type = T.StructType([T.StructField("sa", T.TimestampNTZType()),
                              T.StructField("fn", T.StringType()),
                              T.StructField("aa", T.TimestampNTZType())])
    # The route and position of a departure hold its other columns, so they are not moved twice.
    rest_struct = F.struct("flight_date", "flight_num", "origin", "actual", *keep)
    rest_type = flights.select(rest_struct.alias("d")).schema["d"].dataType

    arrivals = (flights
                .where(F.col("arrival") & F.col("airline").isNotNull() & F.col("origin").isNotNull()
                       & F.col("scheduled").isNotNull())
                .select("hub", "airline", "cargo", F.col("origin").alias("remote"),
                        _candidate("scheduled", "flight_num", "actual").alias("cand"),
                        F.greatest("scheduled", "actual").alias("start")))
    departures = flights.where(~F.col("arrival"))
    linkable = (F.col("airline").isNotNull() & F.col("destination").isNotNull()
                & F.col("scheduled").isNotNull())

    arr_events = arrivals.select(*ROUTE, add_minutes(F.col("start"), lo).alias("pos"),
                                 F.lit(0).alias("kind"), "cand",
                                 F.lit(None).cast(rest_type).alias("rest"))
    dep_events = (departures.where(linkable)
                  .select("hub", "airline", "cargo", F.col("destination").alias("remote"),
                          F.col("scheduled").alias("pos"), F.lit(1).alias("kind"),
                          F.lit(None).cast(cand_type).alias("cand"), rest_struct.alias("rest")))
    # As a struct, a route with a missing part is equal to itself. Both uses of the moved events share one shuffle.
    events = (arr_events.unionByName(dep_events)
              .select(F.struct(*ROUTE).alias("route"), "pos", "kind", "cand", "rest",
                      _minute_bucket(F.col("pos"), bucket_minutes).alias("bucket")))

    per_bucket = events.groupBy("route", "bucket").agg(F.max("cand").alias("best"))
    earlier = Window.partitionBy("route").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = (per_bucket
             .select("route", "bucket", F.max("best").over(earlier).alias("carried"))
             .where(F.col("carried").isNotNull()))

    running = (Window.partitionBy("route", "bucket").orderBy("pos", "kind")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    whole = ({"destination": "route.remote", "scheduled": "pos"} | {c: f"route.{c}" for c in ("hub", "airline", "cargo")}
             | {c: f"rest.{c}" for c in ("flight_date", "flight_num", "origin", "actual", *keep)})
    scanned = (events.repartition("route", "bucket")
               .withColumn("latest", F.max("cand").over(running))
               .where(F.col("kind") == 1)
               .join(carry, ["route", "bucket"], "left")
               .select("route.*", F.struct(*[F.col(whole[c]).alias(c) for c in columns]).alias("dep"),
                       F.greatest("latest", "carried").alias("best")))

    t = F.col("dep.scheduled")
    recent = minutes_between(t, F.col("best.sa")) <= F.lit(float(hi))
    landed_ok = F.col("best.aa").isNull() | (minutes_between(t, F.col("best.aa")) <= F.lit(float(hi)))
    needs_fallback = F.col("best").isNotNull() & recent & ~landed_ok
    resolved = (scanned.where(~needs_fallback)
                .select("dep", F.when(F.col("best").isNotNull() & recent, F.col("best")).alias("win")))

    leftovers = (scanned.where(needs_fallback)
                 .groupBy(*ROUTE, "dep", F.col("best.sa").alias("upper"))
                 .agg(F.count(F.lit(1)).alias("copies")))
    probe = leftovers.select(
        *ROUTE, "dep", "upper", "copies",
        F.explode(F.sequence(
            _minute_bucket(add_minutes(F.col("dep.scheduled"), -float(hi)), fallback_bucket_minutes),
            _minute_bucket(F.col("upper"), fallback_bucket_minutes))).alias("hb"))
    arr_hours = arrivals.select(*[F.col(c).alias(f"a_{c}") for c in ROUTE], "cand",
                                _minute_bucket(F.col("cand.sa"), fallback_bucket_minutes).alias("a_hb"))
    td = F.col("dep.scheduled")
    cond = ([F.col(c) == F.col(f"a_{c}") for c in ROUTE] + [F.col("hb") == F.col("a_hb")] + [
        minutes_between(td, F.col("cand.sa")).between(float(lo), float(hi)),
        F.col("cand.sa") <= F.col("upper"),
        F.col("cand.aa").isNull() | minutes_between(td, F.col("cand.aa")).between(float(lo), float(hi)),
    ])
    cond_all = cond[0]
    for c in cond[1:]:
        cond_all = cond_all & c
    fallback = (probe.join(arr_hours, cond_all, "left")
                .groupBy("dep", "copies").agg(F.max("cand").alias("win"))
                .select("dep", "win", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))))
                .select("dep", "win"))

    unlinkable = departures.where(~linkable).select(dep_struct.alias("dep"),
                                                    F.lit(None).cast(cand_type).alias("win"))
    linked = resolved.unionByName(fallback).unionByName(unlinkable)
    return linked.select(
        *[F.col(f"dep.{c}").alias(c) for c in DEPARTURE_COLUMNS[:7]],
        F.col("dep.scheduled").alias("scheduled_departure"),
        F.col("dep.actual").alias("actual_departure"),
        F.col("win.fn").alias("arrival_flight_num"),
        F.col("win.sa").alias("scheduled_arrival"),
        F.col("win.aa").alias("actual_arrival"),
        *[F.col(f"dep.{c}").alias(c) for c in keep],
    )


def previous_flight_sql(flights_sql: str, lo: float = 15, hi: float = 10800) -> str:
    """Reference SQL (DuckDB) for ``previous_flight``, written as the literal rule: a
    left join on the qualifying condition, then the best arrival per departure."""
    return f"""
WITH f AS ({flights_sql}),
d AS (SELECT *, row_number() OVER () AS dep_row FROM f WHERE NOT arrival),
a AS (SELECT * FROM f WHERE arrival),
pairs AS (
  SELECT d.*, a.flight_num AS a_fn, a.scheduled AS a_sa, a.actual AS a_aa,
         row_number() OVER (PARTITION BY d.dep_row
                            ORDER BY a.scheduled DESC NULLS LAST, a.flight_num DESC NULLS LAST,
                                     a.actual DESC NULLS LAST) AS rn
  FROM d LEFT JOIN a
    ON a.hub = d.hub AND a.airline = d.airline AND a.cargo = d.cargo AND a.origin = d.destination
   AND (epoch_us(d.scheduled) - epoch_us(a.scheduled)) / 60000000.0 BETWEEN {lo} AND {hi}
   AND (a.actual IS NULL OR
        (epoch_us(d.scheduled) - epoch_us(a.actual)) / 60000000.0 BETWEEN {lo} AND {hi})
)
SELECT hub, flight_date, flight_num, airline, origin, destination, cargo,
       scheduled AS scheduled_departure, actual AS actual_departure,
       a_fn AS arrival_flight_num, a_sa AS scheduled_arrival, a_aa AS actual_arrival
FROM pairs WHERE rn = 1
"""
