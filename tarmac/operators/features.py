"""Departure features shared by training and scoring.

The same functions build the labelled training table from the history and
the scoring input from upcoming feed flights, so the model always sees one
feature definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.legs import carrier_code
from tarmac.functions.timecols import add_minutes, minutes_between, weekday_monday_first
from tarmac.operators.history import ROUTE_OPTIONS
from tarmac.operators.linking import previous_flight

# Largest dimension (rows) that is shipped to every executor instead of shuffled.
BROADCAST_ROW_LIMIT = 2_000_000

TRAINING_COLUMNS = ["hub", "flight_num", "scheduled_departure", "prev_arr_hour", "prev_arr_weekday",
                    "dep_hour", "dep_weekday", "scheduled_turnaround", "arrival_delay", "destination",
                    "iata", "fleet_size", "cargo", "route_flight_options", "route_airline_options",
                    "delayed"]

# Numeric model inputs in model order; iata and destination are one-hot blocks after them.
NUMERIC_FEATURES = ["prev_arr_hour", "prev_arr_weekday", "dep_hour", "dep_weekday",
                    "scheduled_turnaround", "arrival_delay", "fleet_size", "cargo",
                    "route_flight_options", "route_airline_options"]
CATEGORICAL_FEATURES = ["iata", "destination"]

# Assumed inbound delays, in minutes, for a departure whose inbound flight has not landed.
SCENARIO_DELAYS = [0, 45, 90, 180]

LATE_MINUTES = 15


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after checking the size; larger inputs take a shuffle join."""
    return F.broadcast(df) if df.count() <= max_rows else df


def route_options(history: DataFrame) -> DataFrame:
    """Distinct departing flight numbers and airlines per hub, day and destination.

    A route has few of them a day, so they are gathered as sets: each task sends
    one row for a route and day instead of one for every flight and airline.
    """
    options = lambda column: F.size(F.collect_set(column)).cast("long")
    return (history.where(~F.col("arrival"))
                   .groupBy("hub", "flight_date", "destination")
                   .agg(options("flight_num").alias("flight_options"), options("airline").alias("airline_options")))


def fleet_sizes(carriers: DataFrame) -> DataFrame:
    """One row per IATA code: the largest fleet among carriers sharing it."""
    return carriers.groupBy("iata").agg(F.max("aircrafts").cast("double").alias("fleet_size"))


def attach_fleet_size(df: DataFrame, carriers: DataFrame, code_col: str = "iata") -> DataFrame:
    """Left-join fleet size on the exact code; a repeated code never repeats rows."""
    fleets = broadcast_if_small(fleet_sizes(carriers).withColumnRenamed("iata", "_code"))
    return (df.join(fleets, df[code_col] == fleets["_code"], "left").drop("_code"))


def fleet_size_lookup(history: DataFrame, carriers: DataFrame) -> DataFrame:
    """Fleet size of every movement by the IATA code in its flight number."""
    coded = history.select("hub", "scheduled", "flight_num", "airline", "arrival", "cargo",
                           carrier_code("flight_num").alias("iata"))
    return attach_fleet_size(coded, carriers)


def fleet_utilisation(history: DataFrame, carriers: DataFrame) -> DataFrame:
    """Departures per aircraft of each carrier code and day, beside that day's lateness."""
    delay = minutes_between("actual", "scheduled")
    daily = (history.where(~F.col("arrival"))
                    .groupBy(carrier_code("flight_num").alias("iata"), "flight_date")
                    .agg(F.count(F.lit(1)).alias("departures"), F.count("actual").alias("known"),
                         F.avg((delay >= 15).cast("double")).alias("late_share"), F.avg(delay).alias("mean_delay")))
    fleet = F.when(F.col("fleet_size") > 0, F.col("fleet_size"))
    return attach_fleet_size(daily, carriers).select(
        "iata", "flight_date", "departures", "fleet_size", (F.col("departures") / fleet).alias("departures_per_aircraft"),
        "known", "late_share", "mean_delay")


def carrier_code_audit(history: DataFrame, carriers: DataFrame) -> DataFrame:
    """Airline and flight-number prefixes that match no carrier code, or several."""
    per_code = broadcast_if_small(carriers.groupBy("iata").agg(F.count(F.lit(1)).alias("records")))
    used = (history.where(F.col("flight_num").isNotNull())
                   .groupBy("airline", carrier_code("flight_num").alias("prefix"))
                   .agg(F.count(F.lit(1)).alias("movements")))
    joined = used.join(per_code, used["prefix"] == per_code["iata"], "left")
    issue = (F.when(F.col("records").isNull(), F.lit("no_match"))
              .when(F.col("records") >= 2, F.lit("ambiguous"))
              .otherwise(F.lit("ok")))
    return (joined.select("airline", "prefix", "movements", issue.alias("issue"))
                  .where(F.col("issue") != "ok"))


def attach_route_options(linked: DataFrame, options: DataFrame) -> DataFrame:
    """Add to each departure the ``route_options`` of its hub, day and destination (a null destination is its own group)."""
    opts = options.select(F.col("hub").alias("_hub"), F.col("flight_date").alias("_day"),
                          F.col("destination").alias("_dest"),
                          F.col("flight_options").alias("route_flight_options"),
                          F.col("airline_options").alias("route_airline_options"))
    return linked.join(
        opts,
        (F.col("hub") == F.col("_hub")) & (F.col("flight_date") == F.col("_day"))
        & F.col("destination").eqNullSafe(F.col("_dest")),
        "left").drop("_hub", "_day", "_dest")


def departure_features(with_opts: DataFrame, carriers: DataFrame) -> DataFrame:
    """Calendar, turnaround, inbound delay, route options and fleet size of linked departures.

    ``with_opts`` is the output of ``previous_flight`` (or scenario rows with
    the same columns) with the two counts of ``ROUTE_OPTIONS``. Fleet size is
    attached with a size-checked broadcast.
    """
    feats = with_opts.select(
        "*",
        F.hour("scheduled_arrival").alias("prev_arr_hour"),
        weekday_monday_first("scheduled_arrival").alias("prev_arr_weekday"),
        F.hour("scheduled_departure").alias("dep_hour"),
        weekday_monday_first("scheduled_departure").alias("dep_weekday"),
        minutes_between("scheduled_departure", "scheduled_arrival").alias("scheduled_turnaround"),
        (F.col("arrival_delay") if "arrival_delay" in with_opts.columns
         else minutes_between("actual_arrival", "scheduled_arrival")).alias("_arrival_delay"),
        carrier_code("flight_num").alias("iata"),
        F.col("cargo").cast("int").alias("_cargo"),
    )
    if "arrival_delay" in feats.columns:
        feats = feats.drop("arrival_delay")
    feats = (feats.withColumnRenamed("_arrival_delay", "arrival_delay")
                  .drop("cargo").withColumnRenamed("_cargo", "cargo"))
    return attach_fleet_size(feats, carriers)


def late_label(actual: str, scheduled: str, minutes: float = LATE_MINUTES) -> F.Column:
    """1 when ``actual`` is at least ``minutes`` after ``scheduled``, 0 when less, null without actual."""
    return F.when(F.col(actual).isNotNull(),
                  (minutes_between(actual, scheduled) >= F.lit(float(minutes))).cast("int"))


def build_training_table(history: DataFrame, carriers: DataFrame, lo: float = 15,
                         hi: float = 10800) -> DataFrame:
    """One labelled row per past departure of a cleaned history with ``ROUTE_OPTIONS``."""
    feats = departure_features(previous_flight(history, lo=lo, hi=hi, keep=ROUTE_OPTIONS), carriers)
    return feats.select(*TRAINING_COLUMNS[:-1],
                        late_label("actual_departure", "scheduled_departure").alias("delayed"))


def upcoming_window(flights: DataFrame, as_of, days_ahead: int = 7, days_back: int = 7) -> DataFrame:
    """Departures of the next ``days_ahead`` days and arrivals from ``days_back`` days before."""
    start = F.date_add(F.lit(as_of), 1)
    end = F.date_add(F.lit(as_of), days_ahead)
    arr_start = F.date_sub(F.lit(as_of), days_back)
    dep = ~F.col("arrival") & F.col("flight_date").between(start, end)
    arr = F.col("arrival") & F.col("flight_date").between(arr_start, end)
    return flights.where(dep | arr)


def expand_scenarios(linked: DataFrame, delays: list[int] | None = None) -> DataFrame:
    """Mark inbound delay as known or not and expand unknown ones into assumed delays.

    ``Tentative`` when an inbound flight matched but has no actual time: one
    row per assumed delay, with ``actual_arrival`` moved accordingly.
    Otherwise ``Actual`` (also when nothing matched), one row with the real
    delay. Rows = Actual + len(delays) x Tentative departures.
    """
    delays = SCENARIO_DELAYS if delays is None else delays
    tentative = F.col("arrival_flight_num").isNotNull() | F.col("scheduled_arrival").isNotNull()
    tentative = tentative & F.col("actual_arrival").isNull()
    typed = linked.withColumn("prediction_type",
                              F.when(tentative, F.lit("Tentative")).otherwise(F.lit("Actual")))
    assumed = F.explode(F.when(F.col("prediction_type") == "Tentative",
                               F.array(*[F.lit(float(d)) for d in delays]))
                         .otherwise(F.array(F.lit(None).cast("double"))))
    expanded = typed.select("*", assumed.alias("_assumed"))
    is_t = F.col("prediction_type") == "Tentative"
    return (expanded
            .withColumn("actual_arrival",
                        F.when(is_t, add_minutes(F.col("scheduled_arrival"), F.col("_assumed")))
                         .otherwise(F.col("actual_arrival")))
            .withColumn("arrival_delay",
                        F.when(is_t, F.col("_assumed"))
                         .otherwise(minutes_between("actual_arrival", "scheduled_arrival")))
            .drop("_assumed"))


def inbound_scenarios(flights: DataFrame, as_of, lo: float = 15, hi: float = 10800,
                      delays: list[int] | None = None) -> DataFrame:
    """Upcoming departures linked to their inbound flight, expanded into delay scenarios."""
    linked = previous_flight(upcoming_window(flights, as_of), lo=lo, hi=hi)
    return expand_scenarios(linked, delays)


def _route_options_sql(history_sql: str) -> str:
    return f"""
SELECT hub, flight_date, destination, count(DISTINCT flight_num) AS flight_options,
       count(DISTINCT airline) AS airline_options
FROM ({history_sql}) h WHERE NOT arrival GROUP BY ALL
"""


def route_options_sql(history_sql: str) -> str:
    """Reference SQL (DuckDB) for ``route_options``."""
    return _route_options_sql(history_sql)


def fleet_size_lookup_sql(history_sql: str) -> str:
    """Reference SQL (DuckDB) for ``fleet_size_lookup``."""
    return f"""
WITH fl AS (SELECT iata, CAST(max(aircrafts) AS DOUBLE) AS fleet_size FROM carriers GROUP BY iata)
SELECT h.hub, h.scheduled, h.flight_num, h.airline, h.arrival, h.cargo,
       substring(h.flight_num, 1, 2) AS iata, fl.fleet_size
FROM ({history_sql}) h LEFT JOIN fl ON fl.iata = substring(h.flight_num, 1, 2)
"""


def carrier_code_audit_sql(history_sql: str) -> str:
    """Reference SQL (DuckDB) for ``carrier_code_audit``."""
    return f"""
WITH used AS (
  SELECT airline, substring(flight_num, 1, 2) AS prefix, count(*) AS movements
  FROM ({history_sql}) h WHERE flight_num IS NOT NULL GROUP BY ALL
), per_code AS (SELECT iata, count(*) AS records FROM carriers GROUP BY iata)
SELECT airline, prefix, movements,
       CASE WHEN records IS NULL THEN 'no_match' WHEN records >= 2 THEN 'ambiguous' ELSE 'ok' END AS issue
FROM used LEFT JOIN per_code ON per_code.iata = used.prefix
WHERE records IS NULL OR records >= 2
"""


def build_training_table_sql(history_sql: str, linked_sql: str) -> str:
    """Reference SQL (DuckDB) for ``build_training_table`` over a literal as-of join."""
    mins = "(epoch_us({a}) - epoch_us({b})) / 60000000.0"
    return f"""
WITH l AS ({linked_sql}),
o AS ({_route_options_sql(history_sql)}),
fl AS (SELECT iata, CAST(max(aircrafts) AS DOUBLE) AS fleet_size FROM carriers GROUP BY iata)
SELECT l.hub, l.flight_num, l.scheduled_departure,
       CAST(hour(l.scheduled_arrival) AS INT) AS prev_arr_hour,
       CAST(isodow(l.scheduled_arrival) AS INT) AS prev_arr_weekday,
       CAST(hour(l.scheduled_departure) AS INT) AS dep_hour,
       CAST(isodow(l.scheduled_departure) AS INT) AS dep_weekday,
       {mins.format(a='l.scheduled_departure', b='l.scheduled_arrival')} AS scheduled_turnaround,
       {mins.format(a='l.actual_arrival', b='l.scheduled_arrival')} AS arrival_delay,
       l.destination, substring(l.flight_num, 1, 2) AS iata, fl.fleet_size,
       CAST(l.cargo AS INT) AS cargo,
       o.flight_options AS route_flight_options, o.airline_options AS route_airline_options,
       CASE WHEN l.actual_departure IS NULL THEN NULL
            WHEN {mins.format(a='l.actual_departure', b='l.scheduled_departure')} >= 15 THEN 1
            ELSE 0 END AS delayed
FROM l
LEFT JOIN o ON o.hub = l.hub AND o.flight_date = l.flight_date
           AND o.destination IS NOT DISTINCT FROM l.destination
LEFT JOIN fl ON fl.iata = substring(l.flight_num, 1, 2)
"""


def inbound_scenarios_sql(linked_sql: str) -> str:
    """Reference SQL (DuckDB) for ``inbound_scenarios`` over a literal as-of join."""
    return f"""
WITH l AS ({linked_sql}),
t AS (
  SELECT *, CASE WHEN (arrival_flight_num IS NOT NULL OR scheduled_arrival IS NOT NULL)
                  AND actual_arrival IS NULL THEN 'Tentative' ELSE 'Actual' END AS prediction_type
  FROM l
)
SELECT hub, flight_num, airline, destination, cargo, scheduled_departure, arrival_flight_num,
       scheduled_arrival,
       scheduled_arrival + to_microseconds(CAST(d * 60000000 AS BIGINT)) AS actual_arrival,
       d AS arrival_delay, prediction_type
FROM t, (VALUES (0.0), (45.0), (90.0), (180.0)) s(d)
WHERE prediction_type = 'Tentative'
UNION ALL
SELECT hub, flight_num, airline, destination, cargo, scheduled_departure, arrival_flight_num,
       scheduled_arrival, actual_arrival,
       (epoch_us(actual_arrival) - epoch_us(scheduled_arrival)) / 60000000.0 AS arrival_delay,
       prediction_type
FROM t WHERE prediction_type = 'Actual'
"""
