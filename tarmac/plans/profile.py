"""Profile jobs over the cleaned movement history and the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import profile as prof
from tarmac.operators.features import fleet_utilisation
from tarmac.operators.history import CLEAN_MOVEMENT_HISTORY_SQL as _HISTORY_SQL
from tarmac.operators.linking import previous_flight as link_previous_flight
from tarmac.plans.common import cleaned_history, stored_history, stored_training_table
from tarmac.plans.features import BUILD_TRAINING_TABLE_SQL as _TRAINING_SQL
from tarmac.plans.features import _LINKED_SQL, training_table
from tarmac.session import prepare_session
from tarmac.sources.tables import read_carriers, read_movements


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movements per hub, scheduled day and direction: all, cargo, and without an actual time."""
    return prof.daily_counts(cleaned_history(spark, data_dir))


def latest_flights(spark: SparkSession, data_dir: str, n: int = 10000) -> DataFrame:
    """The n most recent movements by scheduled time, ranked."""
    return prof.latest_flights(cleaned_history(spark, data_dir), n)


def sample_flights(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 7) -> DataFrame:
    """A repeatable random sample of n movements."""
    return prof.sample_flights(cleaned_history(spark, data_dir), n, seed)


def quantile_bounds(spark: SparkSession, data_dir: str,
                    probabilities: list[float] | None = None) -> DataFrame:
    """Exact delay quantiles per hub and direction."""
    return prof.quantile_bounds(cleaned_history(spark, data_dir), probabilities)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily delay percentiles per hub and direction."""
    return prof.approx_delay_quantiles(cleaned_history(spark, data_dir))


def approx_flight_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct flight numbers and carriers per hub and week, from the stored movements."""
    prepare_session(spark)
    return prof.approx_flight_cardinality(read_movements(spark, data_dir))


def carrier_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly on-time performance per carrier and direction."""
    return prof.carrier_punctuality(cleaned_history(spark, data_dir))


def daily_punctuality_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily late counts with a seven-day rolling late share per hub and direction."""
    return prof.daily_punctuality_rolling(cleaned_history(spark, data_dir))


def route_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay distribution per hub, remote airport and direction."""
    return prof.route_punctuality(cleaned_history(spark, data_dir))


def route_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly route punctuality with the change from the previous week."""
    return prof.route_delay_trend(cleaned_history(spark, data_dir))


def delay_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late share and mean delay by weekday and hour, per direction and cargo flag."""
    return prof.delay_heatmap(cleaned_history(spark, data_dir))


def hub_capacity_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest scheduled hour per hub and day against the day's mean hour."""
    return prof.hub_capacity_peaks(cleaned_history(spark, data_dir))


def _linked_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_previous_flight(stored_history(spark, data_dir))


def inbound_delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How inbound lateness carries into departure lateness, by turnaround and delay band."""
    return prof.inbound_delay_propagation(_linked_history(spark, data_dir))


def turnaround_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked share and scheduled turnaround quantiles per departing carrier."""
    return prof.turnaround_profile(_linked_history(spark, data_dir))


def inbound_link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of departures linked to an inbound flight, per hub and departure day."""
    return prof.inbound_link_coverage(_linked_history(spark, data_dir))


def carrier_turnaround_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound delay absorbed on the ground, per departing carrier."""
    return prof.carrier_turnaround_delay(_linked_history(spark, data_dir))


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every numeric training column."""
    return prof.describe_features(training_table(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and non-null counts of every training column."""
    return prof.null_profile(training_table(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value frequencies of the discrete training columns."""
    return prof.value_counts(training_table(spark, data_dir))


def feature_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histograms of the continuous training columns."""
    return prof.feature_histogram(stored_training_table(spark, data_dir), bins)


def trim_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with inbound delay inside its 1st to 99th percentiles, or without one."""
    trimmed = prof.trim_arrival_delay(stored_training_table(spark, data_dir))
    return trimmed.select("hub", "flight_num", "scheduled_departure", "arrival_delay",
                          "scheduled_turnaround", "delayed")


def carrier_fleet_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per aircraft of each carrier's fleet and day, with that day's late share and mean delay."""
    return fleet_utilisation(cleaned_history(spark, data_dir), read_carriers(spark, data_dir))


# Reference SQL (DuckDB) for the jobs above, over the tables registered under their names.

_DELAY = "(epoch_us(actual) - epoch_us(scheduled)) / 60000000.0"
_H = f"({_HISTORY_SQL})"

DAILY_COUNTS_SQL = f"""
SELECT hub, flight_date, arrival, count(*) AS flights, count(*) FILTER (WHERE cargo) AS cargo_flights,
       count(*) FILTER (WHERE actual IS NULL) AS cancelled_or_unknown
FROM {_H} h GROUP BY ALL
"""

LATEST_FLIGHTS_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY scheduled DESC NULLS LAST, hub ASC NULLS LAST, arrival ASC NULLS LAST,
                            cargo ASC NULLS LAST, flight_num ASC NULLS LAST, airline ASC NULLS LAST,
                            origin ASC NULLS LAST, destination ASC NULLS LAST) AS rank,
         hub, scheduled, actual, flight_num, airline, origin, destination, arrival, cargo
  FROM {_H} h
) WHERE rank <= 10000
"""

QUANTILE_BOUNDS_SQL = " UNION ALL ".join(f"""
SELECT hub, arrival, CAST({p} AS DOUBLE) AS p, quantile_cont({_DELAY}, {p}) AS delay
FROM {_H} h WHERE actual IS NOT NULL GROUP BY hub, arrival""" for p in prof.DELAY_PROBABILITIES)

CARRIER_FLEET_UTILISATION_SQL = f"""
WITH fleets AS (SELECT iata, CAST(max(aircrafts) AS DOUBLE) AS fleet_size FROM carriers GROUP BY iata),
daily AS (
  SELECT substr(flight_num, 1, 2) AS iata, flight_date, count(*) AS departures, count(actual) AS known,
         avg(CASE WHEN actual IS NOT NULL THEN CAST({_DELAY} >= 15 AS DOUBLE) END) AS late_share, avg({_DELAY}) AS mean_delay
  FROM {_H} h WHERE NOT arrival GROUP BY ALL
)
SELECT d.iata, flight_date, departures, fleet_size, departures / nullif(fleet_size, 0) AS departures_per_aircraft,
       known, late_share, mean_delay
FROM daily d LEFT JOIN fleets USING (iata)
"""

CARRIER_PUNCTUALITY_SQL = f"""
SELECT airline, CAST(flight_date - CAST(isodow(flight_date) - 1 AS INTEGER) AS DATE) AS week, arrival,
       count(*) AS movements, count(actual) AS known,
       avg(CASE WHEN actual IS NOT NULL THEN CAST({_DELAY} < 15 AS DOUBLE) END) AS on_time_share,
       avg({_DELAY}) AS mean_delay
FROM {_H} h GROUP BY ALL
"""

DAILY_PUNCTUALITY_ROLLING_SQL = f"""
WITH h AS {_H},
daily AS (
  SELECT hub, arrival, flight_date, count(*) AS movements, count(actual) AS known,
         count(*) FILTER (WHERE {_DELAY} >= 15) AS late
  FROM h GROUP BY ALL
),
span AS (SELECT hub, min(flight_date) AS first_day, max(flight_date) AS last_day FROM h GROUP BY hub),
cal AS (
  SELECT hub, a.arrival, CAST(d AS DATE) AS flight_date
  FROM span, (VALUES (true), (false)) a(arrival),
       LATERAL (SELECT unnest(range(first_day, last_day + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS d)
),
full_days AS (
  SELECT c.hub, c.arrival, c.flight_date, coalesce(movements, 0) AS movements,
         coalesce(known, 0) AS known, coalesce(late, 0) AS late
  FROM cal c LEFT JOIN daily USING (hub, arrival, flight_date)
)
SELECT hub, arrival, flight_date, movements, known, late,
       CASE WHEN sum(known) OVER w > 0 THEN sum(late) OVER w / sum(known) OVER w END AS late_share_7d
FROM full_days
WINDOW w AS (PARTITION BY hub, arrival ORDER BY flight_date
             RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""

ROUTE_PUNCTUALITY_SQL = f"""
SELECT hub, CASE WHEN arrival THEN origin ELSE destination END AS remote, arrival, count(*) AS flights,
       quantile_cont({_DELAY}, 0.5) AS median_delay, quantile_cont({_DELAY}, 0.9) AS p90_delay,
       avg(CAST({_DELAY} >= 15 AS DOUBLE)) AS late_share
FROM {_H} h WHERE actual IS NOT NULL GROUP BY ALL
"""

DELAY_HEATMAP_SQL = f"""
SELECT arrival, cargo, CAST(isodow(scheduled) AS INT) AS weekday, CAST(hour(scheduled) AS INT) AS hour,
       count(*) AS flights, avg({_DELAY}) AS mean_delay, avg(CAST({_DELAY} >= 15 AS DOUBLE)) AS late_share
FROM {_H} h WHERE actual IS NOT NULL GROUP BY ALL
"""

_MIN = "(epoch_us({a}) - epoch_us({b})) / 60000000.0"
_TURN = _MIN.format(a="scheduled_departure", b="scheduled_arrival")
_INB = _MIN.format(a="actual_arrival", b="scheduled_arrival")
_DEP = _MIN.format(a="actual_departure", b="scheduled_departure")

INBOUND_DELAY_PROPAGATION_SQL = f"""
SELECT CASE WHEN {_TURN} >= 15 AND {_TURN} < 60 THEN '15-59'
            WHEN {_TURN} >= 60 AND {_TURN} < 120 THEN '60-119'
            WHEN {_TURN} >= 120 AND {_TURN} < 240 THEN '120-239'
            WHEN {_TURN} >= 240 AND {_TURN} < 720 THEN '240-719'
            WHEN {_TURN} >= 720 THEN '720+' END AS turnaround_band,
       CASE WHEN {_INB} < 15 THEN 'under 15' WHEN {_INB} < 60 THEN '15-59' ELSE '60+' END AS inbound_band,
       count(*) AS departures, avg({_DEP}) AS mean_departure_delay,
       avg(CAST({_DEP} >= 15 AS DOUBLE)) AS late_share
FROM ({_LINKED_SQL}) l
WHERE scheduled_arrival IS NOT NULL AND actual_arrival IS NOT NULL AND actual_departure IS NOT NULL
GROUP BY ALL
"""

TURNAROUND_PROFILE_SQL = f"""
SELECT airline, count(*) AS departures, count(scheduled_arrival) AS linked,
       min({_TURN}) AS min_turnaround, quantile_cont({_TURN}, 0.5) AS median_turnaround,
       max({_TURN}) AS max_turnaround
FROM ({_LINKED_SQL}) l GROUP BY ALL
"""

_T = f"({_TRAINING_SQL})"


def _describe_sql() -> str:
    parts = []
    for c in prof.DESCRIBED_COLUMNS:
        v = f"CAST({c} AS DOUBLE)"
        parts.append(f"""
SELECT '{c}' AS "column", count({v}) AS count, avg({v}) AS mean,
       CASE WHEN count({v}) >= 2 THEN stddev_samp({v}) END AS std, min({v}) AS min,
       quantile_cont({v}, 0.25) AS p25, quantile_cont({v}, 0.5) AS p50, quantile_cont({v}, 0.75) AS p75,
       max({v}) AS max
FROM t""")
    return f"WITH t AS {_T}" + " UNION ALL ".join(parts)


DESCRIBE_FEATURES_SQL = _describe_sql()

_TRAINING_COLUMNS = ["hub", "flight_num", "scheduled_departure", "prev_arr_hour", "prev_arr_weekday",
                     "dep_hour", "dep_weekday", "scheduled_turnaround", "arrival_delay", "destination",
                     "iata", "fleet_size", "cargo", "route_flight_options", "route_airline_options", "delayed"]

NULL_PROFILE_SQL = f"WITH t AS {_T}" + " UNION ALL ".join(
    f"""
SELECT '{c}' AS "column", count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls,
       count({c}) AS non_nulls FROM t""" for c in _TRAINING_COLUMNS)

VALUE_COUNTS_SQL = f"WITH t AS {_T}" + " UNION ALL ".join(
    f"""
SELECT '{c}' AS "column", CAST({c} AS VARCHAR) AS value, count(*) AS n FROM t WHERE {c} IS NOT NULL
GROUP BY 1, 2""" for c in prof.DISCRETE_COLUMNS)


def _histogram_sql(bins: int = 50) -> str:
    parts = []
    for c in prof.CONTINUOUS_COLUMNS:
        parts.append(f"""
SELECT '{c}' AS "column", CAST({c} AS DOUBLE) AS value FROM t WHERE {c} IS NOT NULL""")
    return f"""
WITH t AS {_T},
long AS ({" UNION ALL ".join(parts)}),
ranges AS (SELECT "column", min(value) AS lo, max(value) AS hi, (max(value) - min(value)) / {float(bins)} AS w
           FROM long GROUP BY 1),
binned AS (
  SELECT l."column", CASE WHEN r.w > 0 THEN least(CAST(floor((l.value - r.lo) / r.w) AS INT) + 1, {bins})
                          ELSE 1 END AS bin, count(*) AS n
  FROM long l JOIN ranges r USING ("column") GROUP BY 1, 2
),
grid AS (SELECT "column", lo, w, CAST(b AS INT) AS bin FROM ranges, range(1, {bins + 1}) g(b))
SELECT g."column", g.bin, g.lo + (g.bin - 1) * g.w AS bin_lo, g.lo + g.bin * g.w AS bin_hi,
       coalesce(b.n, 0) AS n
FROM grid g LEFT JOIN binned b USING ("column", bin)
"""


FEATURE_HISTOGRAM_SQL = _histogram_sql()

TRIM_ARRIVAL_DELAY_SQL = f"""
WITH t AS {_T},
q AS (SELECT quantile_cont(arrival_delay, 0.01) AS lo, quantile_cont(arrival_delay, 0.99) AS hi
      FROM t WHERE arrival_delay IS NOT NULL)
SELECT hub, flight_num, scheduled_departure, arrival_delay, scheduled_turnaround, delayed
FROM t, q WHERE arrival_delay IS NULL OR arrival_delay BETWEEN q.lo AND q.hi
"""

INBOUND_LINK_COVERAGE_SQL = f"""
SELECT hub, CAST(scheduled_departure AS DATE) AS departure_date, count(*) AS departures,
       count(scheduled_arrival) AS linked,
       count(*) FILTER (WHERE scheduled_arrival IS NOT NULL AND actual_arrival IS NULL) AS inbound_unknown,
       count(scheduled_arrival) / count(*) AS linked_share
FROM ({_LINKED_SQL}) l GROUP BY ALL
"""

CARRIER_TURNAROUND_DELAY_SQL = f"""
SELECT airline, count(*) AS departures, avg({_INB}) AS mean_inbound_delay, avg({_DEP}) AS mean_departure_delay,
       avg({_INB} - {_DEP}) AS mean_absorbed, avg(CAST({_DEP} < {_INB} AS DOUBLE)) AS recovered_share
FROM ({_LINKED_SQL}) l
WHERE scheduled_arrival IS NOT NULL AND actual_arrival IS NOT NULL AND actual_departure IS NOT NULL
GROUP BY airline
"""

HUB_CAPACITY_PEAKS_SQL = f"""
WITH hourly AS (SELECT hub, flight_date, CAST(hour(scheduled) AS INT) AS hour, count(*) AS n
                FROM {_H} h GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY hub, flight_date ORDER BY n DESC, hour ASC) AS rk,
                  sum(n) OVER (PARTITION BY hub, flight_date) AS movements,
                  count(*) OVER (PARTITION BY hub, flight_date) AS active_hours
           FROM hourly)
SELECT hub, flight_date, movements, hour AS peak_hour, n AS peak_movements,
       n * active_hours / movements AS peak_ratio
FROM ranked WHERE rk = 1
"""

ROUTE_DELAY_TREND_SQL = f"""
WITH w AS (
  SELECT hub, CASE WHEN arrival THEN origin ELSE destination END AS remote, arrival,
         CAST(flight_date - CAST(isodow(flight_date) - 1 AS INTEGER) AS DATE) AS week, count(*) AS flights,
         avg(CAST({_DELAY} >= 15 AS DOUBLE)) AS late_share, avg({_DELAY}) AS mean_delay
  FROM {_H} h WHERE actual IS NOT NULL GROUP BY ALL
)
SELECT c.hub, c.remote, c.arrival, c.week, c.flights, c.late_share, c.mean_delay,
       c.late_share - p.late_share AS late_share_change, c.mean_delay - p.mean_delay AS mean_delay_change
FROM w c LEFT JOIN w p
  ON p.hub IS NOT DISTINCT FROM c.hub AND p.remote IS NOT DISTINCT FROM c.remote
 AND p.arrival IS NOT DISTINCT FROM c.arrival AND p.week + INTERVAL 7 DAY = c.week
"""
