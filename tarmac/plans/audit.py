"""Jobs that tell what has changed in the data: routes, feed against history, model features."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import audit
from tarmac.operators.history import CLEAN_MOVEMENT_HISTORY_SQL as _HISTORY_SQL
from tarmac.operators.profile import CONTINUOUS_COLUMNS
from tarmac.plans.common import materialize, stored_feed_flights, stored_history
from tarmac.plans.features import BUILD_TRAINING_TABLE_SQL as _TRAINING_SQL
from tarmac.plans.features import training_table
from tarmac.sources.feed import INGESTED_FLIGHTS_SQL as _FLIGHTS_SQL
from tarmac.sources.schemas import MOVEMENT_KEY

BASELINE_END = dt.date(2025, 4, 6)


def carrier_route_changes(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Which carriers left, joined or kept each route of a hub, and how often they flew it lately and before."""
    return audit.carrier_route_changes(stored_history(spark, data_dir), days)


def reconcile_feed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hub, day, direction and cargo flag, where the loaded history and the feed disagree."""
    return audit.reconcile_history(stored_history(spark, data_dir), stored_feed_flights(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str, baseline_end: dt.date = BASELINE_END) -> DataFrame:
    """How far each model feature has moved per week from its distribution up to ``baseline_end``."""
    counts = audit.feature_value_counts(training_table(spark, data_dir), baseline_end)
    return audit.population_stability(materialize(spark, counts, "feature_value_counts", data_dir))


# Reference SQL (DuckDB) for the jobs above, over the tables registered under their names.

CARRIER_ROUTE_CHANGES_SQL = f"""
WITH h AS ({_HISTORY_SQL}),
last_day AS (SELECT hub, max(flight_date) AS latest FROM h GROUP BY hub)
SELECT hub, airline, destination, min(flight_date) AS first_date, max(flight_date) AS last_date,
       count(*) FILTER (WHERE flight_date > latest - 28) AS recent,
       count(*) FILTER (WHERE flight_date > latest - 56 AND flight_date <= latest - 28) AS previous,
       CASE WHEN max(flight_date) <= any_value(latest) - 28 THEN 'left'
            WHEN min(flight_date) > any_value(latest) - 28 THEN 'joined' ELSE 'kept' END AS change
FROM h JOIN last_day USING (hub)
WHERE NOT arrival AND airline IS NOT NULL AND destination IS NOT NULL
GROUP BY hub, airline, destination
"""

_SAME = " AND ".join(f"h.{c} IS NOT DISTINCT FROM f.{c}" for c in MOVEMENT_KEY)
_EITHER = ", ".join(f"CASE WHEN h.here THEN h.{c} ELSE f.{c} END AS {c}" for c in audit.MOVEMENT_GROUP)

RECONCILE_FEED_HISTORY_SQL = f"""
WITH all_h AS ({_HISTORY_SQL}),
all_f AS ({_FLIGHTS_SQL}),
span AS (SELECT greatest((SELECT min(flight_date) FROM all_h), (SELECT min(flight_date) FROM all_f)) AS first_day,
                least((SELECT max(flight_date) FROM all_h), (SELECT max(flight_date) FROM all_f)) AS last_day),
h AS (SELECT all_h.*, true AS here FROM all_h, span WHERE flight_date BETWEEN first_day AND last_day),
f AS (SELECT {", ".join(MOVEMENT_KEY)}, max(actual) AS actual, true AS here
      FROM all_f, span WHERE flight_date BETWEEN first_day AND last_day GROUP BY ALL),
m AS (SELECT {_EITHER}, h.here AS in_h, f.here AS in_f, h.actual AS actual_h, f.actual AS actual_f
      FROM h FULL JOIN f ON {_SAME})
SELECT hub, flight_date, arrival, cargo, count(*) FILTER (WHERE in_h AND in_f) AS in_both,
       count(*) FILTER (WHERE in_f IS NULL) AS only_history, count(*) FILTER (WHERE in_h IS NULL) AS only_feed,
       count(*) FILTER (WHERE in_h AND in_f AND actual_h IS DISTINCT FROM actual_f) AS actual_differs
FROM m GROUP BY ALL
"""


def _feature_drift_sql() -> str:
    parts = [f"SELECT week, '{c}' AS feature, CAST({c} AS VARCHAR) AS label FROM t" for c in audit.DISCRETE_FEATURES]
    for c in CONTINUOUS_COLUMNS:
        above = " + ".join(f"""CAST({c} > (
  SELECT min({c}) FROM (SELECT {c}, count(*) OVER (ORDER BY {c}) AS upto, count(*) OVER () AS total
                        FROM t WHERE week IS NULL AND {c} IS NOT NULL) b WHERE 10 * upto >= {k} * total) AS INT)"""
                           for k in range(1, 10))
        parts.append(f"SELECT week, '{c}' AS feature, CASE WHEN {c} IS NOT NULL THEN CAST(coalesce({above}, 0) AS VARCHAR) END AS label FROM t")
    return f"""
WITH t AS MATERIALIZED (
  SELECT *, CASE WHEN CAST(scheduled_departure AS DATE) > DATE '{BASELINE_END}'
                 THEN CAST(date_trunc('week', scheduled_departure) AS DATE) END AS week
  FROM ({_TRAINING_SQL}) x),
g AS MATERIALIZED (SELECT week, feature, label, count(*) AS n FROM ({" UNION ALL ".join(parts)}) u GROUP BY ALL),
weeks AS (SELECT DISTINCT week, feature FROM g WHERE week IS NOT NULL),
labels AS (SELECT w.week, w.feature, g.label FROM weeks w JOIN g ON g.feature = w.feature AND (g.week IS NULL OR g.week = w.week)
           GROUP BY ALL),
p AS (SELECT l.week, l.feature, coalesce(b.n, 0) AS before, coalesce(a.n, 0) AS now
      FROM labels l
      LEFT JOIN g b ON b.week IS NULL AND b.feature = l.feature AND b.label IS NOT DISTINCT FROM l.label
      LEFT JOIN g a ON a.week = l.week AND a.feature = l.feature AND a.label IS NOT DISTINCT FROM l.label),
s AS (SELECT week, feature, now, (before + 0.5) / (sum(before) OVER v + count(*) OVER v / 2) AS bs,
             (now + 0.5) / (sum(now) OVER v + count(*) OVER v / 2) AS ws
      FROM p WINDOW v AS (PARTITION BY week, feature))
SELECT week, feature, sum(now) AS rows, sum((ws - bs) * ln(ws / bs)) AS psi FROM s GROUP BY ALL
"""


FEATURE_DRIFT_SQL = _feature_drift_sql()
