"""Keeping one current row per movement in an append-only history.

Batches of movements were appended and never merged: some twice with the
same load time, some reloaded days later with fresher actual times. A
movement is identified by every column except ``actual`` and ``loaded_at``
(nulls compare equal). One aggregation on that identity picks the current
row, with a map-side partial aggregate, so repeated loads are combined
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.sources.schemas import MOVEMENT_KEY
from tarmac.sources.sinks import write_partitions

HISTORY_COLUMNS = MOVEMENT_KEY[:3] + ["actual"] + MOVEMENT_KEY[3:] + ["loaded_at"]
ROUTE_OPTIONS = ["route_flight_options", "route_airline_options"]


def _newest_first(loaded_at: str = "loaded_at", actual: str = "actual") -> F.Column:
    """Ranking of competing rows of one movement: later load, then a known actual, then later actual."""
    return F.struct(F.col(loaded_at).alias("loaded_at"),
                    F.col(actual).isNotNull().alias("has_actual"),
                    F.col(actual).alias("actual"))


def clean_movement_history(movements: DataFrame) -> DataFrame:
    """One row per movement: the latest load wins, and within it a known, later actual.

    Adds ``n_loads``, the number of input rows of the movement (repeats included).
    """
    current = (movements
               .groupBy(*MOVEMENT_KEY)
               .agg(F.max(_newest_first()).alias("w"), F.count(F.lit(1)).alias("n_loads")))
    return current.select(*MOVEMENT_KEY[:3], F.col("w.actual").alias("actual"), *MOVEMENT_KEY[3:],
                          F.col("w.loaded_at").alias("loaded_at"), "n_loads")


def clean_history_with_route_options(movements: DataFrame) -> DataFrame:
    """``clean_movement_history`` with ``ROUTE_OPTIONS``, the choices on each departure's route and day.

    These are the distinct flight numbers and airlines among the departures of
    one hub, day and destination. Rows are moved once, by these three columns,
    which serves both the cleaning and the counting. Arrivals have none.
    """
    route = ["hub", "flight_date", "destination"]
    current = clean_movement_history(movements.repartition(*route))
    counted = ~F.col("arrival") & F.col("hub").isNotNull() & F.col("flight_date").isNotNull()
    options = lambda column: F.when(counted, F.size(F.collect_set(F.when(~F.col("arrival"), F.col(column))).over(
        Window.partitionBy(*route))).cast("long"))
    return current.withColumns(dict(zip(ROUTE_OPTIONS, [options("flight_num"), options("airline")])))


def write_clean_history(history: DataFrame, path: str) -> None:
    """Store the cleaned history partitioned by ``flight_date``, replacing only those days."""
    write_partitions(history, path, ["flight_date"])


def upsert_movement_history(history: DataFrame, feed_flights: DataFrame) -> DataFrame:
    """Merge ingested feed flights into the cleaned history; newer information wins.

    ``feed_flights`` carries ``loaded_at`` (the fetch time of its winning
    response). For a movement present in both, the later ``loaded_at`` wins
    and a tie goes to the feed row; ``source`` names the winner's origin.
    Applying the merge to its own output with the same feed gives the same
    rows, because a feed row never loses to itself.
    """
    hist = history.select(*HISTORY_COLUMNS, F.lit(0).alias("_feed"),
                          F.coalesce(F.col("source") if "source" in history.columns else F.lit("history"),
                                     F.lit("history")).alias("source"))
    feed = feed_flights.select(*HISTORY_COLUMNS, F.lit(1).alias("_feed"), F.lit("feed").alias("source"))
    both = hist.unionByName(feed)
    rank = F.struct(F.col("loaded_at").alias("loaded_at"), F.col("_feed").alias("feed"),
                    F.col("actual").isNotNull().alias("has_actual"), F.col("actual").alias("actual"),
                    F.col("source").alias("source"))
    merged = both.groupBy(*MOVEMENT_KEY).agg(F.max(rank).alias("w"))
    return merged.select(*MOVEMENT_KEY[:3], F.col("w.actual").alias("actual"), *MOVEMENT_KEY[3:],
                         F.col("w.loaded_at").alias("loaded_at"), F.col("w.source").alias("source"))


_KEY_SQL = ", ".join(MOVEMENT_KEY)

# Reference SQL (DuckDB): the literal rule, one winner per movement identity.
CLEAN_MOVEMENT_HISTORY_SQL = f"""
SELECT {_KEY_SQL}, w.actual AS actual, w.loaded_at AS loaded_at, n_loads
FROM (
  SELECT {_KEY_SQL},
         arg_max({{'actual': actual, 'loaded_at': loaded_at}},
                 {{'l': loaded_at, 'k': actual IS NOT NULL, 'a': actual}}) AS w,
         count(*) AS n_loads
  FROM movements
  GROUP BY ALL
) g
"""

UPSERT_MOVEMENT_HISTORY_SQL_TEMPLATE = """
WITH hist AS ({history}),
feed AS ({feed}),
both_rows AS (
  SELECT {key}, actual, loaded_at, 0 AS is_feed, 'history' AS source FROM hist
  UNION ALL
  SELECT {key}, actual, loaded_at, 1 AS is_feed, 'feed' AS source FROM feed
)
SELECT {key}, w.actual AS actual, w.loaded_at AS loaded_at, w.source AS source
FROM (
  SELECT {key},
         arg_max({{'actual': actual, 'loaded_at': loaded_at, 'source': source}},
                 {{'l': loaded_at, 'f': is_feed, 'k': actual IS NOT NULL, 'a': actual}}) AS w
  FROM both_rows GROUP BY ALL
) g
"""
