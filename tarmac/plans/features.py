"""Jobs over linked departures: inbound flights, route options, fleet sizes, training table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import features as feat
from tarmac.operators.history import CLEAN_MOVEMENT_HISTORY_SQL as _HISTORY_SQL
from tarmac.operators.linking import previous_flight_sql as _previous_flight_sql
from tarmac.operators.linking import previous_flight as link_previous_flight
from tarmac.plans.common import cleaned_history, stored_feed_flights, stored_history, training_table
from tarmac.session import work_path
from tarmac.sources.feed import INGESTED_FLIGHTS_SQL as _FLIGHTS_SQL
from tarmac.sources.tables import read_carriers

AS_OF = dt.date(2025, 5, 11)

LINK_OUTPUT = ["hub", "flight_num", "airline", "destination", "cargo", "scheduled_departure",
               "actual_departure", "arrival_flight_num", "scheduled_arrival", "actual_arrival"]
SCENARIO_OUTPUT = ["hub", "flight_num", "airline", "destination", "cargo", "scheduled_departure",
                   "arrival_flight_num", "scheduled_arrival", "actual_arrival", "arrival_delay",
                   "prediction_type"]


def previous_flight(spark: SparkSession, data_dir: str, lo: float = 15, hi: float = 10800) -> DataFrame:
    """Every departure of the cleaned history with the inbound flight that feeds it."""
    return link_previous_flight(stored_history(spark, data_dir), lo=lo, hi=hi).select(*LINK_OUTPUT)


def route_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct flight numbers and airlines per hub, departure day and destination."""
    return feat.route_options(cleaned_history(spark, data_dir))


def fleet_size_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet size of every movement by its flight-number prefix, one carrier record per code."""
    return feat.fleet_size_lookup(cleaned_history(spark, data_dir), read_carriers(spark, data_dir))


def carrier_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airline and prefix pairs that match no carrier code, or more than one."""
    return feat.carrier_code_audit(cleaned_history(spark, data_dir), read_carriers(spark, data_dir))


def build_training_table(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the labelled departure table, store it for the training job and return the stored table."""
    path = out_path or work_path(spark, "training_table", scope=data_dir)
    training_table(spark, data_dir).write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def inbound_scenarios(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Upcoming feed departures with their inbound flight, unknown delays expanded into scenarios."""
    return feat.inbound_scenarios(stored_feed_flights(spark, data_dir), as_of).select(*SCENARIO_OUTPUT)


# Reference SQL (DuckDB) for the jobs above, over the tables registered under their names.

_LINKED_SQL = _previous_flight_sql(_HISTORY_SQL)
PREVIOUS_FLIGHT_SQL = f"SELECT {', '.join(LINK_OUTPUT)} FROM ({_LINKED_SQL}) l"
ROUTE_OPTIONS_SQL = feat.route_options_sql(_HISTORY_SQL)
FLEET_SIZE_LOOKUP_SQL = feat.fleet_size_lookup_sql(_HISTORY_SQL)
CARRIER_CODE_AUDIT_SQL = feat.carrier_code_audit_sql(_HISTORY_SQL)
BUILD_TRAINING_TABLE_SQL = feat.build_training_table_sql(_HISTORY_SQL, _LINKED_SQL)


def _upcoming_flights_sql(as_of: dt.date, days_ahead: int = 7, days_back: int = 7) -> str:
    return f"""
SELECT * FROM ({_FLIGHTS_SQL}) f
WHERE (NOT arrival AND flight_date BETWEEN DATE '{as_of}' + 1 AND DATE '{as_of}' + {days_ahead})
   OR (arrival AND flight_date BETWEEN DATE '{as_of}' - {days_back} AND DATE '{as_of}' + {days_ahead})
"""


INBOUND_SCENARIOS_SQL = feat.inbound_scenarios_sql(_previous_flight_sql(_upcoming_flights_sql(AS_OF)))
