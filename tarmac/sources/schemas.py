"""Declared schemas of every table the library reads or writes.

Nothing is inferred: a scan with the wrong layout fails instead of silently
producing nulls.
"""

from __future__ import annotations

from pyspark.sql import types as T

FLIGHT_LEG = T.StructType([
    T.StructField("no", T.StringType()),
    T.StructField("airline", T.StringType()),
])

FEED_RECORD = T.StructType([
    T.StructField("time", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("flight", T.ArrayType(FLIGHT_LEG)),
    T.StructField("origin", T.ArrayType(T.StringType())),
    T.StructField("destination", T.ArrayType(T.StringType())),
])

FEED_RESPONSE = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("arrival", T.BooleanType()),
    T.StructField("cargo", T.BooleanType()),
    T.StructField("list", T.ArrayType(FEED_RECORD)),
])

FEED_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("hub", T.StringType()),
    T.StructField("request_date", T.StringType()),
    T.StructField("arrival_param", T.StringType()),
    T.StructField("cargo_param", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.ArrayType(FEED_RESPONSE)),
])

MOVEMENTS = T.StructType([
    T.StructField("hub", T.StringType()),
    T.StructField("flight_date", T.DateType()),
    T.StructField("scheduled", T.TimestampNTZType()),
    T.StructField("actual", T.TimestampNTZType()),
    T.StructField("flight_num", T.StringType()),
    T.StructField("airline", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("arrival", T.BooleanType()),
    T.StructField("cargo", T.BooleanType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

CARRIERS = T.StructType([
    T.StructField("icao", T.StringType()),
    T.StructField("iata", T.StringType()),
    T.StructField("airline_name", T.StringType()),
    T.StructField("aircrafts", T.IntegerType()),
])

FORECAST_LOG = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("hub", T.StringType()),
    T.StructField("flight_num", T.StringType()),
    T.StructField("scheduled_departure", T.TimestampNTZType()),
    T.StructField("arrival_flight_num", T.StringType()),
    T.StructField("scheduled_arrival", T.TimestampNTZType()),
    T.StructField("actual_arrival", T.TimestampNTZType()),
    T.StructField("arrival_delay", T.DoubleType()),
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("iata", T.StringType()),
    T.StructField("cargo", T.IntegerType()),
    T.StructField("prediction_type", T.StringType()),
    T.StructField("prediction_prob", T.DoubleType()),
    T.StructField("prediction", T.IntegerType()),
    T.StructField("prediction_date", T.TimestampNTZType()),
    T.StructField("model_threshold", T.DoubleType()),
    T.StructField("model_version", T.StringType()),
])

EDA_EXTRACT = T.StructType([
    T.StructField("scheduled_date", T.StringType()),
    T.StructField("arrival", T.StringType()),
    T.StructField("cargo", T.StringType()),
    T.StructField("delayed_minutes", T.StringType()),
    T.StructField("flight_num", T.StringType()),
])

# The stored flights table (partition columns last, as read back from storage).
FLIGHTS = T.StructType([
    T.StructField("hub", T.StringType()),
    T.StructField("scheduled", T.TimestampNTZType()),
    T.StructField("actual", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("flight_num", T.StringType()),
    T.StructField("airline", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("flight_date", T.DateType()),
    T.StructField("arrival", T.BooleanType()),
    T.StructField("cargo", T.BooleanType()),
])

# The stored current movement history (partitioned by flight_date).
CURRENT_HISTORY = T.StructType([
    T.StructField("hub", T.StringType()),
    T.StructField("scheduled", T.TimestampNTZType()),
    T.StructField("actual", T.TimestampNTZType()),
    T.StructField("flight_num", T.StringType()),
    T.StructField("airline", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("arrival", T.BooleanType()),
    T.StructField("cargo", T.BooleanType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("flight_date", T.DateType()),
])

TABLES = {
    "feed_pages": FEED_PAGES,
    "movements": MOVEMENTS,
    "carriers": CARRIERS,
    "forecast_log": FORECAST_LOG,
    "eda_extract": EDA_EXTRACT,
}

# Columns that identify one movement in the history; nulls compare equal.
MOVEMENT_KEY = ["hub", "flight_date", "scheduled", "flight_num", "airline",
                "origin", "destination", "arrival", "cargo"]

# Columns of the typed flights table produced by feed ingestion.
FLIGHT_COLUMNS = ["hub", "flight_date", "scheduled", "actual", "status", "flight_num",
                  "airline", "origin", "destination", "arrival", "cargo"]
