"""Building blocks shared by the table-level jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.features import build_training_table
from tarmac.operators.history import clean_history_with_route_options, clean_movement_history, upsert_movement_history
from tarmac.session import prepare_session, work_path
from tarmac.sources.feed import ingest_feed_responses, ingest_with_load_time
from tarmac.sources.tables import read_carriers, read_feed_pages, read_movements


def cleaned_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movement history reduced to one current row per movement."""
    prepare_session(spark)
    return clean_movement_history(read_movements(spark, data_dir))


def feed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights ingested from the landed feed responses."""
    prepare_session(spark)
    return ingest_feed_responses(read_feed_pages(spark, data_dir))


def materialize(spark: SparkSession, df: DataFrame, name: str, data_dir: str) -> DataFrame:
    """Write ``df`` once to a fresh work table in the shared folder and return a scan of it.

    Used where a job reads the same derived table several times (the as-of
    join reads the history for arrivals, departures and its fallback): the
    derivation then runs once instead of once per branch, and the written
    table cuts the lineage, so a lost executor costs a re-read.
    """
    path = work_path(spark, name, fresh=True, scope=data_dir)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned history, written once for jobs that read it several times."""
    return materialize(spark, cleaned_history(spark, data_dir), "clean_history_input", data_dir)


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled departure table, computed without storing it."""
    prepare_session(spark)
    history = clean_history_with_route_options(read_movements(spark, data_dir)).drop("loaded_at", "n_loads")
    stored = materialize(spark, history, "training_history_input", data_dir)
    return build_training_table(stored, read_carriers(spark, data_dir))


def stored_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled departure table, written once for jobs that read it several times."""
    return materialize(spark, training_table(spark, data_dir), "training_input", data_dir)


def stored_feed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingested feed flights, written once for jobs that read them several times."""
    return materialize(spark, feed_flights(spark, data_dir), "feed_flights_input", data_dir)


def current_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned history with the feed merged in, newer information winning."""
    feed = ingest_with_load_time(read_feed_pages(spark, data_dir)).drop("status")
    return upsert_movement_history(cleaned_history(spark, data_dir), feed)


def non_null(col: str) -> F.Column:
    return F.col(col).isNotNull()
