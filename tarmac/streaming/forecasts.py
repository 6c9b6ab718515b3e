"""Prediction runs read as a stream, joined to departure outcomes as they become known.

Each micro-batch of log rows is folded into a state table that keeps, per
departure, the distinct rows of its latest run only (partitioned by the
departure day). Folding the same rows twice changes nothing, so restarts
and replays are harmless; the checkpoint records which files were read.
The final predictions are aggregated from that state and joined to the
current outcomes when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tarmac.operators.evaluation import DEPARTURE, forecast_outcomes
from tarmac.sources.schemas import FORECAST_LOG
from tarmac.sources.sinks import finish_pending, replace_partitions
from tarmac.streaming.feed import _exists, _read_or_empty, within_range

STATE = T.StructType([f for f in FORECAST_LOG.fields] + [T.StructField("departure_day", T.DateType())])


def _state_path(base: str) -> str:
    return f"{base.rstrip('/')}/latest_runs"


def apply_forecast_batch(batch: DataFrame, batch_id: int, base: str) -> None:
    """Fold a batch of log rows into the latest-run state of the departure days it touches."""
    spark = batch.sparkSession
    path = _state_path(base)
    pending = f"{path}_pending/batch={batch_id}"
    if finish_pending(spark, pending, {path: ["departure_day"]}):
        return  # a restart: the batch had been worked out from the state before it
    rows = batch.select(*[f.name for f in FORECAST_LOG.fields],
                        F.to_date("scheduled_departure").alias("departure_day")).persist()
    if rows.isEmpty():
        rows.unpersist()
        return
    days = rows.select("departure_day").distinct()
    state = (within_range(_read_or_empty(spark, path, STATE), days, "departure_day")
             .join(days, "departure_day", "left_semi"))
    both = state.unionByName(rows.select(*state.columns)).distinct()
    latest = Window.partitionBy(*DEPARTURE)
    kept = (both.withColumn("_latest", F.max("run_date").over(latest))
                .where(F.col("run_date") == F.col("_latest")).drop("_latest"))
    replace_partitions(spark, pending, {path: (kept, ["departure_day"])})
    rows.unpersist()


def start_forecast_outcomes(spark: SparkSession, landing: str, base: str,
                            available_now: bool = True) -> StreamingQuery:
    """Start the stream over landed log files; state and checkpoint live under ``base``."""
    stream = spark.readStream.schema(FORECAST_LOG).option("maxFilesPerTrigger", 1000).parquet(landing)
    writer = (stream.writeStream
              .foreachBatch(lambda df, batch_id: apply_forecast_batch(df, batch_id, base))
              .option("checkpointLocation", f"{base.rstrip('/')}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_forecast_outcomes(spark: SparkSession, base: str, history: DataFrame) -> DataFrame:
    """Final prediction per departure from the streamed state, paired with its current outcome."""
    state = _read_or_empty(spark, _state_path(base), STATE).drop("departure_day")
    return forecast_outcomes(state, history)


def has_state(spark: SparkSession, base: str) -> bool:
    return _exists(spark, _state_path(base))
