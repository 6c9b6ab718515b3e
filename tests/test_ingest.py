"""Round trips and reruns: JSON responses, repeated ingests, merges and prediction writes."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from tarmac.operators.evaluation import write_prediction_batch
from tarmac.session import work_path
from tarmac.sources import feed
from tarmac.sources.schemas import FLIGHT_COLUMNS, FORECAST_LOG
from tarmac.sources.tables import read_feed_pages, read_forecast_log


def _rows(df):
    return sorted((tuple(r) for r in df.select(*FLIGHT_COLUMNS).collect()),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def test_json_responses_ingest_like_parquet(spark, small_dir):
    pages = read_feed_pages(spark, small_dir)
    path = work_path(spark, f"feed-json-{uuid.uuid4().hex[:8]}")
    pages.write.json(path)
    from_json = feed.ingest_feed_responses(feed.read_feed_json(spark, path))
    assert _rows(from_json) == _rows(feed.ingest_feed_responses(pages))


def test_result_does_not_depend_on_partitions(spark, small_dir):
    pages = read_feed_pages(spark, small_dir)
    spread = pages.repartition(9, F.col("fetch_id"))
    assert _rows(feed.ingest_feed_responses(spread)) == _rows(feed.ingest_feed_responses(pages))


def test_prediction_batch_written_twice_changes_nothing(spark, small_dir):
    out = work_path(spark, f"predictions-{uuid.uuid4().hex[:8]}")
    log = read_forecast_log(spark, small_dir)
    write_prediction_batch(log, out)
    first = spark.read.schema(FORECAST_LOG).parquet(out).count()
    write_prediction_batch(log, out)
    assert spark.read.schema(FORECAST_LOG).parquet(out).count() == first == log.distinct().join(
        log.groupBy("run_date").agg(F.max("prediction_date").alias("prediction_date")),
        ["run_date", "prediction_date"], "left_semi").count()
