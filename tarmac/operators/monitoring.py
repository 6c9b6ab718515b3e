"""How far logged scores can be trusted: comparing model versions, calibrating scores and watching their errors."""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce

import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tarmac.operators.evaluation import (
    DEPARTURE,
    cumulative_from_top,
    departure_outcomes,
    distinct_log,
    score_counts,
    stable_mean,
)

# Smaller differences and standard errors are rounding.
TINY = 1e-12


@F.pandas_udf(DoubleType())
def two_sided_p(z: pd.Series) -> pd.Series:
    """Chance of a standard normal value at least as far from 0."""
    return z.map(lambda x: math.erfc(abs(x) / math.sqrt(2)), na_action="ignore")


def version_scores(log: DataFrame) -> DataFrame:
    """Mean score of every departure by model version and run."""
    return distinct_log(log).groupBy("model_version", *DEPARTURE, "run_date").agg(stable_mean(F.col("prediction_prob")).alias("score"))


def compare_model_versions(log: DataFrame, history: DataFrame) -> DataFrame:
    """Whether a newer model version ranks the same departures better than an older one.

    Compares each pair of versions on the departures that both scored and whose
    outcome is known, with the older one's latest score and the newer one's
    earliest. The test is DeLong's for correlated ROC areas: a late departure
    contributes the share of on-time ones that it outscores, an on-time one the
    share of late ones above it, and the spread of both models' differences in
    these shares gives the standard error.
    """
    runs = version_scores(log).groupBy("model_version", *DEPARTURE).agg(
        F.max_by("score", "run_date").alias("latest"), F.min_by("score", "run_date").alias("earliest"))
    older = runs.select(*DEPARTURE, F.col("model_version").alias("version_a"), F.col("latest").alias("a"))
    newer = runs.select(*DEPARTURE, F.col("model_version").alias("version_b"), F.col("earliest").alias("b"))
    pair = ["version_a", "version_b"]
    both = older.join(newer, DEPARTURE).where("version_a < version_b").join(departure_outcomes(history), DEPARTURE)
    sides = both.select(*pair, *DEPARTURE, "late", F.explode(F.create_map(F.lit("a"), "a", F.lit("b"), "b")).alias("side", "score"))
    counts = cumulative_from_top(score_counts(sides, [*pair, "side"]), [*pair, "side"], "score", ["pos", "neg"])
    totals = both.groupBy(*pair).agg(F.count_if(F.col("late") == 1).alias("p"), F.count_if(F.col("late") == 0).alias("n"))
    share = F.when(F.col("late") == 1, (F.col("n") - F.col("cum_neg") + F.col("neg") / 2) / F.col("n")).otherwise(
        (F.col("cum_pos") - F.col("pos") / 2) / F.col("p"))
    shares = (sides.join(counts, [*pair, "side", "score"]).join(totals.where("p > 0 AND n > 0"), pair)
              .groupBy(*pair, *DEPARTURE, "late").agg(*[F.max(F.when(F.col("side") == side, share)).alias(side) for side in ("a", "b")]))
    late, gap = F.col("late") == 1, F.col("b") - F.col("a")
    areas = shares.groupBy(*pair).agg(
        F.avg(F.when(late, F.col("a"))).alias("auc_a"), F.avg(F.when(late, F.col("b"))).alias("auc_b"),
        F.var_samp(F.when(late, gap)).alias("late_spread"), F.var_samp(F.when(~late, gap)).alias("other_spread"))
    rounded = lambda x: F.when(F.abs(x) < TINY, 0.0).otherwise(x)
    tested = totals.join(areas, pair, "left").select(
        *pair, (F.col("p") + F.col("n")).alias("departures"), F.col("p").alias("late"), "auc_a", "auc_b",
        rounded(F.col("auc_b") - F.col("auc_a")).alias("difference"),
        F.when((F.col("p") > 1) & (F.col("n") > 1), rounded(F.sqrt(F.col("late_spread") / F.col("p") + F.col("other_spread") / F.col("n")))).alias("std_error"))
    return tested.withColumn("p_value", two_sided_p(F.when(F.col("std_error") > 0, F.col("difference") / F.col("std_error"))))


def calibrate_forecast(log: DataFrame, history: DataFrame) -> DataFrame:
    """The latest run's scores as chances of leaving late, learned from how earlier scores turned out.

    The chances of a model version rise with its scores and fit the known
    outcomes of departures before that run as closely as such a function can;
    between two learned scores they lie on a straight line. A version without
    known outcomes gets none.
    """
    last_run = Window.partitionBy(*DEPARTURE)
    cases = (version_scores(log).withColumn("last", F.max("run_date").over(last_run)).where("run_date = last").drop("last"))
    final = log.agg(F.max("run_date")).first()[0]
    learned = (cases.where(F.to_date("scheduled_departure") < F.lit(final).cast("date")).join(departure_outcomes(history), DEPARTURE)
               .select("model_version", "score", F.col("late").cast("double").alias("late")).cache())
    latest = cases.where(F.col("run_date") == F.lit(final).cast("date")).select(*DEPARTURE, "model_version", "score")
    versions = {row[0] for row in learned.select("model_version").distinct().collect()}
    chances = [latest.where(~F.col("model_version").isin(*versions)).withColumn("chance", F.lit(None).cast("double"))]
    for version in sorted(versions):
        own = F.col("model_version") == version
        curve = IsotonicRegression(featuresCol="score", labelCol="late", predictionCol="chance").fit(learned.where(own))
        chances.append(curve.transform(latest.where(own)))
    learned.unpersist()
    return reduce(DataFrame.unionByName, chances)


def prediction_shift_alarms(outcomes: DataFrame, as_of: dt.date, baseline_days: int = 7, slack: float = 0.5, limit: float = 5.0) -> DataFrame:
    """Days on which a hub's forecasts have missed by more than they used to for long enough.

    The squared errors of a hub's first ``baseline_days`` days tell what is
    usual. After them, each day adds its distance from the usual error, in
    standard deviations and less ``slack``, to a running sum that never falls
    below 0. A sum over ``limit`` raises an alarm and starts again.
    """
    error = (F.col("score") - F.col("late")) ** 2
    day = F.to_date("scheduled_departure")
    daily = (outcomes.where(day < F.lit(as_of)).groupBy("hub", day.alias("day"))
             .agg(F.count("*").alias("departures"), stable_mean(error).alias("mean_error")))
    number = F.row_number().over(Window.partitionBy("hub").orderBy("day"))
    hubs = daily.withColumn("number", number).groupBy("hub").agg(
        F.avg(F.when(F.col("number") <= baseline_days, F.col("mean_error"))).alias("usual"),
        F.stddev_samp(F.when(F.col("number") <= baseline_days, F.col("mean_error"))).alias("spread"),
        F.array_sort(F.collect_list(F.when(F.col("number") > baseline_days, F.struct("day", "departures", "mean_error")))).alias("days"))
    start = F.expr("struct(CAST(0 AS DOUBLE) AS drift, false AS alarm, "
                   "CAST(array() AS array<struct<day: date, departures: bigint, mean_error: double, drift: double, alarm: boolean>>) AS days)")

    def next_day(so_far, today):
        before = F.when(so_far["alarm"], 0.0).otherwise(so_far["drift"])
        drift = F.when(F.col("spread") >= TINY, F.greatest(F.lit(0.0), before + (today["mean_error"] - F.col("usual")) / F.col("spread") - slack))
        row = F.struct(today["day"].alias("day"), today["departures"].alias("departures"), today["mean_error"].alias("mean_error"),
                       drift.alias("drift"), (drift > limit).alias("alarm"))
        return F.struct(drift.alias("drift"), (drift > limit).alias("alarm"), F.concat(so_far["days"], F.array(row)).alias("days"))

    return hubs.select("hub", F.inline(F.aggregate("days", start, next_day)["days"]))
