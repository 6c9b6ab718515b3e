"""One score for a departure whose inbound flight is still on its way.

Such a departure is scored under several assumed inbound delays. How likely
each of them is follows from how late the carrier's arrivals were before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.legs import carrier_code
from tarmac.functions.timecols import minutes_between
from tarmac.operators.evaluation import DEPARTURE, distinct_log, stable_mean


def scored_scenarios(run: DataFrame) -> DataFrame:
    """Per departure of a run: its plain mean score and its ``scenarios``, sorted pairs of assumed delay and mean score.

    Only tentative rows with an assumed delay make scenarios; other departures have an empty list.
    """
    assumed = F.when(F.col("prediction_type") == "Tentative", F.col("arrival_delay"))
    exact = F.col("prediction_prob").cast("decimal(38,18)")
    by_delay = run.groupBy(*DEPARTURE, assumed.alias("delay")).agg(
        F.sum(exact).alias("total"), F.count(F.lit(1)).alias("rows"), stable_mean(F.col("prediction_prob")).alias("score"))
    return by_delay.groupBy(*DEPARTURE).agg(
        (F.sum("total") / F.sum("rows")).cast("double").alias("plain_score"),
        F.sort_array(F.collect_list(F.when(F.col("delay").isNotNull(), F.struct("delay", "score")))).alias("scenarios"))


def nearest(delay: F.Column, assumed: F.Column) -> F.Column:
    """The assumed delay closest to a real one, the smaller of two equally close."""
    return F.array_min(F.transform(assumed, lambda x: F.struct(F.abs(delay - x).alias("gap"), x.alias("assumed"))))["assumed"]


def weigh_inbound_scenarios(log: DataFrame, history: DataFrame) -> DataFrame:
    """One score for each departure of the latest run, its scenarios weighed by the carrier's past delays.

    Every earlier arrival counts for the scenario nearest its delay. Carriers
    without one use the arrivals of all carriers; with no arrivals at all, and
    for departures that aren't tentative, the score is the plain mean. Arrivals
    are first summed per carrier and delay, and weighed once for each carrier
    and set of scenarios instead of once for each departure.
    """
    run_date = log.agg(F.max("run_date")).first()[0]
    run = distinct_log(log.where(F.col("run_date") == F.lit(run_date).cast("date")))
    departures = scored_scenarios(run).withColumns({
        "code": carrier_code("flight_num"), "assumed": F.transform("scenarios", lambda s: s["delay"])})

    landed = history.where(F.col("arrival") & F.col("actual").isNotNull() & (F.col("flight_date") < F.lit(run_date).cast("date")))
    delays = (landed.groupBy(carrier_code("flight_num").alias("code"), minutes_between("actual", "scheduled").alias("delay"))
              .agg(F.count(F.lit(1)).alias("arrivals")).where(F.col("delay").isNotNull()))
    known = delays.where(F.col("code").isNotNull()).select(F.col("code").alias("past"), "delay", "arrivals")
    everyone = delays.groupBy("delay").agg(F.sum("arrivals").alias("arrivals")).select(F.lit(None).cast("string").alias("past"), "delay", "arrivals")
    carriers = known.select("past").distinct()
    sets = (departures.where(F.size("assumed") > 0).select("code", "assumed").distinct()
            .join(carriers, F.col("code") == F.col("past"), "left"))
    weights = (sets.join(known.unionByName(everyone).withColumnRenamed("past", "from"), F.col("past").eqNullSafe(F.col("from")))
               .groupBy("code", "assumed", nearest(F.col("delay"), F.col("assumed")).alias("scenario"))
               .agg(F.sum("arrivals").alias("arrivals"))
               .groupBy(F.col("code").alias("weighed_code"), F.col("assumed").alias("weighed"))
               .agg(F.map_from_entries(F.collect_list(F.struct("scenario", "arrivals"))).alias("arrivals"), F.sum("arrivals").alias("all")))

    share = lambda s: F.coalesce(F.try_element_at("arrivals", s["delay"]), F.lit(0)) / F.col("all")
    total = F.aggregate("scenarios", F.lit(0.0), lambda so_far, s: so_far + s["score"] * share(s))
    scores = F.transform("scenarios", lambda s: s["score"])
    # Rounding must not carry the sum out of the range of its parts.
    weighted = F.greatest(F.least(total, F.array_max(scores)), F.array_min(scores))
    return (departures.join(weights, F.col("code").eqNullSafe(F.col("weighed_code")) & (F.col("assumed") == F.col("weighed")), "left")
            .select(*DEPARTURE, (F.size("scenarios") > 0).alias("tentative"), "plain_score",
                    F.when(F.col("all").isNotNull(), weighted).otherwise(F.col("plain_score")).alias("weighted_score")))
