"""What has changed: services on a route, the feed against the loaded history, and feature distributions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from tarmac.operators.profile import CONTINUOUS_COLUMNS
from tarmac.sources.schemas import MOVEMENT_KEY

MOVEMENT_GROUP = ["hub", "flight_date", "arrival", "cargo"]
DISCRETE_FEATURES = [c for c in NUMERIC_FEATURES + CATEGORICAL_FEATURES if c not in CONTINUOUS_COLUMNS]


def carrier_route_changes(history: DataFrame, days: int = 28) -> DataFrame:
    """Every carrier and destination of a hub with its departures lately and before.

    The recent period is the ``days`` days up to the hub's latest movement;
    the previous one is as long and ends the day before it starts.
    """
    latest = history.groupBy("hub").agg(F.max("flight_date").alias("latest"))
    served = history.where(~F.col("arrival") & F.col("airline").isNotNull() & F.col("destination").isNotNull())
    daily = served.groupBy("hub", "airline", "destination", "flight_date").agg(F.count(F.lit(1)).alias("n"))
    age = F.datediff("latest", "flight_date")
    services = daily.join(latest, "hub").groupBy("hub", "airline", "destination").agg(
        F.min("flight_date").alias("first_date"), F.max("flight_date").alias("last_date"),
        F.sum(F.when(age < days, F.col("n")).otherwise(0)).alias("recent"),
        F.sum(F.when((age >= days) & (age < 2 * days), F.col("n")).otherwise(0)).alias("previous"),
        F.max(age).alias("_first_age"))
    change = F.when(F.col("recent") == 0, "left").when(F.col("_first_age") < days, "joined").otherwise("kept")
    return services.withColumn("change", change).drop("_first_age")


def reconcile_history(history: DataFrame, flights: DataFrame) -> DataFrame:
    """Movements that only the history or only the feed has, and those whose actual times differ.

    Compares the days that both tables span. Both are put into one grouping
    by movement, where nulls are equal and repeated feed rows fall together,
    instead of a null-safe full join.
    """
    spans = [table.agg(F.min("flight_date").alias("first"), F.max("flight_date").alias("last")).first()
             for table in (history, flights)]
    # With an empty table on either side no days are shared.
    first = max(span["first"] for span in spans) if all(span["first"] for span in spans) else None
    last = min(span["last"] for span in spans) if all(span["last"] for span in spans) else None
    shared = F.col("flight_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    nothing = F.lit(None).cast("timestamp_ntz")
    loaded = history.where(shared).select(*MOVEMENT_KEY, F.lit(True).alias("loaded"), F.col("actual").alias("loaded_actual"),
                                          nothing.alias("fed_actual"))
    fed = flights.where(shared).select(*MOVEMENT_KEY, F.lit(False).alias("loaded"), nothing.alias("loaded_actual"),
                                       F.col("actual").alias("fed_actual"))
    movements = loaded.unionByName(fed).groupBy(*MOVEMENT_KEY).agg(
        F.bool_or("loaded").alias("in_history"), F.bool_or(~F.col("loaded")).alias("in_feed"),
        F.max("loaded_actual").alias("loaded_actual"), F.max("fed_actual").alias("fed_actual"))
    both = F.col("in_history") & F.col("in_feed")
    return movements.groupBy(*MOVEMENT_GROUP).agg(
        F.count_if(both).alias("in_both"), F.count_if(~F.col("in_feed")).alias("only_history"),
        F.count_if(~F.col("in_history")).alias("only_feed"),
        F.count_if(both & ~F.col("loaded_actual").eqNullSafe(F.col("fed_actual"))).alias("actual_differs"))


def feature_value_counts(training: DataFrame, baseline_end: dt.date) -> DataFrame:
    """Rows per ``week`` (null for the baseline), ``feature`` and value.

    Continuous features have their value in ``number``, the others in ``label``.
    """
    departure = F.to_date("scheduled_departure")
    week = F.when(departure > F.lit(baseline_end), F.date_trunc("week", "scheduled_departure").cast("date"))
    values = [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("string").alias("label"), F.col(c).cast("double").alias("number"))
              for c in CONTINUOUS_COLUMNS]
    values += [F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("label"), F.lit(None).cast("double").alias("number"))
               for c in DISCRETE_FEATURES]
    return (training.select(week.alias("week"), F.explode(F.array(*values)).alias("v"))
                    .groupBy("week", "v.feature", "v.label", "v.number").agg(F.count(F.lit(1)).alias("n")))


def population_stability(counts: DataFrame) -> DataFrame:
    """Population stability index of every feature and week against the baseline.

    ``counts`` comes from ``feature_value_counts`` and is read several times,
    so it should be stored. Continuous values are grouped by the baseline's
    tenths. Half a row is added to every group, so none has an empty share.
    """
    known = counts.where("week IS NULL AND number IS NOT NULL")
    upto = Window.partitionBy("feature").orderBy("number")
    ranked = known.select("feature", "number", F.sum("n").over(upto).alias("upto"),
                          F.sum("n").over(Window.partitionBy("feature")).alias("total"))
    cuts = ranked.groupBy("feature").agg(F.array(*[
        F.min(F.when(10 * F.col("upto") >= k * F.col("total"), F.col("number"))) for k in range(1, 10)]).alias("cuts"))
    exceeded = F.coalesce(F.size(F.filter("cuts", lambda cut: F.col("number") > cut)), F.lit(0))
    label = F.when(F.col("number").isNotNull(), F.greatest(exceeded, F.lit(0)).cast("string")).otherwise(F.col("label"))
    # One row of cut points for each continuous feature.
    groups = (counts.join(F.broadcast(cuts), "feature", "left")
                    .groupBy("week", "feature", label.alias("label")).agg(F.sum("n").alias("n")))
    later = groups.where("week IS NOT NULL").select("week", "feature", "label", F.lit(0).alias("before"), F.col("n").alias("now"))
    before = (groups.where("week IS NULL").drop("week").join(later.select("week", "feature").distinct(), "feature")
                    .select("week", "feature", "label", F.col("n").alias("before"), F.lit(0).alias("now")))
    paired = later.unionByName(before).groupBy("week", "feature", "label").agg(
        F.sum("before").alias("before"), F.sum("now").alias("now"))
    period = Window.partitionBy("week", "feature")
    smoothed = lambda c: (F.col(c) + 0.5) / (F.sum(c).over(period) + F.count(F.lit(1)).over(period) / 2)
    shares = paired.select("week", "feature", "now", smoothed("before").alias("p"), smoothed("now").alias("q"))
    return shares.groupBy("week", "feature").agg(
        F.sum("now").alias("rows"), F.sum((F.col("q") - F.col("p")) * F.log(F.col("q") / F.col("p"))).alias("psi"))
