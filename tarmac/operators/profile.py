"""Traffic, punctuality and feature profiles.

Every profile is one or two grouped aggregations with map-side partial
aggregation, so the shuffle carries one partial row per group and task,
never the movements themselves. Exact quantiles use Spark's ``percentile``,
whose buffer holds one counter per distinct value: delays and turnarounds
are whole minutes, so that buffer stays small however many rows a group has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.timecols import minutes_between, week_start, weekday_monday_first

LATE_MINUTES = 15.0

# Default probabilities of the delay quantile table.
DELAY_PROBABILITIES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]

# Turnaround bands (minutes, lower bound inclusive) and inbound delay bands.
TURNAROUND_BANDS = [(15, "15-59"), (60, "60-119"), (120, "120-239"), (240, "240-719"), (720, "720+")]
INBOUND_BANDS = [(15, "under 15"), (60, "15-59"), (None, "60+")]


def delay_minutes(actual: str = "actual", scheduled: str = "scheduled") -> Column:
    return minutes_between(actual, scheduled)


def daily_counts(history: DataFrame) -> DataFrame:
    """Movements, cargo movements and movements without an actual time per hub, day and direction."""
    return (history.groupBy("hub", "flight_date", "arrival")
                   .agg(F.count(F.lit(1)).alias("flights"),
                        F.count_if(F.col("cargo")).alias("cargo_flights"),
                        F.count_if(F.col("actual").isNull()).alias("cancelled_or_unknown")))


def latest_order() -> list[Column]:
    """Newest first, then the descriptive columns ascending with nulls last: a total order."""
    return [F.col("scheduled").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in
        ["hub", "arrival", "cargo", "flight_num", "airline", "origin", "destination"]]


MOVEMENT_OUTPUT = ["hub", "scheduled", "actual", "flight_num", "airline", "origin", "destination",
                   "arrival", "cargo"]


def latest_flights(history: DataFrame, n: int = 10000) -> DataFrame:
    """The ``n`` most recent movements, ranked 1 for the latest.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by a
    merge of at most ``n`` rows per task, so no full sort or shuffle of the
    history happens; the rank is then numbered over those ``n`` rows only.
    """
    top = history.select(*MOVEMENT_OUTPUT).orderBy(*latest_order()).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*latest_order())).alias("rank"), *MOVEMENT_OUTPUT)


def sample_flights(history: DataFrame, n: int = 5, seed: int = 7) -> DataFrame:
    """``min(n, rows)`` distinct movements drawn with equal chance, repeatable for a seed.

    Each movement gets a 64-bit hash of the seed and its identifying columns;
    the ``n`` smallest hashes win (a bottom-n sample), ties broken by the
    columns themselves. The draw depends only on the rows, never on how they
    are partitioned, and plans as a per-partition top-n.
    """
    key_cols = ["hub", "scheduled", "flight_num", "airline", "origin", "destination", "arrival", "cargo"]
    draw = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    order = [draw.asc()] + [F.col(c).asc_nulls_last() for c in key_cols + ["actual"]]
    return history.select(*MOVEMENT_OUTPUT).orderBy(*order).limit(n)


def quantile_bounds(history: DataFrame, probabilities: list[float] | None = None) -> DataFrame:
    """Exact delay quantiles (linear interpolation) per hub and direction."""
    ps = DELAY_PROBABILITIES if probabilities is None else list(probabilities)
    q = (history.where(F.col("actual").isNotNull())
                .groupBy("hub", "arrival")
                .agg(F.percentile(delay_minutes(), F.array(*[F.lit(float(p)) for p in ps])).alias("qs")))
    return q.select("hub", "arrival",
                    F.inline(F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]).alias("p"),
                                          F.col("qs").alias("delay"))))


def approx_delay_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 delay quantiles per hub, day and direction.

    ``percentile_approx`` keeps a bounded summary per group (relative rank
    error ``1 / accuracy``), merged across tasks, and returns observed values.
    """
    q = (history.where(F.col("actual").isNotNull())
                .groupBy("hub", "flight_date", "arrival")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.percentile_approx(delay_minutes(), [0.5, 0.9, 0.99], accuracy).alias("qs")))
    return q.select("hub", "flight_date", "arrival", "n",
                    F.col("qs")[0].alias("p50"), F.col("qs")[1].alias("p90"), F.col("qs")[2].alias("p99"))


def approx_flight_cardinality(movements: DataFrame, lg_registers: int = 14, exact_below: int = 200) -> DataFrame:
    """Approximate distinct flight numbers and airlines per hub and week.

    A HyperLogLog sketch per group gives the estimates in one pass without
    shuffling values. It grows with what it has seen, so a task that meets many
    hubs and weeks stays small. For each of the two
    columns, the groups with a small estimate are recounted exactly, so small
    counts are exact while large ones stay approximate.
    """
    weekly = movements.select("hub", week_start("flight_date").alias("week"), F.col("flight_num").alias("flights"),
                              F.col("airline").alias("airlines"))
    counted = ["flights", "airlines"]
    est = weekly.groupBy("hub", "week").agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_registers)).alias(c) for c in counted])
    out = est
    for c in counted:
        small = est.where(F.col(c) < exact_below).select("hub", "week")
        exact = (weekly.join(small, ["hub", "week"], "left_semi")
                       .groupBy("hub", "week").agg(F.count_distinct(c).alias(f"{c}_exact")))
        out = out.join(exact, ["hub", "week"], "left")
    return out.select("hub", "week", *[F.coalesce(f"{c}_exact", c).cast("long").alias(c) for c in counted])


def carrier_punctuality(history: DataFrame) -> DataFrame:
    """Weekly movements, known outcomes, on-time share and mean delay per carrier and direction."""
    d = delay_minutes()
    return (history.groupBy("airline", week_start("flight_date").alias("week"), "arrival")
                   .agg(F.count(F.lit(1)).alias("movements"),
                        F.count("actual").alias("known"),
                        F.avg(F.when(F.col("actual").isNotNull(), (d < LATE_MINUTES).cast("double")))
                         .alias("on_time_share"),
                        F.avg(d).alias("mean_delay")))


def daily_punctuality_rolling(history: DataFrame) -> DataFrame:
    """Daily late counts per hub and direction with a seven-calendar-day rolling late share.

    One aggregation reduces the history to a row per hub and day holding both
    directions. Each day is then repeated, with zero counts, up to the hub's
    next day with movements, so every hub has all days from its first to its
    last and the rolling sums run over one row per day.
    """
    def counts(arrival: bool) -> Column:
        rows = F.col("arrival") == arrival
        return F.struct(F.lit(arrival).alias("arrival"), F.count_if(rows).alias("movements"),
                        F.count_if(rows & F.col("actual").isNotNull()).alias("known"),
                        F.count_if(rows & (delay_minutes() >= LATE_MINUTES)).alias("late"))

    daily = (history.where(F.col("hub").isNotNull() & F.col("flight_date").isNotNull())
                    .groupBy("hub", "flight_date").agg(F.array(counts(True), counts(False)).alias("directions")))
    following = F.lead("flight_date").over(Window.partitionBy("hub").orderBy("flight_date"))
    gaps = F.coalesce(F.datediff(following, "flight_date") - 1, F.lit(0))
    days = (daily.withColumn("gaps", gaps)
                 .select("hub", "flight_date", "directions", F.explode(F.sequence(F.lit(0), "gaps")).alias("after"))
                 .select("hub", F.date_add("flight_date", F.col("after")).alias("flight_date"), "after",
                         F.inline("directions")))
    full = days.select("hub", "arrival", "flight_date",
                       *[F.when(F.col("after") == 0, F.col(c)).otherwise(0).cast("long").alias(c)
                         for c in ["movements", "known", "late"]])
    day_no = F.datediff("flight_date", F.lit("1970-01-01").cast("date"))
    week = Window.partitionBy("hub", "arrival").orderBy(day_no).rangeBetween(-6, 0)
    known7 = F.sum("known").over(week)
    return full.select("*", F.when(known7 > 0, F.sum("late").over(week) / known7).alias("late_share_7d"))


def remote_airport() -> Column:
    return F.when(F.col("arrival"), F.col("origin")).otherwise(F.col("destination"))


def route_punctuality(history: DataFrame) -> DataFrame:
    """Median and 90th percentile delay and late share per hub, remote airport and direction."""
    d = delay_minutes()
    q = (history.where(F.col("actual").isNotNull())
                .groupBy("hub", remote_airport().alias("remote"), "arrival")
                .agg(F.count(F.lit(1)).alias("flights"),
                     F.percentile(d, F.array(F.lit(0.5), F.lit(0.9))).alias("qs"),
                     F.avg((d >= LATE_MINUTES).cast("double")).alias("late_share")))
    return q.select("hub", "remote", "arrival", "flights", F.col("qs")[0].alias("median_delay"),
                    F.col("qs")[1].alias("p90_delay"), "late_share")


def delay_heatmap(history: DataFrame) -> DataFrame:
    """Late share and mean delay by weekday (Monday 1) and scheduled hour, per direction and cargo flag."""
    d = delay_minutes()
    return (history.where(F.col("actual").isNotNull())
                   .groupBy("arrival", "cargo", weekday_monday_first("scheduled").alias("weekday"),
                            F.hour("scheduled").alias("hour"))
                   .agg(F.count(F.lit(1)).alias("flights"),
                        F.avg(d).alias("mean_delay"),
                        F.avg((d >= LATE_MINUTES).cast("double")).alias("late_share")))


def _band(value: Column, bands: list[tuple[float | None, str]]) -> Column:
    out = None
    for upper, label in bands:
        cond = value < F.lit(float(upper)) if upper is not None else F.lit(True)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def inbound_delay_propagation(linked: DataFrame) -> DataFrame:
    """Departure lateness by scheduled turnaround band and inbound delay band."""
    turn = minutes_between("scheduled_departure", "scheduled_arrival")
    inbound = minutes_between("actual_arrival", "scheduled_arrival")
    dep_delay = minutes_between("actual_departure", "scheduled_departure")
    turn_band = None
    for i, (lower, label) in enumerate(TURNAROUND_BANDS):
        upper = TURNAROUND_BANDS[i + 1][0] if i + 1 < len(TURNAROUND_BANDS) else None
        cond = turn >= F.lit(float(lower))
        if upper is not None:
            cond = cond & (turn < F.lit(float(upper)))
        turn_band = F.when(cond, F.lit(label)) if turn_band is None else turn_band.when(cond, F.lit(label))
    rows = linked.where(F.col("scheduled_arrival").isNotNull() & F.col("actual_arrival").isNotNull()
                        & F.col("actual_departure").isNotNull())
    return (rows.groupBy(turn_band.alias("turnaround_band"), _band(inbound, INBOUND_BANDS).alias("inbound_band"))
                .agg(F.count(F.lit(1)).alias("departures"),
                     F.avg(dep_delay).alias("mean_departure_delay"),
                     F.avg((dep_delay >= LATE_MINUTES).cast("double")).alias("late_share")))


def turnaround_profile(linked: DataFrame) -> DataFrame:
    """Linked share and scheduled turnaround quantiles per departing carrier."""
    turn = minutes_between("scheduled_departure", "scheduled_arrival")
    return (linked.groupBy("airline")
                  .agg(F.count(F.lit(1)).alias("departures"),
                       F.count("scheduled_arrival").alias("linked"),
                       F.min(turn).alias("min_turnaround"),
                       F.percentile(turn, F.lit(0.5)).alias("median_turnaround"),
                       F.max(turn).alias("max_turnaround")))


# Training-table profiles.

DESCRIBED_COLUMNS = ["prev_arr_hour", "prev_arr_weekday", "dep_hour", "dep_weekday", "scheduled_turnaround",
                     "arrival_delay", "fleet_size", "cargo", "route_flight_options", "route_airline_options",
                     "delayed"]
DISCRETE_COLUMNS = ["prev_arr_hour", "prev_arr_weekday", "dep_hour", "dep_weekday", "iata", "destination",
                    "cargo", "delayed"]
CONTINUOUS_COLUMNS = ["scheduled_turnaround", "arrival_delay", "fleet_size", "route_flight_options",
                      "route_airline_options"]


def _long_form(df: DataFrame, columns: list[str], cast: str) -> DataFrame:
    """One row per input row and column: ``column``, ``value`` (a narrow unpivot)."""
    return df.select(*[F.col(c).cast(cast).alias(c) for c in columns]).unpivot(
        [], columns, "column", "value")


def describe_features(training: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each numeric training column."""
    long = _long_form(training, DESCRIBED_COLUMNS, "double")
    stats = (long.groupBy("column")
                 .agg(F.count("value").alias("count"),
                      F.avg("value").alias("mean"),
                      F.stddev_samp("value").alias("std"),
                      F.min("value").alias("min"),
                      F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("qs"),
                      F.max("value").alias("max")))
    return stats.select("column", "count", "mean",
                        F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
                        F.col("qs")[0].alias("p25"), F.col("qs")[1].alias("p50"), F.col("qs")[2].alias("p75"),
                        "max")


def null_profile(training: DataFrame) -> DataFrame:
    """Rows, nulls and non-nulls of every training column, in one pass."""
    cols = training.columns
    counts = training.agg(F.count(F.lit(1)).alias("_rows"),
                          *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = counts.unpivot(["_rows"], cols, "column", "nulls")
    return long.select("column", F.col("_rows").alias("rows"), "nulls",
                       (F.col("_rows") - F.col("nulls")).alias("non_nulls"))


def value_counts(training: DataFrame) -> DataFrame:
    """Frequency of every non-null value of the discrete training columns, values as text."""
    long = _long_form(training, DISCRETE_COLUMNS, "string")
    return long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def feature_histogram(training: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width histograms of the continuous training columns, empty bins included.

    Ranges come from one aggregation; values are binned against them with a
    join on the column name (a handful of range rows) and counted per bin;
    the bin grid itself is generated from the ranges with ``sequence``.
    """
    long = _long_form(training, CONTINUOUS_COLUMNS, "double").where(F.col("value").isNotNull())
    ranges = long.groupBy("column").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    ranged = ranges.select("column", "lo", "hi", width.alias("w"))
    raw_bin = F.floor((F.col("value") - F.col("lo")) / F.col("w")).cast("int") + F.lit(1)
    binned = (long.join(F.broadcast(ranged), "column")
                  .select("column", F.when(F.col("w") > 0, F.least(raw_bin, F.lit(bins))).otherwise(F.lit(1))
                          .alias("bin"))
                  .groupBy("column", "bin").agg(F.count(F.lit(1)).alias("n")))
    grid = ranged.select("column", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(binned, ["column", "bin"], "left")
                .select("column", "bin",
                        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_lo"),
                        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_hi"),
                        F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def trim_arrival_delay(training: DataFrame, low: float = 0.01, high: float = 0.99) -> DataFrame:
    """Keep rows whose inbound delay lies within its 1st and 99th percentiles, and every null.

    The two bounds are one global aggregate used as scalar subqueries, so
    the table is scanned twice and never shuffled or joined.
    """
    bounds = training.agg(F.percentile("arrival_delay", F.array(F.lit(low), F.lit(high))).alias("q"))
    q_lo = bounds.select(F.col("q")[0]).scalar()
    q_hi = bounds.select(F.col("q")[1]).scalar()
    keep = F.col("arrival_delay").isNull() | F.col("arrival_delay").between(q_lo, q_hi)
    return training.where(keep)


def inbound_link_coverage(linked: DataFrame) -> DataFrame:
    """Per hub and departure day: departures, how many found an inbound flight, and how many still wait on it."""
    return (linked.groupBy("hub", F.to_date("scheduled_departure").alias("departure_date"))
                  .agg(F.count(F.lit(1)).alias("departures"),
                       F.count("scheduled_arrival").alias("linked"),
                       F.count_if(F.col("scheduled_arrival").isNotNull() & F.col("actual_arrival").isNull())
                        .alias("inbound_unknown"))
                  .withColumn("linked_share", F.col("linked") / F.col("departures")))


def carrier_turnaround_delay(linked: DataFrame) -> DataFrame:
    """Per departing carrier, how much inbound delay its turnarounds absorb.

    Over departures whose inbound flight and both actual times are known:
    mean inbound delay, mean departure delay, their mean difference (minutes
    absorbed on the ground) and the share of departures that left less late
    than their inbound flight arrived.
    """
    inbound = minutes_between("actual_arrival", "scheduled_arrival")
    dep = minutes_between("actual_departure", "scheduled_departure")
    rows = linked.where(F.col("scheduled_arrival").isNotNull() & F.col("actual_arrival").isNotNull()
                        & F.col("actual_departure").isNotNull())
    return (rows.groupBy("airline")
                .agg(F.count(F.lit(1)).alias("departures"),
                     F.avg(inbound).alias("mean_inbound_delay"),
                     F.avg(dep).alias("mean_departure_delay"),
                     F.avg(inbound - dep).alias("mean_absorbed"),
                     F.avg((dep < inbound).cast("double")).alias("recovered_share")))


def hub_capacity_peaks(history: DataFrame) -> DataFrame:
    """Per hub and day: movements, the busiest scheduled hour (earliest on ties), its movements
    and how many times the mean of the day's active hours it carries."""
    hourly = (history.groupBy("hub", "flight_date", F.hour("scheduled").alias("hour"))
                     .agg(F.count(F.lit(1)).alias("n")))
    daily = (hourly.groupBy("hub", "flight_date")
                   .agg(F.sum("n").alias("movements"), F.count(F.lit(1)).alias("active_hours"),
                        F.max(F.struct(F.col("n"), (-F.col("hour")).alias("neg_hour"))).alias("peak")))
    return daily.select("hub", "flight_date", F.col("movements").cast("long").alias("movements"),
                        (-F.col("peak.neg_hour")).alias("peak_hour"),
                        F.col("peak.n").alias("peak_movements"),
                        (F.col("peak.n") * F.col("active_hours") / F.col("movements")).alias("peak_ratio"))


def route_delay_trend(history: DataFrame) -> DataFrame:
    """Weekly late share and mean delay per hub, remote airport and direction, with the change
    from the previous calendar week (null when that week had no known movements on the route).

    Weeks are aggregated first; the previous week is attached with an
    equi-join of that small weekly table on (route, week - 7 days).
    """
    d = delay_minutes()
    route = ["hub", "remote", "arrival"]
    weekly = (history.where(F.col("actual").isNotNull())
                     .groupBy("hub", remote_airport().alias("remote"), "arrival",
                              week_start("flight_date").alias("week"))
                     .agg(F.count(F.lit(1)).alias("flights"),
                          F.avg((d >= LATE_MINUTES).cast("double")).alias("late_share"),
                          F.avg(d).alias("mean_delay")))
    prev = weekly.select(*[F.col(c).alias(f"_p_{c}") for c in route], F.date_add("week", 7).alias("_p_week"),
                         F.col("late_share").alias("_prev_share"), F.col("mean_delay").alias("_prev_delay"))
    keys = [F.col(c).eqNullSafe(F.col(f"_p_{c}")) for c in route + ["week"]]
    joined = weekly.join(prev, keys, "left")
    return joined.select(*route, "week", "flights", "late_share", "mean_delay",
                         (F.col("late_share") - F.col("_prev_share")).alias("late_share_change"),
                         (F.col("mean_delay") - F.col("_prev_delay")).alias("mean_delay_change"))
