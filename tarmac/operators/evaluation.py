"""Prediction history and how well it matched what happened.

The prediction log holds one row per departure and scenario of every daily
run. Summaries are two-level aggregations (per departure, then per run),
outcomes come from the current movement history, and the score curves use
a bucketed running sum so no step ever orders the whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.timecols import minutes_between
from tarmac.sources.sinks import write_partitions

DEPARTURE = ["hub", "flight_num", "scheduled_departure"]
LATE_MINUTES = 15.0
CURVE_BUCKETS = 256


def distinct_log(log: DataFrame) -> DataFrame:
    """The prediction log with exact repeated rows counted once."""
    return log.distinct()


# ----------------------------------------------------------------- history

def latest_batches(log: DataFrame) -> DataFrame:
    """Per run day, the distinct rows of its latest batch (the greatest ``prediction_date``)."""
    latest = log.groupBy("run_date").agg(F.max("prediction_date").alias("prediction_date"))
    rows = log.join(latest, ["run_date", "prediction_date"], "left_semi")
    return rows.distinct().select(*log.columns)


def write_prediction_batch(batch: DataFrame, path: str) -> None:
    """Store a scored batch in the prediction history, replacing only its run days.

    The history is partitioned by ``run_date``; writing a batch overwrites
    just the partitions of the run days it holds, so re-running a day
    replaces that day and writing the same batch again changes nothing.
    Each distinct row is kept once.
    """
    write_partitions(latest_batches(batch), path, ["run_date"])


# ---------------------------------------------------------------- summaries

def stable_mean(values: Column) -> Column:
    """Mean of doubles summed exactly as decimals, so the result never depends on partitioning."""
    return F.avg(values.cast("decimal(38,18)")).cast("double")


def _per_departure(log: DataFrame, extra: list[str] | None = None) -> DataFrame:
    keys = ["run_date", *DEPARTURE] + (extra or [])
    return (log.groupBy(*keys)
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.sum("prediction").alias("late_rows"),
                    F.avg("prediction").alias("mean_prediction"),
                    stable_mean(F.col("prediction_prob")).alias("score"),
                    F.max(F.col("prediction_type") == "Tentative").alias("tentative"),
                    F.max("model_version").alias("model_version")))


def prediction_totals(log: DataFrame) -> DataFrame:
    """Rows, late rows, departures, tentative departures and late departures per run and hub."""
    deps = _per_departure(distinct_log(log))
    return (deps.groupBy("run_date", "hub")
                .agg(F.sum("rows").cast("long").alias("rows"),
                     F.sum("late_rows").cast("long").alias("predicted_late"),
                     F.count(F.lit(1)).alias("departures"),
                     F.count_if(F.col("tentative")).alias("tentative_departures"),
                     F.count_if(F.col("mean_prediction") >= 0.5).alias("late_departures")))


def late_by_carrier(log: DataFrame, run_date=None) -> DataFrame:
    """Predicted-late rows per carrier code and cargo flag for one run, with totals, ranked.

    ``run_date`` defaults to the latest run, found with a scalar subquery.
    The per-carrier table has one row per carrier code, so ranking it with
    an unpartitioned window orders a few hundred rows.
    """
    day = (F.lit(run_date).cast("date") if run_date is not None
           else log.agg(F.max("run_date")).scalar())
    rows = distinct_log(log.where(F.col("run_date") == day))
    rolled = (rows.rollup("iata")
                  .agg(F.sum(F.when(F.col("cargo") == 0, F.col("prediction")).otherwise(0)).cast("long")
                        .alias("passenger"),
                       F.sum(F.when(F.col("cargo") == 1, F.col("prediction")).otherwise(0)).cast("long")
                        .alias("cargo"),
                       F.grouping("iata").alias("_all")))
    named = rolled.select(F.when(F.col("_all") == 1, F.lit("All")).otherwise(F.col("iata")).alias("iata"),
                          "passenger", "cargo", (F.col("passenger") + F.col("cargo")).alias("total"))
    order = Window.orderBy(F.col("total").desc(), F.col("iata").asc())
    return named.select("*", F.row_number().over(order).alias("rank"))


def scenario_sensitivity(log: DataFrame) -> DataFrame:
    """How each tentative departure's score moves across the assumed inbound delays.

    ``monotone`` compares each scenario row with the one before it in
    (assumed delay, score) order, using a window over the departure's rows
    (sorted, so a large group spills instead of being held as an array).
    """
    rows = distinct_log(log).where(F.col("prediction_type") == "Tentative")
    key = ["run_date", *DEPARTURE]
    order = Window.partitionBy(*key).orderBy(F.col("arrival_delay").asc_nulls_first(), "prediction_prob")
    stepped = rows.withColumn("_prev", F.lag("prediction_prob").over(order))
    return (stepped.groupBy(*key)
                   .agg(F.count_distinct("arrival_delay").alias("scenarios"),
                        F.min("prediction_prob").alias("prob_min"),
                        F.max("prediction_prob").alias("prob_max"),
                        F.avg(F.when(F.col("arrival_delay") == 0, F.col("prediction_prob"))).alias("prob_at_0"),
                        F.avg(F.when(F.col("arrival_delay") == 180, F.col("prediction_prob"))).alias("prob_at_180"),
                        F.bool_and(F.col("_prev").isNull() | (F.col("prediction_prob") >= F.col("_prev")))
                         .alias("monotone")))


# ----------------------------------------------------------------- outcomes

def departure_outcomes(history: DataFrame) -> DataFrame:
    """The late-departure outcome of every departure with exactly one history row and an actual time."""
    deps = (history.where(~F.col("arrival"))
                   .groupBy("hub", "flight_num", F.col("scheduled").alias("scheduled_departure"))
                   .agg(F.count(F.lit(1)).alias("_rows"), F.max("actual").alias("_actual")))
    late = (minutes_between("_actual", "scheduled_departure") >= LATE_MINUTES).cast("int")
    return (deps.where((F.col("_rows") == 1) & F.col("_actual").isNotNull())
                .select(*DEPARTURE, late.alias("late")))


def final_predictions(log: DataFrame, before_departure_day: bool = False) -> DataFrame:
    """Each departure's latest run: mean score, predicted flag (mean prediction >= 0.5) and model.

    With ``before_departure_day`` only runs made before the departure's
    day count, as a monitor of what was known in advance would need.
    """
    rows = distinct_log(log)
    if before_departure_day:
        rows = rows.where(F.col("run_date") < F.to_date("scheduled_departure"))
    deps = _per_departure(rows)
    best = (deps.groupBy(*DEPARTURE)
                .agg(F.max(F.struct("run_date", "score", "mean_prediction", "model_version")).alias("w")))
    return best.select(*DEPARTURE, F.col("w.run_date").alias("run_date"), F.col("w.score").alias("score"),
                       (F.col("w.mean_prediction") >= 0.5).cast("int").alias("predicted"),
                       F.col("w.model_version").alias("model_version"))


def forecast_outcomes(log: DataFrame, history: DataFrame, keep_model: bool = False) -> DataFrame:
    """Each logged departure's final prediction paired with its actual late-departure outcome."""
    out = final_predictions(log).join(departure_outcomes(history), DEPARTURE)
    cols = [*DEPARTURE, "run_date", "score", "predicted", "late"]
    return out.select(*cols, "model_version") if keep_model else out.select(*cols)


# ------------------------------------------------------------ score curves

def with_edges_passed(rows: DataFrame, score: str, count: int, name: str) -> DataFrame:
    """Add ``name``: how many of the ``count`` ascending numbers in ``_edges`` are at most ``score``.

    A binary search, one column for each halving: comparing every edge would
    take most of the time of a curve over many rows.
    """
    rows, step = rows.withColumn(name, F.lit(0)), 1 << count.bit_length() >> 1
    while step:
        passed = F.get("_edges", F.col(name) + (step - 1)) <= F.col(score)
        rows, step = rows.withColumn(name, F.col(name) + F.when(passed, step).otherwise(0)), step // 2
    return rows


def cumulative_from_top(scored: DataFrame, keys: list[str], score: str, counts: list[str],
                        buckets: int = CURVE_BUCKETS) -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over rows with a score at least this row's, per ``keys``.

    ``scored`` has one row per key and distinct score. Approximate quantiles
    cut the scores of each key into ``buckets`` ranges of similar row counts,
    however closely they cluster; each bucket's running sum is a window over
    that bucket only, and the totals of the higher buckets (a table of at most
    ``buckets`` rows per key) are added as an offset. No task ever holds more
    than one bucket.
    """
    k = keys or ["_k"]
    edges = F.percentile_approx(score, [i / buckets for i in range(1, buckets)], 100 * buckets).alias("_edges")
    if keys:
        base = scored.join(F.broadcast(scored.groupBy(*keys).agg(edges)), keys)
    else:
        base = scored.withColumn("_k", F.lit(0)).withColumn("_edges", scored.agg(edges).scalar())
    above = buckets - 1 - F.col("_passed")
    tagged = with_edges_passed(base, score, buckets - 1, "_passed").withColumn(
        "_b", F.when(F.col(score).isNull(), buckets).otherwise(above)).drop("_edges", "_passed")
    per_bucket = tagged.groupBy(*k, "_b").agg(*[F.sum(c).alias(f"_t_{c}") for c in counts])
    higher = Window.partitionBy(*k).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*k, "_b", *[F.coalesce(F.sum(f"_t_{c}").over(higher), F.lit(0)).alias(f"_o_{c}")
                                            for c in counts])
    inside = (Window.partitionBy(*k, "_b").orderBy(F.col(score).desc())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = tagged.join(offsets, [*k, "_b"])
    out = joined.select(*scored.columns, *[(F.sum(c).over(inside) + F.col(f"_o_{c}")).alias(f"cum_{c}")
                                           for c in counts])
    return out


def score_counts(outcomes: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Late and on-time rows per key and distinct score."""
    return (outcomes.groupBy(*(keys or []), "score")
                    .agg(F.count_if(F.col("late") == 1).alias("pos"), F.count_if(F.col("late") == 0).alias("neg")))


def roc_curve(outcomes: DataFrame) -> DataFrame:
    """True and false positive rates at every distinct score, predicting late when score >= it."""
    cum = cumulative_from_top(score_counts(outcomes), [], "score", ["pos", "neg"])
    totals = outcomes.agg(F.count_if(F.col("late") == 1).alias("P"), F.count_if(F.col("late") == 0).alias("N"))
    p, n = totals.select("P").scalar(), totals.select("N").scalar()
    return cum.select(F.col("score").alias("threshold"),
                      F.when((p > 0) & (n > 0), F.col("cum_neg") / n).alias("fpr"),
                      F.when((p > 0) & (n > 0), F.col("cum_pos") / p).alias("tpr"))


def roc_auc(outcomes: DataFrame, group: str = "model_version") -> DataFrame:
    """Area under the ROC curve overall (``'all'``) and per ``group``.

    AUC is the chance that a late row outscores an on-time row, ties
    counting half: per distinct score, its late rows times the on-time rows
    scored below it plus half of those tied with it.
    """
    both = outcomes.select(F.col(group).alias("_g"), "score", "late").unionByName(
        outcomes.select(F.lit("all").alias("_g"), "score", "late"))
    return _auc_by_group(both)


def overall_auc(outcomes: DataFrame) -> DataFrame:
    """The ``'all'`` row of :func:`roc_auc` alone; no row without outcomes."""
    return _auc_by_group(outcomes.select(F.lit("all").alias("_g"), "score", "late"))


def auc_by(outcomes: DataFrame, group: str) -> DataFrame:
    """Area under the ROC curve per ``group``, without the overall one."""
    return _auc_by_group(outcomes.select(F.col(group).alias("_g"), "score", "late")).withColumnRenamed("model_version", group)


def _auc_by_group(both: DataFrame) -> DataFrame:
    cum = cumulative_from_top(score_counts(both, ["_g"]), ["_g"], "score", ["pos", "neg"])
    totals = both.groupBy("_g").agg(F.count_if(F.col("late") == 1).alias("positives"),
                                    F.count_if(F.col("late") == 0).alias("negatives"))
    area = (cum.groupBy("_g")
               .agg(F.sum(F.col("pos") * (F.col("neg") * 0.5 + F.col("cum_neg") * -1.0)).alias("_s"),
                    F.sum("pos").alias("_p")))
    joined = totals.join(area, "_g", "left")
    n, p = F.col("negatives").cast("double"), F.col("positives").cast("double")
    # pos * (N - cum_neg + neg / 2) summed = P*N + sum(pos * (neg / 2 - cum_neg))
    auc = F.when((p > 0) & (n > 0), (p * n + F.col("_s")) / (p * n))
    return joined.select(F.col("_g").alias("model_version"), "positives", "negatives", auc.alias("auc"))


def pr_curve(outcomes: DataFrame) -> DataFrame:
    """Precision and recall at every distinct score threshold."""
    cum = cumulative_from_top(score_counts(outcomes), [], "score", ["pos", "neg"])
    p = outcomes.where(F.col("late") == 1).agg(F.count(F.lit(1))).scalar()
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    return cum.select(F.col("score").alias("threshold"), tp.alias("tp"), fp.alias("fp"),
                      (tp / (tp + fp)).alias("precision"), F.when(p > 0, tp / p).alias("recall"))


def f_beta(precision: Column, recall: Column, beta: float = 1.0) -> Column:
    """F-beta of precision and recall; 0 when undefined."""
    b2 = float(beta) ** 2
    den = b2 * precision + recall
    return F.coalesce(F.when(den > 0, (1 + b2) * precision * recall / den), F.lit(0.0))


def best_threshold(curve: DataFrame, beta: float = 1.0) -> DataFrame:
    """The threshold with the highest F-beta, the lowest threshold on ties (a top-1, not a sort)."""
    scored = curve.select("threshold", "precision", "recall", f_beta(F.col("precision"), F.col("recall"), beta)
                          .alias("f"))
    return scored.orderBy(F.col("f").desc(), F.col("threshold").asc()).limit(1)


def best_thresholds(outcomes: DataFrame, group: str) -> DataFrame:
    """The ``threshold`` of each ``group`` with its highest F1, ``f``; the lowest threshold on ties."""
    cum = cumulative_from_top(score_counts(outcomes, [group]), [group], "score", ["pos", "neg"])
    late = outcomes.groupBy(group).agg(F.count_if(F.col("late") == 1).alias("_late"))
    tp, positives = F.col("cum_pos"), F.col("_late")
    f = f_beta(tp / (tp + F.col("cum_neg")), F.when(positives > 0, tp / positives))
    best = cum.join(F.broadcast(late), group).groupBy(group).agg(F.max(F.struct(f.alias("f"), (-F.col("score")).alias("low"))).alias("_best"))
    return best.select(group, (-F.col("_best.low")).alias("threshold"), F.col("_best.f").alias("f"))


def confusion_matrix(outcomes: DataFrame, threshold: float | None) -> DataFrame:
    """True and false positives and negatives when predicting late at ``score >= threshold``."""
    t = F.lit(threshold).cast("double")
    hit = F.coalesce(F.col("score") >= t, F.lit(False))
    late = F.col("late") == 1
    return outcomes.agg(t.alias("threshold"),
                        F.count_if(hit & late).alias("tp"), F.count_if(hit & ~late).alias("fp"),
                        F.count_if(~hit & late).alias("fn"), F.count_if(~hit & ~late).alias("tn"))


def monitor_prediction_quality(log: DataFrame, history: DataFrame, f1_floor: float = 0.5) -> DataFrame:
    """Per hub and departure day: confusion counts and seven-day rolling precision, recall and F1.

    Each departure counts with its latest run made before its day. Days are
    aggregated first, so the rolling window runs over one row per hub and day.
    """
    pred = final_predictions(log, before_departure_day=True)
    paired = pred.join(departure_outcomes(history), DEPARTURE)
    hit, late = F.col("predicted") == 1, F.col("late") == 1
    daily = (paired.groupBy("hub", F.to_date("scheduled_departure").alias("departure_date"))
                   .agg(F.count_if(hit & late).alias("tp"), F.count_if(hit & ~late).alias("fp"),
                        F.count_if(~hit & late).alias("fn"), F.count_if(~hit & ~late).alias("tn")))
    day_no = F.datediff("departure_date", F.lit("1970-01-01").cast("date"))
    week = Window.partitionBy("hub").orderBy(day_no).rangeBetween(-6, 0)
    tp7, fp7, fn7 = F.sum("tp").over(week), F.sum("fp").over(week), F.sum("fn").over(week)
    rolled = daily.select("*", tp7.alias("_tp"), fp7.alias("_fp"), fn7.alias("_fn"))
    precision = F.when(F.col("_tp") + F.col("_fp") > 0, F.col("_tp") / (F.col("_tp") + F.col("_fp")))
    recall = F.when(F.col("_tp") + F.col("_fn") > 0, F.col("_tp") / (F.col("_tp") + F.col("_fn")))
    out = rolled.select("hub", "departure_date", "tp", "fp", "fn", "tn",
                        precision.alias("precision_7d"), recall.alias("recall_7d"))
    f1 = F.when(F.col("precision_7d") + F.col("recall_7d") > 0,
                2 * F.col("precision_7d") * F.col("recall_7d") / (F.col("precision_7d") + F.col("recall_7d")))
    out = out.withColumn("f1_7d", f1)
    return out.withColumn("retrain", F.coalesce(F.col("f1_7d") < F.lit(float(f1_floor)), F.lit(False)))


def prediction_calibration(outcomes: DataFrame, bands: int = 10) -> DataFrame:
    """Per model version, scores cut into equal-width bands: rows, mean score and observed late share."""
    band = F.least(F.floor(F.col("score") * bands), F.lit(bands - 1)).cast("int")
    return (outcomes.groupBy("model_version", band.alias("band"))
                    .agg(F.count(F.lit(1)).alias("rows"), F.avg("score").alias("mean_score"),
                         F.avg(F.col("late").cast("double")).alias("late_share")))
