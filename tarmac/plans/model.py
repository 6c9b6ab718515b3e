"""Model jobs: encoders, split, boosted trees, parameter search, the full training run and scoring."""

from __future__ import annotations

import datetime as dt
import json
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators import evaluation as ev
from tarmac.operators import features as feat
from tarmac.operators import model as mdl
from tarmac.operators.boosting import BoostedTrees
from tarmac.operators.importance import permutation_importance
from tarmac.operators.profile import trim_arrival_delay
from tarmac.plans.common import current_history, materialize, stored_feed_flights, stored_training_table
from tarmac.plans.features import AS_OF, build_training_table
from tarmac.session import lasting_path, shared_dir
from tarmac.sources.schemas import FORECAST_LOG
from tarmac.sources.sinks import write_partitions
from tarmac.sources.tables import read_carriers, read_forecast_log

log = logging.getLogger(__name__)

MODEL_INPUTS = feat.NUMERIC_FEATURES + feat.CATEGORICAL_FEATURES
WEEKS_AT_ONCE = 5

SPLIT_OUTPUT = ["hub", "flight_num", "scheduled_departure", "delayed", "split"]
SCORE_OUTPUT = ["hub", "flight_num", "scheduled_departure", "arrival_flight_num", "scheduled_arrival",
                "actual_arrival", "arrival_delay", "origin", "destination", "iata", "cargo", "prediction_type",
                "prediction_prob", "prediction", "prediction_date", "model_threshold"]


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_training_table(spark, data_dir).where(F.col("delayed").isNotNull())


def one_hot_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted carrier-code and destination categories with their one-hot positions."""
    return mdl.category_table(mdl.fit_features(stored_training_table(spark, data_dir)), spark)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training row's feature vector: ten numbers, the carrier block, the destination block."""
    training = stored_training_table(spark, data_dir)
    assembled = mdl.fit_features(training).transform(training)
    return assembled.select("hub", "flight_num", "scheduled_departure", "delayed",
                            F.col("features"), vector_to_array("features").alias("feature_values"))


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Labelled departures split 70/15/15 into train, validation and test, per late class."""
    return mdl.stratified_split(_labelled(spark, data_dir), seed=seed).select(*SPLIT_OUTPUT)


def class_balance(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Size and late share of each split and of all labelled departures."""
    return mdl.class_balance(mdl.stratified_split(_labelled(spark, data_dir), seed=seed))


def prepared_training(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Trimmed, labelled and split training rows, written once to a work table.

    The labelled departure table is built and stored first (the training
    table of record), then trimmed, split and written again, so every later
    fit reads a plain table and a lost executor costs a re-read instead of
    a recomputation of history cleaning, linking and features.
    """
    return _trimmed_and_split(spark, build_training_table(spark, data_dir), data_dir, seed)


def _trimmed_and_split(spark: SparkSession, training: DataFrame, data_dir: str, seed: int) -> DataFrame:
    trimmed = trim_arrival_delay(training).where(F.col("delayed").isNotNull())
    return materialize(spark, mdl.stratified_split(trimmed, seed=seed), "model_input", data_dir)


def _fit_model(split_rows: DataFrame, params: dict, positive_weight: float | None, max_rounds: int,
               patience: int, seed: int):
    features = mdl.fit_features(split_rows.where(F.col("split") == "train"))
    data = mdl.with_label_and_weight(features.transform(split_rows), positive_weight)
    known = "rounds" in params  # from a search, so no row is held out to find them
    rows = data.where(F.col("split").isin("train", *([] if known else ["validation"])))
    shared_dir(split_rows.sparkSession)  # long fits are checkpointed there
    model, fitted, best = mdl.fit_delay_trees(rows.withColumn("stopping", F.col("split") == "validation"), features, params,
                                              params["rounds"] if known else max_rounds, patience, seed)
    scored = model.transform(data).select("split", "label", "prob").cache()
    return features, model, scored, fitted, best


def train_boosted_trees(spark: SparkSession, data_dir: str, seed: int = 42, max_rounds: int = mdl.MAX_ROUNDS,
                        patience: int = mdl.PATIENCE, out_path: str | None = None) -> DataFrame:
    """Fit the classifier once with the starting parameters, stopping early on validation loss."""
    split_rows = prepared_training(spark, data_dir, seed)
    params = mdl.START_PARAMS
    features, model, scored, fitted, best = _fit_model(split_rows, params, params["positive_weight"],
                                                       max_rounds, patience, seed)
    threshold, _ = mdl.best_f1_threshold(scored.where(F.col("split") == "validation"))
    quality = mdl.split_quality(scored.where(F.col("split") != "train"), threshold)
    v_auc, t_auc = (quality.get(split, {}).get("auc") for split in ("validation", "test"))
    mdl.save_bundle(out_path or lasting_path(spark, "boosted_trees", data_dir), features, model,
                    {"version": f"boosted-{dt.date.today().isoformat()}", "threshold": threshold,
                     "params": params, "rounds_fitted": fitted, "best_round": best})
    schema = "rounds_fitted int, best_round int, validation_auc double, test_auc double"
    return spark.createDataFrame([(fitted, best, v_auc, t_auc)], schema)


def explain_delay_model(spark: SparkSession, data_dir: str, seed: int = 42, repeats: int = 5,
                        max_rounds: int = mdl.MAX_ROUNDS, patience: int = mdl.PATIENCE) -> DataFrame:
    """Which features the boosted trees rely on: the test AUC lost when a feature's values are shuffled.

    Answers whether departures run late mostly because their inbound flights
    did. Carrier code and destination are shuffled as a whole, before encoding.
    """
    split_rows = prepared_training(spark, data_dir, seed)
    params = mdl.START_PARAMS
    features, model, scored, _, _ = _fit_model(split_rows, params, params["positive_weight"], max_rounds, patience, seed)
    scored.unpersist()
    return permutation_importance(
        split_rows.where(F.col("split") == "test"), MODEL_INPUTS, "delayed",
        lambda rows: model.transform(features.transform(rows)),
        lambda rows, name: materialize(spark, rows, name, data_dir), repeats, seed)


SEARCH_SCHEMA = T.StructType([
    T.StructField("draw", T.IntegerType()), T.StructField("max_depth", T.IntegerType()),
    T.StructField("step_size", T.DoubleType()), T.StructField("min_rows_per_node", T.IntegerType()),
    T.StructField("feature_fraction", T.DoubleType()), T.StructField("mean_auc", T.DoubleType()),
    T.StructField("std_auc", T.DoubleType()), T.StructField("rank", T.IntegerType())])


def _search(spark: SparkSession, split_rows: DataFrame, seed: int, draws: int, folds: int, max_rounds: int,
            path: str, patience: int = mdl.SEARCH_PATIENCE, positive_weight: float = 0.3) -> tuple[DataFrame, dict]:
    train = split_rows.where(F.col("split") == "train")
    features = mdl.fit_features(train)
    results = mdl.random_search(features.transform(train), draws=draws, folds=folds, seed=seed, max_rounds=max_rounds,
                                patience=patience, positive_weight=positive_weight)
    rows = [tuple(r[name] for name in SEARCH_SCHEMA.names) for r in results]
    best = min(results, key=lambda r: r["rank"])
    chosen = {k: best[k] for k in ["max_depth", "step_size", "min_rows_per_node", "feature_fraction", "rounds"]}
    spark.createDataFrame(rows, SEARCH_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{path}/results")
    spark.createDataFrame([(json.dumps(chosen, sort_keys=True),)], "params string").coalesce(1) \
         .write.mode("overwrite").json(f"{path}/best")
    return spark.read.schema(SEARCH_SCHEMA).parquet(f"{path}/results"), chosen


def random_search(spark: SparkSession, data_dir: str, seed: int = 42, draws: int = 25, folds: int = 5,
                  max_rounds: int = mdl.MAX_ROUNDS, out_path: str | None = None) -> DataFrame:
    """Cross-validate random parameter draws on the train split; store the results and the best draw."""
    path = out_path or lasting_path(spark, "parameter_search", data_dir)
    return _search(spark, prepared_training(spark, data_dir, seed), seed, draws, folds, max_rounds, path)[0]


@dataclass(frozen=True)
class TrainedClassifier:
    """A searched and fitted classifier, the rows it was fitted on with their scores, and its metadata."""

    features: PipelineModel
    booster: BoostedTrees
    scored: DataFrame
    meta: dict

    def score(self, rows: DataFrame) -> DataFrame:
        return self.booster.transform(self.features.transform(rows))


def _search_and_fit(spark: SparkSession, split_rows: DataFrame, seed: int, draws: int, folds: int, max_rounds: int,
                    patience: int, version: str) -> TrainedClassifier:
    positive_rate = split_rows.agg(F.avg(F.col("delayed").cast("double"))).first()[0]
    _, chosen = _search(spark, split_rows, seed, draws, folds, max_rounds, f"{version}/search", patience, positive_rate)
    features, model, scored, fitted, best = _fit_model(split_rows, chosen, positive_rate, max_rounds, patience, seed)
    threshold, _ = mdl.best_f1_threshold(scored.where(F.col("split") == "validation"))
    return TrainedClassifier(features, model, scored, {
        "version": f"delay-{version.rsplit('/', 1)[-1]}", "threshold": threshold, "params": chosen,
        "positive_weight": positive_rate, "rounds_fitted": fitted, "best_round": best})


def _save_version(trained: TrainedClassifier, training: DataFrame, version: str) -> None:
    """Save a model version: first the scores it gives to the training table, then the bundle."""
    scores = trained.score(training).select(*MODEL_INPUTS, F.col("prob").alias("trained_prob"))
    scores.distinct().write.mode("overwrite").parquet(f"{version}/scores")
    mdl.save_bundle(f"{version}/bundle", trained.features, trained.booster, trained.meta)


def train_delay_classifier(spark: SparkSession, data_dir: str, seed: int = 42, draws: int = 25, folds: int = 5,
                           max_rounds: int = mdl.MAX_ROUNDS, patience: int = 10,
                           out_path: str | None = None) -> DataFrame:
    """Train end to end: trim, encode, split, search, refit, pick the validation best-F1 threshold, save.

    Late rows are weighted by the overall late share. The best draw is refitted
    to the whole train split with as many rounds as its folds needed. Metrics are
    reported per split; the threshold is tuned on validation only. The
    model is saved as a new version, with the search results beside it, and
    is the one in use from then on.
    """
    training = build_training_table(spark, data_dir)
    version = mdl.new_version(out_path or lasting_path(spark, "delay_model", data_dir))
    trained = _search_and_fit(spark, _trimmed_and_split(spark, training, data_dir, seed), seed, draws, folds,
                              max_rounds, patience, version)
    _save_version(trained, training, version)
    threshold = trained.meta["threshold"]
    quality, none = mdl.split_quality(trained.scored, threshold), {"rows": 0, "rate": None, "auc": None, "f1": 0.0}
    rows = []
    for split in ["train", "validation", "test"]:
        part = quality.get(split, none)
        rows.append((split, part["rows"], part["rate"], part["auc"], threshold, part["f1"]))
    schema = "split string, rows bigint, positive_rate double, auc double, threshold double, f1 double"
    return spark.createDataFrame(rows, schema)


def _saved_version(spark: SparkSession, path: str) -> str:
    version = mdl.version_in_use(spark, path)
    if version is None:
        raise FileNotFoundError(f"no model is saved at {path}; train_delay_classifier saves one")
    return version


def reload_model_bundle(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score the training table with the saved model and count the scores that saving has changed.

    Needs nothing but what lies in storage, and never trains: without a saved
    model it raises. Before a model is saved, its scores are kept beside it for
    every combination of inputs. One row per value of ``delayed``; ``changed``
    counts rows whose score or prediction differs from then. Rows with inputs
    that were not in the training table at that time count too.
    """
    version = _saved_version(spark, model_path or lasting_path(spark, "delay_model", data_dir))
    pipeline, meta = mdl.load_bundle(spark, f"{version}/bundle")
    before = spark.read.parquet(f"{version}/scores").withColumnsRenamed({c: f"_{c}" for c in MODEL_INPUTS})
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in MODEL_INPUTS])
    rows = mdl.positive_probability(pipeline.transform(build_training_table(spark, data_dir)))
    late = lambda score: F.col(score) >= F.lit(meta["threshold"]).cast("double")
    kept = (F.abs(F.col("prob") - F.col("trained_prob")) <= 1e-9) & late("prob").eqNullSafe(late("trained_prob"))
    return (rows.select("delayed", "prob", *MODEL_INPUTS).join(before, same, "left").groupBy("delayed")
                .agg(F.count(F.lit(1)).alias("rows"), F.avg("prob").alias("mean_prob"),
                     F.count_if(late("prob")).alias("predicted_late"),
                     F.count_if(~F.coalesce(kept, F.lit(False))).alias("changed")))


def backtest_delay_model(spark: SparkSession, data_dir: str, min_weeks: int = 8, seed: int = 42,
                         max_rounds: int = mdl.MAX_ROUNDS, patience: int = mdl.PATIENCE) -> DataFrame:
    """Score each past week with a model trained on the weeks before it only.

    Starts ``min_weeks`` weeks after the first week. Bounds of the trimming,
    encoders, boosted trees and threshold all come from earlier rows, of which
    15% are set aside for stopping and the threshold. The weeks are fitted side
    by side and judged together.
    """
    labelled = build_training_table(spark, data_dir).where(F.col("delayed").isNotNull()).withColumn(
        "week", F.date_trunc("week", "scheduled_departure").cast("date"))
    weeks = sorted(row["week"] for row in labelled.select("week").distinct().collect())

    def backtest(week: dt.date) -> tuple[int, DataFrame]:
        earlier = trim_arrival_delay(labelled.where(F.col("week") < F.lit(week)))
        split = mdl.stratified_split(earlier, seed=seed, fractions=(0.85, 0.15))
        aside = F.when(F.col("split") == "train", "train").otherwise("validation")
        rows = materialize(spark, split.withColumn("split", aside), "backtest_input", data_dir)
        features, model, scored, _, _ = _fit_model(rows, mdl.START_PARAMS, mdl.START_PARAMS["positive_weight"],
                                                   max_rounds, patience, seed)
        tested = model.transform(features.transform(labelled.where(F.col("week") == F.lit(week))))
        outcome = [F.lit(week).alias("week"), F.col("prob").alias("score")]
        both = scored.where(F.col("split") == "validation").select(*outcome, F.col("label").cast("int").alias("late"), F.lit(False).alias("tested")) \
                     .unionByName(tested.select(*outcome, F.col("delayed").alias("late"), F.lit(True).alias("tested")))
        both = materialize(spark, both, "backtest_scores", data_dir)
        scored.unpersist()
        return rows.count(), both

    schema = "week date, train_rows bigint, test_rows bigint, late_share double, auc double, precision double, recall double, f1 double"
    scored_weeks = [week for week in weeks if week >= weeks[0] + dt.timedelta(weeks=min_weeks)]
    if not scored_weeks:
        return spark.createDataFrame([], schema)
    with ThreadPoolExecutor(WEEKS_AT_ONCE) as pool:
        train_rows, scores = zip(*pool.map(backtest, scored_weeks))
    outcomes = materialize(spark, reduce(DataFrame.unionByName, scores), "backtest_outcomes", data_dir)
    tested = outcomes.where("tested")
    thresholds = {row["week"]: row["threshold"] for row in ev.best_thresholds(outcomes.where("NOT tested"), "week").collect()}
    areas = {row["week"]: row["auc"] for row in ev.auc_by(tested, "week").collect()}
    cut = spark.createDataFrame([(week, thresholds.get(week)) for week in scored_weeks], "week date, threshold double")
    hit, late = F.coalesce(F.col("score") >= F.col("threshold"), F.lit(False)), F.col("late") == 1
    counts = {row["week"]: row for row in tested.join(F.broadcast(cut), "week").groupBy("week").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late"), F.count_if(hit).alias("hits"), F.count_if(hit & late).alias("tp")).collect()}

    def judged(week: dt.date, trained: int) -> tuple:
        total, late, hits, tp = (counts[week][c] for c in ("rows", "late", "hits", "tp"))
        ratio = lambda part, whole: part / whole if whole and thresholds.get(week) is not None else None
        return week, trained, total, late / total, areas[week], ratio(tp, hits), ratio(tp, late), ratio(2 * tp, hits + late)

    return spark.createDataFrame([judged(*week) for week in zip(scored_weeks, train_rows)], schema)


def _logged_features(logged: DataFrame, history: DataFrame, carriers: DataFrame) -> DataFrame:
    """Model inputs of logged predictions, with the inbound flight and delay that were logged."""
    rows = logged.select(*ev.DEPARTURE, "destination", "cargo", "scheduled_arrival", "arrival_delay", "late",
                      F.to_date("scheduled_departure").alias("flight_date"))
    return feat.departure_features(feat.attach_route_options(rows, feat.route_options(history)), carriers)


def retrain_on_drift(spark: SparkSession, data_dir: str, f1_floor: float = 0.5, force: bool = True, seed: int = 42,
                     draws: int = 25, folds: int = 5, max_rounds: int = mdl.MAX_ROUNDS, patience: int = 10,
                     model_path: str | None = None) -> DataFrame:
    """Retrain when logged predictions have slipped, and switch only to a model that ranks better.

    Judges the predictions of the last seven departure days. If their F1 is
    below ``f1_floor``, or with ``force``, a candidate is trained on earlier
    departures and scores the same log rows. If its AUC is higher it is saved
    as a new version, which is then the one in use; older versions stay.
    """
    logged = read_forecast_log(spark, data_dir)
    history = materialize(spark, current_history(spark, data_dir), "current_history_input", data_dir)
    outcomes = materialize(spark, ev.forecast_outcomes(logged, history), "outcomes_input", data_dir)
    last_day = outcomes.agg(F.max(F.to_date("scheduled_departure"))).first()[0]
    first_day = None if last_day is None else last_day - dt.timedelta(days=6)
    judged = outcomes.where(F.to_date("scheduled_departure") >= F.lit(first_day).cast("date"))
    hit, late = F.col("predicted") == 1, F.col("late") == 1
    n = judged.agg(F.count(F.lit(1)).alias("all"), F.count_if(late).alias("late"), F.count_if(hit & late).alias("tp"),
                   F.count_if(hit).alias("hits")).first()
    current_f1 = 2 * n["tp"] / (n["hits"] + n["late"]) if n["hits"] + n["late"] else None
    current_auc = mdl.auc_of(judged.select(F.col("score").alias("prob"), F.col("late").alias("label")))
    drift = current_f1 is not None and current_f1 < f1_floor
    candidate_auc, replaced = None, False
    if (drift or force) and n["all"]:
        training = build_training_table(spark, data_dir)
        earlier = training.where(F.to_date("scheduled_departure") < F.lit(first_day))
        version = mdl.new_version(model_path or lasting_path(spark, "delay_model", data_dir))
        candidate = _search_and_fit(spark, _trimmed_and_split(spark, earlier, data_dir, seed), seed, draws, folds,
                                    max_rounds, patience, version)
        rows = ev.distinct_log(logged).join(judged.select(*ev.DEPARTURE, "run_date", "late"), [*ev.DEPARTURE, "run_date"])
        scored = candidate.score(_logged_features(rows, history, read_carriers(spark, data_dir)))
        means = scored.groupBy(*ev.DEPARTURE).agg(ev.stable_mean(F.col("prob")).alias("prob"), F.max("late").alias("label"))
        candidate_auc = mdl.auc_of(materialize(spark, means, "candidate_scores", data_dir))
        replaced = None not in (candidate_auc, current_auc) and candidate_auc > current_auc
        if replaced:
            _save_version(candidate, training, version)
    return spark.createDataFrame(
        [(drift, n["all"], n["late"], current_f1, current_auc, candidate_auc, replaced)],
        "drift boolean, departures bigint, late bigint, current_f1 double, current_auc double, candidate_auc double, replaced boolean")


def _upcoming_features(spark: SparkSession, data_dir: str, as_of: dt.date, flights: DataFrame) -> DataFrame:
    window = feat.upcoming_window(flights, as_of)
    scenarios = feat.expand_scenarios(feat.previous_flight(window))
    return feat.departure_features(feat.attach_route_options(scenarios, feat.route_options(window)), read_carriers(spark, data_dir))


def score_upcoming_departures(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                              bundle_path: str | None = None, history_path: str | None = None,
                              run_ts: dt.datetime | None = None, flights: DataFrame | None = None) -> DataFrame:
    """Score departures of the seven days after ``as_of`` under the inbound-delay scenarios.

    ``flights`` is the stored flights table, if the feed has been ingested already.

    Loads the bundle at ``bundle_path``, by default that of the model version in
    use for this folder, and raises if none is there. Appends
    the run to the prediction history partitioned by run day (replacing that
    day), logs rows scored and rows predicted late, and returns the stored run.
    """
    bundle = bundle_path or f"{_saved_version(spark, lasting_path(spark, 'delay_model', data_dir))}/bundle"
    if not mdl.bundle_exists(spark, bundle):
        raise FileNotFoundError(f"no model is saved at {bundle}; train_delay_classifier saves one")
    pipeline, meta = mdl.load_bundle(spark, bundle)
    threshold = meta["threshold"] if meta["threshold"] is not None else 0.5
    when = run_ts or dt.datetime.now().replace(microsecond=0)
    flights = stored_feed_flights(spark, data_dir) if flights is None else flights
    scored = mdl.positive_probability(pipeline.transform(_upcoming_features(spark, data_dir, as_of, flights)))
    out = scored.select(
        F.lit(as_of).cast("date").alias("run_date"),
        "hub", "flight_num", "scheduled_departure", "arrival_flight_num", "scheduled_arrival", "actual_arrival",
        "arrival_delay", "origin", "destination", "iata", F.col("cargo").cast("int").alias("cargo"),
        "prediction_type", F.col("prob").alias("prediction_prob"),
        (F.col("prob") >= F.lit(float(threshold))).cast("int").alias("prediction"),
        F.lit(when).cast("timestamp_ntz").alias("prediction_date"),
        F.lit(float(threshold)).alias("model_threshold"), F.lit(str(meta["version"])).alias("model_version"))
    path = history_path or lasting_path(spark, "scored_departures", data_dir)
    write_partitions(out, path, ["run_date"])
    stored = (spark.read.schema(FORECAST_LOG).parquet(path)
                   .where(F.col("run_date") == F.lit(as_of).cast("date")))
    totals = stored.agg(F.count(F.lit(1)).alias("rows"), F.sum("prediction").alias("late")).first()
    log.info("scored %s rows for %s, %s predicted late", totals["rows"], as_of, totals["late"])
    return stored.select(*SCORE_OUTPUT)


# Reference SQL (DuckDB) for the encoder categories, over the tables registered under their names.

def _one_hot_sql() -> str:
    from tarmac.plans.features import BUILD_TRAINING_TABLE_SQL
    parts = [f"""
SELECT '{c}' AS "column", v AS category, CAST(row_number() OVER (ORDER BY v) - 1 AS INT) AS position,
       CAST(count(*) OVER () AS INT) AS categories
FROM (SELECT DISTINCT {c} AS v FROM t WHERE {c} IS NOT NULL) d""" for c in feat.CATEGORICAL_FEATURES]
    return f"WITH t AS ({BUILD_TRAINING_TABLE_SQL})" + " UNION ALL ".join(parts)


ONE_HOT_ENCODING_SQL = _one_hot_sql()
