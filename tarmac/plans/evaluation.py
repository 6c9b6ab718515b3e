"""Jobs over the prediction history: storage, run summaries, outcomes and score quality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import evaluation as ev
from tarmac.operators import monitoring as mon
from tarmac.operators import scenarios
from tarmac.plans.common import cleaned_history, current_history
from tarmac.plans.features import AS_OF
from tarmac.plans.history import CLEAN_MOVEMENT_HISTORY_SQL as _CLEAN_SQL
from tarmac.plans.history import UPSERT_MOVEMENT_HISTORY_SQL as _CURRENT_SQL
from tarmac.session import lasting_path, prepare_session
from tarmac.sources.schemas import FORECAST_LOG
from tarmac.sources.tables import read_forecast_log

LOG_COLUMNS = [f.name for f in FORECAST_LOG.fields]


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_forecast_log(spark, data_dir)


def write_predictions(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Store the logged batches in a prediction history partitioned by run day; return the stored table.

    Each run day keeps only its latest batch; writing replaces just the run
    days present, so writing the same batches again changes nothing.
    """
    path = out_path or lasting_path(spark, "prediction_history", data_dir)
    ev.write_prediction_batch(_log(spark, data_dir), path)
    return spark.read.schema(FORECAST_LOG).parquet(path).select(*LOG_COLUMNS)


def prediction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, late rows and departures per prediction run and hub."""
    return ev.prediction_totals(_log(spark, data_dir))


def late_by_carrier(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Predicted-late rows per carrier code and cargo flag for one run (default the latest)."""
    return ev.late_by_carrier(_log(spark, data_dir), run_date)


def scenario_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How tentative departures' scores move across the assumed inbound delays."""
    return ev.scenario_sensitivity(_log(spark, data_dir))


def _outcomes(spark: SparkSession, data_dir: str, keep_model: bool = False) -> DataFrame:
    return ev.forecast_outcomes(_log(spark, data_dir), current_history(spark, data_dir), keep_model)


def forecast_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged departure's final prediction against its actual outcome."""
    return _outcomes(spark, data_dir)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the logged scores against outcomes."""
    return ev.roc_curve(_outcomes(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve, overall and per model version."""
    return ev.roc_auc(_outcomes(spark, data_dir, keep_model=True))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the logged scores at every distinct threshold."""
    return ev.pr_curve(_outcomes(spark, data_dir))


def best_threshold(spark: SparkSession, data_dir: str, beta: float = 1.0) -> DataFrame:
    """The threshold with the best F-beta on the precision-recall curve."""
    return ev.best_threshold(pr_curve(spark, data_dir), beta)


def confusion_matrix(spark: SparkSession, data_dir: str, threshold: float | None = None) -> DataFrame:
    """Confusion counts at a threshold (default: the best-F1 threshold)."""
    outcomes = _outcomes(spark, data_dir).cache()
    if threshold is None:
        best = ev.best_threshold(ev.pr_curve(outcomes)).select("threshold").first()
        threshold = best["threshold"] if best is not None else None
    return ev.confusion_matrix(outcomes, threshold)


def prediction_calibration(spark: SparkSession, data_dir: str, bands: int = 10) -> DataFrame:
    """Logged scores in ten bands per model version against the observed late share."""
    return ev.prediction_calibration(_outcomes(spark, data_dir, keep_model=True), bands)


def monitor_prediction_quality(spark: SparkSession, data_dir: str, f1_floor: float = 0.5) -> DataFrame:
    """Daily prediction quality with seven-day rolling precision, recall and F1, and a retrain flag."""
    return ev.monitor_prediction_quality(_log(spark, data_dir), current_history(spark, data_dir), f1_floor)


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether newer model versions rank the same departures better than older ones, or only by chance."""
    return mon.compare_model_versions(_log(spark, data_dir), current_history(spark, data_dir))


def calibrate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest run's scores as chances of leaving late."""
    return mon.calibrate_forecast(_log(spark, data_dir), current_history(spark, data_dir))


def prediction_shift_alarms(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per hub and day, how far forecast errors have drifted from what was usual, and alarms."""
    return mon.prediction_shift_alarms(_outcomes(spark, data_dir), as_of)


def weigh_inbound_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """One score for each departure of the latest run, assumed inbound delays weighed by how usual they are."""
    return scenarios.weigh_inbound_scenarios(_log(spark, data_dir), cleaned_history(spark, data_dir))


# Reference SQL (DuckDB) for the jobs above, over the tables registered under their names.

_LOG_COLS = ", ".join(LOG_COLUMNS)

WRITE_PREDICTIONS_SQL = f"""
SELECT DISTINCT {_LOG_COLS} FROM forecast_log l
WHERE prediction_date = (SELECT max(prediction_date) FROM forecast_log m WHERE m.run_date = l.run_date)
"""

_DL = "(SELECT DISTINCT * FROM forecast_log)"

_PER_DEP = f"""
SELECT run_date, hub, flight_num, scheduled_departure, count(*) AS rows, sum(prediction) AS late_rows,
       avg(prediction) AS mean_prediction, avg(prediction_prob) AS score,
       bool_or(prediction_type = 'Tentative') AS tentative, max(model_version) AS model_version
FROM {{src}} d GROUP BY run_date, hub, flight_num, scheduled_departure
"""

PREDICTION_TOTALS_SQL = f"""
SELECT run_date, hub, sum(rows) AS rows, sum(late_rows) AS predicted_late, count(*) AS departures,
       count(*) FILTER (WHERE tentative) AS tentative_departures,
       count(*) FILTER (WHERE mean_prediction >= 0.5) AS late_departures
FROM ({_PER_DEP.format(src=_DL)}) p GROUP BY ALL
"""

LATE_BY_CARRIER_SQL = f"""
WITH r AS (SELECT * FROM {_DL} d WHERE run_date = (SELECT max(run_date) FROM forecast_log)),
c AS (
  SELECT iata, sum(CASE WHEN cargo = 0 THEN prediction ELSE 0 END) AS passenger,
         sum(CASE WHEN cargo = 1 THEN prediction ELSE 0 END) AS cargo
  FROM r GROUP BY iata
  UNION ALL
  SELECT 'All', sum(CASE WHEN cargo = 0 THEN prediction ELSE 0 END),
         sum(CASE WHEN cargo = 1 THEN prediction ELSE 0 END) FROM r
)
SELECT iata, passenger, cargo, passenger + cargo AS total,
       row_number() OVER (ORDER BY passenger + cargo DESC, iata ASC) AS rank
FROM c
"""

SCENARIO_SENSITIVITY_SQL = f"""
WITH t AS (SELECT * FROM {_DL} d WHERE prediction_type = 'Tentative'),
o AS (
  SELECT *, lag(prediction_prob) OVER (PARTITION BY run_date, hub, flight_num, scheduled_departure
                                       ORDER BY arrival_delay NULLS FIRST, prediction_prob) AS prev_prob
  FROM t
)
SELECT run_date, hub, flight_num, scheduled_departure, count(DISTINCT arrival_delay) AS scenarios,
       min(prediction_prob) AS prob_min, max(prediction_prob) AS prob_max,
       avg(CASE WHEN arrival_delay = 0 THEN prediction_prob END) AS prob_at_0,
       avg(CASE WHEN arrival_delay = 180 THEN prediction_prob END) AS prob_at_180,
       bool_and(prev_prob IS NULL OR prediction_prob >= prev_prob) AS monotone
FROM o GROUP BY ALL
"""

_OUTCOMES = f"""
SELECT hub, flight_num, scheduled AS scheduled_departure,
       CAST((epoch_us(max(actual)) - epoch_us(scheduled)) / 60000000.0 >= 15 AS INT) AS late
FROM ({_CURRENT_SQL}) h WHERE NOT arrival
GROUP BY hub, flight_num, scheduled
HAVING count(*) = 1 AND max(actual) IS NOT NULL
"""


def _final_sql(where: str = "") -> str:
    src = f"(SELECT * FROM {_DL} d {where})"
    return f"""
SELECT hub, flight_num, scheduled_departure,
       arg_max(run_date, run_date) AS run_date, arg_max(score, run_date) AS score,
       CAST(arg_max(mean_prediction, run_date) >= 0.5 AS INT) AS predicted,
       arg_max(model_version, run_date) AS model_version
FROM ({_PER_DEP.format(src=src)}) p GROUP BY hub, flight_num, scheduled_departure
"""


_PAIRED = f"""
SELECT f.hub, f.flight_num, f.scheduled_departure, f.run_date, f.score, f.predicted, f.model_version, o.late
FROM ({_final_sql()}) f JOIN ({_OUTCOMES}) o USING (hub, flight_num, scheduled_departure)
"""

FORECAST_OUTCOMES_SQL = f"""
SELECT hub, flight_num, scheduled_departure, run_date, score, predicted, late FROM ({_PAIRED}) x
"""

_SCORE_COUNTS = f"""
SELECT score, count(*) FILTER (WHERE late = 1) AS pos, count(*) FILTER (WHERE late = 0) AS neg
FROM ({_PAIRED}) x GROUP BY score
"""

ROC_CURVE_SQL = f"""
WITH s AS ({_SCORE_COUNTS}),
tot AS (SELECT sum(pos) AS P, sum(neg) AS N FROM s),
c AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp FROM s)
SELECT score AS threshold, CASE WHEN P > 0 AND N > 0 THEN fp / N END AS fpr,
       CASE WHEN P > 0 AND N > 0 THEN tp / P END AS tpr
FROM c, tot
"""

ROC_AUC_SQL = f"""
WITH x AS (SELECT model_version AS g, score, late FROM ({_PAIRED}) p
           UNION ALL SELECT 'all', score, late FROM ({_PAIRED}) q),
pos AS (SELECT g, score FROM x WHERE late = 1),
neg AS (SELECT g, score FROM x WHERE late = 0),
tot AS (SELECT g, count(*) FILTER (WHERE late = 1) AS positives, count(*) FILTER (WHERE late = 0) AS negatives
        FROM x GROUP BY g),
pairs AS (
  SELECT p.g, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS wins
  FROM pos p JOIN neg n ON p.g = n.g GROUP BY p.g
)
SELECT tot.g AS model_version, positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0 THEN wins / (positives * negatives) END AS auc
FROM tot LEFT JOIN pairs USING (g)
"""

PR_CURVE_SQL = f"""
WITH s AS ({_SCORE_COUNTS}),
tot AS (SELECT sum(pos) AS P FROM s),
c AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp FROM s)
SELECT score AS threshold, tp, fp, tp / (tp + fp) AS precision, CASE WHEN P > 0 THEN tp / P END AS recall
FROM c, tot
"""

BEST_THRESHOLD_SQL = f"""
WITH c AS ({PR_CURVE_SQL}),
f AS (SELECT threshold, precision, recall,
             coalesce(CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END, 0.0)
             AS f FROM c)
SELECT threshold, precision, recall, f FROM f ORDER BY f DESC, threshold ASC LIMIT 1
"""

CONFUSION_MATRIX_SQL = f"""
WITH x AS MATERIALIZED ({_PAIRED}),
s AS (SELECT score, count(*) FILTER (WHERE late = 1) AS pos, count(*) FILTER (WHERE late = 0) AS neg
      FROM x GROUP BY score),
tot AS (SELECT sum(pos) AS P FROM s),
c AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp FROM s),
pr AS (SELECT score AS threshold, tp / (tp + fp) AS precision, CASE WHEN P > 0 THEN tp / P END AS recall
       FROM c, tot),
b AS (SELECT threshold FROM pr
      ORDER BY coalesce(CASE WHEN precision + recall > 0
                             THEN 2 * precision * recall / (precision + recall) END, 0.0) DESC, threshold ASC
      LIMIT 1)
SELECT b.threshold,
       count(*) FILTER (WHERE x.score >= b.threshold AND late = 1) AS tp,
       count(*) FILTER (WHERE x.score >= b.threshold AND late = 0) AS fp,
       count(*) FILTER (WHERE NOT (x.score >= b.threshold) AND late = 1) AS fn,
       count(*) FILTER (WHERE NOT (x.score >= b.threshold) AND late = 0) AS tn
FROM x, b GROUP BY b.threshold
"""

MONITOR_PREDICTION_QUALITY_SQL = f"""
WITH paired AS (
  SELECT f.hub, f.scheduled_departure, f.predicted, o.late
  FROM ({_final_sql("WHERE run_date < CAST(scheduled_departure AS DATE)")}) f
  JOIN ({_OUTCOMES}) o USING (hub, flight_num, scheduled_departure)
),
daily AS (
  SELECT hub, CAST(scheduled_departure AS DATE) AS departure_date,
         count(*) FILTER (WHERE predicted = 1 AND late = 1) AS tp,
         count(*) FILTER (WHERE predicted = 1 AND late = 0) AS fp,
         count(*) FILTER (WHERE predicted = 0 AND late = 1) AS fn,
         count(*) FILTER (WHERE predicted = 0 AND late = 0) AS tn
  FROM paired GROUP BY ALL
),
r AS (
  SELECT *, sum(tp) OVER w AS tp7, sum(fp) OVER w AS fp7, sum(fn) OVER w AS fn7 FROM daily
  WINDOW w AS (PARTITION BY hub ORDER BY departure_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
),
m AS (
  SELECT hub, departure_date, tp, fp, fn, tn,
         CASE WHEN tp7 + fp7 > 0 THEN tp7 / (tp7 + fp7) END AS precision_7d,
         CASE WHEN tp7 + fn7 > 0 THEN tp7 / (tp7 + fn7) END AS recall_7d
  FROM r
)
SELECT *, CASE WHEN precision_7d + recall_7d > 0
               THEN 2 * precision_7d * recall_7d / (precision_7d + recall_7d) END AS f1_7d,
       coalesce(CASE WHEN precision_7d + recall_7d > 0
                     THEN 2 * precision_7d * recall_7d / (precision_7d + recall_7d) END < 0.5, false) AS retrain
FROM m
"""

PREDICTION_CALIBRATION_SQL = f"""
SELECT model_version, CAST(least(floor(score * 10), 9) AS INT) AS band, count(*) AS rows,
       avg(score) AS mean_score, avg(CAST(late AS DOUBLE)) AS late_share
FROM ({_PAIRED}) x GROUP BY ALL
"""

WEIGH_INBOUND_SCENARIOS_SQL = f"""
WITH run AS (SELECT * FROM {_DL} d WHERE run_date = (SELECT max(run_date) FROM forecast_log)),
dep AS (
  SELECT hub, flight_num, scheduled_departure, avg(prediction_prob) AS plain_score,
         coalesce(bool_or(prediction_type = 'Tentative' AND arrival_delay IS NOT NULL), false) AS tentative
  FROM run GROUP BY ALL
),
scen AS (
  SELECT hub, flight_num, scheduled_departure, arrival_delay AS assumed, avg(prediction_prob) AS score
  FROM run WHERE prediction_type = 'Tentative' AND arrival_delay IS NOT NULL GROUP BY ALL
),
past AS (
  SELECT substring(flight_num, 1, 2) AS code, (epoch_us(actual) - epoch_us(scheduled)) / 60000000.0 AS delay, count(*) AS n
  FROM ({_CLEAN_SQL}) h
  WHERE arrival AND actual IS NOT NULL AND flight_date < (SELECT max(run_date) FROM forecast_log) GROUP BY ALL
),
used AS (
  SELECT d.hub, d.flight_num, d.scheduled_departure, p.delay, p.n FROM dep d JOIN past p
    ON p.code = substring(d.flight_num, 1, 2) OR substring(d.flight_num, 1, 2) NOT IN (SELECT code FROM past WHERE code IS NOT NULL)
  WHERE d.tentative
),
placed AS (
  SELECT u.hub, u.flight_num, u.scheduled_departure, u.delay, any_value(u.n) AS n,
         arg_min(s.score, (abs(u.delay - s.assumed), s.assumed)) AS score
  FROM (SELECT hub, flight_num, scheduled_departure, delay, sum(n) AS n FROM used GROUP BY ALL) u
  JOIN scen s USING (hub, flight_num, scheduled_departure) GROUP BY ALL
),
weighed AS (SELECT hub, flight_num, scheduled_departure, sum(n * score) / sum(n) AS score FROM placed GROUP BY ALL)
SELECT d.hub, d.flight_num, d.scheduled_departure, d.tentative, d.plain_score,
       coalesce(w.score, d.plain_score) AS weighted_score
FROM dep d LEFT JOIN weighed w USING (hub, flight_num, scheduled_departure)
"""
