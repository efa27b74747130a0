"""Reports over the logs that forest runs leave behind.

Tables: ``forest_runs`` (one row per trained forest), ``model_scores``
(held-out rows scored by a run) and ``cv_results`` (one row per grid
candidate and fold of a tuned run).  Each function takes a session and the
folder of tables; the ``*_SQL`` constants restate the results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlens.operators import cv_logs, metrics, paired_auc, ranking
from airlens.session import read_table


def _scores(spark, tables_dir):
    return read_table(spark, tables_dir, "model_scores")


def scored_rows_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored rows with the copies left by retried writes removed."""
    return metrics.dedup_scored_rows(_scores(spark, tables_dir))


def auc_from_scores_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact held-out ROC AUC of each run, from its class-1 probabilities."""
    return metrics.auc_from_scores(_scores(spark, tables_dir))


def auc_confidence_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's held-out AUC with a 95 % confidence interval, to tell progress from chance."""
    return metrics.auc_confidence(_scores(spark, tables_dir))


def tuned_auc_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether tuning paid off: tuned against untuned forests on the rows both scored."""
    return paired_auc.tuned_gain(read_table(spark, tables_dir, "forest_runs"), _scores(spark, tables_dir))


def auc_from_predictions_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC AUC of each run's hard predictions: (TPR + TNR) / 2."""
    return metrics.auc_from_predictions(_scores(spark, tables_dir))


def binned_auc_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC AUC of each run from at most 1000 score thresholds."""
    return metrics.binned_auc(_scores(spark, tables_dir))


def operating_point_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score threshold of each run that separates its classes best."""
    return metrics.operating_points(_scores(spark, tables_dir))


def confusion_matrix_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per run, actual and predicted class, empty cells included."""
    return metrics.confusion_matrix(_scores(spark, tables_dir))


def regression_metrics_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MSE, MAE, RMSE, R squared and explained variance per run."""
    return metrics.regression_metrics(_scores(spark, tables_dir))


def run_evaluation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each forest's settings next to its held-out metrics."""
    return metrics.run_evaluation_report(read_table(spark, tables_dir, "forest_runs"),
                                         _scores(spark, tables_dir))


def feature_ranking_by_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each forest's features ranked by importance, with vector positions."""
    return ranking.ranking_by_index(read_table(spark, tables_dir, "forest_runs"))


def feature_ranking_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each forest's features ranked by importance, with logged names."""
    return ranking.ranking_by_name(read_table(spark, tables_dir, "forest_runs"))


def mean_importance_by_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean importance per job and feature position over all forests."""
    return ranking.mean_importance_by_job(read_table(spark, tables_dir, "forest_runs"))


def cv_candidate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folds, mean and spread of the fold metric per run and candidate."""
    return cv_logs.candidate_summary(read_table(spark, tables_dir, "cv_results"))


def best_cv_candidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning candidate of each tuned run."""
    return cv_logs.best_candidate(read_table(spark, tables_dir, "cv_results"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables.

# Distinct scored rows; DuckDB lists are 1-based, so probability[2] is class 1.
SCORED_ROWS_SQL = """
d AS (
  SELECT DISTINCT run_id, county_id, yr, label, prediction, probability[2] AS score,
         len(probability) AS n_prob
  FROM model_scores
),
runs AS (
  SELECT run_id, count(*) AS rows, count_if(label = 1) AS positives, count_if(label = 0) AS negatives,
         bool_and(label IN (0, 1) AND n_prob = 2) AS is_binary
  FROM d GROUP BY run_id
),
s AS (
  SELECT run_id, score, count_if(label = 1) AS pos, count_if(label = 0) AS neg
  FROM d WHERE score IS NOT NULL GROUP BY run_id, score
),
c AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id ORDER BY score
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below,
         row_number() OVER (PARTITION BY run_id ORDER BY score) - 1 AS rk,
         count(*) OVER (PARTITION BY run_id) AS n
  FROM s
)"""

SCORED_ROWS_DEDUP_SQL = "SELECT DISTINCT * FROM model_scores"

AUC_FROM_SCORES_BY_RUN_SQL = f"""WITH {SCORED_ROWS_SQL},
a AS (SELECT run_id, sum(pos * neg_below + 0.5 * pos * neg) AS num FROM c GROUP BY run_id)
SELECT runs.run_id, CAST(rows AS BIGINT) AS rows, CAST(positives AS BIGINT) AS positives,
       CAST(negatives AS BIGINT) AS negatives,
       CASE WHEN is_binary AND positives > 0 AND negatives > 0
            THEN num / (CAST(positives AS DOUBLE) * negatives) END AS auc_roc
FROM runs LEFT JOIN a ON runs.run_id = a.run_id"""

AUC_CONFIDENCE_BY_RUN_SQL = f"""WITH {SCORED_ROWS_SQL},
a AS (
  SELECT run_id, positives AS p, negatives AS q, sum(pos * neg_below + 0.5 * pos * neg) / (CAST(positives AS DOUBLE) * negatives) AS auc
  FROM c JOIN runs USING (run_id) WHERE is_binary AND positives > 0 AND negatives > 0
  GROUP BY run_id, positives, negatives
),
placed AS (
  SELECT run_id, p, q, auc, pos, neg, (neg_below + 0.5 * neg) / q AS of_pos,
         (sum(pos) OVER (PARTITION BY run_id ORDER BY score DESC) - 0.5 * pos) / p AS of_neg
  FROM c JOIN a USING (run_id)
),
e AS (
  SELECT run_id, auc, CASE WHEN p > 1 AND q > 1 THEN
         sqrt(sum(pos * (of_pos - auc) ** 2) / (p - 1) / p + sum(neg * (of_neg - auc) ** 2) / (q - 1) / q) END AS std_error
  FROM placed GROUP BY run_id, auc, p, q
)
SELECT runs.run_id, auc AS auc_roc, std_error, auc - 1.96 * std_error AS ci_low, auc + 1.96 * std_error AS ci_high
FROM runs LEFT JOIN e ON runs.run_id = e.run_id"""

TUNED_AUC_GAIN_SQL = f"""WITH {SCORED_ROWS_SQL},
b AS (SELECT d.*, job, stage FROM d JOIN runs USING (run_id) JOIN forest_runs USING (run_id) WHERE is_binary),
both_scored AS (
  SELECT t.run_id AS tuned_run_id, o.run_id AS other_run_id, t.label, t.score AS ts, o.score AS os
  FROM b t JOIN b o ON t.job = o.job AND t.county_id = o.county_id AND t.yr = o.yr AND t.label = o.label
  WHERE t.stage = 'tuned' AND o.stage <> 'tuned'
),
placed AS (
  SELECT *, count_if(label = 1) OVER pair AS p, count_if(label = 0) OVER pair AS q,
         count_if(label = 1) OVER t_upto - 0.5 * count_if(label = 1) OVER t_same AS t_pos,
         count_if(label = 0) OVER t_upto - 0.5 * count_if(label = 0) OVER t_same AS t_neg,
         count_if(label = 1) OVER o_upto - 0.5 * count_if(label = 1) OVER o_same AS o_pos,
         count_if(label = 0) OVER o_upto - 0.5 * count_if(label = 0) OVER o_same AS o_neg
  FROM both_scored
  WINDOW pair AS (PARTITION BY tuned_run_id, other_run_id),
         t_upto AS (PARTITION BY tuned_run_id, other_run_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         t_same AS (PARTITION BY tuned_run_id, other_run_id, ts),
         o_upto AS (PARTITION BY tuned_run_id, other_run_id ORDER BY os RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         o_same AS (PARTITION BY tuned_run_id, other_run_id, os)
),
v AS (
  SELECT tuned_run_id, other_run_id, p, q, label,
         CASE WHEN p > 0 AND q > 0 THEN CASE WHEN label = 1 THEN t_neg / q ELSE 1 - t_pos / p END END AS tv,
         CASE WHEN p > 0 AND q > 0 THEN CASE WHEN label = 1 THEN o_neg / q ELSE 1 - o_pos / p END END AS ov
  FROM placed
)
SELECT tuned_run_id, other_run_id, count(*) AS shared_rows, avg(tv) FILTER (label = 1) AS tuned_auc, avg(ov) FILTER (label = 1) AS other_auc,
       avg(tv - ov) FILTER (label = 1) AS gain,
       sqrt(var_samp(tv - ov) FILTER (label = 1) / any_value(p) + var_samp(tv - ov) FILTER (label = 0) / any_value(q)) AS std_error
FROM v GROUP BY tuned_run_id, other_run_id"""

BINNED_AUC_BY_RUN_SQL = f"""WITH {SCORED_ROWS_SQL},
b AS (
  SELECT run_id, floor((n - 1 - rk) / ceil(n / 1000.0)) AS bin, sum(pos) AS pos, sum(neg) AS neg,
         min(neg_below) AS neg_below
  FROM c GROUP BY run_id, bin
),
a AS (SELECT run_id, sum(pos * neg_below + 0.5 * pos * neg) AS num FROM b GROUP BY run_id)
SELECT runs.run_id,
       CASE WHEN is_binary AND positives > 0 AND negatives > 0
            THEN num / (CAST(positives AS DOUBLE) * negatives) END AS auc_roc_approx
FROM runs LEFT JOIN a ON runs.run_id = a.run_id"""

AUC_FROM_PREDICTIONS_BY_RUN_SQL = f"""WITH {SCORED_ROWS_SQL},
t AS (
  SELECT run_id, count_if(label = 1 AND prediction = 1) AS tp, count_if(label = 0 AND prediction = 0) AS tn
  FROM d GROUP BY run_id
),
r AS (
  SELECT runs.run_id,
         CASE WHEN is_binary AND positives > 0 AND negatives > 0 THEN tp / positives END AS tpr,
         CASE WHEN is_binary AND positives > 0 AND negatives > 0 THEN tn / negatives END AS tnr
  FROM runs JOIN t ON runs.run_id = t.run_id
)
SELECT run_id, tpr, tnr, (tpr + tnr) / 2 AS auc_roc_hard FROM r"""

CONFUSION_MATRIX_BY_RUN_SQL = f"""WITH {SCORED_ROWS_SQL},
k AS (SELECT run_id, label, prediction, count(*) AS n FROM d GROUP BY run_id, label, prediction),
cls AS (SELECT run_id, label AS c FROM k UNION SELECT run_id, prediction FROM k)
SELECT a.run_id, a.c AS label, b.c AS prediction, CAST(coalesce(k.n, 0) AS BIGINT) AS count
FROM cls a JOIN cls b ON a.run_id = b.run_id
LEFT JOIN k ON k.run_id = a.run_id AND k.label = a.c AND k.prediction = b.c"""

REGRESSION_METRICS_BY_RUN_SQL = f"""WITH {SCORED_ROWS_SQL},
my AS (SELECT run_id, avg(label) AS mean_y FROM d GROUP BY run_id),
m AS (
  SELECT d.run_id, avg((prediction - label) ^ 2) AS mse, avg(abs(prediction - label)) AS mae,
         var_pop(label) AS var_y, avg((prediction - mean_y) ^ 2) AS ev
  FROM d JOIN my ON d.run_id = my.run_id GROUP BY d.run_id
)
SELECT run_id, mse, mae, sqrt(mse) AS rmse, CASE WHEN var_y > 0 THEN 1 - mse / var_y END AS r2,
       ev AS explained_variance
FROM m"""

RUN_EVALUATION_REPORT_SQL = f"""WITH {SCORED_ROWS_SQL},
a AS (SELECT run_id, sum(pos * neg_below + 0.5 * pos * neg) AS num FROM c GROUP BY run_id),
m AS (SELECT run_id, avg((prediction - label) ^ 2) AS mse, var_pop(label) AS var_y FROM d GROUP BY run_id)
SELECT f.run_id, f.job, f.stage, f.impurity, f.max_depth, f.num_trees, f.max_bins,
       CAST(coalesce(runs.rows, 0) AS BIGINT) AS scored_rows,
       CASE WHEN is_binary AND positives > 0 AND negatives > 0
            THEN num / (CAST(positives AS DOUBLE) * negatives) END AS auc_roc,
       m.mse, CASE WHEN var_y > 0 THEN 1 - m.mse / var_y END AS r2
FROM forest_runs f
LEFT JOIN runs ON runs.run_id = f.run_id
LEFT JOIN a ON a.run_id = f.run_id
LEFT JOIN m ON m.run_id = f.run_id"""

_EXPLODED_IMPORTANCES = """(SELECT run_id, job, feature_names, unnest(importances) AS imp,
         unnest(range(0, len(importances))) AS idx FROM forest_runs)"""

FEATURE_RANKING_BY_INDEX_SQL = f"""
SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY imp DESC, idx) AS INTEGER) AS rank,
       CAST(idx AS INTEGER) AS feature_index, imp AS importance
FROM {_EXPLODED_IMPORTANCES}"""

FEATURE_RANKING_BY_NAME_SQL = f"""
SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY imp DESC, idx) AS INTEGER) AS rank,
       feature_names[idx + 1] AS feature, imp AS importance
FROM {_EXPLODED_IMPORTANCES}"""

MEAN_IMPORTANCE_BY_JOB_SQL = f"""
SELECT job, CAST(idx AS INTEGER) AS feature_index, count(imp) AS runs, avg(imp) AS mean_importance
FROM {_EXPLODED_IMPORTANCES} GROUP BY job, idx"""

CV_CANDIDATE_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM cv_results)
SELECT run_id, candidate_id, max_bins, max_depth, num_trees, impurity, count(metric_value) AS folds,
       avg(metric_value) AS mean_metric, stddev_samp(metric_value) AS stddev_metric
FROM d GROUP BY run_id, candidate_id, max_bins, max_depth, num_trees, impurity"""

BEST_CV_CANDIDATE_SQL = f"""
WITH s AS ({CV_CANDIDATE_SUMMARY_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY round(mean_metric, 10) DESC, candidate_id) AS k
      FROM s WHERE mean_metric IS NOT NULL)
SELECT run_id, candidate_id, max_bins, max_depth, num_trees, impurity, mean_metric, folds FROM r WHERE k = 1"""
