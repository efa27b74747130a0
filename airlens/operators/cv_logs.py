"""Summaries of logged cross-validation results.

A log row is one (run, candidate, fold) result.  Rows logged twice are exact
copies and count once; folds that failed carry a null metric and are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARAMS = ("max_bins", "max_depth", "num_trees", "impurity")


def _summary(results: DataFrame) -> DataFrame:
    distinct = results.select("run_id", "candidate_id", "fold", *PARAMS, "metric_value").distinct()
    # The exact mean (decimal arithmetic) decides ties; float sums in another
    # order could split means that are equal.
    exact = F.col("metric_value").cast("decimal(30,12)")
    return distinct.groupBy("run_id", "candidate_id", *PARAMS).agg(
        F.count("metric_value").alias("folds"),
        F.avg("metric_value").alias("mean_metric"),
        F.avg(exact).alias("_exact_mean"),
        F.stddev_samp("metric_value").alias("stddev_metric"),
    )


def candidate_summary(results: DataFrame) -> DataFrame:
    """Per (run, candidate): parameters, folds with a metric, mean and sample stddev."""
    return _summary(results).select(
        "run_id", "candidate_id", *PARAMS, "folds", "mean_metric", "stddev_metric")


def best_candidate(results: DataFrame) -> DataFrame:
    """Per run, the candidate with the highest mean metric; ties to the smaller id.

    The window holds one run's candidates, a grid's worth of rows.
    """
    summary = _summary(results).where(F.col("mean_metric").isNotNull())
    order = Window.partitionBy("run_id").orderBy(F.desc("_exact_mean"), F.asc("candidate_id"))
    best = summary.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1)
    return best.select("run_id", "candidate_id", *PARAMS, "mean_metric", "folds")
