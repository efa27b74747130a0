"""Held-out evaluation of scored rows, per run.

Input is a scored-rows table: run_id, county_id, yr, label, raw_prediction,
probability, prediction.  Retried writes leave exact copies of some rows, so
every metric first reduces the rows to one per (run_id, county_id, yr).

The full table is read once: distinct rows are counted per (run, label,
prediction, score) and that small table is checkpointed; every metric is a
function of these counts.  ROC AUC is computed exactly and fully distributed:
the counts are reduced to one row per (run, distinct score), then
range-partitioned on (run, score).
Each partition computes running counts for its slice; a small table of
per-partition totals turns those into run-wide running counts.  No run,
however large, is ever gathered into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.session import shared_folder

KEY = ("run_id", "county_id", "yr")
MAX_BINS = 1000


def dedup_scored_rows(scores: DataFrame) -> DataFrame:
    """One row per (run_id, county_id, yr); copies left by retries are dropped.

    Copies are identical in every column, so a plain distinct keeps exactly
    one of each and aggregates without buffers, with map-side partial
    aggregation.
    """
    return scores.distinct()


def scored_base(scores: DataFrame, key=KEY) -> DataFrame:
    """Distinct scored rows reduced to the columns the metrics read.

    ``key`` names one scored row within a run (run_id first).  ``score`` is
    the probability of class 1; ``n_prob`` the number of classes.
    Projecting before the distinct keeps the shuffle narrow.
    """
    return scores.select(
        *key, F.col("label").cast("double").alias("label"),
        F.col("prediction").cast("double").alias("prediction"),
        F.get(F.col("probability"), 1).alias("score"), F.size("probability").alias("n_prob"),
    ).distinct()


def score_cells(scores: DataFrame, key=KEY) -> DataFrame:
    """Distinct scored rows counted per (run, label, prediction, score, classes).

    Every metric below is a function of these counts, so the full table is
    read, deduplicated and reduced once; the result is small (per run: the
    classes squared times the distinct scores).
    """
    return scored_base(scores, key).groupBy("run_id", "label", "prediction", "score", "n_prob").agg(
        F.count(F.lit(1)).alias("n"))


def prediction_cells(scores: DataFrame, key=KEY) -> DataFrame:
    """Distinct scored rows counted per (run, label, prediction): classes squared rows per run."""
    return scored_base(scores, key).groupBy("run_id", "label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def reduced_cells(scores: DataFrame, key=KEY) -> DataFrame:
    """``score_cells`` written once to the shared checkpoint folder.

    The metrics read the reduced table in several branches; checkpointing it
    keeps each branch from repeating the scan and the deduplication, and the
    written copy survives the loss of an executor.
    """
    shared_folder(scores.sparkSession)
    return score_cells(scores, key).checkpoint(eager=True)


def run_counts(cells: DataFrame) -> DataFrame:
    """Per run: rows, positives, negatives and whether the run is binary."""
    is_binary = F.col("label").isin(0.0, 1.0) & (F.col("n_prob") == 2)
    return cells.groupBy("run_id").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("label") == 1.0, F.col("n")).otherwise(0)).alias("positives"),
        F.sum(F.when(F.col("label") == 0.0, F.col("n")).otherwise(0)).alias("negatives"),
        F.bool_and(is_binary).alias("is_binary"),
    )


def ranked_score_counts(cells: DataFrame) -> DataFrame:
    """One row per (run, distinct score) with run-wide running counts.

    Columns: run_id, score, pos, neg, neg_below (negatives of the run with a
    lower score), pos_below, rank (number of distinct scores of the run below this one).
    """
    per_score = cells.where(F.col("score").isNotNull()).groupBy("run_id", "score").agg(
        F.sum(F.when(F.col("label") == 1.0, F.col("n")).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col("label") == 0.0, F.col("n")).otherwise(0)).alias("neg"),
    )
    # Contiguous, ordered slices of (run, score); the partition index names the slice.
    # Range boundaries are sampled anew for every plan, so the slices are written once and both branches read them.
    sliced = per_score.repartitionByRange("run_id", "score").withColumn("blk", F.spark_partition_id()).checkpoint(eager=True)
    ordered = Window.partitionBy("run_id", "blk").orderBy("score")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.select(
        "run_id", "score", "pos", "neg", "blk",
        F.coalesce(F.sum("neg").over(before), F.lit(0)).alias("neg_local"),
        F.coalesce(F.sum("pos").over(before), F.lit(0)).alias("pos_local"),
        (F.row_number().over(ordered) - 1).alias("rank_local"),
    )
    # Per slice totals: at most (slices + runs) rows.
    totals = local.groupBy("run_id", "blk").agg(
        F.min("score").alias("lo"), F.sum("neg").alias("blk_neg"), F.sum("pos").alias("blk_pos"), F.count(F.lit(1)).alias("blk_n"))
    prior = Window.partitionBy("run_id").orderBy("lo").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "run_id", "blk",
        F.coalesce(F.sum("blk_neg").over(prior), F.lit(0)).alias("neg_off"),
        F.coalesce(F.sum("blk_pos").over(prior), F.lit(0)).alias("pos_off"),
        F.coalesce(F.sum("blk_n").over(prior), F.lit(0)).alias("rank_off"),
    )
    joined = local.join(offsets, ["run_id", "blk"])
    return joined.select(
        "run_id", "score", "pos", "neg",
        (F.col("neg_local") + F.col("neg_off")).alias("neg_below"),
        (F.col("pos_local") + F.col("pos_off")).alias("pos_below"),
        (F.col("rank_local") + F.col("rank_off")).alias("rank"),
    )


def _auc_sum(pos: Column, neg: Column, neg_below: Column) -> Column:
    """Positive-over-negative pairs, ties counting one half."""
    return F.sum(pos.cast("double") * neg_below + F.lit(0.5) * pos * neg)


def _defined(value: Column) -> Column:
    ok = F.col("is_binary") & (F.col("positives") > 0) & (F.col("negatives") > 0)
    return F.when(ok, value)


def auc_from_scores(scores: DataFrame, key=KEY) -> DataFrame:
    """Exact ROC AUC per run: P(positive outscores negative), ties one half.

    Columns: run_id, rows, positives, negatives, auc_roc (null unless the
    run is binary and has both classes).
    """
    return auc_from_cells(reduced_cells(scores, key))


def auc_from_cells(cells: DataFrame) -> DataFrame:
    counts = run_counts(cells)
    ranked = ranked_score_counts(cells)
    num = ranked.groupBy("run_id").agg(_auc_sum(F.col("pos"), F.col("neg"), F.col("neg_below")).alias("num"))
    out = counts.join(num, "run_id", "left")
    auc = F.col("num") / (F.col("positives").cast("double") * F.col("negatives"))
    return out.select("run_id", F.col("rows").cast("bigint").alias("rows"),
                      F.col("positives").cast("bigint").alias("positives"),
                      F.col("negatives").cast("bigint").alias("negatives"), _defined(auc).alias("auc_roc"))


def auc_confidence(scores: DataFrame, key=KEY) -> DataFrame:
    """ROC AUC per run with its standard error and 95 % confidence interval.

    The error follows from how much single rows vary: a positive row's placement
    is the share of negatives it outscores, a negative row's the share of
    positives above it (ties count half); the mean of either is the AUC.  Null
    unless the run is binary and has two rows of each class.
    """
    cells = reduced_cells(scores, key)
    aucs = auc_from_cells(cells).select("run_id", "positives", "negatives", "auc_roc")
    ranked = ranked_score_counts(cells).join(aucs, "run_id")
    half = lambda c: F.lit(0.5) * F.col(c)
    of_positive = (F.col("neg_below") + half("neg")) / F.col("negatives")
    of_negative = (F.col("positives") - F.col("pos_below") - half("pos")) / F.col("positives")
    spread = lambda n, placement: F.sum(F.col(n) * F.pow(placement - F.col("auc_roc"), F.lit(2)))
    squares = ranked.where("auc_roc is not null").groupBy("run_id").agg(
        spread("pos", of_positive).alias("p"), spread("neg", of_negative).alias("n"))
    variance = lambda total, count: F.col(total) / (F.col(count) - 1) / F.col(count)
    error = F.when((F.col("positives") > 1) & (F.col("negatives") > 1),
                   F.sqrt(variance("p", "positives") + variance("n", "negatives")))
    reach = F.lit(1.96) * F.col("std_error")
    return aucs.join(squares, "run_id", "left").withColumn("std_error", error).select(
        "run_id", "auc_roc", "std_error", (F.col("auc_roc") - reach).alias("ci_low"), (F.col("auc_roc") + reach).alias("ci_high"))


def binned_auc(scores: DataFrame, max_bins: int = MAX_BINS, key=KEY) -> DataFrame:
    """ROC AUC per run from a curve of at most ``max_bins`` score thresholds.

    With at most ``max_bins`` distinct scores every score is a point and the
    result is exact.  Otherwise neighbouring scores share a point while they lie in
    the same step of the running shares of positives and negatives, so no point
    covers many rows besides those of a single score.
    """
    cells = reduced_cells(scores, key)
    counts = run_counts(cells)
    ranked = ranked_score_counts(cells)
    # Distinct scores per run come from a grouped count, not a window over rows.
    n_scores = ranked.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))
    share = lambda below, total: F.floor(F.col(below) * F.lit(max_bins // 2 - 1) / F.greatest(F.col(total), F.lit(1)))
    binned = ranked.join(n_scores, "run_id").join(counts.select("run_id", "positives", "negatives"), "run_id").withColumn(
        "bin", F.when(F.col("n") <= max_bins, F.col("rank")).otherwise(
            share("pos_below", "positives") + share("neg_below", "negatives")))
    per_bin = binned.groupBy("run_id", "bin").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.min("neg_below").alias("neg_below"))
    num = per_bin.groupBy("run_id").agg(_auc_sum(F.col("pos"), F.col("neg"), F.col("neg_below")).alias("num"))
    out = counts.join(num, "run_id", "left")
    auc = F.col("num") / (F.col("positives").cast("double") * F.col("negatives"))
    return out.select("run_id", _defined(auc).alias("auc_roc_approx"))


def operating_points(scores: DataFrame, key=KEY) -> DataFrame:
    """Per run the score threshold with the highest mean of tpr and tnr.

    Rows scoring at least the threshold count as positive.  Thresholds are compared
    as exact integers, ties go to the higher one.  Null unless the run is binary
    and has both classes.
    """
    cells = reduced_cells(scores, key)
    counts = run_counts(cells)
    exact = lambda c: c.cast("decimal(18,0)")
    tp, tn = F.col("positives") - F.col("pos_below"), F.col("neg_below")
    gain = exact(tp) * exact(F.col("negatives")) + exact(tn) * exact(F.col("positives"))
    best = ranked_score_counts(cells).join(counts.select("run_id", "positives", "negatives"), "run_id").groupBy("run_id").agg(
        F.max(F.struct(gain.alias("gain"), "score", tp.alias("tp"), tn.alias("tn"))).alias("best"))
    tpr, tnr = F.col("best.tp") / F.col("positives"), F.col("best.tn") / F.col("negatives")
    return counts.join(best, "run_id", "left").select(
        "run_id", _defined(F.col("best.score")).alias("threshold"), _defined(tpr).alias("tpr"), _defined(tnr).alias("tnr"),
        _defined((tpr + tnr) / 2).alias("auc_roc_hard"))


def auc_from_predictions(scores: DataFrame, key=KEY) -> DataFrame:
    """ROC AUC of hard predictions per run: (TPR + TNR) / 2."""
    cells = score_cells(scores, key)
    n = F.col("n")
    y, p = F.col("label"), F.col("prediction")
    agg = cells.groupBy("run_id").agg(
        F.sum(F.when(y == 1.0, n).otherwise(0)).alias("positives"),
        F.sum(F.when(y == 0.0, n).otherwise(0)).alias("negatives"),
        F.sum(F.when((y == 1.0) & (p == 1.0), n).otherwise(0)).alias("tp"),
        F.sum(F.when((y == 0.0) & (p == 0.0), n).otherwise(0)).alias("tn"),
        F.bool_and(y.isin(0.0, 1.0) & (F.col("n_prob") == 2)).alias("is_binary"),
    )
    tpr = _defined(F.col("tp") / F.col("positives"))
    tnr = _defined(F.col("tn") / F.col("negatives"))
    return agg.select("run_id", tpr.alias("tpr"), tnr.alias("tnr"), ((tpr + tnr) / 2).alias("auc_roc_hard"))


def confusion_matrix(scores: DataFrame, with_empty: bool = True, key=KEY) -> DataFrame:
    """Counts per run, label and prediction.

    With ``with_empty`` every (label, prediction) pair of the run's classes
    appears, zero counts included; the classes of a run are the distinct
    values among its labels and predictions, so the added cells number at
    most classes squared per run.
    """
    counts = prediction_cells(scores, key).withColumnRenamed("n", "count")
    if not with_empty:
        return counts
    shared_folder(scores.sparkSession)
    counts = counts.checkpoint(eager=True)
    classes = counts.select("run_id", F.col("label").alias("c")).union(
        counts.select("run_id", F.col("prediction").alias("c"))).distinct()
    grid = classes.alias("a").join(classes.alias("b"), "run_id").select(
        "run_id", F.col("a.c").alias("label"), F.col("b.c").alias("prediction"))
    return grid.join(counts, ["run_id", "label", "prediction"], "left").select(
        "run_id", "label", "prediction", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def regression_metrics(scores: DataFrame, key=KEY) -> DataFrame:
    """MSE, MAE, RMSE, R squared and explained variance of prediction on label.

    Explained variance is the mean of (prediction - mean label)^2, not a
    ratio.  R squared is null when every label of the run is equal.
    """
    shared_folder(scores.sparkSession)
    return regression_from_cells(prediction_cells(scores, key).checkpoint(eager=True))


def regression_from_cells(cells: DataFrame) -> DataFrame:
    """Two passes over the counted cells: run means, then squared deviations."""
    n, y, p = F.col("n"), F.col("label"), F.col("prediction")
    cells = cells.groupBy("run_id", "label", "prediction").agg(F.sum("n").alias("n"))
    means = cells.groupBy("run_id").agg(
        F.sum("n").alias("total"), (F.sum(n * y) / F.sum("n")).alias("mean_y"))
    agg = cells.join(means, "run_id").groupBy("run_id", "total").agg(
        (F.sum(n * F.pow(p - y, 2)) / F.col("total")).alias("mse"),
        (F.sum(n * F.abs(p - y)) / F.col("total")).alias("mae"),
        (F.sum(n * F.pow(y - F.col("mean_y"), 2)) / F.col("total")).alias("var_y"),
        (F.sum(n * F.pow(p - F.col("mean_y"), 2)) / F.col("total")).alias("ev"),
    )
    r2 = F.when(F.col("var_y") > 0, 1 - F.col("mse") / F.col("var_y"))
    return agg.select("run_id", "mse", "mae", F.sqrt("mse").alias("rmse"), r2.alias("r2"),
                      F.col("ev").alias("explained_variance"))


def run_evaluation_report(runs: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per run: its settings with held-out AUC, MSE, R squared and rows."""
    cells = reduced_cells(scores)
    auc = auc_from_cells(cells).select("run_id", F.col("rows").alias("scored_rows"), "auc_roc")
    reg = regression_from_cells(cells).select("run_id", "mse", "r2")
    settings = runs.select("run_id", "job", "stage", "impurity", "max_depth", "num_trees", "max_bins")
    joined = settings.join(auc, "run_id", "left").join(reg, "run_id", "left")
    return joined.select(
        "run_id", "job", "stage", "impurity", "max_depth", "num_trees", "max_bins",
        F.coalesce(F.col("scored_rows"), F.lit(0)).cast("bigint").alias("scored_rows"),
        "auc_roc", "mse", "r2",
    )
