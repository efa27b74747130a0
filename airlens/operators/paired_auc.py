"""Compare two forests on the rows that both have scored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.operators.metrics import ranked_score_counts, run_counts, scored_base
from airlens.session import shared_folder


def scored_by_both(runs: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows that a tuned and an untuned binary forest of one job scored with equal labels, with both scores.

    Rows meet by job and county-year, so forests of a job that share no row cost nothing.
    """
    binary = run_counts(rows.withColumn("n", F.lit(1))).where("is_binary").select("run_id")
    known = runs.select("run_id", "job", (F.col("stage") == "tuned").alias("tuned")).join(binary, "run_id")
    scored = rows.join(known, "run_id")
    side = lambda tuned, name: scored.where(F.col("tuned") == tuned).select(
        "job", "county_id", "yr", "label", F.col("run_id").alias(f"{name}_run_id"), F.col("score").alias(f"{name}_score"))
    return side(True, "tuned").join(side(False, "other"), ["job", "county_id", "yr", "label"])


def tuned_gain(runs: DataFrame, scores: DataFrame) -> DataFrame:
    """AUC of each tuned forest minus that of each untuned forest of its job, on the county-years both scored.

    The standard error follows from how much single rows vary in placement between
    the two forests: a positive row's placement is the share of negatives it
    outscores, a negative row's the share of positives above it (ties count half).
    AUCs are null without rows of both classes, the error with fewer than two of
    either.  Pairs that share no row are left out.
    """
    shared_folder(scores.sparkSession)
    both = scored_by_both(runs, scored_base(scores))
    pair = F.struct("tuned_run_id", "other_run_id")
    cells = both.groupBy(pair.alias("pair"), "label", "tuned_score", "other_score").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    totals = cells.groupBy("pair").agg(
        F.sum("n").alias("shared_rows"), F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("p"),
        F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("q"))

    # Both sides of all pairs are ranked at once, each as a run of its own.
    sides = cells.select("label", "n", F.inline(F.array(*(
        F.struct(F.struct("pair", F.lit(name).alias("side")).alias("run_id"), F.col(f"{name}_score").alias("score")) for name in ("tuned", "other")))))
    ranked = ranked_score_counts(sides).select(F.col("run_id.pair").alias("pair"), F.col("run_id.side").alias("side"), "score", (
        F.col("neg_below") + F.col("neg") / 2).alias("beaten"), (F.col("pos_below") + F.col("pos") / 2).alias("unbeaten")).checkpoint(eager=True)
    places = lambda name: ranked.where(F.col("side") == name).select(
        "pair", F.col("score").alias(f"{name}_score"), F.struct("beaten", "unbeaten").alias(name))
    placed = cells.join(places("tuned"), ["pair", "tuned_score"]).join(places("other"), ["pair", "other_score"]).join(totals, "pair")
    positive = F.col("label") == 1
    place = lambda name: F.when(positive, F.try_divide(F.col(f"{name}.beaten"), F.col("q"))).otherwise(
        F.try_divide(F.col("p") - F.col(f"{name}.unbeaten"), F.col("p")))
    gain = place("tuned") - place("other")
    total = lambda rows, value: F.sum(F.when(rows, F.col("n") * value).otherwise(0.0))
    sums = placed.groupBy("pair", "shared_rows", "p", "q").agg(
        total(positive, place("tuned")).alias("tuned"), total(positive, place("other")).alias("other"),
        total(positive, gain).alias("p_sum"), total(positive, gain * gain).alias("p_squares"),
        total(~positive, gain).alias("q_sum"), total(~positive, gain * gain).alias("q_squares"))
    defined = (F.col("p") > 0) & (F.col("q") > 0)
    auc = lambda name: F.when(defined, F.col(name) / F.col("p"))
    variance = lambda c: F.greatest(F.col(f"{c}_squares") - F.col(f"{c}_sum") * F.col(f"{c}_sum") / F.col(c), F.lit(0.0)) / (F.col(c) - 1)
    error = F.when((F.col("p") > 1) & (F.col("q") > 1), F.sqrt(variance("p") / F.col("p") + variance("q") / F.col("q")))
    return sums.select("pair.tuned_run_id", "pair.other_run_id", "shared_rows", auc("tuned").alias("tuned_auc"), auc("other").alias("other_auc"),
                       (auc("tuned") - auc("other")).alias("gain"), error.alias("std_error"))
