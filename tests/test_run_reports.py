import pytest
from pyspark.sql import functions as F

from airlens.operators import metrics
from airlens.plans import run_reports as rr
from oracle import oracle_check

ORACLE_CASES = [
    (rr.scored_rows_dedup, rr.SCORED_ROWS_DEDUP_SQL),
    (rr.auc_from_scores_by_run, rr.AUC_FROM_SCORES_BY_RUN_SQL),
    (rr.auc_from_predictions_by_run, rr.AUC_FROM_PREDICTIONS_BY_RUN_SQL),
    (rr.binned_auc_by_run, rr.BINNED_AUC_BY_RUN_SQL),
    (rr.confusion_matrix_by_run, rr.CONFUSION_MATRIX_BY_RUN_SQL),
    (rr.regression_metrics_by_run, rr.REGRESSION_METRICS_BY_RUN_SQL),
    (rr.auc_confidence_by_run, rr.AUC_CONFIDENCE_BY_RUN_SQL),
    (rr.tuned_auc_gain, rr.TUNED_AUC_GAIN_SQL),
    (rr.run_evaluation_report, rr.RUN_EVALUATION_REPORT_SQL),
    (rr.feature_ranking_by_index, rr.FEATURE_RANKING_BY_INDEX_SQL),
    (rr.feature_ranking_by_name, rr.FEATURE_RANKING_BY_NAME_SQL),
    (rr.mean_importance_by_job, rr.MEAN_IMPORTANCE_BY_JOB_SQL),
    (rr.cv_candidate_summary, rr.CV_CANDIDATE_SUMMARY_SQL),
    (rr.best_cv_candidate, rr.BEST_CV_CANDIDATE_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_matches_sql(spark, sf001, query, sql):
    oracle_check(query(spark, sf001), sf001, sql)


SCHEMA = ("run_id bigint, county_id bigint, yr int, label double, raw_prediction array<double>, "
          "probability array<double>, prediction double")


def _scores(spark, labels, scores, preds, run_id=7, copies=()):
    rows = [(run_id, i, 2000, float(y), [1 - s, s], [1 - s, s], float(p))
            for i, (y, s, p) in enumerate(zip(labels, scores, preds))]
    rows += [rows[i] for i in copies]
    return spark.createDataFrame(rows, SCHEMA)


LABELS = [1, 1, 0, 0, 1, 0, 0, 0]
SCORES = [0.9, 0.8, 0.8, 0.6, 0.4, 0.3, 0.3, 0.1]
PREDS = [1, 1, 1, 1, 0, 0, 0, 0]


def test_worked_example(spark):
    df = _scores(spark, LABELS, SCORES, PREDS, copies=(0, 3, 3))
    auc = metrics.auc_from_scores(df).collect()[0]
    assert (auc.rows, auc.positives, auc.negatives) == (8, 3, 5)
    assert auc.auc_roc == pytest.approx(0.833333, abs=1e-6)
    hard = metrics.auc_from_predictions(df).collect()[0]
    assert hard.auc_roc_hard == pytest.approx(0.633333, abs=1e-6)
    reg = metrics.regression_metrics(df).collect()[0]
    assert reg.mse == pytest.approx(0.375) and reg.mae == pytest.approx(0.375)
    assert reg.rmse == pytest.approx(0.612372, abs=1e-6)
    assert reg.r2 == pytest.approx(-0.6) and reg.explained_variance == pytest.approx(0.265625)
    cm = {(r.label, r.prediction): r["count"] for r in metrics.confusion_matrix(df).collect()}
    assert cm == {(0.0, 0.0): 3, (0.0, 1.0): 2, (1.0, 0.0): 1, (1.0, 1.0): 2}


def test_auc_confidence(spark):
    got = metrics.auc_confidence(_scores(spark, LABELS, SCORES, PREDS, copies=(0, 3))).first()
    assert (round(got.auc_roc, 6), round(got.std_error, 6)) == (0.833333, 0.159861)
    assert got.ci_low == pytest.approx(got.auc_roc - 1.96 * got.std_error)
    swapped = metrics.auc_confidence(_scores(spark, [1 - y for y in LABELS], SCORES, PREDS)).first()
    assert swapped.std_error == pytest.approx(got.std_error)
    single = metrics.auc_confidence(_scores(spark, [1, 0, 0], [0.9, 0.8, 0.1], [1, 1, 0])).first()
    assert single.auc_roc == 1 and single.std_error is None and single.ci_low is None


def test_swapped_labels_give_complement(spark):
    df = _scores(spark, [1 - y for y in LABELS], SCORES, PREDS)
    assert metrics.auc_from_scores(df).collect()[0].auc_roc == pytest.approx(1 - 0.833333, abs=1e-6)


def test_undefined_metrics_are_null(spark):
    one_class = _scores(spark, [0, 0, 0], [0.1, 0.5, 0.9], [0, 0, 1])
    assert metrics.auc_from_scores(one_class).collect()[0].auc_roc is None
    assert metrics.regression_metrics(one_class).collect()[0].r2 is None
    three = spark.createDataFrame([(1, 1, 2000, 2.0, [1.0, 1.0, 1.0], [0.3, 0.3, 0.4], 2.0),
                                   (1, 2, 2000, 0.0, [1.0, 1.0, 1.0], [0.5, 0.3, 0.2], 0.0),
                                   (1, 3, 2000, 1.0, [1.0, 1.0, 1.0], [0.2, 0.5, 0.3], 1.0)], SCHEMA)
    assert metrics.auc_from_scores(three).collect()[0].auc_roc is None
    cells = metrics.confusion_matrix(three).collect()
    assert len(cells) == 9 and sum(r["count"] for r in cells) == 3


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_auc_exact_with_very_many_scores(spark, adaptive):
    """Enough distinct scores that two samplings of range boundaries would differ."""
    score = F.pmod(F.xxhash64("id"), F.lit(1 << 40)) / float(1 << 40)
    # A few neighbouring scores hold most rows of the second half.
    score = F.when(F.col("id") % 2 == 0, score).otherwise(0.5 + (F.col("id") % 3) * 1e-9)
    rows = spark.range(800_000).withColumn("s", score).select(
        F.lit(1).alias("run_id"), F.col("id").alias("county_id"), F.lit(2000).alias("yr"),
        (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(100)) < 20 + 30 * F.col("s")).cast("double").alias("label"),
        F.array(1 - F.col("s"), F.col("s")).alias("probability"), F.lit(0.0).alias("prediction"))
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        got = metrics.auc_from_scores(rows).collect()[0].auc_roc
        approx = metrics.binned_auc(rows).collect()[0].auc_roc_approx
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    held = rows.select("label", F.col("probability")[1].alias("s")).toPandas()
    ranks, positive = held["s"].rank(), held["label"] == 1
    n = positive.sum()
    want = (ranks[positive].sum() - n * (n + 1) / 2) / (n * (len(held) - n))
    assert got == pytest.approx(want, abs=1e-9)
    assert abs(approx - want) < 0.01


def test_binned_auc_exact_with_few_scores(spark, sf001):
    exact = {r.run_id: r.auc_roc for r in rr.auc_from_scores_by_run(spark, sf001).collect()}
    approx = {r.run_id: r.auc_roc_approx for r in rr.binned_auc_by_run(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert (v is None) == (approx[k] is None)
        if v is not None:
            assert abs(v - approx[k]) < 0.01
