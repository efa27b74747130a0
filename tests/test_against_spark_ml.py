"""Our metric and indexing operators agree with Spark ML's own evaluators and indexer."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from airlens.operators.features import class_frequencies
from airlens.operators.metrics import auc_from_scores, regression_metrics
from airlens.session import read_table


def test_frequency_index_matches_string_indexer(spark):
    rows = spark.createDataFrame([(v,) for v in [1.0, 1.0, 1.0, 2.0, 2.0, 10.0, 10.0, 0.0, 3.0]], "label double")
    ours = {r["label"]: r["index"] for r in class_frequencies(rows).collect()}
    model = StringIndexer(inputCol="label", outputCol="idx", stringOrderType="frequencyDesc").fit(rows)
    theirs = {r.label: r.idx for r in model.transform(rows).distinct().collect()}
    assert ours == theirs


def test_auc_and_regression_match_evaluators(spark, sf001):
    scores = read_table(spark, sf001, "model_scores")
    auc = {r.run_id: r.auc_roc for r in auc_from_scores(scores).collect()}
    reg = {r.run_id: r for r in regression_metrics(scores).collect()}
    distinct = scores.dropDuplicates(["run_id", "county_id", "yr"]).withColumn(
        "prob", array_to_vector("probability")).persist()
    checked = 0
    for run_id, value in sorted(auc.items()):
        rows = distinct.where(F.col("run_id") == run_id)
        if value is None:
            continue
        ev = BinaryClassificationEvaluator(rawPredictionCol="prob", labelCol="label", numBins=0)
        assert value == pytest.approx(ev.evaluate(rows), abs=1e-9)
        pairs = (("mse", "mse"), ("mae", "mae"), ("rmse", "rmse"), ("r2", "r2"), ("var", "explained_variance"))
        for metric, col in pairs:
            re = RegressionEvaluator(predictionCol="prediction", labelCol="label", metricName=metric)
            assert getattr(reg[run_id], col) == pytest.approx(re.evaluate(rows), abs=1e-9)
        checked += 1
        if checked >= 6:
            break
    distinct.unpersist()
    assert checked >= 3
