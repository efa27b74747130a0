"""Categorical features, other inputs, past years, calibrated scores, drift and paired AUCs.

All county-years and scores are made up for the tests.
"""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from airlens.layouts import CARDIO_COVARIATES, FEATURES, ForestPreset
from airlens.operators.paired_auc import tuned_gain
from airlens.plans import forest_studies

SMALL = ForestPreset("gini", 4, 15)
KEYS = "path string, line_no long, county_id long, year int"
NUMBERS = ", ".join(f"{f} double" for f in FEATURES)


def keyed(spark, class_col, rows):
    """Rows of (county, year, class, features) as a parsed file gives them."""
    return spark.createDataFrame([("p", i, county, year, float(kind), *map(float, values)) for i, (county, year, kind, values) in enumerate(rows)],
                                 f"{KEYS}, {class_col} double, {NUMBERS}")


def cardio_line(i, kind, covariate):
    fields = [str(i), "State", "County", "2001", "300", *(str((i * k) % 37) for k in range(1, 16)), covariate, *["4"] * (len(CARDIO_COVARIATES) - 2), "NA", "", "", str(kind)]
    return "p", i, ",".join(fields)


def test_covariates_tell_what_air_does_not(spark):
    draw = random.Random(2)
    kinds = [int(draw.random() < 0.3) for _ in range(500)]
    lines = [cardio_line(i, kind, "junk" if i % 50 == 0 else str(kind * 100 + draw.randrange(90))) for i, kind in enumerate(kinds)]
    got = {r.feature_set: r for r in forest_studies.confounder_forests(spark.createDataFrame(lines, "path string, line_no long, line string"), SMALL).collect()}
    assert [got[s].features for s in ("air", "covariates", "both")] == [15, 19, 34]
    # The last covariate is never given and the first one is junk in ten lines.
    assert [got[s].filled_values for s in ("air", "covariates", "both")] == [0, 510, 510]
    assert {r.train_rows + r.test_rows for r in got.values()} == {500}
    assert got["air"].auc_roc < 0.7 and got["covariates"].auc_roc > 0.9 and got["both"].auc_roc > 0.9


def test_past_years_are_the_last_copies_of_earlier_ones(spark):
    rows = keyed(spark, "label", [(1, 2000, 0, [10] * 15), (1, 2001, 0, [99] * 15), (1, 2003, 1, [7] * 15), (2, 2001, 1, [5] * 15), (1, 2001, 0, [20] * 15)])
    got = {(r.county_id, r.year): (r.line_no, r.gooddays, r.past_gooddays, r.past_pm10days) for r in forest_studies.with_history(rows).collect()}
    assert got == {(1, 2001): (4, 20.0, 10.0, 10.0), (1, 2003): (2, 7.0, 15.0, 15.0)}


def test_history_beats_the_current_year_where_it_decides(spark):
    draw, rows = random.Random(3), []
    for county in range(150):
        past = draw.randrange(100)
        rows += [(county, 2000, 0, [past] * 15), (county, 2001, past > 60, [draw.randrange(100) for _ in FEATURES])]
    got = {r.feature_set: r for r in forest_studies.history_forests(keyed(spark, "label", rows), SMALL).collect()}
    assert {(r.train_rows, r.test_rows) for r in got.values()} == {(got["both"].train_counties, got["both"].test_counties)}
    assert got["both"].train_rows + got["both"].test_rows == 150 and got["both"].features == 30
    assert got["history"].auc_roc > 0.95 and got["current"].auc_roc < 0.75


def test_one_class_in_the_rows_kept_gives_no_auc(spark):
    rows = [(county, year, year == 2000 and county % 2, [county] * 15) for county in range(40) for year in (2000, 2001)]
    got = forest_studies.history_forests(keyed(spark, "label", rows), SMALL).collect()
    assert [r.auc_roc for r in got] == [None] * 3 and {r.test_index1 for r in got} == {0}


def test_calibrated_scores_match_frequencies(spark):
    draw = random.Random(4)
    values = [[draw.randrange(100) for _ in FEATURES] for _ in range(3000)]
    rows = keyed(spark, "mortalityclass", [(i, 2000, draw.random() < v[0] / 250, v) for i, v in enumerate(values)])
    got = sorted(forest_studies.calibrated_risk(rows, SMALL).collect(), key=lambda r: r.score)
    label, score, calibrated = (np.array([r[c] for r in got]) for c in ("label", "score", "calibrated"))
    assert (np.diff(calibrated) >= 0).all() and calibrated.min() >= 0 and calibrated.max() <= 1
    assert abs(calibrated.mean() - label.mean()) < 0.05 < score.mean() - label.mean()
    assert ((calibrated - label) ** 2).mean() < ((score - label) ** 2).mean() - 0.02
    by_score = {}
    assert all(by_score.setdefault(s, c) == c for s, c in zip(score, calibrated))


def test_calibration_reads_its_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(len(part))
            yield part

    given = keyed(spark, "mortalityclass", [(i, 2000, i % 3 == 0, [i % (7 + j) for j in range(len(FEATURES))]) for i in range(300)])
    forest_studies.calibrated_risk(given.mapInPandas(counted, given.schema), SMALL).collect()
    assert read.value == 300


def test_forests_that_order_rows_alike_gain_nothing(spark):
    runs = spark.createDataFrame([(1, "a", "tuned"), (2, "a", "baseline"), (3, "a", "baseline"), (4, "b", "baseline")], "run_id long, job string, stage string")
    draw, rows = random.Random(6), []
    for county in range(60):
        score, label = draw.randrange(20) / 40, float(draw.random() < 0.4)
        rows += [(1, county, 2000, label, score), (2, county, 2000, label, score / 2 + 0.1), (4, county, 2000, label, 0.5)]
        rows += [(3, county, 2000, label, 0.5)] if label else []
    scores = spark.createDataFrame(rows + rows[:9], "run_id long, county_id long, yr int, label double, score double").select(
        "run_id", "county_id", "yr", "label", F.array(1 - F.col("score"), "score").alias("probability"), F.lit(0.0).alias("prediction"))
    got = {r.other_run_id: r for r in tuned_gain(runs, scores).collect()}
    assert got.keys() == {2, 3} and got[2].shared_rows == 60
    assert (got[2].gain, got[2].std_error) == (0, 0) and 0 < got[2].tuned_auc < 1
    assert (got[3].tuned_auc, got[3].gain, got[3].std_error) == (None, None, None)
    assert tuned_gain(runs, scores.limit(0)).count() == 0
