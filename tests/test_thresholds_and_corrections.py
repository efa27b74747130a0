"""Score thresholds, correlations, corrected county-years and plain decimals."""

import numpy as np

from airlens.operators import metrics
from airlens.plans import labelled_reports


def test_best_threshold(spark):
    scored = zip((1, 1, 0, 0, 1, 0, 0, 0), (.9, .8, .8, .6, .4, .3, .3, .1))
    rows = [(1, i, 2000, float(y), [1 - s, s], float(s >= .5)) for i, (y, s) in enumerate(scored)]
    rows.append((2, 0, 2000, 1.0, [0.5, 0.5], 1.0))  # a run without negatives
    scores = spark.createDataFrame(rows, "run_id long, county_id long, yr int, label double, probability array<double>, prediction double")
    found = {r[0]: tuple(r)[1:] for r in metrics.operating_points(scores).collect()}
    assert found[1] == (0.4, 1.0, 0.6, 0.8)
    assert found[2] == (None,) * 4


def test_correlations_against_numpy(spark, sf001):
    rows = labelled_reports._resp(spark, sf001).toPandas()
    found = labelled_reports.feature_correlation(spark, sf001).collect()
    assert len(found) == 120
    for r in found:
        a, b = rows[r["first"]], rows[r["second"]]
        if a.nunique() < 2 or b.nunique() < 2:
            assert r["correlation"] is None
        else:
            assert abs(r["correlation"] - np.corrcoef(a, b)[0, 1]) < 1e-9
