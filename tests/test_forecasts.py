"""Training rows from archives, forecasts, tests on later years, shuffled features and versioned output."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from airlens.layouts import FEATURES, ForestPreset
from airlens.operators.shuffling import numbered_by_draw, shuffled_features

SMALL = ForestPreset("gini", 4, 15)


def made_up_years(spark, classes=2):
    """Made-up county-years whose class follows the number of good days."""
    rows = []
    for county in range(60):
        for year in range(2000, 2004):
            kind = (county + year) % 3
            rows.append((county, year, float(kind if classes == 3 else kind == 2), kind * 50.0 + (county * 7 + year) % 40,
                         *[float(county % 5 + i) for i in range(14)]))
    return spark.createDataFrame(rows, f"county_id long, year int, label double, {', '.join(f'{f} double' for f in FEATURES)}")


@pytest.fixture(scope="module")
def keyed(spark):
    rows = [(f"p{i % 3}", i, float(i % 2), [float(i), float(i % 4), 7.0]) for i in range(300)]
    return spark.createDataFrame(rows, "path string, line_no long, label_index double, features array<double>")


def test_numbers_follow_the_draw_without_gaps(keyed):
    draw = (F.col("line_no") * 37 % 300) / 300
    for cells in (1, 7):
        got = numbered_by_draw(keyed, draw, cells, "place").collect()
        assert [r.place for r in sorted(got, key=lambda r: r.line_no * 37 % 300)] == list(range(300))


def test_shuffling_deals_every_value_once(keyed):
    names = ("first", "second", "third")
    got = sorted(map(tuple, shuffled_features(keyed, names, 5).select("shuffled", "line_no", "features").collect()))
    again = shuffled_features(keyed.repartition(5), names, 5).select("shuffled", "line_no", "features").collect()
    assert got == sorted(map(tuple, again)) and len(got) == 900
    own = {r.line_no: r.features for r in keyed.collect()}
    for feature in range(3):
        dealt = [(line, values) for f, line, values in got if f == feature]
        assert Counter(v[feature] for _, v in dealt) == Counter(v[feature] for v in own.values())
        assert all(v[k] == own[line][k] for line, v in dealt for k in range(3) if k != feature)
    assert sum(own[line][0] == v[0] for f, line, v in got if f == 0) < 15
