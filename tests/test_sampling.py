import math

import pytest
from pyspark.sql import functions as F

from airlens.operators import sampling
from airlens.plans import sampling_reports as sr
from oracle import oracle_check

ORACLE_CASES = [
    (sr.train_test_split, sr.TRAIN_TEST_SPLIT_SQL),
    (sr.cv_fold_assignment, sr.CV_FOLD_ASSIGNMENT_SQL),
    (sr.split_class_counts, sr.SPLIT_CLASS_COUNTS_SQL),
    (sr.poisson_resample, sr.POISSON_RESAMPLE_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_matches_sql(spark, sf001, query, sql):
    oracle_check(query(spark, sf001), sf001, sql)


def test_split_share_and_grouping(spark, sf001):
    from airlens.plans.labelled_reports import _resp
    rows = sampling.assign_split(_resp(spark, sf001, keys=True), 0.7)
    per_group = rows.groupBy("county_id", "year").agg(F.count_distinct("split").alias("sides"),
                                                      F.first("split").alias("split"))
    assert per_group.where("sides > 1").count() == 0
    n = per_group.count()
    share = per_group.where("split = 'train'").count() / n
    assert abs(share - 0.7) <= 3 * math.sqrt(0.21 / n)


def test_split_ignores_partitioning(spark, sf001):
    from airlens.plans.labelled_reports import _resp
    rows = _resp(spark, sf001, keys=True)
    a, b = (sampling.assign_split(r, 0.7) for r in (rows.coalesce(1), rows.repartition(7, "line_no")))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fold_balance(spark, sf001):
    from airlens.plans.labelled_reports import _resp
    rows = sampling.assign_folds(_resp(spark, sf001, keys=True))
    groups = rows.select("county_id", "year", "fold").distinct()
    assert groups.groupBy("county_id", "year").count().where("count > 1").count() == 0
    n = groups.count()
    for r in groups.groupBy("fold").count().collect():
        assert 0 <= r.fold <= 9
        assert abs(r["count"] - n / 10) <= 4 * math.sqrt(0.09 * n)


def test_poisson_laws(spark, sf001):
    out = sr.poisson_resample(spark, sf001)
    n = sr._cardio(spark, sf001).count()
    f = sr.RESAMPLE_FRACTION
    total = out.count()
    assert abs(total - n * f) <= 4 * math.sqrt(n * f)
    kept = out.select("path", "line_no").distinct().count()
    p0 = math.exp(-f)
    assert abs((n - kept) / n - p0) <= 4 * math.sqrt(p0 * (1 - p0) / n)
    assert out.groupBy("path", "line_no").agg(F.max("copy").alias("m"), F.count("*").alias("c")) \
        .where("m != c").count() == 0


def test_rebalance_keeps_rare_rows(spark, sf001):
    out = sr.class_rebalance(spark, sf001)
    rare = out.where("index = 1")
    assert rare.where("copy != 1").count() == 0
    from airlens.plans.labelled_reports import class_counts_minority_share
    c = class_counts_minority_share(spark, sf001).first()
    assert rare.count() == c.index1_rows
    n0, n1 = c.index0_rows, c.index1_rows
    f = n1 / (n0 + n1)
    common = out.where("index = 0").count()
    assert abs(common - n0 * f) <= 4 * math.sqrt(n0 * f)
    assert out.where("index >= 2").count() == 0
