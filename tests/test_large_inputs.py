"""Work and memory that must not outgrow the input.  All archives and scores are made up for the tests."""

import io
import re
import tracemalloc
import zipfile

import pyarrow as pa
from pyspark.sql import functions as F

from airlens.operators.metrics import scored_base
from airlens.operators.paired_auc import scored_by_both


def test_scored_rows_meet_by_county_year(spark, capsys):
    # Joined by run alone, each row would meet every other forest of its job.
    runs = spark.createDataFrame([(i, "a", "tuned" if i % 2 else "baseline") for i in range(40)], "run_id long, job string, stage string")
    scores = spark.createDataFrame([(i, i // 2, 2000, 1.0, 0.5) for i in range(40)], "run_id long, county_id long, yr int, label double, score double").select(
        "run_id", "county_id", "yr", "label", F.array(1 - F.col("score"), "score").alias("probability"), F.lit(0.0).alias("prediction"))
    both = scored_by_both(runs, scored_base(scores))
    assert {(r.tuned_run_id, r.other_run_id) for r in both.collect()} == {(i + 1, i) for i in range(0, 40, 2)}
    capsys.readouterr()
    both.explain()
    joins = re.findall(r"(?:HashJoin|MergeJoin|NestedLoopJoin|CartesianProduct)(.*)", capsys.readouterr().out)
    assert joins and all("county_id#" in keys or " [run_id#" in keys for keys in joins)
