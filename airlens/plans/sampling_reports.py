"""Splits, folds, resampling and rebalancing over the labelled files.

Functions take a session and the folder of tables.  The ``*_SQL`` constants
restate the draws in plain SQL: a draw is the first 32 bits of an MD5 over
seed, purpose and key, so any engine can reproduce it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.functions.draws import poisson_cdf
from airlens.layouts import MORTALITY_TRAIN_FRACTION, SPLIT_SEED
from airlens.operators import features as feat
from airlens.operators import sampling
from airlens.plans.labelled_reports import CARDIO_ROWS_SQL, RESP_ROWS_SQL, _cardio, _resp

RESAMPLE_FRACTION = 0.2


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each respiratory row's side of the 70/30 split, keyed by county-year."""
    rows = _resp(spark, tables_dir, keys=True)
    return sampling.assign_split(rows, MORTALITY_TRAIN_FRACTION, SPLIT_SEED).select("path", "line_no", "split")


def cv_fold_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each respiratory row's cross-validation fold (0-9), keyed by county-year."""
    rows = _resp(spark, tables_dir, keys=True)
    return sampling.assign_folds(rows, 10, SPLIT_SEED).select("path", "line_no", "fold")


def poisson_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cardiovascular rows sampled with replacement, Poisson(0.2) copies each."""
    rows = _cardio(spark, tables_dir).select("path", "line_no")
    return sampling.poisson_copies(rows, RESAMPLE_FRACTION, SPLIT_SEED).select(
        "path", "line_no", F.col("copy").cast("int").alias("copy"))


def class_rebalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cardiovascular rows rebalanced: rare class kept once, common class resampled."""
    rows = _cardio(spark, tables_dir)
    # One pass over the file gives both the class index and the class counts.
    # Rows of further classes are dropped, so only the two most frequent values matter.
    top = feat.class_frequencies(rows, "mortalityclass").orderBy("index").limit(2).collect()
    mapping = [(r["mortalityclass"], r["index"], r["rows"]) for r in top]
    n0 = sum(n for _, index, n in mapping if index == 0)
    n1 = sum(n for _, index, n in mapping if index == 1)
    indexed = rows.select("path", "line_no", feat.index_expr("mortalityclass", mapping).alias("index")).where(
        "index is not null")
    out = sampling.rebalance(indexed, SPLIT_SEED, "index", fraction=n1 / (n0 + n1) if n0 + n1 else 0.0)
    return out.select("path", "line_no", "index", F.col("copy").cast("int").alias("copy"))


def split_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per split side and class index, from one pass over the file."""
    rows = _resp(spark, tables_dir, keys=True)
    sided = sampling.assign_split(rows, MORTALITY_TRAIN_FRACTION, SPLIT_SEED)
    # One row per (side, class value); the class index is ranked from the same counts.
    counted = sided.groupBy("split", "label").agg(F.count(F.lit(1)).alias("rows"))
    freq = feat.class_frequencies_from_counts(counted.groupBy("label").agg(F.sum("rows").alias("rows")), "label")
    joined = counted.join(freq.select("label", "index"), "label")
    return joined.groupBy("split", "index").agg(F.sum("rows").alias("rows"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

def _draw_sql(purpose: str, *keys: str) -> str:
    parts = ", ".join([f"'{SPLIT_SEED}'", f"'{purpose}'"] + [f"CAST({k} AS VARCHAR)" for k in keys])
    return f"(CAST('0x' || substr(md5(concat_ws('|', {parts})), 1, 8) AS BIGINT) / 4294967296.0)"


def _poisson_case_sql(u: str, mean: float) -> str:
    cdf = poisson_cdf(mean)
    whens = " ".join(f"WHEN {u} < {c!r} THEN {k}" for k, c in enumerate(cdf))
    return f"CASE {whens} ELSE {len(cdf)} END"


TRAIN_TEST_SPLIT_SQL = f"""WITH {RESP_ROWS_SQL}
SELECT path, line_no,
       CASE WHEN {_draw_sql("split", "county_id", "year")} < {MORTALITY_TRAIN_FRACTION} THEN 'train'
            ELSE 'test' END AS split
FROM resp_rows"""

CV_FOLD_ASSIGNMENT_SQL = f"""WITH {RESP_ROWS_SQL}
SELECT path, line_no, CAST(least(floor({_draw_sql("fold", "county_id", "year")} * 10), 9) AS INTEGER) AS fold
FROM resp_rows"""

SPLIT_CLASS_COUNTS_SQL = f"""WITH {RESP_ROWS_SQL},
c AS (SELECT label, count(*) AS n FROM resp_rows GROUP BY label),
i AS (SELECT label, CAST(row_number() OVER (ORDER BY n DESC, CAST(label AS VARCHAR)) - 1 AS DOUBLE) AS idx
      FROM c),
s AS (SELECT label, CASE WHEN {_draw_sql("split", "county_id", "year")} < {MORTALITY_TRAIN_FRACTION}
                         THEN 'train' ELSE 'test' END AS split
      FROM resp_rows)
SELECT split, idx AS index, count(*) AS rows FROM s JOIN i ON s.label = i.label GROUP BY split, idx"""


def _poisson_resample_sql() -> str:
    k = _poisson_case_sql(_draw_sql("resample", "path", "line_no"), RESAMPLE_FRACTION)
    return f"""WITH {CARDIO_ROWS_SQL},
k AS (SELECT path, line_no, {k} AS k FROM cardio_rows)
SELECT path, line_no, CAST(unnest(range(1, k + 1)) AS INTEGER) AS copy FROM k WHERE k > 0"""


POISSON_RESAMPLE_SQL = _poisson_resample_sql()
