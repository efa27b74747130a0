"""Reproducible splitting, fold assignment, resampling and class rebalancing.

All randomness comes from ``airlens.functions.draws.uniform``: a draw is a
pure function of (seed, purpose, row key).  Splits and folds key on the
county-year, so repeated copies of one county-year always land together and
never straddle train and test; resampling keys on the line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.functions.draws import poisson_count, uniform
from airlens.layouts import CV_FOLDS, SPLIT_SEED

GROUP_KEY = ("county_id", "year")
LINE_KEY = ("path", "line_no")


def split_draw(seed: int = SPLIT_SEED, keys=GROUP_KEY):
    return uniform(seed, "split", *[F.col(k) for k in keys])


def assign_split(rows: DataFrame, train_weight: float, seed: int = SPLIT_SEED, keys=GROUP_KEY) -> DataFrame:
    """Add ``split`` = 'train' or 'test'; 'train' with probability train_weight."""
    side = F.when(split_draw(seed, keys) < F.lit(float(train_weight)), F.lit("train")).otherwise(F.lit("test"))
    return rows.withColumn("split", side)


def train_test(rows: DataFrame, train_weight: float, seed: int = SPLIT_SEED, keys=GROUP_KEY):
    """The training and test rows as two DataFrames over the same draw."""
    u = split_draw(seed, keys)
    return rows.where(u < F.lit(float(train_weight))), rows.where(u >= F.lit(float(train_weight)))


def fold_of(folds: int = CV_FOLDS, seed: int = SPLIT_SEED, keys=GROUP_KEY):
    """Fold number 0..folds-1 from its own draw, independent of the split."""
    u = uniform(seed, "fold", *[F.col(k) for k in keys])
    return F.least(F.floor(u * folds), F.lit(folds - 1)).cast("int")


def assign_folds(rows: DataFrame, folds: int = CV_FOLDS, seed: int = SPLIT_SEED, keys=GROUP_KEY) -> DataFrame:
    return rows.withColumn("fold", fold_of(folds, seed, keys))


def poisson_copies(rows: DataFrame, fraction: float, seed: int, keys=LINE_KEY,
                   purpose: str = "resample") -> DataFrame:
    """Sample with replacement: each row appears k ~ Poisson(fraction) times.

    Adds ``copy`` = 1..k; rows with k = 0 are absent.  k depends only on
    (seed, purpose, key), so any partitioning gives the same rows.  The draw
    is computed once per row and the copies come from a generator, so no
    filter can carry the draw's expression into each branch of the CDF.
    """
    drawn = rows.withColumn("_u", uniform(seed, purpose, *[F.col(c) for c in keys]))
    k = poisson_count(F.col("_u"), fraction)
    copies = drawn.select(*rows.columns, F.posexplode(F.array_repeat(F.lit(True), k)).alias("_pos", "_x"))
    return copies.withColumn("copy", F.col("_pos") + 1).drop("_pos", "_x")


def class_counts(indexed: DataFrame, index_col: str = "index") -> tuple[int, int]:
    """(rows with index 0, rows with index 1), from one aggregate."""
    row = indexed.agg(
        F.count_if(F.col(index_col) == 0).alias("n0"), F.count_if(F.col(index_col) == 1).alias("n1")).first()
    return int(row["n0"] or 0), int(row["n1"] or 0)


def rebalance(indexed: DataFrame, seed: int, index_col: str = "index", fraction: float | None = None,
              keys=LINE_KEY) -> DataFrame:
    """Keep every index-1 row once; sample index-0 rows with replacement.

    The index-0 sampling rate defaults to n1 / (n0 + n1), the share of the
    rarer class; pass ``fraction`` to choose another rate (n1 / n0 gives
    equal classes on average).  Rows with index 2 or more are dropped.
    Adds ``copy`` (1-based).  One pass: each row gets its copy count (1,
    a Poisson draw, or 0) and a generator emits the copies.
    """
    if fraction is None:
        n0, n1 = class_counts(indexed, index_col)
        fraction = n1 / (n0 + n1) if n0 + n1 else 0.0
    drawn = indexed.withColumn("_u", uniform(seed, "rebalance", *[F.col(c) for c in keys]))
    k = (F.when(F.col(index_col) == 1, F.lit(1))
         .when(F.col(index_col) == 0, poisson_count(F.col("_u"), fraction))
         .otherwise(F.lit(0)))
    copies = drawn.select(*indexed.columns, F.posexplode(F.array_repeat(F.lit(True), k)).alias("_pos", "_x"))
    return copies.withColumn("copy", F.col("_pos") + 1).drop("_pos", "_x")
