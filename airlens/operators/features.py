"""Feature preparation: vector assembly, class indexing, categorical detection."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.layouts import FEATURES

# More distinct class values than this is not a classification input.
MAX_CLASSES = 1000


def feature_array(features=FEATURES) -> Column:
    """The features as one array<double> in vector order; null or NaN fails."""
    checked = [
        F.when(F.col(c).isNull() | F.isnan(F.col(c)),
               F.raise_error(F.lit(f"feature {c} is null or NaN"))).otherwise(F.col(c).cast("double"))
        for c in features
    ]
    return F.array(*checked)


def assemble_array(rows: DataFrame, class_col: str = "label", keys=("path", "line_no")) -> DataFrame:
    """Keys, class and the 15 features as one unscaled array column ``features``."""
    return rows.select(*keys, F.col(class_col), feature_array().alias("features"))


def assemble_vector(rows: DataFrame, output: str = "features") -> DataFrame:
    """Add the 15 features as an ML vector column; null or NaN is an error."""
    return VectorAssembler(inputCols=list(FEATURES), outputCol=output, handleInvalid="error").transform(rows)


def class_frequencies(rows: DataFrame, class_col: str = "label") -> DataFrame:
    """Per class value: rows and its frequency index as a double.

    Index 0 is the most frequent value; equal counts are ordered by the
    value's text form, compared as strings (so 10.0 precedes 2.0).  The
    window runs over the distinct class values only, never over rows.
    """
    counts = rows.groupBy(class_col).agg(F.count(F.lit(1)).alias("rows"))
    return class_frequencies_from_counts(counts, class_col)


def class_frequencies_from_counts(counts: DataFrame, class_col: str = "label") -> DataFrame:
    """Frequency indexes from a (class value, rows) table with one row per value."""
    order = Window.orderBy(F.desc("rows"), F.col(class_col).cast("string"))
    return counts.select(
        class_col, "rows", (F.row_number().over(order) - 1).cast("double").alias("index"))


def class_index_map(rows: DataFrame, class_col: str = "label") -> list[tuple[float, float, int]]:
    """The class-to-index mapping on the driver: [(value, index, rows)].

    The list is small by nature (one entry per class value) and its size is
    checked before it is collected.
    """
    freq = class_frequencies(rows, class_col)
    got = freq.orderBy("index").limit(MAX_CLASSES + 1).collect()
    if len(got) > MAX_CLASSES:
        raise ValueError(f"{class_col} has more than {MAX_CLASSES} distinct values")
    return [(r[class_col], r["index"], r["rows"]) for r in got]


def index_expr(class_col: str, mapping: list[tuple[float, float, int]]) -> Column:
    """A CASE expression mapping class values to their indexes."""
    expr = None
    for value, index, _ in mapping:
        cond = F.col(class_col) == F.lit(value)
        expr = F.when(cond, F.lit(index)) if expr is None else expr.when(cond, F.lit(index))
    return expr if expr is not None else F.lit(None).cast("double")


def require_two_classes(mapping: list[tuple[float, float, int]], class_col: str) -> None:
    if len(mapping) != 2:
        values = [m[0] for m in mapping]
        raise ValueError(f"{class_col} must have exactly two class values, found {len(values)}: {values[:10]}")


def binary_features(rows: DataFrame, features=FEATURES) -> DataFrame:
    """Features with at most two distinct values, which trees treat as categories.

    One row per feature: distinct_values, is_categorical and, for categorical
    features, the values in code order (0.0 first when present, then
    ascending).  Distinct values are found with a partial aggregation on
    (position, value), so a feature with many values never gathers in one task.
    """
    pairs = rows.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("position"), F.col(c).cast("double").alias("value"))
        for i, c in enumerate(features)
    ])))
    distinct = pairs.distinct()
    per = distinct.groupBy("position").agg(
        F.count(F.lit(1)).alias("distinct_values"), F.min("value").alias("lo"), F.max("value").alias("hi"))
    names = rows.sparkSession.createDataFrame(
        [(n, i) for i, n in enumerate(features)], "feature string, position int")
    cats = F.when(F.col("distinct_values") == 0, F.array().cast("array<double>")) \
        .when(F.col("distinct_values") == 1, F.array("lo")) \
        .when(F.col("hi") == 0.0, F.array("hi", "lo")) \
        .otherwise(F.array("lo", "hi"))
    joined = names.join(F.broadcast(per), "position", "left")
    n = F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint")
    return joined.select(
        "feature", F.col("position").cast("int").alias("position"), n.alias("distinct_values"),
        (n <= 2).alias("is_categorical"),
        F.when(n <= 2, F.coalesce(cats, F.array().cast("array<double>"))).alias("categories"),
    )
