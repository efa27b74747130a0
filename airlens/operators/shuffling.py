"""Shuffle column values among rows, reproducibly and without gathering them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.functions.draws import uniform

#: Rows, on average, that one task puts in order.
ROWS_PER_CELL = 200_000


def numbered_by_draw(rows: DataFrame, draw: Column, cells: int, name: str, group: str | None = None) -> DataFrame:
    """Add ``name``: each row's place, from 0, in the order of a draw from [0, 1) within its group.

    The draws cut the rows into equal slices; each is ordered by itself and then
    moved up by the size of the slices before it.  Equal draws are ordered by path
    and line_no.
    """
    kept = rows.columns
    dealt = rows.withColumn("_group", F.col(group) if group else F.lit(0)).withColumn("_draw", draw).withColumn(
        "_cell", F.floor(F.col("_draw") * cells))
    before = Window.partitionBy("_group").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("_group", "_cell").agg(F.count(F.lit(1)).alias("_n")).select(
        "_group", "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_group", "_cell").orderBy("_draw", "path", "line_no")
    return dealt.withColumn("_place", F.row_number().over(inside) - 1).join(offsets, ["_group", "_cell"]).select(
        *kept, (F.col("_place") + F.col("_offset")).alias(name))


def shuffled_features(rows: DataFrame, names: tuple[str, ...], seed: int) -> DataFrame:
    """One copy of all rows for each feature, with that feature's values dealt out anew.

    ``rows`` hold path, line_no and the array ``features``; other columns stay.  Adds
    ``shuffled``, the feature's place in the array.  Every value is handed out once.
    The order depends only on the seed, the feature's name, path and line_no.
    """
    cells = max(1, -(-rows.count() // ROWS_PER_CELL))
    key = F.col("path"), F.col("line_no")
    receivers = numbered_by_draw(rows, uniform(seed, "shuffle", *key), cells, "_to")
    values = rows.select(*key, F.posexplode("features").alias("shuffled", "_value"))
    feature = F.get(F.array(*map(F.lit, names)), F.col("shuffled"))
    dealt = numbered_by_draw(values, uniform(seed, "shuffle value", feature, *key), cells, "_to", "shuffled")
    swapped = F.transform("features", lambda x, i: F.when(i == F.col("shuffled"), F.col("_value")).otherwise(x))
    return receivers.join(dealt.drop("path", "line_no"), "_to").withColumn("features", swapped).drop("_to", "_value")
