"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.session import new_output_folder

#: Rows that one numbering task sorts at once.
ROWS_PER_CELL = 100_000


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs only its running tasks, and rows never change between reads.
    """
    folder = new_output_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def text_key(text: Column) -> Column:
    """A 32-byte key that equal texts share; null counts as the empty text."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def numbered(df: DataFrame, group: str, spread: Column, name: str, rows_per_cell: int = ROWS_PER_CELL) -> DataFrame:
    """Add ``name``: a gapless number from 0 within each value of ``group``.

    A group may hold most rows, so no task ever sorts a whole group.  Rows are
    spread over cells by the hash of ``spread``, numbered within their cell,
    and shifted by the number of rows in the group's earlier cells.  ``df``
    must give the same rows each time it is read.
    """
    cells = max(1, -(-df.count() // rows_per_cell))
    dealt = df.withColumn("_cell", F.pmod(F.xxhash64(spread), F.lit(cells)).cast("int"))
    earlier = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(group, "_cell").agg(F.count(F.lit(1)).alias("_n")).select(
        F.col(group).alias("_group"), F.col("_cell").alias("_at"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(group, "_cell").orderBy(spread)
    ranked = dealt.withColumn("_row", F.row_number().over(within) - 1)
    joined = ranked.join(offsets, ranked[group].eqNullSafe(offsets["_group"]) & (ranked["_cell"] == offsets["_at"]))
    return joined.withColumn(name, F.col("_row") + F.col("_offset")).select(*df.columns, name)
