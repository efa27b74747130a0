"""Hard negatives by exact integer inner products of packed vectors.

An anchor's positives are its best-scoring rows of the same label.  Its hard
negatives are the best rows of other labels that score clearly below a positive,
but not far below.

Scores are inner products of vectors scaled to whole numbers.  The components of
several candidates lie side by side in the bits of one wide integer, each made
non-negative by a common bias.  One multiplication by an anchor's component then
serves all of them, and no sum reaches its neighbour's bits, so every score is exact.
Anchors and rows meet block by block: no task holds more than one block of each.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.llm.common import stored

#: A component x counts as floor(SCALE * x).
SCALE = 256
POSITIVES, NEGATIVES = 5, 3
#: A negative's score is between these percentages of the positive's.
LEAST_PERCENT, MOST_PERCENT = 50, 95
#: Most rows, on average, of a block of anchors or of rows, and anchors scored in one go.
BLOCK_ROWS, ANCHORS_AT_ONCE = 8_192, 128


def whole_numbers(vectors: pa.ChunkedArray, scale: int = SCALE) -> np.ndarray:
    """Matrix of floor(scale * x); Python integers where 64 bits might not hold a sum of products."""
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    matrix = np.floor(scale * flat).reshape(len(vectors), -1)
    if matrix.size and np.abs(matrix).max() ** 2 * matrix.shape[1] >= 2.0**60:
        return np.array([[int(x) for x in row] for row in matrix.tolist()], object).reshape(matrix.shape)
    return matrix.astype(np.int64)


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """All inner products (anchors x rows) of two matrices of whole numbers."""
    if anchors.dtype != rows.dtype:
        anchors, rows = anchors.astype(object), rows.astype(object)
    bias = int(np.abs(rows).max(initial=0))
    largest = int(np.abs(anchors).sum(1).max(initial=0)) * 2 * bias
    bits = largest.bit_length() + 1
    if bits > 62 and rows.dtype != object:
        anchors, rows = anchors.astype(object), rows.astype(object)
    fields = max(1, 63 // bits)
    groups = -(-len(rows) // fields)
    biased = np.zeros((groups * fields, rows.shape[1]), rows.dtype)
    biased[: len(rows)] = rows + bias
    wide = sum(biased[f * groups: (f + 1) * groups] << (f * bits) for f in range(fields))
    # Sums may be negative; half a field's range keeps each within its own bits.
    half = 1 << (bits - 1)
    sums = anchors @ wide.T + sum(half << (f * bits) for f in range(fields))
    parts = [(sums >> (f * bits)) & ((1 << bits) - 1) for f in range(fields)]
    return np.concatenate(parts, axis=1)[:, : len(rows)] - half - bias * anchors.sum(1)[:, None]


def best(scores: np.ndarray, at: np.ndarray, k: int) -> np.ndarray:
    """Those ``k`` of the positions ``at`` with the highest scores; ties keep their order."""
    found = scores[at]
    if len(at) > k:
        near = found >= np.partition(found, len(at) - k)[len(at) - k]
        at, found = at[near], found[near]
    return at[np.argsort(-found, kind="stable")][:k]


def scored_blocks(anchors: pa.Table, rows: pa.Table):
    """Row number of each anchor, its scores of all rows, and the rows' sorted ids and labels."""
    rows = rows.sort_by("id")
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    matrix, asked = whole_numbers(rows["vec"]), whole_numbers(anchors["vec"])
    for first in range(0, len(asked), ANCHORS_AT_ONCE):
        for i, scores in enumerate(packed_products(asked[first: first + ANCHORS_AT_ONCE], matrix), first):
            yield i, scores, ids, labels


def block_positives(anchors: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows of an anchor's label within one block of rows."""
    found = []
    for label in np.intersect1d(anchors["label"].to_numpy(), rows["label"].to_numpy()):
        same = [t.filter(pa.array(t["label"].to_numpy() == label)) for t in (anchors, rows)]
        own = same[0]["id"].to_numpy()
        for i, scores, ids, _ in scored_blocks(*same):
            found += [(own[i], ids[j], int(scores[j])) for j in best(scores, np.flatnonzero(ids != own[i]), k)]
    return table(found, ["anchor_id", "positive_id", "positive_score"])


def block_negatives(anchors: pa.Table, rows: pa.Table, k: int, least: int, most: int) -> pa.Table:
    """For each anchor and score of its positives, the ``k`` best hard negatives within one block of rows."""
    found, own = [], anchors["id"].to_numpy()
    own_labels, positives = anchors["label"].to_numpy(), anchors["positive_scores"].to_pylist()
    for i, scores, ids, labels in scored_blocks(anchors, rows):
        percent = 100 * scores
        wanted = (percent >= least * min(positives[i])) & (percent <= most * max(positives[i])) & (labels != own_labels[i])
        other = np.flatnonzero(wanted)
        for p in positives[i]:
            near = other[(least * p <= percent[other]) & (percent[other] <= most * p)]
            found += [(own[i], p, ids[j], int(scores[j])) for j in best(scores, near, k)]
    return table(found, ["anchor_id", "positive_score", "negative_id", "negative_score"])


def table(found: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*found) if found else [[] for _ in names]
    return pa.table([pa.array(c, pa.int64()) for c in columns], names)


def by_blocks(anchors: DataFrame, rows: DataFrame, meet: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``meet`` of every block of anchors with every block of rows whose vectors are as long."""
    blocks = lambda df: max(1, -(-df.count() // BLOCK_ROWS))
    down, across = blocks(anchors), blocks(rows)
    own = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("down", own(down, 1)).withColumn("across", every(across)).withColumn("dims", F.size("vec"))
    right = rows.withColumn("across", own(across, 2)).withColumn("down", every(down)).withColumn("dims", F.size("vec"))
    nothing = table([], [c.split()[0] for c in schema.split(", ")])
    key = ["down", "across", "dims"]
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(
        lambda a, r: meet(a, r) if a.num_rows and r.num_rows else nothing, schema)


def hard_negatives(vectors: DataFrame, id_column: str, label_column: str, vector_column: str,
                   is_anchor: Callable[[Column], Column], positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least: int = LEAST_PERCENT, most: int = MOST_PERCENT) -> DataFrame:
    """Up to ``negatives`` hard negatives for each of the best ``positives`` of every anchor.

    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score,
    negative_score.  Higher scores come first, ties go to the smaller id.  Anchors are
    the rows for which ``is_anchor(id column)`` holds.

    Rows with a null id, label or vector, with an empty vector, or with a null or
    non-finite component take no part.  Of rows that share an id, the one with the
    smallest label, then vector, counts.  Vectors of different length never meet.  An
    anchor without another row of its label, or without a row in range, gives no
    result, and neither does an empty table.  Scores must fit 64 bits.
    """
    vec = F.col(vector_column)
    bad = F.exists(vec, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    usable = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
                            vec.alias("vec"), bad.alias("bad")).where("id is not null and label is not null and size(vec) > 0 and not bad")
    rows = stored(usable.groupBy("id").agg(F.min(F.struct("label", "vec")).alias("r")).select("id", "r.label", "r.vec"), "vectors")
    anchors = rows.where(is_anchor(F.col("id")))

    found = by_blocks(anchors, rows, lambda a, r: block_positives(a, r, positives),
                      "anchor_id long, positive_id long, positive_score long")
    first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    paired = stored(found.withColumn("place", F.row_number().over(first)).where(F.col("place") <= positives).drop("place"), "positives")

    scores = paired.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("positive_scores"))
    found = by_blocks(stored(anchors.join(scores, "id"), "anchors"), rows,
                      lambda a, r: block_negatives(a, r, negatives, least, most),
                      "anchor_id long, positive_score long, negative_id long, negative_score long")
    first = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    hard = found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= negatives)
    return paired.join(hard, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
