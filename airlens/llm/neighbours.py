"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each table cuts a few random projections into cells, so near vectors tend to
share a bucket.  A query also visits neighbouring buckets, the likeliest first:
from the distance of the query's projections to the cell walls follows how
likely a near neighbour lies in each.  It goes on until the visited buckets hold
a near neighbour with the wanted probability.  All buckets' candidates are
compared on the original vectors in double precision.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlens.llm.common import stored
from airlens.session import read_table

TABLES = 4
#: Chance that a near neighbour is in a bucket visited in at least one table.
SUCCESS = 0.95
#: Vectors a bucket is meant to hold, and the most that are compared in one go.
BUCKET_ROWS, BLOCK_ROWS = 1_500, 5_000
#: Vectors whose exact neighbours set the cell width, and those they are sought in.
PROBE_SAMPLE, NEAR_SAMPLE = 64, 20_000
SEED = 20_011


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """id and vec of rows whose vector is finite and not zero; repeated rows once."""
    vec = F.col(vector_column).cast("array<double>")
    bad = F.exists(vec, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return vectors.select(F.col(id_column).cast("long").alias("id"), vec.alias("vec"), bad.alias("bad")).where(
        "id is not null and vec is not null and not bad").where(F.exists("vec", lambda x: x != 0)).select("id", "vec")


def projections(dims: int, bits: int, width: float) -> tuple[np.ndarray, np.ndarray]:
    """Directions (dims x tables x bits) and offsets of all tables."""
    random = np.random.default_rng([SEED, dims])
    return random.standard_normal((dims, TABLES, bits)), random.uniform(0, width, (TABLES, bits))


def bucket_codes(cells: np.ndarray) -> np.ndarray:
    """One 64-bit number per row of cell numbers."""
    code = np.full(cells.shape[:-1], 1469598103934665603, np.uint64)
    for i in range(cells.shape[-1]):
        code = (code ^ cells[..., i].astype(np.int64).view(np.uint64)) * np.uint64(1099511628211)
        code ^= code >> np.uint64(29)
    return code.view(np.int64)


def normal_cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2))


def probes(place: np.ndarray, width: float, near: float, success: float) -> list[np.ndarray]:
    """Perturbations of a query's cells, by falling chance to hold a near neighbour.

    ``place`` is the query's distance from the lower wall of each cell.  Each
    perturbation moves some projections to the cell above or below.  The list
    ends when its buckets hold a neighbour at distance ``near`` with chance
    ``success``, or when no perturbation is left.
    """
    chance = [[max(1e-12, normal_cdf(((d + 1) * width - x) / near) - normal_cdf((d * width - x) / near))
               for d in (-1, 0, 1)] for x in place]
    total = math.exp(sum(math.log(c[1]) for c in chance))
    moves = sorted((math.log(c[1] / c[d + 1]), i, d) for i, c in enumerate(chance) for d in (-1, 1))
    found, seen = [np.zeros(len(place), np.int64)], total
    first = min((m[0] for m in moves), default=0.0)
    heap = [(first, (0,))] if moves else []
    while heap and seen < success:
        cost, chosen = heapq.heappop(heap)
        last = chosen[-1]
        if last + 1 < len(moves):
            step = moves[last + 1][0]
            heapq.heappush(heap, (cost - moves[last][0] + step, (*chosen[:-1], last + 1)))
            heapq.heappush(heap, (cost + step, (*chosen, last + 1)))
        if len({moves[m][1] for m in chosen}) == len(chosen):
            shift = np.zeros(len(place), np.int64)
            for m in chosen:
                shift[moves[m][1]] = moves[m][2]
            found.append(shift)
            seen += total * math.exp(-cost)
    return found


def nearest(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the positions and exact distances of its ``k`` nearest rows, ties to the smaller id."""
    squares = (vectors * vectors).sum(1)
    for first in range(0, len(queries), 200):
        part = queries[first: first + 200]
        # Squared distances but for the query's own square, in short form.
        rough = squares - 2 * part @ vectors.T
        if len(ids) > k:
            # Rounding in the short form cannot exceed this slack.
            slack = 1e-9 * (1 + squares.max() + (part * part).sum(1))
            limits = np.partition(rough, k - 1, axis=1)[:, k - 1] + slack
        else:
            limits = np.full(len(part), np.inf)
        for query, row, limit in zip(part, rough, limits):
            kept = np.flatnonzero(row <= limit)
            exact = np.sqrt(((vectors[kept] - query) ** 2).sum(1))
            best = np.lexsort((ids[kept], exact))[:k]
            yield kept[best], exact[best]


def by_length(batch: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and matrix of the vectors of each length."""
    for _, part in batch.groupby(batch["vec"].map(len)):
        yield part["id"].to_numpy(), np.stack(part["vec"].to_numpy())


def near_distance(distinct: DataFrame, rows: int, k: int) -> float:
    """Typical distance of the k-th nearest vector, from a bounded sample.

    In d dimensions distances shrink with the d-th root of the number of rows;
    the sample's figure serves as it is, which errs towards more probing.
    """
    sample = distinct.select("id", "vec").orderBy(F.xxhash64("id")).limit(min(rows, NEAR_SAMPLE)).toPandas()
    found = [scores[-1] for ids, vectors in by_length(sample)
             for _, scores in nearest(vectors[:PROBE_SAMPLE], vectors, ids, k + 1)]
    return float(np.median(found)) or float(np.max(found)) or 1.0


def compared(queries: DataFrame, index: DataFrame, k: int) -> DataFrame:
    """query, score, id: the ``k`` nearest of each bucket for every query that visits it.

    Large buckets are cut into blocks; a query visits every block.
    """
    sizes = index.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    vectors = index.join(sizes, "bucket").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")).drop("blocks")
    # Both sides may stem from the same table; new names keep their columns apart.
    visits = queries.join(sizes, "bucket").select(
        F.col("bucket").alias("at"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("part"),
        F.col("id").alias("query"), F.col("vec").alias("asked"))

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query": [], "score": [], "id": []})
        ids, vectors = held["id"].to_numpy(), np.stack(held["vec"].to_numpy())
        found = list(nearest(np.stack(asked["asked"].to_numpy()), vectors, ids, k))
        at = np.concatenate([f[0] for f in found])
        return pd.DataFrame({"query": np.repeat(asked["query"].to_numpy(), [len(f[0]) for f in found]),
                             "score": np.concatenate([f[1] for f in found]), "id": ids[at]})

    return visits.groupBy("at", "part").cogroup(vectors.groupBy("bucket", "block")).applyInPandas(
        compare, "query long, score double, id long")


def search(queries: DataFrame, distinct: DataFrame, k: int) -> DataFrame:
    """query, found: the ``k`` nearest distinct vectors (score, id) of each query, nearest first."""
    rows = distinct.count()
    if not rows:
        return queries.select(F.col("id").alias("query"), F.lit(None).cast("array<struct<score:double,id:long>>").alias("found"))
    near = near_distance(distinct, rows, k)
    width, bits = 2 * near, max(1, round(math.log2(max(2, rows / BUCKET_ROWS))))
    success = 1 - (1 - SUCCESS) ** (1 / TABLES)

    def hashed(batches: Iterator[pd.DataFrame], probing: bool) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, vectors in by_length(batch) if len(batch) else ():
                directions, offsets = projections(vectors.shape[1], bits, width)
                for first in range(0, len(ids), 200):
                    part = vectors[first: first + 200]
                    place = (np.einsum("nd,dtb->ntb", part, directions) + offsets) / width
                    cells = np.floor(place).astype(np.int64)
                    at, codes = [], []
                    for i in range(len(part)):
                        for table in range(TABLES):
                            shifts = np.stack(probes((place[i, table] - cells[i, table]) * width, width, near, success)
                                              if probing else [np.zeros(bits, np.int64)])
                            named = np.column_stack([np.full(len(shifts), vectors.shape[1] * TABLES + table),
                                                     cells[i, table] + shifts])
                            codes.append(bucket_codes(named))
                            at += [i] * len(shifts)
                    yield pd.DataFrame({"bucket": np.concatenate(codes), "id": ids[first:][at], "vec": list(part[at])})

    shape = "bucket long, id long, vec array<double>"
    index = stored(distinct.select("id", "vec").mapInPandas(lambda b: hashed(b, False), shape), "vector-index")
    visits = queries.select("id", "vec").mapInPandas(lambda b: hashed(b, True), shape)
    best = lambda found: found.groupBy("query").agg(
        F.slice(F.array_sort(F.collect_set(F.struct("score", "id"))), 1, k).alias("found"))
    found = stored(best(compared(visits, index, k)), "neighbours-found")
    # A query whose buckets held too few vectors is compared with all of them, block by block.
    short = queries.join(found.where(F.size("found") >= min(k, rows)), F.col("id") == F.col("query"), "left_anti")
    if short.isEmpty():
        return found
    everywhere = lambda df: df.select(F.size("vec").cast("long").alias("bucket"), "id", "vec")
    rest = best(compared(everywhere(short), everywhere(distinct), k))
    return found.join(short.select("id"), F.col("query") == F.col("id"), "left_anti").unionByName(rest)


def nearest_neighbours(vectors: DataFrame, id_column: str, vector_column: str, is_query, k: int = 10) -> DataFrame:
    """The ``k`` nearest other rows of every row for which ``is_query(id column)`` holds.

    Columns: query_id, rank (from 1), vec_id, score (Euclidean distance in double
    precision).  Ties go to the smaller id.  Rows with a null id, and vectors that
    are null, zero or hold null or non-finite components, take no part; vectors of
    different length are never neighbours.  Equal vectors are searched once, and
    each keeps its k + 1 smallest ids, which is all that a result can hold.
    """
    rows = usable(vectors, id_column, vector_column)
    smallest = Window.partitionBy("vec").orderBy("id")
    distinct = stored(rows.distinct().withColumn("n", F.row_number().over(smallest)).where(F.col("n") <= k + 1).groupBy(
        "vec").agg(F.sort_array(F.collect_list("id")).alias("ids")).select(F.col("ids")[0].alias("id"), "vec", "ids"), "vectors")
    asked = stored(rows.where(is_query(F.col("id"))).distinct().join(
        distinct.select("vec", F.col("id").alias("query")), "vec").select(F.col("id").alias("query_id"), "query"), "queries")
    queries = distinct.join(asked.select(F.col("query").alias("id")).distinct(), "id").select("id", "vec")
    found = search(queries, distinct, k + 1).select("query", F.explode("found").alias("f")).select(
        "query", "f.score", "f.id").join(distinct.select("id", "ids"), "id")
    near = found.select("query", "score", F.explode("ids").alias("vec_id")).groupBy("query").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("score", "vec_id"))), 1, k + 1).alias("near"))
    return asked.join(near, "query").select("query_id", F.posexplode(F.slice(F.filter(
        "near", lambda n: n["vec_id"] != F.col("query_id")), 1, k)).alias("place", "n")).select(
        "query_id", (F.col("place") + 1).cast("int").alias("rank"), "n.vec_id", "n.score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest vectors of every hundredth embedding among all embeddings."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", lambda c: c % 100 == 0)
