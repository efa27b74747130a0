"""Near-duplicate documents by weighted minwise hashing (BagMinHash).

A document is the multiset of its five-word shingles.  Every shingle runs a
Poisson process over its weight levels; levels are drawn in doubling blocks, so
a frequent shingle costs little more than a rare one.  Each signature register
keeps the first point that falls to it, and two registers agree with exactly the
weighted Jaccard similarity.  Documents that agree in a whole band share a
bucket; within buckets the multisets themselves are compared.

No bucket is expanded into rows for all its pairs.  First the members that most others
agree with are compared with every other; what that links needs no further comparison.
What is left is often alike but not near enough, such as copies with many edits.  Its
buckets are cut into blocks, and a task that holds two blocks counts the shingles that
their texts share by one matrix product.  It returns only links that join groups, never
more than there are texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlens.llm.common import stored
from airlens.llm.shingles import mixed, shingles, weighted_jaccard
from airlens.session import read_table

SIMILARITY = 0.8
#: Sixteen bands of four registers find a pair of similarity 0.8 with probability 0.9998.
REGISTERS, ROWS_PER_BAND = 64, 4
#: Comparisons that every bucket gets before it is cut into blocks.
COMPARISONS = 144
#: Shingles of a block's texts, on average, and different shingles that a matrix spans at once.
BLOCK_SHINGLES, MATRIX_COLUMNS = 1_000_000, 4_096


def unit(h: np.ndarray) -> np.ndarray:
    """Numbers strictly between 0 and 1."""
    return (h >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54


def signatures(bags: list[np.ndarray], registers: int = REGISTERS) -> np.ndarray:
    """Signature (one row of first points) of each sorted multiset of hashes."""
    first = np.full(len(bags) * registers, np.inf)
    hashes = np.concatenate(bags) if bags else np.zeros(0, np.uint64)
    doc = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    starts = np.flatnonzero(new)
    weight = np.diff(np.append(starts, len(hashes)))
    hashes, doc = hashes[starts], doc[starts]
    below, levels = 0, 1
    while len(hashes):
        # One process covers the weight levels from below + 1 to below + levels.
        state, owner, left = mixed(hashes + np.uint64(below * 0x9E3779B9 + 1)), doc, weight - below
        point = np.zeros(len(state))
        while len(state):
            state = mixed(state + np.uint64(0x632BE59BD9B4E019))
            point = point - np.log(unit(state)) / levels
            # Later points of a process cannot matter once its document's registers are all earlier.
            useful = point < first.reshape(-1, registers).max(1)[owner]
            state, owner, left, point = state[useful], owner[useful], left[useful], point[useful]
            draw = mixed(state ^ np.uint64(0xA5A5A5A5A5A5A5A5))
            counts = ((draw >> np.uint64(32)) % np.uint64(levels)).astype(np.int64) < left
            register = owner * registers + (draw % np.uint64(registers)).astype(np.int64)
            np.minimum.at(first, register[counts], point[counts])
        below, levels = below + levels, max(1, below + levels)
        more = weight > below
        hashes, doc, weight = hashes[more], doc[more], weight[more]
    return first.reshape(-1, registers)


def band_hashes(first: np.ndarray) -> np.ndarray:
    """One 64-bit number per document and band."""
    bits = first.view(np.uint64).reshape(len(first), -1, ROWS_PER_BAND)
    code = np.broadcast_to(np.arange(1, bits.shape[1] + 1, dtype=np.uint64), bits.shape[:2]).copy()
    for i in range(ROWS_PER_BAND):
        code = mixed(code ^ bits[..., i])
    return code.view(np.int64)


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, key (equal texts share it) and bands of every document."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                bands = band_hashes(signatures([shingles(t) for t in part.column(2).to_pylist()]))
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(0, bands.size + 1, bands.shape[1]), pa.int32()), pa.array(bands.ravel()))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), lists], ["doc_id", "key", "bands"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.md5(text)).alias("key"), text).mapInArrow(
        sketch, "doc_id long, key binary, bands array<long>")


def linked(pairs: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs (a, b) whose multisets overlap enough."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of = lambda k: (np.frombuffer(x, np.uint64) for x in batch.column(k).to_pylist())
            near = [weighted_jaccard(x, y) >= similarity for x, y in zip(of(2), of(3))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(near, pa.bool_()))

    bag = lambda name: bags.select(F.col("key").alias(name), F.col("bag").alias(f"bag_{name}"))
    return pairs.join(bag("a"), "a").join(bag("b"), "b").select("a", "b", "bag_a", "bag_b").mapInArrow(
        verify, "a binary, b binary")


def shared_counts(bags: list[np.ndarray]) -> np.ndarray:
    """How many shingles every two different ones of some sorted multisets share."""
    text = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    # The second, third, ... of equal shingles in a text count as shingles of their own.
    apart = np.concatenate([mixed(b + (np.arange(len(b)) - np.searchsorted(b, b)).astype(np.uint64) * np.uint64(
        0x9E3779B97F4A7C15)) for b in bags])
    _, column, held_by = np.unique(apart, return_inverse=True, return_counts=True)
    shared = held_by[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    order = np.argsort(column, kind="stable")
    text, column = text[shared][order], column[order]
    counts = np.zeros((len(bags), len(bags)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, MATRIX_COLUMNS):
        part = slice(*np.searchsorted(column, [first, first + MATRIX_COLUMNS]))
        holds = np.zeros((len(bags), MATRIX_COLUMNS), np.float32)
        holds[text[part], column[part] - first] = 1
        counts += holds @ holds.T
    return counts


def joining_links(bags: list[np.ndarray], groups: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Pairs of near texts that join all groups which any near pair joins, without a needless one."""
    sizes, counts, groups, found = np.array([len(b) for b in bags]), shared_counts(bags), groups.copy(), []
    for i in range(len(bags)):
        near = np.flatnonzero(counts[i] >= similarity * (sizes + sizes[i] - counts[i]) - 1e-6)
        joined, first = np.unique(groups[near], return_index=True)
        found += [(i, j) for j in near[first].tolist() if groups[j] != groups[i]]
        groups[np.isin(groups, joined)] = groups[i]
    return found


def linked_in_blocks(members: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between texts of different roots within each bucket of ``members`` (bucket, key, root)."""
    sized = members.join(bags.select("key", (F.octet_length("bag") / 8).alias("size")), "key")
    blocks = sized.groupBy("bucket").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own, other = F.pmod(F.xxhash64("key"), F.greatest("blocks", F.lit(1))).cast("int"), F.sequence(F.lit(0), F.greatest("blocks", F.lit(1)) - 1)
    dealt = members.join(blocks, "bucket").select("bucket", "key", "root", own.alias("own"), F.explode(other).alias("other"))

    def compare(texts: pa.Table) -> pa.Table:
        keys, roots = texts["key"].to_pylist(), texts["root"].to_pylist()
        groups = np.unique(np.array([r.hex() for r in roots]), return_inverse=True)[1]
        held = [np.frombuffer(b, np.uint64) for b in texts["bag"].to_pylist()]
        pairs = joining_links(held, groups, similarity) if groups.max() else []
        return pa.table([pa.array([keys[p[side]] for p in pairs], pa.binary()) for side in (0, 1)], ["a", "b"])

    return dealt.select("bucket", "key", "root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).join(
        bags, "key").groupBy("bucket", "low", "high").applyInArrow(compare, "a binary, b binary")


def components(links: DataFrame) -> DataFrame:
    """key, root: the smallest key reachable over ``links`` (a, b).

    Each round every key takes the smallest root among its own and its
    neighbours', then the root of that root, so paths shrink by halves.
    """
    both = stored(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    roots = stored(both.groupBy(F.col("a").alias("key")).agg(F.least(F.min("b"), F.first("a")).alias("root")), "roots")
    while True:
        of_neighbour = both.join(roots.select(F.col("key").alias("b"), "root"), "b").select(F.col("a").alias("key"), "root")
        lower = roots.unionByName(of_neighbour).groupBy("key").agg(F.min("root").alias("root"))
        jump = lower.select(F.col("key").alias("root"), F.col("root").alias("next"))
        nearer = stored(lower.join(jump, "root").select("key", F.col("next").alias("root")), "roots")
        changed = nearer.join(roots.withColumnRenamed("root", "old"), "key").where("root != old")
        if changed.isEmpty():
            return nearer
        roots = nearer


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id, key, group_id: documents linked by a similarity of ``similarity`` or more share a group_id.

    The group_id is the smallest doc_id of the group.  One row per input row.
    Null, empty and blank texts are equal to each other.  A group whose rows all
    lack a doc_id has a null group_id.
    """
    sketched = stored(sketches(docs), "sketches")
    texts = sketched.groupBy("key").agg(F.first("bands").alias("bands"))
    buckets = texts.select("key", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(buckets.join(shared, "bucket"), "bucket-members")
    # Members that share buckets with many others come first.
    standing = members.groupBy("key").agg(F.sum("n").alias("standing"))
    bag_type = lambda batches: (pa.RecordBatch.from_arrays([b.column(0), pa.array(
        [shingles(t).tobytes() for t in b.column(1).to_pylist()], pa.binary())], ["key", "bag"]) for b in batches)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    wanted = docs.select(F.unhex(F.md5(text)).alias("key"), text.alias("text")).join(standing.select("key"), "key", "left_semi")
    bags = stored(wanted.dropDuplicates(["key"]).mapInArrow(bag_type, "key binary, bag binary"), "bags")
    waiting = stored(members.join(standing, "key"), "waiting")
    by_standing = Window.partitionBy("bucket").orderBy(F.desc("standing"), "key")
    leaders = stored(waiting.withColumn("place", F.row_number().over(by_standing)).where(F.col("place") <= COMPARISONS // 2).where(
        F.col("place") <= F.greatest(F.lit(1), F.floor(COMPARISONS / F.col("n")))).select("bucket", F.col("key").alias("leader")), "leaders")
    pairs = waiting.join(leaders, "bucket").where("key != leader").select(
        F.least("key", "leader").alias("a"), F.greatest("key", "leader").alias("b")).distinct()
    links = stored(linked(pairs, bags, similarity), "near-pairs")
    roots = components(links)
    # Leaders have been compared with their whole bucket; a bucket of one group is done.
    rest = waiting.select("bucket", "key").join(leaders.select("bucket", F.col("leader").alias("key")), ["bucket", "key"], "left_anti").join(
        roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    apart = rest.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("bucket")
    rest = stored(rest.join(apart, "bucket"), "still-apart")
    if not rest.isEmpty():
        more = stored(linked_in_blocks(rest, bags, similarity), "near-pairs")
        if not more.isEmpty():
            roots = components(links.unionByName(more))
    grouped = sketched.join(roots, "key", "left").select("doc_id", "key", F.coalesce("root", "key").alias("root"))
    ids = grouped.groupBy("root").agg(F.min("doc_id").alias("group_id"))
    return grouped.join(ids, "root").select("doc_id", "key", "group_id")


def one_of_each_group(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: the document with the smallest doc_id of each group stays."""
    groups = near_duplicate_groups(docs, similarity).withColumn("by_key", F.when(F.col("group_id").isNull(), F.col("key")))
    kept = groups.groupBy("group_id", "by_key").agg(F.min(F.struct("doc_id", "key")).alias("kept")).select("kept")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.md5(text)).alias("key")).alias("kept"))
    # Repeated rows are one document.
    return rows.join(kept, "kept", "left_semi").groupBy("kept").agg(F.first("row").alias("row")).select("row.*")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents")).select("doc_id", "group_id")
