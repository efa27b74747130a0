"""Balanced shards: longest-processing-time scheduling of text groups.

Equal texts form a group that stays together.  Groups are dealt in order of
size, largest first, each to the shard with the least load so far.

The schedule itself needs only how many groups there are of each size.  Sizes
are rounded to eleven significant bits, which gives at most about 50,000 size
classes for any corpus; the driver runs the heap over these classes and deals
equal groups in whole rounds.  Which group of a class goes where is settled on
the executors, from the group's number within its class.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.common import numbered, stored, text_key
from airlens.session import read_table

SIGNIFICANT_BITS = 11


def deal_classes(classes: list[tuple[int, int, int]], shards: int) -> dict[int, list[int]]:
    """Longest-processing-time dealing of (class, groups, total size) rows.

    Returns per class how many of its groups each shard takes.  Ties in load go
    to the smaller shard number.
    """
    heap = [(0.0, s) for s in range(shards)]
    quotas: dict[int, list[int]] = {}
    for name, groups, total in sorted(classes, key=lambda c: (-c[2] / c[1], c[0])):
        size, left, quota = total / groups, groups, [0] * shards
        while left:
            if left >= shards and max(heap)[0] - heap[0][0] <= size:
                # Loads lie within one group of each other, so each round serves every shard once.
                rounds, left = divmod(left, shards)
                heap = [(load + rounds * size, s) for load, s in heap]
                quota = [q + rounds for q in quota]
                continue
            load, s = heap[0]
            gap = min(x[0] for x in heap[1:]) - load if shards > 1 else 0.0
            take = left if shards == 1 else max(1, min(left, int(gap // size)))
            heapq.heapreplace(heap, (load + take * size, s))
            quota[s] += take
            left -= take
        quotas[name] = quota
    return quotas


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Assign every document to one of ``shards`` shards of nearly equal bytes.

    Columns: doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard,
    slot (the document's gapless position in its shard).  A null text counts as
    the empty text.  Repeated rows and rows without a doc_id are placed like any
    other.  A text whose copies outweigh a fair share fills its shard alone.
    An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), text_key(text).alias("key")), "shard-rows")
    total = F.count(F.lit(1)) * F.first("size")
    # Dropping the low bits leaves the class, the smallest size that rounds to it.
    low_bits = F.greatest(F.length(F.bin("total")) - SIGNIFICANT_BITS, F.lit(0))
    groups = stored(rows.groupBy("key").agg(total.alias("total")).withColumn(
        "class", F.call_function("shiftleft", F.call_function("shiftright", F.col("total"), low_bits), low_bits)),
        "shard-groups")
    classes = groups.groupBy("class").agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("bytes")).collect()
    quotas = deal_classes([(c["class"], c["n"], c["bytes"]) for c in classes], shards)
    ends = [(name, [sum(q[: s + 1]) for s in range(shards)]) for name, q in quotas.items()]
    plan = docs.sparkSession.createDataFrame(ends, "class long, ends array<long>")
    placed = numbered(groups, "class", F.col("key"), "nth").join(F.broadcast(plan), "class").select(
        "key", F.size(F.filter("ends", lambda end: end <= F.col("nth"))).alias("shard"))
    sharded = stored(rows.join(placed, "key").drop("key"), "shard-placed")
    return numbered(sharded, "shard", F.struct("doc_id", "text_crc32"), "slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, equal texts together."""
    return shard_documents(read_table(spark, tables_dir, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
