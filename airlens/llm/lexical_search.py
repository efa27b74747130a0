"""Ranked lexical search over all documents with Block-Max MaxScore.

Documents are indexed in shards: for every term that a query asks for, a list of
the documents that hold it, delta-coded in blocks.  Each block notes the most
occurrences and the shortest document in it, which bound the score it can give.

A query's lists are parted by their own bounds.  The strongest lists are essential:
only their documents can still reach the best found so far.  On the other lists the
block bounds reject most of these candidates before a block is decoded.  Every task
keeps one heap per query over all its shards, and these heaps are merged at the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlens.llm.common import stored
from airlens.session import read_table

RESULTS = 20
#: Most documents of a shard, bytes of text after which it is closed, and entries of a block.
SHARD_DOCUMENTS, SHARD_BYTES, BLOCK = 4_096, 16 << 20, 64
#: Bytes of query text (about) that one pass over the documents searches for.
PASS_BYTES = 8 << 20
#: Terms are runs of digits, letters and all characters beyond ASCII; only A to Z are lower-cased.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
SHARD = ("doc_ids binary, doc_terms binary, n_docs long, n_terms long, terms array<int>, held_by array<int>, "
         "firsts binary, most binary, shortest binary, gaps binary, counts binary")

LEXICAL_SEARCH_SQL = r"""
WITH d AS (
    SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms FROM documents
), q AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark
), size AS (
    SELECT count(*) AS n_docs, CAST(sum(len(terms)) AS BIGINT) AS n_terms FROM d WHERE len(terms) > 0
), held AS (
    SELECT doc_id, len(terms) AS n, unnest(terms) AS term FROM d
), tf AS (
    SELECT doc_id, n, term, count(*) AS tf FROM held GROUP BY ALL
), weight AS (
    SELECT term, CAST(floor(1000 * ln(CAST(2 * n_docs + 2 AS DOUBLE) / (2 * count(*) + 1))) AS BIGINT) AS w
    FROM tf, size GROUP BY term, n_docs
), scored AS (
    SELECT item_id, doc_id,
           CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * n_docs) // n_terms)))) AS BIGINT) AS score
    FROM q JOIN tf USING (term) JOIN weight USING (term), size GROUP BY item_id, doc_id
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) <= 20
"""


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


def narrow(numbers: np.ndarray) -> bytes:
    """Unsigned numbers in as few bytes each as the largest needs."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0)))).tobytes()


def widened(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(data, f"<u{max(1, len(data) // max(1, size))}").astype(np.int64)


def shard_row(ids: list[int], texts: list[bytes | None], known: dict[bytes, int]) -> tuple:
    """The index of a few thousand documents, as one row of ``SHARD``."""
    lengths, keys = np.zeros(len(ids), np.int64), [np.zeros(0, np.int64)]
    for i, text in enumerate(texts):
        words = terms_of(text)
        lengths[i] = len(words)
        found = np.fromiter(map(known.get, words, repeat(-1)), np.int64, len(words))
        keys.append(found[found >= 0] * len(ids) + i)
    entries, count = np.unique(np.concatenate(keys), return_counts=True)
    term, doc = np.divmod(entries, len(ids))
    terms, start, held_by = np.unique(term, return_index=True, return_counts=True)
    blocks = -(-held_by // BLOCK)
    slot = np.arange(len(entries)) + np.repeat((np.cumsum(blocks) - blocks) * BLOCK - start, held_by)
    docs, counts = np.zeros((2, int(blocks.sum()) * BLOCK), np.int64)
    docs[slot], counts[slot] = doc, count
    # The unused end of a list's last block repeats its last document, with no occurrences.
    docs = np.maximum.accumulate(docs.reshape(-1, BLOCK), axis=1)
    return (np.array(ids, "<i8").tobytes(), lengths.tobytes(), int((lengths > 0).sum()), int(lengths.sum()), terms.tolist(),
            held_by.tolist(), narrow(docs[:, 0]), narrow(counts.reshape(-1, BLOCK).max(1, initial=0)),
            narrow(lengths[docs].min(1, initial=2**62)), narrow(np.diff(docs, axis=1)), narrow(counts))


def shards(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """Index rows of all documents with an id, for the terms in ``known``."""
    names = [c.split()[0] for c in SHARD.split(", ")]
    types = [pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())] + [pa.binary()] * 5

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        as_batch = lambda row: pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids.append(doc_id)
                texts.append(text)
                size += len(text or b"")
                if len(ids) >= SHARD_DOCUMENTS or size >= SHARD_BYTES:
                    yield as_batch(shard_row(ids, texts, known))
                    ids, texts, size = [], [], 0
        if ids:
            yield as_batch(shard_row(ids, texts, known))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text")).where(
        "doc_id is not null").mapInArrow(index, SHARD)


class Shard:
    """One shard's lists, decoded only where asked."""

    def __init__(self, row: dict, n_docs: int, n_terms: int):
        self.ids = np.frombuffer(row["doc_ids"], "<i8")
        self.norms = self.norm(np.frombuffer(row["doc_terms"], "<i8"), n_docs, n_terms)
        held_by = np.array(row["held_by"], np.int64)
        ends = np.cumsum(-(-held_by // BLOCK))
        self.lists = dict(zip(row["terms"], zip((ends + -held_by // BLOCK).tolist(), ends.tolist())))
        blocks = int(ends[-1]) if len(ends) else 0
        self.firsts = widened(row["firsts"], blocks)
        self.bounds = self.impact(widened(row["most"], blocks), self.norm(widened(row["shortest"], blocks), n_docs, n_terms))
        self.gaps = widened(row["gaps"], blocks * (BLOCK - 1)).reshape(blocks, BLOCK - 1)
        self.counts = widened(row["counts"], blocks * BLOCK).reshape(blocks, BLOCK)
        self.decoded: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    @staticmethod
    def norm(lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        return 75 + (25 * lengths * n_docs) // n_terms

    @staticmethod
    def impact(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """A term's share of a score, but for its weight: more for more occurrences, less for longer documents."""
        return (1_000_000_000 * counts) // (1000 * counts + 12 * norms)

    def decode(self, blocks) -> tuple[np.ndarray, np.ndarray]:
        """Documents (places in the shard) and impacts of some blocks."""
        firsts = self.firsts[blocks]
        docs = np.concatenate([firsts[:, None], firsts[:, None] + np.cumsum(self.gaps[blocks], axis=1)], axis=1)
        used = self.counts[blocks] > 0
        docs = docs[used]
        return docs, self.impact(self.counts[blocks][used], self.norms[docs])

    def whole_list(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        if term not in self.decoded:
            self.decoded[term] = self.decode(slice(*self.lists[term]))
        return self.decoded[term]

    def best(self, query: dict[int, int], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of all documents that score ``least`` (1 or more) or higher.

        ``query`` gives the weight of each term.  Some documents below ``least`` may be included.
        """
        held = sorted((w * int(self.bounds[slice(*self.lists[t])].max()), t) for t, w in query.items() if w and t in self.lists)
        below = np.cumsum([0, *(bound for bound, _ in held)]).tolist()
        optional = sum(b < least for b in below[1:])
        scores = np.zeros(len(self.ids), np.int64)
        for _, term in held[optional:]:
            docs, impacts = self.whole_list(term)
            scores[docs] += query[term] * impacts
        near = np.flatnonzero((scores > 0) & (scores + below[optional] >= least))
        for i in range(optional - 1, -1, -1):
            if not len(near):
                break
            term, (first, end) = held[i][1], self.lists[held[i][1]]
            block = first + np.searchsorted(self.firsts[first:end], near, "right") - 1
            covered = block >= first
            bound = scores[near] + below[i] + np.where(covered, query[term] * self.bounds[block], 0)
            open_still = bound >= least
            near, block = near[open_still], np.unique(block[open_still & covered])
            docs, impacts = self.decode(block)
            scores[docs] += query[term] * impacts
        return scores[near], self.ids[near]


def search_pass(docs: DataFrame, items: list, k: int) -> DataFrame:
    """item_id, doc_id, score: the ``k`` best documents of each task for every item."""
    asked = {r["item_id"]: Counter(terms_of(bytes(r["text"]))) for r in items}
    known = {term: i for i, term in enumerate(sorted(set().union(*asked.values())))}
    index = stored(shards(docs, known), "search-index")
    size = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    n_docs, n_terms = size[0] or 0, max(1, size[1] or 0)
    held_by = index.select(F.explode(F.arrays_zip("terms", "held_by")).alias("t")).groupBy("t.terms").agg(F.sum("t.held_by"))
    weights = {term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for term, n in held_by.collect()}
    queries = {item: {known[t]: n * weights[known[t]] for t, n in terms.items() if known[t] in weights}
               for item, terms in asked.items()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item in queries}
        for batch in batches:
            for at in range(batch.num_rows):
                shard = Shard(batch.slice(at, 1).to_pylist()[0], n_docs, n_terms)
                for item, query in queries.items():
                    scores, ids = heaps[item]
                    more = shard.best(query, int(scores[-1]) if len(scores) == k else 1)
                    if len(more[0]):
                        scores, ids = np.concatenate([scores, more[0]]), np.concatenate([ids, more[1]])
                        first = np.lexsort((ids, -scores))[:k]
                        heaps[item] = scores[first], ids[first]
        sizes = [len(s) for s, _ in heaps.values()]
        if sum(sizes):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(list(heaps), sizes), pa.int64()), pa.array(np.concatenate([i for _, i in heaps.values()])),
                 pa.array(np.concatenate([s for s, _ in heaps.values()]))], ["item_id", "doc_id", "score"])

    return index.mapInArrow(search, "item_id long, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = RESULTS) -> DataFrame:
    """The ``k`` highest-scoring documents of every item: item_id, rank (from 1), doc_id, score.

    Only scores above 0 count; equal scores are ordered by doc_id.  A repeated
    document is ranked each time.  Documents without an id take no part.  Null and
    empty texts hold no terms.  Items without an id are left out, and of items that
    share one the smallest text counts.  Empty tables give no rows.
    """
    text = F.col("text").cast("string").cast("binary")
    asked = items.select(F.col("item_id").cast("long").alias("item_id"), text.alias("text")).where(
        "item_id is not null and text is not null").groupBy("item_id").agg(F.min("text").alias("text"))
    passes = max(1, -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES))
    found = None
    for turn in range(passes):
        part = search_pass(docs, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == turn).collect(), k)
        found = part if found is None else found.unionByName(part)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty best-matching documents of every benchmark item."""
    return ranked_search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
