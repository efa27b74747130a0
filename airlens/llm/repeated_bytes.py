"""Bytes that lie in a string of 200 bytes which also starts elsewhere.

Suffixes are sorted by the difference-cover algorithm: the suffixes at two of
three positions are named by their first three symbols and sorted by recursion on
the names, the rest follow from them, and both orders are merged.  Neighbours in
the sorted order that share 200 bytes mark repeated strings.

The corpus is split over tasks by content.  In every window of 200 bytes the
50-byte piece with the smallest hash is its anchor, so equal windows have equal
anchors.  Anchors that occur once cannot lie in a repeated window and drop out.
The surroundings of all others go to the task that owns the anchor, and each task
sorts the suffixes of what it has received.  An anchor with many different
surroundings is split first: its windows are halved by how far they start before
it, and each half meets by the longer piece that its windows share, again and
again until few different texts meet.  So no suffix array grows with the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.common import stored
from airlens.llm.shingles import span_hashes
from airlens.session import read_table

LENGTH, ANCHOR = 200, 50
REACH = LENGTH - ANCHOR
#: Bytes from which a suffix array takes no further anchor, and different surroundings from which an anchor is split.
SORTED_BYTES, FREQUENT = 150_000, 1_500
#: Surroundings of an anchor: a text from byte ``begin`` of its document with the anchor at ``lead``.  They stand for the
#: windows that start ``low`` to ``high`` bytes before the anchor; equal windows have equal routes.
SURROUNDINGS = "key binary, begin long, lead int, low int, high int, around binary, route long"
#: Bytes of a text searched for anchors at a time.
SEGMENT = 1 << 20


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions of a text of positive numbers in the order of their suffixes."""
    n = len(symbols)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), np.int64)
    # A position past the end counts as smaller than every symbol; the sample includes one if n % 3 is 1.
    s = np.concatenate([symbols, np.zeros(4, symbols.dtype)]).astype(np.int64)
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    width = int(s.max()) + 1
    pairs = s[:-1] * width + s[1:]
    if width**3 >= 1 << 63:
        # Pairs are replaced by their order, so that more symbols fit in one number.
        pairs = np.unique(pairs, return_inverse=True)[1].astype(np.int64)
    triples = pairs[sample] * width + s[sample + 2]
    order = np.argsort(triples)
    named = triples[order]
    names = np.cumsum(np.concatenate([[1], named[1:] != named[:-1]]))
    if names[-1] < len(names):
        by_place = np.empty(len(names), np.int64)
        by_place[order] = names
        order = suffix_order(by_place)
    rank = np.zeros(n + 4, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    wide = len(sample) + 2
    if width**2 * wide >= 1 << 63 and width**3 < 1 << 63:
        pairs = np.unique(pairs, return_inverse=True)[1].astype(np.int64)
    one_symbol = lambda i: s[i] * wide + rank[i + 1]
    two_symbols = lambda i: pairs[i] * wide + rank[i + 2]
    zeros = np.arange(0, n, 3)
    zeros = zeros[np.argsort(one_symbol(zeros))]
    sample = sample[order]
    sample = sample[sample < n]
    is_one = sample % 3 == 1
    before = np.empty(len(sample), np.int64)
    before[is_one] = np.searchsorted(one_symbol(zeros), one_symbol(sample[is_one]))
    before[~is_one] = np.searchsorted(two_symbols(zeros), two_symbols(sample[~is_one]))
    out = np.empty(n, np.int64)
    places = np.arange(len(sample)) + before
    out[places] = sample
    free = np.ones(n, bool)
    free[places] = False
    out[free] = zeros
    return out


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all 200-byte windows of a text."""
    found, hashes = [], []
    for first in range(0, max(0, len(text) - LENGTH + 1), SEGMENT):
        part = text[first: first + SEGMENT + LENGTH - 1]
        starts = np.arange(len(part) - ANCHOR + 1)
        piece = span_hashes(part, starts, starts + ANCHOR)
        # The low bits hold the position, so that of equal pieces the last one is taken.
        low = np.uint64((1 << 21) - 1)
        value = (piece & ~low) | (low - starts.astype(np.uint64))
        width = REACH + 1
        padded = np.concatenate([value, np.full(-len(value) % width, np.uint64(2**64 - 1))]).reshape(-1, width)
        forward = np.minimum.accumulate(padded, axis=1).ravel()
        backward = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
        windows = len(value) - width + 1
        at = (low - (np.unique(np.minimum(backward[:windows], forward[width - 1: width - 1 + windows])) & low)).astype(np.int64)
        found.append(at + first)
        hashes.append(piece[at])
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at, once = np.unique(np.concatenate(found), return_index=True)
    return at, np.concatenate(hashes)[once]


def repeated_stretches(texts: list[bytes], documents: np.ndarray, begins: np.ndarray) -> list[tuple[int, int, int]]:
    """(text, begin, end): stretches of the texts that lie in a 200-byte string found at two places.

    Text i starts at byte ``begins[i]`` of document ``documents[i]``; the same place
    may be part of several texts.
    """
    sizes = np.array([len(t) for t in texts])
    joined = b"\0".join(texts) + b"\0"
    offsets = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
    symbols = np.frombuffer(joined, np.uint8).astype(np.int64) + 1
    symbols[offsets + sizes] = 257 + np.arange(len(texts))  # every text ends in a symbol of its own
    order = suffix_order(symbols)
    owner = np.repeat(np.arange(len(texts)), sizes + 1)
    inside = order - offsets[owner[order]]
    order = order[inside + LENGTH <= sizes[owner[order]]]
    if not len(order):
        return []
    content = span_hashes(joined, order, order + LENGTH)
    place = documents[owner[order]] * (1 << 40) + begins[owner[order]] + order - offsets[owner[order]]
    heads = np.flatnonzero(np.concatenate([[True], content[1:] != content[:-1]]))
    several = np.minimum.reduceat(place, heads) != np.maximum.reduceat(place, heads)
    starts = np.sort(order[np.repeat(several, np.diff(np.append(heads, len(order))))])
    if not len(starts):
        return []
    cut = np.flatnonzero((np.diff(starts) > LENGTH) | (np.diff(owner[starts]) != 0)) + 1
    return [(int(owner[p[0]]), int(p[0] - offsets[owner[p[0]]]), int(p[-1] - offsets[owner[p[0]]] + LENGTH))
            for p in np.split(starts, cut)]


def halves(begin: int, lead: int, low: int, high: int, around: bytes) -> Iterator[tuple]:
    """Surroundings cut to either half of their windows, without the key; a half that the text does not reach is left out."""
    middle = (low + high) // 2
    for near, far in ((low, middle), (middle + 1, high)):
        first, end = max(0, lead - far), min(len(around), lead - near + LENGTH)
        if end - first >= LENGTH:
            shared = hashlib.blake2b(around[lead - near: lead - far + LENGTH], digest_size=8, key=bytes((near, far)))
            yield (begin + first, lead - first, near, far, around[first:end], int.from_bytes(shared.digest(), "little", signed=True))


def record_batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def repeated_parts(texts: DataFrame) -> DataFrame:
    """key, parts: the repeated stretches (begin, end) of each distinct text (key, content)."""
    names = ["key", "begin", "lead", "low", "high", "around", "route"]
    types = [pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.int64()]

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                part = batch.slice(first, 200)
                found = [anchors(t) for t in part.column(1).to_pylist()]
                rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows)), pa.array(np.concatenate([f[0] for f in found]), pa.int64()),
                     pa.array(np.concatenate([f[1] for f in found]).view(np.int64), pa.int64())], ["key", "at", "anchor"])

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                yield record_batch([
                    (key, begin := max(0, p["at"] - REACH), p["at"] - begin, 0, REACH, text[begin: p["at"] + LENGTH], p["anchor"])
                    for key, text, places in zip(*(c.to_pylist() for c in batch.slice(first, 200).columns)) for p in places],
                    names, types)

    def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Repeated stretches (``end`` is set), and the halved surroundings of anchors that have too many different ones.

        Equal surroundings come one after the other.  If there are several, all of them are repeated as a whole, and
        the first stands for all in the suffix array.
        """
        def compared(kept: list[tuple]) -> list[tuple]:
            number = {key: i for i, key in enumerate({k[0] for k in kept})}
            found = repeated_stretches([k[-1] for k in kept], np.array([number[k[0]] for k in kept]), np.array([k[1] for k in kept]))
            return [(kept[i][0], kept[i][1] + b, *unsplit, kept[i][1] + e) for i, b, e in found]

        def split(key: bytes, *place) -> list[tuple]:
            return [(key, *half, None) for half in halves(*place)]

        unsplit = (None,) * 5
        # ``own`` is where the present anchor begins in ``kept``.
        out, kept, size, own, crowded, route, last, copied = [], [], 0, 0, False, None, None, False
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                for *row, to in zip(*(c.to_pylist() for c in batch.slice(first, 1000).columns)):
                    key, begin, lead, _, _, around = row
                    if to != route:
                        if size >= SORTED_BYTES:
                            out += compared(kept)
                            kept, size = [], 0
                        own, crowded, route, last = len(kept), False, to, None
                    if last and last[2] == lead and last[-1] == around:
                        out += [(k, b, *unsplit, b + len(around)) for k, b in ((key, begin), last[:2])[:1 if copied else 2]]
                        copied = True
                        continue
                    last, copied = row, False
                    if crowded:
                        out += split(*row)
                        continue
                    kept.append(row)
                    size += len(around)
                    if len(kept) - own > FREQUENT:
                        out += [half for k in kept[own:] for half in split(*k)]
                        size -= sum(len(k[-1]) for k in kept[own:])
                        del kept[own:]
                        crowded = True
                if out:
                    yield record_batch(out, [*names, "end"], [*types, pa.int64()])
                    out = []
        if kept:
            yield record_batch(compared(kept), [*names, "end"], [*types, pa.int64()])

    found = stored(texts.mapInArrow(find_anchors, "key binary, at long, anchor long"), "anchors")
    place = F.xxhash64("key", "at")
    several = found.groupBy("anchor").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low != high").select("anchor")
    places = found.join(several, "anchor").groupBy("key").agg(F.collect_list(F.struct("at", "anchor")).alias("places"))
    waiting = texts.join(places, "key").select("key", "content", "places").mapInArrow(surroundings, SURROUNDINGS)
    rounds = []
    while not rounds or not waiting.isEmpty():
        met = waiting.repartition("route").sortWithinPartitions("route", "lead", "around")
        rounds.append(stored(met.mapInArrow(sort_suffixes, f"{SURROUNDINGS}, end long"), "repeated-stretches"))
        waiting = rounds[-1].where("end is null").drop("end")
    return reduce(DataFrame.union, [r.where("end is not null").select("key", "begin", "end") for r in rounds]).groupBy("key").agg(
        F.collect_set(F.struct("begin", "end")).alias("parts"))


def without_repeated_bytes(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (the remaining bytes) of every document.

    A null text is empty; texts under 200 bytes stay whole.  Copies of a text of
    200 bytes or more, repeated rows included, lose every byte.
    """
    content = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", F.unhex(F.md5(content)).alias("key"), content.alias("content"))
    texts = rows.where(F.octet_length("content") >= LENGTH).groupBy("key").agg(F.first("content").alias("content"))
    copies = rows.groupBy("key").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    marked = stored(copies.join(stored(repeated_parts(texts), "repeated-parts"), "key", "full"), "marked-texts")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(first, 200) for b in batches for first in range(0, b.num_rows, 200)):
            out = []
            for text, copies, parts in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                spans = [(0, len(text))] if copies and len(text) >= LENGTH else sorted((p["begin"], p["end"]) for p in parts or ())
                kept, at, removed, runs = [], 0, 0, 0
                for begin, end in spans:
                    if begin > at or not runs:
                        kept.append(text[at:begin])
                        runs += 1
                        at = begin
                    removed, at = removed + max(0, end - at), max(at, end)
                out.append((len(text), removed, runs, b"".join(kept) + text[at:]))
            sizes, removed, runs, kept = zip(*out) if out else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in (sizes, removed, runs)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.join(marked, "key", "left").select("doc_id", "content", "copies", "parts").mapInArrow(
        cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")


def unrepeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without repeated 200-byte strings, as a digest."""
    return without_repeated_bytes(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
