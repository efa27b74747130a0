"""Benchmark passages in documents, found by edit distance.

A passage counts as leaked where a document holds it with at most a fifth of its
words inserted, deleted or replaced.  Items of few words have to occur word for
word and are looked up by hash.  For all others, windows of a document and the
benchmark items are walked in the same random way (the CGK embedding): each step
notes the current word and moves on, or not, by a coin that depends on the word
and the step.  Texts a few edits apart fall back into step, so their walks agree
in most places.  Repeated samples of a few places then serve as hash keys, as
many as the wanted recall needs, and the edit distance of each match is computed
exactly.

A window within the allowed distance shares some run of consecutive words with
its item, because so few edits cannot touch every run.  Only windows around such
runs are walked, which loses nothing.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.common import stored
from airlens.llm.shingles import mixed, span_hashes, word_spans
from airlens.session import read_table

#: Edits allowed per item word, and the fewest words of an item that may be edited at all.
EDIT_SHARE, FEWEST_WORDS = 0.2, 8
#: Wanted chance to find a passage with the most edits allowed; places sampled per key.
RECALL, PLACES = 0.95, 2
#: Bytes of item text (about) that travel to the executors at once; further items take another pass.
BYTES_PER_PASS = 8 << 20
#: Words of an item after which its walk ends; the first words already tell most texts apart.
WALKED_WORDS = 64
SEED, TRIALS = 7, 200
#: Characters of scripts that put no spaces between words: each counts as a word.  In order: Thai, Lao and Tibetan; Myanmar;
#: Khmer; Tai Le to Tai Tham; Balinese; Chinese, Japanese and Yi without Korean letters; Javanese to Tai Viet; compatibility
#: forms; full-width forms; old kana; rare ideographs.
UNSPACED = re.compile(
    "[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u1950-\u1aaf\u1b00-\u1b7f\u2e80-\u312f\u3190-\ua4cf\ua980-\ua9ff\uaa60-\uaadf"
    "\uf900-\ufaff\uff01-\uff9f\U0001aff0-\U0001b16f\U00020000-\U0003ffff]")


def plain_words(text: str | None) -> bytes:
    text = (text or "").lower()
    if not text.isascii():
        text = UNSPACED.sub(r" \g<0> ", text)
    return " ".join(text.split()).encode("utf-8", "replace")


def word_hashes(plain: bytes) -> np.ndarray:
    return span_hashes(plain, *word_spans(plain)) if plain else np.zeros(0, np.uint64)


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words."""
    n = max(0, len(words) - length + 1)
    code = np.zeros(n, np.uint64)
    for i in range(length):
        code = mixed(code ^ words[i: n + i])
    return code


def walks(words: np.ndarray, starts: np.ndarray, steps: int) -> np.ndarray:
    """The words noted by a random walk of ``steps`` steps from each start; 0 past the end."""
    padded = np.append(words, np.uint64(0))
    at, noted = starts.copy(), np.empty((steps, len(starts)), np.uint64)
    for j in range(steps):
        if j % 64 == 0:
            coins = mixed(padded + np.uint64(j + 1))
        noted[j] = padded[at]
        at = np.minimum(at + ((coins[at] >> np.uint64(j % 64)) & np.uint64(1)).astype(np.int64), len(words))
    return noted


def fewest_edits(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Smallest edit distance between the item and any stretch of the text, and where that ends.

    Myers' bit-parallel form: one machine number holds a whole column.
    """
    masks: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        masks[word] = masks.get(word, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, edits, best = full, 0, len(item), (len(item), 0)
    for j, word in enumerate(text.tolist()):
        equal = masks.get(word, 0)
        across = (((equal & up) + up) ^ up) | equal | down
        more, less = down | ~(across | up) & full, up & across
        edits += bool(more & top) - bool(less & top)
        more, less = more << 1 & full, less << 1 & full
        up, down = less | ~((equal | down) | more) & full, more & (equal | down)
        best = min(best, (edits, j + 1))
    return best


class Items:
    """Benchmark items prepared for the search; small enough to travel with each task."""

    def __init__(self, rows: list[tuple[int, str]]):
        words = [(item, word_hashes(plain_words(text))) for item, text in rows]
        # Short items by number of words: sorted hashes of their texts, and their ids.  Items without words are nothing to search for.
        self.short = {}
        for length in sorted({len(w) for _, w in words if 0 < len(w) < FEWEST_WORDS}):
            own = sorted((int(runs(w, length)[0]), item) for item, w in words if len(w) == length)
            self.short[length] = np.array([code for code, _ in own], np.uint64), [item for _, item in own]
        self.items = [(item, w, int(EDIT_SHARE * len(w))) for item, w in words if len(w) >= FEWEST_WORDS]
        self.longest = max((len(w) + k for _, w, k in self.items), default=0)
        # k edits leave k + 1 unbroken runs, the longest of which has at least this many words.
        length = [-(-(len(w) - k) // (k + 1)) for _, w, k in self.items]
        self.runs = {n: np.unique(np.concatenate([runs(w, n) for (_, w, _), m in zip(self.items, length) if m == n]))
                     for n in set(length)}
        # Items of similar length share their sampled places, all within the shortest one's walk.
        sizes = [min(WALKED_WORDS, 1 << len(w).bit_length() - 1) for _, w, _ in self.items]
        self.keys = []
        for size in sorted(set(sizes)):
            own = [i for i, s in enumerate(sizes) if s == size]
            places = self.sampled_places([self.items[i] for i in own], 2 * size)
            noted = np.concatenate([walks(self.items[i][1], np.zeros(1, np.int64), 2 * size) for i in own], axis=1)
            for chosen in places:
                keys = self.key(noted, chosen)
                order = np.argsort(keys, kind="stable")
                self.keys.append((chosen, keys[order], np.array(own)[order]))
        self.steps = max((2 * s for s in sizes), default=0)

    @staticmethod
    def key(noted: np.ndarray, places: np.ndarray) -> np.ndarray:
        code = np.zeros(noted.shape[1], np.uint64)
        for p in places:
            code = mixed(code ^ noted[p])
        return code

    @staticmethod
    def sampled_places(items: list, steps: int) -> list[np.ndarray]:
        """Samples of places, added until edited items are found as often as wanted.

        A document is searched from every word, so an edited item counts as found
        if the walk from any of its first words matches.
        """
        random = np.random.default_rng(SEED)
        agree = []
        for _ in range(TRIALS):
            _, words, edits = items[random.integers(len(items))]
            edited = words.tolist()
            for _ in range(edits):
                at, kind = random.integers(len(edited)), random.integers(3)
                edited[at: at + (kind != 0)] = [] if kind == 1 else [int(random.integers(1, 1 << 62))]
            agree.append(walks(words, np.zeros(1, np.int64), steps)
                         == walks(np.array(edited, np.uint64), np.arange(edits + 1), steps))
        places, found = [], np.zeros(TRIALS, bool)
        for chosen in random.permutation(list(itertools.combinations(range(steps), PLACES))):
            if found.mean() >= RECALL:
                break
            places.append(chosen)
            found |= [a[places[-1]].all(0).any() for a in agree]
        return places

    def windows(self, words: np.ndarray) -> np.ndarray:
        """Starts of the windows that share a long enough run of words with an item."""
        near = np.zeros(len(words) + 1, np.int64)
        for length, known in self.runs.items():
            here = runs(words, length)
            hits = np.flatnonzero(known[np.minimum(np.searchsorted(known, here), len(known) - 1)] == here)
            np.add.at(near, np.maximum(hits - self.longest, 0), 1)
            np.add.at(near, hits + 1, -1)
        return np.flatnonzero(np.cumsum(near)[:-1] > 0)

    def exact(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(item, edits, word at which the passage ends) for the first copy of each short item."""
        for length, (known, items) in self.short.items():
            here = runs(words, length)
            hits = np.flatnonzero(known[np.minimum(np.searchsorted(known, here), len(known) - 1)] == here)
            codes, first = np.unique(here[hits], return_index=True)
            ends = np.searchsorted(known, codes, side="right")
            for begin, end, at in zip(np.searchsorted(known, codes), ends, hits[first]):
                for item in items[begin:end]:
                    yield item, 0, int(at) + length

    def leaks(self, texts: list[str | None]) -> list[tuple[int, int, int, int]]:
        """(text, item, edits, word at which the passage ends) for each item found in each text."""
        parts, starts, begins, at, found = [], [], [], 0, []
        for number, text in enumerate(texts):
            words = word_hashes(plain_words(text))
            found += [(number, *leak) for leak in self.exact(words)]
            windows = self.windows(words)
            begins.append(at)
            if len(windows):
                # Walks that leave a text end in the gap before the next one.
                parts += [words, np.zeros(self.steps, np.uint64)]
                starts.append(windows + at)
                at += len(words) + self.steps
        if not starts:
            return sorted(found)
        words, starts = np.concatenate(parts), np.concatenate(starts)
        candidates: dict[tuple[int, int], set[int]] = {}
        owner = np.searchsorted(begins, starts, side="right") - 1
        for first in range(0, len(starts), 20_000):
            part, text = starts[first: first + 20_000], owner[first: first + 20_000]
            noted = walks(words, part, self.steps)
            for places, keys, own in self.keys:
                here = self.key(noted, places)
                low = np.searchsorted(keys, here)
                for w in np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == here):
                    for item in own[low[w]: np.searchsorted(keys, here[w], side="right")]:
                        candidates.setdefault((int(text[w]), int(item)), set()).add(int(part[w]))
        for (text, i), at in candidates.items():
            item, own_words, allowed = self.items[i]
            best, reach = (allowed + 1, 0), len(own_words) + 2 * allowed
            at = sorted(at, reverse=True)
            while at:
                # Starts that lie close together are compared as one stretch.
                begin = end = at[-1]
                while at and at[-1] <= end + allowed + 1:
                    end = at.pop()
                begin = max(begins[text], begin - allowed)
                edits, stop = fewest_edits(own_words, words[begin: end + reach])
                best = min(best, (edits, begin + stop - begins[text]))
            if best[0] <= allowed:
                found.append((text, item, *best))
        return sorted(found)


def item_passes(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The benchmark's items, prepared, in parts small enough to travel with each task."""
    spark = benchmark.sparkSession
    items = stored(benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias(
        "text")).where("text is not null").distinct(), "benchmark-items")
    passes = -(-(items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0) // BYTES_PER_PASS)
    for number in range(passes):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        yield spark.sparkContext.broadcast(Items([(r["item_id"], r["text"]) for r in chosen]))


def leaked_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, edits, end_word: each benchmark item found in each document.

    Words are lower-case and parted by white space; in scripts without spaces,
    each character is a word.  Items of fewer than eight words count where they
    occur without edits.  Null texts and items without words take no part.
    Repeated document rows are reported each time.  Without documents or items
    the result is empty.
    """
    shape = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id long, edits long, end_word long"
    names = ["doc_id", "item_id", "edits", "end_word"]
    result = docs.sparkSession.createDataFrame([], shape)
    for items in item_passes(benchmark):
        def find(batches: Iterator[pa.RecordBatch], items: Broadcast = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns = list(zip(*items.value.leaks(batch.column(1).to_pylist()))) or [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(columns[0], pa.int64())),
                     *(pa.array(c, pa.int64()) for c in columns[1:])], names)

        result = result.unionByName(docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(find, shape))
    return result


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, with all their columns."""
    def is_clean(items: Broadcast) -> Column:
        def clean(texts: pd.Series) -> pd.Series:
            leaked = {leak[0] for leak in items.value.leaks(texts.tolist())}
            return pd.Series([i not in leaked for i in range(len(texts))], dtype="bool")

        return F.pandas_udf(clean, "boolean")(F.col("text").cast("string"))

    for items in item_passes(benchmark):
        docs = docs.where(is_clean(items))
    return docs


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return leaked_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
