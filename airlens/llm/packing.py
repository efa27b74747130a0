"""Token packing: concatenate all documents and cut the stream into sequences.

First pass: each task tokenizes its documents, notes where each starts in the
task's own token stream, and stores the ids.  The totals of the tasks, one
number each, are summed into global offsets.  Second pass: every document knows
its place in the corpus-wide stream, so the task that reads it cuts it at the
fixed window boundaries without seeing any neighbour.
"""

from __future__ import annotations

import functools
import os
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.common import stored
from airlens.session import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 2
#: Longest run of non-space characters whose ids are remembered, and how many runs are.
REMEMBERED_LENGTH, REMEMBERED_RUNS = 64, 500_000


class RunIds(dict):
    """Ids, as little-endian 32-bit bytes, of each run of non-space characters.

    The tokenizer lower-cases, drops white space and keeps letters apart from
    punctuation.  So a text's ids are those of its runs, one after another, and
    the ids of a word are the same before a comma or at the start of a sentence.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.whole = Tokenizer.from_file(path)
        # Words that are already lower case need neither the normalizer nor the split pattern.
        self.bare = Tokenizer(self.whole.model)
        self.bare.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.model = self.whole.model

    def remember(self, run: str, ids: bytes) -> bytes:
        if len(self) >= REMEMBERED_RUNS:
            self.clear()
        self[run] = ids
        return ids

    def word(self, word: str) -> bytes:
        """Ids of a lower-case word or of the signs after one, which are also those of the same run."""
        ids = self.get(word)
        if ids is None:
            # ASCII stands for itself in the vocabulary, so such words can go straight to the model.
            ids = as_bytes([t.id for t in self.model.tokenize(word)] if word.isascii() else
                           self.bare.encode(word, add_special_tokens=False).ids)
            self.remember(word, ids)
        return ids

    def __missing__(self, run: str) -> bytes:
        word = run.rstrip(".,;:!?")
        lower = word.lower()
        # The lower case of a capital sigma depends on its place in Python, but not in the tokenizer.
        if (len(run) <= REMEMBERED_LENGTH and word.isalpha() and lower.isalpha() and "\u03a3" not in word
                and unicodedata.is_normalized("NFC", word)):
            ids = self.word(lower)
            if len(word) < len(run):
                ids += self.word(run[len(word):])
        else:
            ids = as_bytes(self.whole.encode(run, add_special_tokens=False).ids)
        return self.remember(run, ids) if len(run) <= REMEMBERED_LENGTH else ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@functools.lru_cache(maxsize=1)
def run_ids(path: str) -> RunIds:
    return RunIds(path)


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """doc_id, ids (binary, 32-bit little-endian, with ``end_id`` last), task, task_start.

    ``task_start`` counts the ids of earlier documents of the same task.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    end = as_bytes([end_id])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, task, at = run_ids(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                ids = [known.encode(t or "") + end for t in part.column(1).to_pylist()]
                ends = at + np.cumsum([len(x) // 4 for x in ids], dtype=np.int64)
                starts = np.concatenate([[at], ends[:-1]]).astype(np.int64)
                at = int(ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array([task] * len(ids), pa.int32()),
                     pa.array(starts, pa.int64())], ["doc_id", "ids", "task", "task_start"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        encode, f"doc_id {id_type}, ids binary, task int, task_start long")


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH,
                   end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Cut the concatenated ids of all documents into sequences of ``length`` ids.

    One row per piece: doc_id, start (ids of the document before the piece),
    doc_tokens, sequence_id, offset (place within the sequence), ids (binary,
    32-bit little-endian).  Every sequence but the last is full.  Null and empty
    texts give one piece holding only ``end_id``; repeated rows are packed each
    time; an empty table gives no pieces.
    """
    stream = stored(tokenized(docs, tokenizer_path, end_id), "token-stream")
    totals = stream.groupBy("task").agg(F.max(F.col("task_start") + F.octet_length("ids") / 4).cast("long").alias("n"))
    starts, at = {}, 0
    for row in sorted(totals.collect()):
        starts[row["task"]], at = at, at + row["n"]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                doc, start, total, sequence, offset, pieces = [], [], [], [], [], []
                for i, (ids, task, before) in enumerate(zip(*(part.column(k).to_pylist() for k in (1, 2, 3)))):
                    here, n, done = starts[task] + before, len(ids) // 4, 0
                    while done < n:
                        place = (here + done) % length
                        size = min(length - place, n - done)
                        for column, value in zip((doc, start, total, sequence, offset, pieces), (
                                i, done, n, (here + done) // length, place, ids[4 * done: 4 * (done + size)])):
                            column.append(value)
                        done += size
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(doc, pa.int64())), *(pa.array(x, pa.int64()) for x in (
                        start, total, sequence, offset)), pa.array(pieces, pa.binary())], names)

    return stream.select("doc_id", "ids", "task", "task_start").mapInArrow(
        cut, f"doc_id {id_type}, start long, doc_tokens long, sequence_id long, offset long, ids binary")


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's ids lie in the packed 4096-id sequences, with a checksum of each piece."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer())
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")
