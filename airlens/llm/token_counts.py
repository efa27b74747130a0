"""Token counts of whole texts through two tiers of known lengths.

A tokenizer that drops white space never joins what stands on either side of it,
so a text has as many tokens as its runs of other characters have together.  Most
runs are frequent words.  Their lengths come from a compact table that every
executor receives once; the others are encoded where they occur, and each worker
remembers them.  Runs are never shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.packing import REMEMBERED_LENGTH, default_tokenizer, run_ids
from airlens.session import read_table

TOKEN_LIMIT = 2048
#: Runs in the table, documents (about) that show which are frequent, and tasks that read those.
FREQUENT_RUNS, SAMPLE_DOCUMENTS, SAMPLE_TASKS = 50_000, 5_000, 8


def runs(text: str) -> list[str]:
    """What stands between a text's spaces and line ends; other white space stays inside."""
    return text.replace("\n", " ").split(" ")


class RunLengths(dict):
    """Token counts by run: the table's own entries, then those the worker has encoded."""

    def __init__(self, frequent: dict[str, int], tokenizer_path: str):
        super().__init__(frequent)
        self.encoded = run_ids(tokenizer_path)

    def __missing__(self, run: str) -> int:
        return len(self.encoded[run]) // 4

    def of_text(self, text: str | None) -> int:
        return sum(map(self.__getitem__, runs(text))) if text else 0


def frequent_lengths(docs: DataFrame, tokenizer_path: str) -> dict[str, int]:
    """Token counts of the most frequent runs of a sample of documents.

    The sample only decides what is looked up rather than encoded, not any result.
    """
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, encoded = Counter(), run_ids(tokenizer_path)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(runs(text or ""))
        top = [(r, n) for r, n in seen.most_common(FREQUENT_RUNS) if len(r) <= REMEMBERED_LENGTH]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r for r, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64()),
             pa.array([len(encoded[r]) // 4 for r, _ in top], pa.int64())], ["run", "seen", "tokens"])

    sample = docs.select(F.col("text").cast("string").alias("text")).sample(share, seed=1).repartition(SAMPLE_TASKS)
    found = sample.mapInArrow(count, "run string, seen long, tokens long").toArrow().to_pylist()
    seen, tokens = Counter(), {}
    for row in found:
        seen[row["run"]] += row["seen"]
        tokens[row["run"]] = row["tokens"]
    return {run: tokens[run] for run, _ in seen.most_common(FREQUENT_RUNS)}


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens), one row per row of ``docs``.

    The tokenizer is a JSON file whose normalizer lower-cases and whose
    pre-tokenizer drops white space.  No begin or end tokens are counted; special
    strings inside a text count as the one token they stand for.  Null and empty
    texts have none.  Repeated rows are counted each; an empty table gives no rows.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_lengths(docs, tokenizer_path))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lengths = RunLengths(frequent.value, tokenizer_path)
        for texts in batches:
            yield texts.map(lengths.of_text).astype("int64")

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), count(text).alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a sequence of 2048."""
    return token_counts(read_table(spark, tables_dir, "documents"), default_tokenizer())
