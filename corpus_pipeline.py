"""Clean a document corpus for model training and pack it into sequences.

Each stage reads what the stage before it has written: toxic documents go, later
copies of repeated line runs are cut out, one document of each near-duplicate
group stays, documents that hold benchmark passages go, and the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm import decontamination, near_duplicates, packing, repeated_lines, toxicity
from airlens.llm.common import stored
from airlens.session import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    model = toxicity.train_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity.toxicity_score(model, F.col("text")) < toxicity.TOXIC_SCORE)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without later copies of line runs; a document that was nothing else goes."""
    cut = repeated_lines.without_repeated_lines(docs)
    left = cut.where((F.col("lines_removed") == 0) | (F.trim("kept_text") != ""))
    changed = {"text": F.col("kept_text"), "n_chars": F.when(F.col("lines_removed") == 0, F.col("row.n_chars")).otherwise(
        F.length("kept_text")).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {"text": F.col("kept_text")}
    return left.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontamination.without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the documents' token ids, in sequences of 4096."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
