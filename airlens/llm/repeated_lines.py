"""Repeated runs of lines across documents, later copies deleted.

Documents are sequences of line ids.  Prefix doubling names, for every line, the
interval of the suffix array whose suffixes agree with it in their first 1, 2, 4,
8, ... lines: two neighbouring names of one length make the name of twice that
length.  Lines that occur once drop out at once, longer runs soon after, so each
round handles fewer lines.  Two overlapping names identify a run of any length,
that is, the interval of suffixes with that common prefix; all members but the
first are later copies.

Only runs of fifty words or more are deleted.  It suffices to look at the shortest
such run from each line onwards and the shortest one up to each line, since these
cover every longer run.
"""

from __future__ import annotations

import bisect
import functools
import itertools
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.common import stored
from airlens.session import read_table

#: Words that a repeated run of lines must have to count.
FEWEST_WORDS = 50


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc, line, rank, words of each line whose content occurs more than once.

    ``doc`` is the document's id with a hash of its text, so repeated rows are one
    document.
    """
    text = F.col("text").cast("string")
    lines = docs.where(text.isNotNull()).select(document(), F.posexplode(F.split(text, "\n")).alias("line", "content")).select(
        "doc", "line", line_name("content").alias("rank"),
        F.when(F.trim("content") == "", 0).otherwise(F.size(F.split(F.trim("content"), r"\s+"))).alias("words")).distinct()
    lines = stored(lines, "lines")
    twice = lines.groupBy("rank").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return stored(lines.join(twice, "rank").select("doc", "line", "rank", "words"), "repeated-lines")


def line_name(*parts: str) -> Column:
    """A name for equal lines or runs of lines: two independent 64-bit hashes, so chance matches stay out of reach."""
    return F.struct(F.xxhash64(*parts).alias("first"), F.xxhash64(F.lit(1), *parts).alias("second"))


def document() -> Column:
    """A document's place in the order of copies: its id (last if missing), then a hash of its text."""
    known = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    return F.struct(known.alias("id"), F.xxhash64(F.col("text").cast("string")).alias("text")).alias("doc")


def enough_words(lines: list[int], words: list[int], fewest_words: int) -> set[tuple[int, int]]:
    """(first line, length) of the shortest runs with enough words, from each line onwards and up to each line."""
    found, begin = set(), 0
    while begin < len(lines):
        end = begin + 1
        while end < len(lines) and lines[end] == lines[end - 1] + 1:
            end += 1
        totals = [0, *itertools.accumulate(words[begin:end])]
        for i in range(end - begin):
            after = bisect.bisect_left(totals, totals[i] + fewest_words)
            if after < len(totals):
                found.add((lines[begin + i], after - i))
            first = bisect.bisect_right(totals, totals[i + 1] - fewest_words) - 1
            if first >= 0:
                found.add((lines[begin + first], i + 1 - first))
        begin = end
    return found


def shortest_runs(lines: DataFrame, fewest_words: int) -> DataFrame:
    """doc, line, length of the runs of repeated lines to look at."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs = [(i, *run) for i, cells in enumerate(batch["lines"]) for run in enough_words(
                [c["line"] for c in cells], [c["words"] for c in cells], fewest_words)]
            of, line, length = zip(*runs) if runs else ((), (), ())
            yield pd.DataFrame({"id": batch["id"].iloc[list(of)].to_numpy(), "text": batch["text"].iloc[list(of)].to_numpy(),
                                "line": line, "length": length})

    documents = lines.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("line", "words"))).alias("lines"))
    return documents.select("doc.id", "doc.text", "lines").mapInPandas(
        find, "id long, text long, line int, length int").select(F.struct("id", "text").alias("doc"), "line", "length")


def later_copies(docs: DataFrame, fewest_words: int = FEWEST_WORDS) -> DataFrame:
    """doc, gone: the lines of each document that lie in a later copy of a run of lines."""
    lines = repeated_lines(docs)
    runs = stored(shortest_runs(lines, fewest_words), "line-runs")
    ranks, named_lines, copies = lines.select("doc", "line", "rank"), 1, []
    while not runs.isEmpty():
        at_end = ranks.select("doc", F.col("line").alias("end_line"), F.col("rank").alias("end_rank"))
        here = runs.where(F.col("length") < 2 * named_lines).withColumn(
            "end_line", F.col("line") + F.col("length") - named_lines)
        # Suffixes that share both names share the whole run.
        named = stored(here.join(ranks, ["doc", "line"]).join(at_end, ["doc", "end_line"]).select(
            "doc", "line", "length", "rank", "end_rank"), "named-runs")
        interval = ["length", "rank", "end_rank"]
        first = named.groupBy(*interval).agg(F.min(F.struct("doc", "line")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
        # A copy that overlaps the first one in the same document leaves the first one whole.
        begin = F.when(F.col("doc") == F.col("first.doc"), F.greatest("line", F.col("first.line") + F.col("length"))).otherwise(F.col("line"))
        copies.append(named.join(first, interval).where(F.struct("doc", "line") != F.col("first")).select(
            "doc", begin.alias("begin"), (F.col("line") + F.col("length")).alias("end")).where("begin < end"))
        runs = runs.where(F.col("length") >= 2 * named_lines)
        if runs.isEmpty():
            break
        follower = ranks.select("doc", (F.col("line") - named_lines).alias("line"), F.col("rank").alias("next"))
        pairs = ranks.join(follower, ["doc", "line"]).select("doc", "line", line_name("rank", "next").alias("rank"))
        twice = pairs.groupBy("rank").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
        ranks, named_lines = stored(pairs.join(twice, "rank").select("doc", "line", "rank"), "line-ranks"), 2 * named_lines
    if not copies:
        return lines.select("doc", F.array("line").alias("gone")).limit(0)
    return functools.reduce(DataFrame.unionByName, copies).select(
        "doc", F.explode(F.sequence("begin", F.col("end") - 1)).alias("line")).groupBy("doc").agg(
        F.collect_set("line").alias("gone"))


def without_repeated_lines(docs: DataFrame, fewest_words: int = FEWEST_WORDS) -> DataFrame:
    """row (all columns of ``docs``), kept_text and lines_removed for every document.

    Of a run of lines with at least ``fewest_words`` words that occurs several
    times, the copy in the document with the smallest doc_id stays; documents
    without an id come last.  Repeated rows are the same document and treated
    alike.  Null and empty texts, and all lines outside such runs, stay as they are.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, gone: pd.Series) -> pd.Series:
        return pd.Series([None if lines is None else without(text.split("\n"), set(lines)) for text, lines in zip(texts, gone)], dtype=object)

    without = lambda lines, gone: "\n".join(line for i, line in enumerate(lines) if i not in gone)
    text, changed = F.col("row.text").cast("string"), F.col("gone").isNotNull()
    rows = docs.select(F.struct("*").alias("row"), document()).join(later_copies(docs, fewest_words), "doc", "left")
    # Only texts that lose lines travel to Python.
    return rows.select("row", F.coalesce(cut(F.when(changed, text), "gone"), text).alias("kept_text"),
                       F.coalesce(F.when(changed, F.size("gone")), F.lit(0)).alias("lines_removed"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without later copies of repeated line runs."""
    return without_repeated_lines(read_table(spark, tables_dir, "documents")).select(
        F.col("row.doc_id").alias("doc_id"), "lines_removed", F.col("kept_text").alias("text"))
