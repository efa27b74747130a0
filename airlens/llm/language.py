"""Language of web pages by Bayesian fusion of four kinds of evidence.

Text likelihoods come from byte-trigram counts over all documents of known
language.  To them are added how likely each language declares itself as the page
does, and how common the language is on the page's host.  Host shares are
smoothed towards those of the address suffix, and these towards the shares over
all pages, so a host seen once says little and a large host says a lot.  A page's
own text never counts towards the shares it is judged by.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.common import stored
from airlens.session import read_table

#: Cells that trigrams are hashed into, and how much each trigram weighs (neighbouring trigrams repeat evidence).
CELLS, TRIGRAM_WEIGHT = 1 << 15, 0.3
#: Pages' worth of trust in the level above: suffix shares against hosts, overall shares against suffixes.
HOST_PRIOR, SUFFIX_PRIOR = 5.0, 20.0
_HIDDEN = re.compile(r"(?is)<(script|style|noscript)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")
DECLARED = r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]{2,3})"


def visible_text(html: str | None) -> str:
    return unescape(_HIDDEN.sub(" ", html or ""))


def trigram_counts(text: str) -> np.ndarray:
    """How often each cell's trigrams occur in the lower-case text."""
    b = np.frombuffer(f" {' '.join(text.lower().split())} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    code = (b[:-2] * np.uint32(65599 * 65599 & 0xFFFFFFFF) + b[1:-1] * np.uint32(65599) + b[2:]) * np.uint32(2654435761)
    return np.bincount(code >> np.uint32(17), minlength=CELLS)


def language_counts(docs: DataFrame) -> dict[str, np.ndarray]:
    """Trigram counts of each language over all documents that state one."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                totals[lang] = totals.get(lang, 0) + trigram_counts(text)
        for lang, counts in totals.items():
            cells = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(cells), pa.string()), pa.array(cells, pa.int32()),
                                              pa.array(counts[cells], pa.int64())], ["lang", "cell", "n"])

    counted = docs.where("lang is not null and text is not null").select(
        F.lower("lang").alias("lang"), F.col("text").cast("string").alias("text")).mapInArrow(
        count, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    totals: dict[str, np.ndarray] = {}
    # At most CELLS rows for each language.
    for row in counted.toLocalIterator():
        totals.setdefault(row["lang"], np.zeros(CELLS))[row["cell"]] = row["n"]
    return totals


def identify_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """page_id, host, declared, text_lang, lang, confidence for every page.

    ``docs`` (text, lang) teaches the languages.  text_lang is the best guess from
    the text alone, lang the one with all evidence, confidence its posterior
    probability.  Pages without text are judged by declaration and host; pages
    without an address by the shares of all pages.  Repeated rows count each time.
    Without documents of known language every lang is null.
    """
    counts = language_counts(docs)
    langs = sorted(counts)
    host = F.lower(F.regexp_extract(F.coalesce(F.col("url").cast("string"), F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1))
    stated = F.lower(F.regexp_extract(F.coalesce(F.col("html").cast("string"), F.lit("")), DECLARED, 1))
    read = pages.select("page_id", F.regexp_replace(host, r"^www\.", "").alias("host"), stated.alias("declared"),
                        F.col("html").cast("string").alias("html"))
    if not langs:
        return read.select("page_id", "host", "declared", *(F.lit(None).cast("string").alias(c) for c in ("text_lang", "lang")),
                           F.lit(None).cast("double").alias("confidence"))
    table = np.log(np.stack([(counts[k] + 0.5) / (counts[k].sum() + 0.5 * CELLS) for k in langs], axis=1))
    id_type = pages.schema["page_id"].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            likely = [(TRIGRAM_WEIGHT * (trigram_counts(visible_text(h)) @ table)).tolist() for h in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(likely, pa.list_(pa.float64()))],
                                             ["page_id", "host", "declared", "text"])

    judged = read.mapInArrow(judge, f"page_id {id_type}, host string, declared string, text array<double>").withColumn(
        "best", F.array_max("text")).select(
        "page_id", "host", "declared", "text", F.element_at(F.split("host", r"\."), -1).alias("suffix"),
        F.when(F.array_min("text") < F.col("best"), F.array_position("text", F.col("best")) - 1).cast("int").alias("guess"))
    judged = stored(judged, "page-evidence")
    share = lambda i: F.sum((F.col("guess") == i).cast("int")).cast("double")
    tally = lambda by: judged.where("guess is not null").groupBy(by).agg(
        F.array(*(share(i) for i in range(len(langs)))).alias(f"{by}_pages"))
    total = lambda column: F.aggregate(column, F.lit(0.0), lambda a, b: a + b)
    # Overall shares and how each language declares itself: a few rows, languages times declarations that name a language.
    said = judged.where("guess is not null").groupBy(
        "guess", F.when(F.col("declared").isin(langs), F.col("declared")).alias("said")).count().collect()
    declares = np.ones((len(langs), len(langs) + 1))
    for row in said:
        declares[row["guess"], langs.index(row["said"]) if row["said"] else -1] += row["count"]
    overall = declares.sum(1)
    declares = np.log(declares / declares.sum(1, keepdims=True))
    array = lambda values: F.array(*(F.lit(float(v)) for v in values))
    # The page's own guess is in all these counts; its text speaks for itself, so it is left out.
    own = F.array(*(F.coalesce((F.col("guess") == i).cast("double"), F.lit(0.0)) for i in range(len(langs))))
    others = lambda n: F.zip_with(F.coalesce(n, array([0.0] * len(langs))), "own", lambda a, b: F.greatest(a - b, F.lit(0.0)))
    shares = lambda n: F.transform(n, lambda v: v / total(n))
    smooth = lambda n, above, trust: shares(F.zip_with(n, above, lambda a, b: a + trust * b))
    spoken = F.element_at(F.array(*(array(declares[:, j]) for j in range(len(langs) + 1))), F.coalesce(
        F.nullif(F.array_position(F.array(*map(F.lit, langs)), F.col("declared")), F.lit(0)), F.lit(len(langs) + 1)).cast("int"))
    log_odds = F.zip_with(F.zip_with("text", spoken, lambda a, b: a + b), "host_share", lambda a, b: a + F.log(b))
    name = lambda place: F.element_at(F.array(*map(F.lit, langs)), place.cast("int"))
    known = judged.join(tally("host"), "host", "left").join(tally("suffix"), "suffix", "left").withColumn("own", own)
    weighed = known.withColumn("all_share", shares(others(array(overall)))).withColumn(
        "suffix_share", smooth(others(F.col("suffix_pages")), F.col("all_share"), SUFFIX_PRIOR)).withColumn(
        "host_share", smooth(others(F.col("host_pages")), F.col("suffix_share"), HOST_PRIOR))
    return weighed.withColumn("odds", log_odds).select(
        "page_id", "host", F.nullif("declared", F.lit("")).alias("declared"), name(F.col("guess") + 1).alias("text_lang"),
        name(F.array_position("odds", F.array_max("odds"))).alias("lang"),
        (1 / total(F.transform("odds", lambda v: F.exp(v - F.array_max("odds"))))).alias("confidence"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every page, learned from all documents."""
    return identify_languages(read_table(spark, tables_dir, "pages"), read_table(spark, tables_dir, "documents"))
