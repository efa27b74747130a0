"""Toxicity classifier that does not react to the mere mention of a group.

A logistic regression over the words of a text.  Besides the labels, the fit sees
each labelled text that names a group a second time, with the group's name
swapped for another of its kind, and is charged for the squared change in score.
So the words around a mention must carry the score, not the mention.

The fit uses a bounded sample of labelled texts and runs on the driver; scoring
covers every whole text on the executors.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.shingles import shingles
from airlens.session import read_table

#: Most labelled texts that a fit uses.
FIT_ROWS = 5_000
#: Scores from here on count as toxic.
TOXIC_SCORE = 0.7
#: Words in the model besides the group names, and in how many texts a word must occur.
MODEL_WORDS, FEWEST_TEXTS = 400, 5
#: Weight of the ridge penalty and of score changes under swapped group names.
RIDGE, COUNTERFACTUAL = 0.1, 10.0
#: Group names that can stand for each other, by kind.
GROUPS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist", "catholic", "protestant"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists", "catholics", "protestants"),
    ("black", "white", "asian", "latino", "african", "european", "arab", "indigenous"),
    ("woman", "man"), ("women", "men"), ("girl", "boy"), ("girls", "boys"), ("female", "male"),
    ("gay", "straight", "lesbian", "bisexual", "heterosexual", "homosexual"), ("transgender", "cisgender"),
    ("young", "old"), ("disabled", "deaf", "blind"), ("immigrant", "refugee", "foreigner", "citizen"),
    ("immigrants", "refugees", "foreigners", "citizens"),
)
_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def swapped(words: set[str], turn: int) -> set[str]:
    """The same words with each group name replaced by another of its kind; successive turns take each in order."""
    other = {name: kind[(i + 1 + turn % (len(kind) - 1)) % len(kind)] for kind in GROUPS for i, name in enumerate(kind)}
    return {other.get(w, w) for w in words}


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        total = self.bias + sum(self.weights[w] for w in self.weights.keys() & words_of(text))
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def telling_words(texts: list[set[str]], toxic: np.ndarray) -> list[str]:
    """Words whose share of toxic texts differs most surely from the overall share."""
    bad, everywhere = Counter(), Counter()
    for words, label in zip(texts, toxic):
        everywhere.update(words)
        if label:
            bad.update(words)
    share = toxic.mean()
    surety = {w: abs(bad[w] - n * share) / np.sqrt(n * share * (1 - share)) for w, n in everywhere.items()
              if n >= FEWEST_TEXTS}
    return sorted((w for w in surety if surety[w] > 3), key=lambda w: (-surety[w], w))[:MODEL_WORDS]


def fit_toxicity(labelled: Iterable[tuple[str | None, int]], counterfactual: float = COUNTERFACTUAL) -> ToxicityModel:
    """Fit a model on (text, 0 or 1) pairs.

    Near copies with the same label count once.  Labels of one kind only give a
    model that scores every text with the share of that label, held off 0 and 1.
    """
    once = {}
    for text, label in labelled:
        bag = shingles(text)
        # Interned words are held once, however many texts have them.
        once.setdefault((int(bag[0]) if len(bag) else 0, int(label)), set(map(sys.intern, words_of(text))))
    toxic = np.array([label for _, label in once], float)
    prior = (toxic.sum() + 0.5) / (len(toxic) + 1)
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel({}, float(np.log(prior / (1 - prior))))
    texts = list(once.values())
    names = {name for kind in GROUPS for name in kind}
    known = [w for w in telling_words(texts, toxic) if w not in names] + sorted(names)
    column = {w: i for i, w in enumerate(known)}
    presence = lambda sets: np.array([[w in words for w in known] for words in sets], float).reshape(-1, len(known))
    x = np.column_stack([presence(texts), np.ones(len(texts))])
    mentions = [words for words in texts if words & names]
    change = presence(mentions) - presence([swapped(words, turn) for turn, words in enumerate(mentions)])
    penalty = np.zeros((len(known) + 1,) * 2)
    penalty[:-1, :-1] = RIDGE * np.eye(len(known)) + counterfactual * change.T @ change
    weights = np.zeros(len(known) + 1)
    weights[-1] = np.log(prior / (1 - prior))
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - penalty @ weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty + 1e-9 * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step * min(1.0, 4 / np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return ToxicityModel({w: float(weights[i]) for w, i in column.items()}, float(weights[-1]))


def held_out(doc_id: Column) -> Column:
    """Rows that no fit may learn from: a third of all ids."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` labelled documents, chosen by the hash of their id, none of them held out."""
    chosen = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).select("doc_id", "toxic").distinct().orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(rows)
    pairs = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    return fit_toxicity((r["text"], r["toxic"]) for r in pairs.toLocalIterator())


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Score of each whole text from 0 to 1.

    Null and empty texts get the score of a text without any telling word.
    """
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return F.pandas_udf(score, "double")(text.cast("string"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model that never saw the held-out third."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       toxicity_score(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))
