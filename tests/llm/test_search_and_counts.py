"""Hard negatives, token counts and lexical search against plain recomputation.

All texts and vectors are made up for the tests.
"""

import math
import os
import random
from collections import Counter

import duckdb
import numpy as np
import pytest

from airlens.llm import hard_negatives, lexical_search, packing, token_counts
from oracle import data_dir, rows_match

DOCS = "doc_id long, text string, score int, rank string"


def whole(x):
    return [math.floor(256 * c) for c in x]


def plain_hard_negatives(rows, anchors):
    score = lambda a, b: sum(x * y for x, y in zip(whole(a), whole(b)))
    found = set()
    for a in anchors:
        label, vec = rows[a]
        ranked = sorted((-score(vec, v), i, l) for i, (l, v) in rows.items() if i != a and len(v) == len(vec))
        for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
            near = [r for r in ranked if r[2] != label and 50 * -p <= 100 * -r[0] <= 95 * -p][:3]
            found |= {(a, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(near, 1)}
    return found


@pytest.mark.parametrize("size", [0.4, 30.0, 1e7])
def test_packed_products_are_exact(size):
    random_numbers = np.random.default_rng(3)
    a, b = ([whole(r) for r in random_numbers.uniform(-size, size, (n, 7)).tolist()] for n in (5, 11))
    kind = object if size > 1e6 else np.int64
    got = hard_negatives.packed_products(np.array(a, kind), np.array(b, kind))
    assert got.tolist() == [[sum(x * y for x, y in zip(r, s)) for s in b] for r in a]


def test_hard_negatives_equal_plain_search(spark):
    draw = random.Random(8)
    rows = {i: (draw.choice([1, 1, 1, 2, 3]), [draw.uniform(-0.2, 1) for _ in range(6)]) for i in range(160)}
    # Ties, a vector of another length, zeros and a label that only one row has.
    rows |= {i: (i % 2 + 1, [0.5] * 6) for i in range(160, 200)} | {200: (1, [0.5] * 4), 201: (2, [0.0] * 6), 202: (9, [0.3] * 6)}
    odd = [(None, 1, [0.1] * 6), (300, None, [0.1] * 6), (303, 1, None), (306, 1, [float("nan")] * 6), (309, 1, [None] * 6), (312, 1, [])]
    table = spark.createDataFrame([(i, l, v, 0) for i, (l, v) in rows.items()] + [(*r, 0) for r in odd] + [(3, *rows[3], 0)],
                                  "id long, label int, vec array<double>, anchor_id int")
    find = lambda t: hard_negatives.hard_negatives(t, "id", "label", "vec", lambda i: i % 3 == 0)
    got = [tuple(r) for r in find(table).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_hard_negatives(rows, [i for i in rows if i % 3 == 0])
    assert find(table.limit(0)).count() == 0


def test_token_counts_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer
    path = packing.default_tokenizer()
    texts = ["", None, "Plain words, twice: plain words.", "tabs\tand\r\nline ends\n\n", "<|endoftext|>x <|startoftext|>", "ΣΑΣ İstanbul don't",
             "a\x1cb \x85c　d", "x" * 5000, "word " * 3000, "日本語 テキスト 12,5%", "word " * 3000]
    docs = spark.createDataFrame([(i, t, 1, "") for i, t in enumerate(texts)], DOCS)
    plain = Tokenizer.from_file(path)
    for r in token_counts.token_counts(docs, path).collect():
        text = texts[r.doc_id] or ""
        n = len(plain.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 2048)
    assert token_counts.token_counts(docs.limit(0), path).count() == 0


def plain_search(docs, items, k=20):
    terms = lambda t: lexical_search.terms_of((t or "").encode())
    held = {i: Counter(terms(t)) for i, t in docs}
    n_docs, n_terms = sum(bool(c) for c in held.values()), sum(map(Counter.total, held.values()))
    found = []
    for item, text in items:
        scores = Counter()
        for term in terms(text):
            df = sum(term in c for c in held.values())
            for i, c in held.items():
                if term in c:
                    m = 75 + 25 * c.total() * n_docs // n_terms
                    scores[i] += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * c[term] // (1000 * c[term] + 12 * m))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return found


@pytest.fixture(scope="module")
def prose():
    """Documents with words of very unequal frequency, many of them several times."""
    draw = random.Random(4)
    words = [f"w{int(draw.paretovariate(0.6)) % 400}" for _ in range(60_000)]
    docs = [(i, " ".join(draw.choices(words, k=draw.choice([3, 20, 90, 700])))) for i in range(900)]
    items = [(i, " ".join(draw.choices(words, k=12))) for i in range(30)]
    return docs, items


def test_search_equals_scoring_every_document(spark, prose):
    docs, items = prose
    docs = docs + [(901, None), (902, ""), (903, "... !"), (904, docs[5][1]), (905, "Größe W1 w2"), (906, "GRößE")]
    items = items + [(50, "größe W1 w1 w1"), (51, None), (52, "?"), (53, "unseen")]
    table = spark.createDataFrame([(i, t, 0, "x") for i, t in docs] + [(None, "w1", 0, "x")], DOCS).repartition(3)
    asked = spark.createDataFrame(items + [(None, "w1"), (50, "größe W1 w1 w1")], "item_id long, text string")
    assert sorted(map(tuple, lexical_search.ranked_search(table, asked).collect())) == sorted(plain_search(docs, items))
    assert lexical_search.ranked_search(table.limit(0), asked).count() == 0
    assert lexical_search.ranked_search(table, asked.limit(0)).count() == 0


def test_shards_skip_only_what_cannot_reach_the_best(prose):
    docs, items = prose
    words = sorted({t for _, text in docs for t in lexical_search.terms_of(text.encode())})
    known = {t: i for i, t in enumerate(words)}
    names = [c.split()[0] for c in lexical_search.SHARD.split(", ")]
    row = dict(zip(names, lexical_search.shard_row([i for i, _ in docs], [t.encode() for _, t in docs], known)))
    shard = lexical_search.Shard(row, 900, row["n_terms"])
    for _, text in items:
        query = {known[t]: 1000 - len(t) for t in lexical_search.terms_of(text.encode())}
        every = dict(zip(*(x.tolist() for x in shard.best(query, 1)[::-1])))
        least = sorted(every.values())[-10]
        scores, ids = shard.best(query, least)
        got = {i: s for i, s in zip(ids.tolist(), scores.tolist()) if s >= least}
        assert got == {i: s for i, s in every.items() if s >= least}


def test_search_equals_its_sql(spark):
    tables = data_dir("sf0.001")
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(tables, name)}.parquet'")
    result = con.execute(lexical_search.LEXICAL_SEARCH_SQL)
    rows_match(lexical_search.benchmark_search(spark, tables), [c[0] for c in result.description], result.fetchall())
