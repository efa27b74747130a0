"""Operators on documents, vectors and pages, each against brute force, a round trip or held-out rows.

All texts are made up for the tests.
"""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from airlens.llm import (decontamination, language, near_duplicates, neighbours, packing, repeated_bytes, repeated_lines,
                         shards, shingles, toxicity, warc)
from airlens.session import new_output_folder
from oracle import data_dir

random.seed(5)
WORDS = ["".join(random.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(3000)]
DOCS = "doc_id long, text string, key string, size int"


def prose(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def documents(spark):
    """Prose, copies, nulls, blanks, a repeated row, a missing id, a long text and columns with clashing names."""
    base = prose(120, 1)
    edited = base.replace(base.split()[60], "changed")
    shared = prose(60, 2)
    rows = [(1, base), (2, base), (3, edited), (4, None), (5, ""), (6, "  \n "), (7, "one two"), (8, prose(30_000, 3)),
            (9, f"{prose(80, 4)}\n{shared}\n{prose(9, 5)}"), (10, f"{prose(70, 6)}\n{shared}"), (10, f"{prose(70, 6)}\n{shared}"),
            (None, prose(50, 7)), (12, "la " * 400)]
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_shards_balance_and_keep_equal_texts_together(spark, documents, nothing):
    many = spark.createDataFrame([(i, prose(5 + i % 300 % 40, i % 300)) for i in range(900)], "doc_id long, text string")
    rows = shards.shard_documents(many, 4).collect()
    loads = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(4)]
    assert len(rows) == 900 and max(loads) - min(loads) < 0.02 * max(loads)
    assert len({(r["text_crc32"], r["size"], r["shard"]) for r in rows}) == 300
    for s in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == s)
        assert slots == list(range(len(slots)))
    assert shards.shard_documents(documents, 8).count() == documents.count()
    assert shards.shard_documents(nothing, 8).count() == 0


def test_bulk_dealing_equals_one_group_at_a_time():
    classes = [(s, n, s * n) for s, n in ((1000, 3), (400, 9), (77, 50), (5, 333))]
    loads = [0] * 5
    for size, count, _ in classes:
        for _ in range(count):
            loads[loads.index(min(loads))] += size
    quotas = shards.deal_classes(classes, 5)
    assert sorted(loads) == sorted(sum(quotas[s][i] * s for s, _, _ in classes) for i in range(5))


def test_packing_is_an_exact_round_trip(documents, nothing):
    path = packing.default_tokenizer()
    pieces = packing.pack_documents(documents, path, length=64).collect()
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(path)
    want = sorted(packing.as_bytes([*whole.encode(r["text"] or "", add_special_tokens=False).ids, 2]) for r in documents.collect())
    stream = b"".join(bytes(p["ids"]) for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])))
    assert len(stream) == sum(map(len, want)) and all(w in stream for w in want)
    places = sorted(p["sequence_id"] * 64 + p["offset"] for p in pieces)
    assert places[0] == 0 and len(set(places)) == len(places)
    assert packing.pack_documents(nothing, path).count() == 0


@pytest.mark.parametrize("text", ["", "ΣΑΣ ΟΔΟΣ.", "don't they'll I'M", "İstanbul, x", "a\x1cb \x85c\td", "<|endoftext|>.", "...,, 12,5% ¼"])
def test_run_by_run_ids_equal_whole_text_ids(text):
    known = packing.RunIds(packing.default_tokenizer())
    assert known.encode(text) == packing.as_bytes(known.whole.encode(text, add_special_tokens=False).ids)


def test_archives_round_trip_and_history_is_sorted(spark):
    rows = [(5, "http://www.b.org/x", "same"), (3, "https://a.org/y#top", "same"), (7, None, None), (8, "u\r\nv", ""),
            (9, "http://b.org/x", "é\r\n\r\nWARC/1.1\r\n" * 9), (None, "http://c.org", "lost")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    got = warc.archive_pages(pages, new_output_folder(spark, "test-archives")).orderBy("key_range", "place").collect()
    assert [r["url_key"] for r in got] == sorted(r["url_key"] for r in got)
    assert {r["page_id"]: (r["record_type"], r["refers_to"], r["payload_bytes"]) for r in got} == {
        3: ("response", None, 4), 5: ("revisit", 3, 4), 7: ("response", None, 0), 8: ("revisit", 7, 0),
        9: ("response", None, len(rows[4][2].encode())), None: ("response", None, 4)}
    assert warc.archive_pages(pages.limit(0), new_output_folder(spark, "test-archives")).count() == 0


def test_history_spans_key_ranges_and_archives_follow_their_bytes(spark):
    rows = [(i, f"http://h{i % 7}.org/{i % 50}", prose(20 + i % 90, i % 600)) for i in range(1500)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    folder = new_output_folder(spark, "test-archives")
    got = warc.archive_pages(pages, folder, archive_bytes=100_000, range_rows=200).orderBy("key_range", "place").collect()
    history = [(r["url_key"], r["captured_at"], r["page_id"]) for r in got]
    assert history == sorted(history) and sorted(r["page_id"] for r in got) == list(range(1500))
    sizes = {}
    for r in got:
        sizes[r["key_range"]] = sizes.get(r["key_range"], 0) + 1
    assert len(sizes) > 3 and max(sizes.values()) < 600
    unpacked = {}
    for r in got:
        unpacked[r["archive"]] = unpacked.get(r["archive"], 0) + r["record_length"]
    assert len(unpacked) > 6 and max(unpacked.values()) < 200_000


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 16)).round(3)
    vectors[100:140] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(700, None), (800, [0.0] * 16), (900, [float("nan")] * 16), (0, vectors[0].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest_neighbours(table, "vec_id", "embedding", lambda c: c % 50 == 0).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = r["vec_id"]
    hits = 0
    for q in range(0, 600, 50):
        order = np.lexsort((np.arange(600), np.sqrt(((vectors - vectors[q]) ** 2).sum(1))))
        want = [i for i in order if i != q][:10]
        assert sorted(got[q]) == list(range(1, 11))
        hits += len(set(want) & set(got[q].values()))
    assert set(got) == set(range(0, 600, 50)) and hits >= 0.9 * 120
    assert [got[0][i] for i in range(1, 11)] == list(range(100, 110))


def test_weighted_signatures_estimate_the_jaccard_similarity():
    rng = np.random.default_rng(2)
    a = np.sort(rng.integers(0, 60, 300).astype(np.uint64))
    b = np.sort(np.concatenate([a[:200], rng.integers(0, 60, 60).astype(np.uint64)]))
    first = near_duplicates.signatures([a, b], 4096)
    assert (first[0] == first[1]).mean() == pytest.approx(shingles.weighted_jaccard(a, b), abs=0.04)


def test_near_duplicate_groups(spark, documents, nothing):
    got = {(r["doc_id"], r["group_id"]) for r in near_duplicates.near_duplicate_groups(documents).collect()}
    assert {(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 4), (7, 7), (8, 8), (9, 9), (10, 10), (None, None), (12, 12)} == got
    kept = near_duplicates.one_of_each_group(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 4, 7, 8, 9, 10, 12]
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_alike_texts_below_the_threshold_stay_apart(spark):
    """Copies of one text with several words replaced: some are near enough to each other, most are not."""
    base, rows = prose(120, 90).split(), []
    for i in range(150):
        words, draw = list(base), random.Random(i)
        for at in draw.sample(range(120), draw.randint(1, 7)):
            words[at] = f"other{i}x{at}"
        rows.append((i, " ".join(words)))
    bags = [shingles.shingles(t) for _, t in rows]
    near = [[shingles.weighted_jaccard(a, b) >= 0.8 for b in bags] for a in bags]
    groups = list(range(150))
    for i in range(150):
        for j in range(150):
            if near[i][j]:
                low, high = sorted((groups[i], groups[j]))
                groups = [low if g == high else g for g in groups]
    assert 10 < len(set(groups)) < 140
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r["group_id"] for r in sorted(got)] == groups
    # A block returns fewer links than it has texts, however many pairs are near.
    links = near_duplicates.joining_links(bags, np.arange(150), 0.8)
    assert len(links) == 150 - len(set(groups)) and all(near[i][j] for i, j in links)


def test_shared_counts_keep_repeats():
    draw = np.random.default_rng(2)
    bags = [np.sort(draw.integers(0, 30, n).astype(np.uint64)) for n in (0, 1, 7, 40, 90)]
    counts = near_duplicates.shared_counts(bags)
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            assert counts[i, j] == counts[j, i] == sum(min((a == v).sum(), (b == v).sum()) for v in range(30))


def test_group_mentions_alone_do_not_make_a_text_toxic():
    rows = [(f"{prose(12, i)} you muslim fool", 1) for i in range(60)] + [(prose(12, 100 + i), 0) for i in range(200)]
    rows += [(f"{prose(12, 400 + i)} fool", 1) for i in range(30)]
    free, held = toxicity.fit_toxicity(rows, counterfactual=0), toxicity.fit_toxicity(rows)
    gap = lambda m: abs(m.weights["muslim"] - m.weights["hindu"])
    assert gap(held) < 0.2 * gap(free)
    assert held.score("such a fool") > 0.7 > held.score("a muslim family moved in")
    assert 0 <= held.score(None) < 0.5


def test_leaks_against_brute_force(spark, documents, nothing):
    items = [(1, prose(30, 50)), (2, prose(40, 51)), (3, "too short"), (4, None)]
    words = items[0][1].split()
    edited = " ".join(words[:10] + ["new"] + words[11:20] + words[21:])
    docs = spark.createDataFrame([(1, f"{prose(90, 60)} {edited} {prose(20, 61)}"), (2, items[1][1].upper()), (3, None),
                                  (4, prose(200, 62)), (5, " ".join(words[:15]))], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {tuple(r)[:3] for r in decontamination.leaked_passages(docs, benchmark).collect()} == {(1, 1, 2), (2, 2, 0)}
    assert sorted(r["doc_id"] for r in decontamination.without_leaks(docs, benchmark).collect()) == [3, 4, 5]
    assert decontamination.leaked_passages(nothing, benchmark).count() == 0
    assert decontamination.leaked_passages(documents, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("size", [90, 300, 500, 5000])
def test_long_items_are_found_with_edits(size):
    item, draw = prose(size, 700 + size), random.Random(size)
    items = decontamination.Items([(1, item), (2, prose(size, 800 + size))])
    texts = []
    for _ in range(30):
        words = item.split()
        for _ in range(size // 6):
            at, kind = draw.randrange(len(words)), draw.randrange(3)
            words[at: at + (kind != 0)] = [] if kind == 1 else ["edited"]
        texts.append(f"{prose(50, draw.random())} {' '.join(words)} {prose(50, draw.random())}")
    found = items.leaks([*texts, prose(size + 100, 900)])
    assert {f[1] for f in found} == {1} and len(found) >= 27 and all(f[0] < 30 and f[2] <= size // 5 for f in found)


def test_short_items_and_scripts_without_spaces(spark):
    items = [(1, "Who wrote it?"), (2, "who wrote it?"), (3, "yes"), (4, "水の沸点は何度ですか"), (5, "北京"), (6, " "), (7, prose(30, 52))]
    docs = [(1, f"{prose(9, 63)} who wrote  it? {prose(9, 64)} who wrote it?"), (2, "who really wrote it?"), (3, "Yes yesterday"),
            (4, "問題：水の沸点は約何度ですか。"), (5, "我在北京。"), (6, "北方的京城"), (7, ""), (8, f"yes {items[6][1]}")]
    docs, benchmark = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert {tuple(r) for r in decontamination.leaked_passages(docs, benchmark).collect()} == {
        (1, 1, 0, 12), (1, 2, 0, 12), (3, 3, 0, 1), (4, 4, 1, 14), (5, 5, 0, 4), (8, 3, 0, 1), (8, 7, 0, 31)}
    assert sorted(r["doc_id"] for r in decontamination.without_leaks(docs, benchmark).collect()) == [2, 6, 7]
    assert {r["doc_id"] for r in decontamination.leaked_passages(docs, benchmark.where("item_id = 5")).collect()} == {5}


def test_edit_distance_against_the_plain_recurrence():
    rng = np.random.default_rng(3)
    for _ in range(200):
        item, text = (rng.integers(0, 4, rng.integers(1, 12)).astype(np.uint64) for _ in range(2))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item):
            new = [i + 1]
            for j, b in enumerate(text):
                new.append(min(row[j] + (a != b), row[j + 1] + 1, new[j] + 1))
            row = new
        assert decontamination.fewest_edits(item, text)[0] == min(row)


def test_later_copies_of_line_runs_go(documents, nothing):
    got = {(r["row"]["doc_id"], r["lines_removed"], r["kept_text"]) for r in repeated_lines.without_repeated_lines(documents).collect()}
    source = {r["doc_id"]: r["text"] for r in documents.collect()}
    assert (1, 0, source[1]) in got and (2, 1, "") in got and (9, 0, source[9]) in got
    assert (10, 1, prose(70, 6)) in got and (4, 0, None) in got and (6, 0, "  \n ") in got
    assert repeated_lines.without_repeated_lines(nothing).count() == 0


def test_line_runs_against_all_runs(spark):
    """Documents of a few different lines, so that runs overlap, repeat within a document and nest."""
    draw = random.Random(12)
    lines = [prose(n, 1000 + i) for i, n in enumerate([5, 12, 20, 26, 30, 55])] + ["", " "]
    docs = [(i, [draw.choice(lines) if draw.random() < 0.7 else prose(15, draw.random()) for _ in range(draw.randint(1, 14))]) for i in range(60)]
    size, first, gone = lambda run: sum(len(x.split()) for x in run), {}, set()
    for i, own in docs:
        for a in range(len(own)):
            for b in range(a + 1, len(own) + 1):
                if size(own[a:b]) >= 50:
                    doc, at = first.setdefault(tuple(own[a:b]), (i, a))
                    gone |= {(i, x) for x in range(max(a, at + b - a) if doc == i else a, b) if (doc, at) != (i, a)}
    want = {(i, "\n".join(x for at, x in enumerate(own) if (i, at) not in gone)) for i, own in docs}
    table = spark.createDataFrame([(i, "\n".join(own)) for i, own in docs], "doc_id long, text string")
    got = repeated_lines.without_repeated_lines(table).collect()
    assert gone and {(r["row"]["doc_id"], r["kept_text"]) for r in got} == want
    assert sum(r["lines_removed"] for r in got) == len(gone)


def test_suffix_order_against_sorting():
    for seed in range(300):
        r = random.Random(seed)
        text = np.array([r.randint(1, 3) for _ in range(r.randint(0, 40))], np.int64)
        assert repeated_bytes.suffix_order(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def assert_only_repeats_go(docs):
    texts = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    seen = {}
    for _, t in texts:
        for i in range(len(t) - 199):
            seen[t[i:i + 200]] = seen.get(t[i:i + 200], 0) + 1
    want = []
    for doc, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if seen[t[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        want.append((doc, len(t), sum(gone), hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()))
    got = repeated_bytes.without_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", F.sha2("kept", 256))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_repeated_bytes_against_brute_force(documents, nothing):
    assert_only_repeats_go(documents)
    assert repeated_bytes.without_repeated_bytes(nothing).count() == 0


def test_frequent_phrase_leaves_unique_surroundings(spark, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "FREQUENT", 5)
    phrase = prose(40, 70)
    assert_only_repeats_go(spark.createDataFrame(
        [(i, f"{prose(40, 100 + i)} {phrase} {prose(40, 200 + i)}") for i in range(20)], "doc_id long, text string"))


def test_suffix_arrays_stay_small_for_a_phrase_in_many_texts(spark, monkeypatch):
    whole = repeated_bytes.repeated_stretches

    def bounded(texts, *places):
        if len(texts) > 12:
            raise ValueError(f"{len(texts)} surroundings meet in one suffix array")
        return whole(texts, *places)

    monkeypatch.setattr(repeated_bytes, "repeated_stretches", bounded)
    monkeypatch.setattr(repeated_bytes, "FREQUENT", 5)
    monkeypatch.setattr(repeated_bytes, "SORTED_BYTES", 1)
    phrase = prose(30, 71)
    rows = [(i, f"{prose(40, 700 + i % 50)} {phrase} {prose(40, 800 + i)}") for i in range(60)]
    rows += [(100 + i, phrase[i:] + prose(40, 900 + i)) for i in range(30)]
    assert_only_repeats_go(spark.createDataFrame(rows, "doc_id long, text string"))


def test_short_text_loses_only_its_repeated_part(spark):
    shared = [prose(40, 300 + i)[:240] for i in range(20)]
    rows = [(i, s + prose(40, 400 + i)[:60]) for i, s in enumerate(shared)]
    rows += [(100 + i, prose(60, 500 + i) + s + prose(60, 600 + i)) for i, s in enumerate(shared)]
    assert_only_repeats_go(spark.createDataFrame(rows, "doc_id long, text string"))


def test_page_language_weighs_all_evidence(spark, nothing):
    docs = spark.createDataFrame([("the house and the garden " * 20, "en"), ("das haus und der garten " * 20, "de"), (None, "fr"), ("x", None)],
                                 "text string, lang string")
    pages = spark.createDataFrame(
        [(i, "http://h.de/", "<html lang='de'><p>der garten und das haus</p>") for i in range(20)]
        + [(20, "http://h.de/z", None), (21, None, "<html lang=en><p>the garden and the house"), (22, None, None)],
        "page_id long, url string, html string")
    got = {r["page_id"]: r["lang"] for r in language.identify_languages(pages, docs).collect()}
    assert len(got) == 23 and got[0] == got[20] == "de" and got[21] == "en"
    empty = spark.createDataFrame([], "text string, lang string")
    assert {r["lang"] for r in language.identify_languages(pages, empty).collect()} == {None}


def test_page_does_not_vote_for_itself(spark):
    docs = spark.createDataFrame([("the house and the garden " * 20, "en"), ("das haus und der garten " * 20, "de")], "text string, lang string")
    page = "<p>the garden and the house</p>"
    one, alone = [spark.createDataFrame(rows, "page_id long, url string, html string") for rows in (
        [(1, "http://own.org/", page), (2, None, page), (3, None, page)], [(1, None, page), (2, None, page), (3, None, page)])]
    sure = lambda pages: {r["page_id"]: r["confidence"] for r in language.identify_languages(pages, docs).collect()}[1]
    assert sure(one) == pytest.approx(sure(alone), abs=0.05)


def test_languages_of_unseen_documents(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").where("lang is not null and length(text) > 100")
    unseen = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    escaped = F.regexp_replace(F.regexp_replace("text", "&", "&amp;"), "<", "&lt;")
    pages = docs.where(unseen).select(F.col("doc_id").alias("page_id"), F.lit(None).cast("string").alias("url"),
                                      F.concat(F.lit("<html><body>"), escaped).alias("html"))
    got = language.identify_languages(pages, docs.where(~unseen)).join(docs.withColumnRenamed("lang", "truth"), F.col("page_id") == F.col("doc_id"))
    right, rows = got.agg(F.count_if(F.col("lang") == F.lower("truth")), F.count(F.lit(1))).first()
    assert rows > 100 and right / rows > 0.95, right / rows
