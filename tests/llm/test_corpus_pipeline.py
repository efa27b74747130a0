"""Each stage of the corpus pipeline and the whole run, on made-up documents."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from airlens.session import new_output_folder

WORDS = ["".join(random.Random(i).choices("abcdefghijklmnopqrstuvwxyz", k=6)) for i in range(2000)]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size int, row string, label int"


def prose(words, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.fixture(scope="module")
def tables(spark):
    """Documents of every kind the stages look for, with nulls, blanks, a repeated row and clashing column names."""
    item, run = prose(30, 1), "\n".join(prose(12, 10 + i) for i in range(6))
    near = prose(200, 2)
    # "vilewordx" stands in for an insult.
    texts = {i: f"{prose(60, 100 + i)} {'vilewordx vilewordx' if i % 4 == 0 else ''}" for i in range(80)}
    texts |= {200: near, 201: near + " ending", 202: f"{prose(40, 3)} {item} {prose(40, 4)}", 203: None, 204: "", 205: " \n ",
              206: f"{prose(50, 5)}\n{run}", 207: f"{prose(50, 6)}\n{run}", 208: prose(20_000, 7)}
    rows = [(i, t, "en", "web", None if t is None else len(t), 1, "x", 3) for i, t in texts.items()]
    folder = new_output_folder(spark, "pipeline-tables")
    spark.createDataFrame([*rows, rows[81], (None, prose(50, 8), None, None, None, None, None, None)], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def documents(spark, tables):
    return spark.read.parquet(f"{tables}/documents.parquet")


def kept(spark, documents, tables, stage):
    got = dict(corpus_pipeline.STAGES)[stage](spark, documents, tables)
    assert got.schema.names == documents.schema.names and [f.dataType for f in got.schema] == [f.dataType for f in documents.schema]
    return {r["doc_id"]: r["text"] for r in got.collect()}


def test_toxic_documents_go(spark, documents, tables):
    got = kept(spark, documents, tables, "toxicity")
    assert not any(i in got for i in range(0, 80, 4))
    assert all(i in got for i in [*(i for i in range(80) if i % 4), *range(200, 209), None])


def test_later_copies_of_line_runs_go(spark, documents, tables):
    got = kept(spark, documents, tables, "line dedup")
    run = prose(12, 12)
    assert sum(run in (got[i] or "") for i in (206, 207)) == 1
    assert prose(50, 5) in got[206] and prose(50, 6) in got[207] and got[208] == prose(20_000, 7)


def test_one_of_each_group_stays(spark, documents, tables):
    got = kept(spark, documents, tables, "near dedup")
    assert len({200, 201} & got.keys()) == 1 and all(i in got for i in [*range(80), 202, 206, 207, 208, None])


def test_documents_with_benchmark_passages_go(spark, documents, tables):
    assert kept(spark, documents, tables, "decontamination").keys() == {r["doc_id"] for r in documents.collect()} - {202}


def test_whole_run(spark, documents, tables):
    pieces = corpus_pipeline.run(spark, tables)
    ids = {r["doc_id"] for r in pieces.select("doc_id").distinct().collect()}
    assert 202 not in ids and not ids & set(range(0, 80, 4)) and len(ids & {200, 201}) == 1
    assert {i for i in range(80) if i % 4} | {206, 207, 208, None} <= ids
    per_document = pieces.where("doc_id = 208").agg(F.sum(F.octet_length("ids") / 4), F.max("doc_tokens")).first()
    assert per_document[0] == per_document[1]


def test_empty_tables(spark, documents, tables):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents.limit(0), tables).count() == 0, name
