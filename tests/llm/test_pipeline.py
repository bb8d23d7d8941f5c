"""Every stage of the corpus pipeline on small tables, all made up: what goes, what stays, and odd rows."""

from __future__ import annotations

import pytest

import corpus_pipeline

CALM = "the ferry left the harbour at noon and reached the island before the evening wind came up from the west"
INSULT = "you are a stupid idiot and a pathetic moron"
QUIZ = "which river flows through the old town and past the mill before it joins the sea near the northern harbour"
EXTRA = "lang string, n_chars int, toxicity double, dropped_row string, secret_row int, secret_pieces string, row int, id string"


def stored(spark, path: str, rows: list, schema: str):
    spark.createDataFrame(rows, schema).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels for training, a benchmark, and documents whose extra columns have names that the stages use themselves."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    train = [(i, f"{CALM} {i} " + (INSULT if i % 2 else "and all was well")) for i in range(100, 300)]
    texts = [*train, (1, f"{QUIZ} indeed"), (2, "password = hunter2hunter"), (3, None), (4, ""), (None, f"{INSULT} once more, {INSULT}"),
             (5, "word " * 20_000), (6, "one short text"), (6, "one short text"), (7, QUIZ.replace("town", "city").replace("joins", "finally joins"))]
    rows = [(i, text, "en", None if text is None else len(text), 0.9, "x", 1, "y", 2, "z") for i, text in texts]
    stored(spark, f"{folder}/documents.parquet", rows, f"doc_id bigint, text string, {EXTRA}")
    stored(spark, f"{folder}/labels.parquet", [(i, i % 2) for i in range(100, 300)], "doc_id bigint, toxic int")
    stored(spark, f"{folder}/benchmark.parquet", [("q1", QUIZ), ("q2", None)], "item_id string, text string")
    return folder


@pytest.fixture(scope="module")
def results(spark, folder):
    """The documents, then what each stage makes of them when it is given all of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs, {name: stage(spark, docs, folder) for name, stage in corpus_pipeline.STAGES}


def test_stages_keep_columns(results):
    docs, found = results
    for name in list(found)[:-1]:
        assert found[name].schema.simpleString() == docs.schema.simpleString()
        assert found[name].where("toxicity != 0.9 OR dropped_row != 'x' OR row != 2").count() == 0


def test_what_each_stage_removes(results):
    docs, found = results
    ids = lambda df: sorted((r["doc_id"] for r in df.select("doc_id").collect()), key=repr)
    every = ids(docs)
    assert ids(found["toxicity"]) == [i for i in every if i is not None and not (i >= 100 and i % 2)]
    near = ids(found["near duplicates"])
    assert near.count(6) == 1 and 1 in near and (3 in near) + (4 in near) == 1
    assert ids(found["benchmark decontamination"]) == [i for i in every if i not in (1, 7)]
    assert ids(found["secrets"]) == every
    clean = {r["doc_id"]: r for r in found["secrets"].collect()}
    assert clean[2]["text"] == "[secret]" and clean[2]["n_chars"] == 8 and clean[3]["text"] is None and clean[6]["text"] == "one short text"


def test_packing_holds_every_document(results):
    docs, found = results
    pieces = found["packing"].groupBy("sequence_id").sum("length").collect()
    assert max(r[1] for r in pieces) <= 2048
    assert found["packing"].where("start = 0").count() == docs.count()


def test_no_documents(spark, folder, tmp_path):
    empty = str(tmp_path)
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
