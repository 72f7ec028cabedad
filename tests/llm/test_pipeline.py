"""The stages from documents to sequences, on made-up tables with odd rows."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.helpers import SCHEMA, odd_documents, text_of, vocabulary

LABELS = "doc_id long, quality int, toxic int, lang string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents in many small files, copies and repeated rows among them, and labels."""
    root = str(tmp_path_factory.mktemp("corpus"))
    rng = np.random.default_rng(5)
    words = vocabulary(rng)
    texts = [text_of(rng, words, 60, 90) for _ in range(60)]
    rows = odd_documents() + [(100 + i, texts[i % 60], "en", "ab"[i % 2], 0.1, "y") for i in range(180)]
    spark.createDataFrame(rows, SCHEMA).repartition(12).write.parquet(f"{root}/documents.parquet")
    labels = [(100 + i, 1, int(i % 4 == 0), "en") for i in range(60)]
    spark.createDataFrame(labels, LABELS).write.parquet(f"{root}/labels.parquet")
    return root


@pytest.fixture
def documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


@pytest.mark.parametrize("stage", [corpus_pipeline.keep_one_of_each_group, corpus_pipeline.mix_by_source])
def test_result_does_not_depend_on_how_files_are_split(spark, documents, folder, stage):
    """A cluster that gains or loses executors half way reads files in other portions."""
    want = Counter(row["doc_id"] for row in stage(spark, documents, folder).collect())
    later = stage(spark, documents, folder)
    settings = {"spark.sql.files.minPartitionNum": "1", "spark.sql.files.openCostInBytes": "1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        assert Counter(row["doc_id"] for row in later.collect()) == want
    finally:
        for name in settings:
            spark.conf.unset(name)


def test_one_document_of_each_group_stays(spark, documents, folder):
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents, folder)
    assert kept.columns == documents.columns
    texts = Counter(row["text"] for row in kept.collect())
    assert max(texts.values()) == 1
    assert {r["text"] for r in documents.collect() if r["text"] and r["text"].strip()} == {
        t for t in texts if t and t.strip()}


def test_filters_drop_what_they_reject_and_nothing_else(spark, folder):
    rng = np.random.default_rng(9)
    words = vocabulary(rng)
    rows = [(100 + i, text_of(rng, words, 60, 90), "en", "a", 0.1, "y") for i in range(240)]
    toxic = [r[0] for r in rows if r[0] % 4 == 0]
    rows = [(i, t.replace(" ", " grobian ", 3) if i in toxic else t, *rest)  # a made-up insult
            for i, t, *rest in rows]
    junk = [(900, "few words", "en", "a", 0.1, "y"), (901, "the same eight words come here again now " * 9,
                                                      "en", "a", 0.1, "y")]
    kept = corpus_pipeline.keep_good_texts(spark, spark.createDataFrame(rows + junk, SCHEMA), folder)
    assert {r["doc_id"] for r in kept.collect()} == {r[0] for r in rows}
    clean = corpus_pipeline.drop_toxic_texts(spark, spark.createDataFrame(rows, SCHEMA), folder)
    assert clean.columns == SCHEMA.replace(",", "").split()[::2]
    assert {r["doc_id"] for r in clean.collect()} == {r[0] for r in rows} - set(toxic)


def test_every_stage_takes_an_empty_table(spark, documents, folder):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents.limit(0), folder).count() == 0, name


def test_sequences_hold_every_mixed_document(spark, folder):
    """Every piece of the result belongs to a document, and pieces lie end to end in sequences."""
    used = Counter()
    for row in sorted(corpus_pipeline.run(spark, folder).collect(),
                      key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == used[row["sequence_id"]]
        used[row["sequence_id"]] += row["length"]
    assert used and max(used.values()) <= 1024


def test_sequences_hold_their_token_ids(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, "three")], "doc_id long, text string")
    rows = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert len(rows) == 2 and all(len(r["ids"]) == 2 * r["length"] for r in rows)
