"""The jobs over whole tables: folds, limits and formats, on a small folder of made-up rows."""

import zlib

import numpy as np
import pytest

from demoscope.llm import queries
from tests.llm.helpers import text_of, vocabulary


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    rng = np.random.default_rng(11)
    words = vocabulary(rng)
    docs, labels = [], []
    for i in range(300):
        text = text_of(rng, words)
        if i % 5 == 0:
            text = text.replace(" ", " grobian ", 3)  # a made-up insult
        if i % 3 == 0:
            text = text.upper().replace(" ", "!! ")
        docs.append((i, text, "en", "ab"[i % 2], len(text)))
        labels.append((i, int(i % 3 > 0), int(i % 5 == 0)))
    docs += [(300, docs[1][1], "en", "a", 5), (301, None, None, None, None)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    urls = [(1, "http://a.example.org/es/x"), (2, "http://net.com/fr/1"), (3, None), (4, "http://EXAMPLE.org/en/12"),
            (5, "http://x.net/de/")]
    spark.createDataFrame(urls, "page_id long, url string").write.parquet(f"{root}/pages.parquet")
    return root


@pytest.mark.parametrize(("job", "folds", "held", "limit"), [
    (queries.toxicity_scores, 5, 0, 0.5), (queries.quality_scores, 4, 2, 0.7)])
def test_classifier_folds_and_limits(spark, folder, job, folds, held, limit):
    rows = job(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(302))
    for r in rows:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % folds == held)
        assert r["predicted"] == (r["score"] >= limit) and 0 <= r["score"] <= 1


def test_likelihoods_leave_out_the_held_fold(spark, folder):
    rows = queries.text_likelihoods(spark, folder).collect()
    held = {r["doc_id"] for r in rows if r["held_out"]}
    assert held == {i for i in range(302) if zlib.crc32(str(i).encode()) % 10 == 0}
    assert {r["train_tokens"] for r in rows} == {sum(r["n_tokens"] for r in rows if not r["held_out"])}


def test_fingerprints_are_hexadecimal_and_group_copies(spark, folder):
    rows = {r["doc_id"]: r for r in queries.near_duplicate_groups(spark, folder).collect()}
    assert all(len(r["fingerprint"]) == 16 and int(r["fingerprint"], 16) >= 0 for r in rows.values())
    assert rows[300]["component_id"] == rows[1]["component_id"] == 1
    assert rows[301]["fingerprint"] == "0" * 16


def test_url_rules_in_use(spark, folder):
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in queries.url_verdicts(spark, folder).collect()}
    assert got == {1: ("example.org/es/", "block"), 2: ("com/fr/", "allow"), 3: (None, "allow"),
                   4: ("example.org/en/1", "block"), 5: (None, "allow")}
