"""Quality rules, classifiers and URL rules."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from demoscope.llm.quality_rules import fit_label_model, judge_quality, posterior
from demoscope.llm.quality_score import FactorisationMachine, feature_ids, score_quality
from demoscope.llm.samples import averaged_weights, labelled_texts
from demoscope.llm.toxicity import language_thresholds, score_toxicity
from demoscope.llm.url_rules import judge_urls
from tests.llm.helpers import SCHEMA, odd_documents, text_of, vocabulary

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    text = text or ""
    words, seen, covered = WORD.findall(text), {}, set()
    for at in range(len(words) - 7):
        seen.setdefault(tuple(words[at:at + 8]), []).append(at)
    for places in seen.values():
        if len(places) > 1:
            covered.update(i for at in places for i in range(at, at + 8))
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_text_statistics_equal_a_plain_count(spark):
    rows = odd_documents()
    twice = "the same eight words come here again now " * 3
    rows += [(100, twice + "and an end", "en", "a", 0.0, ""), (101, "a # b\n*$\n*$\n", "en", "a", 0.0, "")]
    got = judge_quality(spark.createDataFrame(rows, SCHEMA)).select(
        "doc.doc_id", "doc.text", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", "kept").collect()
    assert len(got) == len(rows)
    for row in got:
        want = counted(row["text"])
        assert tuple(row[2:7]) == want
        assert row["base_failed"] == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (row["base_failed"] and row["kept"])


def test_label_model_finds_planted_accuracies():
    rng = np.random.default_rng(0)
    good = rng.random(20_000) < 0.7
    votes = np.where(rng.random((20_000, 5)) < np.where(good, 0.95, 0.3)[:, None], 1, 0)
    patterns, numbers = np.unique(votes, axis=0, return_counts=True)
    prior, tables = fit_label_model({tuple(map(int, p)): int(n)
                                     for p, n in zip(patterns, numbers, strict=True)})
    assert prior == pytest.approx(0.7, abs=0.02)
    assert all(t[1][1] == pytest.approx(0.95, abs=0.02) for t in tables)
    assert posterior((1,) * 5, prior, tables) > 0.95 > 0.05 > posterior((0,) * 5, prior, tables)


def test_classifiers_on_held_out_texts(spark):
    rng = np.random.default_rng(5)
    words = vocabulary(rng)
    rows, labels = [], []
    for i in range(600):
        toxic, good = i % 5 == 0, i % 3 > 0
        text = text_of(rng, words)
        if toxic:
            text = text.replace(" ", " grobian" + rng.choice(["", "en", "s"]) + " ", 2)  # made up
        if not good:
            text = text.upper().replace(" ", "!! ")
        rows.append((i, text, ["en", "de"][i % 2], "a", 0.0, ""))
        labels.append((i, int(good), int(toxic)))
    rows += [(1000, None, None, None, None, None), (1001, "", "en", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    truth = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    training = F.col("doc_id") % 4 != 1
    for scored, label in ((score_toxicity(docs, truth, training), 2), (score_quality(docs, truth, training), 1),
                          (score_quality(docs, truth, training, metadata=["score"]), 1)):
        found = {r[0]: r[1] for r in scored.select("doc.doc_id", "score").collect()}
        assert len(found) == len(rows) and all(0 <= s <= 1 for s in found.values())
        assert found[1000] == found[1001]
        right = [(found[r[0]] >= 0.5) == bool(r[label]) for r in labels if r[0] % 4 == 1]
        assert np.mean(right) > 0.95


def test_models_learn_from_every_labelled_text(spark):
    size = 12_000
    docs = spark.range(size).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    labels = docs.where("doc_id % 6 > 0").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    texts = labelled_texts(docs, labels, "doc_id", "text", "toxic", F.col("doc_id") % 6 != 1, share=10_000)
    shares = texts.groupBy(F.spark_partition_id()).count().collect()
    assert sum(row["count"] for row in shares) == size * 4 // 6
    assert len(shares) == 4  # 38 KB

    # A text is its own feature, and a model remembers the labels of its features.
    def remember(found, targets):
        model = np.zeros((size + 1, 2), dtype=np.float32)
        model[np.concatenate(found)] = np.stack([targets, np.ones(len(targets))], axis=1)
        model[-1] = len(found)
        return model

    learned = averaged_weights(texts, lambda parts, _: [np.array([int(t)]) for t in parts],
                               np.full((size + 1, 2), -1, dtype=np.float32), size, remember)
    ids = np.arange(size)
    used = ids % 6 > 1
    assert (learned[:-1][used] == np.stack([ids % 2, np.ones(size)], axis=1)[used]).all()
    assert (learned[:-1][~used] == -1).all()
    assert 0 < learned[-1, 0] < size // 2  # several models took part


def test_classifiers_without_labels_or_rows(spark):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    for score in (score_toxicity, score_quality):
        assert score(docs, none, F.lit(True)).count() == docs.count()
        assert score(docs.limit(0), none, F.lit(True)).count() == 0
    assert judge_quality(docs.limit(0)).count() == 0


def test_pair_identity_equals_the_sum_over_pairs():
    model = FactorisationMachine()
    ids = feature_ids([b"some words and some more", b""])
    for text, logit in zip(ids, model.logits(ids), strict=True):
        values = np.r_[np.ones(12), np.full(len(text) - 12, 1 / np.sqrt(max(len(text) - 12, 1)))]
        parts = model.weights[text, 1:] * values[:, None]
        pairs = sum(parts[i] @ parts[j] for i in range(len(text)) for j in range(i))
        assert logit == pytest.approx(pairs, abs=1e-4)


def test_thresholds_split_each_language():
    logits = np.array([-2.0] * 40 + [-1.0] * 40 + [1.0] * 40 + [2.0] * 40)
    targets, names = np.repeat([0, 1, 0, 1], 40), ["en"] * 80 + ["de"] * 80
    limits = language_thresholds(logits, targets, names)
    scores = 1 / (1 + np.exp(-logits))
    assert all((s >= limits[n]) == t for s, n, t in zip(scores, names, targets, strict=True))


def test_url_rules_equal_a_plain_search(spark):
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "a.b.org", "/x"), ("block", "a.b.org", "/x")]
    urls = [None, "", "no address", "http://", "http://EXAMPLE.org/en/17?q=/es/", "ftp://x.example.org/es/",
            "http://notexample.org/es/", "http://org", "http://org/", "http://..org/a\nb#c",
            "http://a.b.org/xy", "http://z.a.b.org/x", "https://example.org?/es/", "x://y://org/"]
    urls += ["http://example.org/es/1"] * 3
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = judge_urls(pages, spark.createDataFrame(rules, "verdict string, host string, path string")).collect()
    assert len(got) == len(urls)
    for row in got:
        url, host, path = urls[row["page_id"]] or "", "", ""
        if "://" in url:
            rest = url.split("://", 1)[1]
            host = re.match(r"[^/?#]*", rest)[0]
            path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = host.lower()
        best = max(((len(h + p), len(h), v, h + p) for v, h, p in rules
                    if ("." + host).endswith("." + h) and path.startswith(p)), default=None)
        assert tuple(row[1:]) == (host, path, best and best[3], best[2] if best else "allow")
