"""Near-duplicates, mixing, language model, token counts, packing and vector search."""

import tracemalloc
import zlib
from collections import Counter, defaultdict
from math import exp, lgamma, log, log10, pi

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from demoscope.llm import byte_model, simhash
from demoscope.llm.byte_model import count_batches, score_documents
from demoscope.llm.encoder import encoder, tokenizer_folder
from demoscope.llm.mixing import mix_sources
from demoscope.llm.packing import cutting_patterns, length_classes, pack_documents
from demoscope.llm.token_counts import section_tokens
from demoscope.llm.top_vectors import top_products
from demoscope.llm.words import word_count
from tests.llm.helpers import SCHEMA, odd_documents


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_documents(), SCHEMA)


def components(prints, bits=3):
    """Smallest index reachable, by plain search."""
    root = list(range(len(prints)))
    for start in range(len(prints)):
        if root[start] != start:
            continue
        waiting = [start]
        while waiting:
            at = waiting.pop()
            for other in range(start + 1, len(prints)):
                if root[other] == other and (prints[at] ^ prints[other]).bit_count() <= bits:
                    root[other] = start
                    waiting.append(other)
    return root


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = b"A b c d e".lower().split()
    hashes = [xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert simhash.fingerprint(b" A b\tc d\ne ") == want
    assert simhash.fingerprint(b"A b") == xxh64_intdigest(b"a b", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0


@pytest.mark.parametrize("limit", [4096, 8])
def test_trie_join_loses_no_link(spark, monkeypatch, limit):
    monkeypatch.setattr(simhash, "GROUP_LIMIT", limit)
    rng = np.random.default_rng(2)
    prints = set()
    for _ in range(12):
        value = int(rng.integers(0, 1 << 63))
        for _ in range(40):
            for bit in rng.integers(0, 64, rng.integers(0, 4)):
                value ^= 1 << int(bit)
            prints.add(value)
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.near_links(spark.createDataFrame([(s,) for s in signed], "fingerprint long"))
    found = {r["node"]: r["root"] for r in simhash.connected(links).collect()}
    want = components(prints)
    pairs = {(found.get(s, s), root) for s, root in zip(signed, want, strict=True)}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_groups_divided_three_times_hold_each_fingerprint_once(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_LIMIT", 30)
    high = [int(x) for x in np.random.default_rng(5).integers(0, 1 << 31, 20)]
    prints = sorted(x << 32 | 0x1234 for v in high for x in (v, v ^ 5))
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    found = {r["node"]: r["root"] for r in simhash.connected(links).collect()}
    assert [found.get(p, p) for p in prints] == [prints[i] for i in components(prints)]


def test_near_duplicate_groups_of_odd_documents(docs):
    rows = odd_documents()
    prints = [simhash.fingerprint((r[1] or "").encode()) for r in rows]
    groups = {}
    for root, row in zip(components(prints), rows, strict=True):
        groups.setdefault(root, []).append(row[0])
    want = Counter((i, min(x for x in ids if x is not None)) for ids in groups.values() for i in ids)
    got = simhash.near_duplicates(docs).collect()
    assert Counter((r["doc_id"], r["component_id"]) for r in got) == want
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_mix_meets_capped_targets(spark, docs):
    rows = [(i, "w " * (1 + i % 40), None, ["a", "b", "c", None][min(i % 9, 3)], None, None)
            for i in range(900)]
    many = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(many, word_count(F.col("text"))).collect()
    source = {r[0]: r[3] for r in rows}
    sizes, taken, target = Counter(), Counter(), {}
    for row in got:
        name = source[row["doc_id"]]
        sizes[name] += row["size"]
        taken[name] += row["taken"]
        target[name] = row["target"]
        assert 0 <= row["taken"] <= 2 * row["size"]
    weights, free = {"a": 5, "b": 2, "c": 1, None: 5}, set(sizes)
    total, want = 1.5 * sum(sizes.values()), {}
    while True:
        left = total - sum(want.values())
        over = {s for s in free if left * weights[s] / sum(weights[x] for x in free) > 2 * sizes[s]}
        if not over:
            break
        want |= {s: 2 * sizes[s] for s in over}
        free -= over
    want |= {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)
    assert sorted(got) == sorted(mix_sources(many.repartition(7), word_count(F.col("text"))).collect())
    assert mix_sources(docs, word_count(F.col("text"))).count() == docs.count()
    assert mix_sources(docs.limit(0), word_count(F.col("text"))).count() == 0


@pytest.mark.parametrize("held", [1 << 20, 50])
def test_language_model_scores(docs, monkeypatch, held):
    monkeypatch.setattr(byte_model, "HELD_GRAMS", held)
    monkeypatch.setattr(byte_model, "HELD_WORDS", held)
    got = score_documents(docs, F.col("doc_id") % 10 != 0).collect()
    rows = odd_documents()
    tokens = [[*(r[1] or "").encode().lower().split(), b"\n"] for r in rows]
    counts = Counter(t for r, ts in zip(rows, tokens, strict=True) if r[0] is not None and r[0] % 10
                     for t in ts)
    total = counts.total()
    want = sorted((-1 if r[0] is None else r[0], len(ts), sum(t in counts for t in ts), round(sum(
        np.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in ts), 4))
        for r, ts in zip(rows, tokens, strict=True))
    have = sorted((-1 if r["doc_id"] is None else r["doc_id"], r["n_tokens"], r["n_known"],
                   round(r["base_score"], 4)) for r in got)
    assert [w[:3] for w in want] == [h[:3] for h in have]
    assert [h[3] for h in have] == pytest.approx([w[3] for w in want], abs=1e-3)
    assert all(r["train_tokens"] == total and r["score"] < 0 for r in got)
    known = [r["bits_per_byte"] for r in got if r["doc_id"] and r["doc_id"] > 8]
    assert max(known) < 5  # random letters from 17 need 4.1 bits each
    untrained = score_documents(docs, F.lit(False)).collect()
    assert all(r["bits_per_byte"] == pytest.approx(8) for r in untrained)
    assert score_documents(docs.limit(0), F.lit(True)).count() == 0


def test_rare_contexts_are_learned_in_a_large_corpus(spark):
    rng = np.random.default_rng(8)
    texts = ["".join(rng.choice(list("abcdefgh "), 50_000)) for _ in range(40)]
    phrase = "".join(rng.choice(list("jklmnopqrstuvwxyz"), 200))
    rows = list(enumerate([*texts, *[phrase] * 6]))
    got = score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") != 45)
    found = {r["doc_id"]: r["bits_per_byte"] for r in got.collect()}
    assert found[44] == pytest.approx(found[45]) and found[45] < 2


def test_score_equals_a_plain_recursion(spark):
    texts = ["abab abba", "abab", "", "baab x abab abab", "xyz abba"]
    training = [True, True, True, False, True]
    depth = 5

    def bits(text):
        """Each bit with the decisions before it in its byte and the five bytes before that."""
        data = b"\n" * depth + b" ".join(text.encode().split()) + b"\n"
        for at in range(depth, len(data)):
            for bit in range(8):
                yield data[at - depth:at], data[at] >> (8 - bit) | 1 << bit, data[at] >> (7 - bit) & 1

    seen = defaultdict(lambda: [0, 0])
    for text in (t for t, used in zip(texts, training, strict=True) if used):
        for context, place, bit in bits(text):
            for size in range(depth + 1):
                seen[place, context[depth - size:]][bit] += 1

    def own(node):
        zeros, ones = seen.get(node, (0, 0))
        return lgamma(zeros + 0.5) + lgamma(ones + 0.5) - lgamma(zeros + ones + 1) - log(pi)

    def mixed(node):
        place, context = node
        if len(context) == depth:
            return own(node)
        below = sum(mixed((place, bytes([b]) + context)) for b in b"abxyz \n"
                    if (place, bytes([b]) + context) in seen)
        return log(exp(own(node)) / 2 + exp(below) / 2)

    def chance(place, context, size=0):
        node = place, context[depth - size:]
        zeros, ones = seen.get(node, (0, 0))
        here = (ones + 0.5) / (zeros + ones + 1)
        if size == depth:
            return here
        weight = exp(own(node) - log(2) - mixed(node))
        return weight * here + (1 - weight) * chance(place, context, size + 1)

    want = [sum(log10(one if bit else 1 - one) for context, place, bit in bits(text)
                for one in [chance(place, context)]) for text in texts]
    docs = spark.createDataFrame(list(zip(range(5), texts, training, strict=True)), "doc_id long, text string, t boolean")
    got = {r["doc_id"]: r["score"] for r in score_documents(docs, F.col("t")).collect()}
    assert [got[i] for i in range(5)] == pytest.approx(want, rel=1e-5)


def test_a_long_text_is_counted_in_bounded_memory():
    letters = np.frombuffer(b"abcdefghijklmnopqrstuvwxyz      ", dtype=np.uint8)
    text = letters[np.random.default_rng(0).integers(0, 32, 16 << 20, dtype=np.uint8)].tobytes()
    batch = pa.RecordBatch.from_arrays([pa.array([text.decode()]), pa.array([True])], ["text", "training"])
    before, positions = pa.total_allocated_bytes(), 0
    tracemalloc.start()
    for part in count_batches(iter([batch])):
        assert pa.total_allocated_bytes() - before < 100 << 20
        positions += int(np.asarray(part.column("n"))[np.asarray(part.column("kind")) == 0].sum())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200 << 20
    assert positions == len(b" ".join(text.split())) + 1


def encoded(text):
    tool = Tokenizer.from_file(f"{tokenizer_folder()}/byte_bpe_50k.json")
    return tool.encode(text or "", add_special_tokens=False)


@pytest.mark.parametrize("text", [
    "a" + " " * 2_000_000 + "b", "\n" * 700_000, "a<|endoftext|>b <|endoftext|>", "\t \u3000" * 50_000 + "x"])
def test_ids_are_those_of_the_definition_file(text):
    tool = encoder(tokenizer_folder())
    ids = tool.encode(text)
    assert ids.tolist() == encoded(text).ids
    assert tool.byte_lengths[ids].sum() == len(text.encode())
    plain = tool.encode(text, special=False)
    assert 50256 not in plain and tool.byte_lengths[plain].sum() == len(text.encode())


def test_sections_hold_all_tokens_of_a_document(docs):
    got = section_tokens(docs.where("doc_id < 20")).collect()
    for row in {r[0]: r for r in odd_documents() if r[0] is not None and r[0] < 20}.values():
        text, parts = row[1] or "", {}
        for r in got:
            if r["doc_id"] == row[0]:
                parts[r["section"]] = (r["start"], r["end"], r["n_tokens"])
        whole = encoded(text)
        lines = text.splitlines(keepends=True) if text.isascii() and "\t" not in text else None
        if lines is not None and text:
            assert [text[a:b] for _, (a, b, _) in sorted(parts.items())] == lines
            want = Counter(text.count("\n", 0, a) for a, _ in whole.offsets)
            assert {s: n for s, (_, _, n) in parts.items() if n} == dict(want)
        assert sum(n for _, _, n in parts.values()) == len(whole.ids)


def test_fields_are_joined_and_counted_apart(spark):
    rows = spark.createDataFrame([(1, "Title", "one\ntwo\n"), (2, None, None), (3, "a\n", "")],
                                 "doc_id long, title string, body string")
    got = section_tokens(rows, fields=("title", "body"), owner="last").orderBy("doc_id", "start", "end").collect()
    assert [(r["doc_id"], r["field"], r["section"]) for r in got] == [
        (1, "title", 0), (1, "body", 0), (1, "body", 1), (2, "title", 0), (2, "body", 0),
        (3, "title", 0), (3, "title", 1), (3, "body", 0)]


def test_packing_is_an_exact_round_trip(docs):
    rows = odd_documents()
    got = pack_documents(docs, with_ids=True).collect()
    pieces, places = {}, {}
    for r in got:
        ids = np.frombuffer(r["ids"], dtype="<u2").astype("<u4").tobytes()
        assert zlib.crc32(ids) == r["ids_crc32"] and len(ids) == 4 * r["length"]
        pieces.setdefault((r["doc_id"], r["doc_tokens"]), {})[r["start"]] = ids
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for row in rows:
        want = np.array([*encoded(row[1]).ids, 0], dtype="<u4").tobytes()
        held = pieces[row[0], len(want) // 4]
        assert b"".join(held[start] for start in sorted(held)) == want
    for spans in places.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 1024
    assert pack_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["", "a b c d e f g h", "<|endoftext|>" * 32])
def test_short_texts_fill_sequences(spark, text):
    docs = spark.range(8000).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"))
    sequences, tokens = pack_documents(docs).agg(F.countDistinct("sequence_id"), F.sum("length")).first()
    assert tokens / 1024 / sequences > 0.97


def test_length_classes_waste_least():
    demand = np.zeros(64, dtype=np.int64)
    demand[[2, 3, 9, 10, 30, 31, 63]] = 5, 1, 1, 7, 2, 9, 1
    assert length_classes(demand, 7).tolist() == [3, 4, 10, 11, 31, 32, 64]
    assert length_classes(demand, 4).tolist() == [4, 11, 32, 64]


def test_patterns_use_every_piece_and_fill_sequences():
    demand = np.bincount(np.random.default_rng(0).integers(0, 127, 5000), minlength=128)
    plan = cutting_patterns(demand)
    sizes = np.arange(1, 129)
    assert (sum(n * p for n, p in plan) == demand).all()
    assert max(int(p @ sizes) for _, p in plan) <= 128
    assert demand @ sizes / 128 / sum(n for n, _ in plan) > 0.98


def test_top_products_equal_a_full_search(spark):
    rng = np.random.default_rng(0)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 4) / 1024]) for i in range(500)]
    rows += [(500, None), (600, [0.5, None, 0.1, 0.2]), (700, [float("nan")] * 4),
             (701, [float("inf")] * 4), (None, [1.0] * 4)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = top_products(vectors, F.col("vec_id") % 100 == 0).collect()
    whole = {i: [int(np.floor(1024 * np.float64(np.float32(x)))) for x in v] for i, v in rows[:500]}
    want = [(q, rank, i, score) for q in range(0, 500, 100) for rank, (score, i) in enumerate(sorted(
        ((sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q),
        key=lambda x: (-x[0], x[1]))[:10], 1)]
    assert sorted(map(tuple, got)) == want
    assert sorted(map(tuple, top_products(vectors.repartition(70), F.col("vec_id") % 100 == 0).collect())) == want
    assert top_products(vectors.limit(0), F.lit(True)).count() == 0
