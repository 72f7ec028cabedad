"""Hard negatives, alignment of two tokenizers and packing of whole documents, against plain versions."""

import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from demoscope.llm import hard_negatives, token_alignment
from demoscope.llm.encoder import encoder, tokenizer_folder
from demoscope.llm.hard_negatives import bit_planes, mine_hard_negatives, scores_by_lookup, subset_sums
from demoscope.llm.swap_packing import Packing, pack_group, pack_whole_documents
from demoscope.llm.token_alignment import align_tokenizers, gallop
from tests.llm.helpers import SCHEMA, odd_documents


def test_lookups_equal_inner_products():
    rng = np.random.default_rng(0)
    for width, most in ((1, 1), (8, 100), (61, 5000), (64, 1 << 20)):
        anchors, others = (rng.integers(-most, most + 1, (n, width)) for n in (7, 50))
        assert (scores_by_lookup(subset_sums(anchors), bit_planes(others)) == others @ anchors.T).all()
    assert (scores_by_lookup(subset_sums(anchors), bit_planes(others * 0)) == 0).all()


@pytest.mark.parametrize("block", [1 << 15, 3])
def test_hard_negatives_equal_a_full_search(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", block)
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.integers(-3, 5, 6) / 256], int(rng.integers(0, 3))) for i in range(400)]
    odd = [(500, None, 1), (550, [0.5, None], 1), (600, [float("nan")] * 6, 1), (650, [1.0] * 6, None),
           (None, [1.0] * 6, 1), (700, [float("-inf")] * 6, 1), (750, [0.0] * 6, 2), (800, [0.1] * 6, 9)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").repartition(40)
    got = mine_hard_negatives(table, F.col("vec_id") % 50 == 0).collect()
    whole = {i: (np.floor(256 * np.float32(v).astype(float)).astype(int), label)
             for i, v, label in rows + odd[-2:]}
    want = []
    for anchor in [i for i in whole if i % 50 == 0]:
        vector, label = whole[anchor]
        ranked = sorted(((-int(vector @ v), i) for i, (v, _) in whole.items() if i != anchor))
        for score, positive in [x for x in ranked if whole[x[1]][1] == label][:5]:
            fit = [(s, i) for s, i in ranked if whole[i][1] != label and 50 * -score <= 100 * -s <= 95 * -score]
            want += [(anchor, positive, n, i, -score, -s) for n, (s, i) in enumerate(fit[:3], 1)]
    assert want and sorted(map(tuple, got)) == sorted(want)
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_gallop_finds_every_rank():
    rng = np.random.default_rng(3)
    for n, m in ((1, 1), (5, 900), (900, 5), (400, 500), (0, 3), (3, 0)):
        short, long = (np.unique(rng.integers(0, 1000, size)) for size in (n, m))
        assert (gallop(short, long) == np.searchsorted(long, short)).all()


def plain_alignment(text, byte_tool, piece_tool):
    """Ids, groups and links by comparing every token with every other."""
    if not text:
        return None
    whole = (" " + text).encode()
    a = byte_tool.encode(" " + text, add_special_tokens=False).ids
    b = piece_tool.encode(text)
    lengths = encoder(tokenizer_folder()).byte_lengths
    names = [piece_tool.id_to_piece(i) for i in b]
    spelt = [bytes([int(p[3:5], 16)]) if p.startswith("<0x") and len(p) == 6 else p.replace("▁", " ").encode()
             for p in names]
    if b"".join(spelt) != whole:
        return None
    a_ends, b_ends = np.cumsum(lengths[a]).tolist(), np.cumsum([len(x) for x in spelt]).tolist()
    groups, links, i, j = [], [], 0, 0
    for end in sorted(set(a_ends) & set(b_ends)):
        n, m = a_ends.index(end) + 1, b_ends.index(end) + 1
        groups.append(",".join(map(str, a[i:n])) + "|" + ",".join(map(str, b[j:m])))
        links += [(a[x], b[y]) for x in range(i, n) for y in range(j, m)
                  if max(a_ends[x - 1] if x else 0, b_ends[y - 1] if y else 0) < min(a_ends[x], b_ends[y])]
        i, j = n, m
    return len(a), len(b), ";".join(groups), links


@pytest.mark.parametrize(("part", "share"), [(1 << 18, 1 << 20), (40, 200)])
def test_alignment_equals_a_plain_search(spark, monkeypatch, part, share):
    monkeypatch.setattr(token_alignment, "_PART", part)
    monkeypatch.setattr(token_alignment, "PAIR_SHARE", share)
    texts = [r[1] for r in odd_documents() if not r[1] or len(r[1]) < 3000][:25]
    texts += ["<|endoftext|> and </s>", "a  b\n\n c \t", "under▁score", "東京 \U0001f600é", " x ", texts[-1]]
    docs = spark.createDataFrame([(i % 28, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, pairs int")
    byte_tool = Tokenizer.from_file(f"{tokenizer_folder()}/byte_bpe_50k.json")
    byte_tool.encode_special_tokens = True
    piece_tool = sentencepiece.SentencePieceProcessor(model_file=f"{tokenizer_folder()}/piece_bpe_32k.model")
    plain = [plain_alignment(t, byte_tool, piece_tool) for t in texts]
    documents, highest = Counter(), defaultdict(int)
    for found in plain:
        documents.update(set(found[3]) if found else ())
    for (a, _), count in documents.items():
        highest[a] = max(highest[a], count)
    want = [(i % 28, 0, 0, 0, 0, 0, 0, "") if found is None else (
        i % 28, found[0], found[1], found[2].count(";") + 1, len(found[3]),
        sum(documents[x] == highest[x[0]] for x in found[3]), sum(documents[x] for x in found[3]),
        hashlib.sha256(found[2].encode()).hexdigest()) for i, found in enumerate(plain)]
    assert Counter(map(tuple, align_tokenizers(docs).collect())) == Counter(want)
    assert align_tokenizers(docs.limit(0)).count() == 0


def test_whole_documents_are_an_exact_round_trip(spark):
    rows = odd_documents()
    got = pack_whole_documents(spark.createDataFrame(rows, SCHEMA), with_ids=True).collect()
    tool = Tokenizer.from_file(f"{tokenizer_folder()}/byte_bpe_50k.json")
    want, have, places = Counter(), Counter(), defaultdict(list)
    for row in rows:
        ids = np.array([*tool.encode(row[1] or "", add_special_tokens=False).ids, 2], dtype="<u4")
        cuts = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)] if len(ids) > 1024 else [0, len(ids)]
        want.update((row[0], n, a, b - a, zlib.crc32(ids[a:b].tobytes())) for n, (a, b) in
                    enumerate(zip(cuts, cuts[1:], strict=False)))
    for r in got:
        assert zlib.crc32(np.frombuffer(r["ids"], dtype="<u2").astype("<u4").tobytes()) == r["ids_crc32"]
        have[r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]] += 1
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    assert have == want
    for spans in places.values():
        assert [o for o, _ in sorted(spans)] == [sum(n for _, n in sorted(spans)[:i]) for i in range(len(spans))]
        assert sum(n for _, n in spans) <= 1024
    assert len(places) <= -(-sum(r["length"] for r in got) // 1024) + 1
    assert pack_whole_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_local_search_empties_sequences_and_keeps_all_pieces():
    rng = np.random.default_rng(4)
    gained = 0
    for _ in range(40):
        sizes = rng.integers(20, 50, 60)
        before = sum(map(bool, Packing(sizes, 100).bins))
        bins, offsets = pack_group(sizes, 100)
        fills = np.bincount(bins, sizes)
        assert fills.max() <= 100 and np.count_nonzero(fills) <= before
        gained += before - np.count_nonzero(fills)
        for number in np.unique(bins):
            own = np.flatnonzero(bins == number)
            own = own[np.argsort(offsets[own])]
            assert (offsets[own] == np.cumsum(sizes[own]) - sizes[own]).all()
    assert gained > 0
