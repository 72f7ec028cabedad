"""Aligning the tokens that two tokenizers make of the same text.

Both token lists of a text end at byte positions.  Positions where tokens of
both end cut the text into groups, and a token is linked with every token of
the other list whose bytes overlap its own.  How many documents hold a pair of
linked ids tells which tokens of the two vocabularies correspond.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demoscope.llm.byte_model import tally
from demoscope.llm.encoder import encoder, tokenizer_folder
from demoscope.llm.store import stored

PIECES = "piece_bpe_32k.model"
PAIR_SHARE = 1 << 20  # tasks hold the pairs that make up one in so many (document, pair) rows or more
_PART = 1 << 18
_HELD = 1 << 19
# Both tokenizers start a token at a space between other characters, so a text can be cut there.
_CUT = re.compile(r"(?<=[^\s▁]) (?=.)", re.DOTALL)


class PieceEncoder:
    """Token ids of texts by pieces, and the bytes of every piece."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p)
                      else p.replace("▁", " ").encode() for p in pieces]
        self.byte_lengths = np.array([len(b) for b in self.bytes], dtype=np.int64)

    def encode(self, text: str) -> np.ndarray | None:
        """Ids of ``text`` after a space; none if they do not spell it byte by byte."""
        ids = self._model.encode(text)
        same = b"".join(map(self.bytes.__getitem__, ids)) == b" " + text.encode()
        return np.array(ids, dtype=np.int64) if same else None


@lru_cache(maxsize=2)
def piece_encoder(folder: str) -> PieceEncoder:
    """The piece encoder of a vocabulary folder, loaded once per Python process."""
    return PieceEncoder(os.path.join(folder, PIECES))


def gallop(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """How many values of the sorted list ``long`` are smaller than each value of ``short``.

    Every search starts at the value's own share of the longer list, doubles
    its steps until it has passed the value, and then halves what is left.
    All searches advance together.
    """
    n = len(long)
    start = np.arange(len(short)) * n // max(len(short), 1)
    above = long[start] < short if n else np.zeros(len(short), dtype=bool)
    low, high = np.where(above, start + 1, 0), np.where(above, n, start)
    open_, step = np.arange(len(short)) if n else np.zeros(0, dtype=np.int64), 1
    while len(open_):
        probe = start[open_] + np.where(above[open_], step, -step)
        inside = (probe >= 0) & (probe < n)
        open_, probe = open_[inside], probe[inside]
        smaller = long[probe] < short[open_]
        low[open_[smaller]] = probe[smaller] + 1
        high[open_[~smaller]] = probe[~smaller]
        open_ = open_[smaller == above[open_]]
        step *= 2
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        smaller = long[middle] < short[open_]
        low[open_[smaller]] = middle[smaller] + 1
        high[open_[~smaller]] = middle[~smaller]
        open_ = open_[low[open_] < high[open_]]
    return low


def align(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, ...]:
    """Links and common ends of two lists of token ends that reach the same last position.

    Returns the linked tokens of ``short`` and of ``long``, and per list which
    tokens end a group.
    """
    rank = gallop(short, long)
    common = long[rank] == short
    first = np.r_[0, (rank + common)[:-1]]
    counts = rank - first + 1
    left = np.repeat(np.arange(len(short)), counts)
    right = np.arange(len(left)) - np.repeat(np.cumsum(counts) - counts - first, counts)
    ends = np.zeros(len(long), dtype=bool)
    ends[rank[common]] = True
    return left, right, common, ends


@lru_cache(maxsize=1)
def _decimals(size: int) -> np.ndarray:
    """Digits of every id, padded with zero bytes, and room for what follows it."""
    return np.array([str(i) for i in range(size)], dtype="S5").view(np.uint8).reshape(size, 5)


def group_text(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``a1,a2|b1;`` for every group as bytes, and the bytes up to each group's end."""
    a_until, b_until = np.flatnonzero(a_ends) + 1, np.flatnonzero(b_ends) + 1
    place_a = np.arange(len(a)) + np.r_[0, b_until][np.cumsum(a_ends) - a_ends]
    place_b = np.arange(len(b)) + a_until[np.cumsum(b_ends) - b_ends]
    shown = np.zeros((len(a) + len(b), 6), dtype=np.uint8)
    digits = _decimals(max(int(a.max()), int(b.max()), 99_998) + 1)
    shown[place_a, :5], shown[place_b, :5] = digits[a], digits[b]
    shown[place_a, 5] = np.where(a_ends, ord("|"), ord(","))
    shown[place_b, 5] = np.where(b_ends, ord(";"), ord(","))
    used = shown > 0
    return shown[used], np.cumsum(used.sum(axis=1))[a_until + b_until - 1]


class _Document:
    """What the parts of one text add up to."""

    def __init__(self) -> None:
        self.numbers = np.zeros(4, dtype=np.int64)  # tokens of each list, groups, links
        self.digest, self.pairs, self.failed = hashlib.sha256(), [], False


def _parts(texts: Iterable[str | None]) -> Iterator[tuple[int, str]]:
    """Texts with their numbers, long ones cut at spaces that both tokenizers start a token with."""
    for row, text in enumerate(texts):
        begin = 0
        while text and begin < len(text):
            cut = _CUT.search(text, begin + _PART)
            end = cut.start() if cut else len(text)
            yield row, text[begin:end]
            begin = end + 1


def _aligned(texts: Iterable[str | None], folder: str) -> dict[int, _Document]:
    """Every text of a batch that has tokens, by its number."""
    byte_tool, piece_tool = encoder(folder), piece_encoder(folder)
    found: dict[int, _Document] = defaultdict(_Document)
    waiting: list[tuple[int, np.ndarray, np.ndarray]] = []

    def finish() -> None:
        """Align the waiting parts, laid end to end."""
        rows = np.array([row for row, _, _ in waiting])
        a, b = (np.concatenate([part[side] for part in waiting]) for side in (1, 2))
        a_ends, b_ends = np.cumsum(byte_tool.byte_lengths[a]), np.cumsum(piece_tool.byte_lengths[b])
        if len(a) <= len(b):
            left, right, a_last, b_last = align(a_ends, b_ends)
        else:
            right, left, b_last, a_last = align(b_ends, a_ends)
        text, until = group_text(a, b, a_last, b_last)
        a_sizes, b_sizes = (np.array([len(part[side]) for part in waiting]) for side in (1, 2))
        part_of = np.repeat(np.arange(len(waiting)), a_sizes)
        groups, links = np.bincount(part_of[a_last], minlength=len(waiting)), np.bincount(part_of[left])
        codes = (part_of[left] << 32) | (a[left] << 16) | b[right]
        codes, uses = np.unique(codes, return_counts=True)
        stops = np.searchsorted(codes, np.arange(1, len(waiting) + 1) << 32)
        start, begin = 0, 0
        for row, n_a, n_b, n_groups, n_links, stop, end in zip(
                rows, a_sizes, b_sizes, groups, links, stops, until[np.cumsum(groups) - 1], strict=True):
            document = found[row]
            separator = b";" if document.numbers[2] else b""
            document.digest.update(separator + text[start:end - 1].tobytes())
            document.numbers += (n_a, n_b, n_groups, n_links)
            document.pairs.append((codes[begin:stop] & 0xFFFFFFFF, uses[begin:stop]))
            start, begin = end, stop
        waiting.clear()

    held = 0
    for row, text in _parts(texts):
        pieces = piece_tool.encode(text)
        if pieces is None:
            found[row].failed = True
            continue
        waiting.append((row, byte_tool.encode(" " + text, special=False).astype(np.int64), pieces))
        held += len(text)
        if held >= _PART:
            finish()
            held = 0
    if waiting:
        finish()
    return {row: document for row, document in found.items() if not document.failed}


def aligned_texts(docs: DataFrame, key: str, text: str, tokenizers: str | None) -> DataFrame:
    """Per document its counts, the digest of its groups, and its linked id pairs with their uses."""
    folder = tokenizer_folder(tokenizers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _aligned((t.as_py() for t in batch.column(1)), folder)
            numbers = np.zeros((batch.num_rows, 4), dtype=np.int64)
            digests, pairs, uses = [""] * batch.num_rows, [b""] * batch.num_rows, [b""] * batch.num_rows
            for row, document in found.items():
                numbers[row], digests[row] = document.numbers, document.digest.hexdigest()
                codes, counts = (np.concatenate(x) for x in zip(*document.pairs, strict=True))
                if len(document.pairs) > 1:
                    codes, counts = tally(codes, counts)
                pairs[row], uses[row] = codes.astype("<u4").tobytes(), counts.astype("<u4").tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, numbers.T), pa.array(digests), pa.array(pairs, pa.binary()),
                 pa.array(uses, pa.binary())],
                ["key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "uses"])

    kind = docs.select(key).schema[0].dataType.simpleString()
    return docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(
        run, f"key {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
             "pairs binary, uses binary")


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of a task each pair occurs; a pair may come out several times."""
    codes, counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], ["pair", "documents"])

    for batch in batches:
        waiting, size = [], 0
        for row, pairs in enumerate(batch.column(0), 1):
            waiting.append(np.frombuffer(pairs.as_py(), dtype="<u4").astype(np.int64))
            size += len(waiting[-1])
            if size > _HELD or row == batch.num_rows:
                new = np.concatenate(waiting)
                codes, counts = tally(np.r_[codes, new], np.r_[counts, np.ones_like(new)])
                waiting, size = [], 0
                if len(codes) > 2 * _HELD:
                    yield result()
                    codes, counts = codes[:0], counts[:0]
    yield result()


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Every linked ``pair`` of ids with its number of ``documents``, and whether its first id has no better one."""
    counts = (aligned.select("pairs").mapInArrow(_count_documents, "pair long, documents long")
              .groupBy("pair").agg(F.sum("documents").alias("documents"))
              .withColumn("a", F.shiftright("pair", 16)))
    counts = stored(counts, "linked-pairs")
    # One row per id of the first vocabulary.
    highest = F.broadcast(counts.groupBy("a").agg(F.max("documents").alias("highest")))
    return counts.join(highest, "a").select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))


def align_tokenizers(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     tokenizers: str | None = None) -> DataFrame:
    """How the byte tokenizer (A) and the piece tokenizer (B) divide every whole text.

    Both encode a space and the text; strings of special tokens are plain
    text.  Returns per row ``key``, ``n_a`` and ``n_b`` (tokens), ``n_groups``
    (stretches between common token ends), ``n_links`` (overlapping tokens),
    ``groups_sha256`` (of ``a1,a2|b1;a3|b2`` in ids), ``n_best`` (links to a B
    id that no other one beats in documents shared with that A id) and
    ``count_sum`` (documents that hold the linked ids, summed over links).
    Null and empty texts, and texts that a tokenizer does not spell byte by
    byte, have no tokens: zeros and an empty digest.  Repeated rows count each
    on its own.  Long texts are aligned in parts.
    """
    spark = docs.sparkSession
    aligned = stored(aligned_texts(docs, key, text, tokenizers).withColumn("row", F.monotonically_increasing_id()),
                     "aligned-texts")
    counts = stored(pair_counts(aligned), "pair-counts")
    common = F.col("documents") >= F.lit((counts.agg(F.sum("documents")).first()[0] or 0) / PAIR_SHARE)
    frequent = counts.where(common).orderBy("pair").toArrow()
    shared = spark.sparkContext.broadcast(
        [frequent.column(name).to_numpy() for name in ("pair", "documents", "best")])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, documents, best = shared.value
        for batch in batches:
            found = []
            for row, pairs, uses in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                pairs, uses = (np.frombuffer(x, dtype="<u4").astype(np.int64) for x in (pairs, uses))
                at = np.minimum(np.searchsorted(codes, pairs), max(len(codes) - 1, 0))
                known = codes[at] == pairs if len(codes) else np.zeros(len(pairs), dtype=bool)
                at, rare, none = at[known], ~known, np.zeros(int((~known).sum()), dtype=np.int64)
                # A document's own sums meet no pair; a negative number only spreads them.
                found.append(np.stack([
                    np.r_[row, none + row], np.r_[uses[known][best[at]].sum(), none],
                    np.r_[(uses[known] * documents[at]).sum(), none], np.r_[-1 - row, pairs[rare]],
                    np.r_[0, uses[rare]]]))
            if found:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, np.concatenate(found, axis=1))),
                                                 ["row", "n_best", "count_sum", "pair", "uses"])

    looked_up = aligned.select("row", "pairs", "uses").mapInArrow(
        sums, "row long, n_best long, count_sum long, pair long, uses long")
    zero = F.lit(0).cast("long")
    totals = looked_up.join(counts.where(~common), "pair", "left").groupBy("row").agg(
        F.sum(F.col("n_best") + F.when(F.col("best"), F.col("uses")).otherwise(zero)).alias("n_best"),
        F.sum(F.col("count_sum") + F.coalesce(F.col("uses") * F.col("documents"), zero)).alias("count_sum"))
    return aligned.drop("pairs", "uses").join(totals, "row").select(
        F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
