"""SimHash near-duplicates by a self-join of a binary trie over fingerprints.

The trie join walks pairs of trie nodes from the root down, adds one to a
pair's error count whenever the two paths differ in a bit, and drops the
pair once the count exceeds the budget.

To spread the walk over a cluster, fingerprints are grouped by bits that a
linked pair must share: with a budget of 3, two linked fingerprints agree
on at least one of four blocks of bits.  Each group is a small trie whose
shared bits form a single path.  A group that is still too large is divided
in the same way by its remaining bits, so no task ever holds a large group
and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from demoscope.llm.components import connected
from demoscope.llm.store import stored

BITS = 64
HASH_SEED = 42
GROUP_LIMIT = 4096
_PAIRS = 1 << 18


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """64-bit SimHash over word shingles of a text, lower-casing A-Z only.

    A text with fewer words is one shingle; without words the result is 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False)) \
        if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, parts, repeat(HASH_SEED)), dtype=np.uint64)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """``key`` and the signed 64-bit ``fingerprint`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts),
                                 dtype=np.uint64, count=len(texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints.view(np.int64))], ["key", "fingerprint"])

    kind = docs.select(key).schema[0].dataType.simpleString()
    return docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(
        run, f"key {kind}, fingerprint long")


def _children(mask: int, budget: int) -> list[int]:
    """``mask`` extended by each of ``budget + 1`` blocks of the bits it leaves open."""
    free = [b for b in range(BITS) if not mask >> b & 1]
    cuts = [len(free) * i // (budget + 1) for i in range(budget + 2)]
    return [mask | sum(1 << b for b in free[lo:hi]) for lo, hi in zip(cuts, cuts[1:], strict=False)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def trie_pairs(prints: np.ndarray, firsts: np.ndarray, ends: np.ndarray,
               budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs within ``budget`` differing bits, found in many tries at once.

    ``prints`` holds unsigned fingerprints, sorted and distinct inside each
    range ``firsts[i]:ends[i]``.  A trie node is a range of rows that agree
    on all bits so far.  Yields arrays of row numbers of linked pairs.
    """
    ones = np.zeros((BITS, len(prints) + 1), dtype=np.int32)
    for depth in range(BITS):
        np.cumsum((prints >> np.uint64(BITS - 1 - depth)) & np.uint64(1), out=ones[depth, 1:])
    errors = np.zeros(len(firsts), dtype=np.int64)
    waiting = [(0, np.stack([firsts, ends, firsts, ends, errors]))]
    while waiting:
        depth, pairs = waiting.pop()
        if pairs.shape[1] > _PAIRS:
            half = pairs.shape[1] // 2
            waiting += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        a0, a1, b0, b1, errors = pairs
        same = a0 == b0
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any():
            left, right = a0[single & ~same], b0[single & ~same]
            near = np.bitwise_count(prints[left] ^ prints[right]) <= budget
            if near.any():
                yield left[near], right[near]
            a0, a1, b0, b1, errors = pairs = pairs[:, ~single]
            same = a0 == b0
        if not pairs.shape[1]:
            continue
        row = ones[depth]
        a = a1 - (row[a1] - row[a0])
        b = b1 - (row[b1] - row[b0])
        crossed = errors + 1
        apart = ~same
        grown = np.concatenate([
            np.stack([a0, a, b0, b, errors]), np.stack([a, a1, b, b1, errors]),
            np.stack([a0, a, b, b1, crossed]),
            np.stack([a, a1, b0, b, crossed])[:, apart]], axis=1)
        alive = (grown[0] < grown[1]) & (grown[2] < grown[3]) & (grown[4] <= budget)
        waiting.append((depth + 1, grown[:, alive]))


def _union(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the trees of linked rows; every row then points at its smallest row."""
    while True:
        a, b = parent[left], parent[right]
        apart = a != b
        if not apart.any():
            return parent
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent != parent[parent]).any():
            parent = parent[parent]


def _links(groups: np.ndarray, prints: np.ndarray, budget: int) -> pa.RecordBatch:
    """Links that connect what is near in each group: one per row at most."""
    order = np.lexsort((prints, groups))
    groups, prints = groups[order], prints[order]
    firsts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    parent = np.arange(len(prints))
    for left, right in trie_pairs(prints, firsts, np.r_[firsts[1:], len(prints)], budget):
        parent = _union(parent, left, right)
    linked = np.flatnonzero(parent != np.arange(len(prints)))
    return pa.RecordBatch.from_arrays(
        [pa.array(prints[linked].view(np.int64)), pa.array(prints[parent[linked]].view(np.int64))],
        ["a", "b"])


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_bits``.

    Within a group only a spanning tree of its links is returned, so the
    output stays below one row per fingerprint and block of bits.  Different
    ways of dividing can end at the same bits; a group holds each fingerprint
    once all the same.
    """
    spark = prints.sparkSession

    def spread(rows: DataFrame, masks: dict[int, list[int]]) -> DataFrame:
        cases = F.create_map(*[x for mask, inner in masks.items() for x in (
            F.lit(_signed(mask)), F.array(*[F.lit(_signed(m)) for m in inner]))])
        return (rows.withColumn("mask", F.explode(cases[F.col("mask")]))
                .withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_groups = np.zeros(0, dtype=np.int64)
        held = np.zeros(0, dtype=np.uint64)
        last, number = None, 0
        for batch in batches:
            mask, value, found = (np.asarray(c) for c in batch.columns)
            if not len(found):
                continue
            new = np.r_[(mask[0], value[0]) != last,
                        (mask[1:] != mask[:-1]) | (value[1:] != value[:-1])]
            groups = number + np.cumsum(new)
            last, number = (mask[-1], value[-1]), int(groups[-1])
            held_groups = np.r_[held_groups, groups]
            held = np.r_[held, found.view(np.uint64)]
            done = int(np.searchsorted(held_groups, number))
            if done:
                yield _links(held_groups[:done], held[:done], max_bits)
                held_groups, held = held_groups[done:], held[done:]
        if len(held):
            yield _links(held_groups, held, max_bits)

    masks = {0: _children(0, max_bits)}
    rows = spread(prints.select("fingerprint", F.lit(0).cast("long").alias("mask")), masks)
    ready = None
    while True:
        large = stored(rows.groupBy("mask", "value").count()
                       .where(F.col("count") > GROUP_LIMIT).select("mask", "value"), "simhash-large")
        if large.isEmpty():
            break
        fit = rows.join(large, ["mask", "value"], "left_anti")
        ready = fit if ready is None else ready.unionByName(fit)
        masks = {m: _children(m, max_bits) for inner in masks.values() for m in inner}
        rows = stored(spread(rows.join(large, ["mask", "value"], "left_semi"), masks).distinct(),
                      "simhash-split")
    rows = rows if ready is None else ready.unionByName(rows)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (rows.select("mask", "value", "fingerprint").repartition(parts, "mask", "value")
            .sortWithinPartitions("mask", "value").mapInArrow(run, "a long, b long"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """Fingerprint and group of near-duplicates of every row of ``docs``.

    Returns ``key``, ``fingerprint`` (long) and ``component_id``: the smallest
    key reachable over links of at most ``max_bits`` differing bits.  Texts
    without words (null ones too) have fingerprint 0 and link like any other.
    Repeated rows stay; null keys never name a group.
    """
    prints = stored(with_fingerprints(docs, key, text, shingle), "simhash-prints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("key").alias("first")),
                      "simhash-distinct")
    groups = connected(near_links(distinct, max_bits))
    roots = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    named = roots.join(roots.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return (prints.join(named.select("fingerprint", "component_id"), "fingerprint")
            .select(F.col("key").alias(key), "fingerprint", "component_id"))
