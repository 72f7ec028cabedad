"""Hard negatives for contrastive training, by exact scores from table lookups.

The method of the Four Russians replaces multiplications: an anchor's eight
components of a group have 256 subset sums, and one bit plane of a candidate's
eight components is a byte that selects one of them.  Adding the selected sums
of all groups, shifted by the plane's place value, gives the inner product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demoscope.llm.store import stored
from demoscope.llm.top_vectors import merge_lists, vector_matrix, whole_vectors

ANCHOR_BLOCK = 1 << 15
_GROUP = 8
_ANCHORS, _CANDIDATES = 256, 1024  # scored at once, so that sums stay in the processor's cache
_NONE = np.iinfo(np.int64).min + 1


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Bytes of eight components' bits: plane, group of components, vector.

    Integers are in two's complement, so the last plane holds the signs.
    """
    planes = int(np.abs(vectors).max(initial=0)).bit_length() + 1
    return np.stack([np.packbits((vectors >> plane & 1).astype(np.uint8), axis=1, bitorder="little").T
                     for plane in range(planes)])


def subset_sums(anchors: np.ndarray, kind: type = np.int64) -> np.ndarray:
    """Sums of every subset of eight components: group of components, subset, anchor."""
    count, width = anchors.shape
    parts = np.zeros((-(-width // _GROUP) * _GROUP, count), dtype=kind)
    parts[:width] = anchors.T
    parts = parts.reshape(-1, _GROUP, count)
    sums = np.zeros((len(parts), 1 << _GROUP, count), dtype=kind)
    for bit in range(_GROUP):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + parts[:, bit, None]
    return sums


def scores_by_lookup(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of all candidates (rows) with all anchors (columns)."""
    total = np.zeros((planes.shape[2], sums.shape[2]), dtype=sums.dtype)
    selected = np.empty_like(total)
    for place in reversed(range(len(planes))):
        total <<= 1
        for table, chosen in zip(sums, planes[place], strict=True):
            np.take(table, chosen, axis=0, out=selected, mode="clip")
            total += selected
        if place == len(planes) - 1:  # the signs' plane has a negative place value
            np.negative(total, out=total)
    return total


class FirstLists:
    """The first ``k`` candidates of every slot: highest scores, then smallest ids."""

    def __init__(self, slots: int, k: int):
        self.k = k
        self.scores = np.full((slots, k), _NONE)
        self.ids = np.full((slots, k), np.iinfo(np.int64).max)

    def offer(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        touched = np.unique(slots)
        slots = np.r_[np.repeat(touched, self.k), slots]
        scores = np.r_[self.scores[touched].ravel(), scores]
        ids = np.r_[self.ids[touched].ravel(), ids]
        order = np.lexsort((ids, -scores, slots))
        starts = np.searchsorted(slots[order], touched)
        first = order[starts[:, None] + np.arange(self.k)]
        self.scores[touched], self.ids[touched] = scores[first], ids[first]


Choose = Callable[[np.ndarray, np.ndarray, np.ndarray, slice, FirstLists], None]


def _lists(candidates: DataFrame, anchors: dict[str, np.ndarray], slots: int, k: int,
           choose: Choose) -> DataFrame:
    """Per task the first ``k`` candidates of every anchor's ``slots``, after scoring all pairs.

    ``choose`` gets the scores of a tile with its candidates' ids and labels
    and offers the eligible ones to the lists.
    """
    shared = candidates.sparkSession.sparkContext.broadcast(anchors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        vectors = block["vectors"]
        lists = FirstLists(len(vectors) * slots, k)
        for batch in batches:
            names, labels = np.asarray(batch.column(0)), np.asarray(batch.column(2))
            matrix = vector_matrix(batch.column(1), vectors.shape[1]).astype(np.int64)
            most = float(np.abs(vectors).max(initial=0)) * float(np.abs(matrix).max(initial=0)) * vectors.shape[1]
            kind = np.int32 if most < 2 ** 30 else np.int64
            tiles = [slice(at, at + _CANDIDATES) for at in range(0, len(matrix), _CANDIDATES)]
            planes = [bit_planes(matrix[tile]) for tile in tiles]
            for at in range(0, len(vectors), _ANCHORS):
                part = slice(at, at + _ANCHORS)
                sums = subset_sums(vectors[part], kind)
                for tile, plane in zip(tiles, planes, strict=True):
                    choose(scores_by_lookup(sums, plane), names[tile], labels[tile], part, lists)
        slot, place = np.nonzero(lists.scores > _NONE)
        yield pa.RecordBatch.from_arrays(
            [pa.array(slot // slots), pa.array((slot % slots).astype(np.int32)), pa.array(lists.ids[slot, place]),
             pa.array(lists.scores[slot, place])], ["anchor", "slot", "id", "score"])

    found = candidates.mapInArrow(run, "anchor long, slot int, id long, score long")
    return merge_lists(found, ["anchor", "slot"], [F.desc("score"), F.col("id")], k)


def _positives(candidates: DataFrame, anchors: dict[str, np.ndarray], count: int) -> DataFrame:
    """The ``count`` closest other rows of each anchor's label; ``rank`` counts from 1."""
    own_ids, own_labels = anchors["ids"], anchors["labels"]

    def choose(scores, names, labels, part, lists):
        fit = ((labels[:, None] == own_labels[part]) & (names[:, None] != own_ids[part])
               & (scores >= lists.scores[part, -1]))
        row, anchor = np.nonzero(fit)
        if len(row):
            lists.offer(anchor + part.start, scores[row, anchor].astype(np.int64), names[row])

    return _lists(candidates, anchors, 1, count, choose)


def _negatives(candidates: DataFrame, anchors: dict[str, np.ndarray], least: np.ndarray,
               most: np.ndarray, count: int) -> DataFrame:
    """Per anchor and positive (``slot``) the first rows of other labels scoring ``least`` to ``most``."""
    own_labels, slots = anchors["labels"], least.shape[1]

    def choose(scores, names, labels, part, lists):
        other = labels[:, None] != own_labels[part]
        for slot in range(slots):
            at = np.arange(len(own_labels))[part] * slots + slot
            floor = np.maximum(least[part, slot], lists.scores[at, -1])
            row, anchor = np.nonzero((scores >= floor) & (scores <= most[part, slot]) & other)
            if len(row):
                lists.offer(at[anchor], scores[row, anchor].astype(np.int64), names[row])

    return _lists(candidates, anchors, slots, count, choose)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding",
                        label: str = "label", positives: int = 5, negatives: int = 3, least_percent: int = 50,
                        most_percent: int = 95, scale: float = 256.0) -> DataFrame:
    """Rows of other labels that score nearly as high as an anchor's own positives.

    Components become ``floor(scale * x)`` and scores are inner products.  An
    anchor's positives are the ``positives`` highest-scoring other rows of its
    label.  For each of them, the ``negatives`` highest-scoring rows of other
    labels between ``least_percent`` and ``most_percent`` of the positive's
    score are returned, ties to smaller ids: ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.
    A positive that scores below zero has none.

    Rows without a key or label, or with a vector that is null or holds null
    or non-finite components, take no part.  A repeated anchor counts once and
    never finds its own copies; other repeated rows each take a place.  Short
    vectors end in zeros.  Scores are exact while they fit 64 bits.

    Anchors are taken in blocks of 32,768, each compared with all rows; only
    a block and its few positives are ever in one place.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors.where(F.col(label).isNotNull()), key, vector, scale,
                         F.col(label).cast("long").alias("label"))
    anchors = (whole_vectors(vectors.where(is_anchor & F.col(label).isNotNull()), key, vector, scale,
                             F.col(label).cast("long").alias("label"))
               .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")))
    found, block = [], []

    def mine(block: list) -> DataFrame:
        width = max(len(r["row"]["vector"]) for r in block)
        shared = {"ids": np.array([r["id"] for r in block], dtype=np.int64),
                  "labels": np.array([r["row"]["label"] for r in block], dtype=np.int64),
                  "vectors": np.zeros((len(block), width), dtype=np.int64)}
        for own, r in zip(shared["vectors"], block, strict=True):
            own[:len(r["row"]["vector"])] = r["row"]["vector"]
        near = _positives(rows, shared, positives).toArrow()
        anchor, slot = np.asarray(near.column("anchor")), np.asarray(near.column("rank")) - 1
        score, names = (np.zeros((len(block), positives), dtype=np.int64) for _ in range(2))
        least, most = np.ones_like(score), np.zeros_like(score)  # empty until a positive is known
        score[anchor, slot], names[anchor, slot] = near.column("score"), near.column("id")
        least[anchor, slot] = -(-least_percent * score[anchor, slot] // 100)
        most[anchor, slot] = most_percent * score[anchor, slot] // 100
        pairs = spark.createDataFrame(pa.table({
            "anchor": anchor, "slot": slot.astype(np.int32), "anchor_id": shared["ids"][anchor],
            "positive_id": names[anchor, slot], "positive_score": score[anchor, slot]}))
        return _negatives(rows, shared, least, most, negatives).join(pairs, ["anchor", "slot"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"))

    for anchor in anchors.toLocalIterator():
        block.append(anchor)
        if len(block) == ANCHOR_BLOCK:
            found.append(stored(mine(block), "hard-negatives"))
            block = []
    if block:
        found.append(mine(block))
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
