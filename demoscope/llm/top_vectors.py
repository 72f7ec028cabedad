"""Exact top-k search by inner product, in tiles of queries and candidates."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demoscope.llm.store import stored

QUERY_BLOCK = 1 << 15
_TILE = 1 << 10
FAN_IN = 32


def whole_vectors(vectors: DataFrame, key: str, vector: str, scale: float, *also: Column) -> DataFrame:
    """``id``, ``vector`` with components ``floor(scale * x)`` and columns ``also``; usable vectors only."""
    values = F.col(vector)
    usable = (values.isNotNull() & F.col(key).isNotNull() & F.forall(values, lambda x: (
        x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))))
    return vectors.where(usable).select(
        F.col(key).cast("long").alias("id"),
        F.transform(values, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double"))
        .alias("vector"), *also)


def vector_matrix(rows: pa.Array, width: int) -> np.ndarray:
    """Vectors as matrix rows; a shorter vector ends in zeros, a longer one is cut to ``width``."""
    flat, ends = np.asarray(rows.flatten()), np.cumsum(np.asarray(rows.value_lengths()))
    lengths = np.diff(ends, prepend=0)
    if len(lengths) and (lengths == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(lengths), width))
    for row, (end, length) in enumerate(zip(ends, lengths, strict=True)):
        out[row, :min(length, width)] = flat[end - length:end][:width]
    return out


def _products(queries: np.ndarray, tile: np.ndarray) -> np.ndarray:
    """Exact integer products: by floats while all sums stay below 2**53."""
    most = (np.abs(queries).max(initial=0) * np.abs(tile).max(initial=0)) * queries.shape[1]
    if most < 2 ** 53:
        return (queries @ tile.T).astype(np.int64)
    return queries.astype(np.int64) @ tile.astype(np.int64).T


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each row, ties to the smaller id.

    ``scores`` and ``ids`` have one column per candidate.  Everything at or
    above the k-th score is kept before ties are settled.
    """
    if scores.shape[1] > k:
        edge = np.partition(scores, -k, axis=1)[:, -k]
        width = max(k, int((scores >= edge[:, None]).sum(axis=1).max()))
        if width < scores.shape[1]:
            near = np.argpartition(-scores, width - 1, axis=1)[:, :width]
            scores, ids = np.take_along_axis(scores, near, 1), np.take_along_axis(ids, near, 1)
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def merge_lists(lists: DataFrame, group: list[str], order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of every group, numbered by ``rank``, from lists of ``k`` rows per task.

    Lists of neighbouring tasks are cut to ``k`` rows in rounds, so that no
    task receives the lists of all others.
    """
    parts = lists.rdd.getNumPartitions()
    lists = lists.withColumn("part", F.spark_partition_id())
    while True:
        parts = -(-parts // FAN_IN)
        near = Window.partitionBy(*group, "part").orderBy(*order)
        lists = (lists.withColumn("part", F.floor(F.col("part") / FAN_IN).cast("int") if parts > 1 else F.lit(0))
                 .withColumn("rank", F.row_number().over(near)).where(F.col("rank") <= k))
        if parts <= 1:
            return lists.drop("part")


def top_products(vectors: DataFrame, is_query: Column, key: str = "vec_id",
                 vector: str = "embedding", k: int = 10, scale: float = 1024.0) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query row.

    Components are turned into ``floor(scale * x)`` first.  Queries are the
    rows where ``is_query`` holds, candidates all rows with another key.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal
    scores go to the smaller id.  Vectors that are null or hold a null or
    non-finite component take no part.  Vectors of different lengths are
    compared as if the shorter one ended in zeros.  A repeated query id
    counts once; repeated candidate rows each take a rank.

    Queries go out in blocks of 32,768, the only data that every task holds.
    Each task keeps the best ``k`` per query while candidates stream by.  The
    tasks' lists are merged as a tree, ``FAN_IN`` lists into one at a time.
    """
    spark = vectors.sparkSession
    candidates = whole_vectors(vectors, key, vector, scale)
    queries = (whole_vectors(vectors.where(is_query), key, vector, scale)
               .groupBy("id").agg(F.min("vector").alias("vector")))
    found = []

    def search(ids: list[int], rows: list[list[float]]) -> DataFrame:
        block = np.zeros((len(rows), max(map(len, rows))))
        for at, row in enumerate(rows):
            block[at, :len(row)] = row
        shared = spark.sparkContext.broadcast((np.array(ids, dtype=np.int64), block))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, block = shared.value
            low = np.iinfo(np.int64).min + 1
            scores = np.full((len(own), k), low)
            best = np.full((len(own), k), np.iinfo(np.int64).max)
            for batch in batches:
                names = np.asarray(batch.column(0))
                tile = vector_matrix(batch.column(1), block.shape[1])
                for at in range(0, len(own), _TILE):
                    part = slice(at, at + _TILE)
                    new = _products(block[part], tile)
                    new[own[part, None] == names[None, :]] = low
                    top, top_ids = _best(new, np.broadcast_to(names, new.shape), k)
                    top_ids = np.where(top == low, np.iinfo(np.int64).max, top_ids)
                    scores[part], best[part] = _best(
                        np.hstack([scores[part], top]), np.hstack([best[part], top_ids]), k)
            row, column = np.nonzero(scores > low)
            yield pa.RecordBatch.from_arrays(
                [pa.array(own[row]), pa.array(best[row, column]), pa.array(scores[row, column])],
                ["query_id", "vec_id", "score"])

        return candidates.mapInArrow(run, "query_id long, vec_id long, score long")

    ids: list[int] = []
    rows: list[list[float]] = []
    for query in queries.toLocalIterator():
        ids.append(query["id"])
        rows.append(query["vector"])
        if len(ids) == QUERY_BLOCK:
            found.append(stored(search(ids, rows), "top-vectors"))
            ids, rows = [], []
    if ids or not found:
        found.append(search(ids, rows) if ids else spark.createDataFrame(
            [], "query_id long, vec_id long, score long"))
    return merge_lists(reduce(DataFrame.unionByName, found), ["query_id"], [F.desc("score"), F.col("vec_id")],
                       k).select("query_id", "rank", "vec_id", "score")
