"""Packing documents into fixed-length sequences as a cutting-stock problem.

Long documents are cut into full sequences and a rest.  What remains is a
histogram of lengths.  Column generation finds patterns of lengths that
fill a sequence: a linear program sets how often each known pattern is
used, and a knapsack over its prices finds the next useful pattern.  The
program only sees the histogram, so it costs the same for any corpus.
Spark then ranks the pieces of each length and hands them to the patterns.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demoscope.llm.encoder import encoder, tokenizer_folder
from demoscope.llm.running import sum_before
from demoscope.llm.store import stored

END_ID = 0


def token_pieces(docs: DataFrame, key: str, text: str, length: int, tokenizers: str | None,
                 with_ids: bool = False, end_id: int = END_ID, short_first: bool = False) -> DataFrame:
    """Encode whole texts, close each with ``end_id``, and cut them every ``length`` tokens.

    The last piece is what remains, or with ``short_first`` the first one.
    ``ids`` are little-endian integers of 16 bits.
    """
    folder = tokenizer_folder(tokenizers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(folder)
        for batch in batches:
            rows, numbers, starts, lengths, sums, totals, parts = [], [], [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = np.append(tool.encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                first = len(ids) % length if short_first else 0
                cuts = range(first, len(ids), length)
                for number, start in enumerate([0, *cuts] if first else cuts):
                    part = ids[start:first if start < first else start + length]
                    rows.append(row)
                    numbers.append(number)
                    starts.append(start)
                    lengths.append(len(part))
                    sums.append(zlib.crc32(part.tobytes()))
                    totals.append(len(ids))
                    if with_ids:
                        parts.append(part.astype("<u2").tobytes())
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()),
                       *(pa.array(c, pa.int64()) for c in (starts, lengths, sums, totals))]
            names = ["key", "piece", "start", "length", "ids_crc32", "doc_tokens"]
            if with_ids:
                columns.append(pa.array(parts, pa.binary()))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.select(key).schema[0].dataType.simpleString()
    schema = f"key {kind}, piece int, start long, length long, ids_crc32 long, doc_tokens long"
    return docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(
        run, schema + (", ids binary" if with_ids else ""))


def length_classes(demand: np.ndarray, most: int = 128) -> np.ndarray:
    """At most ``most`` lengths to plan with, so that rounding lengths up to them wastes least.

    ``demand[i]`` pieces have length ``i + 1``.  With few different lengths,
    every length is a class of its own.
    """
    sizes = np.flatnonzero(demand) + 1
    if len(sizes) <= most:
        return sizes
    pieces, tokens = (np.r_[0, np.cumsum(x)] for x in (demand[sizes - 1], demand[sizes - 1] * sizes))
    # wasted[i, j]: tokens lost when the sizes from i to j all count as size j.
    wasted = (sizes * (pieces[1:] - pieces[:-1, None]) - (tokens[1:] - tokens[:-1, None])).astype(float)
    wasted[np.tril_indices(len(sizes), -1)] = np.inf
    best, firsts = wasted[0], []
    for _ in range(most - 1):
        options = best[:-1, None] + wasted[1:]
        firsts.append(options.argmin(axis=0) + 1)
        best = options.min(axis=0)
    chosen = [len(sizes) - 1]
    for first in reversed(firsts):
        chosen.append(int(first[chosen[-1]]) - 1)
    return sizes[chosen[::-1]]


def _best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """How many pieces of each size together are worth most within ``capacity``."""
    worth, before = np.zeros(capacity + 1), []
    for size, price in zip(sizes, prices, strict=True):
        before.append(worth)
        if price > 0:
            # Rooms that differ by whole pieces stand in one column; taking more pieces moves down it.
            taken = -(-(capacity + 1) // size)
            rooms = np.full(taken * size, -np.inf)
            rooms[:capacity + 1] = worth
            value = price * np.arange(taken)[:, None]
            worth = (np.maximum.accumulate(rooms.reshape(taken, size) - value) + value).ravel()[:capacity + 1]
    pattern, room = np.zeros(len(sizes), dtype=np.int64), capacity
    for at in reversed(range(len(sizes))):
        if prices[at] > 0:
            without = before[at][room::-sizes[at]]
            pattern[at] = int((without + prices[at] * np.arange(len(without))).argmax())
            room -= pattern[at] * sizes[at]
    return pattern


def cutting_patterns(demand: np.ndarray, gap: float = 1e-3) -> list[tuple[int, np.ndarray]]:
    """Patterns and how often to use each, so that all pieces find a place.

    ``demand[i]`` pieces have length ``i + 1`` and a sequence holds
    ``len(demand)``.  The linear program is solved by the revised simplex
    method until sequences are full but for the share ``gap``, or no pattern
    can save more than that.  Its
    solution is rounded down; the few pieces left over (their number is
    bounded by the number of lengths) are packed largest first.
    """
    capacity = len(demand)
    sizes = np.flatnonzero(demand) + 1
    left = demand.astype(np.int64).copy()
    plan: list[tuple[int, np.ndarray]] = []
    if len(sizes):
        # A column per pattern in use: first as many pieces of one size as fit.
        columns = np.diag(capacity // sizes)
        inverse = np.diag(1.0 / (capacity // sizes))
        # Slightly uneven demands keep the simplex method from going round in circles.
        uneven = np.random.default_rng(0).uniform(0, 0.01, len(sizes))
        used = inverse @ (demand[sizes - 1] + uneven)
        # Prices in proportion to length are right when sequences fill up completely.  Searching
        # near them first finds well-filled patterns, where raw prices would swing for long.
        even = sizes / capacity
        least = float(demand[sizes - 1] @ even)
        for _ in range(20 * len(sizes)):
            if used.sum() <= (1 + gap) * least:
                break
            raw = inverse.sum(axis=0)
            for weight in (0.9, 0.5, 0.0):
                pattern = _best_pattern(sizes, weight * even + (1 - weight) * raw, capacity)
                value = float(pattern @ raw)
                if value > 1 + gap:
                    break
            if value <= 1 + gap:
                break
            change = inverse @ pattern
            limits = np.where(change > 1e-7, used / np.where(change > 1e-7, change, 1), np.inf)
            leaves = int(limits.argmin())
            used = np.maximum(used - limits[leaves] * change, 0)
            used[leaves] = limits[leaves]
            inverse[leaves] /= change[leaves]
            change[leaves] = 0
            inverse -= np.outer(change, inverse[leaves])
            columns[:, leaves] = pattern
        for count, column in zip(np.floor(used).astype(np.int64), columns.T, strict=True):
            pattern = np.zeros(capacity, dtype=np.int64)
            pattern[sizes - 1] = column
            fits = pattern > 0
            count = min(int(count), int((left[fits] // pattern[fits]).min()))
            if count > 0:
                plan.append((count, pattern))
                left -= count * pattern
    while left.any():
        pattern, room = np.zeros(capacity, dtype=np.int64), capacity
        while room and (fitting := np.flatnonzero(left[:room])).size:
            size = int(fitting[-1])
            take = min(int(left[size]), room // (size + 1))
            pattern[size] += take
            left[size] -= take
            room -= take * (size + 1)
        held = pattern > 0
        again = int((left[held] // pattern[held]).min())
        plan.append((1 + again, pattern))
        left -= again * pattern
    return plan


def pack_pieces(pieces: DataFrame, length: int = 1024) -> DataFrame:
    """The ``sequence_id`` of every row of ``pieces`` and its ``offset`` there.

    ``pieces`` is a written table, as it is read twice, with a ``piece_id``
    and a ``length`` from 1 to ``length``.  Lengths are planned in at most
    128 classes; offsets use the true lengths, so sequences have no gaps.
    """
    spark = pieces.sparkSession
    demand = np.zeros(length, dtype=np.int64)
    for size, count in pieces.groupBy("length").count().collect():
        demand[size - 1] = count
    classes = length_classes(demand)
    size_of = classes[np.searchsorted(classes, np.arange(1, length + 1)).clip(max=max(len(classes) - 1, 0))] \
        if len(classes) else np.zeros(length, dtype=np.int64)
    planned = np.bincount(size_of, demand, length + 1).astype(np.int64)[1:]
    places, next_rank, next_sequence = [], np.zeros(length, dtype=np.int64), 0
    for count, pattern in cutting_patterns(planned):
        for at in map(int, np.flatnonzero(pattern)):
            each, first = int(pattern[at]), int(next_rank[at])
            next_rank[at] += each * count
            places.append((at + 1, first, int(next_rank[at]), each, next_sequence))
        next_sequence += count
    # A few rows per length and pattern, however many pieces there are.
    places = F.broadcast(spark.createDataFrame(
        places, "size int, first long, beyond long, each long, sequence long"))
    size = F.element_at(F.array(*map(F.lit, size_of.tolist())), F.col("length").cast("int"))
    ranked = sum_before(
        pieces.select("piece_id", "length", size.cast("int").alias("size"), F.lit(1).alias("one"),
                      F.shiftrightunsigned(F.xxhash64("piece_id"), 1).alias("order")),
        "size", "order", [F.col("piece_id")], "one", "rank")
    held = ranked.join(places, "size").where("rank >= first and rank < beyond").withColumn(
        "sequence_id", F.expr("sequence + (rank - first) div each"))
    inside = Window.partitionBy("sequence_id").orderBy("length", "rank").rowsBetween(
        Window.unboundedPreceding, -1)
    return held.select("piece_id", "sequence_id",
                       F.coalesce(F.sum("length").over(inside), F.lit(0)).alias("offset"))


def pack_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 1024,
                   tokenizers: str | None = None, with_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    Returns one row per piece: ``key``, ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset``; with
    ``with_ids`` also its ``ids`` as little-endian 16-bit integers.  A null or
    empty text is the end id alone.  Repeated rows are packed each on its own.
    Texts may have any length: long ones are cut into many pieces.
    """
    # The numbers of pieces are written with them, so a task that runs again finds the same ones.
    pieces = stored(token_pieces(docs, key, text, length, tokenizers, with_ids)
                    .withColumn("piece_id", F.monotonically_increasing_id()), "pieces")
    # Places are planned on numbers and lengths alone; token ids are moved once, to meet them.
    placed = pieces.join(pack_pieces(pieces, length), "piece_id").drop("piece_id", "piece")
    return placed.withColumnRenamed("key", key)
