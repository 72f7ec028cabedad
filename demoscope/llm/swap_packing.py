"""Packing whole documents into few sequences by best fit and local search.

Pieces are dealt into groups of bounded size.  In each group, best fit gives
a first packing.  Then the emptiest sequence hands its documents to fuller
ones, by moves and by exchanges for shorter documents.  Every step raises the
sum of squared fills, so sequences either fill up or run empty.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demoscope.llm.packing import token_pieces
from demoscope.llm.store import stored

GROUP = 1 << 14
MOST_PAIRED = 12
PATIENCE = 256  # sequences in a row without a step before a group is done


class Offers:
    """By size, the bins with room left that could give away that much, and the most room among them."""

    def __init__(self, capacity: int):
        self.holders: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        self.most_room = np.full(capacity + 1, -1)

    def add(self, size: int, room: int, at: int) -> None:
        self.holders[size][room].add(at)
        self.most_room[size] = max(self.most_room[size], room)

    def remove(self, size: int, room: int, at: int) -> None:
        held = self.holders[size]
        held[room].discard(at)
        if not held[room]:
            del held[room]
            if self.most_room[size] == room:
                self.most_room[size] = max(held, default=-1)

    def least_for(self, total: int, room: int) -> tuple[int, int] | None:
        """The smallest size below ``total``, and its bin, that makes way for ``total`` in a bin fuller than ``room``."""
        sizes = np.arange(total)
        fitting = np.flatnonzero((self.most_room[:total] + sizes >= total) & (self.most_room[:total] >= 0)
                                 & (self.most_room[:total] < room + total - sizes))
        if not len(fitting):
            return None
        size = int(fitting[0])
        return size, next(iter(self.holders[size][int(self.most_room[size])]))


def _pairs(held: dict[int, list[int]]) -> dict[int, tuple[int, int]]:
    """Sums of two pieces of a bin, with their sizes; bins of many sizes are left to single exchanges."""
    sizes = list(held) if len(held) <= MOST_PAIRED else []
    return {a + b: (a, b) for i, a in enumerate(sizes) for b in sizes[i:] if a != b or len(held[a]) > 1}


class Packing:
    """Pieces in bins, with an index of the bins that have room left."""

    def __init__(self, sizes: np.ndarray, capacity: int):
        self.capacity = capacity
        self.bins: list[dict[int, list[int]]] = []  # per bin its pieces by size
        self.room: list[int] = []
        self.by_room: dict[int, set[int]] = defaultdict(set)
        self.rooms = 0  # bit r is set while a bin has room r
        self.single, self.double = Offers(capacity), Offers(capacity)
        for piece in np.argsort(-sizes, kind="stable").tolist():
            size = int(sizes[piece])
            at = self.best_fit(size)
            if at is None:
                at = len(self.bins)
                self.bins.append({})
                self.room.append(capacity)
            else:
                self._leave_room(at)
            self.bins[at].setdefault(size, []).append(piece)
            self.room[at] -= size
            self._enter_room(at)
        for at in range(len(self.bins)):
            self._index(at)

    def _enter_room(self, at: int) -> None:
        room = self.room[at]
        self.by_room[room].add(at)
        self.rooms |= 1 << room

    def _leave_room(self, at: int) -> None:
        room = self.room[at]
        self.by_room[room].discard(at)
        if not self.by_room[room]:
            self.rooms &= ~(1 << room)

    def _index(self, at: int) -> None:
        if self.room[at]:
            for size in self.bins[at]:
                self.single.add(size, self.room[at], at)
            for size in _pairs(self.bins[at]):
                self.double.add(size, self.room[at], at)

    def _forget(self, at: int) -> None:
        if self.room[at]:
            for size in self.bins[at]:
                self.single.remove(size, self.room[at], at)
            for size in _pairs(self.bins[at]):
                self.double.remove(size, self.room[at], at)

    def take_out(self, at: int) -> None:
        """Leave a bin out of the index while its pieces are handed on."""
        self._forget(at)
        self._leave_room(at)

    def put_back(self, at: int) -> None:
        self._enter_room(at)
        self._index(at)

    def best_fit(self, size: int) -> int | None:
        """The bin with the least room that still takes a piece of ``size``."""
        fitting = self.rooms >> size
        return next(iter(self.by_room[size + (fitting & -fitting).bit_length() - 1])) if fitting else None

    def exchange(self, source: int, given: tuple[int, ...], target: int, taken: tuple[int, ...]) -> None:
        """Move pieces of the sizes ``given`` to ``target``, and of the sizes ``taken`` back."""
        self.take_out(target)
        for a, b, size in [(source, target, size) for size in given] + [(target, source, size) for size in taken]:
            piece = self.bins[a][size].pop()
            if not self.bins[a][size]:
                del self.bins[a][size]
            self.bins[b].setdefault(size, []).append(piece)
            self.room[a] += size
            self.room[b] -= size
        self.put_back(target)

    def improve(self, source: int) -> bool:
        """One step that raises the sum of squared fills by emptying ``source``; false if there is none.

        A piece moves to another bin, or one or two pieces go there for one
        shorter piece, or one piece for two that are shorter together.
        """
        room, sizes = self.room[source], sorted(self.bins[source], reverse=True)
        for size in sizes:
            target = self.best_fit(size)
            if target is not None and self.room[target] < room + size:
                self.exchange(source, (size,), target, ())
                return True
        for given in [(size,) for size in sizes] + list(_pairs(self.bins[source]).values()):
            total = sum(given)
            if (found := self.single.least_for(total, room)) is not None:
                self.exchange(source, given, found[1], (found[0],))
                return True
            if len(given) == 1 and (found := self.double.least_for(total, room)) is not None:
                self.exchange(source, given, found[1], _pairs(self.bins[found[1]])[found[0]])
                return True
        return False

    def search(self) -> None:
        """Drain one bin after the other, the emptiest first, until ``PATIENCE`` in a row allow no step."""
        tokens = sum(self.capacity - room for room in self.room)
        used, failed, tried = len(self.bins), 0, set()
        while failed < PATIENCE and used > -(-tokens // self.capacity):
            rooms, source = self.rooms, None
            while rooms and source is None:
                room = rooms.bit_length() - 1
                source = next((at for at in self.by_room[room] if (at, room) not in tried), None)
                rooms &= ~(1 << room)
            if source is None:
                break
            self.take_out(source)
            failed += 1
            while self.bins[source] and self.improve(source):
                failed = 0
            if self.bins[source]:
                self.put_back(source)
                tried.add((source, self.room[source]))
            else:
                used -= 1


def pack_group(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of every piece and its offset there."""
    packing = Packing(sizes, capacity)
    packing.search()
    place, offset = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    for number, held in enumerate(packing.bins):
        begin = 0
        for piece in (piece for pieces in held.values() for piece in pieces):
            place[piece], offset[piece] = number, begin
            begin += int(sizes[piece])
    return place, offset


def pack_whole_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 1024,
                         end_id: int = 2, tokenizers: str | None = None, with_ids: bool = False) -> DataFrame:
    """Pack documents into few sequences of at most ``length`` tokens, cutting only longer ones.

    A document is its token ids and ``end_id``; a longer one is cut into full
    pieces after a first one that may be shorter.  Returns one row per piece:
    ``key``, ``piece`` (from 0), ``start``, ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` and ``offset``, with ``with_ids`` also its
    ``ids`` as little-endian 16-bit integers.  A null or empty text is the end
    id alone; repeated rows are packed each on its own.

    Each group of about 16,000 pieces is packed by one task, which costs at
    most one sequence that is not full per group.
    """
    pieces = stored(token_pieces(docs, key, text, length, tokenizers, with_ids, end_id, short_first=True)
                    .withColumn("piece_id", F.monotonically_increasing_id()), "whole-pieces")
    short = pieces.where(F.col("length") < length).select("piece_id", "length")
    groups = short.count() // GROUP + 1

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("piece_id")
        place, offset = pack_group(np.asarray(table.column("length")), length)
        group = np.asarray(table.column("group"))
        return pa.table({"piece_id": table.column("piece_id"), "sequence_id": 2 * (group * (2 * GROUP) + place),
                         "offset": offset})

    places = (short.withColumn("group", F.pmod(F.xxhash64("piece_id"), F.lit(groups)))
              .repartition(groups, "group").groupBy("group")
              .applyInArrow(run, "piece_id long, sequence_id long, offset long"))
    # A full piece is a sequence of its own, with an odd number.
    return (pieces.join(places, "piece_id", "left")
            .withColumn("sequence_id", F.coalesce("sequence_id", 2 * F.col("piece_id") + 1))
            .withColumn("offset", F.coalesce("offset", F.lit(0).cast("long")))
            .drop("piece_id").withColumnRenamed("key", key))
