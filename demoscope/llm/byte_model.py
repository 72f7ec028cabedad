"""Language-model scores by context-tree weighting over bytes.

A byte is eight binary decisions.  Each decision has its own context tree
whose nodes are the last 0 to 5 bytes.  A node estimates the next bit from
its counts (Krichevsky-Trofimov), and context-tree weighting mixes the
estimates of all depths by how well each would have coded the corpus.

All counts cover the whole training corpus, and every context seen there has
its node, so more text gives a finer model.  The tree is divided by the last
three bytes and weighed by Spark tasks; only contexts of up to two bytes
meet on the driver.  The result is a table of every distinct byte in context
with its log probability.  Scoring tasks get the most frequent bytes and
words in tables of bounded size and look up the others by a join.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demoscope.llm.store import stored
from demoscope.llm.words import word_hashes

DEPTH = 5
TOP = 2  # contexts of up to so many bytes are few in any corpus
HELD_GRAMS, HELD_WORDS = 1 << 21, 1 << 20  # the most frequent ones, which every scoring task holds
SMOOTHING = 0.1
_END = b"\n"
_SPACE = re.compile(rb"\s")
_WINDOW = 1 << 18  # bytes of text that a task turns into numbers at once
_HELD = 1 << 18  # distinct keys that a counting task gathers before it hands them on
_CHUNK = 1 << 16
_SLOT_BITS = 22
GRAM, WORD = 0, 1


def _name(word: bytes) -> bytes:
    """What stands for a word when it is hashed: a digest for a very long one."""
    return word if len(word) <= 1024 else hashlib.blake2b(word).digest()


def _windows(text: bytes) -> Iterator[tuple[bytes, list[bytes]]]:
    """The coded bytes of a text, each window after the context of its first byte, and the text's tokens.

    A text is coded in lower case as its words, joined by single spaces and
    closed by an end byte.  However long it is, a window holds about
    ``_WINDOW`` bytes.
    """
    context, begin, started = _END * DEPTH, 0, False
    while begin <= len(text):
        cut = _SPACE.search(text, begin + _WINDOW)
        end = cut.start() if cut else len(text)
        words = text[begin:end].lower().split()
        data = (b" " if started and words else b"") + b" ".join(words) + (b"" if cut else _END)
        tokens = words if cut else [*words, _END]
        for at in range(0, len(data), _WINDOW):
            part = context + data[at:at + _WINDOW]
            yield part, tokens
            context, tokens = part[-DEPTH:], []
        started = started or bool(words)
        begin = end + 1


def _chunks(texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, list[bytes], list[list[bytes]]]]:
    """The windows of all texts in chunks of bounded size: row numbers, coded bytes and tokens."""
    rows, windows, tokens, held = [], [], [], 0
    for row, text in enumerate(texts):
        for window, words in _windows(text):
            rows.append(row)
            windows.append(window)
            tokens.append(words)
            held += len(window)
            if held >= _WINDOW:
                yield np.array(rows), windows, tokens
                rows, windows, tokens, held = [], [], [], 0
    if rows:
        yield np.array(rows), windows, tokens


def grams(windows: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each coded byte with its context, and how many each window has.

    The byte is in the lowest 8 bits, the byte before it in the next 8 bits.
    """
    data = np.frombuffer(b"".join(windows), dtype=np.uint8).astype(np.uint64)
    lengths = np.fromiter(map(len, windows), dtype=np.int64, count=len(windows))
    codes = data.copy()
    for back in range(1, DEPTH + 1):
        codes[back:] |= data[:-back] << np.uint64(8 * back)
    coded = np.ones(len(data), dtype=bool)
    coded[((np.cumsum(lengths) - lengths)[:, None] + np.arange(DEPTH)).ravel()] = False
    return codes[coded], lengths - DEPTH


def tally(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, each with its summed counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    firsts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[firsts], np.add.reduceat(counts, firsts) if len(keys) else counts


def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of bytes in context and training words over batches of texts and training flags.

    A key may come out several times, each with the counts of a part.
    """
    held: dict[int, list] = {GRAM: [], WORD: []}

    def flush(kind: int) -> pa.RecordBatch:
        keys, counts = tally(*map(np.concatenate, zip(*held[kind], strict=True)))
        held[kind] = [(keys, counts)]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(keys), kind, dtype=np.int32)), pa.array(keys.view(np.int64)),
             pa.array(counts[:, 0]), pa.array(counts[:, 1])], ["kind", "key", "n", "uses"])

    for batch in batches:
        training = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
        for rows, windows, words in _chunks(t.as_py() or b"" for t in batch.column(0).cast(pa.binary())):
            codes, sizes = grams(windows)
            tokens = word_hashes([_name(w) for row, ws in zip(rows, words, strict=True)
                                  if training[row] for w in ws])[:, 0]
            for kind, keys, n in ((GRAM, codes, np.repeat(training[rows], sizes)),
                                  (WORD, tokens, np.ones(len(tokens), np.int64))):
                held[kind].append(tally(keys, np.stack([n, np.ones_like(n)], axis=1)))
                if sum(len(k) for k, _ in held[kind]) > 2 * _HELD:
                    full = flush(kind)
                    if full.num_rows > _HELD:
                        held[kind] = []
                        yield full
    for kind in held:
        if held[kind]:
            yield flush(kind)


def corpus_counts(docs: DataFrame, text: str, in_training: Column) -> DataFrame:
    """Counts of every byte with its context and of every training word (``kind``, ``key``).

    ``n`` counts training rows and ``uses`` all rows.
    """
    return (docs.select(F.col(text).cast("string"), F.coalesce(in_training, F.lit(False)))
            .mapInArrow(count_batches, "kind int, key long, n long, uses long")
            .groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")))


def _decisions(keys: np.ndarray, bit: int, depth: int) -> np.ndarray:
    """The node of ``depth`` where each coded byte decides its ``bit``.

    A node's key holds its context bytes above the decision's number: 1 for
    the first bit of a byte, then 2 or 3, and so on.  The lower bytes of a key
    are thus the key of its parent.
    """
    context = (keys >> 8) & ((1 << 8 * depth) - 1)
    return context << 8 | 1 << bit | (keys & 255) >> (8 - bit)


def tree_levels(keys: np.ndarray, counts: np.ndarray, depths: range) -> list[tuple[np.ndarray, ...]]:
    """Per depth the sorted nodes with the number of 0 and 1 bits seen there."""
    ones = np.concatenate([counts * (keys >> (7 - bit) & 1) for bit in range(8)])
    both = np.stack([np.tile(counts, 8) - ones, ones], axis=1)
    levels = []
    for depth in depths:
        node, sums = tally(np.concatenate([_decisions(keys, bit, depth) for bit in range(8)]), both)
        levels.append((node, sums[:, 0].astype(float), sums[:, 1].astype(float)))
    return levels


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after moving the argument up by 6."""
    shift = np.log(x * (x + 1) * (x + 2)) + np.log((x + 3) * (x + 4) * (x + 5))
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y ** 3) - shift


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the estimator gives to a sequence with these counts."""
    return (_log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1)
            - np.log(np.pi))


def _parents(levels: list[tuple[np.ndarray, ...]], at: int, depth: int) -> np.ndarray:
    return np.searchsorted(levels[at - 1][0], levels[at][0] & ((1 << 8 * depth) - 1))


def weigh(levels: list[tuple[np.ndarray, ...]], first: int,
          below: np.ndarray | None = None) -> tuple[np.ndarray, list[np.ndarray]]:
    """Log probability of the topmost nodes' bits, and per level the weight of a node's own estimate.

    ``levels`` start at depth ``first``.  A node's weight compares its own
    estimate with the product of its children, ``below`` for the last level.
    """
    weights: list[np.ndarray] = []
    for at in reversed(range(len(levels))):
        node, zeros, ones = levels[at]
        total = own = _log_kt(zeros, ones)
        if below is None:
            weights.append(np.ones(len(node)))
        else:
            total = np.logaddexp(own, below) - np.log(2)
            weights.append(np.exp(own - np.log(2) - total))
        if at:
            below = np.bincount(_parents(levels, at, first + at), total, len(levels[at - 1][0]))
    return total, weights[::-1]


def mix(levels: list[tuple[np.ndarray, ...]], weights: list[np.ndarray], first: int,
        mixed: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of a 1 gathered down to the last level, and the weight left for deeper nodes.

    ``mixed`` and ``left`` are those of the parents of the first level's nodes.
    """
    for at, ((_, zeros, ones), weight) in enumerate(zip(levels, weights, strict=True)):
        if at:
            up = _parents(levels, at, first + at)
            mixed, left = mixed[up], left[up]
        mixed = mixed + left * weight * (ones + 0.5) / (zeros + ones + 1)
        left = left * (1 - weight)
    return mixed, left


def _deep_chances(keys: np.ndarray, counts: np.ndarray, uses: np.ndarray) -> pa.RecordBatch:
    """What contexts of more than ``TOP`` bytes say about the coded bytes of ``keys``.

    Rows with a ``key`` hold the probability of each of its eight bits given
    by those contexts alone; rows with a ``node`` the log probability of all
    bits below a context of ``TOP`` bytes.
    """
    levels = tree_levels(keys, counts, range(TOP + 1, DEPTH + 1))
    total, weights = weigh(levels, TOP + 1)
    ones, _ = mix(levels, weights, TOP + 1, np.zeros(len(total)), np.ones(len(total)))
    chances = np.empty((len(keys), 8), dtype=np.float32)
    for bit in range(8):
        one = ones[np.searchsorted(levels[-1][0], _decisions(keys, bit, DEPTH))]
        chances[:, bit] = np.where(keys >> (7 - bit) & 1 == 1, one, 1 - one)
    node, place = np.unique(levels[0][0] & ((1 << 8 * (TOP + 1)) - 1), return_inverse=True)
    n, m = len(keys), len(node)
    packed = pa.Array.from_buffers(pa.binary(32), n, [None, pa.py_buffer(chances.tobytes())]).cast(pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.concat_arrays([pa.array(keys), pa.nulls(m, pa.int64())]),
         pa.concat_arrays([pa.array(uses), pa.nulls(m, pa.int64())]),
         pa.concat_arrays([packed, pa.nulls(m, pa.binary())]),
         pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(node)]),
         pa.concat_arrays([pa.nulls(n, pa.float64()), pa.array(np.bincount(place, total, m))])],
        ["key", "uses", "chances", "node", "total"])


def gram_scores(seen: DataFrame) -> DataFrame:
    """Log10 probability ``gain`` of every byte in context (``key``, ``n``, ``uses``).

    Deep contexts are weighed in one pass, each with all that share its last
    three bytes.  Their joint evidence then sets the weights of the few short
    contexts, which a second pass over the written rows mixes in.
    """
    spark = seen.sparkSession
    inner = (1 << 8 * (TOP + 1)) - 1

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((4, 0), dtype=np.int64)
        for batch in batches:
            held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            if held.shape[1] > _CHUNK:
                done = int(np.searchsorted(held[0], held[0, -1]))
                if done:
                    yield _deep_chances(*held[1:, :done])
                    held = held[:, done:]
        if held.shape[1]:
            yield _deep_chances(*held[1:])

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    context = F.shiftright("key", 8).bitwiseAND(inner).alias("context")
    deep = stored(seen.select(context, "key", "n", "uses").repartition(parts, "context")
                  .sortWithinPartitions("context")
                  .mapInArrow(weighed, "key long, uses long, chances binary, node long, total double"),
                  "deep-contexts")
    below = deep.where("node is not null").groupBy("node").agg(F.sum("total").alias("total")).orderBy("node").toArrow()
    short = seen.groupBy(F.col("key").bitwiseAND(inner).alias("key")).agg(F.sum("n").alias("n")).toArrow()
    top = tree_levels(short.column("key").to_numpy(), short.column("n").to_numpy(), range(TOP + 1))
    _, weights = weigh(top, 0, below.column("total").to_numpy())
    mixed, left = mix(top, weights, 0, np.zeros(len(top[0][0])), np.ones(len(top[0][0])))
    shared = spark.sparkContext.broadcast((top[-1][0], mixed, left))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, mixed, left = shared.value
        for batch in batches:
            keys = batch.column(0).to_numpy()
            chances = np.frombuffer(b"".join(batch.column(2).to_pylist()), dtype=np.float32).reshape(-1, 8)
            gain = np.zeros(len(keys))
            for bit in range(8):
                at = np.searchsorted(nodes, _decisions(keys, bit, TOP))
                short = np.where(keys >> (7 - bit) & 1 == 1, mixed[at], 1 - left[at] - mixed[at])
                gain += np.log10(short + left[at] * chances[:, bit])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(gain)],
                                             ["key", "uses", "gain"])

    return (deep.where("key is not null").select("key", "uses", "chances")
            .mapInArrow(scores, "key long, uses long, gain double"))


class GramTable:
    """Log10 probabilities of frequent bytes in context; NaN for all others.

    Where keys share a slot, the one with the most ``uses`` holds it and the
    others are found by a binary search.
    """

    def __init__(self, keys: np.ndarray, gains: np.ndarray, uses: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.gains = keys[order], gains[order]
        self.slots = np.full(1 << _SLOT_BITS, -1, dtype=np.int32)
        rising = np.argsort(uses[order], kind="stable")
        self.slots[self._slot(self.keys[rising])] = rising

    @staticmethod
    def _slot(codes: np.ndarray) -> np.ndarray:
        return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOT_BITS)

    def score(self, codes: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(codes), np.nan)
        at = self.slots[self._slot(codes)]
        missed = np.flatnonzero(self.keys[at] != codes)
        at[missed] = np.minimum(np.searchsorted(self.keys, codes[missed]), len(self.keys) - 1)
        found = self.gains[at]
        found[missed[self.keys[at[missed]] != codes[missed]]] = np.nan
        return found


def _frequent(table: DataFrame, count: str, limit: int) -> Column:
    """True for the rows with the highest ``count``: as many as fit ``limit``, in steps of a fifth."""
    step = F.floor(4 * F.log2(F.greatest(F.col(count), F.lit(1)).cast("double")))
    held, lowest = 0, 1 << 10
    for found, rows in sorted(table.groupBy(step).count().collect(), reverse=True):
        held += rows
        if held > limit:
            break
        lowest = found
    return step >= lowest


def score_documents(docs: DataFrame, in_training: Column, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Score every whole text with a model of the rows where ``in_training`` holds.

    A-Z are lower-cased, and a text is its words followed by an end token.
    Returns per row: ``key``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by smoothed
    word frequencies), ``score`` (log10 probability by the byte model) and
    ``bits_per_byte``.  A null text is empty and consists of the end token.
    Without training rows every bit has probability one half.  Texts of any
    length are read in windows of a quarter of a megabyte, so a task's memory does not
    grow with them.
    """
    spark = docs.sparkSession
    counts = stored(corpus_counts(docs, text, in_training), "corpus-counts")
    totals = {row["kind"]: row for row in counts.groupBy("kind").agg(
        F.sum("n").alias("n"), F.sum("uses").alias("uses"), F.count(F.lit(1)).alias("distinct")).collect()}
    tokens, distinct = (totals[WORD]["n"], totals[WORD]["distinct"]) if WORD in totals else (0, 0)
    below = tokens + SMOOTHING * (distinct + 1)
    scored = stored(gram_scores(counts.where(F.col("kind") == GRAM).select("key", "n", "uses")), "byte-scores")
    common = _frequent(scored, "uses", HELD_GRAMS)
    held = scored.where(common).toArrow()
    table = GramTable(held.column("key").to_numpy().view(np.uint64),
                      *(held.column(name).to_numpy() for name in ("gain", "uses")))
    words = counts.where(F.col("kind") == WORD).select("key", "n")
    frequent = words.where(_frequent(words, "n", HELD_WORDS)).toArrow()
    names = frequent.column("key").to_numpy().view(np.uint64)
    order = np.argsort(names)
    gains = np.log10((frequent.column("n").to_numpy()[order] + SMOOTHING) / below)
    shared = spark.sparkContext.broadcast((table, names[order], gains))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, names, gains = shared.value
        for batch in batches:
            row_ids = batch.column(0).to_numpy()
            for rows, windows, words in _chunks(t.as_py() or b"" for t in batch.column(2).cast(pa.binary())):
                codes, sizes = grams(windows)
                found = table.score(codes)
                unusual = np.flatnonzero(np.isnan(found))
                lengths = np.array([len(ws) for ws in words])
                hashes = word_hashes([_name(w) for ws in words for w in ws])[:, 0]
                at = np.minimum(np.searchsorted(names, hashes), max(len(names) - 1, 0))
                known = names[at] == hashes if len(names) else np.zeros(len(hashes), dtype=bool)
                rare = np.flatnonzero(~known)
                n, part = len(rows), np.arange(len(rows))
                byte_part, word_part = np.repeat(part, sizes), np.repeat(part, lengths)
                score = np.bincount(byte_part, np.nan_to_num(found), n)
                base = np.bincount(word_part[known], gains[at[known]], n)
                owner = row_ids[rows[np.r_[word_part[rare], byte_part[unusual]]]]
                wanted = np.r_[hashes[rare], codes[unusual]].view(np.int64)
                kinds = np.repeat(np.array([WORD, GRAM], dtype=np.int32), [len(rare), len(unusual)])
                m = len(owner)

                def column(values: np.ndarray, kind: pa.DataType, m: int = m) -> pa.Array:
                    return pa.concat_arrays([pa.array(values).cast(kind), pa.nulls(m, kind)])

                yield pa.RecordBatch.from_arrays([
                    pa.array(np.r_[row_ids[rows], owner]),
                    pa.concat_arrays([batch.column(1).take(pa.array(rows)), pa.nulls(m, batch.column(1).type)]),
                    column(lengths, pa.int64()), column(np.bincount(word_part[known], minlength=n), pa.int64()),
                    column(base, pa.float64()), column(score, pa.float64()), column(sizes, pa.int64()),
                    pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(wanted)]),
                    pa.concat_arrays([pa.nulls(n, pa.int32()), pa.array(kinds)]),
                ], ["row", "key", "n_tokens", "n_known", "base", "score", "n_bytes", "rare", "kind"])

    kind = docs.select(key).schema[0].dataType.simpleString()
    parts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key),
                        F.col(text).cast("string")).mapInArrow(
        run, f"row long, key {kind}, n_tokens long, n_known long, base double, score double, "
             "n_bytes long, rare long, kind int")
    # Rows that carry a document's own sums meet nothing; their hash only spreads them.
    parts = parts.withColumn("lookup", F.coalesce("rare", F.xxhash64("row"))).withColumn(
        "kind", F.coalesce("kind", F.lit(-1)))
    rest = words.select(F.lit(WORD).alias("kind"), F.col("key").alias("lookup"),
                        F.log10((F.col("n") + SMOOTHING) / F.lit(float(below))).alias("gain")).unionByName(
        scored.where(~common).select(F.lit(GRAM).alias("kind"), F.col("key").alias("lookup"), "gain"))
    joined = parts.join(rest, ["kind", "lookup"], "left")
    word, gram = F.col("kind") == WORD, F.col("kind") == GRAM
    unknown = F.log10(F.lit(SMOOTHING) / F.lit(float(below)))
    return (joined.groupBy("row").agg(
        F.max("key").alias(key), F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + F.count(F.when(word, F.col("gain")))).alias("n_known"),
        (F.sum("base") + F.coalesce(F.sum(F.when(word, F.coalesce("gain", unknown))), F.lit(0.0)))
        .alias("base_score"),
        (F.sum("score") + F.coalesce(F.sum(F.when(gram, F.col("gain"))), F.lit(0.0))).alias("score"),
        F.sum("n_bytes").alias("n_bytes"))
        .select(key, "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                "base_score", "score",
                (-F.col("score") / F.log10(F.lit(2.0)) / F.col("n_bytes")).alias("bits_per_byte")))
