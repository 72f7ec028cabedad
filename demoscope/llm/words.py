"""Words of whole texts: as SQL expressions, and as hashed NumPy arrays inside tasks.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"

_BASE = 0x9E3779B97F4A7C15 | 1
_BLOCK = 1 << 20  # bytes of words hashed at once
_INVERSE = pow(_BASE, -1, 1 << 64)
_SYMBOLS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_POWERS: dict[int, np.ndarray] = {}


def word_array(text: Column) -> Column:
    """The words of a text in order; an empty array for null or blank text."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return (F.when(F.length(trimmed) > 0, F.split(trimmed, SPACE_RUN))
            .otherwise(F.array().cast("array<string>")))


def word_count(text: Column) -> Column:
    """Number of words; 0 for null or blank text."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, SPACE_RUN))).otherwise(0)


def text_chunks(texts: list[bytes] | list[str], limit: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``limit`` bytes; a longer text stands alone."""
    begin, held = 0, 0
    for row, text in enumerate(texts):
        size = len(text)
        if held and held + size > limit:
            yield begin, row
            begin, held = row, 0
        held += size
    if begin < len(texts):
        yield begin, len(texts)


def _powers(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64, kept between calls."""
    known = _POWERS.get(base)
    if known is None or len(known) < size:
        factors = np.full(max(size, 1 << 20), base, dtype=np.uint64)
        factors[0] = 1
        known = _POWERS[base] = np.cumprod(factors)
    return known


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return values ^ (values >> np.uint64(33))


def word_hashes(words: list[bytes], prefixes: tuple[int, ...] = ()) -> np.ndarray:
    """64-bit hashes of words, one row per word.

    The first column hashes the whole word.  One more column per entry of
    ``prefixes`` hashes the word's first bytes (the whole word if shorter).
    Hashes come from running sums of a polynomial over the joined bytes, so
    a whole chunk of texts needs a few array operations.
    """
    if not words:
        return np.zeros((0, 1 + len(prefixes)), dtype=np.uint64)
    blocks = list(text_chunks(words, _BLOCK))
    if len(blocks) > 1:
        return np.concatenate([word_hashes(words[lo:hi], prefixes) for lo, hi in blocks])
    data = np.frombuffer(b" ".join(words), dtype=np.uint8)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_SYMBOLS[data] * _powers(_BASE, len(data))[:len(data)], out=sums[1:])
    shift = _powers(_INVERSE, len(data) + 1)[starts]
    columns = [(sums[ends] - sums[starts]) * shift]
    for number, size in enumerate(prefixes, 1):
        part = (sums[np.minimum(starts + size, ends)] - sums[starts]) * shift
        columns.append(part + np.uint64(number))
    return _mixed(np.stack(columns, axis=1))
