"""Tokens per section of a document, from one encoding of the whole document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demoscope.llm.encoder import Encoder, encoder, tokenizer_folder
from demoscope.llm.words import text_chunks

OWNERS = ("first", "last")


def line_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges of the lines of a text; a line feed belongs to the line it ends."""
    ends = np.flatnonzero(data == 10) + 1
    if not len(ends) or ends[-1] < len(data):
        ends = np.r_[ends, len(data)]
    return np.r_[0, ends[:-1]], ends


def count_in_spans(ids: np.ndarray, ends: np.ndarray, tool: Encoder, owner: str) -> np.ndarray:
    """Tokens per span, where spans lie end to end and cover the whole text.

    A token that crosses a boundary counts once, for the span that holds
    its first byte (``owner="first"``) or its last one (``"last"``).
    """
    after = np.cumsum(tool.byte_lengths[ids])
    at = after - tool.byte_lengths[ids] if owner == "first" else after - 1
    return np.bincount(np.searchsorted(ends, at, side="right"), minlength=len(ends))


def section_tokens(docs: DataFrame, key: str = "doc_id", fields: tuple[str, ...] = ("text",),
                   owner: str = "first", tokenizers: str | None = None) -> DataFrame:
    """Attribute the tokens of every whole document to its fields and their lines.

    A document is its ``fields`` joined by line feeds (null ones count as
    empty) and is encoded once.  Returns one row per line: ``key``,
    ``field``, ``section`` (from 0 in each field), its character range
    ``start`` to ``end`` in the document, and ``n_tokens``.  The counts of a
    document add up to its tokens.  An empty document has one empty section.
    Repeated rows are counted each on its own.
    """
    if owner not in OWNERS:
        raise ValueError(f"owner must be one of {OWNERS}")
    folder = tokenizer_folder(tokenizers)

    def sections(parts: tuple[str, ...], ids: np.ndarray, tool: Encoder) -> np.ndarray:
        data = np.frombuffer("\n".join(parts).encode(), dtype=np.uint8)
        # A joining line feed ends the last line of its field, so only the last field can end in one.
        lines = [part.count("\n") + 1 for part in parts]
        lines[-1] -= parts[-1].endswith("\n")
        starts, ends = line_spans(data)
        if not parts[-1] and len(parts) > 1:  # the last line feed ends the field before
            starts, ends = np.r_[starts, len(data)], np.r_[ends, len(data)]
        counts = count_in_spans(ids, ends, tool, owner)
        chars = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
        field = np.repeat(np.arange(len(parts)), lines)
        number = np.arange(len(field)) - np.repeat(np.cumsum(lines) - lines, lines)
        return np.stack([field, number, chars[starts], chars[ends], counts])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(folder)
        for batch in batches:
            parts = [tuple(t or "" for t in texts) for texts in
                     zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True)]
            whole = ["\n".join(texts) for texts in parts]
            for begin, end in text_chunks(whole):
                found = [sections(p, tool.encode(text), tool) for p, text in
                         zip(parts[begin:end], whole[begin:end], strict=True)]
                rows = np.repeat(np.arange(begin, end), [x.shape[1] for x in found])
                field, *numbers = np.concatenate(found, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(fields).take(pa.array(field)),
                     *map(pa.array, numbers)],
                    ["key", "field", "section", "start", "end", "n_tokens"])

    kind = docs.select(key).schema[0].dataType.simpleString()
    found = docs.select(F.col(key), *[F.col(f).cast("string") for f in fields]).mapInArrow(
        run, f"key {kind}, field string, section long, start long, `end` long, n_tokens long")
    return found.withColumnRenamed("key", key)
