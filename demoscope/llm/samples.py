"""Learning from all labelled documents and scoring all texts, both on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demoscope.llm.words import text_chunks

SHARE = 32 << 20  # bytes of text that one model learns from

# From texts, and one row of numbers per text, to one feature array per text.
Features = Callable[[list[bytes], np.ndarray], list[np.ndarray]]


def _numbers(columns: Sequence[str]) -> Column:
    """Number columns as one array; missing values are zero."""
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in columns]).cast("array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    flat = np.asarray(column.flatten(), dtype=np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def labelled_texts(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, in_training: Column,
                   also: str | None = None, numbers: Sequence[str] = (), share: int | None = None) -> DataFrame:
    """Every document with a label of 0 or 1 where ``in_training`` holds.

    Columns are ``key``, ``label``, ``text``, the column ``also`` and the array ``numbers``.  Where
    documents share a labelled key, one of them is used; a key with both labels counts as 0.  With
    ``share``, partitions hold about that many bytes of labelled text, and always the same documents.
    """
    usable = labels.where(in_training & F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    extra = F.lit(None) if also is None else F.col(also)
    content = F.struct(F.col(text).cast("string").alias("text"), extra.cast("string").alias("also"),
                       _numbers(numbers).alias("numbers"))
    # Texts and labels meet in one grouping, so that texts are shuffled once and partitions stay as asked for.
    rows = (docs.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), content.alias("content"))
            .unionByName(usable, allowMissingColumns=True))
    if share is not None:
        sizes = docs.select(F.col(key).alias("key"), F.octet_length(F.col(text).cast("string")).alias("size"))
        size = sizes.join(usable.distinct(), "key").agg(F.sum("size")).first()[0] or 0
        rows = rows.repartition(max(1, -(-size // share)), "key")
    order = F.when(F.col("content").isNotNull(), F.xxhash64("content"))
    return (rows.groupBy("key").agg(F.min_by("content", order).alias("content"), F.min("label").alias("label"))
            .where("content is not null and label is not null").select("key", "label", "content.*"))


def averaged_weights(texts: DataFrame, features: Features, start: np.ndarray, buckets: int,
                     fit: Callable[[list[np.ndarray], np.ndarray], np.ndarray]) -> np.ndarray:
    """Weights learned from all ``texts``: one model per partition of them, then their mean.

    Models are matrices like ``start``, whose first ``buckets`` rows belong to the features of the same
    number.  ``fit`` learns one from feature arrays and 0/1 targets.  A bucket's mean only counts partitions
    where it occurs, by their number of texts with it; one that occurs nowhere stays as in ``start``.
    """
    width = start.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, targets, order = [], [], []
        for batch in batches:
            contents, values = [t.as_py() or b"" for t in batch.column(0).cast(pa.binary())], _matrix(batch.column(1))
            for lo, hi in text_chunks(contents):
                found += features(contents[lo:hi], values[lo:hi])
            targets += batch.column(2).to_pylist()
            order += batch.column(3).to_pylist()
        if not found:
            return
        ranks = np.argsort(order)
        model = fit([found[i] for i in ranks], np.array(targets, dtype=np.float64)[ranks])
        seen = np.zeros(len(model))
        seen[buckets:] = len(found)
        for ids in found:
            seen[np.unique(ids)] += 1
        rows = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows, pa.int32()), pa.array(seen[rows]),
             *[pa.array(model[rows, i], pa.float32()) for i in range(width)]], names)

    names = ["row", "seen", *[f"w{i}" for i in range(width)]]
    learned = (texts.select("text", "numbers", "label", F.xxhash64("key", "text", "label"))
               .mapInArrow(run, "row int, seen double, " + ", ".join(f"{name} float" for name in names[2:]))
               .groupBy("row").agg(*[(F.sum(F.col(name) * F.col("seen")) / F.sum("seen")).cast("float").alias(name)
                                     for name in names[2:]]).toArrow())
    weights = start.copy()
    weights[learned["row"].to_numpy()] = np.stack([learned[name].to_numpy() for name in names[2:]], axis=1)
    return weights


def score_texts(docs: DataFrame, text: str, score: Callable[[list[bytes], np.ndarray], np.ndarray],
                numbers: Sequence[str] = ()) -> DataFrame:
    """Every row as the struct ``doc`` with the ``score`` of its whole text (null: empty)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch.column(1).cast(pa.binary())]
            values = _matrix(batch.column(2))
            scores = [score(texts[lo:hi], values[lo:hi]) for lo, hi in text_chunks(texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate([np.zeros(0), *scores]))], ["doc", "score"])

    packed = docs.select(F.struct("*").alias("doc"), F.col(text).cast("string").alias("text"),
                         _numbers(numbers).alias("numbers"))
    kind = packed.schema["doc"].dataType.simpleString()
    return packed.mapInArrow(run, f"doc {kind}, score double")
