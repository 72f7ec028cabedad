"""Text quality by a factorisation machine over hashed words, structure and metadata."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demoscope.llm.samples import SHARE, averaged_weights, labelled_texts, score_texts
from demoscope.llm.words import word_hashes

BUCKETS = 1 << 18
LEVELS = 16
FACTORS = 8

# Kinds of bytes: lower case, upper case, digits, sentence marks, other marks, beyond ASCII.
_KINDS = np.full(256, 5)
_KINDS[33:128] = 4
_KINDS[list(b".,;:!?'\"()-")] = 3
_KINDS[48:58], _KINDS[65:91], _KINDS[97:123] = 2, 1, 0
_KINDS[:33] = 6
STATS = 12


def structure(text: bytes, words: list[bytes]) -> np.ndarray:
    """One bucket per structure statistic: shares in sixteenths, sizes by powers of two."""
    counts = np.bincount(_KINDS, np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256), 7)
    lines = [line for line in text.split(b"\n") if line.strip()]
    n, size = max(len(words), 1), max(int(counts[:6].sum()), 1)
    shares = [*(counts[:6] / size), len(set(words)) / n, len(set(lines)) / max(len(lines), 1),
              counts[4] / n]
    sizes = [n, size / n * 4, len(words) / max(len(lines), 1)]
    levels = np.r_[np.ceil(np.minimum(shares, 1) * (LEVELS - 1)), np.log2(np.maximum(sizes, 1))]
    return np.arange(STATS) * LEVELS + np.clip(levels, 0, LEVELS - 1).astype(int)


def feature_ids(texts: list[bytes], metadata: np.ndarray | None = None) -> list[np.ndarray]:
    """Per text its structure buckets, one bucket per metadata value (by powers of two), then its words'."""
    if not texts:
        return []
    if metadata is None:
        metadata = np.zeros((len(texts), 0))
    finite = np.where(np.isfinite(metadata), np.abs(metadata), 0)
    levels = np.minimum(np.log2(1 + finite), LEVELS - 1).astype(np.int32)
    levels += STATS * LEVELS + BUCKETS + LEVELS * np.arange(metadata.shape[1], dtype=np.int32)
    words = [text.split() for text in texts]
    hashes = word_hashes([w.lower() for ws in words for w in ws])[:, 0]
    ids = (hashes % np.uint64(BUCKETS)).astype(np.int32) + STATS * LEVELS
    parts = np.split(ids, np.cumsum([len(ws) for ws in words])[:-1])
    return [np.r_[structure(text, ws), level, part].astype(np.int32)
            for text, ws, level, part in zip(texts, words, levels, parts, strict=True)]


class FactorisationMachine:
    """Linear weights and low-rank pairwise interactions.

    A structure or metadata bucket has value 1 and each of a text's n words 1 / sqrt(n).
    The sum over all pairs equals half the square of the sum minus the sum
    of squares, so scoring is linear in the number of features.
    """

    def __init__(self, metadata: int = 0) -> None:
        rng = np.random.default_rng(0)
        self.fixed = STATS + metadata
        total = BUCKETS + self.fixed * LEVELS
        self.bias = 0.0
        self.weights = np.zeros((total, 1 + FACTORS), dtype=np.float32)
        self.weights[:, 1:] = rng.normal(0, 0.02, (total, FACTORS))

    def rows(self) -> np.ndarray:
        """All weights, and the bias in a last row."""
        return np.concatenate([self.weights, np.full((1, 1 + FACTORS), self.bias, dtype=np.float32)])

    def _sums(self, texts: list[np.ndarray]):
        lengths = np.array([len(t) for t in texts])
        ids = np.concatenate(texts)
        values = np.repeat(1 / np.sqrt(np.maximum(lengths - self.fixed, 1)), lengths).astype(np.float32)
        starts = np.cumsum(lengths) - lengths
        values[(starts[:, None] + np.arange(self.fixed)).ravel()] = 1
        parts = self.weights[ids] * values[:, None]
        sums = np.add.reduceat(parts, starts, axis=0)
        squares = np.add.reduceat(parts[:, 1:] ** 2, starts, axis=0)
        logits = self.bias + sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - squares).sum(axis=1)
        return ids, values, lengths, parts, sums, logits

    def logits(self, texts: list[np.ndarray]) -> np.ndarray:
        return self._sums(texts)[-1] if texts else np.zeros(0)

    def fit(self, texts: list[np.ndarray], targets: np.ndarray, epochs: int = 5, batch: int = 32,
            rate: float = 0.05) -> None:
        """Adagrad on the logistic loss; the same sample gives the same weights."""
        rng = np.random.default_rng(1)
        past = np.full(self.weights.shape, 1e-2, dtype=np.float32)
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), batch):
                rows = order[at:at + batch]
                ids, values, lengths, parts, sums, logits = self._sums([texts[i] for i in rows])
                wrong = (1 / (1 + np.exp(-logits)) - targets[rows]).astype(np.float32)
                slopes = np.repeat(sums, lengths, axis=0) - parts
                slopes[:, 0] = 1
                slopes *= (values * np.repeat(wrong, lengths))[:, None]
                touched, places = np.unique(ids, return_inverse=True)
                total = np.stack([np.bincount(places, column) for column in slopes.T], axis=1)
                past[touched] += total ** 2
                self.weights[touched] -= rate * total / np.sqrt(past[touched])
                self.bias -= rate * float(wrong.mean())


def score_quality(docs: DataFrame, labels: DataFrame, in_training: Column, key: str = "doc_id",
                  text: str = "text", label: str = "quality", metadata: Sequence[str] = ()) -> DataFrame:
    """Score every whole text; each row comes back as the struct ``doc`` with its ``score``.

    The model is fitted on all labelled texts where ``in_training`` holds.
    Scores (0 to 1, higher is better) depend on the text and on the number
    columns ``metadata`` (missing values count as zero) alone.  Null and empty
    texts are scored by their structure.  Without labels all scores are near
    the prior.
    """
    size = len(metadata)

    def learn(found: list[np.ndarray], targets: np.ndarray) -> np.ndarray:
        model = FactorisationMachine(size)
        model.fit(found, targets)
        return model.rows()

    start = FactorisationMachine(size)
    texts = labelled_texts(docs, labels, key, text, label, in_training, numbers=metadata, share=SHARE)
    rows = averaged_weights(texts, feature_ids, start.rows(), len(start.weights), learn)
    start.weights, start.bias = rows[:-1], float(rows[-1, 0])
    shared = docs.sparkSession.sparkContext.broadcast(start)

    def score(texts: list[bytes], values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-shared.value.logits(feature_ids(texts, values)).astype(np.float64)))

    return score_texts(docs, text, score, metadata)
