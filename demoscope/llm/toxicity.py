"""Toxicity by a convolutional text classifier trained in NumPy."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demoscope.llm.samples import SHARE, averaged_weights, labelled_texts, score_texts
from demoscope.llm.words import word_hashes

BUCKETS = 1 << 18
PREFIXES = (4, 5)
WIDTHS = (1, 2, 3)
FILTERS = 8
SIZE = 8
_GAP = max(WIDTHS) - 1


def word_ids(texts: list[bytes]) -> list[np.ndarray]:
    """Per text the flat bucket numbers of each word and of its first bytes.

    Inflected forms share their beginning, so it is embedded beside the
    word.  Bucket 0 is kept for padding.
    """
    if not texts:
        return []
    words = [text.lower().split() for text in texts]
    hashes = word_hashes([w for ws in words for w in ws], PREFIXES)
    ids = (hashes % np.uint64(BUCKETS - 1)).astype(np.int32) + 1
    cuts = np.cumsum([len(ws) for ws in words])[:-1]
    return [part.ravel() for part in np.split(ids, cuts)]


@dataclass
class ConvolutionalClassifier:
    """Hashed embeddings, filters of several widths, max pooling and a logistic output."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    bias: float = 0.0
    steps: dict[str, np.ndarray] = field(default_factory=dict)

    @staticmethod
    def fresh(texts: list[np.ndarray], targets: np.ndarray) -> ConvolutionalClassifier:
        """Random weights; the first coordinate of an embedding starts as its bucket's log-odds."""
        rng = np.random.default_rng(0)
        seen = np.full((2, BUCKETS), 3.0)
        for ids, target in zip(texts, targets, strict=True):
            seen[int(target), np.unique(ids)] += 1
        totals = np.array([[(targets == 0).sum()], [(targets == 1).sum()]]) + 6.0
        odds = np.log(seen[1] / totals[1]) - np.log(seen[0] / totals[0])
        embeddings = rng.normal(0, 0.05, (BUCKETS, SIZE)).astype(np.float32)
        embeddings[:, 0] = np.clip(odds - np.median(odds), -2, 6) / 2
        embeddings[0] = 0
        filters = [rng.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        for weights in filters:
            weights[0, 0, ::2] += 1.0
        return ConvolutionalClassifier(
            embeddings, filters, rng.normal(0.2, 0.05, len(WIDTHS) * FILTERS).astype(np.float32), -1.0)

    def rows(self) -> np.ndarray:
        """All weights in rows of ``SIZE``: the embeddings first, the bias last."""
        parts = [self.embeddings, *self.filters, self.output, np.full(SIZE, self.bias, dtype=np.float32)]
        return np.concatenate([part.reshape(-1, SIZE) for part in parts])

    @staticmethod
    def of_rows(rows: np.ndarray) -> ConvolutionalClassifier:
        sizes = [BUCKETS, *[w * FILTERS for w in WIDTHS], len(WIDTHS) * FILTERS // SIZE]
        embeddings, *filters, output, bias = np.split(rows, np.cumsum(sizes))
        return ConvolutionalClassifier(
            embeddings, [part.reshape(w, SIZE, FILTERS) for w, part in zip(WIDTHS, filters, strict=True)],
            output.ravel(), float(bias[0, 0]))

    def pool(self, texts: list[np.ndarray]):
        """Highest activation of each filter per text, and the words it came from."""
        parts = 1 + len(PREFIXES)
        lengths = np.array([len(t) // parts for t in texts])
        starts = np.cumsum(lengths + _GAP + 1) - lengths - _GAP - 1
        ids = np.zeros((int((lengths + _GAP + 1).sum()) + _GAP, parts), dtype=np.int32)
        for start, length, text in zip(starts, lengths, texts, strict=True):
            ids[start:start + length] = text.reshape(-1, parts)
        words = self.embeddings[ids].sum(axis=1)
        total = len(ids) - _GAP
        pooled, activations = [], []
        for weights in self.filters:
            sums = sum(words[j:j + total] @ weights[j] for j in range(len(weights)))
            pooled.append(np.maximum.reduceat(sums, starts, axis=0))
            activations.append(sums)
        return ids, words, starts, lengths, activations, np.maximum(np.hstack(pooled), 0)

    def logits(self, texts: list[np.ndarray]) -> np.ndarray:
        return self.pool(texts)[-1] @ self.output + self.bias if texts else np.zeros(0)

    def _step(self, name: str, values: np.ndarray, slope: np.ndarray, at=..., rate=0.05) -> None:
        """Adagrad."""
        past = self.steps.setdefault(name, np.full(values.shape, 1e-3, dtype=np.float32))
        past[at] += slope ** 2
        values[at] -= rate * slope / np.sqrt(past[at])

    def learn(self, texts: list[np.ndarray], targets: np.ndarray) -> None:
        ids, words, starts, lengths, activations, pooled = self.pool(texts)
        wrong = (1 / (1 + np.exp(-(pooled @ self.output + self.bias))) - targets) / len(texts)
        back = (wrong[:, None] * self.output) * (pooled > 0)
        self._step("output", self.output, pooled.T @ wrong)
        self.bias -= 0.5 * float(wrong.sum())
        rows, slopes = [], []
        for number, (weights, sums) in enumerate(zip(self.filters, activations, strict=True)):
            top = np.stack([sums[s:s + n + 1].argmax(axis=0) + s
                            for s, n in zip(starts, lengths, strict=True)])
            part = back[:, number * FILTERS:(number + 1) * FILTERS]
            slope = np.zeros_like(weights)
            for j in range(len(weights)):
                slope[j] = np.einsum("df,dfk->kf", part, words[top + j])
                rows.append(ids[top + j].reshape(-1, ids.shape[1]))
                slopes.append((part[:, :, None] * weights[j].T[None]).reshape(-1, SIZE))
            self._step(f"filter{number}", weights, slope)
        rows, slopes = np.concatenate(rows), np.concatenate(slopes)
        touched, places = np.unique(rows, return_inverse=True)
        total = np.zeros((len(touched), SIZE), dtype=np.float32)
        for column in places.reshape(rows.shape).T:
            np.add.at(total, column, slopes)
        total[touched == 0] = 0
        self._step("embeddings", self.embeddings, total, touched, 0.02)


def train(texts: list[np.ndarray], targets: np.ndarray, epochs: int = 4,
          batch: int = 32) -> ConvolutionalClassifier:
    """Fit the classifier; the same sample gives the same weights."""
    model = ConvolutionalClassifier.fresh(texts, targets)
    rng = np.random.default_rng(1)
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            model.learn([texts[i] for i in rows], targets[rows])
    return model


def language_thresholds(logits: np.ndarray, targets: np.ndarray, languages: list, least: int = 30,
                        counts: np.ndarray | None = None) -> dict[str, float]:
    """Per language the score that separates the classes with the fewest errors.

    Both classes weigh alike.  Among equally good values the middle of the
    gap is taken.  Languages with under ``least`` texts of a class keep 0.5.
    With ``counts``, an entry stands for that many texts.
    """
    scores = 1 / (1 + np.exp(-logits))
    names = np.array([str(x) for x in languages], dtype=object)
    counts = np.ones(len(scores)) if counts is None else counts
    out = {}
    for name in set(names):
        mine = names == name
        own, places = np.unique(scores[mine], return_inverse=True)
        ones = np.bincount(places, (counts * targets)[mine])
        zeros = np.bincount(places, (counts * (1 - targets))[mine])
        if min(ones.sum(), zeros.sum()) < least:
            continue
        missed = np.r_[0, np.cumsum(ones)] / ones.sum()
        false = 1 - np.r_[0, np.cumsum(zeros)] / zeros.sum()
        edges = np.r_[0.0, (own[1:] + own[:-1]) / 2, 1.0]
        best = np.flatnonzero(missed + false <= (missed + false).min() + 1e-12)
        out[name] = float(np.clip(edges[best].mean(), 0.05, 0.95))
    return out


def score_toxicity(docs: DataFrame, labels: DataFrame, in_training: Column, key: str = "doc_id",
                   text: str = "text", language: str = "lang", label: str = "toxic") -> DataFrame:
    """Score every whole text; each row comes back as the struct ``doc``.

    The classifier is fitted on all labelled texts where ``in_training``
    holds, except a quarter that calibrates one threshold per language.
    ``score`` (0 to 1) only depends on the text; ``toxic`` compares it with
    the threshold of the row's language (0.5 where a language has too few
    labels, or none).  Null and empty texts get the score of a text without
    any signal.  With no labels of either class, scores stay near the prior.
    """
    aside = F.pmod(F.xxhash64(key), F.lit(4)) == 3
    texts = labelled_texts(docs.where(~aside), labels, key, text, label, in_training, share=SHARE)
    held = labelled_texts(docs.where(aside), labels, key, text, label, in_training, language)
    start = ConvolutionalClassifier.fresh([], np.zeros(0)).rows()
    model = ConvolutionalClassifier.of_rows(averaged_weights(
        texts, lambda parts, _: word_ids(parts), start, BUCKETS,
        lambda found, targets: train(found, targets).rows()))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: list[bytes], _: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-shared.value.logits(word_ids(texts)).astype(np.float64)))

    # Logits in hundredths keep the table of counts small, however many texts there are.
    logit = F.round(F.ln(F.col("score") / (1 - F.col("score"))), 2)
    held = (score_texts(held, "text", score)
            .groupBy("doc.also", "doc.label", logit.alias("logit")).count().toPandas())
    limits = language_thresholds(held["logit"].to_numpy(dtype=float), held["label"].to_numpy(dtype=float),
                                 held["also"].tolist(), counts=held["count"].to_numpy(dtype=float))
    limit = F.lit(0.5)
    for name, value in sorted(limits.items()):
        limit = F.when(F.col(f"doc.{language}") == name, value).otherwise(limit)
    return score_texts(docs, text, score).withColumn("toxic", F.col("score") >= limit)
