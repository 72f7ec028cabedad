"""Small tables for the training-data operators; all texts are made up for the tests."""

import numpy as np

SCHEMA = "doc_id long, text string, lang string, source string, score double, size string"
SPACES = " \t\n\x0b\f\r"


def text_of(rng, words, low=30, high=200):
    return " ".join(rng.choice(words, rng.integers(low, high)))


def vocabulary(rng, size=400):
    return ["".join(rng.choice(list("abcdefghilmnorstu"), rng.integers(2, 9))) for _ in range(size)]


def odd_documents():
    """Nulls, blanks, repeated rows, a very long text, and columns named like results."""
    rng = np.random.default_rng(3)
    words = vocabulary(rng)
    texts = [None, "", " \t\n ", "One", "one TWO", "Ünï côdé \u00a0 x", "a" * 50_000,
             text_of(rng, words, 20_000, 20_001), "line one here\nline one here\n\nend"]
    texts += [text_of(rng, words) for _ in range(30)]
    rows = [(i, t, ["en", "de", None][i % 3], ["b", "a", "é", None][i % 4], 0.5, "x")
            for i, t in enumerate(texts)]
    return [*rows, rows[9], rows[9], (None, texts[10], None, None, None, None)]
