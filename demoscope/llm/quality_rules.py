"""Weak supervision for text quality: rules vote or abstain, a label model weighs them.

Instead of asking every text to pass every rule, each rule votes "good",
"bad" or abstains.  Expectation-maximisation over the votes of all texts
estimates how often each rule is right on good and on bad texts, and a text
is kept by its posterior probability of being good.

Everything that touches rows is built from SQL functions.  The label model
only needs the number of texts per combination of votes, at most
``3 ** len(RULES)`` numbers however large the corpus is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demoscope.llm.store import stored
from demoscope.llm.words import word_array

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

GOOD, BAD, ABSTAIN = 1, 0, 2

STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
         "n_upper", "n_marks"]


def _between(value: Column, good: tuple[float, float], fair: tuple[float, float]) -> Column:
    """Vote good inside ``good``, bad outside the wider range ``fair``, else abstain."""
    return (F.when(value.between(*good), GOOD)
            .when(value.between(*fair), ABSTAIN).otherwise(BAD))


def _per(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def rule_votes() -> dict[str, Column]:
    """The rules, as votes over the columns of :func:`text_stats`."""
    endless = float("inf")
    return {
        "length": _between(F.col("n_words").cast("double"), (50, endless), (20, endless)),
        "word_length": _between(_per("word_chars", "n_words"), (3, 10), (2, 14)),
        "symbols": _between(_per("n_symbols", "n_words"), (0, 0.03), (0, 0.1)),
        "repeated_lines": _between(_per("n_dup_lines", "n_lines"), (0, 0.1), (0, 0.3)),
        "repeated_words": _between(_per("n_repeat_words", "n_words"), (0, 0.1), (0, 0.2)),
        "capitals": _between(_per("n_upper", "word_chars"), (0, 0.2), (0, 0.4)),
        "marks": _between(_per("n_marks", "word_chars"), (0, 0.08), (0, 0.12)),
    }


def _joined(items: str, distance: int) -> Column:
    """Hashes of every item together with the one ``distance`` further on."""
    pairs = F.greatest(F.size(items) - distance, F.lit(0))
    return F.zip_with(F.slice(items, F.lit(1), pairs), F.slice(items, F.lit(1 + distance), pairs),
                      lambda left, right: F.xxhash64(left, right))


def text_stats(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each row as the struct ``doc`` with counts taken over its whole text.

    A null text counts as empty, and all its counts are 0.  ``n_repeat_words``
    counts words covered by windows of eight words that occur twice or more
    in the same text, the first occurrence included.  ``n_dup_lines`` counts
    lines holding a word that equal an earlier line.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.select(
        "doc", "text", word_array(F.col("text")).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))

    def left_of(pattern: str) -> Column:
        return F.length(F.regexp_replace("text", pattern, "")).cast("long")

    rows = rows.select(
        "doc", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        left_of(r"[^#*$%&|<>]+").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        left_of(r"[^\p{Lu}]+").alias("n_upper"),
        left_of(r"[\p{L}\p{M}\p{N}\x20\x09-\x0D]+").alias("n_marks"),
        _joined("words", 1).alias("windows"))
    # Hashes of 2, then 4, then 8 words in a row.
    rows = rows.withColumn("windows", _joined("windows", 2))
    rows = rows.withColumn("windows", _joined("windows", 4))
    # Only texts that repeat a window pay for sorting their windows.
    rows = rows.withColumn("windows", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    last = F.size("windows") - 1
    twice = F.filter("windows", lambda w, k: (
        ((k > 0) & (F.col("windows")[F.greatest(k - 1, F.lit(0))]["h"] == w["h"]))
        | ((k < last) & (F.col("windows")[F.least(k + 1, last)]["h"] == w["h"]))))
    rows = rows.withColumn("windows", F.array_sort(F.transform(twice, lambda w: w["i"])))
    covered = F.aggregate(
        F.transform("windows", lambda i, k: F.when(k == 0, WINDOW).otherwise(
            F.least(F.lit(WINDOW), i - F.col("windows")[F.greatest(k - 1, F.lit(0))]))),
        F.lit(0), lambda total, step: total + step)
    return (rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .select("doc", *STATS))


def fit_label_model(counts: dict[tuple[int, ...], int], rounds: int = 100,
                    smoothing: float = 1.0) -> tuple[float, list[list[list[float]]]]:
    """Estimate rule accuracies from the number of texts per vote combination.

    Returns the share of good texts and, per rule, the probabilities of its
    three votes on bad and on good texts.  The start assumes that a good text is
    rarely voted bad, which fixes which class is "good".
    """
    rules = len(next(iter(counts), ()))
    prior = 0.8
    start = [[0.3, 0.4, 0.3], [0.01, 0.85, 0.14]]
    tables = [start] * rules
    total = sum(counts.values())
    for _ in range(rounds if total else 0):
        good = smoothing * 4
        sums = [[[smoothing * p for p in side] for side in start] for _ in tables]
        for votes, n in counts.items():
            p = posterior(votes, prior, tables)
            good += n * p
            for rule, vote in enumerate(votes):
                sums[rule][0][vote] += n * (1 - p)
                sums[rule][1][vote] += n * p
        before, prior = prior, good / (total + 5 * smoothing)
        tables = [[[v / sum(side) for v in side] for side in table] for table in sums]
        if abs(prior - before) < 1e-9:
            break
    return prior, tables


def posterior(votes: tuple[int, ...], prior: float, tables: list[list[list[float]]]) -> float:
    """Probability that a text with these votes is good."""
    odds = math.log(prior) - math.log(1 - prior)
    for vote, (bad, good) in zip(votes, tables, strict=True):
        odds += math.log(good[vote]) - math.log(bad[vote])
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))


def judge_quality(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """Judge every row of ``docs``; returns it as the struct ``doc`` with its verdict.

    ``quality`` is the posterior probability of a good text.  ``base_failed``
    marks texts under 20 words or with over 30% repeated words; these are
    never kept.  Repeated rows are judged alike, each on its own; an empty
    table gives an empty result.
    """
    votes = rule_votes()
    judged = stored(text_stats(docs, text).select(
        "doc", *STATS, *[vote.alias(f"vote_{name}") for name, vote in votes.items()]),
        "quality-votes")
    names = [f"vote_{name}" for name in votes]
    counts = {tuple(row[:-1]): row[-1] for row in judged.groupBy(*names).count().collect()}
    prior, tables = fit_label_model(counts)
    odds = F.lit(math.log(prior) - math.log(1 - prior))
    for name, (bad, good) in zip(names, tables, strict=False):
        gains = [math.log(g) - math.log(b) for g, b in zip(good, bad, strict=True)]
        odds = odds + F.when(F.col(name) == BAD, gains[BAD]).when(
            F.col(name) == GOOD, gains[GOOD]).otherwise(gains[ABSTAIN])
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return (judged.withColumn("quality", 1 / (1 + F.exp(-odds)))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold)))
