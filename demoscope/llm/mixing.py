"""Mixing sources to target weights by capped water-filling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demoscope.llm.running import sum_before
from demoscope.llm.store import stored
from demoscope.operators.ranking import sorted_positions


def fill_targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Share ``total`` among ``sources`` by ``weight``, none above ``max_epochs`` times its size.

    Sources over their limit are clamped to it and what they cannot take is
    shared again by weight among the others, until nobody is over.  Each
    round reads one row of sums; every round but the last clamps at least
    one source.  If all limits together are below ``total``, all are clamped.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        over = F.col("weight") * F.lit(level) > limit
        sums = sources.agg(
            F.coalesce(F.sum(F.when(over, limit)), F.lit(0.0)).alias("taken"),
            F.coalesce(F.sum(F.when(~over, F.col("weight"))), F.lit(0.0)).alias("weight"),
            F.count(F.when(over, 1)).alias("clamped")).first()
        if sums["clamped"] == clamped or not sums["weight"]:
            break
        clamped = sums["clamped"]
        level = max(level, (total - sums["taken"]) / sums["weight"])
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), limit))


def mix_sources(docs: DataFrame, size: Column, source: str = "source", key: str = "doc_id",
                weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                max_epochs: float = 2.0, seed: int = 42) -> DataFrame:
    """Choose how much of every document a weighted mix of sources takes.

    Sources in code-point order (null last) get ``weights`` in turn and
    together fill ``share`` times all sizes, as :func:`fill_targets` says.
    A source whose target is 1.3 times its size is taken once whole, and
    0.3 more by repeating documents in seeded random order until the target
    is met.  The document that crosses the target is repeated in part, so
    every source meets its target to within one unit.

    Returns ``key``, ``size``, ``source_size``, ``target`` and ``taken``.  The same rows
    and seed give the same result.  Repeated rows are separate documents; a
    document of size 0, and every document of a source without any size,
    has ``taken`` 0.
    """
    spark = docs.sparkSession
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), size), 1)
    sized = stored(docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                               size.cast("long").alias("size"), order.alias("order")), "mix-sizes")
    totals = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-sources")
    ranks = sorted_positions(totals, "source", "rank")
    turn = F.coalesce(F.col("rank"), F.lit(ranks.count())) % len(weights)
    cases = F.array(*[F.lit(float(w)) for w in weights])
    sources = stored(totals.join(ranks, "source", "left").select(
        F.coalesce("rank", F.lit(-1)).alias("source_no"), "source", "source_size",
        cases[turn.cast("int")].alias("weight")), "mix-weights")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = stored(fill_targets(sources, share * total, max_epochs), "mix-targets")
    placed = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop("source")
    placed = sum_before(placed, "source_no", "order", [F.col("key"), F.col("size")], "size", "before")
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    part = F.round(F.col("target") - whole * F.col("source_size")).cast("long")
    again = F.least(F.greatest(part - F.col("before"), F.lit(0)), F.col("size"))
    return placed.select(F.col("key").alias(key), "size", "source_size", "target",
                         (whole * F.col("size") + again).cast("long").alias("taken"))
