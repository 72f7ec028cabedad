"""Headline figures as text with units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shown(value: Column, decimals: int, unit: str = "", sign: str = "") -> Column:
    """``value`` with fixed decimals between ``sign`` and ``unit``; null stays null."""
    pattern = f"{sign}%.{decimals}f{unit.replace('%', '%%')}"
    return F.when(value.isNotNull(), F.format_string(pattern, value))


def shown_population(persons: Column) -> Column:
    """Millions, or billions from a thousand millions on."""
    return (F.when(persons >= 1e9, shown(persons / 1e9, 2, " Mrd"))
            .otherwise(shown(persons / 1e6, 1, " M")))


def figure_texts(latest: DataFrame, in_range: DataFrame) -> DataFrame:
    """One row per tile of both views: ``view``, ``figure`` and ``text``.

    ``latest`` and ``in_range`` hold the figures of each view in one row.
    """
    def tiles(figures: DataFrame, view: str, texts: dict[str, Column]) -> DataFrame:
        rows = F.inline(F.array(*[F.struct(F.lit(name).alias("figure"), text.alias("text"))
                                  for name, text in texts.items()]))
        return figures.select(F.lit(view).alias("view"), rows)

    life = shown(F.col("life_expectancy"), 1, " ans")
    return tiles(latest, "latest", {
        "population": shown_population(F.col("total_population")), "life_expectancy": life,
        "growth_rate": shown(F.col("cagr_pct"), 2, "%"),
        "median_gdp": shown(F.col("median_gdp_per_capita"), 0, sign="$"),
        "fertility": shown(F.col("birth_rate"), 1, "‰")}).unionByName(tiles(in_range, "range", {
            "population": shown(F.col("total_population") / 1e9, 3, " Mrd"), "life_expectancy": life,
            "growth_rate": shown(F.col("growth_pct"), 1, "%")}))
