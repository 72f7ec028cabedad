"""Cleaning steps that turn a stored panel into the input of the queries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demoscope.functions.values import is_missing, usable


def drop_missing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns``.

    Infinite values are present values and stay.
    """
    cond = None
    for c in columns:
        ok = ~is_missing(c)
        cond = ok if cond is None else cond & ok
    return df if cond is None else df.where(cond)


def nonfinite_to_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NaN and infinities with null in ``columns``."""
    return df.withColumns({c: usable(c) for c in columns})


def unique_area_years(df: DataFrame, entity: str = "country", time: str = "year") -> DataFrame:
    """One row per (entity, time) of a panel whose key fixes the whole row.

    Copies collapse in the map-side partial aggregate before the shuffle, so
    a key repeated many times never lands whole in one task.
    """
    return df.dropDuplicates([entity, time])


def clean_panel(panel: DataFrame) -> DataFrame:
    """Rows with name, continent, year, population and life expectancy, plus
    population in millions.  Every column passes through; repeats stay."""
    kept = drop_missing(panel.where(F.col("country").isNotNull()
                                    & F.col("continent").isNotNull()
                                    & F.col("year").isNotNull()),
                        ["population", "life_expectancy"])
    return kept.withColumn("population_millions", F.col("population") / F.lit(1e6))


def dashboard_input(panel: DataFrame) -> DataFrame:
    """The cleaned panel with repeated area-years counted once."""
    return unique_area_years(clean_panel(panel))
