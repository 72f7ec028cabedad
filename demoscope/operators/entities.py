"""Entity standardisation: alias lookup, listed-area filter and continent groups.

Lookups are keyed tables supplied by the caller; every match is exact, so
case, blanks and accents matter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demoscope.functions.values import usable

def standardize_names(df: DataFrame, aliases: DataFrame, column: str,
                      out: str = "standard_name") -> DataFrame:
    """Add ``out``: the alias target when ``column`` is a known alias, else itself."""
    lookup = aliases.select(F.col("alias").alias(column), F.col("name").alias("_target"))
    return (df.join(lookup, column, "left")
            .withColumn(out, F.coalesce(F.col("_target"), F.col(column))).drop("_target"))


def keep_listed(df: DataFrame, listed: DataFrame, column: str = "standard_name") -> DataFrame:
    """Rows whose standard name is listed; aggregates and unlisted areas drop."""
    return df.join(listed.select(F.col("name").alias(column)).distinct(), column, "left_semi")


def attach_group(df: DataFrame, groups: DataFrame, column: str = "standard_name",
                 out: str = "continent") -> DataFrame:
    """Add the group (continent) of each standard name; unmatched gives null."""
    lookup = groups.select(F.col("name").alias(column), F.col("continent").alias(out))
    return df.join(lookup, column, "left")


def missing_entities(listed: DataFrame, kept: DataFrame,
                     column: str = "standard_name") -> DataFrame:
    """Listed names without any kept row."""
    names = kept.select(F.col(column).alias("name")).distinct()
    return listed.select("name").join(names, "name", "left_anti")


def unlisted_alias_targets(aliases: DataFrame, listed: DataFrame) -> DataFrame:
    """Alias targets that are not listed names."""
    return (aliases.select("name").distinct()
            .join(listed.select("name"), "name", "left_anti"))


@dataclass
class PreparedEntities:
    areas: DataFrame
    world: DataFrame
    n_kept: DataFrame
    missing: DataFrame
    unlisted_targets: DataFrame


def prepare_entities(panel: DataFrame, aliases: DataFrame, listed: DataFrame,
                     groups: DataFrame, name_column: str = "country_name",
                     world_name: str = "World") -> PreparedEntities:
    """Standardise names, keep listed areas, attach continents; split off World."""
    named = standardize_names(panel, aliases, name_column)
    kept = attach_group(keep_listed(named, listed), groups)
    kept = kept.select(*panel.columns, "standard_name", "continent")
    world = panel.where(F.col(name_column) == world_name)
    n_kept = kept.agg(F.count_distinct("standard_name").alias("n_areas"))
    return PreparedEntities(areas=kept, world=world, n_kept=n_kept,
                            missing=missing_entities(listed, kept),
                            unlisted_targets=unlisted_alias_targets(aliases, listed))


def world_coverage(panel: DataFrame, aliases: DataFrame, listed: DataFrame,
                   world_name: str = "World") -> DataFrame:
    """Per year the reported World population beside the sum over listed areas.

    Each area counts once a year with its smallest usable population.  A
    year appears when either side has a value.
    """
    rows = panel.select("country_name", "year", usable("population").alias("population")) \
        .where(F.col("population").isNotNull())
    areas = (keep_listed(standardize_names(rows, aliases, "country_name"), listed)
             .groupBy("standard_name", "year").agg(F.min("population").alias("population"))
             .groupBy("year").agg(F.sum("population").alias("areas_population"),
                                  F.count(F.lit(1)).alias("n_areas")))
    world = (rows.where(F.col("country_name") == world_name)
             .groupBy("year").agg(F.min("population").alias("world_population")))
    return areas.join(world, "year", "full").select(
        "year", "world_population", "areas_population",
        F.coalesce("n_areas", F.lit(0)).alias("n_areas"),
        F.try_divide("areas_population", "world_population").alias("share"))
