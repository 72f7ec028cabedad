"""Aggregation of export indicators to continents by their catalog method."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demoscope.operators.entities import attach_group, keep_listed, standardize_names
from demoscope.operators.reshape import POPULATION_SERIES, unpivot_years

SUPPORTED_METHODS = ("sum", "weighted average")


def catalog_methods(catalog: DataFrame) -> DataFrame:
    """Indicator name and normalised method, for the methods we can apply."""
    method = F.lower(F.trim(F.col("aggregation")))
    return (catalog.select(F.col("indicator").alias("series_name"), method.alias("method"))
            .where(F.col("method").isin(*SUPPORTED_METHODS)))


def catalog_aggregate(export: DataFrame, catalog: DataFrame, aliases: DataFrame,
                      listed: DataFrame, groups: DataFrame,
                      weight_series: str = POPULATION_SERIES) -> DataFrame:
    """Per (indicator, continent, year): a sum, or a population-weighted mean.

    Names go through the alias table; only listed areas with a continent
    count.  Each (area, indicator, year) contributes its smallest usable
    value once; the weight is the area's population value that year.
    """
    # Rows that cannot count leave while a row still holds all its years.
    named = standardize_names(export, aliases, "country_name", "area").drop("country_name")
    grouped = attach_group(keep_listed(named, listed, "area"), groups, "area", "continent") \
        .where(F.col("continent").isNotNull())
    wide = (grouped.join(catalog_methods(catalog), "series_name", "left")
            .where(F.col("method").isNotNull() | (F.col("series_name") == weight_series)))
    ids = ["area", "continent", "series_name", "method"]
    cells = (unpivot_years(wide, ids).where(F.col("value").isNotNull())
             .groupBy(*ids, "year").agg(F.min("value").alias("value")))
    weights = cells.where(F.col("series_name") == weight_series).select(
        "area", "year", F.col("value").alias("weight"))
    scored = cells.where(F.col("method").isNotNull()).join(weights, ["area", "year"], "left")
    is_sum = F.col("method") == "sum"
    has_pair = F.col("weight").isNotNull()
    contributes = is_sum | has_pair
    agg = (scored.where(contributes)
           .groupBy(F.col("series_name").alias("indicator"), "continent", "year", "method")
           .agg(F.sum("value").alias("_sum"),
                F.sum(F.col("value") * F.col("weight")).alias("_wsum"),
                F.sum("weight").alias("_w"),
                F.count(F.lit(1)).alias("n_areas")))
    value = F.when(F.col("method") == "sum", F.col("_sum")).otherwise(
        F.try_divide(F.col("_wsum"), F.col("_w")))
    return agg.select("indicator", "continent", "year", "method", value.alias("value"),
                      "n_areas")
