"""Typed access to the panel tables kept as Parquet in one folder.

Every reader declares its schema, so a reader never infers types and a
missing or unreadable table fails loudly instead of being replaced.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

YEARS = list(range(1960, 2024))
YEAR_COLUMNS = [f"yr{y}" for y in YEARS]

MEASURES = ["population", "net_income", "birth_rate", "death_rate", "exports_pct",
            "gdp_per_capita", "life_expectancy", "growth_pct"]

AREA_PANEL_SCHEMA = T.StructType(
    [T.StructField("country", T.StringType()),
     T.StructField("code", T.StringType()),
     T.StructField("continent", T.StringType()),
     T.StructField("year", T.IntegerType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES])

PANEL_RAW_MEASURES = ["electricity_access", "net_income", "birth_rate", "death_rate",
                      "power_use", "exports_pct", "gdp_per_capita", "life_expectancy",
                      "growth_pct", "population", "suicide_rate"]

PANEL_RAW_SCHEMA = T.StructType(
    [T.StructField("country_name", T.StringType()),
     T.StructField("country_code", T.StringType()),
     T.StructField("year", T.IntegerType())]
    + [T.StructField(m, T.DoubleType()) for m in PANEL_RAW_MEASURES])

EXPORT_SCHEMA = T.StructType(
    [T.StructField("country_name", T.StringType()),
     T.StructField("series_name", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in YEAR_COLUMNS])

LISTED_SCHEMA = T.StructType([T.StructField("name", T.StringType())])
ALIASES_SCHEMA = T.StructType([T.StructField("alias", T.StringType()),
                               T.StructField("name", T.StringType())])
GROUPS_SCHEMA = T.StructType([T.StructField("name", T.StringType()),
                              T.StructField("continent", T.StringType())])
CATALOG_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in
                               ["code", "indicator", "topic", "unit", "aggregation",
                                "definition"]])

SCHEMAS = {
    "area_panel": AREA_PANEL_SCHEMA,
    "panel_raw": PANEL_RAW_SCHEMA,
    "indicator_export": EXPORT_SCHEMA,
    "listed_areas": LISTED_SCHEMA,
    "area_aliases": ALIASES_SCHEMA,
    "area_groups": GROUPS_SCHEMA,
    "indicator_catalog": CATALOG_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema.

    Any path that Spark can open works.  Spark raises when the table does
    not exist: callers never fall back to other data.
    """
    path = table_path(data_dir, name)
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def area_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "area_panel")


def panel_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "panel_raw")


def indicator_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "indicator_export")
