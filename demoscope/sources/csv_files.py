"""CSV sources and sinks for indicator files as statistics portals publish them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demoscope.functions.values import normalize_year_header
from demoscope.sources.tables import YEARS
from demoscope.sources.versions import replace_table


def read_portal_export(spark: SparkSession, path: str, name: str = "Country Name",
                       series: str = "Series Name", encoding: str = "ISO-8859-1") -> DataFrame:
    """A portal's wide CSV export with the columns of the table ``indicator_export``.

    Year columns have headers such as ``1960 [YR1960]``; years that the file
    lacks are null, other columns are left out.  Every value stays text as written.
    """
    raw = (spark.read.option("header", "true").option("escape", '"')
           .option("encoding", encoding).option("mode", "FAILFAST").csv(path))
    found = {normalize_year_header(c): F.col(f"`{c}`") for c in raw.columns}
    return raw.select(
        F.col(f"`{name}`").alias("country_name"), F.col(f"`{series}`").alias("series_name"),
        *[found.get(str(y), F.lit(None)).cast("string").alias(f"yr{y}") for y in YEARS])


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as headed CSV, in place of any earlier rows of ``path``, and read it back as text."""
    return replace_table(df, path, "csv")
