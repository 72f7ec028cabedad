"""Comparing two extracts of one source cell by cell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demoscope.functions.values import usable
from demoscope.operators.entities import keep_listed, standardize_names
from demoscope.operators.reshape import MODEL_SERIES, long_values

TOLERANCE = 0.001


def compare_cells(export: DataFrame, panel: DataFrame, aliases: DataFrame, listed: DataFrame) -> DataFrame:
    """Every (name, year, measure) with a value in either table, both values and a ``status``.

    Names go through the aliases and must be listed.  A table's value is its
    smallest usable one.  ``status`` is ``equal`` (within 0.1% of the panel's
    value), ``different``, ``only_export`` or ``only_panel``.
    """
    measures = list(MODEL_SERIES.values())
    measure = F.create_map(*[F.lit(x) for pair in MODEL_SERIES.items() for x in pair])[F.col("series_name")]
    exported = long_values(export, list(MODEL_SERIES)).select(
        "country_name", "year", measure.alias("measure"), F.col("value").alias("export_value"),
        F.lit(None).cast("double").alias("panel_value"))
    cells = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), usable(m).alias("panel_value")) for m in measures]))
    recorded = (panel.select("country_name", "year", cells).where(F.col("panel_value").isNotNull())
                .withColumn("export_value", F.lit(None).cast("double")))
    # Both tables in one grouping: a shuffle instead of two and a join.
    both = keep_listed(standardize_names(exported.unionByName(recorded), aliases, "country_name"), listed)
    found = both.groupBy(F.col("standard_name").alias("name"), "year", "measure").agg(
        F.min("export_value").alias("export_value"), F.min("panel_value").alias("panel_value"))
    given, kept = F.col("export_value"), F.col("panel_value")
    return found.withColumn("status", F.when(kept.isNull(), "only_export").when(given.isNull(), "only_panel")
                            .when(F.abs(given - kept) <= TOLERANCE * F.abs(kept), "equal").otherwise("different"))


def agreement(cells: DataFrame) -> DataFrame:
    """Cells of each status per measure and year."""
    counts = [F.count(F.when(F.col("status") == status, 1)).alias(f"n_{status}")
              for status in ("equal", "different", "only_export", "only_panel")]
    return cells.groupBy("measure", "year").agg(*counts)
