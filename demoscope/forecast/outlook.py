"""Population of every area in every year, from its first report to a far horizon.

Areas report late or skip years, so plain yearly sums dip where reports are
missing.  Here each area keeps one value a year: ``reported``, ``filled``
between two reports, or ``forecast`` after the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demoscope.forecast.logistic import curve_value, fit_curves
from demoscope.operators.entities import attach_group, standardize_names

KINDS = ("reported", "filled", "forecast")
_SCALE = 1e6  # curves are fitted in millions


def placed_reports(values: DataFrame, aliases: DataFrame, listed: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per reporting name and year, with its area, its continent and why it does not count.

    ``unplaced`` is ``not_listed``, ``no_continent`` or null.
    """
    smallest = values.groupBy("country_name", "year").agg(F.min("value").alias("value"))
    known = listed.select(F.col("name").alias("country"), F.lit(True).alias("listed")).distinct()
    named = standardize_names(smallest, aliases, "country_name", "country").join(known, "country", "left")
    reason = (F.when(F.col("listed").isNull(), "not_listed")
              .when(F.col("continent").isNull(), "no_continent"))
    return attach_group(named, groups, "country").select(
        "country_name", "country", "continent", "year", "value", reason.alias("unplaced"))


def unplaced_names(reports: DataFrame) -> DataFrame:
    """Names that report but do not count, the reason, and how many years they report."""
    return (reports.where(F.col("unplaced").isNotNull()).groupBy("country_name", "country", "unplaced")
            .agg(F.count(F.lit(1)).alias("n_years")))


def area_series(reports: DataFrame) -> DataFrame:
    """The smallest value per area and year over all names of the area."""
    return (reports.where(F.col("unplaced").isNull()).groupBy("country", "continent", "year")
            .agg(F.min("value").alias("value")))


def without_gaps(series: DataFrame) -> DataFrame:
    """Reported years, and the years between them on a straight line."""
    order = Window.partitionBy("country").orderBy("year")
    spans = series.withColumns({"next_year": F.lead("year").over(order), "next_value": F.lead("value").over(order)})
    years = F.explode(F.sequence("year", F.coalesce(F.col("next_year") - 1, F.col("year"))))
    share = (F.col("at") - F.col("year")) / (F.col("next_year") - F.col("year"))
    reported = F.col("at") == F.col("year")
    line = F.col("value") + (F.col("next_value") - F.col("value")) * share
    return spans.select("*", years.alias("at")).select(
        "country", "continent", F.col("at").alias("year"), F.when(reported, F.col("value")).otherwise(line).alias("value"),
        F.when(reported, "reported").otherwise("filled").alias("kind"))


def last_reports(series: DataFrame) -> DataFrame:
    """Each area's last report beside the logistic curve of its reports."""
    fits = fit_curves(series.withColumn("value", F.col("value") / _SCALE), "country", "year", "value")
    ends = series.groupBy("country", "continent").agg(F.max_by("value", "year").alias("value"),
                                                      F.max("year").alias("year"))
    return ends.join(fits.select("country", "origin", "L", "k", "x0", "status"), "country")


def continued(curves: DataFrame, last: int) -> DataFrame:
    """The years after each area's last report: its curve, or its last value where none was fitted."""
    years = F.explode(F.sequence(F.col("year") + 1, F.lit(last))).alias("at")
    value = F.when(F.col("status") == "ok", _SCALE * curve_value(F.col("at"))).otherwise(F.col("value"))
    return curves.where(F.col("year") < last).select("*", years).select(
        "country", "continent", F.col("at").alias("year"), value.alias("value"), F.lit("forecast").alias("kind"))


def by_continent(area_years: DataFrame) -> DataFrame:
    """Population per continent and year, and how many areas stand behind it by kind."""
    return area_years.groupBy("continent", "year").agg(
        F.sum("value").alias("population"),
        *[F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in KINDS])
