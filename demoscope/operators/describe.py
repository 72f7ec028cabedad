"""Dashboard summaries of a cleaned area-year panel.

Each function takes the panel as produced by
:func:`demoscope.operators.cleaning.dashboard_input` and returns a small
DataFrame.  Aggregates are partial on the map side, so a continent or a
year holding most rows never sits whole in one task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demoscope.functions.values import usable
from demoscope.operators.partial_sums import array_sums
from demoscope.operators.quantiles import exact_quantiles
from demoscope.sources.tables import MEASURES


def check_measure(name: str) -> str:
    if name not in MEASURES:
        raise ValueError(f"unknown measure {name!r}; expected one of {MEASURES}")
    return name


def in_years(df: DataFrame, start: int, end: int, time: str = "year") -> DataFrame:
    return df.where(F.col(time).between(start, end))


def at_latest_year(df: DataFrame, time: str = "year") -> DataFrame:
    """Rows at the latest year present: one year for every entity.

    The latest year is a one-row aggregate, broadcast to the scan.
    """
    latest = df.agg(F.max(time).alias(time))
    return df.join(F.broadcast(latest), on=time, how="left_semi")


def weighted_mean(value: Column, weight: Column) -> Column:
    """Weighted mean over rows where both are finite; null for zero weight."""
    v, w = usable(value), usable(weight)
    both = v.isNotNull() & w.isNotNull()
    return F.try_divide(F.sum(F.when(both, v * w)), F.sum(F.when(both, w)))


def map_snapshot(panel: DataFrame, start: int = 1960, end: int = 2023,
                 measure: str = "population") -> DataFrame:
    """Distinct (country, code, continent, year, value) at the range's last year."""
    check_measure(measure)
    snap = at_latest_year(in_years(panel, start, end))
    return (snap.select("country", "code", "continent", "year",
                        usable(measure).alias("value"))
            .where(F.col("value").isNotNull() & (F.length("code") == 3))
            .distinct())


def group_trend(panel: DataFrame, start: int = 1960, end: int = 2023,
                measure: str = "population", method: str | None = None,
                weight: str = "population") -> DataFrame:
    """Per (year, continent): sum of a count measure, or weighted mean of a rate."""
    check_measure(measure)
    method = method or ("sum" if measure == "population" else "weighted_mean")
    rows = in_years(panel, start, end)
    if method == "sum":
        v = usable(measure)
        aggs = [F.sum(v).alias("value"), F.count(v).alias("n_areas")]
    elif method == "weighted_mean":
        both = usable(measure).isNotNull() & usable(weight).isNotNull()
        aggs = [weighted_mean(F.col(measure), F.col(weight)).alias("value"),
                F.count(F.when(both, 1)).alias("n_areas")]
    else:
        raise ValueError(f"unknown method {method!r}")
    return rows.groupBy("year", "continent").agg(*aggs)


def group_density(panel: DataFrame, start: int = 1960, end: int = 2023,
                  measure: str = "life_expectancy", points: int = 100) -> DataFrame:
    """Gaussian kernel density of a measure per continent on an even grid.

    Bandwidth follows Silverman's rule.  Each task adds up the kernels of its
    values as one vector of grid points per continent, so no row is multiplied
    and only these vectors are shuffled.
    """
    check_measure(measure)
    rows = in_years(panel, start, end).select("continent", usable(measure).alias("v")) \
        .where(F.col("v").isNotNull())
    spread = rows.groupBy("continent").agg(
        F.stddev_samp("v").alias("s"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    quart = exact_quantiles(rows, ["continent"], "v", [0.25, 0.75])
    iqr = F.col("q1") - F.col("q0")
    s = F.col("s")
    scale = F.when(iqr == 0, s).otherwise(F.least(s, iqr / 1.34))
    stats = (spread.join(quart, "continent")
             .where((F.col("n") >= 2) & (F.col("hi") > F.col("lo")))
             .withColumn("bandwidth", 0.9 * scale * F.pow(F.col("n").cast("double"), -0.2))
             .select("continent", "n", "lo", "hi", "bandwidth"))

    def kernels(batch: pd.DataFrame) -> dict[str, np.ndarray]:
        out = {}
        for continent, own in batch.groupby("continent"):
            low, high, bandwidth = own[["lo", "hi", "bandwidth"]].iloc[0]
            grid = low + np.arange(points) * (high - low) / (points - 1)
            u = (grid - own["v"].to_numpy()[:, None]) / bandwidth
            out[continent] = np.exp(-0.5 * u * u).sum(axis=0) / math.sqrt(2 * math.pi)
        return out

    # ``stats`` has one row per continent.
    sums = array_sums(rows.join(F.broadcast(stats), "continent").select("continent", "v", "lo", "hi", "bandwidth"),
                      kernels)
    x = F.col("lo") + F.col("position") * (F.col("hi") - F.col("lo")) / float(points - 1)
    return (sums.withColumnRenamed("name", "continent").join(F.broadcast(stats), "continent")
            .select("continent", F.col("position").cast("int").alias("point"), x.alias("x"),
                    (F.col("total") / (F.col("n") * F.col("bandwidth"))).alias("density"), "bandwidth", "n"))


def pair_statistics(df: DataFrame, x: str | Column, y: str | Column,
                    same_column: bool = False, digits: int = 6) -> DataFrame:
    """One row: n, Pearson r, least-squares slope and intercept of y on x, valid.

    Pairs are rows where both values are finite.  Degenerate input (under
    two pairs, or a zero variance) gives zeros and ``valid = false``; the
    same column on both sides gives r = 1, slope = 1, intercept = 0.
    """
    xv = usable(x if isinstance(x, Column) else F.col(x))
    yv = usable(y if isinstance(y, Column) else F.col(y))
    both = xv.isNotNull() & yv.isNotNull()
    px, py = F.when(both, xv), F.when(both, yv)
    agg = df.agg(F.count(F.when(both, 1)).alias("n"),
                 F.regr_sxx(py, px).alias("sxx"), F.regr_syy(py, px).alias("syy"),
                 F.regr_sxy(py, px).alias("sxy"), F.avg(px).alias("mx"), F.avg(py).alias("my"))
    valid = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    valid = F.coalesce(valid, F.lit(False))
    slope = F.col("sxy") / F.col("sxx")
    r = F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))
    intercept = F.col("my") - slope * F.col("mx")
    if same_column:
        r, slope, intercept = F.lit(1.0), F.lit(1.0), F.lit(0.0)
    zero = F.lit(0.0)
    return agg.select(
        "n",
        F.when(valid, F.round(r, digits)).otherwise(zero).alias("r"),
        F.when(valid, F.round(slope, digits)).otherwise(zero).alias("slope"),
        F.when(valid, F.round(intercept, digits)).otherwise(zero).alias("intercept"),
        valid.alias("valid"))


def grouped_pair_statistics(df: DataFrame, keys: list[str], x: str, y: str,
                            digits: int = 6) -> DataFrame:
    """:func:`pair_statistics` per group of ``keys`` in one aggregation pass."""
    xv, yv = usable(x), usable(y)
    both = xv.isNotNull() & yv.isNotNull()
    px, py = F.when(both, xv), F.when(both, yv)
    agg = df.groupBy(*keys).agg(
        F.count(F.when(both, 1)).alias("n"), F.regr_sxx(py, px).alias("sxx"),
        F.regr_syy(py, px).alias("syy"), F.regr_sxy(py, px).alias("sxy"),
        F.avg(px).alias("mx"), F.avg(py).alias("my"))
    valid = F.coalesce((F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
                       F.lit(False))
    slope = F.col("sxy") / F.col("sxx")
    r = F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))
    intercept = F.col("my") - slope * F.col("mx")
    zero = F.lit(0.0)
    return agg.select(
        *keys, "n",
        F.when(valid, F.round(r, digits)).otherwise(zero).alias("r"),
        F.when(valid, F.round(slope, digits)).otherwise(zero).alias("slope"),
        F.when(valid, F.round(intercept, digits)).otherwise(zero).alias("intercept"),
        valid.alias("valid"))


def correlation_stats(panel: DataFrame, x: str = "gdp_per_capita",
                      y: str = "life_expectancy") -> DataFrame:
    check_measure(x)
    check_measure(y)
    return pair_statistics(panel, x, y, same_column=(x == y))


def entity_correlation(panel: DataFrame, start: int = 1960, end: int = 2023,
                       x: str = "gdp_per_capita", y: str = "life_expectancy") -> DataFrame:
    """Correlation and fitted line across per-area means, with the correlation's sign."""
    stats = pair_statistics(entity_means(panel, start, end, x, y), "mean_x", "mean_y",
                            same_column=(x == y))
    return stats.select("n", "r", "slope", "intercept",
                        F.when(F.col("r") >= 0, "positive").otherwise("negative").alias("sign"))


def entity_means(panel: DataFrame, start: int = 1960, end: int = 2023,
                 x: str = "life_expectancy", y: str = "gdp_per_capita") -> DataFrame:
    """Per area the means of two measures and of population over a range of years.

    Only rows count where both measures are usable; ``n_years`` is their number.
    """
    check_measure(x)
    check_measure(y)
    rows = in_years(panel, start, end).where(usable(x).isNotNull() & usable(y).isNotNull())
    return rows.groupBy("country", "continent").agg(
        F.avg(usable(x)).alias("mean_x"), F.avg(usable(y)).alias("mean_y"),
        (F.avg(usable("population")) / 1e6).alias("mean_population_millions"),
        F.count(F.lit(1)).alias("n_years"))


def trend_line(means: DataFrame, points: int = 100, least_r: float = 0.1) -> DataFrame:
    """``points`` points on the least-squares line through the area means.

    There are none when the correlation is at most ``least_r`` in size, or
    undefined because a mean does not vary.
    """
    x, y = F.col("mean_x"), F.col("mean_y")
    fit = means.agg(
        F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"), F.regr_sxy(y, x).alias("sxy"),
        F.avg(x).alias("mx"), F.avg(y).alias("my"), F.min(x).alias("lo"), F.max(x).alias("hi"))
    fit = fit.where((F.col("sxx") > 0) & (F.col("syy") > 0)).where(
        F.abs(F.col("sxy")) > least_r * F.sqrt(F.col("sxx") * F.col("syy")))
    at = F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / float(points - 1)
    return (fit.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
            .select(F.col("point").cast("int").alias("point"), at.alias("x"),
                    (F.col("my") + F.col("sxy") / F.col("sxx") * (at - F.col("mx"))).alias("y")))


def _yearly_totals(rows: DataFrame) -> DataFrame:
    """Per year: population total and life-expectancy weighted sums."""
    both = usable("population").isNotNull() & usable("life_expectancy").isNotNull()
    return rows.groupBy("year").agg(
        F.sum(usable("population")).alias("total"),
        F.sum(F.when(both, usable("life_expectancy") * usable("population"))).alias("le_num"),
        F.sum(F.when(both, usable("population"))).alias("le_den"))


def key_figures_range(panel: DataFrame, start: int = 1960, end: int = 2023) -> DataFrame:
    """At the range's last year: total population, weighted life expectancy
    and growth against the calendar year before."""
    yearly = _yearly_totals(in_years(panel, start, end))
    prev = yearly.select((F.col("year") + 1).alias("year"), F.col("total").alias("prev_total"))
    last = yearly.agg(F.max("year").alias("year"))
    return (yearly.join(F.broadcast(last), "year", "left_semi")
            .join(prev, "year", "left")
            .select("year", F.col("total").alias("total_population"),
                    F.try_divide(F.col("le_num"), F.col("le_den")).alias("life_expectancy"),
                    ((F.try_divide(F.col("total"), F.col("prev_total")) - 1.0) * 100.0)
                    .alias("growth_pct")))


def key_figures_latest(panel: DataFrame, years_back: int = 5) -> DataFrame:
    """At the latest year: total population, mean life expectancy, compound
    growth over ``years_back`` years, median output per person, mean birth rate."""
    latest = panel.agg(F.max("year").alias("year"))
    at_y = panel.join(F.broadcast(latest), "year", "left_semi")
    figures = at_y.groupBy("year").agg(
        F.sum(usable("population")).alias("total_population"),
        F.avg(usable("life_expectancy")).alias("life_expectancy"),
        F.avg(usable("birth_rate")).alias("birth_rate"))
    base = (panel.join(F.broadcast(latest.select((F.col("year") - years_back).alias("year"))),
                       "year", "left_semi")
            .groupBy("year").agg(F.sum(usable("population")).alias("base_total"))
            .select((F.col("year") + years_back).alias("year"), "base_total"))
    median = exact_quantiles(at_y, ["year"], "gdp_per_capita", [0.5], prefix="median")
    cur, old = F.col("total_population"), F.col("base_total")
    cagr = F.when((cur > 0) & (old > 0),
                  (F.pow(cur / old, F.lit(1.0 / years_back)) - 1.0) * 100.0)
    return (figures.join(base, "year", "left").join(median, "year", "left")
            .select("year", "total_population", "life_expectancy", cagr.alias("cagr_pct"),
                    F.col("median0").alias("median_gdp_per_capita"), "birth_rate"))


def top_entities(panel: DataFrame, measure: str = "population", year: int = 2022,
                 n: int = 10) -> DataFrame:
    """The ``n`` areas of each continent with the largest measure in one year.

    The rank filter lets Spark keep only the top ``n`` rows per continent in
    each task before the shuffle.
    """
    check_measure(measure)
    rows = panel.where(F.col("year") == year).select(
        "continent", "country", usable(measure).alias("value")).where(F.col("value").isNotNull())
    w = Window.partitionBy("continent").orderBy(F.col("value").desc(), F.col("country").asc())
    return (rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("continent", F.col("rank").cast("int").alias("rank"), "country", "value"))


def group_share(panel: DataFrame) -> DataFrame:
    """Each continent's share of the yearly population total."""
    totals = (panel.groupBy("year", "continent")
              .agg(F.sum(usable("population")).alias("total_population"))
              .where(F.col("total_population").isNotNull()))
    per_year = Window.partitionBy("year")
    return totals.withColumn(
        "share", F.try_divide(F.col("total_population"),
                              F.sum("total_population").over(per_year)))


def approx_group_median(panel: DataFrame, measure: str = "gdp_per_capita",
                        accuracy: int = 10_000) -> DataFrame:
    """Sketch-based median per (year, continent); rank error at most n / accuracy."""
    check_measure(measure)
    v = usable(measure)
    return (panel.groupBy("year", "continent")
            .agg(F.count(v).alias("n"), F.percentile_approx(v, 0.5, accuracy)
                 .alias("median_estimate"))
            .where(F.col("n") > 0))


def year_bounds(cleaned: DataFrame) -> DataFrame:
    """Year span, number of areas and number of distinct rows."""
    distinct_rows = cleaned.dropDuplicates(["country", "year"])
    return distinct_rows.agg(F.min("year").alias("min_year"), F.max("year").alias("max_year"),
                             F.count_distinct("country").alias("n_areas"),
                             F.count(F.lit(1)).alias("n_rows"))
