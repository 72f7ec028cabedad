"""Dashboard jobs over the gap-filled area panel.

The reference SQL beside each job states its result for DuckDB over the
same tables, registered as views under their table names; the tests run
both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demoscope.operators import cleaning, describe
from demoscope.operators.display import figure_texts
from demoscope.sources.tables import area_panel


def _input(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dashboard_input(area_panel(spark, data_dir))


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned panel with population in millions; fails if unreadable."""
    return cleaning.clean_panel(area_panel(spark, data_dir))


def map_snapshot(spark: SparkSession, data_dir: str, start: int = 1960, end: int = 2023,
                 measure: str = "population") -> DataFrame:
    return describe.map_snapshot(_input(spark, data_dir), start, end, measure)


def group_trend(spark: SparkSession, data_dir: str, start: int = 1960, end: int = 2023,
                measure: str = "population", method: str | None = None) -> DataFrame:
    return describe.group_trend(_input(spark, data_dir), start, end, measure, method)


def group_density(spark: SparkSession, data_dir: str, start: int = 1960, end: int = 2023,
                  measure: str = "life_expectancy") -> DataFrame:
    return describe.group_density(_input(spark, data_dir), start, end, measure)


def entity_correlation(spark: SparkSession, data_dir: str, start: int = 1960,
                       end: int = 2023, x: str = "gdp_per_capita",
                       y: str = "life_expectancy") -> DataFrame:
    return describe.entity_correlation(_input(spark, data_dir), start, end, x, y)


def entity_means(spark: SparkSession, data_dir: str, start: int = 1960, end: int = 2023,
                 x: str = "life_expectancy", y: str = "gdp_per_capita") -> DataFrame:
    """The points of the correlation chart: one row per area."""
    return describe.entity_means(_input(spark, data_dir), start, end, x, y)


def trend_line(spark: SparkSession, data_dir: str, start: int = 1960, end: int = 2023,
               x: str = "life_expectancy", y: str = "gdp_per_capita") -> DataFrame:
    """The fitted line of the correlation chart."""
    return describe.trend_line(entity_means(spark, data_dir, start, end, x, y))


def key_figures_range(spark: SparkSession, data_dir: str, start: int = 1960,
                      end: int = 2023) -> DataFrame:
    return describe.key_figures_range(_input(spark, data_dir), start, end)


def key_figures_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.key_figures_latest(_input(spark, data_dir))


def format_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline figures of both views as the dashboard shows them, with units."""
    panel = _input(spark, data_dir)
    return figure_texts(describe.key_figures_latest(panel), describe.key_figures_range(panel))


def correlation_stats(spark: SparkSession, data_dir: str, x: str = "gdp_per_capita",
                      y: str = "life_expectancy") -> DataFrame:
    return describe.correlation_stats(_input(spark, data_dir), x, y)


def top_entities(spark: SparkSession, data_dir: str, measure: str = "population",
                 year: int = 2022, n: int = 10) -> DataFrame:
    return describe.top_entities(_input(spark, data_dir), measure, year, n)


def group_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.group_share(_input(spark, data_dir))


def approx_group_median(spark: SparkSession, data_dir: str,
                        measure: str = "gdp_per_capita") -> DataFrame:
    return describe.approx_group_median(_input(spark, data_dir), measure)


def year_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.year_bounds(cleaning.clean_panel(area_panel(spark, data_dir)))


# Rows with continent, population and life expectancy present, copies once.
DASHBOARD_INPUT_SQL = """
WITH base AS (
  SELECT DISTINCT * FROM area_panel
  WHERE country IS NOT NULL AND year IS NOT NULL AND continent IS NOT NULL
    AND population IS NOT NULL AND NOT isnan(population)
    AND life_expectancy IS NOT NULL AND NOT isnan(life_expectancy)
)"""

CLEAN_PANEL_SQL = """
SELECT *, population / 1000000.0 AS population_millions FROM area_panel
WHERE country IS NOT NULL AND year IS NOT NULL AND continent IS NOT NULL
  AND population IS NOT NULL AND NOT isnan(population)
  AND life_expectancy IS NOT NULL AND NOT isnan(life_expectancy)
"""

MAP_SNAPSHOT_SQL = DASHBOARD_INPUT_SQL + """,
r AS (SELECT * FROM base WHERE year BETWEEN 1960 AND 2023),
y AS (SELECT max(year) AS y FROM r)
SELECT DISTINCT country, code, continent, year, population AS value
FROM r JOIN y ON r.year = y.y
WHERE isfinite(population) AND length(code) = 3
"""

GROUP_TREND_SQL = DASHBOARD_INPUT_SQL + """
SELECT year, continent,
       sum(CASE WHEN isfinite(population) THEN population END) AS value,
       count(CASE WHEN isfinite(population) THEN 1 END) AS n_areas
FROM base WHERE year BETWEEN 1960 AND 2023
GROUP BY year, continent
"""

GROUP_DENSITY_SQL = DASHBOARD_INPUT_SQL + """,
v AS (SELECT continent, life_expectancy AS v FROM base
      WHERE year BETWEEN 1960 AND 2023 AND isfinite(life_expectancy)),
s AS (
  SELECT continent, count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi,
         quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr
  FROM v GROUP BY continent
),
b AS (
  SELECT *, 0.9 * (CASE WHEN iqr = 0 THEN sd ELSE least(sd, iqr / 1.34) END)
            * pow(n, -0.2) AS bandwidth
  FROM s WHERE n >= 2 AND hi > lo
),
g AS (SELECT b.*, p.point, lo + p.point * (hi - lo) / 99.0 AS x
      FROM b CROSS JOIN (SELECT range::INTEGER AS point FROM range(100)) p)
SELECT g.continent, g.point, g.x,
       sum(exp(-0.5 * ((g.x - v.v) / g.bandwidth) ^ 2) / sqrt(2 * pi()))
         / (g.n * g.bandwidth) AS density,
       g.bandwidth, g.n
FROM g JOIN v ON g.continent = v.continent
GROUP BY g.continent, g.point, g.x, g.bandwidth, g.n
"""

_PAIR_SELECT = """
SELECT n,
       CASE WHEN ok THEN round(sxy / sqrt(sxx * syy), 6) ELSE 0 END AS r,
       CASE WHEN ok THEN round(sxy / sxx, 6) ELSE 0 END AS slope,
       CASE WHEN ok THEN round(my - sxy / sxx * mx, 6) ELSE 0 END AS intercept"""

ENTITY_CORRELATION_SQL = DASHBOARD_INPUT_SQL + """,
m AS (
  SELECT country, continent, avg(gdp_per_capita) AS x, avg(life_expectancy) AS y
  FROM base WHERE year BETWEEN 1960 AND 2023
    AND isfinite(gdp_per_capita) AND isfinite(life_expectancy)
  GROUP BY country, continent
),
s AS (
  SELECT count(*) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy,
         regr_sxy(y, x) AS sxy, avg(x) AS mx, avg(y) AS my FROM m
),
t AS (SELECT *, coalesce(n >= 2 AND sxx > 0 AND syy > 0, false) AS ok FROM s),
u AS (""" + _PAIR_SELECT + """ FROM t)
SELECT n, r, slope, intercept, CASE WHEN r >= 0 THEN 'positive' ELSE 'negative' END AS sign
FROM u
"""

CORRELATION_STATS_SQL = DASHBOARD_INPUT_SQL + """,
p AS (SELECT gdp_per_capita AS x, life_expectancy AS y FROM base
      WHERE isfinite(gdp_per_capita) AND isfinite(life_expectancy)),
s AS (
  SELECT count(*) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy,
         regr_sxy(y, x) AS sxy, avg(x) AS mx, avg(y) AS my FROM p
),
t AS (SELECT *, coalesce(n >= 2 AND sxx > 0 AND syy > 0, false) AS ok FROM s)
""" + _PAIR_SELECT + """, ok AS valid FROM t
"""

KEY_FIGURES_RANGE_SQL = DASHBOARD_INPUT_SQL + """,
r AS (SELECT * FROM base WHERE year BETWEEN 1960 AND 2023),
t AS (
  SELECT year,
         sum(CASE WHEN isfinite(population) THEN population END) AS total,
         sum(CASE WHEN isfinite(population) AND isfinite(life_expectancy)
                  THEN population * life_expectancy END) AS num,
         sum(CASE WHEN isfinite(population) AND isfinite(life_expectancy)
                  THEN population END) AS den
  FROM r GROUP BY year
)
SELECT c.year, c.total AS total_population,
       CASE WHEN c.den <> 0 THEN c.num / c.den END AS life_expectancy,
       CASE WHEN p.total <> 0 THEN (c.total / p.total - 1) * 100 END AS growth_pct
FROM t c LEFT JOIN t p ON p.year = c.year - 1
WHERE c.year = (SELECT max(year) FROM t)
"""

KEY_FIGURES_LATEST_SQL = DASHBOARD_INPUT_SQL + """,
y AS (SELECT max(year) AS y FROM base),
c AS (
  SELECT year,
         sum(CASE WHEN isfinite(population) THEN population END) AS total_population,
         avg(CASE WHEN isfinite(life_expectancy) THEN life_expectancy END) AS life_expectancy,
         quantile_cont(CASE WHEN isfinite(gdp_per_capita) THEN gdp_per_capita END, 0.5)
           AS median_gdp_per_capita,
         avg(CASE WHEN isfinite(birth_rate) THEN birth_rate END) AS birth_rate
  FROM base WHERE year = (SELECT y FROM y) GROUP BY year
),
b AS (
  SELECT sum(CASE WHEN isfinite(population) THEN population END) AS base_total
  FROM base WHERE year = (SELECT y FROM y) - 5 HAVING count(*) > 0
)
SELECT c.year, c.total_population, c.life_expectancy,
       CASE WHEN c.total_population > 0 AND b.base_total > 0
            THEN (pow(c.total_population / b.base_total, 1.0 / 5) - 1) * 100 END AS cagr_pct,
       c.median_gdp_per_capita, c.birth_rate
FROM c LEFT JOIN b ON true
"""

TOP_ENTITIES_SQL = DASHBOARD_INPUT_SQL + """,
v AS (SELECT continent, country, population AS value FROM base
      WHERE year = 2022 AND isfinite(population)),
k AS (SELECT *, row_number() OVER (PARTITION BY continent
                                   ORDER BY value DESC, country ASC) AS rank FROM v)
SELECT continent, CAST(rank AS INTEGER) AS rank, country, value FROM k WHERE rank <= 10
"""

GROUP_SHARE_SQL = DASHBOARD_INPUT_SQL + """,
t AS (
  SELECT year, continent, sum(CASE WHEN isfinite(population) THEN population END) AS total
  FROM base GROUP BY year, continent
)
SELECT year, continent, total AS total_population,
       CASE WHEN sum(total) OVER (PARTITION BY year) <> 0
            THEN total / sum(total) OVER (PARTITION BY year) END AS share
FROM t WHERE total IS NOT NULL
"""

YEAR_BOUNDS_SQL = """
WITH c AS (
  SELECT DISTINCT * FROM area_panel
  WHERE country IS NOT NULL AND year IS NOT NULL AND continent IS NOT NULL
    AND population IS NOT NULL AND NOT isnan(population)
    AND life_expectancy IS NOT NULL AND NOT isnan(life_expectancy)
)
SELECT min(year) AS min_year, max(year) AS max_year,
       count(DISTINCT country) AS n_areas, count(*) AS n_rows FROM c
"""

FORMAT_FIGURES_SQL = """
WITH latest AS (""" + KEY_FIGURES_LATEST_SQL + """),
ranged AS (""" + KEY_FIGURES_RANGE_SQL + """)
SELECT 'latest' AS view, 'population' AS figure,
       CASE WHEN total_population >= 1e9 THEN format('{:.2f} Mrd', total_population / 1e9)
            ELSE format('{:.1f} M', total_population / 1e6) END AS text FROM latest
UNION ALL SELECT 'latest', 'life_expectancy', format('{:.1f} ans', life_expectancy) FROM latest
UNION ALL SELECT 'latest', 'growth_rate', format('{:.2f}%', cagr_pct) FROM latest
UNION ALL SELECT 'latest', 'median_gdp', format('${:.0f}', median_gdp_per_capita) FROM latest
UNION ALL SELECT 'latest', 'fertility', format('{:.1f}‰', birth_rate) FROM latest
UNION ALL SELECT 'range', 'population', format('{:.3f} Mrd', total_population / 1e9) FROM ranged
UNION ALL SELECT 'range', 'life_expectancy', format('{:.1f} ans', life_expectancy) FROM ranged
UNION ALL SELECT 'range', 'growth_rate', format('{:.1f}%', growth_pct) FROM ranged
"""
