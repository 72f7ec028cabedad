"""Growth, feature and gap-filling jobs over the gap-filled area panel.

Each job reads ``area_panel`` with repeated area-years counted once.  The
reference SQL beside a job states its result for DuckDB over the same
tables; the tests run both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demoscope.forecast.evaluate import score_predictions
from demoscope.functions.values import usable
from demoscope.operators import cleaning, describe, features, growth, impute
from demoscope.sources.tables import MEASURES, area_panel


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.unique_area_years(area_panel(spark, data_dir))


def total_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.total_by_year(_panel(spark, data_dir))


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.yoy_growth(_panel(spark, data_dir))


def cagr_by_year(spark: SparkSession, data_dir: str, years_back: int = 5) -> DataFrame:
    return growth.cagr_by_year(_panel(spark, data_dir), years_back)


def area_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.area_yoy_growth(_panel(spark, data_dir))


def log_growth(spark: SparkSession, data_dir: str, years_back: int = 1) -> DataFrame:
    return growth.log_growth(_panel(spark, data_dir), years_back)


def growth_leaders(spark: SparkSession, data_dir: str, end: int = 2022, years_back: int = 5,
                   k: int = 5) -> DataFrame:
    return growth.growth_leaders(_panel(spark, data_dir), end, years_back, k)


def natural_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.natural_increase(_panel(spark, data_dir))


def clamp_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.clamp_indicators(_panel(spark, data_dir))


def code_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.code_from_name_check(area_panel(spark, data_dir))


def temporal_split(spark: SparkSession, data_dir: str, cutoff: int = 2016,
                   last: int = 2023) -> DataFrame:
    return features.temporal_split(_panel(spark, data_dir), cutoff, last)


def min_history(spark: SparkSession, data_dir: str, cutoff: int = 2016, k: int = 10) -> DataFrame:
    return features.min_history(_panel(spark, data_dir), cutoff, k)


def last_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.last_observation(_panel(spark, data_dir))


def future_frame_last(spark: SparkSession, data_dir: str, end: int = 2050) -> DataFrame:
    return features.future_frame_last(_panel(spark, data_dir), end)


def future_frame_mean(spark: SparkSession, data_dir: str, cutoff: int = 2000,
                      first: int = 2023, last: int = 2032) -> DataFrame:
    return features.future_frame_mean(_panel(spark, data_dir), cutoff, first, last)


def one_hot_encode(spark: SparkSession, data_dir: str, cutoff: int = 2016) -> DataFrame:
    return features.one_hot_encode(_panel(spark, data_dir), cutoff)


def standard_scale(spark: SparkSession, data_dir: str, cutoff: int = 2016) -> DataFrame:
    return features.standard_scale(_panel(spark, data_dir), cutoff)


def minmax_scale(spark: SparkSession, data_dir: str, cutoff: int = 2015) -> DataFrame:
    return features.minmax_scale(_panel(spark, data_dir), cutoff)


def series_windows(spark: SparkSession, data_dir: str, w: int = 5, cutoff: int = 2015) -> DataFrame:
    return features.series_windows(_panel(spark, data_dir), w, cutoff)


def panel_windows(spark: SparkSession, data_dir: str, w: int = 3, cutoff: int = 2016) -> DataFrame:
    return features.panel_windows(_panel(spark, data_dir), w, cutoff)


def seed_window(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return features.seed_window(_panel(spark, data_dir), k)


def validation_tail(spark: SparkSession, data_dir: str, cutoff: int = 2000,
                    fraction: float = 0.2) -> DataFrame:
    return features.validation_tail(_panel(spark, data_dir), cutoff, fraction)


def impute_simple(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute.impute_simple(_panel(spark, data_dir))


def impute_iterative(spark: SparkSession, data_dir: str, rounds: int = 3) -> DataFrame:
    return impute.impute_iterative(_panel(spark, data_dir), rounds=rounds)


# Measures correlated against population growth.
GROWTH_DRIVERS = ["population", "net_income", "birth_rate", "death_rate", "exports_pct",
                  "gdp_per_capita", "life_expectancy"]


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation and line of growth against each other measure, in one pass."""
    panel = cleaning.dashboard_input(area_panel(spark, data_dir))
    long = panel.select(
        usable("growth_pct").alias("g"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("indicator"), F.col(m).alias("x"))
                            for m in GROWTH_DRIVERS])).alias("m")).select("m.*", "g")
    return describe.grouped_pair_statistics(long, ["indicator"], "x", "g")


def naive_backtest(panel: DataFrame, cutoff: int = 2016, last: int = 2023) -> DataFrame:
    """Each test year predicted by the area's population in its latest training year."""
    rows = panel.select("country", "year", usable("population").alias("p")) \
        .where(F.col("p").isNotNull())
    base = (rows.where(F.col("year") < cutoff).groupBy("country")
            .agg(F.max_by("p", "year").alias("prediction")))
    test = rows.where(F.col("year").between(cutoff, last))
    return test.join(base, "country").select("country", "year", F.col("p").alias("actual"),
                                             "prediction")


def naive_backtest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_predictions(naive_backtest(_panel(spark, data_dir)), "last_value")


def naive_backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test year: sums of predictions and actuals, and areas scored."""
    pred = naive_backtest(_panel(spark, data_dir))
    return pred.groupBy("year").agg(F.sum("prediction").alias("predicted_total"),
                                    F.sum("actual").alias("actual_total"),
                                    F.count(F.lit(1)).alias("n_areas"))


def growth_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Births, deaths and implied net migration behind each continent's yearly population change."""
    return growth.growth_components(_panel(spark, data_dir))


_P = "WITH p AS (SELECT DISTINCT * FROM area_panel)"


def _fin(c: str) -> str:
    return f"CASE WHEN isfinite({c}) THEN {c} END"


TOTAL_BY_YEAR_SQL = _P + """
SELECT year, sum(population) AS total_population, sum(population) / 1e9 AS total_billions,
       count(DISTINCT country) AS n_areas
FROM p WHERE isfinite(population) GROUP BY year
"""

_TOTALS = _P + """,
t AS (SELECT year, sum(population) AS total FROM p WHERE isfinite(population) GROUP BY year)"""

YOY_GROWTH_SQL = _TOTALS + """
SELECT c.year, c.total AS total_population,
       CASE WHEN b.total <> 0 THEN (c.total / b.total - 1) * 100 END AS growth_pct
FROM t c LEFT JOIN t b ON b.year = c.year - 1
"""

CAGR_BY_YEAR_SQL = _TOTALS + """
SELECT c.year, c.total AS total_population,
       CASE WHEN c.total > 0 AND b.total > 0
            THEN (pow(c.total / b.total, 1.0 / 5) - 1) * 100 END AS cagr_pct
FROM t c LEFT JOIN t b ON b.year = c.year - 5
"""

_USABLE = _P + """,
u AS (SELECT country, year, population FROM p WHERE isfinite(population))"""

AREA_YOY_GROWTH_SQL = _USABLE + """
SELECT c.country, c.year, c.population,
       CASE WHEN b.population <> 0 THEN (c.population / b.population - 1) * 100 END AS growth_pct
FROM u c LEFT JOIN u b ON b.country = c.country AND b.year = c.year - 1
"""

LOG_GROWTH_SQL = _USABLE + """
SELECT c.country, c.year,
       CASE WHEN c.population > 0 AND b.population > 0
            THEN ln(c.population / b.population) / 1 * 100 END AS log_growth_pct
FROM u c LEFT JOIN u b ON b.country = c.country AND b.year = c.year - 1
"""

GROWTH_LEADERS_SQL = _P + """,
e AS (SELECT country, continent, population AS pe FROM p
      WHERE year = 2022 AND continent IS NOT NULL AND isfinite(population) AND population > 0),
s AS (SELECT country, population AS ps FROM p
      WHERE year = 2017 AND continent IS NOT NULL AND isfinite(population) AND population > 0),
g AS (SELECT e.continent, e.country, (pow(pe / ps, 1.0 / 5) - 1) * 100 AS cagr_pct
      FROM e JOIN s USING (country)),
r AS (SELECT *, row_number() OVER (PARTITION BY continent ORDER BY cagr_pct DESC, country)
        AS rank FROM g)
SELECT continent, CAST(rank AS INTEGER) AS rank, country, cagr_pct FROM r WHERE rank <= 5
"""

NATURAL_INCREASE_SQL = _P + """
SELECT country, year,
       CASE WHEN isfinite(birth_rate) AND isfinite(death_rate)
            THEN (birth_rate - death_rate) / 10 END AS natural_increase_pct
FROM p
"""


def _clamp(c: str, lo: float, hi: float) -> str:
    return (f"CASE WHEN {c} IS NULL OR isnan({c}) THEN NULL "
            f"ELSE greatest({lo}, least({hi}, {c})) END AS {c}")


CLAMP_INDICATORS_SQL = _P + f"""
SELECT country, year, {_clamp('life_expectancy', 30.0, 85.0)},
       {_clamp('birth_rate', 5.0, 50.0)}, {_clamp('death_rate', 3.0, 20.0)}
FROM p
"""

CODE_FROM_NAME_SQL = """
SELECT country, upper(substr(country, 1, 3)) AS derived_code, min(code) AS code,
       coalesce(upper(substr(country, 1, 3)) = min(code), false) AS matches
FROM area_panel GROUP BY country
"""

TEMPORAL_SPLIT_SQL = _P + """
SELECT DISTINCT country, year,
       CASE WHEN year < 2016 THEN 'train' WHEN year <= 2023 THEN 'test' ELSE 'none' END AS split
FROM p
"""

MIN_HISTORY_SQL = _P + """
SELECT country, count(*) FILTER (WHERE year < 2016 AND isfinite(population)) AS n_train
FROM p GROUP BY country HAVING n_train >= 10
"""

LAST_OBSERVATION_SQL = _P + """
SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY country ORDER BY year DESC) = 1
"""

FUTURE_FRAME_LAST_SQL = _P + """,
l AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY country ORDER BY year DESC) = 1)
SELECT l.country, l.code, l.continent, CAST(r.range AS INTEGER) AS year, l.population,
       l.net_income, l.birth_rate, l.death_rate, l.exports_pct, l.gdp_per_capita,
       l.life_expectancy, l.growth_pct
FROM l JOIN range(0, 2051) r ON r.range > l.year
"""

_INDICATORS = features.INDICATORS

FUTURE_FRAME_MEAN_SQL = _P + ",\nm AS (SELECT " + ", ".join(
    f"avg({_fin(c)}) AS {c}" for c in _INDICATORS) + """ FROM p WHERE year >= 2000)
SELECT CAST(r.range AS INTEGER) AS year, m.* FROM range(2023, 2033) r, m
"""

ONE_HOT_ENCODE_SQL = _P + """,
vc AS (SELECT country, row_number() OVER (ORDER BY country) - 1 AS pos
       FROM (SELECT DISTINCT country FROM p WHERE year < 2016)),
vk AS (SELECT continent, row_number() OVER (ORDER BY continent) - 1 AS pos
       FROM (SELECT DISTINCT continent FROM p WHERE year < 2016 AND continent IS NOT NULL))
SELECT p.country, p.year,
       CAST(CASE WHEN vc.pos > 0 THEN vc.pos END AS INTEGER) AS country_slot,
       CAST(CASE WHEN vk.pos > 0 THEN vk.pos END AS INTEGER) AS continent_slot,
       CAST((SELECT greatest(count(*) - 1, 0) FROM vc) AS INTEGER) AS n_country_slots,
       CAST((SELECT greatest(count(*) - 1, 0) FROM vk) AS INTEGER) AS n_continent_slots
FROM p LEFT JOIN vc ON p.country = vc.country LEFT JOIN vk ON p.continent = vk.continent
"""

_FEATURES = features.MODEL_FEATURES


def _d(c: str) -> str:
    return f"CAST({c} AS DOUBLE)"


STANDARD_SCALE_SQL = _P + ",\ns AS (SELECT " + ", ".join(
    f"coalesce(avg({_fin(_d(c))}), 0) AS {c}_m, "
    f"CASE WHEN coalesce(stddev_pop({_fin(_d(c))}), 0) = 0 THEN 1 "
    f"ELSE stddev_pop({_fin(_d(c))}) END AS {c}_s" for c in _FEATURES
) + " FROM p WHERE year < 2016)\nSELECT country, year, " + ", ".join(
    f"({_fin(_d(c))} - {c}_m) / {c}_s AS {c}_z" for c in _FEATURES) + " FROM p, s\n"

MINMAX_SCALE_SQL = _P + """,
q AS (SELECT country, year, CASE WHEN isfinite(population) THEN population END AS population
      FROM p),
b AS (SELECT country, min(population) FILTER (WHERE year < 2015) AS lo,
             max(population) FILTER (WHERE year < 2015) AS hi FROM q GROUP BY country)
SELECT q.country, q.year, q.population, b.lo, b.hi,
       CASE WHEN q.population IS NULL OR b.lo IS NULL THEN NULL
            WHEN b.hi = b.lo THEN 0.0
            ELSE (q.population - b.lo) / (b.hi - b.lo) END AS scaled
FROM q JOIN b USING (country)
"""

SERIES_WINDOWS_SQL = _USABLE + """,
w AS (SELECT country, year, population,
             row_number() OVER (PARTITION BY country ORDER BY year) AS pos,
             list(population) OVER (PARTITION BY country ORDER BY year
                                    ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS inputs
      FROM u)
SELECT country, year AS target_year, inputs, population AS target,
       CASE WHEN year < 2015 THEN 'train' ELSE 'test' END AS split
FROM w WHERE pos > 5
"""

PANEL_WINDOWS_SQL = _P + """,
c AS (SELECT country, year, population,
             [CAST(year AS DOUBLE), net_income, birth_rate, death_rate, exports_pct,
              gdp_per_capita, life_expectancy, growth_pct] AS f
      FROM p WHERE isfinite(population) AND """ + " AND ".join(
    f"isfinite({c})" for c in _INDICATORS) + """),
w AS (SELECT country, year, population, f,
             row_number() OVER (PARTITION BY country ORDER BY year) AS pos,
             list(f) OVER (PARTITION BY country ORDER BY year
                           ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS inputs
      FROM c)
SELECT country, year AS target_year, inputs, population AS target,
       CASE WHEN year < 2016 THEN 'train' ELSE 'test' END AS split
FROM w WHERE pos > 3
"""

SEED_WINDOW_SQL = _USABLE + """,
k AS (SELECT * FROM u
      QUALIFY row_number() OVER (PARTITION BY country ORDER BY year DESC) <= 5)
SELECT country, list(year ORDER BY year) AS years, list(population ORDER BY year) AS values
FROM k GROUP BY country
"""

VALIDATION_TAIL_SQL = _P + """,
t AS (SELECT country, year,
             row_number() OVER (PARTITION BY country ORDER BY year) AS rn,
             count(*) OVER (PARTITION BY country) AS n
      FROM p WHERE year < 2000)
SELECT country, year, CASE WHEN rn <= floor(0.8 * n) THEN 'fit' ELSE 'validation' END AS role
FROM t
"""


def _impute_sql() -> str:
    cols = []
    for m in MEASURES:
        w_b = "OVER (PARTITION BY country ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        w_a = "OVER (PARTITION BY country ORDER BY year ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)"
        cols.append(
            f"last_value({m} IGNORE NULLS) {w_b} AS {m}_pv, "
            f"last_value(CASE WHEN {m} IS NOT NULL THEN year END IGNORE NULLS) {w_b} AS {m}_py, "
            f"first_value({m} IGNORE NULLS) {w_a} AS {m}_nv, "
            f"first_value(CASE WHEN {m} IS NOT NULL THEN year END IGNORE NULLS) {w_a} AS {m}_ny")
    fills, counts = [], []
    for m in MEASURES:
        expr = (f"CASE WHEN f.{m} IS NOT NULL THEN f.{m} "
                f"WHEN {m}_pv IS NOT NULL AND {m}_nv IS NOT NULL THEN "
                f"{m}_pv + ({m}_nv - {m}_pv) * (f.year - {m}_py) / ({m}_ny - {m}_py) "
                f"ELSE coalesce({m}_pv, {m}_nv, {m}_cy) END")
        fills.append(f"{expr} AS {m}")
        counts.append(f"CASE WHEN f.{m} IS NULL AND ({expr}) IS NOT NULL THEN 1 ELSE 0 END")
    return (_P + ",\nb AS (SELECT country, code, continent, year, "
            + ", ".join(f"{_fin(m)} AS {m}" for m in MEASURES) + " FROM p),\n"
            + "cy AS (SELECT continent, year, " + ", ".join(f"avg({m}) AS {m}_cy" for m in MEASURES)
            + " FROM b WHERE continent IS NOT NULL GROUP BY continent, year),\n"
            + "f AS (SELECT b.*, " + ", ".join(cols) + " FROM b)\n"
            + "SELECT f.country, f.code, f.continent, f.year, " + ", ".join(fills)
            + ", CAST(" + " + ".join(counts) + " AS INTEGER) AS imputed_count\n"
            + "FROM f LEFT JOIN cy USING (continent, year)\n")


IMPUTE_SIMPLE_SQL = _impute_sql()

INDICATOR_CORRELATIONS_SQL = """
WITH base AS (
  SELECT DISTINCT * FROM area_panel
  WHERE country IS NOT NULL AND year IS NOT NULL AND continent IS NOT NULL
    AND population IS NOT NULL AND NOT isnan(population)
    AND life_expectancy IS NOT NULL AND NOT isnan(life_expectancy)
),
l AS (""" + "\n  UNION ALL ".join(
    f"SELECT '{m}' AS indicator, {m} AS x, growth_pct AS y FROM base "
    f"WHERE isfinite({m}) AND isfinite(growth_pct)" for m in GROWTH_DRIVERS) + """),
s AS (SELECT indicator, count(*) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy,
             regr_sxy(y, x) AS sxy, avg(x) AS mx, avg(y) AS my FROM l GROUP BY indicator),
t AS (SELECT *, coalesce(n >= 2 AND sxx > 0 AND syy > 0, false) AS ok FROM s)
SELECT indicator, n,
       CASE WHEN ok THEN round(sxy / sqrt(sxx * syy), 6) ELSE 0 END AS r,
       CASE WHEN ok THEN round(sxy / sxx, 6) ELSE 0 END AS slope,
       CASE WHEN ok THEN round(my - sxy / sxx * mx, 6) ELSE 0 END AS intercept,
       ok AS valid
FROM t
"""

NAIVE_BACKTEST_SCORES_SQL = _USABLE + """,
l AS (SELECT country, arg_max(population, year) AS pred FROM u WHERE year < 2016
      GROUP BY country),
t AS (SELECT u.population AS a, l.pred AS p FROM u JOIN l USING (country)
      WHERE u.year BETWEEN 2016 AND 2023),
s AS (SELECT count(*) AS n, avg((a - p) ^ 2) AS mse, sum((a - p) ^ 2) AS sse,
             sum((a - (SELECT avg(a) FROM t)) ^ 2) AS sst FROM t)
SELECT 'last_value' AS model, n AS n_test, mse, sqrt(mse) AS rmse,
       CASE WHEN sst <> 0 THEN 1 - sse / sst END AS r2
FROM s
"""

GROWTH_COMPONENTS_SQL = _P + """,
u AS (SELECT country, year, continent, """ + ", ".join(
    f"{_fin(c)} AS {c}" for c in ("population", "birth_rate", "death_rate")) + """ FROM p),
c AS (
  SELECT u.continent, u.year, u.population - b.population AS change,
         u.population * u.birth_rate / 1000 AS births, u.population * u.death_rate / 1000 AS deaths
  FROM u JOIN u AS b ON b.country = u.country AND b.year = u.year - 1
  WHERE u.continent IS NOT NULL AND u.population IS NOT NULL AND b.population IS NOT NULL
    AND u.birth_rate IS NOT NULL AND u.death_rate IS NOT NULL
)
SELECT continent, year, sum(change) AS population_change, sum(births) AS births, sum(deaths) AS deaths,
       sum(change - births + deaths) AS net_migration, count(*) AS n_areas
FROM c GROUP BY continent, year
"""
