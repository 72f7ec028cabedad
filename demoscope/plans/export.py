"""Jobs over the raw indicator export, the raw panel and the lookups.

Jobs whose contract includes writing tables write them under a fresh
folder of :func:`demoscope.session.work_dir` (or ``out_dir`` when given)
and return the main result read back from storage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demoscope.operators import catalog, entities, impute, quality, reconcile, reshape
from demoscope.session import work_dir
from demoscope.sources.csv_files import read_portal_export
from demoscope.sources.tables import YEARS, area_panel, indicator_export, panel_raw, read_table
from demoscope.sources.versions import replace_table


def _out(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or work_dir(spark, job)


def unpivot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.unpivot_export(indicator_export(spark, data_dir))


def export_to_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the model panel built from the export and return it."""
    target = os.path.join(_out(spark, "export_to_panel", out_dir), "panel")
    reshape.export_to_panel(indicator_export(spark, data_dir)).write.parquet(target)
    return spark.read.parquet(target)


def export_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the checked export rows; return the problem counts.

    One pass writes the table ``rows``, partitioned by ``status``: ``validated``
    or ``quarantine``, the latter with the reasons.
    """
    root = _out(spark, "export_validation", out_dir)
    flagged = quality.flag_export_rows(indicator_export(spark, data_dir),
                                       read_table(spark, data_dir, "indicator_catalog"))
    status = F.when(F.size("reasons") == 0, "validated").otherwise("quarantine")
    checked = flagged.withColumn("status", status)
    checked.write.partitionBy("status").parquet(os.path.join(root, "rows"))
    stored = spark.read.schema(checked.schema).parquet(os.path.join(root, "rows"))
    return quality.export_problem_counts(stored.where(F.col("status") == "quarantine"))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.series_coverage(indicator_export(spark, data_dir), YEARS)


def approx_series_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_series_reach(indicator_export(spark, data_dir))


def catalog_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = [read_table(spark, data_dir, name) for name in
              ("indicator_export", "indicator_catalog", "area_aliases", "listed_areas",
               "area_groups")]
    return catalog.catalog_aggregate(*tables)


def prepare_entities(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the area table, the World table and the coverage reports; return the areas.

    Tables written to ``out_dir`` before are replaced; ``current_table`` reads them.
    """
    root = _out(spark, "prepare_entities", out_dir)
    listed = read_table(spark, data_dir, "listed_areas")
    prepared = entities.prepare_entities(
        panel_raw(spark, data_dir), read_table(spark, data_dir, "area_aliases"), listed,
        read_table(spark, data_dir, "area_groups"))
    areas = replace_table(prepared.areas, os.path.join(root, "areas"))
    for name, table in (("world", prepared.world),
                        ("listed_without_rows", entities.missing_entities(listed, areas)),
                        ("unlisted_alias_targets", prepared.unlisted_targets),
                        ("kept_count", areas.agg(F.count_distinct("standard_name").alias("n_areas")))):
        replace_table(table, os.path.join(root, name))
    return areas


def build_model_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the gap-filled panel of listed areas as ``area_panel`` and return it.

    The folder written to can serve as the table folder of the dashboard and model jobs.
    """
    target = os.path.join(_out(spark, "build_model_panel", out_dir), "area_panel.parquet")
    prepared = entities.prepare_entities(
        panel_raw(spark, data_dir), *[read_table(spark, data_dir, name) for name in
                                      ("area_aliases", "listed_areas", "area_groups")])
    impute.model_panel(prepared.areas).write.parquet(target)
    return spark.read.parquet(target)


def world_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year the share of World's population that the listed areas add up to."""
    return entities.world_coverage(panel_raw(spark, data_dir),
                                   read_table(spark, data_dir, "area_aliases"),
                                   read_table(spark, data_dir, "listed_areas"))


def import_portal_csv(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Write a portal's CSV export as the table ``indicator_export`` in ``out_dir``."""
    target = os.path.join(out_dir, "indicator_export.parquet")
    read_portal_export(spark, path).write.parquet(target)
    return indicator_export(spark, out_dir)


def panel_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile the panel and write rows with non-finite measures to quarantine."""
    root = _out(spark, "panel_validation", out_dir)
    panel = area_panel(spark, data_dir)
    quality.nonfinite_rows(panel).write.parquet(os.path.join(root, "quarantine"))
    return quality.panel_validation(panel)


def raw_panel_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.raw_panel_conflicts(panel_raw(spark, data_dir))


def _parse(c: str) -> str:
    """A text cell parsed as a finite number, else NULL."""
    return (f"CASE WHEN regexp_matches({c}, "
            r"'^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') "
            f"AND isfinite(TRY_CAST(trim({c}) AS DOUBLE)) THEN TRY_CAST(trim({c}) AS DOUBLE) END")


_LONG = """
WITH cells AS (
  SELECT * FROM indicator_export UNPIVOT INCLUDE NULLS (raw FOR col IN (COLUMNS('^yr')))
),
long AS (
  SELECT country_name, series_name, CAST(substr(col, 3) AS INTEGER) AS year, raw,
         """ + _parse("raw") + """ AS value
  FROM cells
)"""

UNPIVOT_EXPORT_SQL = _LONG + """
SELECT country_name, series_name, year, raw, value FROM long
"""

EXPORT_TO_PANEL_SQL = _LONG + """,
v AS (SELECT * FROM long WHERE value IS NOT NULL AND country_name IS NOT NULL)
SELECT country_name, year, """ + ",\n       ".join(
    f"min(value) FILTER (WHERE series_name = '{name}') AS {col}"
    for col in ["population", "birth_rate", "death_rate", "life_expectancy", "gdp_per_capita",
                "net_income", "exports_pct", "growth_pct"]
    for name, c in reshape.MODEL_SERIES.items() if c == col) + """
FROM v WHERE series_name IN (""" + ", ".join(f"'{n}'" for n in reshape.MODEL_SERIES) + """)
GROUP BY country_name, year
"""

EXPORT_VALIDATION_SQL = """
WITH e AS (SELECT row_number() OVER () AS rid, * FROM indicator_export),
cells AS (SELECT * FROM e UNPIVOT INCLUDE NULLS (raw FOR col IN (COLUMNS('^yr')))),
c AS (
  SELECT rid,
         bool_or(NOT (raw IS NULL OR raw = '..' OR raw = '') AND (""" + _parse("raw") + """) IS NULL)
           AS bad,
         bool_and(raw IS NULL OR raw = '..' OR raw = '') AS all_missing
  FROM cells GROUP BY rid
),
k AS (SELECT country_name, series_name, count(*) AS n FROM e
      WHERE country_name IS NOT NULL AND series_name IS NOT NULL GROUP BY 1, 2),
cat AS (SELECT DISTINCT indicator FROM indicator_catalog),
f AS (
  SELECT e.country_name, e.series_name,
         list_filter([
           CASE WHEN e.country_name IS NULL OR e.series_name IS NULL THEN 'null_key' END,
           CASE WHEN e.series_name IS NOT NULL AND cat.indicator IS NULL
                THEN 'unknown_series' END,
           CASE WHEN c.bad THEN 'bad_value' END,
           CASE WHEN c.all_missing THEN 'all_missing' END,
           CASE WHEN k.n > 1 THEN 'repeated_key' END], lambda x: x IS NOT NULL) AS reasons
  FROM e JOIN c USING (rid)
  LEFT JOIN k ON e.country_name = k.country_name AND e.series_name = k.series_name
  LEFT JOIN cat ON e.series_name = cat.indicator
)
SELECT reason, country_name, series_name, count(*) AS n_rows
FROM (SELECT unnest(reasons) AS reason, country_name, series_name FROM f)
GROUP BY reason, country_name, series_name
"""

SERIES_COVERAGE_SQL = _LONG + """,
keyed AS (SELECT * FROM indicator_export
          WHERE country_name IS NOT NULL AND series_name IS NOT NULL),
rep AS (SELECT series_name, year, count(DISTINCT country_name) AS n FROM long
        WHERE value IS NOT NULL AND country_name IS NOT NULL AND series_name IS NOT NULL
        GROUP BY 1, 2),
car AS (SELECT series_name, count(DISTINCT country_name) AS n_carrying FROM keyed GROUP BY 1)
SELECT car.series_name, CAST(y.range AS INTEGER) AS year,
       CAST(coalesce(rep.n, 0) AS BIGINT) AS n_areas, car.n_carrying,
       coalesce(rep.n, 0) / car.n_carrying AS share
FROM car CROSS JOIN range(1960, 2024) y
LEFT JOIN rep ON rep.series_name = car.series_name AND rep.year = y.range
"""

# Exact distinct counts; the job's sketch must stay within 5 % of them.
SERIES_REACH_EXACT_SQL = _LONG + """
SELECT series_name,
       count(DISTINCT CASE WHEN value IS NOT NULL THEN country_name END) AS n_areas_estimate
FROM long WHERE country_name IS NOT NULL AND series_name IS NOT NULL GROUP BY series_name
"""

CATALOG_AGGREGATE_SQL = _LONG + """,
named AS (
  SELECT coalesce(a.name, l.country_name) AS area, l.series_name, l.year, l.value
  FROM long l LEFT JOIN area_aliases a ON l.country_name = a.alias
  WHERE l.value IS NOT NULL AND l.country_name IS NOT NULL AND l.series_name IS NOT NULL
),
area_cells AS (
  SELECT n.area, g.continent, n.series_name, n.year, min(n.value) AS value
  FROM named n JOIN area_groups g ON g.name = n.area
  WHERE n.area IN (SELECT name FROM listed_areas)
  GROUP BY 1, 2, 3, 4
),
w AS (SELECT area, year, value AS weight FROM area_cells
      WHERE series_name = 'Resident population, total'),
m AS (SELECT indicator, lower(trim(aggregation)) AS method FROM indicator_catalog
      WHERE lower(trim(aggregation)) IN ('sum', 'weighted average')),
s AS (
  SELECT c.series_name AS indicator, c.continent, c.year, m.method, c.value, w.weight
  FROM area_cells c JOIN m ON m.indicator = c.series_name
  LEFT JOIN w ON w.area = c.area AND w.year = c.year
  WHERE m.method = 'sum' OR w.weight IS NOT NULL
)
SELECT indicator, continent, year, method,
       CASE WHEN method = 'sum' THEN sum(value)
            WHEN sum(weight) <> 0 THEN sum(value * weight) / sum(weight) END AS value,
       count(*) AS n_areas
FROM s GROUP BY indicator, continent, year, method
"""

PREPARE_ENTITIES_SQL = """
SELECT r.*, coalesce(a.name, r.country_name) AS standard_name, g.continent
FROM panel_raw r
LEFT JOIN area_aliases a ON r.country_name = a.alias
LEFT JOIN area_groups g ON g.name = coalesce(a.name, r.country_name)
WHERE coalesce(a.name, r.country_name) IN (SELECT name FROM listed_areas)
"""

WORLD_COVERAGE_SQL = """
WITH p AS (SELECT country_name, year, population FROM panel_raw WHERE isfinite(population)),
once AS (
  SELECT coalesce(a.name, country_name) AS area, year, min(population) AS population
  FROM p LEFT JOIN area_aliases a ON country_name = a.alias
  WHERE coalesce(a.name, country_name) IN (SELECT name FROM listed_areas)
  GROUP BY 1, 2
),
areas AS (SELECT year, sum(population) AS areas_population, count(*) AS n_areas
          FROM once GROUP BY year),
world AS (SELECT year, min(population) AS world_population
          FROM p WHERE country_name = 'World' GROUP BY year)
SELECT year, world_population, areas_population, coalesce(n_areas, 0) AS n_areas,
       areas_population / nullif(world_population, 0) AS share
FROM areas FULL JOIN world USING (year)
"""

_BOUNDS = {"life_expectancy": "(x < 30 OR x > 85)", "birth_rate": "(x < 5 OR x > 50)",
           "death_rate": "(x < 3 OR x > 20)", "population": "(x < 0)"}

PANEL_VALIDATION_SQL = """
WITH d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM area_panel)),
m AS (""" + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS x FROM area_panel" for c in
    ["population", "net_income", "birth_rate", "death_rate", "exports_pct", "gdp_per_capita",
     "life_expectancy", "growth_pct"]) + """)
SELECT column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE x IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(x)) AS n_nan,
       count(*) FILTER (WHERE isinf(x)) AS n_infinite,
       count(*) FILTER (WHERE isfinite(x) AND CASE column_name """ + " ".join(
    f"WHEN '{c}' THEN {b.replace('x', 'x')}" for c, b in _BOUNDS.items()) + """ ELSE false END)
         AS n_out_of_range,
       count(*) - (SELECT n FROM d) AS n_repeated_rows
FROM m GROUP BY column_name
"""

_COMPARED = sorted(["electricity_access", "net_income", "birth_rate", "death_rate", "power_use",
                    "exports_pct", "gdp_per_capita", "life_expectancy", "growth_pct",
                    "population", "suicide_rate", "country_code"])

RAW_PANEL_CONFLICTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM panel_raw),
k AS (SELECT country_name, year, count(*) AS n_rows FROM panel_raw GROUP BY 1, 2
      HAVING count(*) > 1),
s AS (
  SELECT country_name, year, count(*) AS n_distinct, """ + ",\n         ".join(
    f"(count(DISTINCT {c}) + CASE WHEN count(*) FILTER (WHERE {c} IS NULL) > 0 THEN 1 ELSE 0 END)"
    f" > 1 AS {c}__d" for c in _COMPARED) + """
  FROM d GROUP BY 1, 2
)
SELECT k.country_name, k.year, k.n_rows, s.n_distinct, s.n_distinct > 1 AS conflicting,
       list_filter([""" + ", ".join(
    f"CASE WHEN {c}__d THEN '{c}' END" for c in _COMPARED) + """], lambda x: x IS NOT NULL)
         AS differing_columns
FROM k JOIN s ON k.country_name = s.country_name AND k.year = s.year
"""


def reconcile_sources(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Where the export and the raw panel agree, differ, or only one has a value, per measure and year.

    The compared cells are written as the table ``cells``, partitioned by
    ``status``, so each disagreement can be looked up with both values.
    """
    path = os.path.join(_out(spark, "reconcile_sources", out_dir), "cells")
    cells = reconcile.compare_cells(
        indicator_export(spark, data_dir), panel_raw(spark, data_dir),
        read_table(spark, data_dir, "area_aliases"), read_table(spark, data_dir, "listed_areas"))
    cells.write.partitionBy("status").parquet(path)
    return reconcile.agreement(spark.read.schema(cells.schema).parquet(path))


RECONCILE_SOURCES_SQL = _LONG + """,
series AS (SELECT * FROM (VALUES """ + ", ".join(
    f"('{name}', '{column}')" for name, column in reshape.MODEL_SERIES.items()) + """) s(series_name, measure)),
e AS (SELECT country_name, year, measure, value AS e, CAST(NULL AS DOUBLE) AS p FROM long JOIN series USING (series_name)
      WHERE value IS NOT NULL),
r AS (""" + " UNION ALL ".join(
    f"SELECT country_name, year, '{m}' AS measure, CAST(NULL AS DOUBLE) AS e, {m} AS p FROM panel_raw WHERE isfinite({m})"
    for m in reshape.MODEL_SERIES.values()) + """),
c AS (
  SELECT coalesce(a.name, x.country_name) AS name, year, measure, min(e) AS e, min(p) AS p
  FROM (SELECT * FROM e UNION ALL SELECT * FROM r) x LEFT JOIN area_aliases a ON a.alias = x.country_name
  WHERE coalesce(a.name, x.country_name) IN (SELECT name FROM listed_areas)
  GROUP BY ALL
)
SELECT measure, year, count(*) FILTER (abs(e - p) <= 0.001 * abs(p)) AS n_equal,
       count(*) FILTER (abs(e - p) > 0.001 * abs(p)) AS n_different,
       count(*) FILTER (p IS NULL) AS n_only_export, count(*) FILTER (e IS NULL) AS n_only_panel
FROM c GROUP BY measure, year
"""


def export_stream_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         file_glob: str = "indicator_export*.parquet") -> DataFrame:
    """Stream the export files of ``data_dir`` into a long observation table."""
    from demoscope.streaming.export_ingest import ingest
    root = _out(spark, "export_stream_ingest", out_dir)
    return ingest(spark, data_dir, os.path.join(root, "observations"),
                  os.path.join(root, "checkpoint"), file_glob)


EXPORT_STREAM_INGEST_SQL = _LONG + """
SELECT country_name, series_name, year, min(value) AS value, count(*) AS n_sources
FROM long WHERE value IS NOT NULL AND country_name IS NOT NULL AND series_name IS NOT NULL
GROUP BY country_name, series_name, year
"""
