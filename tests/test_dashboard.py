import os

import pytest

from demoscope.operators.display import figure_texts
from demoscope.plans import dashboard as d
from tests.helpers import assert_matches, duck_query

CASES = [
    ("clean_panel", d.clean_panel, d.CLEAN_PANEL_SQL, None),
    ("map_snapshot", d.map_snapshot, d.MAP_SNAPSHOT_SQL, ["country", "code", "value"]),
    ("group_trend", d.group_trend, d.GROUP_TREND_SQL, ["year", "continent"]),
    ("group_density", d.group_density, d.GROUP_DENSITY_SQL, ["continent", "point"]),
    ("entity_correlation", d.entity_correlation, d.ENTITY_CORRELATION_SQL, None),
    ("key_figures_range", d.key_figures_range, d.KEY_FIGURES_RANGE_SQL, None),
    ("key_figures_latest", d.key_figures_latest, d.KEY_FIGURES_LATEST_SQL, None),
    ("format_figures", d.format_figures, d.FORMAT_FIGURES_SQL, ["view", "figure"]),
    ("correlation_stats", d.correlation_stats, d.CORRELATION_STATS_SQL, None),
    ("top_entities", d.top_entities, d.TOP_ENTITIES_SQL, ["continent", "rank"]),
    ("group_share", d.group_share, d.GROUP_SHARE_SQL, ["year", "continent"]),
    ("year_bounds", d.year_bounds, d.YEAR_BOUNDS_SQL, None),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, name, job, sql, keys):
    data_dir = os.path.join(data_root, scale)
    assert_matches(job(spark, data_dir), duck_query(data_dir, sql), keys)


def test_figures_switch_unit_at_a_billion(spark):
    rows = [(1e9, 2000), (999_940_000.0, 2001), (None, 2002)]
    latest = spark.createDataFrame(rows, "total_population double, year int").selectExpr(
        "*", "70.26D AS life_expectancy", "-0.127D AS cagr_pct", "1234.4D AS median_gdp_per_capita", "20.0D AS birth_rate")
    none = latest.limit(0).withColumn("growth_pct", latest["cagr_pct"])
    got = [(r["figure"], r["text"]) for r in figure_texts(latest, none).collect()]
    assert [text for figure, text in got if figure == "population"] == ["1.00 Mrd", "999.9 M", None]
    assert got[1:5] == [("life_expectancy", "70.3 ans"), ("growth_rate", "-0.13%"), ("median_gdp", "$1234"),
                        ("fertility", "20.0‰")]
