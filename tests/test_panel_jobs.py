import os

import pytest

from demoscope.plans import panel as p
from tests.helpers import assert_matches, duck_query

CASES = [
    ("total_by_year", p.total_by_year, p.TOTAL_BY_YEAR_SQL, ["year"]),
    ("yoy_growth", p.yoy_growth, p.YOY_GROWTH_SQL, ["year"]),
    ("cagr_by_year", p.cagr_by_year, p.CAGR_BY_YEAR_SQL, ["year"]),
    ("area_yoy_growth", p.area_yoy_growth, p.AREA_YOY_GROWTH_SQL, ["country", "year"]),
    ("growth_components", p.growth_components, p.GROWTH_COMPONENTS_SQL, ["continent", "year"]),
    ("log_growth", p.log_growth, p.LOG_GROWTH_SQL, ["country", "year"]),
    ("growth_leaders", p.growth_leaders, p.GROWTH_LEADERS_SQL, ["continent", "rank"]),
    ("natural_increase", p.natural_increase, p.NATURAL_INCREASE_SQL, ["country", "year"]),
    ("clamp_indicators", p.clamp_indicators, p.CLAMP_INDICATORS_SQL, ["country", "year"]),
    ("code_from_name", p.code_from_name, p.CODE_FROM_NAME_SQL, ["country"]),
    ("temporal_split", p.temporal_split, p.TEMPORAL_SPLIT_SQL, ["country", "year"]),
    ("min_history", p.min_history, p.MIN_HISTORY_SQL, ["country"]),
    ("last_observation", p.last_observation, p.LAST_OBSERVATION_SQL, ["country"]),
    ("future_frame_last", p.future_frame_last, p.FUTURE_FRAME_LAST_SQL, ["country", "year"]),
    ("future_frame_mean", p.future_frame_mean, p.FUTURE_FRAME_MEAN_SQL, ["year"]),
    ("one_hot_encode", p.one_hot_encode, p.ONE_HOT_ENCODE_SQL, ["country", "year"]),
    ("standard_scale", p.standard_scale, p.STANDARD_SCALE_SQL, ["country", "year"]),
    ("minmax_scale", p.minmax_scale, p.MINMAX_SCALE_SQL, ["country", "year"]),
    ("series_windows", p.series_windows, p.SERIES_WINDOWS_SQL, ["country", "target_year"]),
    ("panel_windows", p.panel_windows, p.PANEL_WINDOWS_SQL, ["country", "target_year"]),
    ("seed_window", p.seed_window, p.SEED_WINDOW_SQL, ["country"]),
    ("validation_tail", p.validation_tail, p.VALIDATION_TAIL_SQL, ["country", "year"]),
    ("impute_simple", p.impute_simple, p.IMPUTE_SIMPLE_SQL, ["country", "year"]),
    ("indicator_correlations", p.indicator_correlations, p.INDICATOR_CORRELATIONS_SQL,
     ["indicator"]),
    ("naive_backtest_scores", p.naive_backtest_scores, p.NAIVE_BACKTEST_SCORES_SQL, None),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, name, job, sql, keys):
    data_dir = os.path.join(data_root, scale)
    assert_matches(job(spark, data_dir), duck_query(data_dir, sql), keys)
