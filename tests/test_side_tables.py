"""Tables behind charts and scores, and jobs checked by stated laws."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from demoscope.operators.cleaning import dashboard_input
from demoscope.operators.describe import group_trend
from demoscope.operators.features import minmax_scale, minmax_unscale
from demoscope.operators.impute import impute_iterative
from demoscope.plans import dashboard, models, panel
from demoscope.sources.tables import area_panel, read_table
from demoscope.streaming.export_ingest import ingest


def test_trend_line_lies_on_the_fit_of_the_area_means(spark, data_root):
    folder = f"{data_root}/sf0.01"
    means = dashboard.entity_means(spark, folder).toPandas()
    slope, intercept = np.polyfit(means["mean_x"], means["mean_y"], 1)
    line = dashboard.trend_line(spark, folder).orderBy("point").toPandas()
    assert len(line) == 100
    assert line["x"].iloc[[0, -1]].tolist() == pytest.approx([means["mean_x"].min(), means["mean_x"].max()])
    assert line["y"].tolist() == pytest.approx((slope * line["x"] + intercept).tolist())
    stats = dashboard.entity_correlation(spark, folder, x="life_expectancy", y="gdp_per_capita").first()
    assert stats["r"] == pytest.approx(np.corrcoef(means["mean_x"], means["mean_y"])[0, 1], abs=1e-6)


def test_yearly_baseline_adds_up_to_its_scores(spark, data_root):
    folder = f"{data_root}/sf0.01"
    years = panel.naive_backtest_by_year(spark, folder).toPandas()
    scores = panel.naive_backtest_scores(spark, folder).first()
    assert years["n_areas"].sum() == scores["n_test"]
    assert years["year"].between(2016, 2023).all()


def test_tables_are_read_by_file_url_and_ingested_from_folders(spark, data_root, tmp_path):
    export = read_table(spark, f"file:{data_root}/sf0.001", "indicator_export")
    export.repartition(3).write.parquet(str(tmp_path / "in" / "indicator_export.parquet"))
    got = ingest(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "state"),
                 "indicator_export*.parquet")
    want = ingest(spark, f"{data_root}/sf0.001", str(tmp_path / "out2"), str(tmp_path / "state2"),
                  "indicator_export*.parquet")
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).isEmpty()


def test_iterative_filling_keeps_values_and_signs(spark, data_root):
    folder = f"{data_root}/sf0.01"
    filled = panel.impute_iterative(spark, folder)
    low = filled.agg(*[F.min(c).alias(c) for c in ("population", "gdp_per_capita", "net_income")]).first()
    assert all(value > 0 for value in low)
    assert filled.where(F.col("life_expectancy").isNull()).isEmpty()


def test_iterative_filling_finds_planted_values(spark):
    rng = np.random.default_rng(7)
    factor = rng.normal(size=(900, 2))
    names = ["population", "net_income", "birth_rate", "life_expectancy"]
    full = np.exp(factor @ rng.normal(size=(2, 4)) + 3)
    holes = rng.random(full.shape) < 0.1
    holes[holes.sum(axis=1) > 1] = False
    rows = [(f"area {i}", "x", None, 2000, *[None if gap else float(v) for v, gap in zip(*pair)])
            for i, pair in enumerate(zip(full, holes))]
    schema = "country string, code string, continent string, year int, " + ", ".join(f"{n} double" for n in names)
    got = impute_iterative(spark.createDataFrame(rows, schema), names, rounds=8).toPandas()
    got = got.set_index("country").loc[[r[0] for r in rows], names].to_numpy()
    assert holes.sum() > 100 and np.allclose(got[~holes], full[~holes])
    assert np.median(np.abs(got[holes] / full[holes] - 1)) < 0.02


def test_weighted_trend_of_a_rate(spark):
    rows = [("a", "Asia", 2000, 1.0, 50.0), ("b", "Asia", 2000, 3.0, 70.0), ("c", "Asia", 2000, None, 10.0),
            ("d", "Asia", 2000, 5.0, None), ("e", "Asia", 2001, 0.0, 60.0), ("f", "Europe", 2000, 2.0, 80.0)]
    panel_rows = spark.createDataFrame(
        rows, "country string, continent string, year int, population double, life_expectancy double")
    got = {(r["year"], r["continent"]): (r["value"], r["n_areas"])
           for r in group_trend(panel_rows, 1990, 2010, "life_expectancy").collect()}
    assert got == {(2000, "Asia"): (65.0, 2), (2001, "Asia"): (None, 1), (2000, "Europe"): (80.0, 1)}


def test_logistic_band_widens_and_holds_the_forecast(spark, data_root):
    folder = f"{data_root}/sf0.01"
    band = models.logistic_intervals(spark, folder).orderBy("year").toPandas()
    low, high = (next(c for c in band.columns if c.startswith(part)) for part in ("low", "upp"))
    assert band["year"].max() == 2100 and (band[low] <= band[high]).all()
    width = (band[high] - band[low]).to_numpy()
    assert width[-1] > width[0]


def plain_tree(x, y, asked, depth):
    """Values of an exact regression tree for the rows ``asked``."""
    best = None
    for feature in range(x.shape[1]) if depth else ():
        values = np.unique(x[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            below = x[:, feature] <= limit
            error = sum(((part - part.mean()) ** 2).sum() for part in (y[below], y[~below]))
            if best is None or error < best[0] - 1e-9:
                best = error, feature, limit
    if best is None or np.ptp(y) == 0:
        return np.full(len(asked), y.mean())
    _, feature, limit = best
    below, out = x[:, feature] <= limit, np.zeros(len(asked))
    for side, own in ((asked[:, feature] <= limit, below), (asked[:, feature] > limit, ~below)):
        out[side] = plain_tree(x[own], y[own], asked[side], depth - 1)
    return out


def test_continent_forecasts_follow_the_observed_years(spark, data_root):
    rows = models.group_trend_forecast(spark, f"{data_root}/sf0.001").toPandas()
    ends = rows.groupby(["continent", "kind"])["year"].agg(["min", "max"]).unstack()
    assert (ends["min"]["forecast"] > ends["max"]["actual"]).all()
    assert (ends["max"]["forecast"] == 2100).all()
    observed = dashboard.group_trend(spark, f"{data_root}/sf0.001").toPandas()
    assert (rows["kind"] == "actual").sum() == len(observed)


def test_unscaling_gives_back_the_population(spark, data_root):
    scaled = minmax_unscale(minmax_scale(area_panel(spark, f"{data_root}/sf0.001").distinct()))
    off = scaled.where((F.col("hi") > F.col("lo")) & (F.abs(F.col("restored") / F.col("population") - 1) > 1e-9))
    assert off.isEmpty()


def test_median_estimate_is_near_the_median(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = dashboard.approx_group_median(spark, folder).toPandas().set_index(["year", "continent"])
    cleaned = dashboard_input(area_panel(spark, folder)).toPandas()
    rows = cleaned[np.isfinite(cleaned["gdp_per_capita"].astype(float))]
    for key, values in rows.groupby(["year", "continent"])["gdp_per_capita"]:
        below = (values < got.loc[key, "median_estimate"]).sum()
        assert got.loc[key, "n"] == len(values) and abs(below - len(values) / 2) <= 1
