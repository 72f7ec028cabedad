"""Model jobs checked against brute-force NumPy solutions and their stated laws."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from demoscope.operators.cleaning import unique_area_years
from demoscope.plans import models
from demoscope.plans import panel as panel_jobs
from demoscope.sources.tables import area_panel

FEATURES = ["year", "net_income", "birth_rate", "death_rate", "exports_pct", "gdp_per_capita",
            "life_expectancy", "growth_pct"]


def _panel(data_dir):
    pdf = pd.read_parquet(os.path.join(data_dir, "area_panel.parquet")).drop_duplicates()
    return pdf.reset_index(drop=True)


def _finite(s):
    v = pd.to_numeric(s, errors="coerce").astype(float)
    return v.where(np.isfinite(v))


def _ridge_by_hand(pdf, alpha=1.0, left_out=None):
    rows = pdf[pdf["continent"].notna()].copy()
    for c in FEATURES + ["population"]:
        rows[c] = _finite(rows[c])
    rows = rows.dropna(subset=FEATURES + ["population"])
    train = rows[rows["year"] < 2016]
    test = rows[(rows["year"] >= 2016) & (rows["year"] <= 2023)]
    if left_out:
        test = test.assign(**{left_out: train[left_out].mean()})

    def design(df):
        cols = [df[c].to_numpy(dtype=float) for c in FEATURES]
        for col in ("country", "continent"):
            levels = sorted(train[col].unique())[1:]
            cols += [(df[col] == lv).to_numpy(dtype=float) for lv in levels]
        return np.column_stack(cols)

    x_tr, x_te = design(train), design(test)
    mu, sd = x_tr.mean(axis=0), x_tr.std(axis=0)
    sd[sd == 0] = 1.0
    z_tr, z_te = (x_tr - mu) / sd, (x_te - mu) / sd
    y = train["population"].to_numpy(dtype=float)
    zc = z_tr - z_tr.mean(axis=0)
    w = np.linalg.solve(zc.T @ zc + alpha * np.eye(zc.shape[1]), zc.T @ (y - y.mean()))
    b = y.mean() - z_tr.mean(axis=0) @ w
    out = test[["country", "year", "population"]].copy()
    out["prediction"] = b + z_te @ w
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ridge_backtest_equals_dense_solution(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    got = models.ridge_backtest(spark, data_dir).toPandas()
    assert list(got.columns) == ["country", "year", "actual", "prediction"]
    want = _ridge_by_hand(_panel(data_dir)).rename(columns={"prediction": "expected"})
    both = got.merge(want, on=["country", "year"], how="outer", indicator=True)
    assert len(both) > 0 and (both["_merge"] == "both").all()
    assert np.allclose(both["actual"], both["population"])
    assert np.allclose(both["prediction"], both["expected"], rtol=1e-6)


def _grid_best_sse(x, y):
    """Least logistic error over a dense (k, x0) grid with L solved exactly."""
    best = np.inf
    ks = np.concatenate([-np.logspace(-4, 0.5, 120), np.logspace(-4, 0.5, 240)])
    x0s = np.linspace(-300, 400, 351)
    for k in ks:
        with np.errstate(over="ignore"):
            g = 1.0 / (1.0 + np.exp(-k * (x[None, :] - x0s[:, None])))
        gg = (g * g).sum(axis=1)
        L = (g * y[None, :]).sum(axis=1) / np.where(gg > 0, gg, 1.0)
        sse = ((y[None, :] - L[:, None] * g) ** 2).sum(axis=1)
        best = min(best, float(sse.min()))
    return best


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_area_logistic_fit_is_near_least_error(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    fits = models.area_logistic_fit(spark, data_dir).toPandas()
    assert list(fits.columns) == ["country", "origin", "n", "L", "k", "x0", "sse", "status"]
    pdf = _panel(data_dir)
    pdf["p"] = _finite(pdf["population"])
    series = pdf.dropna(subset=["p"])
    assert set(fits["country"]) == set(pdf["country"])
    checked = 0
    for row in fits.itertuples(index=False):
        s = series[series["country"] == row.country].sort_values("year")
        assert row.n == len(s)
        if row.n < 4:
            assert row.status == "too_short"
        if row.status != "ok":
            assert all(v is None or (isinstance(v, float) and math.isnan(v))
                       for v in (row.L, row.k, row.x0, row.sse))
            continue
        assert row.origin == int(s["year"].iloc[0])
        x = s["year"].to_numpy(dtype=float) - row.origin
        y = s["p"].to_numpy(dtype=float) / 1e6
        own = float(((y - row.L / (1 + np.exp(-row.k * (x - row.x0)))) ** 2).sum())
        assert math.isclose(own, row.sse, rel_tol=1e-6, abs_tol=1e-9)
        if checked < 12:
            assert row.sse <= 1.01 * _grid_best_sse(x, y) + 1e-9
            checked += 1
    assert checked > 0


def test_area_forecast_and_rollup_follow_the_fits(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    fits = models.area_logistic_fit(spark, data_dir).toPandas()
    fc = models.area_logistic_forecast(spark, data_dir).toPandas()
    assert list(fc.columns) == ["country", "year", "prediction"]
    ok = fits[fits["status"] == "ok"].set_index("country")
    assert set(fc["country"]) == set(ok.index)
    pdf = _panel(data_dir)
    pdf["p"] = _finite(pdf["population"])
    last = pdf.dropna(subset=["p"]).groupby("country")["year"].max()
    for country, part in fc.groupby("country"):
        f = ok.loc[country]
        years = sorted(part["year"])
        assert years == list(range(int(last[country]) + 1, 2101))
        want = 1e6 * f["L"] / (1 + np.exp(-f["k"] * (part["year"] - f["origin"] - f["x0"])))
        assert np.allclose(part["prediction"], want, rtol=1e-9)
    roll = models.continent_logistic_rollup(spark, data_dir).toPandas()
    assert list(roll.columns) == ["continent", "year", "total_prediction", "n_areas"]
    cont = pdf.dropna(subset=["continent"]).groupby("country")["continent"].first()
    joined = fc.join(cont, on="country", how="inner")
    want = joined.groupby(["continent", "year"]).agg(total=("prediction", "sum"),
                                                     n=("country", "count")).reset_index()
    both = roll.merge(want, on=["continent", "year"], how="outer", indicator=True)
    assert (both["_merge"] == "both").all()
    assert np.allclose(both["total_prediction"], both["total"], rtol=1e-9)
    assert (both["n_areas"] == both["n"]).all()


def test_world_logistic_forecast_shape(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    out = models.world_logistic_forecast(spark, data_dir).toPandas()
    assert list(out.columns) == ["year", "kind", "value"]
    pdf = _panel(data_dir)
    pdf["p"] = _finite(pdf["population"])
    totals = pdf.dropna(subset=["p"]).groupby("year")["p"].sum() / 1e9
    actual = out[out["kind"] == "actual"].set_index("year")["value"].sort_index()
    assert list(actual.index) == list(totals.index)
    assert np.allclose(actual.to_numpy(), totals.to_numpy(), rtol=1e-12)
    fit = models.world_logistic_fit(spark, data_dir).collect()[0]
    forecast = out[out["kind"] == "forecast"].sort_values("year")
    if fit["status"] == "ok":
        assert list(forecast["year"]) == list(range(2024, 2101))
        x = forecast["year"].to_numpy() - fit["origin"]
        want = fit["L"] / (1 + np.exp(-fit["k"] * (x - fit["x0"])))
        assert np.allclose(forecast["value"], want, rtol=1e-9)
        xs = totals.index.to_numpy(dtype=float) - fit["origin"]
        assert fit["sse"] <= 1.0001 * _grid_best_sse(xs, totals.to_numpy()) + 1e-12
    else:
        assert forecast.empty


def test_random_forest_laws(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    pred = models.random_forest_backtest(spark, data_dir).toPandas()
    assert list(pred.columns) == ["country", "year", "actual", "prediction"]
    want = _ridge_by_hand(_panel(data_dir))
    assert sorted(zip(pred["country"], pred["year"])) == sorted(zip(want["country"],
                                                                    want["year"]))
    pdf = _panel(data_dir)
    pdf = pdf[pdf["continent"].notna()].copy()
    for c in FEATURES + ["population"]:
        pdf[c] = _finite(pdf[c])
    train = pdf.dropna(subset=FEATURES + ["population"])
    train = train[train["year"] < 2016]["population"]
    assert pred["prediction"].between(train.min(), train.max()).all()
    sse = ((pred["actual"] - pred["prediction"]) ** 2).sum()
    sse_mean = ((pred["actual"] - train.mean()) ** 2).sum()
    assert sse < sse_mean


def test_mlp_training_history_laws(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    hist = models.mlp_training_history(spark, data_dir).toPandas()
    assert list(hist.columns) == ["epoch", "train_rmse", "val_rmse"]
    epochs = hist["epoch"].tolist()
    assert epochs == list(range(1, len(epochs) + 1))
    last = epochs[-1]
    best = int(hist.loc[hist["val_rmse"].idxmin(), "epoch"])
    assert last == 1000 or best == last - 20
    vals = hist[["train_rmse", "val_rmse"]].to_numpy()
    assert np.isfinite(vals).all() and (vals >= 0).all()


def test_arimax_backtest_rows_are_test_years(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    pred = models.arimax_backtest(spark, data_dir)
    assert pred.columns[:4] == ["country", "year", "actual", "prediction"]
    bad = pred.where((F.col("year") < 2016) | (F.col("year") > 2023)
                     | F.isnan("prediction") | F.col("prediction").isNull()).count()
    assert bad == 0
    assert pred.groupBy("country", "year").count().where("count > 1").count() == 0


def _beats_training_mean(pred, train_mean):
    sse = float(((pred["actual"] - pred["prediction"]) ** 2).sum())
    return sse < float(((pred["actual"] - train_mean) ** 2).sum())


def test_network_backtests_beat_the_training_mean(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    pdf = _panel(data_dir)
    for c in FEATURES + ["population"]:
        pdf[c] = _finite(pdf[c])
    rows = pdf.dropna(subset=FEATURES + ["population"])
    mlp = models.mlp_backtest(spark, data_dir).toPandas()
    assert list(mlp.columns) == ["country", "year", "actual", "prediction"]
    assert (mlp["year"] >= 2000).all() and np.isfinite(mlp["prediction"]).all()
    assert len(mlp) == int((rows["year"] >= 2000).sum())
    assert _beats_training_mean(mlp, rows[rows["year"] < 2000]["population"].mean())
    lstm = models.panel_lstm_backtest(spark, data_dir).toPandas()
    assert list(lstm.columns) == ["country", "target_year", "actual", "prediction"]
    assert (lstm["target_year"] >= 2016).all() and np.isfinite(lstm["prediction"]).all()
    windows = panel_jobs.panel_windows(spark, data_dir).where("split = 'train'")
    train_mean = windows.agg(F.avg("target")).collect()[0][0]
    assert _beats_training_mean(lstm, train_mean)


def test_network_forecast_laws(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    fc = models.panel_lstm_forecast(spark, data_dir).toPandas().sort_values("year")
    assert list(fc.columns) == ["year", "total_prediction", "n_areas"]
    years = fc["year"].tolist()
    assert years == list(range(years[0], 2051))
    assert (np.diff(fc["n_areas"].to_numpy()) >= 0).all()
    assert np.isfinite(fc["total_prediction"]).all()
    sc = models.mlp_scenario_forecast(spark, data_dir).toPandas()
    assert list(sc.columns) == ["year", "prediction"]
    assert sorted(sc["year"]) == list(range(2023, 2033))
    pdf = _panel(data_dir)
    for c in FEATURES + ["population"]:
        pdf[c] = _finite(pdf[c])
    train = pdf.dropna(subset=FEATURES + ["population"])
    train = train[train["year"] < 2000]["population"]
    assert np.isfinite(sc["prediction"]).all()
    assert sc["prediction"].between(train.min() / 10, train.max() * 10).all()


def test_world_series_forecast_laws(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    fc = models.world_series_lstm_forecast(spark, data_dir).toPandas().sort_values("year")
    assert list(fc.columns) == ["year", "prediction"]
    export = pd.read_parquet(os.path.join(data_dir, "indicator_export.parquet"))
    row = export[(export["country_name"] == "World")
                 & (export["series_name"].str.strip() == "Resident population, total")]
    values = {}
    for col in [c for c in export.columns if c.startswith("yr")]:
        for v in row[col]:
            num = pd.to_numeric(str(v).strip(), errors="coerce")
            if np.isfinite(num):
                values[int(col[2:])] = min(values.get(int(col[2:]), num), num)
    last_year = max(values)
    assert fc["year"].tolist() == list(range(last_year + 1, 2101))
    assert np.isfinite(fc["prediction"]).all()
    assert abs(fc["prediction"].iloc[0] / values[last_year] - 1) <= 0.10


def test_factors_without_test_years_are_empty(spark, data_root, tmp_path):
    early = area_panel(spark, os.path.join(data_root, "sf0.001")).where("year < 2016")
    early.write.parquet(str(tmp_path / "area_panel.parquet"))
    got = models.forecast_factors(spark, str(tmp_path))
    assert got.isEmpty() and got.columns[:2] == ["model", "indicator"]
