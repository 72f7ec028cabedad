"""Past forecasts by horizon and the choice of a model per area, on a few areas."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from demoscope.plans import models
from demoscope.sources.tables import area_panel


@pytest.fixture(scope="module")
def few(spark, data_root, tmp_path_factory):
    """A folder with the panel of eight areas."""
    rows = area_panel(spark, f"{data_root}/sf0.001").distinct()
    names = [r[0] for r in rows.where("year = 2022 and continent is not null").select("country").distinct()
             .orderBy("country").limit(8).collect()]
    folder = str(tmp_path_factory.mktemp("few"))
    rows.where(F.col("country").isin(names)).write.parquet(f"{folder}/area_panel.parquet")
    return folder


def test_errors_by_horizon(spark, few):
    got = models.forecast_error_by_horizon(spark, few).toPandas().set_index(["model", "horizon"])
    panel = area_panel(spark, few).toPandas().drop_duplicates()
    panel = panel[np.isfinite(panel["population"].astype(float))]
    errors = {}
    for _, rows in panel.groupby("country"):
        known = rows.set_index("year")["population"].sort_index()
        for origin in range(1985, 2016, 5):
            past = known[known.index <= origin]
            if len(past) >= 10:
                for year, actual in known[(known.index > origin) & (known > 0)].items():
                    errors.setdefault(year - origin, []).append(abs(past.iloc[-1] / actual - 1) * 100)
    for horizon, values in errors.items():
        row = got.loc["last_value", horizon]
        assert (row["n"], row["n_scored"]) == (len(values), len(values))
        assert row["median_error_pct"] == pytest.approx(np.median(values))
        assert got.loc["logistic", horizon]["n"] == got.loc["arima", horizon]["n"] == len(values)
    assert got["n_scored"].le(got["n"]).all() and got.xs("arima")["n_scored"].sum() > 0
