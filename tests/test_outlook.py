"""The population outlook: every area has one value a year, whatever it reports."""

import os

import numpy as np
import pandas as pd
import pytest
from demoscope.plans import export, models


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_no_year_looks_thin(spark, data_root, tmp_path, scale):
    folder = os.path.join(data_root, scale)
    got = models.population_outlook(spark, folder, str(tmp_path)).toPandas()
    lookups = [pd.read_parquet(os.path.join(folder, f"{t}.parquet")) for t in ("area_aliases", "listed_areas", "area_groups")]
    alias, listed, place = (lookups[0].set_index("alias")["name"], set(lookups[1]["name"]),
                            lookups[2].set_index("name")["continent"])
    rows = export.export_to_panel(spark, folder).select("country_name", "year", "population").toPandas().dropna()
    rows["country"] = rows["country_name"].map(alias).fillna(rows["country_name"])
    rows = rows[rows["country"].isin(listed) & rows["country"].isin(place.index)]
    series = rows.groupby(["country", "year"])["population"].min()
    want = []
    for country, own in series.groupby(level=0):
        known = own.droplevel(0)
        years = np.arange(known.index.min(), known.index.max() + 1)
        want.append(pd.DataFrame({"continent": place[country], "year": years, "country": country,
                                  "value": np.interp(years, known.index, known), "reported": np.isin(years, known.index)}))
    want = pd.concat(want)
    areas = spark.read.parquet(str(tmp_path / "area_years")).toPandas()
    both = areas[areas["kind"] != "forecast"].merge(want, on=["continent", "country", "year"], how="outer", indicator=True)
    assert (both["_merge"] == "both").all() and np.allclose(both["value_x"], both["value_y"])
    assert ((both["kind"] == "reported") == both["reported"]).all()
    got["n"] = got[["n_reported", "n_filled", "n_forecast"]].sum(axis=1)
    for continent, part in got.sort_values("year").groupby("continent"):
        assert part["n"].is_monotonic_increasing and part["year"].max() == 2100
        assert part["n"].iloc[-1] == want.loc[want["continent"] == continent, "country"].nunique()
    assert got["population"].sum() == pytest.approx(areas["value"].sum())
