import os

import numpy as np
import pandas as pd
import pytest

from demoscope.plans import dashboard
from demoscope.plans import export as x
from demoscope.sources.csv_files import write_csv
from demoscope.sources.versions import current_table, replace_table
from demoscope.sources.tables import MEASURES, YEARS, read_table
from tests.helpers import assert_matches, duck_query

CASES = [
    ("unpivot_export", x.unpivot_export, x.UNPIVOT_EXPORT_SQL, None),
    ("export_to_panel", x.export_to_panel, x.EXPORT_TO_PANEL_SQL, ["country_name", "year"]),
    ("export_validation", x.export_validation, x.EXPORT_VALIDATION_SQL, None),
    ("series_coverage", x.series_coverage, x.SERIES_COVERAGE_SQL, ["series_name", "year"]),
    ("catalog_aggregate", x.catalog_aggregate, x.CATALOG_AGGREGATE_SQL,
     ["indicator", "continent", "year"]),
    ("reconcile_sources", x.reconcile_sources, x.RECONCILE_SOURCES_SQL, ["measure", "year"]),
    ("prepare_entities", x.prepare_entities, x.PREPARE_ENTITIES_SQL, None),
    ("world_coverage", x.world_coverage, x.WORLD_COVERAGE_SQL, ["year"]),
    ("panel_validation", x.panel_validation, x.PANEL_VALIDATION_SQL, ["column_name"]),
    ("raw_panel_conflicts", x.raw_panel_conflicts, x.RAW_PANEL_CONFLICTS_SQL,
     ["country_name", "year"]),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, name, job, sql, keys):
    data_dir = os.path.join(data_root, scale)
    assert_matches(job(spark, data_dir), duck_query(data_dir, sql), keys)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_series_reach_within_five_percent(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    exact = dict(duck_query(data_dir, x.SERIES_REACH_EXACT_SQL).rows)
    got = {r["series_name"]: r["n_areas_estimate"]
           for r in x.approx_series_reach(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for name, n in exact.items():
        assert abs(got[name] - n) <= 0.05 * n, (name, got[name], n)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_model_panel_interpolates_each_area(spark, data_root, tmp_path, scale):
    folder, out = os.path.join(data_root, scale), str(tmp_path)
    got = x.build_model_panel(spark, folder, out).toPandas()
    kept = x.prepare_entities(spark, folder).toPandas()
    kept[MEASURES] = kept[MEASURES].where(np.isfinite(kept[MEASURES].astype(float)))
    want = kept.groupby(["standard_name", "year"])[MEASURES].min()
    assert sorted(zip(got["country"], got["year"])) == sorted(want.index)
    got = got.set_index(["country", "year"]).sort_index()
    places = pd.Series(kept["continent"].values, kept["standard_name"]).groupby(level=0).first()
    assert np.isfinite(got[MEASURES].astype(float)).sum().sum() + got[MEASURES].isna().sum().sum() == got[MEASURES].size
    for m in MEASURES:
        for area, series in want[m].groupby(level=0):
            known, filled = series.dropna(), got.loc[area, m]
            if len(known):
                line = np.interp(filled.index, known.index.get_level_values(1), known)
                assert filled.to_numpy() == pytest.approx(line)
            elif places.isna().get(area, True):
                assert filled.isna().all()
    assert got["imputed_count"].sum() == (want.isna() & got[MEASURES].notna().set_axis(want.sort_index().index)).sum().sum()
    assert dashboard.group_trend(spark, out).count() > 0


def test_written_reports_agree_with_the_tables(spark, data_root, tmp_path):
    folder, out = os.path.join(data_root, "odd"), str(tmp_path)
    areas = x.prepare_entities(spark, folder, out)

    def names(table):
        return {r[0] for r in current_table(spark, f"{out}/{table}").collect()}

    listed = {r[0] for r in read_table(spark, folder, "listed_areas").collect()}
    kept = {r[0] for r in areas.select("standard_name").distinct().collect()}
    targets = {r[0] for r in read_table(spark, folder, "area_aliases").select("name").collect()}
    assert names("listed_without_rows") == listed - kept
    assert names("unlisted_alias_targets") == targets - listed
    assert names("kept_count") == {len(kept)}
    assert set(current_table(spark, f"{out}/world").toPandas()["country_name"]) <= {"World"}
    x.export_validation(spark, folder, f"{out}/export")
    rows = spark.read.parquet(f"{out}/export/rows")
    assert rows.count() == read_table(spark, folder, "indicator_export").count()
    assert rows.where("(status = 'validated') != (size(reasons) = 0)").isEmpty()
    assert {r[0] for r in rows.select("status").distinct().collect()} == {"validated", "quarantine"}


def test_portal_csv_gives_the_same_panel_as_the_table(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    # Made-up names with a quoted comma and an accented letter.
    export = read_table(spark, folder, "indicator_export").where("country_name is not null").limit(200)
    export = export.replace({export.first()["country_name"]: "Côte, Republic of"}, subset=["country_name"])
    export = spark.createDataFrame(export.collect(), export.schema)
    headed = export.toDF("Country Name", "Series Name", *[f"{y} [YR{y}]" for y in YEARS])
    headed.toPandas().to_csv(tmp_path / "export.csv", index=False, encoding="latin-1")
    x.import_portal_csv(spark, str(tmp_path / "export.csv"), str(tmp_path / "tables"))
    export.write.parquet(str(tmp_path / "direct" / "indicator_export.parquet"))
    got, want = (x.export_to_panel(spark, str(tmp_path / name)) for name in ("tables", "direct"))
    assert want.where("country_name = 'Côte, Republic of'").count() > 0
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert write_csv(want, str(tmp_path / "panel")).count() == want.count()


def test_tables_are_replaced(spark, data_root, tmp_path):
    out = str(tmp_path / "out")
    first = x.prepare_entities(spark, os.path.join(data_root, "sf0.001"), out)
    before = first.count()
    second = x.prepare_entities(spark, os.path.join(data_root, "odd"), out)
    assert current_table(spark, f"{out}/areas").exceptAll(second).isEmpty()
    assert second.count() != before == first.count()  # readers of the first version keep their rows
    table = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        current_table(spark, table)
    for kind in ("csv", "csv"):
        rows = replace_table(spark.createDataFrame([("a, \"b\"", "1")], "name string, n string"), table, kind)
    more = replace_table(rows.unionByName(rows), table, "csv")  # made from the version before
    assert [tuple(r) for r in more.collect()] == [("a, \"b\"", "1")] * 2
