"""Model jobs: logistic growth, pooled regressions, per-area ARIMA and networks.

All read ``area_panel`` (or the export) with repeated area-years counted once.
"""

from __future__ import annotations

import os
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demoscope.forecast import logistic, neural, outlook, pooled, selection, series
from demoscope.forecast.evaluate import rollup_by_year, score_predictions
from demoscope.forecast.trees import fit_boosted, fit_forest
from demoscope.operators import describe, growth
from demoscope.operators.cleaning import dashboard_input, unique_area_years
from demoscope.operators.reshape import POPULATION_SERIES, long_values
from demoscope.plans.panel import naive_backtest
from demoscope.session import work_dir
from demoscope.sources.tables import area_panel, indicator_export, read_table


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_area_years(area_panel(spark, data_dir))


def world_logistic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return logistic.world_forecast(_panel(spark, data_dir))


def world_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted L, k, x0, first year, error and status of the world curve."""
    return logistic.world_fit(_panel(spark, data_dir)).select(
        "origin", "n", "L", "k", "x0", "sse", "status")


def area_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return logistic.area_fits(_panel(spark, data_dir)).select(
        "country", "origin", "n", "L", "k", "x0", "sse", "status")


def area_logistic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return logistic.area_forecast(_panel(spark, data_dir))


def continent_logistic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return logistic.continent_rollup(_panel(spark, data_dir))


def logistic_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic curves fitted before 2016 beside the populations of 2016 to 2023."""
    return logistic.area_backtest(_panel(spark, data_dir))


def logistic_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error and R2 of the logistic curves on the years they were not fitted to."""
    return score_predictions(logistic_backtest(spark, data_dir), "logistic").drop("model")


def group_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each continent's observed population, then the sum of its areas' forecasts to 2100."""
    actual = describe.group_trend(dashboard_input(area_panel(spark, data_dir)), 0, 9999,
                                  "population", "sum")
    last = actual.groupBy("continent").agg(F.max("year").alias("last_actual"))
    later = (logistic.continent_rollup(_panel(spark, data_dir)).join(last, "continent")
             .where(F.col("year") > F.col("last_actual")))
    return actual.select("continent", "year", F.lit("actual").alias("kind"), "value", "n_areas") \
        .unionByName(later.select("continent", "year", F.lit("forecast").alias("kind"),
                                  F.col("total_prediction").alias("value"), "n_areas"))


def logistic_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return logistic.world_intervals(_panel(spark, data_dir))


def ridge_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return pooled.backtest(pooled.fit_ridge_model(_panel(spark, data_dir)))


def ridge_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return pooled.forecast(pooled.fit_ridge_model(_panel(spark, data_dir)))


def random_forest_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return pooled.backtest(pooled.fit_trees(_panel(spark, data_dir), fit_forest))


def boosted_trees_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return pooled.backtest(pooled.fit_trees(_panel(spark, data_dir), fit_boosted))


def tree_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """World totals to 2050 by both tree ensembles, each area's last row carried forward."""
    panel = _panel(spark, data_dir)
    forest, boosted = (
        pooled.forecast(pooled.fit_trees(panel, fit)).select(F.lit(name).alias("model"), "*")
        for name, fit in (("random_forest", fit_forest), ("boosted_trees", fit_boosted)))
    return forest.unionByName(boosted)


def forecast_factors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which indicators drive the pooled models: test error and 2050 total without each of them.

    Every model is fitted once and saved in the folder ``models``.  Without
    training or test rows the result is empty.
    """
    root, panel = out_dir or work_dir(spark, "forecast_factors"), _panel(spark, data_dir)
    schema = ("model string, indicator string, mse double, mse_without double, total_2050 double, "
              "total_2050_without double")
    if any(part.isEmpty() for part in pooled.split(pooled.eligible_rows(panel))):
        return spark.createDataFrame([], schema)
    saved = {name: os.path.join(root, "models", name) for name in ("ridge", "random_forest", "boosted_trees")}
    fits = {"ridge": partial(pooled.fit_ridge_model, panel, folder=saved["ridge"]),
            "random_forest": partial(pooled.fit_trees, panel, partial(fit_forest, folder=saved["random_forest"])),
            "boosted_trees": partial(pooled.fit_trees, panel, partial(fit_boosted, folder=saved["boosted_trees"]))}
    for name, fit in fits.items():
        effects = pooled.factor_effects(fit()).select(F.lit(name).alias("model"), "*")
        effects.write.mode("append").parquet(os.path.join(root, "effects"))
    return spark.read.schema(schema).parquet(os.path.join(root, "effects"))


def arimax_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.arimax_backtest(_panel(spark, data_dir))


def arimax_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.arimax_forecast(_panel(spark, data_dir))


def arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.arima_forecast(_panel(spark, data_dir))


def mlp_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return neural.mlp_backtest(_panel(spark, data_dir))


def mlp_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error and R2 of the dense network on the years it was not trained on."""
    return score_predictions(mlp_backtest(spark, data_dir), "mlp").drop("model")


def mlp_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return neural.mlp_history(_panel(spark, data_dir))


def mlp_scenario_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return neural.mlp_scenario(_panel(spark, data_dir))


def panel_lstm_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return neural.panel_lstm_backtest(_panel(spark, data_dir))


def panel_lstm_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return neural.panel_lstm_forecast(_panel(spark, data_dir))


def series_lstm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return neural.series_lstm_fit(_panel(spark, data_dir))


def _export_population(spark: SparkSession, data_dir: str, area: str) -> DataFrame:
    """Population per year of one area of the export, its smallest usable value each year."""
    long = long_values(indicator_export(spark, data_dir), [POPULATION_SERIES])
    return (long.where(F.col("country_name") == area)
            .groupBy(F.col("country_name").alias("country"), "year")
            .agg(F.min("value").alias("population")))


def _lstm_forecast(series: DataFrame) -> DataFrame:
    out = neural.series_lstm_forecast(series.withColumnRenamed("population", "p"))
    return out.select(F.col("target_year").alias("year"), F.col("fitted").alias("prediction"))


def world_series_lstm_forecast(spark: SparkSession, data_dir: str,
                               area: str = "World") -> DataFrame:
    """Recursive forecast to 2100 of one area's population row in the export."""
    return _lstm_forecast(_export_population(spark, data_dir, area))


def world_series_lstm_fitted(spark: SparkSession, data_dir: str,
                             area: str = "World") -> DataFrame:
    """In-sample fitted values per target year of the same network."""
    series = _export_population(spark, data_dir, area)
    return neural.series_lstm_fit(series).select("target_year", "actual", "fitted")


def world_models_2100(spark: SparkSession, data_dir: str, area: str = "World", end: int = 2100,
                      out_dir: str | None = None) -> DataFrame:
    """One area's observed population and its forecasts by three models, in persons.

    A model that cannot be fitted has no rows; the table ``unfitted`` beside
    the written forecasts names it.
    """
    root = out_dir or work_dir(spark, "world_models")
    observed = _export_population(spark, data_dir, area)
    arima = series.arima_forecast_rows(observed, (), end, last_seen=end)
    forecasts = {
        "arima": arima.where(F.col("status") == "ok"),
        "logistic": logistic.area_forecast(observed, end),
        "lstm": _lstm_forecast(observed),
    }
    out = observed.select(F.lit("actual").alias("model"), "year", F.col("population").alias("value"))
    for name, rows in forecasts.items():
        out = out.unionByName(rows.select(F.lit(name).alias("model"), "year",
                                          F.col("prediction").alias("value")))
    out.write.parquet(os.path.join(root, "forecasts"))
    stored = spark.read.parquet(os.path.join(root, "forecasts"))
    names = spark.createDataFrame([(name,) for name in forecasts], "model string")
    names.join(stored, "model", "left_anti").write.parquet(os.path.join(root, "unfitted"))
    return stored


BACKTESTS, FORECASTS, FAILURES = "backtests", "forecasts", "failures"
_compared: dict[tuple, str] = {}


def model_runs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Fit the five models once each, and write their results as three tables of one folder.

    ``backtests`` holds the predictions for 2016 to 2023, ``forecasts`` the
    yearly totals to 2050 beside the actual ones, and ``failures`` the areas
    that a model could not score.  Without ``out_dir``, a session keeps the
    folder for later calls on the same rows.
    """
    panel = _panel(spark, data_dir)
    content = panel.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("*"))).first()
    key = (spark.sparkContext.applicationId, *content)
    if out_dir is None and key in _compared:
        return _compared[key]
    root = out_dir or work_dir(spark, "compare_models")

    def write(model: str, table: str, rows: DataFrame) -> None:
        rows.withColumn("model", F.lit(model)).write.parquet(os.path.join(root, table, model))

    for model, fit in (("random_forest", lambda: pooled.fit_trees(panel, fit_forest)),
                       ("boosted_trees", lambda: pooled.fit_trees(panel, fit_boosted)),
                       ("ridge", lambda: pooled.fit_ridge_model(panel))):
        fitted = fit()
        write(model, BACKTESTS, pooled.backtest(fitted))
        write(model, FORECASTS, pooled.forecast(fitted))
    network = neural.fit_panel_lstm(panel)
    write("panel_lstm", BACKTESTS, neural.panel_lstm_backtest(panel, run=network)
          .withColumnRenamed("target_year", "year"))
    write("panel_lstm", FORECASTS, neural.panel_lstm_forecast(panel, run=network))
    # The per-area model is fitted before 2016 for the test and on all years for the forecast.
    rows = series.arimax_backtest_rows(panel)
    rows.write.parquet(os.path.join(root, "arimax"))
    rows = spark.read.schema(rows.schema).parquet(os.path.join(root, "arimax"))
    write("arimax", BACKTESTS, rows.where(F.col("status") == "ok").drop("status"))
    write("arimax", FORECASTS, series.arimax_forecast(panel, end=2050))
    write("arimax", FAILURES, rows.where(F.col("status") != "ok").groupBy("country", "status")
          .agg(F.count(F.lit(1)).alias("n_rows")))
    write("actual", FORECASTS, growth.total_by_year(panel).select(
        "year", F.col("total_population").alias("total_prediction"), "n_areas"))
    if out_dir is None:
        _compared[key] = root
    return root


def _written(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(os.path.join(root, table))


def compare_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One scoreboard of the five backtests over 2016 to 2023."""
    rows = _written(spark, model_runs(spark, data_dir, out_dir), BACKTESTS,
                    "model string, country string, year int, actual double, prediction double")
    boards = [score_predictions(rows.where(F.col("model") == name).drop("model"), name) for name in
              ("arimax", "random_forest", "boosted_trees", "ridge", "panel_lstm")]
    return reduce(DataFrame.unionByName, boards)


def compare_models_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and year to 2050: summed area forecasts beside the actual totals."""
    return _written(spark, model_runs(spark, data_dir), FORECASTS,
                    "model string, year int, total_prediction double, n_areas long")


def compare_models_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas a backtest of the board could not score, with the reason.

    The pooled models score every eligible area; the per-area ARIMAX model
    skips areas with too little training history or whose fit fails.
    """
    return _written(spark, model_runs(spark, data_dir), FAILURES,
                    "model string, country string, status string, n_rows long")


def _stored(root: str, table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` into the folder ``root`` and read it back, so that later steps don't compute it again."""
    table.write.parquet(os.path.join(root, name))
    return table.sparkSession.read.schema(table.schema).parquet(os.path.join(root, name))


def forecast_error_by_horizon(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How far off each model's forecasts have been, by years ahead; failed fits go to the table ``failures``."""
    root = out_dir or work_dir(spark, "forecast_errors")
    cases, failures = selection.past_forecasts(_panel(spark, data_dir))
    failures.write.parquet(os.path.join(root, "failures"))
    cases.write.parquet(os.path.join(root, "cases"))
    return selection.errors_by_horizon(spark.read.schema(cases.schema).parquet(os.path.join(root, "cases")))


def best_model_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Population to 2050 of every area by the model that did best on its held-out years.

    Beside it, ``backtests`` holds every candidate's predictions for the test
    years, ``errors`` its error per country, and ``totals`` the yearly sum of
    predictions with the number of countries.
    """
    stored, panel = partial(_stored, out_dir or work_dir(spark, "best_models")), _panel(spark, data_dir)
    ridge = pooled.fit_ridge_model(panel)
    tests = stored(selection.candidate_backtests(panel, naive_backtest(panel), ridge), "backtests")
    errors = stored(selection.area_errors(tests), "errors")
    forecasts = stored(selection.best_forecasts(panel, errors, ridge), "forecasts")
    stored(rollup_by_year(forecasts), "totals")
    return forecasts


def population_outlook(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       last: int = 2100) -> DataFrame:
    """Each continent's population per year to ``last``, from the raw export, without thin years.

    Written beside it: ``reports`` (the usable reports, with the reason why a
    name does not count), ``curves`` (each area's last report and fit),
    ``area_years`` (every area's yearly values by kind), ``unplaced_names``
    and ``held_constant`` (areas forecast by their last value).
    """
    stored = partial(_stored, out_dir or work_dir(spark, "population_outlook"))
    reports = stored(outlook.placed_reports(
        long_values(indicator_export(spark, data_dir), [POPULATION_SERIES]),
        *[read_table(spark, data_dir, name) for name in ("area_aliases", "listed_areas", "area_groups")]), "reports")
    stored(outlook.unplaced_names(reports), "unplaced_names")
    observed = outlook.area_series(reports)
    curves = stored(outlook.last_reports(observed), "curves")
    stored(curves.where(F.col("status") != "ok").select("country", "continent", "year", "value", "status"),
           "held_constant")
    years = stored(outlook.without_gaps(observed).unionByName(outlook.continued(curves, last)), "area_years")
    return outlook.by_continent(years)
