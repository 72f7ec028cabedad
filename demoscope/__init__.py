"""demoscope: panel-data analytics and forecasting on Spark.

A panel is a table of entities (areas) observed once per period (year).
The package prepares raw indicator exports, standardises entity names,
summarises panels for dashboards, builds model features and runs
backtests and forecasts, all as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
