"""Backtests and forecasts: per-series fits in parallel and pooled models.

Every forecaster returns long tables keyed by entity and year, so scoring
and roll-ups are written once in :mod:`demoscope.forecast.evaluate`.
"""
