"""Runnable jobs: each reads its tables from a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir, **parameters)``; the parameters carry
the defaults of the dashboard and model scripts the jobs replace.
"""
