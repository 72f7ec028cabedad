"""Joins with one-row tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row table (such as global statistics) to every row.

    The single row is broadcast and matched on a constant key.
    """
    key = "_attach_key"
    return (df.withColumn(key, F.lit(0))
            .join(F.broadcast(one_row.withColumn(key, F.lit(0))), key)
            .drop(key))
