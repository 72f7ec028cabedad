"""Intermediate tables kept on the shared folder of the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame

from demoscope.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    The result has no lineage: an executor that is lost later costs no
    recomputation, and steps that use the table twice compute it once.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
