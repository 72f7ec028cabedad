"""Tables that can be written again under the same name.

Every version lies in a new folder, and a small table names the current one.
So readers of the version before keep their files, a write that fails leaves
the old rows in place, and nothing is ever deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSIONS = "number long, folder string"


def _current(spark: SparkSession, path: str) -> tuple[int, str] | None:
    try:
        named = spark.read.schema(_VERSIONS).parquet(os.path.join(path, "current"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    newest = named.agg(F.max(F.struct("number", "folder"))).first()[0]
    return (newest["number"], newest["folder"]) if newest else None


def current_table(spark: SparkSession, path: str, kind: str = "parquet") -> DataFrame:
    """The rows last written to ``path`` by :func:`replace_table`."""
    found = _current(spark, path)
    if found is None:
        raise FileNotFoundError(f"no table has been written to {path}")
    return spark.read.format(kind).option("header", "true").option("escape", '"').load(
        os.path.join(path, "versions", found[1]))


def replace_table(rows: DataFrame, path: str, kind: str = "parquet") -> DataFrame:
    """Write ``rows`` as the new current version of the table ``path`` and read them back.

    ``rows`` may come from the version before.  ``kind`` is a file format such
    as ``parquet`` or ``csv`` (with a header).
    """
    spark = rows.sparkSession
    before = _current(spark, path)
    number = before[0] + 1 if before else 1
    folder = f"{number:06d}-{uuid.uuid4().hex[:12]}"
    rows.write.format(kind).option("header", "true").option("escape", '"').save(
        os.path.join(path, "versions", folder))
    spark.createDataFrame([(number, folder)], _VERSIONS).coalesce(1).write.mode("append").parquet(
        os.path.join(path, "current"))
    return current_table(spark, path, kind)
