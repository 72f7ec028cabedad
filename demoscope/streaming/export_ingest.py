"""Ingest export files as they arrive into a long observation table.

Files are read as a stream with the declared 66-column text schema.  A
streaming aggregation keeps, per (country_name, series_name, year), the
smallest usable value and the number of rows that gave one; its state lives
in the checkpoint, so a restart resumes without loss or double counting.
Each micro-batch upserts its changed keys: the batch's rows are written to a
new folder under ``batch_id=N``, and readers take each key's row from the
latest batch.  A replayed batch writes the same rows once more, which readers
cannot tell apart, so nothing is ever replaced.

After every ``merge_every`` batches the finished ones are merged into one
table under ``_merged``.  Readers take that table and the batches since, so
their work does not grow with the number of batches.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demoscope.operators.reshape import long_values
from demoscope.sources.tables import EXPORT_SCHEMA
from demoscope.sources.versions import current_table, replace_table

KEY = ["country_name", "series_name", "year"]


def observation_updates(export_stream: DataFrame) -> DataFrame:
    """Running (smallest value, source count) per key over a stream of export rows."""
    return (long_values(export_stream).groupBy(*KEY)
            .agg(F.min("value").alias("value"), F.count(F.lit(1)).alias("n_sources")))


def _upsert(table_dir: str, merge_every: int = 100):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(os.path.join(table_dir, f"batch_id={batch_id}", f"attempt=a-{uuid.uuid4().hex}"))
        if batch_id % merge_every == merge_every - 1:
            merge_batches(batch.sparkSession, table_dir)
    return write


def start_ingest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                 file_glob: str = "*.parquet", files_per_batch: int = 1000,
                 available_now: bool = True, merge_every: int = 100) -> StreamingQuery:
    """Start the ingestion stream from ``source_dir`` into ``table_dir``.

    ``file_glob`` matches single files and folders of part files alike.
    """
    files = (spark.readStream.schema(EXPORT_SCHEMA)
             .option("maxFilesPerTrigger", files_per_batch)
             .parquet(os.path.join(source_dir, file_glob)))
    writer = (observation_updates(files).writeStream.outputMode("update")
              .foreachBatch(_upsert(table_dir, merge_every))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _latest_rows(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame:
    """Each key's row from its latest batch (of those ``before`` a number), with that batch's number."""
    columns = [*KEY, "value", "n_sources", "batch_id"]
    rows = spark.read.parquet(table_dir).select(*columns)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    try:
        merged = current_table(spark, os.path.join(table_dir, "_merged")).select(*columns)
    except FileNotFoundError:
        merged = None
    if merged is not None:
        # The last merged batch was newer than all others, so every row of it is still there.
        through = merged.agg(F.max("batch_id")).first()[0]
        rows = merged.unionByName(rows.where(F.col("batch_id") > (-1 if through is None else through)))
    latest = rows.groupBy(*KEY).agg(F.max_by(F.struct("value", "n_sources", "batch_id"), F.col("batch_id")).alias("r"))
    return latest.select(*KEY, "r.*")


def merge_batches(spark: SparkSession, table_dir: str) -> None:
    """Merge all batches but the newest, which may still be being written, into one table.

    Safe while the stream runs; folders of merged batches are no longer read, but stay.
    """
    newest = spark.read.parquet(table_dir).agg(F.max("batch_id")).first()[0]
    if newest is not None:
        replace_table(_latest_rows(spark, table_dir, before=newest), os.path.join(table_dir, "_merged"))


def read_observations(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current observation table: each key's row from its latest batch."""
    return _latest_rows(spark, table_dir).drop("batch_id")


def ingest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
           file_glob: str = "*.parquet", files_per_batch: int = 1000, merge_every: int = 100) -> DataFrame:
    """Process every file present now, then return the observation table."""
    query = start_ingest(spark, source_dir, table_dir, checkpoint, file_glob, files_per_batch,
                         merge_every=merge_every)
    query.awaitTermination()
    return read_observations(spark, table_dir)
