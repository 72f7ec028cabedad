import os
import tempfile

import pytest

from demoscope.plans import export as x
from demoscope.streaming.export_ingest import (_upsert, ingest, merge_batches, read_observations,
                                               start_ingest)
from demoscope.sources.versions import current_table
from tests.helpers import assert_matches, duck_query

KEYS = ["country_name", "series_name", "year"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ingest_matches_batch_result(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    assert_matches(x.export_stream_ingest(spark, data_dir),
                   duck_query(data_dir, x.EXPORT_STREAM_INGEST_SQL), KEYS)


def test_result_independent_of_batches_and_restarts(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    export = spark.read.parquet(os.path.join(data_dir, "indicator_export.parquet"))
    work = tempfile.mkdtemp(prefix="ingest-test-")
    source = os.path.join(work, "incoming")
    parts = export.randomSplit([1.0, 1.0, 1.0], seed=7)
    # Repeat one slice so that copies arrive in different files.
    parts.append(parts[0])
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(os.path.join(work, f"stage{i}"))
    os.makedirs(source)

    def deliver(i):
        folder = os.path.join(work, f"stage{i}")
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                os.rename(os.path.join(folder, name), os.path.join(source, f"part{i}.parquet"))

    table = os.path.join(work, "table")
    checkpoint = os.path.join(work, "checkpoint")
    deliver(0)
    start_ingest(spark, source, table, checkpoint).awaitTermination()
    deliver(1)
    # Restart on the same checkpoint: only the new file is read.
    for i, part in enumerate(parts[2:], start=2):
        part.coalesce(1).write.parquet(os.path.join(work, f"stage{i}"))
        deliver(i)
    result = ingest(spark, source, table, checkpoint, files_per_batch=1)
    whole = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    whole_dir = os.path.join(work, "whole")
    whole.write.parquet(whole_dir)
    expected = ingest(spark, whole_dir, os.path.join(work, "t2"), os.path.join(work, "c2"),
                      files_per_batch=100)
    assert_matches(result, _as_result(expected), KEYS)
    assert read_observations(spark, table).count() == expected.count()


def _as_result(df):
    from tests.helpers import Result, _norm
    return Result(df.columns, [tuple(_norm(v) for v in r) for r in df.collect()])


def test_replayed_batch_changes_nothing(spark, tmp_path):
    batch = spark.createDataFrame([("Area", "Series", 2000, 1.5, 2)],
                                  "country_name string, series_name string, year int, value double, n_sources long")
    for _ in range(2):
        _upsert(str(tmp_path / "table"))(batch, 7)
    assert read_observations(spark, str(tmp_path / "table")).collect() == batch.collect()


def test_merged_batches_keep_the_latest_rows(spark, tmp_path):
    table = str(tmp_path / "table")
    schema = "country_name string, series_name string, year int, value double, n_sources long"

    def write(number, rows):
        _upsert(table, merge_every=3)(spark.createDataFrame(rows, schema), number)

    def values():
        return {r["year"]: (r["value"], r["n_sources"]) for r in read_observations(spark, table).collect()}

    write(0, [("a", "s", 2000, 9.0, 1), ("a", "s", 2001, 5.0, 1)])
    write(1, [("a", "s", 2000, 8.0, 2)])
    write(2, [("a", "s", 2001, 4.0, 2), ("a", "s", 2002, 1.0, 1)])
    merged = current_table(spark, f"{table}/_merged")
    assert {(r["year"], r["value"], r["batch_id"]) for r in merged.collect()} == {(2000, 8.0, 1), (2001, 5.0, 0)}
    assert values() == {2000: (8.0, 2), 2001: (4.0, 2), 2002: (1.0, 1)}
    write(2, [("a", "s", 2001, 4.0, 2), ("a", "s", 2002, 1.0, 1)])  # replayed after a stop
    write(3, [])
    write(4, [("a", "s", 2000, 7.0, 3)])
    merge_batches(spark, table)
    assert current_table(spark, f"{table}/_merged").count() == 3
    assert values() == {2000: (7.0, 3), 2001: (4.0, 2), 2002: (1.0, 1)}


def test_merging_while_streaming_changes_nothing(spark, data_root, tmp_path):
    export = spark.read.parquet(os.path.join(data_root, "odd", "indicator_export.parquet"))
    export.repartition(5).write.parquet(str(tmp_path / "in"))
    often, never = (ingest(spark, str(tmp_path / "in"), str(tmp_path / name), str(tmp_path / f"{name}-state"),
                           files_per_batch=1, merge_every=every) for name, every in (("often", 2), ("never", 1000)))
    assert current_table(spark, str(tmp_path / "often" / "_merged")).count() > 0
    assert often.exceptAll(never).isEmpty() and never.exceptAll(often).isEmpty()
