"""Tests that streams match batch results despite out-of-order rows, micro-batching and crashes."""

import os
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from firmlake.queries import streams_sql
from firmlake.sources.dumps import PACKED_SCHEMA
from firmlake.sources.layouts import LAYOUTS
from firmlake.storage.keyed import KeyedTable
from firmlake.storage.table import Table
from firmlake.storage.warehouse import LIVE, Warehouse
from firmlake.streaming import history, landing, monitors, sites
from firmlake.streaming.runner import read_file_stream
from tests.compare import assert_tables_equal, run_sql
from tests.tables import moment

SITES, COMPANIES = "estabelecimentos", "empresas"

JOBS = {
    "STREAM_LAND_DUMPS": (
        landing.land_records,
        landing.landing_summary,
        ["dump_cadastro"],
    ),
    "STREAM_UPSERT_SITES": (sites.track_sites, sites.current_sites, [SITES]),
    "STREAM_ACTIVE_SITES": (sites.track_site_counts, sites.site_counts, [SITES]),
    "STREAM_CAPITAL_HISTORY": (
        history.track_capital_history,
        history.capital_history,
        [COMPANIES],
    ),
    "STREAM_ORPHAN_SITES": (
        monitors.track_orphan_sites,
        monitors.orphan_sites,
        [SITES, COMPANIES],
    ),
    "STREAM_LOAD_QUALITY": (
        monitors.track_load_quality,
        monitors.load_quality,
        [SITES],
    ),
}

# Two large batches that update every bucket, then two small batches that update only some.
BATCH_SLICES = [slice(0, 100), slice(100, -10), slice(-10, -5), slice(-5, None)]


def deliver_batch(source_path: Path, feed_dir: Path, batch_index: int) -> None:
    table = pq.read_table(source_path)
    shuffled_indices = Random(0).sample(range(len(table)), len(table))
    feed_dir.mkdir(exist_ok=True)
    file = feed_dir / f"{batch_index}.parquet"
    pq.write_table(table.take(shuffled_indices[BATCH_SLICES[batch_index]]), file)
    # Backdate each file's modification time to one month before the previous file's.
    os.utime(file, (0, moment(6 - batch_index).timestamp()))


def crash_after_each_commit(patch) -> None:
    """Simulate a crash between the table commit and the checkpoint commit to force a batch replay."""
    original_commit = Table._commit

    def commit_and_crash(*args):
        original_commit(*args)
        raise ConnectionError("made-up crash")

    patch.setattr(Table, "_commit", commit_and_crash)


@pytest.mark.parametrize("job", JOBS)
def test_stream_matches_batch_result_across_restarts(
    spark, tmp_path, dirty_dir, monkeypatch, job
):
    start_stream, read_result, tables = JOBS[job]

    def deliver_and_process(batch_index: int) -> Warehouse:
        stream_dfs = []
        for name in tables:
            deliver_batch(dirty_dir / f"{name}.parquet", tmp_path / name, batch_index)
            schema = LAYOUTS[name].landed_schema if name in LAYOUTS else PACKED_SCHEMA
            stream_dfs.append(read_file_stream(spark, str(tmp_path / name), schema))
        warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
        start_stream(*stream_dfs, warehouse).awaitTermination()
        return warehouse

    deliver_and_process(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        crash_after_each_commit(patch)
        deliver_and_process(1)
    deliver_and_process(2)
    assert_tables_equal(
        read_result(deliver_and_process(3)),
        run_sql(getattr(streams_sql, job), dirty_dir),
    )


@pytest.mark.parametrize("job", JOBS)
def test_empty_source_directory_produces_no_rows(spark, tmp_path, warehouse, job):
    start_stream, read_result, tables = JOBS[job]
    (tmp_path / "feed").mkdir()
    schemas = [
        LAYOUTS[name].landed_schema if name in LAYOUTS else PACKED_SCHEMA
        for name in tables
    ]
    stream_dfs = [
        read_file_stream(spark, str(tmp_path / "feed"), schema) for schema in schemas
    ]
    start_stream(*stream_dfs, warehouse).awaitTermination()
    assert read_result(warehouse).isEmpty()


def test_landed_batches_are_compacted_by_day(spark, tmp_path, dirty_dir, monkeypatch):
    dirs_after_batch = []
    for batch_index, month in enumerate([1, 1, 2, 3]):
        monkeypatch.setattr(landing, "utc_now", partial(moment, month))
        deliver_batch(
            dirty_dir / "dump_cadastro.parquet", tmp_path / "feed", batch_index
        )
        warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
        stream_df = read_file_stream(spark, str(tmp_path / "feed"), PACKED_SCHEMA)
        landing.land_records(stream_df, warehouse).awaitTermination()
        files = landing.landed_table(warehouse, LAYOUTS[SITES]).read().inputFiles()
        dirs_after_batch.append({file.rpartition("/")[0] for file in files})
    assert list(map(len, dirs_after_batch)) == [1, 2, 2, 3]
    assert dirs_after_batch[2] < dirs_after_batch[3]
    expected = run_sql(streams_sql.STREAM_LAND_DUMPS, dirty_dir)
    assert_tables_equal(landing.landing_summary(warehouse), expected)


def test_stored_rows_are_fully_merged_after_each_batch(spark, warehouse):
    keyed_table = KeyedTable(warehouse.table(LIVE, "numbers"), ("id",))
    for batch_id, (start, end) in enumerate([(0, 200), (195, 205), (204, 205)]):
        previous_partitions = set(keyed_table.table.partitions.values())
        keyed_table.merge(spark.range(start, end), lambda df: df.distinct(), batch_id)
        warehouse.discard_own_superseded()
        assert_tables_equal(
            spark.read.parquet(keyed_table.table.path).select("id"), spark.range(end)
        )
    assert len(previous_partitions - set(keyed_table.table.partitions.values())) == 1
