"""Tests for versioned tables, CSV exports and scratch space."""

from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from firmlake.storage.scratch import Scratch, scratch_path
from firmlake.storage.table import CsvTable, MissingTableError, Table
from firmlake.storage.warehouse import Warehouse
from tests.compare import assert_rows_equal
from tests.tables import make_df


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a factory that reopens the same table to simulate a separate run."""
    return lambda: Table(spark, str(tmp_path / "a table [1]"))


def test_reading_missing_table_raises(open_table):
    assert not open_table().exists
    with pytest.raises(MissingTableError):
        open_table().read()


def test_table_can_be_overwritten_from_its_own_data(spark, open_table):
    table = open_table().replace(spark.range(2))
    before_df = table.read()
    table.replace(
        before_df.selectExpr("id + 10 AS id"), notes={"position": 7, "top": F.max("id")}
    )
    assert_rows_equal(before_df, [(0,), (1,)])
    assert_rows_equal(open_table().read(), [(10,), (11,)])
    assert open_table().notes == {"position": 7, "top": 11}
    assert [open_table().has_applied(position) for position in (6, 7, 8)] == [
        True,
        True,
        False,
    ]


def test_failed_write_preserves_previous_version(spark, open_table):
    open_table().replace(spark.range(1))
    failing_df = spark.range(8, numPartitions=2).selectExpr(
        "IF(id < 7, id, raise_error('lost')) id"
    )
    with pytest.raises(Exception, match="lost"):
        open_table().replace(failing_df)
    assert_rows_equal(open_table().read(), [(0,)])
    assert_rows_equal(open_table().replace(spark.range(5, 6)).read(), [(5,)])


def test_concurrent_writer_is_rejected(spark, open_table):
    first_writer = open_table()
    second_writer = open_table()
    assert not first_writer.exists and not second_writer.exists
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(2))
    assert_rows_equal(open_table().read(), [(0,)])


def test_append_allows_new_columns_but_rejects_type_changes(spark, open_table):
    old_files = open_table().append(spark.range(1)).read().inputFiles()
    open_table().append(make_df(spark, "extra STRING, id BIGINT", [("x", 1)]))
    assert_rows_equal(open_table().read(), [(0, None), (1, "x")])
    assert set(old_files) < set(open_table().read().inputFiles())
    with pytest.raises(TypeError):
        open_table().append(make_df(spark, "id STRING", [("2",)]))


def test_only_specified_partitions_are_replaced(spark, open_table):
    schema = "part INT, value STRING"
    rows = [(1, "kept"), (2, "replaced"), (3, "cleared"), (None, "cleared")]
    open_table().replace(make_df(spark, schema, rows), "part")
    open_table().replace_partitions(
        make_df(spark, schema, [(2, "new")]), "part", cleared=[3, None]
    )
    assert_rows_equal(open_table().read(), [(1, "kept"), (2, "new")])
    assert_rows_equal(
        open_table().read(lambda partition: partition == "2"), [(2, "new")]
    )
    assert open_table().read(lambda partition: False).columns == ["part", "value"]
    superseded = [
        folder.rpartition("/")[2] for folder in open_table().superseded_folders()
    ]
    assert superseded == ["part=2", "part=3", "part=__HIVE_DEFAULT_PARTITION__"]


def test_run_removes_only_its_own_superseded_files(spark, open_table):
    previous_run_location = open_table().replace(spark.range(1)).location
    table = open_table()
    current_run_location = table.replace(spark.range(2)).location
    table.replace(spark.range(3))
    assert set(table.superseded_folders()) == {
        previous_run_location,
        current_run_location,
    }
    table.discard_own_superseded()
    assert table.superseded_folders() == [previous_run_location]
    assert table.read().count() == 3


def test_warehouse_rejects_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        Warehouse(spark, str(tmp_path / "a [b]"))


def test_csv_values_round_trip(spark, tmp_path):
    rng = Random(1)

    def random_string() -> str:
        return "".join(rng.choices('",;\n\r\t\\ #0aç€\0', k=rng.randint(0, 5)))

    rows = [(random_string(), random_string()) for _ in range(500)] + [
        (None, None),
        ("a", "b"),
    ]
    table = CsvTable(spark, str(tmp_path)).replace(
        make_df(spark, "a STRING, b STRING", rows)
    )
    assert_rows_equal(table.read(), [(a or None, b or None) for a, b in rows])


def test_empty_csv_export_overwrites_previous_and_writes_header(spark, tmp_path):
    table = CsvTable(spark, str(tmp_path)).replace(
        make_df(spark, "a STRING, b STRING", [("1", "2")])
    )
    table.replace(make_df(spark, "a STRING, b STRING", []))
    assert_rows_equal(table.read().select("a", "b"), [])
    (file,) = Path(table.location.removeprefix("file:")).glob("*.csv")
    assert file.read_text() == '"a","b"\n'


def test_scratch_space_is_freed_on_release(spark):
    scratch = Scratch(spark)
    stored_df, odd_count = scratch.store_counting(
        spark.range(5, numPartitions=1), "id % 2 = 1"
    )
    file = Path(stored_df.inputFiles()[0].removeprefix("file:"))
    assert odd_count == 2 and file.exists()
    scratch.release(stored_df, spark.range(1))
    assert not file.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs://c/shared/"}
    )
    assert scratch_path(session).startswith("hdfs://c/shared/firmlake-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}))
