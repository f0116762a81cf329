"""Tests for sampling that preserves referential integrity."""

import pytest

from firmlake.operators.sampling import take_first_rows
from firmlake.plans.intake import get_quarantine_table
from firmlake.plans.reconcile import drop_orphans, build_orphan_report
from firmlake.plans.sample import CoherentSample, read_head_sites
from firmlake.sources.dumps import (
    PACKED_SCHEMA,
    DumpFolder,
    MissingDumpError,
    PackedDump,
)
from firmlake.sources.landed import make_raw_reader
from firmlake.sources.layouts import REGISTRY, SITES
from firmlake.storage.scratch import Scratch
from firmlake.storage.warehouse import REPORTS
from tests.compare import assert_rows_equal, assert_tables_equal
from tests.tables import (
    company,
    dump_record,
    make_df,
    lookup_entry,
    partner,
    site,
    write_dump,
)


@pytest.mark.parametrize("size", [0, 1, 7, 8, 30, 99])
def test_take_first_rows_across_blocks(spark, size):
    df = spark.range(30).selectExpr("id DIV 7 * 1000 AS block", "id % 7 AS line", "id")
    head_df = take_first_rows(df.repartition(4), "block", "line", size)
    assert_rows_equal(
        head_df.select("sample_position", "id"),
        [(n + 1, n) for n in range(min(size, 30))],
    )


def test_read_head_sites_preserves_file_order_across_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": 1000})
    sites = [
        site(str(99 - n), nome_fantasia="two\nlines" if n % 3 else None)
        for n in range(60)
    ]
    files = {"A.ESTABELE": [["ragged"], *sites], "B.ESTABELE": [site("other shard")]}
    head_df = read_head_sites(DumpFolder(spark, write_dump(tmp_path, files)), 25)
    assert_rows_equal(
        head_df.select("sample_position", "cnpj_basico"),
        [(n + 1, str(99 - n)) for n in range(25)],
    )


@pytest.mark.parametrize("packed", [False, True])
def test_read_head_sites_stops_early_despite_leading_malformed_rows(
    spark, tmp_path, packed
):
    rows = [["ragged"] * 9] * 100 + [
        site(str(n), nome_fantasia="a\nb") for n in range(10_000)
    ]
    delivery = DumpFolder(spark, write_dump(tmp_path, {"_A.ESTABELE": rows}))
    if packed:
        records = [
            ("_A.ESTABELE", 7 * n - 50, dump_record(SITES, r))
            for n, r in enumerate(rows)
        ]
        delivery = PackedDump(make_df(spark, PACKED_SCHEMA, records))
    head_df = read_head_sites(delivery, 5)
    assert_rows_equal(
        head_df.select("sample_position", "cnpj_basico"),
        [(n + 1, str(n)) for n in range(5)],
    )
    assert spark.read.parquet(*head_df.inputFiles()).count() < 500


def test_sample_requires_site_file(spark, tmp_path):
    with pytest.raises(MissingDumpError):
        read_head_sites(DumpFolder(spark, str(tmp_path)))


def test_export_includes_sampled_companies_and_drops_orphans(
    spark, tmp_path, warehouse
):
    files = {
        "A.ESTABELE": [
            ["cut"],
            site("1"),
            site("1", 2),
            site("orphan"),
            site(None),
            ["cut"],
        ]
        + [site("beyond")],
        "A.EMPRECSV": [company("1"), company(" orphan"), company("beyond")],
        "B.EMPRECSV": [company("1"), company(None)],
        "A.SOCIOCSV": [partner("1"), partner("orphan"), partner("beyond"), ["cut"]],
        "A.CNAECSV": [lookup_entry("1")],
        "A.NATJUCSV": [lookup_entry("2")],
    }
    delivery = DumpFolder(spark, write_dump(tmp_path / "in", files))
    sample = CoherentSample(delivery, Scratch(spark), size=4)
    exports = {name: table.read() for name, table in sample.export(warehouse).items()}
    expected_keys = {
        "estabelecimentos": ["1", "1", None],
        "empresas": ["1", "1", None],
        "socios": ["1"],
        "simples": [],
        "cnaes": ["1"],
        "naturezas": ["2"],
    }
    assert exports.keys() == expected_keys.keys()
    for name, df in exports.items():
        assert_rows_equal(
            df.select(df.columns[0]), [(key,) for key in expected_keys[name]]
        )
    assert_rows_equal(
        sample.records_per_company(),
        [
            ("1", 2, 2, 1, 0, True),
            ("orphan", 1, 0, 1, 0, False),
            (None, 1, 1, 0, 0, True),
        ],
    )
    assert_rows_equal(
        warehouse.table(REPORTS, "sample_orphans").read(),
        [("estabelecimentos", 3, 1, 1), ("socios", 1, 1, 1)],
    )
    assert_rows_equal(
        warehouse.table(REPORTS, "intake").read().filter("rejected > 0"),
        [("estabelecimentos", 1, 1, 3), ("socios", 1, 1, 1)],
    )
    assert_rows_equal(
        get_quarantine_table(warehouse, SITES).read(), [("A.ESTABELE", '"cut"')]
    )


def test_drop_orphans_is_idempotent(spark, dirty_dir):
    read_raw = make_raw_reader(spark, str(dirty_dir))
    tables = {layout.name: read_raw(layout.name) for layout in REGISTRY}
    actual_df = build_orphan_report(drop_orphans(tables, per=["dt"]), per=["dt"])
    expected_df = build_orphan_report(tables, per=["dt"]).selectExpr(
        "table_name", "dt", "kept_rows", "0L AS dropped_rows", "0L AS dropped_keys"
    )
    assert_tables_equal(actual_df, expected_df.filter("kept_rows > 0"))
