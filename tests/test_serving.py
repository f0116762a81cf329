"""Tests for landing, monthly partitions, segment queries and the tokenized partner export."""

from datetime import date
from urllib.parse import unquote, urlsplit

import pyarrow.parquet as pq
import pytest

from firmlake.cli import main
from firmlake.models import staging
from firmlake.models.registry import FACT, Models
from firmlake.plans import landing
from firmlake.plans.privacy import export_partners, get_token_vault
from firmlake.plans.publish import publish_serving_tables
from firmlake.plans.serving import get_company_segment, serve, write_clustered_model
from firmlake.queries.inputs import models
from firmlake.queries.serving import (
    publish_partitioned_tables,
    restricted_partner_export,
)
from firmlake.storage.layout import Clustering
from firmlake.storage.warehouse import LANDING, REPORTS, SERVING, Warehouse
from tests.compare import assert_rows_equal, assert_tables_equal
from tests.tables import (
    AS_OF,
    company,
    make_df,
    partner,
    make_in_memory_reader,
    site,
    write_dump,
)

BY_MONTH = Clustering("day", ("state",), "id")


def files_in(df, path_fragment: str) -> set[str]:
    return {file for file in df.inputFiles() if path_fragment in file}


def test_relanding_delivery_overwrites_only_its_partition(spark, warehouse):
    def land_and_read(rows):
        landing.land(
            warehouse,
            {"empresas": make_in_memory_reader(spark, empresas=rows)("empresas")},
        )
        return landing.make_all_deliveries_reader(warehouse)("empresas")

    before_df = land_and_read(
        [company("april", 4), company("may", 5), company("wrong", 6)]
    )
    after_df = land_and_read([company("right", 6)])
    assert_rows_equal(
        after_df.select("cnpj_basico"), [("april",), ("may",), ("right",)]
    )
    assert (
        files_in(before_df, "dt=2024-05-01")
        == files_in(after_df, "dt=2024-05-01")
        != set()
    )
    parquet_df = spark.read.parquet(warehouse.table(LANDING, "empresas").path)
    assert_rows_equal(
        parquet_df.select("cnpj_basico"), [("april",), ("may",), ("right",)]
    )

    read_recent = landing.make_recent_deliveries_reader(warehouse, AS_OF)
    assert_rows_equal(
        read_recent("empresas").select("cnpj_basico"), [("may",), ("right",)]
    )
    assert_rows_equal(read_recent("socios"), [])


def test_ingest_reports_landed_files_and_overwrites_delivery_date(
    spark, tmp_path, warehouse
):
    def ingest(dir_name: str, files: dict) -> None:
        args = [
            "--input",
            write_dump(tmp_path / dir_name, files),
            "--output",
            warehouse.path,
        ]
        assert main(["ingest", *args, "--delivery", "2024-07-08"], spark) == 0

    ingest(
        "first",
        {"A.CNAECSV": [["1", "old"], ["cut"]], "A.EMPRECSV": [company("1"), ["cut"]]},
    )
    ingest(
        "second",
        {"_x/B.CNAECSV": [["2", '5"'], ["3", None], ["cut"]], "A.SOCIOCSV": []},
    )
    assert_rows_equal(
        warehouse.table(REPORTS, "landed_files").read(),
        [("_x/B.CNAECSV", "cnaes", 2, 1, 1, 4), ("A.SOCIOCSV", "socios", 0, 0, 0, 0)],
    )
    assert landing.make_all_deliveries_reader(warehouse)("empresas").isEmpty()


def test_catalog_tables_expose_current_partitions_and_support_pruning(spark, warehouse):
    def publish(start_dates: dict[str, str]) -> None:
        sites = [
            site(key, data_inicio_atividade=day) for key, day in start_dates.items()
        ]
        companies = [company(key, month) for key in start_dates for month in (4, 5)]
        read_raw = make_in_memory_reader(
            spark, empresas=companies, estabelecimentos=sites
        )
        landing.land(warehouse, {"empresas": read_raw("empresas")})
        write_clustered_model(warehouse, FACT, Models(read_raw, AS_OF)[FACT])
        publish_serving_tables(warehouse, AS_OF, "sql_")

    publish({"1": "20190505", "2": "20200115"})
    publish({"1": "20210505", "2": "20200115", "3": "0"})
    fact_df = spark.table(f"sql_marts.{FACT}")
    assert_rows_equal(
        fact_df.select("month_start"),
        [(date(2021, 5, 1),), (date(2020, 1, 1),), (None,)],
    )
    assert_rows_equal(
        spark.sql("SHOW PARTITIONS sql_raw.empresas"), [("dt=2024-05-01",)]
    )
    january_df = fact_df.filter("month_start = '2020-01-01'")
    assert set(january_df.inputFiles()) == files_in(january_df, "=2020-01-01") != set()
    assert landing.make_all_deliveries_reader(warehouse)("empresas").count() == 6


def test_clustering_sorts_within_files_and_splits_skewed_partition(spark, warehouse):
    df = spark.range(3000).selectExpr(
        "id",
        "IF(id % 10 = 0, make_date(2020, 1 + int(id % 3), 5), NULL) AS day",
        "IF(id % 4 = 0, string(id % 7), 'SP') AS state",
    )
    stored_df = BY_MONTH.write(warehouse.table(SERVING, "sorted"), df).read()
    states_per_file = [
        pq.ParquetFile(unquote(urlsplit(file).path)).read()["state"].to_pylist()
        for file in stored_df.inputFiles()
    ]
    assert all(states == sorted(states) for states in states_per_file)
    assert (
        sum(map(len, states_per_file)) == 3000 and max(map(len, states_per_file)) < 1000
    )


def test_only_changed_months_are_rewritten(spark, warehouse):
    schema = "id INT, day DATE, state STRING"
    old_rows = [
        (1, date(2020, 1, 9), None),
        (2, date(2020, 2, 9), "SP"),
        (3, None, "SP"),
    ]
    new_rows = [
        (1, date(2020, 1, 9), None),
        (2, date(2020, 3, 9), "SP"),
        (3, None, "RJ"),
    ]
    table = BY_MONTH.write(
        warehouse.table(SERVING, "monthly"), make_df(spark, schema, old_rows)
    )
    january_files = files_in(table.read(), "=2020-01-01")

    rewritten_months = BY_MONTH.rewrite_changed_months(
        table, make_df(spark, schema, new_rows)
    )
    assert set(rewritten_months) == {date(2020, 2, 1), date(2020, 3, 1), None}
    assert_rows_equal(table.read().drop("month_start"), new_rows)
    assert files_in(table.read(), "=2020-01-01") == january_files != set()
    assert (
        spark.read.parquet(table.path).count() == 3 and table.superseded_folders() == []
    )
    assert (
        BY_MONTH.rewrite_changed_months(table, make_df(spark, schema, new_rows)) == []
    )


def test_segment_query_prunes_earlier_months_and_requires_date_bound(spark, warehouse):
    start_dates = {
        "1": "20141231",
        "2": "20150114",
        "3": "20150115",
        "4": "20300101",
        "5": "0",
    }
    read_raw = make_in_memory_reader(
        spark,
        empresas=[company(key) for key in start_dates],
        estabelecimentos=[
            site(key, data_inicio_atividade=day) for key, day in start_dates.items()
        ],
    )
    fact_table = write_clustered_model(warehouse, FACT, Models(read_raw, AS_OF)[FACT])
    segment_df = get_company_segment(fact_table, "SP", "5611201", date(2015, 1, 15))
    assert_rows_equal(segment_df.select("cnpj_basico"), [("3",), ("4",)])
    assert set(segment_df.inputFiles()) == files_in(segment_df, "=2015-") | files_in(
        segment_df, "=2030-"
    )
    with pytest.raises(ValueError, match="date bound"):
        get_company_segment(fact_table, "SP", "5611201", None)


def test_tokens_replace_names_and_are_stable_across_exports(spark, warehouse):
    def export_tokens(names: dict) -> dict:
        rows = [partner(key, nome_socio=name) for key, name in names.items()]
        partners_df = staging.PARTNERS.build(
            make_in_memory_reader(spark, socios=rows)("socios")
        )
        exported_df = export_partners(
            Warehouse(spark, warehouse.path), partners_df
        ).read()
        assert "nome_socio" not in exported_df.columns
        return dict(exported_df.select("cnpj_basico", "name_token").collect())

    first = export_tokens({"1": "Ana Lima"})
    second = export_tokens(
        {"1": "Bia Melo", "2": " ana  lima", "3": "Ana Lima", "4": None}
    )
    assert (
        first["1"] == second["2"] == second["3"] != second["1"] and second["4"] is None
    )
    assert_rows_equal(
        get_token_vault(warehouse).read(),
        [("ANA LIMA", second["2"]), ("BIA MELO", second["1"])],
    )


def test_token_vault_detokenizes_all_names(spark, dirty_dir, warehouse):
    partners_df = models(spark, str(dirty_dir))["stg_partners"]
    exported_df = export_partners(warehouse, partners_df).read()
    restored_df = exported_df.join(
        get_token_vault(warehouse).read(), "name_token", "left"
    ).drop("name_token")
    assert_tables_equal(restored_df, partners_df.select(*restored_df.columns))
    assert_tables_equal(restricted_partner_export(spark, str(dirty_dir)), exported_df)


def test_serving_does_not_rescan_raw_tables(spark, dirty_dir, monkeypatch):
    input_files = []

    def serve_spy(warehouse, sources):
        input_files.extend(file for df in sources.values() for file in df.inputFiles())
        serve(warehouse, sources)

    monkeypatch.setattr("firmlake.plans.serving.serve", serve_spy)
    assert publish_partitioned_tables(spark, str(dirty_dir), "once_").count() > 0
    assert input_files and not [file for file in input_files if str(dirty_dir) in file]
