"""End-to-end pipeline tests using the library API and the CLI."""

from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from firmlake.cli import main
from firmlake.models import staging
from firmlake.models.registry import FACT
from firmlake.plans import build
from firmlake.plans.backfill import backfill
from firmlake.plans.landing import make_all_deliveries_reader
from firmlake.plans.refresh import refresh, get_run_log_table
from firmlake.queries.inputs import models, drop_audit_columns
from firmlake.run import AUDIT_COLUMNS
from firmlake.sources.dumps import DumpFolder, MissingDumpError
from firmlake.sources.landed import Timeline
from firmlake.sources.layouts import LAYOUTS
from firmlake.sources.lookup_service import CALLS_SCHEMA
from firmlake.storage.warehouse import MARTS, REPORTS, SERVING, Warehouse
from firmlake.streaming.sites import current_sites
from tests.compare import assert_rows_equal, assert_tables_equal
from tests.tables import (
    AS_OF,
    company,
    make_df,
    lookup_entry,
    moment,
    partner,
    make_in_memory_reader,
    make_run,
    site,
    write_dump,
)

LOOKUPS = {
    "d/T.CNAECSV": [lookup_entry("5611201")],
    "d/T.NATJUCSV": [lookup_entry("2062")],
}
JANUARY = {
    **LOOKUPS,
    "A.EMPRECSV": [company("1"), ["ragged"]],
    "more/B.EMPRECSV": [company("2")],
    "A.ESTABELE": [site("1"), site("orphan"), site("2")],
    "A.SOCIOCSV": [partner("1")],
    "EMPTY.SIMPLES.CSV": [],
}
FEBRUARY = {
    **LOOKUPS,
    "A.EMPRECSV": [company("1", capital_social="-5,00")],
    "A.ESTABELE": [site("1", 2)],
}


def fail_fact_step(patch, month: int) -> None:
    """Simulate an application crash in the fact step of the given month's run."""
    store_fact = build.store_fact

    def failing_store_fact(warehouse, read_raw, run, *args):
        if run.loaded_at == moment(month):
            raise ConnectionError
        store_fact(warehouse, read_raw, run, *args)

    patch.setattr(build, "store_fact", failing_store_fact)


def test_incremental_refresh_recovers_from_crash(
    spark, tmp_path, warehouse, monkeypatch
):
    def run_refresh(files, month):
        delivery = DumpFolder(spark, write_dump(tmp_path / str(month), files))
        reopened = Warehouse(spark, warehouse.path)
        return refresh(
            delivery, reopened, make_run(month), sample_size=None, catalog_prefix="two_"
        )

    def read_published_fact():
        fact_df = spark.table("two_marts.fct_active_companies")
        return fact_df.select("cnpj_basico", "qtd_estabelecimentos", "capital_social")

    result = run_refresh(JANUARY, 1)
    assert (result.report.count(), result.warnings, result.failed) == (38, 1, False)
    assert_rows_equal(
        warehouse.table(REPORTS, "intake").read().filter("rejected + orphans > 0"),
        [("empresas", 1, 0, 2), ("estabelecimentos", 0, 1, 2)],
    )

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        fail_fact_step(patch, 2)
        run_refresh(FEBRUARY, 2)
    assert_rows_equal(
        read_published_fact(), [("1", 1, Decimal(100)), ("2", 1, Decimal(100))]
    )

    assert run_refresh(FEBRUARY, 2).failed
    assert_rows_equal(
        read_published_fact(), [("1", 2, Decimal(-5)), ("2", 1, Decimal(100))]
    )
    assert spark.table("two_snapshots.capital_history").count() == 3
    assert spark.catalog.getTable("two_staging.stg_companies").tableType == "VIEW"
    assert_tables_equal(
        spark.table("two_staging.stg_companies").drop(*AUDIT_COLUMNS),
        staging.COMPANIES.build(warehouse.read_raw("empresas")),
    )
    run_log_df = get_run_log_table(warehouse).read()
    assert_rows_equal(
        run_log_df.select("site_rows", "status"), [(2, "passed"), (3, "failed")]
    )
    with pytest.raises(ValueError, match="later"):
        run_refresh(JANUARY, 1)


def test_rerun_is_idempotent_and_rejects_different_input(spark, tmp_path, warehouse):
    def run_refresh(files, run=None, sample_size=2):
        delivery = DumpFolder(spark, write_dump(tmp_path / "in", files))
        reopened = Warehouse(spark, warehouse.path)
        return refresh(delivery, reopened, run or make_run(1), sample_size=sample_size)

    first_result = run_refresh(JANUARY)
    written_paths = set((tmp_path / "warehouse").rglob("*"))
    assert_tables_equal(run_refresh(JANUARY).report, first_result.report)
    corrected_files = {**JANUARY, "A.EMPRECSV": [company("1", porte="05")]}
    other_status_run = replace(make_run(1), active_status="08")
    for args in [
        (JANUARY, None, None),
        (corrected_files,),
        (JANUARY, other_status_run),
    ]:
        with pytest.raises(ValueError, match="other input"):
            run_refresh(*args)
    assert set((tmp_path / "warehouse").rglob("*")) == written_paths
    assert get_run_log_table(warehouse).read().count() == 1


def test_delivery_without_lookups_fails_before_writing(spark, tmp_path, warehouse):
    delivery = DumpFolder(
        spark, write_dump(tmp_path / "in", {"A.ESTABELE": [site("1")]})
    )
    with pytest.raises(MissingDumpError):
        refresh(delivery, warehouse, make_run(1))
    assert not (tmp_path / "warehouse").exists()


def test_backfill_resumes_after_last_completed_delivery(spark, warehouse, monkeypatch):
    sites = [site("1"), site("1", 2, month=2)]
    read_raw = make_in_memory_reader(
        spark, empresas=[company("1")], estabelecimentos=sites
    )
    deliveries = Timeline(read_raw, LAYOUTS.values())
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        fail_fact_step(patch, 2)
        backfill(deliveries, warehouse, AS_OF)
    log_df = backfill(deliveries, Warehouse(spark, warehouse.path), AS_OF)
    assert_rows_equal(
        log_df.selectExpr(
            "month(dt)", "raw_rows", "site_rows", "fact_rows_written", "history_rows"
        ),
        [(1, 2, 1, 1, 1), (2, 2, 2, 1, 1)],
    )
    checks_df = Warehouse(spark, warehouse.path).table(REPORTS, "checks").read()
    assert_rows_equal(
        checks_df.join(log_df, "run_id").groupBy(F.month("dt")).count(),
        [(1, 38), (2, 38)],
    )


def test_cli_refresh_with_sampling_and_enrichment(spark, tmp_path, warehouse):
    calls_path = str(tmp_path / "calls")
    api_response = (1, "1", moment(1), 200, '{"situacao": "ativa"}')
    make_df(spark, CALLS_SCHEMA, [api_response]).write.parquet(calls_path)
    args = ["refresh", "--input", write_dump(tmp_path / "in", JANUARY)]
    args += [
        "--output",
        warehouse.path,
        "--loaded-at",
        "2024-01-01",
        "--sample-size",
        "2",
    ]
    assert main([*args, "--enrich", "1", "--calls", calls_path], spark) == 0
    companies_df = warehouse.table(MARTS, "dim_company").read()
    assert_rows_equal(
        companies_df.select("cnpj_basico", "situacao_api"), [("1", "ATIVA")]
    )
    assert_rows_equal(warehouse.fact.read().select("carregado_em"), [(moment(1),)])


def test_cli_runs_pipeline_steps_individually(spark, tmp_path, warehouse, capsys):
    def run_cli(*args: str) -> int:
        return main([*args, "--output", warehouse.path], spark)

    input_dir = write_dump(tmp_path / "in", JANUARY)
    assert run_cli("validate", "--input", input_dir) == 0
    assert "more/B.EMPRECSV" in capsys.readouterr().out
    assert run_cli("extract", "--input", input_dir) == 0
    assert [
        run_cli(step) for step in ("load", "land", "snapshot", "build", "check")
    ] == [0] * 5
    assert make_all_deliveries_reader(warehouse)("empresas").count() == 2
    assert run_cli("serve") == 0

    correction_dir = write_dump(
        tmp_path / "fix", {"A.EMPRECSV": FEBRUARY["A.EMPRECSV"]}
    )
    assert run_cli("load", "--files", correction_dir) == 0
    assert [
        run_cli("snapshot"),
        run_cli("build", "--full-refresh"),
        run_cli("serve"),
    ] == [0] * 3
    assert run_cli("check") == 1
    assert warehouse.history.read().count() == 3
    assert_rows_equal(
        warehouse.table(SERVING, "summary_by_state_activity").read(),
        [("SP", "5611201", 1, 1, Decimal(-5))],
    )
    serving_df = warehouse.table(SERVING, FACT).read()
    assert_tables_equal(serving_df.drop("month_start"), warehouse.fact.read())

    capsys.readouterr()
    run_cli("superseded")
    assert "/raw/empresas/write=" in capsys.readouterr().out


def test_cli_query_saves_result(spark, tmp_path, dirty_dir):
    output_path = str(tmp_path / "result")
    main(
        [
            "query",
            "loads.high_water_mark",
            "--data",
            str(dirty_dir),
            "--save",
            output_path,
        ],
        spark,
    )
    assert spark.read.parquet(output_path).count() == 4


def test_cli_stream_matches_batch_model(spark, dirty_dir, warehouse):
    feed_path = str(dirty_dir / "estabelecimentos.parquet")
    assert (
        main(
            ["stream", "sites", "--feed", feed_path, "--output", warehouse.path], spark
        )
        == 0
    )
    assert_tables_equal(
        current_sites(warehouse), models(spark, str(dirty_dir))["stg_sites"]
    )


def test_cli_bootstrap_builds_fact_table(spark, dirty_dir, warehouse):
    args = ["--data", str(dirty_dir), "--output", warehouse.path, "--as-of", str(AS_OF)]
    assert main(["bootstrap", *args], spark) == 0
    assert_tables_equal(
        drop_audit_columns(warehouse.fact), models(spark, str(dirty_dir))[FACT]
    )
