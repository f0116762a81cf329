"""Sites, fact and history over several loads."""

from dataclasses import replace
from decimal import Decimal
from threading import Barrier

import pytest

from firmlake.models.history import build_history_from_deliveries
from firmlake.models.registry import FACT, Models
from firmlake.plans.backfill import replay_deliveries, make_parallel_step
from firmlake.plans.build import store_fact, store_history, store_sites
from firmlake.plans.end_state import compute_end_states
from firmlake.plans.landing import make_all_deliveries_reader, land
from firmlake.plans.load import replace_raw
from firmlake.plans.publish import publish_tables
from firmlake.plans.refresh import transform
from firmlake.plans.repair import reprocess_delivery
from firmlake.plans.retraction import get_exact_fact_table, maintain_exact_fact
from firmlake.queries.loads_sql import UPSERT_SITES
from firmlake.run import AUDIT_COLUMNS
from firmlake.sources.landed import Timeline, make_raw_reader
from firmlake.sources.layouts import COMPANIES, REGISTRY, SITES
from firmlake.storage.buckets import Buckets
from firmlake.storage.keyed import BUCKETS_SETTING, KeyedTable
from firmlake.storage.scratch import Scratch
from firmlake.storage.warehouse import MARTS, STAGING, Warehouse
from tests.compare import assert_rows_equal, assert_tables_equal, run_sql
from tests.tables import (
    AS_OF,
    company,
    moment,
    partner,
    make_in_memory_reader,
    make_run,
    site,
)


def test_sites_are_replaced_added_kept_or_lost(spark, warehouse):
    first = [
        site("replaced"),
        site("absent"),
        site("late"),
        site("keyless", cnpj_dv=None),
    ]
    second = [
        site("replaced", month=2, uf="RJ"),
        site("new", month=2),
        site("late", month=1, uf="AC"),
        site("keyless", month=2, cnpj_dv=None),
    ]
    runs = make_run(1), make_run(2)
    for rows, run in zip((first, second), runs, strict=True):
        store_sites(warehouse, make_in_memory_reader(spark, estabelecimentos=rows), run)
    old, new = (run.run_id for run in runs)
    expected = [("replaced", "RJ", new), ("absent", "SP", old), ("late", "SP", old)]
    expected += [("new", "SP", new), ("keyless", "SP", old), ("keyless", "SP", new)]
    assert_rows_equal(
        warehouse.sites.read().select("cnpj_basico", "uf", "run_id"), expected
    )

    location = warehouse.sites.location
    store_sites(
        warehouse, make_in_memory_reader(spark, estabelecimentos=second), make_run(3)
    )
    assert (warehouse.sites.location, warehouse.sites.notes["written"]) == (location, 0)


@pytest.mark.parametrize(("threshold", "buckets"), [("-1", 5), ("10m", 1)])
def test_buckets_change_no_row(
    spark, dirty_dir, warehouse, configure, threshold, buckets
):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": threshold, BUCKETS_SETTING: buckets}
    )
    deliveries = Timeline(make_raw_reader(spark, str(dirty_dir)), [SITES])
    replay_deliveries(deliveries, warehouse, make_run(1), [store_sites])
    assert (
        warehouse.sites.notes["buckets"] == len(warehouse.sites.partitions) == buckets
    )
    assert_tables_equal(
        warehouse.sites.read().drop(*AUDIT_COLUMNS), run_sql(UPSERT_SITES, dirty_dir)
    )
    assert spark.catalog.listTables("default") == []


def test_one_changed_site_rewrites_one_folder_and_may_bring_a_column(
    spark, warehouse, configure
):
    def load(run, sites):
        companies = [company(str(number)) for number in range(80)]
        raw = make_in_memory_reader(spark, empresas=companies, estabelecimentos=sites)
        store_sites(warehouse, raw, run)
        store_fact(warehouse, raw, run)
        publish_tables(warehouse, [(STAGING, "stg_sites"), (MARTS, FACT)], "wide_")
        return {
            *warehouse.sites.partitions.values(),
            *warehouse.fact.partitions.values(),
        }

    before = load(
        make_run(1), [site(str(number), bairro="old") for number in range(80)]
    )
    configure({"spark.sql.shuffle.partitions": 3})
    wider = {
        "site_columns": {"bairro": "upper(bairro)"},
        "fact_measures": {"first": "min(bairro)"},
    }
    after = load(replace(make_run(2), **wider), [site("7", month=2, bairro="new")])
    assert (len(before), len(after - before)) == (16, 2)
    expected = [(str(number), "NEW" if number == 7 else None) for number in range(80)]
    assert_rows_equal(
        spark.sql("SELECT cnpj_basico, bairro FROM wide_staging.stg_sites"), expected
    )
    assert_rows_equal(
        spark.sql(f"SELECT cnpj_basico, first FROM wide_marts.{FACT}"), expected
    )


def test_buckets_in_plain_partitions_need_no_rebuild(spark, warehouse):
    numbers = KeyedTable(warehouse.sites, ("id",))
    numbers.table.replace(
        spark.range(99), Buckets(5, numbers.key).number, {"buckets": 5}
    )
    for position, ends in enumerate([(99, 100), (50, 200), (150, 300)]):
        numbers.merge(spark.range(*ends), lambda rows: rows.distinct(), position)
        assert_tables_equal(numbers.table.read(), spark.range(ends[1]))
    assert len(numbers.table.read().inputFiles()) == 5


def test_a_stopped_rewrite_leaves_the_rows_and_no_catalog_table(spark, warehouse):
    def fail(stored, batch):
        return stored.union(batch).filter(
            "assert_true(id != 70, 'made up for the test') IS NULL"
        )

    numbers = KeyedTable(warehouse.sites, ("id",))
    numbers.rebuild(spark.range(50), {})
    with Scratch(spark) as scratch, pytest.raises(Exception, match="made up"):
        numbers.rewrite(numbers.stage(spark.range(40, 80), scratch), fail, {})
    assert_tables_equal(Warehouse(spark, warehouse.path).sites.read(), spark.range(50))
    assert spark.catalog.listTables("default") == []


def test_closed_versions_are_written_once(spark, warehouse):
    def closed_files_after(month: int) -> set[str]:
        raw = make_in_memory_reader(
            spark, empresas=[company("1", month, capital_social=str(month))]
        )
        store_history(warehouse, raw, make_run(month))
        warehouse.discard_own_superseded()
        return set(warehouse.history.read(lambda end: end is not None).inputFiles())

    assert closed_files_after(1) < closed_files_after(2) < closed_files_after(3)
    assert warehouse.history.read().count() == warehouse.history.notes["rows"] == 3


def test_a_repair_undoes_what_a_faulty_delivery_did_to_later_ones(spark, warehouse):
    def stored() -> list:
        reopened = Warehouse(spark, warehouse.path)
        return [
            table.location
            for table in (reopened.history, reopened.sites, reopened.fact)
        ]

    # The made-up fault is a stamp in the future, which hides the sites of March.
    sites = [
        site("kept"),
        site("bogus", month=2, carregado_em=moment(9)),
        site("hidden", month=3),
    ]
    companies = [company(key) for key in ("kept", "bogus", "hidden")]
    raw = make_in_memory_reader(spark, empresas=companies, estabelecimentos=sites)
    land(warehouse, {layout.name: raw(layout.name) for layout in REGISTRY})
    steps = [store_history, store_sites, store_fact]
    replay_deliveries(
        Timeline(make_all_deliveries_reader(warehouse), REGISTRY),
        warehouse,
        make_run(1),
        steps,
    )
    untouched = warehouse.fact.read().filter("cnpj_basico = 'kept'").collect()

    corrected = {SITES.name: make_in_memory_reader(spark)(SITES.name)}
    changes = reprocess_delivery(warehouse, moment(2).date(), corrected, make_run(1))
    effects = [("bogus", 1, 0, 0), ("hidden", 0, 1, 1)]
    assert_rows_equal(
        changes, [(model, *effect) for model in ("sites", "fact") for effect in effects]
    )
    assert (
        warehouse.fact.read().filter("cnpj_basico != 'hidden'").collect() == untouched
    )
    repaired = stored()
    assert_rows_equal(
        reprocess_delivery(warehouse, moment(2).date(), corrected, make_run(1)), []
    )
    assert stored() == repaired


def test_an_empty_target_takes_everything(spark, warehouse):
    store_sites(
        warehouse,
        make_in_memory_reader(spark, estabelecimentos=[site(" ", month=5)]),
        make_run(5),
    )
    store_sites(
        warehouse,
        make_in_memory_reader(spark, estabelecimentos=[site("1")]),
        make_run(6),
    )
    assert warehouse.sites.read().count() == 1


def test_the_fact_follows_reloaded_sites_until_a_full_refresh(spark, warehouse):
    keys = ("grows", "closes", "quiet")
    first = make_in_memory_reader(
        spark,
        empresas=[company(key) for key in keys],
        estabelecimentos=[site(key) for key in keys],
    )
    second = make_in_memory_reader(
        spark,
        empresas=[company(key, 2) for key in keys],
        estabelecimentos=[
            site("grows", 2, 2),
            site("closes", 1, 2, situacao_cadastral="08"),
        ],
        socios=[partner(key, month=2) for key in keys],
    )

    def load(raw, month, full_refresh=False):
        store_sites(warehouse, raw, make_run(month), full_refresh)
        store_fact(warehouse, raw, make_run(month), full_refresh)
        return warehouse.fact.read().select(
            "cnpj_basico", "qtd_estabelecimentos", "qtd_socios"
        )

    load(first, 1)
    assert_rows_equal(
        load(second, 2), [("grows", 2, 1), ("closes", 1, 0), ("quiet", 1, 0)]
    )
    assert_rows_equal(load(second, 2, full_refresh=True), [("grows", 1, 1)])


def test_history_opens_a_version_only_for_capital_or_size(spark, warehouse):
    raw = make_in_memory_reader(
        spark,
        empresas=[
            *(company(key) for key in ("returns", "renamed", "vanishes", "unknown")),
            company("returns", 2, capital_social="200,00"),
            company("returns", 3),
            company("renamed", 2, razao_social="Outra", capital_social="100.0"),
            company("unknown", 2, capital_social=None),
            company("unknown", 3, capital_social="?"),
        ],
    )
    deliveries = Timeline(raw, [COMPANIES])
    replay_deliveries(deliveries, warehouse, make_run(1), [store_history])
    restarted = Warehouse(spark, warehouse.path)
    replay_deliveries(deliveries, restarted, make_run(1), [store_history])

    history = restarted.history.read()
    assert_rows_equal(
        history.select(
            "cnpj_basico", "razao_social", "capital_social", "valid_from", "valid_to"
        ),
        [
            ("returns", "FIRMA", Decimal(100), moment(1), moment(2)),
            ("returns", "FIRMA", Decimal(200), moment(2), moment(3)),
            ("returns", "FIRMA", Decimal(100), moment(3), None),
            ("renamed", "FIRMA", Decimal(100), moment(1), None),
            ("vanishes", "FIRMA", Decimal(100), moment(1), None),
            ("unknown", "FIRMA", Decimal(100), moment(1), moment(2)),
            ("unknown", "FIRMA", None, moment(2), None),
        ],
    )
    assert history.select("version_id").distinct().count() == 7
    assert_tables_equal(build_history_from_deliveries(raw(COMPANIES.name)), history)


def test_retraction_rewrites_its_state_only_once_that_has_doubled(spark, warehouse):
    def files_and_rows_after(month: int) -> tuple[set[str], int]:
        companies = [
            company("1", at, capital_social=str(at)) for at in range(1, month + 1)
        ]
        raw = make_in_memory_reader(
            spark, empresas=companies, estabelecimentos=[site("1")]
        )
        maintain_exact_fact(Timeline(raw, REGISTRY), warehouse, AS_OF)
        assert_rows_equal(
            get_exact_fact_table(warehouse).read().select("capital_social"),
            [(Decimal(month),)],
        )
        state = warehouse.table(STAGING, "exact_stg_companies").read()
        return set(state.inputFiles()), state.count()

    files, rows = zip(*map(files_and_rows_after, (1, 2, 3)), strict=True)
    assert files[0] < files[1]
    assert rows == (1, 2, 1)


def test_retraction_follows_sites_that_another_company_takes_over(spark, warehouse):
    raw = make_in_memory_reader(
        spark,
        empresas=[company(key) for key in ("7", "007", "keyless", "rival", "same")],
        estabelecimentos=[
            site("7"),
            site("keyless", cnpj_dv=None),
            site("same"),
            site("007", month=2),
            site("rival", month=2, cnpj_ordem=None),
            site("same", month=2),
        ],
    )
    deliveries = Timeline(raw, REGISTRY)
    maintain_exact_fact(deliveries, warehouse, AS_OF)
    log = maintain_exact_fact(deliveries, Warehouse(spark, warehouse.path), AS_OF)
    actions = {"7": "delete", "keyless": "delete", "007": "insert", "rival": "insert"}
    assert_rows_equal(
        log.filter("month(dt) = 2").select("cnpj_basico", "action"),
        [*actions.items(), ("same", "restamp")],
    )
    assert_tables_equal(
        get_exact_fact_table(warehouse).read().drop(*AUDIT_COLUMNS),
        Models(raw, AS_OF)[FACT],
    )


def test_a_delivery_in_one_split_is_dealt_out_to_several_tasks(spark):
    day = "IF(id < 60000, DATE '2024-01-01', DATE '2024-02-01') AS dt"
    landed = spark.range(80_000, numPartitions=1).selectExpr("id", day)
    newest = Timeline(lambda _: landed, [SITES]).latest()(SITES.name)
    figures = newest.selectExpr("*", "spark_partition_id() AS task").selectExpr(
        "count(*) AS rows",
        "count(DISTINCT id) AS ids",
        "min(id)",
        "count(DISTINCT task) AS tasks",
    )
    assert_rows_equal(
        figures,
        [(20_000, 20_000, 60_000, min(2, spark.sparkContext.defaultParallelism))],
    )


def test_chains_run_at_once_and_a_failure_stops_only_its_own(spark, warehouse):
    both_started = Barrier(2, timeout=60)
    finished = []

    def meet(*_):
        both_started.wait()

    def fail(*_):
        raise OSError("made up for the test")

    step = make_parallel_step(
        [meet, fail, lambda *_: finished.append("first")],
        [meet, lambda *_: finished.append("second")],
    )
    with pytest.raises(OSError, match="made up"):
        step(warehouse, make_in_memory_reader(spark), make_run(1))
    assert finished == ["second"]


def test_a_run_merges_sites_and_history_at_the_same_time(spark, warehouse, monkeypatch):
    both_started = Barrier(2, timeout=60)
    for step in (store_history, store_sites):

        def after_meeting(*arguments, step=step):
            both_started.wait()
            step(*arguments)

        monkeypatch.setattr(f"firmlake.plans.refresh.{step.__name__}", after_meeting)
    raw = make_in_memory_reader(
        spark, empresas=[company("1")], estabelecimentos=[site("1")]
    )
    replace_raw(warehouse, {layout.name: raw(layout.name) for layout in REGISTRY})
    transform(warehouse, make_run(1))
    for table in (warehouse.history, warehouse.sites, warehouse.fact):
        assert_rows_equal(table.read().select("cnpj_basico"), [("1",)])
        assert table.superseded_folders() == []


def test_end_states_equal_a_replay_but_rewrite_no_table(spark, warehouse, monkeypatch):
    # February raises only the sites' mark, so the fact takes "waits" up in March, without a site.
    sites = [site("7"), site("grows"), site("closes"), site("keyless", cnpj_dv=None)]
    sites += [site("closes", month=2, situacao_cadastral="08"), site("waits", month=2)]
    sites += [
        site("007", month=4),
        site("grows", 2, 4),
        site("keyless", month=4, cnpj_dv=None),
    ]
    sites += [
        site("late", month=4, carregado_em=moment(2)),
        site(" ", carregado_em=moment(9)),
    ]
    companies = [company(key) for key in ("7", "grows", "closes", "keyless")]
    companies += [
        company("waits", 3),
        *(company(key, 4) for key in ("007", "grows", "late")),
    ]
    raw = make_in_memory_reader(spark, empresas=companies, estabelecimentos=sites)
    replay_deliveries(
        Timeline(raw, REGISTRY),
        warehouse,
        make_run(1),
        [store_history, store_sites, store_fact],
    )
    assert warehouse.fact.read().filter("cnpj_basico IN ('waits', 'late')").count() == 1

    monkeypatch.delattr("firmlake.storage.table.Table._write")
    with Scratch(spark) as scratch:
        states = compute_end_states(raw, make_run(1), scratch)
        for name in ("history", "sites", "fact"):
            state, table = states[name], getattr(warehouse, name)
            assert_tables_equal(
                state.rows.drop(*AUDIT_COLUMNS), table.read().drop(*AUDIT_COLUMNS)
            )
            assert state.notes == {
                key: table.notes[key] for key in {*table.notes} - {"buckets"}
            }
