"""Tests for reports and audits using handcrafted inputs and manually calculated results."""

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from firmlake.queries import estimates, loads, networks, quality, reports, serving
from firmlake.sources.layouts import LAYOUTS
from firmlake.sources.lookup_service import CALLS_SCHEMA
from tests.compare import assert_rows_equal
from tests.tables import (
    make_arrow_table,
    company,
    lookup_entry,
    moment,
    partner,
    site,
    tax_option,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given rows; omitted tables are empty."""

    def run_query(query, **tables):
        schemas = {name: layout.landed_schema for name, layout in LAYOUTS.items()}
        for name, schema in {
            **schemas,
            "api_respostas": StructType.fromDDL(CALLS_SCHEMA),
        }.items():
            pq.write_table(
                make_arrow_table(schema, tables.get(name, [])),
                tmp_path / f"{name}.parquet",
            )
        return query(spark, str(tmp_path))

    return run_query


def with_companies(sites: list[dict]) -> dict:
    return {
        "empresas": [company(row["cnpj_basico"]) for row in sites],
        "estabelecimentos": sites,
    }


def closed(
    key: str,
    status_date: str | None,
    site_number: int = 1,
    status: str = "08",
    **fields,
) -> dict:
    return site(
        key,
        site_number,
        situacao_cadastral=status,
        data_situacao_cadastral=status_date,
        **fields,
    )


def capital_by_month(key: str, amounts: dict[int, int]) -> list[dict]:
    return [
        company(key, month, capital_social=str(amount))
        for month, amount in amounts.items()
    ]


def test_opening_cohorts_compare_year_over_year(run):
    start_dates = ["20200131", "20210101", "20210131", "20230105"]
    sites = [
        site(str(i), data_inicio_atividade=day) for i, day in enumerate(start_dates)
    ]
    sites += [closed("8", None, data_inicio_atividade="20210115")]
    sites += [site("9", data_inicio_atividade="0")]
    assert_rows_equal(
        run(reports.opening_cohorts, **with_companies(sites)),
        [
            ("SP", date(2020, 1, 1), 1, 1, 1.0, 0, None),
            ("SP", date(2021, 1, 1), 3, 2, 2 / 3, 1, 2.0),
            ("SP", date(2023, 1, 1), 1, 1, 1.0, 0, None),
        ],
    )


def test_rolling_12_month_closure_window_includes_empty_months(run):
    closure_dates = ["20200110", "20200125", "20201231", "20210101", None]
    sites = [closed(str(i), day) for i, day in enumerate(closure_dates)]
    sites += [closed("9", "20200125", status="02")]
    assert_rows_equal(
        run(reports.closures_by_month, estabelecimentos=sites),
        [
            ("SP", "08", date(2020, 1, 1), 2, 2, 10.0),
            ("SP", "08", date(2020, 12, 1), 1, 3, 351.0),
            ("SP", "08", date(2021, 1, 1), 1, 2, 352.0),
        ],
    )


def test_late_arriving_status_is_ordered_by_load_timestamp(run):
    statuses = {1: "02", 3: None, 4: "02", 5: "02"}
    sites = [
        site("1", month=month, situacao_cadastral=code)
        for month, code in statuses.items()
    ]
    sites += [site("1", month=6, situacao_cadastral="03", carregado_em=moment(2))]
    assert_rows_equal(
        run(reports.status_transitions, estabelecimentos=sites).drop(
            "cnpj", "status_date"
        ),
        [
            (moment(2), moment(1), "02", "03", False),
            (moment(4), moment(2), "03", "02", True),
        ],
    )


def test_portfolio_maturity_uses_exact_median(run):
    start_dates = ["20241231", "20230101", "20220101", "20150101", "0"]
    sites = [
        site(str(i), data_inicio_atividade=day) for i, day in enumerate(start_dates)
    ]
    tables = {
        "simples": [tax_option("0"), tax_option("1", opcao_mei="S")],
        **with_companies(sites),
    }
    assert_rows_equal(
        run(reports.portfolio_maturity, naturezas=[lookup_entry("2062")], **tables),
        [("SP", "ENTIDADES EMPRESARIAIS", "MICRO EMPRESA", 5, 3.0, 1.5, 0.4, 0.2)],
    )


def test_each_rollup_level_sums_to_grand_total(run):
    codes = ["5611201", "5620101", "4711302"]
    sites = [site(str(i), cnae_fiscal_principal=code) for i, code in enumerate(codes)]
    tables = {"cnaes": list(map(lookup_entry, codes[:2])), **with_companies(sites)}
    rollup_df = run(reports.activity_hierarchy_rollup, **tables)
    widths = {"subclass": 7, "class": 5, "group": 3}
    expected = [
        (level, code[:width], 1)
        for level, width in widths.items()
        for code in codes[:2]
    ]
    expected += [(level, None, 1) for level in (*widths, "division", "section")]
    expected += [("division", "56", 2), ("section", "I", 2), ("total", None, 3)]
    assert_rows_equal(
        rollup_df,
        [(level, code, n, n, Decimal(100 * n)) for level, code, n in expected],
    )


def test_top_companies_breaks_ties_by_smallest_key(run):
    capital_by_key = {**{f"a{i}": "10" for i in range(9)}, "c": "5", "b": "5", "z": "0"}
    top_companies_df = run(
        reports.top_companies_by_segment,
        empresas=[
            company(key, capital_social=amount)
            for key, amount in capital_by_key.items()
        ],
        estabelecimentos=list(map(site, capital_by_key)),
    )
    expected = [(i + 1, f"a{i}", 0.1) for i in range(9)] + [(10, "b", 0.05)]
    assert_rows_equal(
        top_companies_df.select("place", "cnpj_basico", "capital_share"), expected
    )


def test_history_window_excludes_adjacent_non_overlapping_versions(run):
    companies = capital_by_month("1", {1: 10, 3: 20, 4: 30, 5: 40}) + capital_by_month(
        "2", {2: 7}
    )
    assert_rows_equal(
        run(reports.history_window, empresas=companies).drop("cod_porte"),
        [
            ("1", moment(3), moment(4), 20, 10),
            ("1", moment(4), moment(5), 30, 20),
            ("2", moment(3), moment(5), 7, None),
        ],
    )


def test_size_migration_summarizes_capital_changes(run):
    changes = {"up": "150", "down": "80", "unknown": None}
    companies = [
        company(key, 2, porte="03", capital_social=amount)
        for key, amount in changes.items()
    ]
    companies += [*map(company, changes), company("new", 2)]
    migrations_df = run(reports.size_migration, empresas=companies)
    assert_rows_equal(migrations_df, [(moment(2), "01", "03", 3, 1, 1, 30)])


def test_capital_at_closure_uses_version_starting_on_closure_date(run):
    closure_dates = ["20240131", "20240229", "20240301"]
    sites = [closed("1", day, i) for i, day in enumerate(closure_dates)]
    companies = capital_by_month("1", {2: 10, 3: 20})
    closures_df = run(
        reports.capital_at_closure, empresas=companies, estabelecimentos=sites
    )
    assert_rows_equal(
        closures_df.select("closed_on", "capital_social"),
        [(date(2024, 1, 31), None), (date(2024, 2, 29), 10), (date(2024, 3, 1), 20)],
    )


def test_survival_right_censors_open_companies(run):
    sites = [
        closed("early", "20201231"),
        closed("late", "20210101"),
        closed("late", "20220101", 2),
    ]
    sites += [
        site("young", data_inicio_atividade="20230101"),
        closed("future", "20240701"),
    ]
    sites += [closed("undated", None), closed("backwards", "20190101")]
    assert_rows_equal(
        run(reports.company_survival, **with_companies(sites)).drop("cod_secao"),
        [
            (0, 4, 1, 0.75),
            (1, 3, 0, 0.75),
            (2, 2, 1, 0.375),
            (3, 1, 0, 0.375),
            (4, 1, 0, 0.375),
        ],
    )


def test_lookup_returns_one_row_per_known_or_unknown_company(run):
    names = ["Rui", None, "Eva", "Rui"]
    result_df = run(
        serving.company_lookup,
        api_respostas=[{"cnpj_basico": key} for key in ("1", " 1 ", "unknown", "")],
        empresas=[*capital_by_month("1", {1: 10, 2: 20, 3: 20}), company("unasked")],
        socios=[partner("1", str(i), nome_socio=name) for i, name in enumerate(names)],
    )
    assert_rows_equal(
        result_df,
        [
            ("1", 4, ["EVA", "RUI", "RUI"], 2, 10, 20, moment(2)),
            ("unknown", 0, [], 0, None, None, None),
        ],
    )


def test_incremental_drift_detects_stale_missing_and_different_rows(run):
    sites = [
        site("closes"),
        site("closes", month=2, situacao_cadastral="08"),
        site("same"),
    ]
    sites += [site("late", month=2, carregado_em=moment(1)), site("joined")]
    partners = [partner("joined", month=2)]
    assert_rows_equal(
        run(quality.incremental_drift, socios=partners, **with_companies(sites)),
        [
            ("closes", "stale", None),
            ("late", "missing", None),
            ("joined", "different", "qtd_socios"),
        ],
    )


def test_api_registry_mismatch_ignores_nulls(run):
    matching_fields = {
        "situacao": "ativa",
        "abertura": "15/01/2020",
        "atividade_principal": "56.11-2-01",
    }
    api_responses = [
        company("same", capital_social="100.00", **matching_fields),
        company("richer", capital_social="100.01", **matching_fields),
        company("closed", capital_social=None, situacao="BAIXADA"),
        company("silent", capital_social=None),
    ]
    tables = with_companies([site(row["cnpj_basico"]) for row in api_responses])
    assert_rows_equal(
        run(quality.api_registry_mismatch, api_empresas=api_responses, **tables),
        [("richer", True, False, False, False), ("closed", None, None, None, True)],
    )


def test_shared_emails_threshold_boundary(run):
    emails = [
        f"{name}@x.example" for name in [*["on"] * 4, *["under"] * 3, *range(1993)]
    ]
    sites = [site(str(i), correio_eletronico=email) for i, email in enumerate(emails)]
    sites += [site("4", 2, correio_eletronico="UNDER@x.example"), site("none")]
    assert_rows_equal(
        run(estimates.approx_shared_emails, estabelecimentos=sites),
        [("on@x.example", 4)],
    )


def test_partner_networks_match_on_both_document_and_name(run):
    memberships = [
        ("1", "A", "Ana"),
        ("2", "A", "ana"),
        ("2", "B", "Rui"),
        ("3", "B", "Rui"),
    ]
    memberships += [("4", "A", "Eva"), ("5", "A", None)]
    partners = [
        partner(key, document, nome_socio=name) for key, document, name in memberships
    ]
    assert_rows_equal(
        run(networks.partner_networks, socios=partners),
        [("1", "1", 3, 2), ("2", "1", 3, 2), ("3", "1", 3, 2), ("4", "4", 1, 1)],
    )


def test_raw_load_counts_distinguish_null_from_empty_string(run):
    counts_df = run(
        loads.raw_load_counts,
        cnaes=[lookup_entry(None, ""), lookup_entry(None, None, 2)],
    )
    empty_table_counts = [(name, 0, 0, None) for name in LAYOUTS if name != "cnaes"]
    assert_rows_equal(counts_df, [("cnaes", 2, 3, moment(2)), *empty_table_counts])


def test_split_company_keys_differ_only_by_leading_zeros(run):
    keys = ["123", "0123", "12345678", "123456789", "7", "00000007", "000000007", "70"]
    assert_rows_equal(
        run(quality.split_company_keys, empresas=list(map(company, keys))),
        [("123", "0123"), ("7", "00000007"), ("000000007", "00000007")],
    )


def test_flags_companies_without_exactly_one_head_office(run):
    sites = [site("one"), site("one", 2), site("none", 2), site("two")]
    sites += [site("two", 2, identificador_matriz_filial="1"), site("one", month=2)]
    conflicts_df = run(quality.head_office_conflicts, estabelecimentos=sites)
    assert_rows_equal(conflicts_df, [("none", 1, 0), ("two", 2, 2)])


def test_delivery_profile_shows_shifted_columns_as_blank_rate_changes(run):
    columns = LAYOUTS["simples"].columns
    valid_row = tax_option("1", 2)
    shifted_row = {
        **valid_row,
        **dict(zip(columns[2:], map(valid_row.get, columns[1:]), strict=False)),
    }
    profile_df = run(quality.delivery_profile, simples=[tax_option("1"), shifted_row])
    assert_rows_equal(
        profile_df.filter("change != 0").select("field", "change"),
        [("data_opcao_simples", -1.0), ("opcao_mei", 1.0), ("data_opcao_mei", -1.0)],
    )


def test_tax_flag_conflicts_ignore_future_dates(run):
    options = {
        "same day": ("S", "20200101", "20200101"),
        "re-entered": ("S", "20200102", "20200101"),
        "leaves soon": ("S", "20240101", "20240102"),
        "enters soon": ("S", "20240102", None),
        "forgotten": ("N", "20200101", None),
        "unknown": (None, "20200101", None),
    }
    rows = [
        tax_option(
            key,
            opcao_simples=flag,
            data_opcao_simples=entry_date,
            data_exclusao_simples=exit_date,
        )
        for key, (flag, entry_date, exit_date) in options.items()
    ]
    assert_rows_equal(
        run(quality.tax_flag_conflicts, simples=rows).select("cnpj_basico", "conflict"),
        [
            ("same day", "flagged_after_exit"),
            ("enters soon", "flagged_without_entry"),
            ("forgotten", "unflagged_after_entry"),
        ],
    )


def test_republishing_replaces_every_model_in_catalog(spark, run):
    def get_run_ids() -> set[str]:
        names = (
            "marts.fct_active_companies",
            "marts.dim_company",
            "staging.stg_companies",
        )
        return {spark.table(f"firmlake_{name}").first().run_id for name in names}

    run(loads.publish_layers, **with_companies([site("1")]))
    initial_run_ids = get_run_ids()
    namespaces = spark.catalog.listDatabases()
    sites = [site("2"), site("2", 2), closed("3", None)]
    inventory_df = run(loads.publish_layers, **with_companies(sites))
    assert (
        len(initial_run_ids) == len(get_run_ids()) == 1
        and get_run_ids() != initial_run_ids
    )
    assert spark.catalog.listDatabases() == namespaces
    assert_rows_equal(
        inventory_df.filter("row_count > 0"),
        [
            ("staging", "stg_companies", "view", 2, 1),
            ("staging", "stg_sites", "table", 3, 1),
            ("marts", "dim_company", "table", 2, 1),
            ("marts", "fct_active_companies", "table", 1, 1),
        ],
    )


def test_republishing_data_dictionary_preserves_descriptions(run):
    run(loads.publish_data_dictionary)
    companies = [company("1", capital_social="")]
    entries = run(loads.publish_data_dictionary, empresas=companies).collect()
    by_name = {(entry.model, entry.column_name): entry for entry in entries}
    raw, staged = (
        by_name[model, "capital_social"] for model in ("empresas", "stg_companies")
    )
    assert (raw.data_type, raw.checks, raw.n_rows, raw.null_rows) == ("string", 0, 1, 0)
    assert (staged.data_type, staged.checks, staged.null_rows) == (
        "decimal(18,2)",
        1,
        1,
    )
    assert by_name["stg_sites", "cnpj"].checks == 2 and ("empresas", "dt") in by_name
    assert len({entry.table_description for entry in entries} - {None}) == 18
    assert all(entry.column_description for entry in entries if entry.checks)
    assert by_name["stg_partners", "nome_socio"].column_description
