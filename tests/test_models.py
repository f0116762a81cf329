"""Test the staging, dimension and fact models on small hand-written tables."""

from datetime import date
from decimal import Decimal

import pytest

from firmlake.models import staging
from firmlake.models.bridge import build_secondary_activity_bridge
from firmlake.models.fact import FACT_COLUMNS
from firmlake.models.registry import DIMENSIONS, FACT, Models
from firmlake.sources.landed import make_raw_reader
from tests.compare import assert_rows_equal, assert_tables_equal
from tests.tables import (
    AS_OF,
    company,
    lookup_entry,
    moment,
    partner,
    make_in_memory_reader,
    site,
    tax_option,
)


def models(spark, **tables) -> Models:
    return Models(make_in_memory_reader(spark, **tables), AS_OF)


def test_deduplication_keeps_latest_load_and_breaks_ties_by_smallest_row(spark):
    companies = [
        company("1", 1, razao_social="A"),
        company(" 1 ", 2, razao_social="z"),
        company("2", razao_social=None),
        company("2", razao_social="É"),
        company("2", razao_social="z"),
        company(" "),
        company(None),
    ]
    staged_df = models(spark, empresas=companies)["stg_companies"]
    assert_rows_equal(
        staged_df.select("cnpj_basico", "razao_social"), [("1", "Z"), ("2", "Z")]
    )


def test_partners_without_document_are_deduplicated_per_role(spark):
    partners = [
        partner("1", None),
        partner("1", None, nome_socio="Bia"),
        partner("1", " "),
    ]
    staged_df = models(spark, socios=partners)["stg_partners"]
    assert_rows_equal(
        staged_df.select("documento_socio", "nome_socio"),
        [(None, "ANA LIMA"), ("", "ANA LIMA")],
    )


@pytest.mark.parametrize("name", ["stg_companies", "stg_sites", "stg_partners"])
def test_pruning_trailing_columns_preserves_values(spark, dirty_dir, name):
    registry = Models(make_raw_reader(spark, str(dirty_dir)), AS_OF)
    for column in list(staging.MODELS[name].rules)[1::3]:
        pruned_df = registry.staged(name, up_to=column)
        assert_tables_equal(pruned_df, registry[name].select(*pruned_df.columns))


def test_head_office_attributes_fall_back_to_the_first_branch(spark):
    sites = [
        site("closed", 1, situacao_cadastral="08"),
        site("closed", 2, uf="RJ"),
        site("no state", 1, uf=" "),
        site("no state", 3, uf="AC"),
        site("no state", 2, uf="RJ", cnae_fiscal_principal="1"),
        site("no kind", 1, identificador_matriz_filial=None),
    ]
    rollup_df = models(spark, estabelecimentos=sites).site_rollup()
    assert_rows_equal(
        rollup_df.select("cnpj_basico", "uf_matriz", "cod_cnae_principal"),
        [
            ("closed", "SP", "5611201"),
            ("no state", "RJ", "5611201"),
            ("no kind", None, None),
        ],
    )


def test_fact_contains_only_known_companies_with_an_active_site(spark):
    fact_df = models(
        spark,
        empresas=[company(key) for key in "1234"],
        estabelecimentos=[
            site("1"),
            site(
                "1",
                2,
                month=3,
                situacao_cadastral="08",
                data_inicio_atividade="20101231",
            ),
            site("2", data_inicio_atividade="0"),
            site("3", situacao_cadastral="2"),
            site("orphan"),
        ],
        socios=[partner("1"), partner("1", "0" * 14, identificador_socio="1")],
        simples=[tax_option("1", opcao_mei=None)],
    )[FACT]
    common_values = ("FIRMA", "2062", "5611201", "SP", "01", "MICRO EMPRESA")
    start_date = date(2010, 12, 31)
    assert tuple(fact_df.columns) == FACT_COLUMNS
    assert_rows_equal(
        fact_df,
        [
            (
                "1",
                *common_values,
                start_date,
                Decimal(100),
                2,
                1,
                2,
                1,
                True,
                False,
                14,
                moment(3),
            ),
            (
                "2",
                *common_values,
                None,
                Decimal(100),
                1,
                1,
                0,
                0,
                False,
                False,
                None,
                moment(1),
            ),
        ],
    )


def test_active_status_is_configurable(spark):
    sites = [site("1"), site("2", situacao_cadastral="03")]
    read_raw = make_in_memory_reader(
        spark, empresas=[company("1"), company("2")], estabelecimentos=sites
    )
    assert_rows_equal(
        Models(read_raw, AS_OF, active_status="03")[FACT].select("cnpj_basico"),
        [("2",)],
    )


def test_row_order_and_duplicates_do_not_change_fact(spark, dirty_dir):
    read_raw = make_raw_reader(spark, str(dirty_dir))
    shuffled = Models(
        lambda name: read_raw(name).union(read_raw(name)).repartition(5), AS_OF
    )
    assert_tables_equal(shuffled[FACT], Models(read_raw, AS_OF)[FACT])


def test_legal_form_dimension_flags_forms_requiring_partners(spark):
    forms = [lookup_entry(code) for code in ("2062", "2135", "1015", "0", "8885")]
    assert_rows_equal(
        models(spark, naturezas=forms)["dim_legal_form"].drop(
            "descricao_natureza_juridica"
        ),
        [
            ("2062", "2", "ENTIDADES EMPRESARIAIS", True),
            ("2135", "2", "ENTIDADES EMPRESARIAIS", False),
            ("1015", "1", "ADMINISTRACAO PUBLICA", False),
            ("0000", "0", "NAO INFORMADA", False),
            ("8885", "8", "NAO INFORMADO", False),
        ],
    )


def test_activities_are_deduplicated_after_padding_and_mapped_to_hierarchy(spark):
    activities = [
        lookup_entry("111301", "b"),
        lookup_entry("0111301", "a"),
        lookup_entry("400000"),
    ]
    dimension_df = models(spark, cnaes=activities)["dim_activity"]
    assert_rows_equal(
        dimension_df.selectExpr(
            "* EXCEPT (descricao_secao)", "left(descricao_secao, 11)"
        ),
        [
            ("0111301", "A", "01113", "011", "01", "A", "AGRICULTURA"),
            ("0400000", "ALGO", "04000", "040", "04", None, "NAO INFORMA"),
        ],
    )


def test_secondary_activities_keep_position_of_first_occurrence(spark):
    sites = [site("1", cnae_fiscal_secundaria=",7, 0000007 ,,8"), site("2")]
    registry = models(spark, estabelecimentos=sites, cnaes=[lookup_entry("8")])
    bridge_df = build_secondary_activity_bridge(
        registry.read_raw("estabelecimentos"), registry["stg_activities"]
    )
    assert_rows_equal(
        bridge_df.drop("cnpj"), [("0000007", 1, False), ("0000008", 3, True)]
    )


def test_empty_raw_tables_produce_empty_models(spark):
    for name in (*staging.MODELS, *DIMENSIONS, FACT):
        assert_rows_equal(models(spark)[name], [])
