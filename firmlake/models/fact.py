"""Build the active company fact table in steps, so that a report joins only the tables it needs.

Every input has one row per company and is already partitioned by that key, so the joins add no
shuffle and cannot be skewed.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from firmlake.functions import years_since
from firmlake.sources.layouts import COMPANY_KEY, LOAD_TIME

FACT_COLUMNS = (
    "cnpj_basico",
    "razao_social",
    "cod_natureza_juridica",
    "cod_cnae_principal",
    "uf",
    "cod_porte",
    "porte",
    "data_inicio_atividade",
    "capital_social",
    "qtd_estabelecimentos",
    "qtd_estabelecimentos_ativos",
    "qtd_socios",
    "qtd_socios_pessoa_juridica",
    "optante_simples",
    "optante_mei",
    "anos_atividade",
    "carregado_em",
)

# Business attributes: all fact columns except the company key and the load timestamp.
FACT_ATTRIBUTES = tuple(
    name for name in FACT_COLUMNS if name not in (COMPANY_KEY, LOAD_TIME)
)


def company_profiles(
    companies: DataFrame, site_rollup: DataFrame, as_of: date
) -> DataFrame:
    """Return companies that have a site of any status, with their site metrics and age.

    The load timestamp comes from the company's most recently loaded site.
    """
    site_metrics = site_rollup.withColumnRenamed("uf_matriz", "uf")
    profiles = companies.drop(LOAD_TIME).join(site_metrics, COMPANY_KEY)
    age_sql = years_since("data_inicio_atividade", as_of)
    return profiles.selectExpr("*", f"{age_sql} AS anos_atividade")


def filter_active_companies(profiles: DataFrame) -> DataFrame:
    """Return the companies with at least one active site."""
    return profiles.filter("qtd_estabelecimentos_ativos > 0")


def _join_with_defaults(
    companies: DataFrame, details: DataFrame, defaults: dict
) -> DataFrame:
    details = details.selectExpr(COMPANY_KEY, *defaults)
    return companies.join(details, COMPANY_KEY, "left").fillna(defaults)


def with_partner_counts(companies: DataFrame, partner_counts: DataFrame) -> DataFrame:
    """Add the total and corporate partner counts, defaulting to 0."""
    defaults = {"qtd_socios": 0, "qtd_socios_pessoa_juridica": 0}
    return _join_with_defaults(companies, partner_counts, defaults)


def with_tax_flags(companies: DataFrame, tax_regime: DataFrame) -> DataFrame:
    """Add the two small-business tax flags, defaulting to false when missing from the registry."""
    return _join_with_defaults(
        companies, tax_regime, {"optante_simples": False, "optante_mei": False}
    )


def build_active_company_fact(
    active_companies: DataFrame,
    partner_counts: DataFrame,
    tax_regime: DataFrame,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Build the full fact table: `FACT_COLUMNS` plus `extra_columns` from `active_companies`."""
    fact_df = with_tax_flags(
        with_partner_counts(active_companies, partner_counts), tax_regime
    )
    return fact_df.selectExpr(*FACT_COLUMNS, *extra_columns)
