"""Aggregate sites and partners to one row per company.

Both are plain aggregations, so even a company with millions of sites is partially aggregated before
the shuffle, and every downstream join on the company key is one-to-one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.domains import (
    ACTIVE_STATUS,
    CORPORATE_PARTNER,
    HEAD_OFFICE,
    INDIVIDUAL_PARTNER,
)
from firmlake.functions import literal
from firmlake.sources.layouts import COMPANY_KEY, LOAD_TIME


def _head_office_value(column: str) -> Column:
    """Return the head office's value, active or not, or else the first non-null branch value."""
    sort_key = (
        f"struct(cod_matriz_filial != '{HEAD_OFFICE}', cnpj IS NULL, cnpj, {column})"
    )
    is_eligible = f"{column} IS NOT NULL AND cod_matriz_filial IS NOT NULL"
    return F.expr(f"min(IF({is_eligible}, {sort_key}, NULL)).{column}")


def aggregate_sites_by_company(
    sites: DataFrame, active_status: str = ACTIVE_STATUS, more: Sequence[str] = ()
) -> DataFrame:
    """Aggregate site counts, earliest opening, head-office state and activity, and last load time.

    `more` lists additional SQL aggregate expressions.
    """
    is_active = f"cod_situacao_cadastral = {literal(active_status)}"
    return sites.groupBy(COMPANY_KEY).agg(
        F.expr("count(*) AS qtd_estabelecimentos"),
        F.expr(f"count_if({is_active}) AS qtd_estabelecimentos_ativos"),
        F.expr("min(data_inicio_atividade) AS data_inicio_atividade"),
        _head_office_value("uf").alias("uf_matriz"),
        _head_office_value("cod_cnae_principal").alias("cod_cnae_principal"),
        F.expr(f"max({LOAD_TIME}) AS {LOAD_TIME}"),
        *map(F.expr, more),
    )


def _partner_count_columns() -> list[Column]:
    return [
        F.expr("count(*) AS qtd_socios"),
        F.expr(
            f"count_if(cod_tipo_socio = '{CORPORATE_PARTNER}') AS qtd_socios_pessoa_juridica"
        ),
        F.expr(
            f"count_if(cod_tipo_socio = '{INDIVIDUAL_PARTNER}') AS qtd_socios_pessoa_fisica"
        ),
    ]


def partner_counts(partners: DataFrame) -> DataFrame:
    """Count total, corporate and individual partners; other types count only toward the total."""
    return partners.groupBy(COMPANY_KEY).agg(*_partner_count_columns())


def aggregate_partners_by_company(partners: DataFrame) -> DataFrame:
    """Return `partner_counts` plus each company's earliest partner entry date."""
    first_entry_date = F.expr(
        "min(data_entrada_sociedade) AS data_entrada_primeiro_socio"
    )
    return partners.groupBy(COMPANY_KEY).agg(
        *_partner_count_columns(), first_entry_date
    )
