"""Queries that apply each standardisation rule to a raw table, returning raw and cleaned values.

They provide a row-level preview of how staging will transform a delivery.
"""

from pyspark.sql import DataFrame, SparkSession

from firmlake import domains
from firmlake import functions as rules
from firmlake.models import staging
from firmlake.operators.dedup import get_latest_per_key
from firmlake.operators.frames import union_with_label
from firmlake.queries.inputs import read_landed_table
from firmlake.sources.layouts import (
    COMPANIES,
    COMPANY_KEY,
    DELIVERY_DATE,
    ENRICHMENT,
    LOAD_TIME,
    SITES,
    TAX_OPTIONS,
)


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse whitespace in legal names and convert them to uppercase."""
    return read_landed_table(spark, data_dir, COMPANIES).selectExpr(
        COMPANY_KEY, "razao_social", f"{rules.clean_text('razao_social')} AS cleaned"
    )


def standardize_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse share capital as exact decimals; the registry uses a decimal comma, the API a point."""
    parsers = {
        COMPANIES: rules.decimal_comma_amount,
        ENRICHMENT: rules.decimal_point_amount,
    }
    amounts_by_table = {
        layout.name: read_landed_table(spark, data_dir, layout).selectExpr(
            COMPANY_KEY,
            "capital_social AS raw_value",
            f"{parser('capital_social')} AS amount",
        )
        for layout, parser in parsers.items()
    }
    return union_with_label("table_name", amounts_by_table)


def standardize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse opening dates from the registry and the API; placeholder values become null."""
    parsers = {
        SITES: ("data_inicio_atividade", rules.registry_date),
        ENRICHMENT: ("abertura", rules.service_date),
    }
    dates_by_table = {
        layout.name: read_landed_table(spark, data_dir, layout).selectExpr(
            COMPANY_KEY, f"{column} AS raw_value", f"{parser(column)} AS parsed"
        )
        for layout, (column, parser) in parsers.items()
    }
    return union_with_label("table_name", dates_by_table)


def compose_site_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full key (CNPJ) of each site row from its three component columns."""
    key_columns = SITES.columns[:3]
    return read_landed_table(spark, data_dir, SITES).selectExpr(
        *key_columns, f"{rules.site_key(*key_columns)} AS cnpj"
    )


def decode_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the status code of each site row to its label."""
    label_expr = rules.label(rules.trimmed("situacao_cadastral"), domains.STATUSES)
    return read_landed_table(spark, data_dir, SITES).selectExpr(
        COMPANY_KEY, "situacao_cadastral", f"{label_expr} AS label"
    )


def normalize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize whitespace, padding and case in site activity codes, states and email addresses."""
    site_rules = staging.SITES.rules
    return read_landed_table(spark, data_dir, SITES).selectExpr(
        "cnae_fiscal_principal",
        f"{site_rules['cod_cnae_principal']} AS activity_code",
        "uf",
        f"{site_rules['uf']} AS state_code",
        "correio_eletronico",
        f"{site_rules['correio_eletronico']} AS email",
    )


def decode_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the Simples and MEI tax flags to booleans."""
    return read_landed_table(spark, data_dir, TAX_OPTIONS).selectExpr(
        COMPANY_KEY,
        "opcao_simples",
        f"{rules.yes_flag('opcao_simples')} AS optante_simples",
        "opcao_mei",
        f"{rules.yes_flag('opcao_mei')} AS optante_mei",
    )


def digits_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove non-digit characters from the API's formatted activity codes."""
    return read_landed_table(spark, data_dir, ENRICHMENT).selectExpr(
        COMPANY_KEY,
        "atividade_principal",
        f"{rules.digits_only('atividade_principal')} AS digits",
    )


def drop_blank_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw company rows with a null or blank key, as staging does."""
    return read_landed_table(spark, data_dir, COMPANIES).filter(
        rules.is_present(COMPANY_KEY)
    )


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw tax rows on the uncleaned key, keeping the most recently loaded row."""
    tax_options = read_landed_table(spark, data_dir, TAX_OPTIONS).drop(DELIVERY_DATE)
    return get_latest_per_key(tax_options, [COMPANY_KEY], LOAD_TIME)
