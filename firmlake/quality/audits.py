"""Audits for data quality issues that checks on the final models cannot detect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.domains import ACTIVE_STATUS, HEAD_OFFICE, STATUSES
from firmlake.functions import is_blank, utc_date
from firmlake.functions.codes import COMPANY_KEY_WIDTH
from firmlake.models.fact import FACT_ATTRIBUTES
from firmlake.models.staging import StagingModel
from firmlake.operators.frames import diff_by_key
from firmlake.sources.layouts import COMPANY_KEY, DELIVERY_DATE, LOAD_TIME, Layout


def find_duplicate_keys(model: StagingModel, raw_df: DataFrame) -> DataFrame:
    """Find duplicate keys within a delivery, which staging would silently deduplicate."""
    (key,) = model.key
    keys = model.clean(raw_df, keep=[DELIVERY_DATE]).selectExpr(
        DELIVERY_DATE, f"{key} AS key_value"
    )
    counts = keys.groupBy(DELIVERY_DATE, "key_value").agg(
        F.expr("count(key_value) AS n_rows")
    )
    return counts.filter("n_rows > 1")


def find_fact_drift(incremental_df: DataFrame, rebuilt_df: DataFrame) -> DataFrame:
    """Find companies that are `stale`, `missing` or `different` compared with a full rebuild."""
    diff_columns_sql = ", ".join(
        f"IF(old.{column} <=> new.{column}, NULL, '{column}')"
        for column in sorted(FACT_ATTRIBUTES)
    )
    return diff_by_key(
        incremental_df, rebuilt_df, COMPANY_KEY, FACT_ATTRIBUTES
    ).selectExpr(
        COMPANY_KEY,
        "CASE WHEN new IS NULL THEN 'stale' WHEN old IS NULL THEN 'missing'"
        " ELSE 'different' END AS drift",
        f"IF(old IS NULL OR new IS NULL, NULL, concat_ws(',', {diff_columns_sql})) AS differing_columns",
    )


def find_enrichment_mismatches(profiles: DataFrame, enrichment: DataFrame) -> DataFrame:
    """Find companies whose registry and API data differ. A flag is null if either side is null."""
    is_active_in_api = f"(situacao_api = '{STATUSES[ACTIVE_STATUS]}')"
    flags = profiles.join(enrichment, COMPANY_KEY).selectExpr(
        COMPANY_KEY,
        "capital_social != capital_social_api AS capital_differs",
        "cod_cnae_principal != cod_cnae_api AS activity_differs",
        "data_inicio_atividade != data_abertura_api AS opening_differs",
        f"(qtd_estabelecimentos_ativos > 0) != {is_active_in_api} AS status_differs",
    )
    return flags.filter(
        "capital_differs OR activity_differs OR opening_differs OR status_differs"
    )


def find_split_company_keys(companies: DataFrame) -> DataFrame:
    """Find staged companies whose keys differ only in leading zeros.

    These are most likely one company, with its sites and partners split across rows. `full_key`
    is the canonical key: the variant with the expected length, or otherwise the longest.
    """
    priority = (
        f"struct(length({COMPANY_KEY}) = {COMPANY_KEY_WIDTH}, length({COMPANY_KEY}))"
    )
    window_spec = f"PARTITION BY trim(LEADING '0' FROM {COMPANY_KEY})"
    full_key = f"max_by({COMPANY_KEY}, {priority}) OVER ({window_spec}) AS full_key"
    return companies.selectExpr(COMPANY_KEY, full_key).filter(
        f"{COMPANY_KEY} != full_key"
    )


def find_tax_flag_conflicts(tax_regime: DataFrame) -> DataFrame:
    """Find tax options whose flag contradicts their dates, ignoring dates after the load date."""
    stack_args = ", ".join(
        f"'{regime}', optante_{regime}, data_opcao_{regime}, data_exclusao_{regime}"
        for regime in ("simples", "mei")
    )
    unpivoted_df = tax_regime.selectExpr(
        COMPANY_KEY,
        f"stack(2, {stack_args}) AS (regime, optante, data_opcao, data_exclusao)",
        f"{utc_date(LOAD_TIME)} AS known_on",
    )
    has_entry = "((data_opcao <= known_on) IS TRUE)"
    has_exit = "((data_exclusao <= known_on) IS TRUE)"
    has_ended = f"({has_exit} AND NOT ({has_entry} AND data_opcao > data_exclusao))"
    conflict = f"""CASE
        WHEN optante AND {has_ended} THEN 'flagged_after_exit'
        WHEN optante AND NOT {has_entry} THEN 'flagged_without_entry'
        WHEN NOT optante AND {has_entry} AND NOT {has_ended} THEN 'unflagged_after_entry'
    END AS conflict"""
    return (
        unpivoted_df.selectExpr("*", conflict)
        .filter("conflict IS NOT NULL")
        .drop("known_on")
    )


def find_head_office_conflicts(sites: DataFrame) -> DataFrame:
    """Find companies without exactly one head office, making their state and activity ambiguous."""
    counts = sites.groupBy(COMPANY_KEY).agg(
        F.expr("count(*) AS sites"),
        F.expr(f"count_if(cod_matriz_filial = '{HEAD_OFFICE}') AS head_offices"),
    )
    return counts.filter("head_offices != 1")


def compute_blank_rates(layout: Layout, raw_df: DataFrame) -> DataFrame:
    """Compute each raw field's blank rate per delivery and its `change` from the previous one.

    Fields are mapped by position, so a sudden change is an early sign of upstream schema drift.
    """
    blank_rates = raw_df.groupBy(DELIVERY_DATE).agg(
        *(
            F.expr(f"count_if({is_blank(name)}) / count(*) AS {name}")
            for name in layout.columns
        )
    )
    previous_rate = (
        f"lag(blank_share) OVER (PARTITION BY field ORDER BY {DELIVERY_DATE})"
    )
    unpivoted_df = blank_rates.unpivot(
        DELIVERY_DATE, list(layout.columns), "field", "blank_share"
    )
    return unpivoted_df.selectExpr("*", f"blank_share - {previous_rate} AS change")
