"""Queries over the SCD Type 2 history of company capital and size.

A company has at most one version per load, so windows and joins over its versions stay small.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.domains import CLOSED_STATUS
from firmlake.functions import literal, utc_midnight
from firmlake.operators.joins import lookup_join
from firmlake.sources.layouts import COMPANY_KEY


def _with_previous_version(history: DataFrame) -> DataFrame:
    """Add a `previous` struct with the preceding version's values, or null for the first version."""
    window_spec = f"PARTITION BY {COMPANY_KEY} ORDER BY valid_from DESC"
    return history.selectExpr(
        "*", f"lead(struct(capital_social, cod_porte)) OVER ({window_spec}) AS previous"
    )


def clip_versions_to_period(
    history: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the versions that overlap `[start, end)`, clipped to that interval."""
    start_sql, end_sql = literal(start), literal(end)
    return (
        _with_previous_version(history)
        .filter(
            f"valid_from < {end_sql} AND (valid_to IS NULL OR valid_to > {start_sql})"
        )
        .selectExpr(
            COMPANY_KEY,
            f"greatest(valid_from, {start_sql}) AS effective_from",
            f"least(valid_to, {end_sql}) AS effective_to",
            "capital_social",
            "cod_porte",
            "previous.capital_social AS previous_capital",
        )
    )


def summarize_size_migration(history: DataFrame) -> DataFrame:
    """Aggregate company counts and capital changes by load and size class transition."""
    changes = (
        _with_previous_version(history)
        .filter("previous IS NOT NULL")
        .selectExpr(
            "valid_from AS changed_at",
            "previous.cod_porte AS from_porte",
            "cod_porte AS to_porte",
            "capital_social - previous.capital_social AS difference",
        )
    )
    return changes.groupBy("changed_at", "from_porte", "to_porte").agg(
        F.expr("count(*) AS companies"),
        F.expr("count_if(difference > 0) AS capital_raised"),
        F.expr("count_if(difference < 0) AS capital_lowered"),
        F.expr("CAST(sum(difference) AS DECIMAL(28, 2)) AS net_capital_change"),
    )


def get_capital_at_closure(sites: DataFrame, history: DataFrame) -> DataFrame:
    """Join each closed site to the company version valid at the start of its closure date, if any."""
    closed_sites = sites.filter(
        f"cod_situacao_cadastral = '{CLOSED_STATUS}' AND data_situacao_cadastral IS NOT NULL"
    ).selectExpr("cnpj", COMPANY_KEY, "data_situacao_cadastral AS closed_on")
    closed_at = utc_midnight("closed_on")
    valid_at_closure = (
        f"valid_from <= {closed_at} AND (valid_to IS NULL OR valid_to > {closed_at})"
    )
    return lookup_join(
        closed_sites, history, [COMPANY_KEY], "left", valid_at_closure
    ).selectExpr(*closed_sites.columns, "capital_social", "cod_porte", "valid_from")
