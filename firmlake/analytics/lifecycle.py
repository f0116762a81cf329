"""Openings, closures and status transitions over time."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.domains import ACTIVE_STATUS, CLOSED_STATUS, HALTED_STATUSES
from firmlake.functions import (
    activity_section,
    is_in,
    literal,
    month_number,
    month_start,
)
from firmlake.models import staging
from firmlake.models.rollups import aggregate_sites_by_company
from firmlake.sources.layouts import COMPANY_KEY, LOAD_TIME


def _monthly_window(*keys: str):
    """Return a window ordered by month number, so range frames account for missing months."""
    return Window.partitionBy(*keys).orderBy(F.expr(month_number("month_start")))


def opening_cohorts(profiles: DataFrame) -> DataFrame:
    """Count openings by state and month, with the share still active and year-over-year growth."""
    cohorts = (
        profiles.filter("data_inicio_atividade IS NOT NULL")
        .groupBy("uf", F.expr(f"{month_start('data_inicio_atividade')} AS month_start"))
        .agg(
            F.expr("count(*) AS opened"),
            F.expr("count_if(qtd_estabelecimentos_ativos > 0) AS still_active"),
        )
    )
    prior_year_openings = F.sum("opened").over(
        _monthly_window("uf").rangeBetween(-12, -12)
    )
    return cohorts.select(
        "*",
        F.expr("still_active / opened AS active_share"),
        F.coalesce(prior_year_openings, F.lit(0)).alias("opened_year_before"),
    ).selectExpr(
        "*", "try_divide(opened - opened_year_before, opened_year_before) AS growth"
    )


def count_closures_by_month(sites: DataFrame) -> DataFrame:
    """Count closed, suspended and unfit sites by state and month, with a trailing 12-month total."""
    days_open = "datediff(data_situacao_cadastral, data_inicio_atividade)"
    group_keys = ("uf", "cod_situacao_cadastral")
    monthly_counts = (
        sites.filter(is_in("cod_situacao_cadastral", HALTED_STATUSES))
        .filter("data_situacao_cadastral IS NOT NULL")
        .groupBy(
            *group_keys,
            F.expr(f"{month_start('data_situacao_cadastral')} AS month_start"),
        )
        .agg(
            F.expr("count(*) AS sites"),
            F.expr(f"avg(IF({days_open} >= 0, {days_open}, NULL)) AS mean_days_open"),
        )
    )
    trailing_total = F.sum("sites").over(
        _monthly_window(*group_keys).rangeBetween(-11, 0)
    )
    return monthly_counts.select(
        *group_keys,
        "month_start",
        "sites",
        trailing_total.alias("sites_12_months"),
        "mean_days_open",
    )


def find_status_transitions(raw_sites: DataFrame) -> DataFrame:
    """Find site status changes between consecutive loads, ordering late-arriving rows by load time.

    Rows are first deduplicated per site and load, which bounds the size of each window partition.
    """
    model = staging.SITES.up_to("data_situacao_cadastral")
    snapshots = model.latest(
        model.clean(raw_sites).filter("cnpj IS NOT NULL"), per=[LOAD_TIME]
    )
    over_clause = f"OVER (PARTITION BY cnpj ORDER BY {LOAD_TIME})"
    status_pairs = snapshots.filter("cod_situacao_cadastral IS NOT NULL").selectExpr(
        "cnpj",
        LOAD_TIME,
        f"lag({LOAD_TIME}) {over_clause} AS previous_load",
        f"lag(cod_situacao_cadastral) {over_clause} AS from_status",
        "cod_situacao_cadastral AS to_status",
        "data_situacao_cadastral AS status_date",
    )
    is_reactivated = (
        f"{is_in('from_status', HALTED_STATUSES)} AND to_status = '{ACTIVE_STATUS}'"
    )
    return status_pairs.filter("from_status != to_status").selectExpr(
        "*", f"{is_reactivated} AS reactivated"
    )


def estimate_company_survival(
    companies: DataFrame, sites: DataFrame, as_of: date
) -> DataFrame:
    """Estimate Kaplan-Meier survival by activity section and age in years, censoring open companies.

    A company closes when its last site does. Closed companies are excluded if the closure date is
    unknown or precedes the opening date. Companies are pre-aggregated to counts per lifetime.
    """
    closure_aggs = [
        f"bool_and(cod_situacao_cadastral <=> '{CLOSED_STATUS}') AS ended",
        "max(data_situacao_cadastral) AS ended_on",
    ]
    observations = (
        aggregate_sites_by_company(sites, more=closure_aggs)
        .join(companies, COMPANY_KEY, "left_semi")
        .filter(f"data_inicio_atividade <= {literal(as_of)}")
        .filter("NOT ended OR ended_on >= data_inicio_atividade")
        .selectExpr("*", f"ended AND ended_on <= {literal(as_of)} AS is_closed")
    )
    end_year = f"IF(is_closed, year(ended_on), {as_of.year})"
    lifetime_counts = observations.groupBy(
        F.expr(f"{activity_section('cod_cnae_principal')} AS cod_secao"),
        F.expr(f"{end_year} - year(data_inicio_atividade) AS years"),
    ).agg(F.expr("count(*) AS companies"), F.expr("count_if(is_closed) AS closures"))
    risk_table = (
        lifetime_counts.selectExpr("*", "explode(sequence(0, years)) AS age")
        .groupBy("cod_secao", "age")
        .agg(
            F.expr("sum(companies) AS at_risk"),
            F.expr("sum(IF(age = years, closures, 0)) AS closed"),
        )
    )
    running_window = Window.partitionBy("cod_secao").orderBy("age")
    return risk_table.withColumn(
        "survival", F.product(F.expr("1 - closed / at_risk")).over(running_window)
    )
