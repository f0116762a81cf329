"""Analytical reports over the fact table, staged sites and SCD2 history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmlake.analytics import activities, capital, lifecycle, portfolio
from firmlake.models.bridge import get_secondary_activity_lists
from firmlake.models.fact import with_tax_flags
from firmlake.queries.inputs import AS_OF, history, read_landed_table, models
from firmlake.run import start_of_day_utc
from firmlake.sources.layouts import SITES


def opening_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count company openings by state and month, with survival and year-over-year growth."""
    return lifecycle.opening_cohorts(models(spark, data_dir).company_profiles())


def closures_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count closed, suspended and unfit sites by state and month, with rolling 12-month totals."""
    return lifecycle.count_closures_by_month(
        models(spark, data_dir).staged("stg_sites", up_to="uf")
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's closures, suspensions and reactivations across loads."""
    return lifecycle.find_status_transitions(read_landed_table(spark, data_dir, SITES))


def company_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate company survival rates by activity section and age."""
    registry = models(spark, data_dir)
    companies = registry.staged("stg_companies", up_to="cnpj_basico")
    return lifecycle.estimate_company_survival(
        companies, registry.staged("stg_sites", up_to="uf"), AS_OF
    )


def portfolio_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the age and tax regimes of active companies by state, legal category and size."""
    registry = models(spark, data_dir)
    companies = with_tax_flags(registry.active_companies(), registry.tax_flags())
    return portfolio.build_maturity_profile(companies, registry["dim_legal_form"])


def activity_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up active company totals to every level of the activity hierarchy."""
    registry = models(spark, data_dir)
    companies = registry.active_companies()
    return portfolio.roll_up_activity_totals(companies, registry["dim_activity"])


def top_companies_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten active companies by share capital per state and activity section."""
    return portfolio.get_top_companies_by_capital(
        models(spark, data_dir).active_companies()
    )


def history_window(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 3, 1),
    end: date = date(2024, 5, 1),
) -> DataFrame:
    """Return each company's capital and size history from `start` to `end` (exclusive)."""
    return capital.clip_versions_to_period(
        history(spark, data_dir), start_of_day_utc(start), start_of_day_utc(end)
    )


def size_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize size class transitions and capital changes per load."""
    return capital.summarize_size_migration(history(spark, data_dir))


def capital_at_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each closed site with its company's capital and size as of the closure date."""
    sites = models(spark, data_dir).staged("stg_sites", up_to="data_situacao_cadastral")
    return capital.get_capital_at_closure(sites, history(spark, data_dir))


def activity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift for activity pairs that co-occur in at least two companies."""
    sites = models(spark, data_dir).staged("stg_sites", up_to="cod_cnae_principal")
    secondary_activities = get_secondary_activity_lists(
        read_landed_table(spark, data_dir, SITES)
    )
    return activities.compute_activity_pair_lift(sites, secondary_activities)
