"""Approximate counts and distributions over large tables."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.analytics import estimates
from firmlake.queries.inputs import read_landed_table, models
from firmlake.sources.layouts import SITES


def approx_distinct_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct people are partners in active companies, per state and overall."""
    registry = models(spark, data_dir)
    partners = registry.staged("stg_partners", up_to="nome_socio")
    return estimates.estimate_distinct_partners(partners, registry.active_companies())


def approx_capital_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate share capital quantiles for active companies, by state and size."""
    return estimates.estimate_capital_quantiles(
        models(spark, data_dir).active_companies()
    )


def approx_shared_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find email addresses shared by many companies, such as those of accountants."""
    return estimates.find_frequent_emails(models(spark, data_dir)["stg_sites"])


def approx_registry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct site and company counts, both per delivery and cumulatively."""
    return estimates.estimate_registry_coverage(
        read_landed_table(spark, data_dir, SITES)
    )
