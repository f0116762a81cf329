"""Staging models built from all deliveries."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.queries.inputs import AS_OF, models
from firmlake.run import Run, start_of_day_utc


def stg_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per company, with its capital and size label."""
    return models(spark, data_dir)["stg_companies"]


def stg_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per site, with its full key, status, dates, activity and location."""
    return models(spark, data_dir)["stg_sites"]


def stg_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per company, partner document and role."""
    return models(spark, data_dir)["stg_partners"]


def stg_tax_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's Simples and MEI tax flags, with their entry and exit dates."""
    return models(spark, data_dir)["stg_tax_regime"]


def stg_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity lookup table, with one row per seven-character code."""
    return models(spark, data_dir)["stg_activities"]


def stg_legal_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legal form lookup table, with one row per four-character code."""
    return models(spark, data_dir)["stg_legal_forms"]


def stg_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's latest typed attributes from the lookup API."""
    return models(spark, data_dir)["stg_enrichment"]


def audit_columns(
    spark: SparkSession, data_dir: str, run_id: str = "preview"
) -> DataFrame:
    """Return the staged companies with audit columns for `run_id` on the reporting date."""
    run_timestamp = start_of_day_utc(AS_OF)
    run = Run(run_timestamp, AS_OF, run_id=run_id, built_at=run_timestamp)
    return run.stamp(models(spark, data_dir)["stg_companies"])
