"""Queries for the dimension tables, the fact table and its intermediate transformations."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.functions import activity_ancestors, aliased, legal_category
from firmlake.models import bridge, fact, rollups
from firmlake.models.registry import FACT
from firmlake.queries.inputs import models, make_reporting_run, drop_audit_columns
from firmlake.sources.layouts import COMPANY_KEY, SITES
from firmlake.storage.warehouse import MARTS, Warehouse


def _stored(name: str, rows: DataFrame) -> DataFrame:
    """Write a mart with audit columns (build time and run ID) and read it back without them."""
    table = Warehouse.in_scratch(rows.sparkSession).table(MARTS, name)
    return drop_audit_columns(table.replace(make_reporting_run().stamp(rows)))


def fct_active_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per active company: location, activity, sites, partners, tax flags and age."""
    return _stored(FACT, models(spark, data_dir)[FACT])


def dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of active and inactive companies, with API enrichment where available."""
    return _stored("dim_company", models(spark, data_dir)["dim_company"])


def dim_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the activity dimension with its five-level hierarchy."""
    return _stored("dim_activity", models(spark, data_dir)["dim_activity"])


def dim_legal_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legal form dimension with each form's category and whether it requires partners."""
    return _stored("dim_legal_form", models(spark, data_dir)["dim_legal_form"])


def secondary_activity_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table with one row per site and secondary activity."""
    registry = models(spark, data_dir)
    activities = registry.staged("stg_activities", up_to="cod_cnae")
    bridge_df = bridge.build_secondary_activity_bridge(
        registry.read_raw(SITES.name), activities
    )
    return _stored("bridge_secondary_activities", bridge_df)


def sites_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's site counts, first opening date, and head-office state and activity."""
    return models(spark, data_dir).site_rollup()


def head_office_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's state and activity from its head office, falling back to a branch."""
    rollup = models(spark, data_dir).site_rollup()
    return rollup.select(COMPANY_KEY, "uf_matriz", "cod_cnae_principal")


def partners_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's partner counts by type and earliest partner entry date."""
    partners = models(spark, data_dir).staged(
        "stg_partners", up_to="data_entrada_sociedade"
    )
    return rollups.aggregate_partners_by_company(partners)


def optional_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's registered capital with the status and capital reported by the API."""
    companies = models(spark, data_dir)["dim_company"]
    return companies.select(
        COMPANY_KEY, "capital_social", "situacao_api", "capital_social_api"
    )


def active_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies that have at least one active site, with their active site counts."""
    companies = models(spark, data_dir).active_companies()
    return companies.select(COMPANY_KEY, "razao_social", "qtd_estabelecimentos_ativos")


def join_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join partner counts and tax flags to each company, defaulting to 0 and false if missing."""
    registry = models(spark, data_dir)
    companies = registry.staged("stg_companies", up_to=COMPANY_KEY).select(COMPANY_KEY)
    companies_with_counts = fact.with_partner_counts(
        companies, registry.partner_counts()
    )
    return fact.with_tax_flags(companies_with_counts, registry.tax_flags())


def classify_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each site's class, group, division and section, even for codes not in the lookup."""
    sites = models(spark, data_dir).staged("stg_sites", up_to="cod_cnae_principal")
    ancestors = aliased(activity_ancestors("cod_cnae_principal"))
    return sites.selectExpr("cnpj", "cod_cnae_principal", *ancestors)


def prefix_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each company's activity and legal form hierarchy levels from code prefixes alone."""
    profiles = models(spark, data_dir).company_profiles()
    return profiles.selectExpr(
        COMPANY_KEY,
        *aliased(activity_ancestors("cod_cnae_principal")),
        f"{legal_category('cod_natureza_juridica')} AS cod_categoria",
    )


def company_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's age in calendar years since its first site opened."""
    profiles = models(spark, data_dir).company_profiles()
    return profiles.select(COMPANY_KEY, "data_inicio_atividade", "anos_atividade")
