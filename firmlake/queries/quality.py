"""Data quality queries: the check report, violations by check kind, and audits."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from firmlake.functions import literal
from firmlake.models import fact, staging
from firmlake.models.registry import FACT, Models
from firmlake.operators.checks import Check, find_lower_bound_violations
from firmlake.operators.frames import union_all, union_with_label
from firmlake.plans.verify import run_checks, write_violations
from firmlake.quality import audits
from firmlake.quality.suite import (
    NON_NEGATIVE_AGE_CHECK,
    PARTNERLESS_COMPANIES_CHECK,
    prune_columns_for_checks,
    get_checks_by_kind,
)
from firmlake.queries.inputs import read_landed_table, models, make_reporting_run
from firmlake.queries.loads import upsert_fact
from firmlake.run import AUDIT_COLUMNS
from firmlake.sources.layouts import COMPANY_KEY, REGISTRY
from firmlake.storage.warehouse import Warehouse


def _find_violations(
    kind: str,
    registry: Models,
    get_detail_exprs: Callable[[Check, DataFrame], list[str]],
) -> DataFrame:
    """Union the violations of all `kind` checks, selecting `model`, `field` and detail columns."""
    tables = prune_columns_for_checks(registry)

    def select_violations(check: Check) -> DataFrame:
        violations = check.violations(tables)
        labels = (
            f"{literal(check.model)} AS model",
            f"string({literal(check.field)}) AS field",
        )
        return violations.selectExpr(*labels, *get_detail_exprs(check, violations))

    return union_all(map(select_violations, get_checks_by_kind(kind)))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all staging and mart checks and return each check's failure count and status."""
    tables = prune_columns_for_checks(models(spark, data_dir))
    outcome = run_checks(Warehouse.in_scratch(spark), tables, make_reporting_run())
    return outcome.report.drop(*AUDIT_COLUMNS)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys within each delivery, before staging deduplicates them."""
    duplicates = {
        model.source.name: audits.find_duplicate_keys(
            model, read_landed_table(spark, data_dir, model.source)
        )
        for model in (staging.COMPANIES, staging.SITES, staging.TAX_REGIME)
    }
    return union_with_label("table_name", duplicates)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with a null in a required column, identified by company key or lookup code."""

    def get_detail_exprs(_check: Check, df: DataFrame) -> list[str]:
        return [
            f"{COMPANY_KEY if COMPANY_KEY in df.columns else df.columns[0]} AS row_key"
        ]

    # No required column comes from enrichment, so skip reading it.
    return _find_violations(
        "not_null", models(spark, data_dir).without_enrichment(), get_detail_exprs
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes outside the accepted values, with a row count for each."""

    def get_detail_exprs(check: Check, _df: DataFrame) -> list[str]:
        return [f"{check.field} AS bad_value", "n_rows"]

    return _find_violations(
        "accepted_values", models(spark, data_dir), get_detail_exprs
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose foreign key references a missing company, activity or legal form."""
    row_keys = {
        "stg_sites": "cnpj",
        "stg_partners": "documento_socio",
        FACT: COMPANY_KEY,
    }

    def get_detail_exprs(check: Check, _df: DataFrame) -> list[str]:
        return [
            f"{row_keys[check.model]} AS row_key",
            f"{check.field} AS missing_value",
        ]

    return _find_violations("relationships", models(spark, data_dir), get_detail_exprs)


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate site numbers within a company, such as those with different check digits."""
    (check,) = get_checks_by_kind("unique_combination")
    sites = models(spark, data_dir).staged("stg_sites", up_to="cnpj_ordem")
    return check.violations({"stg_sites": sites})


def check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies with negative capital and partners with neither a name nor a document."""
    detail_columns = (COMPANY_KEY, "capital_social", "cod_qualificacao_socio")

    def get_detail_exprs(_check: Check, df: DataFrame) -> list[str]:
        return [
            name if name in df.columns else f"NULL AS {name}" for name in detail_columns
        ]

    violations = _find_violations(
        "expression", models(spark, data_dir), get_detail_exprs
    )
    return violations.drop("field")


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows with a count or an age below its lower bound."""
    checks = [*get_checks_by_kind("range"), NON_NEGATIVE_AGE_CHECK]
    return find_lower_bound_violations(
        checks, models(spark, data_dir)[FACT], COMPANY_KEY
    )


def check_partnerless_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active companies missing the partners their legal form requires, with check status."""
    registry = models(spark, data_dir)
    companies = fact.with_partner_counts(
        registry.active_companies(), registry.partner_counts()
    )
    tables = {
        FACT: companies.select(COMPANY_KEY, "cod_natureza_juridica", "qtd_socios"),
        "dim_legal_form": registry["dim_legal_form"],
    }
    return write_violations(
        Warehouse.in_scratch(spark), PARTNERLESS_COMPANIES_CHECK, tables
    ).read()


def incremental_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find differences between the incrementally maintained fact table and a full rebuild."""
    return audits.find_fact_drift(
        upsert_fact(spark, data_dir), models(spark, data_dir)[FACT]
    )


def api_registry_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies whose capital, activity, opening date or status differs from the API's."""
    registry = models(spark, data_dir)
    return audits.find_enrichment_mismatches(
        registry.company_profiles(), registry["stg_enrichment"]
    )


def split_company_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies duplicated in staging because their key also arrived without leading zeros."""
    companies = models(spark, data_dir).staged("stg_companies", up_to=COMPANY_KEY)
    return audits.find_split_company_keys(companies)


def tax_flag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tax options whose flag contradicts their entry and exit dates."""
    return audits.find_tax_flag_conflicts(models(spark, data_dir)["stg_tax_regime"])


def head_office_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies with no head office or more than one."""
    sites = models(spark, data_dir).staged("stg_sites", up_to="cod_matriz_filial")
    return audits.find_head_office_conflicts(sites)


def delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each registry field's blank rate per delivery and its change from the prior one."""
    blank_rates = {
        layout.name: audits.compute_blank_rates(
            layout, read_landed_table(spark, data_dir, layout)
        )
        for layout in REGISTRY
    }
    return union_with_label("table_name", blank_rates)
