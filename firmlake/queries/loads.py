"""Incremental loads, full refreshes and publishing of warehouse tables."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from firmlake.functions import clean_text, is_present
from firmlake.models.registry import FACT
from firmlake.operators.incremental import build_watermark_report
from firmlake.plans.backfill import backfill, bootstrap, replay_deliveries
from firmlake.plans.build import build_models, store_fact, store_history, store_sites
from firmlake.plans.load import profile_raw_tables
from firmlake.plans.publish import (
    build_data_dictionary,
    publish,
    publish_tables,
    build_published_inventory,
)
from firmlake.plans.reconcile import drop_orphans, build_orphan_report
from firmlake.plans.retraction import maintain_exact_fact
from firmlake.queries.inputs import (
    AS_OF,
    read_landed_table,
    make_reporting_run,
    read_timeline,
    drop_audit_columns,
)
from firmlake.run import AUDIT_COLUMNS, Run
from firmlake.session import run_concurrently
from firmlake.sources.landed import RawReader, make_raw_reader, table_path
from firmlake.sources.layouts import (
    COMPANIES,
    COMPANY_DETAILS,
    COMPANY_KEY,
    DELIVERY_DATE,
    LAYOUTS,
    LOAD_TIME,
    REGISTRY,
    SITES,
)
from firmlake.storage.warehouse import MARTS, RAW, STAGING, Warehouse


def with_row_count(fact: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    """Add column `name` to `fact` with each company's row count in `rows`, defaulting to 0."""
    counts = rows.groupBy(COMPANY_KEY).count().withColumnRenamed("count", name)
    return fact.join(counts, COMPANY_KEY, "left").fillna({name: 0})


def read_fact_with_version_counts(warehouse: Warehouse) -> DataFrame:
    """Read the fact table and add each company's history row count as `versions`."""
    return with_row_count(
        drop_audit_columns(warehouse.fact), warehouse.history.read(), "versions"
    )


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the site rows passed and skipped by the high-water mark filter in each delivery."""
    sites = read_landed_table(spark, data_dir, SITES)
    return build_watermark_report(
        sites, DELIVERY_DATE, LOAD_TIME, stored=is_present(COMPANY_KEY)
    )


def upsert_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each delivery in order and return the resulting sites table."""
    warehouse = Warehouse.in_scratch(spark)
    replay_deliveries(
        read_timeline(spark, data_dir, [SITES]),
        warehouse,
        make_reporting_run(),
        [store_sites],
    )
    return drop_audit_columns(warehouse.sites)


def upsert_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the companies with new site rows in each delivery and return the fact table."""
    warehouse = Warehouse.in_scratch(spark)
    steps = [store_sites, store_fact]
    replay_deliveries(
        read_timeline(spark, data_dir, REGISTRY), warehouse, make_reporting_run(), steps
    )
    return drop_audit_columns(warehouse.fact)


def upsert_fact_with_retraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes that keep the fact table equal to a full rebuild."""
    deliveries = read_timeline(spark, data_dir, REGISTRY)
    changes = maintain_exact_fact(deliveries, Warehouse.in_scratch(spark), AS_OF)
    return changes.filter("action != 'restamp'").select(
        DELIVERY_DATE,
        COMPANY_KEY,
        "action",
        "qtd_estabelecimentos_ativos",
        "qtd_socios",
        "capital_social",
    )


def scd2_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each delivery in order and return the SCD Type 2 history of capital and size."""
    warehouse = Warehouse.in_scratch(spark)
    replay_deliveries(
        read_timeline(spark, data_dir, [COMPANIES]),
        warehouse,
        make_reporting_run(),
        [store_history],
    )
    return warehouse.history.read()


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the sites and fact tables from the latest delivery, preserving the history table."""
    warehouse = Warehouse.in_scratch(spark)
    run = make_reporting_run()
    bootstrap(make_raw_reader(spark, data_dir), warehouse, run)
    read_latest = read_timeline(spark, data_dir, REGISTRY).latest()
    store_sites(warehouse, read_latest, run, full_refresh=True)
    store_fact(warehouse, read_latest, run, full_refresh=True)
    return read_fact_with_version_counts(warehouse)


def refresh_monthly_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each delivery in order (load, build and check) and return the run log."""
    deliveries = read_timeline(spark, data_dir, LAYOUTS.values())
    return backfill(deliveries, Warehouse.in_scratch(spark), AS_OF).drop(
        "status", *AUDIT_COLUMNS
    )


def refresh_with_new_columns(
    spark: SparkSession, data_dir: str, widened_on: date = date(2024, 4, 1)
) -> DataFrame:
    """Replay deliveries with schema evolution and return the published fact table.

    From `widened_on`, the sites table gains a district column and the fact table a district count.
    Neither table is rebuilt, so the new columns stay null in rows that no later run replaces.
    """
    warehouse = Warehouse.in_scratch(spark)
    prefix = "firmlake_widened_"
    schema_additions = {
        "site_columns": {"bairro": clean_text("bairro")},
        "fact_measures": {"qtd_bairros": "count(DISTINCT bairro)"},
    }

    def build_and_publish(warehouse: Warehouse, read_raw: RawReader, run: Run) -> None:
        run = replace(run, **schema_additions) if run.day >= widened_on else run
        store_sites(warehouse, read_raw, run)
        store_fact(warehouse, read_raw, run)
        publish_tables(warehouse, [(STAGING, "stg_sites"), (MARTS, FACT)], prefix)

    def read_published(name: str, column: str, data_type: str) -> DataFrame:
        rows = spark.table(prefix + name).drop(*AUDIT_COLUMNS)
        return (
            rows
            if column in rows.columns
            else rows.selectExpr("*", f"{data_type}(NULL) AS {column}")
        )

    replay_deliveries(
        read_timeline(spark, data_dir, REGISTRY),
        warehouse,
        make_reporting_run(),
        [build_and_publish],
    )
    sites = read_published(f"{STAGING}.stg_sites", "bairro", "string").filter(
        "bairro IS NOT NULL"
    )
    fact = read_published(f"{MARTS}.{FACT}", "qtd_bairros", "bigint")
    return with_row_count(fact, sites, "sites_with_bairro")


def _build_and_publish(spark: SparkSession, data_dir: str, prefix: str) -> None:
    warehouse = Warehouse.in_scratch(spark)
    run = make_reporting_run()
    build_models(warehouse, make_raw_reader(spark, data_dir), run, full_refresh=True)
    publish(
        warehouse, run, prefix, {name: table_path(data_dir, name) for name in LAYOUTS}
    )


def publish_layers(
    spark: SparkSession, data_dir: str, prefix: str = "firmlake_"
) -> DataFrame:
    """Build and publish all models, replacing previous versions, and return their row counts."""
    _build_and_publish(spark, data_dir, prefix)
    return build_published_inventory(spark, prefix)


def publish_data_dictionary(
    spark: SparkSession, data_dir: str, prefix: str = "firmlake_documented_"
) -> DataFrame:
    """Publish all models, and list each column with its description, type, checks and nulls."""
    _build_and_publish(spark, data_dir, prefix)
    return build_data_dictionary(spark, prefix)


def raw_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, null cell count and latest load time of each landed raw table."""
    return profile_raw_tables(make_raw_reader(spark, data_dir))


def reconcile_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the detail rows that match a company in the same delivery and report orphan counts."""
    warehouse = Warehouse.in_scratch(spark)
    tables = {
        layout.name: read_landed_table(spark, data_dir, layout) for layout in REGISTRY
    }
    reconciled = drop_orphans(tables, per=[DELIVERY_DATE])
    names = [layout.name for layout in COMPANY_DETAILS]
    run_concurrently(
        spark,
        {
            name: partial(warehouse.table(RAW, name).replace, reconciled[name])
            for name in names
        },
    )
    return build_orphan_report(tables, per=[DELIVERY_DATE])


def reconcile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each table that have no matching company in any delivery."""
    return build_orphan_report(
        {layout.name: read_landed_table(spark, data_dir, layout) for layout in REGISTRY}
    )
