"""End-to-end pipeline: dump files to raw tables, history, staging, marts, checks and run log."""

import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.models.registry import STAGING_VIEWS, Models
from firmlake.operators.frames import create_report_df
from firmlake.plans.build import (
    build_models,
    has_run_started,
    validate_run_order,
    store_history,
    store_sites,
    read_stored_models,
)
from firmlake.plans.load import (
    load_delivery,
    load_exports,
    load_raw,
    compute_raw_checksums,
)
from firmlake.plans.publish import publish
from firmlake.plans.sample import DEFAULT_SAMPLE_SIZE, export_enrichment, extract
from firmlake.plans.verify import CheckOutcome, run_checks, read_latest_outcome
from firmlake.quality.suite import PARTNERLESS_COMPANIES_CHECK, prune_columns_for_checks
from firmlake.run import Run
from firmlake.session import run_concurrently
from firmlake.sources.dumps import Delivery
from firmlake.sources.layouts import ENRICHMENT, LAYOUTS, LOOKUPS, SITES
from firmlake.storage.scratch import Scratch
from firmlake.storage.table import Table
from firmlake.storage.warehouse import MARTS, RAW, REPORTS, Warehouse

_log = logging.getLogger(__name__)


def refresh(
    delivery: Delivery,
    warehouse: Warehouse,
    run: Run,
    *,
    sample_size: int | None = DEFAULT_SAMPLE_SIZE,
    enrich_count: int = 0,
    calls: DataFrame | None = None,
    full_refresh: bool = False,
    catalog_prefix: str | None = None,
) -> CheckOutcome:
    """Apply a delivery of dump files to a new or existing warehouse.

    Runs are idempotent per load time, so a failed run can be retried. Once a load time is applied
    to history or sites, different input with that load time is rejected before any write.

    Args:
        delivery: The dump files.
        warehouse: The warehouse that persists all tables between runs.
        run: The load time and the other settings of this run.
        sample_size: Number of seed sites for a referentially consistent sample; None loads all data.
        enrich_count: Number of companies to enrich with attributes from `calls`.
        calls: The recorded calls to the lookup service.
        full_refresh: Rebuild sites and fact from this delivery alone; the history is preserved.
        catalog_prefix: Publish to the catalog under this prefix; None skips publishing.

    Raises:
        MissingDumpError: A lookup file is missing, or there is no site file to seed the sample.
        ValueError: A later run, or a different run with the same load time, was already applied, or
            `enrich_count` is set without `calls`.
    """
    if enrich_count and calls is None:
        raise ValueError("enrichment needs the recorded calls to the lookup service")
    validate_run_order(warehouse, run)
    for layout in LOOKUPS:
        delivery.require_first_file(layout)

    def load_into(target: Warehouse) -> dict[str, int]:
        if sample_size is None:
            return _load_full_delivery(delivery, target, run, enrich_count, calls)
        extract(delivery, target, sample_size, enrich_count, calls)
        return load_exports(target, run)

    if has_run_started(warehouse, run):
        _validate_input_unchanged(warehouse, run, load_into, full_refresh)
    else:
        _log.info("raw rows loaded: %s", load_into(warehouse))
    run_log = get_run_log_table(warehouse)
    if full_refresh or not run_log.has_applied(run.position):
        return transform(warehouse, run, full_refresh, catalog_prefix)
    if catalog_prefix is not None:
        built_at = datetime.fromisoformat(run_log.notes["built_at"])
        completed_run = replace(run, run_id=run_log.notes["run_id"], built_at=built_at)
        publish(warehouse, completed_run, catalog_prefix)
    return read_latest_outcome(warehouse, run)


def _load_full_delivery(
    delivery: Delivery,
    warehouse: Warehouse,
    run: Run,
    enrich_count: int,
    calls: DataFrame | None,
) -> dict[str, int]:
    row_counts = load_delivery(warehouse, delivery, run, reconcile=True)
    sites = delivery.accepted(SITES) if enrich_count else None
    enrichment_table = export_enrichment(warehouse, sites, enrich_count, calls)
    return row_counts | load_raw(
        warehouse, {ENRICHMENT.name: enrichment_table.read()}, run
    )


def _validate_input_unchanged(
    warehouse: Warehouse,
    run: Run,
    load_into: Callable[[Warehouse], object],
    full_refresh: bool,
) -> None:
    """Load into a temporary warehouse and compare, as completed steps would skip changed input."""
    with Warehouse.passing(warehouse.spark) as temp_warehouse:
        load_into(temp_warehouse)
        checksums_match = compute_raw_checksums(
            temp_warehouse
        ) == compute_raw_checksums(warehouse)
    reuses_fact = warehouse.fact.has_applied(run.position) and not full_refresh
    if not checksums_match or (
        reuses_fact and warehouse.fact.notes["settings"] != run.settings
    ):
        raise ValueError(
            f"the run at {run.loaded_at} had other input or settings; give this one a later time"
        )


def transform(
    warehouse: Warehouse,
    run: Run,
    full_refresh: bool = False,
    catalog_prefix: str | None = None,
) -> CheckOutcome:
    """Run the steps after the raw load: history, models, catalog, checks and the run log entry.

    Dimensions, fact and checks all read the staging views, so those are materialized once up front.
    History and sites do not depend on the views and are merged concurrently.
    """
    spark = warehouse.spark
    read_raw = warehouse.read_raw
    views = prune_columns_for_checks(Models(read_raw, run.as_of))
    with Scratch(spark) as scratch:
        jobs = {
            name: lambda name=name: scratch.store(views[name]) for name in STAGING_VIEWS
        }
        jobs["history"] = partial(store_history, warehouse, read_raw, run)
        if not full_refresh:
            jobs["sites"] = partial(store_sites, warehouse, read_raw, run)
        results = run_concurrently(spark, jobs)
        staged = {name: results[name] for name in STAGING_VIEWS}

        build_models(warehouse, read_raw, run, full_refresh, staged)
        if catalog_prefix is not None:
            publish(warehouse, run, catalog_prefix)
        outcome = run_checks(warehouse, read_stored_models(warehouse, run, staged), run)
    _upsert_run_log(warehouse, run, outcome)
    return outcome


def get_run_log_table(warehouse: Warehouse) -> Table:
    """Return the run log table, which has one row per completed run."""
    return warehouse.table(REPORTS, "runs")


def _upsert_run_log(warehouse: Warehouse, run: Run, outcome: CheckOutcome) -> None:
    """Write the run's metrics, overwriting any entry from an earlier attempt."""
    record = {
        "dt": run.day,
        "raw_rows": sum(
            warehouse.table(RAW, name).notes.get("rows", 0) for name in LAYOUTS
        ),
        "site_rows": warehouse.sites.read().count(),
        "company_rows": warehouse.table(MARTS, "dim_company").notes["rows"],
        "fact_rows": warehouse.fact.read().count(),
        "fact_rows_written": warehouse.fact.notes["written"],
        "history_rows": warehouse.history.notes["rows"],
        "open_versions": warehouse.history.notes["open"],
        "partnerless": outcome.failures[PARTNERLESS_COMPANIES_CHECK.kind],
        "status": "failed" if outcome.failed else "passed",
    }
    entry_df = run.stamp(create_report_df(warehouse.spark, [record]))
    metadata = {
        "position": run.position,
        "run_id": run.run_id,
        "built_at": run.built_at.isoformat(),
    }
    get_run_log_table(warehouse).replace_partitions(
        entry_df, F.lit(run.position), notes=metadata
    )
