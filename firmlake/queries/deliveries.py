"""Queries over a delivery of dump files. They take a `Delivery` instead of a data directory."""

from pyspark.sql import DataFrame

from firmlake.functions import is_in
from firmlake.operators.frames import union_with_label
from firmlake.plans.backfill import bootstrap
from firmlake.plans.intake import validate_files
from firmlake.plans.load import load_delivery, profile_raw_tables, replace_raw
from firmlake.plans.refresh import refresh
from firmlake.plans.sample import CoherentSample
from firmlake.queries.inputs import (
    make_next_delivery_run,
    make_reporting_run,
    drop_audit_columns,
)
from firmlake.queries.loads import read_fact_with_version_counts
from firmlake.sources.dumps import Delivery
from firmlake.sources.landed import RawReader, Timeline
from firmlake.sources.layouts import COMPANIES, LAYOUTS, LOAD_TIME, LOOKUPS, SITES
from firmlake.storage.scratch import Scratch
from firmlake.storage.warehouse import MARTS, REPORTS, Warehouse


def site_records(delivery: Delivery) -> DataFrame:
    """Return the 30 string columns of every accepted site record."""
    return delivery.accepted(SITES).selectExpr(*SITES.columns)


def company_shards(delivery: Delivery) -> DataFrame:
    """Read all company shards into one DataFrame, with the source file of each row."""
    return delivery.accepted(COMPANIES).select("arquivo", *COMPANIES.columns)


def lookup_entries(delivery: Delivery) -> DataFrame:
    """Return the entries of both lookup tables, each read from its first file."""
    entries = {
        layout.name: delivery.accepted(layout).drop("block", "line")
        for layout in LOOKUPS
    }
    return union_with_label("entity", entries)


def file_verdicts(delivery: Delivery) -> DataFrame:
    """Count accepted and rejected records per recognised file, and quarantine the rejects."""
    return validate_files(delivery, Warehouse.in_scratch(delivery.spark)).read()


def exported_sample(delivery: Delivery) -> DataFrame:
    """Export a referentially consistent sample and return record counts per sampled company."""
    warehouse = Warehouse.in_scratch(delivery.spark)
    with Scratch(delivery.spark) as scratch:
        sample = CoherentSample(delivery, scratch)
        sample.export(warehouse)
        return (
            warehouse.table(REPORTS, "sample")
            .replace(sample.records_per_company())
            .read()
        )


def raw_after_load(delivery: Delivery, read_landed: RawReader) -> DataFrame:
    """Profile each raw table after loading the dump files over the latest landed delivery."""
    warehouse = Warehouse.in_scratch(delivery.spark)
    read_latest = Timeline(read_landed, LAYOUTS.values()).latest()
    replace_raw(warehouse, {name: read_latest(name) for name in LAYOUTS})
    is_replaced = is_in(
        "table_name", load_delivery(warehouse, delivery, make_next_delivery_run())
    )
    return profile_raw_tables(warehouse.read_raw).selectExpr(
        "table_name", f"{is_replaced} AS replaced", "row_count", "null_cells", LOAD_TIME
    )


def sampled_fact(delivery: Delivery) -> DataFrame:
    """Return the fact table after an initial load of the default sample."""
    return drop_audit_columns(_refresh_and_publish(delivery, "sampled").fact)


def full_fact(delivery: Delivery) -> DataFrame:
    """Return the fact table after an initial load of the full delivery."""
    return drop_audit_columns(
        _refresh_and_publish(delivery, "full", sample_size=None).fact
    )


def merged_fact(delivery: Delivery, read_landed: RawReader) -> DataFrame:
    """Return the fact table after backfilling landed deliveries and merging all of `delivery`."""
    warehouse = Warehouse.in_scratch(delivery.spark)
    bootstrap(read_landed, warehouse, make_reporting_run())
    return read_fact_with_version_counts(
        _refresh_and_publish(delivery, "merged", warehouse, sample_size=None)
    )


def enriched_companies(
    delivery: Delivery, api_calls: DataFrame, count: int
) -> DataFrame:
    """Return the company dimension after a full load that enriches `count` companies."""
    warehouse = _refresh_and_publish(
        delivery, "enriched", sample_size=None, enrich_count=count, calls=api_calls
    )
    return drop_audit_columns(warehouse.table(MARTS, "dim_company"))


def _refresh_and_publish(
    delivery: Delivery, name: str, warehouse: Warehouse | None = None, **options
) -> Warehouse:
    """Run a refresh and publish its tables, replacing those last published under `name`."""
    warehouse = warehouse or Warehouse.in_scratch(delivery.spark)
    refresh(
        delivery,
        warehouse,
        make_next_delivery_run(),
        catalog_prefix=f"firmlake_{name}_",
        **options,
    )
    return warehouse
