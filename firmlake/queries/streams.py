"""Streaming jobs that process all available files in a data directory and then stop."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.queries.inputs import REGISTRY_DUMP
from firmlake.sources.dumps import PACKED_SCHEMA
from firmlake.sources.landed import table_path
from firmlake.sources.layouts import COMPANIES, SITES, Layout
from firmlake.storage.warehouse import Warehouse
from firmlake.streaming import history, landing, monitors, sites
from firmlake.streaming.runner import read_file_stream


def _read_raw_stream(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    return read_file_stream(
        spark, table_path(data_dir, layout.name), layout.landed_schema
    )


def stream_land_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each dump record exactly once and return raw and quarantined row counts per table."""
    warehouse = Warehouse.in_scratch(spark)
    records = read_file_stream(
        spark, table_path(data_dir, REGISTRY_DUMP), PACKED_SCHEMA
    )
    landing.land_records(records, warehouse).awaitTermination()
    return landing.landing_summary(warehouse)


def stream_upsert_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert sites from the raw stream and return their current state."""
    warehouse = Warehouse.in_scratch(spark)
    sites.track_sites(
        _read_raw_stream(spark, data_dir, SITES), warehouse
    ).awaitTermination()
    return sites.current_sites(warehouse)


def stream_active_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return running site counts by state and activity."""
    warehouse = Warehouse.in_scratch(spark)
    sites.track_site_counts(
        _read_raw_stream(spark, data_dir, SITES), warehouse
    ).awaitTermination()
    return sites.site_counts(warehouse)


def stream_capital_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build capital and size history by load time, correcting it for late-arriving rows."""
    warehouse = Warehouse.in_scratch(spark)
    history.track_capital_history(
        _read_raw_stream(spark, data_dir, COMPANIES), warehouse
    ).awaitTermination()
    return history.capital_history(warehouse)


def stream_orphan_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find site loads with no matching company record within one day of their load time."""
    warehouse = Warehouse.in_scratch(spark)
    streams = _read_raw_stream(spark, data_dir, SITES), _read_raw_stream(
        spark, data_dir, COMPANIES
    )
    monitors.track_orphan_sites(*streams, warehouse).awaitTermination()
    return monitors.orphan_sites(warehouse)


def stream_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late rows, blank keys, and invalid dates and statuses in site data per load day."""
    warehouse = Warehouse.in_scratch(spark)
    monitors.track_load_quality(
        _read_raw_stream(spark, data_dir, SITES), warehouse
    ).awaitTermination()
    return monitors.load_quality(warehouse)
