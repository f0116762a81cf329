"""Validate a delivery's records and report on those that are not loaded."""

from collections.abc import Mapping

from pyspark.sql import functions as F

from firmlake.operators.frames import create_report_df
from firmlake.sources.dumps import Delivery
from firmlake.sources.layouts import Layout
from firmlake.storage.scratch import Scratch
from firmlake.storage.table import Table
from firmlake.storage.warehouse import INTAKE, REPORTS, Warehouse

# SQL for the column that a `RejectSink` uses to separate rejected records from accepted ones.
QUARANTINE_COLUMN = "set_aside"
REJECTION_STRUCT_SQL = "struct(arquivo, rejected_record)"
QUARANTINE_REJECTED_SQL = (
    f"IF(rejected_record IS NULL, NULL, {REJECTION_STRUCT_SQL}) AS {QUARANTINE_COLUMN}"
)


def validate_files(delivery: Delivery, warehouse: Warehouse) -> Table:
    """Write accepted and rejected counts per recognized file, and quarantine rejected records.

    Nothing else is persisted, so this can validate a delivery before loading. Files are parsed
    once, aggregating accepted records to a count per file and duplicate rejects to `copies`.
    """
    validation_df = delivery.verdicts()
    with Scratch(warehouse.spark) as scratch:
        record_count = F.count("*").alias("copies")
        counts_df = scratch.store(
            validation_df.groupBy(*validation_df.columns).agg(record_count)
        )
        warehouse.table(INTAKE, "quarantine").replace(
            counts_df.filter("rejected_record IS NOT NULL")
        )
        file_counts_df = counts_df.groupBy("arquivo", "entity").agg(
            F.expr("sum(IF(rejected_record IS NULL, copies, 0)) AS accepted"),
            F.expr("sum(IF(rejected_record IS NULL, 0, copies)) AS rejected"),
        )
        return warehouse.table(REPORTS, "files").replace(file_counts_df)


def get_quarantine_table(warehouse: Warehouse, layout: Layout) -> Table:
    """Return a layout's rejects (`arquivo`, `rejected_record`) from the last load or sample."""
    return warehouse.table(INTAKE, f"rejected_{layout.name}")


def write_intake_report(
    warehouse: Warehouse, counts: Mapping[str, Mapping[str, int]]
) -> None:
    """Write each table's `rejected`, `orphans` and `loaded` record counts."""
    outcomes = ("rejected", "orphans", "loaded")
    records = [
        {"table_name": name, **{outcome: table_counts[outcome] for outcome in outcomes}}
        for name, table_counts in counts.items()
    ]
    if records:
        warehouse.table(REPORTS, "intake").replace(
            create_report_df(warehouse.spark, records)
        )
