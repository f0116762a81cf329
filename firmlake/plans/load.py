"""The raw layer: string-typed tables that are fully overwritten on each load."""

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions import literal
from firmlake.operators.frames import union_with_label
from firmlake.operators.joins import lookup_join
from firmlake.plans.intake import (
    QUARANTINE_COLUMN,
    QUARANTINE_REJECTED_SQL,
    get_quarantine_table,
    write_intake_report,
)
from firmlake.run import EPOCH, Run
from firmlake.session import run_concurrently
from firmlake.sources.dumps import Delivery
from firmlake.sources.landed import RawReader
from firmlake.sources.layouts import (
    COMPANIES,
    COMPANY_DETAILS,
    COMPANY_KEY,
    DUMP_LAYOUTS,
    LAYOUTS,
    LOAD_TIME,
    Layout,
)
from firmlake.storage.table import RejectSink
from firmlake.storage.warehouse import EXPORTS, RAW, Warehouse


def replace_raw(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> dict[str, int]:
    """Overwrite the given raw tables with rows that already have a load time; return row counts.

    Other raw tables are left unchanged.
    """

    def overwrite_table(name: str) -> int:
        df = tables[name].selectExpr(*LAYOUTS[name].columns, LOAD_TIME)
        metadata = {
            "rows": F.expr("count(*)"),
            "mark": F.expr(f"unix_micros(max({LOAD_TIME}))"),
        }
        return warehouse.table(RAW, name).replace(df, notes=metadata).notes["rows"]

    return run_concurrently(
        warehouse.spark, {name: partial(overwrite_table, name) for name in tables}
    )


def load_raw(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], run: Run
) -> dict[str, int]:
    """Add the run's load time to new records and write them with `replace_raw`."""
    load_time_sql = f"{literal(run.loaded_at)} AS {LOAD_TIME}"
    timestamped_tables = {
        name: df.selectExpr("*", load_time_sql) for name, df in tables.items()
    }
    return replace_raw(warehouse, timestamped_tables)


def load_delivery(
    warehouse: Warehouse, delivery: Delivery, run: Run, reconcile: bool = False
) -> dict[str, int]:
    """Load the accepted records of every table that has a dump file, and report excluded records.

    Each record is parsed and written once; rejects are quarantined during the write. With
    `reconcile`, a table without a file is truncated, and companies are written first so that
    orphan records can be filtered out of the child tables.
    """
    layouts = DUMP_LAYOUTS if reconcile else delivery.layouts()
    child_layouts = COMPANY_DETAILS if reconcile else ()
    metric_exprs = {
        "rows": F.expr(f"count_if({QUARANTINE_COLUMN} IS NULL)"),
        "mark": F.expr(
            f"unix_micros(max(IF({QUARANTINE_COLUMN} IS NULL, {LOAD_TIME}, NULL)))"
        ),
        "rejected": F.expr(f"count({QUARANTINE_COLUMN}.rejected_record)"),
        "orphans": F.expr(
            f"count({QUARANTINE_COLUMN}) - count({QUARANTINE_COLUMN}.rejected_record)"
        ),
    }

    def load_table(layout: Layout) -> Mapping[str, int]:
        load_time_sql = f"{literal(run.loaded_at)} AS {LOAD_TIME}"
        df = delivery.parsed(layout).selectExpr(
            *layout.columns, load_time_sql, QUARANTINE_REJECTED_SQL
        )
        if layout in child_layouts:
            df = _flag_orphans(df, warehouse.read_raw(COMPANIES.name))
        quarantine = get_quarantine_table(warehouse, layout)
        reject_sink = RejectSink(
            QUARANTINE_COLUMN,
            lambda rejected_df: quarantine.replace(rejected_df.dropna()),
        )
        metadata = (
            warehouse.table(RAW, layout.name)
            .replace(df, notes=metric_exprs, sieve=reject_sink)
            .notes
        )
        return {**metadata, "loaded": metadata["rows"]}

    table_metrics = {}
    for group in (
        [layout for layout in layouts if layout not in child_layouts],
        child_layouts,
    ):
        table_metrics |= run_concurrently(
            warehouse.spark,
            {layout.name: partial(load_table, layout) for layout in group},
        )
    write_intake_report(warehouse, table_metrics)
    return {name: metrics["rows"] for name, metrics in table_metrics.items()}


def _flag_orphans(df: DataFrame, companies: DataFrame) -> DataFrame:
    keys_df = companies.selectExpr(COMPANY_KEY, "true AS known").distinct()
    orphan_marker_sql = (
        "struct(string(NULL) AS arquivo, string(NULL) AS rejected_record)"
    )
    joined_df = lookup_join(df, keys_df, [COMPANY_KEY], "left")
    quarantine_expr = F.expr(
        f"coalesce({QUARANTINE_COLUMN}, IF(known, NULL, {orphan_marker_sql}))"
    )
    return joined_df.withColumn(QUARANTINE_COLUMN, quarantine_expr).drop("known")


def load_exports(warehouse: Warehouse, run: Run) -> dict[str, int]:
    """Load the CSV exports of a sample. Raw tables without an export are left unchanged."""
    exports = {name: warehouse.table(EXPORTS, name) for name in LAYOUTS}
    tables = {name: table.read() for name, table in exports.items() if table.exists}
    return load_raw(warehouse, tables, run)


def get_last_load_time(warehouse: Warehouse) -> datetime | None:
    """Return the latest load time across the raw tables, or None if they are all empty."""
    watermarks = {warehouse.table(RAW, name).notes.get("mark") for name in LAYOUTS} - {
        None
    }
    return EPOCH + timedelta(microseconds=max(watermarks)) if watermarks else None


def compute_raw_checksums(warehouse: Warehouse) -> dict[str, int]:
    """Compute an order-independent checksum over the rows of each raw table."""
    checksum_sql = "sum(CAST(xxhash64(to_json(struct(*))) AS DECIMAL(38, 0))) AS digest"
    checksum_dfs = {
        name: warehouse.read_raw(name).selectExpr(checksum_sql) for name in LAYOUTS
    }
    return {
        name: int(value or 0)
        for name, value in union_with_label("name", checksum_dfs).collect()
    }


def profile_raw_tables(read_raw: RawReader) -> DataFrame:
    """Return each raw table's row count, null cell count and latest load time."""

    def profile_table(name: str) -> DataFrame:
        columns = LAYOUTS[name].columns
        non_null_count_sql = " + ".join(f"count({column})" for column in columns)
        return read_raw(name).selectExpr(
            "count(*) AS row_count",
            f"count(*) * {len(columns)} - ({non_null_count_sql}) AS null_cells",
            f"max({LOAD_TIME}) AS {LOAD_TIME}",
        )

    return union_with_label(
        "table_name", {name: profile_table(name) for name in LAYOUTS}
    )
