"""The landing zone: every delivery stored as Parquet tables partitioned by delivery date."""

from collections.abc import Mapping
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions import literal
from firmlake.operators.frames import create_empty_df, union_with_label
from firmlake.plans.intake import QUARANTINE_COLUMN, QUARANTINE_REJECTED_SQL
from firmlake.run import start_of_day_utc
from firmlake.session import run_concurrently
from firmlake.sources.dumps import DumpFolder
from firmlake.sources.landed import RawReader
from firmlake.sources.layouts import (
    DELIVERY_DATE,
    DUMP_LAYOUTS,
    LAYOUTS,
    LOAD_TIME,
    Layout,
)
from firmlake.storage.table import RejectSink, Table
from firmlake.storage.warehouse import LANDING, Warehouse

LOOKBACK_DAYS = 90


def land(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    delivery_date: date | None = None,
) -> None:
    """Write rows by delivery date. Landing a delivery again overwrites only its own partition.

    If `delivery_date` is given, its partition is overwritten even in tables with no rows for it.
    """

    def write_table(name: str) -> None:
        table = warehouse.table(LANDING, name)
        table.replace_partitions(
            tables[name], DELIVERY_DATE, [delivery_date] if delivery_date else []
        )
        table.discard_own_superseded()

    run_concurrently(
        warehouse.spark, {name: partial(write_table, name) for name in tables}
    )


def land_raw(warehouse: Warehouse, delivery_date: date) -> None:
    """Archive the current raw tables under `delivery_date` before the next load overwrites them."""
    delivery_date_sql = f"{literal(delivery_date)} AS {DELIVERY_DATE}"
    tables = {
        name: warehouse.read_raw(name).selectExpr("*", delivery_date_sql)
        for name in LAYOUTS
    }
    land(warehouse, tables, delivery_date)


def get_landing_quarantine_table(warehouse: Warehouse, layout: Layout) -> Table:
    """Return the table of a layout's `land_files` rejects, partitioned by delivery date."""
    return warehouse.table(LANDING, f"rejected_{layout.name}")


def land_files(
    dump_folder: DumpFolder, warehouse: Warehouse, delivery_date: date
) -> DataFrame:
    """Land dump records with their source file name, overwriting the `delivery_date` partition.

    Returns:
        Per-file statistics computed from the written data: `landed_rows`, `rejected_rows`,
        `quote_rows` (landed rows containing a double quote) and `total_chars` of all landed values.
    """
    delivery_date_sql = f"{literal(delivery_date)} AS {DELIVERY_DATE}"
    load_time_sql = f"{literal(start_of_day_utc(delivery_date))} AS {LOAD_TIME}"

    def land_table(layout: Layout) -> DataFrame:
        table = warehouse.table(LANDING, layout.name)
        quarantine = get_landing_quarantine_table(warehouse, layout)
        # A missing lookup file is treated as empty here; only a full pipeline run requires it.
        parsed_df = dump_folder.parsed(
            layout, None if dump_folder.file_names(layout) else ""
        )
        df = parsed_df.selectExpr(
            *layout.columns,
            load_time_sql,
            delivery_date_sql,
            "arquivo",
            QUARANTINE_REJECTED_SQL,
        )

        def write_rejects(rejected_df: DataFrame) -> None:
            quarantine.replace_partitions(
                rejected_df.selectExpr("*", delivery_date_sql),
                DELIVERY_DATE,
                [delivery_date],
            )

        table.replace_partitions(
            df,
            DELIVERY_DATE,
            [delivery_date],
            sieve=RejectSink(QUARANTINE_COLUMN, write_rejects),
        )
        written_dfs = [
            target.read(delivery_date.isoformat().__eq__)
            for target in (table, quarantine)
        ]
        return _build_file_entries(layout, dump_folder.file_names(layout), *written_dfs)

    jobs = {layout.name: partial(land_table, layout) for layout in DUMP_LAYOUTS}
    entries = run_concurrently(warehouse.spark, jobs)
    warehouse.discard_own_superseded()
    per_file = union_with_label("entity", entries).groupBy("arquivo", "entity")
    return per_file.agg(
        F.expr("count(content) AS landed_rows"),
        F.expr("count_if(rejected) AS rejected_rows"),
        F.expr("""count_if(contains(content, '"')) AS quote_rows"""),
        F.expr("coalesce(sum(length(content)), 0) AS total_chars"),
    )


def _build_file_entries(
    layout: Layout, file_names: list[str], landed_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    """Return one row per stored record, plus a placeholder per file so empty files are reported."""
    file_names_sql = f"SELECT explode(CAST(array({', '.join(map(literal, file_names))}) AS ARRAY<STRING>))"
    content_sql = f"concat_ws('', {', '.join(layout.columns)}) AS content"
    return (
        landed_df.selectExpr("arquivo", content_sql, "false AS rejected")
        .union(rejected_df.selectExpr("arquivo", "NULL", "true"))
        .union(landed_df.sparkSession.sql(f"{file_names_sql}, NULL, false"))
    )


def make_all_deliveries_reader(warehouse: Warehouse) -> RawReader:
    """Return a reader for all landed deliveries."""
    return _make_reader_after(warehouse, "")


def get_lookback_cutoff(as_of: date, lookback_days: int = LOOKBACK_DAYS) -> str:
    """Return the exclusive lower bound of the lookback window as an ISO date."""
    return (as_of - timedelta(lookback_days)).isoformat()


def make_recent_deliveries_reader(
    warehouse: Warehouse, as_of: date, lookback_days: int = LOOKBACK_DAYS
) -> RawReader:
    """Return a reader for the lookback window. Older files are retained but never listed."""
    return _make_reader_after(warehouse, get_lookback_cutoff(as_of, lookback_days))


def _make_reader_after(warehouse: Warehouse, cutoff: str) -> RawReader:
    def read(name: str) -> DataFrame:
        table = warehouse.table(LANDING, name)
        if not table.exists:
            return create_empty_df(warehouse.spark, LAYOUTS[name].landed_schema)
        return table.read(lambda delivery_date: delivery_date > cutoff)

    return read
