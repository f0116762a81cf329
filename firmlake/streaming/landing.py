"""Streaming ingestion of dump records into raw tables."""

from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from firmlake.functions import literal
from firmlake.operators.frames import create_empty_df, union_all
from firmlake.plans.intake import QUARANTINE_COLUMN, QUARANTINE_REJECTED_SQL
from firmlake.run import utc_now
from firmlake.session import run_concurrently
from firmlake.sources.dumps import PackedDump
from firmlake.sources.layouts import COMPANY_KEY, DUMP_LAYOUTS, LOAD_TIME, Layout
from firmlake.storage.table import CommitMetadata, RejectSink, Table
from firmlake.storage.warehouse import LIVE, Warehouse
from firmlake.streaming.runner import start_sink


def landed_table(warehouse: Warehouse, layout: Layout) -> Table:
    """Return the table of accepted records for `layout`, with source file and load time."""
    return warehouse.table(LIVE, f"raw_{layout.name}")


def quarantine(warehouse: Warehouse, layout: Layout) -> Table:
    """Return the table of rejected records for `layout`, with source file and load time."""
    return warehouse.table(LIVE, f"rejected_{layout.name}")


def land_records(
    packed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each record in a packed dump stream to its raw or quarantine table.

    Writes are idempotent: each table records its last applied batch ID, so a batch replayed after
    a restart is written only to the tables that missed it. Each completed day is compacted, so a
    table grows by one directory per day regardless of the trigger interval.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        dump, now = PackedDump(batch_df), utc_now()
        load_time_expr = f"{literal(now)} AS {LOAD_TIME}"
        metadata = {"position": batch_id, "day": now.date().isoformat()}

        def append_records(layout: Layout) -> None:
            def write_to_quarantine(rejected_df: DataFrame) -> None:
                quarantine_table = quarantine(warehouse, layout)
                if (
                    not quarantine_table.has_applied(batch_id)
                    and not rejected_df.isEmpty()
                ):
                    _append_by_day(
                        quarantine_table,
                        rejected_df.selectExpr("*", load_time_expr),
                        metadata,
                    )

            columns = (
                "arquivo",
                *layout.columns,
                load_time_expr,
                QUARANTINE_REJECTED_SQL,
            )
            table = landed_table(warehouse, layout)
            parsed_df = dump.parsed(layout).selectExpr(*columns)
            if not table.has_applied(batch_id):
                _append_by_day(
                    table,
                    parsed_df,
                    metadata,
                    RejectSink(QUARANTINE_COLUMN, write_to_quarantine),
                )

        run_concurrently(
            batch_df.sparkSession,
            {layout: partial(append_records, layout) for layout in dump.layouts()},
        )

    return start_sink(packed, warehouse, "dump_records", process_batch, every)


def _append_by_day(
    table: Table,
    rows: DataFrame,
    notes: CommitMetadata,
    sieve: RejectSink | None = None,
) -> None:
    """Append a batch, first compacting the previous day's appends if `day` has changed."""
    num_compacted = table.notes.get("settled", 0)
    if table.notes.get("day") != notes["day"]:
        num_compacted = table.merge_appends(num_compacted)
    table.append(rows, {**notes, "settled": num_compacted}, sieve)


def landing_summary(warehouse: Warehouse) -> DataFrame:
    """Count files, landed and rejected records, and distinct companies per ingested entity."""
    schema = StructType.fromDDL(
        "entity STRING, arquivo STRING, landed BOOLEAN, company STRING"
    )
    record_dfs = [create_empty_df(warehouse.spark, schema)]
    for layout, is_landed in product(DUMP_LAYOUTS, (True, False)):
        table = (landed_table if is_landed else quarantine)(warehouse, layout)
        if table.exists:
            company_expr = COMPANY_KEY if COMPANY_KEY in table.schema.names else "NULL"
            columns = (
                f"'{layout.name}' AS entity",
                "arquivo",
                f"{is_landed} AS landed",
            )
            record_dfs.append(
                table.read().selectExpr(*columns, f"{company_expr} AS company")
            )
    return (
        union_all(record_dfs)
        .groupBy("entity")
        .agg(
            F.expr("count(DISTINCT arquivo) AS files"),
            F.expr("count_if(landed) AS landed_rows"),
            F.expr("count_if(NOT landed) AS rejected_rows"),
            F.expr("count(DISTINCT company) AS companies"),
        )
    )
