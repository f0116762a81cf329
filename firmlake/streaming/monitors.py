"""Streaming data quality monitors: issue counts per load day and orphan site detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firmlake.domains import STATUSES
from firmlake.functions import is_blank, is_in, optional_code, registry_date, utc_date
from firmlake.models import staging
from firmlake.sources.layouts import COMPANY_KEY, DELIVERY_DATE, LOAD_TIME
from firmlake.storage.keyed import KeyedTable
from firmlake.storage.warehouse import LIVE, Warehouse
from firmlake.streaming.runner import start_sink

# Tables in the same load are timestamped independently, at most this far apart.
_LOAD_MATCH_WINDOW_MICROS = 24 * 60 * 60 * 1_000_000


def track_load_quality(
    sites: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Count landed site rows and their data quality issues per UTC load date.

    The state is only one row per day, so no watermark is needed and late rows are always counted.
    """
    is_valid_status = is_in(optional_code("situacao_cadastral"), STATUSES)
    daily_counts_df = (
        sites.selectExpr("*", f"{utc_date(LOAD_TIME)} AS load_day")
        .groupBy("load_day")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"count_if({DELIVERY_DATE} > load_day) AS late_rows"),
            F.expr(f"count_if({is_blank(COMPANY_KEY)}) AS blank_keys"),
            F.expr(
                f"count_if({registry_date('data_inicio_atividade')} IS NULL) AS bad_dates"
            ),
            F.expr(f"count_if(NOT {is_valid_status}) AS bad_statuses"),
        )
    )

    def overwrite_counts(counts_df: DataFrame, _batch_id: int) -> None:
        warehouse.table(LIVE, "load_quality").replace(counts_df)

    return start_sink(
        daily_counts_df,
        warehouse,
        "load_quality",
        overwrite_counts,
        every,
        output_mode="complete",
    )


def load_quality(warehouse: Warehouse) -> DataFrame:
    """Read the table maintained by `track_load_quality`."""
    return warehouse.table(LIVE, "load_quality").read()


def _match_loads(arrivals: DataFrame) -> DataFrame:
    """Aggregate by company and load time; set `matched` if a company row is in the match window."""
    loads_df = arrivals.groupBy(COMPANY_KEY, LOAD_TIME).agg(
        F.expr("sum(site_rows) AS site_rows"),
        F.expr("bool_or(has_company) AS has_company"),
    )
    load_micros = f"unix_micros({LOAD_TIME})"
    gap_exprs = [
        f"abs({load_micros} - last(IF(has_company, {load_micros}, NULL)) IGNORE NULLS"
        f" OVER (PARTITION BY {COMPANY_KEY} ORDER BY {LOAD_TIME} {direction}))"
        for direction in ("ASC", "DESC")
    ]
    is_within_window = f"least({', '.join(gap_exprs)}) <= {_LOAD_MATCH_WINDOW_MICROS}"
    return loads_df.selectExpr("*", f"({is_within_window}) IS TRUE AS matched")


def _company_loads_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse.table(LIVE, "company_loads"), (COMPANY_KEY,))


def track_orphan_sites(
    sites: DataFrame,
    companies: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Track site rows that have no matching company row in the same load.

    A stream-stream outer join would require a watermark and so miss late company rows. Instead,
    both streams are aggregated to counts per company and load, which late rows can always update.
    """
    keys = (COMPANY_KEY, LOAD_TIME)
    site_loads_df = staging.SITES.clean(sites).selectExpr(
        *keys, "1L AS site_rows", "false AS has_company"
    )
    company_loads_df = staging.COMPANIES.clean(companies).selectExpr(
        *keys, "0L AS site_rows", "true AS has_company"
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        _company_loads_table(warehouse).merge(batch_df, _match_loads, batch_id)

    return start_sink(
        site_loads_df.unionByName(company_loads_df),
        warehouse,
        "orphan_sites",
        upsert_batch,
        every,
    )


def orphan_sites(warehouse: Warehouse) -> DataFrame:
    """Read the site loads that `track_orphan_sites` has not yet matched to a company."""
    unmatched_df = _company_loads_table(warehouse).table.read().filter("NOT matched")
    return unmatched_df.select(COMPANY_KEY, LOAD_TIME, "site_rows")
