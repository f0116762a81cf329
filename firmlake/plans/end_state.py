"""Compute the final history, sites and fact tables directly from all landed deliveries.

Applying deliveries sequentially rewrites each table once per delivery. Skipping the intermediate
states means each delivered row is written once, regardless of how many deliveries follow it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions import literal
from firmlake.models import staging
from firmlake.models.history import build_history_from_deliveries
from firmlake.operators.dedup import get_first_per_key
from firmlake.operators.frames import union_all
from firmlake.operators.incremental import watermark_filter_sql
from firmlake.plans.backfill import BACKFILL_START_DATE
from firmlake.plans.build import (
    build_fact_batch,
    build_history_metadata,
    build_run_metadata,
)
from firmlake.run import Run
from firmlake.session import run_concurrently
from firmlake.sources.landed import RawReader, Timeline
from firmlake.sources.layouts import (
    COMPANIES,
    COMPANY_KEY,
    DELIVERY_DATE,
    LOAD_TIME,
    REGISTRY,
    SITES,
)
from firmlake.storage.scratch import Scratch
from firmlake.storage.table import CommitMetadata

_WATERMARK_SQL = f"unix_micros(max({LOAD_TIME}))"


@dataclass(frozen=True)
class EndState:
    """A table's final `rows` and the commit metadata (`notes`) its next run resumes from."""

    rows: DataFrame
    notes: CommitMetadata


def compute_end_states(
    read_landed: RawReader, base_run: Run, scratch: Scratch
) -> dict[str, EndState]:
    """Compute `history`, `sites` and `fact` as if `base_run` were repeated for each delivery."""
    timeline = Timeline(read_landed, REGISTRY)
    delivery_dates = timeline.dates or [BACKFILL_START_DATE]
    last_run = base_run.on(delivery_dates[-1])

    def compute_history() -> dict[str, EndState]:
        metadata = build_history_metadata(last_run, untouched=0)
        metric_exprs = {
            name: value for name, value in metadata.items() if isinstance(value, Column)
        }
        versions = build_history_from_deliveries(read_landed(COMPANIES.name))
        versions, metrics = scratch.store_measuring(versions, **metric_exprs)
        return {"history": EndState(versions, {**metadata, **metrics})}

    def compute_sites_and_fact() -> dict[str, EndState]:
        versions, metrics = scratch.store_measuring(
            _build_site_versions(read_landed(SITES.name), last_run),
            mark=F.expr(_WATERMARK_SQL),
            written=F.expr(
                f"count_if({DELIVERY_DATE} = {literal(delivery_dates[-1])})"
            ),
        )
        sites = last_run.stamp(_get_sites_as_of(versions, delivery_dates[-1]))
        return {
            "sites": EndState(sites, {**build_run_metadata(last_run), **metrics}),
            "fact": _fact(versions, timeline, delivery_dates, last_run, scratch),
        }

    spark = read_landed(SITES.name).sparkSession
    states = run_concurrently(
        spark, {"history": compute_history, "others": compute_sites_and_fact}
    )
    return states["history"] | states["others"]


def _build_site_versions(landed_df: DataFrame, run: Run) -> DataFrame:
    """Stage the sites of every delivery, with the date each row is superseded in `replaced`."""
    model = staging.SITES.with_rules(run.site_columns)
    load_times_df = (
        model.clean(landed_df, keep=[DELIVERY_DATE])
        .groupBy(DELIVERY_DATE)
        .agg(F.expr(_WATERMARK_SQL))
    )
    watermark, filters = None, []
    for delivery_date, max_load_time in sorted(load_times_df.collect()):
        # A table without a watermark is fully rebuilt, which discards its earlier batches.
        filters = [] if watermark is None else filters
        filters.append(
            f"WHEN {literal(delivery_date)} THEN {watermark_filter_sql(LOAD_TIME, watermark)}"
        )
        watermark = max({watermark, max_load_time} - {None}, default=None)
    filtered_df = landed_df.filter(
        f"CASE {DELIVERY_DATE} {' '.join(filters)} END" if filters else "false"
    )
    (key,) = model.key
    next_delivery_sql = (
        f"lead({DELIVERY_DATE}) OVER (PARTITION BY {key} ORDER BY {DELIVERY_DATE})"
    )
    staged_df = model.build(filtered_df, per=[DELIVERY_DATE])
    return staged_df.selectExpr(
        "*", f"IF({key} IS NULL, NULL, {next_delivery_sql}) AS replaced"
    )


def _get_sites_as_of(versions: DataFrame, as_of: date) -> DataFrame:
    is_current = f"{DELIVERY_DATE} <= {literal(as_of)} AND (replaced IS NULL OR replaced > {literal(as_of)})"
    return versions.filter(is_current).drop(DELIVERY_DATE, "replaced")


def _fact(
    site_versions: DataFrame,
    timeline: Timeline,
    delivery_dates: Sequence[date],
    run: Run,
    scratch: Scratch,
) -> EndState:
    """Compute the latest fact row per company. Each batch sets the watermark for the next."""
    watermark, batches = None, []
    for as_of in delivery_dates:
        watermark_filter = watermark_filter_sql(LOAD_TIME, watermark)
        fact_df = build_fact_batch(
            _get_sites_as_of(site_versions, as_of),
            timeline.latest(as_of),
            run,
            watermark_filter,
        )
        batch_df, metrics = scratch.store_measuring(
            fact_df, mark=F.expr(_WATERMARK_SQL), written=F.count("*")
        )
        batches = [batch_df] if watermark is None else [*batches, batch_df]
        watermark = max({watermark, metrics["mark"]} - {None}, default=None)
    latest_df = get_first_per_key(
        union_all(batches), [COMPANY_KEY], [f"{LOAD_TIME} DESC"]
    )
    return EndState(
        latest_df, {**build_run_metadata(run), **metrics, "mark": watermark}
    )
