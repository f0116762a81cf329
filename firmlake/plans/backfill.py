"""Backfill landed deliveries in chronological order, reproducing the monthly runs."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from firmlake.domains import ACTIVE_STATUS
from firmlake.models.history import build_history_from_deliveries
from firmlake.operators.frames import create_empty_df
from firmlake.plans.build import (
    validate_run_order,
    store_fact,
    store_sites,
    write_history,
)
from firmlake.plans.load import replace_raw
from firmlake.plans.refresh import get_run_log_table, transform
from firmlake.plans.verify import CheckOutcome
from firmlake.run import Run
from firmlake.session import run_concurrently
from firmlake.sources.landed import RawReader, Timeline
from firmlake.sources.layouts import COMPANIES
from firmlake.storage.warehouse import Warehouse

# Signature of the steps in `firmlake.plans.build`.
Step = Callable[[Warehouse, RawReader, Run], object]

_LOG_SCHEMA = (
    "dt DATE, raw_rows BIGINT, site_rows BIGINT, company_rows BIGINT, fact_rows BIGINT,"
    " fact_rows_written BIGINT, history_rows BIGINT, open_versions BIGINT, partnerless BIGINT,"
    " status STRING, built_at TIMESTAMP, run_id STRING"
)
BACKFILL_START_DATE = date(1900, 1, 1)


def run_delivery(
    timeline: Timeline, delivery_date: date, warehouse: Warehouse, run: Run
) -> CheckOutcome:
    """Load and transform one delivery. Tables missing from it keep their existing raw rows."""
    replace_raw(warehouse, timeline.delivered_on(delivery_date))
    return transform(warehouse, run)


def backfill(
    timeline: Timeline,
    warehouse: Warehouse,
    as_of: date,
    active_status: str = ACTIVE_STATUS,
) -> DataFrame:
    """Process every delivery after the last completed one and return the run log.

    Failed checks are logged and do not stop subsequent runs.
    """
    run_log = get_run_log_table(warehouse)
    for delivery_date in timeline.dates:
        run = Run.of_delivery(delivery_date, as_of, active_status)
        if not run_log.has_applied(run.position):
            run_delivery(timeline, delivery_date, warehouse, run)
            warehouse.discard_own_superseded()
    if not run_log.exists:
        return create_empty_df(warehouse.spark, StructType.fromDDL(_LOG_SCHEMA))
    return run_log.read()


def replay_deliveries(
    timeline: Timeline, warehouse: Warehouse, settings: Run, steps: Sequence[Step]
) -> None:
    """Run the given `steps` with `settings` for every delivery, reading the landed data in place.

    Each step skips deliveries already applied to its table, so an interrupted replay can resume.
    If there are no deliveries, the steps run once on empty input to create their tables.
    """
    for delivery_date in timeline.dates or [BACKFILL_START_DATE]:
        run = settings.on(delivery_date)
        for step in steps:
            step(warehouse, timeline.latest(delivery_date), run)
        warehouse.discard_own_superseded()


def make_parallel_step(*chains: Sequence[Step]) -> Step:
    """Return a step that runs chains of steps concurrently. No chain may read another's tables.

    If one chain fails, the others still complete the current run.
    """

    def run_chains(warehouse: Warehouse, read_raw: RawReader, run: Run) -> None:
        def run_chain(chain: Sequence[Step]) -> None:
            for step in chain:
                step(warehouse, read_raw, run)

        jobs = {index: partial(run_chain, chain) for index, chain in enumerate(chains)}
        run_concurrently(warehouse.spark, jobs)

    return run_chains


def bootstrap(read_landed: RawReader, warehouse: Warehouse, run: Run) -> None:
    """Build the history, sites and fact tables from all deliveries, including late-arriving rows.

    This takes a single pass regardless of the number of deliveries. Later runs continue from the
    stored state. Fails if the warehouse has already applied a later run, as its history would be
    lost.
    """
    validate_run_order(warehouse, run)

    def rebuild_history() -> None:
        write_history(
            warehouse, build_history_from_deliveries(read_landed(COMPANIES.name)), run
        )

    def rebuild_sites_and_fact() -> None:
        store_sites(warehouse, read_landed, run, full_refresh=True)
        store_fact(warehouse, read_landed, run, full_refresh=True)

    run_concurrently(
        warehouse.spark, {"history": rebuild_history, "fact": rebuild_sites_and_fact}
    )
