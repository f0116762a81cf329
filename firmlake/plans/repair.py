"""Replace a previously applied delivery and repair the downstream tables."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions import literal
from firmlake.operators.frames import union_with_label
from firmlake.operators.joins import semi_join, anti_join
from firmlake.plans import build, landing
from firmlake.plans.end_state import compute_end_states
from firmlake.run import AUDIT_COLUMNS, Run
from firmlake.session import run_concurrently
from firmlake.sources.landed import Timeline
from firmlake.sources.layouts import COMPANY_KEY, DELIVERY_DATE, REGISTRY
from firmlake.storage.scratch import Scratch
from firmlake.storage.warehouse import REPORTS, Warehouse


def reprocess_delivery(
    warehouse: Warehouse,
    delivery_date: date,
    corrected_tables: Mapping[str, DataFrame],
    base_run: Run,
) -> DataFrame:
    """Land the corrected rows for `delivery_date` and repair the history, sites and fact tables.

    A bad row can mask rows from any later delivery or persist past it, so the tables are recomputed
    from all landed deliveries, using the reporting date and models of `base_run`. Only companies
    whose rows differ are replaced, in one commit per table. An interrupted repair can be rerun and
    reports only the remaining changes.

    Returns:
        `rows_removed`, `rows_added` and `rows_after` for each `model` and changed company.

    Raises:
        ValueError: The warehouse has applied a run whose delivery is not in the landing zone.
    """
    read_landed = landing.make_all_deliveries_reader(warehouse)
    last_run = base_run.on(
        max(Timeline(read_landed, REGISTRY).dates, default=delivery_date)
    )
    build.validate_run_order(warehouse, last_run.at_end_of_day())
    delivery_filter = f"{DELIVERY_DATE} = {literal(delivery_date)}"
    replacements = {
        name: df.filter(delivery_filter) for name, df in corrected_tables.items()
    }
    landing.land(warehouse, replacements, delivery_date)
    targets = {
        "history": (warehouse.history, partial(build.rebuild_history, warehouse)),
        "sites": (warehouse.sites, build.get_sites_table(warehouse).rebuild),
        "fact": (warehouse.fact, build.get_fact_table(warehouse).rebuild),
    }

    with Scratch(warehouse.spark) as scratch:
        end_states = compute_end_states(read_landed, last_run, scratch)
        changes = {
            name: _summarize_changes(table.read(), end_states[name].rows)
            for name, (table, _) in targets.items()
        }
        report = warehouse.table(REPORTS, "repair").replace(
            union_with_label("model", changes),
            notes={name: F.count_if(F.col("model") == name) for name in targets},
        )

        def repair_table(name: str) -> None:
            (table, rebuild), end_state = targets[name], end_states[name]
            changed_companies = report.read().filter(F.col("model") == name)
            unchanged_df = anti_join(table.read(), changed_companies, [COMPANY_KEY])
            repaired_df = semi_join(end_state.rows, changed_companies, [COMPANY_KEY])
            metadata = {
                **end_state.notes,
                "position": max(table.notes["position"], end_state.notes["position"]),
            }
            rebuild(
                unchanged_df.unionByName(repaired_df, allowMissingColumns=True),
                metadata,
            )

        jobs = {
            name: partial(repair_table, name) for name in targets if report.notes[name]
        }
        run_concurrently(warehouse.spark, jobs)
    return report.read()


def _summarize_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    columns = [
        name for name in new_df.columns if name not in (*AUDIT_COLUMNS, "version_id")
    ]
    combined_df = union_with_label(
        "side", {"old": old_df.select(*columns), "new": new_df.select(*columns)}
    )
    counts_df = combined_df.groupBy(*columns).agg(
        F.expr("count_if(side = 'old') AS before"),
        F.expr("count_if(side = 'new') AS after"),
    )
    company_changes_df = counts_df.groupBy(COMPANY_KEY).agg(
        F.expr("sum(greatest(before - after, 0)) AS rows_removed"),
        F.expr("sum(greatest(after - before, 0)) AS rows_added"),
        F.expr("sum(after) AS rows_after"),
    )
    return company_changes_df.filter("rows_removed + rows_added > 0")
