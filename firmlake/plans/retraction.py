"""Maintain a fact table that matches a full rebuild, with a change log for each delivery.

Unlike the high-water-mark load, this handles late-arriving rows and changes to partners or
capital, and deletes companies that are no longer active.
"""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions import literal, padded_company_key
from firmlake.models import staging
from firmlake.models.fact import FACT_ATTRIBUTES, FACT_COLUMNS
from firmlake.models.registry import FACT, Models
from firmlake.operators.frames import diff_by_key, union_all
from firmlake.operators.incremental import anti_join_batch
from firmlake.operators.joins import semi_join
from firmlake.run import Run
from firmlake.session import run_concurrently
from firmlake.sources.landed import RawReader, Timeline
from firmlake.sources.layouts import COMPANY_KEY, DELIVERY_DATE, REGISTRY
from firmlake.storage.keyed import KeyedTable
from firmlake.storage.scratch import Scratch
from firmlake.storage.table import Table
from firmlake.storage.warehouse import MARTS, STAGING, Warehouse

# `123` and `00000123` are different companies, but their site keys can collide.
# Companies that share a zero-padded key are therefore recomputed together.
_NORMALIZED_KEY_SQL = f"{padded_company_key(COMPANY_KEY)} AS family"

# All sites with an incomplete key deduplicate to one row, so their companies are always recomputed.
_KEYLESS_SITE_COMPANIES = "companies_of_keyless_sites"

# Staging models, pruned to the columns the fact table needs.
_STATE_MODELS = {
    "stg_companies": staging.COMPANIES.up_to("cod_porte"),
    "stg_sites": staging.SITES.up_to("uf"),
    "stg_partners": staging.PARTNERS.up_to("cod_tipo_socio"),
    "stg_tax_regime": staging.TAX_REGIME.up_to("optante_mei"),
    _KEYLESS_SITE_COMPANIES: replace(staging.SITES, key=(COMPANY_KEY,)).up_to(
        COMPANY_KEY
    ),
}


def get_exact_fact_table(warehouse: Warehouse) -> Table:
    """Return the fact table maintained by this module."""
    return warehouse.table(MARTS, "fct_active_companies_exact")


def maintain_exact_fact(
    timeline: Timeline, warehouse: Warehouse, as_of: date
) -> DataFrame:
    """Apply all pending deliveries to the fact table and return the full change log.

    The four staging tables are persisted as state, so a run reads only its delivery and that state.
    Each log row holds the delivery date, the company's new fact row and an `action`: `insert`,
    `update`, `delete`, or `restamp` if only the load time changed. Changes are committed to the log
    before they are applied, so a run interrupted at any point can safely be retried.
    """
    fact = get_exact_fact_table(warehouse)
    change_log = warehouse.table(MARTS, "fct_active_companies_changes")
    for delivery_date in timeline.dates:
        run = Run.of_delivery(delivery_date, as_of)
        if not change_log.has_applied(run.position):
            read_delivery = timeline.only(delivery_date)
            state = _merge_state(warehouse, read_delivery, run)
            changes = _compute_changes(state, fact, read_delivery, run)
            change_log.replace_partitions(
                changes, DELIVERY_DATE, notes={"position": run.position}
            )
        if not fact.has_applied(run.position):
            _apply_changes(
                change_log.read(delivery_date.isoformat().__eq__),
                KeyedTable(fact, (COMPANY_KEY,)),
                run,
            )
            warehouse.discard_own_superseded()
    if change_log.exists:
        return change_log.read()
    return _compute_changes(
        {}, fact, timeline.only(None), Run.of_delivery(as_of, as_of)
    )


def _merge_state(
    warehouse: Warehouse, read_delivery: RawReader, run: Run
) -> dict[str, DataFrame]:
    """Merge a delivery, including late-arriving rows, into the stored state and return the state.

    State rows are cleaned but may still include superseded versions of a key.
    """

    def merge_table(name: str) -> DataFrame:
        model = _STATE_MODELS[name]
        table = warehouse.table(STAGING, f"exact_{name}")
        df = read_delivery(model.source.name)
        if name == _KEYLESS_SITE_COMPANIES:
            df = df.filter("cnpj_ordem IS NULL OR cnpj_dv IS NULL")
        df = model.clean(df)
        if not table.has_applied(run.position):
            _append_and_compact(table, model, df, run)
        return table.read().select(*df.columns)

    return run_concurrently(
        warehouse.spark, {name: partial(merge_table, name) for name in _STATE_MODELS}
    )


def _append_and_compact(
    table: Table, model: staging.StagingModel, df: DataFrame, run: Run
) -> None:
    """Append cleaned rows, compacting to one row per key only once the table has doubled."""
    row_count = F.count("*")
    notes = {"position": run.position}
    stored_count = table.notes.get("rows", 0)
    compacted_count = table.notes.get("settled", 0)
    if stored_count < 2 * compacted_count:
        table.append(
            df, {**notes, "rows": row_count + stored_count, "settled": compacted_count}
        )
        return
    if table.exists:
        df = model.latest(table.read().select(*df.columns).union(df)).select(
            *df.columns
        )
    table.replace(df, notes={**notes, "rows": row_count, "settled": row_count})


def _compute_changes(
    state: dict[str, DataFrame], fact: Table, read_delivery: RawReader, run: Run
) -> DataFrame:
    """Recompute the companies a delivery may affect, by padded key, and diff against `fact`."""

    def filter_affected(df: DataFrame) -> DataFrame:
        if not fact.exists:
            return df
        sources = [
            *(read_delivery(layout.name) for layout in REGISTRY),
            state[_KEYLESS_SITE_COMPANIES],
        ]
        affected_keys = union_all(
            source.selectExpr(_NORMALIZED_KEY_SQL) for source in sources
        )
        return semi_join(
            df.selectExpr("*", _NORMALIZED_KEY_SQL), affected_keys, ["family"]
        ).drop("family")

    staged = {
        name: _STATE_MODELS[name].latest(filter_affected(df))
        for name, df in state.items()
    }
    new_df = Models(read_delivery, run.as_of, stored=staged)[FACT]
    old_df = filter_affected(fact.read()) if fact.exists else new_df.limit(0)
    same_attributes = " AND ".join(
        f"old.{name} <=> new.{name}" for name in FACT_ATTRIBUTES
    )
    return diff_by_key(old_df, new_df, COMPANY_KEY, FACT_COLUMNS[1:]).selectExpr(
        f"{literal(run.day)} AS {DELIVERY_DATE}",
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete'"
        f" WHEN {same_attributes} THEN 'restamp' ELSE 'update' END AS action",
        COMPANY_KEY,
        "new.*",
    )


def _apply_changes(changes: DataFrame, fact: KeyedTable, run: Run) -> None:
    def select_upserts(batch_df: DataFrame) -> DataFrame:
        return run.stamp(
            batch_df.filter("action != 'delete'").selectExpr(*FACT_COLUMNS)
        )

    def merge_batch(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        return select_upserts(batch_df).unionByName(
            anti_join_batch(existing_df, batch_df, fact.key)
        )

    notes = {"position": run.position}
    if not fact.table.exists:
        fact.rebuild(select_upserts(changes), notes)
        return
    with Scratch(changes.sparkSession) as scratch:
        fact.rewrite(fact.stage(changes, scratch), merge_batch, notes)
