"""Steps that bring the stored history, staging and mart tables up to date with the raw tables.

Each step commits once and records the run in the commit metadata. An interrupted run can therefore
be restarted safely: completed incremental steps are skipped and the others are rerun.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.models import staging
from firmlake.models.history import apply_load_to_history
from firmlake.models.registry import DIMENSIONS, FACT, Models
from firmlake.operators.incremental import ALL_ROWS_FILTER, load_incremental
from firmlake.operators.joins import bloom_semi_join
from firmlake.run import Run
from firmlake.session import run_concurrently
from firmlake.sources.landed import RawReader
from firmlake.sources.layouts import COMPANIES, COMPANY_KEY, LOAD_TIME, SITES
from firmlake.storage.keyed import KeyedTable
from firmlake.storage.table import CommitMetadata
from firmlake.storage.warehouse import MARTS, Warehouse

# Staging views already materialized for this run, keyed by name.
StagedTables = Mapping[str, DataFrame]


def validate_run_order(warehouse: Warehouse, run: Run) -> None:
    """Raise ValueError if `run` predates the latest run. Rerunning the latest run is allowed."""
    if warehouse.history.has_applied(run.position + 1):
        raise ValueError(
            f"the warehouse has already seen a run later than {run.loaded_at}"
        )


def has_run_started(warehouse: Warehouse, run: Run) -> bool:
    """Return whether this run, or a later one, has been applied to the history or sites table."""
    return warehouse.history.has_applied(run.position) or warehouse.sites.has_applied(
        run.position
    )


def store_history(warehouse: Warehouse, read_raw: RawReader, run: Run) -> None:
    """Merge the raw companies into the SCD2 history of capital and size.

    Versions are partitioned by `valid_to`. A run overwrites the open partition and adds one for
    the versions it closes, so the merge never reads or rewrites previously closed versions.
    """
    table = warehouse.history
    if table.has_applied(run.position):
        return
    open_versions = (
        table.read(lambda valid_to: valid_to is None) if table.exists else None
    )
    versions = apply_load_to_history(
        open_versions, read_raw(COMPANIES.name), run.loaded_at
    )
    closed_count = table.notes.get("rows", 0) - table.notes.get("open", 0)
    table.replace_partitions(
        versions,
        F.unix_micros("valid_to"),
        notes=build_history_metadata(run, closed_count),
    )


def write_history(warehouse: Warehouse, versions: DataFrame, run: Run) -> None:
    """Commit `versions` as the full history as of `run`."""
    rebuild_history(warehouse, versions, build_history_metadata(run, untouched=0))


def rebuild_history(
    warehouse: Warehouse, versions: DataFrame, notes: CommitMetadata
) -> None:
    """Overwrite the history with `versions`, partitioned as `store_history` expects."""
    warehouse.history.replace(versions, F.unix_micros("valid_to"), notes)


def build_history_metadata(run: Run, untouched: int) -> CommitMetadata:
    """Build the history commit metadata. `untouched` counts the closed versions not rewritten."""
    open_count = F.expr("count_if(valid_to IS NULL)")
    return {
        "position": run.position,
        "rows": F.count("*") + untouched,
        "open": open_count,
    }


def get_sites_table(warehouse: Warehouse) -> KeyedTable:
    """Return the sites table, keyed by site to avoid skew from companies with many sites."""
    high_cardinality_columns = (
        COMPANY_KEY,
        "nome_fantasia",
        "cep",
        "correio_eletronico",
    )
    return KeyedTable(warehouse.sites, staging.SITES.key, high_cardinality_columns)


def get_fact_table(warehouse: Warehouse) -> KeyedTable:
    """Return the fact table, keyed by company."""
    return KeyedTable(warehouse.fact, (COMPANY_KEY,), varied=("razao_social",))


def build_run_metadata(run: Run) -> CommitMetadata:
    """Build the commit metadata identifying the run that last wrote the sites or fact table."""
    return {"position": run.position, "settings": run.settings}


def store_sites(
    warehouse: Warehouse, read_raw: RawReader, run: Run, full_refresh: bool = False
) -> None:
    """Upsert newly loaded sites, skipping late rows with a load time at or before the watermark."""

    def build_batch(watermark_filter: str) -> DataFrame:
        model = staging.SITES.with_rules(run.site_columns)
        return run.stamp(model.build(read_raw(SITES.name).filter(watermark_filter)))

    load_incremental(
        get_sites_table(warehouse),
        build_batch,
        LOAD_TIME,
        build_run_metadata(run),
        full_refresh,
    )


def store_fact(
    warehouse: Warehouse,
    read_raw: RawReader,
    run: Run,
    full_refresh: bool = False,
    staged: StagedTables | None = None,
) -> None:
    """Upsert active companies that have a newly loaded site, aggregating all their stored sites.

    A company that loses its last active site keeps a stale row until a full refresh, and partner or
    capital changes only apply once a site is reloaded. `firmlake.plans.retraction` handles both.
    """

    def build_batch(watermark_filter: str) -> DataFrame:
        return build_fact_batch(
            warehouse.sites.read(), read_raw, run, watermark_filter, staged
        )

    load_incremental(
        get_fact_table(warehouse),
        build_batch,
        LOAD_TIME,
        build_run_metadata(run),
        full_refresh,
    )


def build_fact_batch(
    sites: DataFrame,
    read_raw: RawReader,
    run: Run,
    watermark_filter: str,
    staged: StagedTables | None = None,
) -> DataFrame:
    """Build the fact rows for companies with a site whose load time passes `watermark_filter`.

    Sites are Bloom-filtered and aggregated map-side, so no task gets all sites of a large company.
    Bloom filter false positives have no new site, so `watermark_filter` drops their fact rows.
    """
    if watermark_filter != ALL_ROWS_FILTER:
        sites = bloom_semi_join(sites, sites.filter(watermark_filter), [COMPANY_KEY])
    return run.stamp(
        _create_models(read_raw, run, staged, stg_sites=sites)[FACT].filter(
            watermark_filter
        )
    )


def build_models(
    warehouse: Warehouse,
    read_raw: RawReader,
    run: Run,
    full_refresh: bool = False,
    staged: StagedTables | None = None,
) -> None:
    """Update the sites and fact tables and rebuild the dimensions. The history is never modified.

    With `full_refresh`, the sites and fact tables are rebuilt from the raw tables alone.
    """

    def store_sites_and_fact() -> None:
        store_sites(warehouse, read_raw, run, full_refresh)
        store_fact(warehouse, read_raw, run, full_refresh, staged)

    def rebuild_dimension(name: str) -> None:
        dimension_df = run.stamp(_create_models(read_raw, run, staged)[name])
        warehouse.table(MARTS, name).replace(
            dimension_df, notes={"rows": F.expr("count(*)")}
        )

    dimension_jobs = {name: partial(rebuild_dimension, name) for name in DIMENSIONS}
    run_concurrently(warehouse.spark, {FACT: store_sites_and_fact, **dimension_jobs})


def read_stored_models(
    warehouse: Warehouse, run: Run, staged: StagedTables | None = None
) -> Models:
    """Return the models, using the tables `build_models` wrote and views over raw for the rest."""
    marts = {name: warehouse.table(MARTS, name).read() for name in (*DIMENSIONS, FACT)}
    return _create_models(
        warehouse.read_raw, run, staged, stg_sites=warehouse.sites.read(), **marts
    )


def _create_models(
    read_raw: RawReader, run: Run, staged: StagedTables | None, **tables: DataFrame
) -> Models:
    materialized = {**(staged or {}), **tables}
    return Models(
        read_raw, run.as_of, run.active_status, materialized, measures=run.fact_measures
    )
