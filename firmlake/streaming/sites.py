"""Current sites and live counts from a stream of raw site rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firmlake.domains import ACTIVE_STATUS
from firmlake.models.staging import SITES
from firmlake.operators.frames import union_all
from firmlake.operators.joins import semi_join
from firmlake.storage.keyed import KeyedTable
from firmlake.storage.scratch import Scratch
from firmlake.storage.warehouse import LIVE, Warehouse
from firmlake.streaming.runner import start_sink

_GROUP_COLUMNS = ("uf", "cod_cnae_principal")


def _sites_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse.table(LIVE, "sites"), SITES.key)


def track_sites(
    rows: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert sites using the staging deduplication rule, so late rows never replace newer ones."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        _sites_table(warehouse).merge(batch_df, SITES.latest, batch_id)

    return start_sink(SITES.clean(rows), warehouse, "sites", upsert_batch, every)


def current_sites(warehouse: Warehouse) -> DataFrame:
    """Read the table maintained by `track_sites`."""
    return _sites_table(warehouse).table.read()


def _site_count_deltas(sites_df: DataFrame, sign: int) -> DataFrame:
    active_delta = f"IF(cod_situacao_cadastral = '{ACTIVE_STATUS}', {sign}, 0)"
    return sites_df.selectExpr(
        *_GROUP_COLUMNS, f"{sign} AS sites", f"{active_delta} AS active_sites"
    )


def _aggregate_deltas(*delta_dfs: DataFrame) -> DataFrame:
    grouped = union_all(delta_dfs).groupBy(*_GROUP_COLUMNS)
    totals_df = grouped.agg(
        F.expr("sum(sites) AS sites"), F.expr("sum(active_sites) AS active_sites")
    )
    return totals_df.filter("sites > 0")


def track_site_counts(
    rows: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain total and active site counts by state and activity.

    A site that closes or moves must be retracted from its previous group, so the latest row per
    site is stored too. Each batch subtracts its sites' previous rows and adds their new rows.
    Counts are committed first, so the previous rows are still available if that step is retried.
    The initial load is the exception: it writes the sites first and computes counts from them.
    """
    model = SITES.up_to("uf")
    sites_table = KeyedTable(warehouse.table(LIVE, "counted_sites"), model.key)
    counts_table = warehouse.table(LIVE, "site_counts")

    def merge_latest(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return model.latest(existing_df.select(*incoming_df.columns).union(incoming_df))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata = {"position": batch_id}
        if not sites_table.table.partitions:
            sites_table.merge(batch_df, model.latest, batch_id)
        if counts_table.has_applied(batch_id):
            sites_table.merge(batch_df, model.latest, batch_id)
        elif sites_table.table.has_applied(batch_id):
            counts_table.replace(
                _aggregate_deltas(_site_count_deltas(sites_table.table.read(), 1)),
                notes=metadata,
            )
        else:
            with Scratch(warehouse.spark) as scratch:
                staged = sites_table.stage(
                    model.latest(batch_df).select(*batch_df.columns), scratch
                )
                previous_df = semi_join(
                    sites_table.neighbours(staged), staged.rows, model.key
                )
                delta_dfs = _site_count_deltas(previous_df, -1), _site_count_deltas(
                    merge_latest(previous_df, staged.rows), 1
                )
                counts_table.replace(
                    _aggregate_deltas(counts_table.read(), *delta_dfs), notes=metadata
                )
                sites_table.rewrite(staged, merge_latest, metadata)

    return start_sink(model.clean(rows), warehouse, "site_counts", process_batch, every)


def site_counts(warehouse: Warehouse) -> DataFrame:
    """Read the table maintained by `track_site_counts`."""
    return warehouse.table(LIVE, "site_counts").read()
