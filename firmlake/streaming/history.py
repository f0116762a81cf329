"""Capital and size history, versioned by load time, from a stream of raw company rows."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from firmlake.models.history import COMPANY_STATE, TRACKED_COLUMNS
from firmlake.operators.versioning import flag_version_changes, extract_versions
from firmlake.sources.layouts import COMPANY_KEY, LOAD_TIME
from firmlake.storage.keyed import KeyedTable
from firmlake.storage.warehouse import LIVE, Warehouse
from firmlake.streaming.runner import start_sink


def _mark_state_versions(rows: DataFrame) -> DataFrame:
    states_df = COMPANY_STATE.latest(rows, per=[LOAD_TIME])
    return flag_version_changes(states_df, COMPANY_KEY, TRACKED_COLUMNS, LOAD_TIME)


def _company_states_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse.table(LIVE, "company_states"), (COMPANY_KEY,))


def track_capital_history(
    rows: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each company's version history, correcting it for late-arriving rows.

    Unchanged states are stored too, since a late row that precedes them can make them new versions.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        _company_states_table(warehouse).merge(batch_df, _mark_state_versions, batch_id)

    return start_sink(
        COMPANY_STATE.clean(rows), warehouse, "capital_history", upsert_batch, every
    )


def capital_history(warehouse: Warehouse) -> DataFrame:
    """Read the version history maintained by `track_capital_history`."""
    return extract_versions(_company_states_table(warehouse).table.read(), LOAD_TIME)
