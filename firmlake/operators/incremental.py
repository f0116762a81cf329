"""Incremental loads based on a high watermark."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.storage.keyed import KeyedTable
from firmlake.storage.scratch import Scratch
from firmlake.storage.table import CommitMetadata

# Filter used when a table has no watermark.
ALL_ROWS_FILTER = "true"

# A hash join avoids sorting the stored rows, but it cannot spill a bucket's batch keys to disk.
_MAX_KEYS_IN_MEMORY = 1_000_000


def upsert(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], join: str = "merge"
) -> DataFrame:
    """Upsert `batch` into `stored` by `key`; null keys never match.

    Columns missing from either side are filled with nulls.
    """
    return anti_join_batch(stored, batch, key, join).unionByName(
        batch, allowMissingColumns=True
    )


def anti_join_batch(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], join: str = "merge"
) -> DataFrame:
    """Return the `stored` rows whose key is not in `batch`.

    Uses a left join and a filter because Spark would push an anti join below a `repartition` of
    `stored` and shuffle it twice. Without the `join` hint (`merge` or `shuffle_hash`), Spark might
    broadcast the keys and disable the bucketed scan of `stored`.
    """
    joined = stored.join(
        batch.selectExpr(*key, "true AS _replaced").hint(join), list(key), "left"
    )
    return joined.filter("_replaced IS NULL").selectExpr(*stored.columns)


def watermark_filter_sql(time_col: str, watermark: int | None) -> str:
    """Return a SQL filter for rows after `watermark` (microseconds), or all rows if it is None."""
    return (
        ALL_ROWS_FILTER
        if watermark is None
        else f"{time_col} > timestamp_micros({watermark}L)"
    )


def load_incremental(
    target: KeyedTable,
    build_batch: Callable[[str], DataFrame],
    time_col: str,
    notes: CommitMetadata,
    rebuild: bool = False,
) -> None:
    """Upsert rows newer than the watermark of `target`, rewriting only the affected buckets.

    The watermark is computed during each write and committed with it, so reading it needs no scan
    and it is pushed down to the source as a literal. An empty table has no watermark and gets a
    full load. The commit metadata also records the number of rows `written` by this load.

    Args:
        target: The target table and its upsert key.
        build_batch: Takes the watermark as a SQL filter on `time_col`, to apply where it is
            cheapest, and returns one row per key. It may add columns that the table lacks.
        time_col: The load timestamp column.
        notes: Commit metadata with the run's `position` in the run order. The load is skipped if
            the table has already applied that position, unless `rebuild` is set.
        rebuild: Discard the stored rows and their watermark.
    """
    table = target.table
    if table.has_applied(notes["position"]) and not rebuild:
        return
    watermark = None if rebuild else table.notes.get("mark")
    metadata = {**notes, "mark": F.expr(f"unix_micros(max({time_col}))")}
    if watermark is None:
        target.rebuild(
            build_batch(ALL_ROWS_FILTER), {**metadata, "written": F.count("*")}
        )
        return
    with Scratch(table.spark) as scratch:
        batch = target.stage(
            build_batch(watermark_filter_sql(time_col, watermark)), scratch
        )
        if batch.size:
            metadata["written"] = batch.size
            fits_in_memory = batch.size <= len(batch.buckets) * _MAX_KEYS_IN_MEMORY
            upsert_fn = partial(
                upsert,
                key=target.key,
                join="shuffle_hash" if fits_in_memory else "merge",
            )
            target.rewrite(batch, upsert_fn, metadata)
        else:
            table.annotate({**notes, "written": 0}, batch.rows.schema)


def build_watermark_report(
    df: DataFrame, batch: str, time_col: str, stored: str
) -> DataFrame:
    """Report the starting watermark and the delivered, passed and skipped row counts per `batch`.

    `stored` is a SQL filter for the rows that are written to the target and advance the watermark.
    """
    counts_df = df.groupBy(batch, time_col).agg(
        F.count("*").alias("rows"), F.expr(f"bool_or({stored}) AS stored")
    )
    earlier_batches = Window.orderBy(batch).rowsBetween(Window.unboundedPreceding, -1)
    watermarks_df = (
        counts_df.groupBy(batch)
        .agg(F.expr(f"max(IF(stored, {time_col}, NULL)) AS newest"))
        .select(batch, F.max("newest").over(earlier_batches).alias("mark"))
    )
    return (
        counts_df.join(watermarks_df, batch)
        .groupBy(batch, "mark")
        .agg(
            F.expr("sum(rows) AS delivered_rows"),
            F.expr(f"sum(IF({time_col} <= mark, 0, rows)) AS passed_rows"),
            F.expr(f"sum(IF({time_col} <= mark, rows, 0)) AS skipped_rows"),
        )
    )
