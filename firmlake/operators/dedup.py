"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def row_number_sql(keys: Sequence[str], order_by: Sequence[str]) -> str:
    """Return SQL for the 1-based row number, partitioned by `keys` and sorted by `order_by`."""
    return f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"


def latest_first_ordering(
    columns: Sequence[str], keys: Sequence[str], time_col: str
) -> list[str]:
    """Return a deterministic ordering: `time_col` descending, other non-key columns ascending."""
    tiebreakers = [column for column in columns if column not in (*keys, time_col)]
    return [f"{time_col} DESC", *(f"{column} NULLS LAST" for column in tiebreakers)]


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key according to `order_by`, treating null key values as equal.

    Spark also applies the window limit before the shuffle, so even a hot key with a third of all
    rows shuffles only one row per input task.
    """
    ranked_df = df.selectExpr("*", f"{row_number_sql(keys, order_by)} AS _place")
    return ranked_df.filter("_place = 1").drop("_place")


def get_latest_per_key(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return the row with the latest `time_col` for each key.

    All rows of a load share a timestamp, so ties are common. They are broken by sorting the other
    columns in ascending order, which makes the result independent of row order and partitioning.
    """
    return get_first_per_key(
        df, keys, latest_first_ordering(df.columns, keys, time_col)
    )
