"""SCD Type 2 history: one row per version, valid from `valid_from` to `valid_to` (exclusive)."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from firmlake.functions import literal


def flag_version_changes(
    df: DataFrame, key: str, tracked_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Flag rows that start a version (`opens`) and add the next version's start time (`valid_to`).

    `df` has one row per key and timestamp, so a window partition holds at most one row per load.
    """
    values = f"struct({', '.join(tracked_cols)})"
    window_spec = f"PARTITION BY {key} ORDER BY {time_col} DESC"
    previous_values = f"lead({values}) OVER ({window_spec})"
    later_rows_window = (
        f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return df.selectExpr(
        "*", f"NOT {values} <=> {previous_values} AS opens"
    ).selectExpr(
        "*", f"min(IF(opens, {time_col}, NULL)) OVER ({later_rows_window}) AS valid_to"
    )


def extract_versions(flagged_df: DataFrame, time_col: str) -> DataFrame:
    """Return one row per version from the output of `flag_version_changes`."""
    return (
        flagged_df.filter("opens")
        .drop("opens")
        .withColumnRenamed(time_col, "valid_from")
    )


def merge_scd2(
    history: DataFrame | None,
    snapshot: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    effective_at: datetime,
) -> DataFrame:
    """Merge a `snapshot` with one row per key into an SCD Type 2 `history` as of `effective_at`.

    A new key opens a version. A change in a tracked column, under null-safe comparison, closes the
    open version and opens another. Untracked changes and keys missing from the snapshot have no
    effect. Closed versions bypass the join.
    """
    effective_ts = literal(effective_at)
    null_ts = "CAST(NULL AS TIMESTAMP_LTZ)"
    new_df = snapshot.selectExpr(
        "*", f"{effective_ts} AS valid_from", f"{null_ts} AS valid_to"
    )
    if history is None:
        return new_df

    version_struct = f"struct({', '.join(new_df.columns)})"
    open_df = history.filter("valid_to IS NULL").selectExpr(
        key, f"{version_struct} AS old"
    )
    joined_df = open_df.join(
        new_df.selectExpr(key, f"{version_struct} AS new"), key, "full"
    )
    is_unchanged = " AND ".join(
        f"old.{column} <=> new.{column}" for column in tracked_cols
    )
    old_fields = ", ".join(
        f"old.{column}" for column in (*snapshot.columns, "valid_from")
    )
    merged_df = joined_df.selectExpr(f"""inline(CASE
            WHEN old IS NULL THEN array(new)
            WHEN new IS NULL OR ({is_unchanged}) THEN array(old)
            ELSE array(struct({old_fields}, {effective_ts} AS valid_to), new)
        END)""")
    return merged_df.unionByName(
        history.filter("valid_to IS NOT NULL").select(*new_df.columns)
    )
