"""Physical layout of large tables: monthly partitions with sorted files."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions import is_in, month_start
from firmlake.operators.frames import diff_by_key
from firmlake.session import get_shuffle_partitions
from firmlake.storage.scratch import Scratch
from firmlake.storage.table import Table

MONTH_COLUMN = "month_start"


def month_filter_sql(months: Iterable[date | None]) -> str:
    """Build a null-safe SQL predicate for the given months; None matches rows with a null date."""
    months = set(months)
    return f"IF({MONTH_COLUMN} IS NULL, {None in months}, {is_in(MONTH_COLUMN, sorted(months - {None}))})"


@dataclass(frozen=True)
class Clustering:
    """A table's partitioning and sort order, chosen to enable data skipping for common filters.

    Attributes:
        month_of: The date column to partition by month, or None for an unpartitioned table.
        sort_by: The sort order within files, which makes Parquet row group statistics selective.
        key: A nearly unique column, used to spread a skewed month and sort value over many files.
    """

    month_of: str | None
    sort_by: tuple[str, ...]
    key: str

    def write(self, table: Table, df: DataFrame) -> Table:
        """Overwrite `table` with `df` using this layout."""
        if self.month_of is None:
            return table.replace(self._arranged(df))
        return table.replace(self._arranged(self._with_month(df)), MONTH_COLUMN)

    def rewrite_changed_months(self, table: Table, df: DataFrame) -> list[date | None]:
        """Overwrite the monthly partitions that differ from `df` and return those months.

        `key` must be unique. A row that moves between months affects both partitions, and a
        partition left with no rows is cleared. All changes are committed atomically; other files
        are untouched.
        """
        with Scratch(table.spark) as scratch:
            new_df = scratch.store(self._with_month(df))
            changes_df = diff_by_key(table.read(), new_df, self.key, new_df.columns)
            row_versions_df = changes_df.selectExpr(
                "explode(array(old, new)) AS side"
            ).filter("side IS NOT NULL")
            # Safe to collect: one row per month, regardless of table size.
            months = [
                month
                for (month,) in row_versions_df.select(f"side.{MONTH_COLUMN}")
                .distinct()
                .collect()
            ]
            if months:
                replacement_df = self._arranged(new_df.filter(month_filter_sql(months)))
                table.replace_partitions(replacement_df, MONTH_COLUMN, cleared=months)
                table.discard_own_superseded()
        return months

    def _with_month(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"{month_start(self.month_of)} AS {MONTH_COLUMN}")

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Range-partition `df` evenly across tasks and sort within each partition.

        Months are ordered by hash; otherwise one task would write all the sparse early months.
        """
        partition_columns = [MONTH_COLUMN] if self.month_of else []
        range_keys = [
            *map(F.hash, partition_columns),
            *partition_columns,
            *self.sort_by,
            self.key,
        ]
        partitioned_df = df.repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *range_keys
        )
        return partitioned_df.sortWithinPartitions(*partition_columns, *self.sort_by)
