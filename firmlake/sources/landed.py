"""Readers for raw tables containing multiple deliveries, identified by the `dt` column."""

from collections.abc import Callable, Iterable
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firmlake.functions import literal
from firmlake.operators.frames import union_with_label
from firmlake.sources.layouts import DELIVERY_DATE, LAYOUTS, Layout
from firmlake.storage.files import escape_glob

# Maps a raw table name to its DataFrame.
RawReader = Callable[[str], DataFrame]

_MIN_ROWS_PER_TASK = 10_000
_ROWS_PER_FULL_SPLIT = 1_000_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under `data_dir`, either a Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read a table from `data_dir`. The explicit schema avoids a schema inference job."""
    return spark.read.schema(schema).parquet(escape_glob(table_path(data_dir, name)))


def make_raw_reader(spark: SparkSession, data_dir: str) -> RawReader:
    """Return a reader for the raw tables in `data_dir`, covering all deliveries."""

    @cache
    def read(name: str) -> DataFrame:
        return read_table(spark, data_dir, name, LAYOUTS[name].landed_schema)

    return read


class Timeline:
    """Index of the deliveries in landed tables, with point-in-time readers."""

    def __init__(self, reader: RawReader, layouts: Iterable[Layout]) -> None:
        self._read = reader
        self._sizes: dict[str, dict[date, int]] = {
            layout.name: {} for layout in layouts
        }
        dates_df = union_with_label(
            "name", {name: reader(name).select(DELIVERY_DATE) for name in self._sizes}
        )
        # Safe to collect: one row per table and delivery, regardless of data volume.
        for name, day, row_count in (
            dates_df.groupBy("name", DELIVERY_DATE).count().collect()
        ):
            self._sizes[name][day] = row_count
        self.dates: list[date] = sorted(set().union(*self._sizes.values()))

    def _rows_of(self, name: str, day: date | None) -> DataFrame:
        """Read one delivery of a table, repartitioning if the scan would leave most cores idle.

        Spark sizes input splits for the whole table, so a delivery is concentrated in a few splits.
        """
        df = self._read(name).filter(f"{DELIVERY_DATE} = {literal(day)}")
        row_counts = self._sizes.get(name, {})
        row_count = row_counts.get(day, 0)
        cores = df.sparkSession.sparkContext.defaultParallelism
        in_few_splits = row_count < min(
            sum(row_counts.values()) / 2, cores * _ROWS_PER_FULL_SPLIT
        )
        num_partitions = min(cores, row_count // _MIN_ROWS_PER_TASK)
        return (
            df.repartition(num_partitions)
            if in_few_splits and num_partitions > 1
            else df
        )

    def delivered_on(self, day: date) -> dict[str, DataFrame]:
        """Return the tables delivered on `day`, each filtered to that delivery."""
        names = [name for name, dates in self._sizes.items() if day in dates]
        return {name: self._rows_of(name, day) for name in names}

    def only(self, day: date | None) -> RawReader:
        """Return a reader for a single delivery. Tables missing from it are empty."""
        return lambda name: self._rows_of(name, day)

    def latest(self, as_of: date = date.max) -> RawReader:
        """Return a reader for each table's latest delivery through `as_of`; empty if none."""

        def read(name: str) -> DataFrame:
            eligible_dates = (day for day in self._sizes[name] if day <= as_of)
            return self._rows_of(name, max(eligible_dates, default=None))

        return read

    def accumulated(self, as_of: date | None) -> RawReader:
        """Return a reader for all deliveries through `as_of`. None gives empty tables."""
        return lambda name: self._read(name).filter(
            f"{DELIVERY_DATE} <= {literal(as_of)}"
        )
