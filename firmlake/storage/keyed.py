"""Tables bucketed by key hash, so that an upsert rewrites only the affected buckets."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.storage.buckets import Buckets
from firmlake.storage.scratch import Scratch
from firmlake.storage.table import CommitMetadata, Table

BUCKETS_SETTING = "spark.firmlake.buckets"
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class Batch:
    """Materialized incoming rows, with their row count and the `buckets` their keys hash to."""

    rows: DataFrame
    size: int
    buckets: frozenset[str]


@dataclass(frozen=True)
class KeyedTable:
    """A table that is always bucketed by key, regardless of table or batch size.

    The bucket count is set when the table is built and saved in its commit metadata. It comes from
    `spark.firmlake.buckets`, falling back to the shuffle partition count if set, then to the
    default parallelism. Readers of `table` see fully merged rows. `varied` lists the
    high-cardinality columns.
    """

    table: Table
    key: tuple[str, ...]
    varied: tuple[str, ...] = ()

    def rebuild(self, df: DataFrame, notes: CommitMetadata) -> None:
        """Overwrite the entire table with `df`."""
        spark = self.table.spark
        settings = (
            spark.conf.get(name, None)
            for name in (BUCKETS_SETTING, _SHUFFLE_PARTITIONS_SETTING)
        )
        num_buckets = int(
            next(filter(None, settings), spark.sparkContext.defaultParallelism)
        )
        bucket_spec = Buckets(num_buckets, self.key, self.varied)
        self.table.replace(
            bucket_spec.arrange(df), bucket_spec, {**notes, "buckets": num_buckets}
        )

    def stage(self, df: DataFrame, scratch: Scratch) -> Batch:
        """Materialize `df` in `scratch` and collect the affected buckets in the same pass."""
        bucket_id = self._buckets.number.cast("string")
        staged_df, metrics = scratch.store_measuring(
            df, size=F.count("*"), hit=F.collect_set(bucket_id)
        )
        return Batch(staged_df, metrics["size"], frozenset(metrics["hit"]))

    def neighbours(self, batch: Batch) -> DataFrame:
        """Read the existing rows in the batch's buckets, pruning the rest before file listing."""
        return self.table.read(batch.buckets.__contains__)

    def rewrite(
        self,
        batch: Batch,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        notes: CommitMetadata,
    ) -> None:
        """Overwrite the batch's buckets with `merge_fn(existing, incoming)`, which may add columns.

        Both inputs have one partition per bucket, so joining or grouping them by key needs no
        extra shuffle. Existing rows are read already bucketed; only the batch is shuffled.
        """
        bucket_spec = self._buckets
        notes = {**notes, "buckets": bucket_spec.count}
        with self.table.reading_buckets(bucket_spec, batch.buckets) as existing_df:
            merged_df = merge_fn(existing_df, bucket_spec.arrange(batch.rows))
            self.table.replace_partitions(merged_df, bucket_spec, batch.buckets, notes)

    def merge(
        self, df: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame], position: int
    ) -> None:
        """Upsert `df` by reducing it with existing rows, unless `position` was already applied.

        `reduce_fn` receives the columns of `df` and may add others. It must give the same result
        whether it is applied incrementally or to all rows at once.
        """
        metadata = {"position": position}
        if self.table.has_applied(position):
            return
        if not self.table.partitions:
            self.rebuild(reduce_fn(df), metadata)
            return

        def union_and_reduce(
            existing_df: DataFrame, incoming_df: DataFrame
        ) -> DataFrame:
            return reduce_fn(
                existing_df.select(*df.columns).union(incoming_df.select(*df.columns))
            )

        with Scratch(self.table.spark) as scratch:
            self.rewrite(self.stage(reduce_fn(df), scratch), union_and_reduce, metadata)

    @property
    def _buckets(self) -> Buckets:
        if "buckets" not in self.table.notes:
            raise ValueError(
                "the table is not stored in buckets; rebuild it with a full refresh"
            )
        return Buckets(self.table.notes["buckets"], self.key, self.varied)
