"""Bucketed storage for shuffle-free joins on the bucket key.

Spark supports bucketing only through the catalog, so the files are registered as an external table
in the current namespace for the duration of one job. Dropping the table leaves the files intact.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmlake.functions import literal


@dataclass(frozen=True)
class Buckets:
    """A layout of `count` bucket directories, hash-partitioned by `key`.

    Parquet dictionary encoding is disabled for the high-cardinality `key` and `varied` columns.
    """

    count: int
    key: tuple[str, ...]
    varied: tuple[str, ...] = ()

    @property
    def number(self) -> Column:
        """A row's bucket ID, which equals its partition ID after `arrange`."""
        return F.pmod(F.hash(*self.key), F.lit(self.count))

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition `df` into one partition per bucket."""
        return df.repartition(self.count, *self.key)

    def write(self, df: DataFrame, path: str, bucket_column: str) -> None:
        """Write `df` to a new `path`, in directories named `<bucket_column>=<bucket>`."""
        options = {
            f"parquet.enable.dictionary#{name}": "false"
            for name in (*self.key, *self.varied)
        }
        writer = df.withColumn(bucket_column, self.number).write.partitionBy(
            bucket_column
        )
        with _temporary_table(df.sparkSession) as name:
            writer.bucketBy(self.count, *self.key).saveAsTable(
                name, "parquet", path=path, **options
            )

    @contextmanager
    def reading(
        self,
        spark: SparkSession,
        schema: StructType,
        path: str,
        bucket_dirs: Mapping[str, str],
    ) -> Iterator[DataFrame]:
        """Yield a bucketed DataFrame that is valid only within the `with` block.

        `bucket_dirs` maps bucket IDs to directories that `write` created under `path`.
        """
        columns_ddl = ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in schema
        )
        partitions_ddl = " ".join(
            f"PARTITION (_bucket = {literal(bucket)}) LOCATION {literal(location)}"
            for bucket, location in bucket_dirs.items()
        )
        with _temporary_table(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({columns_ddl}) USING parquet PARTITIONED BY (_bucket INT)"
                f" CLUSTERED BY ({', '.join(self.key)}) INTO {self.count} BUCKETS"
                f" LOCATION {literal(path)}"
            )
            spark.sql(f"ALTER TABLE {name} ADD {partitions_ddl}")
            # A union preserves its inputs' partitioning only if the key has no table qualifier.
            # Aliasing drops the qualifier; the metadata stops the optimiser removing the alias.
            aliases = {
                col: F.col(col).alias(col, metadata={"key": True}) for col in self.key
            }
            yield spark.table(name).select(
                *(aliases.get(column, column) for column in schema.names)
            )


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    name = f"firmlake_buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
