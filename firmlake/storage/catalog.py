"""Register stored tables as external tables in the Spark catalog for SQL consumers."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from firmlake.functions import literal
from firmlake.storage.table import Table


@dataclass(frozen=True)
class TableDescription:
    """Catalog comments for a table and, optionally, its columns."""

    table: str
    columns: Mapping[str, str] = field(default_factory=dict)

    def comment_on(self, column: str) -> str:
        """Return the column's COMMENT clause, or an empty string if it has no description."""
        return (
            f" COMMENT {literal(self.columns[column])}"
            if column in self.columns
            else ""
        )


def create_namespace(spark: SparkSession, name: str, location: str) -> None:
    """Create a namespace if it does not exist."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION {literal(location)}")


def register_view(
    spark: SparkSession, name: str, query: str, description: TableDescription
) -> None:
    """Create or replace a view."""
    columns = ", ".join(
        column + description.comment_on(column) for column in spark.sql(query).columns
    )
    comment = literal(description.table)
    spark.sql(f"CREATE OR REPLACE VIEW {name} ({columns}) COMMENT {comment} AS {query}")


def register_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    description: TableDescription,
) -> None:
    """Point table `name` at `location`. The update is atomic unless the schema has changed."""
    if _get_published_columns(spark, name) == schema.simpleString():
        spark.sql(f"ALTER TABLE {name} SET LOCATION {literal(location)}")
        return
    storage_ddl = f"OPTIONS (recursiveFileLookup 'true') LOCATION {literal(location)}"
    _swap_table(
        spark,
        _create_staging_table(spark, name, schema, storage_ddl, description),
        name,
    )


def register_partitions(
    table: Table,
    name: str,
    column: str,
    description: TableDescription,
    after: str | None = None,
) -> None:
    """Register the current partitions of `table` as `name`, optionally only those above `after`."""
    storage_ddl = f"PARTITIONED BY ({column}) LOCATION {literal(table.path)}"
    staging_table = _create_staging_table(
        table.spark, name, table.schema, storage_ddl, description
    )
    partitions = [
        f"PARTITION ({column} = {literal(value)}) LOCATION {literal(location)}"
        for value, location in table.partitions.items()
        if after is None or (value or "") > after
    ]
    if partitions:
        table.spark.sql(f"ALTER TABLE {staging_table} ADD {' '.join(partitions)}")
    _swap_table(table.spark, staging_table, name)


def _get_published_columns(spark: SparkSession, name: str) -> str | None:
    """Return the published schema from the table properties, without accessing data files."""
    if not spark.catalog.tableExists(name):
        return None
    return spark.sql(f"SHOW TBLPROPERTIES {name} ('firmlake.columns')").first().value


def _create_staging_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    storage_ddl: str,
    description: TableDescription,
) -> str:
    staging_table = f"{name}_{uuid.uuid4().hex[:12]}"
    columns = (
        f"{c.name} {c.dataType.simpleString()}{description.comment_on(c.name)}"
        for c in schema
    )
    spark.sql(
        f"CREATE TABLE {staging_table} ({', '.join(columns)}) USING parquet {storage_ddl}"
        f" COMMENT {literal(description.table)}"
        f" TBLPROPERTIES ('firmlake.columns' = {literal(schema.simpleString())})"
    )
    return staging_table


def _swap_table(spark: SparkSession, staging_table: str, name: str) -> None:
    """Replace table `name` with `staging_table` in a metadata-only swap.

    Readers may briefly find the table missing, but never see partial data.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is somebody else's table")
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"ALTER TABLE {staging_table} RENAME TO {name}")
