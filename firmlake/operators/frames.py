"""Helpers for literal DataFrames, unions and row-level diffs."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firmlake.functions import literal


def build_empty_query(schema: StructType) -> str:
    """Build a query with the given schema that the optimiser recognises as empty."""
    nulls = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return f"SELECT {', '.join(nulls)} WHERE false"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.sql(build_empty_query(schema))


def create_report_df(
    spark: SparkSession, records: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame from records with the same keys, such as run metrics."""
    rows = ", ".join(
        f"({', '.join(map(literal, record.values()))})" for record in records
    )
    return spark.sql(
        f"SELECT * FROM VALUES {rows} AS report({', '.join(records[0])})"
    ).coalesce(1)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a `label_col` column with each one's name."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {label_col}", "*")
        for name, df in dfs.items()
    )


def diff_by_key(
    old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the keys whose `columns` differ between two tables, using null-safe equality.

    Both tables must have one row per key. The `old` and `new` structs hold the compared columns; a
    struct is null if the key is missing from its table.
    """
    values = f"struct({', '.join(columns)})"
    old = old.selectExpr(key, f"{values} AS old")
    new = new.selectExpr(key, f"{values} AS new")
    return old.join(new, key, "full").filter("NOT old <=> new")
