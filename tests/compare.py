"""Test helpers for comparing Spark results with each other and with DuckDB."""

import inspect
from collections import Counter
from datetime import datetime
from importlib import import_module
from pathlib import Path
from types import ModuleType

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run `sql` in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def queries_with_sql(*modules: ModuleType) -> list:
    """Build pytest parameters for each public query with a constant in its `*_sql` module."""
    cases = []
    for module in modules:
        statements = vars(import_module(f"{module.__name__}_sql"))
        for name, query in inspect.getmembers(module, inspect.isfunction):
            is_public = query.__module__ == module.__name__ and not name.startswith("_")
            if is_public and name.upper() in statements:
                cases.append(pytest.param(query, statements[name.upper()], id=name))
    return cases


def _comparable(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, datetime):
        return value.timestamp()
    return tuple(value) if isinstance(value, list) else value


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "timestamp"
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def row_multiset(table: DataFrame | pa.Table) -> Counter:
    """Count the occurrences of each row, represented as a tuple."""
    columns = [
        map(_comparable, column.to_pylist()) for column in _to_arrow(table).columns
    ]
    return Counter(zip(*columns, strict=True))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and order match, and that rows match in any order."""
    actual_table = _to_arrow(actual)
    expected_table = _to_arrow(expected)
    actual_schema, expected_schema = (
        [(field.name, _type_name(field.type)) for field in table.schema]
        for table in (actual_table, expected_table)
    )
    assert (
        actual_schema == expected_schema
    ), f"{actual_schema} instead of {expected_schema}"
    extra = list(row_multiset(actual_table) - row_multiset(expected_table))
    missing = list(row_multiset(expected_table) - row_multiset(actual_table))
    assert not extra and not missing, (
        f"{len(extra)} surplus rows such as {extra[:3]},"
        f" {len(missing)} missing rows such as {missing[:3]}"
    )


def assert_rows_equal(actual: DataFrame, expected: list[tuple]) -> None:
    """Assert that `actual` contains exactly the `expected` rows, in any order."""
    actual_rows = row_multiset(actual)
    expected_rows = Counter(tuple(map(_comparable, row)) for row in expected)
    assert (
        actual_rows == expected_rows
    ), f"surplus {list(actual_rows - expected_rows)}, missing {list(expected_rows - actual_rows)}"
