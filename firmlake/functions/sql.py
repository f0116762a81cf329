"""Helpers for rendering Python values as Spark SQL."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime


def literal(value: str | int | date | datetime | None) -> str:
    """Render `value` as a SQL literal, escaping quotes, backslashes and `${...}` substitution."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_LTZ '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, int):
        return f"{value}L"
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def is_in(value: str, allowed_values: Iterable[str | date]) -> str:
    """Build an IN predicate; null for a null `value`, but always false for an empty list."""
    in_list = ", ".join(map(literal, allowed_values))
    return f"({value} IN ({in_list}))" if in_list else "false"


def aliased(expressions: Mapping[str, str]) -> list[str]:
    """Build aliased select expressions from a mapping of column name to expression."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]
