"""SQL expressions for parsing monetary amounts."""

from firmlake.functions.text import trimmed

_AMOUNT_TYPE = "DECIMAL(18, 2)"
_DIGITS = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"

# Validate first: a plain cast accepts non-ASCII digits and hangs on exponents in the millions.
_NUMBER = rf"^{_DIGITS}(?:[eE][+-]?0*[0-9]{{1,5}})?\z"

# Values that equal or round to zero but cannot be cast, such as 0e99 and 1e-999999.
_ZERO_OR_UNDERFLOW_PATTERN = (
    rf"^(?={_DIGITS}[eE][+-]?[0-9]+\z)(?:[+-]?[0.]+[eE]|.*[eE]-0*[1-9][0-9]{{5}})"
)


def decimal_point_amount(value: str) -> str:
    """Parse a string such as `1500.50` as a two-place decimal, or return null if invalid."""
    text = trimmed(value)
    return (
        f"coalesce(try_cast(nullif(regexp_extract({text}, r'{_NUMBER}', 0), '') AS {_AMOUNT_TYPE}),"
        f" CASE WHEN {text} RLIKE r'{_ZERO_OR_UNDERFLOW_PATTERN}' THEN CAST(0 AS {_AMOUNT_TYPE}) END)"
    )


def decimal_comma_amount(value: str) -> str:
    """Parse a string such as `1500,50` as a decimal; thousands separators yield null."""
    return decimal_point_amount(f"replace({value}, ',', '.')")
