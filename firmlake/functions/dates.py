"""SQL expressions for dates and timestamps."""

from datetime import date

from firmlake.functions.text import PADDING_PATTERN

_SECONDS_PER_DAY = 24 * 60 * 60
_YEAR = "(?!0000)[0-9]{4}"


def _null_unless_matches(value: str, pattern: str) -> str:
    """Return the trimmed `value` on a full match, else null, so placeholders are never parsed."""
    padded_pattern = rf"^{PADDING_PATTERN}({pattern}){PADDING_PATTERN}\z"
    return f"nullif(regexp_extract({value}, r'{padded_pattern}', 1), '')"


def registry_date(value: str) -> str:
    """Parse a `YYYYMMDD` date; placeholders such as `0` and invalid dates yield null."""
    digits = _null_unless_matches(value, _YEAR + "[0-9]{4}")
    iso_date = f"overlay(overlay({digits}, '-', 7, 0), '-', 5, 0)"
    return f"try_cast({iso_date} AS DATE)"


def service_date(value: str) -> str:
    """Parse a `d/M/yyyy` date from the lookup service, or return null if invalid."""
    return f"try_to_date({_null_unless_matches(value, '[0-9]{1,2}/[0-9]{1,2}/' + _YEAR)}, 'd/M/yyyy')"


def years_since(start_date: str, as_of: date) -> str:
    """Return the difference in calendar years; 31 December to 1 January counts as one year."""
    return f"CAST({as_of.year} - year({start_date}) AS BIGINT)"


def month_start(date_expr: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date_expr}, 'month')"


def month_number(date_expr: str) -> str:
    """Return a sequential month index for window range frames over calendar months."""
    return f"(year({date_expr}) * 12 + month({date_expr}))"


def utc_midnight(date_expr: str) -> str:
    """Convert a date to a timestamp at midnight UTC."""
    return f"timestamp_seconds(unix_date({date_expr}) * {_SECONDS_PER_DAY}L)"


def utc_date(timestamp: str) -> str:
    """Convert a timestamp to its date in UTC."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / {_SECONDS_PER_DAY}) AS INT))"
