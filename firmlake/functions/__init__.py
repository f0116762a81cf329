"""Standardisation functions for registry values.

Each function takes Spark SQL expressions, usually column names, and returns a SQL expression, so it
works in both `DataFrame.selectExpr` and catalog view definitions. The expressions use only built-in
functions, never fail on invalid input, and do not depend on the session time zone or ANSI mode.
"""

from firmlake.functions.amounts import decimal_comma_amount, decimal_point_amount
from firmlake.functions.codes import (
    activity_ancestors,
    activity_section,
    label,
    legal_category,
    padded_company_key,
    site_key,
)
from firmlake.functions.dates import (
    month_number,
    month_start,
    registry_date,
    service_date,
    utc_date,
    utc_midnight,
    years_since,
)
from firmlake.functions.sql import aliased, is_in, literal
from firmlake.functions.text import (
    clean_text,
    digits_only,
    is_blank,
    is_present,
    optional_code,
    required_key,
    trimmed,
    without_accents,
    yes_flag,
    zero_padded,
)

__all__ = [
    "activity_ancestors",
    "activity_section",
    "aliased",
    "clean_text",
    "decimal_comma_amount",
    "decimal_point_amount",
    "digits_only",
    "is_blank",
    "is_in",
    "is_present",
    "label",
    "legal_category",
    "literal",
    "month_number",
    "month_start",
    "optional_code",
    "padded_company_key",
    "registry_date",
    "required_key",
    "service_date",
    "site_key",
    "trimmed",
    "utc_date",
    "utc_midnight",
    "without_accents",
    "years_since",
    "yes_flag",
    "zero_padded",
]
