"""Bridge table linking sites to their secondary activities."""

from dataclasses import replace

from pyspark.sql import DataFrame

from firmlake.functions import optional_code
from firmlake.functions.codes import ACTIVITY_CODE_WIDTH
from firmlake.models import staging
from firmlake.operators.joins import lookup_join

_ACTIVITY_LISTS = replace(
    staging.SITES,
    rules={"cnpj": staging.SITES.rules["cnpj"], "entries": "cnae_fiscal_secundaria"},
)


def get_secondary_activity_lists(raw_sites: DataFrame) -> DataFrame:
    """Return each site's latest secondary activities as a `codes` array with blanks removed."""
    code_sql = optional_code("entry", ACTIVITY_CODE_WIDTH)
    activity_lists = _ACTIVITY_LISTS.build(raw_sites).filter(
        "cnpj IS NOT NULL AND entries IS NOT NULL"
    )
    return activity_lists.selectExpr(
        "cnpj",
        f"array_compact(transform(split(entries, ','), entry -> {code_sql})) AS codes",
    )


def build_secondary_activity_bridge(
    raw_sites: DataFrame, activities: DataFrame
) -> DataFrame:
    """Build the bridge table, with one row per site and distinct activity code.

    `list_position` is the code's first position in the site's list, and `listed` flags whether the
    code exists in the activity lookup table.
    """
    to_struct_sql = "code -> struct(code AS cod_cnae, int(array_position(codes, code)) AS list_position)"
    site_activities = get_secondary_activity_lists(raw_sites).selectExpr(
        "cnpj", f"inline(transform(array_distinct(codes), {to_struct_sql}))"
    )
    known_codes = activities.selectExpr("cod_cnae", "true AS listed")
    return lookup_join(site_activities, known_codes, ["cod_cnae"], "left").fillna(
        {"listed": False}
    )
