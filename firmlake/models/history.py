"""SCD Type 2 history of each company's share capital and size.

It is built directly from the raw companies table, so it can run before any model exists.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from firmlake.functions import (
    clean_text,
    decimal_comma_amount,
    required_key,
    trimmed,
    utc_midnight,
)
from firmlake.models.staging import StagingModel
from firmlake.operators.versioning import (
    merge_scd2,
    flag_version_changes,
    extract_versions,
)
from firmlake.sources import layouts
from firmlake.sources.layouts import COMPANY_KEY, DELIVERY_DATE, LOAD_TIME

# A change in these columns creates a new version. The company name is stored but not tracked.
TRACKED_COLUMNS = ("capital_social", "cod_porte")

COMPANY_STATE = StagingModel(
    layouts.COMPANIES,
    key=(COMPANY_KEY,),
    rules={
        "cnpj_basico": required_key("cnpj_basico"),
        "razao_social": clean_text("razao_social"),
        "capital_social": decimal_comma_amount("capital_social"),
        "cod_porte": trimmed("porte"),
    },
)


def _with_version_ids(versions: DataFrame) -> DataFrame:
    version_id = f"concat({COMPANY_KEY}, '@', unix_micros(valid_from)) AS version_id"
    return versions.selectExpr(
        *COMPANY_STATE.rules, version_id, "valid_from", "valid_to"
    )


def apply_load_to_history(
    history: DataFrame | None, raw_companies: DataFrame, effective_at: datetime
) -> DataFrame:
    """Merge one load of companies into the history as of `effective_at`."""
    snapshot = COMPANY_STATE.build(raw_companies).drop(LOAD_TIME)
    return _with_version_ids(
        merge_scd2(history, snapshot, COMPANY_KEY, TRACKED_COLUMNS, effective_at)
    )


def build_history_from_deliveries(landed_companies: DataFrame) -> DataFrame:
    """Build the history from all deliveries in a single pass.

    Equivalent to calling `apply_load_to_history` on each delivery in order.
    """
    snapshots = COMPANY_STATE.build(landed_companies, per=[DELIVERY_DATE]).selectExpr(
        *COMPANY_STATE.rules, f"{utc_midnight(DELIVERY_DATE)} AS seen_at"
    )
    flagged_df = flag_version_changes(
        snapshots, COMPANY_KEY, TRACKED_COLUMNS, "seen_at"
    )
    return _with_version_ids(extract_versions(flagged_df, "seen_at"))
