"""Drop sites, partners and tax options that have no matching company.

Raw join keys are compared without normalization, using null-safe equality.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.frames import union_with_label
from firmlake.operators.joins import semi_join
from firmlake.sources.layouts import COMPANIES, COMPANY_DETAILS, COMPANY_KEY, REGISTRY


def drop_orphans(
    tables: Mapping[str, DataFrame], per: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Return `tables` without orphan records. `per` lists additional join key columns."""
    join_keys = [COMPANY_KEY, *per]
    filtered_tables = {
        layout.name: semi_join(tables[layout.name], tables[COMPANIES.name], join_keys)
        for layout in COMPANY_DETAILS
    }
    return {**tables, **filtered_tables}


def build_orphan_report(
    tables: Mapping[str, DataFrame], per: Sequence[str] = ()
) -> DataFrame:
    """Count the rows `drop_orphans` keeps and drops in each non-empty table, grouped by `per`.

    The keys of all four tables are counted in one aggregation, without a join.
    """
    keys_df = union_with_label(
        "source",
        {
            layout.name: tables[layout.name].select(COMPANY_KEY, *per)
            for layout in REGISTRY
        },
    )
    counts_df = keys_df.groupBy(COMPANY_KEY, *per).agg(
        *(
            F.expr(f"count_if(source = '{layout.name}') AS {layout.name}")
            for layout in REGISTRY
        )
    )
    child_counts_df = counts_df.withColumn("known", F.col(COMPANIES.name) > 0).unpivot(
        [COMPANY_KEY, *per, "known"],
        [layout.name for layout in COMPANY_DETAILS],
        "table_name",
        "rows",
    )
    return (
        child_counts_df.filter("rows > 0")
        .groupBy("table_name", *per)
        .agg(
            F.expr("sum(IF(known, rows, 0)) AS kept_rows"),
            F.expr("sum(IF(known, 0, rows)) AS dropped_rows"),
            F.expr(
                f"count_if(NOT known AND {COMPANY_KEY} IS NOT NULL) AS dropped_keys"
            ),
        )
    )
