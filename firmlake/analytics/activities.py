"""Co-occurrence analysis of company activity codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.domains import ACTIVE_STATUS
from firmlake.operators.cooccurrence import count_frequent_pairs
from firmlake.operators.joins import lookup_join
from firmlake.sources.layouts import COMPANY_KEY
from firmlake.storage.scratch import Scratch


def compute_activity_pair_lift(
    sites: DataFrame, secondary_activities: DataFrame, min_support: int = 2
) -> DataFrame:
    """Compute lift for code pairs found across the active sites of at least `min_support` companies.

    A lift above 1 means the pair co-occurs more often than expected by chance. Codes below
    `min_support` cannot be part of a frequent pair and are pruned before pairing.
    """
    active_sites = sites.filter(f"cod_situacao_cadastral = '{ACTIVE_STATUS}'")
    codes = active_sites.join(secondary_activities, "cnpj", "left").selectExpr(
        f"{COMPANY_KEY} AS basket",
        "explode(concat(array(cod_cnae_principal), coalesce(codes, array()))) AS item",
    )
    basket_items = Scratch(sites.sparkSession).store(codes.dropna().distinct())
    frequent_items = (
        basket_items.groupBy("item")
        .agg(F.expr("count(*) AS support"))
        .filter(f"support >= {min_support}")
    )

    pairs = count_frequent_pairs(
        lookup_join(basket_items, frequent_items, ["item"], "left_semi"), min_support
    )
    for side in "ab":
        support = frequent_items.selectExpr(
            f"item AS item_{side}", f"support AS support_{side}"
        )
        pairs = lookup_join(pairs, support, [f"item_{side}"])
    basket_count = basket_items.agg(F.count_distinct("basket")).scalar()
    return pairs.withColumn("population", basket_count).selectExpr(
        "item_a AS cod_cnae_a",
        "item_b AS cod_cnae_b",
        "baskets AS companies",
        "double(baskets) * population / (double(support_a) * support_b) AS lift",
    )
