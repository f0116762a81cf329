"""Exact co-occurrence counts for items that share a basket."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.joins import lookup_join
from firmlake.session import get_shuffle_partitions

BLOCK_SIZE = 256


def count_frequent_pairs(
    df: DataFrame, min_count: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Count the `baskets` of each pair `item_a` < `item_b` found in at least `min_count` baskets.

    `df` must contain distinct (`basket`, `item`) rows. Each basket is split into blocks of about
    `block_size` items, so no row or task holds an entire large basket, and its block pairs are
    distributed across the cluster. Identical block pairs are counted before being exploded, and
    item pairs are aggregated map-side, so only their partial sums are shuffled.
    """
    basket_sizes = (
        df.groupBy("basket").agg(F.expr("count(*) AS size")).filter("size > 1")
    )
    blocks = (
        lookup_join(df, basket_sizes, ["basket"])
        .groupBy(
            "basket", F.expr(f"pmod(hash(item), ceil(size / {block_size})) AS block")
        )
        .agg(F.expr("sort_array(collect_list(item)) AS items"))
    )
    other_blocks = blocks.selectExpr(
        "basket", "block AS other_block", "items AS others"
    )
    block_pairs = (
        lookup_join(blocks, other_blocks, ["basket"], condition="block <= other_block")
        .groupBy("items", "others", F.expr("block = other_block AS diagonal"))
        .agg(F.expr("count(*) AS baskets"))
        # Prevent partition coalescing: block pairs are small when shuffled but large once exploded.
        .repartition(get_shuffle_partitions(df.sparkSession), "others", "items")
    )
    return (
        block_pairs.selectExpr(
            "explode(items) AS item", "others", "diagonal", "baskets"
        )
        .selectExpr("item", "explode(others) AS other", "diagonal", "baskets")
        .filter("item < other OR NOT diagonal")
        .groupBy(
            F.expr("least(item, other) AS item_a"),
            F.expr("greatest(item, other) AS item_b"),
        )
        .agg(F.expr("sum(baskets) AS baskets"))
        .filter(F.col("baskets") >= min_count)
    )
