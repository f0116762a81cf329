"""Skew-tolerant joins between a large DataFrame and a lookup with few rows per key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.session import get_shuffle_partitions

_MIN_PARTITIONS = 128
_BLOOM_FILTER_WORDS = 1 << 19


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: str = "true",
) -> DataFrame:
    """Join `df` to a lookup with few rows per key, using null-safe equality.

    Adaptive query execution (AQE) splits a hot key across tasks only if both sides come directly
    from a shuffle. A lookup that was just grouped by the join key would skip its shuffle and
    disable skew handling. Spark partitions a null-safe join by derived keys, which forces both
    shuffles; AQE then broadcasts the lookup if its runtime size is small, and otherwise splits the
    skewed partitions of `df`.

    Args:
        df: The large side; its columns come first in the result.
        lookup_df: The lookup side; its non-key columns must not exist in `df`.
        keys: Join keys, present on both sides.
        how: `inner`, `left`, `left_semi` or `left_anti`.
        condition: An additional SQL join condition, such as a validity interval.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    key_conditions = [f"{key} <=> {alias}" for key, alias in aliases.items()]
    join_expr = F.expr(" AND ".join([*key_conditions, f"({condition})"]))
    return df.join(lookup_df.withColumnsRenamed(aliases), join_expr, how).drop(
        *aliases.values()
    )


def shuffled_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: str = "true",
) -> DataFrame:
    """Run `lookup_join` as a sort-merge join, for a lookup that grows with `df`.

    Neither side passes through the driver. Spark estimates size from compressed files and ignores
    rows added by `explode`, so it would otherwise broadcast millions of rows that come from a few
    megabytes of input.
    """
    return lookup_join(df, lookup_df.hint("merge"), keys, how, condition)


def semi_join(df: DataFrame, parent_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `parent_df`. Duplicate parent keys cause no fan-out."""
    return lookup_join(df, parent_df.select(*keys).distinct(), keys, "left_semi")


def bloom_semi_join(
    df: DataFrame,
    parent_df: DataFrame,
    keys: Sequence[str],
    num_words: int = _BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Return the rows whose key is in `parent_df`, plus false positives, without shuffling `df`.

    Only a Bloom filter of the parent keys, at most `num_words` 64-bit words, is broadcast. More
    parent keys raise the false positive rate but never grow the filter beyond that size.
    """
    digest = f"xxhash64({', '.join(keys)})"
    word_index = f"pmod(shiftright({digest}, 18), {num_words})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({digest}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_df = parent_df.groupBy(F.expr(word_index).alias("_word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    might_contain = F.expr(f"{word_index} = _word AND (({mask}) & ~_bits) = 0")
    return df.join(F.broadcast(bloom_df), might_contain, "left_semi")


def anti_join(df: DataFrame, parent_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in `parent_df`."""
    return lookup_join(df, parent_df.select(*keys).distinct(), keys, "left_anti")


def with_group_aggregates(
    df: DataFrame, group_col: str, member_col: str, aggs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add group-level aggregates to each row, using salting to spread large groups across tasks.

    Partial aggregates are computed per group and salt, merged across the group, and joined back on
    the salted key.

    Args:
        df: Input containing `group_col` and `member_col`.
        group_col: The column to group by.
        member_col: The column hashed to derive the salt; needs high cardinality in large groups.
        aggs: Maps each output column to a function (`sum`, `min` or `max`) and its SQL argument.
    """
    num_salts = max(get_shuffle_partitions(df.sparkSession), _MIN_PARTITIONS)
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(member_col), F.lit(num_salts)))
    partial_df = salted_df.groupBy(group_col, "_salt").agg(
        *(
            F.expr(f"{agg_fn}({expr}) AS {name}")
            for name, (agg_fn, expr) in aggs.items()
        )
    )
    window = f"OVER (PARTITION BY {group_col})"
    merge_exprs = [
        f"{agg_fn}({name}) {window} AS {name}" for name, (agg_fn, _) in aggs.items()
    ]
    totals_df = partial_df.selectExpr(group_col, "_salt", *merge_exprs)
    return lookup_join(salted_df, totals_df, [group_col, "_salt"]).drop("_salt")
