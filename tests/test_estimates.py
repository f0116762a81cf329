"""Test approximate aggregates against exact DuckDB results, and pair counts against brute force."""

from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal
from itertools import combinations
from random import Random

import pytest

from firmlake.analytics.estimates import estimate_capital_quantiles
from firmlake.operators.cooccurrence import count_frequent_pairs
from firmlake.queries import estimates
from firmlake.queries.marts_sql import FCT_ACTIVE_COMPANIES
from firmlake.queries.staging_sql import CLEANED_SITES, STG_PARTNERS
from tests.compare import assert_rows_equal, row_multiset, run_sql
from tests.tables import make_df


def close(estimate: int, exact: int, rel_tol: float) -> bool:
    return abs(estimate - exact) <= max(2, rel_tol * exact)


@pytest.fixture(params=["dirty", "sf0.1"])
def data_dir(request, dirty_dir, data_root):
    return dirty_dir if request.param == "dirty" else data_root / request.param


def test_distinct_partners(spark, data_dir):
    sql = f"""
        SELECT if(grouping(uf) = 1, 'total', 'state'), uf, count(*),
               count(DISTINCT (documento_socio, nome_socio))
        FROM ({STG_PARTNERS}) JOIN ({FCT_ACTIVE_COMPANIES}) USING (cnpj_basico)
        WHERE cod_tipo_socio = '2' AND nome_socio IS NOT NULL AND documento_socio <> ''
        GROUP BY ROLLUP (uf)
    """
    exact = {row[:3]: row[3] for row in row_multiset(run_sql(sql, data_dir))}
    approx = {
        row[:3]: row[3]
        for row in row_multiset(estimates.approx_distinct_partners(spark, data_dir))
    }
    assert approx.keys() == exact.keys()
    assert all(close(approx[group], count, 0.02) for group, count in exact.items())


def test_registry_coverage(spark, data_dir):
    sql = f"""
        SELECT day, count(*) FILTER (dt = day), count(DISTINCT cnpj) FILTER (dt = day),
               count(DISTINCT cnpj_basico) FILTER (dt = day),
               count(DISTINCT cnpj), count(DISTINCT cnpj_basico)
        FROM ({CLEANED_SITES}) JOIN (SELECT DISTINCT dt AS day FROM estabelecimentos) ON dt <= day
        GROUP BY day
    """
    exact = {row[:2]: row[2:] for row in row_multiset(run_sql(sql, data_dir))}
    approx = {
        row[:2]: row[2:]
        for row in row_multiset(estimates.approx_registry_coverage(spark, data_dir))
    }
    assert approx.keys() == exact.keys()
    for delivery, counts in exact.items():
        assert all(
            close(*pair, 0.02) for pair in zip(approx[delivery], counts, strict=True)
        )


def test_capital_quantiles(spark, data_dir):
    sql = f"""
        SELECT uf, porte, list(capital_social ORDER BY capital_social)
        FROM ({FCT_ACTIVE_COMPANIES}) WHERE capital_social IS NOT NULL GROUP BY 1, 2
    """
    groups = {row[:2]: row[2] for row in row_multiset(run_sql(sql, data_dir))}
    rows = estimates.approx_capital_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.companies for row in rows} == {
        key: len(groups[key]) for key in groups
    }
    for row in rows:
        values = groups[row[:2]]
        tolerance = 0.005 * row.companies + 1
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.companies
                <= max_rank + tolerance
            )


def test_large_group_quantiles_are_within_tolerance_and_keep_decimal_precision(spark):
    base, size = Decimal("9000000000000000"), 500_000
    capital_expr = f"CAST({base} + id * 0.07 AS DECIMAL(18, 2)) AS capital_social"
    fact_df = spark.range(size).selectExpr(
        "'SP' AS uf", "'DEMAIS' AS porte", capital_expr
    )
    (row,) = estimate_capital_quantiles(fact_df).collect()
    for quantile, value in zip((0.5, 0.9, 0.99), row[3:], strict=True):
        rank, remainder = divmod(value - base, Decimal("0.07"))
        assert remainder == 0 and abs(int(rank) - quantile * size) < 0.002 * size


def test_pair_counts_are_independent_of_block_size(spark):
    rng = Random(4)
    baskets = [rng.sample(range(40), rng.choice([1, 2, 2, 5, 30])) for _ in range(40)]
    baskets += baskets[:5]
    counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    basket_items_df = make_df(spark, "basket INT, item INT", rows)
    for block_size in (4, 256):
        expected = [(*pair, count) for pair, count in counts.items() if count >= 3]
        assert_rows_equal(
            count_frequent_pairs(basket_items_df, 3, block_size), expected
        )
