"""Approximate counts and quantiles using fixed-size sketches that merge across tasks and groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.analytics.ownership import PERSON_KEY, filter_identified_persons
from firmlake.models import staging
from firmlake.operators.joins import lookup_join
from firmlake.sources.layouts import COMPANY_KEY, DELIVERY_DATE

# 2^16 registers: a standard error of 0.4% in about 32 KB.
_HLL_BITS = 16
# A rank error of about 0.04% in about 200 KB.
_KLL_SIZE = 8192


def estimate_distinct_partners(partners: DataFrame, fact: DataFrame) -> DataFrame:
    """Count individual partners' memberships in active companies and estimate distinct persons.

    Returns one row per state, plus a total row computed by merging the per-state HLL sketches.
    """
    memberships = filter_identified_persons(partners).select(
        COMPANY_KEY, F.xxhash64(*PERSON_KEY).alias("person")
    )
    state_sketches = (
        lookup_join(memberships, fact.select(COMPANY_KEY, "uf"), [COMPANY_KEY])
        .groupBy("uf")
        .agg(
            F.expr("count(*) AS seats"),
            F.expr(f"hll_sketch_agg(person, {_HLL_BITS}) AS people"),
        )
    )
    per_state = state_sketches.selectExpr(
        "'state' AS scope",
        "uf",
        "seats AS memberships",
        "hll_sketch_estimate(people) AS persons",
    )
    total = state_sketches.selectExpr(
        "'total'",
        "NULL",
        "coalesce(sum(seats), 0)",
        "hll_sketch_estimate(hll_union_agg(people))",
    )
    return per_state.union(total)


def estimate_capital_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of capital by state and size.

    The KLL sketch stores integer cents. `percentile_approx` would convert to double and could
    return an amount that is not in the data.
    """
    sketches = (
        fact.filter("capital_social IS NOT NULL")
        .groupBy("uf", "porte")
        .agg(
            F.expr("count(*) AS companies"),
            F.expr(
                f"kll_sketch_agg_bigint(bigint(capital_social * 100), {_KLL_SIZE}) AS cents"
            ),
        )
    )
    quantiles = [
        f"CAST(kll_sketch_get_quantile_bigint(cents, {percentile / 100}D) * 0.01 AS DECIMAL(18, 2))"
        f" AS p{percentile}"
        for percentile in (50, 90, 99)
    ]
    return sketches.selectExpr("uf", "porte", "companies", *quantiles)


def find_frequent_emails(sites: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find emails that account for at least `min_share` of all distinct (company, email) pairs.

    Deduplicating the pairs dominates the cost; after that, exact counts are as cheap as a
    sketch. At most 1 / `min_share` emails qualify.
    """
    pairs = sites.select(COMPANY_KEY, "correio_eletronico").dropna().distinct()
    counts = pairs.groupBy("correio_eletronico").agg(F.expr("count(*) AS companies"))
    total_pairs = counts.agg(F.sum("companies")).scalar()
    return counts.filter(
        F.col("companies") >= total_pairs * F.expr(f"{min_share:.12f}BD")
    )


def estimate_registry_coverage(landed_sites: DataFrame) -> DataFrame:
    """Estimate per-delivery and cumulative distinct counts of sites and companies.

    A single scan builds two sketches per delivery, which are merged for the cumulative counts.
    """
    keys = {"sites": "cnpj", "companies": COMPANY_KEY}
    sketches = (
        staging.SITES.clean(landed_sites, keep=[DELIVERY_DATE])
        .groupBy(DELIVERY_DATE)
        .agg(
            F.expr("count(*) AS n_rows"),
            *(
                F.expr(f"hll_sketch_agg({key}, {_HLL_BITS}) AS {key}")
                for key in keys.values()
            ),
        )
    )
    return sketches.selectExpr(
        DELIVERY_DATE,
        "n_rows",
        *(f"hll_sketch_estimate({key}) AS {name}" for name, key in keys.items()),
        *(
            f"hll_sketch_estimate(hll_union_agg({key}) OVER (ORDER BY {DELIVERY_DATE})) AS {name}_so_far"
            for name, key in keys.items()
        ),
    )
