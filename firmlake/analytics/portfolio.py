"""Reports on active companies: totals, age profiles and top companies by segment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions import activity_section
from firmlake.operators.dedup import row_number_sql
from firmlake.operators.joins import lookup_join

_TOTAL_TYPE = "DECIMAL(28, 2)"

_HIERARCHY_LEVELS = {
    "subclass": "cod_cnae",
    "class": "cod_classe",
    "group": "cod_grupo",
    "division": "cod_divisao",
    "section": "cod_secao",
    "total": "string(NULL)",
}


def aggregate_company_totals(fact: DataFrame, *keys: str) -> DataFrame:
    """Aggregate company count, active sites and total capital by `keys`."""
    return fact.groupBy(*keys).agg(
        F.expr("count(*) AS companies"),
        F.expr("sum(qtd_estabelecimentos_ativos) AS active_sites"),
        F.expr(f"CAST(sum(capital_social) AS {_TOTAL_TYPE}) AS total_capital"),
    )


def roll_up_activity_totals(fact: DataFrame, activities: DataFrame) -> DataFrame:
    """Roll up `aggregate_company_totals` to each activity level; unmatched codes go under null.

    The fact table is pre-aggregated to one row per code, so the join and six-level rollup are cheap.
    """
    code_totals = aggregate_company_totals(fact, "cod_cnae_principal")
    with_hierarchy = code_totals.join(
        activities, F.expr("cod_cnae_principal = cod_cnae"), "left"
    )
    levels = ", ".join(
        f"'{level}', {code}" for level, code in _HIERARCHY_LEVELS.items()
    )
    return (
        with_hierarchy.selectExpr(
            "*", f"stack({len(_HIERARCHY_LEVELS)}, {levels}) AS (level, code)"
        )
        .groupBy("level", "code")
        .agg(
            F.expr("sum(companies) AS companies"),
            F.expr("sum(active_sites) AS active_sites"),
            F.expr(f"CAST(sum(total_capital) AS {_TOTAL_TYPE}) AS total_capital"),
        )
    )


def build_maturity_profile(fact: DataFrame, legal_forms: DataFrame) -> DataFrame:
    """Summarize company age and tax regimes by state, legal category and size.

    The median is exact. Spark computes it with one counter per distinct age, not one per company.
    """
    categories = legal_forms.select("cod_natureza_juridica", "categoria")
    return (
        lookup_join(fact, categories, ["cod_natureza_juridica"], "left")
        .groupBy("uf", "categoria", "porte")
        .agg(
            F.expr("count(*) AS companies"),
            F.expr("avg(anos_atividade) AS mean_age"),
            F.expr("median(anos_atividade) AS median_age"),
            F.expr("count_if(optante_simples) / count(*) AS simples_share"),
            F.expr("count_if(optante_mei) / count(*) AS mei_share"),
        )
    )


def get_top_companies_by_capital(fact: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top companies by capital per state and activity section, with their capital share.

    Totals use an aggregation rather than a window, so each task shuffles only its local top N rows
    and no segment is pulled into a single partition in full.
    """
    segment_keys = ["uf", "cod_secao"]
    eligible = fact.filter("capital_social > 0").selectExpr(
        "uf",
        f"{activity_section('cod_cnae_principal')} AS cod_secao",
        "cnpj_basico",
        "razao_social",
        "capital_social",
    )
    rank_sql = row_number_sql(segment_keys, ["capital_social DESC", "cnpj_basico"])
    top_companies = eligible.selectExpr("*", f"{rank_sql} AS place").filter(
        F.col("place") <= top_n
    )
    totals = eligible.groupBy(*segment_keys).agg(F.expr("sum(capital_social) AS total"))
    return lookup_join(top_companies, totals, segment_keys).selectExpr(
        *segment_keys,
        "place",
        "cnpj_basico",
        "razao_social",
        "capital_social",
        "double(capital_social) / double(total) AS capital_share",
    )
