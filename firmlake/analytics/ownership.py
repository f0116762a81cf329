"""Graph analysis of companies linked by corporate ownership or shared individual partners."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.domains import CORPORATE_PARTNER, INDIVIDUAL_PARTNER
from firmlake.functions.codes import COMPANY_KEY_WIDTH
from firmlake.graph.components import connected_components
from firmlake.graph.cycles import find_cycles
from firmlake.graph.roots import compute_root_distances
from firmlake.operators.joins import lookup_join, with_group_aggregates
from firmlake.sources.layouts import COMPANY_KEY
from firmlake.storage.scratch import Scratch

# Masked document numbers collide, so the name is also needed to identify a person.
PERSON_KEY = ("documento_socio", "nome_socio")


def build_ownership_edges(partners: DataFrame) -> DataFrame:
    """Build edges from each corporate partner (`source`) to the company it owns (`target`)."""
    corporate_partners = partners.filter(
        rf"cod_tipo_socio = '{CORPORATE_PARTNER}' AND documento_socio RLIKE r'^[0-9]{{14}}\z'"
    )
    owner_key = f"left(documento_socio, {COMPANY_KEY_WIDTH})"
    return corporate_partners.selectExpr(
        f"{owner_key} AS source", f"{COMPANY_KEY} AS target"
    )


def filter_identified_persons(partners: DataFrame) -> DataFrame:
    """Filter staged partners to individuals with both a document and a name."""
    return partners.filter(
        f"cod_tipo_socio = '{INDIVIDUAL_PARTNER}' AND documento_socio != '' AND nome_socio != ''"
    ).select(COMPANY_KEY, *PERSON_KEY)


def find_ownership_groups(partners: DataFrame) -> DataFrame:
    """Find weakly connected components of the ownership graph, labelled by their smallest key."""
    components = connected_components(build_ownership_edges(partners))
    return components.selectExpr(
        f"node AS {COMPANY_KEY}", "component AS group_id", "size AS group_size"
    )


def find_ultimate_parents(partners: DataFrame) -> DataFrame:
    """Find each owned company's ultimate parents and the shortest path length from each."""
    paths = compute_root_distances(build_ownership_edges(partners))
    return paths.selectExpr(f"node AS {COMPANY_KEY}", "root AS parent", "depth")


def find_ownership_cycles(partners: DataFrame) -> DataFrame:
    """Find companies that own themselves, directly or through an ownership cycle."""
    edges = Scratch(partners.sparkSession).store(
        build_ownership_edges(partners).distinct()
    )
    self_loops = edges.filter("source = target").selectExpr(
        "source AS node", "true AS direct"
    )
    return (
        find_cycles(edges)
        .join(self_loops, "node", "full")
        .selectExpr(
            f"node AS {COMPANY_KEY}",
            "coalesce(component, node) AS ring_id",
            "coalesce(size, 1) AS ring_size",
            "direct IS NOT NULL AS owns_itself",
        )
    )


def find_partner_networks(partners: DataFrame) -> DataFrame:
    """Find networks of companies that share individual partners, with company and person counts.

    Each of a person's companies is linked to the one with the smallest key, so connecting them takes
    one edge each. Only companies that share a partner enter the connected components search.
    """
    scratch = Scratch(partners.sparkSession)
    memberships = scratch.store(filter_identified_persons(partners))
    min_company_keys = memberships.groupBy(*PERSON_KEY).agg(
        F.expr(f"min({COMPANY_KEY}) AS home")
    )
    edges = lookup_join(memberships, min_company_keys, PERSON_KEY)
    components = connected_components(
        edges.selectExpr("home AS source", f"{COMPANY_KEY} AS target")
    )

    # Count each person once, under their smallest company key.
    person_counts = min_company_keys.selectExpr(
        "home AS node", "1 AS persons"
    ).unionByName(memberships.selectExpr(f"{COMPANY_KEY} AS node", "0 AS persons"))
    companies = scratch.store(
        person_counts.groupBy("node")
        .agg(F.expr("sum(persons) AS persons"))
        .join(components, "node", "left")
        .selectExpr(
            f"node AS {COMPANY_KEY}",
            "coalesce(component, node) AS network_id",
            "persons",
        )
    )
    scratch.release(memberships)
    network_aggs = {
        "network_companies": ("sum", "1"),
        "network_persons": ("sum", "persons"),
    }
    return with_group_aggregates(
        companies, "network_id", COMPANY_KEY, network_aggs
    ).drop("persons")
