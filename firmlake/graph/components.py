"""Connected components by randomised contraction.

See Boegeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.joins import lookup_join, with_group_aggregates
from firmlake.storage.scratch import Scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component` and component `size`, treating edges as undirected.

    Self-loops are ignored.
    """
    return canonicalise_component_labels(label_connected_components(edges))


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with a `label`, an arbitrary member that identifies its component.

    Each iteration ranks nodes by a new hash and merges each into a nearby low-ranking node. Stars
    collapse in one iteration and chains shrink to a third, so few iterations are needed and each
    is cheaper than the last. Self-loops are ignored.
    """
    scratch = Scratch(edges.sparkSession)
    non_loop_edges = edges.filter("source != target")
    symmetric_edges = non_loop_edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )
    graph = scratch.store(symmetric_edges)
    mappings = []
    while True:
        mappings.append(scratch.store(_merge_neighbours(graph, seed=len(mappings))))
        contracted, edge_count = scratch.store_counting(
            _contract_graph(graph, mappings[-1])
        )
        scratch.release(graph)
        graph = contracted
        if not edge_count:
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _compose_labels(mapping, labels)
    if mappings:
        labels = scratch.store(labels)
    scratch.release(graph, *mappings)
    return labels


def canonicalise_component_labels(labels: DataFrame) -> DataFrame:
    """Replace each node's `label` with `component` (the smallest member) and component `size`."""
    aggregates = {"component": ("min", "node"), "size": ("sum", "1")}
    return with_group_aggregates(labels, "label", "node", aggregates).drop("label")


def _merge_neighbours(graph: DataFrame, seed: int) -> DataFrame:
    """Label each node with its min-rank neighbour, or that node's min-rank neighbour if lower."""

    def rank_expr(node_col: str) -> str:
        return (
            f"struct(xxhash64('pass {seed}', {node_col}) AS rank, {node_col} AS node)"
        )

    min_neighbours = graph.groupBy("source").agg(
        F.expr(f"min({rank_expr('target')}).node AS choice")
    )
    next_hops = min_neighbours.selectExpr("source AS choice", "choice AS next")
    return lookup_join(min_neighbours, next_hops, ["choice"]).selectExpr(
        "source AS node",
        f"least({rank_expr('choice')}, {rank_expr('next')}).node AS label",
    )


def _compose_labels(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compose two label mappings; labels with no match in `second` are left unchanged."""
    next_labels = second.selectExpr("node AS label", "label AS next")
    return lookup_join(first, next_labels, ["label"], "left").selectExpr(
        "node", "coalesce(next, label) AS label"
    )


def _contract_graph(graph: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        labels = mapping.selectExpr(f"node AS {endpoint}", "label")
        graph = (
            graph.join(labels, endpoint)
            .drop(endpoint)
            .withColumnRenamed("label", endpoint)
        )
    return graph.filter("source != target").distinct()
