"""Strongly connected components (groups of mutually reachable nodes)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.graph.components import canonicalise_component_labels
from firmlake.operators.frames import union_all
from firmlake.operators.joins import lookup_join, semi_join
from firmlake.storage.scratch import Scratch

_RANK_WIDTH = 16


def find_cycles(edges: DataFrame) -> DataFrame:
    """Return each `node` on a cycle of two or more nodes with its `component` and component `size`.

    Each node is labelled with its smallest ancestor and smallest descendant. If these are the same
    node, it belongs to that node's component. Members of a component always share both labels, so
    edges between differently labelled nodes are dropped and the search repeats on the remainder.

    Node IDs are prefixed with a hash for comparison, so the number of iterations does not depend
    on how the IDs are ordered along chains.
    """
    scratch = Scratch(edges.sparkSession)
    ranked_edges = edges.filter("source != target").selectExpr(
        *(
            f"concat(lpad(hex(xxhash64({endpoint})), {_RANK_WIDTH}, '0'), {endpoint}) AS {endpoint}"
            for endpoint in ("source", "target")
        )
    )
    graph, edge_count = _trim_dangling_edges(
        *scratch.store_counting(ranked_edges), scratch
    )
    component_dfs = [
        ranked_edges.limit(0).selectExpr("source AS node", "source AS label")
    ]
    while edge_count:
        labels = _propagate_min_labels(graph, scratch)
        component_dfs.append(
            labels.filter("above = below").selectExpr("node", "above AS label")
        )
        unresolved = scratch.store_counting(
            _filter_same_label_edges(graph, labels.filter("above != below"))
        )
        scratch.release(graph)
        graph, edge_count = _trim_dangling_edges(*unresolved, scratch)
    members = union_all(component_dfs).selectExpr(
        f"substring(node, {_RANK_WIDTH + 1}) AS node", "label"
    )
    return canonicalise_component_labels(members).filter("size > 1")


def _trim_dangling_edges(
    graph: DataFrame, edge_count: int, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Drop edges lacking a predecessor or successor, repeating while this halves the edge count."""
    while edge_count:
        with_predecessor = semi_join(
            graph, graph.selectExpr("target AS source"), ["source"]
        )
        interior_edges = semi_join(
            with_predecessor, graph.selectExpr("source AS target"), ["target"]
        )
        prev_graph, prev_edge_count = graph, edge_count
        graph, edge_count = scratch.store_counting(interior_edges)
        scratch.release(prev_graph)
        if edge_count > prev_edge_count / 2:
            break
    return graph, edge_count


def _propagate_min_labels(graph: DataFrame, scratch: Scratch) -> DataFrame:
    """Find each node's smallest ancestor (`above`) and descendant (`below`), including itself.

    Labels propagate along edges in both directions in each iteration. To converge quickly on long
    chains, a node also receives labels from two distant nodes that reach it: the node named by its
    current label, and a `far` node whose distance doubles every iteration (pointer jumping).
    """
    arcs = graph.selectExpr(
        "stack(2, true, source, target, false, target, source) AS (down, sender, node)"
    )
    endpoints = arcs.selectExpr(
        "down", "stack(2, node, sender, sender, string(NULL)) AS (node, sender)"
    )
    labels = endpoints.groupBy("down", "node").agg(
        F.expr("least(min(sender), node) AS label"),
        F.expr("coalesce(min(sender), node) AS far"),
    )
    changed = True
    while changed:
        shortcut_expr = "stack(2, label, false, far, true) AS (sender, is_far)"
        shortcuts = labels.selectExpr(
            "down", "node", "label AS previous", shortcut_expr
        )
        sender_labels = labels.selectExpr("down", "node AS sender", "label", "far")
        all_arcs = shortcuts.unionByName(arcs, allowMissingColumns=True)
        min_labels = (
            lookup_join(all_arcs, sender_labels, ["down", "sender"])
            .groupBy("down", "node")
            .agg(
                F.expr("min(label) AS label"),
                F.expr("min(IF(is_far, far, NULL)) AS far"),
                F.expr("min(label) < min(previous) AS changed"),
            )
        )
        updated_labels, changed = scratch.store_counting(min_labels, "changed")
        scratch.release(labels)
        labels = updated_labels
    return labels.groupBy("node").agg(
        F.expr("min(IF(down, label, NULL)) AS above"),
        F.expr("min(IF(down, NULL, label)) AS below"),
    )


def _filter_same_label_edges(graph: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep only edges whose endpoints have the same labels."""
    labelled_edges = lookup_join(
        graph, labels.withColumnRenamed("node", "source"), ["source"]
    )
    target_labels = labels.withColumnRenamed("node", "target")
    return semi_join(labelled_edges, target_labels, target_labels.columns).select(
        "source", "target"
    )
