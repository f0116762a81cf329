"""Shortest distances from the roots of a directed graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.joins import lookup_join
from firmlake.storage.scratch import Scratch
from firmlake.storage.table import Table


def compute_root_distances(edges: DataFrame) -> DataFrame:
    """Return the shortest path length (`depth`) to each `node` from every `root` that reaches it.

    A root has no incoming edges. Most nodes have exactly one, so all paths to them pass through the
    nearest upstream junction: a root, or a node with multiple incoming edges. These chains are
    contracted first, so the shortest-path search only visits junctions.
    """
    scratch = Scratch(edges.sparkSession)
    graph = scratch.store(
        edges.filter("source != target").select("source", "target").distinct()
    )
    anchors = _find_nearest_junctions(graph, scratch)

    multi_parent_nodes = anchors.filter("parents > 1").selectExpr("node AS target")
    source_anchors = anchors.selectExpr(
        "node AS source", "anchor", "steps + 1 AS steps"
    )
    junction_edges = graph.join(multi_parent_nodes, "target", "left_semi").join(
        source_anchors, "source"
    )
    junction_edges = scratch.store(
        junction_edges.groupBy("anchor", "target").agg(F.expr("min(steps) AS steps"))
    )
    roots = anchors.filter("parents = 0").selectExpr(
        "anchor", "anchor AS root", "0L AS depth"
    )
    junction_distances = _relax_distances(roots, junction_edges, scratch)
    scratch.release(graph, junction_edges)

    paths = lookup_join(anchors.filter("parents > 0"), junction_distances, ["anchor"])
    return paths.selectExpr("node", "root", "CAST(depth + steps AS INT) AS depth")


def _find_nearest_junctions(graph: DataFrame, scratch: Scratch) -> DataFrame:
    """Find the nearest junction (`anchor`) at or upstream of each node, and its distance (`steps`).

    Pointer jumping doubles the search distance each iteration, until no more nodes are resolved.
    Nodes on or downstream of a cycle with no junction are never resolved and are excluded.
    """
    endpoints = graph.selectExpr(
        "stack(2, target, source, source, string(NULL)) AS (node, parent)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("count(parent) AS parents"), F.expr("min(parent) AS parent")
    )
    initial_pointers = nodes.selectExpr(
        "node",
        "parents",
        "IF(parents = 1, parent, node) AS anchor",
        "IF(parents = 1, 1L, 0L) AS steps",
        "parents != 1 AS settled",
    )
    pointers, unsettled_count = scratch.store_counting(initial_pointers, "NOT settled")
    while unsettled_count:
        next_hops = pointers.selectExpr(
            "node AS anchor", "struct(anchor, steps, settled) AS next"
        )
        advanced = lookup_join(
            pointers.filter("NOT settled"), next_hops, ["anchor"]
        ).selectExpr(
            "node",
            "parents",
            "next.anchor",
            "steps + next.steps AS steps",
            "next.settled",
        )
        prev_pointers = pointers
        prev_unsettled_count = unsettled_count
        pointers, unsettled_count = scratch.store_counting(
            pointers.filter("settled").unionByName(advanced), "NOT settled"
        )
        scratch.release(prev_pointers)
        if unsettled_count == prev_unsettled_count:
            break
    return pointers.filter("settled")


def _relax_distances(
    roots: DataFrame, junction_edges: DataFrame, scratch: Scratch
) -> DataFrame:
    """Compute the shortest distance from each root to every junction (`anchor`) it reaches.

    Each iteration propagates only the improved distances and writes them as a new partition.
    """
    distance_table = Table(roots.sparkSession, scratch.new_path())
    frontier = roots
    for level in count():
        distance_table.replace_partitions(
            frontier, F.lit(level), notes={"improved": F.count("*")}
        )
        if not distance_table.notes["improved"]:
            break
        candidates = (
            lookup_join(
                junction_edges, distance_table.read(str(level).__eq__), ["anchor"]
            )
            .groupBy(F.col("target").alias("anchor"), "root")
            .agg(F.expr("min(depth + steps) AS depth"))
        )
        known = distance_table.read().withColumnRenamed("depth", "known")
        frontier = lookup_join(
            candidates, known, ["anchor", "root"], "left_anti", "known <= depth"
        )
    return (
        distance_table.read()
        .groupBy("anchor", "root")
        .agg(F.expr("min(depth) AS depth"))
    )
