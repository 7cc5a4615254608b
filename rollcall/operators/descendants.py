"""Aggregate the descendants of a node, in a graph where each node has at most one parent.

A summary consists of ``n_nodes``, their total ``weight``, and ``deepest``: a struct of the negated
maximum depth and the minimum label at that depth. Summaries are propagated up the graph, so
ancestor-descendant pairs are never materialized.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.graphs import find_roots
from rollcall.operators.ordering import Ordering, WindowFrame, lowest, total
from rollcall.operators.slices import Slices
from rollcall.session import checkpoint_and_count, checkpoint

_SUMMARY_COLUMNS = ("n_nodes", "weight", "deepest")


def summarise_descendants(nodes: DataFrame) -> DataFrame:
    """Summarise the descendants of each node where ``is_chosen`` is true.

    ``nodes`` has ``node``, ``parent``, ``is_chosen``, ``weight`` and ``label``. The result has
    ``node``, ``n_descendants``, their total ``weight``, the maximum ``depth`` and the minimum
    ``label`` at that depth (the node's own label if it has no descendants). In a cycle, each
    descendant is counted once, and no node is its own descendant.
    """
    is_chosen = F.col("is_chosen")
    # A zone is a chosen node plus its descendants, stopping before any other chosen node.
    edges = nodes.select(
        "node",
        F.when(~is_chosen, F.col("parent")).alias("parent"),
        F.lit(1).alias("length"),
        F.when(is_chosen, F.col("node")).alias("label"),
        F.when(is_chosen, F.col("parent")).alias("above_zone"),
        F.col("label").alias("own_label"),
        "weight",
    )
    zones = find_roots(edges).where(F.col("root").isNotNull())
    depth_key = F.struct(
        (-F.col("distance")).alias("height"), F.col("own_label").alias("label")
    )
    summaries = _merge_summaries(
        zones.select("root", F.lit(1), "weight", depth_key).toDF(
            "node", *_SUMMARY_COLUMNS
        )
    )
    zone_roots = zones.where(F.col("distance") == 0)
    nested = zone_roots.select("node", F.col("above_zone").alias("parent")).dropna(
        subset="parent"
    )
    if not nested.isEmpty():
        parent_zones = zones.select(F.col("node").alias("parent"), "root", "distance")
        zone_edges = nested.join(parent_zones, "parent").select(
            "node", "root", F.col("distance") + 1
        )
        summaries = _with_nested_zones(
            summaries, zone_edges.toDF("node", "parent", "length")
        )
    return summaries.join(
        zone_roots.select("node", F.col("weight").alias("own")), "node"
    ).select(
        "node",
        (F.col("n_nodes") - 1).alias("n_descendants"),
        (F.col("weight") - F.col("own")).alias("weight"),
        (-F.col("deepest.height")).alias("depth"),
        "deepest.label",
    )


def _with_nested_zones(summaries: DataFrame, edges: DataFrame) -> DataFrame:
    edges = checkpoint(edges)
    cycles = _find_cycles(edges)
    if cycles is None:
        return _aggregate_trees(summaries, edges)
    summaries = _aggregate_trees(summaries, edges.join(cycles, "node", "left_anti"))
    cycle_summaries = _aggregate_cycles(summaries, cycles)
    return summaries.join(cycles, "node", "left_anti").unionByName(cycle_summaries)


def _aggregate_trees(summaries: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate summaries to ancestors by pointer jumping, doubling the jump on each iteration."""
    while True:
        propagated = summaries.join(edges, "node").select(
            F.col("parent").alias("node"),
            "n_nodes",
            "weight",
            _add_depth(F.col("deepest"), F.col("length")).alias("deepest"),
        )
        summaries = checkpoint(_merge_summaries(summaries.unionByName(propagated)))
        doubled = edges.join(
            edges.toDF("parent", "beyond", "further"), "parent"
        ).select(
            "node",
            F.col("beyond").alias("parent"),
            (F.col("length") + F.col("further")).alias("length"),
        )
        edges, n_edges = checkpoint_and_count(doubled)
        if not n_edges:
            return summaries


def _find_cycles(edges: DataFrame) -> DataFrame | None:
    """Return the nodes in cycles, or ``None`` if the graph is acyclic.

    Each row includes the minimum node of its cycle (``root``) and the distance to it.
    """
    roots = find_roots(edges.withColumn("label", F.col("node")))
    unrooted = edges.join(roots.where(F.col("distance").isNull()), "node", "left_semi")
    jumps, n_unrooted = checkpoint_and_count(
        unrooted.select("node", "parent", F.col("node").alias("lowest"))
    )
    if not n_unrooted:
        return None
    # A jump longer than any chain ends in a cycle; one that starts in a cycle covers all of it.
    for _ in range(n_unrooted.bit_length()):
        doubled = jumps.join(jumps.toDF("parent", "beyond", "lowest_beyond"), "parent")
        doubled = doubled.select("node", "beyond", F.least("lowest", "lowest_beyond"))
        jumps = checkpoint(doubled.toDF(*jumps.columns))
    cycle_nodes = jumps.select(F.col("parent").alias("node")).distinct()
    cycle_edges = edges.join(
        jumps.join(cycle_nodes, "node").select("node", "lowest"), "node"
    )
    acyclic_edges = cycle_edges.select(
        "node",
        F.when(F.col("node") != F.col("lowest"), F.col("parent")).alias("parent"),
        "length",
        F.col("node").alias("label"),
    )
    return checkpoint(
        find_roots(acyclic_edges).join(edges.select("node", "length"), "node")
    )


def _aggregate_cycles(summaries: DataFrame, cycles: DataFrame) -> DataFrame:
    """Aggregate summaries over each cycle, where every node is an ancestor of all the others.

    Depths wrap around: nodes closer to the root than the current node add one cycle length.
    """
    distance = F.col("distance")
    deepest_from_root = _add_depth(F.col("deepest"), distance)
    aggregates = {
        "n_nodes": total(F.col("n_nodes"), WindowFrame.WHOLE),
        "weight": total(F.col("weight"), WindowFrame.WHOLE),
        "lap": total(F.col("length"), WindowFrame.WHOLE),
        "nearer": lowest(deepest_from_root, WindowFrame.BEFORE),
        "further": lowest(deepest_from_root, WindowFrame.AFTER),
    }
    ordering = Ordering(["root"], ["distance"], Slices.sample(cycles, "distance"))
    deepest = F.least(
        deepest_from_root, "further", _add_depth(F.col("nearer"), F.col("lap"))
    )
    return (
        ordering.running(summaries.join(cycles, "node"), aggregates)
        .withColumn("deepest", _add_depth(deepest, -distance))
        .select("node", *_SUMMARY_COLUMNS)
    )


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    merged = summaries.groupBy("node").agg(
        F.sum("n_nodes"), F.sum("weight"), F.min("deepest")
    )
    return merged.toDF("node", *_SUMMARY_COLUMNS)


def _add_depth(deepest: Column, delta: Column) -> Column:
    return deepest.withField("height", deepest["height"] - delta)
