"""Iterative graph algorithms that traverse edges to any depth.

Each algorithm takes a number of iterations that is logarithmic in the longest path, processes only
the unresolved rows, and checkpoints every iteration to shared storage.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.lookups import lookup_join
from rollcall.session import checkpoint_and_count, checkpoint

_UNRESOLVED_RATIO_THRESHOLD = 1 / 8
_PATH_COLUMNS = ("parent", "length", "label", "distance")


def find_roots(nodes: DataFrame) -> DataFrame:
    """Find each ``node``'s root by following ``parent`` until it is null or not a known node.

    ``nodes`` has one row per node, with a ``label`` and the ``length`` of the edge to its parent.
    The result gives each ``node`` the label of its ``root`` and the ``distance`` to it. Both are
    null if the path leads into a cycle. Other columns are preserved.
    """
    # Pointer jumping: each path leads from a node to an ancestor and stores that ancestor's parent
    # edge. Appending the path that starts at that parent doubles the number of nodes covered.
    paths = nodes.withColumn("distance", F.lit(0).cast("bigint"))
    is_unresolved = F.col("parent").isNotNull()
    paths, n_unresolved = checkpoint_and_count(paths, is_unresolved)
    resolved = []
    reachable = paths.limit(0)
    n_at_last_pruning = n_unresolved
    while n_unresolved:
        unresolved = paths.where(is_unresolved)
        resolved.append(paths.where(~is_unresolved))
        reachable = reachable.unionByName(resolved[-1])
        if n_unresolved < n_at_last_pruning * _UNRESOLVED_RATIO_THRESHOLD:
            # Prune resolved paths that no unresolved path references; they won't be needed again.
            referenced = unresolved.select(F.col("parent").alias("node")).distinct()
            reachable = checkpoint(reachable.join(referenced, "node", "left_semi"))
            n_at_last_pruning = n_unresolved
        extended = _extend_paths(unresolved, reachable.unionByName(unresolved))
        n_prev = n_unresolved
        paths, n_unresolved = checkpoint_and_count(extended, is_unresolved)
        if n_unresolved == n_prev:
            # The shortest acyclic path always resolves, so no progress means only cycles remain.
            break
    return reduce(DataFrame.unionByName, resolved, paths).select(
        *nodes.drop(*_PATH_COLUMNS).columns,
        F.when(~is_unresolved, F.col("label")).alias("root"),
        F.when(~is_unresolved, F.col("distance")).alias("distance"),
    )


def _extend_paths(paths: DataFrame, known: DataFrame) -> DataFrame:
    next_path = F.col("onward")
    updates = {
        "parent": next_path["parent"],
        "length": next_path["length"],
        "label": F.when(next_path.isNull(), F.col("label")).otherwise(
            next_path["label"]
        ),
        "distance": F.col("distance")
        + F.zeroifnull(F.col("length") + next_path["distance"]),
    }
    lookup = known.select(
        F.col("node").alias("parent"), F.struct(*_PATH_COLUMNS).alias("onward")
    )
    return (
        lookup_join(paths, lookup, ["parent"], "left")
        .withColumns(updates)
        .select(paths.columns)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to each ``node`` that appears in an edge from ``a`` to ``b``.

    A component is identified by one of its nodes. Each iteration merges every node into the
    neighbour with the lowest hash, which contracts any graph by a constant fraction
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). The first
    iteration uses the nodes' natural order instead, which resolves a star centred on its smallest
    node in one step.
    """
    edges = checkpoint(edges.select("a", "b"))
    mappings = []
    for seed in count():
        mappings.append(checkpoint(_find_min_neighbours(edges, seed)))
        edges, n_edges = checkpoint_and_count(_relabel_edges(edges, mappings[-1]))
        if not n_edges:
            break
    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.toDF("component", "merged_into")
        components = mapping.join(final_labels, "component", "left").select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return components


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        rank = F.xxhash64(F.lit(seed), endpoint) if seed else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(endpoint).alias("node"))

    min_endpoint = F.least(sort_key("a"), sort_key("b")).alias("lower_end")
    endpoints = edges.select(min_endpoint, F.explode(F.array("a", "b")).alias("node"))
    return endpoints.groupBy("node").agg(F.min("lower_end")["node"].alias("component"))


def _relabel_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Relabel each endpoint with its component, dropping self-loops and duplicate edges."""
    return (
        edges.join(components.toDF("a", "from"), "a")
        .join(components.toDF("b", "to"), "b")
        .where(F.col("from") != F.col("to"))
        .select(F.least("from", "to").alias("a"), F.greatest("from", "to").alias("b"))
        .distinct()
    )
