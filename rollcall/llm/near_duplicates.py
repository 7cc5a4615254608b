"""Jaccard self-join on word shingles that returns clusters and link counts instead of pairs.

1. Compute a signature for each row and collapse rows with identical words into one *node*.
2. Split the LSH forest into *subtries* at the minimum search depth. Nodes that share no subtrie
   with another node have no candidates, so their text is never fetched.
3. Assign each remaining node to one size-bounded *block*, grouped by its largest subtrie. This
   spreads a large group of near-duplicates across many blocks.
4. In each oversized group (``crowd``), compare every text with a common centre. Texts within half
   the distance threshold form a *clique*: by the triangle inequality they are all linked, so their
   links are counted without pairwise comparison.
5. Search the tries and verify candidates in each *tile*: one block, or two that share a subtrie.
   Every remaining pair belongs to one tile, and each tile emits one row per linked node.
6. Compute the connected components of those rows to get the clusters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.frames import (
    batched_text_udf,
    checkpoint_step,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from rollcall.llm.lsh_forest import MAX_DEPTH, SIGNATURE_SCHEMA, LshForest
from rollcall.llm.texts import Texts
from rollcall.operators.graphs import connected_components
from rollcall.operators.lookups import lookup_join

# Shingles per unit of block capacity. Longer texts count as multiple units.
_SHINGLES_PER_PLACE = 1000
_MEMBER = ("node", "n_rows", "labels", "text", "n_shingles")
_LINKS = pa.schema({"node": pa.binary(), "root": pa.binary(), "n_links": pa.int64()})


def link_near_duplicates(
    docs: DataFrame, forest: LshForest = LshForest(), block_size: int = 256
) -> DataFrame:
    """Add ``class_id`` and ``n_links``, the number of other rows meeting the similarity threshold.

    Text is lower-cased and split on ASCII whitespace; a text shorter than one shingle is treated
    as a single shingle. A cluster is a connected component of linked rows, and ``class_id`` is its
    smallest ``doc_id``. Every link is verified exactly, and large groups are never truncated.

    Null and empty texts have no links and form singleton clusters. Long texts are compared in full.
    Duplicate rows are linked like any other copies. ``class_id`` is null only if every ``doc_id``
    in the cluster is null.
    """
    link_col = unique_column_name(docs, "link")
    linked = _find_linked_rows(docs, forest, block_size)
    link_lookup = linked.select(
        F.col("row").alias(f"{link_col}_row"),
        F.struct("leader", "n_links").alias(link_col),
    )
    joined = lookup_join(
        docs.withColumn(f"{link_col}_row", _row_key()),
        link_lookup,
        [f"{link_col}_row"],
        "left",
    )
    result = F.struct(
        F.coalesce(F.col(f"{link_col}.leader.doc_id"), F.col("doc_id")).alias(
            "class_id"
        ),
        F.zeroifnull(F.col(f"{link_col}.n_links")).alias("n_links"),
    )
    return with_struct_fields(joined, result).drop(link_col, f"{link_col}_row")


def drop_near_duplicates(
    docs: DataFrame, forest: LshForest = LshForest(), block_size: int = 256
) -> DataFrame:
    """Keep one row with the smallest ``doc_id`` from each :func:`link_near_duplicates` cluster."""
    key_col = unique_column_name(docs, "row")
    keyed = docs.withColumn(key_col, _row_key())
    linked = _find_linked_rows(docs, forest, block_size)
    is_leader = F.col("row") == F.col("leader.row")
    has_duplicates = F.col("n_repeats") > 1
    excluded_keys, duplicate_leader_keys = (
        checkpoint_step(linked.where(condition).select(F.col("row").alias(key_col)))
        for condition in (~is_leader | has_duplicates, is_leader & has_duplicates)
    )
    deduped_leaders = lookup_join(
        keyed, duplicate_leader_keys, [key_col], "left_semi"
    ).dropDuplicates([key_col])
    return (
        lookup_join(keyed, excluded_keys, [key_col], "left_anti")
        .union(deduped_leaders)
        .drop(key_col)
    )


def _row_key() -> Column:
    content = F.concat_ws(
        ":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), sanitize_text()
    )
    return F.unhex(F.left(F.sha2(content, 256), F.lit(32)))


def _find_linked_rows(docs: DataFrame, forest: LshForest, block_size: int) -> DataFrame:
    """Return ``n_links``, ``n_repeats`` and the cluster ``leader`` per distinct linked ``row``."""
    texts = docs.select(
        "doc_id", _row_key().alias("row"), sanitize_text().alias("text")
    )
    signatures = with_struct_fields(
        texts, batched_text_udf(forest.sign, SIGNATURE_SCHEMA)("text")
    ).drop("text")
    rows = checkpoint_step(signatures.where(F.col("n_shingles") > 0))
    sort_key = F.struct(F.isnull("doc_id").alias("is_last"), "doc_id", "row")
    nodes = checkpoint_step(
        rows.groupBy("node", "n_shingles", "labels").agg(
            F.count("*").alias("n_rows"), F.min(sort_key).alias("leader")
        )
    )
    blocks = _with_cliques(
        _build_blocks(nodes, texts, forest, block_size), forest, block_size
    )
    links = checkpoint_step(
        _searched(_build_block_pairs(blocks), forest).union(_clique_links(blocks))
    )

    components = connected_components(
        links.selectExpr("node AS a", "root AS b").distinct()
    )
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    members = nodes.join(link_counts.join(components, "node"), "node", "left").select(
        "node",
        "leader",
        F.coalesce("component", "node").alias("component"),
        (F.zeroifnull("n_links") + F.col("n_rows") - 1).alias("n_links"),
    )
    members = checkpoint_step(members.where(F.col("n_links") > 0))
    leaders = members.groupBy("component").agg(F.min("leader").alias("leader"))
    clusters = lookup_join(members.drop("leader"), leaders, ["component"])
    distinct_rows = rows.groupBy("row", "node").agg(F.count("*").alias("n_repeats"))
    return checkpoint_step(lookup_join(distinct_rows, clusters, ["node"]))


def _build_blocks(
    nodes: DataFrame, texts: DataFrame, forest: LshForest, block_size: int
) -> DataFrame:
    """Return each ``block`` with its ``members`` and the ``subtries`` they share with other nodes.

    If any of those subtries exceed ``block_size``, ``crowd`` is the smallest node among them.
    """
    node_subtries = nodes.select(
        "node", "n_shingles", F.explode(_subtrie_hashes(forest)).alias("subtrie")
    )
    subtrie_sizes = node_subtries.groupBy("subtrie").agg(
        F.count("*").alias("size"), F.min("node").alias("first")
    )
    candidates = checkpoint_step(
        lookup_join(node_subtries, subtrie_sizes.where(F.col("size") > 1), ["subtrie"])
        .groupBy("node", "n_shingles")
        .agg(
            F.max(F.struct("size", "subtrie"))["subtrie"].alias("home"),
            F.min(F.when(F.col("size") > block_size, F.col("first"))).alias("crowd"),
            F.collect_list("subtrie").alias("subtries"),
        )
    )
    assignments = _assign_blocks(candidates, block_size).drop("n_shingles")
    members = assignments.join(nodes, "node").withColumn("row", F.col("leader.row"))
    return _aggregate_blocks(lookup_join(texts, members, ["row"]), "crowd")


def _subtrie_hashes(forest: LshForest) -> Column:
    shift_bits = 8 * (MAX_DEPTH - forest.min_depth)
    return F.transform(
        "labels", lambda label, tree: F.xxhash64(tree, F.shiftright(label, shift_bits))
    )


def _assign_blocks(nodes: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition the nodes of each ``home`` group into as many blocks as its size requires."""
    weighted_size = F.sum(F.ceil(F.col("n_shingles") / _SHINGLES_PER_PLACE))
    block_counts = nodes.groupBy("home").agg(
        F.ceil(weighted_size / block_size).alias("n_blocks")
    )
    block_id = F.xxhash64("home", F.pmod(F.xxhash64("node"), "n_blocks"))
    return lookup_join(nodes, block_counts, ["home"]).withColumn("block", block_id)


def _aggregate_blocks(assignments: DataFrame, group: str) -> DataFrame:
    return checkpoint_step(
        assignments.groupBy("block", "home").agg(
            F.min(group).alias(group),
            F.collect_set(F.struct(*_MEMBER)).alias("members"),
            F.array_distinct(F.flatten(F.collect_set("subtries"))).alias("subtries"),
        )
    )


def _with_cliques(blocks: DataFrame, forest: LshForest, block_size: int) -> DataFrame:
    """Move each oversized group's central nodes into separate blocks tagged with a ``clique``."""
    oversized = blocks.where(F.col("crowd").isNotNull())
    regular = blocks.where(F.isnull("crowd")).withColumn(
        "clique", F.lit(None).cast("bigint")
    )
    if oversized.isEmpty():
        return regular.drop("crowd")

    def flag_central_members(texts: pa.Array, samples: pa.Array) -> pa.Array:
        flags = [
            forest.central(block_texts.values, sample.values)
            for block_texts, sample in zip(texts, samples)
        ]
        return pa.array(flags, pa.list_(pa.bool_()))

    sample = F.max_by(
        F.slice("members.text", 1, 3), F.struct(F.size("members"), "block")
    )
    samples = checkpoint_step(oversized.groupBy("crowd").agg(sample.alias("sample")))
    is_central = F.arrow_udf(flag_central_members, "array<boolean>")(
        "members.text", "sample"
    )
    clique_id = F.when(F.col("is_central"), F.xxhash64("crowd"))
    nodes = checkpoint_step(
        lookup_join(oversized, samples, ["crowd"])
        .withColumn("is_central", is_central)
        .select("home", "crowd", F.inline(F.arrays_zip("members", "is_central")))
        .select(
            "members.*",
            clique_id.alias("clique"),
            F.coalesce(clique_id, "home").alias("home"),
        )
    )
    assignments = _assign_blocks(nodes, block_size).withColumn(
        "subtries", _subtrie_hashes(forest)
    )
    return regular.drop("crowd").unionByName(_aggregate_blocks(assignments, "clique"))


def _clique_links(blocks: DataFrame) -> DataFrame:
    """Count the links within each clique without a search, since all its nodes are linked."""
    cliques = blocks.where(F.col("clique").isNotNull())
    nodes = cliques.select("clique", F.inline("members")).select(
        "clique", "node", "n_rows"
    )
    totals = nodes.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("n_rows").alias("size")
    )
    n_links = (F.col("size") - F.col("n_rows")).alias("n_links")
    return (
        lookup_join(nodes, totals, ["clique"])
        .select("node", "root", n_links)
        .where("n_links > 0")
    )


def _build_block_pairs(blocks: DataFrame) -> DataFrame:
    """Return each tile's ``members``. In a block pair, the first ``n_left`` are the left block's.

    A ``party`` is a clique or a single non-clique block. Blocks are joined to other parties before
    those are expanded into their blocks, so pairs within a clique are never materialized.
    """
    group_key = F.coalesce("clique", "block").alias("party")
    left = blocks.select("block", group_key, F.explode("subtries").alias("subtrie"))
    right = left.toDF("other", "other_party", "subtrie")
    pairs = (
        lookup_join(left, right.drop("other").distinct(), ["subtrie"])
        .where(F.col("party") < F.col("other_party"))
        .join(right, ["subtrie", "other_party"])
        .select("block", "other")
        .distinct()
    )
    members = blocks.select("block", "members")
    pairs = lookup_join(
        lookup_join(pairs, members, ["block"]),
        members.toDF("other", "others"),
        ["other"],
    )
    cross_block_tiles = pairs.select(F.concat("members", "others"), F.size("members"))
    non_clique_blocks = blocks.where(F.isnull("clique") & (F.size("members") > 1))
    return non_clique_blocks.select("members", F.lit(0).alias("n_left")).union(
        cross_block_tiles
    )


def _searched(tiles: DataFrame, forest: LshForest) -> DataFrame:
    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = zip(batch["members"], batch["n_left"].to_pylist())
            yield pa.concat_batches(
                [_compute_links(tile.values, n_left, forest) for tile, n_left in tiles]
            )

    return tiles.mapInArrow(search_tiles, "node binary, root binary, n_links bigint")


def _compute_links(
    members: pa.StructArray, n_left: int, forest: LshForest
) -> pa.RecordBatch:
    """Return each linked node's count of linked rows and the smallest node in its component."""
    order = pc.sort_indices(members.field("node")).to_numpy()
    nodes, n_rows, labels, texts, _ = members.take(order).flatten()
    sides = order >= n_left if n_left else order
    labels = labels.flatten().to_numpy().reshape(len(nodes), -1)
    adjacency = forest.links(Texts.of(texts), labels, np.less.outer(sides, sides))
    adjacency |= adjacency.T

    roots, min_roots = None, np.arange(len(nodes))
    while not np.array_equal(roots, min_roots):
        roots = min_roots[min_roots]
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
    link_counts = adjacency @ n_rows.to_numpy()
    return pa.record_batch([nodes, nodes.take(roots), link_counts], _LINKS).filter(
        link_counts > 0
    )
