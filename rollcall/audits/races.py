"""Race condition audits for the exclusive rule, where removal from any list unmaps a user.

Lists are keyed by group and the mapping by user. Records for groups in different partitions have
no ordering guarantee, so out-of-order processing can drop a user who moves between groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.flat_map import (
    ENTRIES,
    association_changes,
    child_outcomes,
    distinct_children,
)
from rollcall.operators.graphs import connected_components
from rollcall.operators.lookups import lookup_join
from rollcall.operators.ordering import POSITION, Ordering, WindowFrame, nearest, total
from rollcall.operators.tables import diff_tables, latest, with_monotonic_timestamp
from rollcall.session import checkpoint
from rollcall.sources.topics import Topic
from rollcall.users import as_mapping, get_association_key_columns


def ordering_hazards(lists: Topic) -> DataFrame:
    """Find users whose membership events span multiple partitions and count partition switches."""
    events, user_ordering = _membership_events(lists)
    partition = F.col("partition_no")
    return (
        user_ordering.previous(events, previous_partition=partition)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct(partition).alias("n_partitions"),
            F.count_distinct("group_id").alias("n_groups"),
            F.count_if(partition != F.col("previous_partition")).alias("n_switches"),
        )
        .where(F.col("n_partitions") > 1)
    )


def unsafe_removals(lists: Topic) -> DataFrame:
    """Find removals that unmapped a user still listed in other groups.

    ``healed_seq`` is the sequence number of the list update that restored the mapping, if any.
    """
    events, user_ordering = _membership_events(lists)
    is_removal = F.col("op") == "remove"
    window_aggs = {
        "n_other_groups": total(F.when(is_removal, -1).when(F.col("op") == "add", 1)),
        "healed_seq": nearest(F.when(~is_removal, F.col("seq")), WindowFrame.AFTER),
    }
    return (
        user_ordering.running(events, window_aggs)
        .where(is_removal & (F.col("n_other_groups") > 0))
        .select("seq", "user_id", "group_id", *window_aggs)
    )


def race_replay(lists: Topic) -> DataFrame:
    """Find users whose final group differs between arrival order and producer timestamp order."""
    slices = lists.key_slices()
    outcomes = child_outcomes(
        with_monotonic_timestamp(lists.changes(), slices), ENTRIES, slices
    )
    return (
        as_mapping(outcomes)
        .groupBy(F.col("key").alias("user_id"))
        .agg(
            F.max_by("value", F.struct(*POSITION)).alias("arrival_group"),
            F.max_by("value", F.struct("ts", *POSITION)).alias("producer_group"),
        )
        .where(~F.col("arrival_group").eqNullSafe(F.col("producer_group")))
    )


def lost_memberships(lists: Topic, users: Topic) -> DataFrame:
    """Find live users missing from a group that lists them, and the record that caused it."""
    memberships = distinct_children(lists.table(), ENTRIES)
    memberships = memberships.select("key", F.col("parent").alias("group_id"))
    live_users = users.undecoded().table()
    latest_mapping = latest(
        as_mapping(child_outcomes(lists.changes(), ENTRIES, lists.key_slices()))
    )
    return (
        lookup_join(
            memberships, latest_mapping.join(live_users, "key", "left_semi"), ["key"]
        )
        .where(~F.col("value").eqNullSafe(F.col("group_id")))
        .select(
            "group_id",
            F.col("key").alias("user_id"),
            F.when(F.col("value").isNull(), "removed")
            .otherwise("claimed")
            .alias("cause"),
            F.col("parent").alias("other_group"),
            "seq",
        )
    )


def reconcile(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Diff two tables, labelling each mismatched key ``missing``, ``unexpected`` or ``different``."""
    differences = diff_tables(expected, actual).toDF("key", "expected", "actual")
    status = (
        F.when(F.col("actual").isNull(), "missing")
        .when(F.col("expected").isNull(), "unexpected")
        .otherwise("different")
    )
    return differences.select("key", status.alias("status"), "expected", "actual")


def find_connected_groups(lists: Topic) -> DataFrame:
    """Cluster groups that have ever shared a user, directly or transitively.

    A cluster is race-free only if all of its groups are in the same partition.
    """
    entries = distinct_children(lists.changes(), ENTRIES)
    memberships = checkpoint(entries.select("key", "parent").distinct())
    # Linking a user's groups to one hub yields the same components as linking every pair.
    hubs = memberships.groupBy("key").agg(F.min("parent").alias("a"))
    edges = lookup_join(memberships.withColumnRenamed("parent", "b"), hubs, ["key"])
    components = connected_components(edges.where(F.col("a") != F.col("b")))
    group_partitions = checkpoint(
        lists.accepted()
        .select(F.col("msg_key").alias("node"), "partition_no")
        .distinct()
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    clusters = group_partitions.groupBy("component").agg(
        F.min("node").alias("cluster_id"),
        F.count_distinct("node").alias("n_groups"),
        F.count_distinct("partition_no").alias("n_partitions"),
    )
    groups = group_partitions.select(
        F.col("node").alias("group_id"), "component"
    ).distinct()
    return lookup_join(groups, clusters, ["component"]).drop("component")


def _membership_events(lists: Topic) -> tuple[DataFrame, Ordering]:
    """Return an event for each user a list update includes or removes, and a per-user ordering."""
    slices = lists.slices()
    changes = association_changes(
        lists.changes("partition_no"), ENTRIES, slices.for_sampled_key()
    )
    events = changes.select(*get_association_key_columns(), "seq", "op", "partition_no")
    return events, Ordering(["user_id"], ["seq"], slices)
