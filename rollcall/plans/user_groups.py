"""Batch jobs for the full pipeline: resolve each group's list of ids into user records.

Two membership rules are supported:

**exclusive**
    A user belongs to at most one group. The latest list containing the user determines the group,
    and a removal from any list deletes the mapping. A user added to a new group before being
    removed from the old one therefore ends up in neither; :mod:`rollcall.audits.races` detects
    these cases.

**composite**
    Memberships are keyed by group and user. A user may belong to several groups, and the result
    does not depend on record order across groups.

The ``run`` functions take the paths of the two input topics and write ``user-groups`` and
``quarantine`` under ``output_dir``.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.payloads import encode
from rollcall.functions.times import SECOND, interval_start
from rollcall.operators.flat_map import ENTRIES, child_outcomes, retracting_flat_map
from rollcall.operators.group_versions import group_versions
from rollcall.operators.grouping import (
    collect_members,
    map_members,
    member_count,
    regroup,
    rekey,
)
from rollcall.operators.joins import table_join, table_join_changes
from rollcall.operators.tables import to_table, with_previous
from rollcall.operators.thinning import drop_unchanged
from rollcall.plans.joined_users import join_listed_user_changes, join_listed_users
from rollcall.session import scratch_dir
from rollcall.sinks.batches import SnapshotFolder
from rollcall.sinks.quarantine import skip_revalidation, quarantine_rejected
from rollcall.sinks.topics import as_version_records
from rollcall.sources.catalog import Catalog
from rollcall.sources.topics import Topic
from rollcall.users import (
    GROUPS_TOPIC,
    ID_LIST_FORMAT,
    LISTS_TOPIC,
    USER_FORMAT,
    USERS_TOPIC,
    as_mapping,
    group_of,
    in_group,
)

Rule = Callable[[Topic, Topic], DataFrame]
"""A membership rule that computes groups from the lists topic and the users topic."""


def get_current_mapping(lists: Topic) -> DataFrame:
    """Return the user-to-group table. Requires the lists' history, not just their latest state."""
    return to_table(
        as_mapping(child_outcomes(lists.changes(), ENTRIES, lists.key_slices()))
    )


def get_exclusive_members(lists: Topic, users: Topic) -> DataFrame:
    """Return the non-deleted users that are mapped to a group, keyed by that group."""
    return rekey(
        table_join(users.table(), get_current_mapping(lists), in_group), group_of
    )


def exclusive_groups(lists: Topic, users: Topic) -> DataFrame:
    """Return the groups table, with the most recently updated or mapped member last."""
    return collect_members(get_exclusive_members(lists, users))


def composite_groups(lists: Topic, users: Topic) -> DataFrame:
    """Return the groups table, with members sorted by user key in ascending order."""
    members = rekey(join_listed_users(users, lists), group_of)
    return collect_members(members, order=["member.child"])


def exclusive_changes(
    lists: Topic, users: Topic, interval: timedelta | None = None
) -> DataFrame:
    """Return the changelog of :func:`exclusive_groups`, with each member encoded as JSON.

    A group is emitted after every mapping upsert, mapping delete and user record that affects it.
    If ``interval`` is set, it is emitted once per tumbling window over those records' ``ts``.
    """
    slices = users.slices(lists)
    user_changes, list_changes, window_columns = users.changes(), lists.changes(), []
    if interval is not None:
        window_columns = ["window_start"]
        user_changes, list_changes = (
            changes.withColumn("window_start", interval_start(F.col("ts"), interval))
            for changes in (user_changes, list_changes)
        )
    list_changes, list_slices = slices.for_sampled_key().narrowed(list_changes)
    mapping = as_mapping(retracting_flat_map(list_changes, ENTRIES, list_slices))
    join_inputs = slices.stored(user_changes), slices.stored(mapping.drop("parent"))
    joined = table_join_changes(
        *join_inputs, in_group, slices.for_hot_keys(*join_inputs)
    )
    deltas = map_members(regroup(joined, group_of), encode)
    return group_versions(deltas, slices, once_per=window_columns, store=True)


def composite_changes(lists: Topic, users: Topic) -> DataFrame:
    """Return the changelog of :func:`composite_groups`, with each member encoded as JSON.

    A group is emitted once per input record, and only if its content changes.
    """
    slices = users.slices(lists)
    # The join overwrites the group field, so an update to only that field is a no-op.
    profiles = users.changes().withColumn("value", F.col("value").dropFields("group"))
    profiles = drop_unchanged(*slices.for_sampled_key().narrowed(profiles))
    joined = join_listed_user_changes(profiles, lists.changes(), slices, repeat=False)
    # A (group, user) pair can only be a hot key if the group or the user is one.
    deltas = regroup(
        with_previous(*slices.for_sampled_key().narrowed(joined)), group_of
    )
    return group_versions(
        map_members(deltas, encode),
        slices,
        member_order=["member.child"],
        once_per=["seq", "from_left"],
        skip_unchanged=True,
        store=True,
    )


def write_groups_table(groups: DataFrame, output_dir: str) -> DataFrame:
    """Replace the table of group keys and JSON values, and return it."""
    output_df = groups.select(
        F.col("key").alias("msg_key"),
        encode(F.col("value")).alias("msg_value"),
        member_count(),
    )
    return SnapshotFolder(groups.sparkSession, f"{output_dir}/{GROUPS_TOPIC}").replace(
        output_df
    )


def run_table(
    spark: SparkSession,
    lists_path: str,
    users_path: str,
    output_dir: str,
    rule: Rule = exclusive_groups,
    *,
    strict: bool = False,
) -> DataFrame:
    """Replay both topics into the groups table. If ``strict``, fail on a malformed payload."""
    lists, users = _read_validated_inputs(
        spark, lists_path, users_path, output_dir, strict
    )
    return write_groups_table(rule(lists, users), output_dir)


def run_changes(
    spark: SparkSession,
    lists_path: str,
    users_path: str,
    output_dir: str,
    rule: Rule = exclusive_changes,
    *,
    strict: bool = False,
) -> DataFrame:
    """Replay both topics into the group changelog topic, replacing any previous output.

    Reading the files in name order yields each group's records in order.
    """
    lists, users = _read_validated_inputs(
        spark, lists_path, users_path, output_dir, strict
    )
    records = as_version_records(rule(lists, users))
    return SnapshotFolder(spark, f"{output_dir}/{GROUPS_TOPIC}").replace(records)


def user_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the current groups and their users under the exclusive rule."""
    return to_group_report(
        run_table(spark, *resolve_paths(spark, data_dir, output_dir), exclusive_groups)
    )


def user_groups_composite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the current groups and their users under the composite rule."""
    return to_group_report(
        run_table(spark, *resolve_paths(spark, data_dir, output_dir), composite_groups)
    )


def user_groups_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report every intermediate member list and group tombstone under the exclusive rule."""
    records = run_changes(
        spark, *resolve_paths(spark, data_dir, output_dir), exclusive_changes
    )
    return to_change_report(records, F.col("seq").alias("version"))


def user_groups_conflated(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: timedelta = SECOND,
) -> DataFrame:
    """Report at most one change per group and commit interval under the exclusive rule."""
    rule = partial(exclusive_changes, interval=interval)
    records = run_changes(spark, *resolve_paths(spark, data_dir, output_dir), rule)
    return to_change_report(records, F.col("window_start"))


def user_groups_composite_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report every group change under the composite rule, excluding no-op updates."""
    records = run_changes(
        spark, *resolve_paths(spark, data_dir, output_dir), composite_changes
    )
    return to_change_report(records, F.col("seq").alias("version"))


def resolve_paths(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[str, str, str]:
    """Return the lists path, the users path and the output directory (scratch by default)."""
    catalog = Catalog(spark, data_dir)
    output_dir = output_dir or scratch_dir(spark, GROUPS_TOPIC)
    return catalog.path("user_lists"), catalog.path("user_records"), output_dir


def to_group_report(records: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the report columns from published group records."""
    return records.select(
        F.col("msg_key").alias("group_id"),
        *extra_columns,
        "n_members",
        F.col("msg_value").alias("members_json"),
    )


def to_change_report(records: DataFrame, version_column: Column) -> DataFrame:
    """Format published group versions as a report, each with its input record's ``seq``."""
    return to_group_report(records, version_column, F.col("input_seq").alias("seq"))


def _read_validated_inputs(
    spark: SparkSession, lists_path: str, users_path: str, output_dir: str, strict: bool
) -> tuple[Topic, Topic]:
    lists = Topic.read(spark, lists_path, ID_LIST_FORMAT)
    users = Topic.read(spark, users_path, USER_FORMAT)
    quarantine = SnapshotFolder(spark, f"{output_dir}/quarantine")
    rejected = quarantine_rejected(
        {LISTS_TOPIC: lists, USERS_TOPIC: users}, quarantine, strict=strict
    )
    return skip_revalidation([lists, users], rejected)
