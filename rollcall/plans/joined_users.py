"""Jobs that join users to groups through group assignments or membership lists."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.payloads import encode
from rollcall.operators import joins
from rollcall.operators.flat_map import ENTRIES, association_changes, distinct_children
from rollcall.operators.lookups import lookup_join
from rollcall.operators.slices import Slices
from rollcall.operators.tables import tables_as_of
from rollcall.sources.catalog import Catalog
from rollcall.sources.topics import Topic
from rollcall.users import (
    as_associations,
    in_group,
    get_association_key_columns,
    user_of,
)

REPORTING_TIMESTAMPS = tuple(datetime(2025, 3, day, tzinfo=UTC) for day in (10, 17, 24))


def join_assigned_users(users: Topic, assignments: Topic) -> DataFrame:
    """Inner join current users to their assignments and set each user's assigned group."""
    return joins.table_join(users.table(), assignments.table(), in_group)


def join_listed_users(users: Topic, lists: Topic) -> DataFrame:
    """Join current list entries to current users, keyed by group and user."""
    associations = as_associations(distinct_children(lists.table(), ENTRIES))
    return joins.foreign_key_join(users.table(), associations, user_of, in_group)


def join_listed_user_changes(
    users: DataFrame, lists: DataFrame, slices: Slices, *, repeat: bool
) -> DataFrame:
    """Return the changelog of :func:`join_listed_users`.

    If ``repeat`` is true, each list update also re-emits the members it retains.
    """
    lists, list_slices = slices.for_sampled_key().narrowed(lists)
    associations = association_changes(lists, ENTRIES, list_slices, repeat)
    associations = associations.withColumn(
        "value", F.when(F.col("value"), F.col("key.parent"))
    )
    return joins.foreign_key_join_changes(
        users, associations, user_of, in_group, slices
    )


def table_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join current users to their current assignments on the record key."""
    catalog = Catalog(spark, data_dir)
    return join_assigned_users(
        catalog.topic("user_records"), catalog.topic("group_assignments")
    ).select(
        F.col("key").alias("user_id"),
        F.col("value.group").alias("group_id"),
        _user_json(),
        "ts",
    )


def table_join_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of :func:`table_join`. A delete on either side retracts the row."""
    catalog = Catalog(spark, data_dir)
    users = catalog.topic("user_records")
    assignments = catalog.topic("group_assignments")
    changes = joins.table_join_changes(
        users.changes(), assignments.changes(), in_group, users.key_slices(assignments)
    )
    return changes.select(
        source_table("group_assignments"),
        "seq",
        F.col("key").alias("user_id"),
        _user_json(),
        "ts",
    )


def enrich_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each user record with the group assignment in effect when it arrived."""
    catalog = Catalog(spark, data_dir)
    users = catalog.topic("user_records")
    assignments = catalog.topic("group_assignments")
    enriched = joins.enrich(
        users.changes(), assignments.changes(), in_group, users.key_slices(assignments)
    )
    return enriched.select(
        "seq",
        F.col("key").alias("user_id"),
        F.col("looked_up").alias("group_id"),
        _user_json(),
    )


def foreign_key_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the IDs in each current list to current users. A user may be in multiple lists."""
    catalog = Catalog(spark, data_dir)
    return join_listed_users(
        catalog.topic("user_records"), catalog.topic("user_lists")
    ).select(
        *get_association_key_columns(),
        F.col("value.id").alias("payload_id"),
        "value.name",
        F.col("referenced_seq").alias("user_seq"),
    )


def foreign_key_join_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of :func:`foreign_key_join`.

    Each user record fans out to all groups that list the user.
    """
    catalog = Catalog(spark, data_dir)
    users = catalog.topic("user_records")
    lists = catalog.topic("user_lists")
    slices = users.slices(lists)
    changes = join_listed_user_changes(
        users.changes(), lists.changes(), slices, repeat=True
    )
    return changes.select(
        source_table("user_lists"), "seq", *get_association_key_columns(), _user_json()
    )


def user_groups_as_of(
    spark: SparkSession,
    data_dir: str,
    timestamps: Sequence[datetime] = REPORTING_TIMESTAMPS,
) -> DataFrame:
    """Return point-in-time memberships and user names from the records before each timestamp."""
    catalog = Catalog(spark, data_dir)
    lists, users = (
        tables_as_of(
            catalog.topic(topic_name).changes(), F.lit(sorted(set(timestamps)))
        )
        for topic_name in ("user_lists", "user_records")
    )
    user_names = users.select("as_of", "key", "value.name")
    return lookup_join(
        distinct_children(lists, ENTRIES), user_names, ["as_of", "key"]
    ).select(
        "as_of",
        F.col("parent").alias("group_id"),
        F.col("key").alias("user_id"),
        "name",
    )


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user IDs that have no match in the foreign key join.

    Listed IDs without a current user are ``unknown`` or ``deleted``. Current users that are not
    in any list are ``unlisted``.
    """
    catalog = Catalog(spark, data_dir)
    listed_ids = distinct_children(catalog.topic("user_lists").table(), ENTRIES)
    listed_ids = listed_ids.groupBy("key").agg(F.count("*").alias("n_groups"))
    users = catalog.topic("user_records").undecoded().latest()
    is_listed = F.col("n_groups").isNotNull()
    is_live = F.col("value").isNotNull()
    has_record = F.col("seq").isNotNull()
    reason = (
        F.when(is_live, "unlisted").when(has_record, "deleted").otherwise("unknown")
    )
    return (
        listed_ids.join(users, "key", "full")
        .where(is_listed != is_live)
        .select(
            F.col("key").alias("user_id"),
            reason.alias("problem"),
            F.zeroifnull("n_groups").alias("n_groups"),
            F.col("seq").alias("user_seq"),
        )
    )


def source_table(right_table: str) -> Column:
    """Return the input that triggered a join change: ``user_records`` or ``right_table``."""
    return (
        F.when(F.col("from_left"), "user_records")
        .otherwise(right_table)
        .alias("source_table")
    )


def _user_json() -> Column:
    return encode(F.col("value")).alias("user_json")
