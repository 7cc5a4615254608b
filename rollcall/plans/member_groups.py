"""Jobs that aggregate users by their own ``group`` field or by their group assignment."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.payloads import byte_size, encode, json_array
from rollcall.operators import folding, grouping
from rollcall.operators.folding import Fold, MergeSpec
from rollcall.operators.group_versions import group_versions
from rollcall.operators.grouping import member_count
from rollcall.operators.slices import Slices
from rollcall.operators.tables import drop_tombstones, with_previous
from rollcall.plans.joined_users import join_assigned_users
from rollcall.session import scratch_dir
from rollcall.sinks.topics import TopicFolder, as_topic_records
from rollcall.sources.catalog import Catalog
from rollcall.sources.topics import Topic
from rollcall.users import group_of

PAGE_SIZE = 50
MAX_RECORD_BYTES = 1024


def count_and_sum_fold(sum_field: str, measure: Callable[[Column], Column]) -> Fold:
    """Build a fold that counts members in ``n_members`` and sums ``measure`` in ``sum_field``."""

    def build_state(n_members: Column, total: Column) -> Column:
        return F.struct(n_members.alias("n_members"), total.alias(sum_field))

    def add(acc: Column, member: Column) -> Column:
        return build_state(acc["n_members"] + 1, acc[sum_field] + measure(member))

    def subtract(acc: Column, member: Column) -> Column:
        return build_state(acc["n_members"] - 1, acc[sum_field] - measure(member))

    zero = F.lit(0).cast("bigint")
    return Fold(build_state(zero, zero), add, subtract, MergeSpec.SUM)


def names_and_peak_fold() -> Fold:
    """Build a fold that tracks ``names`` in arrival order, ``n_members`` and ``peak_members``.

    Retracting a user removes the first matching name. Retracting the last member sets the
    aggregate to null.
    """

    def build_state(names: Column, peak: Column) -> Column:
        size = F.size(names).cast("bigint")
        peak = F.greatest(peak, size).alias("peak_members")
        return F.struct(names.alias("names"), size.alias("n_members"), peak)

    def add(acc: Column, user: Column) -> Column:
        return build_state(
            F.array_append(acc["names"], user["name"]), acc["peak_members"]
        )

    def subtract(acc: Column, user: Column) -> Column:
        def remove_name_at(state: Column, position: Column) -> Column:
            names, size = state["names"], state["n_members"]
            remaining = F.concat(
                F.slice(names, 1, position - 1), F.slice(names, position + 1, size)
            )
            return F.when(size > 1, build_state(remaining, state["peak_members"]))

        name_matches = F.transform(
            acc["names"], lambda name: name.eqNullSafe(user["name"])
        )
        return F.aggregate(
            F.array(F.array_position(name_matches, True)), acc, remove_name_at
        )

    return Fold(build_state(F.array().cast("array<string>"), F.lit(0)), add, subtract)


def rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey member records by group, preserving values and dropping records without a group."""
    members = Catalog(spark, data_dir).topic("member_records")
    return grouping.rekey(members.changes("msg_value"), group_of).select(
        "seq",
        "ts",
        F.col("key").alias("new_key"),
        F.col("member").alias("old_key"),
        "msg_value",
    )


def regroup_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each member change as a retraction from the old group and an addition to the new one."""
    deltas, _ = _read_member_deltas(spark, data_dir)
    return deltas.select(
        "seq",
        F.col("leg").alias("sub"),
        _group_id(),
        F.col("member").alias("member_key"),
        encode(F.col("old")).alias("old_json"),
        encode(F.col("value")).alias("new_json"),
    )


def collect_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each group's current members, ordered by their last update."""
    members = Catalog(spark, data_dir).topic("member_records").table()
    groups = grouping.collect_members(grouping.rekey(members, group_of))
    return groups.select(
        _group_id(), member_count(), encode(F.col("value")).alias("members_json")
    )


def collect_group_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a group's full member list after each record that affects it, or null if empty."""
    deltas, slices = _read_member_deltas(spark, data_dir)
    deltas = grouping.with_group_timestamp(grouping.map_members(deltas, encode), slices)
    return group_versions(deltas, slices, store=True).select(
        "seq",
        _group_id(),
        member_count(),
        json_array(F.col("value")).alias("members_json"),
        "ts",
    )


def delete_empty_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that empty a group, with the ``seq`` at which it next gains a member."""
    deltas, slices = _read_member_deltas(spark, data_dir)
    membership_deltas = grouping.map_members(deltas, lambda user: F.lit(True))
    return grouping.find_emptied_groups(membership_deltas, slices).select(
        "seq", "ts", _group_id(), F.col("member").alias("member_key"), "revived_seq"
    )


def fold_changes(
    spark: SparkSession, data_dir: str, fold: Fold | None = None
) -> DataFrame:
    """Return each group's running aggregate; by default, member count and total name length."""
    fold = fold or count_and_sum_fold(
        "name_chars", lambda user: F.zeroifnull(F.length(user["name"]))
    )
    deltas, slices = _read_member_deltas(spark, data_dir)
    aggregates = folding.fold_changes(deltas, fold, slices)
    return aggregates.select("seq", _group_id(), folding.aggregate_columns(aggregates))


def fold_in_order(
    spark: SparkSession, data_dir: str, fold: Fold | None = None
) -> DataFrame:
    """Return each group's final aggregate; by default, member names and peak size."""
    fold = fold or names_and_peak_fold()
    deltas, slices = _read_member_deltas(spark, data_dir)
    aggregates = drop_tombstones(
        folding.fold_deltas(
            folding.empty_aggregates(deltas, fold), deltas, fold, slices
        )
    )
    return aggregates.select(_group_id(), folding.aggregate_columns(aggregates))


def publish_pages(members: DataFrame, topic: TopicFolder, page_size: int) -> DataFrame:
    """Append paginated members to ``topic``, keyed by group and page, and return those records.

    Previously published pages that no longer exist get a tombstone.
    """
    pages = grouping.collect_pages(members, page_size).select(
        encode(F.struct(_group_id(), "page_no")).alias("key"),
        encode(F.col("value")).alias("value"),
        _group_id(),
        "page_no",
        member_count(),
        F.element_at("members", 1).alias("first_user"),
        F.element_at("members", -1).alias("last_user"),
    )
    batch_id = topic.next_batch_id()
    changes = pages.join(Topic(topic.read()).table().select("key"), "key", "full")
    changes = changes.withColumn("ts", F.current_timestamp())
    metadata_columns = [name for name in pages.columns if name not in ("key", "value")]
    records = as_topic_records(
        changes, F.col("value"), *metadata_columns, seq=F.lit(batch_id)
    )
    return topic.append(records, batch_id)


def assigned_groups_paged(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Publish the assigned groups in pages to avoid oversized records for large groups."""
    topic = TopicFolder(spark, output_dir or scratch_dir(spark, "group-pages"))
    published = publish_pages(_read_assigned_members(spark, data_dir), topic, page_size)
    return published.where(F.col("msg_value").isNotNull()).select(
        "group_id",
        "page_no",
        "n_members",
        "first_user",
        "last_user",
        F.col("msg_value").alias("members_json"),
    )


def oversized_records(
    spark: SparkSession, data_dir: str, max_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Find assigned groups whose record would exceed ``max_bytes``, without materializing it."""
    member_bytes = byte_size(encode(F.col("value"))).alias("member_bytes")
    delimiter_bytes = F.count("*") + 1
    record_bytes = byte_size("group_id") + F.sum("member_bytes") + delimiter_bytes
    return (
        _read_assigned_members(spark, data_dir)
        .select(_group_id(), member_bytes)
        .groupBy("group_id")
        .agg(
            F.count("*").alias("n_members"),
            record_bytes.alias("record_bytes"),
            F.max("member_bytes").alias("largest_member_bytes"),
        )
        .where(F.col("record_bytes") > max_bytes)
    )


def _read_member_deltas(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Slices]:
    members = Catalog(spark, data_dir).topic("member_records")
    slices = members.slices()
    changes = with_previous(members.changes(), slices.for_sampled_key())
    return grouping.regroup(changes, group_of), slices


def _read_assigned_members(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = Catalog(spark, data_dir)
    users = join_assigned_users(
        catalog.topic("user_records"), catalog.topic("group_assignments")
    )
    return grouping.rekey(users, group_of)


def _group_id() -> Column:
    return F.col("key").alias("group_id")
