"""Run each streaming job on a data directory until all available input is processed.

``output_dir`` also holds the job's ``state``, so calling a function again with the same directory
resumes the job. Additional keyword arguments, such as ``max_batch_records``, are passed to
:class:`~rollcall.streaming.application.Application`. To run a job continuously, start it from
:mod:`rollcall.streaming`.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.payloads import encode, json_array
from rollcall.operators.flat_map import ENTRIES
from rollcall.operators.folding import Fold, aggregate_columns
from rollcall.operators.grouping import member_count
from rollcall.operators.tables import latest
from rollcall.plans.joined_users import source_table
from rollcall.plans.member_groups import count_and_sum_fold
from rollcall.plans.user_groups import to_change_report, to_group_report, resolve_paths
from rollcall.session import scratch_dir
from rollcall.sinks.topics import TopicSet
from rollcall.sources.broker import RECORD_ID_COLUMNS, LOG_SCHEMA
from rollcall.sources.catalog import Catalog
from rollcall.sources.topics import RECORD_SCHEMA
from rollcall.streaming import backlog, broker, operators, user_groups
from rollcall.streaming.application import Application
from rollcall.streaming.catch_up import GroupStore
from rollcall.users import GROUPS_TOPIC, group_of, in_group


def user_groups_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Return the groups published by the streaming job, with at most one group per user."""
    return _run_groups_stream(
        spark, data_dir, output_dir, user_groups.exclusive_step, settings
    )


def user_groups_unordered_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Return exclusive groups resolved by producer time, for input with no global arrival order."""
    return _run_groups_stream(
        spark, data_dir, output_dir, user_groups.unordered_step, settings
    )


def user_groups_composite_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Return the groups published by the race-free job, allowing multiple groups per user."""
    return _run_groups_stream(
        spark, data_dir, output_dir, user_groups.composite_step, settings
    )


def user_groups_changes_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Return every member list the streaming job publishes when updates are not conflated."""
    catalog = Catalog(spark, data_dir)
    app, output_dir = _build_catch_up_app(spark, output_dir, settings)
    lists = catalog.topic("user_lists", streaming=True)
    users = catalog.topic("user_records", streaming=True)
    user_groups.start_uncollapsed(lists, users, output_dir, app).awaitTermination()
    records = _read_published_records(
        spark, output_dir, "n_members bigint, input_seq bigint", name=GROUPS_TOPIC
    )
    return to_change_report(records, F.col("seq").alias("version"))


def user_groups_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the input in two halves by ``seq`` and return the groups changed by the second."""
    catalog = Catalog(spark, data_dir)
    lists = catalog.topic("user_lists")
    users = catalog.topic("user_records")
    min_seq, max_seq = (
        lists.records.union(users.records).agg(F.min("seq"), F.max("seq")).first()
    )
    store = GroupStore(spark, output_dir or scratch_dir(spark, GROUPS_TOPIC))
    store.catch_up(
        lists, users, up_to=None if min_seq is None else (min_seq + max_seq) // 2
    )
    return store.catch_up(lists, users).select(
        F.col("key").alias("group_id"),
        "op",
        F.zeroifnull(F.json_array_length("value")).cast("bigint").alias("n_members"),
        F.col("value").alias("members_json"),
    )


def materialize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Materialize the roster topic and return the table of current rosters."""
    catalog = Catalog(spark, data_dir)
    app, output_dir = _build_catch_up_app(spark, output_dir, settings)
    rosters = catalog.topic("group_rosters", streaming=True)
    operators.start_materialize(app, rosters, output_dir).awaitTermination()
    table = operators.get_materialized_table(spark, output_dir).read(
        rosters.changes().schema
    )
    return table.select(
        F.col("key").alias("group_id"),
        "seq",
        "ts",
        member_count(),
        encode(F.col("value")).alias("members_json"),
    )


def stream_lists_to_membership(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Return the published changelog of the user-to-group mapping; a null group is a delete."""
    app, output_dir = _build_catch_up_app(spark, output_dir, settings)
    lists = Catalog(spark, data_dir).topic("user_lists", streaming=True)
    operators.start_flat_map(
        app, lists, ENTRIES, F.col("parent"), output_dir
    ).awaitTermination()
    records = _read_published_records(spark, output_dir, "sub int")
    return records.select(
        "seq",
        "sub",
        "ts",
        F.col("msg_key").alias("user_id"),
        F.col("msg_value").alias("group_id"),
    )


def stream_table_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Join users with their group assignments and return the published changelog."""
    catalog = Catalog(spark, data_dir)
    app, output_dir = _build_catch_up_app(spark, output_dir, settings)
    users = catalog.topic("user_records", streaming=True)
    assignments = catalog.topic("group_assignments", streaming=True)
    operators.start_table_join(
        app, users, assignments, in_group, output_dir
    ).awaitTermination()
    return _read_published_records(spark, output_dir, "from_left boolean").select(
        source_table("group_assignments"),
        "seq",
        F.col("msg_key").alias("user_id"),
        F.col("msg_value").alias("user_json"),
    )


def stream_foreign_key_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Join list entries with users and return the final table, keyed by group and user."""
    catalog = Catalog(spark, data_dir)
    app, output_dir = _build_catch_up_app(spark, output_dir, settings)
    users = catalog.topic("user_records", streaming=True)
    lists = catalog.topic("user_lists", streaming=True)
    query = operators.start_foreign_key_join(
        app, users, lists, ENTRIES, in_group, output_dir
    )
    query.awaitTermination()
    table = _get_latest_live_records(
        _read_published_records(spark, output_dir, "parent string", "child string")
    )
    return table.select("parent", "child", "msg_value").toDF(
        "group_id", "user_id", "user_json"
    )


def stream_collect_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Return the latest published record for each group that ever had a member."""
    app, output_dir = _build_catch_up_app(spark, output_dir, settings)
    members = Catalog(spark, data_dir).topic("member_records", streaming=True)
    operators.start_collect_groups(
        app, members, group_of, output_dir
    ).awaitTermination()
    records = _read_published_records(
        spark, output_dir, "n_members bigint", "last_seq bigint"
    )
    return to_group_report(latest(records, ["msg_key"], ["seq"]), F.col("last_seq"))


def stream_fold_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fold: Fold | None = None,
    **settings,
) -> DataFrame:
    """Return each assigned group's aggregate (by default, member count and total key length)."""
    fold = fold or count_and_sum_fold(
        "key_chars", lambda member: F.length(member["key"])
    )
    app, output_dir = _build_catch_up_app(spark, output_dir, settings)
    assignments = Catalog(spark, data_dir).topic("group_assignments", streaming=True)
    query = operators.start_fold(
        app, assignments, lambda member: member["value"], fold, output_dir
    )
    query.awaitTermination()
    table = _get_latest_live_records(_read_published_records(spark, output_dir))
    array_type = table.select(F.array(fold.initial)).schema[0].dataType
    aggregate = F.from_json(json_array(F.array("msg_value")), array_type)[0]
    groups = table.select(F.col("msg_key").alias("group_id"), aggregate.alias("value"))
    return groups.select("group_id", aggregate_columns(groups))


def stream_conflate_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Return the latest published roster record per group and one-second commit interval."""
    app, output_dir = _build_catch_up_app(spark, output_dir, settings)
    rosters = Catalog(spark, data_dir).topic("group_rosters", streaming=True)
    operators.start_conflate(app, rosters, output_dir).awaitTermination()
    records = _read_published_records(spark, output_dir, "window_start timestamp")
    key_columns = ["msg_key", "window_start"]
    return latest(records, key_columns, ["seq"]).select(
        *key_columns, "seq", "msg_value"
    )


def stream_drop_unchanged(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Drop no-op updates and return the assignments that change a user's group."""
    app, output_dir = _build_catch_up_app(spark, output_dir, settings)
    assignments = Catalog(spark, data_dir).topic("group_assignments", streaming=True)
    operators.start_drop_unchanged(app, assignments, output_dir).awaitTermination()
    return _read_published_records(spark, output_dir).drop("partition_no")


def stream_drop_redelivered(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Deduplicate broker records, keeping the first delivery of each upstream output."""
    app, output_dir = _build_catch_up_app(spark, output_dir, settings)
    broker_log = Catalog(spark, data_dir).broker_log(streaming=True)
    topics_dir = f"{output_dir}/topics"
    broker.start_drop_redelivered(app, broker_log, topics_dir).awaitTermination()
    return (
        TopicSet(spark, topics_dir)
        .read(LOG_SCHEMA)
        .select(*RECORD_ID_COLUMNS, "appended_at", "msg_value")
    )


def stream_count_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Return the stored running totals of records, tombstones and bytes per topic."""
    app, output_dir = _build_catch_up_app(spark, output_dir, settings)
    broker_log = Catalog(spark, data_dir).broker_log(streaming=True)
    broker.start_count_records(app, broker_log, output_dir).awaitTermination()
    return broker.read_record_counts(spark, output_dir)


def stream_send_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Return the stored traffic counts per topic in one-hour windows sliding every 15 minutes."""
    app, output_dir = _build_catch_up_app(spark, output_dir, settings)
    broker_log = Catalog(spark, data_dir).broker_log(streaming=True)
    broker.start_send_rate(app, broker_log, output_dir).awaitTermination()
    return broker.read_send_rates(spark, output_dir)


def replay_backlog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Replay and return each consumer's unread records, in four batches by default."""
    catalog = Catalog(spark, data_dir)
    commits = catalog.consumer_commits()
    if "max_batch_records" not in settings:
        n_unread = backlog.get_unread_records(catalog.broker_log(), commits).count()
        settings["max_batch_records"] = math.ceil(n_unread / 4)
    app, output_dir = _build_catch_up_app(spark, output_dir, settings)
    broker_log = catalog.broker_log(streaming=True)
    backlog.start_replay(app, broker_log, commits, output_dir).awaitTermination()
    return backlog.read_deliveries(spark, output_dir)


def _build_catch_up_app(
    spark: SparkSession, output_dir: str | None, settings: dict
) -> tuple[Application, str]:
    output_dir = output_dir or scratch_dir(spark, "stream")
    return (
        Application(f"{output_dir}/state", until_caught_up=True, **settings),
        output_dir,
    )


def _read_published_records(
    spark: SparkSession, output_dir: str, *extra_fields: str, name: str = "changes"
) -> DataFrame:
    topic = operators.get_changes_topic(spark, output_dir, name)
    return topic.read(", ".join([RECORD_SCHEMA, *extra_fields]))


def _get_latest_live_records(records: DataFrame) -> DataFrame:
    return latest(records, ["msg_key"], ["seq"]).where(F.col("msg_value").isNotNull())


def _run_groups_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    step: user_groups.Step,
    settings: dict,
) -> DataFrame:
    app, output_dir = _build_catch_up_app(spark, output_dir, settings)
    user_groups.start(
        spark, *resolve_paths(spark, data_dir, output_dir), app, step
    ).awaitTermination()
    records = _read_published_records(
        spark, output_dir, "n_members bigint", name=GROUPS_TOPIC
    )
    return to_group_report(_get_latest_live_records(records))
