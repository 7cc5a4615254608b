"""The whole application, run continuously or in scheduled steps.

A *step* takes a batch's new lists and users and returns the net changes of the groups. The rules
for membership are those of :mod:`rollcall.plans.user_groups`. Every step needs each key's records
in order, but not one order across keys: however topics and partitions interleave, the published
groups converge to the same table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollcall.functions.payloads import encode
from rollcall.operators.flat_map import ENTRIES, child_outcomes, retracting_flat_map
from rollcall.operators.grouping import map_members, member_count, regroup
from rollcall.operators.joins import table_join_changes
from rollcall.operators.ordering import POSITION
from rollcall.operators.tables import latest, with_monotonic_timestamp
from rollcall.sinks.batches import BatchFolder
from rollcall.sinks.topics import as_version_records
from rollcall.sources.topics import Topic
from rollcall.streaming import stages
from rollcall.streaming.application import Application
from rollcall.streaming.operators import (
    Forward,
    get_changes_topic,
    serialize_net_changes,
    start_publishing,
)
from rollcall.streaming.state import Batch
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

Step = Callable[[Batch, Topic, Topic], DataFrame]

_BY_USER_KEY = ("member",)
_PRODUCER_ORDER = ("ts", "parent", *POSITION)


def exclusive_step(batch: Batch, lists: Topic, users: Topic) -> DataFrame:
    """A user is in one group at most, and ``seq`` orders the records of both topics."""
    (history,) = stages.with_history(batch, lists=lists.changes())
    outcomes = child_outcomes(history.drop("is_new"), ENTRIES, lists.key_slices())
    return _build_groups_from_outcomes(batch, users, outcomes, POSITION, POSITION)


def unordered_step(batch: Batch, lists: Topic, users: Topic) -> DataFrame:
    """A user is in one group at most, but ``seq`` is only an offset within a partition.

    Lists of different groups take effect in the order of producer time, then of group id. Each
    group's clock is kept from running backwards, so its own order stands. That order follows from
    the records alone, so a partition that lags or a replay cannot change the result. With no
    shared arrival order to list members in, they stand ascending by user key.
    """
    changes = lists.changes()
    slices = lists.key_slices()
    state = batch.state("lists", changes, order=POSITION)
    earlier = state.before(changes)
    history = stages.drop_stale_changes(batch, "lists", changes, [earlier]).unionByName(
        earlier
    )
    last_list = (
        F.max_by(column, "seq").alias(column) for column in ("value", *POSITION)
    )
    state.save(history.groupBy("key").agg(*last_list, F.max("ts").alias("ts")))
    outcomes = child_outcomes(
        with_monotonic_timestamp(history, slices), ENTRIES, slices
    )
    return _build_groups_from_outcomes(
        batch, users, outcomes, _PRODUCER_ORDER, _BY_USER_KEY
    )


def composite_step(batch: Batch, lists: Topic, users: Topic) -> DataFrame:
    """A user is in every group whose current list names them."""
    deltas = stages.join_children(
        batch, "join", users.latest(), lists.latest(), ENTRIES, in_group
    )
    return stages.collect_members(batch, "members", deltas, _BY_USER_KEY)


def start(
    spark: SparkSession,
    lists_path: str,
    users_path: str,
    output_dir: str,
    app: Application,
    step: Step = exclusive_step,
    **source_options: object,
) -> StreamingQuery:
    """Follow both topic folders from their earliest record; see :func:`start_on`."""
    lists = Topic.read(
        spark, lists_path, ID_LIST_FORMAT, streaming=True, **source_options
    )
    users = Topic.read(spark, users_path, USER_FORMAT, streaming=True, **source_options)
    return start_user_groups(lists, users, output_dir, app, step)


def start_user_groups(
    lists: Topic,
    users: Topic,
    output_dir: str,
    app: Application,
    step: Step = exclusive_step,
    forward: Forward | None = None,
) -> StreamingQuery:
    """Append each changed group, once per commit interval, to ``user-groups`` in ``output_dir``.

    A group that loses its last member gets a tombstone. Skipped records go to ``quarantine``.
    A new application that takes over the topic first deletes the groups that it does not have.
    """
    spark = lists.records.sparkSession

    def records_of(batch: Batch, new_lists: Topic, new_users: Topic) -> DataFrame:
        groups = step(batch, new_lists, new_users)
        if batch.number == 0 and batch.output_id > 0:
            inherited = Topic(
                get_changes_topic(spark, output_dir, GROUPS_TOPIC).read()
            ).table()
            gone = inherited.select("key", "ts").join(groups, "key", "left_anti")
            groups = groups.unionByName(gone, allowMissingColumns=True)
        return serialize_net_changes(groups, batch, member_count())

    app.home(spark).pin("rule", step.__name__)
    topics = {LISTS_TOPIC: lists, USERS_TOPIC: users}
    return start_publishing(app, topics, records_of, output_dir, GROUPS_TOPIC, forward)


def start_uncollapsed(
    lists: Topic, users: Topic, output_dir: str, app: Application
) -> StreamingQuery:
    """Publish every intermediate member list by the exclusive rule, as for debugging a race.

    A record's ``seq`` is its group's version. Intermediate lists do depend on the order across
    keys, so here each delivery must continue both topics in ``seq`` order; a record that does not
    goes to the quarantine. Versions count from 1, so a new application needs a topic of its own.
    """

    def records_of(batch: Batch, *new: Topic) -> DataFrame:
        if batch.number == 0 and batch.output_id > 0:
            raise ValueError(f"{output_dir} holds the versions of another application")
        new_users, new_lists = _drop_late_records(batch, new)
        slices = new_users.slices(new_lists)
        (history,) = stages.with_history(batch, lists=new_lists.changes())
        list_slices = slices.for_sampled_key().for_hot_keys(history)
        entries = retracting_flat_map(history, ENTRIES, list_slices).where("is_new")
        mapping = batch.keep(
            "mapping-changes", as_mapping(entries).drop("parent", "is_new")
        )
        sides = stages.with_history(batch, users=new_users.changes(), mapping=mapping)
        joined = table_join_changes(
            *sides, in_group, slices.for_hot_keys(*sides)
        ).where("is_new")
        deltas = map_members(regroup(joined, group_of), encode)
        return as_version_records(
            stages.build_group_versions(batch, "groups", deltas, slices)
        )

    app.home(lists.records.sparkSession).pin("rule", "uncollapsed")
    topics = {USERS_TOPIC: users, LISTS_TOPIC: lists}
    return start_publishing(app, topics, records_of, output_dir, GROUPS_TOPIC)


def _drop_late_records(batch: Batch, topics: Sequence[Topic]) -> list[Topic]:
    """The records beyond all those of earlier batches, in the order that the topics share."""
    positions = [
        F.struct("seq", F.lit(n).alias("topic_no")) for n in range(len(topics))
    ]
    pairs = list(zip(topics, positions))
    own = reduce(
        DataFrame.union, (t.accepted().select(at.alias("at")) for t, at in pairs)
    )
    folder = BatchFolder(own.sparkSession, f"{batch.workspace.path}/reached")
    earlier = folder.read_batch(batch.number - 1, own.schema)
    batch.keep("reached", own.union(earlier).agg(F.max("at").alias("at")))
    (reached,) = earlier.first() or [None]
    if reached is None:
        return list(topics)
    limit = F.struct(*map(F.lit, reached)).cast(earlier.schema["at"].dataType)
    batch.overtaken.extend(
        t.records.where(at <= limit).select("msg_key", "seq") for t, at in pairs
    )
    return [topic.where(at > limit) for topic, at in pairs]


def _build_groups_from_outcomes(
    batch: Batch,
    users: Topic,
    outcomes: DataFrame,
    list_order: Sequence[str],
    member_order: Sequence[str],
) -> DataFrame:
    mapping = latest(as_mapping(outcomes), order=list_order)
    joined = stages.join_tables(
        batch, "join", users.latest(), mapping, in_group, list_order
    )
    return stages.collect_members(
        batch, "members", regroup(joined, group_of), member_order
    )
