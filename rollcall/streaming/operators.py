"""Streaming jobs that apply a single operator to input topics and write to an output directory.

Each job writes its result to ``changes`` or ``table`` under ``output_dir``, and rejected records
to ``quarantine``. Unless documented otherwise, a job expects each key's records in ``seq`` order
across deliveries. Jobs that only use the latest record per key ignore out-of-order records.
Jobs that publish every change quarantine them with the reason ``overtaken``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import AtomicType

from rollcall.functions.payloads import encode
from rollcall.functions.times import interval_start
from rollcall.operators import joins, thinning
from rollcall.operators.flat_map import Expansion, retracting_flat_map
from rollcall.operators.folding import Fold
from rollcall.operators.grouping import GroupKeySelector, member_count, regroup
from rollcall.operators.ordering import POSITION
from rollcall.operators.slices import Slices
from rollcall.operators.tables import latest, with_previous
from rollcall.sinks.batches import BatchFolder
from rollcall.sinks.keyed_table import KeyedTable
from rollcall.sinks.topics import TopicFolder, as_topic_records
from rollcall.sources.topics import Topic
from rollcall.streaming import stages
from rollcall.streaming.application import Application
from rollcall.streaming.stages import GROUP_AND_MEMBER
from rollcall.streaming.state import Batch

Forward = Callable[[DataFrame], None]
"""Callback that forwards each published batch to another system, with at-least-once delivery."""


def get_changes_topic(
    spark: SparkSession, output_dir: str, name: str = "changes"
) -> TopicFolder:
    return TopicFolder(spark, f"{output_dir}/{name}")


def get_materialized_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/table", order=POSITION)


def start_publishing(
    app: Application,
    topics: Mapping[str, Topic],
    build_records: Callable[..., DataFrame],
    output_dir: str,
    name: str = "changes",
    forward: Forward | None = None,
) -> StreamingQuery:
    """Call ``build_records`` with each batch and its input, and append the result to a topic."""
    spark = next(iter(topics.values())).records.sparkSession
    output = get_changes_topic(spark, output_dir, name)

    def publish(batch: Batch, *batch_topics: Topic) -> None:
        published = output.append(build_records(batch, *batch_topics), batch.output_id)
        if forward:
            forward(published)

    return app.start_on_topics(
        topics, publish, output, _get_quarantine_folder(spark, output_dir)
    )


def serialize_net_changes(
    changes: DataFrame, batch: Batch, *extra_columns: str | Column
) -> DataFrame:
    """Serialize a batch's net changes as JSON records, using its output id as ``seq``."""
    return as_topic_records(
        changes, encode(F.col("value")), *extra_columns, seq=F.lit(batch.output_id)
    )


def start_materialize(
    app: Application, topic: Topic, output_dir: str
) -> StreamingQuery:
    """Upsert records into a table, keeping each key's highest ``seq`` in any arrival order."""
    spark = topic.records.sparkSession
    table = get_materialized_table(spark, output_dir)

    def upsert(batch: Batch, batch_topic: Topic) -> None:
        table.merge(batch_topic.latest(), batch.output_id)

    return app.start_on_topics(
        {"input": topic}, upsert, table, _get_quarantine_folder(spark, output_dir)
    )


def start_conflate(app: Application, topic: Topic, output_dir: str) -> StreamingQuery:
    """Publish the latest record, unparsed, for each key and commit interval in a batch.

    Intervals never close, so late and out-of-order records are still processed. State holds only
    the highest ``seq`` per key and interval, and a record is published if its ``seq`` matches.
    """
    output = get_changes_topic(topic.records.sparkSession, output_dir)
    window_start = interval_start(F.col("ts"), app.commit_interval)
    changes = topic.unparsed().changes().withColumn("window_start", window_start)
    group_columns = ["key", "window_start"]
    max_seqs = changes.groupBy(group_columns).agg(F.max("seq").alias("winning_seq"))

    def get_latest_per_window(df: DataFrame, _: Batch) -> DataFrame:
        latest_record = F.max_by(F.struct("value", "seq", "ts"), "seq").alias("last")
        aggregated = df.groupBy(group_columns).agg(
            latest_record, F.max("winning_seq").alias("winning_seq")
        )
        return aggregated.where(F.col("last.seq") == F.col("winning_seq")).select(
            *group_columns, "last.*"
        )

    def publish(df: DataFrame, batch: Batch) -> None:
        output.append(
            as_topic_records(df, F.col("value"), "window_start"), batch.output_id
        )

    max_seqs_and_changes = max_seqs.unionByName(changes, allowMissingColumns=True)
    return app.start(
        max_seqs_and_changes,
        publish,
        [output],
        ["seq", *group_columns],
        prepare=get_latest_per_window,
    )


def start_drop_unchanged(
    app: Application, topic: Topic, output_dir: str
) -> StreamingQuery:
    """Publish only the records that change their key's decoded value, keeping the raw payload."""

    def build_records(batch: Batch, batch_topic: Topic) -> DataFrame:
        (history,) = stages.with_history(batch, values=batch_topic.changes("msg_value"))
        changes = thinning.drop_unchanged(history, batch_topic.key_slices()).where(
            "is_new"
        )
        return as_topic_records(changes, F.col("msg_value"))

    return start_publishing(app, {"input": topic}, build_records, output_dir)


def start_flat_map(
    app: Application,
    topic: Topic,
    expansion: Expansion,
    payload_expr: Column,
    output_dir: str,
) -> StreamingQuery:
    """Publish the full changelog of the retracting flat-map.

    ``payload_expr`` builds an upsert's payload from the child's ``value`` and its ``parent``.
    """

    def build_records(batch: Batch, batch_topic: Topic) -> DataFrame:
        (history,) = stages.with_history(batch, parents=batch_topic.changes())
        changes = retracting_flat_map(
            history, expansion, batch_topic.key_slices()
        ).where("is_new")
        return as_topic_records(
            changes, F.when(F.col("value").isNotNull(), payload_expr), "sub"
        )

    return start_publishing(app, {"input": topic}, build_records, output_dir)


def start_table_join(
    app: Application, left: Topic, right: Topic, joiner: joins.Joiner, output_dir: str
) -> StreamingQuery:
    """Publish the primary-key join's full changelog. Per-key order must hold across both topics."""

    def build_records(batch: Batch, new_left: Topic, new_right: Topic) -> DataFrame:
        histories = stages.with_history(
            batch, left=new_left.changes(), right=new_right.changes()
        )
        changes = joins.table_join_changes(
            *histories, joiner, new_left.key_slices(new_right)
        )
        return as_topic_records(
            changes.where("is_new"), encode(F.col("value")), "sub", "from_left"
        )

    return start_publishing(
        app, {"left": left, "right": right}, build_records, output_dir
    )


def start_foreign_key_join(
    app: Application,
    referenced: Topic,
    parents: Topic,
    expansion: Expansion,
    joiner: joins.Joiner,
    output_dir: str,
) -> StreamingQuery:
    """Incrementally join each parent's children to the rows they reference and publish net changes.

    The record key is the JSON array ``[parent, child]``. Both are also written as separate columns.
    """

    def build_records(
        batch: Batch, new_referenced: Topic, new_parents: Topic
    ) -> DataFrame:
        changes = stages.join_children(
            batch,
            "join",
            new_referenced.latest(),
            new_parents.latest(),
            expansion,
            joiner,
        )
        key_columns = {
            "parent": F.col("key"),
            "key": encode(F.array(*GROUP_AND_MEMBER)),
        }
        child = F.col("member").alias("child")
        return serialize_net_changes(
            changes.withColumns(key_columns), batch, "parent", child
        )

    topics = {"referenced": referenced, "parents": parents}
    return start_publishing(app, topics, build_records, output_dir)


def start_collect_groups(
    app: Application, topic: Topic, key_selector: GroupKeySelector, output_dir: str
) -> StreamingQuery:
    """Publish the member list of each group affected by a batch, or a tombstone if it is empty.

    ``last_seq`` is the highest ``seq`` of the input records that have affected the group.
    """

    def build_records(batch: Batch, batch_topic: Topic) -> DataFrame:
        deltas = latest(
            _deltas(
                batch, batch_topic.changes(), key_selector, batch_topic.key_slices()
            ),
            GROUP_AND_MEMBER,
        )
        groups = stages.collect_members(
            batch, "members", deltas, POSITION, highest=("seq", "ts")
        )
        return serialize_net_changes(
            groups, batch, member_count(), F.col("seq").alias("last_seq")
        )

    return start_publishing(app, {"input": topic}, build_records, output_dir)


def start_fold(
    app: Application,
    topic: Topic,
    key_selector: GroupKeySelector,
    fold: Fold,
    output_dir: str,
) -> StreamingQuery:
    """Publish each group's aggregate when it changes, and a tombstone when the group becomes empty.

    ``key_selector`` and ``fold`` receive each member as a struct of its ``key`` and ``value``.
    """

    def build_records(batch: Batch, batch_topic: Topic) -> DataFrame:
        member = F.when(F.col("value").isNotNull(), F.struct("key", "value"))
        # A sum only needs each member's net change; other folds may depend on intermediate changes.
        changes, slices = (
            (batch_topic.latest(), Slices())
            if fold.merge
            else (batch_topic.changes(), batch_topic.slices())
        )
        changes = changes.withColumn("value", member)
        deltas = _deltas(batch, changes, key_selector, slices.for_sampled_key())
        aggregates = stages.folded(batch, "groups", deltas, fold, slices)
        if isinstance(aggregates.schema["value"].dataType, AtomicType):
            # Spark can only serialize a scalar as JSON after a cast to variant.
            aggregates = aggregates.withColumn("value", F.col("value").cast("variant"))
        return serialize_net_changes(aggregates, batch)

    return start_publishing(app, {"input": topic}, build_records, output_dir)


def _deltas(
    batch: Batch, changes: DataFrame, key_selector: GroupKeySelector, slices: Slices
) -> DataFrame:
    (history,) = stages.with_history(batch, records=changes)
    return regroup(
        with_previous(history, slices).where("is_new").drop("is_new"), key_selector
    )


def _get_quarantine_folder(spark: SparkSession, output_dir: str) -> BatchFolder:
    return BatchFolder(spark, f"{output_dir}/quarantine")
