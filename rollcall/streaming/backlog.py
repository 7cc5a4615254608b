"""Replay of unread broker records to each consumer group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollcall.operators.lookups import lookup_join
from rollcall.operators.tables import latest
from rollcall.session import checkpoint
from rollcall.sinks.batches import BatchFolder
from rollcall.sinks.topics import TopicSet
from rollcall.sources.broker import (
    RECORD_ID_COLUMNS,
    PARTITION_COLUMNS,
    deduplicate_records,
    with_logical_key,
)
from rollcall.streaming.application import Application
from rollcall.streaming.state import Batch

_SUBSCRIPTION_KEY = ("consumer_group", "topic")
_CONSUMER_PARTITION_KEY = ("consumer_group", *PARTITION_COLUMNS)
_DELIVERY_SCHEMA = (
    "consumer_group string, topic string, partition_no int, log_offset bigint, ts timestamp, "
    "msg_key string, msg_value string"
)


def get_unread_records(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each record once for every ``consumer_group`` that has not read it yet.

    A group reads all partitions of the topics it has ``commits`` for, starting from its latest
    committed offset, or from the beginning of any partition without a commit.
    """
    records = with_logical_key(deduplicate_records(log, "ts", "key_bytes", "msg_value"))
    # Checkpoint these small tables so that Spark knows their size and broadcasts them.
    offsets = checkpoint(_get_latest_commits(commits).drop("committed_at"))
    subscriptions = checkpoint(offsets.select(*_SUBSCRIPTION_KEY).distinct())
    subscribed_records = lookup_join(
        records.drop("key_bytes"), subscriptions, ["topic"]
    )
    return _split_at_positions(offsets, subscribed_records)[1]


def start_replay(
    app: Application, log: DataFrame, commits: DataFrame, output_dir: str
) -> StreamingQuery:
    """Append the output of :func:`get_unread_records` to a directory per consumer group and topic.

    Batches are split by offset to preserve order within each partition, and consumer offsets are
    saved after every batch. A record that arrives after the job has advanced past its offset is a
    duplicate or out of order, and is written to ``quarantine``.
    """
    spark = log.sparkSession
    deliveries = _get_delivery_topics(spark, output_dir)
    offset_store = _get_positions_folder(spark, app)
    quarantine = BatchFolder(spark, f"{output_dir}/quarantine")
    # Snapshot the commits once so that a restart resumes from the same ones.
    commit_snapshot = BatchFolder(spark, (app.home(spark) / "commits").path)
    commits = commit_snapshot.append(_get_latest_commits(commits), 0)
    initial_offsets = commits.drop("committed_at")

    def get_start_offsets(batch: Batch) -> DataFrame:
        return (
            offset_store.read_batch(batch.number - 1, initial_offsets.schema)
            if batch.number
            else initial_offsets
        )

    def filter_undelivered(df: DataFrame, batch: Batch) -> DataFrame:
        late_records, pending_records = _split_at_positions(
            get_start_offsets(batch), get_unread_records(df, commits)
        )
        if batch.number:
            quarantine.append(late_records.withColumn("reason", F.lit("overtaken")))
        return pending_records

    def deliver(records: DataFrame, batch: Batch) -> None:
        deliveries.append(
            records.orderBy(*_CONSUMER_PARTITION_KEY, "log_offset"), batch.output_id
        )
        next_offsets = records.select(
            *_CONSUMER_PARTITION_KEY,
            F.try_add("log_offset", F.lit(1)).alias("next_offset"),
        )
        grouped_offsets = next_offsets.unionByName(get_start_offsets(batch)).groupBy(
            *_CONSUMER_PARTITION_KEY
        )
        offset_store.append(
            grouped_offsets.agg(F.max("next_offset").alias("next_offset")), batch.number
        )

    return app.start(
        log,
        deliver,
        [deliveries],
        ("log_offset", *_CONSUMER_PARTITION_KEY),
        prepare=filter_undelivered,
    )


def read_deliveries(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the records delivered so far by :func:`start_replay`, each with its ``batch_no``."""
    delivered = _get_delivery_topics(spark, output_dir).read(_DELIVERY_SCHEMA)
    batch_no = F.col("batch").alias("batch_no")
    return delivered.select(
        "consumer_group", *RECORD_ID_COLUMNS, "ts", "msg_key", "msg_value", batch_no
    )


def read_positions(spark: SparkSession, app: Application) -> DataFrame:
    """Read each consumer group's ``next_offset`` per partition, as of the latest batch."""
    offset_store = _get_positions_folder(spark, app)
    return offset_store.read_batch(offset_store.next_batch_id() - 1)


def _get_latest_commits(commits: DataFrame) -> DataFrame:
    return latest(commits, _CONSUMER_PARTITION_KEY, ["committed_at", "next_offset"])


def _split_at_positions(
    offsets: DataFrame, records: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split records into those before their consumer group's ``next_offset`` and the rest."""
    is_before_offset = (F.col("log_offset") < F.col("next_offset")).eqNullSafe(True)
    joined = lookup_join(records, offsets, _CONSUMER_PARTITION_KEY, "left")
    return joined.where(is_before_offset).drop("next_offset"), joined.where(
        ~is_before_offset
    ).drop("next_offset")


def _get_delivery_topics(spark: SparkSession, output_dir: str) -> TopicSet:
    return TopicSet(spark, f"{output_dir}/consumers", _SUBSCRIPTION_KEY)


def _get_positions_folder(spark: SparkSession, app: Application) -> BatchFolder:
    return BatchFolder(spark, (app.home(spark) / "positions").path)
