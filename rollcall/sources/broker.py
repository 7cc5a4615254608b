"""Broker archives: the records of all topics, topic configs and committed consumer offsets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.keys import logical_key
from rollcall.operators.tables import latest
from rollcall.sources.files import read_parquet

LOG_SCHEMA = (
    "topic string, partition_no int, log_offset bigint, ts timestamp, appended_at timestamp, "
    "key_bytes binary, msg_value string, "
    "origin_topic string, origin_partition int, origin_offset bigint, origin_sub int"
)
CONFIG_SCHEMA = (
    "topic string, app_name string, topic_kind string, partition_count int, cleanup_policy string, "
    "delete_retention_ms bigint, max_message_bytes int, joins_with string"
)
COMMIT_SCHEMA = (
    "consumer_group string, topic string, partition_no int, next_offset bigint, "
    "committed_at timestamp"
)

PARTITION_COLUMNS = ("topic", "partition_no")
RECORD_ID_COLUMNS = (*PARTITION_COLUMNS, "log_offset")
"""The columns that identify a record. An archive may contain duplicates."""
ORIGIN_COLUMNS = ("origin_topic", "origin_partition", "origin_offset")
"""The id of the upstream record that produced this one."""
DELIVERY_ORDER = ("appended_at", "partition_no", "log_offset")
LOGICAL_KEY = ("topic", "msg_key")
PARTITION_RECENCY_ORDER = ("appended_at", "partition_no")
"""Orders a key's partitions by broker append time, as offsets are not comparable across them."""


def read_log(
    spark: SparkSession, path: str, topics: Sequence[str] | None = None, **options
) -> DataFrame:
    """Read ``topics`` (all by default) from an archive. Pass ``streaming=True`` for a stream."""
    log_df = read_parquet(spark, path, LOG_SCHEMA, **options)
    return log_df if topics is None else log_df.where(F.col("topic").isin(list(topics)))


def deduplicate_records(log_df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the record id and ``columns``, then deduplicate. No other columns are shuffled."""
    return log_df.select(*RECORD_ID_COLUMNS, *columns).distinct()


def with_logical_key(log_df: DataFrame) -> DataFrame:
    return log_df.withColumn("msg_key", logical_key(F.col("key_bytes")))


def filter_keyed_records(log_df: DataFrame) -> DataFrame:
    """Add the logical key as ``msg_key`` and drop the rows where it is null."""
    return with_logical_key(log_df).where(F.col("msg_key").isNotNull())


def get_latest_per_partition(log_df: DataFrame) -> DataFrame:
    """Return the latest record per logical key and partition."""
    return latest(
        filter_keyed_records(log_df), [*LOGICAL_KEY, "partition_no"], ["log_offset"]
    )


def record_id() -> Column:
    return F.struct(*RECORD_ID_COLUMNS)


def origin() -> Column:
    """Return the origin as a record id struct, or null if any origin column is null."""
    topic, partition, offset = map(F.col, ORIGIN_COLUMNS)
    fields = (
        F.col(column).alias(name)
        for column, name in zip(ORIGIN_COLUMNS, RECORD_ID_COLUMNS)
    )
    return F.when(
        topic.isNotNull() & partition.isNotNull() & offset.isNotNull(),
        F.struct(*fields),
    )


def delivery_dedup_key() -> Column:
    """Return the deduplication key shared by all deliveries of the same upstream output.

    Falls back to the record's own id if its origin is incomplete.
    """
    has_full_origin = origin().isNotNull() & F.col("origin_sub").isNotNull()
    return F.struct(
        "topic",
        F.when(has_full_origin, origin()).otherwise(record_id()).alias("source"),
        F.when(has_full_origin, F.col("origin_sub")).alias("sub"),
    )
