"""Jobs that compact, deduplicate and publish individual changelogs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.payloads import encode
from rollcall.functions.times import DAY, SECOND, to_micros
from rollcall.operators import tables, thinning
from rollcall.session import scratch_dir
from rollcall.sinks.batches import SnapshotFolder
from rollcall.sinks.topics import PartitionedTopic, TopicFolder, as_topic_records
from rollcall.sources.catalog import Catalog
from rollcall.sources.topics import RECORD_SCHEMA, Topic
from rollcall.users import USER_TYPE

_RECORD_COLUMN_MAPPING = {"key": "msg_key", "value": "msg_value"}

_VERSIONED_SCHEMA = f"{RECORD_SCHEMA}, version date"


def split_tombstones(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each raw user record to the ``op=upsert`` or ``op=delete`` partition."""
    op = F.when(F.col("msg_value").isNull(), "delete").otherwise("upsert")
    records = (
        Catalog(spark, data_dir).topic("user_records").records.withColumn("op", op)
    )
    sink = SnapshotFolder(spark, output_dir or scratch_dir(spark, "routed"))
    snapshot = sink.publish(records.write.partitionBy("op").parquet)
    return spark.read.schema(records.schema).parquet(snapshot.path).drop("partition_no")


def to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw record for each user, excluding deleted users."""
    users = Catalog(spark, data_dir).topic("user_records").unparsed()
    return (
        users.table()
        .select("key", "seq", "ts", "value")
        .withColumnsRenamed(_RECORD_COLUMN_MAPPING)
    )


def conflate_changes(
    spark: SparkSession, data_dir: str, interval: timedelta = SECOND
) -> DataFrame:
    """Return the latest raw record and merged record count per user and commit interval."""
    users = Catalog(spark, data_dir).topic("user_records").unparsed()
    return (
        thinning.conflate(users.changes(), interval)
        .select("key", "window_start", "seq", "value", "n_merged")
        .withColumnsRenamed(_RECORD_COLUMN_MAPPING)
    )


def drop_unchanged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop user records whose decoded value is unchanged, ignoring JSON formatting differences."""
    users = Catalog(spark, data_dir).topic("user_records")
    changes = thinning.drop_unchanged(users.changes("msg_value"), users.key_slices())
    return changes.select("seq", "ts", F.col("key").alias("msg_key"), "msg_value")


def to_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between the first and last user snapshots."""
    snapshots = _read_snapshots(spark, data_dir)
    first_snapshot, last_snapshot = (
        snapshots.where(F.col("version") == version).distinct()
        for version in snapshots.agg(F.min("version"), F.max("version")).first()
    )
    old_value = F.col("old")
    new_value = F.col("value")
    return tables.diff_tables(first_snapshot, last_snapshot).select(
        F.col("key").alias("user_id"),
        tables.change_kind(old_value, new_value).alias("op"),
        encode(old_value).alias("old_value"),
        encode(new_value).alias("new_value"),
    )


def publish_versions(snapshots: DataFrame, topic: TopicFolder) -> None:
    """Append JSON changes to ``topic`` for snapshots newer than its last published version.

    ``snapshots`` has ``version`` (a date), ``key`` and ``value`` columns. The first new snapshot
    is diffed against the topic's current state, so earlier snapshots may be omitted, and passing
    them again is a no-op.
    """
    epoch_day = F.unix_date(F.col("version"))
    snapshots = snapshots.select("version", "key", "value")
    # Each batch ID is the epoch day of its latest version, so it doubles as the high-water mark.
    published_day = max(topic.batch_ids(), default=None)
    (latest_day,) = snapshots.agg(F.max(epoch_day)).first()
    if latest_day is None or (
        published_day is not None and latest_day <= published_day
    ):
        return
    if published_day is None:
        changes = tables.diff_versions(snapshots)
    else:
        value = F.from_json("value", snapshots.schema["value"].dataType)
        version = F.date_from_unix_date(F.lit(published_day))
        published = Topic(topic.read()).table().select(version, "key", value)
        is_new = epoch_day > published_day
        changes = tables.diff_versions(snapshots.where(is_new).union(published)).where(
            is_new
        )
    timestamped = changes.withColumn(
        "ts", F.timestamp_micros(epoch_day.cast("bigint") * to_micros(DAY))
    )
    topic.append(
        as_topic_records(timestamped, encode(F.col("value")), "version", seq=epoch_day),
        latest_day,
    )


def write_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish successive user snapshots as a changelog topic and return its contents."""
    topic = TopicFolder(spark, output_dir or scratch_dir(spark, "users"))
    publish_versions(_read_snapshots(spark, data_dir), topic)
    published = topic.read(_VERSIONED_SCHEMA)
    return published.select(F.col("version").alias("taken_on"), "msg_key", "msg_value")


def write_changelog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append all group assignments to a partitioned topic and return its contents."""
    topic = PartitionedTopic(spark, output_dir or scratch_dir(spark, "assignments"))
    topic.append(Catalog(spark, data_dir).topic("group_assignments").records)
    return topic.read().select(
        "seq",
        "ts",
        "msg_key",
        "msg_value",
        F.col("partition_no").alias("out_partition"),
        F.col("log_offset").alias("out_offset"),
    )


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshots = Catalog(spark, data_dir).user_snapshots()
    users = snapshots.select("taken_on", "user_id", F.col("user_data").cast(USER_TYPE))
    return users.toDF("version", "key", "value")
