"""Jobs that read, order, compact and export an archive of broker topics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.keys import (
    logical_key,
    producer_partition,
    schema_id,
    strip_schema_header,
)
from rollcall.operators.ordering import Ordering, highest
from rollcall.operators.slices import Slices
from rollcall.operators.tables import latest
from rollcall.session import checkpoint, scratch_dir
from rollcall.sinks.batches import SnapshotFolder
from rollcall.sinks.topics import read_by_topic
from rollcall.sources import broker
from rollcall.sources.broker import (
    RECORD_ID_COLUMNS,
    DELIVERY_ORDER,
    LOGICAL_KEY,
    PARTITION_RECENCY_ORDER,
    PARTITION_COLUMNS,
)
from rollcall.sources.catalog import Catalog

DEFAULT_DELETE_RETENTION_MS = 86_400_000
DEFAULT_PARTITION_COUNT = 24


def as_changelog(log_df: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Decode the keys of raw broker records and flag tombstones, in a batch or a stream.

    Set ``deduplicate`` if the source can contain duplicates, as an archive can and a broker cannot.
    A stream then has to keep every record ID (topic, partition and offset) in state.
    """
    columns = ("ts", "key_bytes", "msg_value")
    if not deduplicate:
        records_df = log_df
    elif log_df.isStreaming:
        records_df = log_df.select(*RECORD_ID_COLUMNS, *columns).dropDuplicates(
            list(RECORD_ID_COLUMNS)
        )
    else:
        records_df = broker.deduplicate_records(log_df, *columns)
    return records_df.select(
        *RECORD_ID_COLUMNS,
        "ts",
        schema_id(F.col("key_bytes")).alias("key_schema_id"),
        logical_key(F.col("key_bytes")).alias("msg_key"),
        "msg_value",
        F.col("msg_value").isNull().alias("is_tombstone"),
    )


def export(log_df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the text dump in ``output_dir``, and return each record's ``line_text``.

    Each topic gets a directory whose files, read in name order, are sorted by partition and
    offset. Each line holds a tab-separated key and value.
    """
    records_df = broker.deduplicate_records(log_df, "key_bytes", "msg_value")
    key = _to_single_line(logical_key(F.col("key_bytes")))
    value = _to_single_line(F.col("msg_value"))
    lines_df = records_df.select(
        *RECORD_ID_COLUMNS, F.concat_ws("\t", key, value).alias("line_text")
    )
    writer = (
        lines_df.orderBy(*RECORD_ID_COLUMNS)
        .select("topic", "line_text")
        .write.partitionBy("topic")
    )
    SnapshotFolder(log_df.sparkSession, output_dir).publish(writer.text)
    return lines_df


def compact(log_df: DataFrame, configs_df: DataFrame, output_dir: str) -> DataFrame:
    """Compact the log, overwrite the archive in ``output_dir``, and return the retained records.

    A compacted topic keeps the latest record per partition and raw key, unless that is a tombstone
    past its retention, measured from the newest record of the log. Other topics keep everything.
    """
    policies_df = configs_df.where(F.col("cleanup_policy") == "compact").select(
        "topic",
        F.coalesce("delete_retention_ms", F.lit(DEFAULT_DELETE_RETENTION_MS)).alias(
            "retention_ms"
        ),
    )
    is_compacted = F.col("retention_ms").isNotNull()
    dedup_keys = {
        "shared_slot": F.when(is_compacted, F.col("key_bytes")),
        "own_slot": F.when(~is_compacted, F.col("log_offset")),
    }
    records_df = log_df.join(policies_df, "topic", "left").withColumns(dedup_keys)
    records_df = records_df.where(~is_compacted | F.col("key_bytes").isNotNull())
    appended_us = F.unix_micros("appended_at")
    age_us = log_df.agg(F.max(appended_us)).scalar() - appended_us
    retention_us = F.col("retention_ms").cast("decimal(20)") * 1000
    is_expired = is_compacted & F.col("msg_value").isNull() & (age_us > retention_us)
    retained_df = latest(
        records_df, [*PARTITION_COLUMNS, *dedup_keys], ["log_offset"]
    ).where(~is_expired)
    writer = retained_df.select(log_df.columns).write.partitionBy("topic")
    snapshot = SnapshotFolder(log_df.sparkSession, output_dir).publish(writer.parquet)
    return read_by_topic(snapshot, log_df.schema)


def repartition(log_df: DataFrame, output_dir: str, partitions: int) -> DataFrame:
    """Overwrite the archive in ``output_dir`` with headerless keys and a uniform partition count.

    Keys are assigned by the producer's partitioner, so a key's history is in one partition, the same
    in every topic. Source partitions are merged by broker append time, preserving offset order.
    Returns the new records, each with its ``old_partition``, ``old_offset`` and ``old_key``.
    """
    if partitions < 1:
        raise ValueError(f"a topic has at least one partition, not {partitions}")
    offset_ordering = Ordering(
        PARTITION_COLUMNS, ["log_offset"], Slices.sample(log_df, "log_offset")
    )
    records_df = broker.deduplicate_records(
        log_df, "ts", "appended_at", "key_bytes", "msg_value"
    )
    monotonic_df = offset_ordering.running_in_two_passes(
        records_df, {"time": highest(F.col("appended_at"))}
    )
    key = strip_schema_header(F.col("key_bytes"))
    target_partition = F.coalesce(
        producer_partition(F.col("new_key"), partitions),
        F.pmod("partition_no", partitions),
    )
    reassigned_df = checkpoint(
        monotonic_df.withColumn("new_key", key).withColumn(
            "new_partition", target_partition
        )
    )

    partition_cols = ["topic", "new_partition"]
    order = ["time", "partition_no", "log_offset"]
    merged_df = Ordering(
        partition_cols, order, Slices.sample(reassigned_df, *order)
    ).numbered(reassigned_df, "new_offset")
    rewritten_df = merged_df.select(
        "topic",
        F.col("new_partition").alias("partition_no"),
        F.col("new_offset").alias("log_offset"),
        "ts",
        "appended_at",
        F.col("new_key").alias("key_bytes"),
        "msg_value",
        F.col("partition_no").alias("old_partition"),
        F.col("log_offset").alias("old_offset"),
        F.col("key_bytes").alias("old_key"),
    )
    writer = rewritten_df.orderBy(*RECORD_ID_COLUMNS).write.partitionBy(
        *PARTITION_COLUMNS
    )
    snapshot = SnapshotFolder(log_df.sparkSession, output_dir).publish(writer.parquet)
    return read_by_topic(snapshot, rewritten_df.schema)


def read_changelog(
    spark: SparkSession,
    data_dir: str,
    topics: Sequence[str] | None = None,
    streaming: bool = False,
) -> DataFrame:
    """Read the given topics (default: all) from the earliest offset, as a batch or a stream."""
    return as_changelog(
        Catalog(spark, data_dir).broker_log(topics=topics, streaming=streaming)
    )


def read_table(
    spark: SparkSession, data_dir: str, topics: Sequence[str] | None = None
) -> DataFrame:
    """Read each topic as a latest-value table, even if a key has moved between partitions."""
    candidates_df = broker.get_latest_per_partition(
        Catalog(spark, data_dir).broker_log(topics=topics)
    )
    return (
        latest(candidates_df, LOGICAL_KEY, PARTITION_RECENCY_ORDER)
        .where(F.col("msg_value").isNotNull())
        .select(*LOGICAL_KEY, "partition_no", "log_offset", "ts", "msg_value")
    )


def export_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topics: Sequence[str] | None = None,
) -> DataFrame:
    """Export the full history of the given topics (default: all) as text."""
    log_df = Catalog(spark, data_dir).broker_log(topics=topics)
    return export(log_df, output_dir or scratch_dir(spark, "export"))


def compact_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the archive according to each topic's cleanup policy."""
    catalog = Catalog(spark, data_dir)
    output_dir = output_dir or scratch_dir(spark, "archive")
    retained_df = compact(catalog.broker_log(), catalog.topic_configs(), output_dir)
    return retained_df.select(*RECORD_ID_COLUMNS, "appended_at", "msg_value")


def repartition_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    partitions: int = DEFAULT_PARTITION_COUNT,
) -> DataFrame:
    """Repair partition drift, and return each record with its new partition and offset."""
    output_dir = output_dir or scratch_dir(spark, "archive")
    return repartition(
        Catalog(spark, data_dir).broker_log(), output_dir, partitions
    ).select(
        "topic",
        F.col("old_partition").alias("partition_no"),
        F.col("old_offset").alias("log_offset"),
        "ts",
        logical_key(F.col("old_key")).alias("msg_key"),
        "msg_value",
        F.col("partition_no").alias("new_partition"),
        F.col("log_offset").alias("new_offset"),
    )


def drop_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate upstream messages, keeping the first appended copy and a delivery count."""
    log_df = Catalog(spark, data_dir).broker_log()
    dedup_key = broker.delivery_dedup_key().alias("identity")
    first_delivery = F.min_by(
        F.struct(*RECORD_ID_COLUMNS, "appended_at", "msg_value"),
        F.struct(*DELIVERY_ORDER),
    )
    return (
        broker.deduplicate_records(log_df, "appended_at", "msg_value", dedup_key)
        .groupBy("identity")
        .agg(first_delivery.alias("first"), F.count("*").alias("n_copies"))
        .select("first.*", "n_copies")
    )


def merge_partition_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a deterministic global sequence number by producer time, preserving offset order."""
    log_df = Catalog(spark, data_dir).broker_log()
    offset_ordering = Ordering(
        PARTITION_COLUMNS, ["log_offset"], Slices.sample(log_df, "log_offset")
    )
    monotonic_df = offset_ordering.running_in_two_passes(
        broker.deduplicate_records(log_df, "ts"), {"ordered_ts": highest(F.col("ts"))}
    )
    monotonic_df = checkpoint(monotonic_df.drop("ts"))
    order = ("ordered_ts", *RECORD_ID_COLUMNS)
    global_ordering = Ordering([], order, Slices.sample(monotonic_df, *order))
    return global_ordering.numbered(monotonic_df, "global_seq")


def _to_single_line(text: Column) -> Column:
    for line_break, escape in (("\n", r"\n"), ("\r", r"\r")):
        text = F.replace(text, F.lit(line_break), F.lit(escape))
    return F.coalesce(text, F.lit("null"))
