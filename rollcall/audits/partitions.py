"""Audits of how a broker's keys are distributed across partitions.

Per-key ordering and co-partitioned joins require each key to stay in one partition. A key can move
when its encoding or the topic's partition count changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.sources import broker
from rollcall.sources.broker import (
    LOGICAL_KEY,
    PARTITION_RECENCY_ORDER,
    PARTITION_COLUMNS,
)


def partition_drift(log: DataFrame) -> DataFrame:
    """Find logical keys that span multiple partitions of a topic and count their encodings."""
    key_counts = broker.filter_keyed_records(_count_records_per_raw_key(log))
    return (
        key_counts.groupBy(*LOGICAL_KEY)
        .agg(
            F.sum("n_records").alias("n_records"),
            F.sort_array(F.collect_set("partition_no")).alias("partitions"),
            F.count_distinct("key_bytes").alias("n_encodings"),
        )
        .where(F.size("partitions") > 1)
        .select(
            *LOGICAL_KEY,
            "n_records",
            F.size("partitions").cast("bigint").alias("n_partitions"),
            F.array_join(F.col("partitions").cast("array<string>"), ",").alias(
                "partition_list"
            ),
            "n_encodings",
        )
    )


def stale_copies(log: DataFrame) -> DataFrame:
    """Find stale values in each key's previous partitions, with their raw key and a ``verdict``."""
    latest_per_partition = broker.get_latest_per_partition(log)
    # The window holds one row per partition of a key, regardless of the key's record count.
    recency_window = Window.partitionBy(*LOGICAL_KEY).orderBy(
        *map(F.desc, PARTITION_RECENCY_ORDER)
    )
    current_value = F.first("msg_value").over(recency_window)
    audit_columns = {
        "current_partition": F.first("partition_no").over(recency_window),
        "verdict": F.when(current_value.isNull(), "deleted")
        .when(current_value == F.col("msg_value"), "same")
        .otherwise("outdated"),
    }
    return (
        latest_per_partition.withColumns(audit_columns)
        .where(F.col("partition_no") != F.col("current_partition"))
        .where(F.col("msg_value").isNotNull())
        .select(*LOGICAL_KEY, "partition_no", "log_offset", *audit_columns, "key_bytes")
    )


def copartition_check(log: DataFrame, configs: DataFrame) -> DataFrame:
    """For each pair of joined topics, count the shared keys that are not co-partitioned."""
    join_pairs = configs.where(F.col("joins_with").isNotNull())
    joined_topics = join_pairs.select(
        F.explode(F.array("topic", "joins_with")).alias("topic")
    )
    key_partitions = (
        broker.filter_keyed_records(log.join(joined_topics, "topic", "left_semi"))
        .groupBy(*LOGICAL_KEY)
        .agg(F.sort_array(F.collect_set("partition_no")).alias("partitions"))
    )
    shared_key_counts = (
        key_partitions.join(join_pairs.select("topic", "joins_with"), "topic")
        .join(
            key_partitions.toDF("joins_with", "msg_key", "others"),
            ["joins_with", "msg_key"],
        )
        .groupBy("topic")
        .agg(
            F.count("*").alias("n_shared_keys"),
            F.count_if(F.col("partitions") != F.col("others")).alias(
                "n_misplaced_keys"
            ),
        )
    )
    other_partition_counts = configs.select("topic", "partition_count").toDF(
        "joins_with", "other_count"
    )
    return (
        join_pairs.join(other_partition_counts, "joins_with", "left")
        .join(shared_key_counts, "topic", "left")
        .select(
            "topic",
            "joins_with",
            (F.col("partition_count") == F.col("other_count")).alias(
                "same_partition_count"
            ),
            "n_shared_keys",
            "n_misplaced_keys",
        )
        .fillna(0)
    )


def partition_skew(log: DataFrame) -> DataFrame:
    """Return each partition's share of its topic's records and its most frequent key."""
    key = F.col("msg_key")
    n_records = F.col("n_records")
    top_key = F.min(F.when(key.isNotNull(), F.struct((-n_records).alias("fewer"), key)))
    return (
        broker.with_logical_key(_count_records_per_raw_key(log))
        .groupBy(*PARTITION_COLUMNS, key)
        .agg(F.sum(n_records).alias("n_records"))
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.sum(n_records).alias("n_records"),
            F.count(key).alias("n_keys"),
            top_key.alias("top"),
        )
        .select(
            *PARTITION_COLUMNS,
            "n_records",
            (n_records / F.sum(n_records).over(Window.partitionBy("topic"))).alias(
                "topic_share"
            ),
            "n_keys",
            F.col("top.msg_key").alias("top_key"),
            F.zeroifnull(-F.col("top.fewer")).alias("top_key_records"),
        )
    )


def _count_records_per_raw_key(log: DataFrame) -> DataFrame:
    records = broker.deduplicate_records(log, "key_bytes")
    return records.groupBy(*PARTITION_COLUMNS, "key_bytes").agg(
        F.count("*").alias("n_records")
    )
