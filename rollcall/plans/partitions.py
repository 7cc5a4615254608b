"""Run the partitioning audits in :mod:`rollcall.audits.partitions` on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.audits import partitions
from rollcall.session import scratch_dir
from rollcall.sinks.batches import SnapshotFolder
from rollcall.sources.catalog import Catalog


def partition_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys that appear in multiple partitions of the same topic."""
    return partitions.partition_drift(Catalog(spark, data_dir).broker_log())


def copartition_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether topics that are joined by key are co-partitioned."""
    catalog = Catalog(spark, data_dir)
    return partitions.copartition_check(catalog.broker_log(), catalog.topic_configs())


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's partition skew and the hot keys that cause it."""
    return partitions.partition_skew(Catalog(spark, data_dir).broker_log())


def stale_partition_copies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return stale records in each key's previous partitions and write tombstones for them.

    Each tombstone reuses the stale record's partition and raw key, since compaction matches on both.
    """
    stale_df = partitions.stale_copies(Catalog(spark, data_dir).broker_log())
    tombstones = stale_df.withColumn("msg_value", F.lit(None).cast("string"))
    sink = SnapshotFolder(spark, output_dir or scratch_dir(spark, "tombstones"))
    return sink.replace(tombstones).drop("key_bytes", "msg_value")
