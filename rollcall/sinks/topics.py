"""File-based topic sinks: append-only logs of records, including tombstones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.keys import assign_partition
from rollcall.functions.payloads import json_array
from rollcall.operators.grouping import member_count
from rollcall.operators.ordering import POSITION, Ordering
from rollcall.operators.slices import Slices
from rollcall.session import empty_dataframe
from rollcall.sinks.batches import BatchFolder, Schema
from rollcall.sources.topics import RECORD_SCHEMA
from rollcall.storage import Location

DEFAULT_PARTITIONS = 8

_END_OFFSETS = "_end-offsets"


def as_topic_records(
    changes: DataFrame,
    payload: Column,
    *extra_columns: str | Column,
    seq: Column | None = None,
) -> DataFrame:
    """Convert a changelog to topic records for downstream jobs, with ``payload`` as the value."""
    seq = (F.col("seq") if seq is None else seq).cast("bigint")
    return changes.select(
        seq.alias("seq"),
        assign_partition(F.col("key"), seq, DEFAULT_PARTITIONS).alias("partition_no"),
        "ts",
        F.col("key").alias("msg_key"),
        payload.alias("msg_value"),
        *extra_columns,
    )


def as_version_records(versions: DataFrame) -> DataFrame:
    """Convert group versions to topic records. Members must already be JSON-encoded.

    ``seq`` is the group's version, and ``input_seq`` is the ``seq`` of the triggering input record.
    """
    passthrough_columns = versions.drop(
        "key", "value", "version", *POSITION, "ts"
    ).columns
    extra_columns = [
        member_count(),
        F.col("seq").alias("input_seq"),
        *passthrough_columns,
    ]
    return as_topic_records(
        versions, json_array(F.col("value")), *extra_columns, seq=F.col("version")
    )


class TopicFolder(BatchFolder):
    """A topic ordered per key by ``seq``, then ``sub`` if present. Files are sorted to match."""

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        sort_columns = [
            column for column in ("msg_key", *POSITION) if column in df.columns
        ]
        return super().append(df.sortWithinPartitions(sort_columns), batch_id)

    def read(self, schema: Schema | None = RECORD_SCHEMA) -> DataFrame:
        return super().read(schema)


class PartitionedTopic(BatchFolder):
    """A topic with one log per partition, in which ``log_offset`` is contiguous from 0.

    A key is always assigned to the same partition. A partition's log may span many ordered files,
    so a hot key does not skew the write onto a single task.
    """

    SCHEMA = f"{RECORD_SCHEMA}, log_offset bigint"

    def __init__(
        self, spark: SparkSession, path: str, partitions: int = DEFAULT_PARTITIONS
    ):
        super().__init__(spark, path)
        self.partitions = partitions

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append records in ``seq`` order, continuing from each partition's end offset."""
        # Changing the partition count would reassign keys and break per-key ordering.
        self.location.pin("partitions", self.partitions)
        partition = assign_partition(F.col("msg_key"), F.col("seq"), self.partitions)
        records = df.select(
            "seq", partition.alias("partition_no"), "ts", "msg_key", "msg_value"
        )
        ordering = Ordering(["partition_no"], ["seq"], Slices.sample(records, "seq"))
        start_offsets = self._end_offsets()
        offset = F.lit(start_offsets)[F.col("partition_no")] + F.col("log_offset")
        logs = (
            ordering.numbered(records, "log_offset")
            .withColumns({"log_offset": offset, "log": F.col("partition_no")})
            .orderBy("log", "log_offset")
        )

        def write_batch(path: str) -> None:
            logs.write.partitionBy("log").parquet(path)
            written_df = self._read([Location(self.spark, path)], self.SCHEMA)
            counts = dict(
                written_df.groupBy("partition_no").count().take(self.partitions)
            )
            offsets_dir = Location(self.spark, path) / _END_OFFSETS
            for partition_no, start in enumerate(start_offsets):
                (
                    offsets_dir
                    / f"{partition_no}-{start + counts.get(partition_no, 0)}"
                ).make_folder()

        return self._read([self.publish(write_batch, batch_id)], self.SCHEMA)

    def read(self, schema: Schema | None = SCHEMA) -> DataFrame:
        return super().read(schema)

    def _end_offsets(self) -> list[int]:
        """Return each partition's end offset, using the last batch's markers to avoid a scan."""
        marker_names = (self.batch(self.next_batch_id() - 1) / _END_OFFSETS).names("")
        end_offsets = dict(map(int, name.split("-")) for name in marker_names)
        if self.batch_ids() and not end_offsets:
            end_offsets = dict(
                self.read().groupBy("partition_no").count().take(self.partitions)
            )
        return [end_offsets.get(partition, 0) for partition in range(self.partitions)]


class TopicSet:
    """A multi-topic sink partitioned by the ``levels`` columns, e.g. into ``topic=NAME``."""

    def __init__(
        self, spark: SparkSession, path: str, levels: Sequence[str] = ("topic",)
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self.levels = levels
        self._completed = BatchFolder(spark, (self.location / "_completed").path)

    def next_batch_id(self) -> int:
        return self._completed.next_batch_id()

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Write all topics in one job. Retrying an interrupted batch commits the missing topics."""
        batch_id = self.next_batch_id() if batch_id is None else batch_id
        if self._completed.batch(batch_id).exists():
            return
        staging, subdirs = self.location.draft(), [""]
        df.write.partitionBy(*self.levels).parquet(staging.path)
        for level in self.levels:
            subdirs = [
                f"{parent}{name}/"
                for parent in subdirs
                for name in (staging / parent).names(f"{level}=")
            ]
        for subdir in subdirs:
            target = BatchFolder(self.spark, (self.location / subdir).path).batch(
                batch_id
            )
            if not target.exists():
                (staging / subdir).move_to(target)
        staging.move_to(self._completed.batch(batch_id))

    def read(self, schema: str) -> DataFrame:
        """Read all topics with a ``batch`` column. Filters on topic or batch prune partitions."""
        schema = f"{schema}, batch bigint"
        if not self.location.names(f"{self.levels[0]}="):
            return empty_dataframe(self.spark, schema)
        return read_by_topic(self.location, schema, self.levels)


def read_by_topic(
    location: Location, schema: Schema, partition_columns: Sequence[str] = ("topic",)
) -> DataFrame:
    """Read a directory partitioned by ``partition_columns``.

    Spark writes empty strings to the null partition. These columns are never null, so nulls are
    converted back to empty strings.
    """
    df = location.spark.read.schema(schema).parquet(location.path)
    return df.withColumns(
        {column: F.coalesce(column, F.lit("")) for column in partition_columns}
    )
