"""Streaming jobs over a broker's full record log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rollcall.functions.times import HOUR, to_duration_string
from rollcall.sinks.keyed_table import KeyedTable
from rollcall.sinks.topics import TopicSet
from rollcall.sources.broker import (
    RECORD_ID_COLUMNS,
    DELIVERY_ORDER,
    delivery_dedup_key,
)
from rollcall.streaming.application import Application
from rollcall.streaming.state import Batch

QUARTER_HOUR = timedelta(minutes=15)

_COUNTS_SCHEMA = (
    "value struct<n_records: bigint, n_tombstones: bigint, value_bytes: bigint>"
)


def start_count_records(
    app: Application, log: DataFrame, output_dir: str
) -> StreamingQuery:
    """Maintain a table of running record, tombstone and byte counts per topic.

    Record ids stay in state indefinitely, so late or duplicated records are counted exactly once.
    """
    counts = _get_record_sizes(log).groupBy("topic").agg(_build_counts_struct())
    return _start_upsert_counts(app, counts, output_dir)


def read_record_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current counts written by :func:`start_count_records`."""
    return _read_table(spark, output_dir, f"topic string, {_COUNTS_SCHEMA}")


def start_send_rate(
    app: Application,
    log: DataFrame,
    output_dir: str,
    window: timedelta = HOUR,
    slide: timedelta = QUARTER_HOUR,
) -> StreamingQuery:
    """Like :func:`start_count_records`, but over sliding windows on ``appended_at``."""
    rates = (
        _get_record_sizes(log)
        .groupBy(
            "topic",
            F.window(
                "appended_at", to_duration_string(window), to_duration_string(slide)
            ),
        )
        .agg(_build_counts_struct())
        .select("topic", F.col("window.start").alias("window_start"), "value")
    )
    return _start_upsert_counts(app, rates, output_dir)


def read_send_rates(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current windowed counts written by :func:`start_send_rate`."""
    return _read_table(
        spark, output_dir, f"topic string, window_start timestamp, {_COUNTS_SCHEMA}"
    )


def start_drop_redelivered(
    app: Application, log: DataFrame, output_dir: str
) -> StreamingQuery:
    """Deduplicate upstream outputs, appending the first delivery of each to its topic's directory.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch. Instead, the state store
    counts deliveries indefinitely, and an output is new if all of them are in the current batch.
    """
    topics = TopicSet(log.sparkSession, output_dir)
    records = log.select(
        delivery_dedup_key().alias("identity"), F.struct("*").alias("record")
    )
    delivery_counts = records.groupBy("identity").agg(F.count("*").alias("n_ever"))
    delivery_order = F.struct(*(f"record.{name}" for name in DELIVERY_ORDER))

    def get_first_deliveries(df: DataFrame, _: Batch) -> DataFrame:
        deduplicated = df.groupBy("identity").agg(
            F.min_by(
                "record", F.when(F.col("record").isNotNull(), delivery_order)
            ).alias("first"),
            (F.count("record") == F.max("n_ever")).alias("is_new"),
        )
        return deduplicated.where("is_new").select("first.*")

    def publish(df: DataFrame, batch: Batch) -> None:
        topics.append(df.orderBy(*RECORD_ID_COLUMNS), batch.output_id)

    counts_and_records = delivery_counts.unionByName(records, allowMissingColumns=True)
    return app.start(
        counts_and_records,
        publish,
        [topics],
        [*DELIVERY_ORDER, "topic"],
        prepare=get_first_deliveries,
    )


def _get_record_sizes(log: DataFrame) -> DataFrame:
    sizes = log.select(
        *RECORD_ID_COLUMNS,
        "appended_at",
        F.octet_length("msg_value").alias("value_bytes"),
    )
    return sizes.dropDuplicates(list(RECORD_ID_COLUMNS))


def _build_counts_struct() -> Column:
    return F.struct(
        F.count("*").alias("n_records"),
        F.count_if(F.col("value_bytes").isNull()).alias("n_tombstones"),
        F.sum(F.zeroifnull("value_bytes")).alias("value_bytes"),
    ).alias("value")


def _start_upsert_counts(
    app: Application, counts: DataFrame, output_dir: str
) -> StreamingQuery:
    table = _get_counts_table(counts.sparkSession, output_dir, counts.schema)

    def upsert(df: DataFrame, batch: Batch) -> None:
        table.merge(df, batch.output_id)

    return app.start(counts, upsert, [table], table.key)


def _read_table(spark: SparkSession, output_dir: str, schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    table = _get_counts_table(spark, output_dir, schema)
    return table.read(schema).select(*table.key, "value.*")


def _get_counts_table(
    spark: SparkSession, output_dir: str, schema: StructType
) -> KeyedTable:
    key_columns = [name for name in schema.fieldNames() if name != "value"]
    return KeyedTable(spark, f"{output_dir}/table", key_columns)
