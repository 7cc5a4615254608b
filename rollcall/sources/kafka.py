"""Kafka source. Reading requires Spark's ``spark-sql-kafka`` package on the classpath."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.functions.keys import logical_key
from rollcall.functions.payloads import TEXT, Payload
from rollcall.sources.broker import LOG_SCHEMA
from rollcall.sources.topics import Topic

SEQ_HEADER = "seq"


def client_options(
    servers: str, client: Mapping[str, str] | None = None
) -> dict[str, str]:
    """The connector's options for Kafka client settings, such as ``security.protocol``."""
    settings = {"bootstrap.servers": servers, **(client or {})}
    return {
        f"kafka.{name.removeprefix('kafka.')}": value
        for name, value in settings.items()
    }


def reader_options(
    servers: str,
    topics: Sequence[str] | None = None,
    client: Mapping[str, str] | None = None,
    max_batch_records: int | None = None,
) -> dict[str, str]:
    """Build the options for reading ``topics`` (all by default) from the earliest offset."""
    subscription = (
        {"subscribePattern": ".*"}
        if topics is None
        else {"subscribe": ",".join(topics)}
    )
    rate_limit = (
        {"maxOffsetsPerTrigger": str(max_batch_records)} if max_batch_records else {}
    )
    base_options = {"startingOffsets": "earliest", "includeHeaders": "true"}
    return client_options(servers, client) | subscription | rate_limit | base_options


def read_kafka(
    spark: SparkSession, options: Mapping[str, str], streaming: bool = False
) -> DataFrame:
    """Read the records selected by :func:`reader_options`, using the connector's schema."""
    return (
        (spark.readStream if streaming else spark.read)
        .format("kafka")
        .options(**options)
        .load()
    )


def as_topic(kafka_df: DataFrame, payload_format: Payload = TEXT) -> Topic:
    """Convert one topic's connector rows to a :class:`~rollcall.sources.topics.Topic`.

    ``seq`` is parsed as a decimal integer from the ``seq`` header, if the producer set one.
    Otherwise it is the offset, which orders records per key but not across partitions. A
    non-numeric header yields a null ``seq``, which causes the record to be quarantined.
    """
    seq_headers = F.filter("headers", lambda header: header["key"] == SEQ_HEADER)
    parsed_seq = (
        F.try_element_at(seq_headers, F.lit(-1))["value"]
        .cast("string")
        .try_cast("bigint")
    )
    records = kafka_df.select(
        F.when(F.size(seq_headers) > 0, parsed_seq)
        .otherwise(F.col("offset"))
        .alias("seq"),
        F.col("partition").alias("partition_no"),
        F.col("timestamp").alias("ts"),
        logical_key(F.col("key")).alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )
    return Topic(records, payload_format)


def as_broker_log(kafka_df: DataFrame) -> DataFrame:
    """Convert connector rows to the broker archive schema.

    Kafka stores one timestamp per record and no origin, so ``ts`` equals ``appended_at`` and the
    origin columns are null.
    """
    log_df = kafka_df.select(
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("ts"),
        F.col("timestamp").alias("appended_at"),
        F.col("key").alias("key_bytes"),
        F.col("value").cast("string").alias("msg_value"),
    )
    return log_df.to(StructType.fromDDL(LOG_SCHEMA))
