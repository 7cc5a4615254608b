"""Kafka sink. Writing requires Spark's ``spark-sql-kafka`` package on the classpath."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.sources.kafka import SEQ_HEADER, client_options


def as_kafka_rows(records: DataFrame) -> DataFrame:
    """Convert topic records to the connector's schema, partitioned by key and sorted by ``seq``.

    Kafka only preserves order per producer, so a key cannot be split across tasks; conflate hot
    keys first. Records with a null key need no ordering and are distributed across tasks. ``seq``
    is sent as a header so that consumers can deduplicate.
    """
    seq = F.col("seq").cast("string").cast("binary")
    return (
        records.repartition("msg_key", F.when(F.col("msg_key").isNull(), F.col("seq")))
        .sortWithinPartitions("seq")
        .select(
            F.col("msg_key").cast("binary").alias("key"),
            F.col("msg_value").cast("binary").alias("value"),
            F.array(F.struct(F.lit(SEQ_HEADER).alias("key"), seq.alias("value"))).alias(
                "headers"
            ),
        )
    )


def send(
    records: DataFrame,
    servers: str,
    topic: str,
    client: Mapping[str, str] | None = None,
) -> None:
    """Write records, including tombstones, to Kafka with at-least-once delivery."""
    writer = as_kafka_rows(records).write.format("kafka")
    writer.options(**client_options(servers, client), topic=topic).save()
