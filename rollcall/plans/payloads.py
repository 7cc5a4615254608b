"""Convert topics between JSON and typed columns, and validate their payloads."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.functions.payloads import JsonPayload, encode
from rollcall.session import scratch_dir
from rollcall.sinks.batches import SnapshotFolder
from rollcall.sinks.topics import as_topic_records
from rollcall.sources.catalog import Catalog
from rollcall.sources.topics import Topic, stack
from rollcall.users import USER_TYPE

JSON_TOPICS = ("user_records", "user_lists", "member_records", "group_rosters")
EVENT_PROPERTIES = JsonPayload(StructType().add("k", "long"))
EVENT_MEASUREMENT = JsonPayload(
    StructType().add("k", "long").add("amount", "double").add("is_error", "boolean")
)


def validate(
    topics: Mapping[str, Topic], output_dir: str, *, strict: bool = False
) -> DataFrame:
    """Write every raw record to ``outcome=passed`` or ``outcome=quarantine``, partitioned by topic.

    Returns the quarantined records. A rerun replaces both outputs atomically. With ``strict``, a
    malformed payload raises an error.
    """
    if strict:
        for topic in topics.values():
            topic.require_well_formed()
    records = stack({name: topic.with_reason() for name, topic in topics.items()})
    outcome = F.when(F.col("reason").isNull(), "passed").otherwise("quarantine")
    records, spark = records.withColumn("outcome", outcome), records.sparkSession
    writer = records.write.partitionBy("outcome", "source_table")
    snapshot = SnapshotFolder(spark, output_dir).publish(writer.parquet)
    return (
        spark.read.schema(records.schema)
        .parquet(snapshot.path)
        .where("outcome = 'quarantine'")
    )


def convert(
    topic: Topic,
    mapper: Callable[[Column], Column],
    target_format: JsonPayload,
    output_dir: str,
) -> tuple[Topic, DataFrame]:
    """Write ``topic`` with each value mapped to ``target_format``, and read it back.

    Tombstones pass through. Returns the converted topic and the quarantined records that failed
    to decode. A rerun overwrites both outputs.
    """
    spark = topic.records.sparkSession
    value = F.col("value")
    extra_columns = topic.records.drop("seq", "ts", "msg_key", "msg_value").columns
    payload = encode(
        F.when(value.isNotNull(), mapper(value).cast(target_format.schema))
    )
    records = as_topic_records(topic.changes(*extra_columns), payload)
    rejected_df = SnapshotFolder(spark, f"{output_dir}/quarantine").replace(
        topic.rejected()
    )
    return (
        Topic(
            SnapshotFolder(spark, f"{output_dir}/topic").replace(records), target_format
        ),
        rejected_df,
    )


def validate_payloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Validate all JSON topics and return the rejected records with their rejection reasons."""
    topics = Catalog(spark, data_dir).topics(JSON_TOPICS)
    rejected_df = validate(
        topics, output_dir or scratch_dir(spark, "validated"), strict=strict
    )
    return rejected_df.select("source_table", "seq", "msg_key", "reason")


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each user record. ``status`` distinguishes tombstones from malformed payloads."""
    return _decoded(spark, data_dir, "user_records").select(
        "seq",
        "msg_key",
        "status",
        F.col("value.id").alias("payload_id"),
        "value.name",
        F.col("value.group").alias("group_id"),
    )


def decode_id_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each list record into an array of IDs, preserving duplicates and nulls."""
    return _decoded(spark, data_dir, "user_lists").withColumnRenamed("value", "ids")


def decode_record_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each roster into an array of users. Any invalid entry makes the record malformed."""
    members = F.col("value").cast(
        "array<struct<id: string, name: string, group_id: string>>"
    )
    return (
        _decoded(spark, data_dir, "group_rosters")
        .withColumn("members", members)
        .drop("value")
    )


def encode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each user snapshot as canonical JSON; a closed account becomes a tombstone."""
    payload = encode(F.col("user_data").cast(USER_TYPE)).alias("msg_value")
    snapshots = Catalog(spark, data_dir).user_snapshots()
    return snapshots.select("user_id", "taken_on", payload).distinct()


def typed_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each event as JSON with long, double and boolean fields, then decode it again.

    Events with null properties become tombstones, and those with malformed properties are
    quarantined. JSON cannot represent infinity or NaN, so non-finite amounts become null.
    """

    def build_measurement(properties: Column) -> Column:
        amount = F.when(F.abs("amount") < float("inf"), F.col("amount"))
        return F.struct(properties["k"], amount, F.col("event_type") == "error")

    events = (
        Catalog(spark, data_dir)
        .events()
        .withColumn("key", F.col("event_id").cast("string"))
    )
    extra_columns = F.col("value").alias("amount"), "event_type"
    source_topic = Topic(
        as_topic_records(events, F.col("props"), *extra_columns, seq=F.col("event_id")),
        EVENT_PROPERTIES,
    )
    output_dir = output_dir or scratch_dir(spark, "measurements")
    output_topic, rejected_df = convert(
        source_topic, build_measurement, EVENT_MEASUREMENT, output_dir
    )
    event_id = F.col("msg_key").cast("bigint").alias("event_id")
    decoded_df = output_topic.decoded().select(
        event_id, "status", "msg_value", "value.*"
    )
    malformed_df = rejected_df.select(event_id, F.lit("malformed").alias("status"))
    return decoded_df.unionByName(malformed_df, allowMissingColumns=True)


def _decoded(spark: SparkSession, data_dir: str, topic_name: str) -> DataFrame:
    records = Catalog(spark, data_dir).topic(topic_name).decoded()
    return records.select("seq", "msg_key", "status", "value")
