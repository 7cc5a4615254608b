"""Trace record lineage across topics to find where records fan out or are dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.descendants import summarise_descendants
from rollcall.operators.graphs import find_roots
from rollcall.operators.quantiles import lower_median
from rollcall.session import checkpoint
from rollcall.sources import broker
from rollcall.sources.broker import ORIGIN_COLUMNS

_STAGE_KEY = ["origin_topic", "topic"]


def stage_fanout(log: DataFrame) -> DataFrame:
    """Compute fan-out and latency between each pair of consecutive topics."""
    appended_us = F.unix_micros("appended_at").alias("appended")
    child_records = log.withColumn("origin", broker.origin()).where(
        F.col("origin").isNotNull()
    )
    parent_records = broker.deduplicate_records(log, appended_us).select(
        broker.record_id(), "appended"
    )
    edges = checkpoint(
        broker.deduplicate_records(child_records, "origin", appended_us)
        .join(parent_records.toDF("origin", "origin_appended"), "origin", "left")
        .select(
            F.col("origin.topic").alias("origin_topic"),
            "topic",
            "origin.partition_no",
            "origin.log_offset",
            (F.col("appended") - F.col("origin_appended")).alias("delay"),
        )
    )
    stage_stats = (
        edges.groupBy(*_STAGE_KEY, "partition_no", "log_offset")
        .agg(F.count("*").alias("fanout"), F.max("delay").alias("delay"))
        .groupBy(_STAGE_KEY)
        .agg(
            F.sum("fanout").alias("n_records"),
            F.count("*").alias("n_origins"),
            F.max("fanout").alias("max_fanout"),
            F.sum(F.when(F.col("delay").isNull(), F.col("fanout")).otherwise(0)).alias(
                "n_orphans"
            ),
            F.max("delay").alias("max_delay_us"),
        )
    )
    return stage_stats.join(
        lower_median(edges, _STAGE_KEY, "delay"), _STAGE_KEY, "left"
    ).select(
        *_STAGE_KEY,
        "n_records",
        "n_origins",
        "max_fanout",
        "n_orphans",
        F.col("delay").alias("median_delay_us"),
        "max_delay_us",
    )


def record_lineage(log: DataFrame) -> DataFrame:
    """Return each record with the root of its lineage chain.

    A chain is ``complete`` if its root is an external input, ``broken`` if an origin is missing
    from the archive or only partially specified, and a ``loop`` if a cycle leaves it with no root.
    """
    is_external_input = F.coalesce(
        *(F.col(col_name).cast("string") for col_name in ORIGIN_COLUMNS)
    ).isNull()
    edges = broker.deduplicate_records(log, *ORIGIN_COLUMNS).select(
        broker.record_id().alias("node"),
        broker.origin().alias("parent"),
        F.lit(1).alias("length"),
        broker.record_id()
        .withField("is_outside_input", is_external_input)
        .alias("label"),
    )
    status = (
        F.when(F.col("root").isNull(), "loop")
        .when(F.col("root.is_outside_input"), "complete")
        .otherwise("broken")
    )
    return find_roots(edges).select(
        "node.*",
        F.col("root.topic").alias("root_topic"),
        F.col("root.partition_no").alias("root_partition"),
        F.col("root.log_offset").alias("root_offset"),
        F.col("distance").cast("int").alias("depth"),
        status.alias("status"),
    )


def trace_input_records(log: DataFrame, configs: DataFrame) -> DataFrame:
    """Count each input record's descendants and report the topic where its lineage ends."""
    topic_kind = F.col("topic_kind")
    nodes = (
        broker.deduplicate_records(log, *ORIGIN_COLUMNS)
        .join(configs, "topic", "left")
        .select(
            broker.record_id().alias("node"),
            broker.origin().alias("parent"),
            topic_kind.eqNullSafe("input").alias("is_chosen"),
            topic_kind.eqNullSafe("output").cast("int").alias("weight"),
            F.col("topic").alias("label"),
        )
    )
    return summarise_descendants(nodes).select(
        "node.*",
        "n_descendants",
        F.col("weight").alias("n_outputs"),
        F.col("depth").cast("int").alias("max_depth"),
        F.col("label").alias("last_topic"),
    )
