"""Application topic health reports: late records, state size, hot keys, growth, amplification."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.payloads import byte_size
from rollcall.functions.times import DAY, HOUR, SECOND, interval_start, to_micros
from rollcall.operators.flat_map import ENTRIES, distinct_children, retracting_flat_map
from rollcall.operators.joins import interleave
from rollcall.operators.lookups import lookup_join
from rollcall.operators.ordering import Ordering, WindowFrame, highest
from rollcall.operators.slices import Slices
from rollcall.operators.tables import latest
from rollcall.session import checkpoint
from rollcall.sources.topics import Topic, stack
from rollcall.users import USERS_BY_ID, as_mapping

HOT_KEY_MIN_SHARE = 0.01
GROWTH_HORIZON = timedelta(days=30)
CANDIDATE_INTERVALS = (SECOND, 30 * SECOND, HOUR)

_TOPIC_KEY = ("source_table", "msg_key")
_TOPIC_PARTITION = ["source_table", "partition_no"]


def late_records(topics: Mapping[str, Topic]) -> DataFrame:
    """Find late-arriving records that overwrote a newer one, and flag those still current."""
    records = _union_topic_records(topics)
    window_aggs = {
        "newest_ts": highest(F.col("ts")),
        "last_seq": highest(F.col("seq"), WindowFrame.WHOLE),
    }
    slices = Slices.sample_if_large(records, "seq", key=_TOPIC_KEY).for_sampled_key()
    return (
        Ordering(_TOPIC_KEY, ["seq"], slices)
        .running(_drop_null_keys(records), window_aggs)
        .where(F.col("ts") < F.col("newest_ts"))
        .select(
            "source_table",
            "seq",
            "msg_key",
            (F.unix_micros("newest_ts") - F.unix_micros("ts")).alias("behind_us"),
            (F.col("seq") == F.col("last_seq")).alias("is_current"),
        )
    )


def live_state_size(topics: Mapping[str, Topic]) -> DataFrame:
    """Compare the full log size with the materialized state size for each topic partition."""
    records = _union_topic_records(topics).withColumns(
        {
            "bytes": byte_size("msg_key", "msg_value"),
            "is_live": F.col("msg_value").isNotNull(),
        }
    )
    is_live = F.col("is_live")
    log_stats = records.groupBy(_TOPIC_PARTITION).agg(
        F.count("*").alias("n_records"), F.sum("bytes").alias("log_bytes")
    )
    state_stats = (
        latest(_drop_null_keys(records), _TOPIC_KEY, ["seq"])
        .groupBy(_TOPIC_PARTITION)
        .agg(
            F.count_if(is_live).alias("n_live_keys"),
            F.count_if(~is_live).alias("n_deleted_keys"),
            F.sum(F.when(is_live, F.col("bytes"))).alias("live_bytes"),
        )
    )
    return log_stats.join(state_stats, _TOPIC_PARTITION, "left").fillna(0)


def approx_hot_keys(
    topics: Mapping[str, Topic], min_share: float = HOT_KEY_MIN_SHARE
) -> DataFrame:
    """Find all keys with at least ``min_share`` of a topic's records, and none below half of that.

    Builds a frequent-items sketch per topic in a single pass, avoiding a shuffle by key. The
    sketch is sized to keep the error below a tenth of ``min_share``.
    """
    threshold = 0.75 * min_share
    k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(40 / min_share)
    top_k = F.call_function(
        "approx_top_k", F.col("msg_key"), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        _drop_null_keys(_union_topic_records(topics))
        .groupBy("source_table")
        .agg(top_k.alias("top"), F.count("*").alias("table_records"))
        .select(
            "source_table",
            F.inline("top").alias("msg_key", "approx_records"),
            "table_records",
        )
        .where(F.col("approx_records") >= threshold * F.col("table_records"))
    )


def roster_consistency(rosters: Topic) -> DataFrame:
    """Find published groups that are empty or have misassigned, duplicate or shared members."""
    misassigned_members = F.filter(
        "value", lambda user: ~user["group"].eqNullSafe(F.col("key"))
    )
    audit_columns = {
        "is_empty": F.size("value") == 0,
        "n_wrong_group": F.size(misassigned_members),
        "n_repeated": F.size(USERS_BY_ID.keyed_children())
        - F.size(USERS_BY_ID.key_set()),
    }
    groups = checkpoint(
        rosters.table().withColumns({**audit_columns, "value": USERS_BY_ID.key_set()})
    )
    # Count the ids unique to each group to avoid a skewed join on ids shared by many groups.
    unshared_counts = (
        distinct_children(groups, ENTRIES)
        .groupBy("key")
        .agg(F.count("*").alias("n_groups"), F.any_value("parent").alias("parent"))
        .where(F.col("n_groups") == 1)
        .groupBy(F.col("parent").alias("key"))
        .agg(F.count("*").alias("n_unshared"))
    )
    count_columns = ("n_wrong_group", "n_repeated", "n_shared")
    return (
        groups.join(unshared_counts, "key", "left")
        .withColumn("n_shared", F.size("value") - F.zeroifnull("n_unshared"))
        .where(F.col("is_empty") | (F.greatest(*count_columns) > 0))
        .select(
            F.col("key").alias("group_id"),
            "is_empty",
            *(F.col(col_name).cast("bigint") for col_name in count_columns),
        )
    )


def record_growth_forecast(
    rosters: Topic, horizon: timedelta = GROWTH_HORIZON
) -> DataFrame:
    """Forecast each live group's record size ``horizon`` after its latest roster.

    Fits a linear regression to the rosters since the last tombstone. They must span at least a day.
    """
    is_tombstone = F.col("msg_value").isNull()
    tombstones = rosters.records.where(is_tombstone).groupBy("msg_key")
    tombstones = tombstones.agg(F.max("seq").alias("deleted_seq"))
    record_sizes = rosters.accepted().withColumn(
        "bytes", byte_size("msg_key", "msg_value")
    )
    points = lookup_join(
        record_sizes.where(~is_tombstone), tombstones, ["msg_key"], "left"
    ).where(F.col("deleted_seq").isNull() | (F.col("seq") > F.col("deleted_seq")))
    ts_us = F.unix_micros("ts")
    ts_days = ts_us / to_micros(DAY)
    trends = points.groupBy(F.col("msg_key").alias("group_id")).agg(
        F.count("*").alias("n_points"),
        F.max_by("bytes", "seq").alias("current_bytes"),
        F.when(F.min("bytes") == F.max("bytes"), 0.0)
        .otherwise(F.regr_slope("bytes", ts_days))
        .alias("bytes_per_day"),
        F.avg("bytes").alias("mean_bytes"),
        (F.max(ts_days) + horizon / DAY - F.avg(ts_days)).alias("days_from_mean"),
        (F.max(ts_us) - F.min(ts_us)).alias("span"),
    )
    forecast = F.col("mean_bytes") + F.col("bytes_per_day") * F.col("days_from_mean")
    return trends.where(F.col("span") >= to_micros(DAY)).select(
        "group_id",
        "n_points",
        "current_bytes",
        "bytes_per_day",
        F.greatest(forecast, F.lit(0.0)).alias("forecast_bytes"),
    )


def update_amplification(lists: Topic, users: Topic) -> DataFrame:
    """Count the records each stage of the exclusive rule emits per group, versus its input lists.

    Published records are counted without materializing any member lists.
    """
    slices = users.slices(lists)
    user_liveness = (
        users.undecoded().changes().withColumn("value", F.col("value").isNotNull())
    )
    mapping = as_mapping(
        retracting_flat_map(lists.changes(), ENTRIES, slices.for_sampled_key())
    )
    is_live = F.col("left.value")
    group_before = F.when(F.col("left_before.value"), F.col("right_before.value"))
    group_after = F.when(is_live, F.col("right.value"))
    stage_outputs = F.array(
        _stage_output_struct("n_mapping", F.col("parent")),
        _stage_output_struct("n_joined", F.when(is_live, F.col("parent"))),
        _stage_output_struct("n_published", group_before),
        _stage_output_struct("n_published", F.nullif(group_after, group_before)),
    )
    stages = ("n_lists", "n_mapping", "n_joined", "n_published")
    return (
        interleave(user_liveness, mapping, slices)
        .select(F.inline(stage_outputs))
        .where(F.col("group_id").isNotNull())
        .union(lists.accepted().select(F.lit("n_lists"), "msg_key"))
        .groupBy("group_id")
        .agg(*(F.count_if(F.col("stage") == stage).alias(stage) for stage in stages))
        .withColumn("amplification", F.col("n_published") / F.col("n_lists"))
    )


def commit_interval_savings(
    topics: Mapping[str, Topic], intervals: Sequence[timedelta] = CANDIDATE_INTERVALS
) -> DataFrame:
    """Count the records and bytes left after conflation, per topic and candidate commit interval."""
    windows = (
        F.struct(
            F.lit(interval.total_seconds()).alias("interval_seconds"),
            interval_start(F.col("ts"), interval).alias("window_start"),
        )
        for interval in sorted(set(intervals))
    )
    return (
        _drop_null_keys(_union_topic_records(topics))
        .withColumn("bytes", byte_size("msg_key", "msg_value"))
        .select("*", F.inline(F.array(*windows)))
        .groupBy(*_TOPIC_KEY, "interval_seconds", "window_start")
        .agg(
            F.count("*").alias("n_records"),
            F.sum("bytes").alias("log_bytes"),
            F.max_by("bytes", "seq").alias("kept_bytes"),
        )
        .groupBy("source_table", "interval_seconds")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.count("*").alias("n_kept"),
            F.sum("log_bytes").alias("log_bytes"),
            F.sum("kept_bytes").alias("kept_bytes"),
        )
    )


def _stage_output_struct(stage: str, group_id: Column) -> Column:
    return F.struct(F.lit(stage).alias("stage"), group_id.alias("group_id"))


def _union_topic_records(topics: Mapping[str, Topic]) -> DataFrame:
    return stack({name: topic.records for name, topic in topics.items()})


def _drop_null_keys(records: DataFrame) -> DataFrame:
    return records.where(F.col("msg_key").isNotNull())
