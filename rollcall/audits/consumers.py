"""Consumer lag reports. Offsets have gaps, so lag is a record count, not an offset difference.

Commits are unioned with their partition's records and sorted, and counts come from a running
total. This avoids joining records to commits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.ordering import Ordering, WindowFrame, lowest, total
from rollcall.operators.slices import Slices
from rollcall.operators.tables import latest
from rollcall.sources import broker
from rollcall.sources.broker import PARTITION_COLUMNS

_CONSUMER_PARTITION_KEY = ("consumer_group", *PARTITION_COLUMNS)
_MIN_OFFSET_SENTINEL = -(2**63)


def consumer_lag(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Return lag and oldest unread timestamp per consumer group and partition.

    Both are measured from the latest commit.
    """
    latest_commits = latest(
        commits, _CONSUMER_PARTITION_KEY, ["committed_at", "next_offset"]
    )
    merged = _union_commits_and_records(
        latest_commits.withColumn("log_offset", _first_unread_offset()),
        broker.deduplicate_records(log, "appended_at"),
    )
    lag_metrics = {
        "lag_records": total(F.col("is_record").cast("int"), WindowFrame.AFTER),
        "oldest_unread_at": lowest(F.col("appended_at"), WindowFrame.AFTER),
    }
    return (
        Ordering(
            PARTITION_COLUMNS,
            ["log_offset", "is_record"],
            Slices.sample(log, "log_offset"),
        )
        .running_in_two_passes(merged, lag_metrics)
        .where(~F.col("is_record"))
        .select(*_CONSUMER_PARTITION_KEY, "next_offset", *lag_metrics)
    )


def consumer_lag_history(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each consumer group's lag at every commit, to help detect stalls and replays."""
    deduped_commits = latest(
        commits, [*_CONSUMER_PARTITION_KEY, "committed_at"], ["next_offset"]
    )
    record_points = _explode_time_and_offset(
        F.unix_micros("appended_at"), F.col("log_offset")
    )
    merged = _union_commits_and_records(
        deduped_commits.select(
            "*",
            _explode_time_and_offset(
                F.unix_micros("committed_at") + 1, _first_unread_offset()
            ),
        ),
        broker.deduplicate_records(log, "appended_at").select(
            *PARTITION_COLUMNS, record_points
        ),
    )
    slices = Slices.sample(log.select(record_points), "point")
    is_time_axis = F.col("axis") == 0
    n_below = F.col("n_below")
    return (
        Ordering([*PARTITION_COLUMNS, "axis"], ["point", "is_record"], slices)
        .running_in_two_passes(
            merged, {"n_below": total(F.col("is_record").cast("int"))}
        )
        .where(~F.col("is_record"))
        .groupBy(*_CONSUMER_PARTITION_KEY, "committed_at")
        .agg(
            F.max(F.when(is_time_axis, n_below)).alias("n_appended"),
            F.max(F.when(~is_time_axis, n_below)).alias("n_read"),
        )
        .withColumn(
            "lag_records", F.greatest(F.col("n_appended") - F.col("n_read"), F.lit(0))
        )
    )


def _union_commits_and_records(commits: DataFrame, records: DataFrame) -> DataFrame:
    return commits.withColumn("is_record", F.lit(False)).unionByName(
        records.withColumn("is_record", F.lit(True)), allowMissingColumns=True
    )


def _explode_time_and_offset(time: Column, offset: Column) -> Column:
    return F.posexplode(F.array(time, offset)).alias("axis", "point")


def _first_unread_offset() -> Column:
    return F.coalesce("next_offset", F.lit(_MIN_OFFSET_SENTINEL))
