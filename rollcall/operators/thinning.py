"""Compact a changelog while preserving its final table state."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.times import interval_start
from rollcall.operators.ordering import POSITION, Ordering
from rollcall.operators.slices import Slices


def conflate(changes: DataFrame, interval: timedelta) -> DataFrame:
    """Return the latest change per key and tumbling window of ``ts``, in a batch or a stream.

    Adds ``window_start`` and ``n_merged``, the number of changes merged into the row.
    """
    latest_change = F.max_by(F.struct("value", *POSITION, "ts"), F.struct(*POSITION))
    return (
        changes.groupBy(
            "key", interval_start(F.col("ts"), interval).alias("window_start")
        )
        .agg(latest_change.alias("last"), F.count("*").alias("n_merged"))
        .select("key", "last.*", "window_start", "n_merged")
    )


def drop_unchanged(changes: DataFrame, slices: Slices | None = None) -> DataFrame:
    """Drop no-op changes: updates that repeat the key's value, and deletes of an absent key."""
    lagged_df = Ordering.of_changes(changes, slices).previous(
        changes, _old=F.col("value")
    )
    return lagged_df.where(~F.col("value").eqNullSafe(F.col("_old"))).drop("_old")
