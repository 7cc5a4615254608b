"""Conversions between changelogs and table snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.operators.ordering import POSITION, Ordering, highest
from rollcall.operators.slices import Slices
from rollcall.session import checkpoint


def latest(
    changes: DataFrame, key: Sequence[str] = ("key",), order: Sequence[str] = POSITION
) -> DataFrame:
    """Return the latest row per key, including tombstones. Hot keys are pre-aggregated map-side."""
    position = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    latest_cols = [
        F.max_by(name, position).alias(name)
        for name in changes.columns
        if name not in key
    ]
    return changes.groupBy(*key).agg(*latest_cols).select(changes.columns)


def drop_tombstones(changes: DataFrame) -> DataFrame:
    """Filter out tombstones, the rows with a null ``value``."""
    return changes.where(F.col("value").isNotNull())


def to_table(changes: DataFrame) -> DataFrame:
    """Return the final table state. Tombstones are dropped last, so old values never reappear."""
    return drop_tombstones(latest(changes))


def with_previous(changes: DataFrame, slices: Slices | None = None) -> DataFrame:
    """Add ``previous``: the ``value``, ``seq`` and ``sub`` of the key's preceding change."""
    ordering = Ordering.of_changes(changes, slices)
    return ordering.previous(changes, previous=F.struct("value", *POSITION))


def with_monotonic_timestamp(
    changes: DataFrame, slices: Slices | None = None
) -> DataFrame:
    """Replace ``ts`` with its running maximum per key, so it never contradicts changelog order."""
    return Ordering.of_changes(changes, slices).running(
        changes, {"ts": highest(F.col("ts"))}
    )


def diff_tables(
    before_df: DataFrame, after_df: DataFrame, key: Sequence[str] = ("key",)
) -> DataFrame:
    """Return the changed keys, with ``old`` and the new ``value``; either is null where absent."""
    old_df = before_df.select(*key, F.col("value").alias("old"))
    joined_df = old_df.join(after_df.select(*key, "value"), list(key), "full")
    return joined_df.where(~F.col("old").eqNullSafe(F.col("value")))


def change_kind(old: Column, new: Column) -> Column:
    """Classify a change as ``insert``, ``delete`` or ``update``. Assumes the two values differ."""
    return (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )


def diff_versions(snapshots_df: DataFrame) -> DataFrame:
    """Return the changes between consecutive full snapshots, starting from an empty table.

    ``snapshots_df`` and the result hold ``version``, ``key`` and ``value``. Each row counts as the
    new state of its own version and the old state of the next, so all versions take one shuffle.
    """
    # One row per version. Checkpointing gives Spark its actual size, so the join broadcasts it.
    next_version = (
        F.lead("version").over(Window.orderBy("version")).alias("next_version")
    )
    version_pairs_df = checkpoint(
        snapshots_df.select("version").distinct().select("version", next_version)
    )
    is_new = F.col("compared_at") == F.col("version")
    return (
        drop_tombstones(snapshots_df)
        .join(version_pairs_df, "version")
        .withColumn("compared_at", F.explode(F.array("version", "next_version")))
        .where(F.col("compared_at").isNotNull())
        .groupBy("compared_at", "key")
        .agg(
            F.any_value(F.when(~is_new, F.col("value")), True).alias("old"),
            F.any_value(F.when(is_new, F.col("value")), True).alias("value"),
        )
        .where(~F.col("old").eqNullSafe(F.col("value")))
        .select(F.col("compared_at").alias("version"), "key", "value")
    )


def tables_as_of(changes: DataFrame, cutoffs: Column) -> DataFrame:
    """Return a snapshot (``as_of``) per element of ``cutoffs``, from changes with an earlier ts.

    History is first reduced to one change per key and period between cutoffs.
    """
    later_cutoffs = F.filter(cutoffs, lambda cutoff: F.col("ts") < cutoff)
    by_period_df = changes.withColumn("period", F.array_min(later_cutoffs))
    candidates_df = latest(
        by_period_df.where(F.col("ts") < F.array_max(cutoffs)), ["key", "period"]
    )
    per_cutoff_df = candidates_df.drop("period").withColumn(
        "as_of", F.explode(later_cutoffs)
    )
    return drop_tombstones(latest(per_cutoff_df, ["as_of", "key"]))
