"""Group a table by a key derived from its values.

Regrouping converts a changelog into **deltas**. A delta is keyed by the group and records that its
``member`` is removed with the value ``old``, added with ``value``, or both. ``replaces`` is the
position of the delta that added ``old``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.numbers import quotient
from rollcall.operators.ordering import (
    POSITION,
    Ordering,
    WindowFrame,
    highest,
    nearest,
    total,
)
from rollcall.operators.slices import Slices
from rollcall.session import checkpoint

GroupKeySelector = Callable[[Column], Column]
"""Extracts the group key from a value. Null means no group."""


def rekey(changes: DataFrame, key_selector: GroupKeySelector) -> DataFrame:
    """Key each row by its group and keep its original key as ``member``.

    Tombstones have no group key and are dropped; use :func:`regroup` to propagate deletes.
    """
    key_columns = {"member": F.col("key"), "key": _group(F.col("value"), key_selector)}
    return changes.withColumns(key_columns).where(F.col("key").isNotNull())


def regroup(changes: DataFrame, key_selector: GroupKeySelector) -> DataFrame:
    """Convert a changelog with a ``previous`` column into deltas. Other columns are preserved.

    An update within a group produces one delta. A move between groups produces two, indexed by
    ``leg``: a removal from the old group, then an addition to the new one.
    """
    old, new = F.col("previous.value"), F.col("value")
    old_group = _group(old, key_selector)
    new_group = _group(new, key_selector)
    leaves_group = old_group.isNotNull() & ~old_group.eqNullSafe(new_group)
    group_keys = F.when(leaves_group, F.array(old_group, new_group)).otherwise(
        F.array(new_group)
    )
    group = F.col("_group")
    delta_columns = {
        "member": F.col("key"),
        "key": group,
        "old": F.when(group == old_group, old),
        "value": F.when(group == new_group, new),
        "replaces": F.when(
            group == old_group, F.struct("previous.seq", "previous.sub")
        ),
    }
    return (
        changes.select("*", F.posexplode(group_keys).alias("leg", "_group"))
        .where(group.isNotNull())
        .withColumns(delta_columns)
        .drop("previous", "_group")
    )


def map_members(deltas: DataFrame, mapper: Callable[[Column], Column]) -> DataFrame:
    """Apply ``mapper`` to each delta's ``old`` and ``value``, preserving nulls."""
    return deltas.withColumns(
        {
            name: F.when(F.col(name).isNotNull(), mapper(F.col(name)))
            for name in ("old", "value")
        }
    )


def member_count_delta() -> Column:
    """Return a delta's net change to its group's member count."""
    return F.col("value").isNotNull().cast("int") - F.col("old").isNotNull().cast("int")


def collect_members(
    members: DataFrame, order: Sequence[str] = POSITION, key: Sequence[str] = ("key",)
) -> DataFrame:
    """Collect each group's member values into one array, sorted ascending by ``order``.

    Each group is published as one record, so it must fit in a single row. For larger groups, use
    :func:`collect_pages` or :mod:`rollcall.operators.folding`.
    """
    sorted_members = F.sort_array(F.collect_list(F.struct(*order, "value")))
    return members.groupBy(*key).agg(sorted_members["value"].alias("value"))


def member_count() -> Column:
    """Return the length of a group's member list as ``n_members``, or 0 for a tombstone."""
    return F.zeroifnull(F.array_size("value")).cast("bigint").alias("n_members")


def collect_pages(members: DataFrame, page_size: int) -> DataFrame:
    """Paginate each group's members in ascending ``member`` order, with a zero-based ``page_no``.

    Each page has the arrays ``members`` and ``value``. Groups may be of any size.
    """
    if page_size < 1:
        raise ValueError(f"a page holds at least one member, not {page_size}")
    members = checkpoint(members.select("key", "member", "value"))
    ordering = Ordering(["key"], ["member"], Slices.sample(members, "key", "member"))
    page = F.sort_array(F.collect_list(F.struct("member", "value")))
    return (
        ordering.numbered(members, "place")
        .groupBy("key", quotient(F.col("place"), page_size).alias("page_no"))
        .agg(page["member"].alias("members"), page["value"].alias("value"))
    )


def find_emptied_groups(deltas: DataFrame, slices: Slices | None = None) -> DataFrame:
    """Return the deltas that empty a group. ``revived_seq`` is the ``seq`` of its next addition."""
    add_seq = F.when(F.col("value").isNotNull(), F.col("seq"))
    measures = {
        "_size": total(member_count_delta()),
        "revived_seq": nearest(add_seq, WindowFrame.AFTER),
    }
    with_size = Ordering.of_changes(deltas, slices).running(deltas, measures)
    return with_size.where(F.col("_size") == 0).drop("_size")


def with_group_timestamp(deltas: DataFrame, slices: Slices | None = None) -> DataFrame:
    """Set each delta's ``ts`` to the running maximum since its group was last empty."""
    with_max_ts = Ordering.of_changes(deltas, slices).running(
        deltas,
        {"_size": total(member_count_delta())},
        {"_life": total((F.col("_size") == 0).cast("int"), WindowFrame.BEFORE)},
        {"_clock": highest(F.struct("_life", "ts"))},
    )
    return with_max_ts.withColumn("ts", F.col("_clock.ts")).select(deltas.columns)


def _group(value: Column, key_selector: GroupKeySelector) -> Column:
    return F.when(value.isNotNull(), key_selector(value))
