"""Join operators for tables and their changelogs.

When two changes have the same position, the left one is ordered first. In a foreign-key join, the
left side is the referenced table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.numbers import quotient
from rollcall.operators.lookups import lookup_join
from rollcall.operators.ordering import POSITION, Ordering, WindowFrame, nearest, total
from rollcall.operators.ranges import explode_range
from rollcall.operators.slices import Slices
from rollcall.session import get_changelog_codec, checkpoint

Joiner = Callable[[Column, Column], Column]
"""Combines the left and right values into the joined value."""

ForeignKeyExtractor = Callable[[Column], Column]
"""Extracts the foreign key from a referencing row's own key."""

_CHANGES_PER_BLOCK = 256


def table_join(left: DataFrame, right: DataFrame, joiner: Joiner) -> DataFrame:
    """Inner join two tables on their key, keeping the later position and the greater ``ts``."""
    joined = _pack_records(left, "left").join(_pack_records(right, "right"), "key")
    position = F.greatest(_position("left"), _position("right"))
    return joined.select(
        "key",
        joiner(F.col("left.value"), F.col("right.value")).alias("value"),
        *(position[name].alias(name) for name in POSITION),
        F.greatest("left.ts", "right.ts").alias("ts"),
    )


def interleave(
    left: DataFrame, right: DataFrame, slices: Slices | None = None
) -> DataFrame:
    """Merge two changelogs, adding the state of both tables before and after each change.

    ``from_left`` indicates which side changed. ``left`` and ``right`` hold each table's record
    after the change, and ``left_before`` and ``right_before`` the record just before it, as structs
    of ``value``, ``seq``, ``sub`` and ``ts``. Other columns of both changelogs are preserved.
    """
    merged = _union_sides(left, right)
    from_left = F.col("from_left")
    records = {
        "left": F.when(
            from_left, F.struct(F.col("left").alias("value"), *POSITION, "ts")
        ),
        "right": F.when(
            ~from_left, F.struct(F.col("right").alias("value"), *POSITION, "ts")
        ),
    }
    before = {
        f"{side}_before": nearest(record, WindowFrame.BEFORE)
        for side, record in records.items()
    }
    after = {
        side: F.coalesce(record, f"{side}_before") for side, record in records.items()
    }
    return (
        Ordering.of_changes(merged, slices).running(merged, before).withColumns(after)
    )


def table_join_changes(
    left: DataFrame, right: DataFrame, joiner: Joiner, slices: Slices | None = None
) -> DataFrame:
    """Return the changelog of :func:`table_join`.

    A change, even a no-op, is emitted if and only if its key exists in the other table. The result
    includes ``from_left``, as well as ``previous`` so that it can be regrouped without a shuffle.
    """
    states = interleave(left, right, slices)
    other_is_live = F.when(F.col("from_left"), _is_live("right")).otherwise(
        _is_live("left")
    )
    prev_position = F.greatest(_position("left_before"), _position("right_before"))
    joined_columns = {
        "value": _joined_value("left", "right", joiner),
        "ts": F.greatest("left.ts", "right.ts"),
        "previous": prev_position.withField(
            "value", _joined_value("left_before", "right_before", joiner)
        ),
    }
    return (
        states.where(other_is_live)
        .withColumns(joined_columns)
        .drop("left", "right", "left_before", "right_before")
    )


def enrich(
    changes: DataFrame, lookup: DataFrame, joiner: Joiner, slices: Slices | None = None
) -> DataFrame:
    """Left join each change to its key's value in ``lookup`` as of the change's position.

    The lookup value, or null if there is none, is also returned as ``looked_up``. Tombstones are
    preserved.
    """
    states = interleave(changes, lookup.select("key", "value", *POSITION, "ts"), slices)
    value = F.col("left.value")
    lookup_value = F.col("right.value")
    return (
        states.where("from_left")
        .withColumn("value", F.when(value.isNotNull(), joiner(value, lookup_value)))
        .select(*changes.columns, lookup_value.alias("looked_up"))
    )


def foreign_key_join(
    referenced: DataFrame,
    referencing: DataFrame,
    foreign_key: ForeignKeyExtractor,
    joiner: Joiner,
) -> DataFrame:
    """Join each referencing row to its target, keeping its own key. Adds ``referenced_seq``."""
    left = _pack_records(referenced, "left").withColumnRenamed("key", "_target")
    right = _pack_records(referencing, "right").withColumn(
        "_target", foreign_key(F.col("key"))
    )
    return lookup_join(right, left, ["_target"]).select(
        "key",
        joiner(F.col("left.value"), F.col("right.value")).alias("value"),
        F.col("left.seq").alias("referenced_seq"),
    )


def foreign_key_join_changes(
    referenced: DataFrame,
    referencing: DataFrame,
    foreign_key: ForeignKeyExtractor,
    joiner: Joiner,
    slices: Slices | None = None,
) -> DataFrame:
    """Return the changelog of :func:`foreign_key_join`.

    A change to a referencing row is emitted if its target is live. A change to a referenced row,
    even a repeated delete, fans out to every live row that references it, with ``from_left`` set.
    """
    target_key = foreign_key(F.col("key"))
    merged = _union_sides(
        referenced.select(F.col("key").alias("target"), "value", *POSITION, "ts"),
        referencing.select(target_key.alias("target"), "key", "value", *POSITION, "ts"),
    )
    from_left = F.col("from_left")
    slices = Ordering.of_changes(merged, slices, ["target"]).slices
    merged, target_slices = slices.narrowed(merged, "target")
    by_target = Ordering(["target"], POSITION, target_slices)
    measures = {
        "current": nearest(
            F.when(from_left, F.struct("left", "ts")), WindowFrame.BEFORE
        ),
        "number": total(from_left.cast("int"), WindowFrame.BEFORE),
        "n_changes": total(from_left.cast("int"), WindowFrame.WHOLE),
    }
    states = by_target.running(merged, measures).withColumns(
        {
            "left": F.when(from_left, F.col("left")).otherwise(F.col("current.left")),
            "left_ts": F.when(~from_left, F.col("current.ts")),
        }
    )
    states = checkpoint(
        states.drop("current"), compression=get_changelog_codec(states.sparkSession)
    )
    left_changes = states.where(from_left)
    right_changes = states.where(~from_left)
    matched = right_changes.where(F.col("left").isNotNull())
    matched = matched.withColumn("ts", F.greatest("ts", "left_ts"))
    fanned_out = _fan_out(left_changes, right_changes, slices)
    left, right = F.col("left"), F.col("right")
    return fanned_out.unionByName(matched.select(fanned_out.columns)).select(
        "key",
        F.when(left.isNotNull() & right.isNotNull(), joiner(left, right)).alias(
            "value"
        ),
        *POSITION,
        "ts",
        "from_left",
    )


def _fan_out(
    left_changes: DataFrame, right_changes: DataFrame, slices: Slices
) -> DataFrame:
    """Join each change of a target to the referencing rows that are live at its position.

    A target's changes are numbered, so each referencing row is valid for an interval of numbers.
    Binning this range join into blocks keeps the work proportional to the output, even for a hot
    target.
    """
    with_later_changes = right_changes.where(F.col("number") < F.col("n_changes"))
    by_key = Ordering(["key"], POSITION, slices.for_hot_keys(with_later_changes))
    intervals = by_key.following(with_later_changes, end=F.col("number"))
    intervals = intervals.where(F.col("right").isNotNull()).select(
        "target",
        "key",
        "right",
        F.col("ts").alias("right_ts"),
        F.col("number").alias("first"),
        (F.coalesce("end", "n_changes") - 1).alias("last"),
    )
    first = F.col("first")
    last = F.col("last")
    change_index = F.col("number")
    intervals = explode_range(
        intervals.where(first <= last), "block", _block_index(first), _block_index(last)
    )
    changes = left_changes.drop("key", "right").withColumn(
        "block", _block_index(change_index)
    )
    return (
        changes.join(intervals, ["target", "block"])
        .where(change_index.between(first, last))
        .withColumn("ts", F.greatest("ts", "right_ts"))
        .select("key", "left", "right", *POSITION, "ts", "from_left")
    )


def _block_index(change_index: Column) -> Column:
    return quotient(change_index, _CHANGES_PER_BLOCK)


def _merged_sub(side: str) -> Column:
    """Make ``sub`` even on the left side and odd on the right, so that positions stay unique."""
    return F.col("sub") * 2 + int(side == "right")


def _union_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    def tag_side(changes: DataFrame, side: str) -> DataFrame:
        side_columns = {"sub": _merged_sub(side), "from_left": F.lit(side == "left")}
        return changes.withColumnRenamed("value", side).withColumns(side_columns)

    return tag_side(left, "left").unionByName(
        tag_side(right, "right"), allowMissingColumns=True
    )


def _pack_records(table: DataFrame, side: str) -> DataFrame:
    record = F.struct("value", "seq", _merged_sub(side).alias("sub"), "ts")
    return table.select("key", record.alias(side))


def _position(record: str) -> Column:
    return F.struct(*(f"{record}.{name}" for name in POSITION))


def _is_live(record: str) -> Column:
    return F.col(f"{record}.value").isNotNull()


def _joined_value(left: str, right: str, joiner: Joiner) -> Column:
    value = joiner(F.col(f"{left}.value"), F.col(f"{right}.value"))
    return F.when(_is_live(left) & _is_live(right), value)
