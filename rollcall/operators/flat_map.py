"""Explode parent records into child records and retract children that are removed.

Results are keyed by the child, store the input record's key as ``parent`` and preserve any other
columns. ``sub`` indexes the changes emitted for one parent record, so parent records must have
unique ``seq`` values, as the records of a topic do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.ordering import Ordering, WindowFrame, nearest, total
from rollcall.operators.slices import Slices


@dataclass(frozen=True)
class Expansion:
    """Defines how a record is expanded into child records.

    ``children`` maps the record's key and value to an array and is never applied to a tombstone.
    ``child_key`` extracts the key from an element; by default the element is its own key. Prefer
    scalar keys to structs, which Spark compares pairwise, and add ``parent`` to the key afterwards.
    """

    children: Callable[[Column, Column], Column]
    child_key: Callable[[Column], Column] | None = None

    @classmethod
    def from_python(
        cls,
        split_fn: Callable[[Any, Any], Iterable[tuple]],
        key_type: str,
        value_type: str,
    ) -> Expansion:
        """Build an expansion from a Python function of key and value yielding (key, value) pairs.

        The function runs as an Arrow-optimized UDF, and each child is a struct of ``key`` and
        ``value``. Use it only for logic that cannot be written with column expressions.
        """

        @F.udf(
            returnType=f"array<struct<key: {key_type}, value: {value_type}>>",
            useArrow=True,
        )
        def children(key, value):
            # Spark evaluates a Python UDF even in a conditional branch that is not taken.
            return None if value is None else list(split_fn(key, value))

        return cls(children, lambda child: child["key"])

    def all_children(self) -> Column:
        value = F.col("value")
        return F.coalesce(
            F.when(value.isNotNull(), self.children(F.col("key"), value)), F.array()
        )

    def keyed_children(self) -> Column:
        return F.filter(
            self.all_children(), lambda child: self.key_of(child).isNotNull()
        )

    def key_set(self) -> Column:
        return F.array_distinct(self.keys_of(self.keyed_children()))

    def key_of(self, child: Column) -> Column:
        return self.child_key(child) if self.child_key else child

    def keys_of(self, children: Column) -> Column:
        return F.transform(children, self.key_of) if self.child_key else children


ENTRIES = Expansion(lambda key, value: value)
"""Identity expansion for a value that is already an array of keys."""


def flat_map(changes: DataFrame, expansion: Expansion) -> DataFrame:
    """Statelessly explode records into one row per child. Children with a null key are kept."""
    exploded = changes.select(
        "*", F.posexplode(expansion.all_children()).alias("_index", "_child")
    )
    child = F.col("_child")
    return _rekey(exploded, expansion.key_of(child), child).drop("_child")


def distinct_children(changes: DataFrame, expansion: Expansion) -> DataFrame:
    """Return one row for each distinct non-null child key of each record."""
    return flat_map(changes.withColumn("value", expansion.key_set()), ENTRIES)


def retracting_flat_map(
    changes: DataFrame, expansion: Expansion, slices: Slices | None = None
) -> DataFrame:
    """Return the changelog of child records, including retractions.

    Each record upserts all its children in order, then deletes the keys found only in the parent's
    previous record, in ascending order. A tombstone deletes the previous children in their
    original order.
    """
    keys = expansion.keys_of(F.col("_children"))
    prev_keys = _coalesce_to_empty_array("_earlier")
    parents = changes.withColumn("_children", expansion.keyed_children())
    parents = parents.withColumn("_deleted", F.col("value").isNull())
    parents = Ordering.of_changes(changes, slices).previous(parents, _earlier=keys)
    retracted_keys = F.when(F.col("_deleted"), prev_keys).otherwise(
        F.sort_array(F.array_except(prev_keys, keys))
    )
    # Retracted keys have no matching child, so arrays_zip pads them with nulls (tombstones).
    emitted = F.arrays_zip(F.concat(keys, retracted_keys).alias("key"), "_children")
    exploded = parents.select(
        *changes.columns, F.posexplode(emitted).alias("_index", "_change")
    )
    return _rekey(exploded, F.col("_change.key"), F.col("_change._children")).drop(
        "_change"
    )


def child_outcomes(
    changes: DataFrame, expansion: Expansion, slices: Slices | None = None
) -> DataFrame:
    """Return a cheaper changelog whose last change per child matches :func:`retracting_flat_map`.

    Each version of a parent is treated as fully retracted by the next version, just before that
    version's upserts (``sub`` -1). This avoids comparing versions, and only the latest version of
    a parent emits upserts.
    """
    parents = changes.withColumn("value", expansion.keyed_children())
    parents = Ordering.of_changes(changes, slices).following(
        parents, _next=F.struct("seq", "ts")
    )
    children = flat_map(parents, Expansion(ENTRIES.children, expansion.child_key))
    is_latest = F.col("_next").isNull()
    outcome_columns = {
        "value": F.when(is_latest, F.col("value")),
        "sub": F.when(is_latest, F.col("sub")).otherwise(-1),
        "seq": F.coalesce("_next.seq", "seq"),
        "ts": F.coalesce("_next.ts", "ts"),
    }
    return children.withColumns(outcome_columns).drop("_next")


def compare_child_sets(
    changes: DataFrame, expansion: Expansion, slices: Slices | None = None
) -> DataFrame:
    """Diff the child keys of each parent record against its previous record, at ``previous_seq``.

    Adds the arrays ``added``, ``kept`` and ``dropped`` of distinct child keys.
    """
    parents = Ordering.of_changes(changes, slices).previous(
        changes.withColumn("_keys", expansion.key_set()),
        _earlier=F.col("_keys"),
        previous_seq=F.col("seq"),
    )
    return _with_set_differences(parents)


def association_changes(
    changes: DataFrame,
    expansion: Expansion,
    slices: Slices | None = None,
    repeat: bool = True,
) -> DataFrame:
    """Return a changelog keyed by (``parent``, ``child``), so deletes are scoped to one parent.

    ``op`` is ``add``, ``keep`` or ``remove``. The value is true, or null for a removal. If
    ``repeat`` is false, unchanged pairs are omitted.
    """
    return _explode_associations(
        compare_child_sets(changes, expansion, slices), changes.columns, repeat
    )


def association_intervals(
    changes: DataFrame, expansion: Expansion, slices: Slices | None = None
) -> DataFrame:
    """Return one validity interval per run of consecutive parent records that contain a child.

    An interval starts at ``seq`` and ``ts`` and ends at ``to_seq`` and ``to_ts``, which are null
    while it is still open. ``n_versions`` is the number of parent records it covers.
    """
    ordering = Ordering.of_changes(changes, slices)
    parents = ordering.running(
        changes.withColumn("_keys", expansion.key_set()),
        {
            "_earlier": nearest(F.col("_keys"), WindowFrame.BEFORE),
            "version": total(F.lit(1), WindowFrame.BEFORE),
            "end_version": total(F.lit(1), WindowFrame.WHOLE),
        },
    )
    passthrough = [*changes.columns, "version", "end_version"]
    pairs = _explode_associations(
        _with_set_differences(parents), passthrough, repeat=False
    )
    intervals = ordering.following(pairs, end=F.struct("seq", "ts", "version"))
    return intervals.where(F.col("op") == "add").select(
        "key",
        "seq",
        "ts",
        F.col("end.seq").alias("to_seq"),
        F.col("end.ts").alias("to_ts"),
        (F.coalesce("end.version", "end_version") - F.col("version")).alias(
            "n_versions"
        ),
    )


def _with_set_differences(parents: DataFrame) -> DataFrame:
    keys = F.col("_keys")
    prev_keys = _coalesce_to_empty_array("_earlier")
    differences = {
        "added": F.array_except(keys, prev_keys),
        "kept": F.array_intersect(keys, prev_keys),
        "dropped": F.array_except(prev_keys, keys),
    }
    return parents.withColumns(differences).drop("_keys", "_earlier")


def _explode_associations(
    diffs: DataFrame, passthrough: list[str], repeat: bool
) -> DataFrame:
    op_by_column = {
        "added": "add",
        **({"kept": "keep"} if repeat else {}),
        "dropped": "remove",
    }
    tagged = (
        F.arrays_zip(
            F.col(column).alias("child"),
            F.array_repeat(F.lit(op), F.size(column)).alias("op"),
        )
        for column, op in op_by_column.items()
    )
    exploded = diffs.select(
        *passthrough, F.posexplode(F.concat(*tagged)).alias("_index", "_pair")
    )
    pair_columns = {
        "key": F.struct(F.col("key").alias("parent"), "_pair.child"),
        "value": F.when(F.col("_pair.op") != "remove", True),
        "sub": F.col("_index"),
        "op": F.col("_pair.op"),
    }
    return exploded.withColumns(pair_columns).drop("_index", "_pair")


def _rekey(df: DataFrame, key: Column, value: Column) -> DataFrame:
    child_columns = {
        "parent": F.col("key"),
        "key": key,
        "value": value,
        "sub": F.col("_index"),
    }
    return df.withColumns(child_columns).drop("_index")


def _coalesce_to_empty_array(column: str) -> Column:
    return F.coalesce(column, F.array())
