"""Stateful stages used to build streaming and incremental jobs.

Each stage takes the batch and a state name. Most operate on *net changes*: at most one change per
key per batch, which prevents a burst of updates from being amplified downstream. A net change
carries the maximum ``ts`` of the input records that caused it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators import joins
from rollcall.operators.flat_map import Expansion, distinct_children
from rollcall.operators.folding import Fold, fold_deltas, empty_aggregates
from rollcall.operators.group_versions import InitialGroupState, group_versions
from rollcall.operators.lookups import lookup_join
from rollcall.operators.ordering import POSITION
from rollcall.operators.slices import Slices
from rollcall.operators.tables import diff_tables, latest, drop_tombstones
from rollcall.streaming.state import Batch

GROUP_AND_MEMBER = ("key", "member")

_CHANGE_COLUMNS = ("value", *POSITION, "ts")
# Shard each child's parents across up to this many rows to support very large parent sets.
_NUM_PARENT_SHARDS = 1024


def with_history(batch: Batch, **changelogs: DataFrame) -> list[DataFrame]:
    """Prepend the last stored change for each affected key to each named changelog.

    Operators that look back at most one change can then run as they do in a batch job. ``is_new``
    marks changes from the current batch. A key is affected if it appears in any of the changelogs.
    """
    states = [batch.state(name, changes) for name, changes in changelogs.items()]
    affected_keys = reduce(
        DataFrame.union, (changes.select("key") for changes in changelogs.values())
    )
    previous_by_side = [state.before(affected_keys) for state in states]
    histories = []
    for side, (name, changes) in enumerate(changelogs.items()):
        new = drop_stale_changes(batch, name, changes, previous_by_side, side)
        states[side].save(latest(new))
        old = previous_by_side[side].withColumn("is_new", F.lit(False))
        histories.append(new.withColumn("is_new", F.lit(True)).unionByName(old))
    return histories


def drop_stale_changes(
    batch: Batch,
    name: str,
    changes: DataFrame,
    previous_by_side: Sequence[DataFrame],
    side: int = 0,
) -> DataFrame:
    """Return one side's ``changes`` that are newer than their key's previous change on every side.

    The rest are duplicates or late arrivals. Their output can no longer be determined, so they are
    recorded on the batch to be quarantined.
    """
    if not batch.number:
        return changes

    def position(side_index: int) -> Column:
        return F.struct(*POSITION, F.lit(side_index).alias("side"))

    high_water_marks = (
        df.select("key", position(i).alias("reached"))
        for i, df in enumerate(previous_by_side)
    )
    high_water_marks = (
        reduce(DataFrame.union, high_water_marks)
        .groupBy("key")
        .agg(F.max("reached").alias("reached"))
    )
    compared = batch.keep(
        f"{name}-compared", lookup_join(changes, high_water_marks, ["key"], "left")
    )
    is_newer = F.col("reached").isNull() | (position(side) > F.col("reached"))
    batch.overtaken.append(compared.where(~is_newer).select("key", "seq"))
    return compared.where(is_newer).select(changes.columns)


def join_tables(
    batch: Batch,
    name: str,
    left: DataFrame,
    right: DataFrame,
    joiner: joins.Joiner,
    right_order: Sequence[str] = POSITION,
) -> DataFrame:
    """Compute a join's net changes, with a ``previous`` column, from those of its two tables."""
    left_state = batch.state(f"{name}-left", left, order=POSITION)
    right_state = batch.state(f"{name}-right", right, order=right_order)
    left = left_state.save(left)
    right = right_state.save(right)
    affected_keys = _get_latest_timestamps(
        left.select("key", "ts").union(right.select("key", "ts"))
    )
    old_left, new_left = left_state.around(affected_keys, left)
    old_right, new_right = right_state.around(affected_keys, right)
    old = joins.table_join(old_left, old_right, joiner)
    previous = old.select("key", F.struct("value", *POSITION).alias("previous"))
    new = joins.table_join(new_left, new_right, joiner).drop("ts")
    return affected_keys.join(new, "key", "left").join(previous, "key", "left")


def join_children(
    batch: Batch,
    name: str,
    referenced: DataFrame,
    parents: DataFrame,
    expansion: Expansion,
    joiner: joins.Joiner,
) -> DataFrame:
    """Incrementally join each parent's children to the rows they reference.

    Inputs and output are net changes. The result is keyed by parent (``key``) and child
    (``member``). ``joiner`` takes the referenced value and the parent's key.
    """
    pair_changes = _diff_children(batch, f"{name}-parents", parents, expansion)
    pair_changes = batch.keep(f"{name}-relisted", pair_changes)
    referenced_state = batch.state(f"{name}-referenced", referenced, order=POSITION)
    referenced = referenced_state.save(referenced)
    updated_members = referenced.select(F.col("key").alias("member"), "ts")
    existing_pairs = _update_child_index(
        batch, f"{name}-pairs", pair_changes, updated_members
    )
    members = pair_changes.select("member").union(updated_members.select("member"))
    old, new = referenced_state.around(members.toDF("key"), referenced)
    old = old.select(F.col("key").alias("member"), F.col("value").alias("old"))
    new = new.select(F.col("key").alias("member"), F.col("value").alias("new"))

    def joined_value(listed_col: str, value_col: str) -> Column:
        is_joined = F.col(listed_col) & F.col(value_col).isNotNull()
        return F.when(is_joined, joiner(F.col(value_col), F.col("key")))

    return (
        lookup_join(
            _get_affected_pairs(pair_changes, existing_pairs),
            old.join(new, "member", "full"),
            ["member"],
        )
        .where(
            ~joined_value("was_listed", "old").eqNullSafe(
                joined_value("is_listed", "new")
            )
        )
        .select(
            *GROUP_AND_MEMBER, joined_value("is_listed", "new").alias("value"), "ts"
        )
    )


def collect_members(
    batch: Batch,
    name: str,
    deltas: DataFrame,
    order: Sequence[str],
    highest: Sequence[str] = ("ts",),
) -> DataFrame:
    """Apply net deltas and return each affected group's member list, or a tombstone if empty.

    For each delta column in ``highest``, the result holds the group's maximum across all batches.
    """
    entry = F.struct(*dict.fromkeys([*order, "member", "value"]))
    if batch.number:
        deltas = batch.keep(f"{name}-deltas", deltas)
    live_entry = F.when(F.col("value").isNotNull(), entry).alias("entry")
    entries = deltas.select("key", live_entry, *highest)

    def aggregate_members(df: DataFrame) -> DataFrame:
        members = F.sort_array(F.collect_list("entry")).alias("members")
        return df.groupBy("key").agg(members, *(F.max(c).alias(c) for c in highest))

    state = batch.state(name, aggregate_members(entries))
    previous = state.before(deltas)
    existing_members = previous.select("key", F.inline("members"))
    unchanged = existing_members.join(
        deltas, list(GROUP_AND_MEMBER), "left_anti"
    ).select("key", live_entry)
    carried_forward = unchanged.unionByName(
        previous.drop("members"), allowMissingColumns=True
    )
    member_lists = state.save(aggregate_members(entries.unionByName(carried_forward)))
    value = F.when(F.size("members") > 0, F.col("members.value")).alias("value")
    return member_lists.select("key", value, *highest)


def build_group_versions(
    batch: Batch, name: str, deltas: DataFrame, slices: Slices
) -> DataFrame:
    """Build every group version from the full set of deltas, continuing from previous batches."""
    deltas = batch.keep(
        f"{name}-deltas", deltas.select(*GROUP_AND_MEMBER, *_CHANGE_COLUMNS, "replaces")
    )
    counts = deltas.groupBy("key").agg(F.count("*").alias("n_versions"))

    def summarize_groups(members: DataFrame, counts: DataFrame) -> DataFrame:
        members_agg = F.collect_list(F.struct("member", *_CHANGE_COLUMNS)).alias(
            "members"
        )
        member_lists = (
            drop_tombstones(latest(members, GROUP_AND_MEMBER))
            .groupBy("key")
            .agg(members_agg)
        )
        totals = counts.groupBy("key").agg(F.sum("n_versions").alias("n_versions"))
        return totals.join(member_lists, "key", "left")

    state = batch.state(name, summarize_groups(deltas, counts))
    previous = state.before(deltas)
    existing_members = previous.select("key", F.inline("members"))
    previous_counts = previous.drop("members")
    state.save(
        summarize_groups(
            existing_members.union(deltas.drop("replaces")),
            previous_counts.union(counts),
        )
    )
    slices = slices.for_hot_keys(deltas, existing_members)
    return group_versions(
        deltas, slices, continuing=InitialGroupState(existing_members, previous_counts)
    )


def folded(
    batch: Batch, name: str, deltas: DataFrame, fold: Fold, slices: Slices
) -> DataFrame:
    """Apply all deltas to their groups' aggregates, and return the aggregates that change.

    Only changed members are read, so the cost is independent of group size. A group that becomes
    empty gets a tombstone and its aggregate is reset.
    """
    deltas = batch.keep(f"{name}-deltas", deltas)
    fold = fold.with_size()
    state = batch.state(name, empty_aggregates(deltas, fold))
    before = state.before(deltas)
    after = fold_deltas(before, deltas, fold, slices)
    after = state.save(
        after.withColumn("value", F.when(F.col("value.size") > 0, F.col("value")))
    )
    changed = diff_tables(*(df.select("key", "value.value") for df in (before, after)))
    return changed.drop("old").join(_get_latest_timestamps(deltas), "key")


def _get_latest_timestamps(changes: DataFrame) -> DataFrame:
    return changes.groupBy("key").agg(F.max("ts").alias("ts"))


def _diff_children(
    batch: Batch, name: str, parents: DataFrame, expansion: Expansion
) -> DataFrame:
    """Return the parent-child pairs that were added (``value`` is true) or removed."""

    def extract_pairs(table: DataFrame) -> DataFrame:
        pairs = distinct_children(table, expansion).select("parent", "key", F.lit(True))
        return pairs.toDF(*GROUP_AND_MEMBER, "value")

    state = batch.state(name, parents, order=POSITION)
    parents = state.save(parents)
    before, after = state.around(parents, parents)
    pair_changes = diff_tables(
        extract_pairs(before), extract_pairs(after), GROUP_AND_MEMBER
    ).drop("old")
    return lookup_join(pair_changes, parents.select("key", "ts"), ["key"])


def _update_child_index(
    batch: Batch, name: str, pair_changes: DataFrame, requested: DataFrame
) -> DataFrame:
    """Update the child-to-parent index and return the previous pairs of ``requested`` children."""
    shard_key = ["member", "shard"]
    shard = F.pmod(F.xxhash64("key"), F.lit(_NUM_PARENT_SHARDS)).alias("shard")
    updates = pair_changes.groupBy("member", shard).agg(
        F.collect_list(F.when(F.col("value"), F.col("key"))).alias("added"),
        F.collect_list("key").alias("relisted"),
    )
    updated_shards = updates.select(shard_key)
    shard_index = batch.state(
        f"{name}-shards", _collect_shards_by_member(updated_shards), key=["member"]
    )
    members = updated_shards.select("member").union(requested.select("member"))
    existing_shards = shard_index.before(members).select(
        "member", F.explode("shards").alias("shard")
    )
    shard_index.save(_collect_shards_by_member(existing_shards.union(updated_shards)))

    requested = existing_shards.join(requested, "member")
    shard_state = batch.state(
        name, updates.select(*shard_key, F.col("added").alias("parents")), key=shard_key
    )
    previous = shard_state.before(updated_shards.union(requested.select(shard_key)))
    parents = F.coalesce(
        F.concat(F.array_except("parents", "relisted"), "added"), "added"
    )
    shard_state.save(
        updates.join(previous, shard_key, "left").select(
            *shard_key, parents.alias("parents")
        )
    )
    return previous.join(requested, shard_key).select(
        F.explode("parents").alias("key"), "member", "ts"
    )


def _collect_shards_by_member(shards: DataFrame) -> DataFrame:
    return shards.groupBy("member").agg(F.collect_set("shard").alias("shards"))


def _get_affected_pairs(
    pair_changes: DataFrame, existing_pairs: DataFrame
) -> DataFrame:
    """Compute ``was_listed`` and ``is_listed`` per pair. Unchanged existing pairs remain listed."""
    is_listed = F.col("value").isNotNull()
    return (
        pair_changes.withColumn("was_listed", ~is_listed)
        .unionByName(
            existing_pairs.withColumns(
                {"was_listed": F.lit(True), "value": F.lit(True)}
            )
        )
        .groupBy(*GROUP_AND_MEMBER)
        .agg(
            F.bool_and("was_listed").alias("was_listed"),
            F.bool_and(is_listed).alias("is_listed"),
            F.max("ts").alias("ts"),
        )
    )
