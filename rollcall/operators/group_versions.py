"""Build the full version history of each group's member list.

Replaying a group's deltas sequentially would put its whole history in one task. Instead, the
group's versions are numbered, which gives each member a validity interval of version numbers.
Versions are then built in blocks, each from only the intervals that overlap it. Blocks are
independent, so a hot group is distributed across the cluster, and the materialized lists, by far
the largest data, are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.numbers import quotient
from rollcall.operators.lookups import lookup_join
from rollcall.operators.ordering import POSITION, Ordering, WindowFrame, total
from rollcall.operators.ranges import explode_range
from rollcall.operators.slices import Slices

_VERSIONS_PER_BLOCK = 32
# Each task gets the same number of pages, full or not, so the page size bounds the task skew.
_INTERVALS_PER_PAGE = 8


@dataclass(frozen=True)
class InitialGroupState:
    """The state of each group before new deltas are applied.

    ``members`` holds the deltas that added the current members, and ``versions`` holds the number
    of existing versions for each ``key`` as ``value``.
    """

    members: DataFrame
    versions: DataFrame


def group_versions(
    deltas: DataFrame,
    slices: Slices | None = None,
    *,
    member_order: Sequence[str] = POSITION,
    once_per: Sequence[str] = (),
    skip_unchanged: bool = False,
    continuing: InitialGroupState | None = None,
    store: bool = False,
) -> DataFrame:
    """Return the group changelog: the full member list after each delta, or a tombstone if empty.

    ``version`` numbers a group's rows from 1. Unless it resumes from an earlier state, the result
    is sorted by key and version.

    :param member_order: delta columns to sort each list by; by default the latest update is last.
    :param once_per: delta columns; among a group's deltas with equal values in these columns, only
        the last is published. The result keeps these columns.
    :param skip_unchanged: omit versions whose list equals that of the previous version.
    :param continuing: the state to resume from; by default, groups start empty.
    :param store: write the deltas to shared storage first, so that only hot groups are sliced.
    """
    slices = Ordering.of_changes(deltas, slices).slices
    meta_columns = list(dict.fromkeys([*POSITION, "ts", *once_per]))

    def build_blocks(df: DataFrame, slices: Slices) -> DataFrame:
        versioned = _assign_versions(_mark_for_publishing(df, slices, once_per), slices)
        blocks = _build_version_blocks(
            _build_validity_intervals(versioned, member_order, meta_columns), slices
        )
        return _drop_unchanged_versions(blocks, slices) if skip_unchanged else blocks

    if store:
        sort_columns = (name.partition(".")[0] for name in member_order)
        required_columns = dict.fromkeys(
            ["key", "value", "replaces", *meta_columns, *sort_columns]
        )
        deltas, slices = slices.narrowed(deltas.select(*required_columns))
    deltas = deltas.withColumn("is_published", F.lit(True))
    if continuing:
        existing_members = continuing.members.withColumn("is_published", F.lit(False))
        deltas = deltas.unionByName(existing_members, allowMissingColumns=True)
    if slices.index is None:
        # For unsliced groups, all windows and aggregations that build the blocks share one shuffle.
        deltas = deltas.repartition("key")
    blocks = _repartition_blocks(
        slices.apply(build_blocks, deltas, ["key"]), slices, meta_columns
    )
    if continuing:
        blocks = lookup_join(
            blocks, continuing.versions.toDF("key", "earlier"), ["key"], "left"
        )
        version_offset = F.col("versions_before") + F.zeroifnull("earlier")
        blocks = blocks.withColumn("versions_before", version_offset)
    blocks = blocks.sortWithinPartitions("key", "block")
    versions = blocks.select("*", F.posexplode("stamps").alias("index", "stamp"))
    versions = versions.withColumn("value", _members_at(F.col("stamp.version")))
    return versions.select(
        "key",
        F.when(F.size("value") > 0, F.col("value")).alias("value"),
        *(f"stamp.{name}" for name in meta_columns),
        (F.col("versions_before") + F.col("index") + 1).alias("version"),
    )


def _mark_for_publishing(
    deltas: DataFrame, slices: Slices, once_per: Sequence[str]
) -> DataFrame:
    if not once_per:
        return deltas
    # A single input record produces too few deltas to need slicing.
    slices = Slices() if "seq" in once_per else slices
    ordering = Ordering(["key", "is_published", *once_per], POSITION, slices)
    with_successor = ordering.following(deltas, successor=F.col("seq"))
    return with_successor.withColumn(
        "is_published", F.col("is_published") & F.isnull("successor")
    )


def _assign_versions(deltas: DataFrame, slices: Slices) -> DataFrame:
    """Assign each delta the first ``version`` in which it takes effect."""
    ordering = Ordering(["key"], POSITION, slices)
    increment = F.col("is_published").cast("int")
    measures = {
        "version": total(increment, WindowFrame.BEFORE),
        "n_versions": total(increment, WindowFrame.WHOLE),
    }
    return ordering.running(deltas, measures).withColumn(
        "version", F.col("version") + 1
    )


def _build_validity_intervals(
    deltas: DataFrame, member_order: Sequence[str], meta_columns: Sequence[str]
) -> DataFrame:
    """Return the version interval [``since``, ``until``) in which each delta's value is valid."""
    is_start = F.col("role") == 0
    interval_start = F.struct(
        F.struct(*member_order).alias("rank"),
        F.col("version").alias("since"),
        "value",
        "n_versions",
        F.when(F.col("is_published"), F.struct("version", *meta_columns)).alias(
            "stamp"
        ),
    )
    endpoints = F.posexplode(F.array(F.struct(*POSITION), "replaces")).alias(
        "role", "stay"
    )
    paired = (
        deltas.select("*", endpoints)
        .where(F.col("stay").isNotNull())
        .groupBy("key", "stay")
        .agg(
            F.any_value(F.when(is_start, interval_start), True).alias("opening"),
            F.max(F.when(~is_start, F.col("version"))).alias("until"),
        )
        .select("key", "opening.*", "until")
    )
    until = F.when(F.col("value").isNull(), F.col("since")).otherwise(
        F.coalesce("until", F.col("n_versions") + 1)
    )
    intervals = paired.withColumn("until", until).drop("n_versions")
    return intervals.where(_is_nonempty_interval() | F.col("stamp").isNotNull())


def _build_version_blocks(intervals: DataFrame, slices: Slices) -> DataFrame:
    """Return one row per block, with its version metadata (``stamps``) and intervals (``stays``).

    An interval is also included in the block of the version that closes it, so that each version
    can be compared with the previous one.
    """
    first_block = _block_index(F.col("since"))
    last_block = _block_index(F.col("until"))
    # Sliced intervals were just shuffled by their own position, so long ones are already spread out.
    intervals = explode_range(
        intervals, "block", first_block, last_block, deal_out=False
    )
    if slices.index is not None:
        intervals = intervals.repartition("key", "block")
    interval = F.when(
        _is_nonempty_interval(), F.struct("rank", "since", "until", "value")
    )
    version_meta = F.when(F.col("block") == first_block, F.col("stamp"))
    return (
        intervals.groupBy("key", "block")
        .agg(
            F.sort_array(F.collect_list(interval)).alias("stays"),
            F.sort_array(F.collect_list(version_meta)).alias("stamps"),
        )
        .withColumn("versions_before", F.col("block") * _VERSIONS_PER_BLOCK)
    )


def _drop_unchanged_versions(blocks: DataFrame, slices: Slices) -> DataFrame:
    def has_changed(version_meta: Column) -> Column:
        return _members_at(version_meta["version"]) != _members_at(
            version_meta["version"] - 1
        )

    def hash_endpoints(field: str) -> Column:
        return F.transform(
            "stays", lambda interval: F.xxhash64(interval[field], interval["value"])
        )

    # Compare lists only in blocks where some version removes and re-adds the same value, or
    # neither adds nor removes a member.
    has_reinserts = F.arrays_overlap(hash_endpoints("since"), hash_endpoints("until"))
    noop_versions = F.array_except(
        "stamps.version", F.concat("stays.since", "stays.until")
    )
    changed = F.when(
        has_reinserts | (F.size(noop_versions) > 0), F.filter("stamps", has_changed)
    )
    blocks = blocks.where(F.size("stamps") > 0).withColumns(
        {"seq": F.get("stamps", 0)["seq"], "stamps": F.coalesce(changed, "stamps")}
    )
    measures = {"versions_before": total(F.size("stamps"), WindowFrame.BEFORE)}
    return Ordering(["key"], ["block"], slices).running(blocks, measures)


def _repartition_blocks(
    blocks: DataFrame, slices: Slices, meta_columns: Sequence[str]
) -> DataFrame:
    """Range-partition the blocks across tasks.

    Each block is split into pages for the shuffle, so that its row count is proportional to the
    size of its output lists. Pages use one array per field, which takes far fewer bytes than an
    array of structs.
    """
    fields = {
        "stays": ["since", "until", "value"],
        "stamps": ["version", *meta_columns],
    }
    arrays = {
        c: [F.col(c)[name].alias(name) for name in names] for c, names in fields.items()
    }
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("stays"), F.lit(1)), F.lit(_INTERVALS_PER_PAGE)
    )
    pages = F.transform(
        starts, lambda start: F.slice("stays", start, _INTERVALS_PER_PAGE)
    )
    block_columns = ["key", "block", "versions_before"]
    sorted_pages = F.sort_array(F.collect_list(F.struct("page", "stays")))
    return (
        blocks.select(
            *block_columns, "stamps", F.posexplode(pages).alias("page", "stays")
        )
        .withColumns({c: F.struct(*field_arrays) for c, field_arrays in arrays.items()})
        .withColumn("stamps", F.when(F.col("page") == 0, F.col("stamps")))
        .repartitionByRange(*slices.partitioning("key", "block"))
        .withColumns(
            {c: F.arrays_zip(*field_arrays) for c, field_arrays in arrays.items()}
        )
        .groupBy(*block_columns)
        .agg(
            F.flatten(sorted_pages["stays"]).alias("stays"),
            F.flatten(F.collect_list("stamps")).alias("stamps"),
        )
    )


def _members_at(version: Column) -> Column:
    active_intervals = F.filter(
        "stays", lambda x: (x["since"] <= version) & (version < x["until"])
    )
    return active_intervals["value"]


def _is_nonempty_interval() -> Column:
    return F.col("since") < F.col("until")


def _block_index(version: Column) -> Column:
    return quotient(version - 1, _VERSIONS_PER_BLOCK)
