"""User-defined aggregates per group that support both additions and retractions.

A fold may be arbitrarily order-dependent, so a group's deltas are applied sequentially. Deltas are
batched into *blocks*, and blocks into *segments* (the ``stretch`` column), both of bounded size.
Each pass folds one segment of every group and feeds the aggregates into the next pass. The
intermediate rows are then computed per block, in parallel. A fold that declares a
:class:`MergeSpec` needs no sequential passes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum, auto
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from rollcall.functions.numbers import quotient
from rollcall.operators.ordering import Ordering, WindowFrame, total
from rollcall.operators.slices import Slices
from rollcall.operators.tables import latest
from rollcall.session import checkpoint_and_count, checkpoint

_BLOCK_DELTAS = 64
_STRETCH_BLOCKS = 512

FoldStep = Callable[[Column, Column], Column]
"""Takes the running aggregate and a member's value, and returns the next aggregate."""


class MergeSpec(Enum):
    """Properties of a fold that let Spark's built-in aggregates parallelize a hot group."""

    SUM = auto()
    """The aggregate is a number or a struct of numbers, and each member adds a fixed amount."""


@dataclass(frozen=True)
class Fold:
    """A retractable aggregate of any type, defined by column expressions.

    ``add`` and ``subtract`` return the type of ``initial``. A null result deletes the aggregate:
    nothing is subtracted from it, and the next addition starts from ``initial`` again.
    """

    initial: Column
    add: FoldStep
    subtract: FoldStep
    merge: MergeSpec | None = None

    def __post_init__(self):
        if not isinstance(self.merge, MergeSpec | None):
            raise TypeError("merge is a member of Merge; leave it out to fold in order")

    def after(self, aggregate: Column, old: Column, new: Column) -> Column:
        """Apply one delta to the aggregate: subtract the old value, then add the new one."""

        def add(acc: Column, member: Column) -> Column:
            added = self.add(F.coalesce(acc, self.initial), member)
            return F.when(member.isNull(), acc).otherwise(added)

        unchanged = F.when(old.isNull() | aggregate.isNull(), aggregate)
        return F.aggregate(
            F.array(new), unchanged.otherwise(self.subtract(aggregate, old)), add
        )

    def with_size(self) -> Fold:
        """Return a fold that tracks the group's ``size`` alongside this fold's ``value``.

        The aggregate is deleted when the group becomes empty.
        """

        def update(acc: Column, size_delta: int, old: Column, new: Column) -> Column:
            value = self.after(acc["value"], old, new)
            return F.struct(
                (acc["size"] + size_delta).alias("size"), value.alias("value")
            )

        def add(acc: Column, member: Column) -> Column:
            return update(acc, 1, _null_like(member), member)

        def subtract(acc: Column, member: Column) -> Column:
            return F.when(acc["size"] != 1, update(acc, -1, member, _null_like(member)))

        initial = F.struct(
            F.lit(0).cast("bigint").alias("size"), self.initial.alias("value")
        )
        return Fold(initial, add, subtract, self.merge)


def fold_changes(
    deltas: DataFrame, fold: Fold, slices: Slices | None = None
) -> DataFrame:
    """Replace each delta's ``value`` with its group's aggregate after that delta."""
    ordering = Ordering.of_changes(deltas, slices)
    columns = deltas.drop("old", "replaces").columns
    if fold.merge is MergeSpec.SUM:
        sums = _AdditiveAggregate(deltas, fold)
        summed = ordering.running(
            deltas, {name: total(increment) for name, increment in sums.effects.items()}
        )
        return summed.withColumn("value", sums.aggregate()).select(columns)

    blocks = checkpoint(_group_into_blocks(deltas.drop("replaces"), ordering))
    folded = _fold_segments(blocks, empty_aggregates(deltas, fold), fold)
    start_values = F.slice("aggregates", 1, F.size("aggregates") - 1)
    starts = folded.select(
        "key", "stretch", F.posexplode(start_values).alias("place", "start")
    )
    block_index = (F.col("stretch") * _STRETCH_BLOCKS + F.col("place")).alias("block")
    aggregates = _running(F.col("deltas"), F.col("start"), _apply_delta(fold))
    results = F.zip_with(
        "deltas",
        F.slice(aggregates, 2, _BLOCK_DELTAS),
        lambda delta, aggregate: delta.withField("value", aggregate),
    )
    seeded = blocks.join(starts.select("key", block_index, "start"), ["key", "block"])
    return seeded.select(F.inline(results)).select(columns)


def fold_deltas(
    aggregates: DataFrame, deltas: DataFrame, fold: Fold, slices: Slices | None = None
) -> DataFrame:
    """Incrementally update ``aggregates`` with new deltas. Returns ``key`` and ``value``."""
    aggregates = aggregates.select("key", "value")
    if fold.merge is MergeSpec.SUM:
        sums = _AdditiveAggregate(deltas, fold)
        prev_sums = aggregates.withColumns(sums.beyond_initial(F.col("value")))
        inputs = (
            df.select("key", *sums.effects)
            for df in (deltas.withColumns(sums.effects), prev_sums)
        )
        totals = (F.zeroifnull(F.sum(name)).alias(name) for name in sums.effects)
        summed = DataFrame.union(*inputs).groupBy("key").agg(*totals)
        return summed.select("key", sums.aggregate().alias("value"))

    blocks = _group_into_blocks(
        deltas.drop("replaces"), Ordering.of_changes(deltas, slices)
    )
    segment_results = _fold_segments(blocks, aggregates, fold).select(
        "key", "value", "stretch"
    )
    combined = segment_results.unionByName(aggregates.withColumn("stretch", F.lit(-1)))
    return latest(combined, order=["stretch"]).drop("stretch")


def empty_aggregates(deltas: DataFrame, fold: Fold) -> DataFrame:
    """Return an empty aggregate table, for folding a full history with :func:`fold_deltas`."""
    return deltas.select("key", fold.initial.alias("value")).limit(0)


def aggregate_columns(df: DataFrame) -> str:
    """Return the select expression for ``value``, expanding its fields if it is a struct."""
    return "value.*" if isinstance(df.schema["value"].dataType, StructType) else "value"


def _group_into_blocks(deltas: DataFrame, ordering: Ordering) -> DataFrame:
    numbered = ordering.running(deltas, {"_place": total(F.lit(1), WindowFrame.BEFORE)})
    indexed_delta = F.struct("_place", F.struct(*deltas.columns).alias("delta"))
    sorted_deltas = F.sort_array(F.collect_list(indexed_delta))["delta"].alias("deltas")
    block_index = quotient(F.col("_place"), _BLOCK_DELTAS).alias("block")
    return numbered.groupBy("key", block_index).agg(sorted_deltas)


def _fold_segments(blocks: DataFrame, aggregates: DataFrame, fold: Fold) -> DataFrame:
    """Compute each segment's ``aggregates`` at its block boundaries; ``value`` is the last one."""
    steps = F.transform(
        "deltas", lambda d: F.struct(d["old"].alias("old"), d["value"].alias("value"))
    )
    sorted_blocks = F.sort_array(
        F.collect_list(F.struct("block", steps.alias("steps")))
    )["steps"]
    segment_index = quotient(F.col("block"), _STRETCH_BLOCKS).alias("stretch")
    segments = blocks.groupBy("key", segment_index).agg(sorted_blocks.alias("blocks"))
    segments, n_extra_segments = checkpoint_and_count(segments, F.col("stretch") > 0)
    if n_extra_segments:
        # Sort so that each pass reads only its own segments.
        segments = checkpoint(segments.orderBy("stretch", F.xxhash64("key")))
    n_passes = segments.agg(F.max("stretch")).first()[0] + 1 if n_extra_segments else 1

    def apply_block(acc: Column, block: Column) -> Column:
        return F.aggregate(block, acc, _apply_delta(fold))

    results = []
    for i in range(n_passes):
        seeded = segments.where(F.col("stretch") == i).join(aggregates, "key", "left")
        running = _running(F.col("blocks"), F.col("value"), apply_block).alias(
            "aggregates"
        )
        folded = seeded.select("key", "stretch", running)
        results.append(
            checkpoint(folded.withColumn("value", F.element_at("aggregates", -1)))
        )
        aggregates = results[-1].select("key", "value")
    return reduce(DataFrame.union, results)


def _apply_delta(fold: Fold) -> FoldStep:
    return lambda acc, delta: fold.after(acc, delta["old"], delta["value"])


def _running(items: Column, initial: Column, step: FoldStep) -> Column:
    """Return a prefix scan: ``initial``, followed by the aggregate after each of ``items``."""

    def append_next(acc: Column, item: Column) -> Column:
        return F.concat(acc, F.array(step(F.element_at(acc, -1), item)))

    return F.aggregate(items, F.array(initial), append_next)


def _null_like(value: Column) -> Column:
    return F.when(F.lit(False), value)


class _AdditiveAggregate:
    """An additive aggregate flattened to one column per numeric field, relative to ``initial``."""

    def __init__(self, deltas: DataFrame, fold: Fold):
        self.initial = fold.initial
        self.type = deltas.select(fold.initial).schema[0].dataType
        self.effects = self.beyond_initial(
            fold.after(fold.initial, F.col("old"), F.col("value"))
        )

    def beyond_initial(self, aggregate: Column) -> dict[str, Column]:
        pairs = zip(
            _numeric_fields(aggregate, self.type),
            _numeric_fields(self.initial, self.type),
        )
        return {
            f"_sum_{i}": current - initial for i, (current, initial) in enumerate(pairs)
        }

    def aggregate(self) -> Column:
        sum_columns = iter(self.effects)

        def rebuild(base: Column, dtype: DataType) -> Column:
            if isinstance(dtype, StructType):
                return F.struct(
                    *(rebuild(base[f.name], f.dataType).alias(f.name) for f in dtype)
                )
            return (base + F.col(next(sum_columns))).cast(dtype)

        return rebuild(self.initial, self.type)


def _numeric_fields(value: Column, dtype: DataType) -> list[Column]:
    if isinstance(dtype, StructType):
        return [
            leaf
            for field in dtype
            for leaf in _numeric_fields(value[field.name], field.dataType)
        ]
    return [value]
