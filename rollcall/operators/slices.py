"""Split a sort order into ranges of about equal size (slices) to spread hot keys across tasks.

Slices affect how work is distributed, never the result. An operator that is given none samples its
own input, which recomputes that input. In a chain of operators, sample the raw input once and
pass the slices along.

A sliced window shuffles its rows up to three times. If the input is materialized, and so is cheap
to read again, slicing can be restricted to its hot keys; all other rows are then shuffled once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rollcall.session import get_changelog_codec, checkpoint

MAX_UNSLICED_ROWS = "spark.rollcall.maxUnslicedRows"
"""Config key for the maximum number of input rows one task may receive if they all share a key."""

_DEFAULT_MAX_UNSLICED_ROWS = 10_000
_SLICES_PER_TASK = 4
_MAX_SLICES = 2**16
_SAMPLES_PER_SLICE = 16
# A key is hot above this multiple of the mean rows per task. Below it, extra shuffles don't pay off.
_SKEW_FACTOR = 1.5
# The number of changes that fit in a task's memory through several sorts without spilling.
_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class Slices:
    """A range partitioning of a sort order. ``index`` is any expression non-decreasing in it.

    Without an index there is a single slice, and regular windows are used. ``hot_keys`` holds the
    hashes of the keys to slice; if it is ``None``, all keys are sliced. ``n_tasks`` is the number
    of partitions to use, or ``None`` to let Spark decide.
    """

    index: Column | None = None
    sampled_key_is_even: bool = False
    hot_keys: tuple[int, ...] | None = None
    n_tasks: int | None = None

    @classmethod
    def sample(cls, df: DataFrame, *order: str) -> Slices:
        """Estimate slice boundaries from a sample of the ``order`` columns. Reads ``df`` eagerly.

        The sample size depends on the number of shuffle partitions, not on the data volume.
        """
        return _build_slices_from_sample(df, df.count(), order, key=())

    @classmethod
    def sample_if_large(
        cls,
        df: DataFrame,
        *order: str,
        key: Sequence[str] = (),
        weight: str | None = None,
    ) -> Slices:
        """Like :meth:`sample`, but a small input, such as a micro-batch, stays in one slice.

        The same sample detects skew in the ``key`` columns. A ``weight`` column gives the number
        of rows each row expands to, so that a few long lists are not mistaken for a small input.
        """
        limit = int(
            df.sparkSession.conf.get(MAX_UNSLICED_ROWS, str(_DEFAULT_MAX_UNSLICED_ROWS))
        )
        n_rows = size = df.count()
        if weight and 0 < n_rows <= limit:
            (size,) = df.agg(F.sum(weight)).first()
        return (
            _build_slices_from_sample(df, n_rows, order, key) if size > limit else cls()
        )

    def for_sampled_key(self) -> Slices:
        """Return the slices for a window over the sampled key: a single one if no key is hot."""
        return Slices() if self.sampled_key_is_even else self

    def for_hot_keys(self, *materialized_dfs: DataFrame, key: str = "key") -> Slices:
        """Restrict slicing to keys that fill more than one slice of ``materialized_dfs``.

        Hot keys are detected eagerly by sampling. Their count is roughly bounded by the slice count.
        """
        if self.index is None:
            return self
        keys_df = reduce(DataFrame.union, (df.select(key) for df in materialized_dfs))
        n_rows = keys_df.count()
        sample_df = keys_df.sample(
            min(1.0, _sample_size(keys_df) / max(n_rows, 1)), seed=0
        )
        hot_keys_df = (
            sample_df.groupBy(F.xxhash64(key))
            .count()
            .where(F.col("count") > _SAMPLES_PER_SLICE)
        )
        hot_keys = tuple(sorted(key_hash for key_hash, _ in hot_keys_df.collect()))
        min_tasks = math.ceil(n_rows / _ROWS_PER_TASK)
        n_tasks = (
            max(min_tasks, _get_shuffle_partitions(keys_df)) if min_tasks > 1 else None
        )
        return Slices(self.index, hot_keys=hot_keys, n_tasks=n_tasks)

    def stored(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` to shared storage for :meth:`for_hot_keys`, if slicing is enabled."""
        if self.index is None:
            return df
        return checkpoint(df, compression=get_changelog_codec(df.sparkSession))

    def narrowed(self, df: DataFrame, key: str = "key") -> tuple[DataFrame, Slices]:
        """Return ``df``, checkpointed if sliced, and the slices restricted to its hot keys."""
        df = self.stored(df)
        return df, self.for_hot_keys(df, key=key)

    def apply(
        self,
        transform: Callable[[DataFrame, Slices], DataFrame],
        df: DataFrame,
        key: Sequence[str],
    ) -> DataFrame:
        """Apply a per-key ``transform``, with slicing for hot keys and without for the rest.

        If hot keys are known, the remaining rows are repartitioned by key before ``transform``.
        """
        if self.hot_keys is None:
            return transform(df, self)
        is_hot = F.xxhash64(*key).isin(list(self.hot_keys))
        unsliced_df = transform(
            df.where(~is_hot).repartition(*self.partitioning(*key)), Slices()
        )
        if not self.hot_keys:
            return unsliced_df
        return unsliced_df.unionByName(transform(df.where(is_hot), Slices(self.index)))

    def partitioning(self, *columns: str) -> tuple[int | str, ...]:
        """Return the ``DataFrame.repartition`` arguments for partitioning by ``columns``."""
        return (self.n_tasks, *columns) if self.n_tasks else columns


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _sample_size(df: DataFrame) -> int:
    return (
        min(_get_shuffle_partitions(df) * _SLICES_PER_TASK, _MAX_SLICES)
        * _SAMPLES_PER_SLICE
    )


def _build_slices_from_sample(
    df: DataFrame, n_rows: int, order: Sequence[str], key: Sequence[str]
) -> Slices:
    n_tasks = _get_shuffle_partitions(df)
    sample_size = _sample_size(df)
    position = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    positions_df = df.select(*key, position.alias("position"))
    sorted_positions = F.sort_array(F.flatten(F.collect_list("positions")))
    sampled_bounds = F.filter(
        sorted_positions, lambda _, index: (index + 1) % _SAMPLES_PER_SLICE == 0
    )
    max_key_share = F.max(F.size("positions")) / F.greatest(
        F.size(sorted_positions), F.lit(1)
    )
    bounds_json, n_bounds, is_balanced = (
        positions_df.sample(min(1.0, sample_size / max(n_rows, 1)), seed=0)
        .groupBy(*key)
        .agg(F.collect_list("position").alias("positions"))
        .agg(
            F.to_json(sampled_bounds),
            F.size(sampled_bounds),
            max_key_share <= _SKEW_FACTOR / n_tasks,
        )
        .first()
    )
    bounds = F.from_json(
        F.lit(bounds_json), ArrayType(positions_df.schema["position"].dataType)
    )
    return Slices(_bisect_right(bounds, n_bounds, position), bool(is_balanced))


def _bisect_right(bounds: Column, n_bounds: int, position: Column) -> Column:
    """Count the ascending ``bounds`` that are at most ``position``, using binary search."""
    strides = [2**power for power in reversed(range(max(n_bounds.bit_length(), 1)))]

    def advance(acc: Column, stride: Column) -> Column:
        candidate = acc + stride
        return F.when(F.get(bounds, candidate - 1) <= position, candidate).otherwise(
            acc
        )

    return F.aggregate(F.lit(strides), F.lit(0), advance)
