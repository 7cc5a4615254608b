"""Window functions for skewed data, where one key holds a large share of all rows.

``Window.partitionBy(key)`` sends a key's whole history to one task. Here the sort order is split
into ranges of about equal size (*slices*), and windows are partitioned by key and slice. Only one
or two boundary rows per slice then enter a window over the whole key, to propagate values across
slices. No task processes more of a key than one slice, or two rows per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rollcall.operators.slices import Slices

POSITION = ("seq", "sub")

_SLICE = "_slice"
_LANE = "_lane"
_BOUNDARY = "_edge"
_IS_DATA_ROW = "_is_row"
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


class WindowFrame(Enum):
    """Which rows of a key a measure covers, relative to the current row."""

    SO_FAR = auto()
    BEFORE = auto()
    AFTER = auto()
    WHOLE = auto()


@dataclass(frozen=True)
class Measure:
    """A window aggregate. ``combine`` merges its in-slice (near) and cross-slice (far) results."""

    value: Column
    reach: WindowFrame
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]

    def result(
        self, name: str, window: WindowSpec, far: Column | None = None
    ) -> Column:
        return self.combine(
            self.aggregate(name).over(window), F.lit(None) if far is None else far
        )


def total(value: Column, reach: WindowFrame = WindowFrame.SO_FAR) -> Measure:
    """Return a measure that sums the values in the frame, or yields 0 if there are none."""
    return Measure(value, reach, F.sum, _null_safe_sum)


def highest(value: Column, reach: WindowFrame = WindowFrame.SO_FAR) -> Measure:
    return Measure(value, reach, F.max, F.greatest)


def lowest(value: Column, reach: WindowFrame = WindowFrame.SO_FAR) -> Measure:
    return Measure(value, reach, F.min, F.least)


def nearest(value: Column, reach: WindowFrame) -> Measure:
    """Return a measure that selects the non-null value closest to the current row."""
    return Measure(value, reach, _last_non_null, F.coalesce)


def _null_safe_sum(near: Column, far: Column) -> Column:
    return F.coalesce(near, F.lit(0)) + F.coalesce(far, F.lit(0))


def _last_non_null(name: str) -> Column:
    return F.last(name, ignorenulls=True)


@dataclass(frozen=True)
class Ordering:
    """Window operations partitioned by ``key`` and sorted ascending by ``order``.

    The ``order`` columns must be non-null. The order of ties within a key is undefined.
    """

    key: Sequence[str]
    order: Sequence[str]
    slices: Slices

    @classmethod
    def of_changes(
        cls, changes: DataFrame, slices: Slices | None, key: Sequence[str] = ("key",)
    ) -> Ordering:
        """Build a changelog's ordering, sampling ``changes`` if no ``slices`` are given."""
        slices = (
            slices or Slices.sample_if_large(changes, "seq", key=key).for_sampled_key()
        )
        return cls(key, POSITION, slices)

    def previous(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add the ``values`` of the key's previous row, like ``lag``. Two shuffles if sliced."""
        return self._hot_keys_apart(Ordering._neighbour, df, values, 1)

    def following(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add the ``values`` of the key's next row, like ``lead``. Two shuffles if sliced."""
        return self._hot_keys_apart(Ordering._neighbour, df, values, -1)

    def running(self, df: DataFrame, *steps: Mapping[str, Measure]) -> DataFrame:
        """Add a column per measure. A later step may use the columns of an earlier one.

        A row is shuffled once and, if its key is sliced, twice more for each step. ``df`` is
        computed once, or twice if the slices specify hot keys.
        """
        return self._hot_keys_apart(Ordering._running, df, steps)

    def running_in_two_passes(
        self, df: DataFrame, measures: Mapping[str, Measure]
    ) -> DataFrame:
        """Like :meth:`running`, but only for sum, min and max over one-sided frames.

        ``df`` is shuffled only once, but computed a second time to aggregate each slice. Prefer
        this when key cardinality is low and ``df`` is cheap to read again.
        """
        if any(
            m.reach is WindowFrame.WHOLE or m.aggregate is _last_non_null
            for m in measures.values()
        ):
            raise ValueError(
                "two passes serve only sums and extremes that reach to one side"
            )
        if self.slices.index is None:
            return self._measure_whole(df, measures)
        df = self._sliced(_with_measure_values(df, measures)).withColumn(
            _IS_DATA_ROW, F.lit(True)
        )
        slice_aggs, carry_cols, result_cols = [], {}, {}
        for name, measure in measures.items():
            aggregate = measure.aggregate(name)
            frame = measure.reach
            slice_aggs.append(aggregate.alias(name))
            carry_cols[name] = aggregate.over(
                _build_window_spec(self.key, [_SLICE], _cross_slice_frame(frame))
            )
            result_cols[name] = measure.result(
                name, _build_window_spec([*self.key, _SLICE], self.order, frame)
            )
        # Each slice gets one extra row, sorted first, holding the carry-over from the other slices.
        carry_df = (
            df.groupBy(*self.key, _SLICE).agg(*slice_aggs).withColumns(carry_cols)
        )
        result_df = df.unionByName(carry_df, allowMissingColumns=True).withColumns(
            result_cols
        )
        return result_df.where(_IS_DATA_ROW).drop(_SLICE, _IS_DATA_ROW)

    def numbered(self, df: DataFrame, name: str) -> DataFrame:
        """Add a consecutive, zero-based row number per key, in two passes."""
        return self.running_in_two_passes(
            df, {name: total(F.lit(1), WindowFrame.BEFORE)}
        )

    def _hot_keys_apart(
        self, method: Callable, df: DataFrame, *args: object
    ) -> DataFrame:
        def transform(subset_df: DataFrame, slices: Slices) -> DataFrame:
            return method(replace(self, slices=slices), subset_df, *args)

        return self.slices.apply(transform, df, self.key)

    def _running(
        self, df: DataFrame, steps: Sequence[Mapping[str, Measure]]
    ) -> DataFrame:
        if self.slices.index is None:
            return reduce(self._measure_whole, steps, df)
        return reduce(self._measure_sliced, steps, self._sliced(df)).drop(_SLICE)

    def _sliced(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_SLICE, self.slices.index)

    def _neighbour(
        self, df: DataFrame, values: Mapping[str, Column], offset: int
    ) -> DataFrame:
        """Apply ``lag`` within each slice, then across slices using their first and last rows."""

        def build_lag_cols(*partition_cols: str) -> dict[str, Column]:
            window = Window.partitionBy(*self.key, *partition_cols).orderBy(*self.order)
            return {
                name: F.lag(value, offset).over(window)
                for name, value in values.items()
            }

        if self.slices.index is None:
            return df.withColumns(build_lag_cols())
        slice_window = Window.partitionBy(*self.key, _SLICE).orderBy(*self.order)
        is_boundary = F.lag(F.lit(True), offset).over(slice_window).isNull()
        is_opposite_boundary = F.lag(F.lit(True), -offset).over(slice_window).isNull()
        boundary_cols = {
            _BOUNDARY: is_boundary,
            _LANE: _lane(is_boundary | is_opposite_boundary),
        }
        result_cols = {
            name: F.when(F.col(_BOUNDARY), cross_slice_value).otherwise(F.col(name))
            for name, cross_slice_value in build_lag_cols(_LANE).items()
        }
        return (
            self._sliced(df)
            .withColumns({**build_lag_cols(_SLICE), **boundary_cols})
            .withColumns(result_cols)
            .drop(_SLICE, _LANE, _BOUNDARY)
        )

    def _measure_whole(
        self, df: DataFrame, measures: Mapping[str, Measure]
    ) -> DataFrame:
        key_window = partial(_build_window_spec, self.key, self.order)
        result_cols = {
            name: m.result(name, key_window(m.reach)) for name, m in measures.items()
        }
        return _with_measure_values(df, measures).withColumns(result_cols)

    def _measure_sliced(
        self, df: DataFrame, measures: Mapping[str, Measure]
    ) -> DataFrame:
        """Compute measures per slice, exchanging partial aggregates via each slice's first row."""
        slice_window = partial(_build_window_spec, [*self.key, _SLICE], self.order)
        lane_window = partial(_build_window_spec, [*self.key, _LANE], [_SLICE])
        slice_aggs, carry_cols, result_cols = {}, {}, {}
        for name, measure in measures.items():
            carry_name, aggregate, frame = (
                f"_carry_{name}",
                measure.aggregate,
                measure.reach,
            )
            slice_aggs[carry_name] = aggregate(name).over(
                slice_window(frame).rowsBetween(*_UNBOUNDED_FRAME)
            )
            carry_cols[carry_name] = measure.result(
                carry_name, lane_window(_cross_slice_frame(frame))
            )
            carry_value = F.first(carry_name).over(slice_window(WindowFrame.WHOLE))
            is_unbounded = frame is WindowFrame.WHOLE
            result_cols[name] = (
                carry_value
                if is_unbounded
                else measure.result(name, slice_window(frame), carry_value)
            )
        is_first = F.col(_BOUNDARY)
        first_row_aggs = {
            carry_name: F.when(is_first, F.col(carry_name)) for carry_name in slice_aggs
        }
        return (
            _with_measure_values(df, measures)
            .withColumns(
                {
                    **slice_aggs,
                    _BOUNDARY: F.row_number().over(slice_window(WindowFrame.SO_FAR))
                    == 1,
                }
            )
            .withColumns({**first_row_aggs, _LANE: _lane(is_first)})
            .withColumns(carry_cols)
            .withColumns(result_cols)
            .drop(_BOUNDARY, _LANE, *slice_aggs)
        )


def _with_measure_values(df: DataFrame, measures: Mapping[str, Measure]) -> DataFrame:
    return df.withColumns({name: measure.value for name, measure in measures.items()})


def _lane(is_boundary: Column) -> Column:
    """Return a partition key: null to group the boundary rows, the slice index for other rows."""
    return F.when(~is_boundary, F.col(_SLICE))


def _cross_slice_frame(reach: WindowFrame) -> WindowFrame:
    return WindowFrame.BEFORE if reach is WindowFrame.SO_FAR else reach


def _build_window_spec(
    partition: Sequence[str], order: Sequence[str], reach: WindowFrame
) -> WindowSpec:
    """Build a window. ``AFTER`` sorts descending, as Spark recomputes a shrinking frame per row."""
    direction = F.desc_nulls_first if reach is WindowFrame.AFTER else F.asc
    end = {
        WindowFrame.SO_FAR: Window.currentRow,
        WindowFrame.WHOLE: Window.unboundedFollowing,
    }.get(reach, -1)
    return (
        Window.partitionBy(*partition)
        .orderBy(*map(direction, order))
        .rowsBetween(Window.unboundedPreceding, end)
    )
