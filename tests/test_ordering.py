import random

import pytest
from pyspark.sql import functions as F

from rollcall.operators.ordering import (
    Ordering,
    WindowFrame,
    highest,
    lowest,
    nearest,
    total,
)
from rollcall.operators.quantiles import lower_median
from rollcall.operators.ranges import explode_range
from rollcall.operators.slices import MAX_UNSLICED_ROWS, Slices
from tests.builders import make_dataframe
from tests.compare import assert_rows, collect_sorted_rows

RANDOM = random.Random(0)
KEYS = ["hot"] * 5 + ["a", "", None]
ROWS = [
    (RANDOM.choice(KEYS), position, RANDOM.choice([None, None, *range(-3, 4)]))
    for position in range(-40, 160)
] + [("alone", 0, None)]

SLICINGS = {
    "one slice": lambda rows: Slices(),
    "sampled": lambda rows: Slices.sample(rows, "place"),
    "a slice per row": lambda rows: Slices(F.col("place")),
}


@pytest.fixture
def rows(spark):
    return make_dataframe(
        spark, RANDOM.sample(ROWS, len(ROWS)), "key string, place int, n int"
    )


@pytest.fixture(params=SLICINGS)
def ordering(request, rows):
    return Ordering(["key"], ["place"], SLICINGS[request.param](rows))


def reached(row, frame):
    """Return the values in the row's window frame, nearest last for one-sided frames."""
    key, position, _ = row
    in_frame = {
        WindowFrame.SO_FAR: position.__ge__,
        WindowFrame.BEFORE: position.__gt__,
        WindowFrame.AFTER: position.__lt__,
        WindowFrame.WHOLE: lambda other_pos: True,
    }[frame]
    values = [
        n
        for other_key, other_pos, n in ROWS
        if other_key == key and in_frame(other_pos)
    ]
    return values[::-1] if frame is WindowFrame.AFTER else values


def brute_force_measure(row, measure, frame):
    values = [n for n in reached(row, frame) if n is not None]
    if measure is total:
        return sum(values)
    return (
        {highest: max, lowest: min, nearest: list.pop}[measure](values)
        if values
        else None
    )


def assert_measures(compute_measures, rows, cases):
    measures = {
        f"m{i}": measure(F.col("n"), frame) for i, (measure, frame) in enumerate(cases)
    }
    expected = [
        (*row, *(brute_force_measure(row, *case) for case in cases)) for row in ROWS
    ]
    assert_rows(compute_measures(rows, measures), expected)


def test_running_measures(ordering, rows):
    cases = [
        (measure, frame)
        for measure in (total, highest, lowest, nearest)
        for frame in WindowFrame
    ]
    assert_measures(ordering.running, rows, cases)


def test_running_measures_in_two_passes(ordering, rows):
    one_sided = (WindowFrame.SO_FAR, WindowFrame.BEFORE, WindowFrame.AFTER)
    cases = [
        (measure, frame) for measure in (total, highest, lowest) for frame in one_sided
    ]
    assert_measures(ordering.running_in_two_passes, rows, cases)
    with pytest.raises(ValueError):
        ordering.running_in_two_passes(
            rows, {"all": total(F.col("n"), WindowFrame.WHOLE)}
        )


def test_lag_and_lead_preserve_nulls(ordering, rows):
    result = ordering.following(
        ordering.previous(rows, before=F.col("n")), after=F.col("n")
    )
    expected = [
        (
            *row,
            *(
                [None, *reached(row, frame)][-1]
                for frame in (WindowFrame.BEFORE, WindowFrame.AFTER)
            ),
        )
        for row in ROWS
    ]
    assert_rows(result, expected)


def test_slices_are_balanced_despite_skew_and_outliers(spark):
    row_id = F.col("id")
    position = (
        F.when(row_id == 0, 2**62)
        .when(row_id % 3 == 0, row_id)
        .otherwise(row_id * 10**9)
    )
    df = spark.range(60_000).select(position.alias("seq"))
    sizes = [
        n
        for _, n in collect_sorted_rows(
            df.groupBy(Slices.sample(df, "seq").index).count()
        )
    ]
    assert len(sizes) >= 24
    assert max(sizes) < 60_000 / 12


def test_only_large_inputs_are_sliced(spark, configure):
    configure(MAX_UNSLICED_ROWS, "100")
    assert Slices.sample_if_large(spark.range(100), "id").index is None
    assert Slices.sample_if_large(spark.range(101), "id").index is not None


@pytest.mark.parametrize(("n_keys", "is_sliced"), [(3, True), (1000, False)])
def test_well_distributed_key_is_not_sliced(spark, n_keys, is_sliced):
    df = spark.range(10_000).withColumn("key", F.col("id") % n_keys)
    slices = Slices.sample_if_large(df, "id", key=["key"])
    assert slices.index is not None
    assert (slices.for_sampled_key().index is not None) == is_sliced


def test_lower_median(rows):
    values = {
        row[0]: sorted(n for n in reached(row, WindowFrame.WHOLE) if n is not None)
        for row in ROWS
    }
    expected = [(key, ns[(len(ns) - 1) // 2]) for key, ns in values.items() if ns]
    assert_rows(lower_median(rows, ["key"], "n"), expected)


def test_explode_range_is_complete_across_chunks(spark):
    ranges = make_dataframe(
        spark, [(5, 4), (7, 7), (-3, 200_000)], "first bigint, last bigint"
    )
    exploded = explode_range(ranges, "n", F.col("first"), F.col("last"))
    summary = exploded.groupBy("first").agg(
        F.count("n"), F.count_distinct("n"), F.max("n")
    )
    assert_rows(summary, [(7, 1, 1, 7), (-3, 200_004, 200_004, 200_000)])
