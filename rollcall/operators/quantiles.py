"""Exact order statistics without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.numbers import quotient
from rollcall.operators.ordering import Ordering, WindowFrame, total
from rollcall.operators.slices import Slices


def lower_median(df: DataFrame, key: Sequence[str], column: str) -> DataFrame:
    """Return each key's non-null value at ascending rank ceil(n / 2). Reads ``df`` repeatedly."""
    df = df.where(F.col(column).isNotNull())
    counts_df = df.groupBy(*key, column).agg(F.count("*").alias("_n"))
    n_equal = F.col("_n")
    n_below = F.col("_below")
    n_above = F.col("_above")
    ranked_df = Ordering(
        key, [column], Slices.sample(df, column)
    ).running_in_two_passes(
        counts_df,
        {
            "_below": total(n_equal, WindowFrame.BEFORE),
            "_above": total(n_equal, WindowFrame.AFTER),
        },
    )
    median_rank = quotient(n_below + n_equal + n_above + 1, 2)
    return ranked_df.where(median_rank.between(n_below + 1, n_below + n_equal)).select(
        *key, column
    )
