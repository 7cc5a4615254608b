"""Many-to-one lookup joins for skewed data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a many-to-one join that stays eligible for Spark's AQE skew join optimization.

    Spark splits a hot key only if both sides come directly from a shuffle and nothing relies on
    the output partitioning. An aggregation on the same key, before or after the join, would share
    its shuffle and silently prevent that. Adding the key's hash to the join keys keeps the
    shuffles separate.
    """
    hash_column = "_key_hash"
    while hash_column in map(str.lower, [*df.columns, *lookup.columns]):
        hash_column = f"_{hash_column}"
    df, lookup = (
        side.withColumn(hash_column, F.xxhash64(*on)) for side in (df, lookup)
    )
    return df.join(lookup, [hash_column, *on], how).drop(hash_column)
