"""Explode numeric ranges into rows, so that a range lookup becomes an equi-join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CHUNK_SIZE = 2**14


def explode_range(
    df: DataFrame, name: str, first: Column, last: Column, deal_out: bool = True
) -> DataFrame:
    """Return one row per number from ``first`` to ``last`` inclusive, or none if ``last`` is lower.

    Ranges are split into chunks to limit array size. With ``deal_out`` the chunks are repartitioned
    before they are exploded, which is needed unless long ranges are already evenly distributed.
    """
    chunk_starts = F.when(first <= last, F.sequence(first, last, F.lit(_CHUNK_SIZE)))
    chunk_values = F.sequence(
        "_chunk", F.least(F.col("_chunk") + (_CHUNK_SIZE - 1), last)
    )
    chunks_df = df.withColumn("_chunk", F.explode(chunk_starts))
    if deal_out:
        chunks_df = chunks_df.repartition("_chunk", *df.columns)
    return chunks_df.withColumn(name, F.explode(chunk_values)).drop("_chunk")
