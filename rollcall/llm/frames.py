"""How the corpus operators meet Spark: batched functions, added columns and saved steps."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.arrays import batch_slices
from rollcall.llm.texts import Texts
from rollcall.session import checkpoint

#: Text that is worked on at once. The arrays made from it then stay in the processor's cache.
CHUNK_BYTES = 2**18

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(column: str = "text") -> Column:
    """The column as valid UTF-8, with null as the empty text."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Send Python about 8 MB at a time, unless the session has a bound of its own."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, str(2**23))


def batched_text_udf(
    compute: Callable[[Texts], pa.Array],
    result_type: str,
    portion_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """A column function that gives ``compute`` a bounded portion of whole texts at a time."""
    limit_arrow_batch_size(SparkSession.active())

    def in_portions(column: pa.Array) -> pa.Array:
        lengths = pc.binary_length(column).fill_null(0).to_numpy()
        parts = list(batch_slices(lengths, portion_bytes)) or [slice(0)]
        return pa.concat_arrays([compute(Texts.of(column[part])) for part in parts])

    in_portions.__name__ = compute.__name__
    return F.arrow_udf(in_portions, result_type)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name, or a prefix of names, for helper columns that clash with none of the caller's."""
    while any(column.lower().startswith(name) for column in rows.columns):
        name = f"_{name}"
    return name


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing those of the same names.

    The struct comes out of a generator, through which Spark pushes no filter. A later condition
    on one of the fields therefore does not compute it a second time.
    """
    name = unique_column_name(rows, "fields")
    rows = rows.select("*", F.explode(F.array(struct)).alias(name))
    fields = rows.schema[name].dataType.names
    return rows.drop(*fields).select("*", f"{name}.*").drop(name)


def filter_docs(docs: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows whose ``text`` ``choose`` keeps, as they were, whatever columns it adds."""
    return choose(docs.select("text", F.struct("*").alias("whole_row"))).select(
        "whole_row.*"
    )


def checkpoint_step(rows: DataFrame, **write_options: str) -> DataFrame:
    """Write a step to the shared folder, and have Spark free the shuffle files that led to it."""
    settings = rows.sparkSession.conf
    earlier = settings.get(_SHUFFLE_CLEANUP_CONF)
    settings.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return checkpoint(rows, **write_options)
    finally:
        settings.set(_SHUFFLE_CLEANUP_CONF, earlier)
