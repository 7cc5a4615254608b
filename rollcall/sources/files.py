"""Parquet source for batch and streaming reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollcall.storage import Location

_RATE_LIMIT_OPTIONS = {"maxfilespertrigger", "maxbytespertrigger"}


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    *,
    streaming: bool = False,
    **options: object,
) -> DataFrame:
    """Read a Parquet file or directory. A streaming read starts with the existing files.

    ``options`` are passed to Spark's reader. File-based rate limits are rejected: records are not
    ordered across files, so later micro-batches would contain out-of-order records.
    """
    if _RATE_LIMIT_OPTIONS & {name.lower() for name in options}:
        raise ValueError(
            "bound a stream's batches with the application's max_batch_records"
        )
    if not streaming:
        return spark.read.schema(schema).options(**options).parquet(path)
    if Location(spark, path).is_file():
        # The streaming file source requires a directory or glob, so match a single file by glob.
        parent_dir, separator, name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{name}}}"
    return spark.readStream.schema(schema).options(**options).parquet(path)
