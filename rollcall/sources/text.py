"""Text file source with line numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.ordering import Ordering
from rollcall.operators.slices import Slices

LINE_SCHEMA = "file_name string, line_no bigint, topic string, line_text string"


def read_lines(spark: SparkSession, input_dir: str, topic: str) -> DataFrame:
    """Read a directory's UTF-8 files as lines, numbered from 1 per file and tagged with ``topic``.

    Large files are read in splits as usual. A task reads a split's lines in order, so line numbers
    are derived from the split's byte offset and the line's position within the split.
    """
    lines = spark.read.text(input_dir).select(
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line_text"),
    )
    numbered = Ordering(["file_name"], ["place"], Slices(F.col("split"))).numbered(
        lines, "index"
    )
    line_no = (F.col("index") + 1).alias("line_no")
    return numbered.select(
        "file_name", line_no, F.lit(topic).alias("topic"), "line_text"
    )
