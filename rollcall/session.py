"""Spark session setup and checkpointing of intermediate results to shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.storage import Location

_CHECKPOINT_DIR = "spark.checkpoint.dir"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every column costs more than running a small micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_checkpoints_to_release: ContextVar[list[Location] | None] = ContextVar(
    "steps", default=None
)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build the CLI's Spark session. The library's results do not depend on its defaults."""
    builder = SparkSession.builder.appName("rollcall")
    return builder.config(map={**_DEFAULTS, **(settings or {})}).getOrCreate()


def scratch_dir(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, which every executor can reach."""
    return f"{_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame, **write_options: str) -> DataFrame:
    """Materialize ``df`` in the checkpoint directory and read it back, truncating its lineage.

    The Parquet files survive executor loss, allow column pruning, and give the optimizer accurate
    size statistics for choosing join strategies. They are removed when the enclosing
    :func:`releasing_steps` block exits, or otherwise when the application ends.
    """
    location = Location(df.sparkSession, scratch_dir(df.sparkSession, "step"))
    df.write.parquet(location.path, **write_options)
    if (checkpoints := _checkpoints_to_release.get()) is None:
        location.remove_at_exit()
    else:
        checkpoints.append(location)
    return df.sparkSession.read.schema(df.schema).parquet(location.path)


def get_changelog_codec(spark: SparkSession) -> str:
    """Return the configured Parquet codec, defaulting to zstd as changelog rows are repetitive."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


@contextmanager
def releasing_steps() -> Iterator[None]:
    """On exit, delete the files :func:`checkpoint` wrote in this block. Required for streaming."""
    checkpoints: list[Location] = []
    token = _checkpoints_to_release.set(checkpoints)
    try:
        yield
    finally:
        _checkpoints_to_release.reset(token)
        for location in checkpoints:
            location.remove()


def checkpoint_and_count(
    df: DataFrame, condition: Column | None = None, **write_options: str
) -> tuple[DataFrame, int]:
    """Run :func:`checkpoint` and count all rows, or those matching ``condition``, in one pass."""
    observation = Observation()
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    checkpointed_df = checkpoint(
        df.observe(observation, count_expr.alias("n")), **write_options
    )
    return checkpointed_df, observation.get["n"]


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so it can eliminate joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR} to a folder that the whole cluster shares"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollcall-"))
    return sc.getCheckpointDir()
