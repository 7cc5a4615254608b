"""Sinks that store data as numbered batch directories."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollcall.session import get_changelog_codec, empty_dataframe
from rollcall.storage import Location

Schema = StructType | str

_BATCH_PREFIX = "batch="
_HIDDEN_PREFIX = "_version-"


class BatchFolder:
    """An append-only dataset written in batches, such as a quarantine."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)

    @property
    def path(self) -> str:
        return self.location.path

    def batch_ids(self) -> list[int]:
        return [
            int(name.removeprefix(_BATCH_PREFIX))
            for name in self.location.names(_BATCH_PREFIX)
        ]

    def next_batch_id(self) -> int:
        return max(self.batch_ids(), default=-1) + 1

    def batch(self, batch_id: int) -> Location:
        return self.location / _batch_dir_name(batch_id)

    def publish(
        self, write_fn: Callable[[str], None], batch_id: int | None = None
    ) -> Location:
        """Write and commit a batch using ``write_fn``. ``batch_id`` defaults to the next id."""
        batch_id = self.next_batch_id() if batch_id is None else batch_id
        return self.location.publish(_batch_dir_name(batch_id), write_fn)

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Write ``df`` as a batch and return the rows stored in that batch."""
        write_fn = partial(
            df.write.parquet, compression=get_changelog_codec(self.spark)
        )
        batch_dir = self.publish(write_fn, batch_id)
        return self.spark.read.schema(df.schema).parquet(batch_dir.path)

    def read(self, schema: Schema | None = None) -> DataFrame:
        """Read all batches, inferring the schema from the files if none is given."""
        return self._read([self.location] if self.location.exists() else [], schema)

    def read_batch(self, batch_id: int, schema: Schema | None = None) -> DataFrame:
        """Read one batch. A missing batch reads as empty, provided ``schema`` is given."""
        return self._read(
            [self.batch(batch_id)] if self.batch(batch_id).exists() else [], schema
        )

    def _read(self, locations: list[Location], schema: Schema | None) -> DataFrame:
        if not locations:
            if schema is None:
                raise FileNotFoundError(f"nothing has been written to {self.path}")
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(
            *(location.path for location in locations), recursiveFileLookup=True
        )


class SnapshotFolder(BatchFolder):
    """A sink in which each batch is a full snapshot that replaces the previous one.

    Readers see at most one snapshot, since the others are hidden by an underscore prefix. The old
    snapshot stays visible until the new one is complete, and two renames then swap them. If a run
    is interrupted between the renames, the next read or write completes the swap.
    """

    def batch_ids(self) -> list[int]:
        hidden_ids = (
            int(name.removeprefix(_HIDDEN_PREFIX))
            for name in self.location.names(_HIDDEN_PREFIX)
        )
        return sorted([*super().batch_ids(), *hidden_ids])

    def publish(
        self, write_fn: Callable[[str], None], batch_id: int | None = None
    ) -> Location:
        batch_id = self.next_batch_id() if batch_id is None else batch_id
        if not self.batch(batch_id).exists():
            self.location.publish(f"{_HIDDEN_PREFIX}{batch_id}", write_fn)
        return self.current()

    def current(self) -> Location:
        latest_id = self.next_batch_id() - 1
        if latest_id < 0:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        if not self.batch(latest_id).exists():
            for visible_id in super().batch_ids():
                self.batch(visible_id).move_to(
                    self.location / f"{_HIDDEN_PREFIX}{visible_id}"
                )
            (self.location / f"{_HIDDEN_PREFIX}{latest_id}").move_to(
                self.batch(latest_id)
            )
        return self.batch(latest_id)

    def replace(self, df: DataFrame) -> DataFrame:
        return self.append(df)

    def read(self, schema: Schema | None = None) -> DataFrame:
        return self._read([self.current()], schema)


def _batch_dir_name(batch_id: int) -> str:
    return f"{_BATCH_PREFIX}{batch_id:012d}"
