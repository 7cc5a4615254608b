"""A table sink with upserts and deletes, for clusters without a table format supporting MERGE."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rollcall.operators.tables import latest, drop_tombstones
from rollcall.sinks.batches import BatchFolder
from rollcall.storage import Location

_BATCH_ID_COLUMN = "batch_id"
_COMPACTED_PREFIX = "condensed-"
_FAN_IN = 8


class KeyedTable(BatchFolder):
    """A merge-on-read table with one ``value`` per ``key``. A null value is a tombstone.

    Each batch writes only its own changes, and reads select the latest row per key, ordered by the
    ``order`` columns, if any, and then by batch id. Every eighth batch compacts the last eight,
    every 64th the last 64 and so on, so that reads open few directories. Compacted rows are sorted
    by key, which enables Parquet data skipping for point lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = ("key",),
        order: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self._order = [*order, _BATCH_ID_COLUMN]

    def merge(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Apply ``changes``, which must have at most one row per key, and return them as stored."""
        stored_df = self.append(
            _with_batch_id(changes, batch_id).sortWithinPartitions(self.key), batch_id
        )
        self._condense(batch_id + 1, stored_df.schema)
        return stored_df.drop(_BATCH_ID_COLUMN)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Return the latest row per key, excluding deleted keys."""
        return drop_tombstones(self.rows_before(self.next_batch_id(), schema))

    def rows_before(self, batch_id: int, schema: StructType | None = None) -> DataFrame:
        """Return the latest row per key before ``batch_id``, including tombstones."""
        stored_schema = schema and StructType(
            [*schema, StructField(_BATCH_ID_COLUMN, LongType())]
        )
        df = self._read(self._folders(0, batch_id), stored_schema)
        return latest(df, self.key, self._order).drop(_BATCH_ID_COLUMN)

    def superseded(self) -> list[str]:
        """Return the directories no longer needed for reads or for a retry of the last batch."""
        end = self.next_batch_id()
        required_dirs = {
            *self._folders(0, end),
            *self._folders(0, end - 1),
            self.batch(end - 1),
        }
        compacted_dirs = (
            self.location / name for name in self.location.names(_COMPACTED_PREFIX)
        )
        locations = [*map(self.batch, self.batch_ids()), *compacted_dirs]
        return [
            location.path for location in locations if location not in required_dirs
        ]

    def _folders(self, start: int, end: int) -> list[Location]:
        """Return the fewest directories that cover the batches in ``[start, end)``."""
        locations = []
        while end > start:
            span = _compaction_span(end)
            if (
                span > 1
                and (compacted_dir := self.location / _compacted_dir_name(end)).exists()
            ):
                locations.append(compacted_dir)
                end -= span
            else:
                end -= 1
                if self.batch(end).exists():
                    locations.append(self.batch(end))
        return locations

    def _condense(self, end: int, schema: StructType) -> None:
        span = _compaction_span(end)
        if span > 1:
            df = latest(
                self._read(self._folders(end - span, end), schema),
                self.key,
                self._order,
            )
            self.location.publish(
                _compacted_dir_name(end), df.orderBy(self.key).write.parquet
            )


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn(_BATCH_ID_COLUMN, F.lit(batch_id).cast("bigint"))


def _compaction_span(end: int) -> int:
    """Return the number of batches to compact once ``end`` batches have been written."""
    span = 1
    while end % (span * _FAN_IN) == 0:
        span *= _FAN_IN
    return span


def _compacted_dir_name(end: int) -> str:
    return f"{_COMPACTED_PREFIX}{end - _compaction_span(end)}-{end - 1}"
