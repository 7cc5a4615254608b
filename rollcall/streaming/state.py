"""Job state that persists across input batches.

Spark's stateful operators cannot retract, and within one query they cannot feed a window or a join.
A job therefore runs the batch operators on each micro-batch, and backs each state with a separate
streaming query: an aggregation that keeps the latest row per key in Spark's RocksDB state store.

Each batch sends that query its affected keys, along with the rows saved by the previous batch.
In update mode the query returns only those keys, with their values from before the batch. This
costs one keyed read and write per key, regardless of state size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rollcall.operators.tables import change_kind, diff_tables, latest, drop_tombstones
from rollcall.session import empty_dataframe
from rollcall.sinks.batches import BatchFolder
from rollcall.sources.files import read_parquet
from rollcall.storage import Location

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STREAM_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Updates are published immediately, so a no-data micro-batch would produce no output.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.sql.streaming.pollingDelay": "50ms",
}


class Workspace:
    """Tracks the state queries and intermediate results of one job run in its working directory."""

    def __init__(self, path: str):
        self.path = path
        self.queries: dict[str, StreamingQuery] = {}
        self._written: dict[int, list[Location]] = defaultdict(list)

    def keep(self, name: str, df: DataFrame, batch_no: int) -> DataFrame:
        folder = BatchFolder(df.sparkSession, f"{self.path}/{name}")
        if not folder.batch(batch_no).exists():
            self._written[batch_no].append(folder.batch(batch_no))
        return folder.append(df, batch_no)

    def release_before(self, batch_no: int) -> None:
        """Delete this run's intermediates for earlier batches, once they cannot be replayed."""
        for expired_batch_no in [n for n in self._written if n < batch_no]:
            for folder in self._written.pop(expired_batch_no):
                folder.remove()

    def close(self) -> None:
        for query in list(self.queries.values()):
            query.stop()


@dataclass(frozen=True)
class Batch:
    """One batch of a job. Batches are numbered from 0; ``output_id`` identifies its output."""

    workspace: Workspace
    number: int
    output_id: int
    #: The ``key`` and ``seq`` of records that arrived too late to be applied. Populated by stages.
    overtaken: list[DataFrame] = field(default_factory=list)

    def state(
        self,
        name: str,
        template_df: DataFrame,
        key: Sequence[str] = ("key",),
        order: Sequence[str] = (),
    ) -> State:
        """Return the state called ``name``, with the schema of ``template_df``.

        State is looked up by name, so it survives changes to the rest of the job.
        """
        return State(
            template_df.sparkSession, self, name, template_df.schema, key, order
        )

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize an intermediate result that the batch reuses, and read it back."""
        return self.workspace.keep(name, df, self.number)


@dataclass(frozen=True)
class State:
    """Stores the latest row per ``key``, ranked by the ``order`` columns (if any), then by batch.

    Entries never expire. Every batch calls :meth:`before` and :meth:`save` once each, in either
    order. Replays are idempotent: a rerun batch reads the same rows and writes no duplicates.
    """

    spark: SparkSession
    batch: Batch
    name: str
    schema: StructType
    key: Sequence[str]
    order: Sequence[str]

    def before(self, keys: DataFrame) -> DataFrame:
        """Return the latest rows saved for ``keys`` by earlier batches, including tombstones."""
        batch_no = self.batch.number
        workspace = self.batch.workspace
        if not batch_no:
            return empty_dataframe(self.spark, self.schema)
        responses = self._folder("answers")
        if not responses.batch(batch_no).exists():
            requests = self.batch.keep(f"{self.name}/requests", self._requests(keys))
            query = workspace.queries.get(self.name)
            if not (query and query.isActive):
                query = workspace.queries[self.name] = self._start_query(
                    requests.schema
                )
            while not responses.batch(batch_no).exists():
                query.processAllAvailable()
                if not query.isActive:
                    raise RuntimeError(
                        f"the query of the state {self.name} has been stopped"
                    )
        return responses.read_batch(batch_no, self.schema)

    def save(self, changes: DataFrame) -> DataFrame:
        """Store at most one change per key, and return the changes as stored."""
        return self.batch.keep(self.name, changes)

    def around(self, keys: DataFrame, saved: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return live rows before and after the ``saved`` changes, which ``keys`` must cover."""
        before, after = self.before(keys), saved
        if self.batch.number:
            combined = _with_batch_no(before, 0).unionByName(_with_batch_no(saved, 1))
            after = latest(combined, self.key, [*self.order, "batch_no"]).drop(
                "batch_no"
            )
        return drop_tombstones(before), drop_tombstones(after)

    def refresh(self, df: DataFrame) -> DataFrame:
        """Save rows whose value differs from the stored one, and return them with ``op``."""
        differences = diff_tables(self.before(df), df, self.key)
        op = change_kind(F.col("old"), F.col("value"))
        return self.save(differences.withColumn("op", op).drop("old"))

    def _folder(self, subdir: str = "") -> BatchFolder:
        return BatchFolder(
            self.spark, f"{self.batch.workspace.path}/{self.name}/{subdir}"
        )

    def _requests(self, keys: DataFrame) -> DataFrame:
        batch_no = self.batch.number
        saved = _with_batch_no(
            self._folder().read_batch(batch_no - 1, self.schema), batch_no - 1
        )
        rank = F.struct(*self.order, "batch_no")
        row = F.struct(*self.schema.names)
        writes = saved.select(*self.key, rank.alias("rank"), row.alias("row"))
        reads = keys.select(
            *self.key, F.lit(batch_no).cast("bigint").alias("read_by")
        ).distinct()
        return writes.unionByName(reads, allowMissingColumns=True)

    def _start_query(self, request_schema: StructType) -> StreamingQuery:
        # Each batch blocks on its response, so this query sees exactly one request per micro-batch.
        first_batch_no = int(
            self._folder().location.remember("first-request", self.batch.number)
        )
        request_folder = self._folder("requests")

        def write_response(updated_df: DataFrame, epoch_id: int) -> None:
            if not request_folder.batch(first_batch_no + epoch_id).exists():
                raise FileNotFoundError(
                    f"{request_folder.path} has lost request {first_batch_no + epoch_id}"
                )
            # Spark commits state only if all rows are consumed, even in a replayed micro-batch.
            if self._folder("answers").batch(first_batch_no + epoch_id).exists():
                updated_df.count()
            matched = updated_df.where(
                (F.col("read_by") == first_batch_no + epoch_id)
                & F.col("row").isNotNull()
            )
            self.batch.workspace.keep(
                f"{self.name}/answers",
                matched.select("row.*"),
                first_batch_no + epoch_id,
            )

        # A completed request may be deleted while the query is listing the directory.
        options = {"recursiveFileLookup": True, "ignoreMissingFiles": True}
        requests = read_parquet(
            self.spark, request_folder.path, request_schema, streaming=True, **options
        )
        table = requests.groupBy(*self.key).agg(
            F.max_by("row", "rank").alias("row"), F.max("read_by").alias("read_by")
        )
        writer = table.writeStream.foreachBatch(write_response).outputMode("update")
        with stream_defaults(self.spark):
            return writer.option(
                "checkpointLocation", self._folder("checkpoint").path
            ).start()


@contextmanager
def stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset configs. A streaming query copies them at startup."""
    unset = [name for name in _STREAM_DEFAULTS if spark.conf.get(name, None) is None]
    for name in unset:
        spark.conf.set(name, _STREAM_DEFAULTS[name])
    try:
        yield
    finally:
        for name in unset:
            spark.conf.unset(name)


def _with_batch_no(df: DataFrame, batch_no: int) -> DataFrame:
    return df.withColumn("batch_no", F.lit(batch_no).cast("bigint"))
