"""Starting, stopping and resuming streaming jobs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, suppress
from dataclasses import dataclass
from datetime import timedelta
from threading import Thread

from py4j.protocol import Py4JError
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollcall.functions.numbers import quotient
from rollcall.functions.times import SECOND, to_duration_string
from rollcall.operators.ordering import Ordering
from rollcall.operators.slices import Slices
from rollcall.session import (
    get_changelog_codec,
    checkpoint_and_count,
    checkpoint,
    releasing_steps,
)
from rollcall.sinks.batches import BatchFolder
from rollcall.sinks.quarantine import quarantine_rejected
from rollcall.sinks.topics import TopicSet
from rollcall.sources.topics import Topic, stack
from rollcall.storage import Location
from rollcall.streaming.state import Batch, Workspace, stream_defaults

Process = Callable[[DataFrame, Batch], None]


@dataclass(frozen=True)
class Application:
    """The state location and runtime configuration of a streaming job.

    Restarting with the same ``application_id`` resumes without losing or duplicating output.
    A new id replays all input into fresh state and appends to the outputs.

    :param until_caught_up: stop after processing the input available at startup.
    :param strict: fail on a malformed payload instead of quarantining it.
    :param max_batch_records: process a backlog in batches of at most this many records. Batches
        are split in record order across all inputs, regardless of file layout.
    """

    state_dir: str
    application_id: str = "default"
    commit_interval: timedelta = SECOND
    until_caught_up: bool = False
    strict: bool = False
    max_batch_records: int | None = None

    def home(self, spark: SparkSession) -> Location:
        return Location(spark, self.state_dir) / self.application_id

    def start(
        self,
        stream: DataFrame,
        process: Process,
        outputs: Sequence[BatchFolder | TopicSet],
        order: Sequence[str],
        prepare: Callable[[DataFrame, Batch], DataFrame] | None = None,
    ) -> StreamingQuery:
        """Start a query that calls ``process`` to write new and updated rows to ``outputs``.

        ``prepare`` optionally transforms each whole micro-batch first. ``order`` lists the sort
        columns used to split rows into bounded batches; they must form a non-null unique key.
        """
        app_dir = self.home(stream.sparkSession)
        workspace = Workspace((app_dir / "tables").path)
        progress = BatchFolder(stream.sparkSession, (app_dir / "progress").path)
        next_output_id = max(output.next_batch_id() for output in outputs)
        first_output_id = int(app_dir.remember("first-output", next_output_id))

        def make_batch(batch_no: int) -> Batch:
            return Batch(workspace, batch_no, first_output_id + batch_no)

        def process_once(df: DataFrame, batch_no: int, done_marker: Location) -> None:
            if not done_marker.exists():
                with releasing_steps():
                    process(df, make_batch(batch_no))
                done_marker.make_folder()
                workspace.release_before(batch_no)

        def process_micro_batch(df: DataFrame, epoch_id: int) -> None:
            start_batch_no = (
                int(progress.batch(epoch_id - 1).recall("end")) if epoch_id else 0
            )
            with releasing_steps():
                # Spark only commits its state once all rows are consumed, even in a retried batch.
                df, n_rows = checkpoint_and_count(
                    df, compression=get_changelog_codec(df.sparkSession)
                )
                if prepare:
                    df, n_rows = checkpoint_and_count(
                        prepare(df, make_batch(start_batch_no))
                    )
                n_batches = math.ceil(n_rows / (self.max_batch_records or n_rows or 1))
                end_batch_no = int(
                    progress.batch(epoch_id).remember("end", start_batch_no + n_batches)
                )
                for batch_no, chunk in enumerate(
                    _split_into_chunks(
                        df, n_rows, order, end_batch_no - start_batch_no
                    ),
                    start_batch_no,
                ):
                    process_once(
                        chunk,
                        batch_no,
                        done_marker=progress.batch(epoch_id) / f"done-{batch_no}",
                    )

        writer = stream.writeStream.foreachBatch(process_micro_batch).outputMode(
            "update"
        )
        writer = writer.option("checkpointLocation", (app_dir / "checkpoint").path)
        with stream_defaults(stream.sparkSession):
            query = writer.trigger(**self._trigger()).start()
        Thread(
            target=_close_on_termination, args=(query, workspace), daemon=True
        ).start()
        return query

    def start_on_topics(
        self,
        topics: Mapping[str, Topic],
        process: Callable[..., None],
        output: BatchFolder,
        quarantine: BatchFolder,
    ) -> StreamingQuery:
        """Validate each topic's new records, then call ``process`` with the batch and the records.

        Ties on ``seq`` are broken by the order of ``topics``.
        """

        def validate_and_process(df: DataFrame, batch: Batch) -> None:
            source = F.col("source_table")
            batch_topics = {
                name: Topic(
                    df.where(source == name).drop(source, "topic_no"), topic.payload
                )
                for name, topic in topics.items()
            }
            if self.strict:
                for topic in batch_topics.values():
                    topic.require_well_formed()
            process(batch, *batch_topics.values())
            quarantine_rejected(
                batch_topics,
                quarantine,
                overtaken=batch.overtaken,
                batch_id=batch.output_id,
            )

        records = stack(
            {name: topic.checked().records for name, topic in topics.items()}
        )
        topic_no = F.array_position(F.lit(list(topics)), F.col("source_table"))
        order = ("seq", "topic_no", "partition_no")
        numbered = records.withColumn("topic_no", topic_no)
        return self.start(numbered, validate_and_process, [output, quarantine], order)

    def _trigger(self) -> dict[str, object]:
        if self.until_caught_up:
            return {"availableNow": True}
        return {"processingTime": to_duration_string(self.commit_interval)}


def _split_into_chunks(
    df: DataFrame, n_rows: int, order: Sequence[str], n_chunks: int
) -> Iterator[DataFrame]:
    """Split rows by ``order`` into contiguous, equal-sized chunks that scan only their own files."""
    if n_chunks < 2:
        return iter([df] * n_chunks)
    numbered = Ordering([], order, Slices.sample(df, *order)).numbered(df, "_place")
    chunk_id = quotient(F.col("_place"), math.ceil(n_rows / n_chunks))
    partitioned = checkpoint(
        numbered.withColumn("_part", chunk_id).drop("_place"), partitionBy="_part"
    )
    return (
        partitioned.where(F.col("_part") == i).drop("_part") for i in range(n_chunks)
    )


def _close_on_termination(query: StreamingQuery, workspace: Workspace) -> None:
    """Close the workspace when the query terminates, leaving failures to callers that await it."""
    with suppress(StreamingQueryException, Py4JError), closing(workspace):
        query.awaitTermination()
