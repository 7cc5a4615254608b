"""Scheduled incremental updates to a materialized table of groups."""

from __future__ import annotations

import json
from contextlib import closing
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.payloads import encode
from rollcall.session import empty_dataframe
from rollcall.sinks.batches import BatchFolder
from rollcall.sinks.keyed_table import KeyedTable
from rollcall.sinks.quarantine import quarantine_rejected
from rollcall.sources.topics import Topic
from rollcall.storage import Location
from rollcall.streaming.state import Batch, Workspace
from rollcall.streaming.user_groups import Step, exclusive_step
from rollcall.users import GROUPS_TOPIC, LISTS_TOPIC, USERS_TOPIC

_CHANGE_SCHEMA = "key string, value string, op string"
_POSITION_SCHEMA = "lists map<int, bigint>, users map<int, bigint>"


class Position(NamedTuple):
    """The last ``seq`` read per topic partition, tracked separately as any partition may lag."""

    lists: dict[int, int]
    users: dict[int, int]


@dataclass(frozen=True)
class GroupStore:
    """A directory holding the groups table, its backing state and the input positions.

    A run writes its end position first and merges into the table last. Readers see the previous
    version until the merge. If a run fails, the next one completes it before reading new input.
    """

    spark: SparkSession
    path: str
    step: Step = exclusive_step

    @property
    def table(self) -> KeyedTable:
        """The groups table: each group's ``key``, with a JSON array of its users as ``value``."""
        return KeyedTable(self.spark, f"{self.path}/{GROUPS_TOPIC}")

    def position(self) -> Position:
        """Return the input position of the last run merged into the table."""
        return self._position_after(self.table.next_batch_id() - 1) or Position({}, {})

    def catch_up(
        self, lists: Topic, users: Topic, up_to: int | None = None
    ) -> DataFrame:
        """Apply the records after the saved position, optionally limited to ``seq <= up_to``.

        Returns the changed groups with an ``op`` column. This is a no-op without new records.
        """
        Location(self.spark, self.path).pin("rule", self.step.__name__)
        changes = empty_dataframe(self.spark, _CHANGE_SCHEMA)
        with closing(Workspace(f"{self.path}/state")) as workspace:
            if pending_position := self._position_after(self.table.next_batch_id()):
                changes = self._run(workspace, lists, users, pending_position)
            start = self.position()
            end = Position(
                _advance_position(lists, start.lists, up_to),
                _advance_position(users, start.users, up_to),
            )
            if end != start:
                changes = changes.unionByName(self._run(workspace, lists, users, end))
        return changes

    def _run(
        self, workspace: Workspace, lists: Topic, users: Topic, end: Position
    ) -> DataFrame:
        run_id = self.table.next_batch_id()
        start = self.position()
        position_df = (
            self.spark.range(0, 1, 1, 1)
            .select(*map(_as_map, end))
            .toDF(*Position._fields)
        )
        self._positions().append(position_df, run_id)
        lists = lists.where(
            _is_after_position(start.lists) & ~_is_after_position(end.lists)
        )
        users = users.where(
            _is_after_position(start.users) & ~_is_after_position(end.users)
        )
        batch = Batch(workspace, number=run_id, output_id=run_id)
        groups = self.step(batch, lists, users).select(
            "key", encode(F.col("value")).alias("value")
        )
        changes = batch.state("published", groups).refresh(groups)
        quarantine = BatchFolder(self.spark, f"{self.path}/quarantine")
        topics = {LISTS_TOPIC: lists, USERS_TOPIC: users}
        quarantine_rejected(
            topics, quarantine, overtaken=batch.overtaken, batch_id=run_id
        )
        return self.table.merge(changes, run_id)

    def _positions(self) -> BatchFolder:
        return BatchFolder(self.spark, f"{self.path}/positions")

    def _position_after(self, run_id: int) -> Position | None:
        position_row = self._positions().read_batch(run_id, _POSITION_SCHEMA).first()
        return position_row and Position(*position_row)


def _advance_position(
    topic: Topic, position: dict[int, int], up_to: int | None
) -> dict[int, int]:
    new_records = topic.where(_is_after_position(position)).records
    new_records = (
        new_records if up_to is None else new_records.where(F.col("seq") <= up_to)
    )
    return position | dict(
        new_records.groupBy("partition_no").agg(F.max("seq")).collect()
    )


def _is_after_position(position: dict[int, int]) -> Column:
    """Match records after their partition's position, or in a partition that has none.

    The first condition is there for predicate pushdown to the file scan.
    """
    if not position:
        return F.lit(True)
    seq = F.col("seq")
    is_new_partition = ~F.col("partition_no").isin(list(position))
    is_after_last_seq = seq > _as_map(position)[F.col("partition_no")]
    return (is_new_partition | (seq > min(position.values()))) & (
        is_new_partition | is_after_last_seq
    )


def _as_map(position: dict[int, int]) -> Column:
    return F.from_json(F.lit(json.dumps(position)), "map<string, bigint>").cast(
        "map<int, bigint>"
    )
