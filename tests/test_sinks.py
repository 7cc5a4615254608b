import random
from collections import Counter, defaultdict
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rollcall.plans.changelogs import publish_versions, write_changelog
from rollcall.sinks.batches import BatchFolder, SnapshotFolder
from rollcall.sinks.keyed_table import KeyedTable
from rollcall.sinks.topics import PartitionedTopic, TopicFolder, TopicSet
from rollcall.sources.catalog import Catalog
from rollcall.storage import Location
from tests.builders import make_dataframe, topic
from tests.compare import assert_rows, collect_sorted_rows

KEY_VALUE_SCHEMA = "key string, value string"


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    folder = BatchFolder(spark, str(tmp_path))
    folder.append(spark.range(2), batch_id=0)
    assert_rows(folder.append(spark.range(5), batch_id=0), [(0,), (1,)])
    folder.append(spark.range(7, 8))
    assert_rows(folder.read(), [(0,), (1,), (7,)])


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    folder = SnapshotFolder(spark, str(tmp_path))
    folder.replace(spark.range(1))
    with pytest.raises(PySparkException):
        folder.replace(spark.range(100).where(F.assert_true(F.col("id") < 99).isNull()))
    assert_rows(folder.read(), [(0,)])
    folder.replace(spark.range(5, 6))
    assert_rows(folder.read(), [(5,)])


@pytest.mark.parametrize("n_renames", [1, 2, 3])
def test_direct_parquet_read_never_mixes_snapshots(
    spark, tmp_path, monkeypatch, n_renames
):
    folder = SnapshotFolder(spark, str(tmp_path))
    original_move_to = Location.move_to
    moves = []
    folder.replace(spark.range(1))

    def move_then_fail(source, target):
        moves.append(original_move_to(source, target))
        if len(moves) == n_renames:
            raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "move_to", move_then_fail)
        folder.replace(spark.range(5, 6))
    assert spark.read.schema("id bigint").parquet(folder.path).count() <= 1
    assert_rows(folder.read(), [(5,)])
    assert_rows(spark.read.parquet(folder.path), [(5,)], "id")


def test_keyed_table_preserves_history_after_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("rollcall.sinks.keyed_table._FAN_IN", 2)
    rng = random.Random(0)
    table = KeyedTable(spark, str(tmp_path))
    expected_states = [{}]
    for batch_id in range(11):
        changes = {
            key: rng.choice([None, str(batch_id)]) for key in rng.sample("abcdef", 2)
        }
        table.merge(
            make_dataframe(spark, list(changes.items()), KEY_VALUE_SCHEMA), batch_id
        )
        expected_states.append(expected_states[-1] | changes)
    for batch_id in (1, 4, 7, 8, 11):
        assert (
            dict(collect_sorted_rows(table.rows_before(batch_id)))
            == expected_states[batch_id]
        )
    assert dict(collect_sorted_rows(table.read())) == {
        key: v for key, v in expected_states[-1].items() if v
    }
    active_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    superseded_dirs = {Path(folder).name for folder in table.superseded()}
    assert len(active_dirs) == 3
    assert (
        superseded_dirs == {folder.name for folder in tmp_path.iterdir()} - active_dirs
    )


def test_partitioned_topic_partitions_all_records_by_key(spark, medium_dir):
    columns = ("seq", "ts", "msg_key", "msg_value")
    written_df = write_changelog(spark, medium_dir)
    source_df = Catalog(spark, medium_dir).topic("group_assignments").records
    assert collect_sorted_rows(written_df, *columns) == collect_sorted_rows(
        source_df, *columns
    )

    key_partitions = set(
        collect_sorted_rows(
            written_df.dropna(subset="msg_key"), "msg_key", "out_partition"
        )
    )
    assert len(key_partitions) == len(dict(key_partitions)) >= 1000
    key_counts = Counter(partition for _, partition in key_partitions)
    assert all(
        0.05 < key_counts[partition] / len(key_partitions) < 0.25
        for partition in range(8)
    )


def test_appends_assign_contiguous_offsets_per_partition(spark, many_tasks, tmp_path):
    rng = random.Random(0)
    sink = PartitionedTopic(spark, str(tmp_path), partitions=3)
    for seqs in (range(200), range(0), range(200, 500)):
        changes = {
            seq: (rng.choice(["hot"] * 5 + [*"abcdef", "", None]), None) for seq in seqs
        }
        sink.append(topic(spark, changes).records)
    rows_by_partition = defaultdict(list)
    for file in sorted(tmp_path.glob("batch=*/log=*/*.parquet")):
        rows_by_partition[file.parent.name] += pq.ParquetFile(file).read().to_pylist()
    assert sorted(
        row["seq"] for rows in rows_by_partition.values() for row in rows
    ) == list(range(500))
    for rows in rows_by_partition.values():
        assert [row["log_offset"] for row in rows] == list(range(len(rows)))
        assert rows == sorted(rows, key=lambda row: row["seq"])
    with pytest.raises(ValueError, match="partitions 3, not 4"):
        PartitionedTopic(spark, str(tmp_path), partitions=4).append(
            topic(spark, []).records
        )


def test_append_does_not_read_existing_records(spark, tmp_path):
    sink = PartitionedTopic(spark, str(tmp_path), partitions=1)
    sink.append(topic(spark, [("a", "x"), ("b", "x")]).records)
    for file in tmp_path.glob("batch=*/log=*/*.parquet"):
        file.write_text("deliberately damaged, so that reading it would fail")
    assert_rows(
        sink.append(topic(spark, {5: ("a", "y")}).records),
        [(5, 2)],
        "seq",
        "log_offset",
    )


def test_retry_completes_interrupted_multi_topic_append(spark, tmp_path, monkeypatch):
    rows = [(1, ""), (2, "007"), (3, "a/b")]
    schema = "n int, topic string"
    topics = TopicSet(spark, str(tmp_path))
    original_move_to = Location.move_to

    def move_then_fail(source, target):
        original_move_to(source, target)
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "move_to", move_then_fail)
        topics.append(make_dataframe(spark, rows, schema))
    topics.append(make_dataframe(spark, rows, schema))
    assert_rows(topics.read(schema), rows, "n", "topic")


def test_publish_versions_is_idempotent_and_incremental(spark, tmp_path):
    def publish(*rows):
        snapshots = [
            (date(2025, 1, day), key, value and (value,)) for day, key, value in rows
        ]
        schema = "version date, key string, value struct<v: string>"
        publish_versions(make_dataframe(spark, snapshots, schema), sink)

    sink = TopicFolder(spark, str(tmp_path))
    initial_rows = [(1, "same", "x"), (1, "edited", "x"), (1, "gone", "x")]
    publish(*initial_rows)
    publish(*initial_rows)
    publish((2, "same", "x"), (2, "edited", "y"))
    publish(*initial_rows, (3, "same", None), (4, "gone", "x"))
    day = F.dayofmonth(F.date_from_unix_date(F.col("seq").cast("int")))
    changes = sink.read().select(day, "msg_key", F.get_json_object("msg_value", "$.v"))
    later_changes = [
        (2, "edited", "y"),
        (2, "gone", None),
        (3, "same", None),
        (3, "edited", None),
    ]
    assert_rows(changes, [*initial_rows, *later_changes, (4, "gone", "x")])
