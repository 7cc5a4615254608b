from pathlib import Path

from pyspark.sql import functions as F

from rollcall.functions.keys import murmur2
from rollcall.plans import archive, bulk_load, partitions
from rollcall.sinks.batches import BatchFolder, SnapshotFolder
from rollcall.sinks.kafka import as_kafka_rows
from rollcall.sinks.topics import read_by_topic
from rollcall.sources import kafka
from rollcall.sources.broker import RECORD_ID_COLUMNS, LOG_SCHEMA
from rollcall.sources.catalog import Catalog
from rollcall.sources.text import read_lines
from rollcall.sources.topics import Topic
from tests.builders import at, make_dataframe, topic
from tests.compare import assert_rows, collect_ordered_changes, collect_sorted_rows

KAFKA_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "headers array<struct<key: string, value: binary>>"
)


def write_text_files(folder: Path, files: dict[str, str]) -> str:
    folder.mkdir()
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def test_line_numbers_are_preserved_across_file_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "1000")
    lines = [f"line {n} é" if n % 7 else "" for n in range(1, 2000)]
    folder = write_text_files(
        tmp_path / "in", {"a b+c%.txt": "\n".join(lines), "z": "x\r\ny\n"}
    )
    expected = [("a b+c%.txt", n, line) for n, line in enumerate(lines, 1)]
    expected += [("z", 1, "x"), ("z", 2, "y")]
    assert_rows(
        read_lines(spark, folder, "t"), expected, "file_name", "line_no", "line_text"
    )


def test_bulk_loads_append_in_load_order(spark, tmp_path):
    first = write_text_files(
        tmp_path / "first", {"2.txt": "k|b|c\n|\n", "1.txt": "no pipe\nk|a\n"}
    )
    second = write_text_files(tmp_path / "second", {"0.txt": "k|null\n"})
    for folder in (first, second):
        bulk_load.load_files(spark, folder, "t", str(tmp_path))
    loaded = Topic.read(spark, f"{tmp_path}/topics/topic=t").changes()
    assert collect_ordered_changes(loaded) == [
        ("k", "a"),
        ("k", "b|c"),
        ("", ""),
        ("k", "null"),
    ]
    quarantine = BatchFolder(spark, f"{tmp_path}/quarantine").read()
    assert_rows(quarantine, [("1.txt", 1, "t", "no pipe", "no_separator")])


def test_export_writes_lines_in_order_per_topic(
    spark, many_tasks, awkward_dir, tmp_path
):
    archive.export_topics(spark, awkward_dir, str(tmp_path))
    lines = archive.export_topics(
        spark, awkward_dir, str(tmp_path), topics=["in", "out"]
    )
    snapshot = Path(SnapshotFolder(spark, str(tmp_path)).current().path)
    assert sorted(folder.name for folder in snapshot.glob("topic=*")) == [
        "topic=in",
        "topic=out",
    ]
    for name in ("in", "out"):
        written = b"".join(
            f.read_bytes() for f in sorted(snapshot.glob(f"topic={name}/*.txt"))
        )
        expected = (
            row[-1] for row in sorted(collect_sorted_rows(lines)) if row[0] == name
        )
        assert written.decode() == "".join(f"{line}\n" for line in expected)


def test_compacted_archive_preserves_all_columns(spark, awkward_dir, tmp_path):
    retained = archive.compact_topics(spark, awkward_dir, str(tmp_path))
    log = Catalog(spark, awkward_dir).broker_log().distinct()
    written = read_by_topic(SnapshotFolder(spark, str(tmp_path)).current(), LOG_SCHEMA)
    assert collect_sorted_rows(written, *log.columns) == collect_sorted_rows(
        log.join(retained, list(RECORD_ID_COLUMNS), "left_semi")
    )


def test_cleanup_tombstones_use_raw_key_of_stale_record(spark, awkward_dir, tmp_path):
    stale = partitions.stale_partition_copies(spark, awkward_dir, str(tmp_path))
    log = Catalog(spark, awkward_dir).broker_log().distinct()
    log = log.join(stale, list(RECORD_ID_COLUMNS), "left_semi")
    key_columns = ("topic", "partition_no", "key_bytes")
    expected = [(*row, None) for row in collect_sorted_rows(log, *key_columns)]
    assert expected
    assert_rows(
        SnapshotFolder(spark, str(tmp_path)).read(), expected, *key_columns, "msg_value"
    )


def test_streaming_changelog_read_matches_batch(spark, awkward_dir, tmp_path):
    stream = archive.read_changelog(spark, awkward_dir, ["in"], streaming=True)
    writer = stream.writeStream.option("checkpointLocation", f"{tmp_path}/checkpoint")
    writer.trigger(availableNow=True).start(f"{tmp_path}/out").awaitTermination()
    batch = archive.read_changelog(spark, awkward_dir).where(F.col("topic") == "in")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out")
    ) == collect_sorted_rows(batch)


def test_records_round_trip_through_kafka_schema(spark):
    sent = topic(spark, {-5: ("é", "x"), 7: ("é", None), 9: (None, "")}).records
    broker_metadata = {
        "partition": F.lit(0),
        "offset": F.lit(0),
        "timestamp": F.lit(at(0)),
    }
    received = kafka.as_topic(as_kafka_rows(sent).withColumns(broker_metadata)).records
    assert collect_sorted_rows(received.drop("ts")) == collect_sorted_rows(
        sent.drop("ts")
    )


def test_kafka_rows_without_headers_are_ordered_by_offset(spark):
    df = make_dataframe(
        spark, [(b"\0\0\0\0\x01k", None, "t", 2, 40, at(0), None)], KAFKA_SCHEMA
    )
    assert_rows(kafka.as_topic(df).records, [(40, 2, at(0), "k", None)])
    changes = archive.as_changelog(kafka.as_broker_log(df))
    assert_rows(changes, [("t", 2, 40, at(0), 1, "k", None, True)])


def test_non_numeric_seq_header_is_rejected(spark):
    df = make_dataframe(
        spark, [(b"k", b"v", "t", 2, 40, at(0), [("seq", b"soon")])], KAFKA_SCHEMA
    )
    assert kafka.as_topic(df).changes().isEmpty()
    assert_rows(kafka.as_topic(df).rejected(), [("v", "no_seq")], "msg_value", "reason")


def test_reader_options_include_client_config_and_max_offsets():
    assert kafka.reader_options(
        "host:1", ["a", "b"], {"security.protocol": "SSL"}, 500
    ) == {
        "kafka.bootstrap.servers": "host:1",
        "kafka.security.protocol": "SSL",
        "subscribe": "a,b",
        "maxOffsetsPerTrigger": "500",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
    }


def test_null_key_records_are_spread_across_spark_partitions(spark, many_tasks):
    sent = as_kafka_rows(topic(spark, [(None, "x")] * 100).records)
    assert sent.select(F.spark_partition_id()).distinct().count() > 4


def test_second_export_replaces_first_when_read_directly(spark, awkward_dir, tmp_path):
    for _ in range(2):
        lines = archive.export_topics(spark, awkward_dir, str(tmp_path))
    assert spark.read.text(str(tmp_path)).count() == lines.count()


def test_murmur2_matches_kafka_partitioner_hash(spark):
    # The test vectors that Apache Kafka publishes for its partitioner, as signed integers.
    hashes = {
        b"21": -973932308,
        b"abc": 479470107,
        b"foobar": -790332482,
        b"a-little-bit-long-string": -985981536,
        b"a-little-bit-longer-string": -1486304829,
    }
    keys = make_dataframe(spark, [(key,) for key in hashes], "key binary")
    assert_rows(
        keys.select("key", murmur2(keys.key)),
        [(k, n % 2**32) for k, n in hashes.items()],
    )
