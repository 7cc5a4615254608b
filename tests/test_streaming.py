"""Tests for streaming jobs across batch boundaries, restarts, failures and delivery orders."""

import json
import random
import zlib
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rollcall.operators.folding import Fold
from rollcall.plans import streams
from rollcall.sinks.batches import BatchFolder
from rollcall.sinks.topics import TopicFolder
from rollcall.sources.catalog import TOPIC_PAYLOADS, Catalog
from rollcall.storage import Location
from rollcall.streaming import backlog, operators, user_groups
from rollcall.streaming.application import Application
from rollcall.streaming.catch_up import GroupStore
from tests import awkward_data
from tests.builders import make_application_tables, at, records, user
from tests.compare import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.jobs import get_reference_sql

NUM_DELIVERIES = 3


def in_arrival_order(name, rows):
    """Split rows into consecutive batches, using the same boundaries for every topic."""
    if name == "broker_log":
        rows = sorted(rows, key=lambda row: (row[4], row[1], row[2]))
        return [rows[:190], rows[190:400], rows[400:]]
    return [
        [row for row in rows if min((row[0] + 100) // 290, 2) == n]
        for n in range(NUM_DELIVERIES)
    ]


def with_keys_lagging(name, rows):
    """Split rows into batches with a different lag for each key, preserving per-key order."""

    def get_delivery_index(row):
        lag = zlib.crc32(f"{name}{row[3]}".encode()) % 600
        return min(max((row[0] + lag - 400) // 150, 0), NUM_DELIVERIES - 1)

    return [
        [row for row in rows if get_delivery_index(row) == n]
        for n in range(NUM_DELIVERIES)
    ]


def shuffled(name, rows):
    rows = random.Random(0).sample(rows, len(rows))
    return [rows[n::NUM_DELIVERIES] for n in range(NUM_DELIVERIES)]


@pytest.mark.parametrize(
    ("job", "deliver"),
    [
        (streams.user_groups_stream, with_keys_lagging),
        (streams.user_groups_unordered_stream, with_keys_lagging),
        (streams.user_groups_composite_stream, with_keys_lagging),
        (streams.stream_foreign_key_join, with_keys_lagging),
        (streams.stream_lists_to_membership, with_keys_lagging),
        (streams.stream_drop_unchanged, with_keys_lagging),
        (streams.stream_fold_changes, with_keys_lagging),
        (streams.stream_collect_groups, with_keys_lagging),
        (streams.user_groups_changes_stream, in_arrival_order),
        (streams.stream_table_join, in_arrival_order),
        (streams.stream_drop_redelivered, in_arrival_order),
        (streams.stream_count_records, shuffled),
        (streams.stream_send_rate, shuffled),
        (streams.stream_conflate_changes, shuffled),
        (streams.materialize, shuffled),
    ],
)
def test_restart_after_each_delivery_matches_reference(
    spark, awkward_tables, awkward_dir, tmp_path, job, deliver
):
    table_names = [
        *TOPIC_PAYLOADS,
        *([] if deliver is with_keys_lagging else ["broker_log"]),
    ]
    deliveries = {name: deliver(name, awkward_tables[name]) for name in table_names}
    for n in range(NUM_DELIVERIES):
        data_dir = awkward_data.write(
            {name: deliveries[name][n] for name in table_names}, tmp_path / "in", n
        )
        result = job(spark, data_dir, f"{tmp_path}/out")
    assert_matches_sql(result, get_reference_sql(job), awkward_dir)


@pytest.mark.parametrize(
    "job",
    [
        streams.user_groups_stream,
        streams.user_groups_unordered_stream,
        streams.user_groups_composite_stream,
        streams.stream_lists_to_membership,
        streams.stream_collect_groups,
        streams.stream_fold_changes,
    ],
)
def test_redelivered_records_do_not_change_output(
    spark, awkward_tables, awkward_dir, tmp_path, job
):
    all_records = {name: awkward_tables[name] for name in TOPIC_PAYLOADS}
    oldest_records = {
        name: in_arrival_order(name, rows)[0] for name, rows in all_records.items()
    }
    for part, tables in enumerate([all_records, oldest_records]):
        result = job(
            spark, awkward_data.write(tables, tmp_path / "in", part), f"{tmp_path}/out"
        )
    assert_matches_sql(result, get_reference_sql(job), awkward_dir)


@pytest.mark.parametrize(
    "job",
    [
        streams.user_groups_stream,
        streams.stream_lists_to_membership,
        streams.stream_table_join,
        streams.stream_conflate_changes,
        streams.stream_drop_redelivered,
    ],
)
def test_out_of_order_backlog_is_processed_in_bounded_batches(
    spark, few_tasks, awkward_tables, awkward_dir, tmp_path, job
):
    for n in range(NUM_DELIVERIES):
        tables = {
            name: shuffled(name, rows)[n] for name, rows in awkward_tables.items()
        }
        data_dir = awkward_data.write(tables, tmp_path / "in", n)
    n_topics = (
        2 if job in (streams.user_groups_stream, streams.stream_table_join) else 1
    )
    batch_limit = n_topics * len(awkward_tables["user_records"]) // 3
    result = job(spark, data_dir, f"{tmp_path}/out", max_batch_records=batch_limit)
    assert_matches_sql(result, get_reference_sql(job), awkward_dir)
    assert len(list(tmp_path.glob("out/state/*/progress/*/done-*"))) >= 3


def test_file_based_batch_limit_is_rejected(spark, awkward_dir):
    with pytest.raises(ValueError, match="max_batch_records"):
        Catalog(spark, awkward_dir).topic(
            "user_lists", streaming=True, maxBytesPerTrigger=100
        )


def test_late_record_is_quarantined(spark, few_tasks, tmp_path):
    for changes in ({5: ("g", ["a"])}, {2: ("g", ["late"]), 3: ("h", ["b"])}):
        data_dir = awkward_data.write(
            {"user_lists": records(changes)}, tmp_path, min(changes)
        )
        published_df = streams.stream_lists_to_membership(
            spark, data_dir, f"{tmp_path}/out"
        )
    assert_rows(published_df, [(3, "b"), (5, "a")], "seq", "user_id")
    quarantine_df = BatchFolder(spark, f"{tmp_path}/out/quarantine").read()
    assert_rows(
        quarantine_df, [(2, '["late"]', "overtaken")], "seq", "msg_value", "reason"
    )


def test_replay_resumes_from_saved_offsets(spark, tmp_path, monkeypatch):
    def run_replay(part, *partition_offsets):
        log = [
            ("t", partition, offset, at(offset), at(offset))
            for partition, offset in partition_offsets
        ]
        data_dir = awkward_data.write({"broker_log": log}, tmp_path, part)
        return streams.replay_backlog(
            spark, data_dir, f"{tmp_path}/out", max_batch_records=2
        )

    awkward_data.write({"consumer_commits": [("c", "t", 0, 5, at(0))]}, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="outage"
    ):
        fail_after_publishing(patch, "positions")
        run_replay(0, (0, 4), (0, 9), (0, 5), (0, 5), (0, 7))
    delivered_df = run_replay(1, (0, 9), (1, 0), (0, 10))
    expected = [(0, 5, 0), (0, 7, 0), (0, 9, 1), (0, 10, 2), (1, 0, 2)]
    assert_rows(delivered_df, expected, "partition_no", "log_offset", "batch_no")
    positions_df = backlog.read_positions(spark, Application(f"{tmp_path}/out/state"))
    assert_rows(positions_df, [("c", "t", 0, 11), ("c", "t", 1, 1)])


class Deployment:
    """Test harness that runs the application and manages its input and output directories."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self._seq = 0

    def deliver(self, *changes):
        tables = make_application_tables(dict(enumerate(changes, self._seq)))
        awkward_data.write(tables, self.folder, part=self._seq)
        self._seq += len(changes)

    def topics(self, **options):
        catalog = Catalog(self.spark, str(self.folder))
        return catalog.topic("user_lists", **options), catalog.topic(
            "user_records", **options
        )

    def start(self, **settings):
        app = Application(f"{self.folder}/state", **settings)
        return user_groups.start_user_groups(
            *self.topics(streaming=True), str(self.folder), app
        )

    def catch_up(self, **settings):
        self.start(until_caught_up=True, **settings).awaitTermination()

    def published(self):
        published_df = TopicFolder(self.spark, f"{self.folder}/user-groups").read()
        rows = sorted(collect_sorted_rows(published_df, "seq", "msg_key", "msg_value"))
        return [
            (key, parse_member_names(members_json)) for _, key, members_json in rows
        ]


def parse_member_names(members_json):
    return members_json and [member["name"] for member in json.loads(members_json)]


@pytest.fixture
def deployment(spark, few_tasks, tmp_path):
    return Deployment(spark, tmp_path)


def fail_after_publishing(patch, folder_name):
    """Inject a failure immediately after a batch is published to `folder_name`."""
    original_move_to = Location.move_to

    def move_then_fail(source, target):
        original_move_to(source, target)
        if f"/{folder_name}/batch=" in target.path:
            raise OSError("made-up outage")

    patch.setattr(Location, "move_to", move_then_fail)


def test_running_application_processes_new_input(deployment):
    deployment.deliver(user("a"), ("g1", ["a"]))
    query = deployment.start()
    try:
        query.processAllAvailable()
        deployment.deliver(("g1", []), ("g2", ["a"]))
        query.processAllAvailable()
    finally:
        query.stop()
    assert deployment.published() == [("g1", ["a"]), ("g1", None), ("g2", ["a"])]


def test_output_is_exactly_once_across_repeated_failures(deployment, monkeypatch):
    deployment.deliver(user("a"), user("b"), ("g1", ["a", "b"]))
    deployment.catch_up()
    # "[oops" is an intentionally malformed payload.
    deployment.deliver(("g1", ["b"]), ("g2", ["a"]), ("g2", "[oops"))
    for folder_name in ("lists", "members", "user-groups"):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="outage"
        ):
            fail_after_publishing(patch, folder_name)
            deployment.catch_up()
    deployment.deliver(("b", None))
    deployment.catch_up()
    expected = [("g1", ["a", "b"]), ("g1", ["b"]), ("g2", ["a"]), ("g1", None)]
    assert deployment.published() == expected
    quarantine_df = BatchFolder(
        deployment.spark, f"{deployment.folder}/quarantine"
    ).read()
    assert_rows(quarantine_df, [("[oops", "not_json")], "msg_value", "reason")


def test_state_store_is_updated_when_retried_batch_output_exists(
    spark, tmp_path, monkeypatch
):
    def deliver_and_run(changes):
        data_dir = awkward_data.write(
            {"group_rosters": records(changes)}, tmp_path, min(changes)
        )
        return streams.stream_conflate_changes(spark, data_dir, f"{tmp_path}/out")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="outage"
    ):
        fail_after_publishing(patch, "changes")
        deliver_and_run({5: ("g", "x"), 6: ("g", "newest")})
    deliver_and_run({1: ("g", "late")})
    published_df = operators.get_changes_topic(spark, f"{tmp_path}/out").read()
    assert set(collect_sorted_rows(published_df, "seq", "msg_value")) == {(6, "newest")}
    state_df = spark.read.format("statestore").load(
        f"{tmp_path}/out/state/default/checkpoint"
    )
    assert state_df.select("value.*").dtypes == [("max", "bigint")]


def test_published_batches_are_forwarded_at_least_once(deployment):
    deployment.deliver(user("a"), ("g", ["a"]))
    app = Application(f"{deployment.folder}/state", until_caught_up=True)
    forwarded = []

    def forward(published_df):
        forwarded.append(collect_sorted_rows(published_df, "seq", "msg_key"))
        if len(forwarded) == 1:
            raise OSError("made-up outage")

    def run_stream():
        topics = deployment.topics(streaming=True)
        output_dir = str(deployment.folder)
        user_groups.start_user_groups(
            *topics, output_dir, app, forward=forward
        ).awaitTermination()

    with pytest.raises(StreamingQueryException, match="outage"):
        run_stream()
    run_stream()
    assert forwarded == [[(0, "g")], [(0, "g")]]
    assert deployment.published() == [("g", ["a"])]


def test_cross_partition_move_does_not_require_global_ordering(spark, tmp_path):
    # Offsets are per partition, and the partition with the removal from the old group lags.
    new_group_records = [(0, 1, at(30), "g2", '["a"]')]
    old_group_records = [(0, 0, at(10), "g1", '["a"]'), (1, 0, at(20), "g1", "[]")]
    awkward_data.write({"user_records": records([user("a")])}, tmp_path)
    for part, list_records in enumerate([new_group_records, old_group_records]):
        data_dir = awkward_data.write({"user_lists": list_records}, tmp_path, part)
        groups = streams.user_groups_unordered_stream(
            spark, data_dir, f"{tmp_path}/out"
        )
    assert_rows(groups, [("g2", 1)], "group_id", "n_members")


def test_new_application_id_replays_all_input_and_reconciles_output_topic(deployment):
    deployment.deliver(user("a"), user("b"), ("g1", ["a"]), ("g2", ["b"]))
    deployment.catch_up(application_id="first")
    deployment.catch_up(application_id="first")
    deployment.deliver(("b", None))
    deployment.catch_up(application_id="second")
    assert deployment.published() == [
        ("g1", ["a"]),
        ("g2", ["b"]),
        ("g1", ["a"]),
        ("g2", None),
    ]
    published_df = TopicFolder(
        deployment.spark, f"{deployment.folder}/user-groups"
    ).read()
    assert_rows(published_df.where("msg_key = 'g1'"), [(at(2),)] * 2, "ts")


def test_strict_mode_fails_on_malformed_payload(deployment):
    deployment.deliver(user("a"), ("g", ["a"]), ("g", "null"))
    with pytest.raises(StreamingQueryException, match="malformed"):
        deployment.catch_up(strict=True)
    assert deployment.published() == []


def test_fold_publishes_only_changes_and_tombstones(spark, tmp_path):
    def xor_member_key(acc, member):
        return acc.bitwiseXOR(F.ascii(member["key"]))

    checksum = Fold(F.lit(0), xor_member_key, xor_member_key)
    app = Application(f"{tmp_path}/state", until_caught_up=True)
    deliveries = [
        {0: ("a", "g"), 1: ("b", "h"), 2: ("c", "h")},
        {3: ("a", "g"), 4: ("b", None)},
    ]
    for changes in [*deliveries, {5: ("c", "g")}]:
        tables = {"group_assignments": records(changes)}
        data_dir = awkward_data.write(tables, tmp_path, part=min(changes))
        topic = Catalog(spark, data_dir).topic("group_assignments", streaming=True)
        query = operators.start_fold(
            app, topic, lambda member: member["value"], checksum, data_dir
        )
        query.awaitTermination()
    expected = [
        (0, "g", "97"),
        (0, "h", "1"),
        (1, "h", "99"),
        (2, "g", "2"),
        (2, "h", None),
    ]
    published_df = operators.get_changes_topic(spark, data_dir).read()
    assert_rows(published_df, expected, "seq", "msg_key", "msg_value")


def test_scheduled_runs_require_only_new_records(spark, tmp_path, monkeypatch):
    store = GroupStore(spark, f"{tmp_path}/store")

    def run_catch_up(first_seq, *changes):
        tables = make_application_tables(dict(enumerate(changes, first_seq)))
        input_dir = tmp_path / f"input-{first_seq}-{len(changes)}"
        catalog = Catalog(spark, awkward_data.write(tables, input_dir))
        changed_df = store.catch_up(
            catalog.topic("user_lists"), catalog.topic("user_records")
        )
        return collect_sorted_rows(changed_df, "key", "op")

    def read_groups():
        groups = collect_sorted_rows(store.table.read(), "key", "value")
        return {key: parse_member_names(members_json) for key, members_json in groups}

    run_catch_up(
        0, user("a"), user("b"), user("c"), ("g1", ["a"]), ("g2", ["b"]), ("g3", ["c"])
    )
    list_updates = [("g1", []), ("g2", ["b", "a"]), ("g3", ["c"])]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        fail_after_publishing(patch, "members")
        run_catch_up(10, *list_updates)
    assert (store.position(), read_groups()) == (
        ({0: 5}, {0: 2}),
        {"g1": ["a"], "g2": ["b"], "g3": ["c"]},
    )

    assert run_catch_up(10, *list_updates, user("c", "C")) == [
        ("g1", "delete"),
        ("g2", "update"),
        ("g3", "update"),
    ]
    files_before_rerun = set(tmp_path.glob("store/**/*"))
    assert run_catch_up(10, *list_updates, user("c", "C")) == []
    assert set(tmp_path.glob("store/**/*")) == files_before_rerun
    assert (store.position(), read_groups()) == (
        ({0: 12}, {0: 13}),
        {"g2": ["b", "a"], "g3": ["C"]},
    )


def test_scheduled_run_processes_lagging_topic(deployment):
    store = GroupStore(deployment.spark, f"{deployment.folder}/store")
    for changes in ({9: ("g", ["a"])}, {-3: user("a")}):
        awkward_data.write(
            make_application_tables(changes), deployment.folder, part=min(changes)
        )
        changed_df = store.catch_up(*deployment.topics())
    assert_rows(changed_df, [("g", "insert")], "key", "op")
    with pytest.raises(ValueError, match="made with rule"):
        replace(store, step=user_groups.composite_step).catch_up(*deployment.topics())


def test_scheduled_run_processes_lagging_partition(deployment):
    store = GroupStore(deployment.spark, f"{deployment.folder}/store")
    awkward_data.write(
        {"user_records": records([user("a"), user("b")])}, deployment.folder
    )
    for part, record in enumerate(
        [(9, 0, at(9), "g1", '["a"]'), (4, 1, at(4), "g2", '["b"]')]
    ):
        awkward_data.write({"user_lists": [record]}, deployment.folder, part)
        changed_df = store.catch_up(*deployment.topics())
    assert_rows(changed_df, [("g2", "insert")], "key", "op")
    assert store.position().lists == {0: 9, 1: 4}
