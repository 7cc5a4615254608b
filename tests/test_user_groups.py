import json
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rollcall.plans import user_groups
from rollcall.sinks.batches import SnapshotFolder
from rollcall.sources.catalog import Catalog
from rollcall.sources.topics import MalformedPayloadError, Topic
from tests import awkward_data, replay
from tests.builders import make_application_tables, make_application_topics, topic, user
from tests.compare import assert_rows, collect_ordered_changes, collect_sorted_rows


def names(changes):
    member_names = F.transform(
        "value", lambda member: F.get_json_object(member, "$.name")
    )
    return changes.withColumn("value", member_names)


def compute_group_table(rule, spark, changes):
    return dict(
        collect_sorted_rows(
            rule(*make_application_topics(spark, changes)), "key", "value.name"
        )
    )


def test_add_before_remove_drops_user_only_under_exclusive_rule(spark):
    changes = [user("a"), ("g1", ["a"]), ("g2", ["a"]), ("g1", [])]
    assert compute_group_table(user_groups.exclusive_groups, spark, changes) == {}
    assert compute_group_table(user_groups.composite_groups, spark, changes) == {
        "g2": ["a"]
    }


def test_handles_user_in_two_lists_and_unknown_user_id(spark):
    changes = [user("a"), ("g1", ["a"]), ("g2", ["a", "nobody"])]
    assert compute_group_table(user_groups.exclusive_groups, spark, changes) == {
        "g2": ["a"]
    }
    assert compute_group_table(user_groups.composite_groups, spark, changes) == {
        "g1": ["a"],
        "g2": ["a"],
    }


@pytest.mark.parametrize(
    "rule", [user_groups.exclusive_groups, user_groups.composite_groups]
)
def test_bulk_reassignment_moves_each_user_to_next_group(spark, rule):
    indices = range(1000)
    changes = [
        change for n in indices for change in ((f"g{n}", [f"u{n}"]), user(f"u{n}"))
    ]
    changes += [(f"g{n}", []) for n in indices] + [
        (f"g{n + 1}", [f"u{n}"]) for n in indices
    ]
    assert compute_group_table(rule, spark, changes) == {
        f"g{n + 1}": [f"u{n}"] for n in indices
    }


def test_composite_groups_are_independent_of_cross_key_order(spark, awkward_dir):
    catalog = Catalog(spark, awkward_dir)
    topics = [catalog.topic("user_lists"), catalog.topic("user_records")]
    seq_grouped_by_key = F.hash("msg_key").cast("bigint") * 10_000 + F.col("seq")
    reordered = [
        Topic(t.records.withColumn("seq", seq_grouped_by_key), t.payload)
        for t in topics
    ]
    composite = user_groups.composite_groups
    exclusive = user_groups.exclusive_groups
    assert collect_sorted_rows(composite(*reordered)) == collect_sorted_rows(
        composite(*topics)
    )
    assert collect_sorted_rows(exclusive(*reordered)) != collect_sorted_rows(
        exclusive(*topics)
    )


def test_user_renames_and_deletes_propagate_to_group(spark):
    changes = [
        user("a"),
        user("b"),
        ("g", ["a", "b"]),
        user("a", "A"),
        ("b", None),
        ("a", None),
    ]
    published_df = names(
        user_groups.exclusive_changes(*make_application_topics(spark, changes))
    )
    member_lists = [value for _, value in collect_ordered_changes(published_df)]
    assert member_lists == [["a"], ["a", "b"], ["b", "A"], ["A"], None]


def test_single_move_republishes_both_groups_per_member_unless_conflated(spark):
    user_ids = [f"u{n}" for n in range(20)]
    final_groups = [("g1", user_ids[1:10]), ("g2", user_ids[10:] + user_ids[:1])]
    initial_groups = [("g1", user_ids[:10]), ("g2", user_ids[10:])]
    topics = make_application_topics(
        spark, [*initial_groups, *map(user, user_ids), *final_groups]
    )
    assert user_groups.exclusive_changes(*topics).count() == 20 + 10 + 11
    assert (
        collect_ordered_changes(
            names(user_groups.exclusive_changes(*topics, timedelta(seconds=1)))
        )
        == final_groups
    )


def test_swapping_two_identical_users_publishes_nothing(spark):
    identical_users = [("a", {"name": "twin"}), ("b", {"name": "twin"})]
    topics = make_application_topics(
        spark, [*identical_users, ("g", ["a"]), ("g", ["b"]), ("g", [])]
    )
    published_df = names(user_groups.composite_changes(*topics))
    assert_rows(
        published_df, [(1, 2, ["twin"]), (2, 4, None)], "version", "seq", "value"
    )


@pytest.mark.parametrize(
    ("job", "model", "table_job"),
    [
        (
            user_groups.user_groups_changes,
            replay.exclusive_changes,
            user_groups.user_groups,
        ),
        (
            user_groups.user_groups_composite_changes,
            replay.composite_changes,
            user_groups.user_groups_composite,
        ),
    ],
)
def test_output_topic_matches_reference_replay(
    spark, many_tasks, tmp_path, job, model, table_job
):
    tables = awkward_data.make_tables(seed=2)
    data_dir = awkward_data.write(tables, tmp_path / "in")
    expected = model(tables["user_records"], tables["user_lists"])
    SnapshotFolder(spark, f"{tmp_path}/user-groups").replace(
        topic(spark, [("stale", "[]")]).records
    )
    assert_rows(job(spark, data_dir, str(tmp_path)), expected)

    files = sorted(tmp_path.glob("user-groups/batch=*/*.parquet"))
    sort_keys = [
        (r["msg_key"], r["seq"])
        for f in files
        for r in pq.ParquetFile(f).read().to_pylist()
    ]
    assert len(files) > 1
    assert sort_keys == sorted(sort_keys)

    materialized_df = Topic.read(spark, f"{tmp_path}/user-groups").table()
    expected_df = table_job(spark, data_dir)
    assert collect_sorted_rows(materialized_df, "key", "value") == collect_sorted_rows(
        expected_df, "group_id", "members_json"
    )


def test_rerun_overwrites_table_and_strict_failure_preserves_it(spark, tmp_path):
    # "[oops" is an intentionally malformed payload.
    tables = make_application_tables([user("a"), ("g", ["a"]), ("g", "[oops")])
    locations = user_groups.resolve_paths(
        spark, awkward_data.write(tables, tmp_path), str(tmp_path)
    )
    for _ in range(2):
        user_groups.run_table(spark, *locations)
    with pytest.raises(MalformedPayloadError):
        user_groups.run_table(spark, *locations, strict=True)

    ((key, value, _),) = collect_sorted_rows(
        SnapshotFolder(spark, f"{tmp_path}/user-groups").read()
    )
    assert (key, json.loads(value)) == ("g", [{"id": "a", "name": "a", "group": "g"}])
    quarantine_df = SnapshotFolder(spark, f"{tmp_path}/quarantine").read()
    assert_rows(quarantine_df, [("[oops", "not_json")], "msg_value", "reason")
