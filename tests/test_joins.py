from pyspark.sql import functions as F

from rollcall.operators import joins
from rollcall.operators.tables import to_table
from rollcall.sources.catalog import Catalog
from rollcall.users import in_group
from tests.builders import make_changelog
from tests.compare import collect_ordered_changes, collect_sorted_rows


def target_of(key):
    return F.substring_index(key, ">", -1)


def test_join_emits_values_only_when_both_sides_exist(spark):
    left = make_changelog(
        spark, {0: ("k", "a"), 3: ("k", "b"), 5: ("k", None), 6: ("k", None)}
    )
    right = make_changelog(
        spark, {1: ("k", "1"), 2: ("k", None), 4: ("k", "2"), 7: ("k", "3")}
    )
    values = [
        value
        for _, value in collect_ordered_changes(
            joins.table_join_changes(left, right, F.concat)
        )
    ]
    assert values == ["a1", None, "b2", None, None]


def test_left_change_is_applied_first_on_seq_tie(spark):
    left = make_changelog(spark, [("k", "a"), ("k", "b")])
    right = make_changelog(spark, [("k", "1"), ("k", "2")])
    joined = joins.table_join_changes(left, right, F.concat)
    assert [value for _, value in collect_ordered_changes(joined)] == ["a1", "b1", "b2"]
    enriched = joins.enrich(left, right, lambda lhs, rhs: F.concat_ws("", lhs, rhs))
    assert [value for _, value in collect_ordered_changes(enriched)] == ["a", "b1"]


def test_replayed_join_changelog_matches_snapshot_join(spark, awkward_dir):
    catalog = Catalog(spark, awkward_dir)
    users = catalog.topic("user_records")
    groups = catalog.topic("group_assignments")
    snapshot = joins.table_join(users.table(), groups.table(), in_group)
    replayed = to_table(
        joins.table_join_changes(users.changes(), groups.changes(), in_group)
    )
    assert collect_sorted_rows(replayed, *snapshot.columns) == collect_sorted_rows(
        snapshot
    )


def test_foreign_key_join_propagates_changes_to_currently_referencing_rows(spark):
    targets = make_changelog(
        spark, {1: ("t", "a"), 4: ("t", "b"), 6: ("t", None), 7: ("other", "z")}
    )
    referencing = make_changelog(
        spark, {0: ("x>t", "1"), 2: ("y>t", "2"), 3: ("y>t", "3"), 5: ("x>t", None)}
    )
    assert collect_ordered_changes(
        joins.foreign_key_join_changes(targets, referencing, target_of, F.concat)
    ) == [
        ("x>t", "a1"),
        ("y>t", "a2"),
        ("y>t", "a3"),
        ("x>t", "b1"),
        ("y>t", "b3"),
        ("x>t", None),
        ("y>t", None),
    ]


def test_foreign_key_join_handles_hot_key_across_blocks(spark):
    targets = make_changelog(spark, {2 * n: ("t", str(n)) for n in range(1000)})
    records_by_seq = {
        -1: ("always>t", ""),
        501: ("a while>t", ""),
        1537: ("a while>t", None),
    }
    referencing = make_changelog(spark, records_by_seq)
    changes = collect_ordered_changes(
        joins.foreign_key_join_changes(targets, referencing, target_of, F.concat)
    )
    assert [v for key, v in changes if key == "always>t"] == [*map(str, range(1000))]
    assert [v for key, v in changes if key == "a while>t"] == [
        *map(str, range(250, 769)),
        None,
    ]
