import pytest
from pyspark.sql import functions as F

from rollcall.operators.flat_map import (
    ENTRIES,
    Expansion,
    association_changes,
    child_outcomes,
    retracting_flat_map,
)
from rollcall.operators.tables import latest, to_table
from rollcall.plans.memberships import flat_map_udtf
from rollcall.sources.catalog import Catalog
from rollcall.users import as_mapping
from tests import awkward_data
from tests.builders import at, make_changelog, records
from tests.compare import assert_rows, collect_ordered_changes, collect_sorted_rows


@pytest.mark.parametrize(
    ("versions", "expected"),
    [
        pytest.param([["a", "b", "c"]], "+a +b +c", id="a list maps every entry"),
        pytest.param(
            [["a", "b"], ["a"]], "+a +b +a -b", id="a dropped entry is unmapped"
        ),
        pytest.param(
            [["c", "a", "c"], []], "+c +a +c -a -c", id="drops are distinct and sorted"
        ),
        pytest.param(
            [["c", "a", "c"], None], "+c +a +c -c -a -c", id="a delete keeps list order"
        ),
        pytest.param(
            [None, ["a", None], None, None], "+a -a", id="a delete forgets the list"
        ),
    ],
)
def test_mapping_changes(spark, versions, expected):
    lists = make_changelog(spark, [("g", ids) for ids in versions], "array<string>")
    mapping = as_mapping(retracting_flat_map(lists, ENTRIES))
    assert collect_ordered_changes(mapping) == [
        (key, "g" if op == "+" else None) for op, key in expected.split()
    ]


def test_retractions_use_triggering_record_timestamp(spark):
    lists = make_changelog(spark, {1: ("g", ["a"]), 9: ("g", None)}, "array<string>")
    assert_rows(
        retracting_flat_map(lists, ENTRIES),
        [("a", at(1)), (None, at(9))],
        "value",
        "ts",
    )


def test_expansion_is_not_evaluated_on_tombstones(spark):
    def split_letters(key, value):
        return F.when(value.isNull(), F.raise_error("tombstone")).otherwise(
            F.split(value, "")
        )

    words = make_changelog(spark, [("k", "ab"), ("k", None)])
    expected = [("a", "a"), ("b", "b"), ("a", None), ("b", None)]
    assert (
        collect_ordered_changes(retracting_flat_map(words, Expansion(split_letters)))
        == expected
    )


def test_expansion_from_python_function(spark):
    def split_letters(key, value):
        for letter in value:
            yield letter, f"{key}:{letter.upper()}"

    words = make_changelog(spark, [("k", "ab"), ("k", "b"), ("k", None)])
    changes = retracting_flat_map(
        words, Expansion.from_python(split_letters, "string", "string")
    )
    assert collect_ordered_changes(
        changes.withColumn("value", F.col("value.value"))
    ) == [
        ("a", "k:A"),
        ("b", "k:B"),
        ("b", "k:B"),
        ("a", None),
        ("b", None),
    ]


def test_search_index_updates_on_rename(spark, tmp_path):
    names = ["Zoé  ＺＯＥ\tStrauß", "zoe", None]
    users = records(
        [("u", {"name": name}) for name in names] + [("u", None), (None, "{}")]
    )
    index = flat_map_udtf(spark, awkward_data.write({"user_records": users}, tmp_path))
    expected = [(0, "zoe", "Zoé"), (0, "strauss", "Strauß"), (1, "zoe", "zoe")]
    expected += [(1, "strauss", None), (2, "zoe", None)]
    assert_rows(index, expected, "seq", "term", "spelling")


def test_child_outcomes_match_final_state_of_full_changelog(spark, awkward_dir):
    lists = Catalog(spark, awkward_dir).topic("user_lists").changes()
    changelog = retracting_flat_map(lists, ENTRIES)
    outcomes = child_outcomes(lists, ENTRIES)
    assert collect_sorted_rows(to_table(outcomes)) == collect_sorted_rows(
        to_table(changelog)
    )
    assert collect_sorted_rows(latest(outcomes).drop("sub")) == collect_sorted_rows(
        latest(changelog).drop("sub")
    )


def test_composite_keys_with_same_concatenation_do_not_collide(spark):
    lists = make_changelog(
        spark, [("g-a", ["b"]), ("g", ["a-b"]), ("g-a", [])], "array<string>"
    )
    assert_rows(to_table(association_changes(lists, ENTRIES)), [("g", "a-b")], "key.*")
