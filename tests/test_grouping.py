import random

import pytest
from pyspark.sql import functions as F

from rollcall.operators.folding import Fold, fold_changes, fold_deltas
from rollcall.operators.group_versions import group_versions
from rollcall.operators.grouping import collect_pages, regroup, rekey
from rollcall.operators.tables import with_previous
from rollcall.plans.member_groups import publish_pages
from rollcall.sinks.topics import TopicFolder
from rollcall.sources.topics import Topic
from tests.builders import make_changelog, make_dataframe
from tests.compare import assert_rows, collect_ordered_changes


def first_letter(value):
    return F.substring(value, 1, 1)


def make_deltas(spark, changes):
    return regroup(with_previous(make_changelog(spark, changes)), first_letter)


def make_order_sensitive_fold():
    """Return a fold that concatenates every addition and subtraction in the order applied."""
    return Fold(
        initial=F.lit(""),
        add=lambda acc, value: F.concat(acc, F.lit("+"), value),
        subtract=lambda acc, value: F.concat(acc, F.lit("-"), value),
    )


def make_high_churn_changes(n_changes):
    rng = random.Random(0)
    values = ["g1", "g2", "g3", "g4", "h1", None]
    return [("stays", "g0")] + [
        (rng.choice("abcde"), rng.choice(values)) for _ in range(n_changes)
    ]


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        pytest.param(
            [("a", "g1"), ("b", "g2")],
            [("g", ["g1"]), ("g", ["g1", "g2"])],
            id="members append",
        ),
        pytest.param(
            [("a", "g1"), ("b", "h2")], [("g", ["g1"]), ("h", ["h2"])], id="two groups"
        ),
        pytest.param(
            [("a", "g1"), ("a", "h1")],
            [("g", ["g1"]), ("g", None), ("h", ["h1"])],
            id="a move deletes the emptied group",
        ),
        pytest.param(
            [("a", "g1"), ("b", "g2"), ("a", "g1")],
            [("g", ["g1"]), ("g", ["g1", "g2"]), ("g", ["g2", "g1"])],
            id="an update moves to the end in one step",
        ),
    ],
)
def test_group_versions(spark, changes, expected):
    assert (
        collect_ordered_changes(group_versions(make_deltas(spark, changes))) == expected
    )


def test_long_version_history_is_complete_and_sorted(spark, many_tasks):
    changes = make_high_churn_changes(3000)
    table = {}
    expected = {"g": [], "h": []}
    for key, value in changes:
        affected_groups = {v[0] for v in (table.pop(key, None), value) if v}
        table.update({key: value} if value else {})
        for group in affected_groups:
            expected[group].append([v for v in table.values() if v[0] == group] or None)
    versions = group_versions(make_deltas(spark, changes)).select(
        "key", "version", "value"
    )
    assert [tuple(row) for row in versions.collect()] == [
        (group, version, members)
        for group, history in expected.items()
        for version, members in enumerate(history, 1)
    ]


def test_fold_applies_deltas_in_order(spark):
    changes = make_high_churn_changes(1500)
    table = {}
    aggregates = {"g": "", "h": ""}
    expected = []
    for seq, (key, value) in enumerate(changes):
        deltas = [(sign, v) for sign, v in (("-", table.get(key)), ("+", value)) if v]
        table[key] = value
        for sign, v in deltas:
            aggregates[v[0]] += sign + v
        expected += [
            (seq, group, aggregates[group]) for group in {v[0] for _, v in deltas}
        ]
    assert_rows(
        fold_changes(make_deltas(spark, changes), make_order_sensitive_fold()),
        expected,
        "seq",
        "key",
        "value",
    )


def test_fold_resumes_from_stored_aggregates(spark):
    stored = make_dataframe(
        spark, [("g", "old"), ("idle", "kept")], "key string, value string"
    )
    folded = fold_deltas(
        stored,
        make_deltas(spark, [("a", "g1"), ("a", "h1")]),
        make_order_sensitive_fold(),
    )
    assert_rows(folded, [("g", "old+g1-g1"), ("h", "+h1"), ("idle", "kept")])


def test_pages_are_full_and_in_member_order(spark):
    keys = sorted(f"{n}é" for n in range(1001))
    members = rekey(
        make_changelog(spark, [(key, "g") for key in reversed(keys)]), first_letter
    )
    expected = [(n // 50, keys[n : n + 50]) for n in range(0, len(keys), 50)]
    assert_rows(collect_pages(members, 50), expected, "page_no", "members")


def test_stale_pages_are_deleted_when_group_shrinks(spark, tmp_path):
    pages = TopicFolder(spark, str(tmp_path))
    for keys in ("abc", "bc"):
        rows = [("g", key, (key,)) for key in keys]
        members = make_dataframe(
            spark, rows, "key string, member string, value struct<id: string>"
        )
        publish_pages(members, pages, page_size=2)
    expected = [('{"group_id":"g","page_no":0}', '[{"id":"b"},{"id":"c"}]')]
    assert_rows(Topic(pages.read()).table(), expected, "key", "value")
