"""Compare user-defined folds with a record-by-record replay."""

import json
import random

import pytest
from pyspark.sql import functions as F

from rollcall.operators.folding import Fold, MergeSpec
from rollcall.plans.member_groups import fold_changes, fold_in_order
from rollcall.plans.streams import stream_fold_changes
from tests import awkward_data, replay
from tests.builders import records
from tests.compare import assert_rows

# Each case pairs a Fold factory, which takes a member name accessor, with the equivalent
# initial value, adder and subtractor in Python.
FOLDS = {
    "list": (
        lambda get_name: Fold(
            F.array().cast("array<string>"),
            lambda names, member: F.array_append(names, get_name(member)),
            lambda names, member: F.array_remove(names, get_name(member)),
        ),
        (
            [],
            lambda names, new: [*names, new],
            lambda names, old: [n for n in names if n != old],
        ),
    ),
    "free seats": (
        lambda _: Fold(
            F.lit(100), lambda acc, _: acc - 1, lambda acc, _: acc + 1, MergeSpec.SUM
        ),
        (100, lambda acc, _: acc - 1, lambda acc, _: acc + 1),
    ),
    "rolling number": (
        lambda _: Fold(
            F.lit(7), lambda acc, _: (acc * 3 + 1) % 1009, lambda acc, _: acc * 5 % 1009
        ),
        (7, lambda acc, _: (acc * 3 + 1) % 1009, lambda acc, _: acc * 5 % 1009),
    ),
}


@pytest.fixture
def short_stretches(monkeypatch):
    """Lower the block limits so that folding a hundred deltas takes several passes."""
    monkeypatch.setattr("rollcall.operators.folding._BLOCK_DELTAS", 5)
    monkeypatch.setattr("rollcall.operators.folding._STRETCH_BLOCKS", 8)


def make_group_changes(n_changes):
    rng = random.Random(0)
    return [
        (rng.choice("abcd"), rng.choice(["g", "g", "g", "h", None]))
        for _ in range(n_changes)
    ]


def replay_fold(changes, initial, add, subtract, afresh=False):
    """Yield (seq, group, size, aggregate) for every group affected by each change."""
    groups, states = {}, {}
    for seq, (key, new_group) in enumerate(changes):
        old_group, groups[key] = groups.get(key), new_group
        for group, delta, apply in ((old_group, -1, subtract), (new_group, 1, add)):
            if group:
                size, acc = states.get(group, (0, initial))
                states[group] = size + delta, apply(
                    initial if afresh and not size else acc, key
                )
        yield from (
            (seq, group, *states[group]) for group in {old_group, new_group} - {None}
        )


@pytest.mark.parametrize("name", FOLDS)
def test_fold_changes_match_replay(spark, tmp_path, short_stretches, name):
    make_fold, python_fold = FOLDS[name]
    members = records(
        [
            (key, group and {"id": key, "group": group})
            for key, group in make_group_changes(110)
        ]
    )
    data_dir = awkward_data.write({"member_records": members}, tmp_path)
    expected = [
        (seq, group, value)
        for seq, group, _, value in replay_fold(make_group_changes(110), *python_fold)
    ]
    assert_rows(
        fold_changes(spark, data_dir, make_fold(lambda user: user["id"])), expected
    )


@pytest.mark.parametrize("name", FOLDS)
def test_restarted_stream_matches_replay(spark, few_tasks, tmp_path, name):
    make_fold, python_fold = FOLDS[name]
    fold = make_fold(lambda member: member["key"])
    assignments = records(make_group_changes(60))
    for part, rows in enumerate([assignments[:55], assignments[55:]]):
        data_dir = awkward_data.write({"group_assignments": rows}, tmp_path, part)
        result = stream_fold_changes(spark, data_dir, f"{tmp_path}/out", fold)
    final_states = {
        group: state
        for _, group, *state in replay_fold(
            make_group_changes(60), *python_fold, afresh=True
        )
    }
    assert_rows(
        result,
        [(group, value) for group, (size, value) in final_states.items() if size],
    )


def test_names_and_peak_sizes_match_replay(
    spark, awkward_tables, awkward_dir, short_stretches
):
    users, groups = {}, {}
    for _, _, _, key, text in sorted(
        awkward_tables["member_records"], key=lambda row: row[0]
    ):
        if (
            key is None
            or text is not None
            and not replay.is_user(replay.parse_strict_json(text))
        ):
            continue
        old_user, users[key] = users.get(key, {}), json.loads(text or "{}")
        if (group := old_user.get("group")) is not None:
            groups[group][0].remove(old_user.get("name"))
            if not groups[group][0]:
                del groups[group]
        if (group := users[key].get("group")) is not None:
            names, peak = groups.get(group, ([], 0))
            groups[group] = [*names, users[key].get("name")], max(peak, len(names) + 1)
    expected = [
        (group, names, len(names), peak) for group, (names, peak) in groups.items()
    ]
    assert_rows(fold_in_order(spark, awkward_dir), expected)
