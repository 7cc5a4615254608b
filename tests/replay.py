"""Record-at-a-time reference implementation of the application rules, used to verify Spark jobs."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterator

FIELDS = ("id", "name", "group")
MALFORMED = object()


def parse_strict_json(text: str):
    """Strict JSON without repeated fields, or ``MALFORMED``."""

    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated field")
        return dict(pairs)

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text,
            object_pairs_hook=reject_duplicate_keys,
            parse_constant=reject_constant,
        )
    except ValueError:
        return MALFORMED


def is_user(value, extra_fields: bool = False) -> bool:
    return (
        isinstance(value, dict)
        and (extra_fields or value.keys() <= set(FIELDS))
        and all(isinstance(value.get(field), str | None) for field in FIELDS)
    )


def is_id_list(value, extra_fields: bool = False) -> bool:
    return isinstance(value, list) and all(
        isinstance(entry, str | None) for entry in value
    )


def is_roster(value, extra_fields: bool = False) -> bool:
    return isinstance(value, list) and all(
        is_user(entry, extra_fields) for entry in value
    )


def to_canonical_json(value) -> str:
    text = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    for code_point in range(0x20):
        text = text.replace(f"\\u{code_point:04x}", f"\\u{code_point:04X}")
    return text


def exclusive_changes(
    user_records: list[tuple], list_records: list[tuple]
) -> list[tuple]:
    """Return (group, version, seq, member count, members JSON) rows under the exclusive rule."""
    users = {}
    lists = {}
    group_by_user = {}
    members = defaultdict(list)
    output = _Output()

    def update_membership(seq, user_id):
        affected_groups = [group for group, ids in members.items() if user_id in ids]
        for group in affected_groups:
            members[group].remove(user_id)
        if users.get(user_id) is not None and group_by_user.get(user_id) is not None:
            members[group_by_user[user_id]].append(user_id)
            affected_groups.append(group_by_user[user_id])
        for group in set(affected_groups):
            output.publish(group, seq, [users[member] for member in members[group]])

    for seq, is_list, key, value in _iter_valid_inputs(user_records, list_records):
        if not is_list:
            users[key] = value
            update_membership(seq, key)
            continue
        ids, previous_ids = [
            entry for entry in value or [] if entry is not None
        ], lists.get(key, [])
        removed_ids = (
            previous_ids if value is None else sorted(set(previous_ids) - set(ids))
        )
        lists[key] = ids
        for user_id, group in [(i, key) for i in ids] + [
            (i, None) for i in removed_ids
        ]:
            group_by_user[user_id] = group
            update_membership(seq, user_id)
    return output.rows


def composite_changes(
    user_records: list[tuple], list_records: list[tuple]
) -> list[tuple]:
    users, lists, output = {}, {}, _Output()
    for seq, is_list, key, value in _iter_valid_inputs(user_records, list_records):
        (lists if is_list else users)[key] = value
        for group, ids in lists.items():
            active_ids = sorted({i for i in ids or [] if users.get(i) is not None})
            output.publish(
                group, seq, [users[i] for i in active_ids], only_if_changed=True
            )
    return output.rows


def _iter_valid_inputs(
    user_records: list[tuple], list_records: list[tuple]
) -> Iterator[tuple]:
    tagged = [(row[0], False, *row[3:]) for row in user_records]
    tagged += [(row[0], True, *row[3:]) for row in list_records]
    for seq, is_list, key, text in sorted(tagged):
        value = None if text is None else parse_strict_json(text)
        if key is not None and (
            text is None or (is_id_list if is_list else is_user)(value)
        ):
            yield seq, is_list, key, value


class _Output:
    def __init__(self):
        self.rows = []
        self._versions = Counter()
        self._last = {}

    def publish(
        self, group: str, seq: int, users: list[dict], only_if_changed: bool = False
    ):
        members = [
            {"id": u.get("id"), "name": u.get("name"), "group": group} for u in users
        ]
        payload = to_canonical_json(members) if members else None
        if not only_if_changed or payload != self._last.get(group):
            self._versions[group] += 1
            self._last[group] = payload
            self.rows.append((group, self._versions[group], seq, len(members), payload))
