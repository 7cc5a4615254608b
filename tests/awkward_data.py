"""Generators for small random tables with many edge cases.

All names, ids and malformed payloads are synthetic. Key cardinality is low so that moves, races
and repeated deletes are common. The data includes a hot key and tied positions across tables.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START_TIME = datetime(2025, 3, 3, tzinfo=UTC)

USER_IDS = ["hot"] * 6 + [
    "",
    "a",
    "A",
    "a ",
    "a-b",
    "b",
    "c",
    "d",
    "é",
    "é",
    "Ｚ",
    "🦊",
    'q"',
]
GROUP_IDS = ["hot"] * 4 + ["", "g", "G", "g ", "g-a", "null", "Ｚ", "🦊"]
NAMES = [
    None,
    "",
    "Ann",
    "Ann  Lee Ann",
    "a\\b|c\t\n\r\x00\x1f\x7f",
    " /é 🦊",
    '"}',
    "x" * 700,
]
TOPICS = ["in"] * 3 + ["In", "mid", "out", "a/b=c %", "007", "", "unconfigured"]

MALFORMED_PAYLOADS = [
    "",
    " ",
    "null",
    "1",
    '"text"',
    "[1]",
    "[[]]",
    "[,]",
    '["a",]',
    '["a"] x',
    '["a"]]',
    '["a"],"k":1',
    '["a"',
    "['a']",
    '["a\tb"]',
    '["\\x"]',
    "[NaN]",
    '{"id":"a"}{"id":"b"}',
    '{"id":"a"}}',
    '{"id":"a","id":"a"}',
    '{"name":"a","id":null,"n\\u0061me":"b"}',
    '{"id":"a","Name":"b"}',
    '{"id":"a","extra":{"k":[1,2.5e3,true]}}',
    '{"id":"a","extra":{"k":1,"k":2}}',
    '{"id":1}',
    '{"id":1,"extra":1}',
    '{"name":{"given":"a"}}',
    '{"id":"a",}',
    "{id:null}",
    '[{"id":"a"},null]',
    '[{"id":"a"},{"id":"b","extra":null}]',
    '[{"extra":1},"a"]',
    '[{"id":"a","group":null,"id":"b"}]',
]

_TIMESTAMP = pa.timestamp("us", "UTC")
_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_RECORD_SCHEMA = dict(
    seq=_LONG, partition_no=_INT, ts=_TIMESTAMP, msg_key=_TEXT, msg_value=_TEXT
)
SCHEMAS = {
    "user_records": _RECORD_SCHEMA,
    "user_lists": _RECORD_SCHEMA,
    "group_assignments": _RECORD_SCHEMA,
    "member_records": _RECORD_SCHEMA,
    "group_rosters": _RECORD_SCHEMA,
    "user_snapshots": dict(
        user_id=_TEXT,
        taken_on=pa.date32(),
        user_data=pa.struct(dict(id=_TEXT, name=_TEXT, group_id=_TEXT)),
    ),
    "import_lines": dict(file_name=_TEXT, line_no=_LONG, topic=_TEXT, line_text=_TEXT),
    "broker_log": dict(
        topic=_TEXT,
        partition_no=_INT,
        log_offset=_LONG,
        ts=_TIMESTAMP,
        appended_at=_TIMESTAMP,
        key_bytes=pa.binary(),
        msg_value=_TEXT,
        origin_topic=_TEXT,
        origin_partition=_INT,
        origin_offset=_LONG,
        origin_sub=_INT,
    ),
    "consumer_commits": dict(
        consumer_group=_TEXT,
        topic=_TEXT,
        partition_no=_INT,
        next_offset=_LONG,
        committed_at=_TIMESTAMP,
    ),
    "events": dict(
        event_id=_LONG, ts=_TIMESTAMP, event_type=_TEXT, value=pa.float64(), props=_TEXT
    ),
    "topic_configs": dict(
        topic=_TEXT,
        app_name=_TEXT,
        topic_kind=_TEXT,
        partition_count=_INT,
        cleanup_policy=_TEXT,
        delete_retention_ms=_LONG,
        max_message_bytes=_INT,
        joins_with=_TEXT,
    ),
}

_TOPIC_CONFIGS = [
    ("in", "app", "input", 3, "compact", None, 10, "mid"),
    ("In", None, "input", 3, "Compact", 0, None, "In"),
    ("mid", "app", "internal", 12, "compact", 2**63 - 1, 5, "unconfigured"),
    ("out", "app", "output", 3, "compact", 0, 100, "idle"),
    ("007", "mute", "output", 3, "delete", None, None, None),
    ("", "", None, 3, "compact", 604_800_000, None, "007"),
    ("idle", "app", "input", 1, "delete", None, None, None),
]


def make_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "user_records": _make_topic_records(
            rng, USER_IDS + ["solo"], _make_json_factory(_make_user)
        ),
        "user_lists": _make_topic_records(
            rng, GROUP_IDS, _make_json_factory(_make_id_list)
        )
        + _make_chained_lists(rng),
        "group_assignments": _make_topic_records(
            rng, USER_IDS, lambda rng: rng.choice(GROUP_IDS)
        ),
        "member_records": _make_topic_records(
            rng, USER_IDS, _make_json_factory(_make_user)
        ),
        "group_rosters": _make_topic_records(
            rng, GROUP_IDS, _make_json_factory(_make_roster)
        ),
        "user_snapshots": _with_duplicates(rng, _make_snapshots(rng)),
        "import_lines": _make_lines(rng),
        "broker_log": _with_duplicates(rng, _make_broker_log(rng)),
        "consumer_commits": _with_duplicates(rng, _make_commits(rng)),
        "topic_configs": _TOPIC_CONFIGS,
        "events": _with_duplicates(rng, _make_events(rng)),
    }


def write(tables: dict[str, list[tuple]], data_dir: Path, part: int = 0) -> str:
    """Write one Parquet part file to each table's directory."""
    for name, rows in tables.items():
        schema = pa.schema(SCHEMAS[name])
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(table, data_dir / f"{name}.parquet" / f"part-{part}.parquet")
    return str(data_dir)


def _make_timestamp(rng: random.Random, progress: float) -> datetime:
    """Return a timestamp that advances in bursts over four weeks, occasionally skewed by days."""
    hours = int(progress * 56) * 12 + rng.choice([0] * 8 + [-60, 36])
    return START_TIME + timedelta(
        hours=hours, microseconds=rng.choice([0, 0, 1, 999_999, 1_000_000])
    )


def _make_topic_records(
    rng: random.Random, keys: list[str], make_payload
) -> list[tuple]:
    return [
        (
            seq,
            rng.randrange(3),
            _make_timestamp(rng, (seq + 100) / 600),
            rng.choice(keys + [None]),
            None if rng.random() < 0.15 else make_payload(rng),
        )
        for seq in rng.sample(range(-100, 500), 400)
    ]


def _make_chained_lists(rng: random.Random) -> list[tuple]:
    """Generate groups that form long chains by sharing one id with each neighbour."""
    positions = rng.sample(range(44), 40)
    return [
        (
            500 + n,
            n % 5,
            START_TIME,
            f"link-{n}",
            json.dumps([f"id-{pos}", f"id-{pos + 1}"]),
        )
        for n, pos in enumerate(positions)
    ]


def _make_json_factory(make_value):
    def make_payload(rng: random.Random) -> str:
        if rng.random() < 0.2:
            return rng.choice(MALFORMED_PAYLOADS)
        json_options = rng.choice(
            [{"separators": (",", ":"), "ensure_ascii": False}, {}, {"indent": 1}]
        )
        text = json.dumps(make_value(rng), **json_options)
        return rng.choice(
            [text, text, f" {text}\r\n", text.replace('"id"', '"\\u0069d"')]
        )

    return make_payload


def _make_user(rng: random.Random) -> dict:
    if rng.random() < 0.4:
        return {"group": rng.choice(["hot", None])}
    fields = [
        ("id", rng.choice(USER_IDS + [None])),
        ("name", rng.choice(NAMES)),
        ("group", rng.choice(GROUP_IDS + [None])),
    ]
    return dict(fields if rng.random() < 0.7 else rng.sample(fields, rng.randrange(4)))


def _make_id_list(rng: random.Random) -> list:
    return rng.choices(USER_IDS + [None, "ghost"], k=rng.choice([0, 1, 1, 1, 2, 4, 9]))


def _make_roster(rng: random.Random) -> list:
    return [_make_user(rng) for _ in range(rng.randrange(7))]


def _make_snapshots(rng: random.Random) -> list[tuple]:
    accounts = [
        None,
        (None, None, None),
        ("a", "Ann", "g"),
        *(("a", n, None) for n in NAMES[:6]),
    ]
    return [
        (user_id, date(2025, 3, day), rng.choice(accounts))
        for day in (2, 9, 10, 30)
        for user_id in dict.fromkeys(USER_IDS)
        if rng.random() < 0.8
    ]


def _make_lines(rng: random.Random) -> list[tuple]:
    formats = {
        "users": (USER_IDS, _make_user),
        "user-lists": (GROUP_IDS, _make_id_list),
    }
    lines = []
    for file_name in ("b.txt", "B.txt", "Ｚ.txt", "🦊.txt", ""):
        for line_no in rng.sample(range(1, 80), 50):
            topic = rng.choice([*formats] * 5 + ["Users", ""])
            keys, make_value = formats.get(topic, formats["users"])
            line = f"{rng.choice(keys)}|{_make_json_factory(make_value)(rng)}"
            lines.append(
                (
                    file_name,
                    line_no,
                    topic,
                    rng.choice([line] * 9 + ["", "|", "a", "||"]),
                )
            )
    return lines


def _make_broker_log(rng: random.Random) -> list[tuple]:
    offsets = sorted(rng.randrange(-5, 200) for _ in range(500))
    candidates = (
        (rng.choice(TOPICS), rng.choice([0, 2, 10]), offset) for offset in offsets
    )
    addresses = list(dict.fromkeys(candidates))
    origins = [
        rng.choice(
            [(None, None, None), ("in", None, 3), ("gone", 0, 1), addresses[0]]
            + [rng.choice(addresses[max(n - 5, 0) : max(n, 1)])] * 10
        )
        for n in range(len(addresses))
    ]
    for start, length in ((20, 1), (40, 2), (100, 13), (200, 37)):
        for step in range(length):
            origins[start + step] = addresses[start + (step - 1) % length]
    origins[300:370] = addresses[299:369]
    raw_keys = [
        b"",
        b"k",
        b"K",
        "é".encode(),
        b"\xff",
        b"\xed\xa0\x80",
        b"\xc0\x80",
        b"\0\0\0\0",
    ]
    key_prefixes = [b"", b"", b"\0\0\0\0\x07", b"\0\xff\xff\xff\xfe"]
    return [
        (
            *address,
            _make_timestamp(rng, n / len(addresses)),
            _make_timestamp(rng, n / len(addresses)),
            (
                None
                if rng.random() < 0.1
                else rng.choice(key_prefixes) + rng.choice(raw_keys)
            ),
            rng.choice([None, *NAMES[:6]]),
            *origin,
            rng.choice([0, 0, 0, 1, None]),
        )
        for n, (address, origin) in enumerate(zip(addresses, origins))
    ]


def _make_commits(rng: random.Random) -> list[tuple]:
    return [
        (
            rng.choice(["reader", "Reader"]),
            rng.choice(["in", "out", "idle"]),
            rng.choice([0, 1, 2]),
            rng.choice([None, rng.randrange(-10, 220), rng.randrange(-10, 220)]),
            _make_timestamp(rng, rng.randrange(6) / 6),
        )
        for _ in range(200)
    ]


def _make_events(rng: random.Random) -> list[tuple]:
    numbers = [
        0,
        "-0",
        7,
        2**63 - 1,
        2**63,
        -(2**63),
        -(2**63) - 1,
        "null",
        "1.0",
        "1e2",
        "01",
        '"1"',
    ]
    props = [f'{{"k": {number}}}' for number in numbers] + [
        None,
        "{ }",
        '{"k":1,"k":1}',
        '{"K":1}',
    ]
    amounts = [None, 0.1, -12.25, 3.0, float("nan"), float("-inf")]
    event_types = [None, "error", "Error"]
    return [
        (
            rng.randrange(40),
            rng.choice([None, START_TIME]),
            rng.choice(event_types),
            rng.choice(amounts),
            text,
        )
        for text in props * 6 + MALFORMED_PAYLOADS
    ]


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))
