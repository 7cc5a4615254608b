"""Tests for reports on small synthetic datasets with manually calculated expected results."""

from datetime import date, timedelta

import pytest

from rollcall.audits.topic_health import commit_interval_savings
from rollcall.sources.catalog import TOPIC_PAYLOADS
from tests.awkward_data import START_TIME
from tests.builders import at, records, topic, user
from tests.compare import assert_rows

WIRE_FORMAT_HEADER = b"\0\0\0\0\x01"


def day(n):
    return START_TIME + timedelta(days=n)


def hour(n):
    return START_TIME + timedelta(hours=n)


def make_log_record(topic, partition, offset, key=None, *, ts=0, appended=0, origin=()):
    return topic, partition, offset, at(ts), at(appended), key, "v", *origin


def config(topic, partitions=1, joins_with=None, kind=None):
    return topic, "app", kind, partitions, "delete", None, None, joins_with


# "a" is added to g2 before its removal from g1 by arrival order, not event time. "b" is in both.
RACE_TABLES = {
    "user_records": records([user("a"), user("b"), user("idle"), ("gone", None)]),
    "user_lists": [
        (10, 0, at(10), "g1", '["a", "b", "b", null]'),
        (11, 1, at(13), "g2", '["a", "b", "gone"]'),
        (12, 0, at(12), "g1", '["b", "nobody"]'),
        (13, 0, at(14), "g1", "deliberately damaged"),
    ],
    "group_assignments": records([("a", "g2"), ("b", "g2"), ("gone", "g2")]),
}
EMPTY_TABLES = dict.fromkeys(TOPIC_PAYLOADS, ())
DRIFT_TABLES = {
    "broker_log": [
        make_log_record("t", 10, 0, b"k"),
        make_log_record("t", 10, 0, b"k"),
        make_log_record("t", 2, 0, WIRE_FORMAT_HEADER + b"k"),
        make_log_record("t", 2, 1, b"K"),
        make_log_record("t", 3, 0, None),
        make_log_record("u", 2, 0, b"k"),
        make_log_record("u", 2, 1, b"K"),
    ],
    "topic_configs": [config("t", 12, "u"), config("u", 6, "missing")],
}
BACKLOG_TABLES = {
    "broker_log": [
        make_log_record("t", 0, offset, appended=offset) for offset in (10, 20, 20, 30)
    ],
    "consumer_commits": [
        ("c", "t", 0, 99, at(15)),
        ("c", "t", 0, 5, at(30)),
        ("c", "t", 0, 20, at(30)),
        ("c", "t", 0, None, at(30)),
        ("erased", "t", 0, None, at(20)),
    ],
}
DELIVERY_TABLES = {
    "broker_log": [
        make_log_record("in", 0, 0, appended=1),
        make_log_record("out", 1, 5, appended=2, origin=("in", 0, 0, 0)),
        make_log_record("out", 0, 7, appended=2, origin=("in", 0, 0, 0)),
        make_log_record("out", 0, 6, appended=9, origin=("in", 0, 0, 0)),
        make_log_record("out", 0, 8, appended=4, origin=("in", 0, 0, None)),
        make_log_record("out", 0, 9, appended=5, origin=("in", 0, 404, 0)),
    ]
}


def test_commit_interval_savings_counts_latest_record_per_key_and_interval(spark):
    changes_by_ms = {
        0: ("a", "xx"),
        999: ("a", None),
        1000: ("a", "é"),
        1001: ("b", "y"),
    }
    topics = {"t": topic(spark, changes_by_ms | {1002: (None, "keyless")})}
    savings = commit_interval_savings(topics, [timedelta(seconds=n) for n in (1, 2, 1)])
    assert_rows(savings, [("t", 1.0, 4, 3, 9, 6), ("t", 2.0, 4, 2, 9, 5)])
