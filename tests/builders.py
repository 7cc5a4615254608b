"""Helpers for building small changelogs and topics from inline test data."""

from __future__ import annotations

import json
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollcall.functions.payloads import TEXT, Payload
from rollcall.sources.topics import RECORD_SCHEMA, Topic
from rollcall.users import ID_LIST_FORMAT, USER_FORMAT
from tests.awkward_data import START_TIME


def make_dataframe(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def make_changelog(
    spark: SparkSession, changes: dict | list, value_type: str = "string"
) -> DataFrame:
    """Build a changelog from (key, value) pairs, given as a list or as a dict keyed by seq."""
    rows = [
        (key, value, seq, 0, at(seq))
        for seq, (key, value) in _enumerate_changes(changes)
    ]
    return make_dataframe(
        spark,
        rows,
        f"key string, value {value_type}, seq bigint, sub int, ts timestamp",
    )


def records(changes: dict | list) -> list[tuple]:
    """Build topic records from (key, value) pairs, JSON-encoding non-string, non-null values."""
    return [
        (
            seq,
            0,
            at(seq),
            key,
            value if isinstance(value, str | None) else json.dumps(value),
        )
        for seq, (key, value) in _enumerate_changes(changes)
    ]


def topic(spark: SparkSession, changes: dict | list, payload: Payload = TEXT) -> Topic:
    return Topic(make_dataframe(spark, records(changes), RECORD_SCHEMA), payload)


def make_application_tables(changes: dict | list) -> dict[str, list[tuple]]:
    """Split one change sequence into both input tables. Keys starting with ``g`` are groups."""
    rows = records(changes)
    return {
        "user_lists": [row for row in rows if row[3].startswith("g")],
        "user_records": [row for row in rows if not row[3].startswith("g")],
    }


def make_application_topics(
    spark: SparkSession, changes: dict | list
) -> tuple[Topic, Topic]:
    lists, users = (
        make_dataframe(spark, r, RECORD_SCHEMA)
        for r in make_application_tables(changes).values()
    )
    return Topic(lists, ID_LIST_FORMAT), Topic(users, USER_FORMAT)


def user(user_id: str, name: str | None = None) -> tuple[str, dict]:
    return user_id, {"id": user_id, "name": name or user_id}


def at(seq: int):
    return START_TIME + timedelta(milliseconds=seq)


def _enumerate_changes(changes: dict | list):
    return changes.items() if isinstance(changes, dict) else enumerate(changes)
