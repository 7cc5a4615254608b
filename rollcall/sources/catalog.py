"""Input datasets for the built-in jobs, each a Parquet file or directory under ``data_dir``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rollcall.functions.payloads import TEXT
from rollcall.sources import broker
from rollcall.sources.files import read_parquet
from rollcall.sources.text import LINE_SCHEMA
from rollcall.sources.topics import Topic
from rollcall.users import ID_LIST_FORMAT, ROSTER_FORMAT, USER_FORMAT

TOPIC_PAYLOADS = {
    "user_records": USER_FORMAT,
    "user_lists": ID_LIST_FORMAT,
    "group_assignments": TEXT,
    "member_records": USER_FORMAT,
    "group_rosters": ROSTER_FORMAT,
}
SNAPSHOT_SCHEMA = "user_id string, taken_on date, user_data struct<id: string, name: string, group_id: string>"
EVENT_SCHEMA = (
    "event_id bigint, ts timestamp, event_type string, value double, props string"
)


@dataclass(frozen=True)
class Catalog:
    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def topic(self, name: str, **options) -> Topic:
        return Topic.read(self.spark, self.path(name), TOPIC_PAYLOADS[name], **options)

    def topics(self, names: Sequence[str] = tuple(TOPIC_PAYLOADS)) -> dict[str, Topic]:
        return {name: self.topic(name) for name in names}

    def broker_log(self, **options) -> DataFrame:
        return broker.read_log(self.spark, self.path("broker_log"), **options)

    def topic_configs(self) -> DataFrame:
        return read_parquet(
            self.spark, self.path("topic_configs"), broker.CONFIG_SCHEMA
        )

    def consumer_commits(self) -> DataFrame:
        return read_parquet(
            self.spark, self.path("consumer_commits"), broker.COMMIT_SCHEMA
        )

    def user_snapshots(self) -> DataFrame:
        return read_parquet(self.spark, self.path("user_snapshots"), SNAPSHOT_SCHEMA)

    def import_lines(self) -> DataFrame:
        return read_parquet(self.spark, self.path("import_lines"), LINE_SCHEMA)

    def events(self) -> DataFrame:
        return read_parquet(self.spark, self.path("events"), EVENT_SCHEMA)
