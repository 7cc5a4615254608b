"""Bulk load topics from text files with one pipe-delimited key and value per line."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.payloads import Payload
from rollcall.operators.grouping import collect_members
from rollcall.operators.ordering import Ordering
from rollcall.operators.slices import Slices
from rollcall.plans.user_groups import get_exclusive_members, write_groups_table
from rollcall.session import checkpoint, scratch_dir
from rollcall.sinks.batches import BatchFolder
from rollcall.sinks.topics import TopicSet, as_topic_records
from rollcall.sources.catalog import Catalog
from rollcall.sources.text import read_lines
from rollcall.sources.topics import RECORD_SCHEMA, Topic
from rollcall.users import ID_LIST_FORMAT, LISTS_TOPIC, USER_FORMAT, USERS_TOPIC

SEPARATOR = "|"

_LINE_ORDER = ("file_name", "line_no")
_LOADED_SCHEMA = f"{RECORD_SCHEMA}, file_name string, line_no bigint, load_position bigint, topic string"


def load_files(
    spark: SparkSession, input_dir: str, topic: str, output_dir: str
) -> DataFrame:
    """Load a directory of text files into ``topic``; see :func:`load_lines`."""
    return load_lines(checkpoint(read_lines(spark, input_dir, topic)), output_dir)


def load_lines(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Append lines, ordered by file name and line number, to ``topics`` under ``output_dir``.

    Lines without the separator go to ``quarantine``. Nothing is trimmed or validated as JSON, and
    no line is treated as a tombstone. Returns every line with its load status.
    """
    reason = F.when(~_has_separator(), "no_separator")
    loaded_df, rejected_df = _load(lines_df, reason, output_dir, numbered_per=["topic"])
    return loaded_df.unionByName(rejected_df, allowMissingColumns=True).select(
        *_LINE_ORDER,
        "topic",
        F.col("reason").isNull().alias("accepted"),
        "msg_key",
        "msg_value",
        "load_position",
    )


def import_keyed_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the import lines in ``data_dir`` into their topics."""
    lines_df = Catalog(spark, data_dir).import_lines()
    return load_lines(lines_df, output_dir or scratch_dir(spark, "import"))


def user_groups_from_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bulk load both input topics, write the groups table, and return its members."""
    output_dir = output_dir or scratch_dir(spark, "import")
    payloads = {LISTS_TOPIC: ID_LIST_FORMAT, USERS_TOPIC: USER_FORMAT}
    lines_df = Catalog(spark, data_dir).import_lines()
    loaded_df, _ = _load(lines_df, _skip_reason(payloads), output_dir, numbered_per=[])
    lists, users = (
        Topic(loaded_df.where(F.col("topic") == name), payload)
        for name, payload in payloads.items()
    )
    members_df = checkpoint(get_exclusive_members(lists, users))
    write_groups_table(collect_members(members_df), output_dir)
    return members_df.select(
        F.col("member").alias("user_id"), F.col("key").alias("group_id"), "value.name"
    )


def _load(
    lines_df: DataFrame, reason: Column, output_dir: str, numbered_per: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Append the lines whose skip ``reason`` is null to their topics, and quarantine the rest.

    ``seq`` continues from earlier loads. The quarantine is written last, so rerunning an
    interrupted load resumes it without duplicating records.
    """
    spark = lines_df.sparkSession
    topics = TopicSet(spark, f"{output_dir}/topics")
    quarantine = BatchFolder(spark, f"{output_dir}/quarantine")
    load_id = quarantine.next_batch_id()
    previous_loads_df = topics.read(_LOADED_SCHEMA).where(F.col("batch") < load_id)
    (first_seq,) = previous_loads_df.agg(F.zeroifnull(F.max("seq") + 1)).first()

    ordering = Ordering(
        numbered_per, _LINE_ORDER, Slices.sample(lines_df, *_LINE_ORDER)
    )
    valid_df = ordering.numbered(lines_df.where(reason.isNull()), "load_position")
    changes = valid_df.withColumns({"key": _key(), "ts": F.current_timestamp()})
    seq = F.col("load_position") + first_seq
    topics.append(
        as_topic_records(
            changes, _extract_value(), *_LINE_ORDER, "load_position", "topic", seq=seq
        ),
        load_id,
    )
    invalid_df = lines_df.withColumn("reason", reason).where(
        F.col("reason").isNotNull()
    )
    rejected_df = quarantine.append(invalid_df, load_id)
    return topics.read(_LOADED_SCHEMA).where(F.col("batch") == load_id), rejected_df


def _skip_reason(payloads: Mapping[str, Payload]) -> Column:
    reason = F.when(~F.col("topic").isin(*payloads), "other_topic")
    reason = reason.when(~_has_separator(), "no_separator")
    for name, payload in payloads.items():
        is_malformed = (F.col("topic") == name) & ~payload.fits(_extract_value())
        reason = reason.when(is_malformed, payload.misfit(_extract_value()))
    return reason


def _has_separator() -> Column:
    return F.col("line_text").contains(SEPARATOR)


def _key() -> Column:
    return F.substring_index("line_text", SEPARATOR, 1)


def _extract_value() -> Column:
    return F.substr("line_text", F.instr("line_text", SEPARATOR) + len(SEPARATOR))
