"""Tests for the shuffle and output volume of the jobs that publish group versions."""

import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rollcall.operators.group_versions import group_versions
from rollcall.operators.grouping import regroup
from rollcall.operators.ordering import Ordering
from rollcall.operators.slices import Slices
from rollcall.operators.tables import with_previous
from rollcall.plans import streams, user_groups
from tests import awkward_data, replay
from tests.builders import make_application_tables, make_changelog, user
from tests.compare import assert_rows


@pytest.fixture(scope="module")
def tables():
    """Skewed synthetic topics: many single-user groups, plus one hot user and one hot group."""
    changes = [
        change for n in range(60) for change in (user(f"u{n}"), (f"g{n}", [f"u{n}"]))
    ]
    changes += [
        change for n in range(90) for change in (user("busy", f"{n}"), ("g", ["busy"]))
    ]
    return make_application_tables(changes)


@pytest.fixture
def data_dir(tables, tmp_path):
    return awkward_data.write(tables, tmp_path / "in")


@pytest.fixture
def sliced_keys(monkeypatch):
    """Record the keys whose rows go through the extra shuffles of a sliced window."""
    keys, original_sliced = set(), Ordering._sliced

    def spy_sliced(ordering, df):
        keys.update(key for (key,) in df.select(ordering.key[0]).collect())
        return original_sliced(ordering, df)

    monkeypatch.setattr(Ordering, "_sliced", spy_sliced)
    return keys


def test_stream_slices_only_hot_keys(spark, tables, data_dir, sliced_keys, tmp_path):
    published = streams.user_groups_changes_stream(spark, data_dir, str(tmp_path))
    assert_rows(
        published,
        replay.exclusive_changes(tables["user_records"], tables["user_lists"]),
    )
    assert sliced_keys == {"busy", "g"}
    footers = [
        pq.read_metadata(file)
        for file in tmp_path.glob("user-groups/batch=*/*.parquet")
    ]
    assert {
        meta.row_group(0).column(0).compression for meta in footers if meta.num_rows
    } == {"ZSTD"}


def test_partition_count_scales_with_row_count(spark, few_tasks):
    df = spark.range(1_000_000).select(
        F.col("id").alias("key"), F.col("id").alias("seq")
    )
    slices = Slices.sample(df, "seq").for_hot_keys(df)
    assert slices.apply(lambda part, _: part, df, ["key"]).rdd.getNumPartitions() == 4


def test_multi_page_member_list_preserves_order(spark, many_tasks):
    members = [f"{n}" for n in reversed(range(200))]
    changes = with_previous(
        make_changelog(spark, list(zip(members, members))), Slices()
    )
    versions = group_versions(regroup(changes, lambda _: F.lit("g")), Slices())
    assert [row.value for row in versions.collect()] == [
        members[:n] for n in range(1, 201)
    ]


def test_conflation_slices_only_hot_keys(spark, tables, data_dir, sliced_keys):
    published = user_groups.user_groups_conflated(
        spark, data_dir, interval=timedelta(days=1)
    )
    versions = sorted(
        replay.exclusive_changes(tables["user_records"], tables["user_lists"])
    )
    latest_by_group = {group: (group, *rest) for group, _, *rest in versions}
    assert_rows(published.drop("window_start"), list(latest_by_group.values()))
    assert sliced_keys == {"busy", "g"}


def test_exclusive_changes_slice_only_hot_keys(spark, tables, data_dir, sliced_keys):
    published = user_groups.user_groups_changes(spark, data_dir)
    assert_rows(
        published,
        replay.exclusive_changes(tables["user_records"], tables["user_lists"]),
    )
    assert sliced_keys == {"busy", "g"}


def test_materialized_steps_scan_each_topic_once(
    spark, data_dir, configure, monkeypatch, capsys
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    original_stored = Slices.stored

    def explain_and_store(slices, df):
        df.explain()
        return original_stored(slices, df)

    monkeypatch.setattr(Slices, "stored", explain_and_store)
    user_groups.user_groups_changes(spark, data_dir)
    plans = capsys.readouterr().out
    assert (plans.count("user_lists.parquet"), plans.count("user_records.parquet")) == (
        1,
        1,
    )
    assert not re.search("Python|SinglePartition|Cartesian|NestedLoop", plans)


def test_composite_changes_slice_only_hot_keys(spark, tables, data_dir, sliced_keys):
    published = user_groups.user_groups_composite_changes(spark, data_dir)
    assert_rows(
        published,
        replay.composite_changes(tables["user_records"], tables["user_lists"]),
    )
    assert sliced_keys == {"busy", "g", ("g", "busy")}
