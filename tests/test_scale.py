"""Query plan properties that determine whether the jobs scale on a cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rollcall.operators import flat_map, grouping, joins
from rollcall.operators.flat_map import ENTRIES
from rollcall.operators.folding import fold_changes
from rollcall.operators.group_versions import group_versions
from rollcall.operators.slices import MAX_UNSLICED_ROWS
from rollcall.operators.tables import to_table, with_previous
from rollcall.operators.thinning import drop_unchanged
from rollcall.plans import (
    archive,
    changelogs,
    joined_users,
    memberships,
    topic_health,
    user_groups,
)
from rollcall.plans.member_groups import count_and_sum_fold
from rollcall.session import checkpoint, scratch_dir
from rollcall.sources.catalog import Catalog
from rollcall.users import ID_LIST_FORMAT
from tests.builders import topic

NUM_ROWS = 30_000
NUM_TASKS = 32
KEY_PARTITIONING_PATTERN = rf"hashpartitioning\(key#\d+L?, {NUM_TASKS}\)"


@pytest.fixture
def skewed(spark, configure, many_tasks):
    """Return a changelog where one key has a third of the rows, using 32 shuffle partitions."""
    configure("spark.sql.shuffle.partitions", str(NUM_TASKS))
    seq = F.col("id")
    key = F.when(seq % 3 == 0, -1).otherwise(seq % 5000)
    changes = spark.range(NUM_ROWS).select(
        key, seq, seq, F.lit(0), F.timestamp_seconds(seq)
    )
    return changes.toDF("key", "value", "seq", "sub", "ts")


def regroup_by_key(changes):
    return grouping.regroup(
        with_previous(changes.withColumn("value", F.col("key"))), lambda v: v
    )


def wrap_values_in_arrays(changes):
    return changes.withColumn("value", F.array("value"))


ORDERED_OPERATORS = {
    "drop_unchanged": drop_unchanged,
    "retracting_flat_map": lambda changes: flat_map.retracting_flat_map(
        wrap_values_in_arrays(changes), ENTRIES
    ),
    "table_join_changes": lambda changes: joins.table_join_changes(
        changes, changes, F.greatest
    ),
    "fold_changes": lambda changes: fold_changes(
        regroup_by_key(changes), count_and_sum_fold("n", F.abs)
    ),
    "group_versions": lambda changes: group_versions(regroup_by_key(changes)),
}


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("name", ORDERED_OPERATORS)
def test_hot_key_is_distributed_across_tasks(skewed, capsys, name):
    result = ORDERED_OPERATORS[name](skewed)
    assert not re.search(KEY_PARTITIONING_PATTERN, get_query_plan(result, capsys))
    # Aggregate a hash of all columns so the optimizer cannot prune any of the computation.
    hashed_df = result.select(
        F.spark_partition_id().alias("task"), F.xxhash64("*").alias("content")
    )
    partition_sizes = [
        row[1]
        for row in hashed_df.groupBy("task")
        .agg(F.count("*"), F.max("content"))
        .collect()
    ]
    assert max(partition_sizes) < 0.1 * sum(partition_sizes)


def test_unsliced_input_is_partitioned_by_key_only(skewed, configure, capsys):
    configure(MAX_UNSLICED_ROWS, str(NUM_ROWS))
    plan = get_query_plan(group_versions(regroup_by_key(skewed)), capsys)
    assert re.search(KEY_PARTITIONING_PATTERN, plan)
    assert plan.count("Exchange") == 3


def test_long_lists_trigger_slicing_despite_low_row_count(spark, configure):
    configure(MAX_UNSLICED_ROWS, "1000")
    short_lists, long_lists = (
        topic(spark, [("g", ["user-1"] * n)] * 3, ID_LIST_FORMAT) for n in (10, 1000)
    )
    assert short_lists.slices().index is None
    assert long_lists.slices().index is not None


def test_foreign_key_join_splits_skewed_partition(skewed, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    referencing_df = skewed.withColumn(
        "key", F.struct("seq", F.col("key").alias("target"))
    )
    joined_df = joins.foreign_key_join(
        to_table(skewed), referencing_df, lambda key: key["target"], F.least
    )
    assert len(joined_df.collect()) == NUM_ROWS
    assert "skew=true" in get_query_plan(joined_df, capsys)


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (memberships.flat_map, 0),
        (changelogs.to_table, 1),
        (joined_users.table_join, 2),
        (memberships.lists_to_membership, 2),
        (joined_users.table_join_changes, 3),
    ],
)
def test_shuffle_count_with_hot_keys(
    spark, configure, awkward_dir, capsys, job, shuffles
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert get_query_plan(job(spark, awkward_dir), capsys).count("Exchange") == shuffles


@pytest.mark.parametrize(
    "rule", [user_groups.exclusive_groups, user_groups.exclusive_changes]
)
def test_application_scans_each_topic_once_without_python_udfs(
    spark, small_dir, capsys, rule
):
    catalog = Catalog(spark, small_dir)
    plan = get_query_plan(
        rule(catalog.topic("user_lists"), catalog.topic("user_records")), capsys
    )
    assert plan.count("FileScan") == 2
    assert not re.search("Python|SinglePartition|Cartesian|NestedLoop", plan)


def test_filters_and_projections_are_pushed_down(spark, configure, small_dir, capsys):
    configure("spark.sql.maxMetadataStringLength", "1000")
    assert "msg_value" not in get_query_plan(
        topic_health.late_records(spark, small_dir), capsys
    )
    assert "EqualTo(topic,one)" in get_query_plan(
        archive.read_table(spark, small_dir, ["one"]), capsys
    )


def test_checkpoint_writes_to_configured_directory(spark, configure, tmp_path):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    configure("spark.checkpoint.dir", str(tmp_path))
    assert all(
        str(tmp_path) in file for file in checkpoint(spark.range(3)).inputFiles()
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_dir(SimpleNamespace(sparkContext=context, conf={}), "step")
