from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rollcall.functions.times import DAY, SECOND, interval_start, utc_day
from rollcall.operators.tables import diff_tables, to_table
from rollcall.operators.thinning import conflate, drop_unchanged
from rollcall.sources.catalog import Catalog
from tests.builders import make_changelog, make_dataframe
from tests.compare import assert_rows, collect_ordered_changes, collect_sorted_rows


def test_to_table_uses_arrival_order_instead_of_event_time(spark):
    changes = make_changelog(
        spark, [("k", "x"), ("k", "y"), ("gone", "x"), ("gone", None)]
    )
    reversed_ts_df = changes.withColumn("ts", F.timestamp_seconds(-F.col("seq")))
    assert collect_ordered_changes(to_table(reversed_ts_df)) == [("k", "y")]


def test_drop_unchanged_removes_no_op_updates(spark):
    values = [None, "x", "x", "", None, None, "x"]
    changes = make_changelog(spark, [("k", value) for value in values])
    assert [value for _, value in collect_ordered_changes(drop_unchanged(changes))] == [
        "x",
        "",
        None,
        "x",
    ]


@pytest.mark.parametrize(
    "thin", [to_table, drop_unchanged, lambda changes: conflate(changes, DAY)]
)
def test_changelog_compaction_preserves_final_table(spark, awkward_dir, thin):
    changes = Catalog(spark, awkward_dir).topic("user_records").changes()
    assert (
        collect_sorted_rows(diff_tables(to_table(changes), to_table(thin(changes))))
        == []
    )


def test_pre_epoch_timestamps_round_down_to_interval_start(spark):
    bucket_start = datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC)
    df = make_dataframe(
        spark, [(bucket_start + timedelta(milliseconds=500),)], "ts timestamp"
    )
    buckets = df.select(interval_start(df.ts, SECOND), utc_day(df.ts))
    assert_rows(buckets, [(bucket_start, bucket_start.date())])
    with pytest.raises(ValueError):
        interval_start(df.ts, timedelta(0))
