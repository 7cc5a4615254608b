"""Validate approximate and model-based results against exact counts and held-out data."""

import math
from collections import Counter
from datetime import timedelta

import pytest
from rollcall.plans import topic_health
from rollcall.plans.common_sql import ALL_RECORDS
from tests.compare import connect_duckdb, collect_sorted_rows

WEEK = timedelta(weeks=1)


@pytest.fixture(params=["awkward_dir", "medium_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_query(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def test_approx_hot_keys_are_within_error_bounds(spark, data_dir):
    sql = f"SELECT source_table, msg_key FROM ({ALL_RECORDS}) WHERE msg_key NOTNULL"
    keys = run_query(data_dir, sql)
    exact = Counter(keys)
    totals = Counter(table for table, _ in keys)
    reported = collect_sorted_rows(topic_health.approx_hot_keys(spark, data_dir))
    assert {row[:2] for row in reported} >= {
        k for k, n in exact.items() if n >= totals[k[0]] / 100
    }
    for table, key, estimate, total in reported:
        assert total == totals[table]
        assert exact[table, key] >= total / 200
        assert abs(estimate - exact[table, key]) <= total / 1000
