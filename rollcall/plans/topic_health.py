"""Run the reports in :mod:`rollcall.audits.topic_health` on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.audits import topic_health
from rollcall.sources.catalog import Catalog


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving records that overwrote a newer record, across all topics."""
    return topic_health.late_records(Catalog(spark, data_dir).topics())


def live_state_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each topic partition's materialized state size with its log size."""
    return topic_health.live_state_size(Catalog(spark, data_dir).topics())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys that account for approximately 1% or more of their topic's records."""
    return topic_health.approx_hot_keys(Catalog(spark, data_dir).topics())


def commit_interval_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each topic conflation would retain at several commit intervals."""
    return topic_health.commit_interval_savings(Catalog(spark, data_dir).topics())


def roster_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published groups that violate the application's invariants."""
    return topic_health.roster_consistency(
        Catalog(spark, data_dir).topic("group_rosters")
    )


def record_growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each group's record size 30 days ahead to anticipate oversized records."""
    return topic_health.record_growth_forecast(
        Catalog(spark, data_dir).topic("group_rosters")
    )


def update_amplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many records each pipeline stage emits per update to a group's list."""
    catalog = Catalog(spark, data_dir)
    return topic_health.update_amplification(
        catalog.topic("user_lists"), catalog.topic("user_records")
    )
