"""Jobs that run the lag reports in :mod:`rollcall.audits.consumers` on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.audits import consumers
from rollcall.sources.catalog import Catalog


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer's current lag as a count of unread records."""
    catalog = Catalog(spark, data_dir)
    return consumers.consumer_lag(catalog.broker_log(), catalog.consumer_commits())


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer's lag at every offset commit, to detect stalls and replays."""
    catalog = Catalog(spark, data_dir)
    return consumers.consumer_lag_history(
        catalog.broker_log(), catalog.consumer_commits()
    )
