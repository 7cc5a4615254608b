"""Run the race condition audits in :mod:`rollcall.audits.races` on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.audits import races
from rollcall.plans.user_groups import get_current_mapping
from rollcall.sources.catalog import Catalog


def ordering_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose mapping updates span partitions and so have no ordering guarantee."""
    return races.ordering_hazards(Catalog(spark, data_dir).topic("user_lists"))


def unsafe_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return removals that deleted a user's mapping while another group still listed the user."""
    return races.unsafe_removals(Catalog(spark, data_dir).topic("user_lists"))


def race_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose final group differs between arrival order and producer-time order."""
    return races.race_replay(Catalog(spark, data_dir).topic("user_lists"))


def lost_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return memberships present in the lists but dropped by the one-group-per-user rule."""
    catalog = Catalog(spark, data_dir)
    return races.lost_memberships(
        catalog.topic("user_lists"), catalog.topic("user_records")
    )


def entangled_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected components of groups that must share a partition to avoid races."""
    return races.find_connected_groups(Catalog(spark, data_dir).topic("user_lists"))


def reconcile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose group in ``user_lists`` does not match ``group_assignments``."""
    catalog = Catalog(spark, data_dir)
    expected_df = catalog.topic("group_assignments").table()
    differences = races.reconcile(
        expected_df, get_current_mapping(catalog.topic("user_lists"))
    )
    return differences.toDF("user_id", "status", "expected_group", "actual_group")
