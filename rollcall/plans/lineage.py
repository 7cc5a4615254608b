"""Jobs that run the reports in :mod:`rollcall.audits.lineage` on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.audits import lineage
from rollcall.sources.catalog import Catalog


def stage_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure fan-out and latency between consecutive topics.

    Use this to locate record amplification and slow stages.
    """
    return lineage.stage_fanout(Catalog(spark, data_dir).broker_log())


def record_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each record back to its originating input record."""
    return lineage.record_lineage(Catalog(spark, data_dir).broker_log())


def trace_input_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each input record downstream to find where messages are lost."""
    catalog = Catalog(spark, data_dir)
    return lineage.trace_input_records(catalog.broker_log(), catalog.topic_configs())
