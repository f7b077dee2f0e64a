"""Streaming jobs run to completion over the stored tables read as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import new_run_dir
from ledgerline.streaming import audit as saudit
from ledgerline.streaming import objects as sobjects
from ledgerline.streaming import rollup as srollup
from ledgerline.streaming.relay import wait_all
from ledgerline.streaming.sources import table_stream


def streaming_event_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rollup maintained from ``user_events`` read as a stream."""
    run = new_run_dir(spark, "stream-rollup")
    wait_all([srollup.start_rollup(table_stream(spark, tables_dir, "user_events"),
                                   f"{run}/states", f"{run}/checkpoint")])
    return srollup.serve_rollup(spark, f"{run}/states")


def streaming_field_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field audit kept continuously from ``account_versions`` read as a stream."""
    run = new_run_dir(spark, "stream-audit")
    wait_all([saudit.start_field_audit(table_stream(spark, tables_dir, "account_versions"),
                                       f"{run}/writes", f"{run}/audit", f"{run}/checkpoint")])
    return saudit.audited_changes(spark, f"{run}/audit")


def streaming_object_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bucket view maintained from ``object_versions`` read as a stream."""
    run = new_run_dir(spark, "stream-objects")
    wait_all([sobjects.start_object_view(table_stream(spark, tables_dir, "object_versions"),
                                         f"{run}/versions", f"{run}/view", f"{run}/checkpoint")])
    return sobjects.serve_current(spark, f"{run}/view")
