"""Session jobs over the ``app_events`` table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylake.operators import sessions as ops
from paylake.sources import tables

# The instant at which open sessions are reported by default (UTC).
OPEN_AS_OF = "2025-03-15 17:00:00"


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.sessions(tables.app_events(spark, tables_dir))


def open_sessions_as_of(spark: SparkSession, tables_dir: str, as_of: str = OPEN_AS_OF) -> DataFrame:
    return ops.open_sessions_as_of(tables.app_events(spark, tables_dir), as_of)


def daily_session_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.daily_session_stats(tables.app_events(spark, tables_dir))


def concurrent_sessions_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.concurrent_sessions_peak(tables.app_events(spark, tables_dir))


def approx_session_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.session_length_quantiles(tables.app_events(spark, tables_dir))


def daily_session_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.daily_session_conversion(tables.app_events(spark, tables_dir))


def payments_outside_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments without an open login session, a sign of a stolen or replayed login."""
    return ops.payments_outside_sessions(tables.payments(spark, tables_dir), tables.app_events(spark, tables_dir))


def session_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, how far login sessions get on the way from login over QR scan to payment."""
    steps = dict(zip(["reached_1", "reached_2", "reached_3"], ["reached_login", "reached_scan", "reached_payment"]))
    return ops.session_paths(tables.app_events(spark, tables_dir)).withColumnsRenamed(steps)
