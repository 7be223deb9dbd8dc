"""Payment reports over the raw ``payments`` table of a folder.

Each function reads the table with its declared schema and returns the report as a lazy
DataFrame; nothing runs until the caller writes or collects it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylake.operators import approx, metrics
from paylake.operators import payments as ops
from paylake.session import lake_root
from paylake.sources import storage, tables


def _payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.payments(spark, tables_dir)


def valid_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.valid_transactions(_payments(spark, tables_dir))


def amount_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.with_amount_band(_payments(spark, tables_dir))


def peak_hour_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.with_peak_flag(_payments(spark, tables_dir))


def merchant_fee(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.with_merchant_fee(_payments(spark, tables_dir))


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.cleaning_audit(_payments(spark, tables_dir))


def quarantine_invalid_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.quarantine(_payments(spark, tables_dir))


def payments_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.current_versions(_payments(spark, tables_dir))


def recent_transactions(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    return ops.recent_transactions(_payments(spark, tables_dir), n)


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.late_arrival_report(_payments(spark, tables_dir))


def band_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.band_distribution(_payments(spark, tables_dir))


def district_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.district_metrics(_payments(spark, tables_dir))


def top_districts(spark: SparkSession, tables_dir: str, k: int = metrics.TOP_DISTRICTS) -> DataFrame:
    return metrics.top_districts(_payments(spark, tables_dir), k)


def district_volume_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.district_volume_series(metrics.top_districts(_payments(spark, tables_dir)))


def fees_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.fees_by_hour(_payments(spark, tables_dir))


def top_fee_hours(spark: SparkSession, tables_dir: str, k: int = metrics.TOP_FEE_HOURS) -> DataFrame:
    return metrics.top_fee_hours(_payments(spark, tables_dir), k)


def hourly_fee_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.hourly_fee_series(_payments(spark, tables_dir))


def daily_top_districts(spark: SparkSession, tables_dir: str,
                        k: int = metrics.TOP_DAILY_DISTRICTS) -> DataFrame:
    return metrics.daily_top_districts(_payments(spark, tables_dir), k)


def daily_fee_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.daily_fee_revenue(_payments(spark, tables_dir))


def peak_offpeak_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.peak_offpeak_summary(_payments(spark, tables_dir))


def rejection_rate_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.rejection_rate_by_district(_payments(spark, tables_dir))


def district_hour_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.district_hour_activity(_payments(spark, tables_dir))


def user_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.user_daily_activity(_payments(spark, tables_dir))


def top_users_by_volume(spark: SparkSession, tables_dir: str, k: int = metrics.TOP_USERS) -> DataFrame:
    return metrics.top_users_by_volume(_payments(spark, tables_dir), k)


def approx_distinct_payers_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.distinct_payers_by_district(_payments(spark, tables_dir))


def approx_amount_quantiles_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.amount_quantiles_by_type(_payments(spark, tables_dir))


def peak_payment_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.peak_payment_rate(_payments(spark, tables_dir))


def weekly_user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.weekly_user_retention(_payments(spark, tables_dir))


def dashboard_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.dashboard_subtotals(_payments(spark, tables_dir))


def payers_of_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store one summary of payers per day, then estimate the payers of every period from these alone."""
    path = f"{lake_root(spark, tables_dir)}/gold/daily_payers"
    storage.write_counted(approx.daily_payer_summaries(_payments(spark, tables_dir)), path)
    return approx.payers_of_periods(spark.read.parquet(path))
