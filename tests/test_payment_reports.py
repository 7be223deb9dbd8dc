"""Payment reports against DuckDB over the same tables, at two scales."""

from __future__ import annotations

import pytest

from paylake.operators import metrics
from paylake.operators import payments as ops
from paylake.plans import payment_reports as reports
from tests.conftest import assert_same_rows, data_dir, duckdb_rows, spark_rows

CASES = [
    (reports.valid_transactions, ops.VALID_TRANSACTIONS_SQL),
    (reports.amount_band, ops.AMOUNT_BAND_SQL),
    (reports.peak_hour_flag, ops.PEAK_HOUR_FLAG_SQL),
    (reports.merchant_fee, ops.MERCHANT_FEE_SQL),
    (reports.cleaning_audit, ops.CLEANING_AUDIT_SQL),
    (reports.quarantine_invalid_payments, ops.QUARANTINE_SQL),
    (reports.payments_dedup, ops.CURRENT_VERSIONS_SQL),
    (reports.recent_transactions, ops.RECENT_TRANSACTIONS_SQL),
    (reports.late_arrival_report, ops.LATE_ARRIVAL_REPORT_SQL),
    (reports.band_distribution, metrics.BAND_DISTRIBUTION_SQL),
    (reports.district_metrics, metrics.DISTRICT_METRICS_SQL),
    (reports.top_districts, metrics.TOP_DISTRICTS_SQL),
    (reports.district_volume_series, metrics.DISTRICT_VOLUME_SERIES_SQL),
    (reports.fees_by_hour, metrics.FEES_BY_HOUR_SQL),
    (reports.top_fee_hours, metrics.TOP_FEE_HOURS_SQL),
    (reports.hourly_fee_series, metrics.HOURLY_FEE_SERIES_SQL),
    (reports.daily_top_districts, metrics.DAILY_TOP_DISTRICTS_SQL),
    (reports.daily_fee_revenue, metrics.DAILY_FEE_REVENUE_SQL),
    (reports.peak_offpeak_summary, metrics.PEAK_OFFPEAK_SUMMARY_SQL),
    (reports.rejection_rate_by_district, metrics.REJECTION_RATE_BY_DISTRICT_SQL),
    (reports.district_hour_activity, metrics.DISTRICT_HOUR_ACTIVITY_SQL),
    (reports.user_daily_activity, metrics.USER_DAILY_ACTIVITY_SQL),
    (reports.top_users_by_volume, metrics.TOP_USERS_BY_VOLUME_SQL),
    (reports.peak_payment_rate, metrics.PEAK_PAYMENT_RATE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, scale, query, sql):
    folder = data_dir(scale)
    assert_same_rows(spark_rows(query(spark, folder)), duckdb_rows(sql, folder))
