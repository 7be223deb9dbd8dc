"""Ledger operators against DuckDB, plus the postings' laws."""

from __future__ import annotations

import decimal

import pytest
from pyspark.sql import functions as F

from paylake.operators import ledger as ops
from paylake.plans import ledger_reports as jobs
from tests.conftest import assert_same_rows, data_dir, duckdb_rows, spark_rows

CASES = [
    (jobs.transfers_dedup, ops.TRANSFERS_DEDUP_SQL),
    (jobs.account_balances, ops.ACCOUNT_BALANCES_SQL),
    (jobs.closing_balances, ops.CLOSING_BALANCES_SQL),
    (jobs.negative_balance_wallets, ops.NEGATIVE_BALANCE_WALLETS_SQL),
    (jobs.reconcile_payments, ops.RECONCILE_PAYMENTS_SQL),
    (jobs.reconcile_daily_totals, ops.RECONCILE_DAILY_TOTALS_SQL),
    (jobs.wallet_activity_summary, ops.WALLET_ACTIVITY_SUMMARY_SQL),
    (jobs.orphan_references, ops.ORPHAN_REFERENCES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, scale, query, sql):
    folder = data_dir(scale)
    assert_same_rows(spark_rows(query(spark, folder)), duckdb_rows(sql, folder))


def test_postings_sum_to_zero_and_running_net_spans_days(spark):
    # Made-up transfers: one wallet active over several days, a self-transfer and a copy.
    rows = [(1, 10, 20, "5.00", "2025-01-01 10:00:00"), (1, 10, 20, "5.00", "2025-01-01 10:00:00"),
            (2, 20, 10, "2.50", "2025-01-02 09:00:00"), (3, 10, 10, "1.00", "2025-01-03 09:00:00"),
            (4, 30, 10, "7.25", "2025-01-05 23:59:59")]
    df = (spark.createDataFrame(rows, "transfer_id bigint, payer_id bigint, payee_id bigint, amount string, ts string")
          .withColumn("amount", F.col("amount").cast("decimal(18,2)"))
          .withColumn("ts", F.to_timestamp("ts")).withColumn("channel", F.lit("app")))
    out = ops.account_balances(df).orderBy("account_id", "ts", "transfer_id", "side").collect()
    assert sum(r.delta for r in out) == 0
    d = decimal.Decimal
    by_key = {(r.transfer_id, r.side): r.running_net for r in out if r.account_id == 10}
    assert by_key == {(1, "debit"): d("-5.00"), (2, "credit"): d("-2.50"), (3, "debit"): d("-3.50"),
                      (3, "credit"): d("-2.50"), (4, "credit"): d("4.75")}
