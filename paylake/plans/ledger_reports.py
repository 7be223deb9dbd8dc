"""Ledger jobs over the transfers, core_ledger, wallets and payments tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylake.operators import ledger, lots
from paylake.sources import tables


def transfers_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.transfers_dedup(tables.transfers(spark, tables_dir))


def account_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.account_balances(tables.transfers(spark, tables_dir))


def closing_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.closing_balances(tables.wallets(spark, tables_dir), tables.transfers(spark, tables_dir))


def negative_balance_wallets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.negative_balance_wallets(tables.wallets(spark, tables_dir),
                                           tables.transfers(spark, tables_dir))


def reconcile_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.reconcile_payments(tables.transfers(spark, tables_dir), tables.core_ledger(spark, tables_dir))


def reconcile_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.reconcile_daily_totals(tables.transfers(spark, tables_dir),
                                         tables.core_ledger(spark, tables_dir))


def wallet_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.wallet_activity_summary(tables.transfers(spark, tables_dir))


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.orphan_references(tables.payments(spark, tables_dir), tables.transfers(spark, tables_dir),
                                    tables.wallets(spark, tables_dir))


def wrongly_credited_wallets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.wrongly_credited_wallets(tables.transfers(spark, tables_dir), tables.core_ledger(spark, tables_dir))


def money_lots_spent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which payments spent which received transfers, oldest money first."""
    return lots.money_lots_spent(tables.transfers(spark, tables_dir), tables.wallets(spark, tables_dir))
