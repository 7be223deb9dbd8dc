"""Transfer-graph jobs over the ``transfers`` table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.operators import graph, groups
from paylake.sources import tables


def payment_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.payment_cycles(tables.transfers(spark, tables_dir))


def cycle_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.cycle_participants(tables.transfers(spark, tables_dir))


def reciprocal_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.reciprocal_transfers(tables.transfers(spark, tables_dir))


def longer_payment_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.longer_payment_cycles(tables.transfers(spark, tables_dir))


def instant_payment_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rings of four or more wallets in the instant channel, whose commit numbers order equal times."""
    committed = tables.read_table(spark, tables_dir, "instant_transfers").withColumnRenamed("commit_no", "transfer_id")
    rings = graph.longer_payment_cycles(committed, ids_order_ties=True)
    return rings.select(F.array_join(F.col("transfers").cast("array<string>"), "-").alias("legs"),
                        F.array_join(F.col("accounts").cast("array<string>"), "-").alias("wallets"),
                        F.col("ring_size").alias("wallet_count"), "total_amount", "start_ts", "end_ts")


def transfer_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.transfer_components(tables.transfers(spark, tables_dir))


def fund_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.fund_trace(tables.transfers(spark, tables_dir))


def account_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.account_pagerank(tables.transfers(spark, tables_dir))


def approx_top_payees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.approx_top_payees(tables.transfers(spark, tables_dir))


def _all_transfers(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [tables.transfers(spark, tables_dir), tables.read_table(spark, tables_dir, "instant_transfers")]


def return_money_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the wallets between which money can circulate, over both transfer channels."""
    return groups.return_money_groups(*_all_transfers(spark, tables_dir))


def dense_transfer_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely every wallet trades with others, over both transfer channels."""
    return groups.dense_transfer_groups(*_all_transfers(spark, tables_dir))
