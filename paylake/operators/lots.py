"""Trace money through wallets: which payment spent which received transfer, oldest money first.

Received and spent money of a wallet are two running totals.  Laid over each other, every stretch
between two neighbouring totals belongs to one received transfer and one payment: the first of each
that ends at or above it.  No transfer is compared with all others, and a wallet's totals are split
into ranges of money, so a busy wallet spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions.time import utc_instant
from paylake.operators.ledger import MONEY, transfers_dedup
from paylake.operators.running import latest_before, running_sum, tasks_for

#: Width of the ranges of money by which a wallet's rows are split.
RANGE = 10_000


def _totals(transfers: DataFrame, wallet: str, opening: DataFrame, name: str) -> DataFrame:
    """``account_id, total, <name>``: the running total after every transfer of a wallet, in order of time.

    ``opening`` holds what a wallet had received or spent before; it counts as a first row without a transfer.
    """
    rows = transfers.select(F.col(wallet).alias("account_id"), "transfer_id", "ts", "amount")
    first = opening.filter(F.col("amount") > 0).select(
        "account_id", F.lit(None).cast("bigint").alias("transfer_id"), utc_instant("0001-01-01").alias("ts"), "amount")
    return (running_sum(rows.unionByName(first), "account_id", "ts", [F.col("ts"), F.col("transfer_id")], "amount", "total")
            .select("account_id", "total", F.struct("ts", "transfer_id").alias(name)))


def money_lots_spent(transfers: DataFrame, wallets: DataFrame) -> DataFrame:
    """``account_id, received_id, spent_id, amount``: the part of a received transfer that a later payment took.

    A wallet's money is a queue: its opening balance, then what it receives, in order of time and
    transfer id.  Its payments take money from the front.  What they take beyond it is owed, as is a
    negative opening balance, and the next money received pays the debt first, which gives no row.
    Transfers of a wallet to itself and those of no positive amount take no part.
    """
    moved = transfers_dedup(transfers).filter((F.col("payer_id") != F.col("payee_id")) & (F.col("amount") > 0))
    balance = F.coalesce(F.col("opening_balance"), F.lit(0).cast(MONEY))
    received = _totals(moved, "payee_id", wallets.select("account_id", balance.alias("amount")), "received")
    spent = _totals(moved, "payer_id", wallets.select("account_id", (-balance).alias("amount")), "spent")
    start = (transfers.select(F.col("payee_id").alias("account_id")).distinct()
             .withColumn("total", F.lit(0).cast(received.schema["total"].dataType)))
    # From the highest total down: a stretch lies between a total and the one seen before it.
    down = -F.col("total")
    totals = (received.unionByName(spent, allowMissingColumns=True).unionByName(start, allowMissingColumns=True)
              .withColumn("range", F.floor(down / RANGE))
              # No total is null.  Said here, both readers of the totals have the same input, and it is shuffled once.
              .filter("account_id is not null and range is not null"))
    # A transfer has two rows: one of the wallet that pays and one of the wallet that is paid.
    stretches = latest_before(totals, "account_id", "range", [down], ["total", "received", "spent"],
                              tasks_for(transfers, transfers, wallets))
    later = F.col("previous_spent") > F.col("previous_received")
    return (stretches.filter(later & F.col("previous_spent.transfer_id").isNotNull() & F.col("previous_received.transfer_id").isNotNull()
                             & (F.col("previous_total") > F.col("total")))
            .select("account_id", F.col("previous_received.transfer_id").alias("received_id"),
                    F.col("previous_spent.transfer_id").alias("spent_id"),
                    (F.col("previous_total") - F.col("total")).cast(MONEY).alias("amount")))


MONEY_LOTS_SPENT_SQL = """
WITH t AS (SELECT DISTINCT transfer_id, payer_id, payee_id, amount, ts FROM transfers WHERE payer_id <> payee_id AND amount > 0),
received AS (
    SELECT payee_id AS account_id, transfer_id, ts, t.amount, greatest(coalesce(opening_balance, 0), 0)
           + sum(t.amount) OVER (PARTITION BY payee_id ORDER BY ts, transfer_id) AS upto
    FROM t LEFT JOIN wallets ON account_id = payee_id),
spent AS (
    SELECT payer_id AS account_id, transfer_id, ts, t.amount, greatest(-coalesce(opening_balance, 0), 0)
           + sum(t.amount) OVER (PARTITION BY payer_id ORDER BY ts, transfer_id) AS upto
    FROM t LEFT JOIN wallets ON account_id = payer_id)
SELECT r.account_id, r.transfer_id AS received_id, s.transfer_id AS spent_id,
       CAST(least(r.upto, s.upto) - greatest(r.upto - r.amount, s.upto - s.amount) AS DECIMAL(18, 2)) AS amount
FROM received r JOIN spent s ON r.account_id = s.account_id AND r.upto > s.upto - s.amount AND s.upto > r.upto - r.amount
WHERE (s.ts, s.transfer_id) > (r.ts, r.transfer_id)
"""
