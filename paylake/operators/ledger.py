"""Ledger analyses over transfers and the payment core's bookings.

Transfers delivered more than once count once (rows equal in ``transfer_id`` are copies).
Money is ``decimal(18,2)`` and stays exact: sums are decimal sums cast back to (18,2).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions.time import utc_date
from paylake.operators.running import running_sum

MONEY = "decimal(18,2)"
BOOKED = "booked"
DEBIT, CREDIT = "debit", "credit"


def transfers_dedup(transfers: DataFrame) -> DataFrame:
    """One row per transfer, all columns.  Re-deliveries are equal in every column, so whole rows are
    compared: a hash aggregation, which needs no sort."""
    return transfers.distinct()


def postings(transfers: DataFrame) -> DataFrame:
    """Two postings per transfer: a debit of the payer and a credit of the payee.

    Columns: account_id, transfer_id, side, ts, delta (negative for debits), side_order
    (0 for the debit, 1 for the credit, so a debit sorts first within a transfer).
    """
    legs = F.array(
        F.struct(F.col("payer_id").alias("account_id"), F.lit(DEBIT).alias("side"),
                 (-F.col("amount")).cast(MONEY).alias("delta"), F.lit(0).alias("side_order")),
        F.struct(F.col("payee_id").alias("account_id"), F.lit(CREDIT).alias("side"),
                 F.col("amount").cast(MONEY).alias("delta"), F.lit(1).alias("side_order")))
    return (transfers_dedup(transfers)
            .select("transfer_id", "ts", F.inline(legs))
            .select("account_id", "transfer_id", "side", "ts", "delta", "side_order"))


def account_balances(transfers: DataFrame) -> DataFrame:
    """Every posting with the account's running net up to and including it.

    Postings of an account are ordered by ts, then transfer id, then debit before credit.
    The running net is computed per (account, day) and offset by the account's earlier days,
    so collector wallets with a large share of postings are spread over many tasks.
    """
    order = [F.col("ts"), F.col("transfer_id"), F.col("side_order")]
    return (running_sum(postings(transfers), "account_id", "ts", order, "delta", "running_net")
            .select("account_id", "transfer_id", "side", "ts", "delta",
                    F.col("running_net").cast(MONEY).alias("running_net")))


def closing_balances(wallets: DataFrame, transfers: DataFrame) -> DataFrame:
    """Per wallet: opening balance, credits, debits and the closing balance."""
    per_account = (postings(transfers).groupBy("account_id")
                   .agg(F.sum(F.when(F.col("side") == CREDIT, F.col("delta"))).alias("_credits"),
                        F.sum(F.when(F.col("side") == DEBIT, -F.col("delta"))).alias("_debits")))
    zero = F.lit(0).cast(MONEY)
    return (wallets.select("account_id", "opening_balance")
            .join(per_account, "account_id", "left")
            .select("account_id", F.col("opening_balance").cast(MONEY).alias("opening_balance"),
                    F.coalesce(F.col("_credits").cast(MONEY), zero).alias("credits"),
                    F.coalesce(F.col("_debits").cast(MONEY), zero).alias("debits"))
            .withColumn("closing_balance",
                        (F.col("opening_balance") + F.col("credits") - F.col("debits")).cast(MONEY)))


def negative_balance_wallets(wallets: DataFrame, transfers: DataFrame) -> DataFrame:
    """Wallets whose balance (opening balance plus running net) fell below zero after some
    posting: when it first did, the lowest balance and how many postings left it negative."""
    balances = (account_balances(transfers)
                .join(wallets.select("account_id", "opening_balance"), "account_id")
                .withColumn("balance", (F.col("opening_balance") + F.col("running_net")).cast(MONEY)))
    return (balances.filter(F.col("balance") < 0)
            .groupBy("account_id")
            .agg(F.min("ts").alias("first_negative_ts"),
                 F.min("balance").alias("min_balance"),
                 F.count(F.lit(1)).alias("negative_postings")))


def reconcile_payments(transfers: DataFrame, ledger: DataFrame) -> DataFrame:
    """Transfer ids whose bookings disagree with the history.

    ``missing``: no booked entry; ``unexpected``: booked but absent from the history;
    ``duplicated``: two or more booked entries; ``mismatched``: one booked entry whose
    accounts or amount differ.  Reversed entries are ignored.  Both sides are reduced to one
    row per transfer id before the full outer join.
    """
    history = transfers_dedup(transfers).select(
        "transfer_id", F.col("payer_id").alias("_payer"), F.col("payee_id").alias("_payee"),
        F.col("amount").cast(MONEY).alias("history_amount"))
    core = (ledger.filter(F.col("entry_state") == BOOKED).groupBy("transfer_id")
            .agg(F.count(F.lit(1)).alias("core_entries"),
                 F.sum("amount").cast(MONEY).alias("core_amount"),
                 F.min("debit_account").alias("_debit"),
                 F.min("credit_account").alias("_credit")))
    joined = history.join(core, "transfer_id", "full")
    entries = F.coalesce(F.col("core_entries"), F.lit(0))
    in_history = F.col("history_amount").isNotNull()
    issue = (F.when(in_history & (entries == 0), F.lit("missing"))
             .when(~in_history, F.lit("unexpected"))
             .when(entries >= 2, F.lit("duplicated"))
             .when((F.col("_debit") != F.col("_payer")) | (F.col("_credit") != F.col("_payee"))
                   | (F.col("core_amount") != F.col("history_amount")), F.lit("mismatched")))
    return (joined.withColumn("issue", issue).filter(F.col("issue").isNotNull())
            .select("transfer_id", "issue", "history_amount", "core_amount",
                    entries.cast("bigint").alias("core_entries")))


def reconcile_daily_totals(transfers: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per UTC day: transfer count and amount in the history and in the booked entries."""
    history = (transfers_dedup(transfers).groupBy(utc_date("ts").alias("day"))
               .agg(F.count(F.lit(1)).alias("history_count"), F.sum("amount").alias("_h")))
    core = (ledger.filter(F.col("entry_state") == BOOKED)
            .groupBy(utc_date("booked_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("core_count"), F.sum("amount").alias("_c")))
    zero = F.lit(0).cast(MONEY)
    return (history.join(core, "day", "full")
            .select("day",
                    F.coalesce("history_count", F.lit(0)).cast("bigint").alias("history_count"),
                    F.coalesce(F.col("_h").cast(MONEY), zero).alias("history_amount"),
                    F.coalesce("core_count", F.lit(0)).cast("bigint").alias("core_count"),
                    F.coalesce(F.col("_c").cast(MONEY), zero).alias("core_amount"))
            .withColumn("diff_amount", (F.col("core_amount") - F.col("history_amount")).cast(MONEY)))


def wallet_activity_summary(transfers: DataFrame) -> DataFrame:
    """Per wallet: transfers sent and received with amounts, distinct counterparties (itself
    excluded) and the first and last transfer time.

    The distinct count is planned as a two-level aggregation on (wallet, counterparty), so a
    collector wallet with many payers is spread across partitions.
    """
    t = transfers_dedup(transfers)
    sides = t.select(F.inline(F.array(
        F.struct(F.col("payer_id").alias("account_id"), F.col("payee_id").alias("other"),
                 F.lit(True).alias("sent"), F.col("amount").alias("amount"), F.col("ts").alias("ts")),
        F.struct(F.col("payee_id").alias("account_id"), F.col("payer_id").alias("other"),
                 F.lit(False).alias("sent"), F.col("amount").alias("amount"), F.col("ts").alias("ts")))))
    zero = F.lit(0).cast(MONEY)
    return (sides.groupBy("account_id")
            .agg(F.count_if(F.col("sent")).alias("sent_count"),
                 F.coalesce(F.sum(F.when(F.col("sent"), F.col("amount"))).cast(MONEY), zero).alias("sent_amount"),
                 F.count_if(~F.col("sent")).alias("received_count"),
                 F.coalesce(F.sum(F.when(~F.col("sent"), F.col("amount"))).cast(MONEY), zero)
                 .alias("received_amount"),
                 F.count_distinct(F.when(F.col("other") != F.col("account_id"), F.col("other")))
                 .alias("counterparties"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def orphan_references(payments: DataFrame, transfers: DataFrame, wallets: DataFrame) -> DataFrame:
    """References to users or wallets that the wallet table lacks, with referencing rows.

    Each side is first reduced to one row per referenced id (the hot user becomes one row),
    then anti-joined with the wallet keys.
    """
    users = payments.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    missing_users = (users.join(wallets.select("user_id"), "user_id", "left_anti")
                     .select(F.lit("payments.user_id").alias("source"),
                             F.col("user_id").alias("missing_id"), "rows"))
    accounts = wallets.select(F.col("account_id").alias("_ref"))

    def missing_wallets(column: str) -> DataFrame:
        refs = transfers.groupBy(F.col(column).alias("_ref")).agg(F.count(F.lit(1)).alias("rows"))
        return (refs.join(accounts, "_ref", "left_anti")
                .select(F.lit(f"transfers.{column}").alias("source"),
                        F.col("_ref").cast("string").alias("missing_id"), "rows"))

    return missing_users.unionByName(missing_wallets("payer_id")).unionByName(missing_wallets("payee_id"))


TRANSFERS_DEDUP_SQL = "SELECT DISTINCT ON (transfer_id) * FROM transfers"

_DEDUP = "(SELECT DISTINCT ON (transfer_id) * FROM transfers)"

_POSTINGS = f"""(SELECT payer_id AS account_id, transfer_id, 'debit' AS side, ts, -amount AS delta, 0 AS side_order
                FROM {_DEDUP} d
                UNION ALL
                SELECT payee_id, transfer_id, 'credit', ts, amount, 1 FROM {_DEDUP} c)"""

ACCOUNT_BALANCES_SQL = f"""
SELECT account_id, transfer_id, side, ts, CAST(delta AS DECIMAL(18, 2)) AS delta,
       CAST(sum(delta) OVER (PARTITION BY account_id ORDER BY ts, transfer_id, side_order
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18, 2)) AS running_net
FROM {_POSTINGS} p
"""

CLOSING_BALANCES_SQL = f"""
SELECT w.account_id, w.opening_balance,
       CAST(coalesce(sum(p.delta) FILTER (WHERE p.side = 'credit'), 0) AS DECIMAL(18, 2)) AS credits,
       CAST(coalesce(-sum(p.delta) FILTER (WHERE p.side = 'debit'), 0) AS DECIMAL(18, 2)) AS debits,
       CAST(w.opening_balance + coalesce(sum(p.delta), 0) AS DECIMAL(18, 2)) AS closing_balance
FROM wallets w LEFT JOIN {_POSTINGS} p ON p.account_id = w.account_id
GROUP BY w.account_id, w.opening_balance
"""

NEGATIVE_BALANCE_WALLETS_SQL = f"""
SELECT account_id, min(ts) AS first_negative_ts, min(balance) AS min_balance, count(*) AS negative_postings
FROM (SELECT b.account_id, b.ts, CAST(w.opening_balance + b.running_net AS DECIMAL(18, 2)) AS balance
      FROM ({ACCOUNT_BALANCES_SQL}) b JOIN wallets w ON w.account_id = b.account_id) x
WHERE balance < 0 GROUP BY account_id
"""

RECONCILE_PAYMENTS_SQL = f"""
WITH h AS (SELECT transfer_id, payer_id, payee_id, amount FROM {_DEDUP} d),
     c AS (SELECT transfer_id, count(*) AS n, sum(amount) AS amt, min(debit_account) AS deb,
                  min(credit_account) AS cred
           FROM core_ledger WHERE entry_state = 'booked' GROUP BY transfer_id),
     j AS (SELECT coalesce(h.transfer_id, c.transfer_id) AS transfer_id, h.amount AS history_amount,
                  CAST(c.amt AS DECIMAL(18, 2)) AS core_amount, coalesce(c.n, 0) AS core_entries,
                  CASE WHEN h.transfer_id IS NOT NULL AND c.transfer_id IS NULL THEN 'missing'
                       WHEN h.transfer_id IS NULL THEN 'unexpected'
                       WHEN c.n >= 2 THEN 'duplicated'
                       WHEN c.deb <> h.payer_id OR c.cred <> h.payee_id OR c.amt <> h.amount THEN 'mismatched'
                  END AS issue
           FROM h FULL OUTER JOIN c ON h.transfer_id = c.transfer_id)
SELECT transfer_id, issue, history_amount, core_amount, core_entries FROM j WHERE issue IS NOT NULL
"""

RECONCILE_DAILY_TOTALS_SQL = f"""
WITH h AS (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n, sum(amount) AS amt
           FROM {_DEDUP} d GROUP BY 1),
     c AS (SELECT CAST(booked_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n, sum(amount) AS amt
           FROM core_ledger WHERE entry_state = 'booked' GROUP BY 1)
SELECT coalesce(h.day, c.day) AS day, coalesce(h.n, 0) AS history_count,
       CAST(coalesce(h.amt, 0) AS DECIMAL(18, 2)) AS history_amount, coalesce(c.n, 0) AS core_count,
       CAST(coalesce(c.amt, 0) AS DECIMAL(18, 2)) AS core_amount,
       CAST(coalesce(c.amt, 0) - coalesce(h.amt, 0) AS DECIMAL(18, 2)) AS diff_amount
FROM h FULL OUTER JOIN c ON h.day = c.day
"""

WALLET_ACTIVITY_SUMMARY_SQL = f"""
WITH s AS (SELECT payer_id AS account_id, payee_id AS other, true AS sent, amount, ts FROM {_DEDUP} a
           UNION ALL SELECT payee_id, payer_id, false, amount, ts FROM {_DEDUP} b)
SELECT account_id, count(*) FILTER (WHERE sent) AS sent_count,
       CAST(coalesce(sum(amount) FILTER (WHERE sent), 0) AS DECIMAL(18, 2)) AS sent_amount,
       count(*) FILTER (WHERE NOT sent) AS received_count,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT sent), 0) AS DECIMAL(18, 2)) AS received_amount,
       count(DISTINCT other) FILTER (WHERE other <> account_id) AS counterparties,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM s GROUP BY account_id
"""

ORPHAN_REFERENCES_SQL = """
SELECT 'payments.user_id' AS source, user_id AS missing_id, count(*) AS rows
FROM payments WHERE user_id NOT IN (SELECT user_id FROM wallets) GROUP BY user_id
UNION ALL
SELECT 'transfers.payer_id', CAST(payer_id AS VARCHAR), count(*)
FROM transfers WHERE payer_id NOT IN (SELECT account_id FROM wallets) GROUP BY payer_id
UNION ALL
SELECT 'transfers.payee_id', CAST(payee_id AS VARCHAR), count(*)
FROM transfers WHERE payee_id NOT IN (SELECT account_id FROM wallets) GROUP BY payee_id
"""


def wrongly_credited_wallets(transfers: DataFrame, core_ledger: DataFrame) -> DataFrame:
    """Wallets whose bookings moved another net amount than their transfers, with the amount that puts
    each right.  Both sides are summed per wallet in one aggregation, without a join."""
    def nets(rows: DataFrame, payer: str, payee: str, moved: str, other: str) -> DataFrame:
        return rows.select(F.inline(F.array(
            F.struct(F.col(payer).alias("account_id"), (-F.col("amount")).alias(moved)),
            F.struct(F.col(payee).alias("account_id"), F.col("amount").alias(moved))))).withColumn(other, F.lit(0))

    booked = core_ledger.filter(F.col("entry_state") == BOOKED)
    both = (nets(transfers_dedup(transfers), "payer_id", "payee_id", "transferred", "booked")
            .unionByName(nets(booked, "debit_account", "credit_account", "booked", "transferred")))
    return (both.groupBy("account_id").agg(F.sum("transferred").cast(MONEY).alias("transferred_net"),
                                           F.sum("booked").cast(MONEY).alias("booked_net"))
            .withColumn("correction", (F.col("transferred_net") - F.col("booked_net")).cast(MONEY))
            .filter("correction != 0"))


WRONGLY_CREDITED_WALLETS_SQL = """
WITH moved AS (
    SELECT payer_id AS a, -amount AS t, 0 AS b FROM (SELECT DISTINCT * FROM transfers)
    UNION ALL SELECT payee_id, amount, 0 FROM (SELECT DISTINCT * FROM transfers)
    UNION ALL SELECT debit_account, 0, -amount FROM core_ledger WHERE entry_state = 'booked'
    UNION ALL SELECT credit_account, 0, amount FROM core_ledger WHERE entry_state = 'booked')
SELECT a, sum(t), sum(b), sum(t) - sum(b) FROM moved GROUP BY a HAVING sum(t) <> sum(b)
"""
