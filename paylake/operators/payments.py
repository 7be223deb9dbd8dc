"""Row-level payment operators: validation, enrichment, quarantine and current versions.

A payment row is *valid* when its status is exactly ``completada`` and its amount is positive.
Raw payments may arrive twice (identical copies) and a pending payment may arrive again later
with its final status under the same ``txn_id``; :func:`current_versions` keeps the latest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake import schemas
from paylake.functions import payments as rules
from paylake.functions.time import seconds_between, utc_date
from paylake.operators.sqlparts import BAND, FEE, PEAK, VALID

LATE_AFTER_SECONDS = 3600


def valid_transactions(payments: DataFrame) -> DataFrame:
    """Payments that completed with a positive amount; copies kept, columns unchanged."""
    return payments.filter(rules.valid_filter())


def with_amount_band(payments: DataFrame) -> DataFrame:
    """Every payment with its amount band (null for a null amount)."""
    return payments.select("txn_id", "amount", rules.amount_band().alias("amount_band"))


def with_peak_flag(payments: DataFrame) -> DataFrame:
    """Every payment with its peak-hour flag, decided on the local time text."""
    return payments.select("txn_id", "txn_time", rules.is_peak_hour().alias("is_peak_hour"))


def with_merchant_fee(payments: DataFrame) -> DataFrame:
    """Every payment with the wallet's fee (only person-to-merchant payments pay one)."""
    return payments.select("txn_id", "txn_type", "amount", rules.merchant_fee().alias("fee"))


def silver_transform(bronze: DataFrame) -> DataFrame:
    """Bronze to silver: keep valid rows and add amount band, peak-hour flag and fee.

    The same function serves batch and streaming inputs.
    """
    return rules.enrich(valid_transactions(bronze)).select(*schemas.SILVER.fieldNames())


def quarantine(payments: DataFrame) -> DataFrame:
    """Every invalid payment with the first rule it breaks; valid rows are absent."""
    return (payments.withColumn("reason", rules.invalid_reason())
            .filter(F.col("reason").isNotNull()))


def cleaning_audit(payments: DataFrame) -> DataFrame:
    """Raw, valid and dropped row counts, in one pass over the raw rows."""
    return (payments.agg(F.count(F.lit(1)).alias("bronze_rows"),
                         F.count_if(rules.is_valid()).alias("silver_rows"))
            .withColumn("dropped_rows", F.col("bronze_rows") - F.col("silver_rows")))


def current_versions(payments: DataFrame) -> DataFrame:
    """One row per ``txn_id``: the version ingested last.

    Exact copies collapse; among versions ingested at the same instant the greatest status
    text wins (null lowest), then the remaining columns decide so the choice is stable.  The
    choice is a max over a struct, so duplicates are reduced map-side before the shuffle.
    """
    order = ["ingested_at", "status"] + [c for c in schemas.PAYMENT_COLUMNS
                                         if c not in ("txn_id", "ingested_at", "status")]
    return (payments.groupBy("txn_id")
            .agg(F.max(F.struct(*order)).alias("v"))
            .select("txn_id", *[F.col(f"v.{c}").alias(c) for c in schemas.PAYMENT_COLUMNS
                                if c != "txn_id"])
            .select(*schemas.PAYMENT_COLUMNS))


def version_history(payments: DataFrame) -> DataFrame:
    """Every version of each payment, all columns, with ``version_no``, ``valid_from`` and ``valid_to``.

    Rows of one transaction that arrived at the same instant are one version: the greatest status text
    wins, then the greatest amount (null lowest), then the remaining columns.
    """
    rest = [c for c in schemas.PAYMENT_COLUMNS if c not in ("txn_id", "ingested_at", "status", "amount")]
    versions = (payments.groupBy("txn_id", "ingested_at").agg(F.max(F.struct("status", "amount", *rest)).alias("v"))
                .select("txn_id", "ingested_at", "v.*"))
    in_order = Window.partitionBy("txn_id").orderBy("ingested_at")
    return versions.select(*schemas.PAYMENT_COLUMNS, F.row_number().over(in_order).alias("version_no"),
                           F.col("ingested_at").alias("valid_from"), F.lead("ingested_at").over(in_order).alias("valid_to"))


VERSION_HISTORY_SQL = """
WITH versions AS (
    SELECT txn_id, ingested_at, status, amount FROM payments
    QUALIFY row_number() OVER (PARTITION BY txn_id, ingested_at ORDER BY status DESC NULLS LAST, amount DESC NULLS LAST) = 1)
SELECT txn_id, row_number() OVER w, status, amount, ingested_at, lead(ingested_at) OVER w
FROM versions WINDOW w AS (PARTITION BY txn_id ORDER BY ingested_at)
"""


def recent_transactions(payments: DataFrame, n: int = 50) -> DataFrame:
    """Each user's ``n`` newest transactions in their current version, any status.

    Ranked by ``ts`` then ``txn_id``, both descending.  Spark plans the rank filter as a
    partial per-user limit before the shuffle, so a user with millions of payments sends at
    most ``n`` rows per input partition.
    """
    w = Window.partitionBy("user_id").orderBy(F.desc("ts"), F.desc("txn_id"))
    return (current_versions(payments)
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= n)
            .select("user_id", "rank", "txn_id", "ts", "amount", "txn_type", "status", "district"))


def late_arrival_report(payments: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC day of event time: rows, rows over an hour late, the worst delay and rows
    ingested on a later UTC day."""
    delay = seconds_between("ts", "ingested_at")
    return (payments
            .groupBy(utc_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(delay > late_after_seconds).alias("late_rows"),
                 F.max(delay).alias("max_delay_seconds"),
                 F.count_if(utc_date("ingested_at") > utc_date("ts")).alias("after_day_rows")))


PAYMENT_COLS_SQL = ", ".join(schemas.PAYMENT_COLUMNS)

VALID_TRANSACTIONS_SQL = f"SELECT {PAYMENT_COLS_SQL} FROM payments WHERE {VALID}"

AMOUNT_BAND_SQL = f"SELECT txn_id, amount, {BAND} AS amount_band FROM payments"

PEAK_HOUR_FLAG_SQL = f"SELECT txn_id, txn_time, {PEAK} AS is_peak_hour FROM payments"

MERCHANT_FEE_SQL = f"SELECT txn_id, txn_type, amount, {FEE} AS fee FROM payments"

QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT {PAYMENT_COLS_SQL},
         CASE WHEN status IS NULL THEN 'null_status'
              WHEN status <> 'completada' THEN 'status_not_completada'
              WHEN amount IS NULL THEN 'null_amount'
              WHEN amount <= 0 THEN 'non_positive_amount' END AS reason
  FROM payments) q
WHERE reason IS NOT NULL
"""

CLEANING_AUDIT_SQL = f"""
SELECT count(*) AS bronze_rows,
       count(*) FILTER (WHERE {VALID}) AS silver_rows,
       count(*) - count(*) FILTER (WHERE {VALID}) AS dropped_rows
FROM payments
"""

SILVER_SQL = f"""
SELECT {PAYMENT_COLS_SQL}, {BAND} AS amount_band, {PEAK} AS is_peak_hour, {FEE} AS fee
FROM payments WHERE {VALID}
"""

# The version order of current_versions: latest ingestion, greatest status (null lowest), then
# the remaining columns, each descending with nulls lowest.
VERSION_ORDER_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in
                              ["ingested_at", "status"] + [c for c in schemas.PAYMENT_COLUMNS
                                                           if c not in ("txn_id", "ingested_at", "status")])

CURRENT_VERSIONS_SQL = f"""
SELECT {PAYMENT_COLS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY {VERSION_ORDER_SQL}) AS version_rank
  FROM payments) v
WHERE version_rank = 1
"""

RECENT_TRANSACTIONS_SQL = f"""
SELECT user_id, CAST(rank AS INTEGER) AS rank, txn_id, ts, amount, txn_type, status, district
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, txn_id DESC) AS rank
      FROM ({CURRENT_VERSIONS_SQL}) c) r
WHERE rank <= 50
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(ts) > 3600000000) AS late_rows,
       max((epoch_us(ingested_at) - epoch_us(ts)) / 1e6) AS max_delay_seconds,
       count(*) FILTER (WHERE CAST(ingested_at AT TIME ZONE 'UTC' AS DATE)
                              > CAST(ts AT TIME ZONE 'UTC' AS DATE)) AS after_day_rows
FROM payments GROUP BY 1
"""
