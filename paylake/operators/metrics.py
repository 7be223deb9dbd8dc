"""Aggregate reports over valid payments: districts, hours, days, users and bands.

All are hash aggregations (partial aggregate per input partition, one shuffle of the partial
rows, final aggregate); top-k outputs are planned as ``TakeOrderedAndProject`` and per-day
rankings rank the already aggregated (day, district) rows, never the raw payments.

Sums and means of amounts are rounded half up to cents after aggregating; fees are rounded
per payment before summing, as they are charged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions import payments as rules
from paylake.functions.time import MICROS_PER_SECOND, bucket_index, utc_date
from paylake.operators.payments import valid_transactions
from paylake.operators.sqlparts import BAND, FEE, PEAK, VALID, round2

TOP_DISTRICTS = 5
TOP_DAILY_DISTRICTS = 10
TOP_FEE_HOURS = 5
TOP_USERS = 10


def _district_measures():
    return [F.count(F.lit(1)).alias("txn_count"),
            rules.money(F.sum("amount")).alias("total_amount"),
            rules.money(F.avg("amount")).alias("avg_ticket"),
            F.count_if(F.col("is_merchant")).alias("merchant_txn_count")]


def district_metrics(payments: DataFrame) -> DataFrame:
    """Per origin district (exact text, null one group): valid count, volume, mean ticket and
    merchant-flagged count."""
    return valid_transactions(payments).groupBy("district").agg(*_district_measures())


def top_districts(payments: DataFrame, k: int = TOP_DISTRICTS) -> DataFrame:
    """The ``k`` districts with the most valid payments; ties by district, null last."""
    return (district_metrics(payments)
            .orderBy(F.desc("txn_count"), F.asc_nulls_last("district"))
            .limit(k))


def district_volume_series(top: DataFrame) -> DataFrame:
    """District, volume and a currency label such as ``S/12,346`` for the dashboard bars.

    The label rounds half up to whole soles before formatting with thousands separators.
    """
    return top.select("district", "total_amount",
                      F.concat(F.lit("S/"), F.format_number(F.round("total_amount", 0), 0))
                      .alias("volume_label"))


def fees_by_hour(payments: DataFrame) -> DataFrame:
    """Per two-character hour prefix: fee-paying valid payments and their fee revenue,
    highest revenue first.  A merchant payment whose fee rounds to 0.00 is left out."""
    # Only person-to-merchant payments carry a fee; filtering on the type first lets the
    # Parquet reader skip the other payments.
    return (rules.enrich(valid_transactions(payments)
                         .filter(F.col("txn_type") == rules.MERCHANT_PAYMENT))
            .filter(F.col("fee") > 0)
            .groupBy(rules.hour_of_day().alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 rules.money(F.sum("fee")).alias("fee_revenue"))
            .orderBy(F.desc("fee_revenue"), F.asc_nulls_last("hour_of_day")))


def top_fee_hours(payments: DataFrame, k: int = TOP_FEE_HOURS) -> DataFrame:
    """The ``k`` hours that earned the most fee revenue; ties by hour text."""
    return fees_by_hour(payments).limit(k)


def hourly_fee_series(payments: DataFrame) -> DataFrame:
    """Fee revenue per hour in clock (text) order; hours without fees stay absent."""
    return (fees_by_hour(payments).select("hour_of_day", "fee_revenue")
            .orderBy(F.asc_nulls_last("hour_of_day")))


def band_distribution(payments: DataFrame) -> DataFrame:
    """Valid payments per amount band."""
    return (valid_transactions(payments)
            .groupBy(rules.amount_band().alias("amount_band"))
            .agg(F.count(F.lit(1)).alias("txn_count")))


def rank_daily_districts(daily: DataFrame, k: int = TOP_DAILY_DISTRICTS) -> DataFrame:
    """Keep the top ``k`` (txn_date, district) rows per date by count, district as tie-break."""
    w = Window.partitionBy("txn_date").orderBy(F.desc("txn_count"), F.asc_nulls_last("district"))
    return (daily.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("txn_date", "district", "rank", "txn_count", "total_amount", "avg_ticket",
                    "merchant_txn_count"))


def daily_district_metrics(payments: DataFrame) -> DataFrame:
    """District measures per (txn_date, district) over valid payments with a date."""
    return (valid_transactions(payments).filter(F.col("txn_date").isNotNull())
            .groupBy("txn_date", "district").agg(*_district_measures()))


def daily_top_districts(payments: DataFrame, k: int = TOP_DAILY_DISTRICTS) -> DataFrame:
    """For every date, the ``k`` districts with the most valid payments, ranked."""
    return rank_daily_districts(daily_district_metrics(payments), k)


def daily_fee_revenue(payments: DataFrame) -> DataFrame:
    """Per txn_date (null one row): valid count and volume, fee-paying count and fee revenue."""
    return (rules.enrich(valid_transactions(payments))
            .groupBy("txn_date")
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 rules.money(F.sum("amount")).alias("total_amount"),
                 F.count_if(F.col("fee") > 0).alias("fee_txn_count"),
                 rules.money(F.sum("fee")).alias("fee_revenue")))


def peak_offpeak_summary(payments: DataFrame) -> DataFrame:
    """Valid payments in and out of peak hours: count, volume and fee revenue."""
    return (rules.enrich(valid_transactions(payments))
            .groupBy("is_peak_hour")
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 rules.money(F.sum("amount")).alias("total_amount"),
                 rules.money(F.sum("fee")).alias("fee_revenue")))


def rejection_rate_by_district(payments: DataFrame) -> DataFrame:
    """Per district over all raw rows: rejected, pending and invalid rows and the invalid share."""
    return (payments.groupBy("district")
            .agg(F.count(F.lit(1)).alias("total_rows"),
                 F.count_if(F.col("status") == "rechazada").alias("rejected_rows"),
                 F.count_if(F.col("status") == "pendiente").alias("pending_rows"),
                 F.count_if(~rules.is_valid()).alias("invalid_rows"))
            .withColumn("invalid_share", F.col("invalid_rows") / F.col("total_rows")))


def district_hour_activity(payments: DataFrame) -> DataFrame:
    """Valid count and volume per (district, hour prefix): the heat-map cells."""
    return (valid_transactions(payments)
            .groupBy("district", rules.hour_of_day().alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 rules.money(F.sum("amount")).alias("total_amount")))


def user_daily_activity(payments: DataFrame) -> DataFrame:
    """Per (user, txn_date): valid payments, amount spent and fees generated."""
    return (rules.enrich(valid_transactions(payments))
            .groupBy("user_id", "txn_date")
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 rules.money(F.sum("amount")).alias("total_amount"),
                 rules.money(F.sum("fee")).alias("fee_total")))


def top_users_by_volume(payments: DataFrame, k: int = TOP_USERS) -> DataFrame:
    """The ``k`` users who moved the most money in valid payments, ranked 1..k.

    The per-user totals are a partial aggregation, so a very active user costs one partial row
    per input partition; the ranking runs over the ``k`` rows the top-k step keeps.
    """
    top = (valid_transactions(payments).groupBy("user_id")
           .agg(F.count(F.lit(1)).alias("txn_count"),
                rules.money(F.sum("amount")).alias("total_amount"))
           .orderBy(F.desc("total_amount"), F.asc("user_id"))
           .limit(k))
    # The window sees at most k rows: the limit above has already reduced the data.
    w = Window.orderBy(F.desc("total_amount"), F.asc("user_id"))
    return top.select(F.row_number().over(w).alias("rank"), "user_id", "txn_count", "total_amount")


def peak_payment_rate(payments: DataFrame) -> DataFrame:
    """Per UTC day of event time: payments (all raw rows), the most payments in one second and
    in one minute, and when that busiest minute began -- to compare load with the payment
    core's sizing.  Counting per second and per minute are partial aggregations; the per-day
    maxima run over those counts, never over raw rows.
    """
    per_second = (payments.groupBy(bucket_index("ts", MICROS_PER_SECOND).alias("_s"))
                  .agg(F.count(F.lit(1)).alias("_n")))
    def day_of(bucket, width):
        return F.date_from_unix_date(F.floor(bucket * F.lit(width) / F.lit(86_400 * MICROS_PER_SECOND)).cast("int"))

    seconds = (per_second.groupBy(day_of(F.col("_s"), MICROS_PER_SECOND).alias("day"))
               .agg(F.sum("_n").alias("payments"), F.max("_n").alias("peak_per_second")))
    minute_width = 60 * MICROS_PER_SECOND
    per_minute = (payments.groupBy(bucket_index("ts", minute_width).alias("_m"))
                  .agg(F.count(F.lit(1)).alias("_n")))
    minutes = (per_minute.groupBy(day_of(F.col("_m"), minute_width).alias("day"))
               # Most payments first; among equally busy minutes the earliest (largest negated index).
               .agg(F.max(F.struct(F.col("_n").alias("n"), (-F.col("_m")).alias("earliness"))).alias("_best"))
               .select("day", F.col("_best.n").alias("peak_per_minute"),
                       F.timestamp_micros(-F.col("_best.earliness") * F.lit(minute_width)).alias("busiest_minute")))
    return seconds.join(minutes, "day").select("day", "payments", "peak_per_second", "peak_per_minute",
                                                "busiest_minute")


_DISTRICT_MEASURES_SQL = f"""count(*) AS txn_count,
       {round2('sum(amount)')} AS total_amount,
       {round2('avg(amount)')} AS avg_ticket,
       count(*) FILTER (WHERE is_merchant) AS merchant_txn_count"""

DISTRICT_METRICS_SQL = f"""
SELECT district, {_DISTRICT_MEASURES_SQL}
FROM payments WHERE {VALID} GROUP BY district
"""

TOP_DISTRICTS_SQL = f"""
{DISTRICT_METRICS_SQL} ORDER BY txn_count DESC, district ASC NULLS LAST LIMIT 5
"""

DISTRICT_VOLUME_SERIES_SQL = f"""
SELECT district, total_amount,
       'S/' || format('{{:,}}', CAST(round(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38, 2)), 0)
                                     AS BIGINT)) AS volume_label
FROM ({TOP_DISTRICTS_SQL}) t
"""

FEES_BY_HOUR_SQL = f"""
SELECT substr(txn_time, 1, 2) AS hour_of_day, count(*) AS txn_count, {round2('sum(fee)')} AS fee_revenue
FROM (SELECT *, {FEE} AS fee FROM payments WHERE {VALID}) s
WHERE fee > 0
GROUP BY 1
"""

TOP_FEE_HOURS_SQL = f"""
{FEES_BY_HOUR_SQL} ORDER BY fee_revenue DESC, hour_of_day ASC NULLS LAST LIMIT 5
"""

HOURLY_FEE_SERIES_SQL = f"""
SELECT hour_of_day, fee_revenue FROM ({FEES_BY_HOUR_SQL}) f ORDER BY hour_of_day
"""

BAND_DISTRIBUTION_SQL = f"""
SELECT {BAND} AS amount_band, count(*) AS txn_count FROM payments WHERE {VALID} GROUP BY 1
"""

DAILY_TOP_DISTRICTS_SQL = f"""
SELECT txn_date, district, CAST(rank AS INTEGER) AS rank, txn_count, total_amount, avg_ticket,
       merchant_txn_count
FROM (SELECT *, row_number() OVER (PARTITION BY txn_date
                                   ORDER BY txn_count DESC, district ASC NULLS LAST) AS rank
      FROM (SELECT txn_date, district, {_DISTRICT_MEASURES_SQL}
            FROM payments WHERE {VALID} AND txn_date IS NOT NULL
            GROUP BY txn_date, district) d) r
WHERE rank <= 10
"""

DAILY_FEE_REVENUE_SQL = f"""
SELECT txn_date, count(*) AS txn_count, {round2('sum(amount)')} AS total_amount,
       count(*) FILTER (WHERE fee > 0) AS fee_txn_count, {round2('sum(fee)')} AS fee_revenue
FROM (SELECT *, {FEE} AS fee FROM payments WHERE {VALID}) s
GROUP BY txn_date
"""

PEAK_OFFPEAK_SUMMARY_SQL = f"""
SELECT is_peak_hour, count(*) AS txn_count, {round2('sum(amount)')} AS total_amount,
       {round2('sum(fee)')} AS fee_revenue
FROM (SELECT *, {FEE} AS fee, {PEAK} AS is_peak_hour FROM payments WHERE {VALID}) s
GROUP BY is_peak_hour
"""

REJECTION_RATE_BY_DISTRICT_SQL = f"""
SELECT district, count(*) AS total_rows,
       count(*) FILTER (WHERE status = 'rechazada') AS rejected_rows,
       count(*) FILTER (WHERE status = 'pendiente') AS pending_rows,
       count(*) FILTER (WHERE NOT coalesce({VALID}, false)) AS invalid_rows,
       CAST(count(*) FILTER (WHERE NOT coalesce({VALID}, false)) AS DOUBLE) / count(*) AS invalid_share
FROM payments GROUP BY district
"""

DISTRICT_HOUR_ACTIVITY_SQL = f"""
SELECT district, substr(txn_time, 1, 2) AS hour_of_day, count(*) AS txn_count,
       {round2('sum(amount)')} AS total_amount
FROM payments WHERE {VALID} GROUP BY 1, 2
"""

USER_DAILY_ACTIVITY_SQL = f"""
SELECT user_id, txn_date, count(*) AS txn_count, {round2('sum(amount)')} AS total_amount,
       {round2('sum(fee)')} AS fee_total
FROM (SELECT *, {FEE} AS fee FROM payments WHERE {VALID}) s
GROUP BY user_id, txn_date
"""

TOP_USERS_BY_VOLUME_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, user_id) AS INTEGER) AS rank,
       user_id, txn_count, total_amount
FROM (SELECT user_id, count(*) AS txn_count, {round2('sum(amount)')} AS total_amount
      FROM payments WHERE {VALID} GROUP BY user_id) u
ORDER BY total_amount DESC, user_id LIMIT 10
"""

PEAK_PAYMENT_RATE_SQL = """
WITH s AS (SELECT epoch_us(ts) // 1000000 AS sec, count(*) AS n FROM payments GROUP BY 1),
     m AS (SELECT epoch_us(ts) // 60000000 AS mi, count(*) AS n FROM payments GROUP BY 1),
     sd AS (SELECT CAST(to_timestamp(sec * 1.0) AT TIME ZONE 'UTC' AS DATE) AS day, sum(n) AS payments,
                   max(n) AS peak_per_second FROM s GROUP BY 1),
     md AS (SELECT CAST(to_timestamp(mi * 60.0) AT TIME ZONE 'UTC' AS DATE) AS day, n, mi,
                   row_number() OVER (PARTITION BY CAST(to_timestamp(mi * 60.0) AT TIME ZONE 'UTC' AS DATE)
                                      ORDER BY n DESC, mi) AS r FROM m)
SELECT sd.day, sd.payments, sd.peak_per_second, md.n AS peak_per_minute, to_timestamp(md.mi * 60.0) AS busiest_minute
FROM sd JOIN md ON md.day = sd.day AND md.r = 1
"""


def weekly_user_retention(payments: DataFrame) -> DataFrame:
    """Per cohort (users by the UTC week of their first valid payment) and later week: how many of its
    users made a valid payment.  Weeks start on Monday."""
    week = F.floor((F.unix_micros("ts") / (86_400 * 1_000_000) + 3) / 7).cast("int")
    active = payments.filter(rules.is_valid()).select("user_id", week.alias("week")).distinct()
    first = active.groupBy("user_id").agg(F.min("week").alias("cohort"))
    per_week = active.join(first, "user_id").groupBy("cohort", "week").agg(F.count(F.lit(1)).alias("active_users"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_users"))
    return per_week.join(sizes, "cohort").select(
        F.date_from_unix_date(F.col("cohort") * 7 - 3).alias("cohort_week"),
        (F.col("week") - F.col("cohort")).alias("weeks_since"), "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"))


WEEKLY_USER_RETENTION_SQL = f"""
WITH active AS (SELECT DISTINCT user_id, CAST(date_trunc('week', ts) AS DATE) AS week FROM payments WHERE {VALID}),
     first AS (SELECT user_id, min(week) AS cohort FROM active GROUP BY 1),
     sizes AS (SELECT cohort, count(*) AS cohort_users FROM first GROUP BY 1)
SELECT cohort, CAST((week - cohort) / 7 AS INT), any_value(cohort_users), count(*), count(*) / any_value(cohort_users)
FROM active JOIN first USING (user_id) JOIN sizes USING (cohort) GROUP BY cohort, week
"""


def dashboard_subtotals(payments: DataFrame) -> DataFrame:
    """Valid payments by date, district and type, with every subtotal and the grand total.

    ``summed_over`` names the dimensions that a row adds up, joined by commas; they are null there.
    Payments are added up once per combination before the subtotals are built from those few rows.
    """
    dimensions = ["txn_date", "district", "txn_type"]
    groups = (rules.enrich(payments.filter(rules.valid_filter())).groupBy(*dimensions)
              .agg(F.count("*").alias("rows"), F.sum("amount").alias("amount"), F.sum("fee").alias("fee")))
    summed = F.concat_ws(",", *[F.when(F.grouping(d) == 1, F.lit(d)) for d in dimensions])
    return (groups.cube(*dimensions)
            .agg(summed.alias("summed_over"), F.sum("rows").alias("txn_count"), rules.money(F.sum("amount")).alias("total_amount"),
                 rules.money(F.sum("fee")).alias("fee_revenue"))
            .select("summed_over", *dimensions, "txn_count", "total_amount", "fee_revenue"))


DASHBOARD_SUBTOTALS_SQL = f"""
SELECT concat_ws(',', CASE WHEN grouping(txn_date) = 1 THEN 'txn_date' END, CASE WHEN grouping(district) = 1 THEN 'district' END,
                 CASE WHEN grouping(txn_type) = 1 THEN 'txn_type' END) AS summed_over,
       txn_date, district, txn_type, count(*) AS txn_count, {round2("sum(amount)")} AS total_amount, {round2(f"sum({FEE})")} AS fee_revenue
FROM payments WHERE {VALID} GROUP BY CUBE (txn_date, district, txn_type)
"""
