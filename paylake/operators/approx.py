"""Approximate aggregates: sketches that keep a fixed-size state per group.

* distinct payers: HyperLogLog++ (``approx_count_distinct``), relative error about 1%;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``), rank error 1/accuracy;
* top payees: a frequent-items pass (Karp-Schenker-Papadimitriou, Spark's ``freqItems``)
  names the candidates, a filtered count gives their totals.

Each sketch merges across partitions, so a hot group never needs its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions import payments as rules
from paylake.functions.time import utc_date
from paylake.operators.payments import valid_transactions

DISTINCT_RSD = 0.01
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000
TOP_PAYEES = 20
HEAVY_SHARE = 0.01


def distinct_payers_by_district(payments: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct paying users per district, over valid payments."""
    return (valid_transactions(payments).groupBy("district")
            .agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("est_users")))


def quantiles_of(df: DataFrame, value: str, group: list[str], accuracy: int = QUANTILE_ACCURACY,
                 names=("p50", "p90", "p99")) -> DataFrame:
    """p50, p90 and p99 of ``value`` per group (or over all rows when ``group`` is empty)."""
    q = F.percentile_approx(F.col(value).cast("double"), list(QUANTILES), accuracy)
    grouped = df.groupBy(*group) if group else df
    out = grouped.agg(q.alias("_q"))
    return out.select(*group, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def amount_quantiles_by_type(payments: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and high percentiles of valid amounts per payment type."""
    return quantiles_of(valid_transactions(payments), "amount", ["txn_type"], accuracy)


#: Registers of a day's summary, as a power of two: 16 KB a day, for a standard error of 0.8 %.
PAYER_REGISTERS = 14


def daily_payer_summaries(payments: DataFrame) -> DataFrame:
    """One row per UTC day with valid payments: ``day`` and a summary of its distinct payers.

    Summaries are HyperLogLog sketches: those of several days merge into that of all of them.
    """
    return (payments.filter(rules.valid_filter()).groupBy(utc_date("ts").alias("day"))
            .agg(F.hll_sketch_agg("user_id", PAYER_REGISTERS).alias("payers")))


def payers_of_periods(summaries: DataFrame) -> DataFrame:
    """Estimated distinct payers of every period between two summarised days: ``first_day, last_day, est_users``.

    Payments are not read again.  The periods that start on one day share their work: each adds one
    day's summary to the period before.
    """
    days = summaries.agg(F.collect_set("day").alias("days"))  # one row
    starts = (summaries.join(F.broadcast(days))
              .select(F.explode(F.filter("days", lambda d: d <= F.col("day"))).alias("first_day"), "day", "payers"))
    longer = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return starts.select("first_day", F.col("day").alias("last_day"),
                         F.hll_sketch_estimate(F.hll_union_agg("payers").over(longer)).alias("est_users"))
