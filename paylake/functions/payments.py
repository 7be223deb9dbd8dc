"""Business rules on payment rows, as Spark Column expressions.

Everything here stays inside whole-stage code generation: plain comparisons, ``when`` and
``round``.  The rules compare text exactly as stored -- ``'COMPLETADA'`` or ``' completada'``
is not a completed payment, and ``'9:30'`` is not a zero-padded time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status of a payment that went through.
COMPLETED = "completada"
# Payment type that earns the wallet a fee, and the fee rate.
MERCHANT_PAYMENT = "persona_a_comercio"
FEE_RATE = 0.015
# Amount bands: below 20 is micro, below 100 medio, otherwise alto.
MICRO_LIMIT = 20
MEDIO_LIMIT = 100
# Peak windows as local "HH:mm" text, both ends included.
PEAK_WINDOWS = (("12:00", "14:00"), ("18:00", "22:00"))
# Rejection reasons of quarantined payments, in the order they are checked.
REASON_NULL_STATUS = "null_status"
REASON_STATUS = "status_not_completada"
REASON_NULL_AMOUNT = "null_amount"
REASON_NON_POSITIVE = "non_positive_amount"


def is_valid(status: str | Column = "status", amount: str | Column = "amount") -> Column:
    """True when the payment completed with a positive amount; null status or amount is false."""
    status, amount = F.col(status) if isinstance(status, str) else status, \
        F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce((status == F.lit(COMPLETED)) & (amount > 0), F.lit(False))


def valid_filter(status: str = "status", amount: str = "amount") -> Column:
    """The validity rule as a filter predicate.

    Without the ``coalesce`` of :func:`is_valid` the comparisons reach the Parquet reader as
    pushed filters (status = 'completada', amount > 0); a null comparison drops the row either
    way.
    """
    return (F.col(status) == F.lit(COMPLETED)) & (F.col(amount) > 0)


def invalid_reason(status: str = "status", amount: str = "amount") -> Column:
    """The first validation rule a payment breaks, or null when it is valid."""
    s, a = F.col(status), F.col(amount)
    return (F.when(s.isNull(), F.lit(REASON_NULL_STATUS))
            .when(s != F.lit(COMPLETED), F.lit(REASON_STATUS))
            .when(a.isNull(), F.lit(REASON_NULL_AMOUNT))
            .when(a <= 0, F.lit(REASON_NON_POSITIVE)))


def amount_band(amount: str = "amount") -> Column:
    """'micro' below 20, 'medio' below 100, else 'alto'; null for a null amount."""
    a = F.col(amount)
    return (F.when(a.isNull(), F.lit(None).cast("string"))
            .when(a < MICRO_LIMIT, F.lit("micro"))
            .when(a < MEDIO_LIMIT, F.lit("medio"))
            .otherwise(F.lit("alto")))


def is_peak_hour(txn_time: str = "txn_time") -> Column:
    """True when the local time text lies in a peak window (text order, ends included)."""
    t = F.col(txn_time)
    inside = None
    for lo, hi in PEAK_WINDOWS:
        test = t.between(F.lit(lo), F.lit(hi))
        inside = test if inside is None else inside | test
    return F.coalesce(inside, F.lit(False))


def merchant_fee(txn_type: str = "txn_type", amount: str = "amount") -> Column:
    """1.5% of a person-to-merchant payment, rounded half up to cents in double precision.

    Rounding happens per payment, before any sum, as the fee is charged per payment.
    Other or null types pay 0.0; a merchant payment without amount has a null fee.
    """
    return (F.when(F.col(txn_type) == F.lit(MERCHANT_PAYMENT),
                   F.round(F.col(amount) * F.lit(FEE_RATE), 2))
            .otherwise(F.lit(0.0)))


def hour_of_day(txn_time: str = "txn_time") -> Column:
    """The first two characters of the local time text, as given ('9:30' gives '9:')."""
    return F.substring(F.col(txn_time), 1, 2)


def money(column: Column) -> Column:
    """Round a double sum or mean half up to cents."""
    return F.round(column, 2)


def enrich(df):
    """Add the silver columns: amount band, peak-hour flag and merchant fee."""
    return df.withColumns({
        "amount_band": amount_band(),
        "is_peak_hour": is_peak_hour(),
        "fee": merchant_fee(),
    })
