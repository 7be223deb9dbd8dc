"""Time helpers that do not depend on the session time zone.

Days and hours are computed from microseconds since the epoch, so a UTC day is a UTC day
whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / MICROS_PER_DAY).cast("int"))


def floor_to(ts: str | Column, micros: int) -> Column:
    """Truncate an instant to a multiple of ``micros`` since the epoch (UTC buckets)."""
    return F.timestamp_micros(F.floor(F.unix_micros(col(ts)) / F.lit(micros)) * F.lit(micros))


def bucket_index(ts: str | Column, micros: int) -> Column:
    """The number of the ``micros``-wide bucket an instant falls in."""
    return F.floor(F.unix_micros(col(ts)) / F.lit(micros))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / F.lit(float(MICROS_PER_SECOND))


def parse_interval_micros(text: str) -> int:
    """Microseconds in a duration such as '5 minutes', '30 minutes', '1 hour' or '10 seconds'."""
    amount, unit = text.strip().split()
    unit = unit.lower().rstrip("s")
    factor = {"microsecond": 1, "millisecond": 1_000, "second": MICROS_PER_SECOND,
              "minute": 60 * MICROS_PER_SECOND, "hour": MICROS_PER_HOUR, "day": MICROS_PER_DAY}[unit]
    return int(float(amount) * factor)


def utc_instant(text: str) -> Column:
    """A literal instant from ISO text read as UTC (an explicit offset is honoured), whatever
    the session time zone."""
    import datetime as dt

    value = dt.datetime.fromisoformat(text.strip().replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (value - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))
