"""Running totals per key that stay balanced when one key holds a large share of the rows.

A plain ``sum(...) OVER (PARTITION BY key ORDER BY ...)`` sends every row of a key to one task,
so a wallet that takes a tenth of all transfers becomes one huge sorted partition.  Here the
rows of a key are split into time buckets:

1. inside each (key, bucket) a window computes the running total -- the window partitions on
   both columns, so a hot key spreads over many tasks;
2. each (key, bucket) is summed (one small row per bucket) and a window over those bucket
   rows gives every bucket the total of all earlier buckets of its key;
3. the offsets are joined back to the rows on (key, bucket).

The bucket table grows with the number of active buckets per key, not with the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions.time import MICROS_PER_DAY, bucket_index

DEFAULT_BUCKET_MICROS = MICROS_PER_DAY
#: Rows that one task sorts.  More rows make more tasks, so the memory of a task does not grow with the tables.
ROWS_PER_TASK = 250_000


def tasks_for(*tables: DataFrame) -> int:
    """How many tasks the rows of ``tables`` need.  Counting a stored table reads only its files' footers."""
    return 1 + sum(t.count() for t in tables) // ROWS_PER_TASK


def running_sum(df: DataFrame, key: str, ts: str, order: list[Column], value: str, out: str,
                bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the rows of ``key`` up to and including this one,
    in the order ``order`` (whose first element must sort by ``ts``)."""
    with_bucket = df.withColumn("_bucket", bucket_index(ts, bucket_micros))
    inner = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = with_bucket.withColumn("_local", F.sum(value).over(inner))
    # Totals come from the windowed rows, which are already partitioned by (key, bucket), so
    # this aggregation and the join below reuse the window's shuffle instead of a new scan.
    totals = local.groupBy(key, "_bucket").agg(F.sum(value).alias("_bucket_total"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_bucket_total").over(before),
                                                      F.lit(0).cast(totals.schema["_bucket_total"].dataType)))
    return (local.join(offsets.select(key, "_bucket", "_offset"), [key, "_bucket"])
            .withColumn(out, F.col("_offset") + F.col("_local"))
            .drop("_bucket", "_local", "_offset"))


def latest_before(df: DataFrame, key: str, bucket: str, order: list[str | Column], values: list[str], tasks: int) -> DataFrame:
    """Add ``previous_<value>`` for every value: the last one that is not null in an earlier row of ``key``.

    Rows are ordered by ``bucket``, then ``order``.  As above, a window covers one bucket of a key, and
    one small row per bucket carries the values on to the next buckets.  The rows are dealt over ``tasks``
    tasks (see :func:`tasks_for`), whatever their size on disk: compressed rows may take ten times the memory.
    """
    rows = df.repartition(tasks, key, bucket).withColumn("_order", F.struct(*order))
    inner = Window.partitionBy(key, bucket).orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumns({f"_local_{v}": F.last(v, ignorenulls=True).over(inner) for v in values})
    ends = local.groupBy(key, bucket).agg(*[
        F.max_by(v, F.when(F.col(v).isNotNull(), F.col("_order"))).alias(f"_end_{v}") for v in values])
    earlier = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.repartition(tasks, key).select(key, bucket, *[
        F.last(f"_end_{v}", ignorenulls=True).over(earlier).alias(f"_carried_{v}") for v in values])
    found = local.join(carried.repartition(tasks, key, bucket), [key, bucket]).withColumns(
        {f"previous_{v}": F.coalesce(f"_local_{v}", f"_carried_{v}") for v in values})
    return found.drop("_order", *[f"_{part}_{v}" for part in ("local", "carried") for v in values])
