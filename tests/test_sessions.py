"""Sessions against DuckDB and against hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paylake.operators import sessions as ops
from paylake.plans import session_reports as jobs
from tests.conftest import assert_same_rows, data_dir, duckdb_rows, spark_rows

CASES = [
    (jobs.user_sessions, ops.USER_SESSIONS_SQL),
    (jobs.open_sessions_as_of, ops.OPEN_SESSIONS_AS_OF_SQL),
    (jobs.daily_session_stats, ops.DAILY_SESSION_STATS_SQL),
    (jobs.concurrent_sessions_peak, ops.CONCURRENT_SESSIONS_PEAK_SQL),
    (jobs.daily_session_conversion, ops.DAILY_SESSION_CONVERSION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, scale, query, sql):
    folder = data_dir(scale)
    assert_same_rows(spark_rows(query(spark, folder)), duckdb_rows(sql, folder))


def _events(spark, rows):
    return (spark.createDataFrame(rows, "event_id bigint, user_id string, ts string")
            .withColumn("ts", F.to_timestamp("ts"))
            .withColumn("event_type", F.lit("login")).withColumn("device_os", F.lit(None).cast("string"))
            .withColumn("ingested_at", F.col("ts")))


def test_gap_of_exactly_ttl_stays_in_session(spark):
    # Made-up events: gaps of exactly 30 minutes and of 30 minutes and 1 second, a copy,
    # and a session that runs across many hour buckets.
    rows = [(1, "u", "2025-01-01 00:00:00"), (2, "u", "2025-01-01 00:30:00"),
            (3, "u", "2025-01-01 01:00:01"), (3, "u", "2025-01-01 01:00:01")]
    rows += [(100 + i, "v", f"2025-01-02 {h:02d}:{m:02d}:00") for i, (h, m) in
             enumerate((h, m) for h in range(0, 6) for m in (0, 25, 50))]
    got = sorted((r.user_id, r.session_start, r.event_count) for r in ops.sessions(_events(spark, rows)).collect())
    assert got == [("u", dt.datetime(2025, 1, 1, 0, 0), 2), ("u", dt.datetime(2025, 1, 1, 1, 0, 1), 1),
                   ("v", dt.datetime(2025, 1, 2, 0, 0), 18)]


def test_concurrency_counts_half_open_intervals(spark):
    # Made-up events: one session expires exactly when another starts; a long quiet session.
    rows = [(1, "a", "2025-01-01 10:00:00"), (2, "b", "2025-01-01 10:30:00"),
            (3, "c", "2025-01-01 10:31:00"), (4, "d", "2025-01-01 13:10:00")]
    got = {r.hour_start: r.peak_open for r in ops.concurrent_sessions_peak(_events(spark, rows)).collect()}
    assert got == {dt.datetime(2025, 1, 1, 10): 2, dt.datetime(2025, 1, 1, 11): 1,
                   dt.datetime(2025, 1, 1, 13): 1}


def test_length_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    lengths = sorted(r[0] for r in duckdb_rows(
        f"SELECT (epoch_us(last_event_ts) - epoch_us(session_start)) / 1e6 FROM ({ops.USER_SESSIONS_SQL}) s", folder))
    got = jobs.approx_session_length_quantiles(spark, folder).first()
    n = len(lengths)
    for q, value in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        lo, hi = max(0, int((q - 0.01) * n) - 1), min(n - 1, int((q + 0.01) * n) + 1)
        assert lengths[lo] <= value <= lengths[hi]
