"""Login sessions from app activity.

A session is a run of one user's events in which no gap exceeds the session lifetime
(30 minutes by default; a gap of exactly the lifetime stays in the session).  Any event type
renews a session.  Events repeated under the same ``event_id`` count once.

Sessionizing with a window over all of a user's events puts a very active user in one task.
:func:`assign_sessions` splits each user's events into time buckets instead:

1. a window over (user, bucket) finds, for each event, the gap to the previous event of the
   bucket and the latest in-bucket session start so far;
2. one row per (user, bucket) keeps its first and last event and its last in-bucket start; a
   window over those small rows decides whether each bucket's first event starts a session
   (gap to the previous bucket's last event) and which session is still running when the
   bucket begins;
3. the bucket rows are joined back, and every event gets its ``session_start``.

Sessions are then one aggregation by (user, session_start), with map-side partial counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions.time import (MICROS_PER_HOUR, MICROS_PER_SECOND, bucket_index,
                                    parse_interval_micros, utc_date, utc_instant)
from paylake.operators.running import latest_before, tasks_for
from paylake.session import checkpoint_dir

SESSION_TTL = "30 minutes"
BUCKET_MICROS = MICROS_PER_HOUR


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event id (re-delivered copies dropped)."""
    return events.dropDuplicates(["event_id"])


def assign_sessions(events: DataFrame, ttl: str = SESSION_TTL, key: str = "user_id", ts: str = "ts",
                    bucket_micros: int = BUCKET_MICROS) -> DataFrame:
    """Add ``session_start`` to every event: the first event time of the session it is in."""
    gap = parse_interval_micros(ttl)
    t = F.unix_micros(F.col(ts))
    ev = events.withColumn("_bucket", bucket_index(ts, bucket_micros)).withColumn("_t", t)
    in_bucket = Window.partitionBy(key, "_bucket").orderBy("_t")
    ev = ev.withColumn("_prev", F.lag("_t").over(in_bucket))
    local_start = F.when(F.col("_prev").isNotNull() & (F.col("_t") - F.col("_prev") > gap), F.col("_t"))
    ev = ev.withColumn("_local_start", F.max(local_start).over(
        in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    buckets = (ev.groupBy(key, "_bucket")
               .agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"),
                    F.max("_local_start").alias("_bucket_local_start")))
    by_bucket = Window.partitionBy(key).orderBy("_bucket")
    prev_last = F.lag("_last").over(by_bucket)
    buckets = buckets.withColumn(
        "_first_starts", prev_last.isNull() | (F.col("_first") - prev_last > gap))
    buckets = buckets.withColumn(
        "_last_start_here",
        F.coalesce(F.col("_bucket_local_start"), F.when(F.col("_first_starts"), F.col("_first"))))
    buckets = buckets.withColumn(
        "_carried", F.last("_last_start_here", ignorenulls=True).over(
            by_bucket.rowsBetween(Window.unboundedPreceding, -1)))

    joined = ev.join(buckets.select(key, "_bucket", "_first", "_first_starts", "_carried"), [key, "_bucket"])
    start = F.coalesce(F.col("_local_start"),
                       F.when(F.col("_first_starts"), F.col("_first")),
                       F.col("_carried"))
    return (joined.withColumn("session_start", F.timestamp_micros(start))
            .drop("_bucket", "_t", "_prev", "_local_start", "_first", "_first_starts", "_carried"))


def sessions(events: DataFrame, ttl: str = SESSION_TTL) -> DataFrame:
    """One row per session: user_id, session_start, last_event_ts, expires_at, event_count."""
    gap_seconds = parse_interval_micros(ttl) // MICROS_PER_SECOND
    return (assign_sessions(distinct_events(events), ttl)
            .groupBy("user_id", "session_start")
            .agg(F.max("ts").alias("last_event_ts"), F.count(F.lit(1)).alias("event_count"))
            .withColumn("expires_at", F.col("last_event_ts") + F.make_dt_interval(secs=F.lit(gap_seconds)))
            .select("user_id", "session_start", "last_event_ts", "expires_at", "event_count"))


def daily_session_conversion(events: DataFrame, ttl: str = SESSION_TTL,
                             converting_event: str = "payment") -> DataFrame:
    """Per UTC day of session start: sessions, sessions with at least one payment event and
    the share that converted -- how often a login leads to paying."""
    tagged = (assign_sessions(distinct_events(events), ttl)
              .groupBy("user_id", "session_start")
              .agg(F.max(F.col("event_type") == converting_event).alias("_paid")))
    return (tagged.groupBy(utc_date("session_start").alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("_paid")).alias("paying_sessions"))
            .withColumn("conversion", F.col("paying_sessions") / F.col("sessions")))


def open_sessions_as_of(events: DataFrame, as_of: str, ttl: str = SESSION_TTL) -> DataFrame:
    """Sessions still open at ``as_of`` (an ISO instant in UTC), seeing only events up to it."""
    cut = utc_instant(as_of)
    return (sessions(events.filter(F.col("ts") <= cut), ttl)
            .filter(F.col("expires_at") > cut))


def daily_session_stats(events: DataFrame, ttl: str = SESSION_TTL) -> DataFrame:
    """Per UTC day of session start: sessions, distinct users, mean events and mean minutes."""
    s = sessions(events, ttl)
    minutes = (F.unix_micros("last_event_ts") - F.unix_micros("session_start")) / F.lit(60.0 * MICROS_PER_SECOND)
    return (s.groupBy(utc_date("session_start").alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_distinct("user_id").alias("users"),
                 F.avg("event_count").alias("avg_events"),
                 F.avg(minutes).alias("avg_minutes")))


def concurrent_sessions_peak(events: DataFrame, ttl: str = SESSION_TTL) -> DataFrame:
    """Per UTC hour overlapping any session, the most sessions open at one instant.

    Sessions are open on [session_start, expires_at).  Each session is a +1 at its start and
    a -1 at its expiry; changes at the same instant are netted first, so an expiry and a start
    at one instant never count as overlapping.  The open count is a prefix sum over time,
    computed in two levels so that no task sees more than one hour of change points:

    * per hour, the net change; a window over the (few) hour rows gives the count open when
      each hour begins;
    * inside each hour, a running sum of its changes added to that opening count.

    An hour's peak is the larger of its opening count and the counts reached inside it.
    Hours without any change inside take the opening count, expanded from the hour rows.
    """
    checkpoint_dir(events.sparkSession)
    s = sessions(events, ttl)
    # The net changes feed three branches below; materialise them once.
    changes = (s.select(F.inline(F.array(
        F.struct(F.col("session_start").alias("at"), F.lit(1).alias("delta")),
        F.struct(F.col("expires_at").alias("at"), F.lit(-1).alias("delta")))))
        .groupBy("at").agg(F.sum("delta").alias("delta"))
        .withColumn("_hour", bucket_index("at", MICROS_PER_HOUR))
        .checkpoint())
    hours = changes.groupBy("_hour").agg(F.sum("delta").alias("_net"))
    # One row per hour with a change: bounded by the time span, not by the data volume.
    timeline = Window.orderBy("_hour")
    hours = (hours.withColumn("_opening", F.coalesce(F.sum("_net").over(
        timeline.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_next_hour", F.lead("_hour").over(timeline)))
    within = Window.partitionBy("_hour").orderBy("at").rowsBetween(Window.unboundedPreceding,
                                                                   Window.currentRow)
    inside = (changes.withColumn("_run", F.sum("delta").over(within))
              .groupBy("_hour").agg(F.max("_run").alias("_inside_peak"), F.min("at").alias("_first_at")))
    # The opening count holds from the hour's first instant until its first change, unless a
    # change happens exactly at that instant.
    opening_holds = F.unix_micros("_first_at") > F.col("_hour") * F.lit(MICROS_PER_HOUR)
    changed = (hours.join(inside, "_hour")
               .select("_hour", F.greatest(F.when(opening_holds, F.col("_opening")),
                                           F.col("_opening") + F.col("_inside_peak")).alias("peak_open")))
    # Hours strictly between two change hours keep the level reached at the end of the first.
    quiet = (hours.filter(F.col("_next_hour") > F.col("_hour") + 1)
             .withColumn("_level", F.col("_opening") + F.col("_net"))
             .filter(F.col("_level") > 0)
             .select(F.explode(F.sequence(F.col("_hour") + 1, F.col("_next_hour") - 1)).alias("_hour"),
                     F.col("_level").alias("peak_open")))
    return (changed.unionByName(quiet).filter(F.col("peak_open") > 0)
            .select(F.timestamp_micros(F.col("_hour") * F.lit(MICROS_PER_HOUR)).alias("hour_start"),
                    F.col("peak_open").cast("bigint").alias("peak_open")))


def session_length_quantiles(events: DataFrame, ttl: str = SESSION_TTL, accuracy: int = 10_000) -> DataFrame:
    """p50, p90 and p99 of session length in seconds (last event minus start)."""
    from paylake.operators.approx import quantiles_of

    s = sessions(events, ttl).withColumn(
        "length", (F.unix_micros("last_event_ts") - F.unix_micros("session_start")) / F.lit(float(MICROS_PER_SECOND)))
    return quantiles_of(s, "length", [], accuracy)


_DISTINCT_EVENTS = "(SELECT DISTINCT ON (event_id) * FROM app_events)"

USER_SESSIONS_SQL = f"""
WITH e AS (SELECT user_id, ts, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS prev FROM {_DISTINCT_EVENTS} d),
     s AS (SELECT user_id, ts, sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                                   OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM e)
SELECT user_id, min(ts) AS session_start, max(ts) AS last_event_ts, max(ts) + INTERVAL 30 MINUTE AS expires_at,
       count(*) AS event_count
FROM s GROUP BY user_id, sid
"""

OPEN_SESSIONS_AS_OF_SQL = USER_SESSIONS_SQL.replace(
    f"FROM {_DISTINCT_EVENTS} d", f"FROM {_DISTINCT_EVENTS} d WHERE ts <= TIMESTAMPTZ '2025-03-15 17:00:00+00'"
).rstrip() + "\nHAVING max(ts) + INTERVAL 30 MINUTE > TIMESTAMPTZ '2025-03-15 17:00:00+00'\n"

DAILY_SESSION_STATS_SQL = f"""
SELECT CAST(session_start AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS sessions,
       count(DISTINCT user_id) AS users, avg(event_count) AS avg_events,
       avg((epoch_us(last_event_ts) - epoch_us(session_start)) / 60e6) AS avg_minutes
FROM ({USER_SESSIONS_SQL}) s GROUP BY 1
"""

CONCURRENT_SESSIONS_PEAK_SQL = f"""
WITH s AS ({USER_SESSIONS_SQL}),
     pts AS (SELECT session_start AS moment, 1 AS d FROM s UNION ALL SELECT expires_at, -1 FROM s),
     lvl AS (SELECT moment, sum(sum(d)) OVER (ORDER BY moment) AS open FROM pts GROUP BY moment),
     hours AS (SELECT DISTINCT h FROM s, LATERAL (SELECT unnest(generate_series(
                   date_trunc('hour', session_start AT TIME ZONE 'UTC'),
                   date_trunc('hour', (expires_at - INTERVAL 1 MICROSECOND) AT TIME ZONE 'UTC'),
                   INTERVAL 1 HOUR)) AS h))
SELECT h AT TIME ZONE 'UTC' AS hour_start,
       greatest(coalesce((SELECT max(open) FROM lvl WHERE moment >= h AT TIME ZONE 'UTC'
                                                    AND moment < (h + INTERVAL 1 HOUR) AT TIME ZONE 'UTC'), 0),
                coalesce((SELECT open FROM lvl WHERE moment <= h AT TIME ZONE 'UTC' ORDER BY moment DESC LIMIT 1), 0))
           AS peak_open
FROM hours
"""

DAILY_SESSION_CONVERSION_SQL = f"""
WITH e AS (SELECT user_id, ts, event_type, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS prev
           FROM {_DISTINCT_EVENTS} d),
     s AS (SELECT user_id, ts, event_type,
                  sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                      OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM e),
     g AS (SELECT user_id, sid, min(ts) AS start, bool_or(event_type = 'payment') AS paid FROM s GROUP BY 1, 2)
SELECT CAST(start AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS sessions,
       count(*) FILTER (WHERE paid) AS paying_sessions,
       CAST(count(*) FILTER (WHERE paid) AS DOUBLE) / count(*) AS conversion
FROM g GROUP BY 1
"""


# ------------------------------------------------------------------ payments and paths

PATH = ("login", "qr_scan", "payment")


def payments_outside_sessions(payments: DataFrame, events: DataFrame, ttl: str = SESSION_TTL) -> DataFrame:
    """Payments made while their user had no open session: ``txn_id, user_id, ts, last_event_ts``.

    A session is open until ``ttl`` after its last event, both ends included, so a payment lies in one
    exactly if the user's latest event is no older than that.  Events and payments are put in one order
    per user and hour instead of being compared with each other.
    """
    seen = events.select("user_id", "ts", F.col("ts").alias("event_ts"), F.lit(0).alias("kind"))
    paid = payments.select("txn_id", "user_id", "ts", F.lit(1).alias("kind"))
    rows = paid.unionByName(seen, allowMissingColumns=True).withColumn("hour", bucket_index("ts", BUCKET_MICROS))
    found = latest_before(rows, "user_id", "hour", ["ts", "kind"], ["event_ts"], tasks_for(payments, events)).filter("kind = 1")
    age = F.unix_micros("ts") - F.unix_micros("previous_event_ts")
    # Copies of a payment share its hour and so its task: dropping them here moves no rows.
    return (found.filter(F.col("previous_event_ts").isNull() | (age > parse_interval_micros(ttl)))
            .select("txn_id", "user_id", "ts", "hour", F.col("previous_event_ts").alias("last_event_ts")).distinct().drop("hour"))


def session_paths(events: DataFrame, path: tuple[str, ...] = PATH, ttl: str = SESSION_TTL) -> DataFrame:
    """Per UTC day on which sessions start, how many there are and how many reach each step of ``path``.

    A step counts once it follows all earlier ones; other events may lie between.  Columns: ``day``,
    ``sessions`` and ``reached_<n>`` for the n-th step.  Every step needs only the place where each session
    reached the one before, so no session is ever gathered in one task.
    """
    checkpoint_dir(events.sparkSession)
    session = ["user_id", "session_start"]
    ordered = (assign_sessions(distinct_events(events), ttl)
               .select(*session, "event_type", F.struct("ts", "event_id").alias("place")).checkpoint())
    depth = ordered.select(*session).distinct().withColumn("steps", F.lit(0))
    reached = None
    for steps, kind in enumerate(path, 1):
        rows = ordered.filter(F.col("event_type") == kind)
        if reached is not None:
            rows = rows.join(reached, session).filter(F.col("place") > F.col("reached"))
        reached = rows.groupBy(*session).agg(F.min("place").alias("reached"))
        depth = depth.unionByName(reached.select(*session, F.lit(steps).alias("steps")))
    deepest = depth.groupBy(*session).agg(F.max("steps").alias("steps"))
    return (deepest.groupBy(utc_date("session_start").alias("day"))
            .agg(F.count("*").alias("sessions"), *[F.count_if(F.col("steps") >= n).alias(f"reached_{n}") for n in range(1, len(path) + 1)]))


PAYMENTS_OUTSIDE_SESSIONS_SQL = """
WITH p AS (SELECT DISTINCT txn_id, user_id, ts FROM payments), e AS (SELECT DISTINCT user_id, ts AS event_ts FROM app_events)
SELECT txn_id, p.user_id, ts, event_ts AS last_event_ts
FROM p ASOF LEFT JOIN e ON p.user_id = e.user_id AND p.ts >= e.event_ts
WHERE event_ts IS NULL OR ts - event_ts > INTERVAL 30 MINUTE
"""

SESSION_PATHS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) event_id, user_id, ts, event_type FROM app_events),
marked AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true) AS starts FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)),
s AS (SELECT *, sum(starts::int) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS session FROM marked),
joined AS (
    SELECT user_id, session, min(ts) AS start,
           regexp_replace(string_agg(CASE event_type WHEN 'login' THEN 'l' WHEN 'qr_scan' THEN 'q' WHEN 'payment' THEN 'p' ELSE '' END,
                                     '' ORDER BY ts, event_id), '^[^l]*', '') AS path
    FROM s GROUP BY user_id, session)
SELECT CAST(start AS DATE) AS day, count(*) AS sessions, count(*) FILTER (WHERE path LIKE 'l%') AS reached_login,
       count(*) FILTER (WHERE path LIKE 'l%q%') AS reached_scan, count(*) FILTER (WHERE path LIKE 'l%q%p%') AS reached_payment
FROM joined GROUP BY day
"""
