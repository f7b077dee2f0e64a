"""Event analytics jobs over the ``user_events`` table.

Each job takes a Spark session and the folder of tables.  Jobs that keep
state (partial rollup states, expired table snapshots) write it under a
fresh run folder of the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.time import utc_date
from ledgerline.operators import events as ev
from ledgerline.session import new_run_dir
from ledgerline.sources.commits import publish, published, read_published
from ledgerline.sources.files import checkpoint_table, folder_names, write_table
from ledgerline.sources.tables import read_table

EVENTS = "user_events"
RAW_TTL_DAYS = 30
ROLLUP_TTL_DAYS = 180
DEFAULT_TTL_AS_OF = "2024-07-01 00:00:00"


def load_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw user events table."""
    return read_table(spark, tables_dir, EVENTS)


def retention_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day retention per first-activity cohort over all events."""
    events = load_events(spark, tables_dir).select("user_id", "event_time")
    return ev.retention(events, days=7)


RETENTION_7D_SQL = """
WITH days AS (
  SELECT DISTINCT user_id, CAST(timezone('UTC', event_time) AS DATE) AS d FROM user_events
), firsts AS (
  SELECT user_id, min(d) AS day_0 FROM days GROUP BY user_id
), per_user AS (
  SELECT f.user_id, f.day_0,
         max(CASE WHEN d.d - f.day_0 BETWEEN 1 AND 7 THEN 1 ELSE 0 END) AS returned
  FROM firsts f JOIN days d USING (user_id) GROUP BY f.user_id, f.day_0
)
SELECT day_0, count(*) AS total_users_day_0, CAST(sum(returned) AS BIGINT) AS returned_in_7_days,
       round_even(100.0 * sum(returned) / count(*), 2) AS retention_7d_percent
FROM per_user GROUP BY day_0 ORDER BY day_0
"""


def first_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's earliest event time and its UTC date."""
    return ev.first_activity(load_events(spark, tables_dir))


FIRST_ACTIVITY_SQL = """
SELECT user_id, min(event_time) AS first_event_time,
       CAST(timezone('UTC', min(event_time)) AS DATE) AS day_0
FROM user_events GROUP BY user_id
"""


def cohort_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of users per first-activity day."""
    return ev.cohort_sizes(load_events(spark, tables_dir))


COHORT_SIZES_SQL = """
SELECT day_0, count(*) AS users FROM (
  SELECT user_id, CAST(timezone('UTC', min(event_time)) AS DATE) AS day_0
  FROM user_events GROUP BY user_id) GROUP BY day_0
"""


def store_partial_states(spark: SparkSession, events: DataFrame, states_dir: str) -> DataFrame:
    """Write per-insert-batch partial states as a table and read it back.

    Every state row carries its ``insert_batch``; the report merges them all,
    so the result does not depend on how rows were split into inserts.  The
    streaming rollup maintains the same kind of table one micro-batch at a
    time.
    """
    return checkpoint_table(spark, ev.rollup_partial_states(events, batch="insert_batch"), states_dir)


def daily_event_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rollup per type from stored, mergeable partial states."""
    states = store_partial_states(spark, load_events(spark, tables_dir),
                                  new_run_dir(spark, "rollup-states"))
    return ev.merge_states(states)


def daily_event_rollup_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rollup per type with exact distinct users."""
    return ev.daily_rollup_exact(load_events(spark, tables_dir))


DAILY_EVENT_ROLLUP_EXACT_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, event_type,
       count(DISTINCT user_id) AS unique_users, CAST(sum(points_spent) AS BIGINT) AS total_spent,
       count(*) AS total_actions
FROM user_events GROUP BY 1, 2 ORDER BY 1, 2
"""


def rollup_partial_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial states per insert batch, event date and type, with estimates."""
    states = ev.rollup_partial_states(load_events(spark, tables_dir), batch="insert_batch")
    return states.withColumn("unique_users_estimate", F.theta_sketch_estimate("users_sketch"))


def rollup_state_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold the stored per-batch states into one state row per date and type."""
    states = store_partial_states(spark, load_events(spark, tables_dir),
                                  new_run_dir(spark, "rollup-states"))
    return (ev.compact_states(states)
            .withColumn("unique_users_estimate", F.theta_sketch_estimate("users_sketch")))


def daily_unique_users_merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active users per day, merged from the per-type daily states."""
    states = store_partial_states(spark, load_events(spark, tables_dir),
                                  new_run_dir(spark, "rollup-states"))
    return ev.daily_unique_users(ev.compact_states(states))


def store_days(spark: SparkSession, events: DataFrame, root: str) -> None:
    """Publish an event table under ``root`` that keeps every UTC day in a folder of its own."""
    folder = f"{root}/{uuid.uuid4().hex}"
    dated = events.withColumn("event_date", utc_date("event_time")).repartitionByRange("event_date", "event_time")
    write_table(dated, folder, partition_by=["event_date"])
    publish(spark, root, {"events": sorted(f"{folder}/{name}" for name in folder_names(spark, folder))})


def expire_days(spark: SparkSession, root: str, days: int, as_of: str | datetime, schema) -> None:
    """Apply a TTL to an event table of :func:`store_days`.

    Days that have expired whole leave the table, the day in which the TTL ends
    is written again without its expired rows, and all later days stay untouched.
    Events without a time leave the table as well.
    """
    border = spark.range(1).select(utc_date(ev.ttl_cutoff(as_of, days))).first()[0]
    kept = []
    for folder in published(spark, root).get("events", []):
        day = folder.rsplit("event_date=", 1)[1]
        if day == str(border):
            rest = f"{root}/{uuid.uuid4().hex}/event_date={day}"
            write_table(ev.expire_rows(spark.read.schema(schema).parquet(folder), "event_time", days, as_of), rest)
            kept.append(rest)
        elif day[0].isdigit() and date.fromisoformat(day) > border:
            kept.append(folder)
    publish(spark, root, {"events": kept})


def event_ttl_expiry(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_TTL_AS_OF) -> DataFrame:
    """Rows of ``user_events`` that the 30-day TTL keeps at ``as_of``.

    The events are stored by day; expired days are then dropped without reading
    them.  If every row has expired, the result has no rows.
    """
    root, events = new_run_dir(spark, "event-ttl"), load_events(spark, tables_dir)
    store_days(spark, events, root)
    expire_days(spark, root, RAW_TTL_DAYS, as_of, events.schema)
    return read_published(spark, root, "events", events.schema)


EVENT_TTL_EXPIRY_SQL = """
SELECT * FROM user_events
WHERE event_time + INTERVAL 30 DAY > TIMESTAMPTZ '2024-07-01 00:00:00+00'
"""


def rollup_after_ttl(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_TTL_AS_OF) -> DataFrame:
    """Daily rollup rows that the 180-day rollup TTL keeps at ``as_of``."""
    states = store_partial_states(spark, load_events(spark, tables_dir),
                                  new_run_dir(spark, "rollup-states"))
    return ev.expire_rollup(ev.merge_states(states), ROLLUP_TTL_DAYS, as_of)


def retention_after_ttl(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_TTL_AS_OF) -> DataFrame:
    """Seven-day retention over the events the 30-day TTL still keeps."""
    events = load_events(spark, tables_dir).select("user_id", "event_time")
    return ev.retention(ev.expire_rows(events, "event_time", RAW_TTL_DAYS, as_of), days=7)


RETENTION_AFTER_TTL_SQL = RETENTION_7D_SQL.replace(
    "FROM user_events",
    "FROM user_events WHERE event_time + INTERVAL 30 DAY > TIMESTAMPTZ '2024-07-01 00:00:00+00'")


def late_event_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event date: events, events that arrived after the day, longest delay."""
    return ev.late_arrivals(load_events(spark, tables_dir).select("event_time", "inserted_at"))


LATE_EVENT_ARRIVALS_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, count(*) AS events,
       CAST(sum(CASE WHEN timezone('UTC', inserted_at) >= CAST(CAST(timezone('UTC', event_time) AS DATE) + 1 AS TIMESTAMP)
                     THEN 1 ELSE 0 END) AS BIGINT) AS late_events,
       max(epoch_us(inserted_at) - epoch_us(event_time)) / 1e6 AS max_delay_seconds
FROM user_events GROUP BY 1 ORDER BY 1
"""


DAILY_UNIQUE_USERS_MERGED_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, count(DISTINCT user_id) AS unique_users
FROM user_events GROUP BY 1 ORDER BY 1
"""
ROLLUP_AFTER_TTL_SQL = f"""
SELECT * FROM ({DAILY_EVENT_ROLLUP_EXACT_SQL})
WHERE CAST(event_date + INTERVAL 180 DAY AS TIMESTAMP) > TIMESTAMP '2024-07-01 00:00:00'
"""


def retention_by_signup_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day retention measured from each user's first signup event."""
    events = load_events(spark, tables_dir).select("user_id", "event_type", "event_time")
    return ev.signup_retention(events)


RETENTION_BY_SIGNUP_COHORT_SQL = """
WITH days AS (
  SELECT DISTINCT user_id, CAST(timezone('UTC', event_time) AS DATE) AS d FROM user_events
), s AS (
  SELECT user_id, CAST(timezone('UTC', min(event_time)) AS DATE) AS signup_day FROM user_events
  WHERE event_type = 'signup' GROUP BY user_id
), per_user AS (
  SELECT s.user_id, s.signup_day, max(CASE WHEN d.d - s.signup_day BETWEEN 1 AND 7 THEN 1 ELSE 0 END) AS returned
  FROM s JOIN days d USING (user_id) GROUP BY ALL
)
SELECT signup_day, count(*) AS signed_up_users, CAST(sum(returned) AS BIGINT) AS returned_in_7_days,
       round_even(100.0 * sum(returned) / count(*), 2) AS retention_7d_percent
FROM per_user GROUP BY 1
"""


def retention_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each first-activity cohort active on each of days 1 to 30."""
    return ev.retention_curve(load_events(spark, tables_dir).select("user_id", "event_time"), days=30)


RETENTION_CURVE_SQL = """
WITH days AS (
  SELECT DISTINCT user_id, CAST(timezone('UTC', event_time) AS DATE) AS d FROM user_events
), dated AS (
  SELECT user_id, d, min(d) OVER (PARTITION BY user_id) AS day_0 FROM days
), sizes AS (
  SELECT day_0, count(DISTINCT user_id) AS cohort_users FROM dated GROUP BY 1
)
SELECT o.day_0, CAST(o.day_offset AS INTEGER) AS day_offset, s.cohort_users, o.active_users,
       round_even(100.0 * o.active_users / s.cohort_users, 2) AS active_percent
FROM (SELECT day_0, d - day_0 AS day_offset, count(*) AS active_users FROM dated
      WHERE d - day_0 BETWEEN 1 AND 30 GROUP BY 1, 2) o JOIN sizes s USING (day_0)
"""


def revenue_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether users who stay also spend: points spent per cohort and day since its first activity."""
    return ev.cohort_revenue(load_events(spark, tables_dir))


REVENUE_BY_COHORT_SQL = """
WITH e AS (
  SELECT *, CAST(timezone('UTC', event_time) AS DATE) AS d,
         min(CAST(timezone('UTC', event_time) AS DATE)) OVER (PARTITION BY user_id) AS day_0 FROM user_events
), c AS (SELECT day_0, count(DISTINCT user_id) AS cohort_users FROM e GROUP BY day_0)
SELECT day_0, d - day_0 AS day_offset, any_value(cohort_users), count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (event_type = 'purchase') AS paying_users,
       coalesce(sum(points_spent) FILTER (event_type = 'purchase'), 0) AS points_spent
FROM e JOIN c USING (day_0) GROUP BY 1, 2
"""


def rolling_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily, weekly and monthly active users for every day."""
    return ev.rolling_active_users(load_events(spark, tables_dir).select("user_id", "event_time"))


ROLLING_ACTIVE_USERS_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(timezone('UTC', event_time) AS DATE) AS d FROM user_events),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS activity_date FROM a)
SELECT activity_date, count(DISTINCT user_id) FILTER (d = activity_date) AS active_1d,
       count(DISTINCT user_id) FILTER (d > activity_date - 7) AS active_7d, count(DISTINCT user_id) AS active_30d
FROM days LEFT JOIN a ON d BETWEEN activity_date - 29 AND activity_date GROUP BY 1
"""


def store_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all events by day, sorted by time and user so that scans skip files; what each day holds."""
    folder = f"{new_run_dir(spark, 'event-log')}/events"
    dated = load_events(spark, tables_dir).withColumn("event_date", utc_date("event_time"))
    write_table(dated, folder, ["event_date"], sort_by=["event_time", "user_id"])
    return ev.daily_contents(spark.read.parquet(folder))


STORE_EVENT_LOG_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, count(*) AS events, count(DISTINCT user_id) AS users,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM user_events GROUP BY 1
"""
