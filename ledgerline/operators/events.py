"""Event analytics: first activity, cohorts, retention, rollup states, expiry.

Every aggregate here is map-side combinable (min, sum, count, sketch
unions), so a user who owns a large share of the rows is folded into one
partial row per input partition before anything is shuffled.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.time import MICROS_PER_SECOND, utc_date, utc_instant, utc_midnight

# Nominal entries (log2) of the distinct-user sketches: exact up to 16,384
# distinct users per group, relative standard error below 0.8% beyond.
SKETCH_LG_NOM_ENTRIES = 14


def first_activity(events: DataFrame, user: str = "user_id", ts: str = "event_time") -> DataFrame:
    """Each user's earliest event of any type and its UTC date ``day_0``."""
    return (events.groupBy(user)
            .agg(F.min(ts).alias("first_event_time"))
            .withColumn("day_0", utc_date("first_event_time")))


def cohort_sizes(events: DataFrame, user: str = "user_id", ts: str = "event_time") -> DataFrame:
    """Number of users whose first activity falls on each day."""
    return (first_activity(events, user, ts)
            .groupBy("day_0").agg(F.count(F.lit(1)).alias("users")))


def attach_cohort(events: DataFrame, firsts: DataFrame, user: str = "user_id") -> DataFrame:
    """Events with their user's ``day_0`` (left join; a user without one keeps NULL)."""
    return events.join(firsts.select(user, "day_0"), user, "left")


def active_days(events: DataFrame, user: str = "user_id", ts: str = "event_time") -> DataFrame:
    """Distinct (user, UTC date) pairs; repeated rows and hot users collapse here."""
    return events.select(F.col(user).alias("user_id"), utc_date(ts).alias("d")).distinct()


def retention(events: DataFrame, days: int = 7, user: str = "user_id",
              ts: str = "event_time") -> DataFrame:
    """N-day retention per first-activity cohort.

    A user returns when some event falls on day_0 + 1 .. day_0 + ``days``.
    The per-user work runs on distinct active days, so the row count of
    a user no longer matters once the first shuffle has combined it.
    """
    per_user = Window.partitionBy("user_id")
    returned_col = f"returned_in_{days}_days"
    users = (active_days(events, user, ts)
             .withColumn("day_0", F.min("d").over(per_user))
             .groupBy("user_id", "day_0")
             .agg(F.max(F.date_diff("d", "day_0").between(1, days).cast("int")).alias("returned")))
    return (users.groupBy("day_0")
            .agg(F.count(F.lit(1)).alias("total_users_day_0"),
                 F.sum("returned").cast("bigint").alias(returned_col))
            .withColumn(f"retention_{days}d_percent",
                        F.bround(F.lit(100.0) * F.col(returned_col) / F.col("total_users_day_0"), 2))
            .orderBy("day_0"))


def retention_curve(events: DataFrame, days: int = 30, user: str = "user_id", ts: str = "event_time") -> DataFrame:
    """Share of each first-activity cohort active on each of days 1 to ``days``.

    One row per (day_0, day_offset) with at least one active user; built on
    distinct active days like :func:`retention`.
    """
    per_user = Window.partitionBy("user_id")
    dated = active_days(events, user, ts).withColumn("day_0", F.min("d").over(per_user))
    # Each user has exactly one active day at offset 0, which gives the cohort sizes.
    sizes = dated.where(F.col("d") == F.col("day_0")).groupBy("day_0").agg(
        F.count(F.lit(1)).alias("cohort_users"))
    offsets = (dated.withColumn("day_offset", F.date_diff("d", "day_0"))
               .where(F.col("day_offset").between(1, days))
               .groupBy("day_0", "day_offset").agg(F.count(F.lit(1)).alias("active_users")))
    return (offsets.join(sizes, "day_0")
            .withColumn("active_percent", F.bround(F.lit(100.0) * F.col("active_users") / F.col("cohort_users"), 2))
            .select("day_0", "day_offset", "cohort_users", "active_users", "active_percent"))


def rollup_partial_states(events: DataFrame, batch: str | None = "insert_batch") -> DataFrame:
    """Mergeable partial states per (batch, event_date, event_type).

    ``users_sketch`` is a theta sketch of distinct users; ``points_sum`` and
    ``event_count`` are plain partial sums.  States of one group from many
    batches merge with :func:`compact_states` or :func:`merge_states`.
    """
    keys = ([batch] if batch else []) + ["event_date", "event_type"]
    return (events
            .withColumn("event_date", utc_date("event_time"))
            .groupBy(*keys)
            .agg(F.theta_sketch_agg("user_id", SKETCH_LG_NOM_ENTRIES).alias("users_sketch"),
                 F.sum("points_spent").cast("bigint").alias("points_sum"),
                 F.count(F.lit(1)).alias("event_count")))


def compact_states(states: DataFrame, keys: tuple[str, ...] = ("event_date", "event_type")) -> DataFrame:
    """Fold any number of partial states into one state row per key."""
    return (states.groupBy(*keys)
            .agg(F.theta_union_agg("users_sketch", SKETCH_LG_NOM_ENTRIES).alias("users_sketch"),
                 F.sum("points_sum").cast("bigint").alias("points_sum"),
                 F.sum("event_count").cast("bigint").alias("event_count")))


def merge_states(states: DataFrame) -> DataFrame:
    """Finalise partial states into the daily rollup report."""
    return (compact_states(states)
            .select("event_date", "event_type",
                    F.theta_sketch_estimate("users_sketch").alias("unique_users"),
                    F.col("points_sum").alias("total_spent"),
                    F.col("event_count").alias("total_actions"))
            .orderBy("event_date", "event_type"))


def daily_rollup_exact(events: DataFrame) -> DataFrame:
    """Daily rollup per event type with exact distinct users."""
    return (events
            .withColumn("event_date", utc_date("event_time"))
            .groupBy("event_date", "event_type")
            .agg(F.count_distinct("user_id").alias("unique_users"),
                 F.sum("points_spent").cast("bigint").alias("total_spent"),
                 F.count(F.lit(1)).alias("total_actions"))
            .orderBy("event_date", "event_type"))


def daily_unique_users(states: DataFrame) -> DataFrame:
    """Distinct active users per day over all types, by merging type states."""
    return (states.groupBy("event_date")
            .agg(F.theta_union_agg("users_sketch", SKETCH_LG_NOM_ENTRIES).alias("users_sketch"))
            .select("event_date", F.theta_sketch_estimate("users_sketch").alias("unique_users"))
            .orderBy("event_date"))


def ttl_cutoff(as_of: str | datetime | Column, days: int) -> Column:
    """The instant ``days`` before ``as_of``: rows at or before it have expired."""
    as_of_col = as_of if isinstance(as_of, Column) else utc_instant(as_of)
    return as_of_col - F.make_dt_interval(F.lit(days))


def expire_rows(df: DataFrame, ts: str, days: int, as_of: str | datetime) -> DataFrame:
    """Rows still alive under a TTL: ``ts + days > as_of`` (exact at ``as_of``)."""
    return df.where(F.col(ts) > ttl_cutoff(as_of, days))


def expire_rollup(rollup: DataFrame, days: int, as_of: str | datetime) -> DataFrame:
    """Rollup rows whose day, at midnight UTC, plus ``days`` is after ``as_of``."""
    return rollup.where(utc_midnight(F.date_add("event_date", days)) > utc_instant(as_of))


def late_arrivals(events: DataFrame) -> DataFrame:
    """Per event date: rows, rows that arrived after the day ended, longest delay."""
    event_date = utc_date("event_time")
    day_end = utc_midnight(F.date_add(event_date, 1))
    delay = (F.unix_micros("inserted_at") - F.unix_micros("event_time")) / F.lit(float(MICROS_PER_SECOND))
    return (events
            .select(event_date.alias("event_date"),
                    (F.col("inserted_at") >= day_end).cast("int").alias("late"),
                    delay.alias("delay"))
            .groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.sum("late").cast("bigint").alias("late_events"),
                 F.max("delay").alias("max_delay_seconds"))
            .orderBy("event_date"))


def signup_retention(events: DataFrame, signup_type: str = "signup", days: int = 7) -> DataFrame:
    """N-day retention per signup day: users whose first signup event falls on
    the day, and those with any event on days 1 to ``days`` after it.

    Users without a signup event are left out.  Like :func:`retention`, the
    per-user work runs on distinct active days.
    """
    days_df = active_days(events)
    signups = (events.where(F.col("event_type") == F.lit(signup_type))
               .groupBy("user_id").agg(utc_date(F.min("event_time")).alias("signup_day")))
    returned_col = f"returned_in_{days}_days"
    per_user = (days_df.join(signups, "user_id")
                .groupBy("user_id", "signup_day")
                .agg(F.max(F.date_diff("d", "signup_day").between(1, days).cast("int")).alias("returned")))
    return (per_user.groupBy("signup_day")
            .agg(F.count(F.lit(1)).alias("signed_up_users"),
                 F.sum("returned").cast("bigint").alias(returned_col))
            .withColumn(f"retention_{days}d_percent",
                        F.bround(F.lit(100.0) * F.col(returned_col) / F.col("signed_up_users"), 2)))


def cohort_revenue(events: DataFrame, purchase: str = "purchase") -> DataFrame:
    """Activity and points spent on purchases per first-activity cohort and day offset."""
    bought = F.col("event_type") == F.lit(purchase)
    daily = (events.groupBy("user_id", utc_date("event_time").alias("d"))
             .agg(F.max(bought).alias("paid"), F.sum(F.when(bought, F.col("points_spent"))).alias("points"))
             .withColumn("day_0", F.min("d").over(Window.partitionBy("user_id"))))
    offsets = (daily.groupBy("day_0", F.date_diff("d", "day_0").alias("day_offset"))
               .agg(F.count(F.lit(1)).alias("active_users"), F.count_if("paid").alias("paying_users"),
                    F.coalesce(F.sum("points"), F.lit(0)).cast("bigint").alias("points_spent")))
    # Every user of a cohort is active at offset 0.
    at_start = F.max(F.when(F.col("day_offset") == 0, F.col("active_users")))
    return (offsets.withColumn("cohort_users", at_start.over(Window.partitionBy("day_0")))
            .select("day_0", "day_offset", "cohort_users", "active_users", "paying_users", "points_spent"))


def rolling_active_users(events: DataFrame, windows: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Distinct users of the last 1, 7 and 30 days for every day, days without events included.

    Each day is reduced to one sketch of its users; the sketches, not the
    events, are then merged for every window that a day belongs to.
    """
    states = (events.groupBy(utc_date("event_time").alias("d"))
              .agg(F.theta_sketch_agg("user_id", SKETCH_LG_NOM_ENTRIES).alias("users")))
    spread = states.select("d", "users", F.explode(F.sequence(F.lit(0), F.lit(max(windows) - 1))).alias("age"))
    estimates = [F.theta_sketch_estimate(F.theta_union_agg(F.when(F.col("age") < days, F.col("users")),
                                                           SKETCH_LG_NOM_ENTRIES)).alias(f"active_{days}d")
                 for days in windows]
    counted = spread.groupBy(F.date_add("d", F.col("age")).alias("activity_date")).agg(*estimates)
    span = events.agg(utc_date(F.min("event_time")).alias("first"), utc_date(F.max("event_time")).alias("last"))
    days = span.where(F.col("first").isNotNull()).select(F.explode(F.sequence("first", "last")).alias("activity_date"))
    return (days.join(counted, "activity_date", "left")
            .select("activity_date", *[F.coalesce(f"active_{n}d", F.lit(0)).cast("bigint").alias(f"active_{n}d")
                                       for n in windows]))


def daily_contents(stored: DataFrame) -> DataFrame:
    """What an event table kept by ``event_date`` holds of each day."""
    return stored.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"),
        F.min("event_time").alias("first_event_time"), F.max("event_time").alias("last_event_time"))
