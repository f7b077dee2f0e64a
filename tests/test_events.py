from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from ledgerline.operators import events as ev
from ledgerline.plans.events import expire_days, store_days
from ledgerline.sources.commits import published, read_published

UTC = timezone.utc
EVENTS_SCHEMA = ("user_id BIGINT, event_type STRING, points_spent BIGINT, event_time TIMESTAMP, "
                 "inserted_at TIMESTAMP, insert_batch BIGINT")


def at(day, hour=12, second=0):
    return datetime(2024, 1, 1, hour, 0, second, tzinfo=UTC) + timedelta(days=day)


def events_df(spark, rows):
    full = [(u, t, p, ts, ins or ts, b) for (u, t, p, ts, ins, b) in rows]
    return spark.createDataFrame(full, EVENTS_SCHEMA)


def test_retention_counts_days_one_to_seven_only(spark):
    rows = [
        (1, "login", 0, at(0), None, 1), (1, "login", 0, at(7), None, 1),      # returns on day +7
        (2, "login", 0, at(0), None, 1), (2, "login", 0, at(8), None, 1),      # day +8 does not count
        (3, "signup", 0, at(0, 1), None, 1), (3, "login", 0, at(0, 23), None, 1),  # same day only
        (3, "signup", 0, at(0, 1), None, 1),                                  # repeated row
    ]
    result = {r.day_0.isoformat(): r for r in ev.retention(events_df(spark, rows)).collect()}
    cohort = result["2024-01-01"]
    assert (cohort.total_users_day_0, cohort.returned_in_7_days) == (3, 1)
    assert cohort.retention_7d_percent == 33.33


def test_retention_rounds_half_to_even(spark):
    rows = [(u, "login", 0, at(31), None, 1) for u in range(32)] + [(0, "login", 0, at(33), None, 2)]
    (row,) = ev.retention(events_df(spark, rows)).collect()
    assert (row.total_users_day_0, row.returned_in_7_days, row.retention_7d_percent) == (32, 1, 3.12)


def test_late_row_with_earlier_time_moves_first_day(spark):
    rows = [(5, "login", 0, at(3), at(3), 1), (5, "purchase", 10, at(1), at(9), 9)]
    (row,) = ev.first_activity(events_df(spark, rows)).collect()
    assert row.day_0.isoformat() == "2024-01-02"


def test_rollup_does_not_depend_on_batching(spark):
    rows = [(u % 7, t, (u * 3) % 11, at(u % 4, u % 24), None, u % 5)
            for u in range(200) for t in ("login", "purchase", "Login", "page_view ")]
    df = events_df(spark, rows)
    by_batches = ev.merge_states(ev.rollup_partial_states(df, "insert_batch")).collect()
    one_batch = ev.merge_states(ev.rollup_partial_states(df.withColumn("insert_batch", F.lit(0)))).collect()
    exact = ev.daily_rollup_exact(df).collect()
    assert sorted(by_batches) == sorted(one_batch) == sorted(exact)
    assert {r.event_type for r in exact} == {"login", "purchase", "Login", "page_view "}


def test_daily_unique_users_counts_a_user_once_across_types(spark):
    rows = [(1, "login", 0, at(0), None, 1), (1, "purchase", 5, at(0), None, 2), (2, "login", 0, at(0), None, 3)]
    states = ev.compact_states(ev.rollup_partial_states(events_df(spark, rows)))
    (row,) = ev.daily_unique_users(states).collect()
    assert row.unique_users == 2


def test_ttl_expires_rows_exactly_thirty_days_old(spark):
    as_of = "2024-03-01 00:00:00"
    cutoff = datetime(2024, 1, 31, tzinfo=UTC)
    rows = [(1, "login", 0, cutoff, None, 1), (2, "login", 0, cutoff + timedelta(microseconds=1), None, 1)]
    kept = ev.expire_rows(events_df(spark, rows), "event_time", 30, as_of).collect()
    assert [r.user_id for r in kept] == [2]


def test_rollup_ttl_keeps_days_younger_than_180(spark):
    rollup = spark.createDataFrame([(datetime(2024, 1, 3).date(), "login", 1, 0, 1),
                                    (datetime(2024, 1, 4).date(), "login", 1, 0, 1)],
                                   "event_date DATE, event_type STRING, unique_users BIGINT, "
                                   "total_spent BIGINT, total_actions BIGINT")
    # 2024-01-03 + 180 days = 2024-07-01 00:00 UTC, not later than as_of: expired.
    kept = ev.expire_rollup(rollup, 180, "2024-07-01 00:00:00").collect()
    assert [r.event_date.isoformat() for r in kept] == ["2024-01-04"]


def test_late_arrivals_counts_arrivals_at_midnight_and_negative_delay(spark):
    rows = [(1, "login", 0, at(0, 23), at(1, 0), 1),                      # midnight: late
            (1, "login", 0, at(0, 10), at(0, 10) - timedelta(seconds=2), 1)]  # arrived early
    (row,) = ev.late_arrivals(events_df(spark, rows).withColumn(
        "inserted_at", F.when(F.col("event_time") == F.lit(at(0, 23)),
                              F.to_timestamp(F.lit("2024-01-02 00:00:00"))).otherwise(F.col("inserted_at")))).collect()
    assert (row.events, row.late_events) == (2, 1)
    assert row.max_delay_seconds == 3600.0


def test_expired_days_leave_and_younger_days_stay_untouched(spark, tmp_path):
    schema = "user_id BIGINT, event_time TIMESTAMP"
    times = [datetime(2024, 5, d, h, tzinfo=timezone.utc) for d in (1, 2, 3, 4, 5) for h in (0, 12, 12)]
    events = spark.createDataFrame([(i, t) for i, t in enumerate(times)] + [(99, None)], schema)
    store_days(spark, events, str(tmp_path))
    assert read_published(spark, str(tmp_path), "events", schema).count() == len(times) + 1
    before = published(spark, str(tmp_path))["events"]
    for as_of, left in (("2024-06-01 12:00:00", 9), ("2024-06-01 12:00:01", 9), ("2024-06-02 00:00:00", 8),
                        ("2024-06-09 00:00:00", 0)):
        expire_days(spark, str(tmp_path), 30, as_of, schema)
        kept = read_published(spark, str(tmp_path), "events", schema)
        assert sorted(r[0] for r in kept.collect()) == list(range(len(times) - left, len(times)))
        after = published(spark, str(tmp_path))["events"]
        assert set(after[1:]) <= set(before)
        before = after
