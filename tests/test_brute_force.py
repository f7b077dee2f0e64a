"""Jobs without a fixed result checked against straightforward re-computations."""

from datetime import datetime

from ledgerline.plans import audit, events
from tests.conftest import duck_for


def test_statement_replay_matches_a_row_by_row_replay(spark, sf001):
    users = [r.asDict() for r in audit.current_users(spark, sf001).collect()]
    # The default maintenance statements, applied one after the other to each row.
    statements = [
        (1, "role", lambda r: r["role"] is not None and r["role"] != r["role"].lower(),
         lambda r: r["role"].lower()),
        (2, "name", lambda r: r["name"] is not None and r["name"] != r["name"].strip(" "),
         lambda r: r["name"].strip(" ")),
        (3, "email", lambda r: r["role"] == "user" and r["email"] is not None and r["email"] != r["email"].lower(),
         lambda r: r["email"].lower()),
    ]
    expected = []
    for row in users:
        for number, field, matches, value in statements:
            if matches(row):
                new = value(row)
                if new != row[field]:
                    expected.append((number, row["user_id"], field, row[field], new))
                row[field] = new
    got = [(r.statement_no, r.user_id, r.field_changed, r.old_value, r.new_value)
           for r in audit.ordered_statement_replay(spark, sf001).collect()]
    assert sorted(got) == sorted(expected) and got
    assert all(r.changed_at == datetime(2024, 7, 1) for r in audit.ordered_statement_replay(spark, sf001).collect())


def test_partial_states_hold_exact_counts_per_insert_batch(spark, sf001):
    states = events.rollup_partial_states(spark, sf001).select(
        "insert_batch", "event_date", "event_type", "unique_users_estimate", "points_sum", "event_count").collect()
    expected = duck_for(sf001).sql("""
        SELECT insert_batch, CAST(timezone('UTC', event_time) AS DATE), event_type, count(DISTINCT user_id),
               CAST(sum(points_spent) AS BIGINT), count(*)
        FROM user_events GROUP BY ALL""").fetchall()
    assert sorted(tuple(r) for r in states) == sorted(expected)
