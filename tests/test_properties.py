"""Properties over generated inputs: batching, cleaning and archiving laws."""

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.operators import events as ev
from ledgerline.operators import retail as rt

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)

event_rows = st.lists(st.tuples(st.integers(0, 6), st.sampled_from(["login", "Login", "purchase", "refund "]),
                                st.integers(0, 50), st.integers(0, 20 * 24), st.integers(0, 4)),
                      min_size=1, max_size=60)


@SETTINGS
@given(rows=event_rows)
def test_rollup_is_independent_of_batching(spark, rows):
    data = [(u, t, p, T0 + timedelta(hours=h), T0, b) for u, t, p, h, b in rows]
    df = spark.createDataFrame(data, "user_id BIGINT, event_type STRING, points_spent BIGINT, "
                                     "event_time TIMESTAMP, inserted_at TIMESTAMP, insert_batch BIGINT")
    merged = ev.merge_states(ev.rollup_partial_states(df, "insert_batch")).collect()
    assert sorted(merged) == sorted(ev.daily_rollup_exact(df).collect())


money = st.one_of(st.none(), st.just(float("nan")), st.floats(0, 100, allow_nan=False).map(lambda x: round(x, 2)))
retail_rows = st.lists(st.tuples(st.sampled_from(["Food", "Toys", None]), st.sampled_from(["A", "B", None]),
                                 money, st.one_of(st.none(), st.integers(0, 5).map(float)),
                                 st.one_of(st.none(), st.floats(0, 500, allow_nan=False))),
                       min_size=1, max_size=40)


@SETTINGS
@given(rows=retail_rows)
def test_cleaning_never_adds_rows_and_rejects_complete_the_input(spark, rows):
    data = [(str(i), "c", c, it, p, q, t, None, None, None, None) for i, (c, it, p, q, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "transaction_id STRING, customer_id STRING, category STRING, item STRING, "
                                     "price_per_unit DOUBLE, quantity DOUBLE, total_spent DOUBLE, "
                                     "payment_method STRING, location STRING, transaction_date DATE, "
                                     "discount_applied BOOLEAN")
    clean = rt.clean_retail(df)
    kept = clean.count()
    assert kept + rt.rejects(df).count() == len(rows)
    assert clean.where(F.col("quantity").isNull() | F.col("category").isNull()).count() == 0


csv_field = st.text(alphabet=['a', 'b', ',', '"', ' ', 'é'], max_size=6)


def classify(value):
    """Reason a message is rejected, decided with Python's json module."""
    import json
    if value is None:
        return "undecodable"
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "undecodable"
    if not isinstance(obj, dict):
        return "undecodable"
    if not (isinstance(obj.get("id"), int) and not isinstance(obj.get("id"), bool)):
        return "missing_id"
    ok_text = all(isinstance(obj.get(k), str) for k in ("user", "event"))
    ts = obj.get("timestamp")
    ok_ts = isinstance(ts, (int, float)) and not isinstance(ts, bool)
    return None if ok_text and ok_ts else "missing_field"


json_value = st.one_of(st.none(), st.booleans(), st.integers(-10 ** 6, 10 ** 12),
                       st.floats(0, 2e9, allow_nan=False).map(lambda x: round(x, 6)),
                       st.text(alphabet=['a', 'ü', "'", ' ', '"'], max_size=4))
message = st.one_of(
    st.fixed_dictionaries({}, optional={"id": json_value, "user": json_value, "event": json_value,
                                        "timestamp": json_value}).map(lambda d: __import__("json").dumps(d)),
    st.text(alphabet=['{', '}', '"', ':', '1', 'a', ','], max_size=8))


@SETTINGS
@given(values=st.lists(message, min_size=1, max_size=25))
def test_message_reasons_match_the_json_module(spark, values):
    from ledgerline.operators import relay as rl
    rows = [(0, i, T0, "t", v.encode("utf-8")) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "msg_partition INT, msg_offset BIGINT, msg_time TIMESTAMP, topic STRING, "
                                     "value BINARY")
    got = {r.msg_offset: r.reason for r in rl.decode(df).select("msg_offset", "reason").collect()}
    assert [got[i] for i in range(len(values))] == [classify(v.encode("utf-8")) for v in values]
