import json
from datetime import datetime

from ledgerline.operators import relay as rl
from ledgerline.plans.relay import load_messages, publish
from ledgerline.streaming.relay import load_batch, loaded_logins
from ledgerline.streaming.sources import folder_stream

MESSAGES = "msg_partition INT, msg_offset BIGINT, msg_time TIMESTAMP, topic STRING, value BINARY"
OUTBOX = "id BIGINT, username STRING, event_type STRING, event_time TIMESTAMP_NTZ, sent_to_kafka BOOLEAN"


def messages(spark, values, start=0):
    t = datetime(2024, 1, 1)
    rows = [(0, start + i, t, "logins", None if v is None else (v if isinstance(v, bytes) else v.encode()))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGES)


def test_decoding_reasons(spark):
    # Made-up messages covering each way a message can be unusable.
    values = [
        '{"id": 1, "user": "o\'neil ", "event": "login", "timestamp": 1704067207.179575}',
        '{"id": 2, "user": "\\u00fcber", "event": "login", "timestamp": 1704067207}',
        '�{"id": 3, "user": "x", "event": "login", "timestamp": 1}',
        '{"id": 4, "user": "x", "event": "login", "timestamp": 17040',   # truncated
        '{"user": "x", "event": "login", "timestamp": 1}',
        '{"id": "5", "user": "x", "event": "login", "timestamp": 1}',
        '{"id": 6, "user": "x", "event": "login", "timestamp": null}',
        '{"id": 7, "user": 7, "event": "login", "timestamp": 1}',
        None,
        b"\xff\xfe{}",
        '[1, 2]',
        '{"id": 8, "user": "x", "event": "login", "timestamp": 1},"more"',
        '{"id": 9, "user": "x", "event": "login", "timestamp": 1},"more"] and more',
    ]
    decoded = {r.msg_offset: r for r in rl.decode(messages(spark, values)).collect()}
    reasons = [decoded[i].reason for i in range(len(values))]
    assert reasons == [None, None, "undecodable", "undecodable", "missing_id", "missing_id", "missing_field",
                       "missing_field", *["undecodable"] * 5]
    assert decoded[0].username == "o'neil " and decoded[1].username == "über"
    assert decoded[0].event_time == datetime(2024, 1, 1, 0, 0, 7)


def test_publish_twice_sends_nothing_new(spark, tmp_path):
    outbox = spark.createDataFrame([
        (1, "a", "login", datetime(2024, 1, 1, 0, 0, 7, 179575), False),
        (2, "b", "login", None, False),
        (3, "c", "login", datetime(2024, 1, 1), True),
        (4, "d", "login", datetime(2024, 1, 1), None),
    ], OUTBOX)
    run = str(tmp_path)
    first = publish(spark, outbox, f"{run}/topic", f"{run}/ledger", f"{run}/inc1")
    rows = {r.id: r for r in first.collect()}
    assert set(rows) == {1, 2} and rows[1].timestamp == 1704067207.179575 and rows[2].timestamp is None
    second = publish(spark, outbox, f"{run}/topic", f"{run}/ledger", f"{run}/inc2")
    assert second.count() == 0
    values = [json.loads(bytes(r.value)) for r in spark.read.parquet(f"{run}/topic").collect()]
    assert sorted(v["id"] for v in values) == [1, 2]
    assert set(values[0]) == {"id", "user", "event", "timestamp"}
    marked = {r.id: r.sent_to_kafka for r in rl.mark_sent(outbox, spark.read.parquet(f"{run}/ledger")).collect()}
    assert marked == {1: True, 2: True, 3: True, 4: None}


def test_loader_deduplicates_across_restarts(spark, tmp_path):
    topic = tmp_path / "topic"
    ok = '{{"id": {i}, "user": "u{i}", "event": "login", "timestamp": 1704067200.5}}'
    messages(spark, [ok.format(i=i) for i in (1, 2, 2)]).write.parquet(str(topic / "a"))
    run = str(tmp_path / "load")

    def stream():
        return folder_stream(spark, str(topic / "*"), MESSAGES)

    first = load_messages(spark, stream(), run).collect()
    assert sorted(r.id for r in first) == [1, 2]
    # The broker redelivers 1 and 2 after a restart, plus a new id and a bad message.
    messages(spark, [ok.format(i=i) for i in (1, 2, 3)] + ["oops"], start=10).write.parquet(str(topic / "b"))
    second = load_messages(spark, stream(), run).collect()
    assert sorted(r.id for r in second) == [1, 2, 3]
    # A replay of all earlier messages, long after them, adds nothing.
    messages(spark, [ok.format(i=i) for i in (3, 2, 1, 5_000_000)], start=20).write.parquet(str(topic / "c"))
    assert sorted(r.id for r in load_messages(spark, stream(), run).collect()) == [1, 2, 3, 5_000_000]
    quarantined = spark.read.parquet(f"{run}/quarantine").collect()
    assert [(r.msg_offset, r.reason) for r in quarantined] == [(13, "undecodable")]


def test_reconciliation_statuses(spark):
    outbox = spark.createDataFrame([
        (1, "a", "login", None, True), (2, "b", "login", None, True), (3, "c", "login", None, False),
        (4, "d", "login", None, True), (5, "e", "login", None, None),
    ], OUTBOX)
    msg = '{{"id": {i}}}'
    decoded = rl.decode(messages(spark, [msg.format(i=i) for i in (1, 2, 2, 3, 9)]))
    status = {r.id: (r.flag, r.deliveries, r.status) for r in rl.reconcile(outbox, decoded).collect()}
    assert status == {1: (True, 1, "ok"), 2: (True, 2, "duplicated"), 3: (False, 1, "unflagged"),
                      4: (True, 0, "lost"), 9: (None, 1, "orphan")}
    counts = {r.state: r.rows for r in rl.status_counts(outbox).collect()}
    assert counts == {"sent": 3, "pending": 1, "unknown": 1}


def test_a_stopped_load_is_replaced_by_its_replay(spark, tmp_path):
    sink, bad = str(tmp_path / "sink"), str(tmp_path / "bad")
    value = '{{"id": {i}, "user": "u", "event": "login", "timestamp": 1}}'
    load_batch(messages(spark, [value.format(i=i) for i in (1, 2)]), 0, sink, bad)
    second = messages(spark, [value.format(i=i) for i in (2, 3)] + ["oops"], start=5)
    for _ in range(2):
        load_batch(second, 1, sink, bad)
        assert sorted(r.id for r in loaded_logins(spark, sink).collect()) == [1, 2, 3]
        assert spark.read.parquet(bad).count() == 1
    load_batch(second.limit(0), 2, sink, bad)
    assert loaded_logins(spark, sink).count() == 3 and loaded_logins(spark, str(tmp_path / "none")).count() == 0
