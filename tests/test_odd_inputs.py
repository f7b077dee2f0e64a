"""Inputs that ordinary tables rarely hold, and tables stored as folders of part files."""

import math

import pytest
from ledgerline.operators import relay, retail
from ledgerline.plans import events
from ledgerline.plans.relay import publish
from ledgerline.session import new_run_dir
from ledgerline.streaming.sources import table_stream


@pytest.mark.parametrize("parts", [1, 3])
def test_a_table_of_part_files_is_streamed_whole(spark, tmp_path, parts):
    spark.range(90).repartition(parts).write.parquet(str(tmp_path / "numbers.parquet"))
    spark.range(5).write.parquet(str(tmp_path / "others.parquet"))
    run = new_run_dir(spark, "test-stream")
    stream = table_stream(spark, str(tmp_path), "numbers", max_files_per_trigger=1)
    stream.writeStream.trigger(availableNow=True).option("checkpointLocation", f"{run}/c").start(f"{run}/out").awaitTermination()
    assert sorted(r.id for r in spark.read.parquet(f"{run}/out").collect()) == list(range(90))


def test_messages_hold_one_object_with_a_usable_time(spark):
    good = '{"id": 1, "user": "a", "event": "login", "timestamp": 1.5}'
    late = good.replace("1.5", "1e15")
    texts = [good, f" {good}\n", good + good, good + " junk }", good + ",{}", late, "[]", "", good[:-1]]
    rows = spark.createDataFrame([(0, i, None, "t", t.encode()) for i, t in enumerate(texts)],
                                 "msg_partition int, msg_offset bigint, msg_time timestamp, topic string, value binary")
    assert sorted(r.msg_offset for r in relay.quarantine(relay.decode(rows)).collect()) == [2, 3, 4, 5, 6, 7, 8]


def test_offsets_go_on_after_a_topic_with_one_message(spark):
    run = new_run_dir(spark, "test-publish")
    row = "{0} id, 'u' username, 'login' event_type, timestamp_ntz'2024-01-01 00:00:00' event_time, false sent_to_kafka"
    for i in (1, 2):
        publish(spark, spark.sql("select " + row.format(i)), f"{run}/topic", f"{run}/ledger", f"{run}/stage-{i}")
    places = [(r.msg_partition, r.msg_offset) for r in spark.read.parquet(f"{run}/topic").collect()]
    assert len(set(places)) == 2


def test_nothing_survives_long_after_the_last_event(spark, sf001):
    assert events.event_ttl_expiry(spark, sf001, as_of="2030-01-01 00:00:00").collect() == []


def test_cleaned_and_rejected_rows_add_up(spark):
    row = lambda quantity: ("t", "c", "Food", "Item_1", 2.0, quantity, 4.0, "Cash", "Online", None, None)
    raw = spark.createDataFrame(
        [row(q) for q in (2.0, 2.9, math.nan, 1e12, -1e12, math.inf)],
        "transaction_id string, customer_id string, category string, item string, price_per_unit double, quantity double, "
        "total_spent double, payment_method string, location string, transaction_date date, discount_applied boolean")
    assert retail.clean_retail(raw).count() == 2 and retail.rejects(raw).count() == 4
    assert {r.reason for r in retail.rejects(raw).collect()} == {"missing_quantity"}
