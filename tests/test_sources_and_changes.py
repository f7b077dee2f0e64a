import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from ledgerline.operators import audit as au
from ledgerline.operators import objects as ob
from ledgerline.operators import retail as rt
from ledgerline.operators.numbering import number_rows
from ledgerline.sources import tables
from ledgerline.sources.objectstore import arrow_location, qualified, write_named_files


def test_dense_numbering_follows_the_order(spark):
    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 5000).repartition(7)
    numbered = number_rows(df, ["k"], "n", 10).collect()
    assert sorted((r.k, r.n) for r in numbered) == [(k, k + 10) for k in range(5000)]


def test_stamped_audit_ids_follow_user_and_field_order(spark):
    changes = spark.createDataFrame([(2, 5, "role", "a", "b"), (1, 5, "email", "x", "y"), (1, 5, "name", "p", "q"),
                                     (1, 3, "role", "u", "v")],
                                    "statement_no INT, user_id BIGINT, field_changed STRING, old_value STRING, "
                                    "new_value STRING")
    rows = au.stamp_audit(changes, "user", "2025-10-30 12:00:00", first_id=41).orderBy("id").collect()
    assert [(r.id, r.user_id, r.field_changed) for r in rows] == [
        (41, 3, "role"), (42, 5, "name"), (43, 5, "email"), (44, 5, "role")]
    assert rows[0].changed_at == datetime(2025, 10, 30, 12) and rows[0].changed_by == "user"


def test_object_changes_put_and_delete(spark):
    versions = spark.createDataFrame([(1, "a", datetime(2024, 1, 1, tzinfo=timezone.utc), False, 1, "x")],
                                     "version_id BIGINT, key STRING, last_modified TIMESTAMP, "
                                     "is_delete_marker BOOLEAN, size_bytes BIGINT, body STRING")
    puts = spark.createDataFrame([("b", "hello")], "key STRING, body STRING")
    deletes = spark.createDataFrame([("a",)], "key STRING")
    after = ob.apply_object_changes(versions, puts, deletes, "2024-01-02 00:00:00")
    assert sorted((r.version_id, r.key, r.is_delete_marker) for r in after.collect()) == [
        (1, "a", False), (2, "b", False), (3, "a", True)]
    assert [r.key for r in ob.current_objects(after).collect()] == ["b"]


def test_table_helpers(spark, tmp_path):
    path = str(tmp_path / "t")
    tables.create_table(spark, path, "id BIGINT, flag BOOLEAN, note STRING")
    tables.append_rows(spark.createDataFrame([(1,)], "id BIGINT"), path, "id BIGINT, flag BOOLEAN, note STRING",
                       {"flag": False})
    (row,) = spark.read.parquet(path).collect()
    assert (row.id, row.flag, row.note) == (1, False, None)
    again = tables.create_table(spark, path, "id BIGINT, flag BOOLEAN, note STRING")
    assert again.count() == 1     # an existing table is kept
    df = spark.createDataFrame([(1,)], "id BIGINT")
    assert tables.add_column_default(df, "sent_to_kafka", False).columns == ["id", "sent_to_kafka"]
    assert tables.add_column_default(df, "id", 0).columns == ["id"]


def test_missing_rows_by_kind(spark):
    df = spark.createDataFrame([("", 1.0), (None, float("nan")), ("a", None)], "s STRING, d DOUBLE")
    assert rt.missing_rows(df, "s", "empty").count() == 1
    assert rt.missing_rows(df, "d", "nan").count() == 1
    assert rt.missing_rows(df, "d", "present").count() == 1
    assert rt.missing_rows(df, "d", "empty").count() == 0
    assert rt.preview(df, 2, ["s"]).count() == 2


def test_snapshot_diff_calendar_and_key_lookup(spark):
    old = spark.createDataFrame([(1, "a", None, "user"), (2, "b", "b@x", "user")],
                                "id INT, name STRING, email STRING, role STRING")
    new = spark.createDataFrame([(1, "a", "a@x", "user"), (2, "b", "b@x", "admin"), (3, "c", None, None)],
                                "id INT, name STRING, email STRING, role STRING")
    diffs = sorted((r.id, r.field_changed, r.old_value, r.new_value) for r in au.diff_snapshots(old, new).collect())
    assert diffs == [(1, "email", None, "a@x"), (2, "role", "user", "admin")]
    days = spark.createDataFrame([(datetime(2024, 1, 7).date(),)], "transaction_date DATE")
    (row,) = rt.calendar_features(days).collect()
    assert (row.day_of_week, row.transaction_month) == (1, 1)     # a Sunday in January
    keys = spark.createDataFrame([("a",), ("b",), ("b",)], "key STRING")
    inventory = spark.createDataFrame([("b", 1)], "key STRING, size_bytes BIGINT")
    assert sorted(ob.keys_exist(keys, inventory).collect()) == [("a", False), ("b", True)]


def test_documents_read_under_a_schema(spark, tmp_path):
    path = tmp_path / "docs.json"
    # Made-up documents; the second lacks user_info and carries an extra field.
    path.write_text('{"_id": "a1", "user_id": 1, "user_info": {"registration_date": "2023-06-01T00:00:00Z", '
                    '"plan": "free"}}\n{"_id": "a2", "user_id": 2, "extra": true}\n')
    docs = tables.read_documents(spark, str(path), "_id STRING, user_id BIGINT, "
                                 "user_info STRUCT<registration_date: TIMESTAMP, country: STRING, plan: STRING>")
    rows = {r._id: r for r in docs.collect()}
    assert rows["a1"].user_info.plan == "free" and rows["a1"].user_info.country is None
    assert rows["a2"].user_info is None


def test_landing_stream_archives_handled_files(spark, tmp_path):
    from ledgerline.sources.landing import folder_arrival_stream
    from ledgerline.streaming.relay import wait_all
    root = tmp_path / "drop"
    (root / "incoming").mkdir(parents=True)
    (root / "incoming" / "sales_2025-03-01_10:00:00.csv").write_text("order_id,product\n1,laptop\n")
    out = str(tmp_path / "out")
    stream = folder_arrival_stream(spark, str(root), archive_dir=str(tmp_path / "archive"))
    query = (stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "ckpt"))
             .trigger(availableNow=True).start(out))
    wait_all([query])
    (row,) = spark.read.parquet(out).collect()
    assert row.path == "incoming/sales_2025-03-01_10:00:00.csv"


def test_publish_dataset_and_cohort_attachment(spark, tmp_path):
    from ledgerline.operators import events as ev
    from ledgerline.sources.files import publish_dataset
    df = spark.createDataFrame([(1, datetime(2024, 1, 2, tzinfo=timezone.utc)), (2, datetime(2024, 1, 3, tzinfo=timezone.utc))],
                               "user_id BIGINT, event_time TIMESTAMP")
    firsts = ev.first_activity(df.where("user_id = 1"))
    attached = {r.user_id: r.day_0 for r in ev.attach_cohort(df, firsts).collect()}
    assert attached[1].isoformat() == "2024-01-02" and attached[2] is None
    publish_dataset(df, f"file://{tmp_path}/out", fmt="json")
    assert spark.read.json(f"file://{tmp_path}/out").count() == 2


def test_named_files_go_where_spark_would_write(spark, tmp_path):
    df = spark.createDataFrame([("a/b.csv", "one"), (None, "none"), ("c.csv", "é")], "name STRING, text STRING")
    for number, root in enumerate((f"file:{tmp_path}/0", f"file://{tmp_path}/1", f"{tmp_path}/2")):
        assert len(write_named_files(df, root, [("name", "text")]).collect()) == 2
        assert (tmp_path / str(number) / "a" / "b.csv").read_text() == "one"
        assert (tmp_path / str(number) / "c.csv").read_text(encoding="utf-8") == "é"


def test_store_addresses(spark):
    assert qualified(spark, "s3a://bucket/out") == "s3a://bucket/out"
    assert qualified(spark, "/data/out") == "file:/data/out"
    assert arrow_location("s3a://bucket/out/") == "s3://bucket/out"
    assert arrow_location("hdfs://name:8020/out") == "hdfs://name:8020/out"
    assert arrow_location("file:///data/out") == arrow_location("file:/data/out") == "/data/out"
