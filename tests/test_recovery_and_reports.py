"""Hand-worked cases of jobs that restore, republish, merge and recommend."""

from datetime import date, datetime

from pyspark.sql import functions as F
from ledgerline.operators import objects as ob
from ledgerline.operators import relay as rl
from ledgerline.operators import retail as rt
from ledgerline.plans import retail
from ledgerline.sources.files import write_table
from ledgerline.sources.tables import add_new_rows


def test_restored_bucket_needs_no_second_restore(spark, sf001):
    versions = spark.read.parquet(f"{sf001}/object_versions.parquet")
    moment = "2024-01-15 00:00:00"
    actions = ob.restore_actions(versions, moment)
    after = ob.apply_object_changes(versions, actions.where("action = 'restore'"), actions.where("action = 'delete'"),
                                    "2024-03-01 00:00:00").cache()
    assert actions.count() > 0 and ob.restore_actions(after, moment).count() == 0
    then = versions.where("last_modified <= timestamp'2024-01-15 00:00:00'")
    assert (sorted((r.key, r.body) for r in ob.current_objects(after).collect())
            == sorted((r.key, r.body) for r in ob.current_objects(then).collect()))


def test_lost_logins_are_found_by_id(spark):
    outbox = spark.createDataFrame([(1, True), (2, True), (3, False), (4, None)], "id bigint, sent_to_kafka boolean")
    assert [r.id for r in rl.lost(outbox, spark.createDataFrame([(1,), (None,)], "id bigint")).collect()] == [2]


def test_repeated_load_adds_no_row(spark, tmp_path):
    options = {"path": str(tmp_path / "logins")}
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, username string")
    assert add_new_rows(rows.limit(1), "id", "parquet", options).count() == 1
    assert add_new_rows(rows, "id", "parquet", options).count() == 2
    assert add_new_rows(rows, "id", "parquet", options).count() == 2


def test_stored_files_are_sorted(spark, tmp_path):
    rows = spark.range(1000).select((F.col("id") % 3).alias("day"), F.hash("id").alias("t"))
    write_table(rows, str(tmp_path / "t"), ["day"], sort_by=["t"])
    stored = spark.read.parquet(str(tmp_path / "t")).select("day", "t", F.input_file_name().alias("file")).collect()
    for name in {r.file for r in stored}:
        own = [r.t for r in stored if r.file == name]
        assert own == sorted(own)
    assert len(stored) == 1000


def test_scores_count_who_is_strictly_worse(spark):
    rows = [("a", date(2024, 1, 1), 1, 5.0), ("b", date(2024, 1, 3), 1, 5.0), (None, None, 4, 1.0),
            ("d", date(2024, 1, 3), 2, 9.0)]
    measures = spark.createDataFrame(rows, "customer_id string, last_date date, frequency bigint, monetary double")
    assert {tuple(r) for r in rt.score_customers(measures).collect()} == {
        ("a", 2, 1, 5.0, 2, 1, 2), ("b", 0, 1, 5.0, 3, 1, 2), (None, None, 4, 1.0, 1, 4, 1), ("d", 0, 2, 9.0, 3, 3, 4)}


def test_recommendations_beat_the_most_sold_items(spark, sf001):
    clean = retail.clean_retail(spark, sf001).where("customer_id is not null and item is not null").cache()
    before, after = clean.where("transaction_date < '2024-07-01'"), clean.where("transaction_date >= '2024-07-01'")
    found = rt.recommend_items(clean, "2024-07-01").cache()
    counts = found.groupBy("customer_id").agg(F.count_distinct("item").alias("n"), F.max("rank").alias("k")).collect()
    assert len(counts) == before.select("customer_id").distinct().count() and {(r.n, r.k) for r in counts} == {(5, 5)}
    popular = before.groupBy("item").count().orderBy(F.desc("count"), "item").limit(5).select("item")
    known = after.join(before.select("customer_id").distinct(), "customer_id")
    by_default = known.join(popular, "item").select("customer_id").distinct().count()
    assert known.join(found, ["customer_id", "item"]).select("customer_id").distinct().count() >= 2 * by_default
    few = clean.limit(3).withColumn("item", F.lit("only"))
    assert {r.item for r in rt.recommend_items(few, "2030-01-01").collect()} == {"only"}
    assert rt.recommend_items(clean, "1990-01-01").collect() == []
