"""Windows cut into ranges give the same answers as a plain window."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators import audit as au
from ledgerline.operators import objects as ob
from ledgerline.operators import skew


def test_previous_row_across_buckets_matches_lag(spark, sf001):
    versions = spark.read.parquet(f"{sf001}/account_versions.parquet")
    by_user = Window.partitionBy("user_id").orderBy("version_id")
    expected = versions.select("version_id", F.lag("version_id").over(by_user), F.lag("email").over(by_user))
    got = skew.with_previous(versions, "user_id", "version_id", ["email"], bucket_width=64)
    got = got.select("version_id", "_prev_version_id", "_prev_email")
    assert sorted(got.collect()) == sorted(expected.collect())


def test_audit_with_every_user_split_matches_unsplit(spark, sf001):
    versions = spark.read.parquet(f"{sf001}/account_versions.parquet")
    split = au.field_changes(versions, bucket_width=16).collect()
    whole = au.field_changes(versions, bucket_width=10 ** 9).collect()
    assert sorted(split) == sorted(whole)


def test_ranks_of_a_hot_key_match_row_number(spark):
    rows = [(i, "hot" if i % 3 else f"k{i % 7}", i * 37 % 5000, False) for i in range(3000)]
    df = (spark.createDataFrame(rows, "version_id BIGINT, key STRING, s INT, is_delete_marker BOOLEAN")
          .withColumn("last_modified", F.timestamp_seconds(F.col("s") * 60)).drop("s"))
    by_key = Window.partitionBy("key").orderBy(F.desc("last_modified"), F.desc("version_id"))
    expected = df.select("version_id", F.row_number().over(by_key).alias("r"))
    got = ob.version_history(df, bucket_seconds=3600).select("version_id", "version_rank")
    assert sorted(got.collect()) == sorted(expected.collect())


def test_rows_without_a_key_form_one_history(spark):
    df = spark.createDataFrame([(None, 1, "a"), (None, 90, "b"), ("u", 50, "c"), (None, 91, "d")],
                               "user_id string, version_id bigint, email string")
    got = skew.with_previous(df, "user_id", "version_id", ["email"], bucket_width=10)
    assert {r.email: r._prev_email for r in got.collect()} == {"a": None, "b": "a", "c": None, "d": "b"}
