"""Laws that hold between the jobs' results on the stored tables."""

from pyspark.sql import functions as F

from ledgerline.operators import archive as ar
from ledgerline.operators import events as ev
from ledgerline.plans import archive, events
from ledgerline.plans.archive import run_archive


def test_cohort_sizes_add_up_to_all_users(spark, sf001):
    users = spark.read.parquet(f"{sf001}/user_events.parquet").select("user_id").distinct().count()
    total = events.cohort_sizes(spark, sf001).agg(F.sum("users")).first()[0]
    assert total == users


def test_merged_daily_users_cover_every_type(spark, sf001):
    merged = {r.event_date: r.unique_users for r in events.daily_unique_users_merged(spark, sf001).collect()}
    per_type = events.daily_event_rollup(spark, sf001).groupBy("event_date").agg(F.max("unique_users").alias("m"))
    for r in per_type.collect():
        assert merged[r.event_date] >= r.m


def test_per_user_archiving_is_a_subset_and_a_second_run_archives_nobody(spark, sf001, tmp_path):
    by_document = set(archive.archive_inactive_users(spark, sf001).first().archived_user_ids)
    by_user = set(archive.archive_inactive_users_by_user(spark, sf001).first().archived_user_ids)
    assert by_user <= by_document and by_user
    docs = spark.read.parquet(f"{sf001}/activity_docs.parquet")
    first_archive = spark.read.parquet(f"{sf001}/archive_docs.parquet")
    run_archive(spark, docs, first_archive, archive.AS_OF, str(tmp_path / "a1"), str(tmp_path / "r1"))
    second = run_archive(spark, docs, spark.read.parquet(str(tmp_path / "a1")), archive.AS_OF,
                         str(tmp_path / "a2"), str(tmp_path / "r2")).first()
    assert second.archived_users_count == 0
    unchanged = ar.upsert_actions(ar.chosen_documents(docs, archive.AS_OF), spark.read.parquet(str(tmp_path / "a1")))
    assert unchanged.where(F.col("action") != "unchanged").count() == 0


def test_retention_never_exceeds_cohorts(spark, sf001):
    rows = events.retention_7d(spark, sf001).collect()
    assert all(r.returned_in_7_days <= r.total_users_day_0 for r in rows)
    assert sum(r.total_users_day_0 for r in rows) == \
        ev.first_activity(spark.read.parquet(f"{sf001}/user_events.parquet")).count()
