from datetime import datetime, timezone

from ledgerline.operators import archive as ar
from ledgerline.plans.archive import run_archive

UTC = timezone.utc
DOCS = ("_id STRING, user_id BIGINT, event_type STRING, event_time TIMESTAMP, "
        "user_info STRUCT<registration_date: TIMESTAMP, country: STRING, plan: STRING>, device STRING, "
        "session_ms BIGINT")
ARCHIVE = DOCS.replace("_id STRING, user_id BIGINT", "user_id BIGINT, _id STRING") + ", archived_at TIMESTAMP"
AS_OF = "2024-02-04 12:00:00"
OLD_REG = datetime(2023, 6, 1, tzinfo=UTC)


def doc(i, user, event_time, reg=OLD_REG, plan="free"):
    info = None if reg == "none" else (reg, "NL", plan)
    return (f"{i:024x}", user, "login", event_time, info, "web", 100)


def test_cutoffs_are_strict_and_nulls_disqualify(spark):
    docs = spark.createDataFrame([
        doc(1, 1, datetime(2024, 1, 21, 12, tzinfo=UTC)),                              # exactly 14 days
        doc(2, 2, datetime(2024, 1, 1, tzinfo=UTC), reg=datetime(2024, 1, 5, 12, tzinfo=UTC)),  # exactly 30
        doc(3, 3, None),
        doc(4, 4, datetime(2024, 1, 1, tzinfo=UTC), reg="none"),
        doc(5, 5, datetime(2024, 1, 1, tzinfo=UTC)),
    ], DOCS)
    assert [r.user_id for r in ar.inactive_candidates(docs, AS_OF).collect()] == [5]


def test_actions_scope_and_second_run(spark, tmp_path):
    early, late = datetime(2024, 1, 1, tzinfo=UTC), datetime(2024, 1, 10, tzinfo=UTC)
    docs = spark.createDataFrame([
        doc(1, 1, early), doc(2, 1, late),                         # latest qualifying wins
        doc(3, 2, early),                                          # archived identically
        doc(4, 3, early),                                          # archived with another plan
        doc(5, 4, early), doc(6, 4, datetime(2024, 2, 3, tzinfo=UTC)),  # active user, old document
        doc(7, None, early),
    ], DOCS)
    archived_at = datetime(2024, 1, 1, tzinfo=UTC)
    archive = spark.createDataFrame([
        (2, f"{3:024x}", "login", early, (OLD_REG, "NL", "free"), "web", 100, archived_at),
        (3, f"{4:024x}", "login", early, (OLD_REG, "NL", "pro"), "web", 100, archived_at),
        (9, f"{9:024x}", "login", early, None, None, None, archived_at),
    ], ARCHIVE)
    actions = {r.user_id: (r._id, r.action) for r in
               ar.upsert_actions(ar.chosen_documents(docs, AS_OF), archive).collect()}
    assert actions == {1: (f"{2:024x}", "insert"), 2: (f"{3:024x}", "unchanged"),
                       3: (f"{4:024x}", "replace"), 4: (f"{5:024x}", "insert")}
    by_user = {r.user_id for r in ar.chosen_documents(docs, AS_OF, scope="user").collect()}
    assert by_user == {1, 2, 3}

    report = run_archive(spark, docs, archive, AS_OF, str(tmp_path / "a1"), str(tmp_path / "reports"))
    (row,) = report.collect()
    assert (row.date, row.archived_users_count, row.archived_user_ids) == ("2024-02-04", 3, [1, 3, 4])
    report_file = tmp_path / "reports" / "2024-02-04.json"
    first_text = report_file.read_text()
    new_archive = spark.read.parquet(str(tmp_path / "a1"))
    assert sorted(r.user_id for r in new_archive.collect()) == [1, 2, 3, 4, 9]
    again = run_archive(spark, docs, new_archive, AS_OF, str(tmp_path / "a2"), str(tmp_path / "reports"))
    (row2,) = again.collect()
    assert (row2.archived_users_count, row2.archived_user_ids) == (0, [])
    assert report_file.read_text() == first_text   # the existing report is left as it is


def test_empty_source_skips_the_run(spark, tmp_path):
    docs = spark.createDataFrame([], DOCS)
    archive = spark.createDataFrame([], ARCHIVE)
    assert run_archive(spark, docs, archive, AS_OF, str(tmp_path / "a"), str(tmp_path / "r")) is None
    assert not (tmp_path / "r").exists()
