import csv
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import audit as au
from ledgerline.plans import audit as audit_jobs
from ledgerline.plans.audit import apply_writes, backfill_exports, export_previous_day
from ledgerline.sources.commits import read_published
from ledgerline.sources.files import read_csv, write_table

USERS = "user_id INT, name STRING, email STRING, role STRING, updated_at TIMESTAMP_NTZ"
VERSIONS = ("version_id BIGINT, user_id BIGINT, updated_at TIMESTAMP_NTZ, name STRING, email STRING, "
            "role STRING, changed_by STRING")


def test_ordered_statements_see_earlier_writes(spark):
    # Made-up team: trainees are promoted, then everyone in the new role gets a shared mailbox.
    start = datetime(2023, 5, 1)
    team = [(10, "Ada", None, "trainee", start), (11, "Bo", "bo@team.test", "trainee", start),
            (12, "Cy", "cy@team.test", "editor", start), (13, "Di", "di@team.test", None, start)]
    statements = [au.Statement("role = 'trainee' and email is not null", {"role": "'editor'"}),
                  au.Statement("role = 'editor'", {"email": "concat(lower(name), '+desk@team.test')"}),
                  au.Statement("role = 'editor' and user_id > 11", {"role": "null"}),
                  au.Statement("role = 'nobody'", {"name": "'unused'"})]
    after, audit = au.replay_statements(spark.createDataFrame(team, USERS), statements, "2023-06-01 08:30:00", "ops",
                                        key="user_id")
    changes = {(r.statement_no, r.user_id): (r.field_changed, r.old_value, r.new_value) for r in audit.collect()}
    assert changes == {(1, 11): ("role", "trainee", "editor"), (2, 11): ("email", "bo@team.test", "bo+desk@team.test"),
                       (2, 12): ("email", "cy@team.test", "cy+desk@team.test"), (3, 12): ("role", "editor", None)}
    assert {r.user_id for r in after.collect() if r.updated_at != start} == {11, 12}


def test_field_changes_are_null_safe_and_skip_noops(spark):
    t = datetime(2024, 1, 1)
    versions = spark.createDataFrame([
        (1, 7, t, "Ann", None, "user", "a"),
        (2, 7, t, "Ann", "ann@x", "user", "a"),      # NULL -> value
        (3, 7, t, "Ann", "ann@x", "user", "b"),      # no change (time only)
        (4, 7, t, "Ann ", None, "User", "c"),        # space, NULL, case
        (5, 8, t, None, None, None, "a"),            # insert only
        (6, 8, t, None, None, None, "a"),            # NULL -> NULL
    ], VERSIONS)
    rows = sorted((r.version_id, r.field_changed, r.old_value, r.new_value)
                  for r in au.field_changes(versions).collect())
    assert rows == [(2, "email", None, "ann@x"), (4, "email", "ann@x", None),
                    (4, "name", "Ann", "Ann "), (4, "role", "user", "User")]
    current = {r.user_id: r for r in au.current_users(versions).collect()}
    assert current[7].name == "Ann " and current[7].email is None


def test_replaying_audit_rebuilds_current_users(spark, sf001):
    versions = spark.read.parquet(f"{sf001}/account_versions.parquet")
    firsts = versions.groupBy("user_id").agg(F.min_by(F.struct("name", "email", "role"), "version_id").alias("f"))
    audit = au.field_changes(versions)
    last = audit.groupBy("user_id", "field_changed").agg(F.max_by("new_value", "version_id").alias("v"))
    rebuilt = {}
    for r in firsts.collect():
        rebuilt[r.user_id] = {"name": r.f.name, "email": r.f.email, "role": r.f.role}
    for r in last.collect():
        rebuilt[r.user_id][r.field_changed] = r.v
    current = {r.user_id: {"name": r.name, "email": r.email, "role": r.role}
               for r in au.current_users(versions).collect()}
    assert rebuilt == current


AUDIT = ("audit_id BIGINT, user_id BIGINT, changed_at TIMESTAMP_NTZ, changed_by STRING, field_changed STRING, "
         "old_value STRING, new_value STRING")


def test_export_keeps_nulls_empty_text_quotes_and_microseconds(spark, tmp_path):
    audit = spark.createDataFrame([
        (1, 1, datetime(2024, 6, 30, 0, 0, 0), "u", "name", None, ""),
        (2, 1, datetime(2024, 6, 30, 23, 59, 59, 999999), "u", "name", 'say "hi", ok', " trailing "),
        (3, 1, datetime(2024, 7, 1, 0, 0, 0), "u", "role", "a", "b"),          # today: not exported
        (4, 1, datetime(2024, 6, 29, 23, 59, 59, 999999), "u", "role", "a", "b"),  # two days ago
    ], AUDIT)
    rows = export_previous_day(spark, audit, "2024-07-01 03:00:00", str(tmp_path))
    assert sorted(r.audit_id for r in rows.collect()) == [1, 2]
    path = tmp_path / "users_audit_export_20240701_0300.csv"
    with open(path, newline="") as fh:
        lines = list(csv.reader(fh))
    assert lines[0] == ["audit_id", "user_id", "changed_at", "changed_by", "field_changed", "old_value", "new_value"]
    text = path.read_text().splitlines()
    assert text[1] == '1,1,2024-06-30 00:00:00.000000,u,name,,""'   # NULL is bare, empty text is quoted
    back = read_csv(spark, str(path), AUDIT).orderBy("audit_id").collect()
    assert back[1].changed_at == datetime(2024, 6, 30, 23, 59, 59, 999999)
    assert back[1].old_value == 'say "hi", ok' and back[1].new_value == " trailing "


def test_backfill_writes_header_only_files_for_empty_days(spark, tmp_path):
    audit = spark.createDataFrame([(1, 1, datetime(2024, 1, 2, 5), "u", "name", "a", "b")], AUDIT)
    counts = {r.export_date.isoformat(): r.rows for r in
              backfill_exports(spark, audit, "2024-01-01", "2024-01-03", str(tmp_path)).collect()}
    assert counts == {"2024-01-01": 0, "2024-01-02": 1, "2024-01-03": 0}
    names = sorted(p.name for p in tmp_path.iterdir() if p.name.endswith(".csv"))
    assert names == ["users_audit_export_20240102_0300.csv", "users_audit_export_20240103_0300.csv",
                     "users_audit_export_20240104_0300.csv"]
    assert (tmp_path / names[0]).read_text().strip().count("\n") == 0
    assert (tmp_path / names[1]).read_text().strip().count("\n") == 1


def test_latest_values_treat_null_as_a_value(spark):
    audit = spark.createDataFrame([
        (1, 1, datetime(2024, 1, 1), "u", "email", None, "a@x"),
        (2, 1, datetime(2024, 1, 2), "u", "email", "a@x", None),
        (3, 1, datetime(2024, 1, 2), "u", "email", None, "tie@x"),  # tie on time: greater id wins
    ], AUDIT)
    (row,) = au.latest_values(audit).collect()
    assert (row.latest_value, row.change_count) == ("tie@x", 3)


def test_applying_the_same_writes_twice_adds_no_audit_rows(spark, sf001, tmp_path):
    versions, root = spark.read.parquet(f"{sf001}/account_versions.parquet"), str(tmp_path)
    half = apply_writes(spark, versions.where("version_id % 1000 < 500 or user_id % 2 = 0"), root).count()
    first = apply_writes(spark, versions.where("user_id % 2 = 0"), root).count()
    assert half == first > 0
    ids = [r[0] for r in read_published(spark, root, "users_audit").select("audit_id").collect()]
    assert sorted(ids) == list(range(1, first + 1))
    assert read_published(spark, root, "users").count() == versions.where("user_id % 2 = 0").select("user_id").distinct().count()


def test_log_is_the_same_however_its_writes_are_split(spark, sf001, tmp_path):
    versions, log = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("account_versions", "audit_trail"))
    middle = versions.selectExpr("percentile_disc(0.4) within group (order by version_id)").first()[0]
    rows = lambda root: sorted(map(str, read_published(spark, root, "users_audit").select(*audit_jobs.EXPORT_COLUMNS).collect()))
    once, split = str(tmp_path / "once"), str(tmp_path / "split")
    apply_writes(spark, versions, once, log)
    for part in (versions.where(F.col("version_id") <= middle), versions, versions):
        apply_writes(spark, part, split, log)
    assert rows(once) == rows(split) and len(rows(once)) > log.count()


def test_a_stopped_update_shows_neither_table(spark, tmp_path, monkeypatch):
    schema = "version_id BIGINT, user_id BIGINT, updated_at TIMESTAMP_NTZ, changed_by STRING, name STRING, email STRING, role STRING"
    rows = [(v, 1, datetime(2024, 1, v), "x", f"n{v}", None, None) for v in (1, 2, 3)]
    apply_writes(spark, spark.createDataFrame(rows[:2], schema), str(tmp_path))

    def state():
        return ([r.name for r in read_published(spark, str(tmp_path), "users").collect()],
                sorted((r.audit_id, r.new_value) for r in read_published(spark, str(tmp_path), "users_audit").collect()))

    def stop_at_audit(df, path, *args, **kwargs):
        if path.endswith("users_audit"):
            raise OSError("executor lost")
        write_table(df, path, *args, **kwargs)

    monkeypatch.setattr(audit_jobs, "write_table", stop_at_audit)
    with pytest.raises(OSError):
        apply_writes(spark, spark.createDataFrame(rows, schema), str(tmp_path))
    assert state() == (["n2"], [(1, "n2")])
    monkeypatch.undo()
    for _ in range(2):
        apply_writes(spark, spark.createDataFrame(rows, schema), str(tmp_path))
        assert state() == (["n3"], [(1, "n2"), (2, "n3")])
