"""Audit jobs over the users write history (``account_versions``) and the
existing field-level audit log (``audit_trail``)."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline.functions.time import date_literal
from ledgerline.operators import audit as au
from ledgerline.operators.numbering import number_rows
from ledgerline.session import new_run_dir
from ledgerline.sources.commits import publish, published, read_published
from ledgerline.sources.files import (CSV_WRITE_OPTIONS, checkpoint_table, path_exists,
                                      write_single_csv, write_table, write_text_file)
from ledgerline.sources.tables import read_table, with_defaults

VERSIONS = "account_versions"
AUDIT = "audit_trail"
EXPORT_AS_OF = "2024-07-01 03:00:00"
EXPORT_COLUMNS = ["audit_id", "user_id", "changed_at", "changed_by", "field_changed", "old_value", "new_value"]


def current_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current users table: each user's latest write."""
    return au.current_users(read_table(spark, tables_dir, VERSIONS))


CURRENT_USERS_SQL = """
SELECT user_id, w.name, w.email, w.role, w.updated_at FROM (
  SELECT user_id, arg_max({'name': name, 'email': email, 'role': role, 'updated_at': updated_at}, version_id) AS w
  FROM account_versions GROUP BY user_id)
"""


def apply_writes(spark: SparkSession, versions: DataFrame, root: str, log: DataFrame | None = None) -> DataFrame:
    """Publish the users snapshot and the writes' audit rows together; the audit table.

    Under ``root`` live the tables ``users`` and ``users_audit``.  A run that
    stops halfway leaves both as they were.  Audit rows that the table already
    has (same version and field) are not added again, so running over the same
    writes twice adds nothing; new rows go on with its ids, by version and, within
    a write, in the order of ``AUDITED_FIELDS``.  An audit table that doesn't exist
    yet begins with the rows of ``log``, ids included.
    """
    run = f"{root}/{uuid.uuid4().hex}"
    write_table(au.current_users(versions), f"{run}/users")
    held = published(spark, root).get("users_audit", [])
    audit, last_id = au.field_changes(versions), 0
    if not held and log is not None:
        schema = StructType([*audit.schema, StructField("audit_id", LongType())])
        write_table(with_defaults(log, schema, {}), f"{run}/log")
        held = [f"{run}/log"]
    if held:
        known = spark.read.parquet(*held)
        audit = audit.join(known.select("version_id", "field_changed"), ["version_id", "field_changed"], "left_anti")
        last_id = known.agg(F.max("audit_id")).first()[0] or 0
    place = F.array_position(F.lit(list(au.AUDITED_FIELDS)), F.col("field_changed"))
    write_table(number_rows(audit, ["version_id", place], "audit_id", last_id + 1), f"{run}/users_audit")
    publish(spark, root, {"users": [f"{run}/users"], "users_audit": [*held, f"{run}/users_audit"]})
    return read_published(spark, root, "users_audit")


def audited_user_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit rows of every changing write, with the new users snapshot written."""
    versions = read_table(spark, tables_dir, VERSIONS)
    return apply_writes(spark, versions, new_run_dir(spark, "audited-update")).select(*au.AUDIT_COLUMNS)


AUDITED_USER_UPDATE_SQL = """
WITH v AS (
  SELECT *, lag(name) OVER w AS p_name, lag(email) OVER w AS p_email, lag(role) OVER w AS p_role,
         lag(version_id) OVER w AS p_version
  FROM account_versions WINDOW w AS (PARTITION BY user_id ORDER BY version_id)
)
SELECT version_id, user_id, updated_at AS changed_at, changed_by, 'name' AS field_changed, p_name AS old_value, name AS new_value
FROM v WHERE p_version IS NOT NULL AND p_name IS DISTINCT FROM name
UNION ALL
SELECT version_id, user_id, updated_at, changed_by, 'email', p_email, email
FROM v WHERE p_version IS NOT NULL AND p_email IS DISTINCT FROM email
UNION ALL
SELECT version_id, user_id, updated_at, changed_by, 'role', p_role, role
FROM v WHERE p_version IS NOT NULL AND p_role IS DISTINCT FROM role
"""


def extend_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored audit log with the changes of all writes added, published together with the users table."""
    versions, log = read_table(spark, tables_dir, VERSIONS), read_table(spark, tables_dir, AUDIT)
    return apply_writes(spark, versions, new_run_dir(spark, "audit-log"), log).select(*EXPORT_COLUMNS)


EXTEND_AUDIT_LOG_SQL = f"""
SELECT audit_id, user_id, changed_at, changed_by, field_changed, old_value, new_value FROM audit_trail
UNION ALL
SELECT (SELECT coalesce(max(audit_id), 0) FROM audit_trail)
         + row_number() OVER (ORDER BY version_id, list_position(['name', 'email', 'role'], field_changed)),
       user_id, changed_at, changed_by, field_changed, old_value, new_value
FROM ({AUDITED_USER_UPDATE_SQL})
"""


def field_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily audited changes per field and users affected."""
    return au.change_counts(au.field_changes(read_table(spark, tables_dir, VERSIONS)))


FIELD_CHANGE_COUNTS_SQL = f"""
SELECT CAST(changed_at AS DATE) AS change_date, field_changed, count(*) AS changes,
       count(DISTINCT user_id) AS users
FROM ({AUDITED_USER_UPDATE_SQL}) GROUP BY 1, 2
"""


def export_name(run_time: datetime) -> str:
    """File name of the export run at ``run_time``."""
    return f"users_audit_export_{run_time:%Y%m%d_%H%M}.csv"


def _as_datetime(value: str | datetime) -> datetime:
    return value if isinstance(value, datetime) else datetime.fromisoformat(value)


def export_previous_day(spark: SparkSession, audit: DataFrame, as_of: str | datetime, out_dir: str) -> DataFrame:
    """Write yesterday's audit rows (relative to ``as_of``) as one headed CSV."""
    run_time = _as_datetime(as_of)
    rows = au.previous_day_rows(audit, "changed_at", run_time).select(*EXPORT_COLUMNS)
    write_single_csv(rows, f"{out_dir}/{export_name(run_time)}")
    return rows


def daily_audit_export(spark: SparkSession, tables_dir: str, as_of: str = EXPORT_AS_OF) -> DataFrame:
    """Yesterday's audit rows, exported as users_audit_export_<run time>.csv."""
    audit = read_table(spark, tables_dir, AUDIT)
    return export_previous_day(spark, audit, as_of, f"{new_run_dir(spark, 'audit-export')}/exports")


DAILY_AUDIT_EXPORT_SQL = """
SELECT audit_id, user_id, changed_at, changed_by, field_changed, old_value, new_value FROM audit_trail
WHERE changed_at >= TIMESTAMP '2024-06-30 00:00:00' AND changed_at < TIMESTAMP '2024-07-01 00:00:00'
"""


def backfill_exports(spark: SparkSession, audit: DataFrame, first_day: str | date, last_day: str | date,
                     out_dir: str, run_hour: int = 3) -> DataFrame:
    """Run the daily export for every day of a range, one CSV per day.

    One distributed job writes every day's rows, clustered by day; each day's
    single part file is then renamed to the name its daily run would have
    given it (the day after, at ``run_hour``).  Days without rows get a
    header-only file.  Each day's file is replaced on its own, so rerunning
    a day touches no other day.  Returns (export_date, rows) for every day.
    """
    first = date.fromisoformat(str(first_day))
    last = date.fromisoformat(str(last_day))
    day = F.to_date("changed_at")
    in_range = audit.where((F.col("changed_at") >= date_literal(first).cast("timestamp_ntz"))
                           & (F.col("changed_at") < date_literal(last + timedelta(days=1)).cast("timestamp_ntz")))
    staging = f"{out_dir}/._backfill_staging"
    (in_range.select(*EXPORT_COLUMNS, day.alias("export_date"))
     .repartition("export_date").write.mode("overwrite").partitionBy("export_date")
     .options(**CSV_WRITE_OPTIONS).csv(staging))
    counts = checkpoint_table(spark, in_range.groupBy(day.alias("export_date"))
                              .agg(F.count(F.lit(1)).alias("rows")), f"{out_dir}/._backfill_counts")
    fs_rename = _Renamer(spark)
    header = ",".join(EXPORT_COLUMNS) + "\n"

    def publish_day(d: date) -> None:
        target = f"{out_dir}/{export_name(datetime(d.year, d.month, d.day, run_hour) + timedelta(days=1))}"
        if not fs_rename.publish(f"{staging}/export_date={d.isoformat()}", target):
            write_text_file(spark, target, header)

    # Publishing is one metadata call per day; issue them concurrently.
    with ThreadPoolExecutor(max_workers=16) as pool:
        list(pool.map(publish_day, [first + timedelta(days=i) for i in range((last - first).days + 1)]))
    fs_rename.drop(staging)
    days = spark.sql(f"SELECT explode(sequence(DATE'{first}', DATE'{last}', INTERVAL 1 DAY)) AS export_date")
    return (days.join(counts, "export_date", "left")
            .select("export_date", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
            .orderBy("export_date"))


class _Renamer:
    """Renames single part files into place through the Hadoop file system."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.jvm = spark.sparkContext._jvm
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        hpath = self.jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.conf), hpath

    def publish(self, folder: str, target: str) -> bool:
        fs, hfolder = self._fs(folder)
        if not fs.exists(hfolder):
            return False
        parts = [s.getPath() for s in fs.listStatus(hfolder) if s.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file in {folder}, found {len(parts)}")
        tfs, htarget = self._fs(target)
        if tfs.exists(htarget):
            tfs.delete(htarget, False)
        return bool(fs.rename(parts[0], htarget))

    def drop(self, folder: str) -> None:
        fs, hfolder = self._fs(folder)
        fs.delete(hfolder, True)


def audit_export_backfill(spark: SparkSession, tables_dir: str, first_day: str = "2024-01-01",
                          last_day: str = "2024-06-30") -> DataFrame:
    """Daily audit exports for every day of a range; rows per day."""
    audit = read_table(spark, tables_dir, AUDIT)
    return backfill_exports(spark, audit, first_day, last_day, f"{new_run_dir(spark, 'audit-backfill')}/exports")


AUDIT_EXPORT_BACKFILL_SQL = """
SELECT CAST(d AS DATE) AS export_date, count(a.audit_id) AS rows
FROM range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 DAY) t(d)
LEFT JOIN audit_trail a ON CAST(a.changed_at AS DATE) = CAST(t.d AS DATE)
GROUP BY 1 ORDER BY 1
"""


def audit_latest_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's latest recorded value of every audited field."""
    return au.latest_values(read_table(spark, tables_dir, AUDIT))


AUDIT_LATEST_VALUES_SQL = """
SELECT user_id, field_changed, last.v AS latest_value, last.t AS last_changed_at, change_count FROM (
  SELECT user_id, field_changed, arg_max({'v': new_value, 't': changed_at}, (changed_at, audit_id)) AS last,
         count(*) AS change_count
  FROM audit_trail GROUP BY 1, 2)
"""

# A maintenance run over the users table: fold role case, trim names, then
# give users whose folded role is 'user' and whose e-mail has capitals a
# lower-case e-mail.  The third statement depends on the first one's writes.
MAINTENANCE_STATEMENTS = (
    au.Statement("role <> lower(role)", {"role": "lower(role)"}),
    au.Statement("name <> trim(name)", {"name": "trim(name)"}),
    au.Statement("role = 'user' AND email <> lower(email)", {"email": "lower(email)"}),
)


def ordered_statement_replay(spark: SparkSession, tables_dir: str,
                             statements=MAINTENANCE_STATEMENTS, as_of: str = "2024-07-01 00:00:00",
                             actor: str = "maintenance") -> DataFrame:
    """Apply ordered UPDATE statements to the current users; their audit rows."""
    users = au.current_users(read_table(spark, tables_dir, VERSIONS))
    run = new_run_dir(spark, "statement-replay")
    new_users, audit = au.replay_statements(users, statements, as_of, actor)
    write_table(new_users, f"{run}/users")
    return checkpoint_table(spark, audit, f"{run}/users_audit")


def audit_log_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the stored audit log with the audit derived from the write history."""
    derived = au.field_changes(read_table(spark, tables_dir, VERSIONS))
    return au.reconcile_logs(derived, read_table(spark, tables_dir, AUDIT))


AUDIT_LOG_RECONCILIATION_SQL = f"""
WITH d AS (
  SELECT user_id, field_changed, changed_at, old_value, new_value, count(*) AS derived_rows
  FROM ({AUDITED_USER_UPDATE_SQL}) GROUP BY ALL
), l AS (
  SELECT user_id, field_changed, changed_at, old_value, new_value, count(*) AS log_rows
  FROM audit_trail GROUP BY ALL
)
SELECT CASE WHEN d.user_id IS NOT NULL THEN d.user_id ELSE l.user_id END AS user_id,
       CASE WHEN d.user_id IS NOT NULL THEN d.field_changed ELSE l.field_changed END AS field_changed,
       CASE WHEN d.user_id IS NOT NULL THEN d.changed_at ELSE l.changed_at END AS changed_at,
       CASE WHEN d.user_id IS NOT NULL THEN d.old_value ELSE l.old_value END AS old_value,
       CASE WHEN d.user_id IS NOT NULL THEN d.new_value ELSE l.new_value END AS new_value,
       coalesce(d.derived_rows, 0) AS derived_rows, coalesce(l.log_rows, 0) AS log_rows,
       CASE WHEN coalesce(d.derived_rows, 0) = coalesce(l.log_rows, 0) THEN 'matched'
            WHEN d.derived_rows IS NULL THEN 'only_in_log' WHEN l.log_rows IS NULL THEN 'only_derived'
            ELSE 'count_mismatch' END AS status
FROM d FULL OUTER JOIN l
  ON d.user_id = l.user_id AND d.field_changed = l.field_changed AND d.changed_at = l.changed_at
 AND d.old_value IS NOT DISTINCT FROM l.old_value AND d.new_value IS NOT DISTINCT FROM l.new_value
"""


def users_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which name, email and role each user had in which period, stored as a table."""
    history = au.users_history(read_table(spark, tables_dir, VERSIONS))
    return checkpoint_table(spark, history, f"{new_run_dir(spark, 'users-history')}/history")


USERS_HISTORY_SQL = """
WITH w AS (
  SELECT *, lag({'n': name, 'e': email, 'r': role}) OVER u AS before, row_number() OVER u AS n FROM account_versions
  WINDOW u AS (PARTITION BY user_id ORDER BY version_id)
)
SELECT version_id, user_id, name, email, role, updated_at AS valid_from, lead(updated_at) OVER u AS valid_to,
       lead(version_id) OVER u IS NULL AS is_current
FROM w WHERE n = 1 OR name IS DISTINCT FROM before.n OR email IS DISTINCT FROM before.e OR role IS DISTINCT FROM before.r
WINDOW u AS (PARTITION BY user_id ORDER BY version_id)
"""
