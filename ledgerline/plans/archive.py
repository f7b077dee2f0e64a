"""Archive jobs over ``activity_docs`` and ``archive_docs``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import archive as ar
from ledgerline.session import new_run_dir
from ledgerline.sources.files import checkpoint_table, write_single_json_once, write_table
from ledgerline.sources.tables import read_table

DOCS = "activity_docs"
ARCHIVE = "archive_docs"
AS_OF = "2024-02-04 12:00:00"
REPORT_SCHEMA = "date STRING, archived_users_count BIGINT, archived_user_ids ARRAY<BIGINT>"


def inactive_candidates(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Documents that pass the inactivity test at ``as_of``."""
    return ar.inactive_candidates(read_table(spark, tables_dir, DOCS), as_of)


INACTIVE_CANDIDATES_SQL = """
SELECT _id, user_id, event_time, user_info.registration_date AS registration_date FROM activity_docs
WHERE user_info.registration_date < TIMESTAMPTZ '2024-01-05 12:00:00+00'
  AND event_time < TIMESTAMPTZ '2024-01-21 12:00:00+00'
"""


def inactive_candidates_by_user(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Users inactive as a whole at ``as_of``."""
    return ar.inactive_users(read_table(spark, tables_dir, DOCS), as_of)


INACTIVE_CANDIDATES_BY_USER_SQL = """
SELECT user_id, max(event_time) AS last_event_time, min(user_info.registration_date) AS registration_date
FROM activity_docs WHERE user_id IS NOT NULL GROUP BY user_id
HAVING max(event_time) < TIMESTAMPTZ '2024-01-21 12:00:00+00'
   AND min(user_info.registration_date) < TIMESTAMPTZ '2024-01-05 12:00:00+00'
"""


def archive_upsert_actions(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per candidate user: the chosen document and insert, replace or unchanged."""
    docs = read_table(spark, tables_dir, DOCS)
    archive = read_table(spark, tables_dir, ARCHIVE)
    return ar.upsert_actions(ar.chosen_documents(docs, as_of), archive).select("user_id", "_id", "action")


_CHOSEN_SQL = """
WITH c AS (
  SELECT * FROM activity_docs
  WHERE user_id IS NOT NULL AND user_info.registration_date < TIMESTAMPTZ '2024-01-05 12:00:00+00'
    AND event_time < TIMESTAMPTZ '2024-01-21 12:00:00+00' {extra}
), chosen AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, _id DESC) AS rn FROM c)
  WHERE rn = 1
)
SELECT n.user_id, n._id,
  CASE WHEN a.user_id IS NULL THEN 'insert'
       WHEN n._id IS DISTINCT FROM a._id OR n.event_type IS DISTINCT FROM a.event_type
         OR n.event_time IS DISTINCT FROM a.event_time OR (n.user_info IS NULL) <> (a.user_info IS NULL)
         OR n.user_info.registration_date IS DISTINCT FROM a.user_info.registration_date
         OR n.user_info.country IS DISTINCT FROM a.user_info.country
         OR n.user_info.plan IS DISTINCT FROM a.user_info.plan
         OR n.device IS DISTINCT FROM a.device OR n.session_ms IS DISTINCT FROM a.session_ms THEN 'replace'
       ELSE 'unchanged' END AS action
FROM chosen n LEFT JOIN archive_docs a ON n.user_id = a.user_id
"""

ARCHIVE_UPSERT_ACTIONS_SQL = _CHOSEN_SQL.format(extra="")


def run_archive(spark: SparkSession, docs: DataFrame, archive: DataFrame, as_of: str | datetime,
                archive_out: str, report_dir: str, scope: str = "document",
                work_dir: str | None = None) -> DataFrame | None:
    """One archive run: write the next archive and the dated report once.

    Skips everything, report included, when the source is empty (returns
    None).  The actions are materialised once and feed both outputs.  An
    existing report for the date is left untouched; the archive is still
    written.  Source documents are only read.
    """
    if docs.isEmpty():
        return None
    actions = ar.upsert_actions(ar.chosen_documents(docs, as_of, scope), archive)
    if work_dir:
        actions = checkpoint_table(spark, actions, f"{work_dir}/actions")
    write_table(ar.next_archive(archive, actions, as_of), archive_out)
    report = ar.archive_report(actions, as_of)
    day = str(as_of)[:10]
    write_single_json_once(report, f"{report_dir}/{day}.json")
    return report


def _archive_job(spark: SparkSession, tables_dir: str, as_of: str, scope: str) -> DataFrame:
    run = new_run_dir(spark, f"archive-{scope}")
    docs = read_table(spark, tables_dir, DOCS)
    archive = read_table(spark, tables_dir, ARCHIVE)
    report = run_archive(spark, docs, archive, as_of, f"{run}/archive", f"{run}/reports", scope, run)
    if report is None:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return report


def archive_inactive_users(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Archive run with the per-document inactivity test; the dated report row."""
    return _archive_job(spark, tables_dir, as_of, "document")


def archive_inactive_users_by_user(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Archive run that only archives users inactive as a whole."""
    return _archive_job(spark, tables_dir, as_of, "user")


def next_archive(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The archive after one run."""
    docs = read_table(spark, tables_dir, DOCS)
    archive = read_table(spark, tables_dir, ARCHIVE)
    actions = ar.upsert_actions(ar.chosen_documents(docs, as_of), archive)
    return ar.next_archive(archive, actions, as_of)


_REPORT_SQL = """
SELECT '2024-02-04' AS date, count(*) FILTER (WHERE action IN ('insert', 'replace')) AS archived_users_count,
       coalesce(list_sort(list(user_id) FILTER (WHERE action IN ('insert', 'replace'))), []) AS archived_user_ids
FROM ({actions})
"""
ARCHIVE_INACTIVE_USERS_SQL = _REPORT_SQL.format(actions=ARCHIVE_UPSERT_ACTIONS_SQL)
ARCHIVE_INACTIVE_USERS_BY_USER_SQL = _REPORT_SQL.format(actions=_CHOSEN_SQL.format(
    extra=f"AND user_id IN (SELECT user_id FROM ({INACTIVE_CANDIDATES_BY_USER_SQL}))"))

NEXT_ARCHIVE_SQL = f"""
WITH chosen AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, _id DESC) AS rn
    FROM activity_docs
    WHERE user_id IS NOT NULL AND user_info.registration_date < TIMESTAMPTZ '2024-01-05 12:00:00+00'
      AND event_time < TIMESTAMPTZ '2024-01-21 12:00:00+00')
  WHERE rn = 1
), written AS (
  SELECT c.* FROM chosen c JOIN ({ARCHIVE_UPSERT_ACTIONS_SQL}) a USING (user_id)
  WHERE a.action IN ('insert', 'replace')
)
SELECT user_id, _id, event_type, event_time, user_info, device, session_ms,
       TIMESTAMPTZ '2024-02-04 12:00:00+00' AS archived_at FROM written
UNION ALL
SELECT user_id, _id, event_type, event_time, user_info, device, session_ms, archived_at FROM archive_docs
WHERE user_id NOT IN (SELECT user_id FROM written)
"""
