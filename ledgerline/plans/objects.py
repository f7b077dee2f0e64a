"""Object-store jobs over ``object_versions`` (versions and delete markers)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import objects as ob
from ledgerline.session import new_run_dir
from ledgerline.sources.files import checkpoint_table, write_table
from ledgerline.sources.tables import read_table

VERSIONS = "object_versions"
EXPIRY_AS_OF = "2024-01-31 00:00:00"


def _versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, VERSIONS)


def current_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existing keys with their newest version and body."""
    return ob.current_objects(_versions(spark, tables_dir))


_NEWEST_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY last_modified DESC, version_id DESC) AS rn
               FROM object_versions) WHERE rn = 1
"""
CURRENT_OBJECTS_SQL = f"""
SELECT key, version_id, last_modified, size_bytes, body FROM ({_NEWEST_SQL}) WHERE NOT is_delete_marker
"""


def object_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existing keys with size and modification time."""
    return ob.object_inventory(_versions(spark, tables_dir))


OBJECT_INVENTORY_SQL = f"SELECT key, size_bytes, last_modified FROM ({_NEWEST_SQL}) WHERE NOT is_delete_marker"


def objects_exist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key ever written and whether it exists now."""
    return ob.objects_exist(_versions(spark, tables_dir))


OBJECTS_EXIST_SQL = f"SELECT key, NOT is_delete_marker AS exists_now FROM ({_NEWEST_SQL})"


def object_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions ranked newest first per key, delete markers left out."""
    return (ob.version_history(_versions(spark, tables_dir))
            .select("key", "version_id", "last_modified", "size_bytes", "version_rank"))


OBJECT_VERSION_HISTORY_SQL = """
SELECT key, version_id, last_modified, size_bytes,
       CAST(row_number() OVER (PARTITION BY key ORDER BY last_modified DESC, version_id DESC) AS INTEGER) AS version_rank
FROM object_versions WHERE NOT is_delete_marker
"""


def previous_object_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The second-newest version of every key, with its body."""
    return ob.previous_version(_versions(spark, tables_dir))


PREVIOUS_OBJECT_VERSION_SQL = f"""
SELECT h.key, h.version_id, h.last_modified, v.body FROM ({OBJECT_VERSION_HISTORY_SQL}) h
JOIN object_versions v USING (version_id) WHERE version_rank = 2
"""


def expire_object_versions(spark: SparkSession, tables_dir: str, as_of: str = EXPIRY_AS_OF) -> DataFrame:
    """Which versions the 3-day expiry removes; the kept ones become the new table."""
    marked = ob.expire_versions(_versions(spark, tables_dir), as_of)
    run = new_run_dir(spark, "object-expiry")
    checkpoint_table(spark, marked.where(~F.col("expired")).drop("expired"), f"{run}/object_versions")
    return marked.select("version_id", "key", "expired")


EXPIRE_OBJECT_VERSIONS_SQL = """
SELECT version_id, key, last_modified + INTERVAL 3 DAY <= TIMESTAMPTZ '2024-01-31 00:00:00+00' AS expired
FROM object_versions
"""


def read_objects_by_glob(spark: SparkSession, tables_dir: str, pattern: str = "reports/*/*.csv") -> DataFrame:
    """Bodies of the current objects whose keys match a glob pattern."""
    return ob.objects_matching(ob.current_objects(_versions(spark, tables_dir)), pattern)


READ_OBJECTS_BY_GLOB_SQL = f"""
SELECT key, size_bytes, body FROM ({CURRENT_OBJECTS_SQL}) WHERE regexp_full_match(key, 'reports/[^/]*/[^/]*\\.csv')
"""


def bucket_storage_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes held per key prefix by current and noncurrent versions, and markers."""
    return ob.storage_usage(_versions(spark, tables_dir))


BUCKET_STORAGE_USAGE_SQL = f"""
WITH n AS ({_NEWEST_SQL}),
k AS (
  SELECT key, count(*) FILTER (WHERE NOT is_delete_marker) AS versions,
         coalesce(sum(size_bytes) FILTER (WHERE NOT is_delete_marker), 0) AS version_bytes,
         count(*) FILTER (WHERE is_delete_marker) AS markers
  FROM object_versions GROUP BY key
)
SELECT CASE WHEN strpos(k.key, '/') > 0 THEN split_part(k.key, '/', 1) ELSE '' END AS prefix,
       count(*) FILTER (WHERE NOT n.is_delete_marker) AS current_objects,
       CAST(sum(CASE WHEN NOT n.is_delete_marker THEN n.size_bytes ELSE 0 END) AS BIGINT) AS current_bytes,
       CAST(sum(k.versions - CASE WHEN NOT n.is_delete_marker THEN 1 ELSE 0 END) AS BIGINT) AS noncurrent_versions,
       CAST(sum(k.version_bytes - CASE WHEN NOT n.is_delete_marker THEN n.size_bytes ELSE 0 END) AS BIGINT)
         AS noncurrent_bytes,
       CAST(sum(k.markers) AS BIGINT) AS delete_markers
FROM k JOIN n USING (key) GROUP BY 1
"""


def restore_bucket(spark: SparkSession, tables_dir: str, restore_to: str = "2024-01-15 00:00:00") -> DataFrame:
    """Bring the bucket back to its contents at ``restore_to``; the keys that changed.

    Restored bodies and delete markers are written as new entries beside the
    stored versions, which stay as they are.
    """
    run, versions = new_run_dir(spark, "restore"), _versions(spark, tables_dir)
    actions = checkpoint_table(spark, ob.restore_actions(versions, restore_to), f"{run}/actions")
    added = ob.change_entries(versions, actions.where("action = 'restore'"), actions.where("action = 'delete'"),
                              datetime.now(timezone.utc))
    write_table(added, f"{run}/added_versions")
    return actions.select("key", "action", "version_id")


RESTORE_BUCKET_SQL = """
WITH s AS (
  SELECT key, arg_max(e, o) AS now, arg_max(e, o) FILTER (last_modified <= TIMESTAMPTZ '2024-01-15 00:00:00+00') AS old
  FROM (SELECT key, last_modified, {'gone': is_delete_marker, 'id': version_id, 'body': body} AS e,
               {'t': last_modified, 'v': version_id} AS o FROM object_versions) GROUP BY key
), a AS (SELECT *, coalesce(NOT old.gone, false) AS existed, NOT now.gone AS exists_now FROM s)
SELECT key, CASE WHEN existed THEN 'restore' ELSE 'delete' END AS action, CASE WHEN existed THEN old.id END AS version_id
FROM a WHERE existed <> exists_now OR existed AND old.body IS DISTINCT FROM now.body
"""
