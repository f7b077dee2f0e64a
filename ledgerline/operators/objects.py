"""Versioned object store as a table of versions and delete markers.

A key's entries are ordered newest first by ``last_modified``, then by the
greater ``version_id``.  A key exists when its newest entry is not a delete
marker.  Latest-entry lookups use ``max_by``, which is combined map-side, so
keys with very many versions (hot configuration or heartbeat objects) fold
into one partial row per input partition before the shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import glob_to_regex
from ledgerline.functions.time import utc_instant
from ledgerline.operators.numbering import number_rows
from ledgerline.operators.skew import rank_within_key

ORDER = ("last_modified", "version_id")
VERSION_COLUMNS = ["version_id", "key", "last_modified", "is_delete_marker", "size_bytes", "body"]


def newest_entries(versions: DataFrame, with_body: bool = True) -> DataFrame:
    """Per key, its newest entry (delete markers included)."""
    cols = ["version_id", "last_modified", "is_delete_marker", "size_bytes"] + (["body"] if with_body else [])
    newest = F.max_by(F.struct(*cols), F.struct(*ORDER))
    return versions.groupBy("key").agg(newest.alias("n")).select("key", "n.*")


def current_objects(versions: DataFrame) -> DataFrame:
    """Existing keys with their newest version and body."""
    return (newest_entries(versions).where(~F.col("is_delete_marker"))
            .select("key", "version_id", "last_modified", "size_bytes", "body"))


def object_inventory(versions: DataFrame) -> DataFrame:
    """Existing keys with size and modification time; bodies are never read."""
    return (newest_entries(versions, with_body=False).where(~F.col("is_delete_marker"))
            .select("key", "size_bytes", "last_modified"))


def objects_exist(versions: DataFrame) -> DataFrame:
    """Every key ever written and whether it exists now."""
    newest_marker = F.max_by("is_delete_marker", F.struct(*ORDER))
    return versions.groupBy("key").agg((~newest_marker).alias("exists_now"))


def version_history(versions: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Non-marker versions ranked newest first per key, without gaps.

    Versions are ranked per time bucket of ``bucket_seconds`` and shifted by
    the counts of newer buckets, so a key with millions of versions is spread
    over many tasks.
    """
    live = versions.where(~F.col("is_delete_marker"))
    bucket = F.floor(F.unix_seconds("last_modified") / F.lit(bucket_seconds))
    return rank_within_key(live, "key", [F.desc("last_modified"), F.desc("version_id")], bucket,
                           "version_rank")


def previous_version(versions: DataFrame, n: int = 1) -> DataFrame:
    """The version ``n`` steps behind the newest (default: the second-newest).

    The rank filter lets Spark cut each key to its top ``n + 1`` entries in
    every map task before shuffling (a partial window group limit), so hot
    keys shrink to a few rows per task before they meet.
    """
    by_key = Window.partitionBy("key").orderBy(F.desc("last_modified"), F.desc("version_id"))
    return (versions.where(~F.col("is_delete_marker"))
            .withColumn("version_rank", F.row_number().over(by_key))
            .where(F.col("version_rank") == n + 1)
            .select("key", "version_id", "last_modified", "body"))


def expire_versions(versions: DataFrame, as_of: str | datetime, days: int = 3) -> DataFrame:
    """Every entry with ``expired`` = last_modified + days <= as_of."""
    expired = (F.col("last_modified") + F.make_dt_interval(F.lit(days))) <= utc_instant(as_of)
    return versions.withColumn("expired", expired)


def objects_matching(current: DataFrame, pattern: str) -> DataFrame:
    """Current objects whose whole key matches a glob pattern."""
    return current.where(F.col("key").rlike(glob_to_regex(pattern))).select("key", "size_bytes", "body")


def keys_exist(keys: DataFrame, inventory: DataFrame) -> DataFrame:
    """For a table of keys, whether each names an existing object."""
    present = inventory.select("key").distinct().withColumn("_present", F.lit(True))
    return (keys.select("key").distinct().join(present, "key", "left")
            .select("key", F.coalesce("_present", F.lit(False)).alias("exists_now")))


def storage_usage(versions: DataFrame) -> DataFrame:
    """Per top-level prefix: current objects and bytes, noncurrent versions and bytes, markers.

    One map-side combined pass per key finds the newest entry and the
    totals; a second, tiny aggregation rolls keys up to their prefix.
    """
    live = ~F.col("is_delete_marker")
    per_key = versions.groupBy("key").agg(
        F.max_by(F.struct("is_delete_marker", "size_bytes"), F.struct(*ORDER)).alias("newest"),
        F.count_if(live).alias("versions"),
        F.sum(F.when(live, F.col("size_bytes")).otherwise(0)).alias("version_bytes"),
        F.count_if(F.col("is_delete_marker")).alias("markers"))
    exists = ~F.col("newest.is_delete_marker")
    current_bytes = F.when(exists, F.col("newest.size_bytes")).otherwise(0)
    prefix = F.when(F.instr("key", "/") > 0, F.substring_index("key", "/", 1)).otherwise(F.lit(""))
    return (per_key.groupBy(prefix.alias("prefix"))
            .agg(F.count_if(exists).alias("current_objects"),
                 F.sum(current_bytes).cast("bigint").alias("current_bytes"),
                 F.sum(F.col("versions") - exists.cast("int")).cast("bigint").alias("noncurrent_versions"),
                 F.sum(F.col("version_bytes") - current_bytes).cast("bigint").alias("noncurrent_bytes"),
                 F.sum("markers").cast("bigint").alias("delete_markers")))


def change_entries(versions: DataFrame, puts: DataFrame, deletes: DataFrame, as_of: str | datetime) -> DataFrame:
    """The entries that a run of puts (key, body) and deletes (key) adds to the version table.

    A put adds a version; a delete adds a delete marker, which hides the key
    from the current view while its versions stay in the history.  New
    version ids continue after the table's greatest id, puts first.
    """
    last_id = versions.agg(F.coalesce(F.max("version_id"), F.lit(0))).first()[0]
    changes = (puts.select("key", F.lit(False).alias("is_delete_marker"), "body", F.lit(0).alias("_kind"))
               .unionByName(deletes.select("key", F.lit(True).alias("is_delete_marker"),
                                           F.lit(None).cast("string").alias("body"), F.lit(1).alias("_kind"))))
    return number_rows(changes, ["_kind", "key"], "version_id", last_id + 1).select(
        "version_id", "key", utc_instant(as_of).alias("last_modified"), "is_delete_marker",
        F.coalesce(F.octet_length("body"), F.lit(0)).cast("bigint").alias("size_bytes"), "body")


def apply_object_changes(versions: DataFrame, puts: DataFrame, deletes: DataFrame,
                         as_of: str | datetime) -> DataFrame:
    """The version table after a run of puts and deletes; see :func:`change_entries`."""
    return versions.select(*VERSION_COLUMNS).unionByName(change_entries(versions, puts, deletes, as_of))


def restore_actions(versions: DataFrame, restore_to: str | datetime) -> DataFrame:
    """Keys that must change for the bucket to hold what it held at ``restore_to``.

    ``action`` is 'restore' (with the entry and ``body`` to bring back) or
    'delete'.  Keys whose body is the same then and now are left out.
    """
    entry, order = F.struct("is_delete_marker", "version_id", "body"), F.struct(*ORDER)
    past = F.when(F.col("last_modified") <= utc_instant(restore_to), order)
    states = versions.groupBy("key").agg(F.max_by(entry, order).alias("now"), F.max_by(entry, past).alias("then"))
    existed = F.coalesce(~F.col("then.is_delete_marker"), F.lit(False))
    exists = ~F.col("now.is_delete_marker")
    action = (F.when(existed & (~exists | ~F.col("then.body").eqNullSafe(F.col("now.body"))), "restore")
              .when(~existed & exists, "delete"))
    brought_back = lambda c: F.when(F.col("action") == "restore", F.col(f"then.{c}")).alias(c)
    return (states.withColumn("action", action).where(F.col("action").isNotNull())
            .select("key", "action", brought_back("version_id"), brought_back("body")))
