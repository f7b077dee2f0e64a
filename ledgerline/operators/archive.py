"""Archiving of inactive users from an activity document collection.

A document qualifies when its user registered over ``min_age_days`` ago and
its event is over ``idle_days`` old, both strictly, at a fixed ``as_of``.
Per user the latest qualifying document (ties: greater ``_id``) is upserted
into an archive holding one document per user: inserted when the user is
absent, replaced when any compared field differs, left alone otherwise.
The source collection is never changed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.time import utc_instant

DOC_COLUMNS = ["_id", "event_type", "event_time", "user_info", "device", "session_ms"]
INFO_FIELDS = ["registration_date", "country", "plan"]
MIN_AGE_DAYS = 30
IDLE_DAYS = 14


def _cutoff(as_of: str | datetime, days: int) -> Column:
    return utc_instant(as_of) - F.make_dt_interval(F.lit(days))


def qualifies(as_of: str | datetime, min_age_days: int = MIN_AGE_DAYS, idle_days: int = IDLE_DAYS) -> Column:
    """Per-document test; a NULL registration, event or user_info fails it."""
    return F.coalesce((F.col("user_info.registration_date") < _cutoff(as_of, min_age_days))
                      & (F.col("event_time") < _cutoff(as_of, idle_days)), F.lit(False))


def inactive_candidates(docs: DataFrame, as_of: str | datetime) -> DataFrame:
    """Qualifying documents with their event and registration times."""
    return (docs.where(qualifies(as_of))
            .select("_id", "user_id", "event_time",
                    F.col("user_info.registration_date").alias("registration_date")))


def inactive_users(docs: DataFrame, as_of: str | datetime, min_age_days: int = MIN_AGE_DAYS,
                   idle_days: int = IDLE_DAYS) -> DataFrame:
    """Users whose latest event of all is idle and who registered long ago."""
    return (docs.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.max("event_time").alias("last_event_time"),
                 F.min("user_info.registration_date").alias("registration_date"))
            .where((F.col("last_event_time") < _cutoff(as_of, idle_days))
                   & (F.col("registration_date") < _cutoff(as_of, min_age_days))))


def chosen_documents(docs: DataFrame, as_of: str | datetime, scope: str = "document") -> DataFrame:
    """Per candidate user, the latest qualifying document (ties: greater _id).

    ``scope="user"`` also requires the user to be inactive as a whole.
    ``max_by`` is combined map-side, so a user with many documents does not
    skew the shuffle.
    """
    candidates = docs.where(F.col("user_id").isNotNull() & qualifies(as_of))
    if scope == "user":
        candidates = candidates.join(inactive_users(docs, as_of).select("user_id"), "user_id", "left_semi")
    elif scope != "document":
        raise ValueError(f"unknown scope {scope!r}")
    latest = F.max_by(F.struct(*DOC_COLUMNS), F.struct("event_time", "_id"))
    return candidates.groupBy("user_id").agg(latest.alias("d")).select("user_id", "d.*")


def documents_differ(a: str, b: str) -> Column:
    """Null-safe, exact comparison of every compared field (archived_at is not)."""
    def leaf(prefix: str, name: str) -> Column:
        return F.col(f"{prefix}.{name}")
    diffs = [~leaf(a, c).eqNullSafe(leaf(b, c)) for c in DOC_COLUMNS if c != "user_info"]
    diffs.append(~F.col(f"{a}.user_info").isNull().eqNullSafe(F.col(f"{b}.user_info").isNull()))
    diffs += [~leaf(a, f"user_info.{f}").eqNullSafe(leaf(b, f"user_info.{f}")) for f in INFO_FIELDS]
    out = diffs[0]
    for d in diffs[1:]:
        out = out | d
    return out


def upsert_actions(chosen: DataFrame, archive: DataFrame) -> DataFrame:
    """Chosen documents with action 'insert', 'replace' or 'unchanged'."""
    arch = archive.select("user_id", F.struct(*DOC_COLUMNS).alias("a"))
    new = chosen.select("user_id", F.struct(*DOC_COLUMNS).alias("n"))
    joined = new.join(arch, "user_id", "left")
    action = (F.when(F.col("a").isNull(), "insert")
              .when(documents_differ("n", "a"), "replace")
              .otherwise("unchanged"))
    return joined.select("user_id", "n.*", action.alias("action"))


def next_archive(archive: DataFrame, actions: DataFrame, as_of: str | datetime) -> DataFrame:
    """The archive after the run: written users replaced, everyone else kept."""
    written = (actions.where(F.col("action").isin("insert", "replace"))
               .select("user_id", *DOC_COLUMNS, utc_instant(as_of).alias("archived_at")))
    untouched = archive.join(written.select("user_id"), "user_id", "left_anti")
    return untouched.select(*written.columns).unionByName(written)


def archive_report(actions: DataFrame, as_of: str | datetime) -> DataFrame:
    """One row: run date, number of users written, their ids ascending."""
    day = as_of if isinstance(as_of, str) else as_of.isoformat(sep=" ")
    written = actions.where(F.col("action").isin("insert", "replace")).select("user_id").distinct()
    return written.agg(
        F.count(F.lit(1)).alias("archived_users_count"),
        F.sort_array(F.collect_list("user_id")).alias("archived_user_ids"),
    ).select(F.lit(day[:10]).alias("date"), "archived_users_count",
             F.coalesce("archived_user_ids", F.array().cast("array<bigint>")).alias("archived_user_ids"))
