"""Field-level change auditing of a mutable users table.

A users table is kept as its write history (one row per write of a user
row).  From it come the current table, an audit row per changed field, and
the replay of ordered UPDATE statements with their own audit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.time import wall_clock
from ledgerline.operators.numbering import number_rows
from ledgerline.operators.skew import with_previous

AUDITED_FIELDS = ("name", "email", "role")
AUDIT_COLUMNS = ["version_id", "user_id", "changed_at", "changed_by", "field_changed",
                 "old_value", "new_value"]


def current_users(versions: DataFrame) -> DataFrame:
    """Each user's write with the highest version_id, values as stored.

    ``max_by`` is combined map-side, so a user with many writes costs one
    partial row per input partition, not a skewed shuffle partition.
    """
    latest = F.max_by(F.struct("name", "email", "role", "updated_at"), F.col("version_id"))
    return (versions.groupBy("user_id").agg(latest.alias("w"))
            .select("user_id", "w.name", "w.email", "w.role", "w.updated_at"))


def changed_fields(old: dict[str, Column], new: dict[str, Column],
                   fields: Sequence[str] = AUDITED_FIELDS) -> Column:
    """Array of (field, old, new) for each field that differs null-safely.

    NULL to value and value to NULL are changes; NULL to NULL is not.  The
    comparison is exact (case, spaces, Unicode).
    """
    entries = [F.struct(F.lit(f).alias("field_changed"), old[f].cast("string").alias("old_value"),
                        new[f].cast("string").alias("new_value")) for f in fields]
    changed = [~old[f].eqNullSafe(new[f]) for f in fields]
    return F.filter(F.array(*[F.when(c, e) for c, e in zip(changed, entries)]), lambda x: x.isNotNull())


def field_changes(versions: DataFrame, fields: Sequence[str] = AUDITED_FIELDS,
                  bucket_width: int = 1 << 20) -> DataFrame:
    """One audit row per (write, changed field), each write against the user's previous one.

    The first write of a user (its insert) and writes that change nothing
    give no rows.  The previous write is found per user in version order;
    histories are cut into version ranges of ``bucket_width`` so that no task
    holds one user's whole history.
    """
    base = versions.select("version_id", "user_id", "updated_at", "changed_by", *fields)
    with_prev = with_previous(base, "user_id", "version_id", list(fields), bucket_width)
    old = {f: F.col(f"_prev_{f}") for f in fields}
    new = {f: F.col(f) for f in fields}
    return (with_prev.where(F.col("_prev_version_id").isNotNull())
            .select("version_id", "user_id", F.col("updated_at").alias("changed_at"), "changed_by",
                    F.inline(changed_fields(old, new, fields))))


def diff_snapshots(old: DataFrame, new: DataFrame, key: str = "id",
                   fields: Sequence[str] = AUDITED_FIELDS) -> DataFrame:
    """Changed fields between two snapshots of a keyed table (updates only)."""
    o = old.select(key, *[F.col(f).alias(f"_old_{f}") for f in fields])
    joined = new.join(o, key, "inner")
    return joined.select(key, F.inline(changed_fields({f: F.col(f"_old_{f}") for f in fields},
                                                       {f: F.col(f) for f in fields}, fields)))


def change_counts(audit: DataFrame) -> DataFrame:
    """Per change date and field: audit rows and distinct users affected."""
    return (audit.groupBy(F.to_date("changed_at").alias("change_date"), "field_changed")
            .agg(F.count(F.lit(1)).alias("changes"), F.count_distinct("user_id").alias("users")))


def latest_values(audit: DataFrame) -> DataFrame:
    """Each (user, field)'s latest new_value by (changed_at, audit_id); NULL is a value."""
    order = F.struct("changed_at", "audit_id")
    return (audit.groupBy("user_id", "field_changed")
            .agg(F.max_by(F.struct("new_value", "changed_at"), order).alias("last"),
                 F.count(F.lit(1)).alias("change_count"))
            .select("user_id", "field_changed", F.col("last.new_value").alias("latest_value"),
                    F.col("last.changed_at").alias("last_changed_at"), "change_count"))


def previous_day_rows(df: DataFrame, ts: str, as_of: str | datetime) -> DataFrame:
    """Rows whose ``ts`` falls on the calendar day before ``as_of``'s date.

    A half-open range on the raw column keeps the predicate pushable to the
    scan: [day - 1 00:00, day 00:00).
    """
    day_start = F.to_date(wall_clock(as_of)).cast("timestamp_ntz")
    return df.where((F.col(ts) >= day_start - F.make_dt_interval(F.lit(1))) & (F.col(ts) < day_start))


def _numbered(changes: Column, number: int) -> Column:
    """Prefix each (field, old, new) entry with its statement number."""
    label = F.lit(number)
    return F.transform(changes, lambda c: F.struct(
        label.alias("statement_no"), c.field_changed.alias("field_changed"),
        c.old_value.alias("old_value"), c.new_value.alias("new_value")))


@dataclass(frozen=True)
class Statement:
    """An UPDATE: rows where ``condition`` holds get the ``assignments``.

    Conditions and values are SQL expressions over the row as it stood
    before the statement, so all assignments of one statement see the old
    row, and each statement sees the writes of the statements before it.
    """

    condition: str
    assignments: dict[str, str] = field(default_factory=dict)


def replay_statements(users: DataFrame, statements: Sequence[Statement], as_of: str | datetime,
                      actor: str, key: str = "user_id",
                      fields: Sequence[str] = AUDITED_FIELDS) -> tuple[DataFrame, DataFrame]:
    """Apply ``statements`` in order; return (new users table, audit rows).

    All statements are folded into one projection per stage, so the whole
    replay is a single narrow pass: no shuffle, whatever the statement count.
    Audit rows carry ``statement_no`` (1-based) and are stamped with
    ``as_of`` and ``actor``; ``updated_at`` of matched rows becomes ``as_of``.
    """
    stamp = wall_clock(as_of)
    df = users
    audits: list[Column] = []
    for number, stmt in enumerate(statements, start=1):
        matched = F.coalesce(F.expr(stmt.condition), F.lit(False))
        match_col = f"_match_{number}"
        df = df.withColumn(match_col, matched)
        old = {f: F.col(f) for f in fields}
        new_values = {name: F.when(F.col(match_col), F.expr(expr)).otherwise(F.col(name))
                      for name, expr in stmt.assignments.items()}
        renamed = {f: f"_s{number}_old_{f}" for f in fields}
        df = df.withColumns({renamed[f]: old[f] for f in fields})
        df = df.withColumns(new_values)
        if "updated_at" in users.columns:
            df = df.withColumn("updated_at", F.when(F.col(match_col), stamp).otherwise(F.col("updated_at")))
        after = {f: f"_s{number}_new_{f}" for f in fields}
        df = df.withColumns({after[f]: F.col(f) for f in fields})
        changes = changed_fields({f: F.col(renamed[f]) for f in fields}, {f: F.col(after[f]) for f in fields},
                                 fields)
        # Unmatched rows keep their values, so only matched rows show changes.
        audits.append(_numbered(changes, number))
    wide = df
    new_users = wide.select(*users.columns)
    audit = (wide.select(F.col(key).alias("user_id"), F.inline(F.flatten(F.array(*audits))))
             .select("statement_no", "user_id", stamp.alias("changed_at"), F.lit(actor).alias("changed_by"),
                     "field_changed", "old_value", "new_value"))
    return new_users, audit


def reconcile_logs(derived: DataFrame, log: DataFrame) -> DataFrame:
    """Compare audit rows derived from the write history with a stored audit log.

    One row per distinct change (user, field, time, old and new value, values
    compared null-safely) with how often each side holds it, and a status:
    'matched' (same count), 'count_mismatch', 'only_in_log' or 'only_derived'.
    Both sides are counted with map-side combined aggregations before the
    join, so many identical copies of one change never meet in one task.
    """
    keys = ["user_id", "field_changed", "changed_at", "old_value", "new_value"]
    d = derived.groupBy(*keys).agg(F.count(F.lit(1)).alias("derived_rows")).alias("d")
    lg = log.groupBy(*keys).agg(F.count(F.lit(1)).alias("log_rows")).alias("l")
    cond = [F.col(f"d.{k}").eqNullSafe(F.col(f"l.{k}")) for k in keys]
    joined = d.join(lg, cond, "full_outer")
    derived_rows = F.coalesce(F.col("derived_rows"), F.lit(0)).cast("bigint")
    log_rows = F.coalesce(F.col("log_rows"), F.lit(0)).cast("bigint")
    status = (F.when(derived_rows == log_rows, "matched")
              .when(derived_rows == 0, "only_in_log")
              .when(log_rows == 0, "only_derived").otherwise("count_mismatch"))
    side = F.col("d.user_id").isNotNull()
    return joined.select(*[F.when(side, F.col(f"d.{k}")).otherwise(F.col(f"l.{k}")).alias(k) for k in keys],
                         derived_rows.alias("derived_rows"), log_rows.alias("log_rows"), status.alias("status"))


def stamp_audit(changes: DataFrame, actor: str, as_of: str | datetime, first_id: int = 1,
                fields: Sequence[str] = AUDITED_FIELDS) -> DataFrame:
    """Give audit rows dense ids, the run time and the actor.

    Ids follow (statement or version, user, field in the order name, email,
    role), starting at ``first_id`` (one past the audit table's last id).
    """
    order_key = "statement_no" if "statement_no" in changes.columns else "version_id"
    field_rank = F.array_position(F.array(*[F.lit(f) for f in fields]), F.col("field_changed"))
    stamped = changes.withColumns({"changed_at": wall_clock(as_of), "changed_by": F.lit(actor),
                                   "_field_rank": field_rank})
    numbered = number_rows(stamped, [order_key, "user_id", "_field_rank"], "id", first_id)
    return numbered.select("id", "user_id", "changed_at", "changed_by", "field_changed", "old_value",
                           "new_value")


def users_history(versions: DataFrame, fields: Sequence[str] = AUDITED_FIELDS,
                  bucket_width: int = 1 << 20) -> DataFrame:
    """Periods in which a user's ``fields`` stayed the same, each with its start, end and starting write.

    A period ends where the user's next one starts; the last one has no end.
    """
    writes = with_previous(versions.select("version_id", "user_id", "updated_at", *fields), "user_id", "version_id",
                           list(fields), bucket_width)
    changed = F.size(changed_fields({f: F.col(f"_prev_{f}") for f in fields}, {f: F.col(f) for f in fields}, fields)) > 0
    starts = (writes.where(F.col("_prev_version_id").isNull() | changed)
              .select("version_id", "user_id", "updated_at", *fields, (-F.col("version_id")).alias("backwards")))
    # Looking back through descending versions finds the period that follows.
    followed = with_previous(starts, "user_id", "backwards", ["updated_at"], bucket_width)
    return followed.select("version_id", "user_id", *fields, F.col("updated_at").alias("valid_from"),
                           F.col("_prev_updated_at").alias("valid_to"),
                           F.col("_prev_backwards").isNull().alias("is_current"))
