"""Continuous field audit from a stream of users-table writes.

Every write is kept in a log, and every micro-batch audits its writes against
the log.  A write that arrives late also changes what the user's next write is
compared with, so that one is audited again.  Audit entries are stored per
write and batch; readers take the latest one.  Files may therefore land in any
order and batches may have any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.audit import AUDIT_COLUMNS, AUDITED_FIELDS, changed_fields
from ledgerline.operators.skew import with_previous
from ledgerline.sources.files import write_table

USER_GROUPS = 64
WRITE_COLUMNS = ["version_id", "user_id", "updated_at", "changed_by", *AUDITED_FIELDS]


def audit_batch(writes: DataFrame, batch_id: int, log_dir: str, audit_dir: str, bucket_width: int = 1 << 20) -> None:
    """Store a batch's writes and audit them and the writes that follow them.

    The log is kept by groups of users, and only the groups of the batch's users
    are read.  Both outputs go to the batch's own partition, which a replay of
    the batch replaces.  A write that is delivered again changes nothing.
    """
    spark = writes.sparkSession
    group = F.pmod(F.xxhash64("user_id"), F.lit(USER_GROUPS)).cast("int")
    write_table(writes.select(*WRITE_COLUMNS, group.alias("user_group")), f"{log_dir}/batch_id={batch_id}", ["user_group"])
    own = spark.read.parquet(f"{log_dir}/batch_id={batch_id}") if not writes.isEmpty() else None
    if own is None:
        return
    touched = [r[0] for r in own.select("user_group").distinct().collect()]
    log = spark.read.parquet(log_dir).where((F.col("batch_id") <= batch_id) & F.col("user_group").isin(touched))
    users = own.select(F.col("user_id").alias("_user")).distinct()
    row = F.struct(*[c for c in WRITE_COLUMNS if c not in ("version_id", "user_id")])
    history = (log.join(users, F.col("user_id").eqNullSafe(F.col("_user")), "left_semi")
               .groupBy("user_id", "version_id").agg(F.min_by(row, "batch_id").alias("w"), F.max("batch_id").alias("seen"))
               .select("user_id", "version_id", "w.*", "seen"))
    compared = with_previous(history, "user_id", "version_id", [*AUDITED_FIELDS, "seen"], bucket_width)
    changes = changed_fields({f: F.col(f"_prev_{f}") for f in AUDITED_FIELDS}, {f: F.col(f) for f in AUDITED_FIELDS})
    again = (F.col("seen") == batch_id) | (F.col("_prev_seen") == batch_id)
    # The first write of a user has no changes, but its entry is kept: an earlier write may still follow.
    entries = compared.where(again).select(
        "version_id", "user_id", F.col("updated_at").alias("changed_at"), "changed_by",
        F.when(F.col("_prev_version_id").isNotNull(), changes).alias("changes"))
    write_table(entries, f"{audit_dir}/batch_id={batch_id}")


def start_field_audit(writes: DataFrame, log_dir: str, audit_dir: str, checkpoint_dir: str, available_now: bool = True,
                      processing_time: str = "1 minute") -> StreamingQuery:
    """Start auditing a stream of user writes; read the result with :func:`audited_changes`."""
    writer = (writes.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, batch_id: audit_batch(df, batch_id, log_dir, audit_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def audited_changes(spark: SparkSession, audit_dir: str) -> DataFrame:
    """One row per write and changed field, as of the last batch."""
    entry = F.struct("changed_at", "changed_by", "changes")
    latest = (spark.read.parquet(audit_dir).groupBy("version_id", "user_id")
              .agg(F.max_by(entry, "batch_id").alias("e")))
    return latest.select("version_id", "user_id", "e.changed_at", "e.changed_by", F.inline("e.changes")).select(*AUDIT_COLUMNS)
