"""The current view of a versioned bucket, kept up to date from a change stream.

Every entry (put or delete marker) is appended to the version table under
its batch id.  The view keeps the newest entry per key of every batch,
markers included, and readers take the newest of those, so an older entry
arriving late never replaces a newer one.  A batch only adds its own rows,
so its cost follows the batch, not the size of the bucket, and a run stopped
midway leaves the earlier batches as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators import objects as ob
from ledgerline.sources.files import path_exists
from ledgerline.streaming import batches

VIEW_COLUMNS = ["key", "version_id", "last_modified", "is_delete_marker", "size_bytes", "body"]


def apply_batch(batch: DataFrame, batch_id: int, versions_dir: str, view_dir: str) -> None:
    """Append one micro-batch to the version table and its newest entries to the view."""
    batch = batch.persist()
    try:
        batch.select(*ob.VERSION_COLUMNS).write.mode("overwrite").parquet(f"{versions_dir}/batch_id={batch_id}")
        (ob.newest_entries(batch).select(*VIEW_COLUMNS)
         .write.mode("overwrite").parquet(f"{view_dir}/batch_id={batch_id}"))
    finally:
        batch.unpersist()


def start_object_view(changes: DataFrame, versions_dir: str, view_dir: str, checkpoint_dir: str,
                      available_now: bool = True, processing_time: str = "1 minute") -> StreamingQuery:
    """Start maintaining the version table and current view from a change stream."""
    writer = (changes.writeStream
              .foreachBatch(lambda df, bid: apply_batch(df, bid, versions_dir, view_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def compact(spark: SparkSession, view_dir: str, compacted_root: str) -> int:
    """Fold the view's batches into one entry per key; returns the last folded batch id."""
    return batches.compact(spark, view_dir, compacted_root,
                           lambda entries: ob.newest_entries(entries).select(*VIEW_COLUMNS))


def serve_current(spark: SparkSession, view_dir: str, compacted_root: str | None = None) -> DataFrame:
    """Existing keys of the view."""
    if not path_exists(spark, view_dir):
        return spark.createDataFrame([], "key STRING, version_id BIGINT, last_modified TIMESTAMP, "
                                         "size_bytes BIGINT, body STRING")
    return (ob.newest_entries(batches.stored(spark, view_dir, compacted_root)).where(~F.col("is_delete_marker"))
            .select("key", "version_id", "last_modified", "size_bytes", "body"))
