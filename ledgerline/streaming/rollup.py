"""Incremental daily event rollup maintained from a stream of inserts.

Each micro-batch is folded into mergeable partial states (theta sketch of
users, points sum, event count) per event date and type and written to the
partition of its batch id.  A replayed batch overwrites its own partition,
so it is counted once; late events, however late, land in their own event
date because states are keyed by event date, not arrival.  No watermark is
used, so nothing is dropped for lateness.  The report merges all stored
states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators import events as ev
from ledgerline.streaming import batches


def fold_batch(batch: DataFrame, batch_id: int, states_dir: str) -> None:
    """Write one micro-batch's partial states to its own partition."""
    (ev.rollup_partial_states(batch, batch=None)
     .write.mode("overwrite").parquet(f"{states_dir}/batch_id={batch_id}"))


def start_rollup(events: DataFrame, states_dir: str, checkpoint_dir: str, available_now: bool = True,
                 processing_time: str = "1 minute") -> StreamingQuery:
    """Start maintaining partial states from a stream of event rows."""
    writer = (events.writeStream
              .foreachBatch(lambda df, bid: fold_batch(df, bid, states_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def serve_rollup(spark: SparkSession, states_dir: str, compacted_root: str | None = None) -> DataFrame:
    """The daily rollup, by merging the stored partial states."""
    return ev.merge_states(batches.stored(spark, states_dir, compacted_root))


def compact(spark: SparkSession, states_dir: str, compacted_root: str) -> int:
    """Fold every state written so far into one row per date and type; returns the last folded batch id."""
    return batches.compact(spark, states_dir, compacted_root, ev.compact_states)
