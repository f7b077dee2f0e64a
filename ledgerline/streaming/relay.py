"""Checkpointed loading of the login topic into the analytical sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators import relay as rl
from ledgerline.sources.files import path_exists, write_table

SINK_COLUMNS = ["id", "username", "event_type", "event_time"]
SINK_SCHEMA = "id BIGINT, username STRING, event_type STRING, event_time TIMESTAMP, batch_id BIGINT, id_range BIGINT"
IDS_PER_RANGE = 1_000_000


def _stored(spark: SparkSession, sink_dir: str) -> DataFrame:
    if not path_exists(spark, sink_dir):
        return spark.createDataFrame([], SINK_SCHEMA)
    return spark.read.schema(SINK_SCHEMA).parquet(sink_dir)


def loaded_logins(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The logins loaded so far, each id once."""
    return _stored(spark, sink_dir).select(*SINK_COLUMNS)


def load_batch(messages: DataFrame, batch_id: int, sink_dir: str, quarantine_dir: str,
               nullable: tuple[str, ...] = ()) -> None:
    """Load one micro-batch: new ids go to the sink, messages that can't be loaded to the quarantine.

    The sink itself tells which ids are known, however long ago they came, so
    the stream keeps no state.  It is stored by ranges of ids, and only the
    ranges that the batch touches are read.  Both outputs go to the batch's own
    partition, which a replay of the batch replaces.
    """
    spark = messages.sparkSession
    decoded = rl.decode(messages, nullable).persist()
    try:
        write_table(rl.quarantine(decoded), f"{quarantine_dir}/batch_id={batch_id}")
        logins = (rl.valid_logins(decoded).dropDuplicates(["id"]).select(*SINK_COLUMNS)
                  .withColumn("id_range", F.floor(F.col("id") / F.lit(IDS_PER_RANGE))))
        touched = [r[0] for r in logins.select("id_range").distinct().collect()]
        known = _stored(spark, sink_dir).where((F.col("batch_id") < batch_id) & F.col("id_range").isin(touched))
        write_table(logins.join(known.select("id"), "id", "left_anti"), f"{sink_dir}/batch_id={batch_id}", ["id_range"])
    finally:
        decoded.unpersist()


def start_login_loader(messages: DataFrame, sink_dir: str, quarantine_dir: str, checkpoint_dir: str,
                       available_now: bool = True, processing_time: str = "10 seconds",
                       nullable: tuple[str, ...] = ()) -> StreamingQuery:
    """Start loading valid logins, one row per id, and quarantining the rest.

    The topic is read once for both.  Offsets live in ``checkpoint_dir``, so a
    restart neither loses nor repeats rows, and a message replayed at any later
    time is dropped.  Read the sink with :func:`loaded_logins`.
    """
    writer = (messages.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, batch_id: load_batch(df, batch_id, sink_dir, quarantine_dir, nullable)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def wait_all(queries: list[StreamingQuery]) -> None:
    """Wait for streaming queries to finish; raise if one failed."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query failed: {q.exception()}")
