"""Streaming file-drop ETL: filter arriving sales files, publish, archive, log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators import ingest as ig
from ledgerline.sources.objectstore import write_named_files

RESULT_COLUMNS = ["path", "arrived_at", "row_no", "order_id", "product", "amount", "sale_date"]


def process_arrivals(batch: DataFrame, batch_id: int, bucket_root: str, results_dir: str,
                     ledger_dir: str, published_dir: str) -> None:
    """Handle one micro-batch of arrivals.

    For each eligible arrival: a processed file's filtered CSV is published
    as ``<stem>_filter.csv`` and only then is the input copied to
    ``archive/<name>``; a file without the product column is rejected and
    left in place.  Kept records, the list of published files and one ledger
    row per arrival are written to partitions named by the batch id, so a
    replayed batch replaces its own output instead of adding to it.
    """
    arrivals = ig.with_header(ig.eligible(batch)).persist()
    try:
        rows = ig.records(arrivals)
        (rows.where(F.col("has_required") & ig.kept(F.col("product"))).select(*RESULT_COLUMNS)
         .write.mode("overwrite").parquet(f"{results_dir}/batch_id={batch_id}"))
        # A path that arrives twice in one batch is published once, with the
        # content of its latest arrival, so no two tasks write the same file.
        latest = F.max_by(F.struct("content", "body"), F.col("arrived_at"))
        outputs = (ig.filtered_outputs(arrivals).groupBy("path", "output_path").agg(latest.alias("f"))
                   .select("path", "output_path", "f.content", "f.body",
                           F.regexp_replace("path", r"^incoming/", "archive/").alias("archive_path")))
        written = write_named_files(outputs, bucket_root, [("output_path", "content"), ("archive_path", "body")])
        written.write.mode("overwrite").parquet(f"{published_dir}/batch_id={batch_id}")
        (ig.ledger(arrivals).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").parquet(f"{ledger_dir}/batch_id={batch_id}"))
    finally:
        arrivals.unpersist()


def start_file_drop_etl(arrivals: DataFrame, bucket_root: str, results_dir: str, ledger_dir: str,
                        checkpoint_dir: str, available_now: bool = True,
                        processing_time: str = "30 seconds", published_dir: str | None = None) -> StreamingQuery:
    """Start the ETL over a stream of arrivals (path, arrived_at, body).

    Files already present are handled first, then new arrivals; the
    checkpoint makes a restart skip the arrivals already done.
    """
    published = published_dir or f"{ledger_dir.rstrip('/')}_published"
    writer = (arrivals.writeStream
              .foreachBatch(lambda df, bid: process_arrivals(df, bid, bucket_root, results_dir, ledger_dir,
                                                             published))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
