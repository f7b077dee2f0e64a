"""Streaming sources: Parquet landing folders, file-backed and Kafka topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import table_path


# Upper bound of the data one micro-batch reads from a landing folder, so a
# large backlog is worked off in bounded batches rather than all at once.
DEFAULT_BYTES_PER_BATCH = 1 << 30


def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int = DEFAULT_BYTES_PER_BATCH) -> DataFrame:
    """Read the Parquet table ``name`` of a folder as a stream of its files.

    The table is one file or a folder of part files; new files landing in that
    folder arrive as new micro-batches.  Each batch reads at most ``max_bytes_per_trigger`` (at
    least one file), or ``max_files_per_trigger`` files when that is given.
    """
    schema = spark.read.parquet(table_path(tables_dir, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    # As a pattern, the path may name a file as well as a folder.
    return reader.parquet(table_path(tables_dir, f"{name}[.]parquet").removesuffix(".parquet"))


def folder_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None,
                  max_bytes_per_trigger: int = DEFAULT_BYTES_PER_BATCH) -> DataFrame:
    """Parquet files of a landing folder as a stream, oldest first, in bounded batches."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(folder)


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str, **options) -> DataFrame:
    """A Kafka topic from the earliest offset, as (msg_partition, msg_offset, msg_time, topic, value).

    Needs the Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().selectExpr("partition AS msg_partition", "offset AS msg_offset",
                                    "timestamp AS msg_time", "topic", "value")
