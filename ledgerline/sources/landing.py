"""Landing folders of dropped files, read as arrivals (path, arrived_at, body).

A file's whole text becomes one row, so the ingestion operators parse files
of any layout side by side.  File names with colons (time stamps) need the
raw local file system on plain local paths; the option is set on the reader
only, never on the session.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RAW_LOCAL_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def _arrivals(df: DataFrame, root: str) -> DataFrame:
    root_path = root.rstrip("/")
    full = F.col("_metadata.file_path")
    relative = F.regexp_replace(full, r"^.*?" + re.escape(root_path) + "/", "")
    return df.select(relative.alias("path"), F.col("_metadata.file_modification_time").alias("arrived_at"),
                     F.col("_metadata.file_size").alias("size_bytes"), F.col("value").alias("body"))


def folder_arrivals(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """Every file under ``root`` matching ``glob``, as one arrival row each."""
    reader = (spark.read.options(**RAW_LOCAL_OPTIONS)
              .option("recursiveFileLookup", "true").option("pathGlobFilter", glob))
    return _arrivals(reader.text(root, wholetext=True), root)


def folder_arrival_stream(spark: SparkSession, root: str, glob: str = "*.csv",
                          archive_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files under ``root`` as a stream of arrivals, existing files first.

    With ``archive_dir`` the source moves each processed file there once its
    batch has committed (best effort, as Spark's clean-up runs after commit).
    """
    reader = (spark.readStream.options(**RAW_LOCAL_OPTIONS)
              .option("recursiveFileLookup", "true").option("pathGlobFilter", glob))
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _arrivals(reader.text(root, wholetext=True), root)


_LINE_SCHEMA = "path STRING, arrived_at TIMESTAMP, block BIGINT, idx BIGINT, nonempty_before BIGINT, line STRING"


def _number_lines(batches):
    """Per file block, each line's index and the non-empty lines before it.

    The lines of one block arrive in file order within one task, split over
    consecutive Arrow batches, so the running counts of a block carry from
    one batch to the next.
    """
    import pandas as pd
    lines_seen: dict = {}
    nonempty_seen: dict = {}
    for pdf in batches:
        key = pdf["path"] + "\x00" + pdf["block"].astype(str)
        nonempty = (pdf["line"] != "").astype("int64")
        base_lines = key.map(lines_seen).fillna(0).astype("int64")
        base_nonempty = key.map(nonempty_seen).fillna(0).astype("int64")
        idx = base_lines + pdf.groupby(key, sort=False).cumcount().astype("int64")
        before = base_nonempty + nonempty.groupby(key, sort=False).cumsum() - nonempty
        totals = pd.DataFrame({"key": key, "n": 1, "ne": nonempty}).groupby("key", sort=False).sum()
        for k, n, ne in zip(totals.index, totals["n"], totals["ne"]):
            lines_seen[k] = lines_seen.get(k, 0) + int(n)
            nonempty_seen[k] = nonempty_seen.get(k, 0) + int(ne)
        yield pdf.assign(idx=idx, nonempty_before=before.astype("int64"))


def folder_lines(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """Every line of the files under ``root``, read line by line, with its position.

    Unlike :func:`folder_arrivals`, a file is not held as one value, so files
    of any size are read in parallel splits.  Returns path, arrived_at,
    line_no (0-based, the header is 0), nonempty_before (non-empty lines
    before it in its file) and line.
    """
    raw = (spark.read.options(**RAW_LOCAL_OPTIONS).option("recursiveFileLookup", "true")
           .option("pathGlobFilter", glob).option("lineSep", "\n").text(root))
    root_path = root.rstrip("/")
    located = raw.select(
        F.regexp_replace(F.col("_metadata.file_path"), r"^.*?" + re.escape(root_path) + "/", "").alias("path"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("_metadata.file_block_start").alias("block"),
        F.lit(0).cast("bigint").alias("idx"), F.lit(0).cast("bigint").alias("nonempty_before"),
        F.col("value").alias("line"))
    numbered = located.mapInPandas(_number_lines, _LINE_SCHEMA)
    # One row per file block: earlier blocks of a file shift the positions.
    per_block = numbered.groupBy("path", "block").agg(
        F.count(F.lit(1)).alias("_lines"), F.count_if(F.col("line") != "").alias("_nonempty"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(
        "path", "block", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_line_offset"),
        F.coalesce(F.sum("_nonempty").over(earlier), F.lit(0)).alias("_nonempty_offset"))
    return (numbered.join(offsets, ["path", "block"])
            .select("path", "arrived_at", (F.col("idx") + F.col("_line_offset")).alias("line_no"),
                    (F.col("nonempty_before") + F.col("_nonempty_offset")).alias("nonempty_before"), "line"))


def folder_records(spark: SparkSession, root: str, glob: str = "*.csv",
                   required: tuple[str, ...] = ("product",)) -> DataFrame:
    """Records of the files under ``root`` bound by each file's header, read line by line.

    Gives the same rows as parsing :func:`folder_arrivals` with the ingestion
    operators, for files too large to hold as one value.
    """
    from ledgerline.operators.ingest import bind_fields
    from ledgerline.functions.text import header_names
    lines = folder_lines(spark, root, glob)
    headers = lines.where(F.col("line_no") == 0).select(
        "path", header_names(F.col("line")).alias("header_columns"),
        (F.col("line") != "").cast("int").alias("_header_nonempty"))
    has_all = F.lit(True)
    for name in required:
        has_all = has_all & F.array_contains("header_columns", name)
    body = lines.where((F.col("line_no") > 0) & (F.col("line") != ""))
    joined = body.join(headers, "path").withColumn("has_required", has_all)
    row_no = (F.col("nonempty_before") - F.col("_header_nonempty") + 1).cast("bigint")
    return bind_fields(joined.withColumn("row_no", row_no))
