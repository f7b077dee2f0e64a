"""Writers and readers of files: Parquet tables, single CSV and JSON files.

Spark writes a folder of part files.  Where a job must publish exactly one
named file (a daily export, a dated report), the data is written by the
executors into a hidden staging folder next to the target and the single
part file is then renamed into place through the Hadoop file system, so the
data never passes through the driver and the publish is one rename.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# CSV options that keep a round trip exact: microsecond timestamps, quotes
# doubled rather than backslash-escaped, spaces kept, NULL written as an
# empty field and empty text as "".
CSV_WRITE_OPTIONS = {
    "header": "true",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite", sort_by: list[str] | None = None) -> None:
    """Write a Parquet table, optionally partitioned.

    With ``sort_by`` every file holds a sorted range of its partition, so
    that scans filtered on those columns skip most files.
    """
    if sort_by:
        order = [*(partition_by or []), *sort_by]
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def checkpoint_table(spark: SparkSession, df: DataFrame, path: str,
                     partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, cutting the lineage."""
    write_table(df, path, partition_by)
    return spark.read.parquet(path)


def hadoop_fs(spark: SparkSession, path: str):
    """The file system of a path, the path as it takes it, and the JVM."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system."""
    fs, hpath, _ = hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder."""
    fs, hpath, _ = hadoop_fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def _publish_single_part(spark: SparkSession, staging: str, target: str, suffix: str) -> None:
    """Rename the one part file of ``staging`` to ``target``; drop ``staging``."""
    fs, stage_path, jvm = hadoop_fs(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(stage_path)
             if s.getPath().getName().startswith("part-") and s.getPath().getName().endswith(suffix)]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    target_path = jvm.org.apache.hadoop.fs.Path(target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path):
        fs.delete(target_path, False)
    if not fs.rename(parts[0], target_path):
        raise RuntimeError(f"could not publish {target}")
    fs.delete(stage_path, True)


def write_single_csv(df: DataFrame, target: str) -> str:
    """Write ``df`` as one headed CSV file at ``target`` (replacing it).

    An empty ``df`` gives a header-only file.
    """
    spark = df.sparkSession
    staging = f"{target.rsplit('/', 1)[0]}/._staging-{uuid.uuid4().hex}"
    # repartition (not coalesce) keeps the upstream scan and filter parallel;
    # only the final write runs in one task.
    df.repartition(1).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(staging)
    _publish_single_part(spark, staging, target, ".csv")
    return target


def write_single_json_once(df: DataFrame, target: str) -> bool:
    """Write ``df`` as one JSON-lines file at ``target`` unless it exists.

    Returns whether the file was written; an existing report is left as is.
    """
    spark = df.sparkSession
    if path_exists(spark, target):
        return False
    staging = f"{target.rsplit('/', 1)[0]}/._staging-{uuid.uuid4().hex}"
    df.repartition(1).write.mode("overwrite").option("ignoreNullFields", "false").json(staging)
    _publish_single_part(spark, staging, target, ".json")
    return True


def write_text_file(spark: SparkSession, target: str, text: str) -> None:
    """Write a small text file (a header line) through the Hadoop file system."""
    fs, hpath, _ = hadoop_fs(spark, target)
    fs.mkdirs(hpath.getParent())
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()



def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read headed CSV with the options the writers use, under an optional schema."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def publish_dataset(df: DataFrame, uri: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                    mode: str = "overwrite", options: dict | None = None) -> None:
    """Write a result straight from the executors to any Hadoop URI (s3a://, hdfs://, file://)."""
    writer = df.write.mode(mode).format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(uri)
