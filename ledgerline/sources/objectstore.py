"""Named-file publishing to a file system or object store from the executors.

Spark's writers name their own part files; jobs that must publish files
under given names (one filtered CSV per input file, archive copies) write
them from the tasks with Arrow's file-system layer, which speaks to local
disks, HDFS and S3-compatible stores alike.  Each task writes the rows of
its partition, so the driver never holds file contents.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WRITE_RESULT_SCHEMA = "target STRING, bytes BIGINT"


def qualified(spark: SparkSession, root: str) -> str:
    """``root`` with a scheme: a path without one lies in Spark's default file system."""
    if re.match(r"[A-Za-z][\w+.-]*:/", root):
        return root
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def arrow_location(uri: str) -> str:
    """A location in Arrow's notation: a plain path for local files, else a URI.

    Spark writes S3 addresses as ``s3a://`` and local ones as ``file:/``.
    """
    scheme, rest = uri.split(":", 1)
    if scheme == "file":
        return "/" + rest.strip("/")
    return f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{rest}".rstrip("/")


def _filesystem(uri: str):
    import pyarrow.fs as pafs
    location = arrow_location(uri)
    return (pafs.LocalFileSystem(), location) if location.startswith("/") else pafs.FileSystem.from_uri(location)


def _put(fs, path: str, data: bytes) -> None:
    """Write ``data`` so that readers see the whole file or nothing."""
    parent = path.rsplit("/", 1)[0]
    fs.create_dir(parent, recursive=True)
    if fs.type_name in ("local", "hdfs"):
        # A name per attempt, so a retried or speculative task never shares it.
        staging = f"{parent}/.{path.rsplit('/', 1)[1]}.{uuid.uuid4().hex}.inprogress"
        with fs.open_output_stream(staging) as out:
            out.write(data)
        fs.move(staging, path)
    else:
        with fs.open_output_stream(path) as out:
            out.write(data)


def write_named_files(df: DataFrame, root: str, pairs: list[tuple[str, str]]) -> DataFrame:
    """Write, per row and in order, each (relative path column, text column) pair.

    Files of one row are written one after the other, so a later file (an
    archive copy) exists only once the earlier one (the output) has been
    committed.  A NULL path skips that file.  Returns one row per written file.
    Rewriting a file with the same content is harmless, so task retries are
    safe.  The result is lazy: an action on it performs the writes.
    """
    uri = qualified(df.sparkSession, root)
    columns = [c for pair in pairs for c in pair]
    selected = df.select(*[F.col(c).alias(f"_c{i}") for i, c in enumerate(columns)])

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = _filesystem(uri)
        for pdf in batches:
            targets, sizes = [], []
            for row in pdf.itertuples(index=False):
                for k in range(len(pairs)):
                    rel, text = row[2 * k], row[2 * k + 1]
                    if rel is None or text is None:
                        continue
                    data = text.encode("utf-8")
                    target = f"{base}/{rel}"
                    _put(fs, target, data)
                    targets.append(target)
                    sizes.append(len(data))
            yield pd.DataFrame({"target": pd.Series(targets, dtype="object"),
                                "bytes": pd.Series(sizes, dtype="int64")})

    return selected.mapInPandas(write, WRITE_RESULT_SCHEMA)


def read_objects(spark, uri: str, glob: str | None = None, recursive: bool = True) -> DataFrame:
    """Object bodies under ``uri`` as rows (path, modificationTime, length, content).

    ``glob`` filters file names.  A zero-byte object yields no row with this
    reader; take keys from a version table where empty objects matter.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(uri)


def list_objects(spark, uri: str, glob: str | None = None) -> DataFrame:
    """Keys under ``uri`` with size and modification time; bodies are not read."""
    return read_objects(spark, uri, glob).select("path", "length", "modificationTime")
