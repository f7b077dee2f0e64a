"""Tables that change together.

A set of tables lives under one folder.  A change first writes its data to
new folders, which nobody reads yet, and then publishes one small listing of
the folders every table consists of.  Readers follow the latest listing, so
they see all of a change or nothing of it, and files that a change doesn't
concern are never touched.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.files import hadoop_fs

LISTINGS = "_listings"


def _listings(spark: SparkSession, root: str) -> list[str]:
    fs, path, _ = hadoop_fs(spark, f"{root}/{LISTINGS}")
    if not fs.exists(path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(name for name in names if name.endswith(".json") and not name.startswith("."))


def published(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """The folders of every table, as of the latest listing."""
    names = _listings(spark, root)
    if not names:
        return {}
    fs, path, jvm = hadoop_fs(spark, f"{root}/{LISTINGS}/{names[-1]}")
    stream = fs.open(path)
    try:
        return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def publish(spark: SparkSession, root: str, tables: dict[str, list[str]]) -> None:
    """Make the named tables consist of the given folders; other tables stay as they are.

    Fails if another change was published in the meantime.
    """
    names = _listings(spark, root)
    listing = published(spark, root) | tables
    number = int(names[-1].removesuffix(".json")) + 1 if names else 0
    fs, target, jvm = hadoop_fs(spark, f"{root}/{LISTINGS}/{number:09d}.json")
    draft = jvm.org.apache.hadoop.fs.Path(f"{root}/{LISTINGS}/.{uuid.uuid4().hex}.json")
    stream = fs.create(draft, False)
    try:
        stream.write(json.dumps(listing).encode())
    finally:
        stream.close()
    if fs.exists(target) or not fs.rename(draft, target):
        raise RuntimeError(f"{root} was changed by another run")


def read_published(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """The table ``name`` as of the latest listing; with a ``schema``, a table without folders is empty."""
    folders = published(spark, root).get(name, [])
    if not folders and schema is not None:
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*folders)
