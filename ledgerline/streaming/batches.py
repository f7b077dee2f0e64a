"""Results of micro-batches kept side by side, merged on read and compacted now and then.

Each micro-batch owns the partition ``batch_id=<n>`` of a folder, so a
replayed batch replaces its own rows and nothing that readers use is
rewritten in place.  A compaction folds all batches so far into a new folder
``through=<last batch>``; it counts only once it is complete.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _compactions(spark: SparkSession, compacted_root: str) -> list[int]:
    """Batch ids up to which complete compactions have folded the batches."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(compacted_root)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    done = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("through=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(int(name.split("=", 1)[1]))
    return sorted(done)


def stored(spark: SparkSession, batches_dir: str, compacted_root: str | None = None,
           through: int | None = None) -> DataFrame:
    """Rows of the latest compaction plus those of the batches after it, up to batch ``through``."""
    batches = spark.read.parquet(batches_dir)
    if through is not None:
        batches = batches.where(F.col("batch_id") <= through)
    folded = _compactions(spark, compacted_root) if compacted_root else []
    if not folded:
        return batches.drop("batch_id")
    compacted = spark.read.parquet(f"{compacted_root}/through={folded[-1]}")
    return compacted.unionByName(batches.where(F.col("batch_id") > folded[-1]).drop("batch_id"))


def compact(spark: SparkSession, batches_dir: str, compacted_root: str,
            fold: Callable[[DataFrame], DataFrame]) -> int:
    """Fold everything stored so far with ``fold``, reading only the last compaction and later batches.

    Returns the last folded batch id (-1 when there is none).
    """
    through = spark.read.parquet(batches_dir).agg(F.max("batch_id")).first()[0]
    if through is None:
        return -1
    if through not in _compactions(spark, compacted_root):
        (fold(stored(spark, batches_dir, compacted_root, through))
         .write.mode("overwrite").parquet(f"{compacted_root}/through={through}"))
    return through
