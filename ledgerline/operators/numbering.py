"""Dense, ordered row numbers computed without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted by the ordering, the
sorted result is checkpointed (so both passes below see the same
partitions), each row's index within its partition comes from
``monotonically_increasing_id``, and each partition's offset is the sum of
the sizes of the partitions before it, a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import shared_dir


def number_rows(df: DataFrame, order: list[Column | str], name: str = "row_id", start: int = 1) -> DataFrame:
    """Adds ``name`` = start, start + 1, ... following ``order`` (make it total)."""
    shared_dir(df.sparkSession)  # the checkpoint below goes to the shared folder
    ordered = (df.orderBy(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a size that is bounded by the partition count.
    offsets = F.broadcast(sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
                          .select("_pid", "_offset"))
    return (ordered.join(offsets, "_pid")
            .withColumn(name, (F.col("_offset") + local + F.lit(start)).cast("bigint"))
            .drop("_pid", "_mid", "_offset"))
