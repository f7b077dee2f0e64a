"""The row after each row in a total order, without sorting everything in one task."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next(df: DataFrame, key: str, columns: list[str], name: str = "next", parts: int | None = None,
              tie: list[str] | None = None) -> DataFrame:
    """Adds struct ``name``: ``columns`` of the row that follows by descending ``key``.

    After the last row comes the first; a single row follows itself.  Null
    keys come last, and rows with equal keys are ordered by a hash of ``tie``, or
    else of ``columns``.  Rows are cut into ``parts`` ranges of the key, and the first
    row of each range is also given to the range before it.
    """
    spark = df.sparkSession
    parts = parts or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    numeric = df.withColumn("_key", F.col(key).cast("double"))
    cuts = sorted(set(numeric.approxQuantile("_key", [i / parts for i in range(1, parts)], 1 / (4 * parts)))) or [0.0]
    ranges = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="_key", outputCol="_range",
                        handleInvalid="keep")
    # Ranges are numbered in the order of the rows; null keys form the last one.
    ranged = (ranges.transform(numeric)
              .withColumn("_range", F.when(F.col(key).isNull(), len(cuts) + 1).otherwise(len(cuts) - F.col("_range"))
                          .cast("int"))
              .withColumn("_tie", F.xxhash64(*(tie or columns))))
    heads = sorted((tuple(r) for r in ranged.groupBy("_range").agg(F.max(F.struct(key, "_tie")).alias("head"))
                    .select("_range", "head.*").collect()), key=lambda r: r[0])
    if not heads:
        return df.withColumn(name, F.struct(*columns))
    # One row per range, so this side is always small enough to broadcast.
    copies = spark.createDataFrame(
        [(k, t, heads[i - 1][0]) for i, (_, k, t) in enumerate(heads)],
        f"_head {df.schema[key].dataType.simpleString()}, _head_tie bigint, _before int")
    is_head = F.col(key).eqNullSafe(F.col("_head")) & (F.col("_tie") == F.col("_head_tie"))
    placed = (ranged.join(F.broadcast(copies), is_head, "left")
              .withColumn("_copy", F.explode(F.when(F.col("_before").isNull(), F.array(F.lit(False)))
                                             .otherwise(F.array(F.lit(False), F.lit(True)))))
              .withColumn("_range", F.when(F.col("_copy"), F.col("_before")).otherwise(F.col("_range"))))
    order = Window.partitionBy("_range").orderBy("_copy", F.desc_nulls_last(key), F.desc("_tie"))
    return (placed.select(*df.columns, "_range", "_copy", "_tie")
            .withColumn(name, F.lead(F.struct(*columns)).over(order))
            .where(~F.col("_copy")).select(*df.columns, name))
