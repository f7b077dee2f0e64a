"""Connected components of large graphs by alternating star contractions.

Every round hangs each node's neighbours on the smallest one it knows, first
the larger neighbours, then the smaller ones.  The number of edges never
grows, and the rounds needed grow with the logarithm of the graph's size.
Each round is written to the given shared folder, which cuts the lineage and
survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("dst", "src"))
    least = both.groupBy("src").agg(F.min("dst").alias("least"))
    return (both.join(least, "src").where("dst > src")
            .select(F.col("dst").alias("src"), F.least("src", "least").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    least = down.groupBy("src").agg(F.min("dst").alias("least"))
    inner = down.join(least, "src").where("dst <> least").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    return inner.union(least).distinct()


def components(edges: DataFrame, folder: str) -> DataFrame:
    """Rows (``node``, ``label``): the smallest node connected to each node of an edge.

    ``edges`` has columns ``src`` and ``dst`` of one orderable type, without
    nulls.  Nodes that are the smallest of their component are listed too.
    ``folder`` is a new folder on storage all executors share.
    """
    spark = edges.sparkSession
    edges.where("src <> dst").write.parquet(f"{folder}/round-0")
    before, number = None, 0
    while True:
        current = spark.read.parquet(f"{folder}/round-{number}")
        state = current.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(src, dst))")).first()
        if state == before or not state[0]:
            break
        before, number = state, number + 1
        _small_star(_large_star(current)).write.parquet(f"{folder}/round-{number}")
    tops = current.select(F.col("dst").alias("node"), F.col("dst").alias("label")).distinct()
    return current.select(F.col("src").alias("node"), F.col("dst").alias("label")).union(tops)
