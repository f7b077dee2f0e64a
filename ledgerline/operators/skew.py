"""Ordered operations within a key that stay balanced when one key is huge.

A window partitioned by a key sends all rows of that key to one task.  When
a single key (a load bot, a heartbeat object) holds a large share of the
rows, that task becomes the whole job.  These operators cut every key's rows
into ranges of the ordering column, compute the window within each range, and
carry the result across range borders from a summary with one row per key
and range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _beside(rows: DataFrame, summary: DataFrame, key: str, value: str) -> DataFrame:
    """Adds ``value`` of the summary row with the same key and range; null keys match each other."""
    other = summary.select(F.col(key).alias("_key"), F.col("_bucket").alias("_at"), value)
    same = F.col(key).eqNullSafe(F.col("_key")) & F.col("_bucket").eqNullSafe(F.col("_at"))
    return rows.join(other, same, "left")


def with_previous(df: DataFrame, key: str, order: str, columns: Sequence[str], bucket_width: int,
                  prefix: str = "_prev_") -> DataFrame:
    """Adds ``<prefix><c>`` = value of ``c`` in the key's previous row by ``order``.

    ``order`` must be an integer column with unique values per key (a version
    id); no window group holds more than ``bucket_width`` rows.
    """
    carried = [order, *columns]
    cut = df.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket_width)))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(order)
    rows = cut.withColumn("_before", F.lag(F.struct(*carried)).over(in_bucket))
    # The first row of a range continues from the last row of the key's nearest earlier range.
    last_rows = cut.groupBy(key, "_bucket").agg(F.max_by(F.struct(*carried), F.col(order)).alias("_last"))
    carry = last_rows.withColumn("_carry", F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket")))
    out = _beside(rows, carry, key, "_carry").withColumn("_before", F.coalesce("_before", "_carry"))
    return out.select(*df.columns, *[F.col(f"_before.{c}").alias(f"{prefix}{c}") for c in carried])


def rank_within_key(df: DataFrame, key: str, order: Sequence[Column], bucket: Column,
                    name: str = "rank") -> DataFrame:
    """Adds ``name`` = row_number within ``key`` by ``order`` without a hot task.

    ``bucket`` must not increase along ``order`` (rows earlier in the order
    sit in greater or equal buckets), e.g. the hour of a timestamp when
    ordering newest first.  Ranks are computed per bucket and shifted by the
    row counts of the key's earlier buckets.
    """
    cut = df.withColumn("_bucket", bucket)
    local = cut.withColumn("_local", F.row_number().over(Window.partitionBy(key, "_bucket").orderBy(*order)))
    earlier = Window.partitionBy(key).orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (cut.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))))
    rank = F.col("_local") + F.col("_offset")
    return _beside(local, offsets, key, "_offset").select(*df.columns, rank.cast("int").alias(name))
