"""Exact histogram of encoded lengths, and what it answers for any context limit.

One row per length holds the number of texts and the sums over all longer
and shorter ones.  Totals, quantiles and the tokens that remain after
truncation then need no further look at the texts, whatever the limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import new_run_dir

LENGTHS_PER_BLOCK = 4096


def length_histogram(lengths: DataFrame, column: str = "n_tokens") -> DataFrame:
    """One row per distinct length, ordered by ``n_tokens``.

    - ``texts``: texts of exactly this length; ``texts_at_least``: of this length or more
    - ``tokens_at_least``: their tokens; ``tokens_total``: tokens of all texts
    - ``tokens_kept``: tokens left when every text is cut to this length
    - ``share_within``: share of texts no longer than this, for quantiles

    Null lengths are ignored; an empty table gives no rows.  The counts per
    length are written to the session's shared folder first, so that texts
    are encoded once.
    """
    folder = new_run_dir(lengths.sparkSession, "lengths")
    (lengths.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("bigint").alias("n_tokens"))
     .agg(F.count(F.lit(1)).alias("texts")).write.parquet(folder))
    counts = (lengths.sparkSession.read.schema("n_tokens bigint, texts bigint").parquet(folder)
              .withColumn("block", F.floor(F.col("n_tokens") / LENGTHS_PER_BLOCK)))
    tokens = F.sum(F.col("n_tokens") * F.col("texts"))
    # Suffix sums over blocks of lengths, then within a block: no task sees all lengths.
    blocks = counts.groupBy("block").agg(F.sum("texts").alias("texts"), tokens.alias("tokens"))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = Window.partitionBy()
    after = blocks.select("block", *[F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"{c}_after")
                                     for c in ("texts", "tokens")],
                          F.sum("texts").over(all_blocks).alias("texts_total"),
                          F.sum("tokens").over(all_blocks).alias("tokens_total"))
    inside = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    summed = (counts.withColumn("texts_inside", F.sum("texts").over(inside))
              .withColumn("tokens_inside", F.sum(F.col("n_tokens") * F.col("texts")).over(inside))
              .join(after, "block")
              .withColumn("texts_at_least", F.col("texts_inside") + F.col("texts_after"))
              .withColumn("tokens_at_least", F.col("tokens_inside") + F.col("tokens_after")))
    kept = F.col("tokens_total") - F.col("tokens_at_least") + F.col("n_tokens") * F.col("texts_at_least")
    within = (F.col("texts_total") - F.col("texts_at_least") + F.col("texts")) / F.col("texts_total")
    return summed.select("n_tokens", "texts", "texts_at_least", "tokens_at_least", "tokens_total",
                         kept.alias("tokens_kept"), within.alias("share_within")).orderBy("n_tokens")


def tokens_kept(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """Tokens left and texts cut for each context limit, listed or not in the histogram."""
    rows = [F.struct(F.lit(limit).cast("bigint").alias("context_limit"),
                     F.coalesce(F.sum(F.least("n_tokens", F.lit(limit)) * F.col("texts")), F.lit(0)).alias("tokens"),
                     F.coalesce(F.sum(F.when(F.col("n_tokens") > limit, F.col("texts"))), F.lit(0)).alias("texts_cut"))
            for limit in limits]
    return histogram.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def quantile(share: float) -> Column:
    """Aggregate over a histogram: the shortest length that ``share`` of the texts do not exceed."""
    return F.min(F.when(F.col("share_within") >= share, F.col("n_tokens")))
