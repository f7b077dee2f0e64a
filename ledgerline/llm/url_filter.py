"""URL filtering against a list of hosts and path beginnings.

Rules and URLs are brought to the same canonical keys: a host or one of its
parent domains, and the beginning of the path.  A blocked Bloom filter of the
listed keys (every key sets bits in one 64-bit word only) lets most URLs pass
without a lookup; what may be listed goes on to an exact hash join, which
removes the false positives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_SET = 5
MOST_WORDS = 1 << 21  # 16 MB: with more rules the filter passes more to the join, but grows no further


def host(url: Column | str) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"^[\s\S]*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^[\s\S]*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """All keys a rule for this URL could have: parent domains with path beginnings of the given lengths."""
    labels = F.split(host, r"\.", -1)
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = F.filter(F.array(*[F.lit(n) for n in path_lengths]), lambda n: n <= F.char_length(path))
    return F.flatten(F.transform(domains, lambda d: F.transform(
        fitting, lambda n: F.concat(d, F.lit("\n"), F.substring(path, F.lit(1), n)))))


def _words_and_masks(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The word of the filter each hash belongs to, and the bits it sets there."""
    hashes = hashes.astype(np.uint64)
    masks = np.zeros(len(hashes), np.uint64)
    for i in range(BITS_SET):
        masks |= np.uint64(1) << ((hashes >> np.uint64(6 * i)) & np.uint64(63))
    return ((hashes >> np.uint64(32)) % np.uint64(size)).astype(np.int64), masks


def bloom_filter(rules: DataFrame, rows: int) -> np.ndarray:
    """Blocked Bloom filter of the rules' column ``key``, built in parallel."""
    size = int(min(MOST_WORDS, max(1, rows // 4)))

    def words(batches):
        for batch in batches:
            at, masks = _words_and_masks(batch.column(0).to_numpy(), size)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(masks.view(np.int64))], ["at", "mask"])

    hashed = rules.select(F.xxhash64("key").alias("h")).mapInArrow(words, "at bigint, mask bigint")
    merged = hashed.groupBy("at").agg(F.bit_or("mask").alias("mask")).toArrow()
    out = np.zeros(size, np.uint64)
    out[merged["at"].to_numpy()] = merged["mask"].to_numpy().view(np.uint64)
    return out


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has ``host``, ``path`` (its beginning) and ``verdict``.  A rule
    fits its host and all subdomains; of the rules that fit, the longest wins
    (ties: first by code point).  Without one, ``rule`` is null and the verdict
    is ``default``.  Rules with a null host, path or verdict are ignored.
    Columns of ``pages`` with the names of the added ones are replaced.
    """
    spark = pages.sparkSession
    listed = (rules.where("host is not null and path is not null and verdict is not null")
              .select(F.concat("host", F.lit("\n"), "path").alias("key"), F.concat("host", "path").alias("rule"),
                      F.col("verdict").alias("rule_verdict")).groupBy("key", "rule")
              .agg(F.min("rule_verdict").alias("rule_verdict")))
    lengths = [r[0] for r in rules.where("path is not null").select(F.char_length("path")).distinct().collect()]
    bits = spark.sparkContext.broadcast(bloom_filter(listed, listed.count()))

    @F.arrow_udf("array<boolean>")
    def maybe_listed(hashes: pa.Array) -> pa.Array:
        at, masks = _words_and_masks(hashes.values.to_numpy(), len(bits.value))
        return pa.ListArray.from_arrays(hashes.offsets, pa.array(bits.value[at] & masks == masks))

    added = ["host", "path", "rule", "verdict"]
    kept = [c for c in pages.columns if c not in added]
    keyed = (pages.select(*[F.col(f"`{c}`") for c in kept], host(F.col(url)).alias("host"),
                          path(F.col(url)).alias("path"))
             .withColumn("_row", F.monotonically_increasing_id())
             .withColumn("_keys", canonical_keys(F.col("host"), F.col("path"), lengths)))
    possible = keyed.withColumn("_listed", maybe_listed(F.transform("_keys", lambda k: F.xxhash64(k))))
    hits = F.filter("_keys", lambda key, i: F.get("_listed", i))
    exact = (possible.withColumn("_key", F.explode_outer(hits)).drop("_keys", "_listed")
             .join(listed, F.col("_key") == F.col("key"), "left"))
    order = F.struct(-F.char_length("rule"), "rule", "rule_verdict")
    best = F.min(F.when(F.col("rule").isNotNull(), order)).alias("_best")
    names = [*kept, "host", "path"]
    return (exact.groupBy("_row").agg(*[F.first(f"`{c}`").alias(c) for c in names], best)
            .select(*[F.col(f"`{c}`") for c in names], F.col("_best.rule").alias("rule"),
                    F.coalesce("_best.rule_verdict", F.lit(default)).alias("verdict")))
