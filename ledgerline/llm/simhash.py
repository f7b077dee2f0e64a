"""SimHash fingerprints and groups of texts whose fingerprints nearly agree.

Fingerprints are compared through a segment-popcount embedding: each
two-bit segment is mapped to its number of set bits.  The Manhattan distance
of two embeddings never exceeds the Hamming distance of the fingerprints, so
fingerprints within the limit agree on all segments but a few, and share a
cell of at least one of the grids laid over subsets of the segments.  Only
fingerprints that share a cell go on to the exact check.

The exact check needs no pairs: two fingerprints differ in at most two bits
exactly if some 64-bit value lies within one bit of both.  Each remaining
fingerprint is grouped with others under these values, which costs the same
for every row however large a group of near copies is.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.llm.words import in_slices, release_held, utf8
from ledgerline.session import new_run_dir

BITS = 64
MAX_DISTANCE = 2  # what one shared value within one bit of both sides can prove
LOW_BITS = 0x5555555555555555


def _fingerprint(text: bytes, words: int, seed: int) -> int:
    """Bits set in over half of the hashes of the text's shingles."""
    found = text.lower().split()  # bytes: only A-Z and ASCII white space count
    if not found:
        return 0
    if len(found) > words:
        shingles = map(b" ".join, zip(*(found[i:] for i in range(words))))
    else:
        shingles = [b" ".join(found)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, seed) for s in shingles), np.uint64, max(1, len(found) - words + 1))
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 4096):
        raw = hashes[start:start + 4096].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(raw, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes)).view(">i8")[0])


def fingerprint(text: Column | str, words: int = 3, seed: int = 42) -> Column:
    """64-bit SimHash (``bigint``) of a text's word shingles, repeats included.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case.  A text with fewer words than a shingle is one shingle; a null
    text or one without words has fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        release_held()
        return in_slices(lambda part: pa.array([_fingerprint(t, words, seed) for t in utf8(part)], pa.int64()),
                         texts, pa.int64())

    return hashed.asNondeterministic()(text)


def popcount_embedding(value: Column) -> Column:
    """Set bits of every two-bit segment, in unary: the Hamming distance of two
    embeddings is the Manhattan distance of the counts."""
    low, high = value.bitwiseAND(F.lit(LOW_BITS)), F.shiftrightunsigned(value, 1).bitwiseAND(F.lit(LOW_BITS))
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def grid_masks(max_distance: int = MAX_DISTANCE, spare: int = 3) -> list[int]:
    """Masks of the segments each grid looks at.

    The segments are dealt to ``max_distance + spare`` blocks; a distance of
    ``max_distance`` touches at most that many blocks, so some choice of
    ``spare`` blocks is untouched.
    """
    blocks = max_distance + spare
    block = [sum(0b11 << (2 * s) for s in range(b, BITS // 2, blocks)) for b in range(blocks)]
    masks = [sum(block[b] for b in chosen) for chosen in combinations(range(blocks), spare)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _candidates(prints: DataFrame, max_distance: int) -> DataFrame:
    """Distinct fingerprints that share a grid cell with another one."""
    embedded = popcount_embedding(F.col("print"))
    cells = F.array(*[F.struct(F.lit(i).alias("grid"), embedded.bitwiseAND(F.lit(mask)).alias("counts"))
                      for i, mask in enumerate(grid_masks(max_distance))])
    celled = prints.select("print", F.explode(cells).alias("cell"))
    # min and max tell whether a cell holds two different fingerprints, and combine before the shuffle.
    shared = (celled.groupBy("cell").agg(F.min("print").alias("a"), F.max("print").alias("b"))
              .where("a <> b").select("cell"))
    return celled.join(shared, "cell", "left_semi").select("print").distinct()


def _shared_values(value: Column, max_distance: int) -> Column:
    """Values that two fingerprints have in common exactly if they are close enough."""
    bits = [F.lit((1 << b) - ((1 << BITS) if b == BITS - 1 else 0)) for b in range(BITS)]
    if max_distance == 2:  # everything within one bit
        return F.array(value, *[value.bitwiseXOR(bit) for bit in bits])
    return F.array(*[F.struct(bit, value.bitwiseOR(bit)) for bit in bits])  # all bits but one


def links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Edges (``src``, ``dst``) between fingerprints, connecting all within ``max_distance`` bits.

    ``prints`` has distinct values in its column ``print``.  The edges connect
    the same groups as the full set of close pairs, with at most 65 edges per
    fingerprint.
    """
    if max_distance not in (1, MAX_DISTANCE):
        raise ValueError(f"max_distance must be 1 or {MAX_DISTANCE}")
    close = _candidates(prints, max_distance).select(
        "print", F.explode(_shared_values(F.col("print"), max_distance)).alias("value"))
    centres = (close.groupBy("value").agg(F.min("print").alias("dst"), F.max("print").alias("other"))
               .where("dst <> other").select("value", "dst"))
    return (close.join(centres, "value").where("print <> dst")
            .select(F.col("print").alias("src"), "dst").distinct())


def _row_hash(docs: DataFrame) -> Column:
    """Hash of all columns.  ``xxhash64`` passes over nulls, so their places are hashed as well."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return F.xxhash64(*columns, *[c.isNull() for c in columns])


def groups(docs: DataFrame, words: int = 3, max_distance: int = MAX_DISTANCE,
           id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's id, ``print``, ``row_hash`` (of all its columns), ``label`` and ``component``.

    ``label`` is a fingerprint that tells the groups of near copies apart.
    ``component`` is the smallest id among the texts that can be reached over
    links between fingerprints at most ``max_distance`` bits apart, the row's
    own included.  Null ids are never the smallest unless a group has no other;
    texts without words share fingerprint 0 and are linked like any others.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "simhash")
    docs.select(F.col(id_column).alias("id"), _row_hash(docs).alias("row_hash"),
                fingerprint(text, words).alias("print")).write.parquet(f"{folder}/prints")
    rows = spark.read.parquet(f"{folder}/prints")
    prints = rows.groupBy("print").agg(F.min("id").alias("first"))
    labels = components(links(prints.select("print"), max_distance), f"{folder}/components")
    labelled = prints.join(labels, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("label", "print").alias("label"))
    smallest = labelled.groupBy("label").agg(F.min("first").alias("component"))
    return rows.join(labelled.join(smallest, "label").select("print", "label", "component"), "print")


def deduplicate(docs: DataFrame, words: int = 3, max_distance: int = MAX_DISTANCE,
                id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near copies: the one with the smallest id.

    Of rows with that id, the one with the smallest hash of all columns stays,
    once.  Groups may share ids or have none.  Columns stay as they are.
    """
    found = groups(docs, words, max_distance, id_column, text)
    order = F.struct(F.col("id").isNull(), "id", "row_hash")
    kept = found.groupBy("label").agg(F.min(order).alias("kept")).select(
        F.col("kept.id").alias("_kept_id"), F.col("kept.row_hash").alias("_kept_hash"))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    hashed = docs.withColumn("_row_hash", _row_hash(docs))
    same = (hashed["_row_hash"] == kept["_kept_hash"]) & hashed[id_column].eqNullSafe(kept["_kept_id"])
    return hashed.join(kept, same, "left_semi").dropDuplicates(["_row_hash", id_column]).select(*columns)
