"""Approximate nearest neighbours by cross-polytope hashing.

Vectors are turned by fast pseudo-rotations (random signs and Hadamard
transforms) and assigned to the nearest signed axis, in several tables with
rotations of their own.  A query looks into the buckets of its nearest axes in
every table, and the candidates found there are ranked by their exact inner
product.  A query that finds too few there is compared with all vectors.
Buckets of any size are compared in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import new_run_dir

TURNS = 3
BLOCK_ROWS = 10_000


def _hadamard(values: np.ndarray) -> np.ndarray:
    """Hadamard transform of every row, in n log n steps."""
    rows, size = values.shape
    half = 1
    while half < size:
        pairs = values.reshape(rows, -1, 2, half)
        values = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, size)
        half *= 2
    return values / np.sqrt(size)


def axes(vectors: np.ndarray, table: int, most: int) -> np.ndarray:
    """The ``most`` nearest signed axes of every vector after the table's rotation, nearest first.

    Axis i is number 2i, its negative 2i + 1.
    """
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    turned = np.zeros((len(vectors), size))
    turned[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng([17, table]).choice([-1.0, 1.0], (TURNS, size))
    for turn in signs:
        turned = _hadamard(turned * turn)
    both = np.stack([turned, -turned], axis=2).reshape(len(vectors), 2 * size)
    return np.argsort(-both, axis=1, kind="stable")[:, :most]


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.values.to_numpy(zero_copy_only=False)[
        vectors.offsets[0].as_py():vectors.offsets[-1].as_py()].astype(np.float64).reshape(len(vectors), -1)


def _buckets(vector: Column | str, tables: int, most: int) -> Column:
    """Array of (table, axis) buckets of a vector column."""
    kind = pa.struct([("table", pa.int32()), ("axis", pa.int32())])

    @F.arrow_udf("array<struct<table: int, axis: int>>")
    def found(vectors: pa.Array) -> pa.Array:
        matrix = _matrix(vectors)
        each = np.stack([axes(matrix, table, most) for table in range(tables)], axis=1).astype(np.int32)
        table = np.broadcast_to(np.arange(tables, dtype=np.int32)[None, :, None], each.shape)
        pairs = pa.StructArray.from_arrays([pa.array(table.ravel()), pa.array(each.ravel())], fields=list(kind))
        return pa.ListArray.from_arrays(np.arange(len(matrix) + 1, dtype=np.int32) * (tables * each.shape[2]), pairs)

    return found(vector)


def usable(vector: Column | str) -> Column:
    """Whether a vector can be compared: not null, empty or zero, and all components finite."""
    value = F.col(vector) if isinstance(vector, str) else vector
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(value, finite) & F.exists(value, lambda x: x != 0), F.lit(False))


def search(vectors: DataFrame, queries: Column, k: int = 20, id_column: str = "vec_id", vector: str = "embedding",
           tables: int = 8, probes: int = 20) -> DataFrame:
    """The ``k`` rows of largest inner product found for every row that ``queries`` selects.

    Returns ``query_id``, ``rank`` (from 1), ``id_column`` and ``score``, nearest
    first, ties to the smaller id; a row is no neighbour of its own id.
    Vectors that are not :func:`usable` take no part.  All vectors must have one
    length.  Hashing follows directions, so the vectors should have similar
    norms.  More ``tables`` and ``probes`` find more of the true neighbours and
    compare more candidates.  Fewer than ``k`` rows come back only where the
    table has no more.
    """
    spark = vectors.sparkSession
    rows = (vectors.where(usable(vector) & F.col(id_column).isNotNull())
            .select(F.col(id_column).cast("bigint").alias("id"), F.transform(vector, lambda x: x.cast("double"))
                    .alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks")))
    # Equal vectors are compared once; only the smallest ids of each can be among the k nearest.
    smallest = Window.partitionBy("vector").orderBy("id")
    distinct = (rows.select("vector", "id").withColumn("n", F.row_number().over(smallest)).where(F.col("n") <= k + 1)
                .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    asked = rows.where("asks").select("id", "vector")
    folder = new_run_dir(spark, "neighbours")
    _nearest(asked.withColumn("bucket", F.explode(_buckets("vector", tables, probes))),
             distinct.withColumn("bucket", F.explode(_buckets("vector", tables, 1))), k).write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    # A query sees all of its own bucket, so only buckets with at most k other ids leave queries short: there are few.
    short = asked.join(near.where(F.col("rank") == k).select(F.col("query_id").alias("id")), "id", "left_anti")
    if not short.isEmpty():
        whole = F.struct(F.lit(0).alias("table"), F.lit(0).alias("axis"))
        more = _nearest(short.withColumn("bucket", whole), distinct.withColumn("bucket", whole), k)
        near = near.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(more)
    return near.select("query_id", "rank", F.col("id").alias(id_column), "score")


def _nearest(asked: DataFrame, index: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of the vectors that share a ``bucket`` with each query."""
    spark = index.sparkSession
    # A large bucket is cut into blocks; there are at most tables x axes buckets to count.
    sizes = index.groupBy("bucket").count().select("bucket", F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks"))
    asks = asked.groupBy("bucket").count().select("bucket", F.ceil(F.col("count") / BLOCK_ROWS).alias("turns"))
    cuts = F.broadcast(spark.createDataFrame(sizes.join(asks, "bucket").collect(),
                                             "bucket struct<table: int, axis: int>, blocks bigint, turns bigint"))
    spread = lambda c: F.pmod(F.xxhash64(c), F.col("blocks" if c == "vector" else "turns"))
    every = lambda c: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(c) - 1))
    left = (asked.join(cuts, "bucket").withColumn("turn", spread("id")).withColumn("block", every("blocks"))
            .select("bucket", "block", "turn", "id", "vector"))
    right = (index.join(cuts, "bucket").withColumn("block", spread("vector")).withColumn("turn", every("turns"))
             .select("bucket", "block", "turn", "ids", F.col("vector").alias("other")))

    def compare(questions: pa.Table, candidates: pa.Table) -> pa.Table:
        empty = pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()),
                          "score": pa.array([], pa.float64())})
        if not questions.num_rows or not candidates.num_rows:
            return empty
        asking = questions.column("id").to_numpy()
        queries = _matrix(questions.column("vector").combine_chunks())
        others = _matrix(candidates.column("other").combine_chunks())
        ids = candidates.column("ids").combine_chunks()
        firsts, counts = ids.offsets.to_numpy(), np.diff(ids.offsets.to_numpy())
        flat, out, most = ids.values.to_numpy(), [], min(k + 1, len(others))
        first_id = flat[firsts[:-1]]
        for start in range(0, len(queries), 256):
            scores = queries[start:start + 256] @ others.T
            # Everything that ties with the last place stays in; ids decide later.
            last = np.partition(scores, len(others) - most, axis=1)[:, len(others) - most]
            q, c = np.nonzero(scores >= last[:, None] - 1e-12)
            order = np.lexsort((first_id[c], -scores[q, c], q))
            q, c = q[order], c[order]
            place = np.arange(len(q)) - np.searchsorted(q, q)
            q, c = q[place < most], c[place < most]
            exact = np.einsum("ij,ij->i", queries[start + q], others[c])
            size = counts[c]
            at = np.repeat(firsts[c] - np.cumsum(size) + size, size) + np.arange(size.sum())
            out.append(pa.table({"query_id": np.repeat(asking[start + q], size), "id": flat[at],
                                 "score": np.repeat(exact, size)}))
        return pa.concat_tables([empty, *out])

    keys = ["bucket", "block", "turn"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        compare, "query_id bigint, id bigint, score double")
    # A candidate comes from several tables with the same score.
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.where("query_id <> id").groupBy("query_id", "id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k))
