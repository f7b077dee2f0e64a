import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import neighbours


def brute_force(rows, k):
    usable = [(i, np.array(v, float)) for i, v in rows
              if v and i is not None and None not in v and np.isfinite(v).all() and any(v)]
    out = {}
    for i, v in usable:
        if i % 20 == 0:
            scored = sorted({(-float(v @ w), j) for j, w in usable if j != i})[:k]
            out[i] = [j for _, j in scored]
    return out


def test_finds_most_true_neighbours(spark):
    draw = np.random.default_rng(0)
    centres = draw.normal(size=(10, 24))
    vectors = centres[draw.integers(0, 10, 800)] + draw.normal(size=(800, 24))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[300:360] = vectors[300]  # copies: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2020, []), (2040, [0.0] * 24), (2060, [float("nan")] * 24), (2080, [None] * 24),
             (2100, [float("inf")] * 24)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = {}
    for r in neighbours.search(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        assert r["score"] == np.dot(vectors[r["query_id"]], vectors[r["vec_id"]]).round(12) or abs(
            r["score"] - vectors[r["query_id"]] @ vectors[r["vec_id"]]) < 1e-12
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    expected = brute_force(rows, 20)
    assert found.keys() == expected.keys() and all(len(f) == 20 for f in found.values())
    assert found[300] == expected[300] == list(range(301, 321))
    assert np.mean([len(set(found[q]) & set(expected[q])) / 20 for q in expected]) >= 0.9


def test_few_rows_and_none(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0, 0.0]), (1, [1.0, 0.0, 0.0]), (20, [0.5, 0.5, 0.0])],
                               "vec_id bigint, embedding array<float>")
    found = neighbours.search(df, F.col("vec_id") % 20 == 0, probes=8).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 1.0), (0, 2, 20, 0.5), (20, 1, 0, 0.5), (20, 2, 1, 0.5)]
    assert neighbours.search(df.limit(0), F.lit(True)).collect() == []


def test_small_tables_give_all_vectors(spark):
    vectors = np.random.default_rng(4).normal(size=(10, 64))
    vectors[1] = -vectors[0]
    rows = [(20 * i, v.tolist()) for i, v in enumerate(vectors)]
    found = {}
    for r in neighbours.search(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"),
                               F.lit(True)).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert found == brute_force(rows, 20) and found[0][-1] == 20


def test_hadamard_keeps_lengths():
    vectors = np.random.default_rng(1).normal(size=(5, 64))
    assert np.allclose(np.linalg.norm(neighbours._hadamard(vectors), axis=1), np.linalg.norm(vectors, axis=1))
