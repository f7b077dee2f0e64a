import random

import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerline.llm import simhash
from ledgerline.llm.components import components
from ledgerline.session import new_run_dir
from tests.llm.data import ODD_TEXTS, sentence


def plain_fingerprint(text):
    words = bytes((text or "").encode()).lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, prints, distance=2):
    label = list(range(len(ids)))
    find = lambda i: i if label[i] == i else find(label[i])
    for i in range(len(ids)):
        for j in range(i):
            if bin(prints[i] ^ prints[j]).count("1") <= distance:
                label[find(i)] = find(j)
    groups = {}
    for i in range(len(ids)):
        groups.setdefault(find(i), []).append(ids[i])
    return {find(i): min((x for x in groups[find(i)] if x is not None), default=None) for i in range(len(ids))}, find


def test_groups_match_all_pairs(spark):
    base = sentence(1, 400)
    texts = (ODD_TEXTS + [base] * 5 + [base + f" x{i}" for i in range(40)] + [sentence(i, 60) for i in range(60)]
             + [sentence(9, 900).replace("amber", f"a{i}", 1) for i in range(30)])
    ids = list(range(100, 100 + len(texts)))
    ids[3] = None
    rows = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], "doc_id bigint, text string, component string")
    got = simhash.groups(rows).collect()
    prints = [plain_fingerprint(t) for t in texts]
    smallest, find = plain_components(ids, prints)
    expected = sorted((str(i), prints[n], smallest[find(n)]) for n, i in enumerate(ids))
    assert sorted((str(r["id"]), r["print"] % 2**64, r["component"]) for r in got) == expected
    kept = simhash.deduplicate(rows)
    assert kept.columns == rows.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted({str(smallest[find(n)]) for n in range(len(ids))})


@pytest.mark.parametrize("distance", [1, 2])
def test_links_connect_exactly_the_close_fingerprints(spark, distance):
    draw = random.Random(5)
    prints = {0, 1, 3, 7, 2**63, 2**64 - 1}
    for _ in range(40):  # chains whose steps flip one to three bits
        value = draw.getrandbits(64)
        for _ in range(6):
            prints.add(value)
            for bit in draw.sample(range(64), draw.randint(1, 3)):
                value ^= 1 << bit
    prints = sorted(prints)
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    edges = simhash.links(spark.createDataFrame([(p,) for p in signed], "print bigint"), distance)
    assert all(bin((r["src"] ^ r["dst"]) % 2**64).count("1") <= 2 * distance for r in edges.collect())
    labels = {r["node"]: r["label"] for r in components(edges, new_run_dir(spark, "test")).collect()}
    smallest, find = plain_components(signed, prints, distance)
    assert {p: labels.get(p, p) for p in signed} == {p: smallest[find(n)] for n, p in enumerate(signed)}


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert simhash.groups(empty).collect() == [] and simhash.deduplicate(empty).collect() == []
    repeated = spark.createDataFrame([(1, "same text here")] * 3 + [(2, "same text here"), (None, "other words entirely")],
                                     "doc_id bigint, text string")
    assert sorted(map(tuple, simhash.deduplicate(repeated).collect()), key=str) == [
        (1, "same text here"), (None, "other words entirely")]


def test_groups_without_ids_or_with_equal_ids_stay_apart(spark):
    rows = [(None, sentence(1, 60), "a"), (None, sentence(2, 60), "a"), (None, sentence(2, 60), "a"),
            (7, sentence(3, 60), "a"), (7, sentence(4, 60), "a"), (8, sentence(4, 60), "a"),
            (None, "moved", None), (None, None, "moved")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kept = sorted(map(tuple, simhash.deduplicate(df).collect()), key=str)
    assert kept == sorted(set(rows) - {rows[5]}, key=str)


def test_embedding_bounds_the_distance_from_below(spark):
    draw = random.Random(3)
    pairs = [(draw.getrandbits(63), draw.getrandbits(63)) for _ in range(200)]
    e = simhash.popcount_embedding
    rows = spark.createDataFrame(pairs, "a bigint, b bigint").select(
        "a", "b", F.bit_count(e(F.col("a")).bitwiseXOR(e(F.col("b")))).alias("manhattan")).collect()
    count = lambda value, segment: bin(value >> 2 * segment & 3).count("1")
    for row in rows:
        assert row["manhattan"] == sum(abs(count(row["a"], s) - count(row["b"], s)) for s in range(32))


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1001), (1002, 1001), (5000, 5000)]
    random.Random(1).shuffle(edges)
    found = components(spark.createDataFrame(edges, "src bigint, dst bigint"), new_run_dir(spark, "test")).collect()
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(301)] + [(1000, 1000), (1001, 1000), (1002, 1000)]
