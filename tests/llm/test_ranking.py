import math
import re
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm import ranking
from tests.llm.data import ODD_TEXTS, WORDS, sentence

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def brute_force(docs, queries, k):
    split = lambda text: TERM.findall((text or "").translate(LOWER))
    found = [(i, Counter(split(t))) for i, t in docs]
    found = [(i, c) for i, c in found if c]
    n, length = len(found), sum(c.total() for _, c in found)
    having = Counter(t for _, c in found for t in c)
    items = {}
    for item, text in queries:
        items.setdefault(item, set()).update(split(text))
    out = set()
    for item, wanted in items.items():
        scored = []
        for i, counts in found:
            m = 50 + 50 * counts.total() * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * having[t] + 1))) *
                        (10**9 * counts[t] // (1000 * counts[t] + 20 * m)) for t in wanted)
            if score > 0:
                scored.append((-score, i is None, i))
        ranked = sorted(scored, key=lambda s: (s[0], s[1], s[2] or 0))[:k]
        out |= {(item, rank, i, -score) for rank, (score, _, i) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("leaf", [1, 5, 64])
def test_skipped_branches_hold_none_of_the_best(monkeypatch, leaf):
    monkeypatch.setattr(ranking, "LEAF", leaf)
    random = np.random.default_rng(leaf)
    vectors = [np.unique(random.integers(0, 12, random.integers(1, 9))) for _ in range(400)]
    at, term = np.cumsum([0, *map(len, vectors)]), np.concatenate(vectors)
    count, penalty = random.integers(1, 4, len(term)), random.integers(50, 60, len(vectors))
    tree, weights = ranking.DocumentTree(at, term, count, penalty), np.arange(13, 0, -1)
    for wanted in ([0, 3, 11], [5], [1, 2, 4, 9, 10, 12], []):
        scores = [sum(int(weights[t] * ranking.gain(c, penalty[i])) for t, c in zip(term[a:b], count[a:b]) if t in wanted)
                  for i, (a, b) in enumerate(zip(at, at[1:]))]
        best = sorted(((s, -i) for i, s in enumerate(scores) if s), reverse=True)[:10]
        found, score = tree.search(wanted, weights, 10)
        assert sorted(zip(score.tolist(), (-found).tolist()), reverse=True)[:10] == best


def test_same_ranks_as_scoring_every_document(spark):
    docs = [(i, sentence(i % 150, 3 + i % 40) + f" w{i % 7} É{i % 30}") for i in range(300)]
    docs += [(1000 + i, "amber ridge Amber") for i in range(150)] + [(500 + i, t) for i, t in enumerate(ODD_TEXTS)]
    docs += [(5, sentence(5, 20)), (None, "amber birch"), (None, sentence(3, 9)), (2000, "amber " * 5000 + "w3")]
    queries = [(i, sentence(70 + i, 12) + f" w{i % 9}, É{i}") for i in range(20)]
    queries += [(30, "amber amber RIDGE"), (31, None), (32, " -- "), (33, "absent"), (34, "w1"), (34, "w2 é字界"), (None, WORDS[3])]
    found = ranking.search(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3),
                           spark.createDataFrame(queries, "item_id bigint, text string"), k=7)
    assert {tuple(r) for r in found.collect()} == brute_force(docs, queries, 7)


def test_groups_of_queries_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(ranking, "QUERY_TERMS", 10)
    rows = [(i, sentence(i, 8)) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as score", "2 as id", "3 as terms")
    items = spark.createDataFrame(rows[:9], "item_id bigint, text string")
    assert {tuple(r) for r in ranking.search(docs, items, k=3).collect()} == brute_force(rows, rows[:9], 3)
    assert ranking.search(docs.limit(0), items).collect() == []
    assert ranking.search(docs, items.limit(0)).collect() == []
