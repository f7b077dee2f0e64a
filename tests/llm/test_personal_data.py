import re
from itertools import product

import numpy as np
import pytest

from ledgerline.llm import personal_data
from tests.llm.data import ODD_TEXTS, sentence

# Made-up personal data.
SAMPLES = ["jo.doe+x@mail.example.com", "10.0.255.1", "4111 1111 1111 1111", "+1 (414) 555-1791"]


def plain_patterns(text):
    def luhn(digits):
        total = 0
        for i, d in enumerate(reversed(digits)):
            total += int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10))
        return total % 10 == 0

    out = []
    for order, (kind, pattern) in enumerate(personal_data.PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                out.append((m.start(), order, m.end()))
    return sorted(out)


def test_patterns_match_plain_search():
    random = np.random.default_rng(3)
    parts = SAMPLES + ["a@b.c.d@e.f", "a@b.c+x@e.f", "1.2.3", "1.2.3.4.5.6.7.8", "300.1.1.1", "@", ".", "+", " ", "-", "x", "é", "4111111111111112",
                       "٣", "7", "0001.2.3.4", "a-b", "%", "+1555", "\n"]
    for _ in range(3000):
        text = "".join(random.choice(parts, random.integers(1, 7)))
        assert personal_data.pattern_spans(text)[0] == plain_patterns(text), text
    assert personal_data.pattern_spans("a" * 300_000 + " @ " + "1" * 300_000 + ".")[0] == []


def test_gradient_and_decoding_match_enumeration():
    random = np.random.default_rng(1)
    weights = [random.normal(0, 0.5, shape) for shape in personal_data._shapes(3)]
    places, truth = random.integers(0, 130, (4, 3)), random.integers(0, 5, (4, 3))
    loss, found = personal_data.gradient(places, truth, weights)
    scores = personal_data._run(places, weights)
    paths = np.array(list(product(range(5), repeat=4)))
    total = lambda w, p: scores[np.arange(4), p, w].sum() + weights[4][p[:-1], p[1:]].sum()
    each = np.array([[total(w, p) for p in paths] for w in range(3)])
    expected = np.log(np.exp(each).sum(axis=1)) - [total(w, truth[:, w]) for w in range(3)]
    assert loss == pytest.approx(expected.mean())
    assert (personal_data.decode(scores, weights[4]) == paths[each.argmax(axis=1)].T).all()
    for w, g in zip(weights, found):
        for at in random.choice(np.flatnonzero(g), min(6, np.count_nonzero(g)), replace=False):
            old, w.flat[at] = w.flat[at], w.flat[at] + 1e-5
            more = personal_data.gradient(places, truth, weights)[0]
            w.flat[at] = old
            assert (more - loss) / 1e-5 == pytest.approx(g.flat[at], abs=1e-3)


@pytest.fixture(scope="module")
def tagger(spark):
    rows = []
    for i in range(900):
        before, value = sentence(i, 5 + i % 20) + " ", SAMPLES[i % 4].translate({48 + d: 48 + (d * 7 + i) % 10 for d in range(2, 10)})
        kind = personal_data.KINDS[i % 4]
        rows.append((before + value + " " + sentence(i + 1, 15), [(kind, len(before), len(before) + len(value))]))
        rows.append((sentence(i, 12) + f" {i} " + sentence(i + 2, 12), []))
    rows += [(None, None), ("", []), ("no labels", None)]
    return personal_data.fit(spark.createDataFrame(
        rows, "text string, spans array<struct<kind: string, start: int, end: int>>"), steps=250)


def test_tagger_adds_what_breaks_a_pattern(spark, tagger):
    # The made-up card fails its check digit; windows of 224 characters start at every place around it.
    texts = [sentence(5, 200)[:n] + " 4111 1111 1111 1113 " + sentence(9, 60) for n in range(150, 260, 7)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", personal_data.find("text", tagger).alias("s"))
    right = sum([(s["kind"], s["by_pattern"]) for s in r["s"]] == [("card", False)] and
                abs(r["s"][0]["start"] - r["text"].index("4111")) <= 1 for r in rows.collect())
    assert right >= len(texts) - 1


def test_pattern_spans_stay(spark, tagger):
    texts = ODD_TEXTS + SAMPLES + [" ".join(SAMPLES) * 100, sentence(4, 5000)]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", personal_data.find("text", tagger).alias("s"), personal_data.by_pattern("text").alias("b")).collect()
    for r in found:
        own = [(s["start"], personal_data.KINDS.index(s["kind"]), s["end"]) for s in r["s"] if s["by_pattern"]]
        assert own == plain_patterns(r["text"] or "") and [s for s in r["s"] if s["by_pattern"]] == r["b"]
        assert all(0 <= s["start"] < s["end"] <= len(r["text"]) for s in r["s"])


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([(None,), ("",)], "text string")
    nothing = personal_data.fit(empty, spans=personal_data.by_pattern)
    assert personal_data.tag(["call 12345678", "", "é"], nothing) == [[], [], []]


def test_tagger_agrees_with_patterns_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").where("text is not null")
    tagger = personal_data.fit(docs.where("doc_id % 4 <> 0"), spans=personal_data.by_pattern)
    texts = [r[0] for r in docs.where("doc_id % 4 = 0").select("text").collect()]
    known, seen = [personal_data.pattern_spans(t) for t in texts], personal_data.tag(texts, tagger)
    touched = sum(any(s < e2 and s2 < e and k == k2 for s2, k2, e2 in b) for (a, _), b in zip(known, seen) for s, k, e in a)
    # What is added should look like personal data: card numbers with a wrong check digit, for instance.
    wrong = sum(not any(s < e2 and s2 < e for s2, e2 in [(a[0], a[-1]) for a in found] + failed)
                for (found, failed), b in zip(known, seen) for s, _, e in b)
    total = sum(len(found) for found, _ in known)
    assert total > 50 and touched / total > 0.95 and wrong <= 3
