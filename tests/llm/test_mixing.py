import re

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import mixing
from tests.llm.data import ODD_TEXTS, sentence

FLAT = [[(0.0, w), (1.0, w)] for w in (5.0, 2.0, 1.0)]
TILTED = [[(0.0, 7.0), (1.0, 3.0)], [(0.0, 0.0), (0.5, 4.0), (1.0, 0.0)], [(0.0, 0.0), (0.5, 0.0), (1.0, 4.0)]]
SCHEMA = "doc_id bigint, text string, source string, time string"


def table(spark):
    rows = [(i, sentence(i, 5 + i % 40), "abcd"[min(i % 9, 3)], "t") for i in range(900)]
    rows += [(1000 + i, t, None, None) for i, t in enumerate(ODD_TEXTS)] + [(7, "same row", "é", "t")] * 3
    return spark.createDataFrame(rows, SCHEMA), rows


def test_targets():
    assert mixing.targets({"a": 10, "b": 70, "c": 20}, {"a": 5, "b": 2, "c": 1}) == pytest.approx(
        {"a": 30, "b": 70 * 2 / 3, "c": 70 / 3})
    assert mixing.targets({"a": 1, "b": 1, "c": 98}, {"a": 5, "b": 2, "c": 1}) == {"a": 3, "b": 3, "c": 94}
    assert mixing.targets({"a": 0}, {"a": 5}) == {"a": 0} and mixing.targets({}, {}) == {}


@pytest.mark.parametrize("schedules", [FLAT, TILTED])
@pytest.mark.parametrize("rows_per_range", [20_000, 50])
def test_words_taken_follow_the_targets(spark, monkeypatch, schedules, rows_per_range):
    monkeypatch.setattr(mixing, "ROWS_PER_RANGE", rows_per_range)
    df, rows = table(spark)
    got = mixing.positions(df, lambda rank, _: schedules[rank % 3]).collect()
    assert len(got) == len(rows)
    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert sorted((str(r["id"]), r["size"]) for r in got) == sorted((str(r[0]), size(r[1])) for r in rows)
    sources = sorted({r[2] for r in rows}, key=lambda s: (s is None, s or ""))
    sizes = {s: sum(size(r[1]) for r in rows if r[2] == s) for s in sources}
    wanted = mixing.targets(sizes, {s: mixing.area(schedules[i % 3]) for i, s in enumerate(sources)})
    for source in sources:
        own = [r for r in got if r["source"] == source]
        assert {r["source_size"] for r in own} == {sizes[source]}
        assert {round(r["target"], 6) for r in own} == {round(wanted[source], 6)}
        taken = sum(r["size"] * len(r["times"]) for r in own)
        assert abs(taken - wanted[source]) <= max(r["size"] for r in own)
        assert all(0 <= t <= 1 for r in own for t in r["times"])


def test_words_arrive_as_scheduled(spark):
    rows = [(i, "w " * 10, "ab"[i % 2], "") for i in range(4000)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = mixing.positions(df, lambda rank, _: TILTED[rank]).select("source", F.explode("times").alias("t")).collect()
    first_half = {s: sum(r["t"] < 0.5 for r in got if r["source"] == s) / sum(r["source"] == s for r in got) for s in "ab"}
    assert first_half["a"] == pytest.approx(0.6, abs=0.02) and first_half["b"] == pytest.approx(0.5, abs=0.02)


def test_curriculum_repeats_rows_and_keeps_columns(spark):
    df, rows = table(spark)
    schedule = lambda rank, _: FLAT[rank % 3]
    times = {str(r["id"]): len(r["times"]) for r in mixing.positions(df.where("source is not null and doc_id <> 7"), schedule).collect()}
    out = mixing.curriculum(df.where("source is not null and doc_id <> 7"), schedule)
    assert out.columns == df.columns
    counted = {str(r["doc_id"]): r["count"] for r in out.groupBy("doc_id").count().collect()}
    assert counted == {i: n for i, n in times.items() if n} and max(counted.values()) == 3
    assert mixing.curriculum(df.limit(0), schedule).collect() == []


def test_interleaved_mix_counts_the_words_before_each_reading(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_RANGE", 50)
    df, _ = table(spark)
    placed = mixing.positions(df, lambda rank, _: TILTED[rank % 3]).localCheckpoint()
    mix = sorted(mixing.interleave(placed).collect(), key=lambda r: r["words_before"])
    assert len(mix) == sum(len(r["times"]) for r in placed.collect())
    assert [r["time"] for r in mix] == sorted(r["time"] for r in mix)
    before = 0
    for reading in mix:
        assert reading["words_before"] == before
        before += reading["size"]
    assert mixing.interleave(placed.limit(0)).collect() == []
