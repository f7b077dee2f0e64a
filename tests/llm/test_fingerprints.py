import pyarrow as pa
from pyspark.sql import functions as F

from ledgerline.llm import fingerprints, packing
from ledgerline.llm.sequence import with_next
from tests.llm.data import ODD_TEXTS, sentence


def share(a, b):
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for w in (a.split(), b.split())]
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1])


def test_likeness_estimates_the_common_shingles(spark):
    pairs = []
    for i in range(60):
        words = sentence(i, 40 + 30 * i).split()
        cut = len(words) * (i % 7) // 7
        pairs.append((" ".join(words), " ".join(words[:cut] + sentence(i + 500, len(words) - cut).split())))
    rows = (spark.createDataFrame(pairs, "a string, b string")
            .withColumn("like", fingerprints.likeness(fingerprints.fingerprint("a"), fingerprints.fingerprint("b")))
            .collect())
    errors = [r["like"] - share(r["a"], r["b"]) for r in rows]
    assert max(map(abs, errors)) < 0.12 and abs(sum(errors) / len(errors)) < 0.02


def test_odd_texts(spark):
    df = spark.createDataFrame([(t,) for t in ODD_TEXTS * 2], "text string").withColumn(
        "print", fingerprints.fingerprint("text"))
    seen = {}
    for row in df.collect():
        assert seen.setdefault(row["text"], row["print"]) == row["print"]
        assert len(row["print"]) == (fingerprints.BINS // 2 if (row["text"] or "").encode().split() else 0)
    like = df.select(fingerprints.likeness("print", F.lit(None).cast("binary")).alias("x"), "print").collect()
    assert all(r["x"] == (0.0 if r["print"] else 1.0) for r in like)
    assert df.limit(0).collect() == []


def test_next_row_over_many_ranges(spark):
    rows = [(i * i, f"t{i}") for i in range(200)] + [(None, "none"), (9, "t3"), (9, "other")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = with_next(df, "doc_id", ["text"], parts=23).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in got) == sorted((str(i), t) for i, t in rows)
    following = {r["text"]: r["next"]["text"] for r in got if r["doc_id"] != 9}
    assert following["none"] == "t199" and following["t0"] == "none" and following["t150"] == "t149"
    assert following["t5"] == "t4" and following["t2"] == "t1" and following["t4"] in ("t3", "other")
    assert sum(r["next"]["text"] == "t2" for r in got) == 1
    single = with_next(df.limit(1), "doc_id", ["text"]).collect()
    assert [r["next"]["text"] == r["text"] for r in single] == [True]
    assert with_next(df.limit(0), "doc_id", ["text"]).collect() == []


def test_packed_texts_come_back(spark):
    df = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string")
    rows = df.select("text", packing.pack("text").alias("packed")).collect()
    back = packing.texts_of(pa.array([r["packed"] for r in rows], pa.binary()))
    assert list(back) == [r["text"] or "" for r in rows]
