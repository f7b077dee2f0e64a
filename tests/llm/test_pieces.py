import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.llm import pieces
from tests.llm.data import ODD_TEXTS, sentence

MODEL = pieces.read_model()
LIBRARY = sentencepiece.SentencePieceProcessor(model_proto=MODEL)
CODEC = pieces.PieceCodec(MODEL, limit=200)


def ids_of(codec, texts):
    ids, ends = codec.encode(texts)
    return [ids[a:b].tolist() for a, b in zip(ends, ends[1:])]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from("ab theing \n▁=-é字"), st.characters(exclude_categories=["Cs"])),
                        max_size=60), max_size=5))
def test_same_ids_as_the_library(texts):
    expected = LIBRARY.encode(texts) if texts else []
    assert ids_of(CODEC, texts) == expected
    assert CODEC.count(texts).tolist() == list(map(len, expected))
    assert CODEC.decode(*CODEC.encode(texts)) == [LIBRARY.decode(i) for i in expected]


ANY_IDS = st.lists(st.one_of(st.integers(0, 300), st.integers(0, LIBRARY.vocab_size() - 1)), max_size=12)


@settings(max_examples=300, deadline=None)
@given(st.lists(ANY_IDS, max_size=4))
def test_decodes_any_ids_as_the_library(lists):
    ends = np.cumsum([0, *map(len, lists)])
    assert CODEC.decode(np.array(sum(lists, []), np.int32), ends) == [LIBRARY.decode(ids) for ids in lists]


@pytest.mark.parametrize("text", ["a" * 20000, "ab" * 5000, " " * 3001, "-=" * 3000, "字" * 3000])
def test_long_runs_without_a_cut(text):
    assert ids_of(CODEC, [text]) == LIBRARY.encode([text])


def test_columns(spark):
    texts = ODD_TEXTS + [sentence(i, 300) for i in range(30)]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    rows = (df.withColumn("ids", pieces.encode("text", MODEL)).withColumn("n", pieces.count_tokens("text", MODEL))
            .withColumn("decoded", pieces.decode("ids", MODEL)).collect())
    for row in rows:
        expected = LIBRARY.encode(row["text"] or "")
        assert (row["ids"], row["n"], row["decoded"]) == (expected, len(expected), LIBRARY.decode(expected))
    replaced = df.selectExpr("*", "'old' as ids", "map('k', id) as `a b`").transform(lambda d: pieces.with_ids(d, MODEL))
    assert replaced.columns == ["ids", "id", "a b"]
    assert {r["id"]: r["ids"] for r in replaced.collect()} == {i: LIBRARY.encode(t or "") for i, t in enumerate(texts)}
    assert pieces.with_ids(df.limit(0), MODEL).collect() == []
    assert df.limit(0).withColumn("ids", pieces.encode("text", MODEL)).collect() == []
    assert [r[0] for r in spark.createDataFrame([(None,)], "ids array<int>").select(
        pieces.decode(F.col("ids"), MODEL)).collect()] == [""]
