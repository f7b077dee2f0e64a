import pytest

from ledgerline.llm import token_counts


@pytest.mark.parametrize("block", [4096, 7])
def test_histogram_answers_every_limit(spark, monkeypatch, block):
    monkeypatch.setattr(token_counts, "LENGTHS_PER_BLOCK", block)
    lengths = [(i * i) % 101 for i in range(300)] + [100_000, 0]
    df = spark.createDataFrame([(n,) for n in [*lengths, None]], "n_tokens int")
    histogram = token_counts.length_histogram(df).cache()
    rows = histogram.collect()
    assert [r["n_tokens"] for r in rows] == sorted(set(lengths))
    for r in rows:
        n = r["n_tokens"]
        assert tuple(r)[1:] == (lengths.count(n), sum(x >= n for x in lengths), sum(x for x in lengths if x >= n),
                                sum(lengths), sum(min(x, n) for x in lengths), sum(x <= n for x in lengths) / len(lengths))
    limits = [0, 1, 50, 99, 5000, 10**6]
    assert [tuple(r) for r in token_counts.tokens_kept(histogram, limits).collect()] == [
        (c, sum(min(x, c) for x in lengths), sum(x > c for x in lengths)) for c in limits]
    assert histogram.agg(token_counts.quantile(0.5)).first()[0] == sorted(lengths)[len(lengths) // 2 - 1]
    assert token_counts.length_histogram(df.limit(0)).collect() == []
