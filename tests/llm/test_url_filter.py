import re

from ledgerline.llm import url_filter

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block"), ("org", "", "block"), ("a.org", "", "allow"),
         (None, "/x", "block")]
URLS = ["http://example.com/en/1", "https://WWW.Example.COM/en/2?q=/en/", "http://a.www.example.com/en/",
        "http://badexample.com/en/", "http://x.net/es/a", "http://x.net/ES/a", "http://net/fr/", "http://x.net?/fr/",
        "http://example.com", "ftp://example.com#/en/", "no scheme /en/", "", None, "://", "x://com/", "http://a.org",
        "http://b.org/p", "http://..org/", "http://com:80/", "http://u@com/", "a\nb://com/y", "http://Ä.com/",
        "http://example.com/en/a://net/es/"]


def plain(url):
    match = re.match(r"[\s\S]*?://([^/?#]*)([^?#]*)", url or "")
    host, path = match.groups() if match else ("", "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fitting = [(-len(h + p), h + p, v) for h, p, v in RULES
               if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(min(fitting)[1:] if fitting else (None, "allow")))


def test_verdicts_match_every_rule_tried(spark):
    rows = [(i, url, "old") for i, url in enumerate(URLS * 3)] + [(0, URLS[0], "old")] * 2 + [(None, None, None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, verdict string")
    rules = spark.createDataFrame(RULES + RULES[:1], "host string, path string, verdict string")
    got = url_filter.judge(pages, rules).select("page_id", "url", "host", "path", "rule", "verdict").collect()
    expected = [(i, url, *plain(url)) for i, url, _ in rows]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, URLS[0])], "page_id bigint, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert [r["verdict"] for r in url_filter.judge(pages, rules.limit(0)).collect()] == ["allow"]
    assert url_filter.judge(pages.limit(0), rules).collect() == []


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    import numpy as np
    from pyspark.sql import functions as F
    keys = spark.range(4000).select(F.col("id").cast("string").alias("key"))
    words = url_filter.bloom_filter(keys, 4000)
    hashes = spark.range(20000).select(F.xxhash64(F.col("id").cast("string"))).toPandas().iloc[:, 0].to_numpy()
    at, masks = url_filter._words_and_masks(hashes, len(words))
    hit = words[at] & masks == masks
    assert hit[:4000].all() and np.mean(hit[4000:]) < 0.1
