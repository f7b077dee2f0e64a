import base64
import gzip
import hashlib

from pyspark.sql import functions as F

from ledgerline.llm import warc
from ledgerline.session import new_run_dir

SCHEMA = "page_id bigint, url string, html string, type string"


def archived(spark, pages, **options):
    folder = new_run_dir(spark, "test-warc")
    warc.write_captures(pages, folder, **options)
    return warc.assemble(warc.read_records(spark, folder)).collect()


def test_round_trip_with_revisits(spark):
    tricky = "<p>é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n🙂\x00</p>"
    rows = [(5, "http://a/5", tricky, "x"), (3, "http://a/3\r\nEvil: 1", tricky, "x"), (8, None, "one", None),
            (9, "http://a/9", None, "x"), (10, "http://a/10", "", "x"), (None, "http://a/n", tricky, "x"),
            (11, "http://a/11", "y" * 100_000, "x"), (8, "http://a/8", "one", "x"), (8, "http://a/8", "one", "x")]
    found = archived(spark, spark.createDataFrame(rows, SCHEMA))
    assert len(found) == len(set(rows))  # repeated rows are one capture
    by_id = {r["capture_id"]: r for r in found}
    seen = {}
    for r in found:
        fields = r["metadata"]["payload"].decode()
        page = int(fields.split(": ")[1]) if fields else None
        html = next(h for i, u, h, _ in rows if i == page) or ""
        response = r["response"]
        assert response["payload_bytes"] == len(html.encode())
        assert response["payload_digest"] == base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        assert r["request"]["payload"] is not None and r["request"]["concurrent_to"] == r["capture_id"]
        if response["type"] == "response":
            assert response["payload"] == html.encode() and response["refers_to"] is None
        earlier = by_id[response["refers_to"]]["metadata"]["payload"].decode() if response["refers_to"] else None
        seen.setdefault(page, set()).add((response["type"], earlier and int(earlier.split(": ")[1])))
    assert seen == {5: {("revisit", 3)}, 3: {("response", None)}, None: {("revisit", 3)}, 9: {("response", None)},
                    10: {("revisit", 9)}, 11: {("response", None)}, 8: {("response", None), ("revisit", 8)}}


def test_small_payloads_may_stay_responses(spark):
    rows = [(1, "u", "aa", ""), (2, "u", "aa", ""), (3, "u", "bbbb", ""), (4, "u", "bbbb", "")]
    found = archived(spark, spark.createDataFrame(rows, SCHEMA), least_bytes=3)
    assert sorted(r["response"]["type"] for r in found) == ["response"] * 3 + ["revisit"]
    assert archived(spark, spark.createDataFrame([], SCHEMA)) == []


def test_reads_archives_of_other_writers(spark, tmp_path):
    # Made-up records: one gzip member each, header names in other cases, records without partners.
    def record(kind, name, body, more=""):
        return (f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: <{name}>\r\n{more}"
                f"content-length: {len(body)}\r\n\r\n").encode() + body + b"\r\n\r\n"
    http = "Content-Type: application/http; msgtype=response\r\n"
    parts = [record("warcinfo", "i", b"software: x\r\n"), record("response", "r", b"HTTP/1.1 200 OK\r\n\r\nhello", http),
             record("metadata", "m", b"k: v", "WARC-Concurrent-To: <r>\r\n"),
             record("request", "q", b"GET /", "WARC-Concurrent-To: <gone>\r\n"), record("resource", "s", b"")]
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, parts)))
    (tmp_path / "plain.warc").write_bytes(record("response", "p", b"HTTP/1.1 200 OK\r\n\r\nplain", http))
    rows = {r["capture_id"]: r for r in warc.assemble(warc.read_records(spark, str(tmp_path))).collect()}
    assert rows.keys() == {"<r>", "<gone>", "<s>", "<p>"}
    assert rows["<r>"]["response"]["payload"] == b"hello" and rows["<r>"]["metadata"]["payload"] == b"k: v"
    assert rows["<gone>"]["response"] is None and rows["<p>"]["request"] is None
    assert rows["<s>"]["response"]["payload_bytes"] == 0


def test_digest(spark):
    row = spark.createDataFrame([("",), ("abc",)], "t string").select("t", warc.payload_digest(F.col("t")).alias("d"))
    assert all(r["d"] == base64.b32encode(hashlib.sha1(r["t"].encode()).digest()).decode() for r in row.collect())
