"""Writing web captures as WARC archives and assembling them again.

Each capture is written as three records: the response (or a revisit that
points to an earlier response with the same payload), the request, and a
metadata record.  Request and metadata name the response in their
``WARC-Concurrent-To`` header, and assembly joins the three back into one
nested row.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 16 << 20

RECORD = pa.schema([
    ("type", pa.string()), ("record_id", pa.string()), ("concurrent_to", pa.string()), ("refers_to", pa.string()),
    ("target_uri", pa.string()), ("date", pa.string()), ("headers", pa.map_(pa.string(), pa.string())),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
RECORD_DDL = ("type string, record_id string, concurrent_to string, refers_to string, target_uri string, date string, "
              "headers map<string,string>, payload_bytes bigint, payload_digest string, payload binary")


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a payload in upper-case base32, as archives write it."""
    digest = F.sha1(payload)
    letters = []
    for group in range(8):  # 5 hexadecimal digits are 4 letters
        value = F.conv(F.substring(digest, 5 * group + 1, 5), 16, 10).cast("int")
        letters += [F.substring(F.lit(BASE32), F.shiftright(value, shift).bitwiseAND(F.lit(31)) + 1, F.lit(1))
                    for shift in (15, 10, 5, 0)]
    return F.concat(*letters)


def _record_id(kind: str, *parts: Column) -> Column:
    """A stable identifier made of what identifies the record."""
    digest = F.md5(F.to_json(F.struct(F.lit(kind).alias("kind"), *[p.alias(f"p{i}") for i, p in enumerate(parts)])))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
        digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _record(kind: Column | str, record_id: Column, headers: dict[str, Column], block: Column) -> Column:
    """One record without the blank lines that end it; headers with a null value are left out."""
    lines = [F.concat(F.lit(f"\r\n{name}: "), value) for name, value in headers.items()]
    return F.concat(F.lit("WARC/1.1\r\nWARC-Type: "), kind if isinstance(kind, Column) else F.lit(kind),
                    F.lit("\r\nWARC-Record-ID: "), record_id, *[F.coalesce(line, F.lit("")) for line in lines],
                    F.lit("\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit(END), block)


def write_captures(pages: DataFrame, path: str, id_column: str = "page_id", url: str = "url", body: str = "html",
                   least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write every page as a response or revisit, a request and a metadata record.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the smallest id (then URL; nulls last) is the response, the others revisit
    it.  A null body is an empty payload.  Rows that agree in id, URL and
    payload are one capture.  Spark's own commit protocol publishes the files
    of successful tasks only.
    """
    captures = pages.select(F.col(id_column).alias("id"), F.col(url).cast("string").alias("url"),
                            F.coalesce(F.col(body), F.lit("")).alias("payload")
                            ).withColumn("digest", payload_digest(F.col("payload")))
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", F.col("url").isNull().alias("no_url"), "url")
    first = (captures.where(F.octet_length("payload") >= least_bytes).groupBy(F.col("digest").alias("_digest"))
             .agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    joined = captures.join(first, F.col("digest") == F.col("_digest"), "left")
    revisit = F.col("first").isNotNull() & (F.col("first") != order)
    own = _record_id("response", F.col("id"), F.col("url"), F.col("digest"))
    earlier = _record_id("response", F.col("first.id"), F.col("first.url"), F.col("digest"))
    uri = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    common = {"WARC-Date": F.lit(date), "WARC-Target-URI": uri}
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(END))
    linked = common | {"WARC-Concurrent-To": own}
    records = F.array(
        _record(F.when(revisit, "revisit").otherwise("response"), own, common | {
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
            "WARC-Profile": F.when(revisit, PROFILE), "WARC-Refers-To": F.when(revisit, earlier),
            "Content-Type": F.lit("application/http; msgtype=response")},
            F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))),
        _record("request", _record_id("request", F.col("id"), F.col("url"), F.col("digest")),
                linked | {"Content-Type": F.lit("application/http; msgtype=request")},
                F.concat(F.lit("GET "), F.coalesce(uri, F.lit("/")), F.lit(" HTTP/1.1" + END))),
        _record("metadata", _record_id("metadata", F.col("id"), F.col("url"), F.col("digest")),
                linked | {"Content-Type": F.lit("application/warc-fields")},
                F.coalesce(F.concat(F.lit("id: "), F.col("id").cast("string"), F.lit("\r\n")), F.lit(""))))
    (joined.select(F.explode(records).alias("value")).write.option("lineSep", END)
     .option("compression", "gzip").text(path))


def _fields(lines: bytes) -> list[tuple[str, str]]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n"))
    return [(name.strip(), value.strip()) for name, colon, value in pairs if colon]


def parse_records(archive: io.BufferedIOBase, payloads: bool = True) -> Iterator[dict]:
    """The records of one (decompressed) archive, read one at a time."""
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = []
        while (line := archive.readline()) not in (b"\r\n", b"\n", b""):
            head.append(line)
        headers = _fields(b"".join(head))
        named = {name.lower(): value for name, value in headers}
        block = archive.read(int(named.get("content-length", 0)))
        payload, size, digest = block, None, None
        if "application/http" in named.get("content-type", ""):
            http, _, payload = block.partition(b"\r\n\r\n")
            if named.get("warc-type") == "revisit":  # only the headers tell of the full payload
                size = dict((n.lower(), v) for n, v in _fields(http)).get("content-length")
                digest = named.get("warc-payload-digest", "").removeprefix("sha1:")
        yield {"type": named.get("warc-type"), "record_id": named.get("warc-record-id"),
               "concurrent_to": named.get("warc-concurrent-to"), "refers_to": named.get("warc-refers-to"),
               "target_uri": named.get("warc-target-uri"), "date": named.get("warc-date"), "headers": headers,
               "payload_bytes": int(size) if size else len(payload),
               "payload_digest": digest or base64.b32encode(hashlib.sha1(payload).digest()).decode(),
               "payload": payload if payloads or named.get("warc-type") == "metadata" else None}


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the archives in a folder, plain or gzipped (in one or many members).

    Sizes and digests are those of the payloads read; a revisit has those of the
    payload it stands for.  Without ``payloads`` only metadata records keep their
    content.  Files are read whole, so they must stay below 2 GB each.
    """

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                raw = io.BytesIO(content.as_buffer())
                packed = raw.read(2) == b"\x1f\x8b"
                raw.seek(0)
                rows, size = [], 0
                for record in parse_records(io.BufferedReader(gzip.GzipFile(fileobj=raw)) if packed else raw, payloads):
                    rows.append(record)
                    size += len(record["payload"] or b"") + 1000
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORD)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parsed, RECORD_DDL)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id`` and structs ``response``, ``request`` and ``metadata``.

    ``response`` is the response, revisit or resource record; the others name it
    in ``WARC-Concurrent-To`` and are null if missing.  A request or metadata
    record whose response is missing still gives a row, with a null response.
    """
    each = F.struct(*[F.col(name) for name in records.columns])
    part = lambda *types: F.first(F.when(F.col("type").isin(*types), each), ignorenulls=True)
    capture = F.when(F.col("type").isin("request", "metadata"), F.coalesce("concurrent_to", "record_id"))
    return (records.where(F.col("type").isin("response", "revisit", "resource", "request", "metadata"))
            .groupBy(F.coalesce(capture, "record_id").alias("capture_id"))
            .agg(part("response", "revisit", "resource").alias("response"), part("request").alias("request"),
                 part("metadata").alias("metadata")))
