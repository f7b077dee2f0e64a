"""Aligning the tokens that two tokenizers make of the same texts.

Tokens are compared by the byte offsets where they end.  Where both
tokenizers cut alike, the ends agree at a constant shift between the two
lists, so an exponential probe jumps over the whole stretch.  Where they
differ, the walk goes on token by token until both end at the same byte; that
is one irregular group, and it gives the next shift.  Many stretches of text are walked side by side.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import pieces
from ledgerline.llm.words import held_by_worker, slices, sums_by_text
from ledgerline.session import new_run_dir

LANE = 256  # tokens after which another walk may start
BLOCK_BYTES = 1 << 20  # texts aligned together
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str | None = None) -> bytes:
    """A byte-level vocabulary as ranks; by default the 50,000-entry one in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def _lanes(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in both lists, about ``LANE`` tokens apart, before which both end at the same byte."""
    at = np.arange(LANE - 1, len(a) - 1, LANE)
    while len(wrong := np.flatnonzero(b[np.searchsorted(b, a[at])] != a[at])):
        at[wrong] += 1
    at = np.unique(at)
    return np.append(0, at + 1), np.append(0, np.searchsorted(b, a[at]) + 1)


def align(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Align two rising lists of ends that close at the same byte.

    Returns whether each token of ``a`` and of ``b`` closes a group, and the
    tokens of all overlapping pairs, as two arrays of places.
    """
    closes_a, closes_b = np.ones(len(a), bool), np.ones(len(b), bool)
    if not len(a):
        return closes_a, closes_b, np.zeros(0, np.int64), np.zeros(0, np.int64)
    i, j = _lanes(a, b)
    stop, links_a, links_b = np.append(i[1:], len(a)), [], []
    while True:
        on = i < stop
        i, j, stop = i[on], j[on], stop[on]
        if not len(i):
            break
        # Jump while the ends agree at the current shift, twice as far each time.
        live, width = np.arange(len(i)), 1
        while len(live):
            ahead = np.arange(width)
            same = (a[np.minimum(i[live, None] + ahead, len(a) - 1)] == b[np.minimum(j[live, None] + ahead, len(b) - 1)])
            run = np.where(same.all(axis=1), width, same.argmin(axis=1))
            i[live] += run
            j[live] += run
            live = live[(run == width) & (i[live] < stop[live])]
            width *= 2
        # Resolve the irregular group that follows; every step meets one more overlapping pair.
        live = np.flatnonzero(i < stop)
        resolved = live
        while len(live):
            x, y = i[live], j[live]
            links_a.append(x)
            links_b.append(y)
            first = a[x] < b[y]
            closes_a[x[first]] = False
            closes_b[y[~first]] = False
            i[live] += first
            j[live] += ~first
            live = live[a[i[live]] != b[j[live]]]
        i[resolved] += 1
        j[resolved] += 1
    return (closes_a, closes_b, np.concatenate([np.flatnonzero(closes_a), *links_a]),
            np.concatenate([np.flatnonzero(closes_b), *links_b]))


class Tokenizers:
    """A byte-level tokenizer and a SentencePiece one, with the bytes of their tokens."""

    def __init__(self, ranks: bytes, model: bytes):
        entries = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.bytes_bpe = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=entries, special_tokens={})
        self.size_a = np.zeros(max(entries.values()) + 1, np.int64)
        self.size_a[list(entries.values())] = list(map(len, entries))
        self.codec = pieces.PieceCodec(model, limit=200_000)
        self.size_b = self.codec.text_size
        self.ids = max(len(self.size_a), len(self.size_b))
        self.written = np.array([str(i).encode() + mark for mark in (b",", b"|", b";") for i in range(self.ids)], object)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of both tokenizers and where each text's ids start and end, for texts that both write unchanged."""
        b, ends_b = self.codec.encode(texts)
        sums = np.append(0, np.cumsum(self.size_b[b]))[ends_b]
        # A space is written before the text.  Only U+2581 is written as something else, which is shorter.
        whole = np.array([bool(t) and len(t.encode()) + 1 == n for t, n in zip(texts, np.diff(sums).tolist())], bool)
        a = [self.bytes_bpe.encode_to_numpy(" " + t, disallowed_special=()) if w else np.zeros(0, np.uint32)
             for t, w in zip(texts, whole.tolist())]
        counts = np.where(whole, np.diff(ends_b), 0)
        return (np.concatenate([np.zeros(0, np.uint32), *a]).astype(np.int64), np.cumsum([0, *map(len, a)]),
                b[np.repeat(whole, np.diff(ends_b))].astype(np.int64), np.append(0, np.cumsum(counts)))


@held_by_worker
def _tokenizers(ranks: bytes, model: bytes) -> Tokenizers:
    return Tokenizers(ranks, model)


def _written_groups(tokens: Tokenizers, a, ends_a, closes_a, b, ends_b, closes_b) -> list[bytes]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
    last_a, last_b = np.flatnonzero(closes_a), np.flatnonzero(closes_b)
    group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
    code = np.empty(len(a) + len(b), np.int64)
    code[np.arange(len(a)) + np.append(0, last_b + 1)[group_a]] = a + tokens.ids * closes_a
    code[np.arange(len(b)) + last_a[group_b] + 1] = b + 2 * tokens.ids * closes_b
    ends = (ends_a + ends_b).tolist()
    return [b"".join(tokens.written[code[s:e]].tolist())[:-1] for s, e in zip(ends, ends[1:])]


BLOCK = ("block string, ids array<bigint>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, "
         "n_links array<bigint>, groups array<string>, pairs array<bigint>, times array<bigint>, links binary")
FOUND = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
         "groups_sha256 string")


def _block(tokens: Tokenizers, texts: list[str | None]) -> dict:
    """Alignment of some texts; ``links`` holds, per text, the places of its linked pairs in ``pairs``."""
    a, ends_a, b, ends_b = tokens.encode(texts)
    closes_a, closes_b, link_a, link_b = align(np.cumsum(tokens.size_a[a]), np.cumsum(tokens.size_b[b]))
    pairs, place, times = np.unique(a[link_a] * tokens.ids + b[link_b], return_inverse=True, return_counts=True)
    text = np.repeat(np.arange(len(texts)), np.diff(ends_a))[link_a]
    groups = sums_by_text(closes_a.astype(np.int64), np.diff(ends_a))
    # In rising order the steps between links are small numbers, which compress well.
    links = np.diff(np.sort(text * len(pairs) + place), prepend=0)
    digests = [hashlib.sha256(g).hexdigest() if g else "" for g in _written_groups(
        tokens, a, ends_a, closes_a, b, ends_b, closes_b)]
    return {"n_a": np.diff(ends_a), "n_b": np.diff(ends_b), "n_groups": groups,
            "n_links": np.bincount(text, minlength=len(texts)), "groups": digests, "pairs": pairs, "times": times,
            "links": zstandard.ZstdCompressor(1).compress(links.view(np.uint8).reshape(-1, 8).T.tobytes())}


def token_links(docs: DataFrame, ranks: bytes, model: bytes, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every text.

    Per row: tokens of the byte-level tokenizer (``n_a``) and of the
    SentencePiece model (``n_b``), groups between common ends, overlapping pairs
    of tokens (``n_links``), and a digest of the groups.  The corpus tells how
    often each pair of ids overlaps: ``count_sum`` adds that up over the text's
    links, ``n_best`` counts links to the id that overlaps its partner most
    often (ties included), so a low share of them marks unusual text.  A null
    or empty text, or one that a tokenizer doesn't write unchanged, has no
    tokens: all numbers are 0 and the digest is empty.  Ids are whole numbers;
    rows that repeat each count.

    Texts are encoded once.  A block of texts lists each of its pairs once, so
    no pair has more rows than there are blocks.
    """
    spark = docs.sparkSession
    numbers = pa.list_(pa.int64())
    schema = pa.schema([("block", pa.string()), *[(name, numbers) for name in ("ids", "n_a", "n_b", "n_groups", "n_links")],
                        ("groups", pa.list_(pa.string())), ("pairs", numbers), ("times", numbers), ("links", pa.binary())])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in slices(batch.column("text"), BLOCK_BYTES):
                if len(part):
                    ids = batch.column("id").slice(start, len(part)).to_pylist()
                    start += len(part)
                    row = _block(_tokenizers(ranks, model), part.to_pylist()) | {"ids": ids, "block": os.urandom(12).hex()}
                    yield pa.RecordBatch.from_arrays([pa.array([row[f.name]], f.type) for f in schema], schema=schema)

    folder = new_run_dir(spark, "alignment")
    (docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text).alias("text"))
     .mapInArrow(blocks, BLOCK).write.option("compression", "none").parquet(folder))
    stored = spark.read.schema(BLOCK).parquet(folder)
    listed = stored.select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "p")).select(
        "block", "place", F.col("p.pairs").alias("pair"), F.col("p.times").alias("times"))
    counts = listed.groupBy("pair").agg(F.sum("times").alias("count"))
    partner = F.col("pair") % _tokenizers(ranks, model).ids
    # At most one row per entry of the second vocabulary.
    highest = F.broadcast(counts.groupBy(partner.alias("partner")).agg(F.max("count").alias("highest")))
    known = counts.join(highest, partner == F.col("partner")).select(
        "pair", "count", (F.col("count") == F.col("highest")).alias("best"))

    def add_up(block: pa.Table, found: pa.Table) -> pa.Table:
        row = {name: block.column(name).combine_chunks() for name in block.column_names if name != "block"}
        n_links = row["n_links"].flatten().to_numpy()
        links = np.zeros(0, np.int64)
        if n_links.sum():
            raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(row["links"][0].as_py()), np.uint8)
            links = np.cumsum(np.ascontiguousarray(raw.reshape(8, -1).T).view(np.int64).ravel()) % found.num_rows
        values = np.zeros((found.num_rows, 2), np.int64)
        values[found.column("place").to_numpy()] = np.column_stack(
            [found.column("best").to_numpy(), found.column("count").to_numpy()])
        sums = sums_by_text(values[links], n_links)
        return pa.table({"doc_id": row["ids"].flatten(), **{n: row[n].flatten() for n in ("n_a", "n_b", "n_groups", "n_links")},
                         "n_best": sums[:, 0], "count_sum": sums[:, 1], "groups_sha256": row["groups"].flatten()})

    per_block = listed.select("block", "place", "pair").join(known, "pair").select(
        F.col("block").alias("of"), "place", "count", "best")
    return (stored.drop("pairs", "times").groupBy("block").cogroup(per_block.groupBy("of")).applyInArrow(add_up, FOUND))
