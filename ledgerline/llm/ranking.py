"""Ranked lexical search: the best documents for each of many queries.

Every document becomes a vector over the queries' terms, ordered from
frequent to rare terms.  Vectors that begin alike share a path of a tree.  Each branch
knows the largest count of its term and the smallest length penalty below it,
which bounds the score of everything in it, so a depth-first search skips the
branches that can't hold one of a query's best documents and the result is
still exact.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.words import slices, utf8
from ledgerline.session import new_run_dir

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lower-cased.
IN_TERMS = bytes(range(0x30, 0x3A)) + bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
TO_TERMS = bytes(b if b in IN_TERMS else 0x20 for b in range(256)).lower()
LEAF = 256  # documents that are scored together
NO_TERM = 1 << 40  # after all terms
TREE_TERMS = 1_000_000  # entries of the vectors in one tree
QUERY_TERMS = 100_000  # terms of the queries that are answered in one pass over the documents
MERGERS = 64


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8, repeats included."""
    return text.translate(TO_TERMS).split()


def weight(documents: int, having: int) -> int:
    """Weight of a term that ``having`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * having + 1)))


def gain(count, penalty):
    """What a term that occurs ``count`` times adds per unit of its weight; grows with the count, falls with the penalty."""
    return 1_000_000_000 * count // (1000 * count + 20 * penalty)


class DocumentTree:
    """Documents as paths of terms; a term's number is its place from frequent to rare.

    Document i has the terms ``term[at[i]:at[i + 1]]``, in rising order, with
    their ``count``.
    """

    def __init__(self, at: np.ndarray, term: np.ndarray, count: np.ndarray, penalty: np.ndarray):
        raw, cuts = term.astype(">u4").tobytes(), (4 * at).tolist()
        keys = [raw[a:b] for a, b in zip(cuts, cuts[1:])]
        self.order = np.array(sorted(range(len(keys)), key=keys.__getitem__), np.int64)
        sizes = np.diff(at)[self.order]
        self.at = np.concatenate([[0], np.cumsum(sizes)])
        entries = np.repeat(at[:-1][self.order] - self.at[:-1], sizes) + np.arange(self.at[-1])
        self.term, self.count, self.penalty = term[entries], count[entries], penalty[self.order]
        self.gain = gain(self.count, np.repeat(self.penalty, sizes))
        self.most = np.zeros(int(term.max(initial=-1)) + 1, np.int64)  # largest gain of each term in the whole tree
        np.maximum.at(self.most, self.term, self.gain)
        self._grow(sizes)

    def _grow(self, sizes: np.ndarray) -> None:
        """Branches as (first document, end, depth, own term, its largest possible gain, first later term, branches below).

        Small branches that lie side by side are taken together, without a term of their own.
        """
        self.root = (0, len(sizes), 0, -1, 0, 0, [])
        open_branches = [self.root]
        while open_branches:
            first, end, depth, _, _, _, below = open_branches.pop()
            if end - first <= LEAF:
                continue
            # Documents without further terms come first.
            going_on = first + int(np.searchsorted(sizes[first:end] > depth, True)) if sizes[first] == depth else first
            if going_on == end:
                continue
            here = self.at[going_on:end] + depth
            starts = np.flatnonzero(np.diff(self.term[here], prepend=-1))
            counts = np.maximum.reduceat(self.count[here], starts)
            penalties = np.minimum.reduceat(self.penalty[going_on:end], starts)
            bounds, small = going_on + np.append(starts, len(here)), (first, going_on, NO_TERM)
            for a, b, term, best in zip(bounds.tolist(), bounds[1:].tolist(), self.term[here[starts]].tolist(),
                                        gain(counts, penalties).tolist()):
                if b - a <= LEAF and b - small[0] <= LEAF:
                    small = (small[0], b, min(small[2], term))
                    continue
                if small[0] < small[1]:
                    below.append((*small[:2], depth, -1, 0, small[2], []))
                small = (b, b, NO_TERM)
                below.append((a, b, depth + 1, term, best, term + 1, []))
                open_branches.append(below[-1])
            if small[0] < small[1]:
                below.append((*small[:2], depth, -1, 0, small[2], []))

    def search(self, wanted: Sequence[int], weights: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """All documents that may be among the ``k`` best for the terms ``wanted`` (ascending), and their scores.

        Scores below ``least`` are of no interest.  ``weights`` has the weight of each term.
        """
        wanted = [t for t in wanted if t < len(self.most)]
        own = np.zeros(len(self.most), np.int64)
        own[wanted] = weights[wanted]
        # What the terms after each wanted term can still add.
        rest = np.append(np.cumsum((own[wanted] * self.most[wanted])[::-1])[::-1], 0).tolist()
        weigh = dict(zip(wanted, own[wanted].tolist()))
        found, scores, best = [], [], np.zeros(0, np.int64)
        stack = [(rest[0], 0, self.root)]
        while stack:
            bound, sure, (first, end, _, _, _, _, below) = stack.pop()
            if bound < least:
                continue
            if below:
                nearer = []
                for branch in below:
                    most = sure + weigh.get(branch[3], 0) * branch[4]
                    bound = most + rest[bisect_left(wanted, branch[5])]
                    if bound >= least:
                        nearer.append((bound, most, branch))
                stack += sorted(nearer, key=lambda b: b[0])
                continue
            a, b = self.at[first], self.at[end]
            sums = np.concatenate([[0], np.cumsum(self.gain[a:b] * own[self.term[a:b]])])
            score = np.diff(sums[self.at[first:end + 1] - a])
            good = np.flatnonzero(score >= least)
            if len(good):
                found.append(self.order[first + good])
                scores.append(score[good])
                best = np.append(best, score[good])
                if len(best) >= k:
                    best = np.partition(best, len(best) - k)[-k:]
                    least = max(least, int(best[0]))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        found, scores = np.concatenate(found), np.concatenate(scores)
        return found[scores >= least], scores[scores >= least]


def _trees(batch: pa.RecordBatch, place: np.ndarray, penalties: np.ndarray) -> Iterator[tuple[int, DocumentTree]]:
    """Trees over consecutive documents of a batch, with the first document of each."""
    lists = batch.column("terms")
    at = lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
    term = place[lists.flatten().to_numpy()]
    count = batch.column("counts").flatten().to_numpy().astype(np.int64)
    in_order = np.lexsort((term, np.repeat(np.arange(batch.num_rows), np.diff(at))))
    term, count = term[in_order], count[in_order]
    cuts = np.flatnonzero(np.diff(at[1:] // TREE_TERMS)) + 1
    for first, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
        a, b = at[first], at[end]
        yield first, DocumentTree(at[first:end + 1] - a, term[a:b], count[a:b], penalties[first:end])


def _search(docs: DataFrame, asked: list, k: int, id_column: str, text: str, folder: str) -> DataFrame:
    """The best documents for queries whose terms fit a task's memory."""
    spark = docs.sparkSession
    vocabulary = sorted({t for _, listed in asked for t in listed})
    number = {t: i for i, t in enumerate(vocabulary)}

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in slices(batch.column("text")):
                ids, found = batch.column("id").slice(start, len(part)), [terms(t) for t in utf8(part)]
                start += len(part)
                counts = [Counter(filter(number.__contains__, t)) for t in found]
                ends = np.cumsum([0, *map(len, counts)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([
                    ids, pa.array(map(len, found), pa.int64()),
                    pa.ListArray.from_arrays(ends, pa.array([number[t] for c in counts for t in c], pa.int32())),
                    pa.ListArray.from_arrays(ends, pa.array([n for c in counts for n in c.values()], pa.int32()))],
                    ["id", "length", "terms", "counts"])

    schema = "id bigint, length bigint, terms array<int>, counts array<int>"
    (docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text).alias("text"))
     .mapInArrow(vectors, schema).where("length > 0").write.parquet(folder))
    stored = spark.read.schema(schema).parquet(folder)
    documents, length = stored.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    having = np.zeros(len(vocabulary), np.int64)
    for term, n in stored.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        having[term] = n
    by_frequency = np.lexsort((np.arange(len(having)), -having))
    place = np.empty_like(by_frequency)
    place[by_frequency] = np.arange(len(by_frequency))
    weights = np.array([weight(documents, int(having[t])) for t in by_frequency], np.int64)
    wanted = [sorted(int(place[number[t]]) for t in listed) for _, listed in asked]

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = [np.zeros(0, np.int64) for _ in asked]
        scores = [np.zeros(0, np.int64) for _ in asked]
        known = [np.zeros(0, bool) for _ in asked]
        for batch in batches:
            penalties = 50 + 50 * batch.column("length").to_numpy() * documents // length
            own, has_id = batch.column("id").fill_null(0).to_numpy(), batch.column("id").is_valid().to_numpy(False)
            for first, tree in _trees(batch, place, penalties):
                for q, listed in enumerate(wanted):
                    least = int(scores[q][-1]) if len(scores[q]) == k else 1
                    found, score = tree.search(listed, weights, k, least)
                    if len(found):
                        i, s = np.append(ids[q], own[first + found]), np.append(scores[q], score)
                        h = np.append(known[q], has_id[first + found])
                        top = np.lexsort((i, ~h, -s))[:k]
                        ids[q], scores[q], known[q] = i[top], s[top], h[top]
        sizes = [len(i) for i in ids]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(len(asked), dtype=np.int32), sizes)),
            pa.array(np.concatenate(ids), mask=~np.concatenate(known)), pa.array(np.concatenate(scores))],
            ["query", "doc_id", "score"])

    found = stored.mapInArrow(best, "query int, doc_id bigint, score bigint")
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    # Many tasks find documents for the same query, so their findings are merged in two steps.
    some = Window.partitionBy("query", F.pmod(F.xxhash64("doc_id"), F.lit(MERGERS))).orderBy(*order)
    merged = found.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= k)
    ranked = merged.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order)))
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(asked)], "query int, item_id bigint")
    return ranked.where(F.col("rank") <= k).join(F.broadcast(names), "query").select(
        "item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 50, id_column: str = "doc_id", text: str = "text",
           query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` documents of highest score above 0 for each query: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Scores add up the query's distinct terms, each by its rarity and its count,
    damped for long documents.  Equal scores are ranked by ascending id, null
    ids last.  Rows of ``docs`` that repeat each count.  Rows of ``queries``
    with one id are one query with the terms of all of them; a query without
    terms, or whose terms no document holds, has no rows.  Queries are answered
    in groups whose terms fit a task's memory, each in one pass over the
    documents.  Ids are whole numbers.
    """
    spark = docs.sparkSession

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(set(terms(t))) for t in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.list_(pa.binary()))], ["id", "terms"])

    asked = (queries.select(F.col(query_id).cast("bigint").alias("id"), F.col(query_text).alias("text"))
             .mapInArrow(listed, "id bigint, terms array<binary>")
             .groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).where("size(terms) > 0"))
    total = asked.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()[0]
    groups, folder = max(1, -(-total // QUERY_TERMS)), new_run_dir(spark, "ranking")
    out = spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for group in range(groups):
        own = asked.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).collect()
        if own:
            found = _search(docs, [(r["id"], [bytes(t) for t in r["terms"]]) for r in own], k, id_column, text,
                            f"{folder}/{group}")
            out = out.unionByName(found)
    return out
