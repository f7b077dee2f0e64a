"""Toxicity scores by votes of the nearest labelled examples.

Texts become TF-IDF vectors over the whole vocabulary of the labelled examples.
Terms that tell the labels apart weigh most, and every other term still
counts, so each text has its nearest examples.  The examples are kept in an
inverted index cut into blocks; the largest weight of each term in a block
bounds the cosine of everything in it, so blocks that cannot hold one of the
nearest examples are skipped and the result is still exact.  The nearest
examples vote with their cosine, and they are returned as evidence.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import WordTable, held_by_worker, in_slices

STEM = 5  # a word also counts by its first letters, which catches its endings
BLOCK = 512  # examples per block
COMMON = 512  # terms kept as a dense matrix
TEXTS_AT_ONCE = 64  # texts whose common terms are compared together
MOST_EXAMPLES = 3_000  # every text is compared with all examples, so the time to score one grows with them
LEAST = 1e-4  # what a term that says nothing about the label weighs, against the one that says most
PLAIN = {i: " " for i in range(128) if not chr(i).isalnum()}
any_words = re.compile(r"[^\W_]+").findall


def find_words(text: str) -> list[str]:
    """Runs of letters and digits; ASCII texts are split, which is faster."""
    return text.translate(PLAIN).split() if text.isascii() else any_words(text)


def terms(word: str) -> list[str]:
    """A lower-case word, and its stem if it is longer."""
    return [word, word[:STEM] + "*"] if len(word) > STEM else [word]


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every span, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Terms and their weights.  Copies of one vocabulary, as tasks get them, are equal."""

    terms: tuple[str, ...]
    weights: np.ndarray
    key: str = field(default_factory=lambda: uuid.uuid4().hex)

    def __eq__(self, other) -> bool:
        return type(other) is type(self) and other.key == self.key


@dataclass(frozen=True, eq=False)
class Examples(Vocabulary):
    """Labelled examples as sparse unit vectors: example i has the next ``sizes[i]`` of ``at`` and ``values``."""

    ids: tuple = ()
    labels: np.ndarray = field(default_factory=lambda: np.zeros(0))
    sizes: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    at: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int32))
    values: np.ndarray = field(default_factory=lambda: np.zeros(0))


class Vectors:
    """Turns texts into sparse unit vectors over a vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.weights = vocabulary.weights
        self.number = {t: i for i, t in enumerate(vocabulary.terms)}
        self.words = WordTable(self._words)

    def _words(self, words: list[str]) -> np.ndarray:
        """The numbers of each word's two possible terms, or -1."""
        number = self.number.get
        return np.array([(number(word, -1), number(word[:STEM] + "*", -1) if len(word) > STEM else -1)
                         for word in words], np.int32).reshape(-1, 2)

    def of(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Term numbers, ascending, and their values; both empty if the text has none of the terms."""
        known = self.words.rows(find_words(text.lower()) if text else []).ravel()
        at, counts = np.unique(known[known >= 0], return_counts=True)
        values = (1 + np.log(counts)) * self.weights[at]
        return at, values / np.sqrt(values @ values) if len(at) else values


class Index:
    """Block-max inverted index over the examples.

    The terms that most examples have would make up most of its entries.  They
    are kept as a dense matrix instead, which serves many texts at once.
    """

    def __init__(self, examples: Examples):
        self.vectors = Vectors(examples)
        self.labels = examples.labels
        owner = np.repeat(np.arange(len(examples.ids)), examples.sizes)
        usual = np.argsort(-np.bincount(examples.at, minlength=len(examples.terms)), kind="stable")[:COMMON]
        self.row = np.full(len(examples.terms), -1)  # of each common term in the matrix
        self.row[usual] = np.arange(len(usual))
        row = self.row[examples.at]
        self.common = np.zeros((len(usual), len(examples.ids)))
        self.common[row[row >= 0], owner[row >= 0]] = examples.values[row >= 0]
        rare = np.flatnonzero(row < 0)
        rare = rare[np.argsort(examples.at[rare], kind="stable")]  # by term, then example
        self.example, self.value = owner[rare], examples.values[rare]
        # Entries of one term in one block lie together; each such run has its start and its largest value.
        self.blocks = np.arange(0, len(examples.ids), BLOCK)
        run = examples.at[rare].astype(np.int64) * len(self.blocks) + self.example // BLOCK
        shape = len(examples.terms), len(self.blocks)
        sizes = np.bincount(run, minlength=shape[0] * shape[1])
        self.size, self.start = (v.astype(np.int32).reshape(shape) for v in (sizes, np.cumsum(sizes) - sizes))
        most = np.zeros(len(sizes))
        first = np.flatnonzero(np.diff(run, prepend=-1))
        most[run[first]] = np.maximum.reduceat(self.value, first) if len(first) else 0.0
        self.most = most.reshape(shape)

    def shared(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """What the common terms add to the cosine of each text (row) with each example."""
        weights = np.zeros((len(vectors), len(self.common)))
        for own, (at, values) in zip(weights, vectors):
            row = self.row[at]
            own[row[row >= 0]] = values[row >= 0]
        return weights @ self.common

    def nearest(self, at: np.ndarray, values: np.ndarray, k: int,
                shared: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of largest cosine above zero (ties: first example), and the cosines.

        ``shared`` is the text's row of :meth:`shared`, if it is known already.
        """
        if not len(self.labels):
            return np.zeros(0, np.int64), np.zeros(0)
        cosines = self.shared([(at, values)])[0] if shared is None else shared
        rare = self.row[at] < 0
        at, values = at[rare], values[rare]
        # Blocks whose bound is below the k-th cosine so far hold none of the nearest.
        bounds = np.maximum.reduceat(cosines, self.blocks) + values @ self.most[at]
        near = bounds > _least_of(cosines, k)
        sizes = self.size[at][:, near]
        entries = spans(self.start[at][:, near].ravel(), sizes.ravel())
        added = np.repeat(values, sizes.sum(axis=1)) * self.value[entries]
        cosines = cosines + np.bincount(self.example[entries], added, len(cosines))
        cosines[~np.repeat(near, BLOCK)[:len(cosines)]] = 0.0
        ids = np.flatnonzero(cosines > _least_of(cosines, k))
        best = ids[np.lexsort((ids, -np.round(cosines[ids], 12)))[:k]]
        return best, cosines[best]


def _least_of(cosines: np.ndarray, k: int) -> float:
    """Just below the ``k``-th largest cosine; 0 if fewer are above zero."""
    return max(np.partition(cosines, len(cosines) - k)[len(cosines) - k] - 1e-9, 0.0) if len(cosines) >= k else 0.0


@held_by_worker
def _index(examples: Examples) -> Index:
    return Index(examples)


@held_by_worker
def _vectors(vocabulary: Vocabulary) -> Vectors:
    return Vectors(vocabulary)


def _document_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of texts of each label that have each term, counted within each batch."""
    for batch in batches:
        counts = Counter()
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            counts.update((t, label) for t in {t for word in set(find_words(text.lower())) for t in terms(word)})
        yield pa.RecordBatch.from_arrays([pa.array([t for t, _ in counts], pa.string()),
                                          pa.array([label for _, label in counts], pa.int32()),
                                          pa.array(counts.values(), pa.int64())], ["term", "label", "n"])


def draw(labelled: DataFrame, most_examples: int = MOST_EXAMPLES) -> DataFrame:
    """Choose about ``most_examples`` distinct texts by their hash alone, before any text is moved.

    ``labelled`` has ``doc_id``, ``mark`` (a hash of the text) and ``toxic``.
    Each text and label comes once, with its smallest id.
    """
    usable = labelled.where("mark is not null and toxic in (0, 1)")
    texts = max(1, usable.select("mark", "toxic").distinct().count())
    return (usable.where(F.pmod("mark", F.lit(1_000_000)) < most_examples / texts * 1_000_000)
            .groupBy("mark", "toxic").agg(F.min("doc_id").alias("doc_id")))


def term_weights(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Inverse document frequency times what a term tells about the label.

    ``counts`` has a row per term: how many texts of label 0 and of label 1
    have it; ``sizes`` are all texts of each label.  A term tells the
    logarithm of the likelihood ratio of its counts, as a share of the
    largest, and at least ``LEAST``.
    """
    total, both = sizes.sum(), counts.sum(axis=1, keepdims=True)
    gain = np.zeros(len(counts))
    for have, of in ((counts, both), (sizes - counts, total - both)):
        expected = np.maximum(of * sizes / total, 1e-300)
        gain += np.where(have > 0, have * np.log(np.maximum(have, 1) / expected), 0.0).sum(axis=1)
    idf = np.log((1 + total) / (1 + both[:, 0])) + 1
    return idf * (np.maximum(gain, 0) / max(gain.max(initial=0), 1e-9) + LEAST)


def fit(labelled: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "toxic",
        most_examples: int = MOST_EXAMPLES) -> Examples:
    """Index labelled texts (label 0 or 1) as examples.

    Rows without text or label are ignored, and copies with one label count
    once, under their smallest id.  About ``most_examples`` distinct texts,
    chosen by a hash of the text, serve as examples, which bounds what the
    driver and every task hold.  Without any label there are no examples, and
    every text scores 0.
    """
    usable = labelled.select(F.col(id_column).alias("id"), F.col(text).alias("text"),
                             F.col(label).cast("int").alias("label")).where("text is not null and label in (0, 1)")
    texts = usable.select(F.xxhash64("text"), "label").distinct().count()
    if not texts:
        return Examples((), np.zeros(0))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < most_examples / texts * 1_000_000
    sample = usable.where(drawn).groupBy("text", "label").agg(F.min("id").alias("id")).persist()
    found = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    sizes = np.array([found.get(0, 0), found.get(1, 0)], np.float64)
    of_label = lambda v: F.sum(F.when(F.col("label") == v, F.col("n")).otherwise(0)).cast("double").alias(f"n{v}")
    seen = (sample.mapInArrow(_document_terms, "term string, label int, n bigint").groupBy("term")
            .agg(of_label(0), of_label(1)).toArrow().sort_by("term"))
    weights = term_weights(np.stack([seen["n0"].to_numpy(), seen["n1"].to_numpy()], axis=1), sizes)
    order = np.argsort(-weights, kind="stable")
    vocabulary = Vocabulary(tuple(seen["term"].take(order).to_pylist()), weights[order])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_vectors(vocabulary).of(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array([at for at, _ in rows], pa.list_(pa.int32())),
                 pa.array([values for _, values in rows], pa.list_(pa.float64()))], ["id", "label", "at", "values"])

    kind = usable.schema["id"].dataType.simpleString()
    rows = sample.mapInArrow(vectors, f"id {kind}, label int, at array<int>, values array<double>").toArrow()
    sample.unpersist()
    ids, at = rows["id"].to_pylist(), rows["at"].to_pylist()
    # Examples that share their weightiest terms lie in one block, which keeps its bounds low.
    rows = rows.take(sorted(range(len(ids)), key=lambda i: (at[i], str(ids[i]))))
    flat = lambda name: rows[name].combine_chunks().flatten().to_numpy()
    return Examples(vocabulary.terms, vocabulary.weights, ids=tuple(rows["id"].to_pylist()),
                    labels=rows["label"].to_numpy().astype(np.float64),
                    sizes=np.array([len(v) for v in rows["at"].to_pylist()], np.int64), at=flat("at"),
                    values=flat("values"))


def score(text: Column | str, examples: Examples, k: int = 15, prior: float = 0.5) -> Column:
    """Struct ``(score, evidence)`` of a text column.

    ``score`` is the share of label 1 among the ``k`` nearest examples,
    weighted by cosine, with ``prior`` of an identical example added to label 0.
    A null or empty text, or one that shares no term with any example, scores 0.
    ``evidence`` lists ids and cosines, nearest first.
    """
    sample_id = next((i for i in examples.ids if i is not None), 0)
    kind, name = (pa.int64(), "bigint") if isinstance(sample_id, int) else (pa.string(), "string")
    neighbour = pa.struct([("id", kind), ("cosine", pa.float64())])
    result = pa.struct([("score", pa.float64()), ("evidence", pa.list_(neighbour))])
    names = pa.array(examples.ids, kind)

    def part(texts: pa.Array) -> pa.Array:
        index, found = _index(examples), []
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            vectors = [index.vectors.of(text) for text in texts.slice(start, TEXTS_AT_ONCE).to_pylist()]
            found += [index.nearest(*vector, k, shared) for vector, shared in zip(vectors, index.shared(vectors))]
        votes = [float(np.clip(cosines @ index.labels[ids] / (cosines.sum() + prior), 0, 1)) for ids, cosines in found]
        ends = np.cumsum([0, *(len(ids) for ids, _ in found)])
        ids, cosines = (np.concatenate(v) for v in zip(*found))
        evidence = pa.StructArray.from_arrays([names.take(pa.array(ids)), pa.array(cosines)], fields=list(neighbour))
        return pa.StructArray.from_arrays(
            [pa.array(votes, pa.float64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), evidence)],
            fields=list(result))

    @F.arrow_udf(f"score double, evidence array<struct<id: {name}, cosine: double>>")
    def scored(texts: pa.Array) -> pa.Array:
        return in_slices(part, texts, result)

    return scored.asNondeterministic()(text)


def acceptable(docs: DataFrame, examples: Examples, threshold: float = 0.3, text: str = "text") -> DataFrame:
    """The rows whose text scores below ``threshold``; columns stay as they are."""
    return docs.where(score(text, examples)["score"] < threshold)
