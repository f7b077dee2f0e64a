"""Language identification with segmentation-marginalised unigram models.

Each language has a probability for every piece of one fixed public
vocabulary.  The probability of a word is the sum over all ways to cut it
into pieces, computed by the forward algorithm, so no single segmentation
has to be chosen; a text is scored by its words.  The piece probabilities are
fitted by expectation maximisation on word counts of a bounded sample of
labelled texts, and every text is scored whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import WordTable, held_by_worker, in_slices, sums_by_text

UNDETERMINED = "und"
LONGEST = 32  # letters scored at once; longer runs of letters are scored in parts
WORDS_AT_ONCE = 8192
HASH_BITS = 20
FLOOR = 1e-8  # least probability of a piece, so that products of LONGEST pieces stay above zero
EVIDENCE_WORDS = 10  # the score weighs a text like this many of its words, however long it is
find_runs = re.compile(rf"[^\W\d_]{{1,{LONGEST}}}").findall


def find_words(text: str) -> list[str]:
    """The runs of letters in a text.  Numerals such as a superscript two are no letters."""
    found = find_runs(text)
    if all(map(str.isalpha, found)):
        return found
    return [word for run in found for word in "".join(c if c.isalpha() else " " for c in run).split()]


class Pieces:
    """Finds every vocabulary piece inside words, by hashes of the words' substrings."""

    def __init__(self, vocabulary: list[str]):
        self.size = len(vocabulary)
        self.longest = max(map(len, vocabulary), default=1)
        flat, starts, lengths = _characters(vocabulary)
        hashes = np.zeros(self.size, np.uint64)
        for k in range(self.longest):
            has = lengths > k
            hashes[has] = _extend(hashes[has], flat[starts[has] + k])
        order = np.argsort(hashes)
        self.hashes, self.numbers = hashes[order], order
        # Most substrings are no piece; a look at the first bits of the hash tells so.
        self.starts = np.zeros(1 << HASH_BITS, bool)
        self.starts[hashes >> np.uint64(64 - HASH_BITS)] = True

    def lattice(self, words: list[str]) -> Lattice:
        """All places of all pieces; a character without a piece counts as piece ``size``."""
        flat, starts, lengths = _characters(words)
        word = np.repeat(np.arange(len(words)), lengths)
        left = np.repeat(starts + lengths, lengths) - np.arange(len(flat))  # characters to the word's end
        at, hashes, edges = np.arange(len(flat)), np.zeros(len(flat), np.uint64), []
        for k in range(self.longest):
            inside = left[at] > k
            at, hashes = at[inside], hashes[inside]
            if not len(at):
                break
            hashes = _extend(hashes, flat[at + k])
            maybe = np.flatnonzero(self.starts[hashes >> np.uint64(64 - HASH_BITS)]) if k else slice(None)
            start, wanted = at[maybe], hashes[maybe]
            place = np.minimum(np.searchsorted(self.hashes, wanted), self.size - 1)
            found = self.hashes[place] == wanted
            piece = np.where(found, self.numbers[place], self.size)
            keep = found if k else slice(None)
            edges.append(np.stack([start[keep], start[keep] + k + 1, piece[keep]]))
        start, end, piece = np.concatenate(edges, axis=1) if edges else np.zeros((3, 0), np.int64)
        # A word of n characters has n + 1 nodes; words follow each other.
        reached = (end - starts[word[start]]) if len(start) else end
        order = np.lexsort((end, reached))
        start, end, piece, reached = start[order], end[order], piece[order], reached[order]
        shift = word[start]
        return Lattice(start + shift, end + shift, piece, reached, starts + np.arange(len(words)), lengths)


def _characters(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    flat = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    return flat, np.cumsum(lengths) - lengths, lengths


def _extend(hashes: np.ndarray, characters: np.ndarray) -> np.ndarray:
    return (hashes + characters + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Lattice:
    """Pieces as edges between character positions, ordered by the position they reach."""

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    reached: np.ndarray
    first: np.ndarray
    lengths: np.ndarray

    def _steps(self) -> list[slice]:
        cuts = np.searchsorted(self.reached, np.arange(1, self.lengths.max(initial=0) + 2))
        return [slice(a, b) for a, b in zip(cuts, cuts[1:])]

    def forward(self, probability: np.ndarray) -> np.ndarray:
        """Summed probability of reaching each node, one column per model."""
        total = np.zeros((int((self.lengths + 1).sum()), probability.shape[1]))
        total[self.first] = 1.0
        for step in self._steps():
            end = self.end[step]
            groups = np.flatnonzero(np.diff(end, prepend=-1))
            if len(groups):
                total[end[groups]] = np.add.reduceat(
                    total[self.start[step]] * probability[self.piece[step]], groups, axis=0)
        return total

    def words(self, probability: np.ndarray) -> np.ndarray:
        """Probability of each word under each model, summed over its segmentations."""
        return self.forward(probability)[self.first + self.lengths]

    def expected(self, probability: np.ndarray, counts: np.ndarray, pieces: int) -> np.ndarray:
        """Expected number of uses of each piece in ``counts[i]`` copies of word i, for one model."""
        ahead = self.forward(probability[:, None])[:, 0]
        last = self.first + self.lengths
        behind = np.zeros(len(ahead))
        behind[last] = counts / ahead[last]
        # Edges that leave a position reach later ones, so walk the start positions backwards.
        node_word = np.repeat(np.arange(len(self.first)), self.lengths + 1)
        offset = self.start - self.first[node_word[self.start]]
        order = np.argsort(offset, kind="stable")
        cuts = np.searchsorted(offset[order], np.arange(self.lengths.max(initial=0) + 1))
        for a, b in reversed(list(zip(cuts, cuts[1:]))):
            edges = order[a:b]
            behind += np.bincount(self.start[edges], probability[self.piece[edges]] * behind[self.end[edges]],
                                  len(behind))
        use = ahead[self.start] * probability[self.piece] * behind[self.end]
        return np.bincount(self.piece, use, pieces)


def vocabulary(model: bytes) -> list[str]:
    """The distinct all-letter pieces of a public SentencePiece model, in lower case."""
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = (library.id_to_piece(i).lstrip("▁").lower() for i in range(library.vocab_size()))
    return sorted({piece for piece in pieces if piece.isalpha()})


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities per language; the last piece stands for characters without one."""

    languages: tuple[str, ...]
    pieces: tuple[str, ...]
    probability: bytes  # float32, a row per piece

    def table(self) -> np.ndarray:
        return np.frombuffer(self.probability, np.float32).reshape(-1, len(self.languages)).astype(np.float64)


class Scorer:
    """Scores texts under a model, computing each distinct token once."""

    def __init__(self, model: LanguageModel):
        self.model, self.pieces, self.table = model, Pieces(list(model.pieces)), model.table()
        self.words = WordTable(self._words)

    def _words(self, words: list[str]) -> np.ndarray:
        """Log probability of each word per language."""
        parts = [np.zeros((0, len(self.model.languages)))]
        for start in range(0, len(words), WORDS_AT_ONCE):
            parts.append(np.log(self.pieces.lattice(words[start:start + WORDS_AT_ONCE]).words(self.table)))
        return np.concatenate(parts)

    def score(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Predicted language and confidence of each text."""
        words, counts = [], []
        for text in texts:
            found = find_words(text.lower()) if text else []
            words += found
            counts.append(len(found))
        letters = np.array(counts, np.int64)
        logs = sums_by_text(self.words.rows(words), letters)
        logs = logs / np.maximum(1.0, letters / EVIDENCE_WORDS)[:, None]
        best = logs.argmax(axis=1)
        share = 1.0 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        names = [self.model.languages[b] if n else UNDETERMINED for b, n in zip(best.tolist(), letters.tolist())]
        return names, np.where(letters > 0, share, 0.0)


@held_by_worker
def _scorer(model: LanguageModel) -> Scorer:
    return Scorer(model)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of each word per label, counted within each batch."""
    for batch in batches:
        counts = Counter()
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            counts.update((label, word) for word in find_words(text.lower()))
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in counts], pa.string()), pa.array([k[1] for k in counts], pa.string()),
             pa.array(counts.values(), pa.int64())], ["label", "word", "n"])


def fit(labelled: DataFrame, model: bytes, text: str = "text", label: str = "lang",
        texts_per_language: int = 400, rounds: int = 4) -> LanguageModel:
    """Fit piece probabilities on labelled texts.

    Rows without text or label are ignored, and copies count once.  About
    ``texts_per_language`` distinct texts of each language, chosen by a hash of
    the text, are used whole; this bounds what the driver fits on.  Without any
    label the model has no languages.
    """
    usable = labelled.select(F.col(text).alias("text"), F.col(label).alias("label")).where(
        "text is not null and label is not null")
    distinct = usable.groupBy("label").agg(F.count_distinct(F.xxhash64("text")).alias("texts"))
    sizes = {r["label"]: r["texts"] for r in distinct.collect()}
    if not sizes:
        return LanguageModel((), (), b"")
    languages = tuple(sorted(sizes))
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, texts_per_language / sizes[name])])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("label")] * 1_000_000
    words = (usable.where(drawn).distinct().mapInArrow(_count_words, "label string, word string, n bigint")
             .groupBy("label", "word").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    pieces = vocabulary(model)
    finder, table = Pieces(pieces), []
    for language in languages:
        own = words[words["label"] == language]
        listed, counts = own["word"].tolist(), own["n"].to_numpy(np.float64)
        lattices = [(finder.lattice(listed[i:i + WORDS_AT_ONCE]), counts[i:i + WORDS_AT_ONCE])
                    for i in range(0, len(listed), WORDS_AT_ONCE)]
        probability = np.full(len(pieces) + 1, 1 / (len(pieces) + 1))
        for _ in range(rounds):
            used = np.full(len(probability), 0.01)
            for lattice, n in lattices:
                used += lattice.expected(probability, n, len(probability))
            probability = np.maximum(used / used.sum(), FLOOR)
        table.append(probability)
    table = np.column_stack(table)
    table[-1] = FLOOR  # a character outside the vocabulary says nothing about the language
    return LanguageModel(languages, tuple(pieces), table.astype(np.float32).tobytes())


def identify(text: Column | str, model: LanguageModel) -> Column:
    """Struct ``(lang, score)`` of a text column.

    A null text, or one without a letter, is ``und`` with score 0.  The score
    is the language's share of the evidence of ten average words of the text.
    Under a model without languages every text is ``und``.
    """
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    result = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    def part(texts: pa.Array) -> pa.Array:
        names, scores = _scorer(model).score(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          fields=list(result))

    @F.arrow_udf("lang string, score double")
    def identified(texts: pa.Array) -> pa.Array:
        return in_slices(part, texts, result)

    return identified.asNondeterministic()(text)  # keeps the optimiser from computing it twice


def determined(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The rows whose text has a language; columns stay as they are.

    A model without languages can't tell, so every text with a letter stays.
    """
    if not model.languages:
        return docs.where(F.col(text).rlike(r"\p{L}"))
    return docs.where(identify(text, model)["lang"] != UNDETERMINED)
