"""Byte-pair encoding and decoding with a SentencePiece vocabulary, vectorised over words.

The vocabulary comes from a public ``.model`` file; nothing is trained.  Text
is cut where no vocabulary piece can span the cut, so each segment is encoded
on its own and once per distinct segment.  All segments of a batch are merged
together: they lie in one flat array of symbols, each round finds every
segment's best-ranked adjacent pair, merges its leftmost occurrences, and
compacts the array, until no pair of the vocabulary remains.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import WordTable, held_by_worker, in_slices, slices

SPACE = "▁"
CODE_POINTS = 0x110000
NO_RANK = np.iinfo(np.int32).max
LISTS_AT_ONCE = 256
MERGED_AT_ONCE = 8192  # segments whose symbols fit a processor's cache


def default_model() -> str:
    """The 32,000-piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_model(path: str | None = None) -> bytes:
    with open(path or default_model(), "rb") as file:
        return file.read()


def _replace_each_byte(error):
    return "�" * (error.end - error.start), error.end


codecs.register_error("replace-each-byte", _replace_each_byte)


def _segment_pattern(neighbours: set[tuple[str, str]]) -> re.Pattern:
    """Cuts text where no piece can span, given all pairs of adjacent characters inside pieces.

    Usually no piece goes on with a space, or with anything but a letter after a
    letter, save for a few characters.  A segment is then some spaces, other
    characters and letters.
    """
    letter = re.compile(r"[^\W\d_]").match
    if any(b == SPACE != a for a, b in neighbours):
        return re.compile(".+", re.DOTALL)
    letters, other = r"[^\W\d_]+", rf"(?:[^\w{SPACE}]|[\d_])"
    unusual = re.escape("".join(sorted({a for a, b in neighbours if letter(a) and not letter(b)})))
    common = rf"{SPACE}{letters}+"  # a word after one space
    if unusual:
        common = rf"{SPACE}[^\W\d_{unusual}]++(?![{unusual}])"
        letters += rf"(?:(?<=[{unusual}]){other}+(?:{letters})?)*"
    return re.compile(rf"{common}|{SPACE}*{other}*{letters}|{SPACE}+{other}*|{other}+")


class PieceCodec:
    """Encoder and decoder of one model.

    Supports BPE models with byte fallback that keep the text unnormalised
    and add a leading space; others raise ``ValueError``.
    """

    def __init__(self, model: bytes, limit: int = 200_000):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = size = library.vocab_size()
        pieces = [library.id_to_piece(i) for i in range(size)]
        special = [library.is_control(i) or library.is_unknown(i) or library.is_byte(i) for i in range(size)]
        if (library.piece_to_id("<0x00>") == library.unk_id() or any(map(library.is_unused, range(size)))
                or library.normalize("Ａ  b ") != f"{SPACE}Ａ{SPACE * 2}b{SPACE}"):
            raise ValueError("only unnormalised models with byte fallback and a leading space are supported")
        self.byte_ids = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        normal = {p: i for i, p in enumerate(pieces) if not special[i]}
        scores = np.array([library.get_score(i) for i in range(size)])
        self.rank = np.append(np.unique(-scores, return_inverse=True)[1], NO_RANK).astype(np.int32)

        # Symbols are piece ids; a character without a piece is size + its code point.
        self.symbols = np.arange(CODE_POINTS, dtype=np.int32) + size
        for piece, i in normal.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        number = lambda part: int(self.symbols[ord(part)]) if len(part) == 1 else normal.get(part)
        pairs, neighbours = {}, set()
        # A piece is ordered when no piece that starts or ends with it ranks as
        # well: merging one occurrence then cannot pre-empt another one.
        self.ordered = np.ones(size + 1, bool)
        for piece, i in normal.items():
            neighbours.update(zip(piece, piece[1:]))
            for cut in range(1, len(piece)):
                left, right = number(piece[:cut]), number(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * (size + CODE_POINTS) + right] = i
                for part in (left, right):
                    if part is not None and part < size and self.rank[i] <= self.rank[part]:
                        self.ordered[part] = False
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_into = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int32)
        self.segments = _segment_pattern(neighbours).findall

        text = [b"" if library.is_control(i) else " ⁇ ".encode() if library.is_unknown(i)
                else bytes([int(p[3:5], 16)]) if library.is_byte(i) else p.replace(SPACE, " ").encode()
                for i, p in enumerate(pieces)]
        self.text_bytes = np.frombuffer(b"".join(text), np.uint8)
        self.text_size = np.fromiter(map(len, text), np.int64, size)
        self.text_start = np.cumsum(self.text_size) - self.text_size
        self.silent = np.array([library.is_control(i) for i in range(size)])
        self.spaced = np.array([p.startswith(SPACE) and not special[i] for i, p in enumerate(pieces)])
        self.table = WordTable(self._learn, limit)

    def _into(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece each pair of symbols merges into, or ``size`` if none."""
        keys = left.astype(np.int64) * (self.size + CODE_POINTS) + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_into[at], self.size).astype(np.int32)

    def _merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Final symbols of all words in one array, and the word of each."""
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbol = self.symbols[chars]
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        into = np.full(len(symbol), self.size, np.int32)  # of the pair that starts here
        inner = np.flatnonzero(word[:-1] == word[1:])
        into[inner] = self._into(symbol[inner], symbol[inner + 1])
        done_symbol, done_word = [], []
        while len(symbol):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lengths = np.diff(starts, append=len(word))
            rank = self.rank[into]
            best = np.minimum.reduceat(rank, starts)
            over = np.repeat(best == NO_RANK, lengths)
            if over.any():
                done_symbol.append(symbol[over])
                done_word.append(word[over])
                symbol, word, into, rank = symbol[~over], word[~over], into[~over], rank[~over]
                lengths, best = lengths[best != NO_RANK], best[best != NO_RANK]
                if not len(symbol):
                    break
            hits = np.flatnonzero(rank == np.repeat(best, lengths))
            # Every other hit of a run of overlapping pairs; only the word's first where order matters.
            run = np.flatnonzero(np.diff(hits, prepend=-2) != 1)
            within = np.arange(len(hits)) - np.repeat(run, np.diff(run, append=len(hits)))
            first = np.diff(word[hits], prepend=-1) != 0
            # A word with an unordered hit merges only its first hit.
            group = np.flatnonzero(first)
            strict = np.repeat(np.logical_or.reduceat(~self.ordered[into[hits]], group),
                               np.diff(group, append=len(hits)))
            hits = hits[np.where(strict, first, within % 2 == 0)]
            symbol[hits] = into[hits]
            keep = np.ones(len(symbol), bool)
            keep[hits + 1] = False
            moved = hits - np.arange(len(hits))  # where the merged symbols are after compaction
            symbol, word, into = symbol[keep], word[keep], into[keep]
            changed = np.concatenate([moved, moved[moved > 0] - 1])
            last = np.append(word[1:] != word[:-1], True)[changed]
            into[changed[last]] = self.size
            changed = changed[~last]
            into[changed] = self._into(symbol[changed], symbol[changed + 1])
        if not done_symbol:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        symbol, word = np.concatenate(done_symbol), np.concatenate(done_word)
        order = np.argsort(word, kind="stable")
        return symbol[order], word[order]

    def _ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and the number of ids of each word."""
        symbol, word = self._merge(words)
        bare = symbol >= self.size
        if bare.any():  # characters without a piece become their UTF-8 bytes
            points = symbol[bare] - self.size
            width = np.ones(len(symbol), np.int64)
            width[bare] = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
            bare, word, symbol = np.repeat(bare, width), np.repeat(word, width), np.repeat(symbol, width)
            raw = np.frombuffer(points.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
            symbol[bare] = self.byte_ids[raw]
        return symbol.astype(np.int32), np.bincount(word, minlength=len(words))

    def _learn(self, words: list[str]) -> np.ndarray:
        """Encode new segments; returns where each one's ids lie in ``self.flat`` and how many there are."""
        if self.table.values is None:
            self.flat = np.zeros(0, np.int32)
        parts = [self._ids(words[i:i + MERGED_AT_ONCE]) for i in range(0, len(words), MERGED_AT_ONCE)]
        sizes = np.concatenate([np.zeros(0, np.int64), *(n for _, n in parts)])
        starts = len(self.flat) + np.cumsum(sizes) - sizes
        self.flat = np.concatenate([self.flat, *(ids for ids, _ in parts)])
        return np.column_stack([starts, sizes])

    def _segments(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and size of the ids of every segment, and where each text's segments start and end."""
        words, ends = [], [0]
        for text in texts:
            if text:
                words += self.segments(SPACE + text.replace(" ", SPACE))
            ends.append(len(words))
        starts, sizes = self.table.rows(words).T
        return starts, sizes, np.array(ends)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and the offsets where each text's ids start and end."""
        starts, sizes, texts_at = self._segments(texts)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])
        return self.flat[at], ends[texts_at]

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Number of token ids of each text."""
        _, sizes, texts_at = self._segments(texts)
        return np.diff(np.concatenate([[0], np.cumsum(sizes)])[texts_at])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The texts of many lists of ids, list i being ``ids[offsets[i]:offsets[i + 1]]``.

        Bytes that form no character become U+FFFD each.
        """
        sizes = self.text_size[ids]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat((self.text_start[ids] - ends[:-1]).astype(np.int32), sizes)
        raw = self.text_bytes[at + np.arange(len(at), dtype=np.int32)].tobytes()
        cuts, out = ends[offsets].tolist(), []
        silent = np.flatnonzero(self.silent[ids])  # control ids also part the bytes on their two sides
        around = np.searchsorted(silent, offsets).tolist()
        for i, (start, end) in enumerate(zip(cuts, cuts[1:])):
            parts = [start, *ends[silent[around[i]:around[i + 1]]].tolist(), end]
            text = "".join([raw[a:b].decode("utf-8", "replace-each-byte") for a, b in zip(parts, parts[1:])])
            # The leading space that encoding adds belongs to the first id that has any text.
            first = offsets[i] + np.argmax(sizes[offsets[i]:offsets[i] + len(parts) - 1] > 0) if text else 0
            out.append(text[1:] if text and self.spaced[ids[first]] else text)
        return out


@held_by_worker
def codec(model: bytes) -> PieceCodec:
    """The codec of a model."""
    return PieceCodec(model)


def encode(text: Column | str, model: bytes) -> Column:
    """Token ids (``array<int>``) of a text column; a null or empty text has none."""

    def part(texts: pa.Array) -> pa.Array:
        ids, offsets = codec(model).encode(texts.to_pylist())
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        return in_slices(part, texts, pa.list_(pa.int32()))

    return encoded.asNondeterministic()(text)  # keeps the optimiser from encoding twice


def with_ids(docs: DataFrame, model: bytes, text: str = "text", name: str = "ids") -> DataFrame:
    """The rows with their text replaced by its token ids, passed on a few megabytes of text at a time.

    Long lists of ids then never pile up in a task.  A column called ``name`` is replaced.
    """
    kept = docs.select(text, *[F.col(f"`{c}`") for c in docs.columns if c not in (text, name)])
    schema = ", ".join([f"`{name}` array<int>", *[f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[1:]]])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in slices(batch.column(0)):
                ids, offsets = codec(model).encode(part.to_pylist())
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
                others = batch.slice(start, len(part)).columns[1:]
                start += len(part)
                yield pa.RecordBatch.from_arrays([lists, *others], [name, *batch.schema.names[1:]])

    return kept.mapInArrow(encoded, schema)


def count_tokens(text: Column | str, model: bytes) -> Column:
    """Number of token ids (``bigint``) of a text column; a null or empty text has none."""

    @F.arrow_udf("bigint")
    def counted(texts: pa.Array) -> pa.Array:
        return in_slices(lambda part: pa.array(codec(model).count(part.to_pylist()), pa.int64()), texts, pa.int64())

    return counted.asNondeterministic()(text)


def decode(ids: Column | str, model: bytes) -> Column:
    """The text of an ``array<int>`` column of token ids; null ids give an empty text."""

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        this, offsets, texts = codec(model), lists.offsets.to_numpy(), [pa.array([], pa.string())]
        values = lists.values.to_numpy(zero_copy_only=False)
        for start in range(0, len(lists), LISTS_AT_ONCE):
            own = offsets[start:start + LISTS_AT_ONCE + 1]
            texts.append(pa.array(this.decode(values[own[0]:own[-1]], own - own[0]), pa.string()))
        return pa.concat_arrays(texts)

    return decoded(ids)
