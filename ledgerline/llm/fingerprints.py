"""Document fingerprints by one-permutation MinHash.

All shingles of a text are hashed once.  The top bits of a hash choose a bin
and each bin keeps its smallest hash.  Empty bins copy a random filled one
(optimal densification), chosen by the bin's number alone, so equal sets give
equal fingerprints and the estimate stays unbiased.  A fingerprint stores the
lowest bits of every bin; the chance agreement of so few bits is corrected
when two fingerprints are compared.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.llm.words import WordTable, in_slices, utf8

BINS = 512
KEPT_BITS = 4
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(value: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a common finaliser of hash functions)."""
    value = (value ^ (value >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ (value >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return value ^ (value >> np.uint64(31))


@lru_cache(maxsize=1)
def _detours() -> np.ndarray:
    """For each bin, the bins it asks in turn when it is empty."""
    number = np.arange(BINS * BINS, dtype=np.uint64).reshape(BINS, BINS)
    return (_mixed(number * _MIX + np.uint64(1)) % np.uint64(BINS)).astype(np.int64)


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


@lru_cache(maxsize=1)
def _words() -> WordTable:
    return WordTable(_word_hashes, limit=100_000)


def _minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of every bin, densified."""
    bins = (shingles >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    least = np.full(BINS, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(least, bins, shingles)
    filled = np.zeros(BINS, bool)
    filled[bins] = True
    empty = np.flatnonzero(~filled)
    if len(empty):
        asked = _detours()[empty]
        hit = filled[asked]
        # A text with very few shingles may miss on every detour; the first filled bin serves then.
        source = np.where(hit.any(axis=1), asked[np.arange(len(empty)), hit.argmax(axis=1)], filled.argmax())
        least[empty] = least[source]
    return least


def _packed(least: np.ndarray) -> bytes:
    low = (_mixed(least) & np.uint64((1 << KEPT_BITS) - 1)).astype(np.uint8)
    return (low[0::2] << KEPT_BITS | low[1::2]).tobytes()


def fingerprints_of(texts: pa.Array, size: int = 5) -> pa.Array:
    """Fingerprints of an array of texts; see :func:`fingerprint`."""
    listed = [text.lower().split() for text in utf8(texts)]
    hashes = _words().rows([word for words in listed for word in words])
    # Hashes of the shingles that start at each word, over the whole batch at once.
    shingles = hashes
    for i in range(1, size):
        shingles = _mixed(shingles[:-1] * _MIX + hashes[i:])
    out, start = [], 0
    for words in listed:
        end = start + len(words)
        if len(words) >= size:
            out.append(_packed(_minima(shingles[start:end - size + 1])))
        elif words:  # too short: the whole text is one shingle
            whole = np.array([xxhash.xxh64_intdigest(b" ".join(words))], np.uint64)
            out.append(_packed(_minima(whole)))
        else:
            out.append(b"")
        start = end
    return pa.array(out, pa.binary())


def fingerprint(text: Column | str, words: int = 5) -> Column:
    """Fingerprint (``binary``) of a text's word shingles.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case.  A text with fewer words than a shingle is one shingle.  A
    null text or one without words has the empty fingerprint.
    """

    @F.arrow_udf("binary")
    def printed(texts: pa.Array) -> pa.Array:
        return in_slices(lambda part: fingerprints_of(part, words), texts, pa.binary())

    return printed.asNondeterministic()(text)


def _matrix(prints: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The stored bins of every fingerprint, and which fingerprints are empty."""
    listed = [p or b"" for p in prints.to_pylist()]
    empty = np.array([not p for p in listed], bool)
    raw = np.frombuffer(b"".join(p or bytes(BINS // 2) for p in listed), np.uint8).reshape(len(listed), -1)
    return raw, empty


def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    (x, x_empty), (y, y_empty) = _matrix(a), _matrix(b)
    differ = x ^ y
    agree = ((differ >> KEPT_BITS == 0).sum(axis=1) + (differ & ((1 << KEPT_BITS) - 1) == 0).sum(axis=1)) / BINS
    chance = 1 / (1 << KEPT_BITS)
    alike = np.clip((agree - chance) / (1 - chance), 0, 1)
    return pa.array(np.where(x_empty | y_empty, (x_empty & y_empty).astype(float), alike), pa.float64())


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated share of common shingles of two fingerprints, from 0 to 1.

    Two empty fingerprints are alike (1); an empty and a filled one are not (0).
    """

    @F.arrow_udf("double")
    def compared(x: pa.Array, y: pa.Array) -> pa.Array:
        return _likeness(x, y)

    return compared(a, b)
