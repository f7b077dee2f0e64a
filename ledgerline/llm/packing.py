"""Texts compressed for a shuffle, so that moving whole texts costs a fraction of their size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.llm.words import in_slices


def _pack(texts: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor().compress
    return pa.array((None if t is None else compress(t) for t in texts.cast(pa.binary()).to_pylist()), pa.binary())


def pack(text: Column | str) -> Column:
    """A text as compressed UTF-8 (``binary``); null stays null."""

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return in_slices(_pack, texts, pa.binary())

    return packed(text)


def texts_of(packed: pa.Array) -> Iterator[str]:
    """The texts of an array that :func:`pack` made, one at a time; null is empty."""
    decompress = zstandard.ZstdDecompressor().decompress
    return ("" if value is None else decompress(value).decode() for value in packed.to_pylist())
