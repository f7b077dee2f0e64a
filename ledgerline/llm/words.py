"""Bulk work on the words of texts inside Arrow tasks.

Large corpora repeat their words, so per-word results (a hash, a language
likelihood, token ids) are computed once per distinct word, in bulk, and
looked up for every occurrence.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

SLICE_BYTES = 3 << 20
_held = {}


def _task() -> int | None:
    context = TaskContext.get()
    return context.taskAttemptId() if context else None


def release_held(*makers: Callable) -> None:
    """Drop what :func:`held_by_worker` keeps for other tasks than the current one, and for ``makers``.

    Operators without a model of their own call this, so that a process does
    not keep the last model for as long as it lives.
    """
    task = _task()
    old = [m for m, (_, _, used) in _held.items() if m in makers or used != task]
    for make in old:
        del _held[make]
    if old:
        gc.collect()  # word tables refer back to their models
        pa.default_memory_pool().release_unused()


def held_by_worker(make: Callable) -> Callable:
    """Keep what ``make`` returned last for later calls and tasks of this Python process.

    A process serves one operator after another.  When a task needs something
    new, what it doesn't use itself is dropped, so that models and word tables
    of earlier operators don't pile up.
    """

    @wraps(make)
    def get(*arguments):
        known, value, _ = _held.get(make, (None, None, None))
        if known != arguments:
            value = None
            release_held(make)
            value = make(*arguments)
        _held[make] = (arguments, value, _task())
        return value

    return get


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut an array of texts (or other binaries) into runs of about ``limit`` bytes."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(texts)]):
        yield texts.slice(start, end - start)


def in_slices(compute: Callable[[pa.Array], pa.Array], texts: pa.Array, result: pa.DataType) -> pa.Array:
    """``compute`` over ``texts`` slice by slice, so that its working memory stays small."""
    parts = [compute(part).cast(result) for part in slices(texts) if len(part)]
    return pa.concat_arrays(parts) if parts else pa.array([], result)


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes; a null text is empty."""
    return pc.fill_null(texts.cast(pa.binary()), b"").to_pylist()


class WordTable(dict):
    """Numbers distinct words and holds one row of values for each.

    ``compute`` turns a list of new words into an array with a row per word.
    The table forgets everything once it holds ``limit`` words, which bounds
    its memory whatever the corpus.
    """

    def __init__(self, compute: Callable[[list], np.ndarray], limit: int = 250_000):
        super().__init__()
        self.compute, self.limit, self.new, self.values = compute, limit, [], None

    def __missing__(self, word):
        self[word] = number = len(self)
        self.new.append(word)
        return number

    def rows(self, words: list) -> np.ndarray:
        """The values of each word, in order."""
        if len(self) > self.limit:
            self.clear()
            self.values = None
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.new:
            fresh = self.compute(self.new)
            self.values = fresh if self.values is None else np.concatenate([self.values, fresh])
            self.new = []
        return self.values[numbers] if len(words) else self.compute([])


def sums_by_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum the rows of ``values`` per text, where text i owns the next ``counts[i]`` rows."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), values.dtype)
    np.cumsum(values, axis=0, out=total[1:])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]
