"""Finding personal data: fixed patterns, and a tagger that learns their shapes from labelled spans.

The tagger reads characters with a bidirectional LSTM and labels them with a
conditional random field, both written in numpy.  Long texts are read in
overlapping windows; every character takes its label from the window that
shows most of its surroundings, and equal labels side by side become one span.
What the patterns find always stays; the tagger adds what looks alike but
breaks a pattern, such as a number that runs into another one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import held_by_worker, in_slices, slices

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A run that can't go on to a match is passed over at once, so that long runs take linear time.
FIND = {kind: re.compile(re.sub(r"^(\[.*?\])\+(.*)$", r"\1++(\2)?", PATTERNS[kind]) if kind in ("email", "ip")
                         else f"({PATTERNS[kind]})") for kind in KINDS}
SHORTEST = 7  # characters of the shortest span of any kind
MOST_CUT_OFF = 2  # characters of a word that the tagger may miss at either end of a span
OWN, AROUND = 224, 16  # characters a window decides on, and those it also reads on both sides
WINDOW = 128  # characters of a window the tagger learns from
CLASSES = 130  # no character, ASCII, any other character
WINDOWS_AT_ONCE = 1024


def _checks_out(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in found.split("."))
    digits = [int(c) for c in found if "0" <= c <= "9"]
    if kind == "card":
        doubled = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
        return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def pattern_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """Spans (start, number of the kind, end) by start and kind, and matches that failed their check."""
    spans, failed = [], []
    for number, kind in enumerate(KINDS):
        if ("@" if kind == "email" else "+" if kind == "phone" else "." if kind == "ip" else "") in text:
            for match in FIND[kind].finditer(text):
                if match[1] and _checks_out(kind, match[0]):
                    spans.append((match.start(), number, match.end()))
                elif match[1] and match.end() - match.start() >= SHORTEST:
                    failed.append(match.span())
    return sorted(spans), failed


@dataclass(frozen=True)
class Tagger:
    """Weights of the network, in the order :func:`_shapes` names them."""

    hidden: int
    weights: bytes

    def arrays(self) -> list[np.ndarray]:
        flat, out = np.frombuffer(self.weights, np.float32), []
        for shape in _shapes(self.hidden):
            size = int(np.prod(shape))
            out.append(flat[:size].reshape(shape))
            flat = flat[size:]
        return out


def _shapes(hidden: int) -> list[tuple[int, ...]]:
    """Input and recurrent weights per direction, output weights and offsets, transitions (label 0 is none)."""
    labels = len(KINDS) + 1
    return [(2, CLASSES, 4 * hidden), (2, 4 * hidden, hidden), (2, labels, hidden), (labels, 1), (labels, labels)]


def _run(places: np.ndarray, weights: list[np.ndarray], keep: list | None = None) -> np.ndarray:
    """Score of every label, shaped (place, label, window), for characters shaped (place, window).

    ``keep`` collects what learning needs.
    """
    inputs, recurrent, output, offset, _ = weights
    (length, n), hidden = places.shape, recurrent.shape[2]
    h, c = np.zeros((2, hidden, n), inputs.dtype), np.zeros((2, hidden, n), inputs.dtype)
    scores, half = np.tile(offset, (length, 1, n)), inputs.dtype.type(0.5)
    for t in range(length):  # one direction reads from the left, the other from the right
        a = recurrent @ h
        a[0] += inputs[0].take(places[t], axis=0, mode="clip").T
        a[1] += inputs[1].take(places[length - 1 - t], axis=0, mode="clip").T
        np.tanh(a, out=a)
        gates = a[:, :3 * hidden] * half
        gates += half
        before, c = c, gates[:, :hidden] * c + gates[:, hidden:2 * hidden] * a[:, 3 * hidden:]
        shown = np.tanh(c)
        if keep is not None:
            keep.append((h, before, a, gates, shown))
        h = gates[:, 2 * hidden:] * shown
        added = output @ h
        scores[t] += added[0]
        scores[length - 1 - t] += added[1]
    return scores


def decode(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """The most likely labels, shaped (place, window), for scores shaped (place, label, window)."""
    length, _, n = scores.shape
    labels = np.zeros((length, n), np.int8)
    # If no label could gain on 'none' anywhere, even with the best transitions, the window has none.
    spare = 2 * max(0.0, float((transitions - transitions[0, 0]).max()))
    unsure = np.flatnonzero((scores[:, 1:].max(axis=1) + spare >= scores[:, 0]).any(axis=0))
    if len(unsure):
        scores, back = scores[:, :, unsure], []
        best = scores[0]
        for t in range(1, length):
            ways = best[:, None] + transitions[:, :, None]
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + scores[t]
        at, columns = best.argmax(axis=0), np.arange(len(unsure))
        labels[length - 1, unsure] = at
        for t in range(length - 2, -1, -1):
            at = back[t][at, columns]
            labels[t, unsure] = at
    return labels


def gradient(places: np.ndarray, truth: np.ndarray, weights: list[np.ndarray]) -> tuple[float, list[np.ndarray]]:
    """Negative log likelihood of the true labels per window, and its gradient for all weights."""
    inputs, recurrent, output, _, transitions = weights
    kept, out = [], [np.zeros_like(w) for w in weights]
    scores = _run(places, weights, kept)
    (length, _, n), hidden = scores.shape, recurrent.shape[2]
    # Forward and backward sums of the random field, scaled at every place.
    top = scores.max(axis=1, keepdims=True)
    local, move = np.exp(scores - top), np.exp(transitions)
    ahead, behind, log_sum = np.empty_like(local), np.ones_like(local), top.sum(axis=(0, 1))
    for t in range(length):
        ahead[t] = local[t] * (move.T @ ahead[t - 1] if t else 1)
        scale = ahead[t].sum(axis=0)
        ahead[t] /= scale
        log_sum = log_sum + np.log(scale)
    for t in range(length - 2, -1, -1):
        behind[t] = move @ (local[t + 1] * behind[t + 1])
        behind[t] /= behind[t].sum(axis=0)
    share = ahead * behind
    share /= share.sum(axis=1, keepdims=True)
    for t in range(1, length):
        after = local[t] * behind[t]
        total = ((move.T @ ahead[t - 1]) * after).sum(axis=0)
        out[4] += (ahead[t - 1] / total) @ after.T * move
    np.subtract.at(out[4], (truth[:-1], truth[1:]), 1)
    chosen = np.take_along_axis(scores, truth[:, None], axis=1).sum(axis=(0, 1))
    chosen += transitions[truth[:-1], truth[1:]].sum(axis=0)
    share -= np.arange(len(transitions))[:, None] == truth[:, None]
    out[3] += share.sum(axis=(0, 2))[:, None]
    # Back through time.
    to_inputs = np.empty((2, length, n, 4 * hidden), inputs.dtype)
    to_h, to_c = np.zeros((2, hidden, n), inputs.dtype), np.zeros((2, hidden, n), inputs.dtype)
    for t in range(length - 1, -1, -1):
        h, before, a, gates, shown = kept[t]
        keeps, takes, shows = np.split(gates, 3, axis=1)
        here = np.stack([share[t], share[length - 1 - t]])
        out[2] += here @ (shows * shown).transpose(0, 2, 1)
        to_h = to_h + output.transpose(0, 2, 1) @ here
        to_c = to_c + to_h * shows * (1 - shown * shown)
        to_a = np.concatenate([to_c * before, to_c * a[:, 3 * hidden:], to_h * shown, to_c * takes], axis=1)
        to_a *= 1 - a * a
        to_a[:, :3 * hidden] *= 0.5
        out[1] += to_a @ h.transpose(0, 2, 1)
        to_inputs[0, t], to_inputs[1, length - 1 - t] = to_a[0].T, to_a[1].T
        to_h, to_c = recurrent.transpose(0, 2, 1) @ to_a, to_c * keeps
    order = np.argsort(places, axis=None, kind="stable")
    used, starts = np.unique(places.ravel()[order], return_index=True)
    out[0][:, used] = np.add.reduceat(to_inputs.reshape(2, length * n, -1)[:, order], starts, axis=1)
    return float((log_sum - chosen).mean()), [g / n for g in out]


def learn(windows: np.ndarray, labels: np.ndarray, hidden: int = 6, steps: int = 300, batch: int = 96,
          rate: float = 0.02) -> Tagger:
    """Fit the network to labelled windows (one row each) with Adam."""
    random = np.random.default_rng(5)
    weights = [random.normal(0, 0.2, shape).astype(np.float32) for shape in _shapes(hidden)]
    weights[0][:, :, :hidden] += 0.5  # remember by default
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1) if len(windows) else ():
        rows = random.integers(0, len(windows), batch)
        _, found = gradient(windows[rows].T.astype(np.intp), labels[rows].T.astype(np.intp), weights)
        size = np.sqrt(sum(float((g * g).sum()) for g in found))
        for w, g, m, v in zip(weights, found, first, second):
            g = g / max(1.0, size / 5)
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    if not len(windows):
        weights = [np.zeros_like(w) for w in weights]
        weights[3][0] = 1.0
    return Tagger(hidden, b"".join(w.astype(np.float32).tobytes() for w in weights))


def _classes(texts: list[str]) -> np.ndarray:
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    return (np.minimum(points, CLASSES - 2) + 1).astype(np.uint8)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows around labelled spans, and some without any, with the label of every character."""
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            classes, labels = _classes([text]), np.zeros(len(text), np.uint8)
            for span in spans:
                labels[max(0, span["start"]):span["end"]] = KINDS.index(span["kind"]) + 1
            near_misses = pattern_spans(text)[1]
            random = np.random.default_rng(len(text))
            # Text with digits outside spans teaches more than text without any.
            digits = np.flatnonzero((classes > 48) & (classes < 59) & (labels == 0))
            centres = [s["start"] for s in spans] + random.choice(digits, min(4, len(digits)), replace=False).tolist()
            if random.random() < 0.1:
                centres.append(int(random.integers(0, len(text))))
            starts = np.array(centres) - random.integers(AROUND, WINDOW - AROUND, len(centres))
            for start in starts.tolist():
                a, b = max(0, start), min(len(text), start + WINDOW)
                # Whether a match that failed its check is personal data is left open.
                if a < b and not any(s < b and e > a and not labels[s:e].any() for s, e in near_misses):
                    pad = (a - start, start + WINDOW - b)
                    rows.append((np.pad(classes[a:b], pad).tobytes(), np.pad(labels[a:b], pad).tobytes()))
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.binary()) for i in (0, 1)],
                                         ["characters", "labels"])


def fit(labelled: DataFrame, text: str = "text", spans: Callable[[Column], Column] | str = "spans",
        most_texts: int = 20_000, most_windows: int = 6_000, hidden: int = 6, steps: int = 300) -> Tagger:
    """Train a tagger on texts with labelled spans (``array<struct<kind, start, end>>``, in characters).

    ``spans`` names their column, or labels the texts that are drawn, as
    :func:`by_pattern` does.  About ``most_texts`` distinct texts, chosen by a
    hash, and ``most_windows`` windows of them are used, which bounds what the
    driver learns from.  Null or empty texts and null spans are ignored.
    Without any text the tagger finds nothing.
    """
    rows = max(1, labelled.count())
    drawn = F.pmod(F.xxhash64(text), F.lit(1 << 40)) < most_texts / rows * (1 << 40)
    sample = labelled.where((F.col(text) != "") & drawn)
    if isinstance(spans, str):
        sample = sample.select(F.col(text).alias("text"), F.col(spans).alias("spans")).where("spans is not null").distinct()
    else:
        sample = sample.select(F.col(text).alias("text")).distinct().select("text", spans(F.col("text")).alias("spans"))
    windows = (sample.mapInArrow(_examples, "characters binary, labels binary")
               .orderBy(F.xxhash64("characters"), "labels").limit(most_windows).collect())
    table = lambda i: np.frombuffer(b"".join(r[i] for r in windows), np.uint8).reshape(-1, WINDOW)
    return learn(table(0), table(1), hidden, steps)


@held_by_worker
def _weights(tagger: Tagger) -> list[np.ndarray]:
    return tagger.arrays()


def _to_word_ends(text: str, start: int, end: int) -> tuple[int, int] | None:
    """The span with a cut-off word completed; none if it is only part of a longer word, such as a key."""
    inside = lambda at: 0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum()
    for _ in range(MOST_CUT_OFF):
        start, end = start - inside(start), end + inside(end)
    return None if inside(start) or inside(end) else (start, end)


def tag(texts: list[str], tagger: Tagger) -> list[list[tuple[int, int, int]]]:
    """Spans (start, number of the kind, end) the tagger sees in each text."""
    weights, classes = _weights(tagger), _classes(texts)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    turns = -(-sizes // OWN)
    text = np.repeat(np.arange(len(texts)), turns)
    first = (ends - sizes)[text] + OWN * (np.arange(len(text)) - np.repeat(np.cumsum(turns) - turns, turns))
    labels = np.zeros(len(classes) + OWN, np.int8)
    for at in range(0, len(text), WINDOWS_AT_ONCE):
        own, of = first[at:at + WINDOWS_AT_ONCE], text[at:at + WINDOWS_AT_ONCE]
        place = own[:, None] + np.arange(-AROUND, OWN + AROUND)
        inside = (place >= (ends - sizes)[of][:, None]) & (place < ends[of][:, None])
        places = np.where(inside, classes[np.clip(place, 0, len(classes) - 1)], 0).T.astype(np.intp)
        found = decode(_run(places, weights), weights[4]).T[:, AROUND:AROUND + OWN]
        # Windows of one text follow each other; the last one ends with the text.
        mine = inside[:, AROUND:AROUND + OWN]
        labels[place[:, AROUND:AROUND + OWN][mine]] = found[mine]
    labels = labels[:len(classes)]
    cuts = np.union1d(np.flatnonzero(np.diff(labels, prepend=0)), (ends - sizes)[sizes > 0])
    cuts = cuts[(labels[cuts] > 0)] if len(cuts) else cuts
    changes = np.union1d(np.flatnonzero(np.diff(labels, append=0)) + 1, ends)
    stops = changes[np.searchsorted(changes, cuts, "right")]
    out = [[] for _ in texts]
    for start, stop, i in zip(cuts.tolist(), stops.tolist(), np.searchsorted(ends, cuts, "right").tolist()):
        before = int(ends[i] - sizes[i])
        whole = _to_word_ends(texts[i], start - before, stop - before)
        if whole and whole[1] - whole[0] >= SHORTEST:
            out[i].append((whole[0], int(labels[start]) - 1, whole[1]))
    return out


SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())])
SPAN_DDL = "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"


def _as_array(spans: list[list[tuple[int, int, int]]], known: list[set]) -> pa.Array:
    return pa.array([[{"kind": KINDS[k], "start": s, "end": e, "by_pattern": (s, k, e) in own} for s, k, e in found]
                     for found, own in zip(spans, known)], pa.list_(SPAN))


def by_pattern(text: Column | str) -> Column:
    """The spans of a text that the patterns find, by start and kind; a null text has none."""

    def part(texts: pa.Array) -> pa.Array:
        found = [pattern_spans(t or "")[0] for t in texts.to_pylist()]
        return _as_array(found, list(map(set, found)))

    @F.arrow_udf(SPAN_DDL)
    def spans(texts: pa.Array) -> pa.Array:
        return in_slices(part, texts, pa.list_(SPAN))

    return spans.asNondeterministic()(text)


def find(text: Column | str, tagger: Tagger) -> Column:
    """All spans of personal data in a text, by start and kind: ``kind``, ``start``, ``end``, ``by_pattern``.

    Offsets count characters, the end is exclusive.  Patterns decide first; what
    the tagger sees is added where it touches none of their spans.  A null or
    empty text has no spans.
    """

    def part(texts: pa.Array) -> pa.Array:
        whole = [t or "" for t in texts.to_pylist()]
        known, out = [pattern_spans(t)[0] for t in whole], []
        for own, seen in zip(known, tag(whole, tagger)):
            out.append(sorted(own + [s for s in seen if not any(s[0] < e and b < s[2] for b, _, e in own)]))
        return _as_array(out, list(map(set, known)))

    @F.arrow_udf(SPAN_DDL)
    def spans(texts: pa.Array) -> pa.Array:
        parts = [part(piece) for piece in slices(texts, 1 << 20) if len(piece)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(SPAN))

    return spans.asNondeterministic()(text)
