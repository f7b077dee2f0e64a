import hashlib
import os
from collections import Counter

import numpy as np
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerline.llm import alignment, pieces
from tests.llm.data import ODD_TEXTS, sentence

MODEL, RANKS = pieces.read_model(), alignment.read_ranks()
BYTE_LEVEL = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
BYTE_LEVEL.encode_special_tokens = True
LIBRARY = sentencepiece.SentencePieceProcessor(model_proto=MODEL)
# Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_OF = {chr(b): b for b in PRINTABLE} | {
    chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}


def tokens_of(text):
    """Ids and bytes of both libraries' tokens; none if the text is not kept."""
    if not text:
        return [], []
    a = [(i, bytes(BYTE_OF[c] for c in BYTE_LEVEL.id_to_token(i)))
         for i in BYTE_LEVEL.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(LIBRARY.id_to_piece(i)[3:5], 16)]) if LIBRARY.is_byte(i)
          else LIBRARY.id_to_piece(i).replace("▁", " ").encode()) for i in LIBRARY.encode(text)]
    whole = (" " + text).encode()
    return (a, b) if b"".join(t for _, t in a) == whole == b"".join(t for _, t in b) else ([], [])


def spans(tokens):
    ends = np.cumsum([len(t) for _, t in tokens]).tolist()
    return [(i, end - len(t), end) for (i, t), end in zip(tokens, ends)]


def brute_force(docs):
    rows, counts = [], Counter()
    for number, text in docs:
        a, b = map(spans, tokens_of(text))
        links = [(x, y) for x, s, e in a for y, u, v in b if s < v and u < e]
        counts.update(links)
        common, groups, start = sorted({e for *_, e in a} & {e for *_, e in b}), [], 0
        for end in common:
            inside = [",".join(str(x) for x, s, e in side if start <= s and e <= end) for side in (a, b)]
            groups.append("|".join(inside))
            start = end
        rows.append((number, len(a), len(b), len(groups), links, ";".join(groups)))
    highest = {}
    for (_, y), n in counts.items():
        highest[y] = max(n, highest.get(y, 0))
    return Counter((i, a, b, g, len(links), sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links),
                    hashlib.sha256(text.encode()).hexdigest() if text else "") for i, a, b, g, links, text in rows)


def test_same_links_as_comparing_all_tokens(spark, monkeypatch):
    docs = [(i, t) for i, t in enumerate(ODD_TEXTS + ["<|endoftext|> don't", "naïve Straße, 12 345", "\r\n\n x\t\t"])]
    docs += [(100 + i, sentence(i, 40).title().replace("Ember", "émber") + " 字 Ünïtedly") for i in range(40)]
    docs += [(7, "repeated row"), (7, "repeated row"), (None, "no id")]
    df = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 as block", "2 as id").repartition(3)
    found = alignment.token_links(df, RANKS, MODEL)
    assert Counter(map(tuple, found.collect())) == brute_force(docs)
    assert alignment.token_links(df.limit(0), RANKS, MODEL).collect() == []
    empty = alignment.token_links(df.where("text is null or text = ''"), RANKS, MODEL).collect()
    assert {tuple(r)[1:] for r in empty} == {(0, 0, 0, 0, 0, 0, "")}


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["both", "a", "b", "both", "both"])), min_size=1, max_size=900))
def test_any_ends(steps):
    ends = np.cumsum([n for n, _ in steps])
    a, b = [np.array([e for e, (_, kind) in zip(ends, steps) if kind in ("both", side)] + [ends[-1] + 1]) for side in "ab"]
    closes_a, closes_b, link_a, link_b = alignment.align(a, b)
    assert (closes_a == np.isin(a, b)).all() and (closes_b == np.isin(b, a)).all()
    starts_a, starts_b = np.append(0, a[:-1]), np.append(0, b[:-1])
    overlap = (starts_a[:, None] < b) & (starts_b < a[:, None])
    assert sorted(zip(link_a.tolist(), link_b.tolist())) == list(zip(*[x.tolist() for x in np.nonzero(overlap)]))


def test_tokens_of_all_characters():
    codec = alignment.Tokenizers(RANKS, MODEL).bytes_bpe
    texts = ["".join(f" {chr(c)}x{chr(c)}{chr(c)}1" for c in range(start, start + 256)) for start in range(1, 0x20000, 256)
             if not 0xD700 <= start < 0xE000]
    assert [codec.encode_ordinary(t) for t in texts] == [e.ids for e in BYTE_LEVEL.encode_batch(texts, add_special_tokens=False)]
