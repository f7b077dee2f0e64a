"""Jobs over the stored tables against the operators' plain definitions."""

import hashlib
import os

import sentencepiece

from ledgerline.llm import mixing, pieces, queries
from tests.llm.data import ODD_TEXTS, sentence
from tests.llm.test_personal_data import plain_patterns

KINDS = ("email", "ip", "card", "phone")


def test_personal_spans(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = queries.personal_spans(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = plain_patterns(texts[row["doc_id"]])
        written = [f"{KINDS[k]}:{s}:{e}" for s, k, e in own]
        assert [row[f"n_{kind}"] for kind in KINDS] == [sum(k == i for _, k, _ in own) for i in range(4)]
        assert row["base_sha256"] == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert set(written) <= set(row["spans"].split(","))


def stored_documents(spark, folder):
    """Documents of a few sources, one of them twice, and their rows."""
    rows = [(i, sentence(i, 5 + i % 40), "abc"[i % 3]) for i in range(300)] + [(7, sentence(7, 12), "b")] * 2
    rows += [(1000 + i, text, None) for i, text in enumerate(ODD_TEXTS)]
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").write.parquet(
        os.path.join(folder, "documents.parquet"))
    return rows


def test_source_mix_is_measured_on_the_interleaved_mix(spark, tmp_path):
    stored = stored_documents(spark, str(tmp_path))
    rows = queries.source_mix(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(r[0] for r in stored)
    placed = mixing.positions(spark.read.parquet(f"{tmp_path}/documents.parquet"), queries.source_schedule).collect()
    assert sorted((r["doc_id"], r["size"], r["taken"]) for r in rows) == sorted(
        (r["id"], r["size"], r["size"] * len(r["times"])) for r in placed)
    met = sorted((r for r in rows if r["taken"]), key=lambda r: r["words_before"])
    assert met[0]["words_before"] == 0 and len({r["words_before"] for r in met}) == len(met)
    assert [r["first_time"] for r in met] == sorted(r["first_time"] for r in met)
    assert all(r["first_time"] is None and r["words_before"] is None for r in rows if not r["taken"])


def test_encoded_documents_hold_one_codec_at_a_time(spark, tmp_path):
    stored = {i: text or "" for i, text, _ in stored_documents(spark, str(tmp_path))}
    found = queries.encoded_documents(spark, str(tmp_path))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") + plan.count("MapInArrow") == 1
    library = sentencepiece.SentencePieceProcessor(model_proto=pieces.read_model())
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in found.where("doc_id <> 7").collect():
        ids = library.encode(stored[row["doc_id"]])
        assert (row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]) == (
            len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))
