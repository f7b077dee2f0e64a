"""Jobs that apply the corpus operators to whole stored tables.

Each takes ``(spark, tables_dir)``.  Labels are learnt from a fixed three
quarters of the documents, so that the rest can measure them.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (alignment, fingerprints, language, mixing, neighbours, packing, personal_data,
                            pieces, ranking, simhash, token_counts, toxicity, url_filter, warc)
from ledgerline.llm.sequence import with_next
from ledgerline.llm.words import slices
from ledgerline.session import new_run_dir
from ledgerline.sources.tables import read_table

TOXIC_FROM = 0.3
PACKED_AT_ONCE = 1 << 20  # bytes of packed texts that a task unpacks together
#: Weights of the sources in turn, as schedules: the first source fades out, the others come in.
SCHEDULES = [[(0.0, 7.0), (1.0, 3.0)], [(0.0, 1.0), (0.5, 2.0), (1.0, 3.0)], [(0.0, 0.5), (1.0, 1.5)]]
#: Host (and its subdomains), beginning of the path, verdict.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document is kept from learning: a quarter of all, by the checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_column).cast("string")), F.lit(4)) == 2, F.lit(False))


def source_schedule(rank: int, _source: str | None) -> mixing.Schedule:
    return SCHEDULES[rank % len(SCHEDULES)]


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    found = neighbours.search(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
    return found.select(F.col("query_id"), "rank", "vec_id", "score")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.fit(docs.where(~held_out()), pieces.read_model())
    return (docs.select("doc_id", held_out().alias("held_out"), language.identify("text", model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def _edited_copy(packed: str, following: str) -> Column:
    """Length of a packed text, and digest and fingerprint of its copy that ends as the following text begins."""
    kind = pa.struct([("n_chars", pa.int64()), ("sha256", pa.string()), ("print", pa.binary())])

    def described(text: str, other: str) -> tuple[int, str]:
        third = len(text) // 3
        return len(text), text[:len(text) - third] + other[:third]

    @F.arrow_udf("struct<n_chars: bigint, sha256: string, print: binary>")
    def copies(texts: pa.Array, others: pa.Array) -> pa.Array:
        out, start = [pa.array([], kind)], 0
        for part in slices(texts, PACKED_AT_ONCE):
            pairs = zip(packing.texts_of(part), packing.texts_of(others.slice(start, len(part))))
            sizes, edited = zip(*[described(*pair) for pair in pairs]) if len(part) else ((), ())
            start += len(part)
            digests = [hashlib.sha256(text.encode()).hexdigest() for text in edited]
            prints = fingerprints.fingerprints_of(pa.array(edited, pa.string()))
            out.append(pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(digests, pa.string()), prints], fields=list(kind)))
        return pa.concat_arrays(out)

    return copies.asNondeterministic()(packed, following)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, and how alike it is to an edited copy and to the next document.

    The edited copy has its last third replaced by the beginning of the next
    document, which shows how well fingerprints measure partial copies.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Texts are moved to the task that holds their neighbour, so they travel compressed.
    printed = docs.select("doc_id", F.xxhash64("text").alias("mark"), packing.pack("text").alias("packed"),
                          fingerprints.fingerprint("text").alias("print"))
    edited = (with_next(printed, "doc_id", ["packed", "print"], tie=["mark"])
              .select("doc_id", "print", F.col("next.print").alias("next_print"),
                      _edited_copy("packed", "next.packed").alias("edited")))
    return edited.select(
        "doc_id", "edited.n_chars", F.col("edited.sha256").alias("edited_sha256"),
        F.base64("print").alias("fingerprint"), F.base64("edited.print").alias("edited_fingerprint"),
        fingerprints.likeness("print", "edited.print").alias("near_edited"),
        fingerprints.likeness("print", "next_print").alias("near_next"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and list every capture."""
    folder = new_run_dir(spark, "warc")
    warc.write_captures(read_table(spark, tables_dir, "pages"), f"{folder}/archives")
    captures = warc.assemble(warc.read_records(spark, f"{folder}/archives", payloads=False)).select(
        "capture_id", F.regexp_extract(F.col("metadata.payload").cast("string"), r"id: (-?\d+)", 1).alias("id"),
        "response.payload_bytes", "response.payload_digest", F.col("response.type").alias("record_type"),
        F.col("response.refers_to").alias("earlier"), "response.target_uri")
    captures.withColumn("page_id", F.expr("try_cast(id as bigint)")).drop("id").write.parquet(f"{folder}/captures")
    stored = spark.read.parquet(f"{folder}/captures")
    responses = stored.where("record_type = 'response'").select(
        F.col("capture_id").alias("earlier"), F.col("page_id").alias("refers_to"))
    return stored.join(responses, "earlier", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "target_uri")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, and when and after how many words training first meets it."""
    folder = new_run_dir(spark, "mix")
    mixing.positions(read_table(spark, tables_dir, "documents"), source_schedule).write.parquet(folder)
    placed = spark.read.parquet(folder)
    # Ids may repeat; rows with words differ in where they start within their source.
    read = mixing.interleave(placed).groupBy(F.col("source").alias("of"), F.col("start").alias("at")).agg(
        F.sum("size").alias("taken"), F.min("time").alias("first_time"), F.min("words_before").alias("words_before"))
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("start") == F.col("at")) & (F.col("size") > 0)
    return placed.join(read, same, "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"), "first_time", "words_before")


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest document its group of near copies holds."""
    found = simhash.groups(read_table(spark, tables_dir, "documents"), words=3, max_distance=2)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the URL rules on every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge(read_table(spark, tables_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def learn_toxicity(docs: DataFrame, spark: SparkSession, tables_dir: str) -> toxicity.Examples:
    """Labelled examples among ``docs`` that are not held out."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    mark = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    marked = docs.where(~held_out()).select("doc_id", mark.alias("mark"))
    # The number of examples is bounded, so they go to the texts and not the other way round.
    drawn = F.broadcast(toxicity.draw(marked.join(labels, "doc_id")))
    folder = new_run_dir(spark, "examples")
    (docs.select("doc_id", "text", mark.alias("mark")).join(drawn, ["doc_id", "mark"])
     .select("doc_id", "text", "toxic").write.parquet(folder))
    return toxicity.fit(spark.read.schema(f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, "
                                          "toxic int").parquet(folder))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, with its nearest labelled examples as evidence."""
    docs = read_table(spark, tables_dir, "documents")
    examples = learn_toxicity(docs, spark, tables_dir)
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.score("text", examples).alias("found"))
    return scored.select("doc_id", "held_out", F.col("found.score").alias("score"),
                         (F.col("found.score") >= TOXIC_FROM).cast("int").alias("predicted"),
                         F.col("found.evidence").alias("evidence"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    model, folder = pieces.read_model(), new_run_dir(spark, "ids")
    # Stored in between, so that no task has to hold an encoder and a decoder at once.
    pieces.with_ids(read_table(spark, tables_dir, "documents").select("doc_id", "text"), model).write.parquet(folder)
    return spark.read.parquet(folder).withColumn("decoded", pieces.decode("ids", model)).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of the documents' encoded lengths with the sums for every context limit."""
    docs = read_table(spark, tables_dir, "documents")
    return token_counts.length_histogram(docs.select(pieces.count_tokens("text", pieces.read_model()).alias("n_tokens")))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of the byte-level and the SentencePiece vocabulary lie over each other in every document."""
    return alignment.token_links(read_table(spark, tables_dir, "documents"), alignment.read_ranks(), pieces.read_model())


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to find those that leak it."""
    return ranking.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k=50)


def _written_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: what the patterns find, counted by kind, and what the tagger adds."""
    docs = read_table(spark, tables_dir, "documents")
    tagger = personal_data.fit(docs.select("text"), spans=personal_data.by_pattern)
    found = docs.select("doc_id", personal_data.find("text", tagger).alias("found"))
    by_pattern = F.filter("found", lambda s: s["by_pattern"])
    count = lambda kind: F.size(F.filter(by_pattern, lambda s: s["kind"] == kind)).cast("bigint")
    counts = [count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_written_spans(by_pattern), 256).alias("base_sha256"),
                        _written_spans(F.col("found")).alias("spans"))
