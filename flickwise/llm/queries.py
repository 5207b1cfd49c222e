"""Jobs on whole tables: each takes ``(spark, tables_dir)`` and returns one DataFrame."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flickwise.llm import archives, context_tree, decontaminate, near_duplicates, neighbours, phrases, pieces, quality, secret_scan, shared_lines
from flickwise.llm import repeated_passages as passages
from flickwise.llm import token_counts as counts
from flickwise.session import run_dir, table_path

PIECE_MODEL = "piece_bpe_32k.model"
# Longest input, in tokens, that a text may have to fit one training sequence.
SEQUENCE_TOKENS = 4096


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def model_bytes(tokenizer_dir: str | None = None, name: str = PIECE_MODEL) -> bytes:
    """A tokenizer file; its folder defaults to the one the environment names in TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_counts(spark: SparkSession, tables_dir: str, cache_dir: str | None = None) -> DataFrame:
    """How many tokens does each document have, and which are too long for one sequence?

    Give a lasting ``cache_dir`` to count only texts that earlier runs did not
    meet; by default the cache serves this run alone.
    """
    documents = read_table(spark, tables_dir, "documents")
    counted = counts.count_tokens(documents, model_bytes(), cache_dir or run_dir(spark, "token-counts"),
                                  keep=["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to the text again.

    The marker character itself stands for a space, so it comes back as one.
    """
    vocabulary = pieces.load(model_bytes())
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = pieces.encode(documents, vocabulary, decoded="decoded")
    text = F.translate(F.coalesce("text", F.lit("")), pieces.MARKER, " ")
    return decoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"),
                          (F.col("decoded") == text).alias("restored"), "piece_ids")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which secrets does each document hold, and where?"""
    documents = read_table(spark, tables_dir, "documents")
    ranks = secret_scan.learn_words(documents)
    found = documents.select("doc_id", secret_scan.secret_spans("text", ranks).alias("spans"))
    return found.select(
        "doc_id",
        *[F.size(secret_scan.of_kinds("spans", kind)).cast("long").alias(f"n_{kind}")
          for kind in secret_scan.BASE_KINDS],
        F.sha2(secret_scan.listed(secret_scan.of_kinds("spans", *secret_scan.BASE_KINDS)), 256).alias("base_sha256"),
        secret_scan.listed(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written to web archives, repeated payloads once, and read back from them."""
    pages = archives.mark_revisits(read_table(spark, tables_dir, "pages"))
    urn = "urn:page:"
    records = pages.select(
        F.concat(F.lit(urn), F.coalesce(F.col("page_id").cast("string"), F.lit("none"))).alias("record_id"),
        F.col("url").alias("target_uri"), "record_type", "payload_digest",
        F.concat(F.lit(urn), F.col("refers_to").cast("string")).alias("refers_to"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = archives.read_archives(archives.write_archives(records, run_dir(spark, "archives"), date))
    number = lambda column: F.expr(f"try_cast(substring({column}, {len(urn) + 1}) as bigint)")
    response = F.col("record_type") == "response"
    return records.select(
        number("record_id").alias("page_id"), "payload_bytes",
        F.when(response, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, as they are or with other numbers, names and units?"""
    return decontaminate.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely is each document to be noise or abuse, and is it kept for training?"""
    documents = read_table(spark, tables_dir, "documents")
    model = quality.fit(documents, read_table(spark, tables_dir, "labels"))
    return (quality.score(documents.select("doc_id", "text"), model)
            .select("doc_id", "bad_score", (F.col("bad_score") < quality.REJECT_FROM).alias("kept")))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other, by word pairs, and which one of each group is kept?"""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), words=2)


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely is each document under models trained on six sevenths of the corpus?"""
    part = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(7))
    documents = read_table(spark, tables_dir, "documents").withColumn("held_out", part == 2)
    return context_tree.score_texts(documents, "held_out")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.pmod("vec_id", F.lit(100)) == 0), k=10)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in strings of 400 bytes that occur elsewhere, and what is left of it?"""
    documents = read_table(spark, tables_dir, "documents")
    sized = documents.select("doc_id", "text", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda sum_, s: sum_ + s["end"] - s["start"])
    return passages.remove_repeats(sized, length=400).select(
        "doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines does each document share with many others, and what is left without them?"""
    cleaned = shared_lines.drop_shared_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which words of each language form set phrases?"""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))
