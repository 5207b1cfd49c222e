"""From raw documents to token ids: the steps that make a training corpus, one table after another.

Each stage takes the documents its predecessor kept and returns documents again,
but for the last, which adds their piece ids. ``tables_dir`` holds the labels and the
benchmark that some stages need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flickwise.llm import decontaminate, near_duplicates, pieces, quality, secret_scan
from flickwise.llm.queries import model_bytes, read_table
from flickwise.session import run_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are neither noise nor abuse."""
    model = quality.fit(docs, read_table(spark, tables_dir, "labels"))
    return quality.score(docs, model, into="_bad").where(F.col("_bad") < quality.REJECT_FROM).drop("_bad")


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontaminate.drop_leaked(docs, read_table(spark, tables_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mask."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as piece ids, and whether these decode to the text again."""
    vocabulary = pieces.load(model_bytes())
    decoded = pieces.encode(docs, vocabulary, decoded="_decoded")
    text = F.translate(F.coalesce("text", F.lit("")), pieces.MARKER, " ")
    return decoded.withColumn("restored", F.col("_decoded") == text).drop("_decoded", "text")


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_distinct),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("piece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
