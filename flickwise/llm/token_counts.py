"""Token counts per text, encoded once per distinct content and kept in a cache.

The cache is a Parquet table of ``(tokenizer, digest, n_tokens)``. A run joins
the distinct digests of its texts to the stored counts, encodes one text for each
that has none, appends those counts, and reads every count from the cache. A changed
model file has another digest, so its counts never mix with older ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flickwise.llm.batches import by_size
from flickwise.llm.tables import few, stored
from flickwise.session import run_dir

CACHE_SCHEMA = "digest binary, n_tokens long"
# Contents with more copies than this, or than one in COMMON of all rows if that is more, are joined by broadcast.
MANY_COPIES, COMMON = 200, 100_000


def content(text: str) -> Column:
    """The text as the tokenizer sees it: null counts as empty, nothing else changes a count."""
    return F.coalesce(F.col(text), F.lit(""))


def digest(text: str) -> Column:
    """SHA-256 of the normalised content."""
    return F.unhex(F.sha2(content(text), 256))


def encode_lengths(texts: DataFrame, model: bytes) -> DataFrame:
    """``(digest, text)`` rows to ``(digest, n_tokens)``, without begin, end or added tokens."""

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in by_size(batches, "text"):
            counts = [len(encoder.encode(text)) for text in batch.column("text").to_pylist()]
            yield pa.record_batch({"digest": batch.column("digest").cast(pa.binary()),
                                   "n_tokens": pa.array(counts, pa.int64())})

    return texts.select("digest", "text").mapInArrow(lengths, CACHE_SCHEMA)


def count_tokens(documents: DataFrame, model: bytes, cache_dir: str, text: str = "text",
                 keep: list[str] | None = None, key: str = "doc_id") -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` of every whole text, encoding only contents not in the cache.

    Digests are compared first; then one text is fetched for each that the cache
    lacks, by the smallest ``key`` that has it. Keys may be null or repeated.
    ``keep`` names the columns to return beside the counts (default: all but
    the text). Repeated rows stay repeated; a null text counts as empty, with
    no tokens; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    store = f"{cache_dir.rstrip('/')}/tokenizer={hashlib.sha256(model).hexdigest()}"
    # The folder exists from the first run on, so a cold cache joins like a warm one.
    spark.createDataFrame([], CACHE_SCHEMA).coalesce(1).write.mode("append").parquet(store)
    known = spark.read.schema(CACHE_SCHEMA).parquet(store)

    folder = run_dir(spark, "token-digests")
    contents = stored(documents.select(digest(text).alias("digest"), F.col(key).alias("_key")).groupBy("digest")
                      .agg(F.min("_key").alias("_key"), F.count("*").alias("copies")), folder, "contents")
    misses = stored(contents.join(known.select("digest"), "digest", "left_anti").select("digest", "_key"), folder, "misses")
    texts = documents.select(F.col(key).alias("_own"), digest(text).alias("_digest"), content(text).alias("text"))
    texts = texts.join(few(misses), (F.col("_digest") == F.col("digest")) & F.col("_own").eqNullSafe(F.col("_key")))
    # Rows repeated with their key are all encoded, but stored once.
    encode_lengths(texts, model).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")).write.mode("append").parquet(store)

    # Two runs that met the same new content at once both stored it; the counts are equal.
    counts = (spark.read.schema(CACHE_SCHEMA).parquet(store)
              .groupBy(F.col("digest").alias("_digest")).agg(F.max("n_tokens").alias("n_tokens")))
    # Contents with so many copies that one task would feel them; there are at most COMMON of them.
    rows = contents.agg(F.sum("copies")).first()[0] or 0
    common = contents.where(F.col("copies") > max(MANY_COPIES, rows // COMMON)).select(F.col("digest").alias("_digest"))
    common = stored(counts.join(F.broadcast(common), "_digest").withColumnRenamed("n_tokens", "_common"), folder, "common")

    kept = keep if keep is not None else [c for c in documents.columns if c != text]
    return (documents
            .select(*[F.col(c) for c in kept if c not in ("n_bytes", "n_tokens")],
                    F.octet_length(content(text)).cast("long").alias("n_bytes"), digest(text).alias("_digest"),
                    F.col(key).cast("string").alias("_key"))
            .join(F.broadcast(common), "_digest", "left")
            # Rows that have their count are spread by key; no digest is as short as theirs.
            .withColumn("_digest", F.when(F.col("_common").isNull(), F.col("_digest"))
                        .otherwise(F.unhex(F.md5(F.coalesce("_key", F.lit(""))))))
            .join(counts, "_digest", "left")
            .withColumn("n_tokens", F.coalesce("_common", "n_tokens")).drop("_digest", "_key", "_common"))
