"""Merging counted ratings with the stored live totals.

Stored totals key movies by decimal text, so batch counts are keyed by the
text of their id before any comparison; '0123' and '123' stay different keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flickwise.operators.popularity import item_rating_counts


def counts_by_text_id(ratings: DataFrame) -> DataFrame:
    """Rating rows per movie, keyed by the decimal text of the movie id."""
    return (item_rating_counts(ratings)
            .select(F.col("movie_id").cast("string").alias("movie_id"), "rating_count"))


def count_or_zero(keys: DataFrame, totals: DataFrame, key: str = "movie_id") -> DataFrame:
    """The stored total of each requested key; 0 when absent or null."""
    stored = totals.select(F.col("movie_id").alias("_text"), F.col("rating_count").alias("_stored"))
    joined = keys.join(stored, keys[key].cast("string") == stored["_text"], "left")
    return joined.select(keys[key].alias(key),
                         F.coalesce(F.col("_stored"), F.lit(0)).cast("bigint").alias("rating_count"))


def counter_accumulate(totals: DataFrame, new_counts: DataFrame, as_of=None) -> DataFrame:
    """Add new per-movie counts to stored totals.

    New movies are inserted, untouched movies keep their stored count and time.
    Both inputs are unioned and summed in one aggregation (equal to a full
    outer join, with a single shuffle of at most one row per movie per side).
    ``updated_at`` is stamped on movies that received new counts.
    """
    stamp = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    stored = totals.select("movie_id",
                           F.coalesce(F.col("rating_count"), F.lit(0)).alias("rating_count"),
                           F.col("updated_at"), F.lit(0).alias("_new"))
    fresh = new_counts.select("movie_id", "rating_count",
                              F.lit(None).cast("timestamp").alias("updated_at"),
                              F.lit(1).alias("_new"))
    merged = (stored.unionByName(fresh).groupBy("movie_id")
              .agg(F.sum("rating_count").cast("bigint").alias("rating_count"),
                   F.max("updated_at").alias("_stored_at"),
                   F.max("_new").alias("_changed")))
    return merged.select("movie_id", "rating_count",
                         F.when(F.col("_changed") == 1, stamp)
                         .otherwise(F.col("_stored_at")).alias("updated_at"))


def batch_plus_realtime(batch_counts: DataFrame, totals: DataFrame,
                        key: str = "movie_id") -> DataFrame:
    """Add each movie's stored live total to its batch count (left join).

    Movies only in the stored totals get no row, and the stored totals are
    read, never written, so a rerun gives the same result.
    """
    stored = totals.select(F.col("movie_id").alias("_text"),
                           F.col("rating_count").alias("_stored"))
    joined = batch_counts.join(stored, batch_counts[key].cast("string") == stored["_text"], "left")
    realtime = F.coalesce(F.col("_stored"), F.lit(0)).cast("bigint")
    return joined.select(batch_counts[key].alias(key),
                         F.col("rating_count").cast("bigint").alias("batch_count"),
                         realtime.alias("realtime_count"),
                         (F.col("rating_count") + realtime).cast("bigint").alias("rating_count"))
