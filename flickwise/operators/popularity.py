"""Popularity: how often each movie is rated, in total, per genre and at the top.

Every count here aggregates partially on the map side before its shuffle, so a
blockbuster movie that holds a large share of all rows costs one partial
counter per task, not one hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NO_GENRE = "(no genres listed)"
NONE_GENRE = "(none)"


def item_rating_counts(ratings: DataFrame, key: str = "movie_id") -> DataFrame:
    """Number of rating rows per movie; every row counts, whatever its rating."""
    return ratings.groupBy(key).agg(F.count(F.lit(1)).alias("rating_count"))


def distinct_item_count(ratings: DataFrame, key: str = "movie_id") -> DataFrame:
    """One row: the number of distinct movies that have at least one rating row."""
    return ratings.agg(F.count_distinct(key).alias("n_movies"))


def top_items(counts: DataFrame, n: int = 10, key: str = "movie_id",
              key_order=None) -> DataFrame:
    """The ``n`` most counted movies, ranked by count then id.

    ``orderBy().limit()`` plans as a per-partition top-n followed by a merge of
    at most ``n`` rows per task, so the ranking never gathers the whole table.
    """
    order_key = key_order if key_order is not None else F.col(key)
    top = counts.orderBy(F.col("rating_count").desc(), order_key.asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("rating_count").desc(), order_key.asc()))
    return top.select(rank.cast("int").alias("rank"), *counts.columns)


def with_titles(df: DataFrame, movies: DataFrame, key: str = "movie_id") -> DataFrame:
    """Attach catalog title and genres; unknown movies keep their row with nulls."""
    catalog = movies.select(F.col("movie_id").alias("_mid"), "title", "genres")
    return (df.join(catalog, df[key] == catalog["_mid"], "left").drop("_mid"))


def genre_popularity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating rows and rated movies per catalog genre.

    Ratings are first reduced to one count per movie, so the catalog join and
    the genre explode work on at most one row per movie instead of per rating.
    A movie with no genres, or the catalog's placeholder, counts under '(none)'.
    """
    per_movie = item_rating_counts(ratings)
    genre_list = (F.when(F.col("genres").isNull() | (F.col("genres") == NO_GENRE),
                         F.array(F.lit(NONE_GENRE)))
                  .otherwise(F.split(F.col("genres"), r"\|", -1)))
    exploded = (per_movie.join(movies.select("movie_id", "genres"), "movie_id", "inner")
                .select("movie_id", "rating_count",
                        F.explode(F.array_distinct(genre_list)).alias("genre")))
    return (exploded.groupBy("genre")
            .agg(F.sum("rating_count").cast("bigint").alias("rating_count"),
                 F.count_distinct("movie_id").alias("movie_count")))


def valid_rating(col_name: str = "rating"):
    """True for a rating that is present and within 0.5 to 5.0 stars."""
    rating = F.col(col_name)
    return rating.isNotNull() & (rating >= 0.5) & (rating <= 5.0)


QUALITY_CHECKS = ["rows", "null_rating", "rating_out_of_range", "unknown_movie",
                  "exact_repeat", "superseded"]


def ratings_quality_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count rating rows failing each check; every check is listed, even at 0.

    * ``rows``: all rows.
    * ``null_rating`` / ``rating_out_of_range``: missing or outside 0.5 to 5.0.
    * ``unknown_movie``: movie id not in the catalog.
    * ``exact_repeat``: rows minus distinct rows.
    * ``superseded``: distinct valid rows minus (user, movie) pairs having one.

    Each step is an aggregation that combines map-side before it shuffles, so
    a row copied a million times, or a movie holding a third of all rows,
    reaches its reducer as one partial row per task: distinct rows with their
    copy counts, then one row per (user, movie), then one row per movie,
    which is what meets the catalog.
    """
    by_row = ratings.groupBy(*ratings.columns).agg(F.count(F.lit(1)).alias("copies"))
    by_pair = (by_row.groupBy("user_id", "movie_id")
               .agg(F.sum("copies").alias("rows"),
                    F.count(F.lit(1)).alias("distinct_rows"),
                    F.sum(F.when(F.col("rating").isNull(), F.col("copies")).otherwise(0)).alias("null_rating"),
                    F.sum(F.when(F.col("rating").isNotNull() & ~valid_rating(), F.col("copies"))
                          .otherwise(0)).alias("out_of_range"),
                    F.count_if(valid_rating()).alias("distinct_valid")))
    totals = by_pair.agg(
        F.sum("rows").alias("rows"),
        F.sum("null_rating").alias("null_rating"),
        F.sum("out_of_range").alias("rating_out_of_range"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("exact_repeat"),
        (F.sum("distinct_valid") - F.count_if(F.col("distinct_valid") > 0)).alias("superseded"),
    )
    catalog_ids = movies.select("movie_id").distinct()
    unknown = (by_pair.groupBy("movie_id").agg(F.sum("rows").alias("rows"))
               .join(catalog_ids, "movie_id", "left_anti")
               .agg(F.sum("rows").alias("unknown_movie")))

    def stacked(df: DataFrame, names: list[str]) -> DataFrame:
        checks = F.explode(F.array(*[
            F.struct(F.lit(name).alias("check"),
                     F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias("row_count"))
            for name in names]))
        return df.select(checks.alias("c")).select("c.check", "c.row_count")

    pair_checks = [name for name in QUALITY_CHECKS if name != "unknown_movie"]
    return stacked(totals, pair_checks).unionByName(stacked(unknown, ["unknown_movie"]))


def invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows with a missing or out-of-range rating, tagged with the reason."""
    reason = (F.when(F.col("rating").isNull(), F.lit("null_rating"))
              .when(~valid_rating(), F.lit("rating_out_of_range")))
    return ratings.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def counts_by_source(ratings: DataFrame) -> DataFrame:
    """Rating rows and distinct movies per logging channel; a missing source is '(unknown)'."""
    source = F.coalesce(F.col("source"), F.lit("(unknown)")).alias("source")
    return ratings.groupBy(source).agg(F.count(F.lit(1)).alias("rating_count"),
                                       F.count_distinct("movie_id").alias("movie_count"))


def average_ratings(prefs: DataFrame, min_ratings: int = 1) -> DataFrame:
    """Mean current rating per movie over users' valid preferences.

    Works on the preference matrix (one current rating per user and movie), so
    repeats and superseded ratings do not weigh in. Movies with fewer than
    ``min_ratings`` raters are left out.
    """
    return (prefs.groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
            .filter(F.col("n_ratings") >= min_ratings))



def rating_distribution(prefs: DataFrame) -> DataFrame:
    """Current preferences per movie and rating value, with the value's share of the movie's raters.

    Works on the preference matrix (one current rating per user and movie).
    The count per (movie, rating) combines map-side; the share's window per
    movie then sees at most one row per rating value (ten half stars), so a
    movie holding a third of all ratings is still a ten-row group.
    """
    counts = prefs.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n_users"))
    raters = F.sum("n_users").over(Window.partitionBy("movie_id"))
    return counts.select("movie_id", "rating", "n_users", (F.col("n_users") / raters).alias("share"))

# The logging channels ratings arrive through; any other value, or none,
# is counted as "other".
CHANNELS = ["web", "mobile", "tv", "import"]


def user_activity(ratings: DataFrame, prefs: DataFrame) -> DataFrame:
    """Per user: rating rows, current preferences, first and last rating time
    and the share of rows from each channel.

    A profile for spotting robot-like accounts (a burst of rows, one channel
    only) before their ratings shape the recommender. Both sides are reduced
    to one row per user by aggregations that combine map-side, so even an
    account holding a third of all rows sends one partial row per task; the
    join then meets one row per user on each side.
    """
    source = F.col("source")
    shares = [(F.count_if(source == F.lit(name)) / F.count(F.lit(1))).alias(f"{name}_share")
              for name in CHANNELS]
    other = (F.count_if(source.isNull() | ~source.isin(*CHANNELS)) / F.count(F.lit(1))).alias("other_share")
    rows = ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rating_rows"),
        F.min("rated_at").alias("first_rated_at"), F.max("rated_at").alias("last_rated_at"),
        *shares, other)
    current = prefs.groupBy("user_id").agg(F.count(F.lit(1)).alias("preferences"))
    return (rows.join(current, "user_id", "left")
            .select("user_id", "rating_rows",
                    F.coalesce(F.col("preferences"), F.lit(0)).cast("bigint").alias("preferences"),
                    "first_rated_at", "last_rated_at",
                    *[f"{name}_share" for name in CHANNELS], "other_share"))


def trending_items(ratings: DataFrame, as_of_micros: int, days: int = 30, n: int = 10) -> DataFrame:
    """The ``n`` movies whose rating rows grew most from one period to the next.

    The recent period is the ``days`` days ending at ``as_of_micros`` (epoch
    microseconds, inclusive); the prior period is the ``days`` days before it.
    Only movies rated in the recent period take part. Ranked by growth
    (recent_count - prior_count) descending, then recent_count descending,
    then movie id ascending.

    The period bounds are literal timestamps, so the scan filter reaches the
    Parquet reader and skips row groups outside the two periods; the count per
    movie combines map-side before its shuffle.
    """
    span = days * 86_400 * 1_000_000
    end = F.timestamp_micros(F.lit(as_of_micros))
    split = F.timestamp_micros(F.lit(as_of_micros - span))
    start = F.timestamp_micros(F.lit(as_of_micros - 2 * span))
    rated = F.col("rated_at")
    counts = (ratings.filter((rated > start) & (rated <= end))
              .groupBy("movie_id")
              .agg(F.count_if(rated > split).alias("recent_count"),
                   F.count_if(rated <= split).alias("prior_count"))
              .filter(F.col("recent_count") > 0)
              .withColumn("growth", F.col("recent_count") - F.col("prior_count")))
    order = [F.col("growth").desc(), F.col("recent_count").desc(), F.col("movie_id").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "movie_id", "recent_count", "prior_count", "growth")
