"""Popularity reports and live-total merges over the raw tables.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame;
jobs that publish also take their output folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flickwise.functions.formats import counts_line
from flickwise.operators import approx, counters, popularity
from flickwise.session import materialize, run_dir
from flickwise.sinks import serving, text
from flickwise.sources.tables import read_table


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_ratings")


def item_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows per movie."""
    return popularity.item_rating_counts(_ratings(spark, tables_dir))


def distinct_item_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct rated movies."""
    return popularity.distinct_item_count(_ratings(spark, tables_dir))


def top_items(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most often rated movies."""
    return popularity.top_items(item_rating_counts(spark, tables_dir), n)


def top_items_with_titles(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most often rated movies with their catalog title and genres."""
    movies = read_table(spark, tables_dir, "movies")
    return popularity.with_titles(top_items(spark, tables_dir, n), movies)


def genre_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows and rated movies per catalog genre."""
    return popularity.genre_popularity(_ratings(spark, tables_dir), read_table(spark, tables_dir, "movies"))


def count_or_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored live total of every catalog movie, 0 when none is stored."""
    movies = read_table(spark, tables_dir, "movies").select("movie_id")
    return counters.count_or_zero(movies, read_table(spark, tables_dir, "realtime_totals"))


def counter_accumulate(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Add rating rows counted per movie text id to the stored live totals.

    The merged totals are published as a new version of a totals table, with
    ``updated_at`` stamped on the movies that received new counts.
    """
    table_path = table_path or f"{run_dir(spark, 'realtime_totals')}/table"
    merged = counters.counter_accumulate(read_table(spark, tables_dir, "realtime_totals"),
                                         counters.counts_by_text_id(_ratings(spark, tables_dir)))
    serving.publish(merged, table_path)
    return serving.read_current(spark, table_path).select("movie_id", "rating_count")


def batch_plus_realtime(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Batch rating count plus stored live total, for movies with batch counts.

    The result goes to a separate combined counts table; the stored totals are
    only read, so a rerun gives the same counts.
    """
    table_path = table_path or f"{run_dir(spark, 'combined_counts')}/table"
    combined = counters.batch_plus_realtime(item_rating_counts(spark, tables_dir),
                                            read_table(spark, tables_dir, "realtime_totals"))
    serving.publish(serving.stamp(combined), table_path)
    return serving.read_current(spark, table_path).select("movie_id", "batch_count", "rating_count")


def counts_text_export(spark: SparkSession, tables_dir: str, export_path: str | None = None) -> DataFrame:
    """Per-movie counts written as '(movie,count)' text lines in a new folder."""
    export_path = export_path or f"{run_dir(spark, 'counts_text')}/lines"
    counts = item_rating_counts(spark, tables_dir)
    lines = counts.select("movie_id", counts_line(F.col("movie_id"), F.col("rating_count")).alias("line"))
    lines = materialize(lines)
    text.write_lines(lines, export_path)
    return lines


def ratings_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing each validity check of the raw ratings."""
    return popularity.ratings_quality_report(_ratings(spark, tables_dir),
                                             read_table(spark, tables_dir, "movies"))


def ratings_quality_job(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Write invalid-rating rows with their reason to a quarantine folder; return the report."""
    quarantine_path = quarantine_path or f"{run_dir(spark, 'ratings_quarantine')}/rows"
    popularity.invalid_ratings(_ratings(spark, tables_dir)).write.mode("errorifexists").parquet(quarantine_path)
    return ratings_quality_report(spark, tables_dir)


def approx_top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies holding at least about 1% of all ratings, with approximate counts."""
    return approx.heavy_hitters(_ratings(spark, tables_dir), "movie_id")


def approx_item_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct users per movie."""
    return approx.distinct_users(_ratings(spark, tables_dir))


def popularity_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows and rated movies per logging channel (web, mobile, tv, import)."""
    return popularity.counts_by_source(_ratings(spark, tables_dir))


def user_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user rating volume, current preferences, active period and channel shares."""
    from flickwise.operators.recommend import rating_preferences

    ratings = _ratings(spark, tables_dir)
    return popularity.user_activity(ratings, rating_preferences(ratings))


def item_average_rating(spark: SparkSession, tables_dir: str, min_ratings: int = 1) -> DataFrame:
    """Mean current rating per movie, with its number of raters and catalog title."""
    from flickwise.operators.recommend import rating_preferences

    averages = popularity.average_ratings(rating_preferences(_ratings(spark, tables_dir)), min_ratings)
    return popularity.with_titles(averages, read_table(spark, tables_dir, "movies")).select(
        "movie_id", "n_ratings", "avg_rating", "title")



def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each movie's current ratings per half-star value and each value's share."""
    from flickwise.operators.recommend import rating_preferences

    return popularity.rating_distribution(rating_preferences(_ratings(spark, tables_dir)))


def trending_items(spark: SparkSession, tables_dir: str, days: int = 30, n: int = 10) -> DataFrame:
    """The ``n`` movies gaining most rating rows in the latest ``days`` days, with titles.

    The latest period ends at the newest ``rated_at`` in the ratings; it is
    compared with the ``days`` days before it. One aggregate over the single
    ``rated_at`` column finds that moment and returns it to the driver, so the
    period bounds are literals that the Parquet reader filters on, and the
    report reads only the rows of the two periods.
    """
    ratings = _ratings(spark, tables_dir)
    as_of = ratings.select(F.max(F.unix_micros("rated_at"))).first()[0]
    trending = popularity.trending_items(ratings, as_of if as_of is not None else 0, days, n)
    return popularity.with_titles(trending, read_table(spark, tables_dir, "movies")).select(
        "rank", "movie_id", "recent_count", "prior_count", "growth", "title", "genres")

# Reference SQL (DuckDB) over tables registered as views under their names.
ITEM_RATING_COUNTS_SQL = """
SELECT movie_id, count(*) AS rating_count FROM movie_ratings GROUP BY movie_id
"""

DISTINCT_ITEM_COUNT_SQL = """
SELECT count(DISTINCT movie_id) AS n_movies FROM movie_ratings
"""

TOP_ITEMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rating_count DESC, movie_id ASC) AS INTEGER) AS rank,
       movie_id, rating_count
FROM ({ITEM_RATING_COUNTS_SQL}) c
ORDER BY rating_count DESC, movie_id ASC LIMIT 10
"""

TOP_ITEMS_WITH_TITLES_SQL = f"""
SELECT t.rank, t.movie_id, t.rating_count, m.title, m.genres
FROM ({TOP_ITEMS_SQL}) t LEFT JOIN movies m ON m.movie_id = t.movie_id
"""

GENRE_POPULARITY_SQL = """
WITH movie_genres AS (
  SELECT DISTINCT movie_id, genre FROM (
    SELECT movie_id,
           unnest(CASE WHEN genres IS NULL OR genres = '(no genres listed)' THEN ['(none)']
                       ELSE string_split(genres, '|') END) AS genre
    FROM movies) g),
per_movie AS (SELECT movie_id, count(*) AS n FROM movie_ratings GROUP BY movie_id)
SELECT genre, sum(n) AS rating_count, count(DISTINCT per_movie.movie_id) AS movie_count
FROM movie_genres JOIN per_movie ON per_movie.movie_id = movie_genres.movie_id
GROUP BY genre
"""

COUNT_OR_ZERO_SQL = """
SELECT m.movie_id, COALESCE(t.rating_count, 0) AS rating_count
FROM movies m LEFT JOIN realtime_totals t ON t.movie_id = CAST(m.movie_id AS VARCHAR)
"""

COUNTER_ACCUMULATE_SQL = """
WITH fresh AS (SELECT CAST(movie_id AS VARCHAR) AS movie_id, count(*) AS n FROM movie_ratings GROUP BY 1)
SELECT COALESCE(t.movie_id, f.movie_id) AS movie_id,
       COALESCE(t.rating_count, 0) + COALESCE(f.n, 0) AS rating_count
FROM realtime_totals t FULL OUTER JOIN fresh f ON f.movie_id = t.movie_id
"""

BATCH_PLUS_REALTIME_SQL = """
WITH b AS (SELECT movie_id, count(*) AS batch_count FROM movie_ratings GROUP BY movie_id)
SELECT b.movie_id, b.batch_count, b.batch_count + COALESCE(t.rating_count, 0) AS rating_count
FROM b LEFT JOIN realtime_totals t ON t.movie_id = CAST(b.movie_id AS VARCHAR)
"""

COUNTS_TEXT_EXPORT_SQL = """
SELECT movie_id, '(' || CAST(movie_id AS VARCHAR) || ',' || CAST(count(*) AS VARCHAR) || ')' AS line
FROM movie_ratings GROUP BY movie_id
"""

RATINGS_QUALITY_REPORT_SQL = """
WITH v AS (SELECT * FROM movie_ratings),
d AS (SELECT DISTINCT * FROM v),
valid_pairs AS (SELECT DISTINCT user_id, movie_id FROM d
                WHERE rating IS NOT NULL AND rating >= 0.5 AND rating <= 5.0),
c AS (
  SELECT (SELECT count(*) FROM v) AS rows_n,
         (SELECT count(*) FROM v WHERE rating IS NULL) AS null_n,
         (SELECT count(*) FROM v WHERE rating IS NOT NULL AND (rating < 0.5 OR rating > 5.0)) AS oor_n,
         (SELECT count(*) FROM v WHERE movie_id NOT IN (SELECT movie_id FROM movies)) AS unknown_n,
         (SELECT count(*) FROM v) - (SELECT count(*) FROM d) AS repeat_n,
         (SELECT count(*) FROM d WHERE rating IS NOT NULL AND rating >= 0.5 AND rating <= 5.0)
           - (SELECT count(*) FROM valid_pairs) AS superseded_n)
SELECT 'rows' AS "check", rows_n AS row_count FROM c
UNION ALL SELECT 'null_rating', null_n FROM c
UNION ALL SELECT 'rating_out_of_range', oor_n FROM c
UNION ALL SELECT 'unknown_movie', unknown_n FROM c
UNION ALL SELECT 'exact_repeat', repeat_n FROM c
UNION ALL SELECT 'superseded', superseded_n FROM c
"""

POPULARITY_BY_SOURCE_SQL = """
SELECT COALESCE(source, '(unknown)') AS source, count(*) AS rating_count, count(DISTINCT movie_id) AS movie_count
FROM movie_ratings GROUP BY 1
"""

ITEM_AVERAGE_RATING_SQL = """
WITH prefs AS (
  SELECT user_id, movie_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) AS rn
    FROM movie_ratings WHERE rating IS NOT NULL AND rating >= 0.5 AND rating <= 5.0) t
  WHERE rn = 1)
SELECT p.movie_id, count(*) AS n_ratings, avg(p.rating) AS avg_rating, m.title
FROM prefs p LEFT JOIN movies m ON m.movie_id = p.movie_id
GROUP BY p.movie_id, m.title
"""

USER_ACTIVITY_PROFILE_SQL = """
WITH prefs AS (
  SELECT user_id, count(*) AS preferences FROM (
    SELECT DISTINCT user_id, movie_id FROM movie_ratings
    WHERE rating IS NOT NULL AND rating >= 0.5 AND rating <= 5.0) p
  GROUP BY user_id),
rows AS (
  SELECT user_id, count(*) AS rating_rows, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at,
         avg(CASE WHEN source = 'web' THEN 1.0 ELSE 0.0 END) AS web_share,
         avg(CASE WHEN source = 'mobile' THEN 1.0 ELSE 0.0 END) AS mobile_share,
         avg(CASE WHEN source = 'tv' THEN 1.0 ELSE 0.0 END) AS tv_share,
         avg(CASE WHEN source = 'import' THEN 1.0 ELSE 0.0 END) AS import_share,
         avg(CASE WHEN source IS NULL OR source NOT IN ('web', 'mobile', 'tv', 'import')
                  THEN 1.0 ELSE 0.0 END) AS other_share
  FROM movie_ratings GROUP BY user_id)
SELECT r.user_id, r.rating_rows, COALESCE(p.preferences, 0) AS preferences, r.first_rated_at, r.last_rated_at,
       r.web_share, r.mobile_share, r.tv_share, r.import_share, r.other_share
FROM rows r LEFT JOIN prefs p ON p.user_id = r.user_id
"""

TRENDING_ITEMS_SQL = """
WITH bounds AS (SELECT max(rated_at) AS end_at, max(rated_at) - INTERVAL 30 DAY AS split_at,
                       max(rated_at) - INTERVAL 60 DAY AS start_at FROM movie_ratings),
periods AS (
  SELECT r.movie_id,
         count(*) FILTER (WHERE r.rated_at > b.split_at) AS recent_count,
         count(*) FILTER (WHERE r.rated_at <= b.split_at) AS prior_count
  FROM movie_ratings r, bounds b
  WHERE r.rated_at > b.start_at AND r.rated_at <= b.end_at
  GROUP BY r.movie_id),
top AS (
  SELECT CAST(row_number() OVER (ORDER BY recent_count - prior_count DESC, recent_count DESC,
                                          movie_id ASC) AS INTEGER) AS rank,
         movie_id, recent_count, prior_count, recent_count - prior_count AS growth
  FROM periods WHERE recent_count > 0)
SELECT t.rank, t.movie_id, t.recent_count, t.prior_count, t.growth, m.title, m.genres
FROM top t LEFT JOIN movies m ON m.movie_id = t.movie_id
WHERE t.rank <= 10
"""

RATING_DISTRIBUTION_SQL = """
WITH prefs AS (
  SELECT user_id, movie_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) AS rn
    FROM movie_ratings WHERE rating IS NOT NULL AND rating >= 0.5 AND rating <= 5.0) t
  WHERE rn = 1),
c AS (SELECT movie_id, rating, count(*) AS n_users FROM prefs GROUP BY movie_id, rating)
SELECT movie_id, rating, n_users, n_users / sum(n_users) OVER (PARTITION BY movie_id) AS share FROM c
"""
