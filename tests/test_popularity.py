"""Popularity reports on small built tables: period boundaries of the trending
list and the rating distribution over current preferences."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from flickwise.operators import popularity
from flickwise.operators.recommend import rating_preferences

DAY = 86_400 * 1_000_000
AS_OF = int(datetime(2024, 3, 31, 12, tzinfo=timezone.utc).timestamp()) * 1_000_000


def _ratings(spark, rows):
    """rows: (user, movie, rating, micros before AS_OF)."""
    df = spark.createDataFrame([(u, m, r, AS_OF - ago) for u, m, r, ago in rows],
                               "user_id bigint, movie_id bigint, rating double, _at bigint")
    return df.select("user_id", "movie_id", "rating",
                     F.timestamp_micros("_at").alias("rated_at"),
                     F.timestamp_micros("_at").alias("loaded_at"), F.lit("web").alias("source"))


def test_trending_periods_and_order(spark):
    span = 30 * DAY
    rows = [
        # Movie 1: two recent (one exactly at the end), one prior (exactly at the split).
        (1, 1, 4.0, 0), (2, 1, 3.0, DAY), (3, 1, 5.0, span),
        # Movie 2: two recent, none prior.
        (1, 2, 4.0, 2 * DAY), (2, 2, 4.0, 3 * DAY),
        # Movie 3: one recent, one prior, and one exactly at the start (outside both periods).
        (1, 3, 2.0, DAY), (2, 3, 2.0, span + DAY), (3, 3, 2.0, 2 * span),
        # Movie 4: prior only, so not trending.
        (1, 4, 1.0, span + 2 * DAY),
        # Movie 5: one rating after the as-of moment is outside the periods.
        (1, 5, 3.0, -DAY),
        # Movie 6: a repeated row counts twice, as rating rows do everywhere.
        (4, 6, 3.0, 5 * DAY), (4, 6, 3.0, 5 * DAY),
    ]
    out = popularity.trending_items(_ratings(spark, rows), AS_OF, days=30, n=10).collect()
    got = [(r.rank, r.movie_id, r.recent_count, r.prior_count, r.growth) for r in out]
    # Movies 2 and 6 tie on growth and recent count; the lower id ranks first.
    assert got == [(1, 2, 2, 0, 2), (2, 6, 2, 0, 2), (3, 1, 2, 1, 1), (4, 3, 1, 1, 0)]


def test_trending_keeps_only_top_n(spark):
    rows = [(u, m, 3.0, DAY) for m in range(1, 8) for u in range(m)]
    out = popularity.trending_items(_ratings(spark, rows), AS_OF, days=30, n=3).collect()
    assert [(r.rank, r.movie_id, r.recent_count) for r in out] == [(1, 7, 7), (2, 6, 6), (3, 5, 5)]


def test_rating_distribution_uses_current_valid_ratings(spark):
    rows = [
        (1, 1, 4.0, 3 * DAY), (1, 1, 2.0, DAY),      # re-rated: only the later 2.0 counts
        (2, 1, 2.0, DAY), (2, 1, 2.0, DAY),          # exact repeat counts once
        (3, 1, 5.0, DAY),
        (4, 1, None, DAY), (5, 1, 7.0, DAY),         # null and out-of-range ratings are not preferences
        (1, 2, 0.5, DAY),
    ]
    prefs = rating_preferences(_ratings(spark, rows))
    out = {(r.movie_id, r.rating): (r.n_users, r.share)
           for r in popularity.rating_distribution(prefs).collect()}
    assert out == {(1, 2.0): (2, 2 / 3), (1, 5.0): (1, 1 / 3), (2, 0.5): (1, 1.0)}
