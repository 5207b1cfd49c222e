"""Laws the queries must obey on the real tables: sums, symmetry, round trips
and the stated bounds of the approximate queries."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from flickwise.operators import recommend
from flickwise.plans import popularity, recommendations
from flickwise.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_counts_add_up_to_rows(spark, tables):
    total = popularity.item_rating_counts(spark, tables).agg(F.sum("rating_count")).first()[0]
    assert total == read_table(spark, tables, "movie_ratings").count()


def test_similarity_is_symmetric_and_bounded(spark, tables):
    sims = recommendations.item_llr_similarity(spark, tables)
    mirrored = sims.select(F.col("other_movie_id").alias("movie_id"), F.col("movie_id").alias("other_movie_id"),
                           F.col("similarity").alias("back"), F.col("n_both").alias("back_n"))
    joined = sims.join(mirrored, ["movie_id", "other_movie_id"], "full")
    assert joined.filter(F.col("similarity").isNull() | F.col("back").isNull()).count() == 0
    assert joined.filter((F.col("similarity") != F.col("back")) | (F.col("n_both") != F.col("back_n"))).count() == 0
    assert sims.filter((F.col("similarity") < 0) | (F.col("similarity") >= 1)).count() == 0


def test_recommendations_skip_rated_movies(spark, tables):
    prefs = recommend.rating_preferences(read_table(spark, tables, "movie_ratings"))
    recs = recommendations.user_recommendations(spark, tables)
    assert recs.join(prefs, ["user_id", "movie_id"], "inner").count() == 0
    assert recs.groupBy("user_id").count().filter(F.col("count") > 6).count() == 0


def test_heavy_hitters_meet_their_bounds(spark, tables):
    ratings = read_table(spark, tables, "movie_ratings")
    n = ratings.count()
    exact = {r.movie_id: r.rating_count for r in popularity.item_rating_counts(spark, tables).collect()}
    approx = {r.movie_id: r.approx_count for r in popularity.approx_top_items(spark, tables).collect()}
    for movie, count in exact.items():
        if count >= 0.01 * n:
            assert movie in approx
        if count < 0.005 * n:
            assert movie not in approx
    for movie, estimate in approx.items():
        assert abs(estimate - exact[movie]) <= 0.001 * n


def test_reach_within_stated_error(spark, tables):
    ratings = read_table(spark, tables, "movie_ratings")
    exact = {r.movie_id: r.n for r in ratings.groupBy("movie_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    approx = {r.movie_id: r.approx_users for r in popularity.approx_item_reach(spark, tables).collect()}
    assert set(exact) == set(approx)
    errors = [abs(approx[m] - n) / n for m, n in exact.items()]
    assert max(errors) <= 0.05
    assert sum(e <= 0.02 for e in errors) >= 0.99 * len(errors)
