"""Lists for visitors and new movies, search demand and merged feeds on hand-worked rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from flickwise.operators import discovery, recommend

START = datetime(2024, 1, 1)
PREFS = "user_id long, movie_id long, rating double"


def test_similar_to_played_sums_over_played_movies(spark):
    neighbours = spark.createDataFrame([(1, 10, 500_000), (2, 10, 250_000), (1, 11, 750_000), (1, 2, 900_000), (3, 12, 1)],
                                       "movie_id long, similar_movie_id long, weight long")
    played = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), ("c", 99)], "visitor_id string, movie_id long")
    found = {tuple(r) for r in discovery.similar_to_played(played, neighbours, 2).collect()}
    assert found == {("a", 1, 10, 0.75), ("a", 2, 11, 0.75), ("b", 1, 2, 0.9), ("b", 2, 11, 0.75)}  # equal scores: smaller id first


def test_unrated_movies_by_genre(spark):
    movies = spark.createDataFrame([
        (1, "Drama|War"), (2, "Drama"), (3, "War|War|"), (4, None), (5, "(no genres listed)"),
        (20, "War|Drama"), (21, "Drama|War"), (22, "Comedy"), (23, ""), (24, "drama"), (25, "War")], "movie_id long, genres string")
    prefs = spark.createDataFrame([(1, 1, 5.0), (1, 2, 2.0), (1, 4, 5.0), (2, 1, 4.0), (3, 3, 1.0), (3, 1, 2.0)], PREFS)
    found = {tuple(r) for r in discovery.unrated_by_genre(prefs, movies, 2).collect()}
    # User 1: Drama and War share two genres with movie 1 and one with movie 2: (2 * 5 + 2) / 3. War alone has one contributor.
    assert found == {(1, 1, 20, 4.0, 2), (1, 2, 21, 4.0, 2), (3, 1, 20, 5 / 3, 2), (3, 2, 21, 5 / 3, 2)}


def test_search_words_and_matches(spark):
    searches = spark.createDataFrame([("Blue  SKY!",), ("blue sky",), ("sky blue",), ("sky sky",), ("...",), (None,), ("été",), ("zebra blue",)], "value string")
    movies = spark.createDataFrame([(1, "Blue Sky, The"), (2, "Sky-Blue (1999)"), (3, "Skyline Blue"), (4, "L'été"), (5, "Sky")], "movie_id long, title string")
    assert {tuple(r) for r in discovery.search_demand(searches, movies).collect()} == {
        ("blue sky", 2, 2), ("sky blue", 1, 2), ("sky sky", 1, 3), ("été", 1, 1), ("zebra blue", 1, 0)}


def test_merged_feeds_prefer_late_then_high_then_first(spark):
    def feed(*rows):
        return spark.createDataFrame([(u, m, r, START + timedelta(minutes=t)) for u, m, r, t in rows], f"{PREFS}, rated_at timestamp")

    merged = recommend.merged_feeds({"log": feed((1, 1, 3.0, 5), (1, 2, 3.0, 5), (1, 3, 4.0, 1), (1, 4, 9.0, 9)),
                                     "file": feed((1, 1, 3.0, 5), (1, 2, 4.0, 5), (1, 3, 1.0, 2), (1, 3, 1.0, 2)), "stream": feed((1, 4, 2.0, 1))})
    found = {(r.movie_id, r.rating, r.feed, r.feed_count) for r in merged.collect()}
    assert found == {(1, 3.0, "log", 2), (2, 4.0, "file", 2), (3, 1.0, "file", 2), (4, 2.0, "stream", 1)}
    assert merged.filter(F.col("rated_at") < START).count() == 0


def test_best_sets_of_genres_are_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(discovery, "CELLS_AT_ONCE", 40)
    draw = random.Random(3)
    sets = {tuple(sorted(draw.sample("abcdefg", draw.randint(1, 4)))): [k, k + 100] for k in range(30)}
    likes = {(u, g): (draw.randint(1, 10) / 2, draw.randint(1, 2), m := draw.randint(1, 5), m + draw.randint(0, 1))
             for u in range(20) for g in draw.sample("abcdefgh", draw.randint(1, 6))}
    by_genre = spark.createDataFrame([(*key, *value) for key, value in likes.items()],
                                     "user_id long, genre string, total double, n long, least long, most long")
    new = spark.createDataFrame(list(sets.items()), "genres array<string>, movies array<long>")
    found = {(r.user_id, tuple(r.genres), r.score, tuple(r.movies)) for r in discovery.best_sets(by_genre, new, 3).collect()}
    expected = set()
    for user in range(20):
        scores = []
        for genres, movies in sets.items():
            own = [likes[user, g] for g in genres if (user, g) in likes]
            if own and min(o[2] for o in own) < max(o[3] for o in own):
                scores.append((-sum(o[0] for o in own) / sum(o[1] for o in own), movies, genres))
        expected |= {(user, genres, -score, tuple(movies)) for score, movies, genres in sorted(scores)[:3]}
    assert found == expected
