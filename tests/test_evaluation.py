"""Recommender evaluation, list comparison and shared shortlists on hand-worked rows."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from flickwise.operators import evaluation, recommend, shortlists
from flickwise.plans import evaluation as jobs
from flickwise.sources.tables import EXPORT_LINES, MOVIE_RATINGS, MOVIES

START = datetime(2024, 1, 1)
PREFS = "user_id long, movie_id long, rating double, rated_at timestamp"


def _prefs(spark, ratings: dict[int, list[int]]):
    """Each user's movies, one a minute."""
    rows = [(u, m, 4.0, START + timedelta(minutes=k)) for u, movies in ratings.items() for k, m in enumerate(movies)]
    return spark.createDataFrame(rows, PREFS)


def test_latest_preference_is_held_out(spark):
    prefs = _prefs(spark, {1: [10, 20, 30], 2: [10]}).union(spark.createDataFrame([(1, 25, 3.0, START + timedelta(minutes=2)),
                                                                                   (1, 31, 3.0, START + timedelta(minutes=2))], PREFS))
    training, held = evaluation.hold_out_latest(prefs)
    assert [tuple(r) for r in held.collect()] == [(1, 31)]  # of three latest ones the greatest id
    assert sorted((r.user_id, r.movie_id) for r in training.collect()) == [(1, 10), (1, 20), (1, 25), (1, 30), (2, 10)]


def test_hits_at_ranks_one_and_three_and_an_empty_list(spark):
    held = spark.createDataFrame([(1, 10), (2, 20), (3, 30), (4, 40)], "user_id long, movie_id long")
    recs = spark.createDataFrame([(1, 1, 10), (1, 2, 11), (2, 1, 5), (2, 2, 6), (2, 3, 20), (4, 1, 41)], "user_id long, rank int, movie_id long")
    row = evaluation.rank_metrics(evaluation.ranks_in_lists(held, recs), "lists").first()
    assert (row.users_tested, row.hits, row.hit_rate) == (4, 2, 0.5)
    assert row.mean_reciprocal_rank == pytest.approx((1 + 1 / 3) / 4)


def test_nobody_to_test(spark):
    held = spark.createDataFrame([], "user_id long, movie_id long")
    recs = spark.createDataFrame([], "user_id long, rank int, movie_id long")
    assert tuple(evaluation.rank_metrics(evaluation.ranks_in_lists(held, recs), "lists").first()) == ("lists", 0, 0, None, None)


def test_no_tested_user_in_the_job(spark, scratch):
    rows = [(u, 7, 4.0, START, START, "web") for u in range(3)]
    spark.createDataFrame(rows, MOVIE_RATINGS).write.parquet(f"{scratch}/movie_ratings.parquet")
    found = {tuple(r) for r in jobs.recommender_evaluation(spark, scratch).collect()}
    assert found == {("item_based", 0, 0, None, None), ("most_rated", 0, 0, None, None)}


def test_rank_in_a_shared_ranking_skips_rated_movies(spark):
    ranking = spark.createDataFrame([(m, p) for p, m in enumerate((50, 40, 30, 20, 10), 1)], "movie_id long, place int")
    training = _prefs(spark, {1: [50, 30], 2: [10], 3: [99]})
    held = spark.createDataFrame([(1, 20), (2, 20), (3, 77)], "user_id long, movie_id long")
    ranks = evaluation.ranks_in_shared_ranking(held, training, ranking, 3)
    assert {r.user_id: r["rank"] for r in ranks.collect()} == {1: 2, 2: None, 3: None}  # 4th place for user 2; movie 77 is unranked


def test_first_unseen_movies_of_a_ranking(spark):
    counts = spark.createDataFrame([(m, 100 - m) for m in range(1, 21)], "movie_id long, rating_count long")
    ranking = shortlists.places(counts)
    seen = _prefs(spark, {1: [1, 2, 3, 4, 5, 6, 7], 2: [2, 4, 20], 3: list(range(1, 19)), 5: [3], 6: list(range(1, 21))})
    wanted = spark.createDataFrame([(1, 6), (2, 3), (3, 6), (4, 2), (6, 6)], "user_id long, n int")
    found = {}
    for r in sorted(shortlists.first_unseen(wanted, seen.union(seen), ranking).collect()):
        found.setdefault(r.user_id, []).append((r.turn, r.movie_id))
    assert found == {1: [(k, 7 + k) for k in range(1, 7)], 2: [(1, 1), (2, 3), (3, 5)], 3: [(1, 19), (2, 20)], 4: [(1, 1), (2, 2)]}


def test_home_lists_of_users_without_valid_ratings_and_of_thorough_ones(spark, scratch):
    from flickwise.plans.recommendations import home_recommendations

    rows = [(1, m, 4.0, START, START, "web") for m in range(1, 9)] + [(2, 3, None, START, START, "web"), (3, 1, 4.0, START, START, "tv")]
    spark.createDataFrame(rows, MOVIE_RATINGS).write.parquet(f"{scratch}/movie_ratings.parquet")
    spark.createDataFrame([(3, "Three", None)], MOVIES).write.parquet(f"{scratch}/movies.parquet")
    found = {}
    for r in sorted(home_recommendations(spark, scratch).collect(), key=lambda r: (r.user_id, r["rank"])):
        found.setdefault(r.user_id, []).append((r["rank"], r.movie_id, r.title, r.reason))
    title = {3: "Three"}
    # Movies 1 and 3 have two rating rows. User 1 has rated everything; user 2 has no valid rating and sees movie 3 all the same.
    order = [1, 3, 2, 4, 5, 6, 7, 8]
    assert found == {2: [(k, m, title.get(m), "popular") for k, m in enumerate(order[:6], 1)],
                     3: [(k, m, title.get(m), "popular") for k, m in enumerate(order[1:7], 1)]}


def test_greatest_contribution_is_the_reason(spark):
    prefs = spark.createDataFrame([(1, 10, 4.0), (1, 20, 2.0), (1, 30, 2.0), (2, 10, 5.0)], "user_id long, movie_id long, rating double")
    neighbours = spark.createDataFrame([(10, 1, 50, 100), (20, 1, 50, 200), (30, 1, 50, 100), (10, 2, 60, 5), (30, 2, 60, 10), (20, 2, 10, 7)],
                                       "movie_id long, rank int, similar_movie_id long, weight long")
    found = recommend.candidate_scores(prefs, neighbours, reasons=True).collect()
    # Movie 50: 400 from 10, 400 from 20, 200 from 30; of equal ones the smaller id. Movie 60: 20 and 20.
    assert {(r.user_id, r.movie_id): (r.because_movie_id, r.because_rating, r.share) for r in found} == {
        (1, 50): (10, 4.0, 0.4), (1, 60): (10, 4.0, 0.5)}


def test_lists_with_differently_written_ids_agree(spark, scratch):
    def line(no, text, kind="user_lists"):
        return (kind, "part-0", no, text)

    lines = [line(1, "7\t[1:5,2:4]"), line(2, "007\t[2:3,03:1,x:1]"), line(3, "8\t[1:1]"), line(4, "8\t[]"), line(5, "x\t[1:1]"),
             line(6, "9\t[4:1]")]
    spark.createDataFrame(lines, EXPORT_LINES).write.parquet(f"{scratch}/export_lines.parquet")
    spark.createDataFrame([(7, 1, 4.0, START, START, "web"), (5, 1, 4.0, START, START, "web")], MOVIE_RATINGS).write.parquet(
        f"{scratch}/movie_ratings.parquet")
    found = {tuple(r) for r in jobs.recommender_agreement(spark, scratch).collect()}
    assert found == {(7, 3, 0, 0, 1, 0.0), (9, 1, 0, 0, 0, 0.0)}
    pairs = lambda rows: spark.createDataFrame(rows, "user_id long, movie_id long")
    both = evaluation.list_agreement(pairs([(1, 1), (1, 2), (1, 2), (2, 5)]), pairs([(1, 2), (1, 3), (3, 3)]), pairs([(1, 1), (3, 3)]))
    assert {tuple(r) for r in both.withColumn("agreement", F.round("agreement", 6)).collect()} == {
        (1, 2, 2, 1, 1, 0.333333), (2, 1, 0, 0, 0, 0.0), (3, 0, 1, 0, 0, 0.0)}
