"""Small hand-checked cases for the recommender stages.

Six users rate five movies; the expected similarities and recommendations
were worked out by hand from the definitions (contingency counts, x ln x
terms, weighted averages), not by running this code.
"""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from flickwise.functions.similarity import log_likelihood_ratio
from flickwise.operators import candidate_search, pair_search, recommend
from flickwise.sources.tables import MOVIE_RATINGS

RATINGS = {
    1: {10: 5.0, 20: 3.0, 30: 4.0},
    2: {10: 4.0, 20: 2.0},
    3: {10: 2.0, 20: 5.0, 30: 3.0, 40: 4.0},
    4: {30: 5.0, 40: 1.0},
    5: {40: 3.0, 50: 4.0},
    6: {50: 2.0},
}


@pytest.fixture(scope="module")
def ratings(spark):
    start = datetime(2024, 1, 1)
    rows = []
    for user, items in RATINGS.items():
        for i, (movie, rating) in enumerate(items.items()):
            at = start + timedelta(minutes=10 * user + i)
            rows.append((user, movie, rating, at, at, "web"))
    # Odd rows: an exact repeat, an earlier superseded rating, a null and an
    # out-of-range rating; none may change the preferences.
    rows.append((1, 10, 5.0, start + timedelta(minutes=10), start + timedelta(minutes=10), "web"))
    rows.append((2, 10, 1.0, start - timedelta(days=1), start, None))
    rows.append((6, 10, None, start, start, "tv"))
    rows.append((6, 20, 10.0, start, start, "tv"))
    return spark.createDataFrame(rows, MOVIE_RATINGS)


def _many_preferences(spark):
    """About 2,300 preferences of 90 users for 70 movies, some of them rated by nearly everyone."""
    movie = F.floor(70 * F.pow(F.pmod(F.xxhash64("id"), F.lit(1000)) / 1000, 2)).cast("bigint")
    rows = spark.range(4000).select((F.col("id") % 90).alias("user_id"), movie.alias("movie_id"), (F.pmod(F.hash("id"), F.lit(10)) / 2 + 0.5).alias("rating"),
                                    F.timestamp_seconds("id").alias("rated_at"))
    return recommend.rating_preferences(rows).localCheckpoint()


def _scored(ratings):
    prefs = recommend.rating_preferences(ratings)
    return prefs, recommend.scored_pairs(recommend.cap_latest(prefs))


def test_preferences_drop_invalid_and_superseded(ratings):
    prefs = recommend.rating_preferences(ratings)
    got = {(r.user_id, r.movie_id): r.rating for r in prefs.collect()}
    assert got == {(u, m): v for u, items in RATINGS.items() for m, v in items.items()}


def test_llr_same_audience(spark):
    row = spark.range(1).select(
        log_likelihood_ratio(F.lit(3), F.lit(3), F.lit(3), F.lit(6)).alias("llr")).first()
    expected = 2 * (3 * math.log(3) + 3 * math.log(3) + 6 * math.log(6) - 4 * 3 * math.log(3))
    assert row.llr == pytest.approx(expected)
    assert row.llr == pytest.approx(8.317766, abs=1e-6)


def test_pair_similarities(ratings):
    _, scored = _scored(ratings)
    got = {(r.a, r.b): r.weight for r in scored.collect()}
    assert got[(10, 20)] == 892678
    for pair in [(10, 30), (20, 30), (30, 40), (10, 40), (20, 40)]:
        assert got[pair] == 404619, pair
    assert got[(40, 50)] == 0


def test_top_two_neighbours(ratings):
    _, scored = _scored(ratings)
    top = recommend.top_neighbours(scored, 2)
    got = {}
    for r in top.orderBy("movie_id", "rank").collect():
        got.setdefault(r.movie_id, []).append(r.similar_movie_id)
    assert got == {10: [20, 30], 20: [10, 30], 30: [10, 20], 40: [10, 20]}


@pytest.mark.parametrize("measure", ["loglikelihood", "jaccard", "cooccurrence"])
def test_searched_neighbours_are_those_of_all_pairs(spark, monkeypatch, measure):
    monkeypatch.setattr(pair_search, "PAIRS_AT_ONCE", 1_000)  # less than the pairs of one movie
    prefs = _many_preferences(spark)
    every = recommend.top_neighbours(recommend.scored_pairs(prefs, measure), 5, drop_zero=False)
    best = recommend.top_neighbours(recommend.scored_pairs(prefs, measure, best=5), 5, drop_zero=False, directed=True)
    assert sorted(best.collect()) == sorted(every.collect())
    assert best.count() > 0


def test_lists_go_to_no_more_blocks_than_tasks_need(spark, monkeypatch):
    dealt, search = [], pair_search.best_pairs
    monkeypatch.setattr(pair_search, "best_pairs", lambda *args: dealt.append(args[-1]) or search(*args))
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "5000")
    try:
        recommend.scored_pairs(_many_preferences(spark), best=5)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert dealt == [3 * spark.sparkContext.defaultParallelism]


def test_pairs_are_counted_for_rare_and_popular_movies():
    chance = np.random.default_rng(3)
    lists = [np.unique((3000 * chance.random(40) ** 4).astype(np.int64)) for _ in range(300)]
    expected = Counter((a, b) for movies in lists for a in movies.tolist() for b in movies.tolist() if a != b and a % 2)
    found = {}
    for a, b, n in pair_search.counted_pairs(np.concatenate(lists), np.array([*map(len, lists)]), np.arange(3000) % 2 == 1, 500):
        assert not {*a.tolist()} & {first for first, _ in found}  # all pairs of a movie come together
        found |= zip(zip(a.tolist(), b.tolist()), n.tolist())
    assert found == expected


@pytest.mark.parametrize("values, size", [([7, 70_000, 1], 4), ([-1, 5, 0], 8), ([0, 1 << 40, 3], 4), ([], 2), ([0, 0], 2)])
def test_packed_numbers_take_only_the_parts_they_need(values, size):
    packed = pair_search.pack(np.array(values, np.int64))
    assert pair_search.unpack(packed).tolist() == pair_search.unpack_narrow(packed).tolist() == values
    assert pair_search.unpack(packed).dtype == np.int64
    assert len(packed) == 2 + size * len(values)


def test_numbers_in_order_keep_the_places_of_equal_ones():
    for values in ([5, -2, 5, 0], [1 << 62, -(1 << 62), 1 << 62], []):
        keys, places = pair_search.in_order(np.array(values, np.int64))
        assert keys.tolist() == sorted(values)
        assert places.tolist() == sorted(range(len(values)), key=values.__getitem__)


def test_pairs_pushed_out_only_by_certain_weights():
    a = np.array([1, 1, 1, 1, 2])
    weight = np.array([7.5, 9.999, 10.5, 8.5, 0.5])
    doubt = np.array([0.0, 0.01, 0.0, 0.0, 0.0])  # the second may be 9 or 10
    assert pair_search.may_be_best(a, weight, doubt, 1).tolist() == [False, True, True, False, True]


def test_recommendations(ratings):
    prefs, scored = _scored(ratings)
    neighbours = recommend.top_neighbours(scored, recommend.DEFAULT_SCORING_NEIGHBOURS)
    recs = recommend.top_recommendations(recommend.candidate_scores(prefs, neighbours))
    got = {}
    for r in recs.orderBy("user_id", "rank").collect():
        got.setdefault(r.user_id, []).append((r.movie_id, r.score))
    assert got == {1: [(40, 4.0)], 2: [(30, 3.0), (40, 3.0)], 4: [(10, 3.0), (20, 3.0)]}


def test_no_rated_movie_is_recommended_and_scores_are_bounded(ratings):
    prefs, scored = _scored(ratings)
    neighbours = recommend.top_neighbours(scored, recommend.DEFAULT_SCORING_NEIGHBOURS)
    candidates = recommend.candidate_scores(prefs, neighbours, min_support=1)
    assert candidates.join(prefs, ["user_id", "movie_id"], "inner").count() == 0
    for r in candidates.collect():
        assert 1.0 <= r.score <= 5.0


def test_cap_keeps_latest_per_user(ratings):
    prefs = recommend.rating_preferences(ratings)
    capped = recommend.cap_latest(prefs, cap=2)
    got = {}
    for r in capped.collect():
        got.setdefault(r.user_id, set()).add(r.movie_id)
    assert got[3] == {30, 40}
    assert got[1] == {20, 30}
    assert got[6] == {50}


def test_shuffle_plan_matches_broadcast_plan(ratings):
    prefs, scored = _scored(ratings)
    neighbours = recommend.top_neighbours(scored, recommend.DEFAULT_SCORING_NEIGHBOURS)
    broadcast = recommend.candidate_scores(prefs, neighbours, min_support=1)
    shuffled = recommend.candidate_scores(prefs, neighbours, min_support=1, max_broadcast_bytes=0)
    assert sorted(broadcast.collect()) == sorted(shuffled.collect())
    assert broadcast.count() > 0


def test_neighbours_are_sent_once_for_few_users():
    assert candidate_search.grid(1_000, 60_000_000, 36) == (1, 36)
    users, movies = candidate_search.grid(24_000_000, 60_000_000, 36)
    assert users * movies >= 36 and 24 * movies + 60 * users < 24 * 4 + 60 * 9
    assert candidate_search.grid(160_000_000, 320_000_000, 36) == (10, 20)


def test_scores_by_block_match_broadcast_lists(spark, monkeypatch):
    monkeypatch.setattr(candidate_search, "ROWS_PER_BLOCK", 5_000)
    monkeypatch.setattr(candidate_search, "CONTRIBUTIONS_AT_ONCE", 10_000)
    prefs = _many_preferences(spark)
    neighbours = recommend.top_neighbours(recommend.scored_pairs(prefs), 20).localCheckpoint()
    more = ["support", "because_movie_id", "because_rating", "share"]
    whole = recommend.top_recommendations(recommend.candidate_scores(prefs, neighbours, reasons=True), 6, *more)
    blocks = recommend.candidate_scores(prefs, neighbours, max_broadcast_bytes=0, reasons=True, best=6)
    assert "hashpartitioning(user_id" not in blocks._jdf.queryExecution().toString()  # no contribution is shuffled
    assert sorted(recommend.top_recommendations(blocks, 6, *more).collect()) == sorted(whole.collect())
    assert whole.count() > 0
