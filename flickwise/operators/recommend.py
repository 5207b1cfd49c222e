"""Item-based collaborative filtering with log-likelihood similarity.

Stages, each a plain DataFrame transform that can be checked on its own:

1. ``rating_preferences`` -- one valid, current rating per (user, movie).
2. ``cap_latest``          -- each user's latest preferences, for pair counting.
3. ``item_cooccurrence``   -- users shared by each pair of movies.
4. ``item_similarity``     -- a similarity weight per co-rated pair.
5. ``top_neighbours``      -- the best-weighted neighbours of each movie.
6. ``candidate_scores``    -- weighted-average predictions for unseen movies.
7. ``top_recommendations`` -- the best candidates per user.

Scale notes. Pair counting is quadratic in a user's history, so it runs on
the capped preferences, which bound every user's pair fan-out no matter how
active (robot accounts included). Each unordered pair is generated once
(a < b), counted, scored, and only then mirrored, which halves the largest
shuffle. Where only the best neighbours are wanted, pairs are counted and chosen
inside tasks (``pair_search``) and never shuffled. Per-group limits use ``row_number() <= k``; Spark plans these with a
partial group limit before the shuffle, so even a movie or user holding a
third of all rows sends at most ``k`` rows per task to its reducer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flickwise.functions.similarity import MEASURES, SCALE, llr_to_weight, log_likelihood_ratio
from flickwise.operators import candidate_search, pair_search
from flickwise.operators.popularity import valid_rating

DEFAULT_USER_CAP = 500
DEFAULT_TOP_NEIGHBOURS = 5
DEFAULT_SCORING_NEIGHBOURS = 100
DEFAULT_MIN_SUPPORT = 2
DEFAULT_RECOMMENDATIONS = 6
# Ratings of the movies in one block, whose pairs one task counts, when the best are searched.
RATINGS_PER_BLOCK = 2_000_000


def rating_preferences(ratings: DataFrame) -> DataFrame:
    """One valid rating per (user, movie): the latest, then the highest.

    Null and out-of-range ratings are dropped first; exact repeats collapse
    and a later re-rating replaces an earlier one.
    """
    latest = F.max(F.struct("rated_at", "rating")).alias("_latest")
    return (ratings.filter(valid_rating())
            .groupBy("user_id", "movie_id").agg(latest)
            .select("user_id", "movie_id", F.col("_latest.rating").alias("rating"),
                    F.col("_latest.rated_at").alias("rated_at")))


def merged_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """One rating per (user, movie) from several feeds: the latest, then the highest, then that of the first feed.

    ``feed`` names where it comes from and ``feed_count`` is the number of feeds that
    have any valid rating of the user and movie.
    """
    names = list(feeds)
    stacked = None
    for place, rows in enumerate(feeds.values()):
        rows = rows.filter(valid_rating()).select("user_id", "movie_id", "rating", "rated_at", F.lit(place).alias("_feed"))
        stacked = rows if stacked is None else stacked.unionByName(rows)
    latest = F.max(F.struct("rated_at", "rating", (-F.col("_feed")).alias("first"))).alias("_latest")
    held_by = F.bit_count(F.bit_or(F.expr("shiftleft(1, _feed)")))
    return (stacked.groupBy("user_id", "movie_id").agg(latest, held_by.alias("feed_count"))
            .select("user_id", "movie_id", "_latest.rating", "_latest.rated_at",
                    F.get(F.array(*map(F.lit, names)), -F.col("_latest.first")).alias("feed"), "feed_count"))


def cap_latest(prefs: DataFrame, cap: int = DEFAULT_USER_CAP) -> DataFrame:
    """Each user's ``cap`` latest preferences (rated_at descending, movie id ascending)."""
    order = Window.partitionBy("user_id").orderBy(F.col("rated_at").desc(), F.col("movie_id").asc())
    return (prefs.withColumn("_n", F.row_number().over(order))
            .filter(F.col("_n") <= cap).drop("_n"))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` into the session's shuffle partition count.

    Used right before a step that multiplies rows (pair generation, neighbour
    fan-out): adaptive execution sizes partitions by their input bytes and
    would otherwise merge the small input into a handful of tasks, leaving
    the much larger output to those few. An explicit partition count is kept.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys)


def item_user_counts(prefs: DataFrame) -> DataFrame:
    """Users per movie in a preference table."""
    return prefs.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_users"))


def unordered_pair_counts(prefs: DataFrame) -> DataFrame:
    """Users shared by each unordered pair of movies, as rows (a, b, n_both) with a < b.

    A self-join on user id emits each of a user's pairs once; the count
    aggregates on (a, b), which hashes pairs evenly across reducers however
    skewed single movies are.
    """
    by_user = spread(prefs.select("user_id", "movie_id"), "user_id")
    left = by_user.select("user_id", F.col("movie_id").alias("a"))
    right = by_user.select("user_id", F.col("movie_id").alias("b"))
    pairs = left.join(right, "user_id").filter(F.col("a") < F.col("b"))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_both"))


def both_directions(pairs: DataFrame, *values: str) -> DataFrame:
    """Mirror (a, b, values...) rows into (movie_id, other_movie_id, values...) both ways."""
    vals = [F.col(v) for v in values]
    forward = F.struct(F.col("a").alias("movie_id"), F.col("b").alias("other_movie_id"), *vals)
    backward = F.struct(F.col("b").alias("movie_id"), F.col("a").alias("other_movie_id"), *vals)
    return pairs.select(F.explode(F.array(forward, backward)).alias("_p")).select("_p.*")


def item_cooccurrence(capped_prefs: DataFrame) -> DataFrame:
    """Users shared by every ordered pair of distinct co-rated movies."""
    return both_directions(unordered_pair_counts(capped_prefs), "n_both")


def scored_pairs(capped_prefs: DataFrame,
                 measure: str | Callable[[Column, Column, Column, Column], Column] = "loglikelihood",
                 best: int | None = None) -> DataFrame:
    """Unordered co-rated pairs (a < b) with n_both, both margins, user total and weight.

    With ``best`` and one of the named measures, pairs are directed instead: for each movie ``a`` those
    that can be among its ``best`` neighbours, for ``top_neighbours(..., directed=True)``. All
    pairs are counted, but only these leave the tasks that count them, so what is shuffled
    grows with the ratings and not with the pairs.

    The per-movie user counts hold one row per movie; Spark broadcasts them
    when their measured size is under the broadcast threshold and otherwise
    shuffle-joins them. The user total is a scalar subquery, so no row-wise
    cross join is planned.

    With the log-likelihood measure the statistic is also kept, as ``llr``,
    and the weight is derived from that column. Writing the long LLR
    expression once per row keeps the generated code of this stage small
    enough for the JVM to compile; a second inlined copy made the stage run
    about three times slower.
    """
    counts = item_user_counts(capped_prefs)
    n_users = capped_prefs.select(F.count_distinct("user_id")).scalar()
    if best:
        # A user's list goes to every block that holds one of its movies, so there are no more blocks than tasks need.
        blocks = max(3 * capped_prefs.sparkSession.sparkContext.defaultParallelism, capped_prefs.count() // RATINGS_PER_BLOCK)
        pairs = pair_search.best_pairs(capped_prefs, counts.withColumn("n", n_users), measure, best, blocks)
    else:
        ca = counts.select(F.col("movie_id").alias("a"), F.col("n_users").alias("na"))
        cb = counts.select(F.col("movie_id").alias("b"), F.col("n_users").alias("nb"))
        pairs = unordered_pair_counts(capped_prefs).join(ca, "a").join(cb, "b")
    pairs = pairs.withColumn("n", n_users)
    if measure == "loglikelihood":
        pairs = pairs.withColumn("llr", log_likelihood_ratio(F.col("n_both"), F.col("na"),
                                                             F.col("nb"), F.col("n")))
        return pairs.withColumn("weight", llr_to_weight(F.col("llr")))
    weight_of = MEASURES[measure] if isinstance(measure, str) else measure
    return pairs.withColumn("weight", weight_of(F.col("n_both"), F.col("na"), F.col("nb"), F.col("n")))


def item_similarity(capped_prefs: DataFrame) -> DataFrame:
    """Log-likelihood ratio and quantized similarity of every ordered co-rated pair."""
    scored = scored_pairs(capped_prefs, "loglikelihood")
    mirrored = both_directions(scored, "n_both", "llr", "weight")
    return mirrored.select("movie_id", "other_movie_id", "n_both", "llr",
                           (F.col("weight") / F.lit(float(SCALE))).alias("similarity"))


def top_neighbours(scored: DataFrame, k: int, drop_zero: bool = True, directed: bool = False) -> DataFrame:
    """The ``k`` best-weighted neighbours of each movie, ranked by weight then id.

    Input: unordered scored pairs (a, b, weight), or ``directed`` ones that only
    count for ``a``; output: (movie_id, rank, similar_movie_id, weight). The window's partial group limit keeps at most
    ``k`` rows per movie per task before the shuffle by movie.
    """
    rows = (scored.select(F.col("a").alias("movie_id"), F.col("b").alias("other_movie_id"), "weight") if directed
            else both_directions(scored, "weight"))
    order = Window.partitionBy("movie_id").orderBy(F.col("weight").desc(),
                                                   F.col("other_movie_id").asc())
    ranked = rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    if drop_zero:  # they rank last; a filter before the ranking would compute each weight again
        ranked = ranked.filter(F.col("weight") > 0)
    return ranked.select("movie_id", F.col("rank").cast("int").alias("rank"),
                         F.col("other_movie_id").alias("similar_movie_id"), "weight")


def as_similarity(neighbours: DataFrame) -> DataFrame:
    """Neighbour rows with the integer weight turned back into a similarity."""
    return neighbours.select("movie_id", "rank", "similar_movie_id",
                             (F.col("weight") / F.lit(float(SCALE))).alias("similarity"))


# Neighbour lists are broadcast only while their size stays under this many
# bytes. A neighbour takes 32 (id, weight and their place in the list), so 100
# neighbours for each of 80,000 movies still fit.
DEFAULT_MAX_BROADCAST_BYTES = 256 * 1024 * 1024
NEIGHBOUR_BYTES = 32


def candidate_scores(prefs: DataFrame, neighbours: DataFrame,
                     min_support: int = DEFAULT_MIN_SUPPORT,
                     max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES, reasons: bool = False,
                     best: int | None = None) -> DataFrame:
    """Weighted-average predicted rating of each unseen movie for each user.

    Every movie ``i`` a user rated contributes ``w(i, j) * rating`` to each
    ``j`` on its neighbour list; ``score = sum(w * rating) / sum(w)`` over at
    least ``min_support`` contributors. Integer weights times half-star
    ratings sum exactly, so the result does not depend on summation order.

    Preferences are read once and joined to one packed list per movie. The list of
    every movie that can be recommended also holds that movie, without a weight: it
    marks the movie as rated, so removing rated movies costs no extra join.

    The lists are bounded by the catalog, not by the ratings. Broadcast, they
    leave one shuffle of the preferences, by user: the join, the aggregation and
    the per-user ranking that follows all run inside it. With a catalog too large
    for that, blocks of users meet blocks of neighbours (``candidate_search``), and no
    contribution is shuffled. ``best`` says how many candidates of each user are wanted
    at least; others may be left out.

    ``neighbours`` should be materialized (its rows are counted first).

    With ``reasons`` each candidate also names its greatest contribution: the movie
    ``because_movie_id`` (the smallest id of equal ones), ``because_rating`` and its
    ``share`` in all contributions. It is found in the same aggregation.
    """
    n_neighbours = neighbours.count()
    if n_neighbours * NEIGHBOUR_BYTES > max_broadcast_bytes:
        return candidate_search.scored_candidates(prefs, neighbours, n_neighbours, min_support, best, reasons)
    markers = neighbours.select(F.col("similar_movie_id").alias("_i"), "similar_movie_id").distinct()
    lists = (neighbours.select(F.col("movie_id").alias("_i"), "similar_movie_id", "weight")
             .unionByName(markers.withColumn("weight", F.lit(None).cast("bigint")))
             .groupBy("_i").agg(F.collect_list(F.struct("similar_movie_id", "weight")).alias("_list")))
    base = spread(prefs.select("user_id", F.col("movie_id").alias("_i"), "rating"), "user_id")
    parts = (base.join(F.broadcast(lists), "_i").select("user_id", "_i", "rating", F.inline("_list").alias("movie_id", "_w")))
    part = (F.col("_w") * F.col("rating")).alias("part")
    greatest = [F.max(F.struct(part, (-F.col("_i")).alias("movie"), "rating")).alias("_top")] if reasons else []
    named = [(-F.col("_top.movie")).alias("because_movie_id"), F.col("_top.rating").alias("because_rating"),
             (F.col("_top.part") / F.col("_swr")).alias("share")] if reasons else []
    agg = (parts.groupBy("user_id", "movie_id")
           .agg(F.sum(F.col("_w") * F.col("rating")).alias("_swr"), F.sum("_w").alias("_sw"),
                F.count("_w").alias("support"), F.count(F.lit(1)).alias("_parts"), *greatest))
    return (agg.filter((F.col("_parts") == F.col("support")) & (F.col("support") >= min_support))
            .select("user_id", "movie_id", (F.col("_swr") / F.col("_sw")).alias("score"), "support", *named))


def top_recommendations(candidates: DataFrame, n: int = DEFAULT_RECOMMENDATIONS, *more: str) -> DataFrame:
    """The ``n`` best-scored candidates per user, ranked by score then movie id, with the columns ``more``."""
    order = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("movie_id").asc())
    return (candidates.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= n)
            .select("user_id", F.col("rank").cast("int").alias("rank"), "movie_id", "score", *more))


def pack_ranked(rows: DataFrame, key: str, list_name: str, *fields: str) -> DataFrame:
    """One row per key with its ranked rows as an ordered array of structs.

    A list holds a movie at most once, so the catalog bounds its length.
    """
    packed = F.array_sort(F.collect_list(F.struct("rank", *fields)))
    return rows.groupBy(key).agg(packed.alias(list_name))


COVERAGE_METRICS = ["catalog_movies", "recommended_movies", "recommended_catalog_movies",
                    "users", "users_with_recommendations"]


def recommendation_coverage(recs: DataFrame, prefs: DataFrame, movies: DataFrame) -> DataFrame:
    """One row: how much of the catalog and of the user base a refresh reaches.

    ``movie_coverage`` is the share of catalog movies recommended to anyone;
    ``user_coverage`` the share of users with a current preference who got at
    least one recommendation. Each count is a distinct count over one stacked
    (metric, id) column, so all five are one aggregation with map-side
    combining, and the single result row is pivoted out of it.
    """
    catalog_ids = movies.select("movie_id")
    recommended = recs.select("movie_id")
    parts = [
        catalog_ids.select(F.lit("catalog_movies").alias("metric"), F.col("movie_id").alias("id")),
        recommended.select(F.lit("recommended_movies").alias("metric"), F.col("movie_id").alias("id")),
        recommended.join(catalog_ids, "movie_id", "left_semi")
        .select(F.lit("recommended_catalog_movies").alias("metric"), F.col("movie_id").alias("id")),
        prefs.select(F.lit("users").alias("metric"), F.col("user_id").alias("id")),
        recs.select(F.lit("users_with_recommendations").alias("metric"), F.col("user_id").alias("id")),
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    counts = stacked.groupBy("metric").agg(F.count_distinct("id").alias("n"))
    value = {name: F.coalesce(F.max(F.when(F.col("metric") == name, F.col("n"))), F.lit(0)).alias(name)
             for name in COVERAGE_METRICS}
    row = counts.agg(*value.values())
    return row.select(*COVERAGE_METRICS,
                      (F.col("recommended_catalog_movies") / F.col("catalog_movies")).alias("movie_coverage"),
                      (F.col("users_with_recommendations") / F.col("users")).alias("user_coverage"))
