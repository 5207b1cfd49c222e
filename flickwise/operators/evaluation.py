"""How well recommenders find what users turn to next, and how far two of them agree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hold_out_latest(prefs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split preferences into (training, held out): the latest one of each user with two or more is held out.

    Of equally late ones it is that of the greatest movie id.
    """
    last = (prefs.groupBy("user_id").agg(F.max(F.struct("rated_at", "movie_id")).alias("_last"), F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > 1).select("user_id", F.col("_last.movie_id").alias("_held")))
    marked = prefs.join(last, "user_id", "left")
    training = marked.filter(F.col("_held").isNull() | (F.col("movie_id") != F.col("_held"))).drop("_held")
    return training, last.withColumnRenamed("_held", "movie_id")


def ranks_in_lists(held: DataFrame, recs: DataFrame) -> DataFrame:
    """Each tested user's ``rank`` of the held-out movie in their list, null if it is not there."""
    return held.join(recs.select("user_id", "movie_id", "rank"), ["user_id", "movie_id"], "left").select("user_id", "rank")


def ranks_in_shared_ranking(held: DataFrame, training: DataFrame, ranking: DataFrame, n: int) -> DataFrame:
    """The same for lists of the first ``n`` movies of a shared ranking that a user has not rated.

    The held-out movie moves up by one for every movie before it that the user has
    rated, so its rank is its place less the number of these; no list is built.
    """
    own = held.join(ranking, "movie_id", "left").select("user_id", F.col("place").alias("_held_place"))
    rated = training.select("user_id", "movie_id").join(ranking, "movie_id").select("user_id", "place")
    before = (rated.join(own, "user_id").filter(F.col("place") < F.col("_held_place"))
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("_before")))
    rank = F.col("_held_place") - F.coalesce("_before", F.lit(0))
    return own.join(before, "user_id", "left").select("user_id", F.when(rank <= n, rank).alias("rank"))


def rank_metrics(ranks: DataFrame, recommender: str) -> DataFrame:
    """One row with tested users, hits, hit rate and mean reciprocal rank; both rates are null without users."""
    return ranks.agg(F.count(F.lit(1)).alias("users_tested"), F.count("rank").alias("hits"),
                     F.sum(F.coalesce(1 / F.col("rank"), F.lit(0.0))).alias("_sum")).select(
        F.lit(recommender).alias("recommender"), "users_tested", "hits",
        F.try_divide("hits", "users_tested").alias("hit_rate"),
        F.try_divide("_sum", "users_tested").alias("mean_reciprocal_rank"))


def list_agreement(exported: DataFrame, own: DataFrame, prefs: DataFrame) -> DataFrame:
    """Compare two sets of (``user_id``, ``movie_id``) lists user by user; a movie counts once in a list.

    ``rated_count`` is the exported movies that the user has already rated.
    """
    exported = exported.select("user_id", "movie_id").distinct()
    rated = prefs.select("user_id", "movie_id").join(exported, ["user_id", "movie_id"], "left_semi")
    lists = {"exported": exported, "own": own.select("user_id", "movie_id").distinct(), "rated": rated}
    flags = [F.col("list") == name for name in lists]
    stacked = None
    for name, rows in lists.items():
        rows = rows.withColumn("list", F.lit(name))
        stacked = rows if stacked is None else stacked.unionByName(rows)
    pairs = stacked.groupBy("user_id", "movie_id").agg(*[F.max(f).alias(name) for name, f in zip(lists, flags)])
    both = F.col("exported") & F.col("own")
    return (pairs.groupBy("user_id")
            .agg(F.count_if("exported").alias("exported_count"), F.count_if("own").alias("own_count"),
                 F.count_if(both).alias("common_count"), F.count_if("rated").alias("rated_count"),
                 (F.count_if(both) / F.count(F.lit(1))).alias("agreement")))
