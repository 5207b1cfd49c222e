"""The first unseen movies of one ranking that all users share, such as the most rated ones.

Nobody's list is built by going through the ranking. A user who has seen ``c`` of its
first movies needs only the first ``n + c`` places, so the work follows what users
have seen, not users times movies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flickwise.operators.ranking import row_number_within


def places(counts: DataFrame) -> DataFrame:
    """``(movie_id, place)`` from 1 on, by ``rating_count`` descending, then movie id; ranked by all tasks together."""
    order = [F.col("rating_count").desc(), F.col("movie_id").asc()]
    return row_number_within(counts.withColumn("_all", F.lit(0)), "_all", order, "place").select("movie_id", "place")


def first_unseen(wanted: DataFrame, seen: DataFrame, ranking: DataFrame) -> DataFrame:
    """For each user of ``wanted`` (``user_id``, ``n``) the first ``n`` movies of the ranking not in ``seen``.

    Returns ``user_id``, ``turn`` (from 1) and ``movie_id``; fewer rows where the ranking ends.
    Only seen movies before a user's ``n``-th unseen one count. A user has seen a movie
    once at most, so the catalog bounds what is gathered for one user.
    """
    seen = (seen.select("user_id", "movie_id").distinct().join(wanted, "user_id").join(ranking, "movie_id")
            .select("user_id", "n", "place"))
    before = F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    seen = (seen.withColumn("_before", before).filter(F.col("place") - F.col("_before") < F.col("n"))
            .groupBy("user_id").agg(F.collect_list("place").alias("_seen")))
    taken = F.coalesce("_seen", F.array().cast("array<int>"))
    free = F.slice(F.array_except(F.sequence(F.lit(1), F.col("n") + F.size(taken)), taken), F.lit(1), F.col("n"))
    chosen = wanted.join(seen, "user_id", "left").select("user_id", F.posexplode(free).alias("_turn", "place"))
    return chosen.join(ranking, "place").select("user_id", (F.col("_turn") + 1).alias("turn"), "movie_id")
