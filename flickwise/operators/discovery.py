"""Lists for cases that ratings of similar movies cannot serve: visitors who never rate, and movies nobody has rated."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flickwise.functions.similarity import SCALE
from flickwise.operators.popularity import NO_GENRE
from flickwise.operators.recommend import spread

# Genres of all sets, times users, that a task looks at together.
CELLS_AT_ONCE = 2_000_000


def similar_to_played(played: DataFrame, neighbours: DataFrame, n: int) -> DataFrame:
    """The ``n`` movies per visitor that most resemble what they played: summed similarity, then movie id.

    ``played`` has distinct (``visitor_id``, ``movie_id``) rows. Played movies are left out.
    """
    votes = (played.join(neighbours.select("movie_id", "similar_movie_id", "weight"), "movie_id")
             .groupBy("visitor_id", F.col("similar_movie_id").alias("movie_id")).agg(F.sum("weight").alias("_w"))
             .join(played, ["visitor_id", "movie_id"], "left_anti"))
    order = Window.partitionBy("visitor_id").orderBy(F.col("_w").desc(), F.col("movie_id").asc())
    return (votes.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
            .select("visitor_id", "rank", "movie_id", (F.col("_w") / F.lit(float(SCALE))).alias("score")))


def genre_sets(movies: DataFrame) -> DataFrame:
    """``(movie_id, genres)`` with the sorted distinct genre names of movies that have any."""
    names = F.array_sort(F.array_distinct(F.filter(F.split("genres", "[|]", -1), lambda g: g != "")))
    return (movies.filter(F.col("genres") != NO_GENRE).select("movie_id", names.alias("genres")).filter(F.size("genres") > 0))


def best_sets(by_genre: DataFrame, sets: DataFrame, n: int) -> DataFrame:
    """``(user_id, score, genres, movies)``: each user's ``n`` best sets of genres, equal ones by their first movie.

    ``by_genre`` says what a user's ratings in a genre come to (``total``, ``n``) and between which movie
    ids they lie (``least``, ``most``); a set counts only if two different movies stand behind it. A movie of
    any other set comes after the first movies of these ``n``. Users are dealt into blocks and all
    sets go to each, so pairs of users and sets are never rows.
    """
    blocks = int(by_genre.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = np.iinfo(np.int64)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [], []
        for batch in batches:
            is_user = pc.is_valid(batch["user_id"])
            for part, mask in zip(held, (is_user, pc.invert(is_user))):
                part.append(batch.filter(mask))
        users, sets = (pa.Table.from_batches(part).combine_chunks() if part else None for part in held)
        if not (users and sets):
            return
        sets = sets.take(np.argsort([movies[0] for movies in sets["movies"].to_pylist()]))
        flat = pc.list_flatten(sets["genres"])
        genres = pc.unique(flat)
        place = pc.index_in(flat, genres).to_numpy()
        sizes = pc.list_value_length(sets["genres"]).to_numpy()
        starts = np.cumsum(sizes) - sizes
        step = max(1, CELLS_AT_ONCE // len(flat))
        for some in (users.slice(k, step) for k in range(0, len(users), step)):
            own = pc.fill_null(pc.index_in(pc.list_flatten(some["genres"]), genres), -1).to_numpy()
            user = np.repeat(np.arange(len(some)), pc.list_value_length(some["genres"]).to_numpy())[own >= 0]

            def over_sets(merge: np.ufunc, column: str, without: float) -> np.ndarray:
                values = pc.list_flatten(some[column]).to_numpy()
                table = np.full((len(some), len(genres)), without, values.dtype)
                table[user, own[own >= 0]] = values[own >= 0]
                return merge.reduceat(table[:, place], starts, axis=1)

            valid = over_sets(np.minimum, "least", bounds.max) < over_sets(np.maximum, "most", bounds.min)
            score = np.where(valid, over_sets(np.add, "total", 0) / np.maximum(over_sets(np.add, "n", 0), 1), -np.inf)
            floor = np.partition(score, -n, axis=1)[:, -n, None] if len(sets) > n else -np.inf
            user, which = np.nonzero(valid & (score >= floor))
            order = np.lexsort((which, -score[user, which], user))
            user, which = user[order], which[order]
            first = np.flatnonzero(np.diff(user, prepend=-1))
            best = np.arange(len(user)) - np.repeat(first, np.diff(np.append(first, len(user)))) < n
            user, which = user[best], which[best]
            found = pa.table({"user_id": some["user_id"].take(user), "score": score[user, which],
                              "genres": sets["genres"].take(which), "movies": sets["movies"].take(which)})
            yield from found.combine_chunks().to_batches(10_000)

    values = ["total", "n", "least", "most"]
    lists = (by_genre.filter("user_id is not null").groupBy("user_id").agg(F.collect_list(F.struct("genre", *values)).alias("_all"))
             .select(F.pmod(F.xxhash64("user_id"), F.lit(blocks)).cast("int").alias("cell"), "user_id",
                     F.col("_all.genre").alias("genres"), *[F.col(f"_all.{v}").alias(v) for v in values]))
    everywhere = sets.filter(F.size("movies") > 0).select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("cell"), "genres", "movies")
    return (lists.unionByName(everywhere, allowMissingColumns=True).repartitionById(blocks, "cell").drop("cell")
            .mapInArrow(rows, "user_id long, score double, genres array<string>, movies array<long>"))


def unrated_by_genre(prefs: DataFrame, movies: DataFrame, n: int) -> DataFrame:
    """The ``n`` movies per user that nobody has rated and whose genres the user likes best.

    A user's rated movie counts toward a new one once for every genre they share; the
    score is the mean rating so weighted, over two movies or more (``support``). It only
    depends on the user's ratings per genre, and new movies with the same genres score
    alike. So users meet sets of genres, inside tasks and never single pairs of movies; only
    the chosen rows go back to the ratings for their support.
    """
    catalog = genre_sets(movies)
    new = catalog.join(prefs.select("movie_id").distinct(), "movie_id", "left_anti")
    liked = prefs.select("user_id", "movie_id", "rating").join(catalog, "movie_id")
    by_genre = (spread(liked.select("user_id", "movie_id", "rating", "genres"), "user_id")
                .select("user_id", "movie_id", "rating", F.explode("genres").alias("genre")).groupBy("user_id", "genre")
                .agg(F.sum("rating").alias("total"), F.count(F.lit(1)).alias("n"), F.min("movie_id").alias("least"),
                     F.max("movie_id").alias("most")))
    first = F.slice(F.array_sort(F.collect_list("movie_id")), 1, n)
    scored = best_sets(by_genre, new.groupBy("genres").agg(first.alias("movies")), n)
    order = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("movie_id").asc())
    chosen = (scored.select("user_id", "score", "genres", F.explode("movies").alias("movie_id"))
              .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n))
    shared = chosen.select("user_id", "rank", "movie_id", "score", "genres").join(
        liked.select("user_id", F.col("genres").alias("_own")), "user_id").filter(F.arrays_overlap("genres", "_own"))
    return shared.groupBy("user_id", "rank", "movie_id", "score").agg(F.count(F.lit(1)).alias("support"))


def words(text):
    """Lower-case runs of letters, combining marks and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{M}\p{Nd}]+)"), 1)


def search_demand(searches: DataFrame, movies: DataFrame) -> DataFrame:
    """``(query, search_count, match_count)``: what people search for, and how many movie titles hold all its words.

    A query meets only the titles that hold its rarest word, which are then checked for
    the others, so common words join nothing.
    """
    found = searches.select(words(F.col("value")).alias("words")).filter(F.size("words") > 0)
    queries = found.groupBy("words").agg(F.count(F.lit(1)).alias("search_count"))
    titles = movies.select("movie_id", F.array_distinct(words(F.col("title"))).alias("_title"))
    in_title = titles.select("movie_id", "_title", F.explode("_title").alias("word"))
    frequency = in_title.groupBy("word").agg(F.count(F.lit(1)).alias("_n"))
    asked = queries.select("words", F.explode(F.array_distinct("words")).alias("word")).join(frequency, "word", "left")
    rarest = asked.groupBy("words").agg(F.min(F.struct(F.coalesce("_n", F.lit(0)), "word"))["word"].alias("word"))
    matches = (rarest.join(in_title, "word").filter(F.size(F.array_except("words", "_title")) == 0)
               .groupBy("words").agg(F.count(F.lit(1)).alias("_matches")))
    return queries.join(matches, "words", "left").select(F.array_join("words", " ").alias("query"), "search_count",
                                                         F.coalesce("_matches", F.lit(0)).alias("match_count"))
