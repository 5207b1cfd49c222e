"""Resolving movie ids to catalog titles and genres.

All joins are left joins on the catalog, so an id missing from the catalog
keeps its row with null text, and ranked or positioned rows keep their order
columns. The catalog is one row per movie; Spark broadcasts it when its
measured size is under the broadcast threshold, and shuffle-joins it beyond.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _catalog(movies: DataFrame, prefix: str = "") -> DataFrame:
    return movies.select(F.col("movie_id").alias(f"_{prefix}mid"),
                         F.col("title").alias(f"{prefix}title"),
                         F.col("genres").alias(f"{prefix}genres"))


def item_details(elements: DataFrame, movies: DataFrame) -> DataFrame:
    """Title, genres and 'title<TAB>genres' for each text movie id of a list.

    Ids compare as the decimal text of catalog ids; repeats and unknown ids
    keep their rows.
    """
    catalog = movies.select(F.col("movie_id").cast("string").alias("_mid"), "title", "genres")
    joined = elements.join(catalog, elements["movie_id"] == catalog["_mid"], "left")
    details = F.when(F.col("title").isNotNull() & F.col("genres").isNotNull(),
                     F.concat(F.col("title"), F.lit("\t"), F.col("genres")))
    return joined.select("file_name", "line_no", "position", "movie_id", "title", "genres",
                         details.alias("details"))


def neighbours_with_details(top: DataFrame, movies: DataFrame) -> DataFrame:
    """Similar-movie rows with title and genres of both the movie and its neighbour."""
    seed, other = _catalog(movies), _catalog(movies, "similar_")
    joined = (top.join(seed, top["movie_id"] == seed["_mid"], "left")
              .join(other, top["similar_movie_id"] == other["_similar_mid"], "left"))
    return joined.select("movie_id", "title", "genres", "rank", "similar_movie_id",
                         "similar_title", "similar_genres", "similarity")


def recommendations_with_details(recs: DataFrame, movies: DataFrame) -> DataFrame:
    """Recommendation rows with the title and genres of each recommended movie."""
    catalog = _catalog(movies)
    joined = recs.join(catalog, recs["movie_id"] == catalog["_mid"], "left")
    return joined.select("user_id", "rank", "movie_id", "score", "title", "genres")
