"""Text line formats shared by exporters and importers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def counts_line(key: Column, count: Column) -> Column:
    """'(key,count)', as the counts text export writes it."""
    return F.concat(F.lit("("), key.cast("string"), F.lit(","), count.cast("string"), F.lit(")"))


def score_text(score: Column) -> Column:
    """Shortest decimal that reads back as the same double, e.g. '3.0', '4.771084'."""
    return score.cast("string")


def recommendation_list_line(user_id: Column, ranked: Column) -> Column:
    """'user<TAB>[movie:score,...]' from an array of (rank, movie_id, score) structs in rank order."""
    elements = F.transform(ranked, lambda r: F.concat(r["movie_id"].cast("string"), F.lit(":"),
                                                      score_text(r["score"])))
    return F.concat(user_id.cast("string"), F.lit("\t["), F.array_join(elements, ","), F.lit("]"))


def similarity_line(movie_id: Column, similar_movie_id: Column, similarity: Column) -> Column:
    """'movie<TAB>movie<TAB>similarity' with six digits after the point."""
    return F.format_string("%d\t%d\t%.6f", movie_id, similar_movie_id, similarity)
