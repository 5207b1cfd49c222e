"""Similar movies and per-user recommendations from the raw ratings table.

Each public function takes ``(spark, tables_dir)`` -- a folder holding the raw
Parquet tables -- and returns a DataFrame. The ``*_job`` functions also publish
serving tables and text exports; their output folders are arguments and
default to a new folder under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flickwise.functions.formats import recommendation_list_line, similarity_line
from flickwise.operators import enrich, popularity, recommend, shortlists
from flickwise.session import materialize, run_dir
from flickwise.sinks import serving, text
from flickwise.sources.exports import requested_user_ids
from flickwise.sources.tables import read_table


def rating_preferences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One valid, current rating per user and movie."""
    return recommend.rating_preferences(read_table(spark, tables_dir, "movie_ratings"))


def _capped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The capped preferences, written once: pairs, margins and the user total all read them."""
    return materialize(recommend.cap_latest(rating_preferences(spark, tables_dir)))


def item_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users shared by every ordered pair of co-rated movies (500 latest per user)."""
    return recommend.item_cooccurrence(_capped(spark, tables_dir))


def item_llr_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood ratio and similarity of every ordered co-rated pair."""
    return recommend.item_similarity(_capped(spark, tables_dir))


def _top(spark: SparkSession, tables_dir: str, k: int, measure: str = "loglikelihood",
         drop_zero: bool = True) -> DataFrame:
    scored = recommend.scored_pairs(_capped(spark, tables_dir), measure, best=k)
    return recommend.top_neighbours(scored, k, drop_zero=drop_zero, directed=True)


def similar_items_topk(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each movie's ``k`` most similar movies by log-likelihood similarity."""
    return recommend.as_similarity(_top(spark, tables_dir, k))


def jaccard_similar_items(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each movie's ``k`` most similar movies by Jaccard overlap of their users."""
    return recommend.as_similarity(_top(spark, tables_dir, k, "jaccard", drop_zero=False))


def cooccurrence_similar_items(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each movie's ``k`` most co-rated movies by shared-user count."""
    top = _top(spark, tables_dir, k, "cooccurrence", drop_zero=False)
    return top.select("movie_id", "rank", "similar_movie_id", F.col("weight").alias("n_both"))


def scoring_neighbours(spark: SparkSession, tables_dir: str,
                       k: int = recommend.DEFAULT_SCORING_NEIGHBOURS) -> DataFrame:
    """Up to ``k`` positive-similarity neighbours per movie, as integer weights."""
    return _top(spark, tables_dir, k)


def candidate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted rating of every unseen movie with at least two contributors."""
    return _scores(materialize(rating_preferences(spark, tables_dir)))


def learned_neighbours(prefs: DataFrame) -> DataFrame:
    """The scoring neighbours that follow from materialized preferences, written once."""
    capped = materialize(recommend.cap_latest(prefs))
    k = recommend.DEFAULT_SCORING_NEIGHBOURS
    return materialize(recommend.top_neighbours(recommend.scored_pairs(capped, best=k), k, directed=True))


def _scores(prefs: DataFrame, users: DataFrame | None = None, reasons: bool = False, best: int | None = None) -> DataFrame:
    """Candidate scores of all users, or of those in ``users`` alone; neighbours come from everyone's ratings.

    With ``best``, candidates beyond each user's best ones may be left out.
    """
    neighbours = learned_neighbours(prefs)
    asked = prefs if users is None else materialize(prefs.join(users.distinct(), "user_id", "left_semi"))
    return recommend.candidate_scores(asked, neighbours, reasons=reasons, best=best)


def user_recommendations(spark: SparkSession, tables_dir: str,
                         n: int = recommend.DEFAULT_RECOMMENDATIONS) -> DataFrame:
    """The ``n`` best-scored unseen movies per user."""
    return recommend.top_recommendations(_scores(materialize(rating_preferences(spark, tables_dir)), best=n), n)


def recommendation_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each recommendation with the rated movie that contributed most to it, to say 'because you rated ...'."""
    scores = _scores(materialize(rating_preferences(spark, tables_dir)), reasons=True, best=recommend.DEFAULT_RECOMMENDATIONS)
    recs = recommend.top_recommendations(scores, recommend.DEFAULT_RECOMMENDATIONS, "because_movie_id", "because_rating", "share")
    movies = read_table(spark, tables_dir, "movies")
    title = lambda key, name: movies.select(F.col("movie_id").alias(key), F.col("title").alias(name))
    return (recs.join(title("movie_id", "title"), "movie_id", "left").join(title("because_movie_id", "because_title"), "because_movie_id", "left")
            .select("user_id", "rank", "movie_id", "title", "because_movie_id", "because_title", "because_rating", "share"))


def home_recommendations(spark: SparkSession, tables_dir: str, table_path: str | None = None,
                         n: int = recommend.DEFAULT_RECOMMENDATIONS) -> DataFrame:
    """``n`` unrated movies for every user: personal recommendations first, then the most rated movies.

    Also publishes one list per user as a serving table, which replaces its last version.
    """
    table_path = table_path or f"{run_dir(spark, 'home_recommendations')}/table"
    ratings = read_table(spark, tables_dir, "movie_ratings")
    prefs = materialize(recommend.rating_preferences(ratings))
    recs = materialize(recommend.top_recommendations(_scores(prefs, best=n), n))
    have = recs.groupBy("user_id").agg(F.count(F.lit(1)).cast("int").alias("have"))
    short = materialize(ratings.select("user_id").distinct().join(have, "user_id", "left")
                        .select("user_id", F.coalesce("have", F.lit(0)).alias("have")).filter(F.col("have") < n))
    ranking = materialize(shortlists.places(popularity.item_rating_counts(ratings)))
    seen = prefs.select("user_id", "movie_id").unionByName(recs.select("user_id", "movie_id"))
    popular = (shortlists.first_unseen(short.select("user_id", (n - F.col("have")).alias("n")), seen, ranking).join(short, "user_id")
               .select("user_id", (F.col("have") + F.col("turn")).cast("int").alias("rank"), "movie_id",
                       F.lit("popular").alias("reason"), F.lit(None).cast("double").alias("score")))
    rows = recs.select("user_id", "rank", "movie_id", F.lit("similar").alias("reason"), "score").unionByName(popular)
    titles = read_table(spark, tables_dir, "movies").select("movie_id", "title")
    rows = materialize(rows.join(titles, "movie_id", "left").select("user_id", "rank", "movie_id", "title", "reason", "score"))
    serving.publish(recommend.pack_ranked(rows, "user_id", "recommendations", "movie_id", "title", "reason", "score"), table_path)
    return rows


def recommendation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the catalog recommended to anyone and of users who got a recommendation."""
    prefs = materialize(rating_preferences(spark, tables_dir))
    recs = recommend.top_recommendations(_scores(prefs, best=recommend.DEFAULT_RECOMMENDATIONS), recommend.DEFAULT_RECOMMENDATIONS)
    return recommend.recommendation_coverage(recs, prefs, read_table(spark, tables_dir, "movies"))


def similar_items_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similar movies with titles and genres of the movie and of each neighbour."""
    movies = read_table(spark, tables_dir, "movies")
    return enrich.neighbours_with_details(similar_items_topk(spark, tables_dir), movies)


def user_recommendations_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's ranked recommendations with titles and genres."""
    movies = read_table(spark, tables_dir, "movies")
    recs = user_recommendations(spark, tables_dir)
    return enrich.recommendations_with_details(recs, movies)


def key_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendation rows of the users named in exported recommendation lists."""
    keys = requested_user_ids(read_table(spark, tables_dir, "export_lines"))
    scores = _scores(materialize(rating_preferences(spark, tables_dir)), keys.select("user_id"), best=recommend.DEFAULT_RECOMMENDATIONS)
    return recommend.top_recommendations(scores, recommend.DEFAULT_RECOMMENDATIONS)


def recommendations_export(spark: SparkSession, tables_dir: str, export_path: str | None = None) -> DataFrame:
    """Lines 'user<TAB>[movie:score,...]', one per user in rank order, written as text files."""
    export_path = export_path or f"{run_dir(spark, 'recommendations_export')}/lines"
    packed = recommend.pack_ranked(user_recommendations(spark, tables_dir),
                                   "user_id", "recommendations", "movie_id", "score")
    lines = packed.select("user_id", recommendation_list_line(F.col("user_id"),
                                                              F.col("recommendations")).alias("line"))
    lines = materialize(lines)
    text.write_lines(lines, export_path)
    return lines


def similarity_export(spark: SparkSession, tables_dir: str, export_path: str | None = None) -> DataFrame:
    """Lines 'movie<TAB>movie<TAB>similarity' for each movie's top neighbours, written as text files."""
    export_path = export_path or f"{run_dir(spark, 'similarity_export')}/lines"
    top = similar_items_topk(spark, tables_dir)
    lines = materialize(top.select("movie_id", "similar_movie_id",
                                   similarity_line(F.col("movie_id"), F.col("similar_movie_id"),
                                                   F.col("similarity")).alias("line")))
    text.write_lines(lines, export_path)
    return lines


def similar_items_job(spark: SparkSession, tables_dir: str, table_path: str | None = None,
                      export_path: str | None = None) -> DataFrame:
    """Publish each movie's 5 most similar movies as a keyed serving table.

    The neighbour rows are materialized once in the shared checkpoint folder,
    then packed into the serving table and, when ``export_path`` is given,
    written as tab-separated pair lines. Returns the published version.
    """
    table_path = table_path or f"{run_dir(spark, 'similar_items')}/table"
    top = materialize(similar_items_topk(spark, tables_dir))
    packed = recommend.pack_ranked(top, "movie_id", "neighbours", "similar_movie_id", "similarity")
    serving.publish(packed, table_path)
    if export_path:
        text.write_lines(top.select(similarity_line(F.col("movie_id"), F.col("similar_movie_id"),
                                                    F.col("similarity")).alias("line")), export_path)
    return serving.read_current(spark, table_path)


def user_recommendations_job(spark: SparkSession, tables_dir: str, table_path: str | None = None,
                             export_path: str | None = None) -> DataFrame:
    """Publish 6 recommended unseen movies per user as a keyed serving table.

    The preference matrix is materialized once and feeds both the similarity
    computation and the scoring; the 100-neighbour lists are materialized
    before scoring. Returns the published version.
    """
    table_path = table_path or f"{run_dir(spark, 'user_recommendations')}/table"
    prefs = materialize(rating_preferences(spark, tables_dir))
    neighbours = learned_neighbours(prefs)
    recs = recommend.top_recommendations(recommend.candidate_scores(prefs, neighbours, best=recommend.DEFAULT_RECOMMENDATIONS))
    packed = recommend.pack_ranked(recs, "user_id", "recommendations", "movie_id", "score")
    serving.publish(packed, table_path)
    current = serving.read_current(spark, table_path)
    if export_path:
        text.write_lines(current.select(recommendation_list_line(
            F.col("user_id"), F.col("recommendations")).alias("line")), export_path)
    return current


# Reference SQL (DuckDB) for the recommender stages, over tables registered as
# views under their own names. They restate the specification directly --
# window ranking, a self-join for pairs, explicit contingency arithmetic -- so
# they make an independent check of the Spark plans above.
PREFERENCES_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM (
  SELECT user_id, movie_id, rating, rated_at,
         row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) AS rn
  FROM movie_ratings
  WHERE rating IS NOT NULL AND rating >= 0.5 AND rating <= 5.0) t
WHERE rn = 1
"""

CAPPED_PREFERENCES_SQL = f"""
SELECT user_id, movie_id, rating, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, movie_id ASC) AS cap_rn
  FROM ({PREFERENCES_SQL}) p) c
WHERE cap_rn <= 500
"""

PAIR_COUNTS_SQL = f"""
WITH capped AS ({CAPPED_PREFERENCES_SQL}),
pairs AS (
  SELECT x.movie_id AS a, y.movie_id AS b, count(*) AS k
  FROM capped x JOIN capped y ON x.user_id = y.user_id AND x.movie_id <> y.movie_id
  GROUP BY 1, 2),
margins AS (SELECT movie_id, count(*) AS n FROM capped GROUP BY 1),
total AS (SELECT count(DISTINCT user_id) AS n FROM capped)
SELECT p.a, p.b, p.k, CAST(LEAST(ma.n, mb.n) AS DOUBLE) AS lo, CAST(GREATEST(ma.n, mb.n) AS DOUBLE) AS hi,
       ma.n AS na, mb.n AS nb, CAST(t.n AS DOUBLE) AS nn
FROM pairs p JOIN margins ma ON ma.movie_id = p.a JOIN margins mb ON mb.movie_id = p.b, total t
"""


def _xlnx(x: str) -> str:
    return f"(({x}) * ln(GREATEST({x}, 1.0)))"


_K = "CAST(k AS DOUBLE)"
_LLR_RAW = ("2.0 * (" + " + ".join([_xlnx(_K), _xlnx(f"lo - {_K}"), _xlnx(f"hi - {_K}"),
                                     _xlnx(f"nn - lo - hi + {_K}"), _xlnx("nn")])
            + " - " + " - ".join([_xlnx("lo"), _xlnx("nn - lo"), _xlnx("hi"), _xlnx("nn - hi")]) + ")")
LLR_SQL_EXPR = f"(CASE WHEN {_K} * nn = lo * hi THEN 0.0 ELSE GREATEST(0.0, {_LLR_RAW}) END)"

LLR_PAIRS_SQL = f"""
SELECT a, b, k, na, nb, llr,
       FLOOR(1000000.0 * llr / (1.0 + llr) + 0.5) AS w
FROM (SELECT *, {LLR_SQL_EXPR} AS llr FROM ({PAIR_COUNTS_SQL}) pc) s
"""

ITEM_COOCCURRENCE_SQL = f"""
SELECT a AS movie_id, b AS other_movie_id, k AS n_both FROM ({PAIR_COUNTS_SQL}) pc
"""

ITEM_LLR_SIMILARITY_SQL = f"""
SELECT a AS movie_id, b AS other_movie_id, k AS n_both, llr, w / 1000000.0 AS similarity
FROM ({LLR_PAIRS_SQL}) s
"""


def _topk_sql(source: str, weight: str, k: int, drop_zero: bool) -> str:
    where = f"WHERE {weight} > 0" if drop_zero else ""
    return f"""
SELECT a AS movie_id, CAST(rn AS INTEGER) AS rank, b AS similar_movie_id, {weight} AS weight FROM (
  SELECT a, b, {weight}, row_number() OVER (PARTITION BY a ORDER BY {weight} DESC, b ASC) AS rn
  FROM ({source}) s {where}) r
WHERE rn <= {k}
"""


SIMILAR_ITEMS_TOPK_SQL = f"""
SELECT movie_id, rank, similar_movie_id, weight / 1000000.0 AS similarity
FROM ({_topk_sql(LLR_PAIRS_SQL, 'w', 5, True)}) t
"""

JACCARD_SIMILAR_ITEMS_SQL = f"""
SELECT movie_id, rank, similar_movie_id, weight / 1000000.0 AS similarity
FROM ({_topk_sql(f"SELECT a, b, FLOOR(1000000.0 * CAST(k AS DOUBLE) / CAST(na + nb - k AS DOUBLE) + 0.5) AS jw FROM ({PAIR_COUNTS_SQL}) pc", 'jw', 5, False)}) t
"""

COOCCURRENCE_SIMILAR_ITEMS_SQL = f"""
SELECT movie_id, rank, similar_movie_id, weight AS n_both
FROM ({_topk_sql(f"SELECT a, b, k FROM ({PAIR_COUNTS_SQL}) pc", 'k', 5, False)}) t
"""

CANDIDATE_SCORES_SQL = f"""
WITH prefs AS ({PREFERENCES_SQL}),
nb AS ({_topk_sql(LLR_PAIRS_SQL, 'w', 100, True)}),
contrib AS (
  SELECT p.user_id, nb.similar_movie_id AS movie_id, nb.weight * p.rating AS wr, nb.weight AS w
  FROM prefs p JOIN nb ON nb.movie_id = p.movie_id),
agg AS (
  SELECT user_id, movie_id, SUM(wr) AS swr, SUM(w) AS sw, COUNT(*) AS support
  FROM contrib GROUP BY 1, 2)
SELECT a.user_id, a.movie_id, a.swr / a.sw AS score, a.support
FROM agg a
WHERE a.support >= 2
  AND NOT EXISTS (SELECT 1 FROM prefs p WHERE p.user_id = a.user_id AND p.movie_id = a.movie_id)
"""

USER_RECOMMENDATIONS_SQL = f"""
SELECT user_id, CAST(rn AS INTEGER) AS rank, movie_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id ASC) AS rn
  FROM ({CANDIDATE_SCORES_SQL}) c) r
WHERE rn <= 6
"""

SIMILAR_ITEMS_ENRICHED_SQL = f"""
SELECT t.movie_id, m1.title, m1.genres, t.rank, t.similar_movie_id,
       m2.title AS similar_title, m2.genres AS similar_genres, t.similarity
FROM ({SIMILAR_ITEMS_TOPK_SQL}) t
LEFT JOIN movies m1 ON m1.movie_id = t.movie_id
LEFT JOIN movies m2 ON m2.movie_id = t.similar_movie_id
"""

USER_RECOMMENDATIONS_ENRICHED_SQL = f"""
SELECT r.user_id, r.rank, r.movie_id, r.score, m.title, m.genres
FROM ({USER_RECOMMENDATIONS_SQL}) r LEFT JOIN movies m ON m.movie_id = r.movie_id
"""

KEY_LOOKUP_SQL = f"""
SELECT r.* FROM ({USER_RECOMMENDATIONS_SQL}) r
WHERE r.user_id IN (
  SELECT TRY_CAST(trim(split_part(line, chr(9), 1), ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT)
  FROM export_lines WHERE export_kind = 'user_lists' AND strpos(line, chr(9)) > 0)
"""

SIMILARITY_EXPORT_SQL = f"""
SELECT movie_id, similar_movie_id,
       CAST(movie_id AS VARCHAR) || chr(9) || CAST(similar_movie_id AS VARCHAR) || chr(9)
         || printf('%.6f', similarity) AS line
FROM ({SIMILAR_ITEMS_TOPK_SQL}) t
"""

RECOMMENDATIONS_EXPORT_SQL = f"""
SELECT user_id,
       CAST(user_id AS VARCHAR) || chr(9) || '[' ||
       string_agg(CAST(movie_id AS VARCHAR) || ':' || CAST(score AS VARCHAR), ',' ORDER BY rank) || ']' AS line
FROM ({USER_RECOMMENDATIONS_SQL}) r GROUP BY user_id
"""

SIMILAR_ITEMS_JOB_SQL = f"""
SELECT movie_id,
       list({{'rank': rank, 'similar_movie_id': similar_movie_id, 'similarity': similarity}} ORDER BY rank)
         AS neighbours
FROM ({SIMILAR_ITEMS_TOPK_SQL}) t GROUP BY movie_id
"""

USER_RECOMMENDATIONS_JOB_SQL = f"""
SELECT user_id,
       list({{'rank': rank, 'movie_id': movie_id, 'score': score}} ORDER BY rank) AS recommendations
FROM ({USER_RECOMMENDATIONS_SQL}) r GROUP BY user_id
"""


def matrix_factorization_recommendations(spark: SparkSession, tables_dir: str, n: int = 6) -> DataFrame:
    """The ``n`` best unrated movies per user by an ALS latent-factor model of the preferences."""
    from flickwise.operators import factorization

    prefs = materialize(rating_preferences(spark, tables_dir))
    model = factorization.train_als(prefs)
    return factorization.factor_recommendations(model, prefs, n)


RECOMMENDATION_COVERAGE_SQL = f"""
WITH recs AS ({USER_RECOMMENDATIONS_SQL}),
prefs AS ({PREFERENCES_SQL}),
c AS (
  SELECT (SELECT count(DISTINCT movie_id) FROM movies) AS catalog_movies,
         (SELECT count(DISTINCT movie_id) FROM recs) AS recommended_movies,
         (SELECT count(DISTINCT movie_id) FROM recs
          WHERE movie_id IN (SELECT movie_id FROM movies)) AS recommended_catalog_movies,
         (SELECT count(DISTINCT user_id) FROM prefs) AS users,
         (SELECT count(DISTINCT user_id) FROM recs) AS users_with_recommendations)
SELECT catalog_movies, recommended_movies, recommended_catalog_movies, users, users_with_recommendations,
       recommended_catalog_movies / catalog_movies AS movie_coverage,
       users_with_recommendations / users AS user_coverage
FROM c
"""

RECOMMENDATION_REASONS_SQL = f"""
WITH prefs AS ({PREFERENCES_SQL}),
nb AS ({_topk_sql(LLR_PAIRS_SQL, 'w', 100, True)}),
parts AS (
  SELECT r.user_id, r.rank, r.movie_id, p.movie_id AS because_movie_id, p.rating AS because_rating, nb.weight * p.rating AS part
  FROM ({USER_RECOMMENDATIONS_SQL}) r JOIN prefs p ON p.user_id = r.user_id
  JOIN nb ON nb.movie_id = p.movie_id AND nb.similar_movie_id = r.movie_id),
best AS (
  SELECT *, part / SUM(part) OVER (PARTITION BY user_id, movie_id) AS share,
         row_number() OVER (PARTITION BY user_id, movie_id ORDER BY part DESC, because_movie_id) AS rn FROM parts)
SELECT b.user_id, b.rank, b.movie_id, m.title, b.because_movie_id, o.title AS because_title, b.because_rating, b.share
FROM best b LEFT JOIN movies m ON m.movie_id = b.movie_id LEFT JOIN movies o ON o.movie_id = b.because_movie_id
WHERE rn = 1
"""

HOME_RECOMMENDATIONS_SQL = f"""
WITH recs AS ({USER_RECOMMENDATIONS_SQL}),
prefs AS ({PREFERENCES_SQL}),
counts AS (SELECT movie_id, count(*) AS n FROM movie_ratings GROUP BY movie_id),
choices AS (
  SELECT user_id, 0 AS turn, rank AS place, movie_id, 'similar' AS reason, score FROM recs
  UNION ALL
  SELECT u.user_id, 1, row_number() OVER (PARTITION BY u.user_id ORDER BY c.n DESC, c.movie_id), c.movie_id, 'popular', NULL
  FROM (SELECT DISTINCT user_id FROM movie_ratings) u CROSS JOIN counts c
  WHERE NOT EXISTS (SELECT 1 FROM prefs p WHERE p.user_id = u.user_id AND p.movie_id = c.movie_id)
    AND NOT EXISTS (SELECT 1 FROM recs r WHERE r.user_id = u.user_id AND r.movie_id = c.movie_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY turn, place) AS rank FROM choices)
SELECT r.user_id, CAST(r.rank AS INTEGER) AS rank, r.movie_id, m.title, r.reason, r.score
FROM ranked r LEFT JOIN movies m ON m.movie_id = r.movie_id WHERE r.rank <= 6
"""
