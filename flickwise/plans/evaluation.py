"""Judging recommenders: against what users rated next, and against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flickwise.functions.text import integer_or_null
from flickwise.operators import evaluation, recommend, shortlists
from flickwise.plans.recommendations import PREFERENCES_SQL, USER_RECOMMENDATIONS_SQL, learned_neighbours, rating_preferences
from flickwise.session import materialize
from flickwise.sources import exports
from flickwise.sources.tables import read_table


def recommender_evaluation(spark: SparkSession, tables_dir: str, n: int = recommend.DEFAULT_RECOMMENDATIONS) -> DataFrame:
    """How often is each user's latest movie among ``n`` recommendations, and among the most rated movies?

    Neighbours, scores and popularity come from the preferences without the held-out ones.
    """
    training, held = map(materialize, evaluation.hold_out_latest(materialize(rating_preferences(spark, tables_dir))))
    tested = training.join(held.select("user_id"), "user_id", "left_semi")
    recs = recommend.top_recommendations(recommend.candidate_scores(tested, learned_neighbours(training), best=n), n)
    counts = recommend.item_user_counts(training).withColumnRenamed("n_users", "rating_count")
    ranking = materialize(shortlists.places(counts))
    popular = evaluation.ranks_in_shared_ranking(held, tested, ranking, n)
    return (evaluation.rank_metrics(evaluation.ranks_in_lists(held, recs), "item_based")
            .unionByName(evaluation.rank_metrics(popular, "most_rated")))


def recommender_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far do an external recommender's exported lists agree with the project's own, user by user?

    User and movie ids are compared as whole numbers; others are left out.
    """
    lines = read_table(spark, tables_dir, "export_lines")
    elements, _ = exports.parse_user_lists(lines)
    newest = exports.latest_user_lines(lines).select("file_name", "line_no")
    exported = (elements.join(newest, ["file_name", "line_no"], "left_semi")
                .select(integer_or_null(F.col("user_id")).alias("user_id"), integer_or_null(F.col("movie_id")).alias("movie_id"))
                .filter(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()))
    prefs = materialize(rating_preferences(spark, tables_dir))
    own = materialize(recommend.top_recommendations(recommend.candidate_scores(prefs, learned_neighbours(prefs), best=recommend.DEFAULT_RECOMMENDATIONS)))
    return evaluation.list_agreement(materialize(exported), own, prefs)


# Reference SQL (DuckDB) over tables registered as views under their names. Inside
# it, movie_ratings stands for the training data, so all other SQL applies to these.
RECOMMENDER_EVALUATION_SQL = f"""
WITH every AS ({PREFERENCES_SQL}),
numbered AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, movie_id DESC) AS back,
                    count(*) OVER (PARTITION BY user_id) AS n FROM every),
held AS (SELECT user_id, movie_id FROM numbered WHERE n > 1 AND back = 1),
movie_ratings AS (SELECT user_id, movie_id, rating, rated_at FROM numbered WHERE NOT (n > 1 AND back = 1)),
recs AS ({USER_RECOMMENDATIONS_SQL}),
counts AS (SELECT movie_id, count(*) AS c FROM movie_ratings GROUP BY movie_id),
popular AS (
  SELECT h.user_id, c.movie_id, row_number() OVER (PARTITION BY h.user_id ORDER BY c.c DESC, c.movie_id) AS rank
  FROM held h CROSS JOIN counts c
  WHERE NOT EXISTS (SELECT 1 FROM movie_ratings p WHERE p.user_id = h.user_id AND p.movie_id = c.movie_id)),
lists AS (SELECT 'item_based' AS recommender, user_id, movie_id, rank FROM recs
          UNION ALL SELECT 'most_rated', user_id, movie_id, rank FROM popular WHERE rank <= 6)
SELECT k.recommender, count(h.user_id) AS users_tested, count(l.rank) AS hits,
       count(l.rank) / NULLIF(count(h.user_id), 0) AS hit_rate,
       sum(CASE WHEN h.user_id IS NOT NULL THEN COALESCE(1.0 / l.rank, 0) END) / NULLIF(count(h.user_id), 0) AS mean_reciprocal_rank
FROM (VALUES ('item_based'), ('most_rated')) k(recommender) LEFT JOIN held h ON true
LEFT JOIN lists l ON l.recommender = k.recommender AND l.user_id = h.user_id AND l.movie_id = h.movie_id
GROUP BY k.recommender
"""

_WS = "' ' || chr(9) || chr(13) || chr(10)"
RECOMMENDER_AGREEMENT_SQL = f"""
WITH lines AS (
  SELECT file_name, line_no, trim(split_part(line, chr(9), 1), {_WS}) AS user_text,
         trim(substr(line, strpos(line, chr(9)) + 1), {_WS}) AS body
  FROM export_lines WHERE export_kind = 'user_lists' AND strpos(line, chr(9)) > 0),
newest AS (
  SELECT *, row_number() OVER (PARTITION BY user_text ORDER BY file_name DESC, line_no DESC) AS rn
  FROM lines WHERE body LIKE '[%' AND body LIKE '%]' AND length(body) > 1),
entries AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(user_text, '[+-]?[0-9]+') THEN TRY_CAST(user_text AS BIGINT) END AS user_id,
         trim(split_part(trim(e, {_WS}), ':', 1), {_WS}) AS movie_text
  FROM (SELECT user_text, unnest(string_split(substr(body, 2, length(body) - 2), ',')) AS e FROM newest WHERE rn = 1) x),
exported AS (
  SELECT DISTINCT user_id, TRY_CAST(movie_text AS BIGINT) AS movie_id FROM entries
  WHERE user_id IS NOT NULL AND regexp_full_match(movie_text, '[+-]?[0-9]+') AND TRY_CAST(movie_text AS BIGINT) IS NOT NULL),
own AS ({USER_RECOMMENDATIONS_SQL}),
prefs AS ({PREFERENCES_SQL}),
pairs AS (
  SELECT COALESCE(e.user_id, o.user_id) AS user_id, e.movie_id IS NOT NULL AS in_export, o.movie_id IS NOT NULL AS in_own,
         EXISTS (SELECT 1 FROM prefs p WHERE p.user_id = e.user_id AND p.movie_id = e.movie_id) AS is_rated
  FROM exported e FULL OUTER JOIN own o ON o.user_id = e.user_id AND o.movie_id = e.movie_id)
SELECT user_id, count(*) FILTER (in_export) AS exported_count, count(*) FILTER (in_own) AS own_count,
       count(*) FILTER (in_export AND in_own) AS common_count, count(*) FILTER (is_rated) AS rated_count,
       count(*) FILTER (in_export AND in_own) / count(*) AS agreement
FROM pairs GROUP BY user_id
"""
