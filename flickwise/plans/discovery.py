"""Lists for visitors and new movies, what people search for, and how served lists were taken up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flickwise.functions.text import trim_ws
from flickwise.operators import catalog, discovery, recommend
from flickwise.plans import imports, streams
from flickwise.plans.catalog import CATALOG_UPSERT_SQL
from flickwise.plans.recommendations import LLR_PAIRS_SQL, PREFERENCES_SQL, _topk_sql, learned_neighbours, rating_preferences
from flickwise.session import materialize, run_dir
from flickwise.sinks import serving
from flickwise.sources import events as ev
from flickwise.sources import text as lines_src
from flickwise.sources.tables import read_table

SEARCH_TOPIC = "search-queries"


def _published(rows: DataFrame, key: str, table_path: str | None, name: str, *fields: str) -> DataFrame:
    """Publish one list per key as a serving table and return the rows."""
    rows = materialize(rows)
    serving.publish(recommend.pack_ranked(rows, key, "recommendations", *fields), table_path or f"{run_dir(rows.sparkSession, name)}/table")
    return rows


def visitor_recommendations(spark: SparkSession, tables_dir: str, table_path: str | None = None,
                            n: int = recommend.DEFAULT_RECOMMENDATIONS) -> DataFrame:
    """``n`` movies for each web visitor, similar to those they played; published as one list per visitor."""
    parsed = imports.weblog_parse(spark, tables_dir)
    prefs = materialize(rating_preferences(spark, tables_dir))
    known = read_table(spark, tables_dir, "movie_ratings").select("movie_id").distinct()
    played = (parsed.filter((F.lower(trim_ws(F.col("c12"))) == "play_start") & (F.col("c1") != ""))
              .select(F.col("c1").alias("visitor_id"), F.col("c10").alias("_text")).distinct()
              .join(known.withColumn("_text", F.col("movie_id").cast("string")), "_text").select("visitor_id", "movie_id"))
    rows = discovery.similar_to_played(materialize(played), learned_neighbours(prefs), n)
    return _published(rows, "visitor_id", table_path, "visitor_recommendations", "movie_id", "score")


def new_movie_recommendations(spark: SparkSession, tables_dir: str, table_path: str | None = None,
                              n: int = recommend.DEFAULT_RECOMMENDATIONS) -> DataFrame:
    """``n`` catalog movies for each user that nobody has rated yet, by shared genres; published as one list per user."""
    movies = materialize(catalog.apply_catalog_changes(read_table(spark, tables_dir, "movies"), read_table(spark, tables_dir, "movie_updates")))
    rows = discovery.unrated_by_genre(materialize(rating_preferences(spark, tables_dir)), movies, n)
    rows = rows.join(movies.select("movie_id", "title"), "movie_id").select("user_id", "rank", "movie_id", "title", "score", "support")
    return _published(rows, "user_id", table_path, "new_movie_recommendations", "movie_id", "title", "score", "support")


def search_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What people search for, how often, and how many catalog titles match."""
    messages = read_table(spark, tables_dir, "topic_messages").filter(F.col("topic") == SEARCH_TOPIC)
    searches = lines_src.decoded_messages(lines_src.distinct_positions(messages))
    return discovery.search_demand(searches, read_table(spark, tables_dir, "movies"))


def recommendation_uptake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per list position, how many served recommendations there were and how many the user then rated.

    Only the latest event of a user and movie matters: it is later than the offer if any is.
    """
    fetched = read_table(spark, tables_dir, "row_documents").select("doc_id", "fetched_at")
    offers = (imports.row_export_user_lists(spark, tables_dir).filter((F.col("user_id") != "") & (F.col("movie_id") != ""))
              .select("doc_id", "position", "user_id", "movie_id").join(fetched, "doc_id"))
    events = ev.accepted_events(ev.parse_events(read_table(spark, tables_dir, "rating_events")))
    latest = events.groupBy("user_id", "movie_id").agg(F.max(F.coalesce("event_time", "received_at")).alias("_latest"))
    return (offers.join(latest, ["user_id", "movie_id"], "left").groupBy("position")
            .agg(F.count(F.lit(1)).alias("offer_count"), F.count_if(F.col("_latest") > F.col("fetched_at")).alias("taken_count"))
            .withColumn("uptake", F.col("taken_count") / F.col("offer_count")))


def ratings_consolidate(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One current rating per user and movie from the application's log, ratings files and live events.

    Written to ``<out>/ratings`` for the recommender jobs; lines and events that cannot be
    used go to ``<out>/rejected_lines`` and ``<out>/rejected_events`` with the reason.
    """
    out_dir = out_dir or run_dir(spark, "ratings_consolidate")
    from_files, bad_lines = lines_src.parse_rating_lines(read_table(spark, tables_dir, "rating_lines"), timed=True)
    parsed = ev.parse_events(ev.distinct_events(read_table(spark, tables_dir, "rating_events")))
    from_events = ev.accepted_events(parsed).withColumn("rated_at", F.coalesce("event_time", "received_at"))
    whole = lambda column: F.when(F.col(column).rlike("^[0-9]+$"), F.col(column).try_cast("bigint"))
    no_id = whole("user_id").isNull() | whole("movie_id").isNull()
    unusable = F.when(no_id, "id_not_a_number").when(~F.coalesce(F.col("rating").between(0.5, 5.0), F.lit(False)), "no_valid_rating")
    bad_lines.select("file_name", "line_no", "reason").unionByName(
        from_files.select("file_name", "line_no", unusable.alias("reason")).filter("reason is not null")
    ).write.mode("errorifexists").parquet(f"{out_dir}/rejected_lines")
    ev.rejected_events(parsed).select("event_id", "reason").unionByName(
        from_events.select("event_id", unusable.alias("reason")).filter("reason is not null")
    ).write.mode("errorifexists").parquet(f"{out_dir}/rejected_events")
    typed = lambda rows: rows.filter(unusable.isNull()).select(whole("user_id").alias("user_id"), whole("movie_id").alias("movie_id"), "rating", "rated_at")
    log = read_table(spark, tables_dir, "movie_ratings").select("user_id", "movie_id", "rating", "rated_at")
    merged = recommend.merged_feeds({"log": log, "file": typed(from_files), "stream": typed(from_events)})
    merged.write.mode("errorifexists").parquet(f"{out_dir}/ratings")
    return spark.read.schema(merged.schema).parquet(f"{out_dir}/ratings")


# Reference SQL (DuckDB) over tables registered as views under their names.
VISITOR_RECOMMENDATIONS_SQL = f"""
WITH played AS (
  SELECT DISTINCT w.c1 AS visitor_id, r.movie_id FROM ({imports.WEBLOG_PARSE_SQL}) w
  JOIN (SELECT DISTINCT movie_id FROM movie_ratings) r ON CAST(r.movie_id AS VARCHAR) = w.c10
  WHERE lower(trim(w.c12, ' ' || chr(9) || chr(13) || chr(10))) = 'play_start' AND w.c1 <> ''),
nb AS ({_topk_sql(LLR_PAIRS_SQL, 'w', 100, True)}),
votes AS (SELECT p.visitor_id, nb.similar_movie_id AS movie_id, sum(nb.weight) AS w FROM played p JOIN nb ON nb.movie_id = p.movie_id GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY visitor_id ORDER BY w DESC, movie_id) AS rank FROM votes v
           WHERE NOT EXISTS (SELECT 1 FROM played p WHERE p.visitor_id = v.visitor_id AND p.movie_id = v.movie_id))
SELECT visitor_id, CAST(rank AS INTEGER) AS rank, movie_id, w / 1000000.0 AS score FROM ranked WHERE rank <= 6
"""

NEW_MOVIE_RECOMMENDATIONS_SQL = f"""
WITH catalog AS ({CATALOG_UPSERT_SQL}),
prefs AS ({PREFERENCES_SQL}),
genre AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS g FROM catalog WHERE genres <> '(no genres listed)'),
shared AS (
  SELECT n.movie_id AS new_id, o.movie_id, count(*) AS w
  FROM genre n JOIN genre o ON o.g = n.g AND n.g <> '' WHERE n.movie_id NOT IN (SELECT movie_id FROM prefs) GROUP BY ALL),
scores AS (
  SELECT p.user_id, s.new_id AS movie_id, sum(s.w * p.rating) / sum(s.w) AS score, count(*) AS support
  FROM prefs p JOIN shared s ON s.movie_id = p.movie_id GROUP BY ALL HAVING count(*) >= 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank FROM scores)
SELECT r.user_id, CAST(r.rank AS INTEGER) AS rank, r.movie_id, c.title, r.score, r.support
FROM ranked r JOIN catalog c ON c.movie_id = r.movie_id WHERE r.rank <= 6
"""

SEARCH_DEMAND_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", TRY(decode(value)) AS value FROM topic_messages WHERE topic = 'search-queries'),
q AS (SELECT regexp_extract_all(lower(value), '[\\p{L}\\p{M}\\p{Nd}]+') AS words FROM m),
n AS (SELECT words, count(*) AS search_count FROM q WHERE len(words) > 0 GROUP BY words),
t AS (SELECT regexp_extract_all(lower(title), '[\\p{L}\\p{M}\\p{Nd}]+') AS title FROM movies)
SELECT array_to_string(words, ' ') AS query, search_count, (SELECT count(*) FROM t WHERE list_has_all(t.title, n.words)) AS match_count FROM n
"""

RECOMMENDATION_UPTAKE_SQL = f"""
SELECT o.position, count(*) AS offer_count, count(*) FILTER (taken) AS taken_count, count(*) FILTER (taken) / count(*) AS uptake
FROM (SELECT o.position, EXISTS (
        SELECT 1 FROM ({streams.PARSED_EVENTS_SQL}) e WHERE e.user_id = o.user_id AND e.movie_id = o.movie_id
        AND COALESCE(e.event_time, e.received_at) > d.fetched_at) AS taken
      FROM ({imports.ROW_EXPORT_USER_LISTS_SQL}) o JOIN row_documents d ON d.doc_id = o.doc_id
      WHERE o.user_id <> '' AND o.movie_id <> '') o GROUP BY o.position
"""

_WS = "' ' || chr(9) || chr(13) || chr(10)"
RATINGS_CONSOLIDATE_SQL = f"""
WITH p AS (SELECT list_transform(regexp_split_to_array(line, '[:,]+'), lambda x: trim(x, {_WS})) AS f FROM rating_lines),
texts AS (
  SELECT 2 AS k, f[1] AS u, f[2] AS m, CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(f[3] AS DOUBLE) END AS rating,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) BETWEEN 0 AND 253402300799
              THEN to_timestamp(TRY_CAST(f[4] AS BIGINT)) END AS rated_at FROM p
  UNION ALL SELECT 3, user_id, movie_id, rating, COALESCE(event_time, received_at) FROM ({streams.PARSED_EVENTS_SQL}) e),
feeds AS (
  SELECT 1 AS k, user_id, movie_id, rating, rated_at FROM movie_ratings
  UNION ALL SELECT k, TRY_CAST(u AS BIGINT), TRY_CAST(m AS BIGINT), rating, rated_at FROM texts
  WHERE regexp_full_match(u, '[0-9]+') AND regexp_full_match(m, '[0-9]+') AND rated_at IS NOT NULL),
valid AS (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC, k) AS rn
          FROM feeds WHERE rating BETWEEN 0.5 AND 5 AND user_id IS NOT NULL AND movie_id IS NOT NULL)
SELECT v.user_id, v.movie_id, v.rating, v.rated_at, ['log', 'file', 'stream'][v.k] AS feed, CAST(c.n AS INTEGER) AS feed_count
FROM valid v JOIN (SELECT user_id, movie_id, count(DISTINCT k) AS n FROM valid GROUP BY ALL) c USING (user_id, movie_id) WHERE v.rn = 1
"""
