"""Streaming jobs run over a folder of tables, returning what they wrote.

Each public function takes ``(spark, tables_dir)``, reads the raw table's
files as a stream, processes all available input in micro-batches
(``availableNow``), waits for the query to finish, and returns the result
read back from the job's output. A live deployment starts the same jobs from
``flickwise.streaming.jobs`` with the 2-second trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flickwise.plans import recommendations
from flickwise.session import materialize, run_dir, table_path
from flickwise.sources.tables import read_table, stream_table
from flickwise.streaming import jobs, live, logs

DEFAULT_TOPICS = "reviews,comments"


def _events(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The event table as a stream; all available files make one batch unless their number is limited."""
    return stream_table(spark, table_path(tables_dir, "rating_events"), "rating_events", max_files_per_trigger)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_parse_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rating records, one per event id; unreadable bodies go to quarantine."""
    base = run_dir(spark, "stream_parse_events")
    _run(jobs.parse_events_stream(_events(spark, tables_dir), f"{base}/out", f"{base}/checkpoint",
                                  available_now=True))
    return logs.read_log(spark, f"{base}/out/events", jobs.ACCEPTED_EVENTS).drop(logs.BATCH_ID).distinct()


def stream_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted distinct events per movie within each micro-batch."""
    base = run_dir(spark, "stream_item_counts")
    _run(jobs.item_counts_stream(_events(spark, tables_dir), f"{base}/counts", f"{base}/checkpoint",
                                 available_now=True))
    return logs.read_log(spark, f"{base}/counts", jobs.ITEM_COUNTS).select(
        logs.BATCH_ID, "movie_id", "rating_count")


def stream_latest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each movie's event count in the last micro-batch in which it appeared."""
    base = run_dir(spark, "stream_latest_counts")
    _run(jobs.item_counts_stream(_events(spark, tables_dir), f"{base}/counts", f"{base}/checkpoint",
                                 available_now=True))
    return logs.latest_per_key(logs.read_log(spark, f"{base}/counts", jobs.ITEM_COUNTS),
                               ["movie_id"], ["rating_count"])


def stream_console_preview(spark: SparkSession, tables_dir: str, rows: int = 10) -> DataFrame:
    """Print the first rows of each micro-batch's counts while counting; return the counts."""
    base = run_dir(spark, "stream_console_preview")
    _run(jobs.item_counts_stream(_events(spark, tables_dir), f"{base}/counts", f"{base}/checkpoint",
                                 available_now=True, console_rows=rows))
    return logs.read_log(spark, f"{base}/counts", jobs.ITEM_COUNTS).select(
        logs.BATCH_ID, "movie_id", "rating_count")


def _running_totals(spark: SparkSession, tables_dir: str, stored: DataFrame | None, name: str) -> DataFrame:
    base = run_dir(spark, name)
    _run(jobs.running_counts_stream(_events(spark, tables_dir), f"{base}/out", f"{base}/checkpoint",
                                    stored=stored, available_now=True))
    log = logs.read_log(spark, f"{base}/out/totals", jobs.TOTALS)
    return logs.latest_per_key(log, ["movie_id"], ["rating_count", "updated_at"])


def stream_running_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time accepted distinct events per movie, from the stream alone."""
    return _running_totals(spark, tables_dir, None, "stream_running_counts").select("movie_id", "rating_count")


def streaming_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored live totals plus the stream's accepted distinct events, per movie."""
    stored = read_table(spark, tables_dir, "realtime_totals")
    return _running_totals(spark, tables_dir, stored, "streaming_popularity").select("movie_id", "rating_count")


def top_items_realtime(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` movies with the most live ratings after the stream, with titles."""
    totals = streaming_popularity(spark, tables_dir)
    order = [F.col("rating_count").desc(), F.col("movie_id").asc()]
    top = totals.orderBy(*order).limit(n)
    ranked = top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                        "movie_id", "rating_count")
    catalog = read_table(spark, tables_dir, "movies").select(
        F.col("movie_id").cast("string").alias("_mid"), "title", "genres")
    return (ranked.join(catalog, ranked["movie_id"] == catalog["_mid"], "left")
            .select("rank", "movie_id", "rating_count", "title", "genres"))


def live_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendations of all users with new rating events, as they stand after the stream."""
    base = run_dir(spark, "live_recommendations")
    prefs = materialize(recommendations.rating_preferences(spark, tables_dir))
    _run(live.live_recommendations_stream(_events(spark, tables_dir), prefs, recommendations.learned_neighbours(prefs),
                                          f"{base}/out", f"{base}/checkpoint", available_now=True))
    return live.live_lists(spark, f"{base}/out").select("user_id", F.inline("recommendations"))


def ratings_files_take_in(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Take in the ratings files that have arrived in ``path`` since the last run; return all current ratings.

    Give a lasting ``out_dir`` to go on where the last run ended.
    """
    out_dir = out_dir or run_dir(spark, "ratings_files")
    _run(live.ratings_files_stream(live.rating_file_lines(spark, path), f"{out_dir}/table", f"{out_dir}/checkpoint",
                                   available_now=True))
    return live.current_file_ratings(spark, f"{out_dir}/table")


def stream_event_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events received in each micro-batch, with the message 'Received N flume events.'."""
    base = run_dir(spark, "stream_event_count")
    _run(jobs.event_count_stream(_events(spark, tables_dir), f"{base}/counts", f"{base}/checkpoint",
                                 available_now=True))
    return logs.read_log(spark, f"{base}/counts", jobs.EVENT_COUNTS).select(
        logs.BATCH_ID, "event_count", "message")


def stream_archive(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive distinct raw events beside the live counts; return the archive as batch jobs read it back.

    Two queries with their own checkpoints take every event: one copies it to
    ``<out>/archive``, one keeps the running counts in ``<out>/live``.
    """
    base = out_dir or run_dir(spark, "stream_archive")
    counting = jobs.running_counts_stream(_events(spark, tables_dir), f"{base}/live", f"{base}/live_checkpoint",
                                          available_now=True)
    archive = jobs.archive_stream(_events(spark, tables_dir), f"{base}/archive", f"{base}/archive_checkpoint",
                                  available_now=True)
    _run(counting)
    _run(archive)
    return spark.read.parquet(f"{base}/archive").select("event_id", "received_at", "body")


def stream_windowed_counts(spark: SparkSession, tables_dir: str, window: str = "1 hour") -> DataFrame:
    """Distinct accepted events per movie and hour of event time, late events included."""
    base = run_dir(spark, "stream_windowed_counts")
    _run(jobs.windowed_counts_stream(_events(spark, tables_dir), f"{base}/windows", f"{base}/checkpoint",
                                     window=window, available_now=True))
    return jobs.windowed_counts(spark, f"{base}/windows")


def stream_multi_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the live counting and the archive side by side; return the all-time totals.

    One query prints each batch's counts and writes the totals and latest-count
    logs; a second query with its own checkpoint archives every raw event.
    """
    base = run_dir(spark, "stream_multi_sink")
    counting = jobs.multi_sink_stream(_events(spark, tables_dir), f"{base}/out", f"{base}/checkpoint",
                                      latest=True, available_now=True)
    archive = jobs.archive_stream(_events(spark, tables_dir), f"{base}/archive", f"{base}/archive_checkpoint",
                                  available_now=True)
    _run(counting)
    _run(archive)
    log = logs.read_log(spark, f"{base}/out/totals", jobs.ITEM_COUNTS)
    return log.groupBy("movie_id").agg(F.sum("rating_count").cast("bigint").alias("rating_count"))


def stream_field_counts(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Web log lines per event name within each micro-batch of the log stream."""
    base = run_dir(spark, "stream_field_counts")
    lines = stream_table(spark, table_path(tables_dir, "weblog_lines"), "weblog_lines", max_files_per_trigger)
    _run(jobs.field_counts_stream(lines, f"{base}/out", f"{base}/checkpoint", available_now=True))
    return logs.read_log(spark, f"{base}/out/counts", jobs.FIELD_COUNTS).select(
        logs.BATCH_ID, "key", "line_count")


def _messages(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, table_path(tables_dir, "topic_messages"), "topic_messages", max_files_per_trigger)


def stream_topic_filter(spark: SparkSession, tables_dir: str, topics: str = DEFAULT_TOPICS) -> DataFrame:
    """Subscribed messages, each position once, with key and value as text."""
    base = run_dir(spark, "stream_topic_filter")
    _run(jobs.topic_filter_stream(_messages(spark, tables_dir), topics.split(","), f"{base}/out",
                                  f"{base}/checkpoint", available_now=True))
    return spark.read.parquet(f"{base}/out").select("topic", "partition", "offset", "key", "value")


def stream_word_count(spark: SparkSession, tables_dir: str, topics: str = DEFAULT_TOPICS) -> DataFrame:
    """All-time counts of space-separated words in subscribed messages."""
    base = run_dir(spark, "stream_word_count")
    _run(jobs.word_count_stream(_messages(spark, tables_dir), topics.split(","), f"{base}/counts",
                                f"{base}/checkpoint", available_now=True))
    log = logs.read_log(spark, f"{base}/counts", jobs.WORD_COUNTS)
    return logs.latest_per_key(log, ["word"], ["word_count"]).select("word", "word_count")


# Reference SQL (DuckDB) over tables registered as views under their names.
_WS = "' ' || chr(9) || chr(13) || chr(10)"
_DECIMAL_RE = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"

PARSED_EVENTS_SQL = f"""
WITH d AS (SELECT DISTINCT event_id, received_at, body FROM rating_events),
t AS (SELECT event_id, received_at, TRY(decode(body)) AS txt FROM d),
f AS (SELECT event_id, received_at, list_transform(string_split(txt, ','), lambda x: trim(x, {_WS})) AS p
      FROM t WHERE txt IS NOT NULL)
SELECT event_id, received_at, p[1] AS user_id, p[2] AS movie_id,
       CASE WHEN regexp_full_match(p[3], {_DECIMAL_RE}) THEN CAST(p[3] AS DOUBLE) END AS rating,
       CASE WHEN regexp_full_match(p[4], '[+-]?[0-9]+') THEN to_timestamp(CAST(p[4] AS BIGINT)) END AS event_time
FROM f WHERE len(p) >= 2 AND p[2] <> ''
"""

STREAM_RUNNING_COUNTS_SQL = f"""
SELECT movie_id, count(*) AS rating_count FROM ({PARSED_EVENTS_SQL}) e GROUP BY movie_id
"""

STREAMING_POPULARITY_SQL = f"""
SELECT COALESCE(t.movie_id, e.movie_id) AS movie_id,
       COALESCE(t.rating_count, 0) + COALESCE(e.rating_count, 0) AS rating_count
FROM realtime_totals t FULL OUTER JOIN ({STREAM_RUNNING_COUNTS_SQL}) e ON e.movie_id = t.movie_id
"""

TOP_ITEMS_REALTIME_SQL = f"""
SELECT r.rank, r.movie_id, r.rating_count, m.title, m.genres FROM (
  SELECT CAST(row_number() OVER (ORDER BY rating_count DESC, movie_id ASC) AS INTEGER) AS rank, movie_id, rating_count
  FROM ({STREAMING_POPULARITY_SQL}) s ORDER BY rating_count DESC, movie_id ASC LIMIT 10) r
LEFT JOIN movies m ON CAST(m.movie_id AS VARCHAR) = r.movie_id
"""

STREAM_WINDOWED_COUNTS_SQL = f"""
WITH e AS ({PARSED_EVENTS_SQL}),
t AS (SELECT movie_id, time_bucket(INTERVAL 1 HOUR, event_time) AS window_start
      FROM e WHERE event_time IS NOT NULL)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, movie_id, count(*) AS rating_count
FROM t
GROUP BY window_start, movie_id
"""

STREAM_ARCHIVE_SQL = """
SELECT DISTINCT event_id, received_at, body FROM rating_events
"""

STREAM_TOPIC_FILTER_SQL = """
SELECT DISTINCT topic, "partition", "offset", TRY(decode(key)) AS key, TRY(decode(value)) AS value
FROM topic_messages WHERE topic IN ('reviews', 'comments')
"""

STREAM_WORD_COUNT_SQL = f"""
WITH m AS ({STREAM_TOPIC_FILTER_SQL}),
t AS (SELECT CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                  ELSE string_split(rtrim(value, ' '), ' ') END AS toks FROM m)
SELECT word, count(*) AS word_count FROM (SELECT unnest(toks) AS word FROM t) w GROUP BY word
"""

LIVE_RECOMMENDATIONS_SQL = f"""
WITH events AS (
  SELECT CAST(user_id AS BIGINT) AS user_id, CAST(movie_id AS BIGINT) AS movie_id, rating,
         COALESCE(event_time, received_at) AS rated_at
  FROM ({PARSED_EVENTS_SQL}) e
  WHERE regexp_full_match(user_id, '[+-]?[0-9]+') AND regexp_full_match(movie_id, '[+-]?[0-9]+') AND rating BETWEEN 0.5 AND 5),
every AS (SELECT user_id, movie_id, rating, rated_at FROM events
          UNION ALL SELECT user_id, movie_id, rating, rated_at FROM movie_ratings WHERE rating BETWEEN 0.5 AND 5),
prefs AS (SELECT user_id, movie_id, arg_max(rating, (rated_at, rating)) AS rating FROM every
          WHERE user_id IN (SELECT user_id FROM events) GROUP BY user_id, movie_id),
nb AS ({recommendations._topk_sql(recommendations.LLR_PAIRS_SQL, 'w', 100, True)}),
scores AS (
  SELECT p.user_id, nb.similar_movie_id AS movie_id, SUM(nb.weight * p.rating) / SUM(nb.weight) AS score
  FROM prefs p JOIN nb ON nb.movie_id = p.movie_id GROUP BY 1, 2 HAVING count(*) >= 2),
ranked AS (
  SELECT s.*, row_number() OVER (PARTITION BY s.user_id ORDER BY score DESC, s.movie_id) AS rank FROM scores s
  WHERE NOT EXISTS (SELECT 1 FROM prefs p WHERE p.user_id = s.user_id AND p.movie_id = s.movie_id))
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, score FROM ranked WHERE rank <= 6
"""
