"""Current ratings and recommendations kept up to date from streams.

Both jobs keep what users currently think of movies in a log of ratings. For one
user and movie the latest rating counts, of equally late ones the highest. This
does not depend on when, in which batch or how often a rating arrived, so late
events, redeliveries, replays and restarts need no further care.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from flickwise.functions.text import integer_or_null
from flickwise.operators import recommend
from flickwise.sinks import serving
from flickwise.sources import events as ev
from flickwise.sources.text import LINE_SCHEMA, parse_rating_lines
from flickwise.streaming import logs
from flickwise.streaming.jobs import REJECTED_EVENTS, start

FILE_RATINGS = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("movie_id", T.StringType()),
    T.StructField("rating", T.DoubleType()), T.StructField("rated_at", T.TimestampType())])
REJECTED_LINES = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType())])

# Users are dealt to this many folders; a batch reads only those of its own users.
USER_SLICES = 256
PREFERENCES = T.StructType([
    T.StructField("user_slice", T.IntegerType()), T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()), T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType())])
NEIGHBOURS = T.StructType([
    T.StructField("movie_id", T.LongType()), T.StructField("rank", T.IntegerType()),
    T.StructField("similar_movie_id", T.LongType()), T.StructField("weight", T.LongType())])
USER_LISTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("recommendations", T.ArrayType(T.StructType([
        T.StructField("rank", T.IntegerType()), T.StructField("movie_id", T.LongType()),
        T.StructField("score", T.DoubleType())])))])


def _newest(log: DataFrame) -> DataFrame:
    """The current ratings of a log, as rows of that log."""
    kept = [c for c in log.columns if c not in ("user_id", "movie_id", "rating", "rated_at")]
    values = F.max(F.struct("rated_at", "rating", *kept)).alias("_v")
    return log.groupBy("user_id", "movie_id").agg(values).select(
        *[F.col(c) if c in ("user_id", "movie_id") else F.col("_v")[c].alias(c) for c in log.columns])


# --- ratings files ----------------------------------------------------------

def rating_file_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text files as a stream of lines, each with its file; ``path`` is the folder they arrive in, or a glob."""
    reader = spark.readStream.schema(LINE_SCHEMA).option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(path).select(F.col("_metadata.file_path").alias("file_name"), F.lit(None).cast("long").alias("line_no"),
                                    F.col("value").alias("line"))


def ratings_files_stream(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Take in exported ratings files as they arrive; ``current_file_ratings`` reads the outcome.

    Lines that cannot be used go to ``<out>/rejects`` with their file and the reason.
    """
    spark = lines.sparkSession
    logs.create_log(spark, f"{out_dir}/ratings", FILE_RATINGS)
    logs.create_log(spark, f"{out_dir}/rejects", REJECTED_LINES)

    def write(batch: DataFrame, batch_id: int) -> None:
        logs.compact(spark, f"{out_dir}/ratings", FILE_RATINGS, batch_id, _newest)
        accepted, rejects = parse_rating_lines(batch.persist(), timed=True)
        logs.append_batch(rejects.select(*REJECTED_LINES.names), f"{out_dir}/rejects", batch_id)
        logs.append_batch(recommend.rating_preferences(accepted), f"{out_dir}/ratings", batch_id)
        batch.unpersist()

    return start(lines.writeStream.foreachBatch(write), checkpoint, available_now)


def current_file_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every user's current rating per movie, from all files taken in so far."""
    return recommend.rating_preferences(logs.read_log(spark, f"{out_dir}/ratings", FILE_RATINGS))


# --- recommendations --------------------------------------------------------

def event_ratings(accepted: DataFrame) -> DataFrame:
    """Ratings in accepted events whose ids are whole numbers, at the event's own time or else when it was received."""
    return (accepted.select(integer_or_null(F.col("user_id")).alias("user_id"), integer_or_null(F.col("movie_id")).alias("movie_id"),
                            "rating", F.coalesce("event_time", "received_at").alias("rated_at"))
            .filter(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()))


def _sliced(prefs: DataFrame) -> DataFrame:
    return prefs.withColumn("user_slice", F.pmod(F.xxhash64("user_id"), F.lit(USER_SLICES)).cast("int")).select(*PREFERENCES.names)


def live_recommendations_stream(events: DataFrame, prefs: DataFrame, neighbours: DataFrame, out_dir: str, checkpoint: str,
                                n: int = recommend.DEFAULT_RECOMMENDATIONS, available_now: bool = False) -> StreamingQuery:
    """Renew the recommendations of the users in each batch of rating events.

    ``prefs`` are the ratings known before the stream and ``neighbours`` the movies'
    scoring neighbours; the first start saves both in ``out_dir`` and later ones
    take them from there. A batch adds its ratings to the log ``preferences`` and scores
    its users anew, over their old and new ratings; ``live_lists`` reads the outcome.
    Unreadable events go to ``<out>/quarantine``.
    """
    spark = events.sparkSession
    base, learned, log, lists = (f"{out_dir}/{name}" for name in ("base", "neighbours", "preferences", "lists"))
    if not serving.table_exists(spark, base):
        serving.publish(_sliced(prefs), base, ensure=False, by=("user_slice",))
    if not serving.table_exists(spark, learned):
        serving.publish(neighbours.select(*NEIGHBOURS.names), learned, ensure=False)
    for path, schema in ((log, PREFERENCES), (lists, USER_LISTS), (f"{out_dir}/quarantine", REJECTED_EVENTS)):
        logs.create_log(spark, path, schema)
    neighbours = serving.read_current(spark, learned, NEIGHBOURS)

    def write(batch: DataFrame, batch_id: int) -> None:
        logs.compact(spark, log, PREFERENCES, batch_id, _newest, by=("user_slice",))
        logs.compact(spark, lists, USER_LISTS, batch_id, lambda rows: logs.latest_per_key(rows, ["user_id"], ["recommendations"]))
        parsed = ev.parse_events(batch).persist()
        logs.append_batch(ev.rejected_events(parsed), f"{out_dir}/quarantine", batch_id)
        rated = _sliced(recommend.rating_preferences(event_ratings(ev.accepted_events(parsed)))).persist()
        logs.append_batch(rated, log, batch_id)
        users = rated.select("user_id").distinct()
        slices = [row[0] for row in rated.select("user_slice").distinct().collect()]
        if slices:
            known = (serving.read_current(spark, base, PREFERENCES)
                     .unionByName(logs.read_log(spark, log, PREFERENCES).drop(logs.BATCH_ID))
                     .filter(F.col("user_slice").isin(slices)).join(users, "user_id", "left_semi"))
            recs = recommend.top_recommendations(recommend.candidate_scores(recommend.rating_preferences(known), neighbours, best=n), n)
            packed = recommend.pack_ranked(recs, "user_id", "recommendations", "movie_id", "score")
            none = F.array().cast(USER_LISTS["recommendations"].dataType)
            logs.append_batch(users.join(packed, "user_id", "left").select("user_id", F.coalesce("recommendations", none)
                                                                           .alias("recommendations")), lists, batch_id)
        rated.unpersist()
        parsed.unpersist()

    return start(events.writeStream.foreachBatch(write), checkpoint, available_now)


def live_lists(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each active user's current recommendations, one row per user; the list can be empty."""
    return logs.latest_per_key(logs.read_log(spark, f"{out_dir}/lists", USER_LISTS), ["user_id"], ["recommendations"]).drop(logs.BATCH_ID)
