"""Structured Streaming jobs over rating events, web log lines and messages.

Every job takes a streaming DataFrame (from ``sources.tables.stream_table``,
Kafka, or any other source with the same columns), an output folder and a
checkpoint folder, and returns the started ``StreamingQuery``. Batch and
streaming share the same transforms from ``sources`` and ``operators``.

Delivery guarantees. Sources are replayable (files or Kafka offsets) and
every query checkpoints its offsets and state, so a restart resumes where the
last committed batch ended. Keyed outputs are append-only batch logs
(``streaming.logs``) or Spark's own file sink, so a replayed batch never
double counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from flickwise.functions.text import split_spaces_keep_leading
from flickwise.sinks import serving
from flickwise.sources import events as ev
from flickwise.sources import text as lines_src
from flickwise.streaming import logs

# The micro-batch interval of the live jobs.
BATCH_INTERVAL = "2 seconds"

ITEM_COUNTS = T.StructType([T.StructField("movie_id", T.StringType()),
                            T.StructField("rating_count", T.LongType())])
TOTALS = T.StructType([T.StructField("movie_id", T.StringType()),
                       T.StructField("rating_count", T.LongType()),
                       T.StructField("updated_at", T.TimestampType())])
FIELD_COUNTS = T.StructType([T.StructField("key", T.StringType()),
                             T.StructField("line_count", T.LongType())])
EVENT_COUNTS = T.StructType([T.StructField("event_count", T.LongType()),
                             T.StructField("message", T.StringType())])
WORD_COUNTS = T.StructType([T.StructField("word", T.StringType()),
                            T.StructField("word_count", T.LongType())])
ACCEPTED_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("user_id", T.StringType()), T.StructField("movie_id", T.StringType()),
    T.StructField("rating", T.DoubleType()), T.StructField("event_time", T.TimestampType())])
REJECTED_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.BinaryType()), T.StructField("reason", T.StringType())])
WEBLOG_REJECTS = T.StructType([
    T.StructField("log_file", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())])


def start(writer, checkpoint: str, available_now: bool = False,
          interval: str = BATCH_INTERVAL) -> StreamingQuery:
    """Start a query: every ``interval``, or once over all available input."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def accepted_distinct_events(events: DataFrame, horizon: str | None = None) -> DataFrame:
    """Accepted rating events, each event id once."""
    return ev.accepted_events(ev.parse_events(ev.distinct_events(events, horizon)))


# --- rating events ---------------------------------------------------------

def parse_events_stream(events: DataFrame, out_dir: str, checkpoint: str, available_now: bool = False,
                        horizon: str | None = None) -> StreamingQuery:
    """Typed records of accepted events to ``<out>/events``, rejects to ``<out>/quarantine``."""
    spark = events.sparkSession
    logs.create_log(spark, f"{out_dir}/events", ACCEPTED_EVENTS)
    logs.create_log(spark, f"{out_dir}/quarantine", REJECTED_EVENTS)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = ev.parse_events(batch).persist()
        logs.append_batch(ev.accepted_events(parsed), f"{out_dir}/events", batch_id)
        logs.append_batch(ev.rejected_events(parsed), f"{out_dir}/quarantine", batch_id)
        parsed.unpersist()

    return start(ev.distinct_events(events, horizon).writeStream.foreachBatch(write),
                 checkpoint, available_now)


def batch_item_counts(accepted: DataFrame) -> DataFrame:
    """Accepted events per movie id text within one batch."""
    return accepted.groupBy("movie_id").agg(F.count(F.lit(1)).alias("rating_count"))


def item_counts_stream(events: DataFrame, out_dir: str, checkpoint: str, available_now: bool = False,
                       horizon: str | None = None, console_rows: int = 0) -> StreamingQuery:
    """Per-batch rating counts per movie, logged under ``out_dir`` by batch id.

    The same log answers both per-batch counts and each movie's count in the
    last batch it appeared in (``latest_counts``). With ``console_rows`` the
    first rows of each batch's counts are also printed.
    """
    logs.create_log(events.sparkSession, out_dir, ITEM_COUNTS)

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch_item_counts(batch).persist()
        if console_rows:
            print(f"batch {batch_id}")
            counts.orderBy("movie_id").show(console_rows, truncate=False)
        logs.append_batch(counts, out_dir, batch_id)
        counts.unpersist()

    return start(accepted_distinct_events(events, horizon).writeStream.foreachBatch(write),
                 checkpoint, available_now)


def running_counts_stream(events: DataFrame, out_dir: str, checkpoint: str, stored: DataFrame | None = None,
                          available_now: bool = False, horizon: str | None = None) -> StreamingQuery:
    """All-time counts per movie, as a keyed log of totals.

    Each batch adds its events to the totals of their movies and appends the new
    values, stamped with ``updated_at``, to ``<out>/totals``. They start from the
    stored live totals when ``stored`` is given. A replayed batch adds to the
    totals before it, so it gives the same values again. Unreadable bodies go to
    ``<out>/quarantine``; the streaming state holds event ids alone.

    The first start saves the stored totals in ``<out>/stored`` and every later
    one takes them from there, so a restart may be given the table that this job
    keeps up to date without counting its events again.
    """
    spark = events.sparkSession
    logs.create_log(spark, f"{out_dir}/totals", TOTALS)
    logs.create_log(spark, f"{out_dir}/quarantine", REJECTED_EVENTS)
    if stored is not None:
        saved = f"{out_dir}/stored"
        if not serving.table_exists(spark, saved):
            serving.publish(stored.select("movie_id", F.coalesce("rating_count", F.lit(0)).cast("bigint")
                                          .alias("rating_count"), "updated_at"), saved, ensure=False)
        logs.append_batch(serving.read_current(spark, saved, TOTALS), f"{out_dir}/totals", -1)
    columns = ["rating_count", "updated_at"]

    def write(batch: DataFrame, batch_id: int) -> None:
        logs.compact(spark, f"{out_dir}/totals", TOTALS, batch_id, lambda log: logs.latest_per_key(log, ["movie_id"], columns))
        parsed = ev.parse_events(batch).persist()
        logs.append_batch(ev.rejected_events(parsed), f"{out_dir}/quarantine", batch_id)
        before = logs.read_log(spark, f"{out_dir}/totals", TOTALS).filter(F.col(logs.BATCH_ID) < batch_id)
        before = logs.latest_per_key(before, ["movie_id"], columns).select("movie_id", F.col("rating_count").alias("_before"))
        totals = (batch_item_counts(ev.accepted_events(parsed)).join(before, "movie_id", "left")
                  .select("movie_id", (F.col("rating_count") + F.coalesce("_before", F.lit(0))).alias("rating_count"),
                          F.current_timestamp().alias("updated_at")))
        logs.append_batch(totals, f"{out_dir}/totals", batch_id)
        parsed.unpersist()

    return start(ev.distinct_events(events, horizon).writeStream.foreachBatch(write), checkpoint, available_now)


def event_count_stream(events: DataFrame, out_dir: str, checkpoint: str,
                       available_now: bool = False) -> StreamingQuery:
    """Events received in each batch, parseable or not, with a short message."""
    logs.create_log(events.sparkSession, out_dir, EVENT_COUNTS)

    def summarize(batch: DataFrame) -> DataFrame:
        counted = batch.agg(F.count(F.lit(1)).alias("event_count")).filter(F.col("event_count") > 0)
        return counted.withColumn("message", F.format_string("Received %d flume events.", F.col("event_count")))

    return start(events.writeStream.foreachBatch(logs.log_writer(out_dir, summarize)), checkpoint, available_now)


def archive_stream(events: DataFrame, out_dir: str, checkpoint: str, available_now: bool = False,
                   horizon: str | None = None) -> StreamingQuery:
    """Copy each distinct raw event to Parquet archive files for later batch runs.

    Spark's file sink commits each batch to its metadata log, so batch jobs
    reading ``out_dir`` see every event exactly once across restarts.
    """
    distinct = ev.distinct_events(events, horizon).select("event_id", "received_at", "body")
    return start(distinct.writeStream.format("parquet").option("path", out_dir), checkpoint, available_now)


def multi_sink_stream(events: DataFrame, out_dir: str, checkpoint: str, latest: bool = False,
                      console_rows: int = 10, available_now: bool = False,
                      horizon: str | None = None) -> StreamingQuery:
    """One pass of per-batch counts to the console, the totals log and, optionally,
    the latest-count log.

    Each batch's counts are computed once and cached; the totals log receives
    the batch deltas, whose sum over batches is the all-time total.
    """
    spark = events.sparkSession
    logs.create_log(spark, f"{out_dir}/totals", ITEM_COUNTS)
    if latest:
        logs.create_log(spark, f"{out_dir}/latest", ITEM_COUNTS)

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch_item_counts(batch).persist()
        if console_rows:
            print(f"batch {batch_id}")
            counts.orderBy("movie_id").show(console_rows, truncate=False)
        logs.append_batch(counts, f"{out_dir}/totals", batch_id)
        if latest:
            logs.append_batch(counts, f"{out_dir}/latest", batch_id)
        counts.unpersist()

    return start(accepted_distinct_events(events, horizon).writeStream.foreachBatch(write),
                 checkpoint, available_now)


WINDOWED_COUNTS = T.StructType([T.StructField("window_start", T.TimestampType()),
                                T.StructField("window_end", T.TimestampType()),
                                T.StructField("movie_id", T.StringType()),
                                T.StructField("rating_count", T.LongType())])


def windowed_counts_stream(events: DataFrame, out_dir: str, checkpoint: str, window: str = "1 hour",
                           available_now: bool = False, horizon: str | None = None) -> StreamingQuery:
    """Distinct accepted events per movie and tumbling window of their own event time, logged by batch.

    Events can be days late, so no window is ever closed: each batch logs what it
    adds to any window, and ``windowed_counts`` sums these parts. How the input is
    cut into batches changes nothing, nor does an event with a time far ahead.
    Events without an event time have no window and are not counted here.
    """
    logs.create_log(events.sparkSession, out_dir, WINDOWED_COUNTS)

    def count(batch: DataFrame) -> DataFrame:
        return (batch.filter(F.col("event_time").isNotNull())
                .groupBy(F.window("event_time", window).alias("_w"), "movie_id")
                .agg(F.count(F.lit(1)).alias("rating_count"))
                .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                        "movie_id", "rating_count"))

    return start(accepted_distinct_events(events, horizon).writeStream.foreachBatch(logs.log_writer(out_dir, count)),
                 checkpoint, available_now)


def windowed_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Counts per window and movie over all batches logged so far."""
    return (logs.read_log(spark, out_dir, WINDOWED_COUNTS)
            .groupBy("window_start", "window_end", "movie_id")
            .agg(F.sum("rating_count").cast("bigint").alias("rating_count")))


# --- web log ---------------------------------------------------------------

def field_counts_stream(lines: DataFrame, out_dir: str, checkpoint: str, field: str = "c12",
                        available_now: bool = False) -> StreamingQuery:
    """Accepted web log lines per value of ``field`` within each batch; short lines set aside."""
    spark = lines.sparkSession
    logs.create_log(spark, f"{out_dir}/counts", FIELD_COUNTS)
    logs.create_log(spark, f"{out_dir}/rejects", WEBLOG_REJECTS)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed, rejects = lines_src.parse_weblog(batch)
        logs.append_batch(lines_src.weblog_event_counts(parsed, field), f"{out_dir}/counts", batch_id)
        logs.append_batch(rejects, f"{out_dir}/rejects", batch_id)

    return start(lines.writeStream.foreachBatch(write), checkpoint, available_now)


# --- messages --------------------------------------------------------------

def subscribed_messages(messages: DataFrame, topics: list[str]) -> DataFrame:
    """Messages of the listed topics, each (topic, partition, offset) once, key and value as text."""
    chosen = messages.filter(F.col("topic").isin(topics))
    return lines_src.decoded_messages(lines_src.distinct_positions(chosen))


def topic_filter_stream(messages: DataFrame, topics: list[str], out_dir: str, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """Deliver each subscribed message's key and value as text to Parquet files."""
    return start(subscribed_messages(messages, topics).writeStream.format("parquet").option("path", out_dir),
                 checkpoint, available_now)


def word_count_stream(messages: DataFrame, topics: list[str], out_dir: str, checkpoint: str,
                      console_rows: int = 0, available_now: bool = False) -> StreamingQuery:
    """All-time word counts of subscribed messages, upserted to a totals log each batch."""
    spark = messages.sparkSession
    logs.create_log(spark, out_dir, WORD_COUNTS)
    words = (subscribed_messages(messages, topics)
             .select(F.explode(split_spaces_keep_leading(F.col("value"))).alias("word"))
             .groupBy("word").agg(F.count(F.lit(1)).alias("word_count")))

    def write(batch: DataFrame, batch_id: int) -> None:
        logs.compact(spark, out_dir, WORD_COUNTS, batch_id, lambda log: logs.latest_per_key(log, ["word"], ["word_count"]))
        if console_rows:
            batch.orderBy(F.col("word_count").desc(), "word").show(console_rows, truncate=False)
        logs.append_batch(batch, out_dir, batch_id)

    return start(words.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)
