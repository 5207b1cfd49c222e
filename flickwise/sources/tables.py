"""Explicit schemas and readers for the raw input tables.

Every reader passes its schema, so nothing is inferred and a missing or
retyped column fails at read time instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from flickwise.session import table_path

MOVIE_RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

RATING_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

MOVIE_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
])

RATING_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("agent", T.StringType()),
    T.StructField("body", T.BinaryType()),
])

WEBLOG_LINES = T.StructType([
    T.StructField("log_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TOPIC_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("ts", T.TimestampType()),
])

REALTIME_TOTALS = T.StructType([
    T.StructField("movie_id", T.StringType()),
    T.StructField("rating_count", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
])

EXPORT_LINES = T.StructType([
    T.StructField("export_kind", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

ROW_DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

SCHEMAS = {
    "movie_ratings": MOVIE_RATINGS,
    "rating_lines": RATING_LINES,
    "movies": MOVIES,
    "movie_updates": MOVIE_UPDATES,
    "rating_events": RATING_EVENTS,
    "weblog_lines": WEBLOG_LINES,
    "topic_messages": TOPIC_MESSAGES,
    "realtime_totals": REALTIME_TOTALS,
    "export_lines": EXPORT_LINES,
    "row_documents": ROW_DOCUMENTS,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table from a folder of Parquet tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, path: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a raw table as a stream of Parquet files rolled into ``path``.

    ``path`` may be a folder that producers roll finished files into, a glob,
    or a single file. A file source lists whole files, so producers must add
    finished files rather than append to open ones.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(as_stream_glob(path))


def as_stream_glob(path: str) -> str:
    """Turn a path into a glob that matches it.

    The file stream source infers partitions from its base path and refuses a
    plain file there; a one-character glob class keeps the match exact while
    letting the source treat the parent folder as its base.
    """
    stripped = path.rstrip("/")
    if any(ch in stripped for ch in "*?[{"):
        return stripped
    return f"{stripped[:-1]}[{stripped[-1]}]"
