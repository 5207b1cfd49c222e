"""Rating event bodies from the log-shipping agent, parsed the same way in batch
and streaming.

A body is UTF-8 text ``user,movie,rating`` with an optional fourth field, the
event time in epoch seconds. Fields are split at ',' and trimmed of spaces,
tabs and line breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flickwise.functions.text import decimal_or_null, integer_or_null, trim_ws, utf8_text


# Epoch seconds of the years 1 to 9999; other numbers are no times (milliseconds, say).
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799


def parse_events(events: DataFrame) -> DataFrame:
    """Add parsed fields and a rejection ``reason`` (null for accepted events).

    Accepted: valid UTF-8, at least two fields, and a non-empty second field
    (the movie id). ``rating`` is null when absent or not numeric;
    ``event_time`` is null when absent, not an integer, or outside the years 1
    to 9999.
    """
    text = utf8_text(F.col("body"))
    fields = F.transform(F.split(text, ",", -1), lambda f: trim_ws(f))
    staged = events.withColumn("_f", fields)
    movie = F.get(F.col("_f"), 1)
    reason = (F.when(text.isNull(), F.lit("invalid_utf8"))
              .when(F.size("_f") < 2, F.lit("too_few_fields"))
              .when(F.length(movie) == 0, F.lit("empty_movie_id")))
    epoch = integer_or_null(F.get(F.col("_f"), 3))
    return staged.select(
        *events.columns,
        F.get(F.col("_f"), 0).alias("user_id"), movie.alias("movie_id"),
        decimal_or_null(F.get(F.col("_f"), 2)).alias("rating"),
        F.when(epoch.between(FIRST_SECOND, LAST_SECOND), F.timestamp_seconds(epoch)).alias("event_time"),
        reason.alias("reason"))


def accepted_events(parsed: DataFrame) -> DataFrame:
    """Typed rating records of accepted events."""
    return parsed.filter(F.col("reason").isNull()).select(
        "event_id", "received_at", "user_id", "movie_id", "rating", "event_time")


def rejected_events(parsed: DataFrame) -> DataFrame:
    """Rejected events with their raw body and reason, for the quarantine table."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "event_id", "received_at", "body", "reason")


def distinct_events(events: DataFrame, horizon: str | None = None) -> DataFrame:
    """One row per event id; redelivered copies are identical rows.

    Without ``horizon`` every event id seen is remembered (exact whatever the
    delivery order; the streaming state grows with distinct events). With a
    horizon such as '1 hour', ids are forgotten once ``received_at`` passes
    the watermark, bounding state for streams whose redeliveries arrive within
    that delay.
    """
    if horizon is None:
        return events.dropDuplicates(["event_id"])
    return events.withWatermark("received_at", horizon).dropDuplicatesWithinWatermark(["event_id"])
