"""How late rating events arrive after the moment they describe.

A stream's watermark must cover the usual gap between an event's own time and
its arrival, or late events are dropped from windowed counts. This report
measures that gap per day and per shipping agent, so the delay can be sized
from data and an agent that starts lagging (or whose clock runs ahead) stands
out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN_AGENT = "(unknown)"
MICROS = 1_000_000


def event_lateness(parsed: DataFrame, delay_seconds: int) -> DataFrame:
    """Per (received day, agent): distinct accepted events and how late they came.

    ``parsed`` is the output of ``sources.events.parse_events``. Redelivered
    copies count once (dropped by event id on narrow rows, with map-side
    combining, before the small per-day aggregation). Columns:

    * ``events`` -- accepted distinct events received that day by that agent;
    * ``timed_events`` -- those that carry an event time;
    * ``late_events`` -- received more than ``delay_seconds`` after their event time;
    * ``future_events`` -- received before their event time (clock ahead);
    * ``late_share`` -- late_events / timed_events (null without timed events);
    * ``max_lag_seconds`` -- the largest received_at - event_time, in seconds.

    A missing agent is reported as '(unknown)'.
    """
    lag = F.unix_micros("received_at") - F.unix_micros("event_time")
    events = (parsed.filter(F.col("reason").isNull())
              .select("event_id", "received_at", "agent", "event_time")
              .dropDuplicates(["event_id"])
              .select(F.to_date("received_at").alias("day"),
                      F.coalesce(F.col("agent"), F.lit(UNKNOWN_AGENT)).alias("agent"),
                      lag.alias("_lag")))
    counts = events.groupBy("day", "agent").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("_lag").alias("timed_events"),
        F.count_if(F.col("_lag") > F.lit(delay_seconds * MICROS)).alias("late_events"),
        F.count_if(F.col("_lag") < 0).alias("future_events"),
        F.max("_lag").alias("_max_lag"))
    return counts.select(
        "day", "agent", "events", "timed_events", "late_events", "future_events",
        F.when(F.col("timed_events") > 0, F.col("late_events") / F.col("timed_events")).alias("late_share"),
        (F.col("_max_lag") / F.lit(float(MICROS))).alias("max_lag_seconds"))
