"""Reports on the incoming event feeds, read back from their landed tables.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flickwise.operators import lateness
from flickwise.sources.events import parse_events
from flickwise.sources.tables import read_table

# A watermark of one hour is the starting point the lateness report is read against.
DEFAULT_DELAY_SECONDS = 3600


def late_rating_events(spark: SparkSession, tables_dir: str,
                       delay_seconds: int = DEFAULT_DELAY_SECONDS) -> DataFrame:
    """Per received day and agent: distinct events and how many arrived later than ``delay_seconds``.

    Used to size the watermark of the live rating streams and to spot
    shipping agents that lag or whose clocks run ahead.
    """
    events = read_table(spark, tables_dir, "rating_events")
    return lateness.event_lateness(parse_events(events), delay_seconds)


# Whitespace trimmed from body fields: space, tab, carriage return, line feed.
_WS = "' ' || chr(9) || chr(13) || chr(10)"

# Reference SQL (DuckDB) for ``late_rating_events`` with the default one-hour delay.
LATE_RATING_EVENTS_SQL = f"""
WITH d AS (SELECT DISTINCT event_id, received_at, agent, body FROM rating_events),
t AS (SELECT event_id, received_at, agent, TRY(decode(body)) AS txt FROM d),
f AS (SELECT event_id, received_at, agent,
             list_transform(string_split(txt, ','), lambda x: trim(x, {_WS})) AS p
      FROM t WHERE txt IS NOT NULL),
e AS (SELECT received_at, agent,
             CASE WHEN regexp_full_match(p[4], '[+-]?[0-9]+') THEN CAST(p[4] AS BIGINT) END AS epoch
      FROM f WHERE len(p) >= 2 AND p[2] <> ''),
l AS (SELECT CAST(received_at AS DATE) AS day, COALESCE(agent, '(unknown)') AS agent,
             epoch_us(received_at) - epoch * 1000000 AS lag
      FROM e)
SELECT day, agent,
       count(*) AS events,
       count(lag) AS timed_events,
       count(*) FILTER (WHERE lag > {DEFAULT_DELAY_SECONDS * 1_000_000}) AS late_events,
       count(*) FILTER (WHERE lag < 0) AS future_events,
       CASE WHEN count(lag) > 0
            THEN (count(*) FILTER (WHERE lag > {DEFAULT_DELAY_SECONDS * 1_000_000})) / count(lag) END AS late_share,
       max(lag) / 1000000.0 AS max_lag_seconds
FROM l GROUP BY day, agent
"""
