"""Visitors who viewed a movie's page, then played it, then rated it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flickwise.functions.text import trim_ws

STEPS = ("page_view", "play_start", "rate")


def step_events(parsed: DataFrame) -> DataFrame:
    """``(visitor, movie_id, step, at)`` of web log lines with a visitor, a movie, a time and an event that counts."""
    step = F.lower(trim_ws(F.col("c12")))
    written = F.col("c2").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    events = parsed.select(F.col("c1").alias("visitor"), F.col("c10").alias("movie_id"), step.alias("step"),
                           F.when(written, F.try_to_timestamp("c2", F.lit("yyyy-MM-dd HH:mm:ss"))).alias("at"))
    return events.filter(F.col("step").isin(*STEPS) & F.col("at").isNotNull() & (F.col("visitor") != "")
                         & ~F.col("movie_id").isin("", "-"))


def title_funnel(events: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie with a viewer: visitors who viewed, those of them who then played, and those who then rated.

    A step counts from the time of the step before it on, equal times included. Each
    step is one row per visitor and movie, combined before it is shuffled; the next
    step's events only meet that row, so a visitor with a large share of all
    lines is spread like any other.
    """
    key = ["visitor", "movie_id"]
    reached = events.filter(F.col("step") == STEPS[0]).groupBy(*key).agg(F.min("at").alias("since"))
    counts = [reached]
    for step in STEPS[1:]:
        # Repeated lines and later repeats within a second collapse before the join.
        next_ = events.filter(F.col("step") == step).select(*key, "at").distinct()
        reached = (next_.join(reached, key).filter(F.col("at") >= F.col("since"))
                   .groupBy(*key).agg(F.min("at").alias("since")))
        counts.append(reached)
    stacked = None
    for name, rows in zip(("viewers", "players", "raters"), counts):
        rows = rows.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")).withColumn("step", F.lit(name))
        stacked = rows if stacked is None else stacked.unionByName(rows)
    total = lambda name: F.coalesce(F.max(F.when(F.col("step") == name, F.col("n"))), F.lit(0)).alias(name)
    per_movie = stacked.groupBy("movie_id").agg(total("viewers"), total("players"), total("raters"))
    titles = movies.select(F.col("movie_id").cast("string").alias("movie_id"), "title")
    return per_movie.join(titles, "movie_id", "left").select("movie_id", "title", "viewers", "players", "raters")
