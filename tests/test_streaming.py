"""Streaming jobs over staged event files: per-batch counts, running totals,
restarts from the checkpoint, redeliveries and the archive."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from flickwise.sources.tables import RATING_EVENTS, stream_table
from flickwise.plans import streams
from flickwise.streaming import jobs, logs

START = datetime(2024, 1, 1)

# Two batches of the six-event example: Movie1 is rated three times,
# Movie2 twice and Movie3 once.
BATCH_0 = [(1, b"1,Movie1,1"), (2, b"2,Movie2,2"), (3, b"3,Movie3,2")]
BATCH_1 = [(4, b"4,Movie1,2"), (5, b"5,Movie1,1"), (6, b"6,Movie2,4")]


def _stage(spark, folder: str, name: str, events) -> None:
    rows = [(eid, START + timedelta(seconds=eid), "agent", body) for eid, body in events]
    spark.createDataFrame(rows, RATING_EVENTS).coalesce(1).write.parquet(os.path.join(folder, name))


def _source(spark, folder):
    return stream_table(spark, os.path.join(folder, "*"), "rating_events", max_files_per_trigger=1)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


@pytest.fixture()
def staged(spark, scratch):
    folder = os.path.join(scratch, "incoming")
    _stage(spark, folder, "part-0", BATCH_0)
    _stage(spark, folder, "part-1", BATCH_1)
    return folder


def test_per_batch_and_latest_counts(spark, scratch, staged):
    out, ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")
    _run(jobs.item_counts_stream(_source(spark, staged), out, ckpt, available_now=True))
    log = logs.read_log(spark, out, jobs.ITEM_COUNTS)
    per_batch = {(r.batch_id, r.movie_id): r.rating_count for r in log.collect()}
    assert per_batch == {(0, "Movie1"): 1, (0, "Movie2"): 1, (0, "Movie3"): 1,
                         (1, "Movie1"): 2, (1, "Movie2"): 1}
    latest = {r.movie_id: r.rating_count
              for r in logs.latest_per_key(log, ["movie_id"], ["rating_count"]).collect()}
    assert latest == {"Movie1": 2, "Movie2": 1, "Movie3": 1}


def test_running_totals_survive_restart_and_redelivery(spark, scratch, staged):
    out, ckpt = os.path.join(scratch, "totals"), os.path.join(scratch, "ckpt")
    _run(jobs.running_counts_stream(_source(spark, staged), out, ckpt, available_now=True))
    # Later file: one new event and two redelivered copies of counted events.
    _stage(spark, staged, "part-2", [(7, b"7,Movie3,5"), (1, b"1,Movie1,1"), (5, b"5,Movie1,1")])
    _run(jobs.running_counts_stream(_source(spark, staged), out, ckpt, available_now=True))
    # A third start with nothing new must not change anything.
    _run(jobs.running_counts_stream(_source(spark, staged), out, ckpt, available_now=True))
    totals = logs.latest_per_key(logs.read_log(spark, f"{out}/totals", jobs.TOTALS), ["movie_id"], ["rating_count"])
    assert {r.movie_id: r.rating_count for r in totals.collect()} == {"Movie1": 3, "Movie2": 2, "Movie3": 2}


def test_replayed_batch_does_not_double_count(spark, scratch, staged):
    out = os.path.join(scratch, "counts")
    logs.create_log(spark, out, jobs.ITEM_COUNTS)
    batch = spark.createDataFrame([("Movie1", 2)], "movie_id string, rating_count long")
    logs.append_batch(batch, out, 4)
    logs.append_batch(batch, out, 4)
    log = logs.read_log(spark, out, jobs.ITEM_COUNTS)
    assert log.count() == 1


def test_stored_totals_are_added(spark, scratch, staged):
    stored = spark.createDataFrame([("Movie1", 5, START), ("Movie9", None, START)],
                                   "movie_id string, rating_count long, updated_at timestamp")
    out, ckpt = os.path.join(scratch, "totals"), os.path.join(scratch, "ckpt")
    _run(jobs.running_counts_stream(_source(spark, staged), out, ckpt, stored=stored, available_now=True))
    totals = logs.latest_per_key(logs.read_log(spark, f"{out}/totals", jobs.TOTALS), ["movie_id"], ["rating_count"])
    assert {r.movie_id: r.rating_count for r in totals.collect()} == {
        "Movie1": 8, "Movie2": 2, "Movie3": 1, "Movie9": 0}

    # Started again with the totals it has produced, it counts nothing twice. Two bodies cannot be read.
    _stage(spark, staged, "part-2", [(7, b"7,Movie3,5"), (8, b"\xff\xfe"), (9, b"alone")])
    live = totals.select("movie_id", "rating_count", F.current_timestamp().alias("updated_at"))
    _run(jobs.running_counts_stream(_source(spark, staged), out, ckpt, stored=live, available_now=True))
    totals = logs.latest_per_key(logs.read_log(spark, f"{out}/totals", jobs.TOTALS), ["movie_id"], ["rating_count"])
    assert {r.movie_id: r.rating_count for r in totals.collect()} == {
        "Movie1": 8, "Movie2": 2, "Movie3": 2, "Movie9": 0}
    rejects = logs.read_log(spark, f"{out}/quarantine", jobs.REJECTED_EVENTS).collect()
    assert {(r.event_id, bytes(r.body), r.reason) for r in rejects} == {
        (8, b"\xff\xfe", "invalid_utf8"), (9, b"alone", "too_few_fields")}


def test_no_stored_totals_yet(spark, scratch, staged):
    stored = spark.createDataFrame([], jobs.TOTALS)
    out, ckpt = os.path.join(scratch, "totals"), os.path.join(scratch, "ckpt")
    _run(jobs.running_counts_stream(_source(spark, staged), out, ckpt, stored=stored, available_now=True))
    totals = logs.latest_per_key(logs.read_log(spark, f"{out}/totals", jobs.TOTALS), ["movie_id"], ["rating_count"])
    assert {r.movie_id: r.rating_count for r in totals.collect()} == {"Movie1": 3, "Movie2": 2, "Movie3": 1}


def test_event_count_messages(spark, scratch, staged):
    out, ckpt = os.path.join(scratch, "events"), os.path.join(scratch, "ckpt")
    _run(jobs.event_count_stream(_source(spark, staged), out, ckpt, available_now=True))
    got = {r.batch_id: (r.event_count, r.message) for r in logs.read_log(spark, out, jobs.EVENT_COUNTS).collect()}
    assert got == {0: (3, "Received 3 flume events."), 1: (3, "Received 3 flume events.")}


def test_archive_holds_each_event_once(spark, scratch, staged):
    _stage(spark, staged, "part-2", [(2, b"2,Movie2,2"), (8, b"\xff\xfe")])
    out, ckpt = os.path.join(scratch, "archive"), os.path.join(scratch, "ckpt")
    _run(jobs.archive_stream(_source(spark, staged), out, ckpt, available_now=True))
    _run(jobs.archive_stream(_source(spark, staged), out, ckpt, available_now=True))
    archived = spark.read.parquet(out)
    assert sorted(r.event_id for r in archived.collect()) == [1, 2, 3, 4, 5, 6, 8]
    assert archived.filter(F.col("event_id") == 8).first().body == b"\xff\xfe"


def test_archive_and_live_counts_take_every_event(spark, scratch):
    tables, out = os.path.join(scratch, "tables"), os.path.join(scratch, "out")
    _stage(spark, tables, "rating_events.parquet", [(1, b"1,Movie1,3"), (2, b"2,Movie1,4"), (2, b"2,Movie1,4"), (3, b"x")])
    assert sorted(r.event_id for r in streams.stream_archive(spark, tables, out).collect()) == [1, 2, 3]
    live = logs.read_log(spark, f"{out}/live/totals", jobs.TOTALS).collect()
    assert [(r.movie_id, r.rating_count) for r in live] == [("Movie1", 2)]


def test_multi_sink_totals_equal_batch_counts(spark, scratch, staged):
    out, ckpt = os.path.join(scratch, "multi"), os.path.join(scratch, "ckpt")
    _run(jobs.multi_sink_stream(_source(spark, staged), out, ckpt, latest=True, console_rows=0,
                                available_now=True))
    totals = (logs.read_log(spark, f"{out}/totals", jobs.ITEM_COUNTS)
              .groupBy("movie_id").agg(F.sum("rating_count").alias("n")))
    assert {r.movie_id: r.n for r in totals.collect()} == {"Movie1": 3, "Movie2": 2, "Movie3": 1}


def _at(hour: int, minute: int) -> int:
    """Epoch seconds of 2024-01-01 hour:minute UTC."""
    return 1704067200 + hour * 3600 + minute * 60


def _timed(eid: int, movie: str, hour: int, minute: int) -> tuple:
    return (eid, f"{eid},{movie},3,{_at(hour, minute)}".encode())


def test_windowed_counts_take_every_event_however_the_input_is_cut(spark, scratch):
    # Event 4 has no time, 2 is delivered twice, 6 is late, and 9 is dated far ahead (year 2096).
    ahead = (9, f"9,Movie1,3,{_at(10, 5) + 72 * 365 * 86400}".encode())
    parts = [[_timed(1, "Movie1", 10, 5), _timed(2, "Movie1", 10, 20), (4, b"4,Movie1,3"), ahead],
             [_timed(5, "Movie1", 12, 30), _timed(2, "Movie1", 10, 20)],
             [_timed(6, "Movie2", 10, 50), _timed(7, "Movie1", 11, 40)]]
    found = []
    for name, files in {"many": parts, "one": [sum(parts, [])]}.items():
        folder = os.path.join(scratch, name)
        out, ckpt = os.path.join(scratch, f"{name}-windows"), os.path.join(scratch, f"{name}-ckpt")
        for i, events in enumerate(files):
            _stage(spark, folder, f"part-{i}", events)
            _run(jobs.windowed_counts_stream(_source(spark, folder), out, ckpt, available_now=True))
        rows = jobs.windowed_counts(spark, out).select(F.unix_seconds("window_start").alias("start"),
                                                       "movie_id", "rating_count").collect()
        found.append({(r.start, r.movie_id): r.rating_count for r in rows if r.start < _at(23, 0)})
        assert len(rows) == len(found[-1]) + 1
    assert found[0] == found[1] == {(_at(10, 0), "Movie1"): 2, (_at(10, 0), "Movie2"): 1,
                                    (_at(11, 0), "Movie1"): 1, (_at(12, 0), "Movie1"): 1}


def test_a_time_too_large_for_a_timestamp_does_not_stop_the_stream(spark, scratch):
    folder, out = os.path.join(scratch, "incoming"), os.path.join(scratch, "parsed")
    _stage(spark, folder, "part-0", [(1, b"1,Movie1,3,1717236000000000"), _timed(2, "Movie1", 10, 5)])
    _run(jobs.parse_events_stream(_source(spark, folder), out, os.path.join(scratch, "ckpt"), available_now=True))
    rows = logs.read_log(spark, f"{out}/events", jobs.ACCEPTED_EVENTS).collect()
    assert {r.event_id: r.event_time is None for r in rows} == {1: True, 2: False}


