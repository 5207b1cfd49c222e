"""Current ratings and recommendations kept from streams: order, repeats, restarts and snapshots change nothing."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from flickwise.operators import recommend
from flickwise.plans import recommendations, streams
from flickwise.sources.tables import MOVIE_RATINGS, RATING_EVENTS, stream_table
from flickwise.streaming import jobs, live, logs

START = datetime(2024, 1, 1)


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """The jobs run many small batches, which need no parallel shuffles."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _write_file(folder: str, name: str, lines: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as file:
        file.write("".join(f"{line}\n" for line in lines))


FILES = {
    "a.dat": ["1::10::4::1000", "1::10::3::900", "2::10::5::1000", "0123::10::2::5", "header::movie::rating::time"],
    "b.dat": ["1,10,4.5,1000", "123::10::1::6\r", "3::10::6::1000", "3::10::4", "3::10::4::later", "3::10::4::-1", "::::4::9"],
    "c.dat": ["1::10::0.5::999", " 2 :: 10 :: 3.5 :: 1001 ", "short", "", "3::10::4::253402300800"],
}
CURRENT = {("1", "10"): (4.5, 1000), ("2", "10"): (3.5, 1001), ("0123", "10"): (2.0, 5), ("123", "10"): (1.0, 6)}


@pytest.mark.parametrize("order", ["abc", "cbac"])
def test_ratings_files_in_any_order_give_the_same_table(spark, scratch, monkeypatch, order):
    monkeypatch.setattr(logs, "EPOCH_BATCHES", 2)
    folder, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    for turn, letter in enumerate(order):  # each file in a run of its own, some again under another name
        _write_file(folder, f"{turn}-{letter}.dat", FILES[f"{letter}.dat"])
        found = streams.ratings_files_take_in(spark, folder, out)
    assert {(r.user_id, r.movie_id): (r.rating, int(r.at)) for r in found.withColumn("at", F.unix_seconds("rated_at")).collect()} == CURRENT
    rejects = logs.read_log(spark, f"{out}/table/rejects", live.REJECTED_LINES)
    reasons = {r.line.strip(): r.reason for r in rejects.collect()}
    assert reasons == {"header::movie::rating::time": "rating_not_a_number", "3::10::6::1000": "rating_out_of_range",
                       "3::10::4": "no_valid_time", "3::10::4::later": "no_valid_time", "3::10::4::-1": "no_valid_time",
                       "::::4::9": "empty_id",
                       "short": "too_few_fields", "": "too_few_fields", "3::10::4::253402300800": "no_valid_time"}
    assert all(r.file_name.endswith(".dat") for r in rejects.collect())


def _ratings(spark):
    rng = random.Random(4)
    rows = [(u, m, rng.randint(1, 10) / 2, START + timedelta(minutes=rng.randint(0, 500)), START, "web")
            for u in range(30) for m in rng.sample(range(100, 125), 9)]
    return rows, spark.createDataFrame(rows, MOVIE_RATINGS)


def _body(user, movie, rating, minutes: int | None) -> bytes:
    time = "" if minutes is None else f",{int((START - datetime(1970, 1, 1)).total_seconds()) + 60 * minutes}"
    return f"{user},{movie},{rating}{time}".encode()


EVENTS = [(1, _body(3, 101, 5, 600)), (2, _body(3, 102, 1, 2)), (3, _body(4, 103, 4.5, None)), (4, b"no fields"), (5, _body("x", 103, 4, 600)),
          (6, _body(5, 103, 9, 600)), (7, _body(3, 101, 2, 700)), (8, _body(99, 104, 4, 600)), (9, _body(99, 105, 3, 601)),
          (10, _body(6, 999, 3, 601)), (1, _body(3, 101, 5, 600)), (11, _body(3, 110, 2, 800)), (12, _body("007", 111, 5, 800))]


@pytest.mark.parametrize("seed", [None, 1])
def test_live_recommendations_equal_a_batch_computation(spark, scratch, monkeypatch, seed):
    monkeypatch.setattr(logs, "EPOCH_BATCHES", 2)
    rows, ratings = _ratings(spark)
    prefs = recommend.rating_preferences(ratings)
    neighbours = recommendations.learned_neighbours(prefs)
    events = EVENTS if seed is None else random.Random(seed).sample(EVENTS, len(EVENTS))
    folder, out, ckpt = (os.path.join(scratch, name) for name in ("in", "out", "ckpt"))
    for k in range(0, len(events), 3):
        staged = [(eid, START + timedelta(minutes=650), "agent", body) for eid, body in events[k:k + 3]]
        spark.createDataFrame(staged, RATING_EVENTS).coalesce(1).write.parquet(f"{folder}/part-{k:02d}")
        if k % 2 == 0:  # every other file comes while the job is stopped; later starts need no ratings any more
            source = stream_table(spark, f"{folder}/*", "rating_events", max_files_per_trigger=1)
            before = prefs if k == 0 else prefs.limit(0)
            _run(live.live_recommendations_stream(source, before, neighbours, out, ckpt, available_now=True))
    source = stream_table(spark, f"{folder}/*", "rating_events", max_files_per_trigger=1)
    _run(live.live_recommendations_stream(source, prefs, neighbours, out, ckpt, available_now=True))

    new = [(3, 101, 5.0, 600), (3, 102, 1.0, 2), (4, 103, 4.5, 650), (3, 101, 2.0, 700), (99, 104, 4.0, 600), (99, 105, 3.0, 601),
           (6, 999, 3.0, 601), (3, 110, 2.0, 800), (7, 111, 5.0, 800)]
    combined = spark.createDataFrame(rows + [(u, m, r, START + timedelta(minutes=t), START, "web") for u, m, r, t in new], MOVIE_RATINGS)
    combined = recommend.rating_preferences(combined).filter(F.col("user_id").isin([u for u, *_ in new]))
    expected = recommend.top_recommendations(recommend.candidate_scores(combined, neighbours)).collect()
    lists = live.live_lists(spark, out)
    found = lists.select("user_id", F.inline("recommendations")).collect()
    assert {tuple(r) for r in found} == {tuple(r) for r in expected} and len(found) == len(expected) > 12
    assert {r.user_id for r in lists.collect()} == {u for u, *_ in new}
    rejects = logs.read_log(spark, f"{out}/quarantine", jobs.REJECTED_EVENTS).collect()
    assert [(r.event_id, r.reason) for r in rejects] == [(4, "too_few_fields")]


def test_reading_totals_does_not_grow_with_the_age_of_the_stream(spark, scratch, monkeypatch):
    monkeypatch.setattr(logs, "EPOCH_BATCHES", 3)
    folder, out, ckpt = (os.path.join(scratch, name) for name in ("in", "out", "ckpt"))
    files = []
    for first, last in ((0, 3), (3, 10)):
        for k in range(first, last):
            rows = [(10 * k + i, START, "agent", f"1,Movie{(k + i) % 4},3".encode()) for i in range(3)]
            spark.createDataFrame(rows, RATING_EVENTS).coalesce(1).write.parquet(f"{folder}/part-{k}")
        source = stream_table(spark, f"{folder}/*", "rating_events", max_files_per_trigger=1)
        _run(jobs.running_counts_stream(source, out, ckpt, available_now=True))
        log = logs.read_log(spark, f"{out}/totals", jobs.TOTALS)
        totals = logs.latest_per_key(log, ["movie_id"], ["rating_count"])
        expected = [sum((b + i) % 4 == m for b in range(last) for i in range(3)) for m in range(4)]
        assert {r.movie_id: r.rating_count for r in totals.collect()} == {f"Movie{m}": n for m, n in enumerate(expected)}
        files.append(sum("/epoch=" in f for f in log.inputFiles()))
    assert files[1] <= files[0]  # ten batches are no more to read than three


def test_several_files_make_one_batch_unless_limited(spark, scratch):
    for k in range(4):
        spark.createDataFrame([(k, START, "agent", b"1,Movie1,3")], RATING_EVENTS).coalesce(1).write.parquet(
            f"{scratch}/in/rating_events.parquet/part-{k}")
    found = {}
    for limit in (None, 1):
        source = stream_table(spark, f"{scratch}/in/rating_events.parquet/*", "rating_events", max_files_per_trigger=limit)
        _run(jobs.event_count_stream(source, f"{scratch}/{limit}", f"{scratch}/ckpt-{limit}", available_now=True))
        found[limit] = sorted(r.event_count for r in logs.read_log(spark, f"{scratch}/{limit}", jobs.EVENT_COUNTS).collect())
    assert found == {None: [4], 1: [1, 1, 1, 1]}


def test_replay_after_a_snapshot_counts_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(logs, "EPOCH_BATCHES", 2)
    path = f"{scratch}/log"
    logs.create_log(spark, path, jobs.ITEM_COUNTS)
    keep = lambda log: logs.latest_per_key(log, ["movie_id"], ["rating_count"])
    for batch_id, n in ((0, 1), (1, 2), (2, 3), (2, 3), (3, 4), (4, 5), (4, 5)):  # batches 2 and 4 come twice
        logs.compact(spark, path, jobs.ITEM_COUNTS, batch_id, keep)
        logs.append_batch(spark.createDataFrame([("m", n), (f"m{batch_id}", 1)], "movie_id string, rating_count long"), path, batch_id)
    rows = logs.read_log(spark, path, jobs.ITEM_COUNTS)
    assert {r.movie_id: r.rating_count for r in keep(rows).collect()} == {"m": 5, "m0": 1, "m1": 1, "m2": 1, "m3": 1, "m4": 1}
    assert rows.count() == 7
