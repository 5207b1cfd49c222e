"""Values of jobs whose results are published tables, printed previews or trained models."""

from __future__ import annotations

from datetime import datetime, timedelta

from flickwise.plans import catalog, imports, recommendations, streams
from flickwise.sinks import serving
from flickwise.sources.tables import MOVIE_RATINGS, MOVIES, RATING_EVENTS, RATING_LINES, REALTIME_TOTALS, WEBLOG_LINES

START = datetime(2024, 1, 1)


def _tables(spark, folder: str, **tables) -> str:
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_batch_popularity_adds_stored_totals_each_time_anew(spark, scratch):
    lines = ["1::10::4::9", "2,10,3", "2,10,3", "3::20::5", "4::30::x", "short"]
    tables = _tables(spark, scratch, rating_lines=([("f", k, line) for k, line in enumerate(lines)], RATING_LINES),
                     realtime_totals=([("10", 7, START), ("20", None, START), ("99", 5, START)], REALTIME_TOTALS))
    for turn in range(2):
        found = imports.batch_popularity(spark, tables, f"{scratch}/counts", f"{scratch}/rejects-{turn}")
        rows = found.collect()
        assert {(r.movie_id, r.batch_count, r.realtime_count, r.rating_count) for r in rows} == {("10", 3, 7, 10), ("20", 1, 0, 1)}
        assert len(rows) == 2 and len({r.updated_at for r in rows}) == 1
        assert spark.read.parquet(f"{scratch}/rejects-{turn}").count() == 2


def test_streamed_field_counts(spark, scratch):
    line = lambda event: "\t".join(["x"] * 12 + [event])
    lines = [line("play"), line("play"), line("Play"), line(""), "too\tshort", line("rate") + "\tmore"]
    tables = _tables(spark, scratch, weblog_lines=([("f", k, text) for k, text in enumerate(lines)], WEBLOG_LINES))
    assert {tuple(r) for r in streams.stream_field_counts(spark, tables).collect()} == {(0, "play", 2), (0, "Play", 1), (0, "", 1), (0, "rate", 1)}


def test_console_preview_prints_the_first_counts(spark, scratch, capfd):
    events = [(k, START, "agent", f"1,Movie{k % 3},4".encode()) for k in range(7)]
    tables = _tables(spark, scratch, rating_events=([*events, events[0]], RATING_EVENTS))
    found = streams.stream_console_preview(spark, tables, rows=2)
    assert {tuple(r) for r in found.collect()} == {(0, "Movie0", 3), (0, "Movie1", 2), (0, "Movie2", 2)}
    printed = capfd.readouterr().out
    assert "batch 0" in printed and "|Movie0  |3 " in printed and "|Movie1  |2 " in printed and "Movie2" not in printed


def _ratings(users: int = 12):
    """Even and odd users each like every other movie; user 0 has rated all but two."""
    rows = [(u, m, 5.0 if u % 2 == m % 2 else 1.0, START + timedelta(minutes=m), START, "web")
            for u in range(users) for m in range(20) if (u + m * m) % 3 or (u == 0 and m < 18)]
    return rows, {(r[0], r[1]) for r in rows}


def test_one_refresh_publishes_all_serving_tables(spark, scratch):
    rows, rated = _ratings()
    tables = _tables(spark, scratch, movie_ratings=(rows, MOVIE_RATINGS), movies=([(m, f"Movie {m}", None) for m in range(25)], MOVIES))
    for _ in range(2):
        summary = {r.table_name: r for r in catalog.serving_tables_publish(spark, tables, f"{scratch}/serving").collect()}
    assert len({r.version for r in summary.values()}) == 1
    found = {name: catalog.read_refresh(spark, f"{scratch}/serving", name) for name in summary}
    assert {name: df.count() for name, df in found.items()} == {name: r.row_count for name, r in summary.items()}
    assert found["catalog"].count() == 25
    similar = recommendations.similar_items_topk(spark, tables).collect()
    assert {(r.movie_id, *n) for r in found["similar_items"].collect() for n in r.neighbours} == {tuple(r) for r in similar}
    recs = recommendations.user_recommendations(spark, tables).collect()
    assert {(r.user_id, *n) for r in found["user_recommendations"].collect() for n in r.recommendations} == {tuple(r) for r in recs}
    assert serving.newest_version(spark, f"{scratch}/serving/catalog") == summary["catalog"].version


def test_latent_factors_recommend_unrated_movies_of_a_users_taste(spark, scratch):
    rows, rated = _ratings()
    tables = _tables(spark, scratch, movie_ratings=(rows, MOVIE_RATINGS))
    found = recommendations.matrix_factorization_recommendations(spark, tables).collect()
    lists = {}
    for r in sorted(found, key=lambda r: (r.user_id, r["rank"])):
        lists.setdefault(r.user_id, []).append((r["rank"], r.movie_id, r.score))
    movies = {m for _, m in rated}
    for user in range(12):
        own = lists.get(user, [])
        unrated = {m for m in movies if (user, m) not in rated}
        assert [k for k, *_ in own] == list(range(1, min(6, len(unrated)) + 1))
        assert {m for _, m, _ in own} <= unrated
        assert [s for *_, s in own] == sorted((s for *_, s in own), reverse=True)
        if len(unrated) >= 6:
            assert own[0][1] % 2 == user % 2
