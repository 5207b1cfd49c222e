"""Catalog files, published exports, JSON validity and the web log funnel on built rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from flickwise.plans import catalog, imports
from flickwise.sinks import serving
from flickwise.sources import catalog_files, row_documents
from flickwise.sources.tables import EXPORT_LINES, MOVIES, WEBLOG_LINES

TEXTS = ["plain", "a,b", 'say "hi"', "back\\slash", "ends with \\", "line\nbreak", "carriage\rreturn", "both\r\nof them", "\r", "\n", " edge ", "\ttab\t",
         "", None, '""', '"', "\\N", "#c", 'a""b', '\\"', ",", "é é", "'single'", "null", 'x",\n"y']


def test_catalog_text_comes_back_from_files_as_written(spark, scratch):
    rows = [(i * 100 + j, a, b) for i, a in enumerate(TEXTS) for j, b in enumerate(TEXTS)]
    movies = spark.createDataFrame(rows, MOVIES)
    catalog_files.write_catalog(movies.repartition(3), f"{scratch}/files")
    found, rejects = catalog_files.read_catalog(spark, f"{scratch}/files")
    assert {tuple(r) for r in found.collect()} == set(rows)
    assert rejects.count() == 0


def test_refresh_reports_changes_and_sets_unreadable_records_aside(spark, scratch):
    os.makedirs(f"{scratch}/files")
    with open(f"{scratch}/files/part-0.csv", "w") as file:
        file.write('1,Same,Drama\n2,New title,Drama\n3,"",\n5,Added,\nx,No number,Drama\n6,Too,many,fields\n7\n,No id,Drama\n')
    with open(f"{scratch}/files/part-1.csv", "w") as file:
        file.write('8,Good,Drama\n9,"never closed,Drama\n10,Lost,Drama\n')
    old = spark.createDataFrame([(1, "Same", "Drama"), (2, "Old title", "Drama"), (3, None, None), (4, "Gone", None), (8, "Good", "drama")], MOVIES)
    found = catalog.catalog_files_refresh(spark, f"{scratch}/files", old, f"{scratch}/table", f"{scratch}/rejects")
    assert {tuple(r) for r in found.collect()} == {
        (2, "changed", "New title", "Drama", "Old title", "Drama"), (3, "changed", "", None, None, None),
        (4, "removed", None, None, "Gone", None), (5, "added", "Added", None, None, None), (8, "changed", "Good", "Drama", "Good", "drama")}
    assert {r.movie_id for r in serving.read_current(spark, f"{scratch}/table").collect()} == {1, 2, 3, 5, 8}
    records = [r.record for r in spark.read.parquet(f"{scratch}/rejects").collect()]
    assert len(records) == 5 and any("never closed" in r for r in records) and any("No id" in r for r in records)


def test_exports_replace_lists_with_the_same_key(spark, scratch):
    movies = spark.createDataFrame([(1, "One", "Drama"), (2, "Two", None)], MOVIES)

    def publish(lines):
        rows = [(kind, "part-0", k, text) for k, (kind, text) in enumerate(lines)]
        found = imports._publish_exports(spark, spark.createDataFrame(rows, EXPORT_LINES), movies, f"{scratch}/lists")
        return {(r.list_kind, r.list_key): [tuple(e) for e in r.entries] for r in found.collect()}

    first = publish([("user_lists", "7\t[1:5,1:x,9:2]"), ("user_lists", "8\t[1:1]"), ("user_lists", "8\t[]"), ("user_lists", "007\t[2:1.5]"),
                     ("item_pairs", "1\t2\t0.5"), ("item_pairs", "1\t3\t0.75"), ("item_pairs", "5\t1\t1"), ("user_lists", "no list")])
    assert first == {("user", "7"): [(1, "1", "One", "Drama", 5.0), (2, "1", "One", "Drama", None), (3, "9", None, None, 2.0)],
                     ("user", "8"): [], ("user", "007"): [(1, "2", "Two", None, 1.5)],
                     ("movie", "1"): [(1, "3", None, None, 0.75), (2, "2", "Two", None, 0.5)], ("movie", "5"): [(1, "1", "One", "Drama", 1.0)]}
    second = publish([("user_lists", "7\t[]"), ("item_pairs", "1\t2\t0.25")])
    assert second == first | {("user", "7"): [], ("movie", "1"): [(1, "2", "Two", None, 0.25)]}


@pytest.mark.parametrize("body, valid", [
    ('{"Row":[]}', True), (' {"Row":[]}\n', True), ('{"other":1}', True), ("[1]", True), ("null", True), ('"text"', True), ('{"Row":null}', True),
    ("{'Row':[]}", False), ('{"Row":[]} more', False), ('{"Row":[]} ]', False), ('{"Row":[]}}', False), ('{"Row":[]},{"Row":[]}', False),
    ('{"Row":[', False), ("", False), (None, False), ('{"a":NaN}', False)])
def test_only_valid_json_is_parsed(spark, body, valid):
    docs = spark.createDataFrame([(1, "catalog", None, body)], "doc_id long, table_name string, fetched_at timestamp, body string")
    parsed, rejects = row_documents.parse_documents(docs)
    assert (parsed.count(), rejects.count()) == (int(valid), int(not valid))
    assert row_documents.flatten_cells(parsed).count() == 0


def _line(visitor, at, movie, event):
    return "\t".join(["1", visitor, f"2026-06-01 {at}", "ip", "/", "-", "agent", "-", "s", "kind", movie, "-", event])


def test_funnel_counts_steps_in_order_of_time(spark, scratch):
    lines = [
        _line("a", "10:00:00", "1", "page_view"), _line("a", "10:05:00", "1", "play_start"), _line("a", "10:06:00", "1", "rate"),
        _line("b", "10:05:00", "1", "play_start"), _line("b", "10:06:00", "1", " PAGE_VIEW"), _line("b", "10:07:00", "1", "rate"),  # played too early
        _line("c", "10:00:00", "1", "rate"), _line("c", "10:00:00", "1", "play_start"), _line("c", "10:00:00", "1", "page_view"),  # all at once
        _line("d", "10:00:00", "1", "page_view"), _line("d", "10:02:00", "1", "rate"), _line("d", "10:03:00", "1", "play_start"),  # rated too early
        _line("e", "10:00:00", "1", "play_start"), _line("e", "10:00:00", "01", "page_view"),  # another movie id
        _line("", "10:00:00", "1", "page_view"), _line("f", "25:00:00", "1", "page_view"), _line("f", "10:00:00", "-", "page_view"),
        _line("g", "10:00:00", "2", "play_start"), "short\tline"]
    rows = [("log", k, line) for k, line in enumerate([*lines, *lines[::-1]])]
    spark.createDataFrame(rows, WEBLOG_LINES).write.parquet(f"{scratch}/weblog_lines.parquet")
    movies = spark.createDataFrame([(1, "One", None)], MOVIES)
    movies.write.parquet(f"{scratch}/movies.parquet")
    expected = {("1", "One", 4, 3, 2), ("01", None, 1, 0, 0)}
    assert {tuple(r) for r in imports.weblog_title_funnel(spark, scratch, f"{scratch}/rejects").collect()} == expected
    assert spark.read.parquet(f"{scratch}/rejects").count() == 2
    os.makedirs(f"{scratch}/logs")
    with open(f"{scratch}/logs/a.tsv", "w") as file:
        file.write("\n".join(lines))
    assert {tuple(r) for r in imports.weblog_files_title_funnel(spark, f"{scratch}/logs", movies).collect()} == expected


def test_funnel_spreads_a_visitor_by_movie(spark):
    from flickwise.operators import funnel

    events = spark.range(2000).select(F.when(F.col("id") < 5000, "robot").alias("visitor"), F.col("id").cast("string").alias("movie_id"),
                                      F.explode(F.array(*map(F.lit, funnel.STEPS))).alias("step"), F.current_timestamp().alias("at"))
    found = funnel.title_funnel(events, spark.createDataFrame([], MOVIES))
    assert found.agg(F.sum("viewers"), F.sum("players"), F.sum("raters")).first()[:] == (2000, 2000, 2000)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(visitor" in plan and all("movie_id" in line for line in plan.splitlines() if "hashpartitioning(visitor" in line)
