"""Serving tables: versions, upserts, lookups and the cell view."""

from __future__ import annotations

import os

import pytest

from flickwise.operators import catalog
from flickwise.sinks import serving

SCHEMA = "movie_id long, rating_count long"


def test_publish_and_read_newest_version(spark, scratch):
    path = os.path.join(scratch, "table")
    serving.publish(spark.createDataFrame([(1, 1), (2, 2)], SCHEMA), path, "20240101T000000000000")
    serving.publish(spark.createDataFrame([(1, 5)], SCHEMA), path, "20240102T000000000000")
    assert [tuple(r) for r in serving.read_current(spark, path).collect()] == [(1, 5)]


def test_unfinished_version_is_not_read(spark, scratch):
    path = os.path.join(scratch, "table")
    serving.publish(spark.range(3), path)
    # A version whose writer has not ended: files are there, the version is not named yet.
    spark.range(1).write.parquet(f"{path}/{serving.VERSION}=99990101T000000000000")
    assert serving.read_current(spark, path).count() == 3


def test_create_if_missing_only_once(spark, scratch):
    path = os.path.join(scratch, "table")
    schema = spark.createDataFrame([], SCHEMA).schema
    assert serving.ensure_table(spark, path, schema) is True
    assert serving.ensure_table(spark, path, schema) is False
    assert serving.read_current(spark, path, schema).count() == 0


def test_keyed_upsert_replaces_and_inserts(spark):
    current = spark.createDataFrame([(1, 1), (2, 2)], SCHEMA)
    changes = spark.createDataFrame([(2, 20), (3, 30)], SCHEMA)
    merged = serving.keyed_upsert(current, changes, ["movie_id"])
    assert sorted(tuple(r) for r in merged.collect()) == [(1, 1), (2, 20), (3, 30)]
    again = serving.keyed_upsert(merged, changes, ["movie_id"])
    assert sorted(tuple(r) for r in again.collect()) == [(1, 1), (2, 20), (3, 30)]


def test_lookup_returns_rows_once_per_key(spark):
    table = spark.createDataFrame([(1, 1), (2, 2)], SCHEMA)
    keys = spark.createDataFrame([(1,), (1,), (9,)], "movie_id long")
    assert [tuple(r) for r in serving.lookup(table, keys, ["movie_id"]).collect()] == [(1, 1)]


def test_cell_writes_reject_mismatched_names(spark):
    df = spark.createDataFrame([(1, "t", "g")], "movie_id long, title string, genres string")
    with pytest.raises(ValueError):
        catalog.cell_writes(df, "movie_id", "d", ["title", "genres"], ["title"])


def test_cell_upsert_keeps_nulls_and_unwritten_cells(spark):
    movies = spark.createDataFrame([(1, "A", "Drama"), (2, "B", None)], "movie_id long, title string, genres string")
    updates = spark.createDataFrame(
        [(1, 1, "UPSERT", "A2", None, "2024-01-02"), (2, 1, "upsert", "A3", "Comedy", "2024-01-01"),
         (3, 2, "delete", None, None, "2024-01-03"), (4, 7, "upsert", "New", "Horror", "2024-01-01")],
        "update_id long, movie_id long, op string, title string, genres string, changed_at string",
    ).selectExpr("update_id", "movie_id", "op", "title", "genres", "cast(changed_at as timestamp) changed_at")
    cells = {(r.row_key, r.qualifier): r.value for r in catalog.catalog_cell_upsert(movies, updates).collect()}
    assert cells == {("1", "title"): "A2", ("1", "genres"): None, ("2", "title"): "B", ("2", "genres"): None,
                     ("7", "title"): "New", ("7", "genres"): "Horror"}
    upserted = {r.movie_id: (r.title, r.genres) for r in catalog.apply_catalog_changes(movies, updates).collect()}
    assert upserted == {1: ("A2", None), 7: ("New", "Horror")}
