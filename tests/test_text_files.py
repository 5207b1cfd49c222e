"""Reading text files split across tasks: line numbers per file, checked against plain enumeration."""

from __future__ import annotations

import os

from flickwise.plans import catalog, imports
from flickwise.sinks import serving
from flickwise.sources.text import numbered_lines

SMALL_SPLITS = "spark.sql.files.maxPartitionBytes"


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(text)
    return path


def _expected(folder):
    rows = []
    for name in sorted(os.listdir(folder)):
        with open(os.path.join(folder, name), encoding="utf-8", newline="") as handle:
            for number, line in enumerate(handle.read().splitlines(), 1):
                rows.append((name, number, line))
    return rows


def _with_small_splits(spark, fn):
    previous = spark.conf.get(SMALL_SPLITS)
    spark.conf.set(SMALL_SPLITS, "4096")
    try:
        return fn()
    finally:
        spark.conf.set(SMALL_SPLITS, previous)


def test_numbered_lines_across_splits(spark, tmp_path):
    folder = str(tmp_path)
    _write(folder, "a.dat", "".join(f"{i}::{i % 7}::{i % 5}.5::{1000 + i}\n" for i in range(1, 3001)))
    # Odd files: blank lines, CRLF endings, no final newline, a line longer than a split, and an empty file.
    _write(folder, "b.dat", "1::2::3\r\n\r\n   \r\n" + "x" * 10000 + "\n" + "last::line::4")
    _write(folder, "c.dat", "")
    _write(folder, "d.dat", "\n".join(f"{i}" for i in range(5000)) + "\n")

    rows = _with_small_splits(spark, lambda: numbered_lines(spark, folder).collect())
    got = sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in rows)
    assert got == _expected(folder)


def test_ratings_files_clean_points_rejects_at_file_lines(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    _write(str(folder), "r1.dat", "1::10::4.0::999\nheader,line\n2::11::3.5::1000\n")
    _write(str(folder), "r2.dat", "\n3::12::NA::1\n4,13,5\n")
    out_dir = str(tmp_path / "out")

    accepted = imports.ratings_files_clean(spark, str(folder), out_dir=out_dir)
    got = sorted((os.path.basename(r.file_name), r.line_no, r.user_id, r.movie_id, r.rating)
                 for r in accepted.collect())
    assert got == [("r1.dat", 1, "1", "10", 4.0), ("r1.dat", 3, "2", "11", 3.5), ("r2.dat", 3, "4", "13", 5.0)]

    rejects = spark.read.parquet(f"{out_dir}/rejects").collect()
    assert sorted((os.path.basename(r.file_name), r.line_no) for r in rejects) == [
        ("r1.dat", 2), ("r2.dat", 1), ("r2.dat", 2)]
    written = spark.read.csv(f"{out_dir}/ratings_csv").count()
    assert written == 3


def test_export_folders_are_imported(spark, tmp_path):
    pairs, lists = tmp_path / "pairs", tmp_path / "lists"
    pairs.mkdir()
    lists.mkdir()
    _write(str(pairs), "part-0", "".join(f"7\t{i}\t{i / 10000}\n" for i in range(1, 2001)))
    _write(str(pairs), "part-1", "".join(f"7\t{i}\t{i / 10000}\n" for i in range(2001, 2501)) + "8\t7\t1\nbroken\n")
    _write(str(lists), "part-0", "1\t[10:4.5,11:4.0]\nbroken\n")
    _write(str(lists), "part-1", "2\t[12:3.0]\n")

    table = str(tmp_path / "similar")
    assert imports.similarity_files_import(spark, str(pairs), table).count() == 2501
    rows = {r.movie_id: r.neighbours for r in serving.read_current(spark, table).collect()}
    assert sorted(rows) == ["7", "8"]
    assert [(n["rank"], n["similar_movie_id"]) for n in rows["7"]] == [(k, str(2501 - k)) for k in range(1, 2501)]

    found = imports.recommendations_files_import(spark, str(lists)).collect()
    assert sorted((r.user_id, r.position, r.movie_id, r.score) for r in found) == [
        ("1", 1, "10", 4.5), ("1", 2, "11", 4.0), ("2", 1, "12", 3.0)]


def test_catalog_files_may_quote_commas(spark, tmp_path):
    folder = tmp_path / "catalog"
    folder.mkdir()
    _write(str(folder), "a.csv", '1,"Good, the Bad, The",Western\n2,"Say ""Hi""\nTwice",Comedy|Drama\n')
    _write(str(folder), "b.csv", "3,Plain,Drama\nno number,Lost,Drama\n")
    rows = catalog.catalog_files_load(spark, str(folder)).collect()
    assert sorted((r.movie_id, r.title, r.genres) for r in rows) == [
        (1, "Good, the Bad, The", "Western"), (2, 'Say "Hi"\nTwice', "Comedy|Drama"), (3, "Plain", "Drama")]


def test_web_log_files_are_parsed(spark, tmp_path):
    folder = tmp_path / "logs"
    folder.mkdir()
    _write(str(folder), "a.log", "\t".join(f"v{i}" for i in range(13)) + "\nshort\n")
    _write(str(folder), "b.log", "\t" + "\t".join(f"w{i}" for i in range(1, 14)) + "\n")
    rows = imports.weblog_files_parse(spark, str(folder)).collect()
    assert sorted((os.path.basename(r.log_file), r.line_no, r.c0, r.c12, r.extra) for r in rows) == [
        ("a.log", 1, "v0", "v12", []), ("b.log", 1, "", "w12", ["w13"])]
