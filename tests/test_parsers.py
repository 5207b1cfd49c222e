"""Edge cases of the text parsers, on small rows built here."""

from __future__ import annotations

import base64
import json
from datetime import datetime

from flickwise.sources import events as ev
from flickwise.sources import row_documents
from flickwise.sources import text as lines_src
from flickwise.sources.tables import RATING_EVENTS, RATING_LINES, ROW_DOCUMENTS, WEBLOG_LINES


def _lines(spark, values, schema=RATING_LINES):
    return spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(values)], schema)


def test_rating_lines(spark):
    lines = _lines(spark, ["1,10,5,999", "1", "7::::4::9", "UserID::MovieID::Rating::Timestamp",
                           "", "   ", "1|2|3|4", "  12 :: 0034 :: 4.0 \r", "5::6::NA::1", "5::6::four",
                           "::3::4"])
    accepted, rejects = lines_src.parse_rating_lines(lines)
    got = sorted((r.line_no, r.user_id, r.movie_id, r.rating) for r in accepted.collect())
    assert got == [(1, "1", "10", 5.0), (3, "7", "4", 9.0), (8, "12", "0034", 4.0)]
    assert rejects.count() == 8


def test_tokenize_keeps_leading_and_inner_empty_tokens(spark):
    df = spark.createDataFrame([(1, " a  b  "), (2, ""), (3, "   "), (4, "x\ty, Z")], "k int, value string")
    got = {}
    for r in lines_src.tokenize(df, ["k"]).collect():
        got.setdefault(r.k, []).append((r.position, r.token))
    assert got[1] == [(1, ""), (2, "a"), (3, ""), (4, "b")]
    assert got[2] == [(1, "")]
    assert 3 not in got
    assert got[4] == [(1, "x\ty,"), (2, "Z")]


def test_weblog_quoted_field_and_short_lines(spark):
    fields = [str(i) for i in range(13)]
    quoted = fields[:5] + ['"http://x/\ty ""q"""'] + fields[6:] + ["extra1", ""]
    rows = [("f", 1, "\t".join(fields)), ("f", 2, "\t".join(quoted)), ("f", 3, ""), ("f", 4, "a\tb"),
            ("f", 5, "\t".join(fields[:12] + [" PAGE_VIEW"]))]
    parsed, rejects = lines_src.parse_weblog(spark.createDataFrame(rows, WEBLOG_LINES))
    got = {r.line_no: r for r in parsed.collect()}
    assert got[1].c12 == "12" and got[1].extra == []
    assert got[2].c5 == 'http://x/\ty "q"' and got[2].extra == ["extra1", ""]
    assert got[5].c12 == " PAGE_VIEW"
    assert sorted(r.line_no for r in rejects.collect()) == [3, 4]


def test_row_documents(spark):
    def b64(text: bytes) -> str:
        return base64.b64encode(text).decode()

    doc = {"Row": [{"key": b64(b"2"), "Cell": [
        {"column": b64(b"d:recommendation"), "timestamp": 1, "$": b64(b"[30:3.0,40:3.0]")},
        {"column": b64(b"d:bad"), "timestamp": 2, "$": "***not base64***"},
        {"column": b64(b"d:bytes"), "timestamp": 3, "$": b64(b"\xff\xfe")}]},
        {"key": b64(b"3"), "Cell": []}]}
    at = datetime(2024, 1, 1)
    rows = [(1, "user_lists", at, json.dumps(doc)), (2, "user_lists", at, '{"Row":[{"key":'),
            (3, "user_lists", at, '{"Row":[]}')]
    parsed, rejects = row_documents.parse_documents(spark.createDataFrame(rows, ROW_DOCUMENTS))
    assert [r.doc_id for r in rejects.collect()] == [2]
    cells = {r.cell_index: r for r in row_documents.flatten_cells(parsed).collect()}
    assert cells[1].row_key == "2" and cells[1].family == "d" and cells[1].qualifier == "recommendation"
    assert cells[1].value == "[30:3.0,40:3.0]"
    assert cells[2].value is None
    assert cells[3].value is None
    assert len(cells) == 3


def test_event_bodies(spark):
    at = datetime(2024, 1, 1)
    bodies = [b"1,10,4.5,1700000000", b" 2 , 20 \n", b"", b"3\t30\t4", b"4", b"5,,3", b"\xff,1,2",
              b"6,60,NA,x"]
    rows = [(i + 1, at, "a", body) for i, body in enumerate(bodies)]
    parsed = ev.parse_events(spark.createDataFrame(rows, RATING_EVENTS))
    accepted = {r.event_id: r for r in ev.accepted_events(parsed).collect()}
    assert sorted(accepted) == [1, 2, 8]
    assert accepted[1].rating == 4.5 and accepted[1].event_time is not None
    assert accepted[2].movie_id == "20" and accepted[2].rating is None
    assert accepted[8].rating is None and accepted[8].event_time is None
    reasons = {r.event_id: r.reason for r in ev.rejected_events(parsed).collect()}
    assert reasons[7] == "invalid_utf8"
    assert set(reasons) == {3, 4, 5, 6, 7}
    assert reasons[3] == "too_few_fields" and reasons[6] == "empty_movie_id"


def test_weblog_keeps_empty_fields_and_long_quoted_ones(spark):
    quoted = "a\tb" * 40_000
    values = [[""] + [str(i) for i in range(1, 13)], ["0", "", f'"{quoted}"'] + [str(i) for i in range(3, 12)] + [""]]
    rows = [("f", i, "\t".join(v)) for i, v in enumerate(values)]
    parsed, rejects = lines_src.parse_weblog(spark.createDataFrame(rows, WEBLOG_LINES))
    got = {r.line_no: [r[f"c{i}"] for i in range(13)] for r in parsed.collect()}
    values[1][2] = quoted
    assert got == {0: values[0], 1: values[1]}
    assert rejects.count() == 0
    counts = lines_src.weblog_event_counts(parsed).collect()
    assert {r.key: r.line_count for r in counts} == {"12": 1, "": 1}
