"""Event lateness report on small event rows built here, checked by hand."""

from __future__ import annotations

from datetime import datetime

from flickwise.operators import lateness
from flickwise.sources.events import parse_events
from flickwise.sources.tables import RATING_EVENTS

NOON = datetime(2026, 6, 3, 12, 0, 0)
NOON_EPOCH = int((NOON - datetime(1970, 1, 1)).total_seconds())


def _event(event_id, agent, body, received_at=NOON):
    return (event_id, received_at, agent, body.encode("utf-8") if isinstance(body, str) else body)


def test_event_lateness_by_day_and_agent(spark):
    rows = [
        _event(1, "a", f"1,10,4.0,{NOON_EPOCH - 3600}"),       # exactly at the delay: not late
        _event(2, "a", f"1,11,4.0,{NOON_EPOCH - 3601}"),       # one second past the delay: late
        _event(2, "a", f"1,11,4.0,{NOON_EPOCH - 3601}"),       # redelivered copy of event 2
        _event(3, "a", "2,10,3.5"),                             # no event time
        _event(4, "a", f"2,12,3.5,{NOON_EPOCH + 30}"),         # event time after arrival
        _event(5, None, f" 3 , 10 , 5 , {NOON_EPOCH - 7200} "),  # no agent, padded fields
        _event(6, "a", b"\xff\xfe"),                            # not UTF-8: rejected
        _event(7, "a", "4"),                                    # too few fields: rejected
        _event(8, "a", f"5,13,2.0,{NOON_EPOCH - 90000}", datetime(2026, 6, 4, 0, 30)),
    ]
    parsed = parse_events(spark.createDataFrame(rows, RATING_EVENTS))
    got = {(r.day.isoformat(), r.agent): r for r in lateness.event_lateness(parsed, 3600).collect()}
    assert set(got) == {("2026-06-03", "a"), ("2026-06-03", "(unknown)"), ("2026-06-04", "a")}

    day_a = got[("2026-06-03", "a")]
    assert (day_a.events, day_a.timed_events, day_a.late_events, day_a.future_events) == (4, 3, 1, 1)
    assert abs(day_a.late_share - 1 / 3) < 1e-12
    assert day_a.max_lag_seconds == 3601.0

    unknown = got[("2026-06-03", "(unknown)")]
    assert (unknown.events, unknown.timed_events, unknown.late_events, unknown.future_events) == (1, 1, 1, 0)
    assert unknown.max_lag_seconds == 7200.0

    next_day = got[("2026-06-04", "a")]
    assert (next_day.events, next_day.late_events) == (1, 1)
    assert next_day.max_lag_seconds == 90000.0 + 12.5 * 3600


def test_event_lateness_without_timed_events(spark):
    rows = [_event(1, "a", "1,10,4.0"), _event(2, "a", "1,11,abc")]
    parsed = parse_events(spark.createDataFrame(rows, RATING_EVENTS))
    (row,) = lateness.event_lateness(parsed, 60).collect()
    assert (row.events, row.timed_events, row.late_events, row.future_events) == (2, 0, 0, 0)
    assert row.late_share is None and row.max_lag_seconds is None
