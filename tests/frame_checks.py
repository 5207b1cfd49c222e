"""Helpers to compare query results with reference SQL run in DuckDB."""

from __future__ import annotations

import glob
import os

import duckdb


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``tables_dir`` registered as a view."""
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalize(frame, columns):
    import pandas as pd

    frame = frame[columns].copy()
    for column in columns:
        series = frame[column]
        if str(series.dtype).startswith("datetime") or _all_dates(series):
            frame[column] = pd.to_datetime(series, utc=True)
        elif series.dtype == object:
            frame[column] = series.map(_hashable)
    return frame.sort_values(columns, na_position="first").reset_index(drop=True)


def _all_dates(series) -> bool:
    """True for an object column of calendar dates (how Spark hands DATE values to pandas)."""
    import datetime

    values = series.dropna().tolist() if series.dtype == object else []
    return bool(values) and all(isinstance(v, datetime.date) for v in values)


def _hashable(value):
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dict):
        return tuple((k, _hashable(v)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return _hashable(value.asDict())
    if hasattr(value, "__len__") and not isinstance(value, str):
        items = list(value)
        if items and all(isinstance(i, int) for i in items) and not isinstance(value, (list, tuple)):
            return bytes(items)
        return tuple(_hashable(v) for v in items)
    return value


def _missing(value) -> bool:
    import pandas as pd

    if value is None:
        return True
    try:
        return bool(pd.isna(value))
    except (TypeError, ValueError):
        return False


def assert_frames_match(actual, expected, tolerance: float = 1e-9) -> None:
    """Same columns and the same multiset of rows; floats compared within ``tolerance``."""
    import math

    columns = list(expected.columns)
    assert list(actual.columns) == columns
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    left, right = _normalize(actual, columns), _normalize(expected, columns)
    for column in columns:
        for a, b in zip(left[column].tolist(), right[column].tolist()):
            a_missing, b_missing = _missing(a), _missing(b)
            if a_missing or b_missing:
                assert a_missing and b_missing, f"{column}: {a!r} != {b!r}"
            elif isinstance(a, float) or isinstance(b, float):
                assert abs(float(a) - float(b)) <= tolerance, f"{column}: {a!r} != {b!r}"
            else:
                assert a == b, f"{column}: {a!r} != {b!r}"
