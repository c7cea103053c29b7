"""Order-free comparison of Spark results with DuckDB or plain Python rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["tick_history", "bar_history", "watchlist", "trade_envelopes", "topic_records", "feed_frames"]


def duck(data_dir: str):
    """A DuckDB connection with each stored table registered as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True), digits)
    return v


def normalise(rows, digits: int = 12) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(actual_rows, expected_rows, digits: int = 12) -> None:
    a, e = normalise(actual_rows, digits), normalise(expected_rows, digits)
    if a != e:
        extra = list((a - e).elements())[:5]
        missing = list((e - a).elements())[:5]
        raise AssertionError(
            f"{sum(a.values())} rows vs {sum(e.values())} expected\n"
            f"unexpected: {extra}\nmissing: {missing}"
        )


def assert_same_choices(actual_rows, expected_rows, columns: tuple[int, ...], digits: int = 12) -> None:
    """Rows are the same, where ``columns`` of the expected rows list the values that are right (null: none)."""

    def rest(row):
        return tuple(_norm(v, digits) for at, v in enumerate(row) if at not in columns)

    expected = {rest(row): row for row in expected_rows}
    assert len(expected) == len(expected_rows)
    assert Counter(map(rest, actual_rows)) == Counter(expected.keys())
    for row in actual_rows:
        for at in columns:
            right = expected[rest(row)][at]
            assert _norm(row[at], digits) in ([None] if right is None else _norm(right, digits)), row
