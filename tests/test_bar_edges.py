"""Window bounds, ties and order for bars, last price and the trailing range.

Ticks of 2024-01-01, made up for the test: (seq, symbol, time, price, volume).
"""

from __future__ import annotations

import datetime as dt

import pytest

from tickbars.operators import bars as B
from tickbars.operators import ticks as T

D = dt.datetime(2024, 1, 1)


def at(m: int, s: int, ms: int = 0) -> dt.datetime:
    return D + dt.timedelta(minutes=m, seconds=s, milliseconds=ms)


ROWS = [
    (1, "A", at(0, 0), 100.0, 1.0),
    (2, "A", at(0, 30), 103.0, 2.0),
    (3, "A", at(0, 30), 99.0, 0.5),
    (4, "A", at(0, 59, 999), 101.0, 1.5),
    (5, "A", at(1, 0), 102.0, 1.0),
    (6, "B", at(0, 20), 10.0, 0.0),
    (7, "B", at(0, 5), 12.0, 0.0),
    (8, "A", at(3, 10), 104.0, 1.0),
    (9, "A", at(3, 10), 105.0, 1.0),
    (10, "A", at(3, 10), 105.0, 1.0),
]


@pytest.fixture(scope="module")
def ticks(spark):
    return spark.createDataFrame(ROWS, "seq long, symbol string, event_time timestamp, price double, volume double")


def _bars(df):
    return sorted((r.timestamp, r.symbol, r.open, r.high, r.low, r.close, r.volume) for r in df.collect())


def test_event_time_bars(ticks):
    assert _bars(B.ohlcv(ticks, "1 minute", ["event_time", "seq"])) == [
        (at(0, 0), "A", 100.0, 103.0, 99.0, 101.0, 5.0),
        (at(0, 0), "B", 12.0, 12.0, 10.0, 10.0, 0.0),
        (at(1, 0), "A", 102.0, 102.0, 102.0, 102.0, 1.0),
        (at(3, 0), "A", 104.0, 105.0, 104.0, 105.0, 3.0),
    ]


def test_arrival_order_changes_only_out_of_order_symbol(ticks):
    bars = {(b[0], b[1]): b for b in _bars(B.ohlcv(ticks, "1 minute", ["seq"]))}
    assert bars[(at(0, 0), "B")][2:6] == (10.0, 12.0, 10.0, 12.0)
    assert bars[(at(0, 0), "A")][2:6] == (100.0, 103.0, 99.0, 101.0)


def test_default_order_breaks_ties_by_price(ticks):
    bars = {(b[0], b[1]): b for b in _bars(B.ohlcv(ticks, "1 minute"))}
    assert bars[(at(3, 0), "A")][2:6] == (104.0, 105.0, 104.0, 105.0)


def test_bars_do_not_depend_on_partitioning(ticks):
    base = _bars(B.ohlcv(ticks, "1 minute", ["event_time", "seq"]))
    for n in (1, 3, 7):
        assert _bars(B.ohlcv(ticks.repartition(n), "1 minute", ["event_time", "seq"])) == base


def test_bar_laws(ticks):
    for _, _, o, h, l, c, _ in _bars(B.ohlcv(ticks, "1 hour")):
        assert l <= o <= h and l <= c <= h
    assert sum(b[6] for b in _bars(B.ohlcv(ticks, "1 hour"))) == sum(r[4] for r in ROWS)


def test_null_prices_give_null_measures(spark):
    df = spark.createDataFrame(
        [("A", at(0, 1), None, 2.0), ("A", at(0, 2), None, None)],
        "symbol string, event_time timestamp, price double, volume double",
    )
    (b,) = B.ohlcv(df).collect()
    assert (b.open, b.high, b.low, b.close, b.volume) == (None, None, None, None, 2.0)


def test_last_price(ticks):
    assert sorted(tuple(r) for r in T.last_price(ticks).collect()) == [("A", 105.0), ("B", 10.0)]
    assert T.last_price(ticks, "a").count() == 0


def test_price_range_bounds(ticks):
    def ranges(as_of):
        return {r.symbol: r.volatility for r in T.price_range(ticks, as_of, "1 minute").collect()}

    assert ranges(at(1, 0)) == {"A": 4.0, "B": 2.0}
    # The lower bound is exclusive: at 00:01:05 the tick at 00:00:05 is out.
    assert ranges(at(1, 5)) == {"A": 4.0, "B": 0.0}


def test_rollup_uses_first_and_last_bar(spark):
    bars = spark.createDataFrame(
        [
            ("A", 1.0, 5.0, 0.5, 2.0, 1.0, at(0, 0)),
            ("A", 2.0, 6.0, 1.0, 3.0, 2.0, at(14, 0)),
            ("A", None, None, None, None, None, at(7, 0)),
            ("A", 9.0, 9.0, 9.0, 9.0, 9.0, at(15, 0)),
        ],
        "symbol string, open double, high double, low double, close double, volume double, timestamp timestamp",
    )
    got = sorted(tuple(r) for r in B.rollup_bars(bars, "15 minutes").collect())
    assert got == [(at(0, 0), "A", 1.0, 6.0, 0.5, 3.0, 3.0), (at(15, 0), "A", 9.0, 9.0, 9.0, 9.0, 9.0)]


def test_minute_gaps_across_midnight(spark):
    times = [D + dt.timedelta(minutes=m) for m in (0, 1, 4, 1439, 1443)]
    bars = spark.createDataFrame(
        [("A", 1.0, 1.0, 1.0, 1.0, 1.0, t) for t in times],
        "symbol string, open double, high double, low double, close double, volume double, timestamp timestamp",
    )
    got = sorted(tuple(r) for r in B.minute_gaps(bars).collect())
    assert got == [
        ("A", D + dt.timedelta(minutes=2), 2),
        ("A", D + dt.timedelta(minutes=5), 1434),
        ("A", D + dt.timedelta(minutes=1440), 3),
    ]


@pytest.mark.parametrize(
    "text,micros",
    [("15 minutes", 900_000_000), ("1 hour", 3_600_000_000), ("1h", 3_600_000_000), ("90s", 90_000_000),
     ("INTERVAL 1 DAY", 86_400_000_000), ("1 minute", 60_000_000), (dt.timedelta(minutes=15), 900_000_000)],
)
def test_interval_spellings(text, micros):
    from tickbars.functions.timecols import interval_micros

    assert interval_micros(text) == micros


def test_one_hour_rollup_matches_bars_of_hours(spark):
    bars = spark.createDataFrame(
        [("A", 1.0, 2.0, 1.0, 2.0, 1.0, at(m, 0)) for m in (0, 30, 59, 60)],
        "symbol string, open double, high double, low double, close double, volume double, timestamp timestamp",
    )
    got = sorted((r.timestamp, r.volume) for r in B.rollup_bars(bars, "1 hour").collect())
    assert got == [(at(0, 0), 3.0), (at(60, 0), 1.0)]


def test_any_tie_bars_agree_where_times_are_distinct(spark, ticks):
    exact = {(b[0], b[1]): b for b in _bars(B.ohlcv(ticks, "1 minute"))}
    loose = {(b[0], b[1]): b for b in _bars(B.ohlcv(ticks, "1 minute", any_tie=True))}
    assert exact.keys() == loose.keys()
    for key, b in loose.items():
        assert b[3:5] == exact[key][3:5] and b[6] == exact[key][6]  # high, low, volume
        assert b[4] <= b[2] <= b[3] and b[4] <= b[5] <= b[3]
    # Minute 00:01 of A has one tick, so open and close are fixed.
    assert loose[(at(1, 0), "A")][2:6] == (102.0, 102.0, 102.0, 102.0)
    # Minute 00:03 of A has three ticks at one time: open and close are any of their prices.
    assert {loose[(at(3, 0), "A")][2], loose[(at(3, 0), "A")][5]} <= {104.0, 105.0}


def test_any_tie_bars_aggregate_by_hashing(spark, ticks):
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        B.ohlcv(ticks, "1 minute", any_tie=True).explain()
    assert "HashAggregate" in out.getvalue() and "SortAggregate" not in out.getvalue()
