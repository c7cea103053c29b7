"""Chart lines, return correlation and bar states against plain-Python and SQL versions."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from collections import defaultdict

import pytest
from tests.compare import assert_same, duck, spark_rows
from tickbars.operators.indicators import candle_indicators, return_correlation
from tickbars.plans import history
from tickbars.sources.tables import read_bars, table_path

BARS = "symbol string, close double, timestamp timestamp, extra int"
FOLDERS = pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])


def _lines(closes: list[float]) -> list[tuple]:
    rows, fast, slow, up, down = [], closes[0], closes[0], 0.0, 0.0
    for at, close in enumerate(closes):
        fast += 2 / 13 * (close - fast)
        slow += 2 / 27 * (close - slow)
        changes = [b - a for a, b in zip(closes[: at + 1], closes[1 : at + 1], strict=False)]
        if at == 14:
            up, down = sum(max(c, 0) for c in changes) / 14, sum(max(-c, 0) for c in changes) / 14
        elif at > 14:
            up, down = (13 * up + max(changes[-1], 0)) / 14, (13 * down + max(-changes[-1], 0)) / 14
        last = closes[at - 19 : at + 1] if at >= 19 else None
        mean, spread = (statistics.fmean(last), statistics.pstdev(last)) if last else (None, None)
        bands = (mean, mean + 2 * spread, mean - 2 * spread) if last else (None, None, None)
        rows.append((close, *bands, fast, slow, 100 * up / (up + down) if at >= 14 and up + down > 0 else None))
    return rows


@FOLDERS
def test_candle_indicators(spark, request, folder):
    folder = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for row in read_bars(spark, table_path(folder, "bar_history")).collect():
        if row.close is not None:
            groups[row.symbol].append((row.timestamp, row.close))
    longest = sorted(groups, key=lambda symbol: -len(groups[symbol]))[:20]  # the plain version is slow
    expected = []
    for symbol in [*longest, *[s for s in groups if len(groups[s]) < 30]]:
        bars = sorted(groups[symbol])[:400]
        expected += [(symbol, at, *line) for (at, _), line in zip(bars, _lines([c for _, c in bars]), strict=True)]
    keys = {row[:2] for row in expected}
    got = spark_rows(history.candle_indicators(spark, folder))
    assert len(got) == sum(map(len, groups.values()))
    assert_same([row for row in got if row[:2] in keys], set(expected), digits=8)


def test_indicators_of_flat_and_missing_prices(spark):
    start = dt.datetime(2026, 3, 1)
    rows = [("A", 5.0, start + dt.timedelta(minutes=at), 1) for at in range(25)] + [("B", None, start, 1)]
    got = candle_indicators(spark.createDataFrame(rows, BARS)).orderBy("timestamp").collect()
    assert len(got) == 25 and tuple(got[-1])[3:] == (5.0, 5.0, 5.0, 5.0, 5.0, None) and got[18].sma_20 is None
    assert candle_indicators(spark.createDataFrame([], BARS)).count() == 0


@FOLDERS
def test_return_correlation_matches_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = {row[:2]: row[2:] for row in duck(folder).execute(history.DAILY_RETURN_CORRELATION_SQL).fetchall()}
    got = {tuple(row)[:2]: tuple(row)[2:] for row in history.daily_return_correlation(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for pair, (days, correlation) in got.items():
        assert days == expected[pair][0] and (correlation is None) == (expected[pair][1] is None)
        assert correlation is None or math.isclose(correlation, expected[pair][1], abs_tol=1e-9)


def test_return_correlation_of_made_up_prices(spark):
    prices = {"A": [1, 2, 1, 4, 2], "B": [10, 20, 10, 40, 20], "C": [4, 2, 4, 1, 2], "flat": [1, 2, 4, 8, 16], "new": [0, -1, 1, 2, 3]}
    start = dt.datetime(2026, 3, 1, 23, 59)
    rows = [(symbol, float(p), start + dt.timedelta(days=at), 1) for symbol, found in prices.items() for at, p in enumerate(found)]
    rows += [("A", 99.0, start - dt.timedelta(hours=9), 1)]  # not the last of its day
    got = {row[:2]: row[2:] for row in spark_rows(return_correlation(spark.createDataFrame(rows, BARS)))}
    assert got.keys() == {("A", "B"), ("A", "C"), ("A", "flat"), ("B", "C"), ("B", "flat"), ("C", "flat")}
    assert got["A", "B"] == (4, pytest.approx(1)) and got["A", "C"] == (4, pytest.approx(-1)) and got["A", "flat"] == (4, None)
