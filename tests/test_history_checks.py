"""Stored-table jobs without a SQL statement: approximations, reconciliation, watchlist cases."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import duckdb
import pytest

from tickbars.plans import dashboard, history


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_distinct_symbols_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = dict(
        duckdb.execute(
            f"SELECT (make_timestamptz((epoch_us(event_time) // 86400000000) * 86400000000) AT TIME ZONE 'UTC')::DATE, "
            f"count(DISTINCT symbol) FROM '{data_dir}/tick_history.parquet' WHERE symbol IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = {r.day: r.symbols for r in history.distinct_symbols_per_day_approx(spark, data_dir).collect()}
    assert set(got) == set(exact)
    close = sum(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    assert close >= 0.95 * len(exact)


def test_trade_size_quantiles_within_rank_error(spark, sf001):
    vols = defaultdict(list)
    for s, v in duckdb.execute(
        f"SELECT symbol, volume FROM '{sf001}/tick_history.parquet' WHERE symbol IS NOT NULL AND volume IS NOT NULL"
    ).fetchall():
        vols[s].append(v)
    rows = history.trade_size_quantiles(spark, sf001).collect()
    assert len(rows) == len(vols)
    for r in rows:
        xs = sorted(vols[r.symbol])
        n = len(xs)
        assert r.trades == n
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.99, r.q99)):
            lo, hi = sum(x < v for x in xs), sum(x <= v for x in xs)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_reconcile_against_python(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    ticks = duckdb.execute(
        f"SELECT symbol, price, epoch_us(event_time), volume FROM '{data_dir}/tick_history.parquet' WHERE symbol IS NOT NULL"
    ).fetchall()
    groups = defaultdict(list)
    for s, p, us, v in ticks:
        groups[(us // 60_000_000 * 60_000_000, s)].append((us, p, v))
    stored = {
        (us, s): (o, h, l, c, v)
        for s, o, h, l, c, v, us in duckdb.execute(
            f"SELECT symbol, open, high, low, close, volume, epoch_us(timestamp) FROM '{data_dir}/bar_history.parquet'"
        ).fetchall()
    }
    expected = {}
    for key in set(groups) | set(stored):
        if key not in stored:
            expected[key] = "missing"
            continue
        if key not in groups:
            expected[key] = "extra"
            continue
        g = groups[key]
        priced = [(us, p) for us, p, _ in g if p is not None]
        vols = [v for _, _, v in g if v is not None]
        high = max((p for _, p in priced), default=None)
        low = min((p for _, p in priced), default=None)
        vol = sum(vols) if vols else None
        first = {p for us, p in priced if us == min(u for u, _ in priced)} if priced else set()
        last = {p for us, p in priced if us == max(u for u, _ in priced)} if priced else set()
        o, h, l, c, v = stored[key]
        vol_bad = (v is None) != (vol is None) or (
            v is not None and abs(v - vol) > 1e-9 * max(abs(v), abs(vol))
        )
        bad = h != high or l != low or vol_bad
        bad = bad or (o not in first if o is not None else bool(first))
        bad = bad or (c not in last if c is not None else bool(last))
        if bad:
            expected[key] = "differs"
    epoch = dt.datetime(1970, 1, 1)
    got = {
        ((r.timestamp - epoch) // dt.timedelta(microseconds=1), r.symbol): r.status
        for r in history.bar_tick_reconcile(spark, data_dir).collect()
    }
    assert got == expected


def test_last_price_panel_is_exact_about_symbols(spark, sf001):
    assert dashboard.last_price_panel(spark, sf001, "kestrel:btxusd").count() == 0
    (row,) = dashboard.last_price_panel(spark, sf001).collect()
    assert row.symbol == "KESTREL:BTXUSD"
    listed = [r.symbol for r in spark.read.parquet(f"{sf001}/watchlist.parquet").select("symbol").distinct().collect()]
    traded = {r.symbol for r in spark.read.parquet(f"{sf001}/tick_history.parquet").select("symbol").distinct().collect()}
    for s in listed:
        assert dashboard.last_price_panel(spark, sf001, s).count() == (1 if s in traded else 0)


def test_watchlist_coverage_lists_every_symbol_once(spark, sf001):
    rows = history.watchlist_coverage(spark, sf001).collect()
    listed = {r.symbol for r in spark.read.parquet(f"{sf001}/watchlist.parquet").collect()}
    assert sorted(r.symbol for r in rows) == sorted(listed)
    assert any(r.ticks == 0 and r.volume is None and r.last_time is None for r in rows)
