"""Each job with a SQL statement of its result matches DuckDB running that SQL on the same tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, assert_same_choices, duck, spark_rows
from tickbars.plans import dashboard, envelopes, history

CASES = {
    "ohlcv_1m": (history.ohlcv_1m, history.OHLCV_1M_SQL),
    "ohlcv_1h": (history.ohlcv_1h, history.OHLCV_1H_SQL),
    "ohlcv_1d": (history.ohlcv_1d, history.OHLCV_1D_SQL),
    "bars_upsert_batch": (history.bars_upsert_batch, history.BARS_UPSERT_BATCH_SQL),
    "bars_backfill_partitioned": (history.bars_backfill_partitioned, history.BARS_BACKFILL_PARTITIONED_SQL),
    "bar_rollup": (history.bar_rollup, history.BAR_ROLLUP_SQL),
    "bar_integrity_violations": (history.bar_integrity_violations, history.BAR_INTEGRITY_VIOLATIONS_SQL),
    "bar_minute_gaps": (history.bar_minute_gaps, history.BAR_MINUTE_GAPS_SQL),
    "last_bar_per_symbol": (history.last_bar_per_symbol, history.LAST_BAR_PER_SYMBOL_SQL),
    "last_price_all_symbols": (history.last_price_all_symbols, history.LAST_PRICE_ALL_SYMBOLS_SQL),
    "time_partitioned_ticks": (history.time_partitioned_ticks, history.TIME_PARTITIONED_TICKS_SQL),
    "symbols_without_bars": (history.symbols_without_bars, history.SYMBOLS_WITHOUT_BARS_SQL),
    "watchlist_coverage": (history.watchlist_coverage, history.WATCHLIST_COVERAGE_SQL),
    "watchlist_ticks": (history.watchlist_ticks, history.WATCHLIST_TICKS_SQL),
    "symbol_activity_summary": (history.symbol_activity_summary, history.SYMBOL_ACTIVITY_SUMMARY_SQL),
    "top_symbols_by_volume_daily": (history.top_symbols_by_volume_daily, history.TOP_SYMBOLS_BY_VOLUME_DAILY_SQL),
    "tick_duplicate_audit": (history.tick_duplicate_audit, history.TICK_DUPLICATE_AUDIT_SQL),
    "tick_null_quarantine": (history.tick_null_quarantine, history.TICK_NULL_QUARANTINE_SQL),
    "realized_volatility_daily": (history.realized_volatility_daily, history.REALIZED_VOLATILITY_DAILY_SQL),
    "rolling_24h_ticker": (history.rolling_24h_ticker, history.ROLLING_24H_TICKER_SQL),
    "tick_move_from_last_bar": (history.tick_move_from_last_bar, history.TICK_MOVE_FROM_LAST_BAR_SQL),
    "last_price_panel": (dashboard.last_price_panel, dashboard.LAST_PRICE_PANEL_SQL),
    "volatility_panel": (dashboard.volatility_panel, dashboard.VOLATILITY_PANEL_SQL),
    "volatility_panel_hour": (
        lambda spark, d: dashboard.volatility_panel(spark, d, "2026-03-09 12:00:00", "1 hour"),
        dashboard.VOLATILITY_PANEL_HOUR_SQL,
    ),
    "price_series_panel": (dashboard.price_series_panel, dashboard.PRICE_SERIES_PANEL_SQL),
    "volume_series_panel": (dashboard.volume_series_panel, dashboard.VOLUME_SERIES_PANEL_SQL),
    "candles_panel": (dashboard.candles_panel, dashboard.CANDLES_PANEL_SQL),
    "symbol_list_panel": (dashboard.symbol_list_panel, dashboard.SYMBOL_LIST_PANEL_SQL),
    "candles_time_range": (dashboard.candles_time_range, dashboard.CANDLES_TIME_RANGE_SQL),
    "price_series_time_range": (dashboard.price_series_time_range, dashboard.PRICE_SERIES_TIME_RANGE_SQL),
    "explode_trades": (envelopes.explode_trades, envelopes.EXPLODE_TRADES_SQL),
    "envelopes_to_ticks": (envelopes.envelopes_to_ticks, envelopes.ENVELOPES_TO_TICKS_SQL),
    "ohlcv_from_envelopes": (envelopes.ohlcv_from_envelopes, envelopes.OHLCV_FROM_ENVELOPES_SQL),
    "envelope_duplicate_audit": (envelopes.envelope_duplicate_audit, envelopes.ENVELOPE_DUPLICATE_AUDIT_SQL),
}

ORDERED = {"symbol_list_panel", "volatility_panel", "volatility_panel_hour"}

# columns of which the SQL lists every right value
CHOICES = {
    "ohlcv_1m": (2, 5), "ohlcv_1h": (2, 5), "ohlcv_1d": (2, 5), "last_price_panel": (1,), "last_price_all_symbols": (2,),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    actual = spark_rows(job(spark, data_dir))
    expected = duck(data_dir).execute(sql).fetchall()
    if name in CHOICES:
        assert_same_choices(actual, expected, CHOICES[name])
        return
    assert_same(actual, expected)
    if name in ORDERED:
        assert [r[0] for r in actual] == [r[0] for r in expected]
