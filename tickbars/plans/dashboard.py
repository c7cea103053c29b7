"""The dashboard's panels: last price, trailing range, price and volume series, candles, symbols.

Each panel reads one stored table and takes its parameters as literals; the
symbol is compared exactly (case, spaces and Unicode as stored).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickbars.operators import bars as B
from tickbars.operators import ticks as T
from tickbars.sources.tables import read_bars, read_ticks, table_path, time_slice

# The symbol the panels open on.
DEFAULT_SYMBOL = "KESTREL:BTXUSD"


def _ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ticks(spark, table_path(data_dir, "tick_history"))


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_bars(spark, table_path(data_dir, "bar_history"))


def last_price_panel(spark: SparkSession, data_dir: str, symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    """Stat panel: ``(symbol, price)`` of the chosen symbol's newest tick by event time."""
    return T.last_price(_ticks(spark, data_dir), symbol)


# price lists every price at the newest time
LAST_PRICE_PANEL_SQL = """
SELECT symbol, list(price) AS price
FROM (SELECT *, max(event_time) OVER () AS newest FROM tick_history WHERE symbol = 'KESTREL:BTXUSD')
WHERE event_time = newest GROUP BY symbol
"""


def volatility_panel(
    spark: SparkSession, data_dir: str, as_of: str | None = None, lookback: str = "1 minute"
) -> DataFrame:
    """Table panel: highest minus lowest price per symbol over ``(as_of - lookback, as_of]``, widest first.

    By default the trailing minute up to now, as the live dashboard shows it;
    on historical data pass ``as_of``.
    """
    return T.price_range(_ticks(spark, data_dir), as_of, lookback)


VOLATILITY_PANEL_SQL = """
SELECT symbol, max(price) - min(price) AS volatility
FROM tick_history
WHERE event_time > now() - INTERVAL 1 MINUTE AND event_time <= now()
GROUP BY symbol
ORDER BY volatility DESC NULLS FIRST, symbol ASC NULLS LAST
"""

# The trailing hour before 2026-03-09 12:00 UTC, a window with trades in the stored history.
VOLATILITY_PANEL_HOUR_SQL = """
SELECT symbol, max(price) - min(price) AS volatility
FROM tick_history
WHERE event_time > TIMESTAMPTZ '2026-03-09 11:00:00+00' AND event_time <= TIMESTAMPTZ '2026-03-09 12:00:00+00'
GROUP BY symbol
ORDER BY volatility DESC NULLS FIRST, symbol ASC NULLS LAST
"""


def price_series_panel(spark: SparkSession, data_dir: str, symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    """Chart panel: every trade time and price of the chosen symbol."""
    return T.price_series(_ticks(spark, data_dir), symbol)


PRICE_SERIES_PANEL_SQL = """
SELECT event_time, price FROM tick_history WHERE symbol = 'KESTREL:BTXUSD'
"""


def volume_series_panel(spark: SparkSession, data_dir: str, symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    """Chart panel: every trade time and volume of the chosen symbol, not summed."""
    return T.volume_series(_ticks(spark, data_dir), symbol)


VOLUME_SERIES_PANEL_SQL = """
SELECT event_time, volume FROM tick_history WHERE symbol = 'KESTREL:BTXUSD'
"""


def candles_panel(spark: SparkSession, data_dir: str, symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    """Candle panel: every stored bar of the chosen symbol, as stored."""
    return B.candles(_bars(spark, data_dir), symbol)


CANDLES_PANEL_SQL = """
SELECT symbol, open, high, low, close, volume, "timestamp"
FROM bar_history WHERE symbol = 'KESTREL:BTXUSD'
"""


def symbol_list_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol picker: distinct symbols of the bar table, ascending by code point."""
    return B.symbols(_bars(spark, data_dir))


SYMBOL_LIST_PANEL_SQL = """
SELECT DISTINCT symbol FROM bar_history ORDER BY symbol COLLATE "binary" ASC NULLS LAST
"""


def candles_time_range(
    spark: SparkSession,
    data_dir: str,
    symbol: str = DEFAULT_SYMBOL,
    start: str = "2026-03-05 00:00:00",
    end: str = "2026-03-06 00:00:00",
) -> DataFrame:
    """Candles of one symbol cropped to ``[start, end)``, as a user zooming into a day requests.

    A bar table split by date is read only for the dates of the range.
    """
    bars = spark.read.parquet(table_path(data_dir, "bar_history"))
    return B.candles(time_slice(bars, "timestamp", start, end), symbol)


CANDLES_TIME_RANGE_SQL = """
SELECT symbol, open, high, low, close, volume, "timestamp"
FROM bar_history
WHERE symbol = 'KESTREL:BTXUSD'
  AND "timestamp" >= TIMESTAMPTZ '2026-03-05 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2026-03-06 00:00:00+00'
"""


def price_series_time_range(
    spark: SparkSession,
    data_dir: str,
    symbol: str = DEFAULT_SYMBOL,
    start: str = "2026-03-09 10:00:00",
    end: str = "2026-03-09 14:00:00",
) -> DataFrame:
    """Trade times, prices and volumes of one symbol within ``[start, end)``."""
    ticks = time_slice(_ticks(spark, data_dir), "event_time", start, end)
    return T.series(ticks, symbol, ["event_time", "price", "volume"])


PRICE_SERIES_TIME_RANGE_SQL = """
SELECT event_time, price, volume
FROM tick_history
WHERE symbol = 'KESTREL:BTXUSD'
  AND event_time >= TIMESTAMPTZ '2026-03-09 10:00:00+00' AND event_time < TIMESTAMPTZ '2026-03-09 14:00:00+00'
"""
