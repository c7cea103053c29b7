"""Batch jobs over the stored tick and bar tables.

Stored rows carry no arrival order, so any price at a bar's first or last time
is a correct open or close. Bars that are written to a table break such ties by
price, so that writing them again leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.operators import bars as B
from tickbars.operators import indicators
from tickbars.operators import ticks as T
from tickbars.operators.joins import spread_small_input
from tickbars.schemas import BAR_JOB_COLUMNS, TICK_COLUMNS
from tickbars.session import run_folder
from tickbars.sources.tables import (
    init_bar_log,
    read_bar_log,
    read_bars,
    read_ticks,
    read_time_slice,
    table_path,
    upsert_bar_table,
    write_time_partitioned,
)


def _ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ticks(spark, table_path(data_dir, "tick_history"))


def _ticks_for_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    # Bars sort within each task before the shuffle; a scan narrower than the cores is spread first.
    return spread_small_input(_ticks(spark, data_dir))


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_bars(spark, table_path(data_dir, "bar_history"))


def _watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "watchlist"))


# ------------------------------------------------------------------ bars from ticks

# open and close list every price that is right: those at the window's first and last time
_OHLCV_SQL = """
WITH placed AS (
  SELECT make_timestamptz((epoch_us(event_time) // {w}) * {w}) AS "timestamp", symbol, price, volume, event_time
  FROM tick_history
), timed AS (
  SELECT *, min(event_time) FILTER (WHERE price IS NOT NULL) OVER bar AS first_time,
         max(event_time) FILTER (WHERE price IS NOT NULL) OVER bar AS last_time
  FROM placed WINDOW bar AS (PARTITION BY "timestamp", symbol)
)
SELECT "timestamp", symbol,
       list(price) FILTER (WHERE price IS NOT NULL AND event_time = first_time) AS open,
       max(price) AS high, min(price) AS low,
       list(price) FILTER (WHERE price IS NOT NULL AND event_time = last_time) AS close,
       sum(volume) AS volume
FROM timed
GROUP BY 1, 2
"""


def ohlcv_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute OHLCV bars per symbol over the whole tick history (a null symbol is its own group)."""
    return B.ohlcv(_ticks(spark, data_dir), "1 minute", any_tie=True)


OHLCV_1M_SQL = _OHLCV_SQL.format(w=60_000_000)


def ohlcv_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hour OHLCV bars per symbol over the tick history."""
    return B.ohlcv(_ticks(spark, data_dir), "1 hour", any_tie=True)


OHLCV_1H_SQL = _OHLCV_SQL.format(w=3_600_000_000)


def ohlcv_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily OHLCV bars per symbol, days in UTC."""
    return B.ohlcv(_ticks(spark, data_dir), "1 day", any_tie=True)


OHLCV_1D_SQL = _OHLCV_SQL.format(w=86_400_000_000)


def tick_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute bars of the stored ticks without the null-symbol group, in table column order."""
    ticks = _ticks_for_bars(spark, data_dir).where(F.col("symbol").isNotNull())
    return B.in_table_order(B.ohlcv(ticks, "1 minute"))


def bars_upsert_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute one-minute bars from the ticks and upsert them into a copy of the bar table.

    The stored bars are first copied into a bar table of this run;
    the recomputed bars then replace the measures of the keys they carry and
    add the rest, rewriting only the dates they touch, and the number of rows
    upserted is written to a report table. Upserting the same bars again
    leaves the table unchanged. The result is the table read back.
    """
    folder = run_folder(spark, "bars_upsert_batch")
    path = folder + "/bars"
    init_bar_log(_bars(spark, data_dir), path)
    n = upsert_bar_table(spark, path, tick_bars(spark, data_dir))
    spark.createDataFrame([(n,)], "rows_upserted long").write.parquet(folder + "/report")
    return read_bar_log(spark, path).select(*BAR_JOB_COLUMNS)


BARS_UPSERT_BATCH_SQL = """
WITH new AS (
  SELECT make_timestamptz((epoch_us(event_time) // 60000000) * 60000000) AS "timestamp", symbol,
         arg_min(price, (event_time, price)) FILTER (WHERE price IS NOT NULL) AS open,
         max(price) AS high, min(price) AS low,
         arg_max(price, (event_time, price)) FILTER (WHERE price IS NOT NULL) AS close,
         sum(volume) AS volume
  FROM tick_history WHERE symbol IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM new
UNION ALL
SELECT b."timestamp", b.symbol, b.open, b.high, b.low, b.close, b.volume
FROM bar_history b ANTI JOIN new n ON b."timestamp" = n."timestamp" AND b.symbol = n.symbol
"""


def bars_backfill_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the bar table from the ticks, written split by UTC date of the bar start, read back.

    Rewriting replaces only the dates present in the new bars; a null bar
    start fails the write.
    """
    path = run_folder(spark, "bars_backfill_partitioned") + "/bars"
    write_time_partitioned(tick_bars(spark, data_dir), path, "timestamp")
    return read_bars(spark, path).select(*BAR_JOB_COLUMNS)


BARS_BACKFILL_PARTITIONED_SQL = """
SELECT make_timestamptz((epoch_us(event_time) // 60000000) * 60000000) AS "timestamp", symbol,
       arg_min(price, (event_time, price)) FILTER (WHERE price IS NOT NULL) AS open,
       max(price) AS high, min(price) AS low,
       arg_max(price, (event_time, price)) FILTER (WHERE price IS NOT NULL) AS close,
       sum(volume) AS volume
FROM tick_history WHERE symbol IS NOT NULL GROUP BY 1, 2
"""


def bar_tick_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys where the stored bars and bars recomputed from ticks disagree: missing, extra or differs."""
    return B.reconcile_bars(_bars(spark, data_dir), _ticks_for_bars(spark, data_dir))


# ------------------------------------------------------------------ stored bars


def bar_rollup(spark: SparkSession, data_dir: str, width: str = "15 minutes") -> DataFrame:
    """Stored one-minute bars rolled up into ``width`` bars per symbol, without touching ticks."""
    return B.rollup_bars(_bars(spark, data_dir), width)


BAR_ROLLUP_SQL = """
SELECT make_timestamptz((epoch_us("timestamp") // 900000000) * 900000000) AS "timestamp", symbol,
       arg_min_null(open, "timestamp") AS open, max(high) AS high, min(low) AS low,
       arg_max_null(close, "timestamp") AS close, sum(volume) AS volume
FROM bar_history
WHERE NOT (open IS NULL AND high IS NULL AND low IS NULL AND close IS NULL AND volume IS NULL)
GROUP BY 1, 2
"""


def bar_integrity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars that break an OHLCV law, each with the first rule it fails."""
    return B.bar_violations(_bars(spark, data_dir))


BAR_INTEGRITY_VIOLATIONS_SQL = """
SELECT "timestamp", symbol, rule FROM (
  SELECT "timestamp", symbol, CASE
    WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL THEN 'null_measure'
    WHEN low > high THEN 'low_above_high'
    WHEN open < low OR open > high OR close < low OR close > high THEN 'open_or_close_outside'
    WHEN volume < 0 THEN 'negative_volume'
    WHEN epoch_us("timestamp") % 60000000 <> 0 THEN 'unaligned_start'
  END AS rule
  FROM bar_history
) WHERE rule IS NOT NULL
"""


def bar_minute_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of minutes with no bar inside each symbol's span, to spot ingest outages."""
    return B.minute_gaps(_bars(spark, data_dir))


BAR_MINUTE_GAPS_SQL = """
WITH m AS (
  SELECT DISTINCT symbol, epoch_us("timestamp") // 60000000 AS m FROM bar_history
), g AS (
  SELECT symbol, m, lag(m) OVER (PARTITION BY symbol ORDER BY m) AS prev FROM m
)
SELECT symbol, make_timestamptz((prev + 1) * 60000000) AS gap_start, (m - prev - 1)::BIGINT AS gap_minutes
FROM g WHERE m - prev > 1
"""


def last_bar_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's most recent stored bar, as stored."""
    return B.last_bar_per_symbol(_bars(spark, data_dir))


LAST_BAR_PER_SYMBOL_SQL = """
SELECT symbol, open, high, low, close, volume, "timestamp" FROM bar_history
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC) = 1
"""


def candle_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines traders lay over the candle chart, for every stored bar with a close."""
    return indicators.candle_indicators(_bars(spark, data_dir))


def daily_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely every two symbols move together from day to day."""
    return indicators.return_correlation(_bars(spark, data_dir))


DAILY_RETURN_CORRELATION_SQL = """
WITH c AS (
  SELECT symbol, epoch_us("timestamp") // 86400000000 AS day, arg_max(close, "timestamp") AS close
  FROM bar_history WHERE close > 0 GROUP BY 1, 2
), r AS (
  SELECT c.symbol, c.day, ln(c.close / p.close) AS r FROM c JOIN c AS p ON p.symbol = c.symbol AND p.day = c.day - 1
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS days,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM r AS a JOIN r AS b ON a.day = b.day AND a.symbol < b.symbol
GROUP BY 1, 2 HAVING count(*) >= 3
"""


def realized_volatility_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each symbol's price moved along the way on each UTC day, which a high-low range hides."""
    return B.realized_volatility(_bars(spark, data_dir))


REALIZED_VOLATILITY_DAILY_SQL = """
WITH moves AS (
  SELECT symbol, ("timestamp" AT TIME ZONE 'UTC')::DATE AS day,
         ln(close / lag(close) OVER (PARTITION BY symbol, ("timestamp" AT TIME ZONE 'UTC')::DATE ORDER BY "timestamp")) AS move
  FROM bar_history WHERE close > 0
)
SELECT symbol, day, count(*) AS returns, sqrt(sum(move * move)) AS realized_vol
FROM moves WHERE move IS NOT NULL GROUP BY symbol, day
"""


def rolling_24h_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market overview: last price, change against 24 hours earlier, and 24-hour high, low and volume."""
    return B.day_ticker(_bars(spark, data_dir))


ROLLING_24H_TICKER_SQL = """
WITH b AS (
  SELECT *, "timestamp" >= (SELECT max("timestamp") FROM bar_history) + INTERVAL 1 MINUTE - INTERVAL 24 HOUR AS recent
  FROM bar_history
), t AS (
  SELECT symbol, arg_max(close, "timestamp") FILTER (WHERE recent AND close IS NOT NULL) AS last_price,
         arg_max(close, "timestamp") FILTER (WHERE NOT recent AND close IS NOT NULL) AS prior_price,
         max(high) FILTER (WHERE recent) AS high, min(low) FILTER (WHERE recent) AS low,
         sum(volume) FILTER (WHERE recent) AS volume
  FROM b GROUP BY symbol HAVING bool_or(recent)
)
SELECT symbol, last_price, prior_price, 100 * (last_price - prior_price) / nullif(prior_price, 0) AS change_pct,
       high, low, volume FROM t
"""


# ------------------------------------------------------------------ stored ticks


def last_price_all_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every symbol's newest event time and a price at that time, for a market overview."""
    return T.last_price_with_time(_ticks(spark, data_dir))


# price lists every price at the newest time
LAST_PRICE_ALL_SYMBOLS_SQL = """
SELECT symbol, event_time, list(price) AS price
FROM (SELECT *, max(event_time) OVER (PARTITION BY symbol) AS newest FROM tick_history WHERE symbol IS NOT NULL)
WHERE event_time = newest GROUP BY symbol, event_time
"""


def tick_move_from_last_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored tick against its symbol's last finished bar, to spot bad prints and sudden jumps."""
    return T.move_from_last_bar(_ticks(spark, data_dir), _bars(spark, data_dir))


TICK_MOVE_FROM_LAST_BAR_SQL = """
SELECT t.symbol, t.price, t.event_time, t.volume, b.bar_time, b.last_close,
       t.price / nullif(b.last_close, 0) - 1 AS move
FROM tick_history t ASOF LEFT JOIN (
  SELECT symbol, "timestamp" AS bar_time, "timestamp" + INTERVAL 1 MINUTE AS finished, close AS last_close
  FROM bar_history WHERE close IS NOT NULL
) b ON t.symbol = b.symbol AND t.event_time >= b.finished
"""


def time_partitioned_ticks(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Store the ticks split by UTC trade date, then read ``[start, end)`` back, pruned to its dates.

    An open bound (None) reaches the edge of the table, so the defaults read
    every stored tick back.
    """
    path = run_folder(spark, "time_partitioned_ticks") + "/ticks"
    write_time_partitioned(_ticks(spark, data_dir), path, "event_time")
    return read_time_slice(spark, path, "event_time", start, end, TICK_COLUMNS)


TIME_PARTITIONED_TICKS_SQL = """
SELECT symbol, price, event_time, volume FROM tick_history
"""


def symbols_without_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traded symbols that the bar table lacks (so the symbol picker hides them), with tick counts."""
    return T.symbols_without_bars(_ticks(spark, data_dir), _bars(spark, data_dir))


SYMBOLS_WITHOUT_BARS_SQL = """
SELECT symbol, count(*) AS ticks FROM tick_history
WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM bar_history WHERE symbol IS NOT NULL)
GROUP BY symbol
"""


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct watchlist symbol: how much it traded, including symbols that never did."""
    return T.watchlist_coverage(_ticks(spark, data_dir), _watchlist(spark, data_dir))


WATCHLIST_COVERAGE_SQL = """
SELECT w.symbol, count(t.symbol) AS ticks, sum(t.volume) AS volume, max(t.event_time) AS last_time
FROM (SELECT DISTINCT symbol FROM watchlist) w LEFT JOIN tick_history t ON t.symbol = w.symbol
GROUP BY w.symbol
"""


def watchlist_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ticks of symbols on any watchlist, matched exactly."""
    return T.filter_watchlist(_ticks(spark, data_dir), _watchlist(spark, data_dir))


WATCHLIST_TICKS_SQL = """
SELECT symbol, price, event_time, volume FROM tick_history
WHERE symbol IN (SELECT symbol FROM watchlist)
"""


def symbol_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and UTC day: trades, volume, price extremes, first and last trade time."""
    return T.symbol_day_activity(_ticks(spark, data_dir))


SYMBOL_ACTIVITY_SUMMARY_SQL = """
SELECT symbol, (make_timestamptz((epoch_us(event_time) // 86400000000) * 86400000000) AT TIME ZONE 'UTC')::DATE AS day,
       count(*) AS trades, sum(volume) AS volume, min(price) AS min_price, max(price) AS max_price,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM tick_history GROUP BY 1, 2
"""


def top_symbols_by_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten symbols with the most volume on each UTC day, ranked."""
    return T.top_symbols_by_volume(_ticks(spark, data_dir), 10)


TOP_SYMBOLS_BY_VOLUME_DAILY_SQL = """
WITH d AS (
  SELECT (make_timestamptz((epoch_us(event_time) // 86400000000) * 86400000000) AT TIME ZONE 'UTC')::DATE AS day,
         symbol, sum(volume) AS volume
  FROM tick_history WHERE symbol IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY volume DESC, symbol COLLATE "binary") AS INTEGER) AS rank,
         symbol, volume
  FROM d WHERE volume IS NOT NULL
)
SELECT * FROM r WHERE rank <= 10
"""


def distinct_symbols_per_day_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct traded symbols per UTC day."""
    return T.distinct_symbols_per_day(_ticks(spark, data_dir))


def trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: trade count and approximate volume quartiles and 99th percentile."""
    return T.volume_quantiles(_ticks(spark, data_dir))


def tick_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical stored ticks, the trace of batches appended twice; nothing is removed."""
    return T.duplicate_ticks(_ticks(spark, data_dir))


TICK_DUPLICATE_AUDIT_SQL = """
SELECT symbol, price, event_time, volume, count(*) AS copies
FROM tick_history GROUP BY ALL HAVING count(*) > 1
"""


def tick_null_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tick with its quarantine reason (null when usable); quarantined rows also go to their own table."""
    tagged = T.tag_unusable_ticks(_ticks(spark, data_dir))
    folder = run_folder(spark, "tick_null_quarantine")
    tagged.where(F.col("reason").isNotNull()).write.parquet(folder + "/quarantine")
    return tagged


TICK_NULL_QUARANTINE_SQL = """
SELECT symbol, price, event_time, volume,
       CASE WHEN symbol IS NULL THEN 'null_symbol' WHEN price IS NULL THEN 'null_price'
            WHEN volume IS NULL THEN 'null_volume' END AS reason
FROM tick_history
"""

