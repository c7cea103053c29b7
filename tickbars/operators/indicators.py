"""What traders read off bars: chart lines, correlation of returns, and what each bar showed at any moment."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.timecols import bucket_start, utc_date

_BLOCK = 100_000
_SPREAD = 16


def bar_states(ticks: DataFrame, arrival: str = "timestamp", order_by: tuple[str, ...] = ("partition", "offset", "pos")) -> DataFrame:
    """Every state that a one-minute bar went through: one row for each ``arrival`` time that brought it a tick.

    ``known_from`` is that time and ``known_to`` the next one for the bar, null for its
    latest state. Open and close follow event time, then ``order_by``. The ticks of one
    arrival are combined before the shuffle, so a busy minute moves one row for each record.
    """
    key = F.when(F.col("price").isNotNull(), F.struct("event_time", *order_by))
    known = ticks.groupBy("symbol", bucket_start("event_time", "1 minute").alias("minute"), F.col(arrival).alias("known_from")).agg(
        F.min(F.struct(key.alias("key"), "price")).alias("first"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(F.struct(key.alias("key"), "price")).alias("last"),
        F.sum("volume").alias("volume"),
    )
    bar = Window.partitionBy("symbol", "minute").orderBy("known_from")
    so_far = bar.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return known.select(
        "symbol",
        F.col("minute").alias("timestamp"),
        "known_from",
        F.lead("known_from").over(bar).alias("known_to"),
        F.min(F.when(F.col("first.key").isNotNull(), F.col("first"))).over(so_far)["price"].alias("open"),
        F.max("high").over(so_far).alias("high"),
        F.min("low").over(so_far).alias("low"),
        F.max(F.when(F.col("last.key").isNotNull(), F.col("last"))).over(so_far)["price"].alias("close"),
        F.sum("volume").over(so_far).alias("volume"),
    )


def _smoothed(values: np.ndarray, weight: float) -> np.ndarray:
    """Each value after moving from the one before by ``weight`` of the way to the new one."""
    return pd.Series(values).ewm(alpha=weight, adjust=False).mean().to_numpy()


def _lines(bars: pd.DataFrame) -> pd.DataFrame:
    bars = bars.sort_values("at", ignore_index=True)
    close = bars["close"].to_numpy(dtype=float)
    count = len(close)
    mean, spread, strength = (np.full(count, np.nan) for _ in range(3))
    if count >= 20:
        windows = np.lib.stride_tricks.sliding_window_view(close, 20)
        for begin in range(0, len(windows), _BLOCK):
            part = slice(begin + 19, min(begin + _BLOCK, len(windows)) + 19)
            mean[part] = windows[begin : begin + _BLOCK].mean(axis=1)
            spread[part] = windows[begin : begin + _BLOCK].std(axis=1)
    if count > 14:
        change = np.diff(close)
        rise, fall = (
            _smoothed(np.append(moved[:14].mean(), moved[14:]), 1 / 14) for moved in (np.maximum(change, 0), np.maximum(-change, 0))
        )
        moved = rise + fall
        strength[14:] = np.divide(100 * rise, moved, out=np.full(len(moved), np.nan), where=moved > 0)
    return bars.assign(
        sma_20=mean,
        upper_band=mean + 2 * spread,
        lower_band=mean - 2 * spread,
        ema_12=_smoothed(close, 2 / 13),
        ema_26=_smoothed(close, 2 / 27),
        rsi_14=strength,
    )


def candle_indicators(bars: DataFrame) -> DataFrame:
    """Moving averages, Bollinger bands and relative strength of every bar with a close.

    Bars follow each other by time whatever the gaps. The simple average and the bands span
    20 closes and are null before; the exponential averages weigh the newest close
    by 2/13 and 2/27. Relative strength smooths rises and falls over 14 changes; it is null
    before there are 14, and while the price has not moved. One task holds one symbol,
    which has at most a bar a minute: half a million a year.
    """
    rows = bars.where(F.col("close").isNotNull()).select("symbol", F.unix_micros("timestamp").alias("at"), "close")
    names = ["sma_20", "upper_band", "lower_band", "ema_12", "ema_26", "rsi_14"]
    schema = "symbol string, at long, close double, " + ", ".join(f"{name} double" for name in names)
    lines = rows.groupBy("symbol").applyInPandas(_lines, schema)
    # pandas has no nulls among numbers
    known = [F.when(~F.isnan(name), F.col(name)).alias(name) for name in names]
    return lines.select("symbol", F.timestamp_micros("at").alias("timestamp"), "close", *known)


def return_correlation(bars: DataFrame, least_days: int = 3) -> DataFrame:
    """Correlation of the daily returns of every two symbols with ``least_days`` or more common dates.

    A return is the logarithm of a UTC day's last positive close over that of the calendar
    day before. The correlation is null if the returns of either symbol are all equal.
    """
    closes = bars.where(F.col("close") > 0).groupBy("symbol", utc_date("timestamp").alias("day"))
    closes = closes.agg(F.max_by("close", "timestamp").alias("close"))
    before = Window.partitionBy("symbol").orderBy("day")
    follows = F.date_diff("day", F.lag("day").over(before)) == 1
    returns = closes.select("symbol", "day", F.when(follows, F.log(F.col("close") / F.lag("close").over(before))).alias("change"))
    returns = returns.where(F.col("change").isNotNull())
    # a day's pairs are dealt to several tasks by their first symbol
    a = returns.select(F.col("symbol").alias("symbol_a"), "day", F.col("change").alias("a"), F.pmod(F.hash("symbol"), F.lit(_SPREAD)).alias("part"))
    b = returns.select(F.col("symbol").alias("symbol_b"), "day", F.col("change").alias("b"), F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))).alias("part"))
    pairs = a.join(b, ["day", "part"]).where(F.col("symbol_a") < F.col("symbol_b")).groupBy("symbol_a", "symbol_b")
    flat = (F.min("a") == F.max("a")) | (F.min("b") == F.max("b"))
    correlation = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    found = pairs.agg(F.count(F.lit(1)).alias("days"), F.when(~flat, correlation).alias("correlation"))
    return found.where(F.col("days") >= least_days)
