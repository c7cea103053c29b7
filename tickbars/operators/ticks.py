"""Queries over stored ticks: last price, trailing range, series, daily stats, watchlists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.timecols import as_timestamp, bucket_start, interval_micros, utc_date
from tickbars.operators.joins import small_side
from tickbars.schemas import DATE_COLUMN, TICK_COLUMNS


def last_price(ticks: DataFrame, symbol: str | None = None) -> DataFrame:
    """``(symbol, price)`` of the newest tick by event time.

    With a symbol, compared exactly, that symbol only (no row if it has no
    ticks); without one, every non-null symbol. Late ticks count by their event
    time, not by where they were appended.
    """
    return last_price_with_time(ticks, symbol).select("symbol", "price")


def last_price_with_time(ticks: DataFrame, symbol: str | None = None) -> DataFrame:
    """``(symbol, event_time, price)`` of each symbol's newest tick by event time.

    Among ticks that share the newest time, any one gives the price: ordering by
    the time alone keeps the aggregation hash-based.
    """
    src = ticks.where(F.col("symbol") == F.lit(symbol)) if symbol is not None else ticks
    return (
        src.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.max("event_time").alias("event_time"), F.max_by("price", "event_time").alias("price"))
    )


def price_range(
    ticks: DataFrame,
    as_of: dt.datetime | str | None = None,
    lookback: str | dt.timedelta = "1 minute",
) -> DataFrame:
    """Highest minus lowest price per symbol over ``(as_of - lookback, as_of]``, widest first.

    ``as_of=None`` uses the current time, as a live dashboard does. A single
    price gives 0 and all-null prices give null; a null symbol is its own row.
    Rows are ordered by the range descending with nulls first, then by symbol.
    Of a date-partitioned table only the dates of the interval are read.
    """
    end = F.current_timestamp() if as_of is None else as_timestamp(as_of)
    start = F.timestamp_micros(F.unix_micros(end) - F.lit(interval_micros(lookback)))
    if DATE_COLUMN in ticks.columns:
        ticks = ticks.where(F.col(DATE_COLUMN).between(utc_date(start), utc_date(end)))
    return (
        ticks.where((F.col("event_time") > start) & (F.col("event_time") <= end))
        .groupBy("symbol")
        .agg((F.max("price") - F.min("price")).alias("volatility"))
        .orderBy(F.col("volatility").desc_nulls_first(), F.col("symbol").asc_nulls_last())
    )


def series(ticks: DataFrame, symbol: str, columns: list[str]) -> DataFrame:
    """``columns`` of every tick of one symbol, compared exactly; repeats and nulls kept."""
    return ticks.where(F.col("symbol") == F.lit(symbol)).select(*columns)


def price_series(ticks: DataFrame, symbol: str) -> DataFrame:
    """``(event_time, price)`` of every tick of one symbol, repeats and nulls kept."""
    return series(ticks, symbol, ["event_time", "price"])


def volume_series(ticks: DataFrame, symbol: str) -> DataFrame:
    """``(event_time, volume)`` of every tick of one symbol, not bucketed or summed."""
    return series(ticks, symbol, ["event_time", "volume"])


def symbol_day_activity(ticks: DataFrame) -> DataFrame:
    """Per symbol and UTC day: trades, volume, price extremes, first and last trade time."""
    return ticks.groupBy("symbol", utc_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("volume").alias("volume"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def top_symbols_by_volume(ticks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` symbols with the most volume on each UTC day, ranked 1..k.

    Ties are broken by symbol in code-point order. The ranking window holds one
    day's per-symbol totals, never ticks.
    """
    daily = (
        ticks.where(F.col("symbol").isNotNull())
        .groupBy(utc_date("event_time").alias("day"), "symbol")
        .agg(F.sum("volume").alias("volume"))
        .where(F.col("volume").isNotNull())
    )
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.col("volume").desc(), F.col("symbol")))
    return daily.withColumn("rank", rank).where(F.col("rank") <= k).select("day", "rank", "symbol", "volume")


def distinct_symbols_per_day(ticks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct symbols traded per UTC day (HyperLogLog++)."""
    return (
        ticks.where(F.col("symbol").isNotNull())
        .groupBy(utc_date("event_time").alias("day"))
        .agg(F.approx_count_distinct("symbol", rsd).alias("symbols"))
    )


def volume_quantiles(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per symbol: exact trade count and approximate volume quartiles and 99th percentile.

    Each quantile's rank error is at most ``n / accuracy``; the sketches merge
    map-side, so one hot symbol does not land whole on one task.
    """
    q = F.percentile_approx("volume", [0.25, 0.5, 0.75, 0.99], accuracy)
    return (
        ticks.where(F.col("symbol").isNotNull() & F.col("volume").isNotNull())
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("trades"), q.alias("q"))
        .select(
            "symbol",
            "trades",
            F.col("q")[0].alias("q25"),
            F.col("q")[1].alias("q50"),
            F.col("q")[2].alias("q75"),
            F.col("q")[3].alias("q99"),
        )
    )


def filter_symbols(ticks: DataFrame, symbols: list[str]) -> DataFrame:
    """Ticks of the configured symbols, given as a list and compared exactly."""
    return ticks.where(F.col("symbol").isin(list(dict.fromkeys(symbols))))


def watchlist_symbols(watchlist: DataFrame) -> DataFrame:
    """Distinct configured symbols, whatever lists they are on."""
    return watchlist.where(F.col("symbol").isNotNull()).select("symbol").distinct()


def filter_watchlist(ticks: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Ticks whose symbol equals, exactly, a symbol on any watchlist.

    A symbol listed twice does not double its ticks (semi join). The list is
    broadcast only after its size is checked.
    """
    listed = small_side(watchlist_symbols(watchlist))
    return ticks.join(listed, on="symbol", how="left_semi").select(*TICK_COLUMNS)


def watchlist_coverage(ticks: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per distinct watchlist symbol: ticks (0 if none), total volume and last trade time."""
    listed = small_side(watchlist_symbols(watchlist))
    traded = (
        ticks.join(listed, on="symbol", how="left_semi")
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("ticks"),
            F.sum("volume").alias("volume"),
            F.max("event_time").alias("last_time"),
        )
    )
    return listed.join(traded, on="symbol", how="left").select(
        "symbol", F.coalesce("ticks", F.lit(0)).cast("long").alias("ticks"), "volume", "last_time"
    )


def symbols_without_bars(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """Non-null tick symbols that no bar carries, compared exactly, with their tick counts."""
    counts = ticks.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(F.count(F.lit(1)).alias("ticks"))
    barred = bars.select("symbol").distinct()
    return counts.join(barred, on="symbol", how="left_anti")


def duplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Groups of identical tick rows (nulls equal) that occur more than once, with their size."""
    return (
        ticks.groupBy(*TICK_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def tag_unusable_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks with ``reason`` null_symbol, null_price or null_volume (first that applies), else null."""
    reason = (
        F.when(F.col("symbol").isNull(), "null_symbol")
        .when(F.col("price").isNull(), "null_price")
        .when(F.col("volume").isNull(), "null_volume")
    )
    return ticks.select(*TICK_COLUMNS, reason.alias("reason"))


def move_from_last_bar(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """Every tick beside its symbol's last finished one-minute bar, and the move since that bar's close.

    A bar counts from the end of its minute and only with a close. Ticks and bars
    meet per symbol and hour, so a busy symbol is spread over many tasks; each
    hour also gets the last bar of the hours before it, however old. Without
    such a bar, ``bar_time``, ``last_close`` and ``move`` are null.
    """
    bar = ["bar_time", "last_close"]
    finished = bars.where(F.col("close").isNotNull() & F.col("symbol").isNotNull()).select(
        "symbol",
        F.timestamp_micros(F.unix_micros("timestamp") + F.lit(interval_micros("1 minute"))).alias("at"),
        F.col("timestamp").alias("bar_time"),
        F.col("close").alias("last_close"),
    )
    finished = finished.withColumn("hour", bucket_start("at", "1 hour"))
    placed = ticks.select(*TICK_COLUMNS, bucket_start("event_time", "1 hour").alias("hour"))

    hour_end = finished.groupBy("symbol", "hour").agg(
        F.max("bar_time").alias("bar_time"), F.max_by("last_close", "bar_time").alias("last_close")
    )
    hours = placed.where(F.col("symbol").isNotNull()).select("symbol", "hour").distinct().join(
        hour_end, ["symbol", "hour"], "full"
    )
    before = Window.partitionBy("symbol").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(
        "symbol", "hour", F.col("hour").alias("at"), *[F.last(c, ignorenulls=True).over(before).alias(c) for c in bar]
    ).where(F.col("bar_time").isNotNull())

    # at one moment the carried bar comes first, then a bar that ends there, then the ticks
    rows = (
        placed.withColumns({"at": F.col("event_time"), "step": F.lit(2)})
        .unionByName(finished.withColumn("step", F.lit(1)), allowMissingColumns=True)
        .unionByName(carried.withColumn("step", F.lit(0)), allowMissingColumns=True)
    )
    so_far = Window.partitionBy("symbol", "hour").orderBy("at", "step").rowsBetween(Window.unboundedPreceding, 0)
    beside = rows.select(*TICK_COLUMNS, "step", *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in bar])
    move = F.col("price") / F.nullif(F.col("last_close"), F.lit(0.0)) - 1
    return beside.where(F.col("step") == 2).select(*TICK_COLUMNS, *bar, move.alias("move"))
