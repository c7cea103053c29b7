"""OHLCV bars: aggregation from ticks, roll-ups, upserts and checks of stored bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.timecols import bucket_start, interval_micros, utc_date
from tickbars.schemas import BAR_COLUMNS, BAR_JOB_COLUMNS, BAR_KEY, BAR_MEASURES


def _order_key(cols: Sequence[str | Column]) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in cols]
    return cols[0] if len(cols) == 1 else F.struct(*cols)


def ohlcv(
    ticks: DataFrame,
    interval: str = "1 minute",
    order_by: Sequence[str | Column] | None = None,
    *,
    any_tie: bool = False,
    time: str = "event_time",
    symbol: str = "symbol",
    price: str = "price",
    volume: str = "volume",
) -> DataFrame:
    """Open, high, low, close and volume per symbol and epoch-aligned window.

    ``order_by`` decides which tick is first and last in a window: by default
    the event time with the price as a tie-break, so equal-time trades give the
    same bar on every run and partitioning. Pass an arrival key, such as
    ``["seq"]`` or ``["timestamp", "partition", "offset", "pos"]``, to follow
    arrival order instead, or prefix it with the event time to break ties by
    arrival. Open and close consider only ticks with a price; a window whose
    prices are all null has null open, high, low and close. Windows without
    ticks give no row. The grouping is one shuffle, with partial aggregation
    before it, so hot symbols are combined on the map side.

    A composite key makes Spark aggregate by sorting. ``any_tie=True`` orders
    by the event time alone, which keeps the aggregation hash-based (about
    2.4 times faster on large inputs) but lets any price among equal-time
    ticks be the open or close, depending on the order rows are combined.

    Output columns: ``timestamp, symbol, open, high, low, close, volume``.
    """
    if any_tie and order_by is None:
        order_by = [time]
    key = _order_key(order_by or [time, price])
    priced = F.col(price).isNotNull()
    ranked = F.when(priced, key)
    return (
        ticks.groupBy(bucket_start(time, interval).alias("timestamp"), F.col(symbol).alias("symbol"))
        .agg(
            F.min_by(price, ranked).alias("open"),
            F.max(price).alias("high"),
            F.min(price).alias("low"),
            F.max_by(price, ranked).alias("close"),
            F.sum(volume).alias("volume"),
        )
        .select(*BAR_JOB_COLUMNS)
    )


def in_table_order(bars: DataFrame) -> DataFrame:
    """Bars with the stored table's column order: symbol, the measures, timestamp last."""
    return bars.select(*BAR_COLUMNS)


def rollup_bars(bars: DataFrame, width: str = "15 minutes") -> DataFrame:
    """Wider bars from stored one-minute bars, without touching ticks.

    Bars whose five measures are all null are ignored. Open is that of the
    window's earliest bar and close that of its latest; high, low and volume
    are the max, min and sum of the stored values, used as they are.
    """
    interval_micros(width)
    any_measure = F.col("open").isNotNull()
    for m in BAR_MEASURES[1:]:
        any_measure = any_measure | F.col(m).isNotNull()
    kept = bars.where(any_measure)
    return (
        kept.groupBy(bucket_start("timestamp", width).alias("timestamp"), "symbol")
        .agg(
            F.min_by("open", "timestamp").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "timestamp").alias("close"),
            F.sum("volume").alias("volume"),
        )
        .select(*BAR_JOB_COLUMNS)
    )


def upsert_bars(existing: DataFrame, updates: DataFrame, *, broadcast_updates: bool = False) -> DataFrame:
    """The bar table after inserting new keys and replacing existing ones.

    A key ``(timestamp, symbol)`` present in ``updates`` takes the update's
    row, all five measures replaced (volume is not added); other rows stay as
    they are. ``broadcast_updates`` is for callers that checked the update is
    small, such as one micro-batch.
    """
    keys = updates.select(*BAR_KEY)
    if broadcast_updates:
        keys = F.broadcast(keys)
    kept = existing.join(keys, on=BAR_KEY, how="left_anti")
    return kept.select(*BAR_COLUMNS).unionByName(updates.select(*BAR_COLUMNS))


# Integrity rules for stored bars, in the order they are checked.


def bar_violations(bars: DataFrame) -> DataFrame:
    """Stored bars that break an OHLCV law, with the first rule each one fails.

    Rules in order: a null measure; low above high; open or close outside
    ``[low, high]``; negative volume; a timestamp that is not a whole UTC minute.
    """
    o, h, l, c, v = (F.col(m) for m in BAR_MEASURES)
    us = F.unix_micros("timestamp")
    rule = (
        F.when(o.isNull() | h.isNull() | l.isNull() | c.isNull() | v.isNull(), "null_measure")
        .when(l > h, "low_above_high")
        .when((o < l) | (o > h) | (c < l) | (c > h), "open_or_close_outside")
        .when(v < 0, "negative_volume")
        .when(F.pmod(us, F.lit(60_000_000)) != 0, "unaligned_start")
    )
    return bars.select("timestamp", "symbol", rule.alias("rule")).where(F.col("rule").isNotNull())


def minute_gaps(bars: DataFrame) -> DataFrame:
    """Runs of minutes without a bar lying strictly between two bars of a symbol.

    Each run gives ``symbol, gap_start`` (its first missing minute) and
    ``gap_minutes``. Windows are ordered per symbol and UTC day, so no task
    holds more than one symbol-day of bars however hot the symbol; the gaps
    that cross midnight come from the per-day first and last minutes.
    """
    minute_us = 60_000_000
    minutes = bars.select(
        "symbol",
        (F.unix_micros("timestamp") - F.pmod(F.unix_micros("timestamp"), F.lit(minute_us))).alias("m"),
    ).distinct()
    minutes = minutes.withColumn("day", F.floor(F.col("m") / F.lit(86_400_000_000)))
    in_day = Window.partitionBy("symbol", "day").orderBy("m")
    within = (
        minutes.withColumn("prev", F.lag("m").over(in_day))
        .where(F.col("prev").isNotNull() & (F.col("m") - F.col("prev") > minute_us))
        .select("symbol", "prev", "m")
    )
    per_day = minutes.groupBy("symbol", "day").agg(F.min("m").alias("first_m"), F.max("m").alias("last_m"))
    by_day = Window.partitionBy("symbol").orderBy("day")
    across = (
        per_day.withColumn("prev", F.lag("last_m").over(by_day))
        .where(F.col("prev").isNotNull() & (F.col("first_m") - F.col("prev") > minute_us))
        .select("symbol", "prev", F.col("first_m").alias("m"))
    )
    gaps = within.unionByName(across)
    return gaps.select(
        "symbol",
        F.timestamp_micros(F.col("prev") + minute_us).alias("gap_start"),
        ((F.col("m") - F.col("prev")) / minute_us - 1).cast("long").alias("gap_minutes"),
    )


def last_bar_per_symbol(bars: DataFrame) -> DataFrame:
    """Each symbol's bar with the greatest timestamp, all columns as stored.

    Keys are unique per symbol and minute, so each measure taken at the
    greatest timestamp comes from the same row; with one scalar ``max_by`` per
    measure the aggregation stays hash-based, combined map-side.
    """
    return bars.groupBy("symbol").agg(
        *[F.max_by(m, "timestamp").alias(m) for m in BAR_MEASURES], F.max("timestamp").alias("timestamp")
    )


def candles(bars: DataFrame, symbol: str) -> DataFrame:
    """All bars of one symbol, compared exactly, in table column order."""
    return bars.where(F.col("symbol") == F.lit(symbol)).select(*BAR_COLUMNS)


def symbols(bars: DataFrame) -> DataFrame:
    """Distinct symbols of the bar table, ascending by code point, a null last."""
    return bars.select("symbol").distinct().orderBy(F.col("symbol").asc_nulls_last())


def reconcile_bars(stored: DataFrame, ticks: DataFrame, *, rel_tol: float = 1e-9) -> DataFrame:
    """Keys where stored bars and bars recomputed from ticks disagree.

    ``status`` is ``missing`` (only the ticks give the bar), ``extra`` (only
    the table has it) or ``differs``: high or low differ, volume differs beyond
    ``rel_tol`` relative (a null equals only a null), or the stored open
    (close) is not the price of a tick at the minute's first (last) event time.
    Ticks with a null symbol are left out.

    Both aggregations combine map-side: first per symbol, minute and event
    time (keeping the set of prices at that time), then per symbol and minute,
    taking the price sets at the first and last priced time. No task ever
    holds a whole minute of a hot symbol's ticks.
    """
    minute = bucket_start("event_time", "1 minute").alias("timestamp")
    per_time = (
        ticks.where(F.col("symbol").isNotNull())
        .groupBy(minute, "symbol", "event_time")
        .agg(
            F.max("price").alias("hi"),
            F.min("price").alias("lo"),
            F.sum("volume").alias("vol"),
            F.collect_set("price").alias("prices"),
        )
    )
    priced_time = F.when(F.col("hi").isNotNull(), F.col("event_time"))
    computed = per_time.groupBy("timestamp", "symbol").agg(
        F.max("hi").alias("t_high"),
        F.min("lo").alias("t_low"),
        F.sum("vol").alias("t_volume"),
        F.coalesce(F.min_by("prices", priced_time), F.array().cast("array<double>")).alias("opens"),
        F.coalesce(F.max_by("prices", priced_time), F.array().cast("array<double>")).alias("closes"),
    )
    s = stored.select(
        "timestamp",
        "symbol",
        "open",
        "close",
        F.col("high").alias("s_high"),
        F.col("low").alias("s_low"),
        F.col("volume").alias("s_volume"),
        F.lit(True).alias("in_stored"),
    )
    j = computed.withColumn("in_ticks", F.lit(True)).join(s, on=BAR_KEY, how="full_outer")

    def vol_differs(a: Column, b: Column) -> Column:
        both = a.isNotNull() & b.isNotNull()
        far = F.abs(a - b) > F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b))
        return F.when(both, far).otherwise(a.isNull() != b.isNull())

    def not_in(value: Column, prices: Column) -> Column:
        return F.when(value.isNull(), F.size(prices) > 0).otherwise(~F.array_contains(prices, value))

    differs = (
        ~F.col("t_high").eqNullSafe(F.col("s_high"))
        | ~F.col("t_low").eqNullSafe(F.col("s_low"))
        | vol_differs(F.col("t_volume"), F.col("s_volume"))
        | not_in(F.col("open"), F.col("opens"))
        | not_in(F.col("close"), F.col("closes"))
    )
    status = (
        F.when(F.col("in_stored").isNull(), "missing")
        .when(F.col("in_ticks").isNull(), "extra")
        .when(differs, "differs")
    )
    return j.select("timestamp", "symbol", status.alias("status")).where(F.col("status").isNotNull())


def realized_volatility(bars: DataFrame) -> DataFrame:
    """Per symbol and UTC day: the number of returns between successive closes, and their root sum of squares.

    Returns are logarithmic and never span two days. Bars without a positive
    close are left out, and so is a day with fewer than two others.
    """
    day = Window.partitionBy("symbol", "day").orderBy("timestamp")
    closes = bars.where(F.col("close") > 0).select("symbol", utc_date("timestamp").alias("day"), "timestamp", "close")
    moves = closes.withColumn("move", F.log(F.col("close") / F.lag("close").over(day)))
    return (
        moves.where(F.col("move").isNotNull())
        .groupBy("symbol", "day")
        .agg(F.count("move").alias("returns"), F.sqrt(F.sum(F.col("move") * F.col("move"))).alias("realized_vol"))
    )


def day_ticker(bars: DataFrame) -> DataFrame:
    """Each symbol's last price, change, high, low and volume over the 24 hours up to the newest bar's end.

    The change is in percent of the last close before those hours, however old.
    Symbols without a bar in them give no row; a value that no bar provides is null.
    """
    newest = bars.agg(F.max(F.unix_micros("timestamp"))).first()[0]
    start = F.timestamp_micros(F.lit(newest).cast("long") + F.lit(interval_micros("1 minute") - interval_micros("1 day")))
    recent = F.col("timestamp") >= start
    closed = F.col("close").isNotNull()
    totals = bars.groupBy("symbol").agg(
        F.max_by("close", F.when(closed & recent, F.col("timestamp"))).alias("last_price"),
        F.max_by("close", F.when(closed & ~recent, F.col("timestamp"))).alias("prior_price"),
        F.max(F.when(recent, F.col("high"))).alias("high"),
        F.min(F.when(recent, F.col("low"))).alias("low"),
        F.sum(F.when(recent, F.col("volume"))).alias("volume"),
        F.max("timestamp").alias("timestamp"),
    )
    change = 100 * (F.col("last_price") - F.col("prior_price")) / F.nullif(F.col("prior_price"), F.lit(0.0))
    return totals.where(recent).select(
        "symbol", "last_price", "prior_price", change.alias("change_pct"), "high", "low", "volume"
    )
