"""Stored tick and bar tables: scans, date-partitioned writes, time slices and upserts."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions.timecols import as_timestamp, as_utc_date, utc_date
from tickbars.operators.bars import upsert_bars
from tickbars.schemas import BAR_COLUMNS, DATE_COLUMN, TICK_COLUMNS
from tickbars.sources.snapshots import (
    Snapshot,
    append_batch,
    batches_after,
    commit,
    current_snapshot,
    dates_in,
    new_files,
    read_batch_rows,
    read_files,
)


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_ticks(spark: SparkSession, path: str) -> DataFrame:
    """The tick table ``symbol, price, event_time, volume`` at ``path``.

    A date-partitioned table keeps its date column, on which time filters prune.
    """
    ticks = spark.read.parquet(path)
    return ticks.select(*TICK_COLUMNS, *[c for c in (DATE_COLUMN,) if c in ticks.columns])


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    """The bar table ``symbol, open, high, low, close, volume, timestamp`` at ``path``."""
    return spark.read.parquet(path).select(*BAR_COLUMNS)


def with_date_partition(df: DataFrame, time_col: str) -> DataFrame:
    """``df`` plus its partition column, failing the job on a null time.

    A null time has no date to be filed under; the stored tables declare the
    time column not null, so such a row is an error, not something to drop.
    """
    checked = F.when(
        F.col(time_col).isNull(), F.raise_error(F.lit(f"{time_col} is null: row rejected"))
    ).otherwise(F.col(time_col))
    return df.withColumn(time_col, checked.cast("timestamp")).withColumn(DATE_COLUMN, utc_date(time_col))


def write_time_partitioned(df: DataFrame, path: str, time_col: str, mode: str = "overwrite") -> None:
    """Write ``df`` split into folders by the UTC date of ``time_col``.

    In overwrite mode only the dates present in ``df`` are replaced (dynamic
    partition overwrite). Rows are range-partitioned on (date, symbol, time),
    so each task writes one or two dates and a hot symbol's day is split over
    many tasks; files come out sorted by symbol and time, which lets a symbol
    or time filter skip row groups. The symbol stays a column, never a folder
    name.
    """
    dated = with_date_partition(df, time_col)
    order = [DATE_COLUMN, *[c for c in ("symbol", time_col) if c in dated.columns]]
    (
        dated.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DATE_COLUMN)
        .parquet(path)
    )


def _last_date_before(end: dt.datetime | dt.date | str) -> dt.date:
    """The date of the last moment before ``end``, so that midnight does not touch the next date."""
    if isinstance(end, str):
        end = dt.datetime.fromisoformat(end)
    if not isinstance(end, dt.datetime):
        end = dt.datetime(end.year, end.month, end.day)
    return as_utc_date(end - dt.timedelta(microseconds=1))


def time_slice(
    df: DataFrame,
    time_col: str,
    start: dt.datetime | str | None,
    end: dt.datetime | str | None,
    date_col: str | None = None,
) -> DataFrame:
    """Rows with ``start <= time_col < end``; either bound may be open.

    If the table has a date column, its matching range is added as a second
    predicate so a date-partitioned scan reads only the dates the slice touches.
    """
    if date_col is None and DATE_COLUMN in df.columns:
        date_col = DATE_COLUMN
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(time_col) >= as_timestamp(start))
        if date_col:
            cond = cond & (F.col(date_col) >= F.lit(as_utc_date(start)))
    if end is not None:
        cond = cond & (F.col(time_col) < as_timestamp(end))
        if date_col:
            cond = cond & (F.col(date_col) <= F.lit(_last_date_before(end)))
    return df.where(cond)


def read_time_slice(
    spark: SparkSession, path: str, time_col: str, start, end, columns: list[str] | None = None
) -> DataFrame:
    """A ``[start, end)`` slice of a date-partitioned table, pruned to the dates it touches."""
    df = time_slice(spark.read.parquet(path), time_col, start, end, date_col=DATE_COLUMN)
    return df.select(*(columns or [c for c in df.columns if c != DATE_COLUMN]))


# ------------------------------------------------------------------ bar table
#
# A stream revises bars in every micro-batch. Each batch appends its revisions, and
# readers lay the newest revision of each key over the files of the current snapshot.
# Compaction folds the revisions into new files for the dates they touch.


_BARS = "symbol string, open double, high double, low double, close double, volume double, timestamp timestamp"


def init_bar_log(bars: DataFrame, path: str) -> None:
    """Start a bar table with ``bars``, or replace all of it. Stop the stream that writes to it first."""
    spark = bars.sparkSession
    before = current_snapshot(spark, path)
    through = max([before.through, *batches_after(spark, path, before.through)])
    written, folder = new_files(path)
    write_time_partitioned(bars.select(*BAR_COLUMNS), folder, "timestamp")
    dates = dates_in(spark.read.schema(f"timestamp timestamp, {DATE_COLUMN} date").parquet(folder))
    commit(spark, path, before, [(date, written) for date in dates], through)


def append_bar_revisions(batch: DataFrame, path: str, batch_id: int) -> None:
    """Record one micro-batch's revised bars, once however often the batch is retried."""
    append_batch(batch.select(*BAR_COLUMNS).withColumn(DATE_COLUMN, utc_date("timestamp")), path, batch_id)


def _bars_at(spark: SparkSession, path: str, snapshot: Snapshot, ids: list[int], dates: list | None) -> DataFrame:
    from tickbars.streaming.sinks import latest_revisions

    base = read_files(spark, path, snapshot, _BARS, dates).select(*BAR_COLUMNS)
    if not ids:
        return base
    revisions = read_batch_rows(spark, path, ids, _BARS)
    if dates is not None:
        revisions = revisions.where(F.col(DATE_COLUMN).isin(dates))
    return upsert_bars(base, latest_revisions(revisions, ["timestamp", "symbol"], ["open", "high", "low", "close", "volume"]))


def read_bar_log(spark: SparkSession, path: str, dates: list | None = None) -> DataFrame:
    """The current bars: the newest revision of each key laid over the snapshot's files.

    ``dates`` limits both to those UTC dates, so only their folders are read.
    """
    snapshot = current_snapshot(spark, path)
    return _bars_at(spark, path, snapshot, batches_after(spark, path, snapshot.through), dates)


def compact_bar_log(spark: SparkSession, path: str) -> int:
    """Fold the complete batches of revisions into new files; returns how many there were.

    Only the dates they touch are rewritten. It may run beside the stream, whose
    unfinished batch is left alone, and changes nothing that readers see.
    """
    snapshot = current_snapshot(spark, path)
    ids = batches_after(spark, path, snapshot.through)
    if not ids:
        return 0
    dates = dates_in(read_batch_rows(spark, path, ids, _BARS))
    written, folder = new_files(path)
    write_time_partitioned(_bars_at(spark, path, snapshot, ids, dates), folder, "timestamp")
    kept = [file for file in snapshot.files if file[0] not in dates]
    commit(spark, path, snapshot, kept + [(date, written) for date in dates], ids[-1])
    return len(ids)


def upsert_bar_table(spark: SparkSession, path: str, updates: DataFrame) -> int:
    """Upsert ``updates`` into the bar table at ``path`` in one batch; returns the rows upserted.

    Keys present in ``updates`` replace all five measures; others stay. Only the dates
    the updates touch are read and rewritten, and all of them switch at once, so a stop
    leaves the old table. The update keys are broadcast when their count, taken anyway
    for the report, is within the broadcast bound.
    """
    from tickbars.operators.joins import BROADCAST_MAX_ROWS

    updates = updates.select(*BAR_COLUMNS).persist()
    try:
        found = updates.groupBy(utc_date("timestamp").alias("day")).count().collect()
        count = sum(row["count"] for row in found)
        if count == 0:
            return 0
        dates = [row.day for row in found]
        snapshot = current_snapshot(spark, path)
        ids = batches_after(spark, path, snapshot.through)
        touched = sorted({*dates, *(dates_in(read_batch_rows(spark, path, ids, _BARS)) if ids else [])})
        stored = _bars_at(spark, path, snapshot, ids, touched)
        written, folder = new_files(path)
        merged = upsert_bars(stored, updates, broadcast_updates=count <= BROADCAST_MAX_ROWS)
        write_time_partitioned(merged, folder, "timestamp")
        kept = [file for file in snapshot.files if file[0] not in touched]
        commit(spark, path, snapshot, kept + [(date, written) for date in touched], max([snapshot.through, *ids]))
        return count
    finally:
        updates.unpersist()


# ------------------------------------------------------------------ tick table
#
# The tick job appends each micro-batch. Compaction folds the batches into one new set of
# files, which joins those that already hold a date; once a date has MOST_WRITES of
# them, they are merged into one.


_TICKS = "symbol string, price double, event_time timestamp, volume double"
MOST_WRITES = 8


def append_ticks(ticks: DataFrame, path: str, batch_id: int) -> None:
    """Append one micro-batch of ticks, once however often the batch is retried."""
    append_batch(ticks.select(*TICK_COLUMNS).withColumn(DATE_COLUMN, utc_date("event_time")), path, batch_id)


def read_tick_table(spark: SparkSession, path: str, dates: list | None = None) -> DataFrame:
    """All ticks of a tick table, with their date column; ``dates`` limits what is read to those UTC dates."""
    snapshot = current_snapshot(spark, path)
    columns = [*TICK_COLUMNS, DATE_COLUMN]
    ticks = read_files(spark, path, snapshot, _TICKS, dates).select(*columns)
    ids = batches_after(spark, path, snapshot.through)
    if not ids:
        return ticks
    recent = read_batch_rows(spark, path, ids, _TICKS).select(*columns)
    if dates is not None:
        recent = recent.where(F.col(DATE_COLUMN).isin(dates))
    return ticks.unionByName(recent)


def newest_price(spark: SparkSession, path: str, symbol: str) -> DataFrame:
    """``price``: what :func:`tickbars.operators.ticks.last_price` gives for one symbol of a tick table.

    Dates are read from the newest back, twice as many each time, until one holds
    the symbol: an active symbol costs one day, not its history.
    """
    from tickbars.operators.ticks import last_price

    snapshot = current_snapshot(spark, path)
    ids = batches_after(spark, path, snapshot.through)
    recent = dates_in(read_batch_rows(spark, path, ids, _TICKS)) if ids else []
    dates = sorted({*snapshot.dates(), *recent}, reverse=True)
    begin, count = 0, 1
    while True:
        found = last_price(read_tick_table(spark, path, dates[begin : begin + count]), symbol)
        begin, count = begin + count, 2 * count
        if begin >= len(dates) or not found.isEmpty():
            return found


def compact_tick_table(spark: SparkSession, path: str) -> int:
    """Fold the complete batches into few sorted files; returns how many batches there were.

    It costs what has arrived since the last time, plus the dates due for merging. It may
    run beside the tick job, whose unfinished batch is left alone, and changes
    nothing that readers see.
    """
    snapshot = current_snapshot(spark, path)
    ids = batches_after(spark, path, snapshot.through)
    if not ids:
        return 0
    batches = read_batch_rows(spark, path, ids, _TICKS)
    dates = dates_in(batches)
    writes = Counter(date for date, _ in snapshot.files)
    merged = [date for date in dates if writes[date] >= MOST_WRITES]
    ticks = batches.select(*TICK_COLUMNS).unionByName(read_files(spark, path, snapshot, _TICKS, merged).select(*TICK_COLUMNS))
    written, folder = new_files(path)
    write_time_partitioned(ticks, folder, "event_time")
    kept = [file for file in snapshot.files if file[0] not in merged]
    commit(spark, path, snapshot, kept + [(date, written) for date in dates], ids[-1])
    return len(ids)


def replace_ticks_since(ticks: DataFrame, path: str, since: dt.date | None = None) -> None:
    """Replace all ticks from the UTC date ``since`` on by those of ``ticks``; earlier dates are not touched.

    Without ``since`` the whole table is replaced, or started. Dates for which ``ticks``
    has nothing end up empty. All dates switch at once, so a stop leaves either the
    old or the new ticks. Stop the tick job first.
    """
    spark = ticks.sparkSession
    compact_tick_table(spark, path)
    snapshot = current_snapshot(spark, path)
    written, folder = new_files(path)
    start = None if since is None else str(since)
    write_time_partitioned(time_slice(ticks.select(*TICK_COLUMNS), "event_time", start, None), folder, "event_time")
    dates = dates_in(spark.read.schema(f"event_time timestamp, {DATE_COLUMN} date").parquet(folder))
    kept = [file for file in snapshot.files if since is not None and file[0] < since]
    commit(spark, path, snapshot, kept + [(date, written) for date in dates], snapshot.through)
