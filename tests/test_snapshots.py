"""Tick and bar tables whose maintenance is stopped at every step, or runs beside a half-written batch."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from tests.brute import trades_of
from tests.compare import assert_same, spark_rows
from tickbars.plans import streams
from tickbars.schemas import TICK_COLUMNS
from tickbars.sources import tables
from tickbars.sources.tables import table_path

TICKS = "symbol string, price double, event_time timestamp, volume double"
BARS = "symbol string, open double, high double, low double, close double, volume double, timestamp timestamp"
T0 = dt.datetime(2026, 3, 1)


class Stopped(Exception):
    """What a job that is stopped in the middle raises in these tests."""


def _tick(day: int, price: float, symbol: str = "A") -> tuple:
    return symbol, price, T0 + dt.timedelta(days=day), 1.0


def _bar(day: int, price: float, symbol: str = "A") -> tuple:
    return symbol, price, price, price, price, 1.0, T0 + dt.timedelta(days=day)


def _ticks(spark, path, **kwargs):
    return sorted(row.price for row in tables.read_tick_table(spark, path, **kwargs).collect())


def _bars(spark, path):
    return {(row.timestamp - T0).days: row.close for row in tables.read_bar_log(spark, path).collect()}


@pytest.mark.parametrize("step", ["write_time_partitioned", "dates_in", "commit"])
@pytest.mark.parametrize("begun", [False, True])
def test_a_stop_at_any_step_leaves_the_table_and_nothing_to_revive(spark, tmp_path, monkeypatch, step, begun):
    ticks, bars = str(tmp_path / "ticks"), str(tmp_path / "bars")
    tables.replace_ticks_since(spark.createDataFrame([_tick(1, 1.0), _tick(4, 4.0)], TICKS), ticks)
    tables.append_ticks(spark.createDataFrame([_tick(4, 4.5)], TICKS), ticks, 0)
    tables.init_bar_log(spark.createDataFrame([_bar(1, 1.0), _bar(4, 4.0)], BARS), bars)
    tables.append_bar_revisions(spark.createDataFrame([_bar(4, 4.5)], BARS), bars, 0)
    original = getattr(tables, step)

    def stopped(job, calls=1):
        """Stop ``job`` at its nth call of the step, before the step or right after it."""
        made = []

        def call(*args, **kwargs):
            made.append(step)
            if len(made) < calls or (begun and step != "commit"):
                result = original(*args, **kwargs)
            if len(made) == calls:
                raise Stopped
            return result

        monkeypatch.setattr(tables, step, call)
        with pytest.raises(Stopped):
            job()
        monkeypatch.setattr(tables, step, original)
        assert _ticks(spark, ticks) == [1.0, 4.0, 4.5]
        assert _bars(spark, bars) == {1: 1.0, 4: 4.5}

    stopped(lambda: tables.compact_tick_table(spark, ticks))
    stopped(lambda: tables.compact_bar_log(spark, bars))
    stopped(lambda: tables.upsert_bar_table(spark, bars, spark.createDataFrame([_bar(4, 99.0), _bar(9, 9.0)], BARS)))
    # a repair folds the stream's batches first, and then writes
    repair = spark.createDataFrame([_tick(4, 99.0)], TICKS)
    stopped(lambda: tables.replace_ticks_since(repair, ticks, dt.date(2026, 3, 3)), calls=2)
    # the next repair has no tick for the day that the stopped one had written
    tables.replace_ticks_since(spark.createDataFrame([_tick(5, 5.0)], TICKS), ticks, dt.date(2026, 3, 3))
    assert _ticks(spark, ticks) == [1.0, 5.0]
    assert tables.upsert_bar_table(spark, bars, spark.createDataFrame([_bar(1, 7.0), _bar(8, 8.0)], BARS)) == 2
    assert _bars(spark, bars) == {1: 7.0, 4: 4.5, 8: 8.0}


def test_compaction_leaves_a_half_written_batch_alone(spark, tmp_path):
    ticks, bars = str(tmp_path / "ticks"), str(tmp_path / "bars")
    for at in range(2):
        tables.append_ticks(spark.createDataFrame([_tick(at, float(at)), _tick(5, 5.0 + at)], TICKS), ticks, at)
        tables.append_bar_revisions(spark.createDataFrame([_bar(at, float(at)), _bar(5, 5.0 + at)], BARS), bars, at)
    for path in (ticks, bars):  # as if the second batch had written only one of its two dates so far
        (tmp_path / path / "batches/batch_id=1/_SUCCESS").unlink()
        next((tmp_path / path / "batches/batch_id=1").glob("*=2026-03-06")).rename(tmp_path / f"{path}-later")
    assert tables.compact_tick_table(spark, ticks) == tables.compact_bar_log(spark, bars) == 1
    assert _ticks(spark, ticks) == [0.0, 5.0] and _bars(spark, bars) == {0: 0.0, 5: 5.0}
    for _ in range(2):  # the batch is retried, once after it had been completed
        tables.append_ticks(spark.createDataFrame([_tick(1, 1.0), _tick(5, 6.0)], TICKS), ticks, 1)
        tables.append_bar_revisions(spark.createDataFrame([_bar(1, 1.0), _bar(5, 6.0)], BARS), bars, 1)
        assert _ticks(spark, ticks) == [0.0, 1.0, 5.0, 6.0] and _bars(spark, bars) == {0: 0.0, 1: 1.0, 5: 6.0}
        tables.compact_tick_table(spark, ticks)
        tables.compact_bar_log(spark, bars)


def test_many_compactions_merge_and_a_second_job_fails(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MOST_WRITES", 2)
    path = str(tmp_path / "ticks")
    for at in range(5):
        tables.append_ticks(spark.createDataFrame([_tick(1, float(at))], TICKS), path, 10 * at)
        tables.compact_tick_table(spark, path)
    assert _ticks(spark, path) == [0.0, 1.0, 2.0, 3.0, 4.0]
    assert len(tables.current_snapshot(spark, path).files) <= 2
    with pytest.raises(RuntimeError, match="another job"):
        tables.commit(spark, path, tables.Snapshot(), [], -1)


def test_the_newest_price_reads_only_the_newest_dates(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "ticks")
    rows = [_tick(day, float(day)) for day in range(9)] + [_tick(0, 50.0, "rare"), _tick(3, 51.0, "a")]
    tables.replace_ticks_since(spark.createDataFrame(rows, TICKS), path)
    tables.append_ticks(spark.createDataFrame([_tick(9, 9.5)], TICKS), path, 0)
    read, original = [], tables.read_tick_table
    monkeypatch.setattr(tables, "read_tick_table", lambda s, p, dates: read.append(len(dates)) or original(s, p, dates))
    assert spark_rows(tables.newest_price(spark, path, "A")) == [("A", 9.5)] and read == [1]
    assert spark_rows(tables.newest_price(spark, path, "rare")) == [("rare", 50.0)] and sum(read[1:]) == 10
    assert spark_rows(tables.newest_price(spark, path, "none")) == []
    assert spark_rows(tables.newest_price(spark, str(tmp_path / "empty"), "A")) == []


def _trades(spark, folder: str, table: str) -> list[tuple]:
    """``(segment or day, event ms, partition, offset, position, symbol, price, volume)`` in order of the first."""
    rows = spark.read.parquet(table_path(folder, table)).collect()
    found = [
        (row.segment if table == "topic_segments" else row.timestamp.date(), t["t"], row.partition, row.offset, at, t["s"], t["p"], t["v"])
        for row in rows
        for at, t in enumerate(trades_of(row.value))
    ]
    return sorted(found, key=lambda trade: trade[0])


def _time(ms: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_tick_table_compacted_while_streaming(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = [(symbol, price, _time(ms), volume) for _, ms, *_, symbol, price, volume in _trades(spark, folder, "topic_records")]
    assert_same(spark_rows(streams.tick_table_compaction(spark, folder).select(*TICK_COLUMNS)), expected)


def _kept_and_dropped(trades: list[tuple]) -> tuple[list[tuple], Counter]:
    """Trades that a one-minute watermark keeps, and how many it drops by symbol and minute."""
    kept, dropped, newest, mark = [], Counter(), -(10**18), -(10**18)
    for at, trade in enumerate(trades):
        if at and trade[0] != trades[at - 1][0]:
            mark = newest - 60_000
        minute = trade[1] // 60_000 * 60_000
        if minute + 60_000 <= mark:
            dropped[trade[5], _time(minute)] += 1
        else:
            kept.append(trade)
        newest = max(newest, trade[1])
    return kept, dropped


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_bar_table_compacted_while_streaming(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = {(row[0], row[-1]): tuple(row) for row in tables.read_bars(spark, table_path(folder, "bar_history")).collect()}
    groups = defaultdict(list)
    kept, dropped = _kept_and_dropped(_trades(spark, folder, "topic_segments"))
    assert dropped
    for _, *order, symbol, price, volume in kept:
        groups[symbol, _time(order[0] // 60_000 * 60_000)].append((order, price, volume))
    for (symbol, minute), ticks in groups.items():
        ticks.sort()
        prices = [price for _, price, _ in ticks]
        expected[symbol, minute] = (symbol, prices[0], max(prices), min(prices), prices[-1], sum(v for *_, v in ticks), minute)
    assert_same(spark_rows(streams.bar_table_compaction(spark, folder)), expected.values(), digits=9)


def test_late_drops_of_a_busy_session(spark, sf0001):
    _, dropped = _kept_and_dropped(_trades(spark, sf0001, "topic_segments"))
    got = Counter()
    for row in streams.stream_late_drop_audit(spark, sf0001).collect():
        got[row.symbol, row.minute] += row.dropped_ticks
    assert got == dropped and dropped
