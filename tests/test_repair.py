"""Repair of the stored tick table from the retained topic."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same, spark_rows
from tickbars.schemas import TICK_COLUMNS
from tickbars.sources.tables import read_tick_table, replace_ticks_since

TICKS = "symbol string, price double, event_time timestamp, volume double"


def _tick(day: int, price: float, symbol: str | None = "A") -> tuple:
    return symbol, price, dt.datetime(2026, 3, day, 12), 1.0


def test_replacing_empties_dates_without_new_ticks_and_repeats(spark, tmp_path):
    path = str(tmp_path / "ticks")
    replace_ticks_since(spark.createDataFrame([_tick(day, float(day), None) for day in (2, 3, 4, 4)], TICKS), path)
    new = [_tick(2, 9.0), _tick(3, 7.0), _tick(3, 7.0), _tick(5, 8.0)]
    for _ in range(2):
        replace_ticks_since(spark.createDataFrame(new, TICKS), path, dt.date(2026, 3, 3))
        rows = spark_rows(read_tick_table(spark, path).select(*TICK_COLUMNS))
        assert_same(rows, [_tick(2, 2.0, None), *new[1:]])


def test_replacing_by_nothing_leaves_earlier_dates(spark, tmp_path):
    path = str(tmp_path / "ticks")
    replace_ticks_since(spark.createDataFrame([_tick(2, 1.0), _tick(3, 2.0)], TICKS), path)
    replace_ticks_since(spark.createDataFrame([], TICKS), path, dt.date(2026, 3, 3))
    assert_same(spark_rows(read_tick_table(spark, path).select(*TICK_COLUMNS)), [_tick(2, 1.0)])
