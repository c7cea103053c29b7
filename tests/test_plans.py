"""Physical plans: filters reach the scan, slices prune dates, bars take one shuffle."""

from __future__ import annotations

import datetime as dt

import contextlib
import io

from tickbars.operators.ticks import price_range
from tickbars.sources.tables import DATE_COLUMN, read_ticks, table_path, time_slice, write_time_partitioned
from tickbars.sources.topics import as_records
from tickbars.plans import dashboard, history


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_symbol_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(dashboard.price_series_panel(spark, sf001))
    assert "PushedFilters: [IsNotNull(symbol), EqualTo(symbol,KESTREL:BTXUSD)]" in plan
    assert "ReadSchema: struct<symbol:string,price:double,event_time:timestamp>" in plan


def test_bars_shuffle_once_after_partial_aggregation(spark, sf001):
    plan = _plan(history.ohlcv_1m(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_min_by" in plan
    assert "PushedFilters" in plan


def test_time_slice_prunes_dates(spark, sf001):
    df = history.time_partitioned_ticks(spark, sf001, "2026-03-05 23:00:00", "2026-03-06 01:00:00")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(utc_date" in plan
    assert "(utc_date#" in plan and ">= 2026-03-05" in plan and "<= 2026-03-06" in plan
    assert df.count() == history._ticks(spark, sf001).where(
        "event_time >= '2026-03-05 23:00:00' AND event_time < '2026-03-06 01:00:00'"
    ).count()


def test_watchlist_is_broadcast_after_its_size_check(spark, sf001):
    assert "BroadcastHashJoin" in _plan(history.watchlist_ticks(spark, sf001)) or "BroadcastExchange" in _plan(
        history.watchlist_ticks(spark, sf001)
    )


def test_slice_across_midnight_matches_a_filter(spark, sf001):
    got = history.time_partitioned_ticks(spark, sf001, "2026-03-08 23:00:00", "2026-03-09 01:00:00")
    ticks = history._ticks(spark, sf001)
    want = ticks.where("event_time >= timestamp'2026-03-08 23:00:00' AND event_time < timestamp'2026-03-09 01:00:00'")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_slice_that_ends_at_midnight_reads_no_further_date(spark):
    days = [(dt.date(2026, 3, day), dt.datetime(2026, 3, day, 1)) for day in (1, 2, 3)]
    table = spark.createDataFrame(days, f"{DATE_COLUMN} date, event_time timestamp")
    plan = time_slice(table, "event_time", "2026-03-01 00:00:00", "2026-03-02 00:00:00")._jdf.queryExecution().toString()
    assert "2026-03-01" in plan and f"{DATE_COLUMN}" in plan
    assert "<= 2026-03-01" in plan


def test_frames_are_published_from_every_task(spark):
    values = spark.range(100, numPartitions=4).selectExpr("cast(cast(id as string) as binary) AS value")
    assert as_records(values, "trades", partitions=None).rdd.getNumPartitions() == 4


def test_any_tied_price_keeps_aggregation_hash_based(spark, sf001):
    jobs = (
        history.ohlcv_1m, history.ohlcv_1h, history.ohlcv_1d, history.last_price_all_symbols, dashboard.last_price_panel
    )
    for job in jobs:
        plan = _plan(job(spark, sf001))
        assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_trailing_range_reads_only_its_dates(spark, sf001, tmp_path):
    ticks = history._ticks(spark, sf001)
    write_time_partitioned(ticks, str(tmp_path / "ticks"), "event_time")
    got = price_range(read_ticks(spark, str(tmp_path / "ticks")), "2026-03-09 00:10:00", "1 hour")
    filters = _plan(got).split("PartitionFilters: [")[1].split("]")[0]
    assert ">= 2026-03-08" in filters and "<= 2026-03-09" in filters
    assert got.collect() == price_range(ticks, "2026-03-09 00:10:00", "1 hour").collect()


def test_candles_of_a_range_read_only_its_dates(spark, sf001, tmp_path):
    bars = spark.read.parquet(table_path(sf001, "bar_history"))
    write_time_partitioned(bars, table_path(str(tmp_path), "bar_history"), "timestamp")
    got = dashboard.candles_time_range(spark, str(tmp_path))
    filters = _plan(got).split("PartitionFilters: [")[1].split("]")[0]
    assert ">= 2026-03-05" in filters and "<= 2026-03-05" in filters
    assert sorted(got.collect()) == sorted(dashboard.candles_time_range(spark, sf001).collect())
