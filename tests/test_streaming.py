"""Streaming jobs over a scripted topic: late data, the watermark, restarts and retries.

One symbol; each step appends one file of records to the topic folder and runs
every job once with ``availableNow`` on its own checkpoint. Ticks, made up for
the test, are ``(seconds after 2024-01-01 00:00, price, volume)`` in arrival
order.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tickbars.functions.avro import encode_envelope
from tickbars.schemas import BAR_COLUMNS, RECORD
from tickbars.sources.snapshots import new_files
from tickbars.sources.tables import compact_bar_log, compact_tick_table, read_bar_log, read_tick_table, upsert_bar_table, write_time_partitioned
from tickbars.sources.topics import Topic, read_topic_stream
from tickbars.streaming import jobs
from tickbars.streaming.sinks import read_batches, read_latest_version, write_batch

T0 = dt.datetime(2024, 1, 1)
EPOCH_MS = 1704067200000
STEPS = [
    [(10, 100, 1), (50, 103, 2), (30, 99, 1)],
    [(5, 98, 1), (70, 104, 1)],
    [(150, 105, 2)],
    [(80, 101, 1), (20, 500, 9)],
    [(200, 106, 1)],
    [(100, 1, 9)],
]
CATCH_UP = {"availableNow": True}


def _records(spark, step: int, ticks, first_offset: int):
    rows = []
    for i, (sec, price, vol) in enumerate(ticks):
        value = encode_envelope("trade", [{"s": "A", "p": float(price), "t": EPOCH_MS + sec * 1000, "v": float(vol), "c": None}])
        sent = T0 + dt.timedelta(minutes=10, seconds=step * 60 + i)
        rows.append((None, value, "trades", 0, first_offset + i, sent, 0))
    return spark.createDataFrame(rows, RECORD)


def _minute(m: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=m)


@pytest.fixture(scope="module")
def scripted(spark):
    root = tempfile.mkdtemp(prefix="tickbars-stream-")
    topic = Topic(path=root + "/topic")
    spark.createDataFrame([], RECORD).write.parquet(topic.path)
    offset = 100
    starts = {
        "ticks": lambda: jobs.start_tick_job(
            read_topic_stream(spark, topic), root + "/ticks", root + "/quarantine", root + "/ck_ticks", CATCH_UP
        ),
        "bars": lambda: jobs.start_bar_job(
            read_topic_stream(spark, topic), root + "/bars", root + "/report", root + "/ck_bars", trigger=CATCH_UP
        ),
        "closed": lambda: jobs.start_closed_bar_job(
            read_topic_stream(spark, topic), root + "/closed", root + "/ck_closed", trigger=CATCH_UP
        ),
        "last": lambda: jobs.start_last_price_job(
            read_topic_stream(spark, topic), root + "/last", root + "/ck_last", CATCH_UP
        ),
        "audit": lambda: jobs.start_late_drop_audit_job(
            read_topic_stream(spark, topic), root + "/audit", root + "/marks", root + "/ck_audit", trigger=CATCH_UP
        ),
        "files": lambda: jobs.start_tick_files_job(
            read_topic_stream(spark, topic), root + "/tick_files", root + "/ck_files", CATCH_UP
        ),
    }
    bar_states = []
    dropped_by_spark = 0
    for step, ticks in enumerate(STEPS):
        _records(spark, step, ticks, offset).coalesce(1).write.mode("append").parquet(topic.path)
        offset += len(ticks)
        for name, start in starts.items():
            q = start()
            q.awaitTermination()
            assert q.exception() is None
            if name == "bars":
                for progress in q.recentProgress:
                    for op in progress.get("stateOperators", []):
                        dropped_by_spark += op.get("numRowsDroppedByWatermark", 0)
        bar_states.append({r.timestamp: tuple(r)[1:6] for r in read_bar_log(spark, root + "/bars").collect()})
        if step == 2:
            # Compaction midway must not change what readers see.
            compact_bar_log(spark, root + "/bars")
            assert {r.timestamp: tuple(r)[1:6] for r in read_bar_log(spark, root + "/bars").collect()} == bar_states[-1]
    # A restart with nothing new must change nothing.
    for start in starts.values():
        q = start()
        q.awaitTermination()
    scripted_drops.append(dropped_by_spark)
    return root, bar_states


scripted_drops: list[int] = []


def test_bar_revisions_follow_the_watermark(spark, scripted):
    _, states = scripted
    assert states[0] == {_minute(0): (100.0, 103.0, 99.0, 103.0, 4.0)}
    assert states[1][_minute(0)] == (98.0, 103.0, 98.0, 103.0, 5.0)
    assert states[1][_minute(1)] == (104.0, 104.0, 104.0, 104.0, 1.0)
    assert states[2][_minute(2)] == (105.0, 105.0, 105.0, 105.0, 2.0)
    # The tick at 80 s is behind the watermark but its minute is still open; 20 s is dropped.
    assert states[3][_minute(0)] == (98.0, 103.0, 98.0, 103.0, 5.0)
    assert states[3][_minute(1)] == (104.0, 104.0, 101.0, 101.0, 2.0)
    assert states[4][_minute(3)] == (106.0, 106.0, 106.0, 106.0, 1.0)
    assert states[5] == states[4]
    assert sum(v[4] for v in states[5].values()) == 10.0


def test_tick_table_keeps_every_tick_once(spark, scripted):
    root, _ = scripted
    ticks = read_tick_table(spark, root + "/ticks")
    assert ticks.count() == 10
    assert ticks.agg(F.sum("volume")).first()[0] == 28.0
    files = spark.read.parquet(root + "/tick_files")
    assert files.count() == 10 and files.agg(F.sum("volume")).first()[0] == 28.0


def test_closed_bars_are_written_once(spark, scripted):
    root, _ = scripted
    rows = spark.read.parquet(root + "/closed").select(*BAR_COLUMNS).collect()
    assert sorted((r.timestamp, r.open, r.close, r.volume) for r in rows) == [
        (_minute(0), 98.0, 103.0, 5.0),
        (_minute(1), 104.0, 101.0, 2.0),
    ]


def test_last_price_by_event_time(spark, scripted):
    root, _ = scripted
    (row,) = read_latest_version(spark, root + "/last").collect()
    assert (row.symbol, row.event_time, row.price) == ("A", T0 + dt.timedelta(seconds=200), 106.0)


def test_late_drop_audit_counts_what_the_watermark_drops(spark, scripted):
    root, _ = scripted
    rows = read_batches(spark, root + "/audit").collect()
    assert sorted((r.symbol, r.minute, r.dropped_ticks) for r in rows) == [
        ("A", _minute(0), 1),
        ("A", _minute(1), 1),
    ]
    # The bar stream itself reports the same number of rows dropped by its watermark.
    assert scripted_drops == [2]


def test_retried_batch_writes_once(spark):
    root = tempfile.mkdtemp(prefix="tickbars-retry-")
    df = spark.createDataFrame([(1, "x"), (2, "y")], "a int, b string")
    write_batch(df, root + "/t", 7)
    write_batch(df, root + "/t", 7)
    assert spark.read.parquet(root + "/t").count() == 2


def test_upsert_twice_gives_the_same_table(spark):
    root = tempfile.mkdtemp(prefix="tickbars-upsert-")
    old = spark.createDataFrame(
        [("A", 1.0, 2.0, 0.5, 1.5, 3.0, _minute(0)), ("A", 1.0, 1.0, 1.0, 1.0, 1.0, _minute(1))],
        "symbol string, open double, high double, low double, close double, volume double, timestamp timestamp",
    )
    new = spark.createDataFrame(
        [("A", 9.0, 9.0, 9.0, 9.0, 4.0, _minute(1)), ("B", 5.0, 5.0, 5.0, 5.0, 0.0, _minute(1))], old.schema
    )
    upsert_bar_table(spark, root + "/bars", old)
    assert upsert_bar_table(spark, root + "/bars", new) == 2
    first = sorted(tuple(r) for r in read_bar_log(spark, root + "/bars").collect())
    upsert_bar_table(spark, root + "/bars", new)
    second = sorted(tuple(r) for r in read_bar_log(spark, root + "/bars").collect())
    assert first == second
    assert ("A", 9.0, 9.0, 9.0, 9.0, 4.0, _minute(1)) in first and len(first) == 3


def test_bar_stream_with_rocksdb_state(spark):
    from tickbars.session import configure

    root = tempfile.mkdtemp(prefix="tickbars-rocks-")
    topic = Topic(path=root + "/topic")
    _records(spark, 0, STEPS[0] + STEPS[1], 0).coalesce(1).write.parquet(topic.path)
    provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    configure(spark, rocksdb_state=True)
    try:
        q = jobs.start_bar_job(read_topic_stream(spark, topic), root + "/bars", root + "/report", root + "/ck", trigger=CATCH_UP)
        q.awaitTermination()
        assert q.exception() is None
    finally:
        if provider:
            spark.conf.set("spark.sql.streaming.stateStore.providerClass", provider)
        else:
            spark.conf.unset("spark.sql.streaming.stateStore.providerClass")
    bars = {r.timestamp: tuple(r)[1:6] for r in read_bar_log(spark, root + "/bars").collect()}
    assert bars == {_minute(0): (98.0, 103.0, 98.0, 103.0, 5.0), _minute(1): (104.0, 104.0, 104.0, 104.0, 1.0)}


def test_latest_version_without_pointer(spark):
    from tickbars.streaming.sinks import read_latest_version, write_version

    root = tempfile.mkdtemp(prefix="tickbars-versions-")
    for n in (1, 2, 3):
        write_version(spark.createDataFrame([(n,)], "n int"), root + "/t", n)
    assert [r.n for r in read_latest_version(spark, root + "/t").collect()] == [3]
    # A table whose pointer was never written: the newest version is found from the folders.
    write_batch(spark.createDataFrame([(7,)], "n int"), root + "/u/versions", 4)
    write_batch(spark.createDataFrame([(9,)], "n int"), root + "/u/versions", 5)
    assert [r.n for r in read_latest_version(spark, root + "/u").collect()] == [9]


def test_live_range_at_a_moment(spark):
    from tickbars.streaming.jobs import live_range_at, start_live_range_job, trailing_ranges
    from tickbars.streaming.sinks import latest_revisions

    root = tempfile.mkdtemp(prefix="tickbars-live-")
    topic = Topic(path=root + "/topic")
    _records(spark, 0, STEPS[0], 0).coalesce(1).write.parquet(topic.path)
    q = start_live_range_job(read_topic_stream(spark, topic), root + "/ranges", root + "/ck", trigger=CATCH_UP)
    q.awaitTermination()
    seconds = latest_revisions(spark.read.parquet(root + "/ranges"), ["symbol", "second"], ["high", "low"])

    def at(second: int) -> list[tuple]:
        return [tuple(r) for r in live_range_at(seconds, T0 + dt.timedelta(seconds=second)).collect()]

    # Prices are 100 at 10 s, 99 at 30 s and 103 at 50 s.
    assert at(9) == [] and at(15) == [("A", 0.0)] and at(55) == [("A", 4.0)]
    assert at(69) == [("A", 4.0)] and at(89) == [("A", 4.0)] and at(90) == [("A", 0.0)] and at(110) == []
    ranges = {r.second: r.volatility for r in trailing_ranges(seconds).collect()}
    assert ranges == {T0 + dt.timedelta(seconds=s): v for s, v in ((10, 0.0), (30, 1.0), (50, 4.0))}


def test_trailing_ranges_reach_over_the_hour(spark):
    from tickbars.streaming.jobs import trailing_ranges

    seconds = [("A", T0 + dt.timedelta(seconds=s), float(p), float(p)) for s, p in ((3541, 9), (3590, 5), (3600, 1), (3649, 2), (3660, 3))]
    rows = trailing_ranges(spark.createDataFrame(seconds, "symbol string, second timestamp, high double, low double")).collect()
    assert {(r.second - T0).total_seconds(): r.volatility for r in rows} == {3541: 0, 3590: 4, 3600: 8, 3649: 4, 3660: 1}
    assert len(rows) == 5


def test_tick_compaction_keeps_every_tick(spark):
    root = tempfile.mkdtemp(prefix="tickbars-tickcompact-")
    topic = Topic(path=root + "/topic")
    spark.createDataFrame([], RECORD).write.parquet(topic.path)
    offset = 0
    seen = []
    for step, ticks in enumerate(STEPS + [[(86_400 + 5, 7.0, 1.0)], [(30, 2.0, 4.0)]]):
        _records(spark, step, ticks, offset).coalesce(1).write.mode("append").parquet(topic.path)
        offset += len(ticks)
        q = jobs.start_tick_job(read_topic_stream(spark, topic), root + "/ticks", root + "/q", root + "/ck", CATCH_UP)
        q.awaitTermination()
        seen += ticks
        if step in (3, 6):
            compact_tick_table(spark, root + "/ticks")
        got = sorted((r.price, r.volume) for r in read_tick_table(spark, root + "/ticks").collect())
        assert got == sorted((float(p), float(v)) for _, p, v in seen)
    # The last batch, a late tick for the first day, is still apart.
    assert compact_tick_table(spark, root + "/ticks") == 1
    assert compact_tick_table(spark, root + "/ticks") == 0
    # Files that a stopped compaction left behind are never read.
    stray = spark.createDataFrame([("A", 1.0, T0, 1.0)], "symbol string, price double, event_time timestamp, volume double")
    write_time_partitioned(stray, new_files(root + "/ticks")[1], "event_time")
    got = sorted((r.price, r.volume) for r in read_tick_table(spark, root + "/ticks").collect())
    assert got == sorted((float(p), float(v)) for _, p, v in seen)
