"""Streaming jobs over the stored topic and frames agree with their batch counterparts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, spark_rows
from tickbars.operators import bars as B
from tickbars.operators import topic as TP
from tickbars.plans import feed, streams
from tickbars.sources.tables import read_bars, table_path
from tickbars.sources.topics import Topic, read_topic


@pytest.fixture(scope="module")
def records(spark, sf001):
    return read_topic(spark, Topic(path=table_path(sf001, "topic_records")))


def test_producer_stream_on_odd_frames(spark, odd_dir):
    assert_same(
        spark_rows(streams.stream_frames_to_topic(spark, odd_dir)), spark_rows(feed.feed_to_topic(spark, odd_dir))
    )


def test_last_price_and_symbols(spark, sf001, records):
    ticks = TP.topic_ticks(records)
    key = F.struct("event_time", "timestamp", "partition", "offset", "pos")
    expected = ticks.groupBy("symbol").agg(F.max("event_time"), F.max_by("price", key))
    assert_same(spark_rows(streams.stream_last_price(spark, sf001)), spark_rows(expected))
    seen = ticks.groupBy("symbol").agg(F.min("timestamp"))
    assert_same(spark_rows(streams.stream_symbol_list(spark, sf001)), spark_rows(seen))


def test_one_batch_bar_stream_is_the_upsert_of_all_bars(spark, sf001, records):
    ticks = TP.topic_ticks(records)
    new = B.in_table_order(B.ohlcv(ticks, "1 minute", ["event_time", "partition", "offset", "pos"]))
    stored = read_bars(spark, table_path(sf001, "bar_history"))
    expected = B.upsert_bars(stored, new)
    assert_same(spark_rows(streams.topic_to_bar_table_stream(spark, sf001)), spark_rows(expected))


def test_producer_stream_publishes_what_the_batch_producer_does(spark, sf001):
    assert_same(spark_rows(streams.stream_frames_to_topic(spark, sf001)), spark_rows(feed.feed_to_topic(spark, sf001)))


def test_closed_bars_are_a_subset_of_all_bars(spark, sf001, records):
    ticks = TP.topic_ticks(records)
    every = {tuple(r) for r in B.in_table_order(B.ohlcv(ticks, "1 minute", ["event_time", "partition", "offset", "pos"])).collect()}
    closed = [tuple(r) for r in streams.stream_closed_bars_append(spark, sf001).collect()]
    assert closed and len(closed) == len(set(closed)) and set(closed) <= every


def test_bar_job_reads_the_decoded_table(spark, sf001, records):
    import tempfile

    from tickbars.sources.tables import read_bar_log
    from tickbars.sources.topics import read_topic_stream
    from tickbars.streaming import jobs

    root = tempfile.mkdtemp(prefix="tickbars-decoded-bars-")
    q = jobs.start_decode_job(read_topic_stream(spark, Topic(path=table_path(sf001, "topic_records") + "*")),
                              root + "/decoded", root + "/ck", {"availableNow": True})
    q.awaitTermination()
    q = jobs.start_bar_job(jobs.read_decoded_stream(spark, root + "/decoded"), root + "/bars", root + "/report",
                           root + "/ck2", trigger={"availableNow": True}, from_decoded=True)
    q.awaitTermination()
    want = B.in_table_order(B.ohlcv(TP.topic_ticks(records), "1 minute", ["event_time", "partition", "offset", "pos"]))
    assert_same(spark_rows(read_bar_log(spark, root + "/bars")), spark_rows(want))


def test_one_decoding_feeds_ticks_and_bars(spark, sf001, records):
    got = streams.single_decode_ingest_stream(spark, sf001)
    ticks = TP.topic_ticks(records)
    bars = B.in_table_order(B.ohlcv(ticks, "1 minute", ["event_time", "partition", "offset", "pos"]))
    assert_same(spark_rows(got.drop("ticks")), spark_rows(bars), digits=9)
    assert got.agg({"ticks": "sum"}).first()[0] == ticks.count()
