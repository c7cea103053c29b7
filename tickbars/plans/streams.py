"""Streaming jobs run over the retained topic or the captured frames until caught up.

Each job streams from the table's file (read as a file stream source), runs
with ``availableNow`` in a fresh folder under ``spark.checkpoint.dir``, then
starts again on the same checkpoint to show that a restart resumes without
repeating anything. The result is the job's output table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions.timecols import bucket_start
from tickbars.schemas import BAR_COLUMNS, FRAME, TICK_COLUMNS
from tickbars.session import run_folder
from tickbars.sources.tables import (
    compact_bar_log,
    compact_tick_table,
    init_bar_log,
    read_bar_log,
    read_bars,
    read_tick_table,
    table_path,
)
from tickbars.sources.topics import Topic, read_topic_stream
from tickbars.streaming import jobs
from tickbars.streaming.replay import caught_up, replay
from tickbars.streaming.sinks import latest_revisions, read_batches, read_latest_version

CATCH_UP = {"availableNow": True}


def _topic(data_dir: str) -> Topic:
    # A glob lets the file stream source watch a single Parquet file as well as a folder.
    return Topic(path=table_path(data_dir, "topic_records") + "*")


def _run_twice(start) -> None:
    """Run a job until caught up, then restart it on the same checkpoint."""
    for _ in range(2):
        caught_up(start())


def topic_to_tick_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the tick table (split by event date), quarantining undecodable records."""
    f = run_folder(spark, "topic_to_tick_table_stream")
    _run_twice(
        lambda: jobs.start_tick_job(
            read_topic_stream(spark, _topic(data_dir)), f + "/ticks", f + "/quarantine", f + "/checkpoint", CATCH_UP
        )
    )
    return read_tick_table(spark, f + "/ticks").select(*TICK_COLUMNS)


def topic_to_bar_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into one-minute bars under a one-minute watermark, upserted into the bar table.

    The bar table starts with the stored bars as its base and the stream
    appends revisions; the result is the table read back, the newest revision
    of each key over the base.
    """
    f = run_folder(spark, "topic_to_bar_table_stream")
    init_bar_log(read_bars(spark, table_path(data_dir, "bar_history")), f + "/bars")
    _run_twice(
        lambda: jobs.start_bar_job(
            read_topic_stream(spark, _topic(data_dir)), f + "/bars", f + "/report", f + "/checkpoint", trigger=CATCH_UP
        )
    )
    return read_bar_log(spark, f + "/bars")


def stream_ticks_to_partitioned_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ticks into files split by UTC trade date through the exactly-once file sink."""
    f = run_folder(spark, "stream_ticks_to_partitioned_files")
    _run_twice(
        lambda: jobs.start_tick_files_job(
            read_topic_stream(spark, _topic(data_dir)), f + "/ticks", f + "/checkpoint", CATCH_UP
        )
    )
    return spark.read.parquet(f + "/ticks").select(*TICK_COLUMNS)


def stream_decode_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic once into a decoded-records table and divert undecodable records to a quarantine.

    The decoded table is what the tick and bar streams read; the result is the
    quarantine: the raw bytes of every non-null record that did not decode.
    """
    f = run_folder(spark, "stream_decode_quarantine")
    _run_twice(
        lambda: jobs.start_decode_job(read_topic_stream(spark, _topic(data_dir)), f + "/decoded", f + "/ck_decode", CATCH_UP)
    )
    _run_twice(
        lambda: jobs.start_quarantine_job(
            jobs.read_decoded_stream(spark, f + "/decoded"), f + "/quarantine", f + "/ck_quarantine", CATCH_UP
        )
    )
    return spark.read.parquet(f + "/quarantine").select("partition", "offset", "timestamp", "value")


def single_decode_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the tick table and the bar table from one pass over the topic, each record decoded once.

    One stream decodes the topic into the decoded-records table; the tick, bar
    and quarantine streams read that. The result sets every bar beside the
    number of its stored ticks; a key that only one of the tables has shows nulls.
    """
    f = run_folder(spark, "single_decode_ingest_stream")
    _run_twice(
        lambda: jobs.start_decode_job(read_topic_stream(spark, _topic(data_dir)), f + "/decoded", f + "/ck_decode", CATCH_UP)
    )
    decoded = jobs.read_decoded_stream(spark, f + "/decoded")
    _run_twice(lambda: jobs.start_quarantine_job(decoded, f + "/quarantine", f + "/ck_quarantine", CATCH_UP))
    _run_twice(
        lambda: jobs.start_tick_job(decoded, f + "/ticks", None, f + "/ck_ticks", CATCH_UP, from_decoded=True)
    )
    _run_twice(
        lambda: jobs.start_bar_job(
            decoded, f + "/bars", f + "/report", f + "/ck_bars", trigger=CATCH_UP, from_decoded=True
        )
    )
    ticks = read_tick_table(spark, f + "/ticks").groupBy("symbol", bucket_start("event_time", "1 minute").alias("timestamp"))
    counts = ticks.agg(F.count(F.lit(1)).alias("ticks"))
    return read_bar_log(spark, f + "/bars").join(counts, ["timestamp", "symbol"], "full").select(*BAR_COLUMNS, "ticks")


def stream_last_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """A live table of each symbol's latest price by event time, kept as the topic streams in."""
    f = run_folder(spark, "stream_last_price")
    _run_twice(
        lambda: jobs.start_last_price_job(
            read_topic_stream(spark, _topic(data_dir)), f + "/last_price", f + "/checkpoint", CATCH_UP
        )
    )
    return read_latest_version(spark, f + "/last_price").select("symbol", "event_time", "price")


def stream_symbol_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The set of symbols seen on the topic, with the send time of the first record carrying each."""
    f = run_folder(spark, "stream_symbol_list")
    _run_twice(
        lambda: jobs.start_symbol_list_job(
            read_topic_stream(spark, _topic(data_dir)), f + "/symbols", f + "/checkpoint", CATCH_UP
        )
    )
    return read_latest_version(spark, f + "/symbols").select("symbol", "first_seen")


def stream_closed_bars_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars emitted once each, when the one-minute watermark closes their minute."""
    f = run_folder(spark, "stream_closed_bars_append")
    _run_twice(
        lambda: jobs.start_closed_bar_job(
            read_topic_stream(spark, _topic(data_dir)), f + "/bars", f + "/checkpoint", trigger=CATCH_UP
        )
    )
    return spark.read.parquet(f + "/bars").select(*BAR_COLUMNS)


def stream_late_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks per symbol and minute that the bar stream's one-minute watermark discards.

    A busy session is replayed segment by segment, as a live stream would have met it.
    """
    f = run_folder(spark, "stream_late_drop_audit")
    topic = Topic(path=f + "/topic")

    def start():
        return jobs.start_late_drop_audit_job(
            read_topic_stream(spark, topic), f + "/audit", f + "/marks", f + "/checkpoint", trigger=CATCH_UP
        )

    replay(spark.read.parquet(table_path(data_dir, "topic_segments")), topic, start)
    audit = read_batches(spark, f + "/audit", "symbol string, minute timestamp, dropped_ticks bigint, batch_id bigint")
    return audit.select("symbol", "minute", "dropped_ticks", "batch_id")


def tick_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tick table after the topic was streamed into it day by day and compacted after each day.

    A last compaction without new data leaves it as it is.
    """
    f = run_folder(spark, "tick_table_compaction")
    topic = Topic(path=f + "/topic")

    def start():
        return jobs.start_tick_job(
            read_topic_stream(spark, topic), f + "/ticks", f + "/quarantine", f + "/checkpoint", CATCH_UP
        )

    records = spark.read.parquet(table_path(data_dir, "topic_records"))
    replay(records, topic, start, lambda: compact_tick_table(spark, f + "/ticks"))
    compact_tick_table(spark, f + "/ticks")
    return read_tick_table(spark, f + "/ticks").select(*TICK_COLUMNS)


def bar_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bar table after a busy session was streamed into it segment by segment and compacted after each."""
    f = run_folder(spark, "bar_table_compaction")
    topic = Topic(path=f + "/topic")
    init_bar_log(read_bars(spark, table_path(data_dir, "bar_history")), f + "/bars")

    def start():
        return jobs.start_bar_job(
            read_topic_stream(spark, topic), f + "/bars", f + "/report", f + "/checkpoint", trigger=CATCH_UP
        )

    records = spark.read.parquet(table_path(data_dir, "topic_segments"))
    replay(records, topic, start, lambda: compact_bar_log(spark, f + "/bars"))
    return read_bar_log(spark, f + "/bars")


def live_volatility_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trailing one-minute price range per symbol, at every second in which it traded, kept live."""
    f = run_folder(spark, "live_volatility_stream")
    _run_twice(
        lambda: jobs.start_live_range_job(
            read_topic_stream(spark, _topic(data_dir)), f + "/seconds", f + "/checkpoint", trigger=CATCH_UP
        )
    )
    return jobs.trailing_ranges(latest_revisions(spark.read.parquet(f + "/seconds"), ["symbol", "second"], ["high", "low"]))


def stream_frames_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The producer as a stream over captured frames: each valid frame published once, rejects quarantined."""
    f = run_folder(spark, "stream_frames_to_topic")

    def start():
        frames = spark.readStream.schema(FRAME).parquet(table_path(data_dir, "feed_frames") + "*")
        return jobs.start_frames_to_topic_job(
            frames, f + "/topic", f + "/quarantine", f + "/report", f + "/checkpoint", trigger=CATCH_UP
        )

    _run_twice(start)
    return read_batches(spark, f + "/topic", "frame_id bigint, value binary").select("frame_id", "value")


