"""Streaming jobs over the trade topic and the feed.

Every job takes a streaming DataFrame, output folders and a checkpoint
folder, and returns the started :class:`StreamingQuery`. ``trigger`` passes
through to ``DataStreamWriter.trigger``; ``{"availableNow": True}`` processes
what has arrived and stops, for backfills and tests. Each job resumes from its
own checkpoint, and every sink is idempotent per micro-batch, so a restart or
a retried batch neither loses nor repeats output.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickbars.functions.timecols import as_timestamp, bucket_start, interval_micros, utc_date
from tickbars.operators import frames as FR
from tickbars.operators.topic import corrupt_records, decode_records, ticks_of_decoded, topic_ticks
from tickbars.schemas import BAR_COLUMNS, TICK_COLUMNS
from tickbars.sources.tables import DATE_COLUMN, append_bar_revisions, append_ticks
from tickbars.sources.topics import Topic, as_records, write_topic
from tickbars.streaming.sinks import read_batches, write_batch, write_version

log = logging.getLogger(__name__)

# Arrival order used by the bar job to break event-time ties: the log position.
LOG_ORDER = ["partition", "offset", "pos"]


def _start(df_writer, checkpoint: str, trigger: dict | None, name: str) -> StreamingQuery:
    w = df_writer.option("checkpointLocation", checkpoint).queryName(name)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def _name(prefix: str, checkpoint: str) -> str:
    return f"{prefix}_{abs(hash(checkpoint)) % 10**8}"


def _ticks(source: DataFrame, from_decoded: bool) -> DataFrame:
    """Ticks of a stream of raw topic records, or of the decoded-records table when ``from_decoded``."""
    return ticks_of_decoded(source.where(~F.col("corrupt"))) if from_decoded else topic_ticks(source)


# ---------------------------------------------------------------- tick job


def start_tick_job(
    records: DataFrame,
    tick_table: str,
    quarantine: str | None,
    checkpoint: str,
    trigger: dict | None = None,
    from_decoded: bool = False,
) -> StreamingQuery:
    """Decode records, flatten their trades and append them to a tick table split by event date.

    Read the table with :func:`tickbars.sources.tables.read_tick_table`;
    :func:`tickbars.sources.tables.compact_tick_table` folds the files of the
    micro-batches into few sorted ones while the job runs.

    Records that do not decode go, with their bytes, to ``quarantine``; null
    values give no ticks. Nothing is filtered, deduplicated or dropped for
    lateness. Each micro-batch writes a folder of its own, so a retried batch
    does not append twice. With
    ``from_decoded`` the source is the decoded-records table, whose own
    quarantine job diverts what did not decode, and ``quarantine`` is not used.
    """

    def write_decoded(batch: DataFrame, batch_id: int) -> None:
        append_ticks(ticks_of_decoded_stream(batch), tick_table, batch_id)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Decoded inside the batch, where a narrow source batch is spread over every core first.
        decoded = decode_records(batch, keep=("topic", "partition", "offset", "timestamp", "value")).persist()
        try:
            good = decoded.select("partition", "offset", "timestamp", "type", "data")
            append_ticks(ticks_of_decoded(good), tick_table, batch_id)
            write_batch(corrupt_records(decoded), quarantine, batch_id)
        finally:
            decoded.unpersist()

    writer = records.writeStream.foreachBatch(write_decoded if from_decoded else write)
    return _start(writer, checkpoint, trigger, _name("ticks", checkpoint))


def start_tick_files_job(
    records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, from_decoded: bool = False
) -> StreamingQuery:
    """Ticks appended to Parquet files split by UTC trade date, through the exactly-once file sink.

    The sink's log commits each micro-batch once; readers of ``path`` see only
    committed files, however often the job stops and restarts. With
    ``from_decoded`` the source is the decoded-records table, not the topic.
    """
    ticks = _ticks(records, from_decoded).select(*TICK_COLUMNS).withColumn(DATE_COLUMN, utc_date("event_time"))
    writer = ticks.writeStream.format("parquet").option("path", path).partitionBy(DATE_COLUMN).outputMode("append")
    return _start(writer, checkpoint, trigger, _name("tick_files", checkpoint))


# ---------------------------------------------------------------- bar job


def bar_stream(ticks: DataFrame, watermark: str = "1 minute", order_by: list[str] | None = None) -> DataFrame:
    """One-minute OHLCV bars of a tick stream under an event-time watermark.

    Open and close follow event time, then ``order_by`` (the log position by
    default). The watermark is the newest event time of earlier micro-batches
    minus ``watermark``; a tick whose minute ends at or before it is dropped,
    and a bar's state is evicted once its minute has closed.
    """
    key = F.struct("event_time", *(order_by or LOG_ORDER))
    ranked = F.when(F.col("price").isNotNull(), key)
    return (
        ticks.withWatermark("event_time", watermark)
        .groupBy(F.window("event_time", "1 minute"), "symbol")
        .agg(
            F.min_by("price", ranked).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", ranked).alias("close"),
            F.sum("volume").alias("volume"),
        )
        .select(F.col("window.start").alias("timestamp"), "symbol", "open", "high", "low", "close", "volume")
    )


def start_bar_job(
    records: DataFrame,
    bar_table: str,
    report: str,
    checkpoint: str,
    watermark: str = "1 minute",
    trigger: dict | None = None,
    from_decoded: bool = False,
) -> StreamingQuery:
    """Upsert every revised one-minute bar into the bar table at ``bar_table``.

    Each batch emits the full current bar of every key it touched (update
    mode) and appends those revisions to the table's log, so a batch costs
    what it revised, not the dates it touched; readers see the newest revision
    of each key over the snapshot (:func:`tickbars.sources.tables.read_bar_log`),
    all five measures replaced. Empty batches write nothing. The rows upserted
    per batch are recorded under ``report``. A failed write raises, so the
    batch is retried, and a retry replaces its own revision folder.
    """
    bars = bar_stream(_ticks(records, from_decoded), watermark)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.select(*BAR_COLUMNS).persist()
        try:
            n = batch.count()
            log.info("bar batch %s: %s rows upserted", batch_id, n)
            if n:
                append_bar_revisions(batch, bar_table, batch_id)
                write_batch(spark.createDataFrame([(n,)], "rows_upserted long"), report, batch_id)
        finally:
            batch.unpersist()

    writer = bars.writeStream.outputMode("update").foreachBatch(write)
    return _start(writer, checkpoint, trigger, _name("bars", checkpoint))


def start_closed_bar_job(
    records: DataFrame, path: str, checkpoint: str, watermark: str = "1 minute", trigger: dict | None = None,
    from_decoded: bool = False,
) -> StreamingQuery:
    """Bars in append mode: each bar written once, when the watermark closes its minute.

    For consumers that cannot take revisions; a bar still open when the stream
    stops is written by a later run.
    """
    bars = bar_stream(_ticks(records, from_decoded), watermark).select(*BAR_COLUMNS)
    writer = bars.writeStream.format("parquet").option("path", path).outputMode("append")
    return _start(writer, checkpoint, trigger, _name("closed_bars", checkpoint))


# ---------------------------------------------------------------- live views


def start_last_price_job(records: DataFrame, table: str, checkpoint: str, trigger: dict | None = None,
    from_decoded: bool = False,
) -> StreamingQuery:
    """A live table of each symbol's newest event time and the price of the tick that arrived last at it.

    Per-symbol state lives in the checkpoint; every batch writes the complete
    table as a new version, so readers never see a half-written one.
    """
    ticks = _ticks(records, from_decoded)
    key = F.struct("event_time", "timestamp", "partition", "offset", "pos")
    latest = ticks.groupBy("symbol").agg(F.max("event_time").alias("event_time"), F.max_by("price", key).alias("price"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, table, batch_id)

    writer = latest.writeStream.outputMode("complete").foreachBatch(write)
    return _start(writer, checkpoint, trigger, _name("last_price", checkpoint))


def start_symbol_list_job(records: DataFrame, table: str, checkpoint: str, trigger: dict | None = None,
    from_decoded: bool = False,
) -> StreamingQuery:
    """The set of symbols seen on the topic with the send time of their first record."""
    seen = _ticks(records, from_decoded).groupBy("symbol").agg(F.min("timestamp").alias("first_seen"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, table, batch_id)

    writer = seen.writeStream.outputMode("complete").foreachBatch(write)
    return _start(writer, checkpoint, trigger, _name("symbols", checkpoint))


def start_live_range_job(
    records: DataFrame,
    revisions: str,
    checkpoint: str,
    lookback: str = "1 minute",
    trigger: dict | None = None,
    from_decoded: bool = False,
) -> StreamingQuery:
    """The highest and lowest price of each symbol in every second, from which trailing ranges are read.

    A tick counts in one second only, however long the interval asked for later. A
    second can be revised until the watermark, ``lookback`` behind, has passed it; every batch
    writes the revised seconds, and the newest revision of each is the current one.
    """
    ticks = _ticks(records, from_decoded).withWatermark("event_time", lookback)
    seconds = ticks.groupBy(F.window("event_time", "1 second"), "symbol").agg(
        F.max("price").alias("high"), F.min("price").alias("low")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, revisions, batch_id)

    out = seconds.select("symbol", F.col("window.start").alias("second"), "high", "low")
    return _start(out.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger, _name("live_range", checkpoint))


def trailing_ranges(seconds: DataFrame, lookback: str = "1 minute") -> DataFrame:
    """``symbol, second, volatility``: the price range over ``lookback`` up to each second in which the symbol traded."""
    at = F.unix_seconds("second")
    # by hour as well, so that no task holds the whole history of a symbol; an hour also gets the seconds just before it
    reach = interval_micros(lookback) // 1_000_000 - 1
    hours = F.array_distinct(F.array(F.floor(at / 3600), F.floor((at + reach) / 3600)))
    held = seconds.select("symbol", "second", "high", "low", at.alias("at"), F.explode(hours).alias("hour"))
    span = Window.partitionBy("symbol", "hour").orderBy("at").rangeBetween(-reach, Window.currentRow)
    ranges = held.withColumn("volatility", F.max("high").over(span) - F.min("low").over(span))
    return ranges.where(F.col("hour") == F.floor(F.col("at") / 3600)).select("symbol", "second", "volatility")


def live_range_at(seconds: DataFrame, as_of=None, lookback: str = "1 minute") -> DataFrame:
    """The trailing range per symbol as a dashboard shows it at ``as_of`` (default: now), to the second.

    ``seconds`` holds the newest revision of each second. The second of ``as_of`` is the last that counts.
    """
    now = F.current_timestamp() if as_of is None else as_timestamp(as_of)
    age = F.unix_seconds(now) - F.unix_seconds("second")
    recent = seconds.where((age >= 0) & (age < interval_micros(lookback) // 1_000_000))
    return recent.groupBy("symbol").agg((F.max("high") - F.min("low")).alias("volatility"))


# ---------------------------------------------------------------- audits and quarantine


DECODED_RECORD = (
    "topic string, partition int, offset bigint, timestamp timestamp, corrupt boolean, type string, "
    "data array<struct<s:string,p:double,t:bigint,v:double,c:array<string>>>, value binary"
)


def start_decode_job(records: DataFrame, decoded: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Decode every record once into the decoded-records table, through the exactly-once file sink.

    Each row keeps the record's position and send time, ``corrupt``, and the
    envelope; the raw bytes are kept only for records that did not decode.
    Downstream streams read the table with :func:`read_decoded_stream`, which
    sees only committed batches, so the envelopes are passed on exactly once.
    """
    dec = decode_records(records, keep=("topic", "partition", "offset", "timestamp", "value"))
    out = dec.select(
        "topic", "partition", "offset", "timestamp", "corrupt", "type", "data",
        F.when(F.col("corrupt"), F.col("value")).alias("value"),
    )
    writer = out.writeStream.format("parquet").option("path", decoded).outputMode("append")
    return _start(writer, checkpoint, trigger, _name("decode", checkpoint))


def read_decoded_stream(spark, decoded: str) -> DataFrame:
    """The decoded-records table as a stream (committed batches only)."""
    return spark.readStream.schema(DECODED_RECORD).parquet(decoded)


def ticks_of_decoded_stream(decoded_stream: DataFrame) -> DataFrame:
    """Ticks of the decoded records that held a datum, with the arrival key."""
    return ticks_of_decoded(decoded_stream.where(~F.col("corrupt")))


def start_quarantine_job(
    decoded_stream: DataFrame, quarantine: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Divert the records that did not decode, with their raw bytes, to the quarantine table (exactly once)."""
    bad = decoded_stream.where(F.col("corrupt")).select("topic", "partition", "offset", "timestamp", "value")
    writer = bad.writeStream.format("parquet").option("path", quarantine).outputMode("append")
    return _start(writer, checkpoint, trigger, _name("quarantine", checkpoint))


def start_late_drop_audit_job(
    records: DataFrame, audit: str, marks: str, checkpoint: str, watermark: str = "1 minute", trigger: dict | None = None,
    from_decoded: bool = False,
) -> StreamingQuery:
    """Count, per symbol and minute, the ticks a one-minute watermark drops from the bar stream.

    The watermark of a batch is the newest event time of the batches before it
    minus ``watermark``, as the bar job applies it. Each batch records the newest
    event time so far under ``marks`` and reads only what the batch before it
    recorded, so the watermark survives restarts and a retried batch computes the same counts.
    """
    delay = interval_micros(watermark)
    ticks = _ticks(records, from_decoded)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            earlier = read_batches(spark, f"{marks}/batch_id={batch_id - 1}")
            newest = None if earlier is None else earlier.first().max_event_us
            if newest is not None:
                mark = F.timestamp_micros(F.lit(newest - delay))
                minute = bucket_start("event_time", "1 minute")
                window_end = F.timestamp_micros(F.unix_micros(minute) + F.lit(60_000_000))
                dropped = (
                    batch.where(window_end <= mark)
                    .groupBy("symbol", minute.alias("minute"))
                    .agg(F.count(F.lit(1)).alias("dropped_ticks"))
                )
                write_batch(dropped, audit, batch_id)
            this = batch.agg(F.greatest(F.max(F.unix_micros("event_time")), F.lit(newest)).alias("max_event_us"))
            write_batch(this, marks, batch_id)
        finally:
            batch.unpersist()

    return _start(ticks.writeStream.foreachBatch(write), checkpoint, trigger, _name("late_audit", checkpoint))


# ---------------------------------------------------------------- producer


def start_frames_to_topic_job(
    frames: DataFrame,
    topic_path: str | None,
    quarantine: str,
    report: str,
    checkpoint: str,
    topic_name: str = "trades",
    trigger: dict | None = None,
    topic: Topic | None = None,
) -> StreamingQuery:
    """The producer as a stream: validate arriving frames and publish each valid one as a record.

    Rejected frames go to ``quarantine`` with their reason and skipped frames
    are counted under ``report``. Records of batch ``n`` get offsets above
    ``n * 2**40`` so they rise across batches, and each batch writes its own
    folder, so a restart never publishes a frame twice. Within a partition,
    offsets follow ``received_at``.

    With a Kafka ``topic`` the batch is published there instead of to
    ``topic_path``; the broker assigns offsets, and a retried batch can send
    frames again, as any Kafka sink of Spark can.
    """
    def write(frames_batch: DataFrame, batch_id: int) -> None:
        spark = frames_batch.sparkSession
        batch = FR.parse_frames(frames_batch).persist()
        try:
            values = FR.encode_frames(batch, keep=("frame_id", "received_at")).orderBy("received_at", "frame_id")
            recs = as_records(values, topic_name, partitions=None, extra=("frame_id",), offset_base=batch_id << 40)
            if topic is not None and topic.is_kafka:
                write_topic(recs, topic)
            else:
                write_batch(recs, topic_path, batch_id)
            write_batch(FR.rejected_frames(batch), quarantine, batch_id)
            skipped = batch.where(F.col("status") == "skipped").count()
            write_batch(spark.createDataFrame([(skipped,)], "skipped_frames long"), report, batch_id)
        finally:
            batch.unpersist()

    return _start(frames.writeStream.foreachBatch(write), checkpoint, trigger, _name("producer", checkpoint))
