"""The trade topic: a Kafka topic, or offline a folder of records in Kafka's column layout."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions.timecols import as_timestamp
from tickbars.schemas import RECORD

RECORD_COLUMNS = [f.name for f in RECORD.fields]


@dataclass(frozen=True)
class Topic:
    """Where topic records live.

    With ``bootstrap_servers`` it is a Kafka topic named ``name``; otherwise
    ``path`` holds Parquet records with the columns Spark's Kafka source gives
    (``key, value, topic, partition, offset, timestamp, timestampType``).
    ``options`` pass through to the reader or writer.
    """

    path: str | None = None
    name: str = "trades"
    bootstrap_servers: str | None = None
    options: dict = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return self.bootstrap_servers is not None


def _parallelism(spark: SparkSession) -> int | None:
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:  # a session without a SparkContext (Spark Connect)
        return None


def _kafka_split(spark: SparkSession) -> dict:
    # A topic has far fewer partitions than a cluster has cores; splitting each
    # partition's offset range lets decoding use every core.
    cores = _parallelism(spark)
    return {"minPartitions": str(cores)} if cores else {}


def _epoch_ms(time: dt.datetime) -> str:
    """Epoch milliseconds of a time, which is in UTC unless it says otherwise."""
    return str(int((time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)).timestamp() * 1000))


def read_topic(spark: SparkSession, topic: Topic, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Every retained record, from the earliest offset, for a replay or backfill.

    With ``start`` or ``end``, only records sent in ``[start, end)``: a broker turns the times
    into offsets, and a folder's files are skipped by their statistics, so a day costs a day.
    """
    sent = F.lit(True)
    if start is not None:
        sent = sent & (F.col("timestamp") >= as_timestamp(start))
    if end is not None:
        sent = sent & (F.col("timestamp") < as_timestamp(end))
    if topic.is_kafka:
        times = {"startingTimestamp": start, "endingTimestamp": end}
        bounds = {option: _epoch_ms(time) for option, time in times.items() if time is not None}
        if start is not None:
            bounds["startingOffsetsByTimestampStrategy"] = "latest"  # nothing, if all records are older
        return (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap_servers)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .options(**_kafka_split(spark))
            .options(**bounds)
            .options(**topic.options)
            .load()
            .where(sent)
        )
    return spark.read.schema(RECORD).options(**topic.options).parquet(topic.path).select(*RECORD_COLUMNS).where(sent)


def read_topic_stream(
    spark: SparkSession, topic: Topic, *, max_per_trigger: int | None = None
) -> DataFrame:
    """The topic as a stream from the earliest offset, carrying on past expired offsets.

    ``max_per_trigger`` bounds a micro-batch: offsets per trigger for Kafka,
    files per trigger for a folder.
    """
    if topic.is_kafka:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap_servers)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .option("failOnDataLoss", "false")
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        return reader.options(**_kafka_split(spark)).options(**topic.options).load()
    reader = spark.readStream.schema(RECORD)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    return reader.options(**topic.options).parquet(topic.path).select(*RECORD_COLUMNS)


def as_records(
    values: DataFrame,
    topic_name: str,
    partitions: int | None = 1,
    extra: tuple[str, ...] = (),
    offset_base: int | Column = 0,
) -> DataFrame:
    """Unkeyed records in the topic layout from a ``value`` column, offline.

    With ``partitions`` the records are spread round-robin over that many topic
    partitions; with ``None`` each Spark partition is one topic partition, with
    no shuffle. A record's offset is ``offset_base`` plus its position in its
    partition's output, as a log assigns offsets to one writer per partition;
    a stream passes a base that rises with the batch so offsets never repeat.
    The send time is the time of the write.
    """
    if partitions is None:
        spread = values
    elif partitions > 1:
        spread = values.repartition(partitions)
    else:
        spread = values.coalesce(1)
    base = offset_base if isinstance(offset_base, Column) else F.lit(offset_base).cast("long")
    position = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    return spread.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value"),
        F.lit(topic_name).alias("topic"),
        F.spark_partition_id().alias("partition"),
        (base + position).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
        *extra,
    )


def write_topic(records: DataFrame, topic: Topic, mode: str = "append") -> None:
    """Publish records: to Kafka (key, value and any headers), or append them to the folder."""
    if topic.is_kafka:
        cols = [c for c in ("key", "value", "headers") if c in records.columns]
        (
            records.select(*cols)
            .write.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap_servers)
            .option("topic", topic.name)
            .options(**topic.options)
            .save()
        )
        return
    records.write.mode(mode).parquet(topic.path)
