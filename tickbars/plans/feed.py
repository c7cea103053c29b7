"""Jobs over captured feed frames: schema checks, flattening, encoding and the end-to-end flow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions.avro import avro_decode
from tickbars.operators import bars as B
from tickbars.operators import frames as FR
from tickbars.operators.envelopes import explode_trades, to_ticks
from tickbars.session import run_folder
from tickbars.sources.tables import table_path
from tickbars.sources.topics import Topic, as_records, write_topic


def _frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "feed_frames"))


def validate_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every frame's status (valid, skipped or a reject reason) and trade count."""
    return FR.validate_frames(_frames(spark, data_dir))


def frame_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trades of every valid frame with the frame id and position."""
    return FR.frame_trades(_frames(spark, data_dir))


def frame_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames and trades per validation outcome."""
    return FR.frame_status_summary(_frames(spark, data_dir))


def feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid frames encoded as one datum each and published; rejects quarantined, skips counted.

    Offline the topic is a folder of records in Kafka's layout, with the frame
    id beside each record. The result is ``frame_id, value`` of the records
    published, read back.
    """
    folder = run_folder(spark, "feed_to_topic")
    parsed = FR.parse_frames(_frames(spark, data_dir)).persist()
    try:
        FR.rejected_frames(parsed).write.parquet(folder + "/quarantine")
        skipped = parsed.where(F.col("status") == "skipped").count()
        spark.createDataFrame([(skipped,)], "skipped_frames long").write.parquet(folder + "/report")
        topic = Topic(path=folder + "/topic")
        write_topic(as_records(FR.encode_frames(parsed), topic.name, partitions=None, extra=("frame_id",)), topic)
    finally:
        parsed.unpersist()
    return spark.read.parquet(topic.path).select("frame_id", "value")


def frames_to_bars_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames to one-minute bars: validate, encode, publish, decode, flatten, aggregate.

    Rejected frames go to a quarantine table and the encoded records stay in
    the topic folder. Ticks are ordered by event time, then frame id, then
    position in the frame.
    """
    folder = run_folder(spark, "frames_to_bars_end_to_end")
    parsed = FR.parse_frames(_frames(spark, data_dir)).persist()
    try:
        FR.rejected_frames(parsed).write.parquet(folder + "/quarantine")
        topic = Topic(path=folder + "/topic")
        write_topic(as_records(FR.encode_frames(parsed), topic.name, partitions=None, extra=("frame_id",)), topic)
    finally:
        parsed.unpersist()
    records = spark.read.parquet(topic.path)
    decoded = records.select("frame_id", avro_decode("value").alias("env")).select("frame_id", "env.type", "env.data")
    ticks = to_ticks(explode_trades(decoded, keep=("frame_id",)), keep=("frame_id", "pos"))
    return B.in_table_order(B.ohlcv(ticks, "1 minute", ["event_time", "frame_id", "pos"]))
