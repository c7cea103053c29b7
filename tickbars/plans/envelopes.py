"""Jobs over landed envelopes: flattening, bars, duplicate audits, encoding and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.operators import bars as B
from tickbars.operators import envelopes as E
from tickbars.operators.topic import decode_records
from tickbars.session import run_folder
from tickbars.sources.tables import table_path
from tickbars.sources.topics import Topic, as_records, read_topic, write_topic


def _envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "trade_envelopes"))


def explode_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trade of every envelope, with envelope id, position and type."""
    return E.explode_trades(_envelopes(spark, data_dir))


EXPLODE_TRADES_SQL = """
SELECT envelope_id, CAST(pos - 1 AS INTEGER) AS pos, type, tr.s AS s, tr.p AS p, tr.t AS t, tr.v AS v, tr.c AS c
FROM (SELECT envelope_id, type, unnest(data) AS tr, unnest(range(1, len(data) + 1)) AS pos FROM trade_envelopes)
"""


def envelopes_to_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks with the arrival key (envelope id, position) from landed envelopes."""
    return E.envelopes_to_ticks(_envelopes(spark, data_dir))


ENVELOPES_TO_TICKS_SQL = """
SELECT envelope_id, CAST(pos - 1 AS INTEGER) AS pos, tr.s AS symbol, tr.p AS price,
       make_timestamptz(tr.t * 1000) AS event_time, tr.v AS volume
FROM (SELECT envelope_id, unnest(data) AS tr, unnest(range(1, len(data) + 1)) AS pos FROM trade_envelopes)
"""


def ohlcv_from_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute bars straight from envelopes, by event time, then envelope id, then position."""
    ticks = E.envelopes_to_ticks(_envelopes(spark, data_dir))
    return B.ohlcv(ticks, "1 minute", ["event_time", "envelope_id", "pos"])


OHLCV_FROM_ENVELOPES_SQL = """
WITH t AS (
  SELECT envelope_id, pos, tr.s AS symbol, tr.p AS price, make_timestamptz(tr.t * 1000) AS event_time, tr.v AS volume
  FROM (SELECT envelope_id, unnest(data) AS tr, unnest(range(len(data))) AS pos FROM trade_envelopes)
)
SELECT make_timestamptz((epoch_us(event_time) // 60000000) * 60000000) AS "timestamp", symbol,
       arg_min(price, (event_time, envelope_id, pos)) FILTER (WHERE price IS NOT NULL) AS open,
       max(price) AS high, min(price) AS low,
       arg_max(price, (event_time, envelope_id, pos)) FILTER (WHERE price IS NOT NULL) AS close,
       sum(volume) AS volume
FROM t GROUP BY 1, 2
"""


def envelope_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelopes landed more than once under different ids, compared on their full content."""
    return E.duplicate_envelopes(_envelopes(spark, data_dir))


ENVELOPE_DUPLICATE_AUDIT_SQL = """
SELECT min(envelope_id) AS first_id, count(*) AS copies, CAST(len(data) AS INTEGER) AS trades
FROM trade_envelopes GROUP BY type, data HAVING count(*) > 1
"""


def encode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each envelope as one binary datum, or a reject reason when the schema cannot hold it."""
    return E.encode_envelopes(_envelopes(spark, data_dir))


def topic_publish_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish encodable envelopes as unkeyed records, replay the topic from the start and decode it."""
    topic = Topic(path=run_folder(spark, "topic_publish_replay") + "/topic")
    encoded = E.encode_envelopes(_envelopes(spark, data_dir)).where(F.col("reject_reason").isNull())
    partitions = max(1, spark.sparkContext.defaultParallelism)
    write_topic(as_records(encoded.select("value"), topic.name, partitions), topic)
    decoded = decode_records(read_topic(spark, topic), mode="FAILFAST")
    return decoded.select("type", "data")
