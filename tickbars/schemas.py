"""Schemas of every stage of the trade feed, declared once.

A trade arrives as JSON text (a *frame*), is published as one schemaless Avro
datum of the *envelope* record on a topic, is flattened into *ticks* and
aggregated into one-minute OHLCV *bars*.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One trade of an envelope: symbol, price, epoch-millisecond time, volume and
# optional condition codes, in the wire order of the Avro record.
TRADE = StructType(
    [
        StructField("s", StringType()),
        StructField("p", DoubleType()),
        StructField("t", LongType()),
        StructField("v", DoubleType()),
        StructField("c", ArrayType(StringType())),
    ]
)

TRADES = ArrayType(TRADE)

# The message wrapper: a message type and an array of trades.
ENVELOPE = StructType([StructField("type", StringType()), StructField("data", TRADES)])

# Topic records in the column layout of Spark's Kafka source.
RECORD = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# Captured feed frames.
FRAME = StructType(
    [
        StructField("frame_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("raw", StringType()),
    ]
)

# Stored ticks: one row per trade, no key.
TICK = StructType(
    [
        StructField("symbol", StringType()),
        StructField("price", DoubleType()),
        StructField("event_time", TimestampType(), nullable=False),
        StructField("volume", DoubleType()),
    ]
)
TICK_COLUMNS = [f.name for f in TICK.fields]

# Partition column of the date-partitioned tables: the UTC date of their time column.
DATE_COLUMN = "utc_date"

# Stored one-minute bars, in table column order (timestamp last).
BAR = StructType(
    [
        StructField("symbol", StringType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("volume", DoubleType()),
        StructField("timestamp", TimestampType(), nullable=False),
    ]
)
BAR_COLUMNS = [f.name for f in BAR.fields]
BAR_MEASURES = ["open", "high", "low", "close", "volume"]
BAR_KEY = ["timestamp", "symbol"]

# Bars as the aggregation emits them: label first, then the measures.
BAR_JOB_COLUMNS = ["timestamp", "symbol", "open", "high", "low", "close", "volume"]

# Result of the tolerant decoder: a corrupt flag beside the decoded envelope.
DECODED = StructType(
    [
        StructField("corrupt", BooleanType()),
        StructField("type", StringType()),
        StructField("data", TRADES),
    ]
)

# Result of the encoder: the datum, or a reason why the envelope cannot be encoded.
ENCODED = StructType(
    [StructField("value", BinaryType()), StructField("reject_reason", StringType())]
)
