"""Topic records: decoding, flattening into ticks, lag and offset reports, redelivery."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.functions.avro import avro_decode
from tickbars.functions.timecols import bucket_start, millis_between, millis_to_timestamp
from tickbars.operators.joins import spread_small_input

# Arrival order of ticks on the topic: send time, then the log position.
ARRIVAL_ORDER = ["timestamp", "partition", "offset", "pos"]


def decode_records(
    records: DataFrame, mode: str = "PERMISSIVE", keep: tuple[str, ...] | None = None, spread: bool = True
) -> DataFrame:
    """Records with the decoded envelope: ``keep`` columns, ``corrupt``, ``type``, ``data``.

    ``PERMISSIVE`` marks a value that is not exactly one datum with
    ``corrupt = true`` and a null envelope. ``FAILFAST`` stops the query on the
    first such value, as a streaming job without a decode mode does; it then
    has no ``corrupt`` column. A null value decodes to a null envelope.
    ``spread`` lets a scan that gives fewer tasks than cores be spread over
    all of them first; pass False for inputs that come out of a shuffle.
    """
    keep = tuple(records.columns) if keep is None else keep
    src = spread_small_input(records) if spread else records
    dec = src.select(*keep, avro_decode("value").alias("_dec"))
    if mode.upper() == "FAILFAST":
        failure = F.raise_error(
            F.format_string(
                "record at partition %s offset %s is not one datum of the envelope schema",
                F.col("partition"),
                F.col("offset"),
            )
        )
        every_record_decodes = F.when(F.col("_dec.corrupt"), failure.cast("boolean")).otherwise(F.lit(True))
        return dec.where(every_record_decodes).select(
            *keep, F.col("_dec.type").alias("type"), F.col("_dec.data").alias("data")
        )
    if mode.upper() != "PERMISSIVE":
        raise ValueError(f"unknown decode mode {mode!r}")
    return dec.select(
        *keep,
        F.col("_dec.corrupt").alias("corrupt"),
        F.col("_dec.type").alias("type"),
        F.col("_dec.data").alias("data"),
    )


def corrupt_records(decoded: DataFrame) -> DataFrame:
    """Records whose value did not decode, with their raw bytes, for a quarantine table."""
    return decoded.where(F.col("corrupt")).select("topic", "partition", "offset", "timestamp", "value")


def first_full_date(records: DataFrame) -> dt.date | None:
    """The first UTC date that every partition of the retained topic holds from its midnight on.

    A partition's log starts at its earliest send time. None if the topic is empty.
    """
    starts = records.groupBy("partition").agg(F.min("timestamp").alias("start"))
    latest = starts.agg(F.max(F.unix_micros("start"))).first()[0]
    if latest is None:
        return None
    return dt.date(1970, 1, 1) + dt.timedelta(days=-(-latest // 86_400_000_000))


def ticks_of_decoded(decoded: DataFrame) -> DataFrame:
    """Ticks of decoded, good records with the arrival key ``timestamp, partition, offset, pos``."""
    exploded = decoded.select("partition", "offset", "timestamp", F.posexplode("data").alias("pos", "tr"))
    return exploded.select(
        "partition",
        "offset",
        "pos",
        "timestamp",
        F.col("tr.s").alias("symbol"),
        F.col("tr.p").alias("price"),
        millis_to_timestamp("tr.t").alias("event_time"),
        F.col("tr.v").alias("volume"),
    )


def topic_ticks(records: DataFrame) -> DataFrame:
    """Ticks of every decodable record with the arrival key ``timestamp, partition, offset, pos``.

    Null and undecodable values give no ticks; a datum sent twice gives its
    trades under both offsets. ``t`` becomes an exact UTC timestamp.
    """
    dec = decode_records(
        records.select("partition", "offset", "timestamp", "value"), keep=("partition", "offset", "timestamp")
    )
    return ticks_of_decoded(dec.where(~F.col("corrupt")))


def with_lag(ticks: DataFrame) -> DataFrame:
    """Ticks with ``lag_ms``, the record send time minus the trade time, in milliseconds."""
    return ticks.withColumn("lag_ms", millis_between("timestamp", "event_time"))


def lag_by_partition_hour(ticks: DataFrame, late_ms: int = 60_000) -> DataFrame:
    """Per topic partition and UTC hour of the send time: ticks, lag extremes, ticks later than ``late_ms``."""
    t = with_lag(ticks)
    return t.groupBy("partition", bucket_start("timestamp", "1 hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.min("lag_ms").alias("min_lag_ms"),
        F.count(F.when(F.col("lag_ms") > late_ms, True)).alias("late_ticks"),
    )


def lag_quantiles(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per symbol: exact tick count and approximate median, 95th and 99th percentile of lag."""
    q = F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        with_lag(ticks)
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("ticks"), q.alias("q"))
        .select(
            "symbol",
            "ticks",
            F.col("q")[0].alias("p50_ms"),
            F.col("q")[1].alias("p95_ms"),
            F.col("q")[2].alias("p99_ms"),
        )
    )


def late_trades(ticks: DataFrame, late_ms: int = 60_000) -> DataFrame:
    """Ticks that reached the topic more than ``late_ms`` after they happened."""
    return (
        with_lag(ticks)
        .where(F.col("lag_ms") > late_ms)
        .select("partition", "offset", "pos", "symbol", "event_time", "lag_ms")
    )


def offset_summary(records: DataFrame) -> DataFrame:
    """Per topic partition: record count, offset range, missing offsets, null and corrupt values, send-time range."""
    dec = decode_records(
        records.select("topic", "partition", "offset", "timestamp", "value"),
        keep=("topic", "partition", "offset", "timestamp", "value"),
    )
    return (
        dec.groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.count(F.when(F.col("value").isNull(), True)).alias("null_values"),
            F.count(F.when(F.col("corrupt"), True)).alias("corrupt_values"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
        .withColumn("missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("records"))
        .select(
            "topic",
            "partition",
            "records",
            "min_offset",
            "max_offset",
            "missing",
            "null_values",
            "corrupt_values",
            "first_time",
            "last_time",
        )
    )


def redelivered_values(records: DataFrame) -> DataFrame:
    """Values sent more than once (byte-equal): first record, copies and trades it holds.

    Candidates are found on an 8-byte hash and the length, so the full values
    of records sent once never cross the network; only the candidates are
    grouped on their bytes, and one copy of each repeated value is decoded.
    """
    sig = [F.xxhash64("value").alias("h"), F.length("value").alias("n")]
    present = records.where(F.col("value").isNotNull())
    repeated_sigs = (
        present.select(*sig).groupBy("h", "n").count().where(F.col("count") > 1).select("h", "n")
    )
    candidates = present.select("*", *sig).join(repeated_sigs, on=["h", "n"], how="left_semi")
    first = F.min(F.struct("timestamp", "partition", "offset"))
    groups = (
        candidates.groupBy("value")
        .agg(first.alias("first"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
    dec = decode_records(groups, keep=("first", "copies"), spread=False)
    trades = F.when(F.col("corrupt") | F.col("data").isNull(), F.lit(None).cast("int")).otherwise(F.size("data"))
    return dec.select(
        F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"),
        "copies",
        trades.alias("trades"),
    )


def inspect_records(records: DataFrame) -> DataFrame:
    """Every record decoded tolerantly, with the envelope as JSON text for display.

    ``error`` is true for null or undecodable values; ``decoded`` writes a null
    ``c`` as null rather than dropping it.
    """
    dec = decode_records(records.select("partition", "offset", "value"), keep=("partition", "offset", "value"))
    error = F.col("corrupt") | F.col("value").isNull()
    envelope = F.struct(F.col("type"), F.col("data"))
    return dec.select(
        "partition",
        "offset",
        error.alias("error"),
        F.when(~error, F.col("type")).alias("type"),
        F.when(~error, F.size("data")).alias("trade_count"),
        F.when(~error, F.to_json(envelope, {"ignoreNullFields": "false"})).alias("decoded"),
    )
