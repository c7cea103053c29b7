"""Envelopes (a message type plus an array of trades) flattened into trades and ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.functions.avro import avro_encode
from tickbars.operators.joins import spread_small_input
from tickbars.functions.timecols import millis_to_timestamp


def explode_trades(envelopes: DataFrame, keep: tuple[str, ...] = ("envelope_id",)) -> DataFrame:
    """One row per trade: the ``keep`` columns, ``pos`` (0-based), ``type`` and ``s, p, t, v, c``.

    An envelope whose ``data`` is null or empty gives no row.
    """
    exploded = envelopes.select(*keep, "type", F.posexplode("data").alias("pos", "tr"))
    return exploded.select(*keep, "pos", "type", *[F.col("tr." + f).alias(f) for f in "sptvc"])


def to_ticks(trades: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Ticks ``symbol, price, event_time, volume`` from flattened trades; nothing is filtered.

    ``t`` is epoch milliseconds and becomes an exact UTC timestamp.
    """
    return trades.select(
        *keep,
        F.col("s").alias("symbol"),
        F.col("p").alias("price"),
        millis_to_timestamp("t").alias("event_time"),
        F.col("v").alias("volume"),
    )


def envelopes_to_ticks(envelopes: DataFrame) -> DataFrame:
    """Ticks with the arrival key ``envelope_id, pos`` from landed envelopes."""
    return to_ticks(explode_trades(envelopes), keep=("envelope_id", "pos"))


def duplicate_envelopes(envelopes: DataFrame) -> DataFrame:
    """Groups of envelopes with equal type and data (element by element, nulls equal).

    One row per group of two or more: ``first_id`` (smallest id), ``copies`` and
    ``trades`` (size of data, null when data is null). Envelopes landed once
    are ruled out on a hash before any full envelope crosses the network.
    """
    trades = F.when(F.col("data").isNull(), F.lit(None).cast("int")).otherwise(F.size("data"))
    # Candidates share an 8-byte hash and the trade count; only they are grouped on full content.
    sig = [F.xxhash64("type", "data").alias("h"), F.coalesce(F.size("data"), F.lit(-1)).alias("n")]
    repeated = envelopes.select(*sig).groupBy("h", "n").count().where(F.col("count") > 1).select("h", "n")
    candidates = envelopes.select("envelope_id", "type", "data", *sig).join(
        repeated, on=["h", "n"], how="left_semi"
    )
    return (
        candidates.groupBy("type", "data")
        .agg(F.min("envelope_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("first_id", "copies", trades.alias("trades"))
    )


def encodable(envelopes: DataFrame) -> DataFrame:
    """Envelopes with ``reject_reason``: missing_field when type, data or a trade's s, p, t or v is null."""
    bad_trade = F.exists(
        "data",
        lambda x: x.isNull()
        | x["s"].isNull()
        | x["p"].isNull()
        | x["t"].isNull()
        | x["v"].isNull()
        | F.coalesce(F.exists(x["c"], lambda code: code.isNull()), F.lit(False)),
    )
    missing = F.col("type").isNull() | F.col("data").isNull() | bad_trade
    return envelopes.withColumn("reject_reason", F.when(missing, F.lit("missing_field")))


def encode_envelopes(envelopes: DataFrame, keep: tuple[str, ...] = ("envelope_id",)) -> DataFrame:
    """``keep`` columns, ``value`` (one binary datum per envelope) and ``reject_reason``.

    Envelopes the schema cannot hold get ``missing_field`` and no value. The
    check runs in the JVM; only encodable rows carry data into the encoder.
    """
    checked = encodable(spread_small_input(envelopes))
    payload = F.when(
        F.col("reject_reason").isNull(), F.struct(F.col("type"), F.col("data"))
    )
    return checked.select(*keep, avro_encode(payload).alias("enc"), "reject_reason").select(
        *keep, F.col("enc.value").alias("value"), "reject_reason"
    )
