"""Feed frames: JSON text checked against the envelope schema, flattened and encoded.

Each frame gets one status, first match wins:

* ``malformed_json`` - the text is not valid JSON;
* ``skipped`` - valid JSON without a top-level ``data`` key (pings, errors);
* ``missing_field`` - ``type`` or ``data`` missing or null, or a trade lacking
  ``s``, ``p``, ``t`` or ``v``;
* ``wrong_type`` - ``type`` not a string, ``data`` not an array, a trade not an
  object, ``s`` not a string, ``p`` or ``v`` not a number, ``t`` not a 64-bit
  integer, or ``c`` neither null nor an array of strings;
* ``valid`` - everything else. The value of ``type`` is not tested and extra
  fields are ignored. One bad trade condemns the whole frame.

The text is parsed once into a variant, and every check is a JVM expression
over it; the JSON reader's lenient casts (a number read as a string) cannot
hide a wrong type because the checks look at each value's own JSON type. The
typed values of valid frames then come from ``from_json`` with the envelope
schema, which is exact once the types are known to be right.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.functions.avro import avro_encode
from tickbars.operators.joins import spread_small_input
from tickbars.functions.timecols import millis_to_timestamp
from tickbars.schemas import ENVELOPE


_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


# Each trade with its fields as JSON values: a missing field is SQL null, a JSON
# null is a variant null, and an element that is not an object is a null trade.
_LOOSE_TRADES = "array<struct<s variant, p variant, t variant, v variant, c variant>>"


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _absent(v: Column) -> Column:
    """A key that is missing (SQL null) or holds JSON null."""
    return v.isNull() | F.is_variant_null(v)


def _is_number(v: Column) -> Column:
    k = _kind(v)
    return k.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | k.startswith("DECIMAL")


def _trade_missing(x: Column) -> Column:
    lacking = _absent(x["s"]) | _absent(x["p"]) | _absent(x["t"]) | _absent(x["v"])
    return x.isNotNull() & lacking


def _codes_ok(codes: Column) -> Column:
    items = F.try_variant_get(codes, "$", "array<variant>")
    strings = F.forall(items, lambda e: F.coalesce(_kind(e) == "STRING", F.lit(False)))
    return _absent(codes) | (items.isNotNull() & strings)


def _trade_wrong(x: Column) -> Column:
    ok = (
        (_kind(x["s"]) == "STRING")
        & _is_number(x["p"])
        & _is_number(x["v"])
        & _kind(x["t"]).isin(*_INTEGER_TYPES)
        & _codes_ok(x["c"])
    )
    return x.isNull() | ~ok


def parse_frames(frames: DataFrame, raw: str = "raw") -> DataFrame:
    """Frames with ``status``, ``trade_count`` and the typed ``type`` and ``data`` (null unless valid)."""
    # The parser stops after the first value, so text after it would pass. Read as the
    # first item of an array, the frame is whole only if the closing item follows it.
    closing = uuid.uuid4().hex
    items = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), raw, F.lit(f',"{closing}"]'))), "$", "array<variant>")
    parsed = spread_small_input(frames).withColumn("_items", items)
    whole = (F.size("_items") == 2) & (F.try_variant_get(F.get("_items", F.lit(1)), "$", "string") == closing)
    parsed = parsed.withColumn("_doc", F.when(whole, F.get("_items", F.lit(0)))).withColumns(
        {
            "_type": F.try_variant_get(F.col("_doc"), "$.type", "variant"),
            "_data": F.try_variant_get(F.col("_doc"), "$.data", "variant"),
            "_trades": F.try_variant_get(F.col("_doc"), "$.data", _LOOSE_TRADES),
        }
    )
    trades = F.col("_trades")
    status = (
        F.when(F.col("_doc").isNull(), "malformed_json")
        .when(F.col("_data").isNull(), "skipped")
        .when(
            _absent(F.col("_type"))
            | F.is_variant_null(F.col("_data"))
            | F.coalesce(F.exists(trades, _trade_missing), F.lit(False)),
            "missing_field",
        )
        .when(
            (_kind(F.col("_type")) != "STRING") | trades.isNull() | F.exists(trades, _trade_wrong),
            "wrong_type",
        )
        .otherwise("valid")
    )
    valid = F.col("status") == "valid"
    checked = parsed.select(
        *frames.columns, status.alias("status"), F.size("_trades").alias("_n")
    )
    # Once the checks above have proven every value's JSON type, the typed
    # reader gives exactly the schema's values (integers widened to double).
    typed = checked.withColumn("_env", F.when(valid, F.from_json(F.col(raw), ENVELOPE)))
    return typed.select(
        *frames.columns,
        "status",
        F.col("_env.type").alias("type"),
        F.col("_env.data").alias("data"),
        F.when(valid, F.col("_n")).alias("trade_count"),
    )


def validate_frames(frames: DataFrame) -> DataFrame:
    """``frame_id, status, trade_count``; the count is the size of data for valid frames only."""
    return parse_frames(frames).select("frame_id", "status", "trade_count")


def frame_trades(frames: DataFrame) -> DataFrame:
    """One typed row per trade of every valid frame, with the frame id and 0-based position.

    ``data`` is null unless the frame is valid, so exploding it keeps exactly
    the valid frames' trades. Any filter on the checks' outcome, including the
    one Spark infers for an inner explode, would be pushed below the
    projection that computes it and repeat the JSON parsing per use; an outer
    explode filtered on its own output keeps the checks evaluated once.
    """
    parsed = parse_frames(frames)
    exploded = parsed.select("frame_id", "type", F.posexplode_outer("data").alias("pos", "tr"))
    exploded = exploded.where(F.col("pos").isNotNull())
    return exploded.select(
        "frame_id",
        "pos",
        "type",
        F.col("tr.s").alias("symbol"),
        F.col("tr.p").alias("price"),
        millis_to_timestamp("tr.t").alias("event_time"),
        F.col("tr.v").alias("volume"),
        F.col("tr.c").alias("conditions"),
    )


def frame_status_summary(frames: DataFrame) -> DataFrame:
    """Frames per status, and trades per status (counted over valid frames, 0 for the rest)."""
    parsed = parse_frames(frames)
    trades = F.coalesce(F.col("trade_count"), F.lit(0))
    return parsed.groupBy("status").agg(
        F.count(F.lit(1)).alias("frames"), F.sum(trades).cast("long").alias("trades")
    )


def encode_frames(parsed: DataFrame, keep: tuple[str, ...] = ("frame_id",)) -> DataFrame:
    """``keep`` columns and ``value``, one binary datum per valid frame of :func:`parse_frames`.

    Only valid frames carry an envelope into the encoder; the rows are kept by
    the encoder's output, which the optimizer cannot move below the checks.
    """
    valid = F.col("status") == "valid"
    enc = avro_encode(F.when(valid, F.struct(F.col("type"), F.col("data"))))
    return parsed.select(*keep, enc["value"].alias("value")).where(F.col("value").isNotNull())


def rejected_frames(parsed: DataFrame) -> DataFrame:
    """Frames that failed the schema check, with their reason, for a quarantine table."""
    bad = F.col("status").isin("malformed_json", "missing_field", "wrong_type")
    return parsed.where(bad).select(
        "frame_id", "received_at", "raw", F.col("status").alias("reason")
    )
