"""Topic jobs against an independent decoder and DuckDB over the decoded ticks."""

from __future__ import annotations

import datetime as dt
import json

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.brute import Bad, decode, encode
from tests.compare import assert_same, spark_rows
from tickbars.functions.avro import decode_envelope, encode_envelope
from tickbars.plans import envelopes
from tickbars.sources.tables import table_path
from tickbars.sources.topics import Topic, read_topic

EPOCH = dt.datetime(1970, 1, 1)


def _decoded(data_dir: str):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT partition, \"offset\", epoch_ms(timestamp) AS ts, value FROM read_parquet('{data_dir}/topic_records.parquet')"
    ).fetchall()
    out = []
    for part, off, ts, value in rows:
        if value is None:
            out.append((part, off, ts, value, False, None))
            continue
        try:
            out.append((part, off, ts, value, False, decode(bytes(value))))
        except Bad:
            out.append((part, off, ts, value, True, None))
    return out


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def topic_case(request):
    data_dir = request.getfixturevalue(request.param)
    decoded = _decoded(data_dir)
    ticks = [
        (p, o, i, ts, tr["s"], tr["p"], tr["t"], tr["v"])
        for p, o, ts, _, bad, env in decoded
        if env is not None
        for i, tr in enumerate(env[1])
    ]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    frame = pd.DataFrame(ticks, columns=["partition", "offset", "pos", "ts", "symbol", "price", "t", "volume"])
    con.register("t_raw", frame)
    con.execute(
        "CREATE VIEW ticks AS SELECT partition, \"offset\", pos, make_timestamptz(ts * 1000) AS timestamp, symbol, price, "
        "make_timestamptz(t * 1000) AS event_time, volume, ts - t AS lag_ms FROM t_raw"
    )
    return data_dir, decoded, con


def _ms(ms: int) -> dt.datetime:
    return EPOCH + dt.timedelta(milliseconds=ms)


BARS = """
SELECT symbol, arg_min(price, ({k})) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, ({k})) AS close, sum(volume) AS volume,
       make_timestamptz((epoch_us(event_time) // 60000000) * 60000000) AS bar_start
FROM ticks GROUP BY symbol, bar_start
"""


# ---------------------------------------------------------------- encoding


def test_fixed_bytes():
    # Expected bytes of three datums as Apache Avro writes them for this schema.
    assert encode_envelope("trade", []).hex() == "0a747261646500"
    one = [{"s": "A", "p": 100.0, "t": 1704067210000, "v": 1.0, "c": None}]
    assert encode_envelope("trade", one).hex() == "0a74726164650202410000000000005940a0ec90a59863000000000000f03f0000"
    two = [
        {"s": "A", "p": 100.0, "t": 1704067210000, "v": 1.0, "c": ["1", "12"]},
        {"s": "B", "p": 2.5, "t": 1704067211500, "v": 0.0, "c": None},
    ]
    wire = bytes.fromhex(
        "0a74726164650402410000000000005940a0ec90a59863000000000000f03f020402310431320002420000000000000440d88391a5986300000000000000000000"
    )
    assert encode_envelope("trade", two) == wire
    assert decode_envelope(wire) == ("trade", two)


def test_multi_block_and_negative_counts():
    tr = encode(
        "x", [{"s": "A", "p": 1.0, "t": 5, "v": 2.0, "c": None}]
    )[2:-1]  # the block body of one trade: count byte, trade bytes
    item = tr[1:]
    # Two blocks of one trade each, the second with a negative count and its byte size.
    value = b"\x02x" + b"\x02" + item + b"\x01" + bytes([len(item) * 2]) + item + b"\x00"
    assert decode_envelope(value) == ("x", [{"s": "A", "p": 1.0, "t": 5, "v": 2.0, "c": None}] * 2)
    with pytest.raises(ValueError):
        decode_envelope(value[:12])
    with pytest.raises(ValueError):
        decode_envelope(value + b"\x00")


def test_encode_envelopes_matches_python(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/trade_envelopes.parquet").collect()
    expected = []
    for r in rows:
        data = [t.asDict() for t in r.data] if r.data is not None else None
        ok = r.type is not None and data is not None and all(
            t is not None and None not in (t["s"], t["p"], t["t"], t["v"]) for t in data
        )
        expected.append((r.envelope_id, encode(r.type, data) if ok else None, None if ok else "missing_field"))
    assert_same(spark_rows(envelopes.encode_envelopes(spark, sf001)), expected)


def test_publish_and_replay_round_trips(spark, sf001):
    env = spark.read.parquet(f"{sf001}/trade_envelopes.parquet")
    ok = F.col("type").isNotNull() & F.col("data").isNotNull() & ~F.exists(
        "data", lambda x: x["s"].isNull() | x["p"].isNull() | x["t"].isNull() | x["v"].isNull()
    )
    expected = spark_rows(env.where(ok).select("type", "data"))
    assert_same(spark_rows(envelopes.topic_publish_replay(spark, sf001)), expected)


def test_replay_between_two_times(spark, sf0001):
    path = table_path(sf0001, "topic_records")
    start, end = dt.datetime(2026, 3, 5), dt.datetime(2026, 3, 6, 12)
    every = spark_rows(read_topic(spark, Topic(path=path)))
    some = read_topic(spark, Topic(path=path), start, end)
    expected = [row for row in every if start <= row[5] < end]
    assert 0 < len(expected) < len(every)
    assert_same(spark_rows(some), expected)
    assert "GreaterThanOrEqual(timestamp" in some._jdf.queryExecution().toString()
