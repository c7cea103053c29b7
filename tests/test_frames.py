"""Frame checks, flattening and encoding against a plain-Python reading of the schema rules."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.brute import encode, frame_status
from tests.compare import assert_same
from tickbars.operators import frames as FR
from tickbars.plans import feed

# Worked cases of the rules; the frames are made up for the test.
CASES = [
    ('{"type":"trade","data":[{"s":"A","p":1,"t":5,"v":2}]}', "valid", 1),
    ('{"type":"other","data":[{"s":"A","p":1.5,"t":5,"v":2,"c":["1"]}]}', "valid", 1),
    ('{"type":"trade","data":[]}', "valid", 0),
    ('{"type":"ping"}', "skipped", None),
    ("{oops", "malformed_json", None),
    ("", "malformed_json", None),
    ('{"type":"trade","data":null}', "missing_field", None),
    ('{"data":[{"s":"A","p":1.5,"t":5,"v":2}]}', "missing_field", None),
    ('{"type":"trade","data":[{"s":"A","p":1.5,"t":5,"v":2},{"s":"A","t":6,"v":2}]}', "missing_field", None),
    ('{"type":"trade","data":[{"s":"A","p":"1.5","t":5,"v":2}]}', "wrong_type", None),
    ('{"type":"trade","data":[{"s":"A","p":1.5,"t":5.5,"v":2}]}', "wrong_type", None),
    ('{"type":"trade","data":[{"s":"A","p":1.5,"t":5.0,"v":2}]}', "wrong_type", None),
    ('{"type":"trade","data":[{"s":7,"p":1.5,"t":5,"v":2}]}', "wrong_type", None),
    ('{"type":"trade","data":[{"s":"A","p":1.5,"t":5,"v":2,"c":["1",2]}]}', "wrong_type", None),
    ('{"type":"trade","data":[{"s":"A","p":1.5,"t":5,"v":true}]}', "wrong_type", None),
    ('{"type":"trade","data":[{"s":"A","p":1.5,"t":9223372036854775808,"v":2}]}', "wrong_type", None),
    ('{"type":7,"data":[]}', "wrong_type", None),
    ('{"type":"trade","data":{"s":"A"}}', "wrong_type", None),
    ('{"type":"trade","data":[5]}', "wrong_type", None),
    ('{"type":"trade","data":[]} xyz', "malformed_json", None),
    ('{"type":"trade","data":[]}}', "malformed_json", None),
    ('{"type":"trade","data":[]}{"type":"trade","data":[]}', "malformed_json", None),
    ('{"type":"trade","data":[]},{"type":"trade","data":[]}', "malformed_json", None),
    ('{"type":"trade","data":[],"seq":1,"seq":2}', "valid", 0),
    ('{ "data" : [ {"v":2, "t":5, "p":1.5, "s":"\\u00e9", "x":1} ], "type":"trade", "seq":3 }', "valid", 1),
]


def test_worked_cases(spark):
    frames = spark.createDataFrame(
        [(i, dt.datetime(2026, 3, 2), raw) for i, (raw, _, _) in enumerate(CASES)],
        "frame_id long, received_at timestamp, raw string",
    )
    got = {r.frame_id: (r.status, r.trade_count) for r in FR.validate_frames(frames).collect()}
    for i, (raw, status, count) in enumerate(CASES):
        assert got[i] == (status, count), raw


def test_unicode_escape_is_decoded(spark):
    frames = spark.createDataFrame(
        [(1, dt.datetime(2026, 3, 2), CASES[-1][0])], "frame_id long, received_at timestamp, raw string"
    )
    (row,) = FR.frame_trades(frames).collect()
    assert row.symbol == "é" and row.price == 1.5 and row.volume == 2.0 and row.conditions is None
    assert row.event_time == dt.datetime(1970, 1, 1, 0, 0, 0, 5000)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_statuses_match_python(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    frames = spark.read.parquet(f"{data_dir}/feed_frames.parquet")
    expected = []
    for r in frames.select("frame_id", "raw").collect():
        status, doc = frame_status(r.raw)
        expected.append((r.frame_id, status, len(doc["data"]) if status == "valid" else None))
    assert_same([tuple(r) for r in feed.validate_frames(spark, data_dir).collect()], expected)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_published_values_match_python(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    frames = spark.read.parquet(f"{data_dir}/feed_frames.parquet")
    expected = []
    for r in frames.select("frame_id", "raw").collect():
        status, doc = frame_status(r.raw)
        if status == "valid":
            expected.append((r.frame_id, encode(doc["type"], doc["data"])))
    assert_same([tuple(r) for r in feed.feed_to_topic(spark, data_dir).collect()], expected)


def test_status_summary_adds_up(spark, sf001):
    summary = {r.status: (r.frames, r.trades) for r in feed.frame_status_summary(spark, sf001).collect()}
    statuses = feed.validate_frames(spark, sf001)
    assert sum(f for f, _ in summary.values()) == statuses.count()
    assert summary["valid"][1] == feed.frame_trades(spark, sf001).count()
    assert all(t == 0 for s, (_, t) in summary.items() if s != "valid")


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_frame_trades_and_bars_match_python(spark, request, folder):
    import duckdb
    import pandas as pd

    data_dir = request.getfixturevalue(folder)
    frames = spark.read.parquet(f"{data_dir}/feed_frames.parquet").select("frame_id", "raw").collect()
    trades = []
    for r in frames:
        status, doc = frame_status(r.raw)
        if status == "valid":
            for pos, tr in enumerate(doc["data"]):
                trades.append((r.frame_id, pos, doc["type"], tr["s"], float(tr["p"]), tr["t"], float(tr["v"]), tr.get("c")))
    epoch = dt.datetime(1970, 1, 1)
    expected = [(f, p, ty, s, pr, epoch + dt.timedelta(milliseconds=t), v, c) for f, p, ty, s, pr, t, v, c in trades]
    assert_same([tuple(r) for r in feed.frame_trades(spark, data_dir).collect()], expected)

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("t", pd.DataFrame([x[:2] + x[3:7] for x in trades], columns=["f", "pos", "s", "p", "t", "v"]))
    bars = con.execute(
        "SELECT s, arg_min(p, (t, f, pos)), max(p), min(p), arg_max(p, (t, f, pos)), sum(v), "
        "make_timestamptz((t // 60000) * 60000000) AS m FROM t GROUP BY s, m"
    ).fetchall()
    assert_same([tuple(r) for r in feed.frames_to_bars_end_to_end(spark, data_dir).collect()], bars, digits=9)
