"""The batch decoder agrees with the one-value-at-a-time reader on real and damaged datums."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from tests.brute import Bad, decode
from tickbars.functions.avro import decode_batch, encode_envelope


def _expected(values):
    out = []
    for v in values:
        if v is None:
            out.append({"corrupt": False, "type": None, "data": None})
            continue
        try:
            type_, data = decode(v)
        except Bad:
            out.append({"corrupt": True, "type": None, "data": None})
        else:
            out.append({"corrupt": False, "type": type_, "data": data})
    return out


@pytest.fixture(scope="module")
def topic_values(spark, sf001):
    return [r.value for r in spark.read.parquet(f"{sf001}/topic_records.parquet").select("value").collect()]


def test_real_values(topic_values):
    assert decode_batch(pa.array(topic_values, pa.binary())).to_pylist() == _expected(topic_values)


def test_damaged_values(topic_values):
    # Truncations, flipped bits and random bytes, made up from the real datums.
    rnd = random.Random(11)
    damaged = []
    for v in [x for x in topic_values if x][:400]:
        damaged.append(v[: rnd.randrange(len(v) + 1)])
        b = bytearray(v)
        b[rnd.randrange(len(b))] ^= 1 << rnd.randrange(8)
        damaged.append(bytes(b))
        damaged.append(bytes(rnd.randrange(256) for _ in range(rnd.randrange(40))))
        damaged.append(v + b"\x00")
        damaged.append(None)
    assert decode_batch(pa.array(damaged, pa.binary())).to_pylist() == _expected(damaged)


def test_long_datums_and_edge_values():
    many = [{"s": f"S{i}", "p": i / 3, "t": 1_700_000_000_000 + i, "v": -0.0, "c": [str(i)] * (i % 3)} for i in range(300)]
    values = [
        encode_envelope("trade", many),
        encode_envelope("", []),
        encode_envelope("é", [{"s": "日経225", "p": float("inf"), "t": -(2**63), "v": 2.5, "c": None}]),
        encode_envelope("x", [{"s": "A", "p": 1.0, "t": 2**63 - 1, "v": 0.0, "c": []}]),
        b"\x02\xff",  # a one-byte type whose byte is not UTF-8
        None,
    ] + [encode_envelope("trade", many[:3])] * 40
    assert decode_batch(pa.array(values, pa.binary())).to_pylist() == _expected(values)


def _encode_expected(envs):
    from tests.brute import encode

    out = []
    for e in envs:
        ok = (
            e is not None
            and e["type"] is not None
            and e["data"] is not None
            and all(
                tr is not None
                and None not in (tr["s"], tr["p"], tr["t"], tr["v"])
                and (tr["c"] is None or None not in tr["c"])
                for tr in e["data"]
            )
        )
        out.append({"value": encode(e["type"], e["data"]) if ok else None, "reject_reason": None if ok else "missing_field"})
    return out


def test_batch_encoder_matches_schema_text():
    from tickbars.functions.avro import encode_batch
    from tickbars.functions.avro import _TRADE_ARROW

    def tr(s, p, t, v, c):
        return {"s": s, "p": p, "t": t, "v": v, "c": c}

    # Made-up envelopes covering empty arrays, empty and null codes, wide values and unencodable rows.
    envs = [
        {"type": "trade", "data": []},
        {"type": "trade", "data": [tr("A", 100.0, 1704067210000, 1.0, None)]},
        {"type": "trade", "data": [tr("A", 100.0, 1704067210000, 1.0, ["1", "12"]), tr("B", 2.5, 1704067211500, 0.0, None)]},
        {"type": "é", "data": [tr("日経225", -1e300, -(2**63), 5e-324, []), tr("x" * 200, 0.0, 2**63 - 1, -0.0, ["é" * 70])]},
        {"type": None, "data": []},
        {"type": "trade", "data": None},
        {"type": "trade", "data": [tr("A", None, 5, 1.0, None)]},
        {"type": "trade", "data": [tr("A", 1.0, 5, 1.0, ["a", None])]},
        {"type": "trade", "data": [None]},
        None,
        {"type": "", "data": [tr("", 1.0, 0, 1.0, [""])] * 70},
    ]
    arr = pa.array(envs, pa.struct([("type", pa.string()), ("data", pa.list_(_TRADE_ARROW))]))
    assert encode_batch(arr).to_pylist() == _encode_expected(envs)
    assert encode_batch(arr.slice(2, 6)).to_pylist() == _encode_expected(envs[2:8])


def test_batch_encoder_round_trips_through_the_decoder():
    from tickbars.functions.avro import _TRADE_ARROW, encode_batch

    rnd = random.Random(5)
    envs = []
    for i in range(500):
        trades = [
            {
                "s": "S" * rnd.randrange(5) + str(i),
                "p": rnd.uniform(-1e6, 1e6),
                "t": rnd.randrange(-(2**62), 2**62),
                "v": rnd.random(),
                "c": None if rnd.random() < 0.5 else [str(rnd.randrange(99)) for _ in range(rnd.randrange(4))],
            }
            for _ in range(rnd.randrange(6))
        ]
        envs.append({"type": "trade", "data": trades})
    arr = pa.array(envs, pa.struct([("type", pa.string()), ("data", pa.list_(_TRADE_ARROW))]))
    encoded = encode_batch(arr).field("value")
    decoded = decode_batch(encoded).to_pylist()
    assert [{"type": d["type"], "data": d["data"]} for d in decoded] == envs


@pytest.mark.parametrize("size", [1, 32, 33, 500])
def test_damage_is_judged_alike_in_batches_of_any_size(topic_values, size):
    # Made-up damage: oversized and negative string lengths, cut-off and flipped bytes.
    rnd = random.Random(size)
    good = [v for v in topic_values if v][:600]
    broken = [
        b"\xfe\xff\xff\xff\xff\xff\xff\xff\xff\x01" + good[0],
        good[1][:6] + b"\x02" + b"\xfe\xff\xff\xff\xff\xff\xff\xff\x7f" + good[1][7:],
        b"\x01" + good[2],
        good[3][:-3],
        b"",
    ]
    for value in good[:40]:
        at = rnd.randrange(len(value))
        broken.append(value[:at] + bytes([rnd.randrange(256)]) + value[at + 1 :])
    for value in broken:
        batch = rnd.sample(good, size - 1) + [value]
        rnd.shuffle(batch)
        assert decode_batch(pa.array(batch, pa.binary())).to_pylist() == _expected(batch)
