"""Plain-Python versions of the frame rules and the envelope codec, written from the schema text."""

from __future__ import annotations

import json
import struct


def frame_status(raw):
    """Status of one frame by the envelope schema's rules, first match wins."""
    try:
        doc = json.loads(raw)
    except (ValueError, TypeError):
        return "malformed_json", None
    if not isinstance(doc, dict) or "data" not in doc:
        return "skipped", None
    type_, data = doc.get("type"), doc.get("data")
    if type_ is None or data is None:
        return "missing_field", None
    if isinstance(data, list):
        for tr in data:
            if isinstance(tr, dict) and any(tr.get(k) is None for k in "sptv"):
                return "missing_field", None
    if not isinstance(type_, str) or not isinstance(data, list):
        return "wrong_type", None

    def number(x):
        return isinstance(x, (int, float)) and not isinstance(x, bool)

    for tr in data:
        if not isinstance(tr, dict):
            return "wrong_type", None
        t = tr["t"]
        codes = tr.get("c")
        ok = (
            isinstance(tr["s"], str)
            and number(tr["p"])
            and number(tr["v"])
            and isinstance(t, int)
            and not isinstance(t, bool)
            and -(2**63) <= t < 2**63
            and (codes is None or (isinstance(codes, list) and all(isinstance(c, str) for c in codes)))
        )
        if not ok:
            return "wrong_type", None
    return "valid", doc


def _zigzag(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63) if n < 0 else n << 1
    z &= (1 << 64) - 1
    out = bytearray()
    while True:
        if z < 0x80:
            out.append(z)
            return bytes(out)
        out.append((z & 0x7F) | 0x80)
        z >>= 7


def _string(s: str) -> bytes:
    b = s.encode("utf-8")
    return _zigzag(len(b)) + b


def encode(type_: str, data: list) -> bytes:
    out = _string(type_)
    if data:
        out += _zigzag(len(data))
        for tr in data:
            out += _string(tr["s"]) + struct.pack("<d", float(tr["p"])) + _zigzag(int(tr["t"]))
            out += struct.pack("<d", float(tr["v"]))
            codes = tr.get("c")
            if codes is None:
                out += b"\x00"
            else:
                out += b"\x02"
                if codes:
                    out += _zigzag(len(codes)) + b"".join(_string(c) for c in codes)
                out += b"\x00"
    return out + b"\x00"


class Bad(Exception):
    pass


def decode(value: bytes):
    """``(type, trades)`` of one datum, or raise :class:`Bad` unless the bytes are exactly one datum."""
    pos = 0

    def long():
        nonlocal pos
        shift = result = 0
        while True:
            if pos >= len(value) or shift > 63:
                raise Bad
            b = value[pos]
            pos += 1
            result |= (b & 0x7F) << shift
            shift += 7
            if not b & 0x80:
                break
        result &= (1 << 64) - 1
        return (result >> 1) ^ -(result & 1)

    def string():
        nonlocal pos
        n = long()
        if n < 0 or pos + n > len(value):
            raise Bad
        raw = value[pos : pos + n]
        pos += n
        try:
            return raw.decode("utf-8")
        except UnicodeDecodeError:
            raise Bad from None

    def double():
        nonlocal pos
        if pos + 8 > len(value):
            raise Bad
        pos += 8
        return struct.unpack("<d", value[pos - 8 : pos])[0]

    def array(item):
        out = []
        while True:
            n = long()
            if n == 0:
                return out
            if n < 0:
                n = -n
                if long() < 0:
                    raise Bad
            if n > len(value) - pos:
                raise Bad
            for _ in range(n):
                out.append(item())

    def trade():
        s, p, t, v = string(), double(), long(), double()
        branch = long()
        if branch == 0:
            c = None
        elif branch == 1:
            c = array(string)
        else:
            raise Bad
        return {"s": s, "p": p, "t": t, "v": v, "c": c}

    type_ = string()
    data = array(trade)
    if pos != len(value):
        raise Bad
    return type_, data


def trades_of(value: bytes | None) -> list:
    """The trades of one topic record; null and undecodable values have none."""
    try:
        return [] if value is None else decode(bytes(value))[1]
    except Bad:
        return []
