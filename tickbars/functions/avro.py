"""Binary codec for the envelope record, run as vectorised Arrow UDFs.

Spark's own ``to_avro`` / ``from_avro`` need the spark-avro package. Where it
is absent, these Arrow UDFs encode and decode the one record the feed uses,
a batch of values at a time on the executors:

    record {type: string,
            data: array of record {s: string, p: double, t: long, v: double,
                                   c: union {null, array of string}}}

The datums are schemaless: no container header and no registry prefix.
Strings are a zigzag length and UTF-8 bytes, doubles 8 little-endian bytes,
longs zigzag varints; arrays are blocks of items ended by a zero count, and a
negative block count is followed by the block's size in bytes.
"""

from __future__ import annotations

import struct
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickbars.schemas import DECODED, ENCODED

_MASK64 = (1 << 64) - 1

_TRADE_ARROW = pa.struct(
    [
        ("s", pa.string()),
        ("p", pa.float64()),
        ("t", pa.int64()),
        ("v", pa.float64()),
        ("c", pa.list_(pa.string())),
    ]
)
_DECODED_ARROW = pa.struct(
    [("corrupt", pa.bool_()), ("type", pa.string()), ("data", pa.list_(_TRADE_ARROW))]
)


class CorruptDatum(ValueError):
    """A value that is not exactly one datum of the envelope record."""


# ---------------------------------------------------------------- encoding


def _put_long(buf: bytearray, n: int) -> None:
    z = ((n << 1) ^ (n >> 63)) & _MASK64
    while z > 0x7F:
        buf.append((z & 0x7F) | 0x80)
        z >>= 7
    buf.append(z)


def _put_string(buf: bytearray, s: str) -> None:
    b = s.encode("utf-8")
    _put_long(buf, len(b))
    buf += b


def encode_envelope(type_: str, data: list) -> bytes:
    """One datum of the envelope record; each array is one block then a zero count."""
    buf = bytearray()
    _put_string(buf, type_)
    if data:
        _put_long(buf, len(data))
        for tr in data:
            _put_string(buf, tr["s"])
            buf += struct.pack("<d", tr["p"])
            _put_long(buf, tr["t"])
            buf += struct.pack("<d", tr["v"])
            codes = tr["c"]
            if codes is None:
                buf.append(0)
            else:
                buf.append(2)
                if codes:
                    _put_long(buf, len(codes))
                    for code in codes:
                        _put_string(buf, code)
                buf.append(0)
    buf.append(0)
    return bytes(buf)


def _zigzag(values: np.ndarray) -> np.ndarray:
    v = values.astype(np.int64)
    return ((v << 1) ^ (v >> 63)).view(np.uint64)


def _varint_sizes(z: np.ndarray) -> np.ndarray:
    """Bytes each zigzag value takes as a varint (1 to 10)."""
    size = np.ones(len(z), dtype=np.int64)
    for k in range(1, 10):
        size += z >= np.uint64(1 << (7 * k))
    return size


def _put_varints(out: np.ndarray, at: np.ndarray, z: np.ndarray, size: np.ndarray) -> None:
    for j in range(int(size.max()) if len(size) else 0):
        rows = size > j
        byte = (z[rows] >> np.uint64(7 * j)) & np.uint64(0x7F)
        more = (size[rows] > j + 1).astype(np.uint64) << np.uint64(7)
        out[at[rows] + j] = (byte | more).astype(np.uint8)


def _string_parts(arr: pa.Array):
    """UTF-8 bytes, start offsets and byte lengths of a string array without nulls."""
    arr = arr.cast(pa.large_string())
    offsets = np.frombuffer(arr.buffers()[1], dtype=np.int64)[arr.offset : arr.offset + len(arr) + 1]
    data = np.frombuffer(arr.buffers()[2], dtype=np.uint8) if arr.buffers()[2] is not None else np.zeros(0, np.uint8)
    return data, offsets[:-1], np.diff(offsets)


def _put_strings(out: np.ndarray, at: np.ndarray, data: np.ndarray, starts: np.ndarray, lens: np.ndarray) -> None:
    total = int(lens.sum())
    if not total:
        return
    first = np.zeros(len(lens), dtype=np.int64)
    np.cumsum(lens[:-1], out=first[1:])
    step = np.arange(total) - np.repeat(first, lens)
    out[np.repeat(at, lens) + step] = data[np.repeat(starts, lens) + step]


def _put_doubles(out: np.ndarray, at: np.ndarray, values: np.ndarray) -> None:
    raw = np.ascontiguousarray(values.astype("<f8")).view(np.uint8).reshape(-1, 8)
    out[at[:, None] + np.arange(8)] = raw


def _encode_columns(types: pa.Array, data: pa.Array) -> pa.Array:
    """Datums of envelopes that are all encodable; every array is one block then a zero count."""
    n = len(types)
    trades = data.flatten()
    s_arr, p_arr, t_arr, v_arr, c_arr = trades.flatten()
    n_trades = np.asarray(pc.list_value_length(data).to_numpy(zero_copy_only=False), dtype=np.int64)
    trade_row = np.repeat(np.arange(n), n_trades)

    t_data, t_start, t_len = _string_parts(types)
    t_zz = _zigzag(t_len)
    t_vs = _varint_sizes(t_zz)
    nt_zz = _zigzag(n_trades)
    nt_vs = np.where(n_trades > 0, _varint_sizes(nt_zz), 0)

    s_data, s_start, s_len = _string_parts(s_arr)
    s_zz = _zigzag(s_len)
    s_vs = _varint_sizes(s_zz)
    t_vals = _zigzag(np.asarray(t_arr.to_numpy(zero_copy_only=False), dtype=np.int64))
    t_valsize = _varint_sizes(t_vals)
    has_c = np.asarray(c_arr.is_valid().to_numpy(zero_copy_only=False), dtype=bool)
    n_codes = np.where(has_c, np.asarray(pc.list_value_length(c_arr).fill_null(0).to_numpy(zero_copy_only=False)), 0)
    n_codes = n_codes.astype(np.int64)
    codes = c_arr.flatten()
    code_trade = np.repeat(np.arange(len(c_arr)), n_codes)
    k_data, k_start, k_len = _string_parts(codes)
    k_zz = _zigzag(k_len)
    k_vs = _varint_sizes(k_zz)
    nc_zz = _zigzag(n_codes)
    nc_vs = np.where(n_codes > 0, _varint_sizes(nc_zz), 0)
    codes_bytes = np.bincount(code_trade, weights=k_vs + k_len, minlength=len(c_arr)).astype(np.int64)
    # union branch byte, then for an array: block count, the codes, the closing zero
    c_size = 1 + np.where(has_c, nc_vs + codes_bytes + 1, 0)
    trade_size = s_vs + s_len + 8 + t_valsize + 8 + c_size
    rec_size = t_vs + t_len + nt_vs + np.bincount(trade_row, weights=trade_size, minlength=n).astype(np.int64) + 1

    offsets = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(rec_size, out=offsets[1:])
    out = np.zeros(int(offsets[-1]), dtype=np.uint8)
    rec_at = offsets[:-1]
    _put_varints(out, rec_at, t_zz, t_vs)
    _put_strings(out, rec_at + t_vs, t_data, t_start, t_len)
    nt_at = rec_at + t_vs + t_len
    _put_varints(out, nt_at[n_trades > 0], nt_zz[n_trades > 0], nt_vs[n_trades > 0])
    first_trade = nt_at + nt_vs
    before = np.zeros(len(trade_size), dtype=np.int64)
    if len(trade_size):
        cum = np.cumsum(trade_size)
        row_first = np.zeros(n + 1, dtype=np.int64)
        np.cumsum(n_trades, out=row_first[1:])
        before = cum - trade_size - np.repeat(np.concatenate([[0], cum])[row_first[:-1]], n_trades)
    tr_at = np.repeat(first_trade, n_trades) + before
    _put_varints(out, tr_at, s_zz, s_vs)
    _put_strings(out, tr_at + s_vs, s_data, s_start, s_len)
    p_at = tr_at + s_vs + s_len
    _put_doubles(out, p_at, np.asarray(p_arr.to_numpy(zero_copy_only=False)))
    _put_varints(out, p_at + 8, t_vals, t_valsize)
    v_at = p_at + 8 + t_valsize
    _put_doubles(out, v_at, np.asarray(v_arr.to_numpy(zero_copy_only=False)))
    c_at = v_at + 8
    out[c_at[has_c]] = 2
    with_codes = n_codes > 0
    _put_varints(out, c_at[with_codes] + 1, nc_zz[with_codes], nc_vs[with_codes])
    code_first = c_at + 1 + nc_vs
    k_before = np.zeros(len(k_len), dtype=np.int64)
    if len(k_len):
        kcum = np.cumsum(k_vs + k_len)
        trade_first = np.zeros(len(n_codes) + 1, dtype=np.int64)
        np.cumsum(n_codes, out=trade_first[1:])
        k_before = kcum - (k_vs + k_len) - np.repeat(np.concatenate([[0], kcum])[trade_first[:-1]], n_codes)
    k_at = np.repeat(code_first, n_codes) + k_before
    _put_varints(out, k_at, k_zz, k_vs)
    _put_strings(out, k_at + k_vs, k_data, k_start, k_len)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(out.tobytes())]
    ).cast(pa.binary())


def encode_batch(envelopes: pa.Array) -> pa.Array:
    """Encode a batch of ``struct<type, data>``; unencodable rows get a reason and no value.

    An envelope is unencodable when it, its type or data, a trade, or a
    trade's s, p, t or v is null, or a condition code is null. The encodable
    ones are laid out with vectorised writes into one buffer.
    """
    n = len(envelopes)
    types, data = envelopes.flatten()
    trades = data.flatten()
    s_arr, p_arr, t_arr, v_arr, c_arr = trades.flatten()
    trade_bad = pc.or_kleene(
        pc.or_kleene(pc.is_null(trades), pc.is_null(s_arr)),
        pc.or_kleene(pc.or_kleene(pc.is_null(p_arr), pc.is_null(t_arr)), pc.is_null(v_arr)),
    ).to_numpy(zero_copy_only=False)
    code_null = pc.is_null(c_arr.flatten()).to_numpy(zero_copy_only=False)
    n_codes = np.asarray(pc.list_value_length(c_arr).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    if len(code_null):
        trade_bad = trade_bad | (np.bincount(np.repeat(np.arange(len(c_arr)), n_codes)[code_null], minlength=len(c_arr)) > 0)
    n_trades = np.asarray(pc.list_value_length(data).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    row_bad = np.bincount(np.repeat(np.arange(n), n_trades)[trade_bad], minlength=n) > 0 if len(trade_bad) else np.zeros(n, bool)
    ok = (
        np.asarray(envelopes.is_valid().to_numpy(zero_copy_only=False), dtype=bool)
        & np.asarray(types.is_valid().to_numpy(zero_copy_only=False), dtype=bool)
        & np.asarray(data.is_valid().to_numpy(zero_copy_only=False), dtype=bool)
        & ~row_bad
    )
    keep = pa.array(np.flatnonzero(ok))
    values = _encode_columns(types.take(keep), data.take(keep)) if ok.any() else pa.array([], pa.binary())
    pick = np.full(n, len(values), dtype=np.int64)
    pick[ok] = np.arange(int(ok.sum()))
    values = pa.concat_arrays([values, pa.nulls(1, pa.binary())]).take(pa.array(pick))
    reasons = pa.array(np.where(ok, None, "missing_field"), pa.string())
    return pa.StructArray.from_arrays([values, reasons], names=["value", "reject_reason"])


# ---------------------------------------------------------------- decoding


class _Reader:
    __slots__ = ("buf", "pos", "end")

    def __init__(self, buf: bytes):
        self.buf = buf
        self.pos = 0
        self.end = len(buf)

    def long(self) -> int:
        buf, pos = self.buf, self.pos
        if pos >= self.end:
            raise CorruptDatum("truncated long")
        b = buf[pos]
        pos += 1
        z = b & 0x7F
        shift = 7
        while b & 0x80:
            if pos >= self.end or shift > 63:
                raise CorruptDatum("bad long")
            b = buf[pos]
            pos += 1
            z |= (b & 0x7F) << shift
            shift += 7
        self.pos = pos
        z &= _MASK64
        return (z >> 1) ^ -(z & 1)

    def string(self) -> str:
        n = self.long()
        start = self.pos
        if n < 0 or start + n > self.end:
            raise CorruptDatum("bad string length")
        self.pos = start + n
        try:
            return self.buf[start : start + n].decode("utf-8")
        except UnicodeDecodeError as exc:
            raise CorruptDatum("string is not UTF-8") from exc

    def double(self) -> float:
        pos = self.pos
        if pos + 8 > self.end:
            raise CorruptDatum("truncated double")
        self.pos = pos + 8
        return struct.unpack_from("<d", self.buf, pos)[0]

    def block_count(self) -> int:
        """Items in the next array block; 0 ends the array."""
        n = self.long()
        if n < 0:
            n = -n
            size = self.long()
            if size < 0:
                raise CorruptDatum("negative block size")
        if n > self.end - self.pos:
            raise CorruptDatum("block count beyond the value")
        return n


def decode_envelope(value: bytes) -> tuple[str, list]:
    """``(type, data)`` of one datum; raises :class:`CorruptDatum` unless the value is exactly one."""
    r = _Reader(value)
    type_ = r.string()
    data = []
    n = r.block_count()
    while n:
        for _ in range(n):
            s = r.string()
            p = r.double()
            t = r.long()
            v = r.double()
            branch = r.long()
            if branch == 0:
                c = None
            elif branch == 1:
                c = []
                m = r.block_count()
                while m:
                    for _ in range(m):
                        c.append(r.string())
                    m = r.block_count()
            else:
                raise CorruptDatum("bad union branch")
            data.append({"s": s, "p": p, "t": t, "v": v, "c": c})
        n = r.block_count()
    if r.pos != r.end:
        raise CorruptDatum("bytes after the datum")
    return type_, data


_WINDOW = np.arange(10, dtype=np.int64)
# Below this many datums still being read, the rest are read one at a time.
_HANDOFF = 32
_SHIFTS = (7 * np.arange(10)).astype(np.uint64)


def _gather_strings(buf: np.ndarray, starts: np.ndarray, lens: np.ndarray) -> pa.Array:
    """A string array of the byte ranges ``[start, start + len)`` of ``buf``, gathered in one copy."""
    lens = np.asarray(lens, dtype=np.int64)
    offsets = np.zeros(len(lens) + 1, dtype=np.int64)
    np.cumsum(lens, out=offsets[1:])
    total = int(offsets[-1])
    data = b""
    if total:
        idx = np.repeat(np.asarray(starts, dtype=np.int64) - offsets[:-1], lens) + np.arange(total)
        data = buf[idx].tobytes()
    arr = pa.LargeStringArray.from_buffers(len(lens), pa.py_buffer(offsets), pa.py_buffer(data))
    arr.validate(full=True)  # raises on bytes that are not UTF-8
    return arr.cast(pa.string())


def _gather_doubles(buf: np.ndarray, positions: np.ndarray) -> pa.Array:
    pos = np.asarray(positions, dtype=np.int64)
    raw = buf[pos[:, None] + np.arange(8)] if len(pos) else np.zeros((0, 8), dtype=np.uint8)
    return pa.array(np.ascontiguousarray(raw).view("<f8").reshape(-1))


class _Cursor:
    """Read positions of many datums at once; a datum that breaks a rule is marked bad and stops."""

    def __init__(self, buf: np.ndarray, pos: np.ndarray, end: np.ndarray):
        self.buf, self.pos, self.end = buf, pos, end
        self.bad = np.zeros(len(pos), dtype=bool)

    def long(self, rows: np.ndarray) -> np.ndarray:
        """Zigzag varints at the cursors of ``rows``; a varint over 10 bytes or past the end is bad."""
        p = self.pos[rows]
        z = self.buf[p].astype(np.int64)
        length = np.ones(len(rows), dtype=np.int64)
        value = (z >> 1) ^ -(z & 1)
        multi = np.flatnonzero(z >= 0x80)
        broken = np.zeros(len(rows), dtype=bool)
        if len(multi):
            pm = p[multi]
            window = self.buf[pm[:, None] + _WINDOW]
            last = (window & 0x80) == 0
            lm = last.argmax(axis=1) + 1
            broken[multi] = ~last.any(axis=1)
            used = _WINDOW[None, :] < lm[:, None]
            zm = np.bitwise_or.reduce(
                np.where(used, (window & 0x7F).astype(np.uint64) << _SHIFTS[None, :], np.uint64(0)), axis=1
            )
            value[multi] = (zm >> np.uint64(1)).astype(np.int64) ^ -((zm & np.uint64(1)).astype(np.int64))
            length[multi] = lm
        broken |= p + length > self.end[rows]
        self.pos[rows] = p + length
        self.bad[rows[broken]] = True
        return value

    def skip(self, rows: np.ndarray, n) -> np.ndarray:
        """Start positions of ``n`` bytes at the cursors of ``rows``; running past the end is bad.

        A bad cursor stays at its datum's end, so that later reads stay inside the buffer.
        """
        p, end = self.pos[rows], self.end[rows]
        over = (n < 0) | (n > end - p)
        self.bad[rows[over]] = True
        self.pos[rows] = np.where(over, end, p + np.where(over, 0, n))
        return p

    def count(self, rows: np.ndarray) -> np.ndarray:
        """Items in the next array block of ``rows`` (0 ends the array)."""
        n = self.long(rows)
        neg = n < 0
        if neg.any():
            size = self.long(rows[neg])
            self.bad[rows[neg][size < 0]] = True
            n = np.abs(n)
        self.bad[rows[n > self.end[rows] - self.pos[rows]]] = True
        return n


def decode_batch(values: pa.Array) -> pa.Array:
    """Decode a batch of binary values into ``struct<corrupt, type, data>``.

    A null value gives a null envelope that is not corrupt; a value that is not
    exactly one datum gives ``corrupt = true`` and a null envelope.

    All datums of the batch are read in lock step: each step reads the same
    field of every datum still being read, so the per-field work runs as NumPy
    operations over the batch rather than Python code per trade.
    """
    vals = values.to_pylist()
    n = len(vals)
    present = np.fromiter((v is not None for v in vals), dtype=bool, count=n)
    lens = np.fromiter((len(v) if v is not None else 0 for v in vals), dtype=np.int64, count=n)
    ends = np.cumsum(lens)
    joined = b"".join(v for v in vals if v is not None)
    buf = np.frombuffer(joined + bytes(16), dtype=np.uint8)
    cur = _Cursor(buf, ends - lens, ends.copy())
    cur.bad[~present] = False

    rows = np.flatnonzero(present)
    type_len = cur.long(rows)
    type_at = cur.skip(rows, type_len)

    remaining = np.zeros(n, dtype=np.int64)
    open_ = present.copy()  # still reading the trades array
    trade_rec, trade_k, s_at, s_len, p_at, t_val, v_at, c_valid = ([] for _ in range(8))
    code_trade, code_j, code_at, code_len = ([] for _ in range(4))
    taken = np.zeros(n, dtype=np.int64)
    next_trade = 0
    handed = np.zeros(n, dtype=bool)
    while True:
        live = np.flatnonzero(open_ & ~cur.bad)
        if len(live) <= _HANDOFF:
            # The few long datums left read faster one at a time than in lock step.
            handed[live] = True
            break
        refill = live[remaining[live] == 0]
        if len(refill):
            got = cur.count(refill)
            remaining[refill] = got
            open_[refill[got == 0]] = False
            live = np.flatnonzero(open_ & ~cur.bad)
            if not len(live):
                break
        # One trade of every datum still reading: s, p, t, v, c.
        ln = cur.long(live)
        s_at.append(cur.skip(live, ln))
        s_len.append(ln)
        p_at.append(cur.skip(live, 8))
        t_val.append(cur.long(live))
        v_at.append(cur.skip(live, 8))
        branch = cur.long(live)
        cur.bad[live[(branch != 0) & (branch != 1)]] = True
        ids = np.arange(next_trade, next_trade + len(live))
        next_trade += len(live)
        trade_rec.append(live)
        trade_k.append(taken[live])
        c_valid.append(branch == 1)
        with_codes = branch == 1
        c_rows, c_ids = live[with_codes], ids[with_codes]
        c_left = np.zeros(len(c_rows), dtype=np.int64)
        c_open = np.ones(len(c_rows), dtype=bool)
        c_taken = np.zeros(len(c_rows), dtype=np.int64)
        while True:
            active = c_open & ~cur.bad[c_rows]
            if not active.any():
                break
            fill = active & (c_left == 0)
            if fill.any():
                got = cur.count(c_rows[fill])
                c_left[fill] = got
                c_open[np.flatnonzero(fill)[got == 0]] = False
                active = c_open & ~cur.bad[c_rows]
                if not active.any():
                    break
            sel = np.flatnonzero(active)
            ln = cur.long(c_rows[sel])
            code_at.append(cur.skip(c_rows[sel], ln))
            code_len.append(ln)
            code_trade.append(c_ids[sel])
            code_j.append(c_taken[sel])
            c_taken[sel] += 1
            c_left[sel] -= 1
        remaining[live] -= 1
        taken[live] += 1
    trailing = present & ~cur.bad & ~handed & (cur.pos != cur.end)
    cur.bad[trailing] = True
    good = present & ~cur.bad & ~handed

    def cat(parts, dtype=np.int64):
        return np.concatenate(parts).astype(dtype) if parts else np.zeros(0, dtype=dtype)

    rec, k = cat(trade_rec), cat(trade_k)
    order = np.lexsort((k, rec))
    keep = good[rec[order]]
    order = order[keep]
    trade_counts = np.bincount(rec[order], minlength=n)
    ct, cj = cat(code_trade), cat(code_j)
    # Codes follow their trades: renumber kept trades in output order, drop the rest.
    new_id = np.full(next_trade, -1, dtype=np.int64)
    new_id[order] = np.arange(len(order))
    mapped = new_id[ct] if len(ct) else ct
    c_keep = mapped >= 0
    c_order = np.lexsort((cj[c_keep], mapped[c_keep]))
    c_sel = np.flatnonzero(c_keep)[c_order]
    try:
        types = _gather_strings(buf, type_at[good[rows]], type_len[good[rows]])
        symbols = _gather_strings(buf, cat(s_at)[order], cat(s_len)[order])
        codes = _gather_strings(buf, cat(code_at)[c_sel], cat(code_len)[c_sel])
    except pa.ArrowInvalid:
        # Some string is not UTF-8: find the datums that hold one, one value at a time.
        return _decode_one_by_one(vals)
    valid_c = cat(c_valid, bool)[order]
    per_trade = np.bincount(mapped[c_sel], minlength=len(order)) if len(order) else np.zeros(0, np.int64)
    c_offsets = np.zeros(len(order) + 1, dtype=np.int32)
    np.cumsum(per_trade, out=c_offsets[1:])
    c_arr = pa.ListArray.from_arrays(pa.array(c_offsets), codes, mask=pa.array(~valid_c))
    trades = pa.StructArray.from_arrays(
        [
            symbols,
            _gather_doubles(buf, cat(p_at)[order]),
            pa.array(cat(t_val)[order], pa.int64()),
            _gather_doubles(buf, cat(v_at)[order]),
            c_arr,
        ],
        fields=list(_TRADE_ARROW),
    )
    d_offsets = np.zeros(n + 1, dtype=np.int32)
    np.cumsum(np.where(good, trade_counts, 0), out=d_offsets[1:])
    data = pa.ListArray.from_arrays(pa.array(d_offsets), trades, mask=pa.array(~good))
    type_index = np.zeros(n, dtype=np.int64)
    type_index[good] = np.arange(int(good.sum()))
    type_col = types.take(pa.array(type_index)) if len(types) else pa.nulls(n, pa.string())
    type_col = pc.if_else(pa.array(good), type_col, pa.scalar(None, pa.string()))
    result = pa.StructArray.from_arrays([pa.array(cur.bad), type_col, data], fields=list(_DECODED_ARROW))
    if not handed.any():
        return result
    rest = np.flatnonzero(handed)
    tail = _decode_one_by_one([vals[i] for i in rest])
    pick = np.arange(n, dtype=np.int64)
    pick[rest] = n + np.arange(len(rest))
    return pa.concat_arrays([result, tail]).take(pa.array(pick))


def _decode_one_by_one(vals: list) -> pa.Array:
    corrupt, types, datas = [], [], []
    for value in vals:
        if value is None:
            corrupt.append(False)
            types.append(None)
            datas.append(None)
            continue
        try:
            type_, data = decode_envelope(value)
        except (CorruptDatum, struct.error):
            corrupt.append(True)
            types.append(None)
            datas.append(None)
        else:
            corrupt.append(False)
            types.append(type_)
            datas.append(data)
    return pa.StructArray.from_arrays(
        [
            pa.array(corrupt, pa.bool_()),
            pa.array(types, pa.string()),
            pa.array(datas, pa.list_(_TRADE_ARROW)),
        ],
        fields=list(_DECODED_ARROW),
    )


# Executors receive this module by value, so they need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Marked non-deterministic so the optimizer calls each codec exactly once per
# row: a deterministic UDF may be copied into every filter and projection that
# uses its result, which would decode or encode the same bytes several times.
_decode_udf = F.arrow_udf(decode_batch, DECODED).asNondeterministic()
_encode_udf = F.arrow_udf(encode_batch, ENCODED).asNondeterministic()


def avro_decode(value: Column | str) -> Column:
    """``struct<corrupt, type, data>`` decoded from a binary datum column."""
    return _decode_udf(F.col(value) if isinstance(value, str) else value)


def avro_encode(envelope: Column) -> Column:
    """``struct<value, reject_reason>`` encoded from a ``struct<type, data>`` column."""
    return _encode_udf(envelope)
