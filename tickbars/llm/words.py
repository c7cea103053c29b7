"""Words, word hashes and word shingles of whole Arrow text columns, computed with NumPy.

A word is a maximal run of bytes other than space and ``\\x09-\\x0D``. All
functions work on a batch of texts at once; hashes are 64-bit and equal exactly
when the words are (up to chance collisions of 64-bit hashes).
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_BLOCK_BYTES = 256 << 10
_SPACES = np.array([0x20, *range(0x09, 0x0E)])

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[_SPACES] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_RNG = np.random.default_rng(20260302)
_BYTE_CODE = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_BASE_POWERS = _powers(_BASE, _BLOCK_BYTES)
_INVERSE_POWERS = _powers(_INVERSE, _BLOCK_BYTES)


@dataclass
class Words:
    """Words of a batch of texts: words ``first[i]:first[i + 1]`` belong to text ``i``."""

    data: np.ndarray  # the texts' bytes, one after the other
    start: np.ndarray  # byte where each word begins in ``data``
    end: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def position(self) -> np.ndarray:
        """Each word's position in its text."""
        return np.arange(len(self.start)) - np.repeat(self.first[:-1], self.counts())


def frugal(task: Callable[..., Iterator[pa.RecordBatch]]) -> Callable[..., Iterator[pa.RecordBatch]]:
    """Make a task give its memory back to the system at its end, which idle Python workers would keep otherwise."""

    @wraps(task)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
        if trim:
            trim(0)

    return run


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds at most ``limit`` text bytes, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    begin = 0
    while begin < batch.num_rows:
        end = int(np.searchsorted(total, total[begin] + limit, side="right")) - 1
        end = min(max(end, begin + 1), batch.num_rows)
        yield batch.slice(begin, end - begin)
        begin = end


def split_words(texts: pa.Array, is_word: np.ndarray = _IS_WORD) -> Words:
    """Find the words of each text; null texts have none. ``is_word`` says of each byte whether words hold it."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8)[offsets[0] : offsets[-1]] if buffer else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = is_word[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return Words(data, start, end, np.searchsorted(start, offsets))


def hash_words(words: Words, *, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of every word; ``lower`` folds A-Z to a-z first."""
    out = np.empty(len(words.start), dtype=np.uint64)
    begin = 0
    while begin < len(out):
        at = int(words.start[begin])
        end = max(int(np.searchsorted(words.end, at + _BLOCK_BYTES, side="right")), begin + 1)
        data = words.data[at : int(words.end[end - 1])]
        powers, inverses = _BASE_POWERS, _INVERSE_POWERS
        if len(data) > _BLOCK_BYTES:  # a single word longer than a block
            powers, inverses = _powers(_BASE, len(data)), _powers(_INVERSE, 1)
        total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODE[_LOWER[data] if lower else data] * powers[: len(data)], out=total[1:])
        start = words.start[begin:end] - at
        out[begin:end] = (total[words.end[begin:end] - at] - total[start]) * inverses[start]
        begin = end
    return mix(out)


def hash_runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` neighbouring words, by the run's first word.

    Runs that cross from one text into the next are included; callers leave them out.
    """
    count = max(len(hashes) - width + 1, 0)
    total = np.zeros(count, dtype=np.uint64)
    for offset in range(width):
        total *= _STEP
        total += hashes[offset : offset + count]
    return mix(total)


def shingle_sets(words: Words, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text, sorted within the text, and the text of each.

    A text of fewer than ``width`` words has its whole sequence as one shingle.
    """
    counts = words.counts()
    room = np.maximum(counts - width + 1, 0)
    runs = hash_runs(hashes, width)
    keep = np.flatnonzero(np.arange(len(hashes)) + width <= np.repeat(words.first[1:], counts))
    owner = np.repeat(np.arange(len(counts)), room)
    short = np.flatnonzero((counts > 0) & (counts < width))
    whole = np.zeros(len(short), dtype=np.uint64)
    for offset in range(width - 1):
        more = counts[short] > offset
        at = np.minimum(words.first[short] + offset, max(len(hashes) - 1, 0))
        whole = np.where(more, whole * _STEP + hashes[at], whole) if len(short) else whole
    whole = mix(whole + counts[short].astype(np.uint64))
    values = np.concatenate([runs[keep], whole])
    owner = np.concatenate([owner, short])
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], owner[new]
