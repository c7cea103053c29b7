"""Bloom filters of 64-bit hashes: built slice by slice over the cluster, then small enough to send to every task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.words import mix

SLICES = 256
PROBES = 3
_BITS_PER_KEY = 8
_MOST_BITS = 1 << 21  # of a slice, so a filter never takes more than 64 MB


def _places(hashes: np.ndarray, bits: int) -> list[np.ndarray]:
    mixed = mix(hashes)
    return [((mixed >> np.uint64(21 * probe)) & np.uint64(bits - 1)).astype(np.int64) for probe in range(PROBES)]


class BloomFilter:
    """Says of a hash whether it may be in the set; it never misses one that is."""

    def __init__(self, slices: np.ndarray):
        self._slices = slices  # a row of packed bits for each slice

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        hashes = hashes.astype(np.uint64)
        row = (hashes % np.uint64(SLICES)).astype(np.int64)
        found = np.ones(len(hashes), dtype=bool)
        for place in _places(hashes, self._slices.shape[1] * 8):
            found &= (self._slices[row, place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1
        return found


def _fill(bits: int, repeated: bool):
    """Keep a filter of the hashes seen once and one of those seen again for every slice of a task."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, np.ndarray] = {}
        twice: dict[int, np.ndarray] = {}
        for batch in batches:
            hashes = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            hashes, counts = np.unique(hashes, return_counts=True)
            owner = (hashes % np.uint64(SLICES)).astype(np.int64)
            for at in np.unique(owner).tolist():
                if at not in once:
                    once[at], twice[at] = np.zeros(bits, dtype=bool), np.zeros(bits, dtype=bool)
                mine = owner == at
                places = _places(hashes[mine], bits)
                again = np.logical_and.reduce([once[at][place] for place in places]) | (counts[mine] > 1)
                for place in places:
                    twice[at][place[again]] = True
                    once[at][place] = True
        full = twice if repeated else once
        rows = [pa.array(list(full), pa.int32()), pa.array([np.packbits(b).tobytes() for b in full.values()], pa.binary())]
        yield pa.RecordBatch.from_arrays(rows, ["slice", "bits"])

    return task


def bloom_filter(hashes: DataFrame, *, repeated: bool = False) -> BloomFilter:
    """A filter of the single long column of ``hashes``; with ``repeated``, only of values that occur again.

    Its size follows the number of rows up to 64 MB. Beyond some 60 million rows it
    lets more and more other hashes through, so callers check what it passes exactly.
    ``hashes`` is read twice and should be a written table.
    """
    wanted = max(hashes.count() * _BITS_PER_KEY // SLICES, 64)
    bits = min(1 << (wanted - 1).bit_length(), _MOST_BITS)
    dealt = hashes.repartition(F.pmod(F.col(hashes.columns[0]), F.lit(SLICES)))
    slices = np.zeros((SLICES, bits // 8), dtype=np.uint8)
    for row in dealt.mapInArrow(_fill(bits, repeated), "slice int, bits binary").toLocalIterator():
        slices[row.slice] = np.frombuffer(row.bits, dtype=np.uint8)
    return BloomFilter(slices)
