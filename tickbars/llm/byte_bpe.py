"""Byte-level BPE encoding and decoding by merge ranks.

Each match of a split pattern is encoded separately: starting from single bytes,
the leftmost neighbouring pair of lowest rank is merged until no pair is in the
vocabulary. A segment tree over the byte positions holds the best pair of every
range, so finding the next merge is a look at the root and each merge updates
only the leaves of the live neighbours: a piece of n bytes takes O(n log n), also
when a text has no spaces at all.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tickbars.llm import words as w
from tickbars.llm.chunks import ChunkEncoder

# how the vocabularies of this kind cut a text before merging
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_MERGED_AT_ONCE = 4096


def read_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Merge ranks from a vocabulary file: lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines()) if token}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece.

    A leaf holds ``rank * size + position`` of the pair that starts there, so the
    smallest value in the tree is the leftmost pair of lowest rank.
    """
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    length = len(piece)
    size = 1 << (length - 1).bit_length()
    none = len(ranks) * size + size * size
    get = ranks.get
    tree = [none] * (2 * size)
    for at in range(length - 1):
        rank = get(piece[at : at + 2])
        if rank is not None:
            tree[size + at] = rank * size + at
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    after = list(range(1, length + 2))  # where the part that starts here ends
    before = list(range(-1, length))
    while (best := tree[1]) != none:
        at = best % size
        gone = after[at]
        end = after[at] = after[gone]
        value = none
        if end < length:
            before[end] = at
            rank = get(piece[at : after[end]])
            if rank is not None:
                value = rank * size + at
        changed = [(size + gone, none), (size + at, value)]
        if at:
            start = before[at]
            rank = get(piece[start:end])
            changed.append((size + start, none if rank is None else rank * size + start))
        for node, value in changed:
            if tree[node] == value:
                continue
            tree[node] = value
            while node > 1:
                other = tree[node ^ 1]
                if other < value:
                    value = other
                node >>= 1
                if tree[node] == value:
                    break
                tree[node] = value
    ids, at = [], 0
    while at < length:
        ids.append(ranks[piece[at : after[at]]])
        at = after[at]
    return ids


class PieceMerger:
    """Merges many short pieces in step: their segment trees are the rows of one matrix."""

    longest = 32

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._bytes = np.array([ranks[bytes([value])] for value in range(256)], dtype=np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self._pairs = np.array(sorted(pairs), dtype=np.int64)
        self._merged = np.array([pairs[pair] for pair in sorted(pairs)], dtype=np.int64)
        self._none = len(ranks)
        single = np.arange(256)
        self._first = self._rank(self._bytes[single[:, None]], self._bytes[single])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pair, self._merged[at], self._none)

    def __call__(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of every piece as bytes; pieces have 2 to ``longest`` bytes."""
        lengths = np.array([len(piece) for piece in pieces])
        size, count = 1 << int(lengths.max() - 1).bit_length(), len(pieces)
        data = np.frombuffer(b"".join(piece.ljust(size, b"\0") for piece in pieces), dtype=np.uint8)
        data = data.reshape(count, size)
        part = self._bytes[data]
        tree = np.full((count, 2 * size), self._none * size, dtype=np.int64)
        places = np.arange(size - 1)
        rank = np.where(places < lengths[:, None] - 1, self._first[data[:, :-1], data[:, 1:]], self._none)
        tree[:, size:-1] = np.where(rank < self._none, rank * size + places, self._none * size)
        width = size
        while width > 1:
            tree[:, width // 2 : width] = np.minimum(tree[:, width : 2 * width : 2], tree[:, width + 1 : 2 * width : 2])
            width //= 2
        after = np.tile(np.arange(1, size + 2), (count, 1))
        before = np.tile(np.arange(-1, size), (count, 1))
        live = np.ones((count, size), dtype=bool)
        row = np.flatnonzero(tree[:, 1] < self._none * size)
        while len(row):
            rank, at = np.divmod(tree[row, 1], size)
            gone = after[row, at]
            end = after[row, gone]
            part[row, at], after[row, at], before[row, end] = rank, end, at
            live[row, gone] = False
            start = np.maximum(before[row, at], 0)
            following = self._rank(rank, part[row, np.minimum(end, size - 1)])
            following[end >= lengths[row]] = self._none
            preceding = np.where(at > 0, self._rank(part[row, start], rank), following)
            start = np.where(at > 0, start, at)
            for leaf, value in ((gone, self._none), (at, following), (start, preceding)):
                node = leaf + size
                tree[row, node] = np.where(value < self._none, value * size + leaf, self._none * size)
                while node[0] > 1:
                    node = node >> 1
                    tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
            row = row[tree[row, 1] < self._none * size]
        live &= np.arange(size) < lengths[:, None]
        ids = part[live].astype(np.uint32).tobytes()
        ends = (4 * np.cumsum(live.sum(axis=1))).tolist()
        return [ids[begin:end] for begin, end in zip([0, *ends], ends, strict=False)]


class BytePairCodec:
    """Encodes and decodes whole texts with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(pattern).findall

    @cached_property
    def _merge(self) -> PieceMerger:
        return PieceMerger(self._ranks)

    @cached_property
    def encode(self) -> ChunkEncoder:
        """Encodes a list of texts; its tables are built on first use, as decoding does without them."""
        return ChunkEncoder(self._encode_chunks)

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        cut = []
        for chunk in chunks:
            word = chunk[1:] if chunk.startswith(" ") else chunk
            # a word without anything around it is one piece
            cut.append([chunk.encode()] if word.isalpha() else [piece.encode() for piece in self._split(chunk)])
        ids: dict[bytes, bytes] = {}
        short: list[bytes] = []
        for piece in {piece for pieces in cut for piece in pieces}:
            if piece in self._ranks or len(piece) > self._merge.longest:
                ids[piece] = array("I", merge_piece(piece, self._ranks)).tobytes()
            else:
                short.append(piece)
        short.sort(key=len)
        for begin in range(0, len(short), _MERGED_AT_ONCE):
            some = short[begin : begin + _MERGED_AT_ONCE]
            ids.update(zip(some, self._merge(some), strict=True))
        return [b"".join([ids[piece] for piece in pieces]) for pieces in cut]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._tokens.__getitem__, array("I", ids)))


@lru_cache(maxsize=1)
def _codec(vocabulary: bytes) -> BytePairCodec:
    return BytePairCodec(read_ranks(vocabulary))


def encode_texts(
    docs: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text", *, decode: bool = False
) -> DataFrame:
    """``doc_id, token_ids`` of every document; ids are little-endian unsigned 32-bit integers.

    ``vocabulary`` is the content of a rank file. A null or empty text has no
    tokens. Ids of documents, repeated or null, pass through unchanged. ``decode``
    adds the column of ``decode_ids`` at once: a chain of the two calls keeps two
    Python workers busy for each task, and their memory adds up.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for part in w.slices(batch, "text", w.SLICE_BYTES // 4):
                ids = codec.encode(part.column("text").fill_null("").to_pylist())
                columns = {"doc_id": part.column("doc_id"), "token_ids": pa.array(ids, pa.binary())}
                if decode:
                    columns["decoded"] = pa.array(map(codec.decode, ids), pa.binary())
                yield pa.RecordBatch.from_pydict(columns)
        codec.encode.forget()
        del codec
        _codec.cache_clear()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(w.frugal(task), "doc_id bigint, token_ids binary" + (", decoded binary" if decode else ""))


def decode_ids(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for; null ids stay null."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for part in w.slices(batch, "token_ids"):
                texts = [None if ids is None else codec.decode(ids) for ids in part.column("token_ids").to_pylist()]
                yield part.append_column("decoded", pa.array(texts, pa.binary()))

    return encoded.mapInArrow(task, StructType([*encoded.schema, StructField("decoded", BinaryType())]))
