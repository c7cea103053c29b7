"""Token ids in seekable files of independent zstandard frames.

A file holds documents in ascending id order. Each document's ids, little-endian
unsigned 32-bit integers, are one frame (several if it is very long) that can be
read and decompressed alone. Two skippable frames follow: an index of the
documents, and last the seek table of the zstandard seekable format with every
frame's sizes and checksum. Any zstandard tool can also decompress a whole file.

Layout of the index's content: for each document its id (int64) and number of
frames (uint32).
"""

from __future__ import annotations

import re
import struct
import uuid
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tickbars.llm import words as w
from tickbars.llm.chunks import ChunkEncoder
from tickbars.llm.tables import written
from tickbars.session import run_folder

FRAME_BYTES = 64 << 20
LEVEL = 1
_INDEX_MAGIC, _TABLE_MAGIC, _FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_ENTRY = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("frames", "<u4")])
_HAS_CHECKSUMS = 0x80
# one or more lines that begin and end with a visible character, the first perhaps after a space
_LINES = re.compile(r" ?\S++(?:(?:\n|[^\S\n]++)\S++)*+")


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class FrameWriter:
    """Writes documents to an open binary file; ``close`` adds the index and the seek table."""

    def __init__(self, out):
        self._out, self._pack = out, zstandard.ZstdCompressor(level=LEVEL)
        self._frames: list[tuple[int, int, int]] = []
        self._documents: list[tuple[int, int]] = []

    def add(self, doc_id: int, ids: bytes) -> None:
        before = len(self._frames)
        for begin in range(0, max(len(ids), 1), FRAME_BYTES):
            part = ids[begin : begin + FRAME_BYTES]
            frame = self._pack.compress(part)
            self._out.write(frame)
            self._frames.append((len(frame), len(part), _checksum(part)))
        self._documents.append((doc_id, len(self._frames) - before))

    def close(self) -> None:
        index = np.array(self._documents, dtype=_DOCUMENT).tobytes()
        table = np.array(self._frames, dtype=_ENTRY).tobytes()
        table += struct.pack("<IBI", len(self._frames), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._out.write(struct.pack("<II", _INDEX_MAGIC, len(index)) + index)
        self._out.write(struct.pack("<II", _TABLE_MAGIC, len(table)) + table)


class FrameReader:
    """Reads documents from a seekable binary file, decompressing only those asked for."""

    def __init__(self, file, size: int):
        self._file = file
        frames, flags, magic = struct.unpack("<IBI", self._at(size - 9, 9))
        if magic != _FOOTER_MAGIC or flags != _HAS_CHECKSUMS:
            raise ValueError("not a file of token frames")
        table = size - 9 - frames * _ENTRY.itemsize
        self._frames = np.frombuffer(self._at(table, frames * _ENTRY.itemsize), dtype=_ENTRY)
        self._begin = np.concatenate([[0], np.cumsum(self._frames["stored"], dtype=np.int64)])
        index = int(self._begin[-1]) + 8
        documents = np.frombuffer(self._at(index, table - 8 - index), dtype=_DOCUMENT)
        self.doc_ids = documents["doc_id"]
        self._first = np.concatenate([[0], np.cumsum(documents["frames"], dtype=np.int64)])
        self._unpack = zstandard.ZstdDecompressor()

    def _at(self, begin: int, size: int) -> bytes:
        self._file.seek(begin)
        return self._file.read(size)

    def read(self, place: int) -> bytes:
        """Ids of the document at ``place`` of ``doc_ids``."""
        parts = []
        for frame in range(self._first[place], self._first[place + 1]):
            stored = self._at(int(self._begin[frame]), int(self._frames["stored"][frame]))
            part = self._unpack.decompress(stored, max_output_size=int(self._frames["size"][frame]))
            if _checksum(part) != self._frames["checksum"][frame]:
                raise ValueError(f"frame {frame} is damaged")
            parts.append(part)
        return b"".join(parts)


def _cuts_around_words(tokenizer: Tokenizer) -> bool:
    """Whether a run of letters, with the space before it, always goes to the merges as one piece."""
    cut = tokenizer.pre_tokenizer
    plain = isinstance(cut, ByteLevel) and cut.use_regex and not cut.add_prefix_space and tokenizer.normalizer is None
    return plain and all(token.special for token in tokenizer.get_added_tokens_decoder().values())


def _merged_words(tokenizer: Tokenizer) -> Callable[[list[str]], list[bytes]]:
    """Encode words of letters by the vocabulary's merges alone, without searching them for places to cut."""
    merge, alphabet, more = tokenizer.model.tokenize, ByteLevel.alphabet(), iter(range(256, 512))
    # printable bytes stand for themselves in the vocabulary, the others for characters from 256 on
    letters = {byte: byte if chr(byte) in alphabet else next(more) for byte in range(256)} | {10: 10}

    def encode(words: list[str]) -> list[bytes]:
        spelled = "\n".join(words).encode().decode("latin-1").translate(letters).split("\n")
        return [array("I", [token.id for token in merge(word)]).tobytes() for word in spelled]

    return encode


def _by_lines(tokenizer: Tokenizer) -> Callable[[list[str]], list[bytes]]:
    """Encode many chunks at once as the lines of a few texts: a line end is a token of its own.

    Words of letters go straight to the merges where the vocabulary's rules allow it.
    """
    line_end = tokenizer.encode("\n", add_special_tokens=False).ids
    if len(line_end) != 1:
        raise ValueError("the vocabulary has no token for a line end")
    merged = _merged_words(tokenizer) if _cuts_around_words(tokenizer) else None

    def encode(chunks: list[str]) -> list[bytes]:
        encoded = [b""] * len(chunks)
        words = [at for at, chunk in enumerate(chunks) if chunk.removeprefix(" ").isalpha()] if merged else []
        for at, ids in zip(words, merged([chunks[at] for at in words]) if words else [], strict=True):
            encoded[at] = ids
        rest = set(range(len(chunks))).difference(words)
        lines = [at for at in rest if _LINES.fullmatch(chunks[at])]
        rest.difference_update(lines)
        for at in rest:
            encoded[at] = array("I", tokenizer.encode(chunks[at], add_special_tokens=False).ids).tobytes()
        for begin in range(0, len(lines), 500):
            some = lines[begin : begin + 500]
            text = "\n".join([chunks[at] for at in some])
            ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)
            last = np.cumsum([chunks[at].count("\n") + 1 for at in some])[:-1] - 1
            ends = (4 * np.flatnonzero(ids == line_end[0])[last]).tolist()
            ids = ids.tobytes()
            for at, start, end in zip(some, [0, *(end + 4 for end in ends)], [*ends, len(ids)], strict=True):
                encoded[at] = ids[start:end]
        return encoded

    return encode


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> ChunkEncoder:
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    return ChunkEncoder(_by_lines(tokenizer))


def write_token_files(
    docs: DataFrame, vocabulary: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text and write the ids of all documents in ascending id order.

    ``vocabulary`` is the content of a tokenizers JSON file; ``end_id`` closes each
    document. Returns the files in order: ``path, first_id, documents, n_tokens,
    start``, where ``start`` counts the ids in earlier files. Only files named there
    belong to the result: a task that is run again writes a new file. A null text
    counts as empty, rows with a null id are left out, and rows that repeat an id
    are written next to each other. The folder is new, under the shared
    checkpoint folder, and must be one that pyarrow can write to.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "token-files")
    folder = folder if ":/" in folder else f"file://{folder}"
    shared, end = spark.sparkContext.broadcast(vocabulary), struct.pack("<I", end_id)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer = _encoder(shared.value), None
        for batch in batches:
            for part in w.slices(batch, "text"):
                if writer is None:
                    first, count, total = part.column("doc_id")[0].as_py(), 0, 0
                    store, path = pa.fs.FileSystem.from_uri(folder)
                    name = f"{uuid.uuid4().hex}.tokens.zst"
                    store.create_dir(path)
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                    writer = FrameWriter(out)
                texts = part.column("text").fill_null("").to_pylist()
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encode(texts), strict=True):
                    writer.add(doc_id, ids + end)
                    count, total = count + 1, total + len(ids) // 4 + 1
        encode.forget()
        if writer is not None:
            writer.close()
            out.close()
            row = {"path": f"{folder}/{name}", "first_id": first, "documents": count, "n_tokens": total}
            yield pa.RecordBatch.from_pylist([row])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = rows.filter("doc_id IS NOT NULL").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInArrow(task, "path string, first_id bigint, documents bigint, n_tokens bigint")
    files = written(files, "token-file-list").orderBy("first_id").collect()  # a row for each file
    starts = np.cumsum([0, *(row.n_tokens for row in files)]).tolist()
    listed = [(*row, start) for row, start in zip(files, starts[:-1], strict=True)]
    return spark.createDataFrame(listed, "path string, first_id bigint, documents bigint, n_tokens bigint, start bigint")


def read_token_files(files: DataFrame, wanted: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """``doc_id, start, token_ids`` of the documents in ``files``.

    ``start`` counts the ids of all documents before it. ``wanted`` may pick
    documents by their ids; the frames of others are not decompressed.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = pa.fs.FileSystem.from_uri(row["path"])
                with store.open_input_file(path) as file:
                    reader = FrameReader(file, file.size())
                    sizes = np.add.reduceat(reader._frames["size"].astype(np.int64), reader._first[:-1]) // 4
                    starts = row["start"] + np.cumsum(sizes) - sizes
                    places = np.arange(len(sizes)) if wanted is None else np.flatnonzero(wanted(reader.doc_ids))
                    bounds = np.flatnonzero(np.diff(np.cumsum(sizes[places]) // w.SLICE_BYTES, prepend=-1))
                    for some in np.split(places, bounds[1:]):
                        columns = [pa.array(reader.doc_ids[some]), pa.array(starts[some])]
                        columns.append(pa.array([reader.read(place) for place in some], pa.binary()))
                        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "token_ids"])

    count = max(files.count(), 1)
    return files.repartition(count).mapInArrow(task, "doc_id bigint, start bigint, token_ids binary")
