"""Removal of lines that earlier documents also hold, such as menus, notices and licence headers.

Two Bloom filters, one of line hashes seen once and one of those seen again, clear
nearly all lines that occur in one document only. Just the digests of the others
are shuffled, which settles exactly whether they repeat and which document keeps them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.bloom import BloomFilter, bloom_filter
from tickbars.llm.tables import flag_possible, key_filter, written

LEAST_CHARS = 10  # shorter lines, such as brackets and bullets, are never removed
_BLANK = " \t\n\v\f\r"
_FLUSH = 200_000


def _digest(line: str) -> bytes | None:
    """16 bytes that are equal for equal lines, whatever their case in A-Z and outer blanks; None for short lines."""
    key = line.strip(_BLANK)
    return blake2b(key.encode().lower(), digest_size=16).digest() if len(key) >= LEAST_CHARS else None


def _digests(text: str | None) -> set[bytes]:
    return {_digest(line) for line in (text or "").split("\n")} - {None}


def _short(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), dtype=np.int64)[::2]


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of each line of each document; lines frequent in a batch are given only twice."""
    for batch in batches:
        lines = [digest for text in batch.column("text") for digest in _digests(text.as_py())]
        hashes, counts = np.unique(_short(lines), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(hashes, np.minimum(counts, 2)))], ["hash"])


def _suspects(repeated: BloomFilter):
    """The documents of each line that may repeat, one row for a line and some thousand documents."""

    def rows(holders: dict[bytes, list[int]]) -> pa.RecordBatch:
        arrays = [pa.array(list(holders), pa.binary()), pa.array(list(holders.values()), pa.list_(pa.int64()))]
        return pa.RecordBatch.from_arrays(arrays, ["line", "docs"])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, held = defaultdict(list), 0
        for batch in batches:
            found = [
                (digest, doc)
                for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True)
                for digest in _digests(text.as_py())
            ]
            for at in np.flatnonzero(repeated.holds(_short([digest for digest, _ in found]))).tolist():
                holders[found[at][0]].append(found[at][1])
                held += 1
            if held >= _FLUSH:
                yield rows(holders)
                holders, held = defaultdict(list), 0
        yield rows(holders)

    return task


def _drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, dropped, kept = [], [], []
        for text, listed in zip(batch.column("text"), batch.column("lines"), strict=True):
            lines = (text.as_py() or "").split("\n")
            gone = set(listed.as_py() or ())
            stay = [line for line in lines if _digest(line) not in gone] if gone else lines
            counts.append(len(lines))
            dropped.append(len(lines) - len(stay))
            kept.append("\n".join(stay))
        columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_lines", "n_dropped", "kept_text"])


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, line)``: digests of lines that a document with a smaller id also has."""
    docs = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL")
    repeated = bloom_filter(written(docs.select("text").mapInArrow(_hashes, "hash bigint"), "line-hashes"), repeated=True)
    suspects = written(docs.mapInArrow(_suspects(repeated), "line binary, docs array<bigint>"), "suspected-lines")
    first = suspects.groupBy("line").agg(F.min(F.array_min("docs")).alias("first"), F.max(F.array_max("docs")).alias("last"))
    later = suspects.join(first.filter("first < last"), "line").select("line", F.explode(F.expr("filter(docs, d -> d > first)")))
    return later.select(F.col("col").alias("doc_id"), "line")


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_lines, n_dropped, kept_text`` of every document.

    Lines end at ``\\n``. Two lines are equal if they are so without outer white space
    and with A-Z in lower case. Of lines with ``LEAST_CHARS`` or more characters found in
    several documents, only those in the document with the smallest id stay, all of them.

    A null or empty text is one empty line. Ids must be integers. Rows that repeat an
    id count as one document, so they drop no lines of each other; a row with a null id
    keeps all lines and causes no others to go. An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    repeats = written(repeated_lines(docs), "repeated-lines")
    gone = repeats.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
    flagged = flag_possible(docs, F.col("doc_id"), key_filter(repeats.select("doc_id")), "_maybe")
    clear = flagged.filter(~F.col("_maybe")).select("doc_id", F.coalesce("text", F.lit("")).alias("kept_text"))
    breaks = F.length("kept_text") - F.length(F.replace("kept_text", F.lit("\n"), F.lit("")))
    clear = clear.select("doc_id", (breaks + 1).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped"), "kept_text")
    rest = flagged.filter("_maybe").select("doc_id", "text").join(gone, "doc_id", "left")
    cut = rest.mapInArrow(_drop, "doc_id bigint, n_lines bigint, n_dropped bigint, kept_text string")
    return clear.unionByName(cut)
