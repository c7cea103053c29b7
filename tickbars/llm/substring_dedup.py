"""Removal of passages that repeat an earlier passage of the corpus word for word.

A window is ``WINDOW`` consecutive words of one document. Words covered by a
window whose word sequence also starts earlier (in a document with a smaller id,
or earlier in the same one) are removed.

Hashing every window of the corpus into one shuffle would move a row per word.
Instead short anchors are hashed only at the positions of a difference cover: for
any two positions some offset below the period brings both onto the cover, so two
equal windows always share an anchor that both documents hashed. Only windows
around an anchor that several documents hold are then extended to the full width
and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm import words as w
from tickbars.llm.postings import bucket_count, dealt, gathered, text_bytes
from tickbars.llm.tables import flag_possible, key_filter, written

WINDOW = 20
PERIOD = 13
COVER = (0, 1, 3, 9)  # every difference modulo 13 occurs between two of these
ANCHOR = WINDOW - PERIOD + 1
_BYTES_PER_ANCHOR = 20

_LISTED = "bucket int, settled boolean, runs array<bigint>, docs array<bigint>, places array<int>"
_PLACES = "doc_id bigint, place int"


def _runs(words: w.Words, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``width`` words that lie in one text, and their first words."""
    inside = np.arange(len(hashes)) + width <= np.repeat(words.first[1:], words.counts())
    at = np.flatnonzero(inside)
    return w.hash_runs(hashes, width)[at], at


def _deal(
    runs: np.ndarray, docs: np.ndarray, places: np.ndarray, buckets: int, *, anchors: bool
) -> Iterator[pa.RecordBatch]:
    """Deal runs to buckets by hash, each run once: for its smallest document in this batch.

    The batch's other places of that run are settled, since an earlier one has it
    too. Of anchors, the first place is then settled as well: it has company. Of
    windows, only a document's first place counts; later ones repeat it anyway.
    """
    order = np.lexsort((places, docs, runs))
    runs, docs, places = runs[order], docs[order], places[order]
    new_run = np.ones(len(runs), dtype=bool)
    new_run[1:] = runs[1:] != runs[:-1]
    settled = ~new_run
    if anchors:
        settled[:-1] |= ~new_run[1:]
    else:
        settled[1:] &= docs[1:] != docs[:-1]
    for known, take in ((False, new_run), (True, settled)):
        if take.any():
            key = w.mix(docs[take].astype(np.uint64)) if known else runs[take]
            columns = {"runs": runs[take].view(np.int64), "docs": docs[take], "places": places[take].astype(np.int32)}
            yield dealt((key % np.uint64(buckets)).astype(np.int64), known, columns)


def _anchors(buckets: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in w.slices(batch, "text"):
                words = w.split_words(part.column("text"))
                runs, at = _runs(words, w.hash_words(words), ANCHOR)
                places = words.position()[at]
                covered = np.isin(places % PERIOD, COVER)
                docs = part.column("doc_id").to_numpy(zero_copy_only=False)[words.owner()[at[covered]]]
                yield from _deal(runs[covered], docs, places[covered], buckets, anchors=True)

    return task


def _windows(buckets: int):
    """Windows that hold a shared anchor."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in w.slices(batch, "text"):
                words = w.split_words(part.column("text"))
                runs, at = _runs(words, w.hash_words(words), WINDOW)
                anchors = part.column("places")
                anchor = anchors.flatten().to_numpy() + np.repeat(words.first[:-1], anchors.value_lengths().to_numpy())
                near = np.zeros(len(words.start) + 1, dtype=np.int64)
                np.add.at(near, np.maximum(anchor - (WINDOW - ANCHOR), 0), 1)
                np.add.at(near, anchor + 1, -1)
                take = np.cumsum(near)[at] > 0
                docs = part.column("doc_id").to_numpy(zero_copy_only=False)[words.owner()[at[take]]]
                yield from _deal(runs[take], docs, words.position()[at[take]], buckets, anchors=False)

    return task


def _shared(*, later_only: bool):
    """Places of runs that several documents hold, or only those after the first document."""

    def bucket(rows: pa.Table) -> pa.Table:
        settled = rows.column("settled").to_numpy()
        known, open_ = rows.filter(pa.array(settled)), rows.filter(pa.array(~settled))
        runs, docs, places = (gathered(open_, name) for name in ("runs", "docs", "places"))
        order = np.lexsort((docs, runs))
        runs, docs, places = runs[order], docs[order], places[order]
        begin = np.flatnonzero(np.append(True, runs[1:] != runs[:-1])[: len(runs)])
        count = np.diff(np.append(begin, len(runs)))
        # rows that repeat the id of the first document are not later than it
        found = docs != np.repeat(docs[begin], count) if later_only else np.repeat(count > 1, count)
        docs = np.concatenate([docs[found], gathered(known, "docs")]).astype(np.int64)
        places = np.concatenate([places[found], gathered(known, "places")]).astype(np.int32)
        return pa.table({"doc_id": docs, "place": places})

    return bucket


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove repeated windows: those listed in ``places`` and repeats within the document."""
    for batch in batches:
        for part in w.slices(batch, "text"):
            words = w.split_words(part.column("text"))
            runs, at = _runs(words, w.hash_words(words), WINDOW)
            owner = words.owner()
            order = np.lexsort((at, runs, owner[at]))
            again = (runs[order][1:] == runs[order][:-1]) & (owner[at[order]][1:] == owner[at[order]][:-1])
            listed = part.column("places")
            starts = listed.flatten().to_numpy() + np.repeat(
                words.first[:-1], listed.value_lengths().fill_null(0).to_numpy()
            )
            edges = np.zeros(len(words.start) + 1, dtype=np.int64)
            for begin in (starts, at[order[1:][again]]):
                np.add.at(edges, begin, 1)
                np.add.at(edges, begin + WINDOW, -1)
            removed = np.cumsum(edges[:-1]) > 0
            kept = []
            for row in range(part.num_rows):
                begin, end = words.first[row], words.first[row + 1]
                if removed[begin:end].any():
                    stay = begin + np.flatnonzero(~removed[begin:end])
                    pieces = [words.data[a:b].tobytes() for a, b in zip(words.start[stay], words.end[stay], strict=True)]
                else:
                    text = words.data[words.start[begin] : words.end[end - 1]] if end > begin else words.data[:0]
                    pieces = text.tobytes().split()
                kept.append(b" ".join(pieces).decode())
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(words.counts(), pa.int64()),
                    pa.array(np.bincount(owner, weights=removed, minlength=part.num_rows).astype(np.int64)),
                    pa.array(kept, pa.string()),
                ],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``(doc_id, place)``: starts of windows that a document with a smaller id also has."""
    docs = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL")
    buckets = bucket_count(text_bytes(docs, "text") // _BYTES_PER_ANCHOR)
    anchors = docs.mapInArrow(_anchors(buckets), _LISTED).groupBy("bucket").applyInArrow(_shared(later_only=False), _PLACES)
    anchors = written(anchors, "shared-anchors")
    held = anchors.groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    possible = flag_possible(docs, F.col("doc_id"), key_filter(anchors.select("doc_id")), "_maybe").filter("_maybe")
    windows = possible.select("doc_id", "text").join(held, "doc_id").mapInArrow(_windows(buckets), _LISTED)
    return windows.groupBy("bucket").applyInArrow(_shared(later_only=True), _PLACES)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` of every document.

    ``kept_text`` is the words that stay, joined by single spaces. A null or empty
    text has no words. Ids must be integers; a document with a null id is only
    compared with itself, and rows that repeat an id do not count as earlier than
    each other. An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    repeats = written(repeated_windows(docs), "repeated-windows")
    held = repeats.groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    flagged = flag_possible(docs, F.col("doc_id"), key_filter(repeats.select("doc_id")), "_maybe")
    clear = flagged.filter(~F.col("_maybe")).select("doc_id", "text", F.lit(None).cast("array<int>").alias("places"))
    rest = flagged.filter("_maybe").select("doc_id", "text").join(held, "doc_id", "left")
    return clear.unionByName(rest).mapInArrow(_cut, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")
