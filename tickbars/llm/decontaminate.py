"""Find benchmark items that leaked into a corpus, also with some words changed.

Edit distance between word sequences is compared through a random-walk embedding:
a pointer moves over the words and, at each step, the current word and the step
decide at random whether it advances. After an edit, two walks soon fall into step
again, so sequences at a small edit distance embed to rows that differ in few
places. Rows are compared by sampling: each repetition hashes a few random places,
and windows of a document that agree with an item in any repetition are candidates,
whose edit distance is then computed exactly.

An item of n words with k edits keeps at least ``n - 2 - 3k`` of its word triples,
so windows with fewer triples of the benchmark cannot match and are not embedded.
Short items have too few words to sample; they are looked up as exact word sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm import words as w

EDIT_SHARE = 0.15  # words of an item that may be changed, added or missing
LEAST_WORDS = 8  # shorter items must occur word for word
REPETITIONS = 24
SAMPLED = 3
GROWTH = 1.3  # items are sampled together with others up to this much longer
BLOCK_BYTES = 16 << 20  # items are searched in blocks of at most about this size
_TRIPLE = 3
_MASK = np.uint64((1 << 20) - 1)


@dataclass
class SizeClass:
    """Items of similar length: sampled places of the embedding and the items' hashes there."""

    window: int
    least_triples: int
    places: np.ndarray  # repetitions x sampled
    keys: list[np.ndarray]  # sorted, by repetition
    items: list[np.ndarray]


@dataclass
class Benchmark:
    ids: np.ndarray
    words: list[np.ndarray]
    triples: np.ndarray
    marks: np.ndarray  # which low bits of a hash any triple has
    classes: list[SizeClass]
    short: dict[int, tuple[np.ndarray, np.ndarray]]  # by number of words: sorted hashes of whole items, and their ids


def allowed_edits(length: int) -> int:
    return int(EDIT_SHARE * length)


def embed(hashes: np.ndarray, start: np.ndarray, end: np.ndarray, steps: int, walk: int) -> np.ndarray:
    """Random-walk embedding of the windows ``start:end``: one row each, 0 beyond the end."""
    rows = np.zeros((len(start), steps), dtype=np.uint64)
    at, last = start.copy(), len(hashes) - 1
    for step in range(steps):
        inside = at < end
        here = np.minimum(at, last)
        rows[:, step] = np.where(inside, hashes[here], np.uint64(0))
        at += (w.mix(rows[:, step] + np.uint64(1 + step + (walk << 20))) & np.uint64(1)).astype(np.int64)
    return rows


def _sampled(rows: np.ndarray, places: np.ndarray) -> np.ndarray:
    key = np.zeros(len(rows), dtype=np.uint64)
    for place in places:
        key = w.mix(key + rows[:, place])
    return key


def edits_from(item: np.ndarray, text: np.ndarray) -> int:
    """Edit distance of ``item`` to the nearest beginning of ``text``."""
    steps = np.arange(len(text) + 1)
    row = steps.copy()
    for word in item:
        best = np.minimum(row + 1, np.concatenate([[row[0] + 1], row[:-1] + (text != word)]))
        row = np.minimum.accumulate(best - steps) + steps
    return int(row.min())


def prepare(rows: list[tuple[int, str]]) -> Benchmark:
    """Index the items ``(item_id, text)``; those without words are left out."""
    texts = w.split_words(pa.array([text for _, text in rows], pa.string()))
    hashes = w.hash_words(texts)
    found = [(rows[i][0], hashes[texts.first[i] : texts.first[i + 1]]) for i in range(len(rows))]
    short = {}
    for length in range(1, LEAST_WORDS):
        some = [(item, words) for item, words in found if len(words) == length]
        if some:
            keys = np.concatenate([w.hash_runs(words, length) for _, words in some])
            order = np.argsort(keys)
            short[length] = (keys[order], np.array([item for item, _ in some], dtype=np.int64)[order])
    found = sorted(((item, words) for item, words in found if len(words) >= LEAST_WORDS), key=lambda x: len(x[1]))
    triples = np.unique(np.concatenate([w.hash_runs(words, _TRIPLE) for _, words in found] or [np.empty(0, np.uint64)]))
    marks = np.zeros(int(_MASK) + 1, dtype=bool)
    marks[triples & _MASK] = True
    lengths = np.array([len(words) for _, words in found])
    classes, begin, random = [], 0, np.random.default_rng(7)
    while begin < len(found):
        shortest = int(lengths[begin])
        end = int(np.searchsorted(lengths, GROWTH * shortest, side="right"))
        # about half the steps advance, so these fall within the shortest item
        places = np.sort(random.integers(0, int(1.6 * shortest), (REPETITIONS, SAMPLED)), axis=1)
        flat, first = np.concatenate([x for _, x in found[begin:end]]), np.cumsum([0, *lengths[begin:end]])
        keys, items = [], []
        for walk, sample in enumerate(places):
            key = _sampled(embed(flat, first[:-1], first[1:], int(sample[-1]) + 1, walk), sample)
            order = np.argsort(key)
            keys.append(key[order])
            items.append(order + begin)
        least = min(int(n) - _TRIPLE + 1 - _TRIPLE * allowed_edits(n) for n in lengths[begin:end])
        classes.append(SizeClass(int(lengths[end - 1]), max(least, 1), places, keys, items))
        begin = end
    ids = np.array([item for item, _ in found], dtype=np.int64)
    return Benchmark(ids, [words for _, words in found], triples, marks, classes, short)


def _candidates(benchmark: Benchmark, words: w.Words, hashes: np.ndarray) -> set[tuple[int, int]]:
    """Pairs of a window's first word and an item that agree in some repetition."""
    runs = w.hash_runs(hashes, _TRIPLE)
    marked = np.flatnonzero(benchmark.marks[runs & _MASK])
    hits = marked[np.isin(runs[marked], benchmark.triples)]
    total = np.zeros(len(hashes) + 1, dtype=np.int32)
    total[hits + 1] = 1
    np.cumsum(total, out=total)
    found: set[tuple[int, int]] = set()
    for size in benchmark.classes:
        reach = size.window + allowed_edits(size.window)
        ahead = np.full(len(hashes), total[-1])
        ahead[: max(len(hashes) - reach, 0)] = total[reach:-1]
        start = np.flatnonzero(ahead - total[:-1] >= size.least_triples)
        if not len(start):
            continue
        text = np.searchsorted(words.first, start, side="right")
        end = np.minimum(start + size.window, words.first[text])
        for walk, places in enumerate(size.places):
            key = _sampled(embed(hashes, start, end, int(places[-1]) + 1, walk), places)
            left, right = (np.searchsorted(size.keys[walk], key, side=side) for side in ("left", "right"))
            for at in np.flatnonzero(right > left):
                found.update((int(start[at]), int(item)) for item in size.items[walk][left[at] : right[at]])
    return found


def _short_leaks(benchmark: Benchmark, words: w.Words, hashes: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """Where each short item first occurs in each text."""
    for length, (keys, items) in benchmark.short.items():
        runs = w.hash_runs(hashes, length)
        left = np.searchsorted(keys, runs)
        at = np.flatnonzero(keys[np.minimum(left, len(keys) - 1)] == runs)
        text = np.searchsorted(words.first, at, side="right") - 1
        inside = at + length <= words.first[text + 1]
        at, text = at[inside], text[inside]
        _, first = np.unique(np.stack([text, left[at]]), axis=1, return_index=True)
        for place, where in zip(at[first], text[first], strict=True):
            for item in items[left[place] : np.searchsorted(keys, runs[place], side="right")]:
                yield int(where), int(item), int(place - words.first[where]), 0, length


def leaks_in(benchmark: Benchmark, texts: pa.Array) -> list[tuple[int, int, int, int, int, int]]:
    """``(text, item, first word, edits, words of the item, words of the text)``: each item's nearest match in each text."""
    words = w.split_words(texts)
    hashes = w.hash_words(words)
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for begin, item in sorted(_candidates(benchmark, words, hashes)) if len(hashes) else ():
        text = int(np.searchsorted(words.first, begin, side="right")) - 1
        length = len(benchmark.words[item])
        most = min(allowed_edits(length), best.get((text, item), (length, 0))[0] - 1)
        end = min(begin + length + most, int(words.first[text + 1]))
        missing = np.count_nonzero(~np.isin(benchmark.words[item], hashes[begin:end])) if most >= 0 else length
        if missing <= most:
            edits = edits_from(benchmark.words[item], hashes[begin:end])
            if edits <= most:
                best[text, item] = (edits, begin - int(words.first[text]))
    found = [
        (text, int(benchmark.ids[item]), place, edits, len(benchmark.words[item]))
        for (text, item), (edits, place) in best.items()
    ]
    counts = words.counts()
    return [(*leak, int(counts[leak[0]])) for leak in sorted([*found, *_short_leaks(benchmark, words, hashes)])]


def is_copied() -> Column:
    """Whether a leak is no chance: the item is not short, or makes up at least half of its document."""
    return (F.col("item_words") >= LEAST_WORDS) | (2 * F.col("item_words") >= F.col("doc_words"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, item_id, first_word, edits, item_words, doc_words`` for every benchmark item found in a document.

    An item is found if some passage is within ``EDIT_SHARE`` of its words in edit
    distance, letters compared without case. Items shorter than ``LEAST_WORDS`` words
    are found where all their words occur in order; as such phrases also occur by
    chance, ``item_words`` and ``doc_words`` tell how long item and document are.
    Null or empty texts contain nothing, and null or empty items are nowhere.
    Repeated rows of either table give repeated results; an empty table gives none.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.lower(text_col).alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.lower("text").alias("text"))
    items = items.filter("text IS NOT NULL")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 1
    schema = "doc_id bigint, item_id bigint, first_word int, edits int, item_words int, doc_words int"
    found = None
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        index = docs.sparkSession.sparkContext.broadcast(prepare([tuple(row) for row in part.collect()]))

        def task(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for texts in w.slices(batch, "text"):
                    leaks = np.array(leaks_in(index.value, texts.column("text")), dtype=np.int64).reshape(-1, 6)
                    columns = [texts.column("doc_id").take(pa.array(leaks[:, 0])), pa.array(leaks[:, 1])]
                    columns += [pa.array(leaks[:, i].astype(np.int32)) for i in range(2, 6)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "first_word", "edits", "item_words", "doc_words"])

        leaks = rows.mapInArrow(w.frugal(task), schema)
        found = leaks if found is None else found.unionByName(leaks)
    return found
