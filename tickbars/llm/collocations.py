"""Phrases whose words occur together more often than chance would have it.

Every word of the corpus starts a suffix: itself and the words after it. Suffixes are
dealt over the cluster by their leading words, by as many of them as keep a group small.
Each group is sorted by a multikey three-way quicksort, where the size of an
equal part is the count of a phrase, and parts too small to hold a frequent phrase are
left unsorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm import words as w
from tickbars.llm.bloom import BloomFilter, bloom_filter
from tickbars.llm.postings import bucket_count, dealt, gathered
from tickbars.llm.tables import written

LONGEST = 5
_LARGEST_GROUP = 500_000  # suffixes that one leading phrase may bring into a task
_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[*b".,;:!?\n\v\f\r"]] = True
_IS_WORD = ~_BREAKS
_IS_WORD[[*b" \t"]] = False
_STEP = np.uint64(0x9E3779B97F4A7C15)
_NO_LANGUAGE = "und"

_COUNTED = "words array<bigint>, f bigint"
_SUFFIXES = "bucket int, settled boolean, routed array<tinyint>, " + ", ".join(
    f"w{at} array<bigint>" for at in range(LONGEST)
)


@dataclass
class Suffixes:
    """The words of a batch as 64-bit keys, and how many words of its piece each one starts."""

    words: w.Words
    keys: np.ndarray
    room: np.ndarray

    def at(self, offset: int, starts: np.ndarray) -> np.ndarray:
        """The word ``offset`` after each start, 0 where the piece has ended."""
        inside = self.room[starts] > offset
        return np.where(inside, self.keys[np.where(inside, starts + offset, 0)], np.uint64(0))


def _suffixes(part: pa.RecordBatch, words: BloomFilter | None = None, pairs: BloomFilter | None = None) -> Suffixes:
    """The suffixes of a batch, which end before the first word or pair of neighbours that the filters do not hold.

    Words of different languages have different keys.
    """
    found = w.split_words(part.column("text"), _IS_WORD)
    salts = {lang: int.from_bytes(blake2b(lang.encode(), digest_size=8).digest()) for lang in part["lang"].unique().to_pylist()}
    salt = np.array([salts[lang] for lang in part["lang"].to_pylist()], dtype=np.uint64)
    keys = w.mix(w.hash_words(found, lower=True) ^ salt[found.owner()]) | np.uint64(1)
    count = len(keys)
    breaks = np.concatenate([[0], np.cumsum(_BREAKS[found.data], dtype=np.int64)])
    last = np.ones(count, dtype=bool)  # whether the suffixes that hold a word end after it
    last[:-1] = breaks[found.start[1:]] > breaks[found.end[:-1]]
    last[found.first[1:][found.counts() > 0] - 1] = True
    if words is not None:
        usable = words.holds(keys)
        last |= ~usable
        last[:-1] |= ~usable[1:]
    if pairs is not None:
        last[:-1] |= ~pairs.holds(_longer(keys[:-1], keys[1:]))
    ends = np.flatnonzero(last)
    room = ends[np.searchsorted(ends, np.arange(count))] + 1 - np.arange(count) if count else np.empty(0, np.int64)
    return Suffixes(found, keys, np.minimum(room, LONGEST))


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch's words with their counts, and a row without a word that counts all of a language."""
    for batch in batches:
        for part in w.slices(batch, "text"):
            found = _suffixes(part)
            keys, first, counts = np.unique(found.keys, return_index=True, return_counts=True)
            data = found.words.data.tobytes()
            spans = zip(found.words.start[first].tolist(), found.words.end[first].tolist(), strict=True)
            texts = [data[begin:end].lower().decode() for begin, end in spans]
            langs = part["lang"].take(pa.array(found.words.owner()[first])).to_pylist()
            totals: dict[str, int] = {}
            for lang, count in zip(part["lang"].to_pylist(), found.words.counts().tolist(), strict=True):
                totals[lang] = totals.get(lang, 0) + count
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([*langs, *totals]),
                    pa.array([*texts, *[None] * len(totals)], pa.string()),
                    pa.array(np.append(keys.view(np.int64), np.zeros(len(totals), np.int64))),
                    pa.array([*counts.tolist(), *totals.values()], pa.int64()),
                ],
                ["lang", "word", "key", "f"],
            )


def _longer(prefix: np.ndarray, words: np.ndarray) -> np.ndarray:
    return w.mix(prefix * _STEP + words)


def _is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Membership in a sorted array."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _leading(found: Suffixes, heavy: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Starts and hashes of the first two words, then of one word more wherever the words so far are heavy."""
    starts = np.flatnonzero(found.room > 1)
    prefix = _longer(found.keys[starts], found.at(1, starts))
    yield starts, prefix
    for length, known in enumerate(heavy, 2):
        open_ = _is_in(prefix, known) & (found.room[starts] > length)
        starts = starts[open_]
        prefix = _longer(prefix[open_], found.at(length, starts))
        yield starts, prefix


def _count_leading(words: BloomFilter, heavy: list[np.ndarray]):
    """Counts of phrases, by hash, that are one word longer than the longest heavy ones and begin with one."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in w.slices(batch, "text"):
                *_, (_, prefix) = _leading(_suffixes(part, words), heavy)
                hashes, counts = np.unique(prefix, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], ["hash", "f"])

    return task


def _count_heavy(pairs: BloomFilter, heavy: list[np.ndarray]):
    """Counts of the heavy phrases themselves."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in w.slices(batch, "text"):
                found = _suffixes(part, pairs=pairs)
                phrases, totals = [], []
                for length, ((starts, prefix), known) in enumerate(zip(_leading(found, heavy), heavy, strict=False), 2):
                    mine = _is_in(prefix, known)
                    _, first, counts = np.unique(prefix[mine], return_index=True, return_counts=True)
                    columns = [found.at(offset, starts[mine][first]).view(np.int64) for offset in range(length)]
                    phrases += np.stack(columns, axis=1).tolist()
                    totals += counts.tolist()
                yield pa.RecordBatch.from_arrays([pa.array(phrases, pa.list_(pa.int64())), pa.array(totals, pa.int64())], ["words", "f"])

    return task


def _deal(pairs: BloomFilter, heavy: list[np.ndarray], buckets: int):
    """Send each suffix to the bucket of its shortest leading phrase of two or more words that is not heavy."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in w.slices(batch, "text"):
                found = _suffixes(part, pairs=pairs)
                route = np.zeros(len(found.keys), dtype=np.uint64)
                routed = np.zeros(len(found.keys), dtype=np.int8)
                for length, (starts, prefix) in enumerate(_leading(found, heavy), 2):
                    route[starts], routed[starts] = prefix, length
                    if length - 2 < len(heavy):
                        routed[starts[_is_in(prefix, heavy[length - 2])]] = 0  # counted already, unless it goes on
                starts = np.flatnonzero(routed)
                starts = starts[np.argsort(route[starts], kind="stable")]  # equal neighbours compress well
                columns = {"routed": routed[starts]}
                columns |= {f"w{at}": found.at(at, starts).view(np.int64) for at in range(LONGEST)}
                yield dealt((w.mix(route[starts]) % np.uint64(buckets)).astype(np.int64), False, columns)

    return task


def _sort(least: int):
    """Count a bucket's phrases by a multikey three-way quicksort of pointers to its suffixes."""

    def bucket(rows: pa.Table) -> pa.Table:
        columns = [gathered(rows, f"w{at}") for at in range(LONGEST)]
        routed = gathered(rows, "routed")
        phrases, counts = [], []
        parts = [(np.arange(len(routed)), 0)]  # pointers to suffixes that share their first words, and how many
        while parts:
            pointers, depth = parts.pop()
            if len(pointers) < least:
                continue  # no phrase in it can be frequent
            words = columns[depth][pointers]
            pivot = np.sort(words[:: max(len(words) // 9, 1)])[4]
            parts += [(pointers[words < pivot], depth), (pointers[words > pivot], depth)]
            equal = pointers[words == pivot]
            if pivot == 0 or len(equal) < least:
                continue  # suffixes that have ended, or too few
            if depth + 1 >= routed[equal[0]]:  # shorter phrases are heavy, and only part of them is here
                phrases.append([int(column[equal[0]]) for column in columns[: depth + 1]])
                counts.append(len(equal))
            if depth + 1 < LONGEST:
                parts.append((equal, depth + 1))
        return pa.table({"words": pa.array(phrases, pa.list_(pa.int64())), "f": pa.array(counts, pa.int64())})

    return bucket


def count_phrases(docs: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """``(words, f)``: all phrases of 2 to ``LONGEST`` words found ``least`` times or more, as arrays of word keys."""
    frequent = bloom_filter(words.select("key"))
    heavy: list[np.ndarray] = []  # by length, phrases of which one task could not hold all suffixes
    while len(heavy) < LONGEST - 1 and (not heavy or len(heavy[-1])):
        counts = docs.mapInArrow(_count_leading(frequent, heavy), "hash bigint, f bigint").groupBy("hash").agg(F.sum("f").alias("f"))
        counts = written(counts.filter(F.col("f") >= least), "leading-words")
        if not heavy:
            pairs = bloom_filter(counts.select("hash"))
        # there can be no more of these than the corpus has words / _LARGEST_GROUP
        large = counts.filter(F.col("f") > _LARGEST_GROUP).select("hash").collect()
        heavy.append(np.sort(np.array([row.hash for row in large], dtype=np.int64).view(np.uint64)))
    total = words.agg(F.coalesce(F.sum("f"), F.lit(0))).first()[0]
    phrases = docs.mapInArrow(_deal(pairs, heavy, bucket_count(total)), _SUFFIXES).groupBy("bucket").applyInArrow(_sort(least), _COUNTED)
    if len(heavy[0]):
        counted = docs.mapInArrow(_count_heavy(pairs, heavy), _COUNTED).groupBy("words").agg(F.sum("f").alias("f"))
        phrases = phrases.unionByName(counted)
    return written(phrases, "phrases")


def _spelled(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``phrases`` with their language and text."""
    each = phrases.select("words", F.posexplode("words").alias("place", "key")).join(words.select("key", "lang", "word"), "key")
    spelled = each.groupBy("words").agg(
        F.min("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("place", "word"))).alias("spelled")
    )
    return phrases.join(spelled.select("words", "lang", F.array_join("spelled.word", " ").alias("phrase")), "words")


def collocations(
    docs: DataFrame, least: int = 100, most: int = 2000, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``most`` strongest collocations of each language.

    Candidates are phrases of 2 to 5 words that occur ``a >= least`` times between
    punctuation marks and line ends; A-Z counts as a-z. Cut in two parts that occur ``l``
    and ``r`` times among the language's ``n`` words, a phrase scores
    ``floor(1000 * a * n / (l * r))``; its weakest cut counts, the first of equal ones. A
    phrase that only ever occurs within a longer one is left out. Equal scores rank by
    ``a``, then by text in byte order.

    A null language counts as ``und``, a null text as empty; repeated rows count each
    time. Without frequent phrases the result is empty.
    """
    docs = docs.select(F.col(text_col).alias("text"), F.coalesce(F.col(lang_col), F.lit(_NO_LANGUAGE)).alias("lang"))
    counted = docs.mapInArrow(_words, "lang string, word string, key bigint, f bigint").groupBy("lang", "word", "key")
    counted = written(counted.agg(F.sum("f").alias("f")).filter(f"word IS NULL OR f >= {least}"), "words")
    words, totals = counted.filter("word IS NOT NULL"), counted.filter("word IS NULL").select("lang", F.col("f").alias("n"))
    phrases = count_phrases(docs, words, least)

    # a longer phrase that is as frequent as one within it implies one that is just a word longer
    size = F.size("words")
    longer = phrases.filter(size > 2)
    inner = longer.select(F.slice("words", 1, size - 1).alias("words"), "f")
    inner = inner.unionByName(longer.select(F.slice("words", 2, size - 1).alias("words"), "f"))
    inner = inner.groupBy("words").agg(F.max("f").alias("longer"))
    apart = phrases.join(inner, "words", "left").filter("longer IS NULL OR longer < f").select("words", F.col("f").alias("a"))

    parts = phrases.unionByName(words.select(F.array("key").alias("words"), "f"))
    cuts = _spelled(apart, words).withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.withColumn("left", F.slice("words", F.lit(1), F.col("k")))
    cuts = cuts.withColumn("right", F.slice("words", F.col("k") + 1, size - F.col("k")))
    cuts = cuts.join(parts.toDF("left", "l"), "left").join(parts.toDF("right", "r"), "right").join(totals, "lang")
    wide = [F.col(name).cast("decimal(19,0)") for name in "anlr"]
    cuts = cuts.withColumn("_over", wide[0] * wide[1] * 1000).withColumn("_under", wide[2] * wide[3])
    weakest = F.min(F.struct(F.expr("_over div _under").alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(weakest)
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

    # the best of each of many parts first, so that no task ranks a whole language
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.hash("phrase"), F.lit(64))
    best = scored.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    ranked = best.filter(F.col("rank") <= most).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.filter(F.col("rank") <= most).select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
