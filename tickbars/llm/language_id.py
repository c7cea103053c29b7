"""Language identification with spans for mixed-language text.

Every word gets a score per language from its letter trigrams. The scripts of its
letters narrow the languages it may belong to. A Viterbi pass over the words, with
a penalty for switching the language, then labels spans; the document's language
is the one that labels most of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm import words as w

UNDETERMINED = "und"
ROWS_PER_LANGUAGE = 10_000  # labelled documents to learn from; more are sampled by a hash of their id
SWITCH_PENALTY = 12.0  # log-odds that a run of words must gain to be a span of its own
GRAMS = 1 << 15
SCRIPT_SHARE = 0.005  # a language uses a script that holds at least this share of its letters

# first code point of each range of letters, and its script; "" is anything else
SCRIPT_RANGES = [
    (0x0000, ""),
    (0x0041, "latin"),
    (0x005B, ""),
    (0x0061, "latin"),
    (0x007B, ""),
    (0x00C0, "latin"),
    (0x0250, ""),
    (0x0370, "greek"),
    (0x0400, "cyrillic"),
    (0x0530, "armenian"),
    (0x0590, "hebrew"),
    (0x0600, "arabic"),
    (0x0780, ""),
    (0x0900, "devanagari"),
    (0x0980, "indic"),
    (0x0E00, "thai"),
    (0x0E80, ""),
    (0x10A0, "georgian"),
    (0x1100, "hangul"),
    (0x1200, ""),
    (0x1E00, "latin"),
    (0x1F00, "greek"),
    (0x2000, ""),
    (0x3040, "kana"),
    (0x3100, ""),
    (0x3400, "han"),
    (0xA000, ""),
    (0xAC00, "hangul"),
    (0xD7B0, ""),
]
SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})  # "" comes first
_STARTS = np.array([start for start, _ in SCRIPT_RANGES])
_SCRIPT = np.array([SCRIPTS.index(name) for _, name in SCRIPT_RANGES])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class LanguageModel:
    """Learned languages, their trigram log-probabilities and the scripts they use."""

    languages: list[str]
    grams: np.ndarray  # GRAMS x languages
    scripts: np.ndarray  # scripts x languages, boolean


def _letters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes that begin a character, and that character's script."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    point = data[at].astype(np.int64)
    wide = np.flatnonzero(point >= 0xC0)
    if len(wide):
        lead, padded = point[wide], np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.int64)
        b1, b2 = padded[at[wide] + 1] & 0x3F, padded[at[wide] + 2] & 0x3F
        two, three = (lead & 0x1F) << 6 | b1, (lead & 0x0F) << 12 | b1 << 6 | b2
        point[wide] = np.where(lead < 0xE0, two, np.where(lead < 0xF0, three, 0x10000))
    return at, _SCRIPT[np.searchsorted(_STARTS, point, side="right") - 1]


def _grams(data: np.ndarray) -> np.ndarray:
    """Hashed trigram that ends at each byte, with white space folded to one value."""
    codes = _LOWER[data].astype(np.uint32)
    codes[codes <= 32] = 32
    codes = np.concatenate([np.full(2, 32, np.uint32), codes])
    mixed = (codes[:-2] * 0x10001 + codes[1:-1] * 0x101 + codes[2:]) * np.uint32(2654435761)
    return mixed >> np.uint32(32 - GRAMS.bit_length() + 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram and script counts of each language; scripts follow the trigrams."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist(), strict=True):
            data = np.frombuffer(text.as_buffer(), dtype=np.uint8)
            total = totals.setdefault(lang, np.zeros(GRAMS + len(SCRIPTS), dtype=np.int64))
            total[:GRAMS] += np.bincount(_grams(data), minlength=GRAMS)
            total[GRAMS:] += np.bincount(_letters(data)[1], minlength=len(SCRIPTS))
    for lang, total in totals.items():
        used = np.flatnonzero(total)
        columns = [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int64()), pa.array(total[used])]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "feature", "total"])


def learn(labelled: DataFrame) -> LanguageModel:
    """Fit the model to ``(doc_id, text, lang)``, at most about ``ROWS_PER_LANGUAGE`` rows of each language.

    The model has a column for each language, so their number must be moderate;
    the table of their row counts is as small and is broadcast.
    """
    labelled = labelled.filter("text IS NOT NULL AND lang IS NOT NULL")
    sizes = labelled.groupBy("lang").count()
    share = F.least(F.lit(1.0), F.lit(ROWS_PER_LANGUAGE) / F.col("count"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    sample = labelled.join(F.broadcast(sizes.select("lang", share.alias("share"))), "lang").filter(draw < F.col("share"))
    counted = sample.select("text", "lang").mapInArrow(w.frugal(_count), "lang string, feature bigint, total bigint")
    counts = counted.groupBy("lang", "feature").agg(F.sum("total").alias("total")).toPandas()
    languages = sorted(set(counts["lang"]))
    table = np.zeros((GRAMS + len(SCRIPTS), len(languages)))
    table[counts["feature"], np.searchsorted(np.array(languages, dtype=object), counts["lang"])] = counts["total"]
    grams, letters = table[:GRAMS] + 0.5, table[GRAMS:]
    letters[0] = 0
    used = letters >= SCRIPT_SHARE * np.maximum(letters.sum(axis=0), 1)
    used[0] = True
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32), used)


def _word_scores(words: w.Words, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood of every word under every language, and whether it has letters.

    Words without letters score 0 everywhere. A language that does not use the
    script of a word's letters is ruled out unless that would leave none.
    """
    count, kinds = len(words.start), len(model.languages)
    scores, lettered = np.zeros((count, kinds), dtype=np.float32), np.zeros(count, dtype=bool)
    begin = 0
    while begin < count:
        at = int(words.start[begin])
        end = max(int(np.searchsorted(words.end, at + (1 << 20), side="right")), begin + 1)
        data = words.data[at : int(words.end[end - 1])]
        starts, stops = words.start[begin:end] - at, words.end[begin:end] - at
        chars, script = _letters(data)
        letters = np.concatenate([[0], np.cumsum(script > 0)])
        edges = np.searchsorted(chars, starts), np.searchsorted(chars, stops)
        has = letters[edges[1]] > letters[edges[0]]
        # a word that mixes scripts counts as the last of them in SCRIPTS
        written_in = np.maximum.reduceat(np.append(script, 0), edges[0])
        grams = _grams(data)
        bounds = np.stack([starts, stops], axis=1).ravel()
        for kind in range(kinds):
            values = np.append(model.grams[:, kind][grams], np.float32(0))
            scores[begin:end, kind] = np.add.reduceat(values, bounds)[::2]
        allowed = model.scripts[written_in]
        out = ~allowed & allowed.any(axis=1, keepdims=True)
        scores[begin:end][out] -= 1000
        scores[begin:end][~has] = 0
        lettered[begin:end] = has
        begin = end
    return scores, lettered


def _viterbi(scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The best language of every word, for all texts of a batch in step."""
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = first[:-1][order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")  # texts longer than each step
    best = np.zeros(len(scores), dtype=np.int16)
    stay = np.ones(scores.shape, dtype=bool)
    total = np.zeros((len(lengths), scores.shape[1]), dtype=np.float64)
    for step in range(steps):
        live = active[step]
        at, reached = begin[:live] + step, total[:live]
        if step:
            top = reached.max(axis=1, keepdims=True) - SWITCH_PENALTY
            stay[at] = reached >= top
            best[at] = reached.argmax(axis=1)
            np.maximum(reached, top, out=reached)
        reached += scores[at]
    label = np.zeros(len(scores), dtype=np.int16)
    current = total.argmax(axis=1)
    for step in range(steps - 1, -1, -1):
        live = active[step]
        at = begin[:live] + step
        label[at] = current[:live]
        current[:live] = np.where(stay[at, current[:live]], current[:live], best[at])
    return label


def _identify(model: LanguageModel):
    names = np.array([*model.languages, UNDETERMINED], dtype=object)
    kinds = len(model.languages)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in w.slices(batch, "text", w.SLICE_BYTES // 4):
                words = w.split_words(part.column("text"))
                rows = part.num_rows
                scores, lettered = _word_scores(words, model)
                label = _viterbi(scores, words.first).astype(np.int64)
                owner = words.owner()
                votes = np.bincount(owner * kinds + label, weights=lettered, minlength=rows * kinds).reshape(rows, kinds)
                known = part.column("has_letter").to_numpy(zero_copy_only=False).astype(bool) & (kinds > 0)
                chosen = np.where(known, votes.argmax(axis=1) if kinds else 0, kinds)
                share = votes.max(axis=1) / np.maximum(votes.sum(axis=1), 1) if kinds else np.zeros(rows)
                turn = np.ones(len(label), dtype=bool)
                turn[1:] = (label[1:] != label[:-1]) | (owner[1:] != owner[:-1])
                turn &= known[owner]
                offsets = np.concatenate([[0], np.cumsum(np.bincount(owner[turn], minlength=rows))]).astype(np.int32)
                spans = pa.StructArray.from_arrays(
                    [pa.array(names[label[turn]], pa.string()), pa.array(words.position()[turn].astype(np.int32))],
                    ["lang", "first_word"],
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(names[chosen], pa.string()),
                        pa.array(np.where(known, share, 0.0)),
                        pa.ListArray.from_arrays(pa.array(offsets), spans),
                    ],
                    ["doc_id", "lang_pred", "score", "spans"],
                )

    return task


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from learning: a fixed quarter by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score, spans`` of every document.

    ``score`` is the share of the words with letters that the chosen language
    labels; ``spans`` lists the language and first word of each span. Texts that are
    null or have no letter are ``und`` with score 0 and no spans, as is every text
    if the model knows no language. Repeated rows give repeated results.
    """
    schema = "doc_id bigint, lang_pred string, score double, spans array<struct<lang string, first_word int>>"
    if not model.languages:
        spans = F.array().cast("array<struct<lang string, first_word int>>")
        unknown = [F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), spans.alias("spans")]
        return docs.select(F.col(id_col).cast("long").alias("doc_id"), *unknown)
    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), has_letter.alias("has_letter"))
    return rows.mapInArrow(w.frugal(_identify(model)), schema)
