"""Token counts of documents that stay right while the documents are edited.

Each document keeps a segment tree whose leaves are short stretches of its text,
cut only where the vocabulary never merges, with their lengths and token counts.
An edit re-encodes the leaves it touches and one before them, which may join with
the edited text, and updates the sums above; the rest is never encoded again. The
edited text and its leaves come back too, so the next edits start from them.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm import words as w
from tickbars.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from tickbars.llm.tables import written

LEAF_CHARS = 64
_CUT = re.compile(r"(?= \S)")

Edit = tuple[int, int, str]  # first character, end, replacement


def cut_leaves(text: str) -> list[str]:
    """Stretches of about ``LEAF_CHARS`` characters, or longer where there is no place to cut."""
    leaves, begin = [], 0
    while begin < len(text):
        cut = _CUT.search(text, begin + LEAF_CHARS)
        end = cut.start() if cut else len(text)
        leaves.append(text[begin:end])
        begin = end
    return leaves


class CountTree:
    """Segment tree over a document's leaves with sums of characters and tokens."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self._size = 1 << max(len(chars) - 1, 0).bit_length()
        self._chars, self._tokens = (np.zeros(2 * self._size, dtype=np.int64) for _ in range(2))
        for tree, leaves in ((self._chars, chars), (self._tokens, tokens)):
            tree[self._size : self._size + len(leaves)] = leaves
            width = self._size
            while width > 1:
                tree[width // 2 : width] = tree[width : 2 * width : 2] + tree[width + 1 : 2 * width : 2]
                width //= 2

    @property
    def tokens(self) -> int:
        return int(self._tokens[1])

    def leaf_at(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf begins."""
        node, begin = 1, 0
        while node < self._size:
            node *= 2
            if char - begin >= self._chars[node]:
                begin += int(self._chars[node])
                node += 1
        return node - self._size, begin

    def chars_of(self, leaf: int) -> int:
        return int(self._chars[self._size + leaf])

    def set_leaf(self, leaf: int, chars: int, tokens: int) -> None:
        node = self._size + leaf
        more_chars, more_tokens = chars - self._chars[node], tokens - self._tokens[node]
        while node:
            self._chars[node] += more_chars
            self._tokens[node] += more_tokens
            node //= 2

    def leaves(self) -> tuple[np.ndarray, np.ndarray]:
        """Characters and tokens of the leaves that hold any text."""
        chars, tokens = self._chars[self._size :], self._tokens[self._size :]
        return chars[chars > 0], tokens[chars > 0]

    def _touched(self, first: int, end: int, length: int) -> tuple[int, int, int, int]:
        """First and last leaf to encode again for an edit, and the characters they span."""
        if not length:
            return 0, 0, 0, 0
        leaf, begin = self.leaf_at(min(first, length - 1))
        if begin:  # the leaf before may join with the edited text
            leaf, begin = self.leaf_at(begin - 1)
        last, last_begin = self.leaf_at(max(end, first + 1) - 1 if end < length else length - 1)
        stop = last_begin + self.chars_of(last)
        if stop == end and stop < length:  # nothing of the last leaf is left to hold the next one off
            last, last_begin = self.leaf_at(stop)
            stop = last_begin + self.chars_of(last)
        return leaf, last, begin, stop

    def edit(self, text: str, edits: list[Edit], count: Callable[[str], int]) -> tuple[str, int]:
        """Apply edits to ``text``, the tree's document; also gives the characters encoded again.

        The edits refer to ``text`` as it is, in ascending order, and do not overlap.
        """
        regions: list[tuple[int, int, int, int, list[Edit]]] = []
        for edit in edits:
            leaf, last, begin, stop = self._touched(edit[0], edit[1], len(text))
            if regions and leaf <= regions[-1][1]:
                leaf, before, begin, stop_before, shared = regions.pop()
                shared.append(edit)
                regions.append((leaf, max(last, before), begin, max(stop, stop_before), shared))
            else:
                regions.append((leaf, last, begin, stop, [edit]))
        done, edited, again = 0, [], 0
        for leaf, last, begin, stop, inside in regions:
            edited.append(text[done:begin])
            parts, done = [], begin
            for first, end, replacement in inside:
                parts += text[done:first], replacement
                done = end
            region = "".join([*parts, text[done:stop]])
            pieces, room = cut_leaves(region), last - leaf + 1
            pieces[room - 1 :] = ["".join(pieces[room - 1 :])]
            pieces += [""] * (room - len(pieces))
            for at, piece in enumerate(pieces, leaf):
                self.set_leaf(at, len(piece), count(piece))
            edited.append(region)
            again += len(region)
            done = stop
        return "".join([*edited, text[done:]]), again


@lru_cache(maxsize=2)
def _counter(vocabulary: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("counts", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(vocabulary), special_tokens={})


_TREE = "doc_id bigint, text string, n_tokens bigint, leaf_chars array<int>, leaf_tokens array<int>"


def build_trees(docs: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text, n_tokens, leaf_chars, leaf_tokens`` of every row; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _counter(shared.value).encode_ordinary
        for batch in batches:
            for part in w.slices(batch, "text"):
                leaves = [cut_leaves(text) for text in part.column("text").fill_null("").to_pylist()]
                tokens = [[len(encode(leaf)) for leaf in some] for some in leaves]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        part.column("text"),
                        pa.array([sum(some) for some in tokens], pa.int64()),
                        pa.array([[len(leaf) for leaf in some] for some in leaves], pa.list_(pa.int32())),
                        pa.array(tokens, pa.list_(pa.int32())),
                    ],
                    ["doc_id", "text", "n_tokens", "leaf_chars", "leaf_tokens"],
                )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(w.frugal(task), _TREE)


def recount(edited: DataFrame, vocabulary: bytes) -> DataFrame:
    """Trees after edits, with the columns of ``build_trees`` and ``tokens_before, edits, recounted_chars``.

    ``edited`` has the columns of ``build_trees`` and ``edits``, an array of ``first,
    end, replacement`` that refer to characters of ``text`` and do not overlap. Rows
    with null or no edits stay as they are. To edit again, give the result new edits.
    """
    shared = edited.sparkSession.sparkContext.broadcast(vocabulary)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _counter(shared.value).encode_ordinary
        for batch in batches:
            for part in w.slices(batch, "text"):
                before = part.column("n_tokens")
                texts, chars, tokens, total = (part.column(at).to_pylist() for at in ("text", "leaf_chars", "leaf_tokens", "n_tokens"))
                edits = [some or [] for some in part.column("edits").to_pylist()]
                again = [0] * len(texts)
                for row in (row for row, some in enumerate(edits) if some):
                    tree = CountTree(np.array(chars[row]), np.array(tokens[row]))
                    places = sorted((edit["first"], edit["end"], edit["replacement"]) for edit in edits[row])
                    texts[row], again[row] = tree.edit(texts[row] or "", places, lambda region: len(encode(region)))
                    (chars[row], tokens[row]), total[row] = tree.leaves(), tree.tokens
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(texts, pa.string()),
                        pa.array(total, pa.int64()),
                        pa.array(chars, pa.list_(pa.int32())),
                        pa.array(tokens, pa.list_(pa.int32())),
                        before,
                        pa.array([len(some) for some in edits], pa.int32()),
                        pa.array(again, pa.int64()),
                    ],
                    ["doc_id", "text", "n_tokens", "leaf_chars", "leaf_tokens", "tokens_before", "edits", "recounted_chars"],
                )

    columns = edited.select("doc_id", "text", "n_tokens", "leaf_chars", "leaf_tokens", "edits")
    return columns.mapInArrow(w.frugal(task), _TREE + ", tokens_before bigint, edits int, recounted_chars bigint")


def find_matches(text: str, patterns: list[tuple[re.Pattern, str]]) -> list[Edit]:
    """Edits that put each pattern's mark in place of its matches, in order of place.

    A match that overlaps one of an earlier pattern is left to that pattern.
    """
    taken: list[Edit] = []
    for pattern, mark in patterns:
        ends, free = [end for _, end, _ in taken], []
        for match in pattern.finditer(text):
            after = bisect_right(ends, match.start())
            if after == len(taken) or match.end() <= taken[after][0]:
                free.append((match.start(), match.end(), mark))
        if free:
            taken = sorted(taken + free)
    return taken


def masking_edits(text_col: str, masks: dict[str, str]) -> Column:
    """Edits that replace every match of some patterns, such as personal data, by a mark; see ``find_matches``."""
    patterns = [(re.compile(pattern), mark) for pattern, mark in masks.items()]

    @F.udf(returnType="array<struct<first int, end int, replacement string>>", useArrow=True)
    def find(text: str | None) -> list[Edit]:
        return find_matches(text or "", patterns)

    return find(text_col)


def count_masked(docs: DataFrame, vocabulary: bytes, masks: dict[str, str]) -> DataFrame:
    """Token counts of every row before and after masking.

    ``doc_id, n_tokens, masked_tokens, edits, recounted_chars``. Rows that repeat an
    id and rows with a null id are counted each for itself; a null text counts as
    empty; an empty table gives an empty result.
    """
    trees = written(build_trees(docs, vocabulary), "count-trees")
    after = recount(trees.withColumn("edits", masking_edits("text", masks)), vocabulary)
    return after.select(
        "doc_id",
        F.col("tokens_before").alias("n_tokens"),
        F.col("n_tokens").alias("masked_tokens"),
        "edits",
        "recounted_chars",
    )
