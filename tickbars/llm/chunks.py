"""Token ids of whole texts through a cache of their space-separated chunks.

Byte-level BPE vocabularies cut a text before every space that a visible character
follows, and after a word that punctuation follows; they never merge across a cut.
A text can therefore be encoded chunk by chunk, and most chunks are frequent words
whose ids are at hand.
"""

from __future__ import annotations

import re
from collections.abc import Callable

_MOST_CACHED = 400_000
_LONGEST_CACHED = 64
_BEFORE_WORD = re.compile(r"(?= \S)")
_MARKS = ",.;:!?"


def _marked(chunk: str) -> bool:
    return len(chunk) > 1 and chunk[-1] in _MARKS and chunk[-2].isalpha()


class ChunkEncoder:
    """Encodes texts with ``encode``, which gives the ids of each of a list of chunks as bytes."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self._encode = encode
        self._marks = dict(zip(_MARKS, encode(list(_MARKS)), strict=True))
        self._words: dict[str, bytes] = {}  # chunks that follow a space, without it

    def forget(self) -> None:
        """Free the cache, so that an idle worker does not hold it."""
        self._words.clear()

    def parts(self, texts: list[str]) -> list[list[bytes]]:
        """The encoded chunks of every text, in order."""
        if len(self._words) > _MOST_CACHED:
            self._words.clear()
        words = self._words
        heads, rests = [], []
        for text in texts:
            head, *rest = text.split(" ")
            heads.append(head)
            rests.append(rest)
        new = {chunk for chunk in set().union(*rests) if chunk not in words}
        # a space without a visible character after it belongs to a longer run of white space
        odd = {chunk for chunk in new if not chunk or chunk[0].isspace()}
        if odd:
            for at, rest in enumerate(rests):
                if not odd.isdisjoint(rest):
                    heads[at], *rest = _BEFORE_WORD.split(texts[at])
                    rests[at] = [chunk[1:] for chunk in rest]
            new = {chunk for chunk in set().union(*rests) if chunk not in words}
        marked = {chunk for chunk in new if _marked(chunk)}
        plain = list((new - marked) | {chunk[:-1] for chunk in marked if chunk[:-1] not in words})
        words.update(zip(plain, self._encode([" " + chunk for chunk in plain]), strict=True))
        for chunk in marked:
            words[chunk] = words[chunk[:-1]] + self._marks[chunk[-1]]
        get = words.__getitem__
        encoded = [[head, *map(get, rest)] for head, rest in zip(self._encode(heads), rests, strict=True)]
        for chunk in [*plain, *marked]:
            if len(chunk) > _LONGEST_CACHED:
                del words[chunk]
        return encoded

    def __call__(self, texts: list[str]) -> list[bytes]:
        return [b"".join(parts) for parts in self.parts(texts)]
