"""Tokens of whole texts from a table of already tokenised words.

Byte-level BPE never merges across a single space between two other
characters, and the space belongs to the word after it. A text can therefore
be cut there, and each distinct word tokenised once.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable, Iterator

CACHED_WORDS = 500_000
SLICE_CHARS = 4_000_000
_SPACE_RUN = re.compile(r"\s\s")
_CUT = re.compile(r"(?<=\S) (?=\S)")  # takes the space away, as str.split does


class WordTokens:
    """Tokenises texts by words; ids come as 32-bit integers in machine order."""

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]]):
        self._encode = encode
        self._ids: dict[str, bytes] = {}  # of a word with a space before it

    def _encoded(self, texts: list[str]) -> Iterator[bytes]:
        return (array("I", ids).tobytes() for ids in self._encode(texts))

    def _slice_ids(self, texts: list[str]) -> Iterator[bytes]:
        cut = [_CUT.split(text) if _SPACE_RUN.search(text) else text.split(" ") for text in texts]
        firsts = self._encoded([words[0] for words in cut])
        if len(self._ids) >= CACHED_WORDS:
            self._ids.clear()
        missing = list(set().union(*(words[1:] for words in cut)) - self._ids.keys())
        self._ids.update(zip(missing, self._encoded([" " + word for word in missing])))
        for first, words in zip(firsts, cut):
            yield first + b"".join(map(self._ids.__getitem__, words[1:]))

    def text_ids(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each whole text, none for an empty or null one; texts are taken a few megabytes at a time."""
        waiting: list[str] = []
        size = 0
        for text in texts:
            waiting.append(text or "")
            size += len(waiting[-1])
            if size > SLICE_CHARS:
                yield from self._slice_ids(waiting)
                waiting, size = [], 0
        yield from self._slice_ids(waiting)
