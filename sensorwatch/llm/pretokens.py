"""Splitting text into chunks that a tokenizer treats independently, and caching per chunk.

The split pattern of the byte-level vocabularies never matches across a change from white space
to other characters, save for one space in front. So a text can first be cut into chunks, an
optional space and a run of other characters, or a run of white space, and each distinct chunk
be tokenized once: texts repeat their words far more often than they bring new ones.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

#: Characters that Unicode calls white space, as the inside of a character class.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNK = re.compile(f" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")

chunks: Callable[[str], list[str]] = _CHUNK.findall

MAX_CACHED = 600_000
MAX_CACHED_CHARS = 16_000_000
_AT_ONCE = 10_000
_TEXTS_AT_ONCE = 500


def lots(texts: pa.Array) -> Iterator[list[str]]:
    """The texts of a batch, null ones as empty, in lots small enough to split into strings."""
    for i in range(0, len(texts), _TEXTS_AT_ONCE):
        yield [t or "" for t in texts.slice(i, _TEXTS_AT_ONCE).to_pylist()]


class PerDistinct:
    """A function of one string, worked out once for each distinct string while it is cached.

    ``many`` maps a list of strings to their results. When ``MAX_CACHED`` strings or
    ``MAX_CACHED_CHARS`` characters are known, they become the older half of the cache; those that
    are used again move back to the newer half, and the rest go when that is full in turn. So the
    cache holds no more than twice that and the strings of the texts at hand.
    """

    def __init__(self, many: Callable[[list[str]], Iterable]):
        self._many = many
        self.known: dict[str, object] = {}
        self._older: dict[str, object] = {}
        self._chars = 0

    def learn(self, strings: Iterable[Iterable[str]]) -> dict[str, object]:
        """The results by string; they cover all given strings."""
        if len(self.known) > MAX_CACHED or self._chars > MAX_CACHED_CHARS:
            self.known, self._older, self._chars = {}, self.known, 0
        wanted = set().union(*strings).difference(self.known)
        again = wanted.intersection(self._older)
        self.known.update([(s, self._older.pop(s)) for s in again])
        new = list(wanted - again)
        self._chars += sum(map(len, wanted))
        for i in range(0, len(new), _AT_ONCE):
            part = new[i : i + _AT_ONCE]
            self.known.update(zip(part, self._many(part), strict=True))
        return self.known

    def forget(self) -> None:
        """Empty the cache. Workers outlive their tasks and would hold its memory in later stages."""
        self.known, self._older, self._chars = {}, {}, 0
