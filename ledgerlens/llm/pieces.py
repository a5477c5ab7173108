"""Cutting texts into pieces that tokenizers treat independently, each computed once."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import regex

#: The split pattern that the byte-level vocabularies were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
pre_tokens = regex.compile(SPLIT_PATTERN).findall

# No match of the split pattern reaches over a space that a non-space character follows:
# such a space can only be the first character of a match.
_cut = re.compile(r" (?=\S)").split

CACHED_PIECES = 800_000
GROUP_CHARACTERS = 8_000_000


class PieceValues:
    """The values of a text's pieces, where ``compute`` gets every distinct piece once.

    The cache is emptied when it has grown past ``CACHED_PIECES``, which bounds the memory
    and changes no result.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable[Any]]):
        self._compute = compute
        self._known: dict[str | tuple[str], Any] = {}

    @staticmethod
    def _pieces(text: str) -> list:
        """The pieces of a text without their leading space; the first has none and is a tuple."""
        pieces: list = _cut(text)
        pieces[0] = (pieces[0],)
        return pieces

    def of(self, texts: Iterable[str | None]) -> Iterator[list[Any]]:
        """The list of piece values of each text, in order; null counts as empty."""
        held: list[str] = []
        size = 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size >= GROUP_CHARACTERS:
                yield from self._group(held)
                held, size = [], 0
        yield from self._group(held)

    def _group(self, texts: list[str]) -> Iterator[list[Any]]:
        if len(self._known) > CACHED_PIECES:
            self._known.clear()
        missing: set[str | tuple[str]] = set()
        for text in texts:
            missing.update(self._pieces(text))
        new = [x for x in missing if x not in self._known]
        del missing
        self._known.update(
            zip(new, self._compute([x[0] if isinstance(x, tuple) else f" {x}" for x in new]), strict=True)
        )
        for text in texts:
            yield list(map(self._known.__getitem__, self._pieces(text)))
