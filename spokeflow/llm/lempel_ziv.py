"""Relative Lempel-Ziv parsing of a word sequence against one reference block."""

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import count, pairwise, repeat

_LITERAL = "\0"


class ReferenceBlock:
    """A block of a few hundred words, indexed by its sorted suffixes.

    Each distinct word is encoded as one character, so word sequences can be compared as strings.
    The comparison is exact and avoids a Python-level loop over the words.
    """

    def __init__(self, words: Sequence[bytes]) -> None:
        self._letters = dict(zip(words, map(chr, count(1))))
        text = self._spell(words)
        self._suffixes = sorted([text[start:] for start in range(len(text))])

    def duplicate_spans(
        self, words: Sequence[bytes], window: int
    ) -> Iterator[tuple[int, int]]:
        """Yield spans that together cover exactly the ``window``-word sequences found in the block.

        A word missing from the block is a literal, and parsing restarts after it, so only segments
        of at least ``window`` words between literals need to be parsed.
        """
        for segment in re.finditer(f"[^{_LITERAL}]{{{window},}}", self._spell(words)):
            for start, end in self._long_matches(segment.group(), window):
                yield segment.start() + start, segment.start() + end

    def _long_matches(self, text: str, window: int) -> Iterator[tuple[int, int]]:
        boundaries = self._factor(text)
        yield from (
            (start, end) for start, end in pairwise(boundaries) if end - start >= window
        )
        # A greedy factor may end inside a match. The next factor then extends at least to the end
        # of that match, so a matching window not contained in any factor crosses exactly one boundary.
        for left, boundary, right in zip(boundaries, boundaries[1:], boundaries[2:]):
            if min(boundary - left, right - boundary) < window:
                for start in range(
                    max(left, boundary - window) + 1, min(boundary, right - window + 1)
                ):
                    if self._holds(text[start : start + window]):
                        yield start, start + window

    def _factor(self, text: str) -> list[int]:
        """Return the greedy parse's boundaries. Each factor is the longest match at its offset."""
        boundaries = [0]
        while remaining := text[boundaries[-1] :]:
            index = bisect_left(self._suffixes, remaining)
            neighbours = self._suffixes[max(index - 1, 0) : index + 1]
            boundaries.append(
                boundaries[-1]
                + max(_common_prefix_length(remaining, suffix) for suffix in neighbours)
            )
        return boundaries

    def _holds(self, text: str) -> bool:
        index = bisect_left(self._suffixes, text)
        return index < len(self._suffixes) and self._suffixes[index].startswith(text)

    def _spell(self, words: Sequence[bytes]) -> str:
        return "".join(map(self._letters.get, words, repeat(_LITERAL)))


def _common_prefix_length(text: str, other: str) -> int:
    lengths = range(1, min(len(text), len(other)) + 1)
    return bisect_left(
        lengths, True, key=lambda length: text[:length] != other[:length]
    )
