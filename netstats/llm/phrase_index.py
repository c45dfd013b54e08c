"""An index of one shard's words that counts all its short phrases.

The shard is a row of word numbers in which 0 separates pieces of text. The
index holds the Burrows-Wheeler transforms of that row and of the reversed row,
both ordered by as many words as the longest phrase has. A phrase is an
interval in each of the two. Extending it by a word on one side narrows one
interval and moves the other along, so phrases can grow both ways. All phrases
of one length are extended together.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass
class Phrases:
    """Distinct phrases of one length, a row of ``words`` each.

    ``ahead`` and ``back`` are where their intervals start in the transform of
    the row and of the reversed row; both are ``count`` long.
    """

    words: np.ndarray
    count: np.ndarray
    ahead: np.ndarray
    back: np.ndarray

    def where(self, keep: np.ndarray) -> Phrases:
        return Phrases(self.words[keep], self.count[keep], self.ahead[keep], self.back[keep])


def _order(row: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``row`` in the order of the ``depth`` words that start there, by doubling."""
    rank, span = row, 1
    while True:
        following = np.zeros(len(row), np.int64)
        following[:len(row) - span] = rank[span:] + 1
        key = rank * (int(rank.max(initial=0)) + 2) + following
        order = np.argsort(key, kind="stable")
        span *= 2
        if span >= depth:
            return order
        new = np.diff(key[order], prepend=key[order[:1]]) != 0
        rank = np.empty(len(row), np.int64)
        rank[order] = np.cumsum(new)


def _transform(row: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The word before each place of the order, and where the place that starts with it stands."""
    order = _order(row, depth)
    place = np.empty(len(row), np.int64)
    place[order] = np.arange(len(row))
    return row[order - 1], place[order - 1]


class PhraseIndex:
    """The two transforms of a row of word numbers, for phrases of up to ``depth`` words."""

    def __init__(self, row: np.ndarray, depth: int):
        # A separator at the end stands before the first word, as the row is read in a circle.
        row = np.append(row, 0).astype(np.int64)
        self.size = int(row.max()) + 1
        self._before = _transform(row, depth)
        self._after = _transform(row[::-1], depth)
        self._counts = np.bincount(row, minlength=self.size)

    def words(self) -> Phrases:
        """Every word of the row as a phrase of its own."""
        starts = np.cumsum(self._counts) - self._counts
        found = np.flatnonzero(self._counts[1:]) + 1
        return Phrases(found[:, None], self._counts[found], starts[found], starts[found])

    def _grow(self, transform: tuple[np.ndarray, np.ndarray], start: np.ndarray, other: np.ndarray,
              count: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each phrase and each word next to it: phrase, word, count and both new starts."""
        word, place = transform
        before = np.cumsum(count) - count
        rows = np.repeat(start - before, count) + np.arange(count.sum())
        key = np.repeat(np.arange(len(count)), count) * self.size + word[rows]
        order = np.argsort(key, kind="stable")
        key = key[order]
        first = np.flatnonzero(np.diff(key, prepend=-1))
        phrase, word = np.divmod(key[first], self.size)
        moved = np.minimum.reduceat(place[rows[order]], first) if len(first) else first
        found = (phrase, word, np.diff(first, append=len(key)), moved, other[phrase] + first - before[phrase])
        keep = word != 0
        return tuple(x[keep] for x in found)

    def extend_left(self, p: Phrases) -> Phrases:
        """The phrases one word longer at the start, with their counts."""
        phrase, word, count, ahead, back = self._grow(self._before, p.ahead, p.back, p.count)
        return Phrases(np.column_stack([word, p.words[phrase]]), count, ahead, back)

    def extend_right(self, p: Phrases) -> Phrases:
        """The phrases one word longer at the end, with their counts."""
        phrase, word, count, back, ahead = self._grow(self._after, p.back, p.ahead, p.count)
        return Phrases(np.column_stack([p.words[phrase], word]), count, ahead, back)

    def enumerate(self, depth: int, possible: Callable[[np.ndarray], np.ndarray] | None = None
                  ) -> list[Phrases]:
        """All phrases of up to ``depth`` words, by length, growing at the end and the start in turn.

        Given ``possible(words)``, only phrases grow and are listed that pass it.
        """
        levels = [self.words()]
        for length in range(2, depth + 1):
            at_end = length % 2 == 0
            longer = (self.extend_right if at_end else self.extend_left)(levels[-1])
            if possible is not None:
                longer = longer.where(possible(longer.words))
            levels.append(longer)
        return levels
