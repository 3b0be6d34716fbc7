"""A run-length Burrows-Wheeler index of many short texts.

The transform of repetitive texts has few runs of equal letters.  The index
keeps one entry for each run, with the text position at both of its ends, and
finds by streaming a pattern from its end how long the longest match is that
begins at each of its letters.
"""

from __future__ import annotations

import numpy as np


class RunIndex:
    """``letters`` has a text in each row, as byte + 1, and 0 after its end.

    ``owners`` gives a number for each text.  For every string of ``length``
    letters in the texts, the index knows the smallest number of a text with it.
    """

    def __init__(self, letters: np.ndarray, owners: np.ndarray, length: int):
        rows, columns = letters.shape
        self.length, self.width = length, columns + 1
        # One more column of 0: every text has an end.
        self.text = np.zeros((rows, self.width), np.int64)
        self.text[:, :-1] = letters
        suffixes = np.flatnonzero(np.pad(self.text[:, :-1] > 0, ((0, 0), (1, 0)), constant_values=True))
        order = self._sort(suffixes)
        at = suffixes[order]  # the suffix array
        column = at % self.width
        before = np.where(column > 0, self.text.ravel()[at - 1], 0)
        starts = np.flatnonzero(np.append(True, before[1:] != before[:-1]))
        ends = np.append(starts[1:], len(before)) - 1
        self.starts, self.heads = starts, before[starts]
        self.first, self.last = at[starts], at[ends]  # text positions at the ends of runs
        # Runs by letter: where the suffixes that begin with a run's letters are.
        self.by_letter = np.lexsort((starts, self.heads))
        sizes = (ends - starts + 1)[self.by_letter]
        self.target = np.empty(len(starts), np.int64)
        self.target[self.by_letter] = np.cumsum(sizes) - sizes
        self.ends = ends
        self.keys = self.heads[self.by_letter] * len(starts) + self.by_letter
        # The smallest owner of each string of the given length.
        strings = self._strings[order]
        self.groups = np.flatnonzero(np.append(True, strings[1:] != strings[:-1]))
        self.owners = np.minimum.reduceat(owners[at // self.width], self.groups)

    def _sort(self, suffixes: np.ndarray) -> np.ndarray:
        """The order of all suffixes; equal ones by their place.

        Ranks by a few letters are joined to ranks by ever more letters.
        """
        flat = np.pad(self.text.ravel(), (0, 8))
        known, key = min(7, self.length), np.zeros(self.text.size, np.int64)
        ended = np.zeros(self.text.size, bool)
        for k in range(known):
            letter = np.where(ended, 0, flat[k : k + self.text.size])
            ended |= letter == 0
            key = key * 257 + letter
        rank = np.zeros(self.text.size, np.int64)
        rank[suffixes] = np.unique(key[suffixes], return_inverse=True)[1] + 1
        self._strings = rank[suffixes] if known == self.length else None
        while known < self.width or self._strings is None:
            more = min(known, self.length - known) if known < self.length else known
            later = np.zeros_like(self.text)
            later[:, : max(0, self.width - more)] = rank.reshape(self.text.shape)[:, more:]
            key = rank * (len(suffixes) + 2) + later.ravel()
            rank[suffixes] = np.unique(key[suffixes], return_inverse=True)[1] + 1
            known += more
            if known == self.length:
                self._strings = rank[suffixes]
        return np.argsort(rank[suffixes], kind="stable")

    def _common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Letters that the texts at ``a`` and ``b`` share, up to ``most``."""
        flat, steps = self.text.ravel(), np.arange(self.width)
        inside = steps < most[:, None]
        take = lambda at: flat[np.minimum(at[:, None] + steps, len(flat) - 1)]
        same = inside & (take(a) == take(b))
        return np.where(same.all(axis=1), self.width, same.argmin(axis=1))

    def matches(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each letter of each pattern, the length of the longest match that
        begins there, and the smallest owner of its first ``length`` letters
        (-1 if the match is shorter).

        ``patterns`` is like ``letters``.  All patterns move on together, one
        letter at a time from the last column.
        """
        n = len(patterns)
        lengths, owners = np.zeros(patterns.shape, np.int64), np.full(patterns.shape, -1, np.int64)
        rank, place, matched = np.zeros(n, np.int64), np.full(n, self.first[0]), np.zeros(n, np.int64)
        for column in range(patterns.shape[1] - 1, -1, -1):
            letter = patterns[:, column].astype(np.int64)
            run = np.searchsorted(self.starts, rank, "right") - 1
            off = np.flatnonzero((self.heads[run] != letter) & (letter > 0))
            if len(off):
                # Go on from the nearer run of this letter that keeps more of the match.
                at = np.searchsorted(self.keys, letter[off] * len(self.starts) + run[off])
                below = self.by_letter[np.maximum(at - 1, 0)]
                above = self.by_letter[np.minimum(at, len(self.keys) - 1)]
                kept = []
                for side, sample in ((below, self.last), (above, self.first)):
                    common = self._common(place[off], sample[side], matched[off])
                    kept.append(np.where(self.heads[side] == letter[off], common, -1))
                up = kept[1] > kept[0]
                best = np.maximum(kept[0], kept[1])
                run[off] = np.where(up, above, below)
                rank[off] = np.where(up, self.starts[above], self.ends[below])
                place[off] = np.where(up, self.first[above], self.last[below])
                matched[off] = np.minimum(matched[off], best)
            found = (letter > 0) & (matched >= 0)
            rank = np.where(found, self.target[run] + rank - self.starts[run], 0)
            place = np.where(found, place - 1, self.first[0])
            matched = np.where(found, matched + 1, 0)
            lengths[:, column] = matched
            if len(long := np.flatnonzero(matched >= self.length)):
                owners[long, column] = self.owners[np.searchsorted(self.groups, rank[long], "right") - 1]
        return lengths, owners
