"""Suffix arrays over the words of many texts, searched for many phrases at once."""

from __future__ import annotations

import numpy as np


class SuffixArray:
    """All suffixes of the texts in order of their first ``depth`` words.

    Words are compared by their hashes, and a suffix ends with its text. ``bounds`` says where each text begins.
    """

    def __init__(self, words: np.ndarray, bounds: np.ndarray, depth: int):
        self.words = words
        self.end = np.repeat(bounds[1:], np.diff(bounds))  # where the text of each position ends
        self.order = np.argsort(words)
        rank, known = self._ranks(words), 1
        while known < depth:  # ranks by the first words give the ranks by twice as many
            step = min(known, depth - known)
            rest = np.zeros(len(words), np.int64)
            rest[:-step] = rank[step:]
            rest[np.arange(step, len(words) + step) >= self.end] = 0
            both = rank * (len(words) + 1) + rest
            self.order = np.argsort(both)
            rank, known = self._ranks(both), known + step

    def _ranks(self, values: np.ndarray) -> np.ndarray:
        """Rank of each value from 1, equal ones sharing theirs, given their order."""
        inner = values[self.order]
        ranks = np.empty(len(values), np.int64)
        ranks[self.order] = np.cumsum(np.concatenate([[True], inner[1:] != inner[:-1]])[: len(inner)])
        return ranks

    def _before(self, at: np.ndarray, phrases: np.ndarray, sizes: np.ndarray, past: bool) -> np.ndarray:
        """Whether the suffix at each position sorts before its phrase; one that begins with it does if ``past``."""
        before = np.full(len(at), past)
        live = np.arange(len(at))
        for column in range(phrases.shape[1]):
            live = live[sizes[live] > column]
            if not len(live):
                break
            spot = at[live] + column
            ended = spot >= self.end[at[live]]
            word, wanted = self.words[np.where(ended, 0, spot)], phrases[live, column]
            differs = ended | (word != wanted)
            before[live[differs]] = (ended | (word < wanted))[differs]
            live = live[~differs]
        return before

    def find(self, phrases: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The stretch of ``order`` whose suffixes begin with each phrase: its first ``sizes`` words, ``depth`` at most."""
        found = []
        for past in (False, True):
            low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.words))
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) // 2
                before = self._before(self.order[middle], phrases[open_], sizes[open_], past)
                low[open_[before]] = middle[before] + 1
                high[open_[~before]] = middle[~before]
            found.append(low)
        return found[0], found[1]
