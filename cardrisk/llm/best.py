"""The best-scored rows of many groups, kept while a task reads its rows."""

from __future__ import annotations

import numpy as np

_INT64 = np.iinfo(np.int64)


class Best:
    """The ``k`` best rows of each of ``n_groups`` groups so far: highest score first, equal scores by smaller id.

    ``least`` is the score that a row must reach to enter a group, and never falls.
    """

    def __init__(self, n_groups: int, k: int, least: np.ndarray | None = None):
        self.k = k
        self.group, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.full(n_groups, _INT64.min) if least is None else least.astype(np.int64)
        self._last_id = np.full(n_groups, _INT64.max)

    def add(self, group: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> None:
        """Take in rows; those that are not among their group's best are forgotten."""
        least = self.least[group]
        better = (score > least) | ((score == least) & (row_id <= self._last_id[group]))
        if not better.any():
            return
        group = np.concatenate([self.group, group[better]])
        score = np.concatenate([self.score, score[better]])
        row_id = np.concatenate([self.id, row_id[better]])
        order = np.lexsort((row_id, -score, group))
        place = np.arange(len(order)) - np.searchsorted(group[order], group[order])
        kept = order[place < self.k]
        self.group, self.score, self.id = group[kept], score[kept], row_id[kept]
        last = order[place == self.k - 1]
        self.least[group[last]] = score[last]
        self._last_id[group[last]] = row_id[last]
