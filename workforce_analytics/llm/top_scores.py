"""The best results of many queries, kept while scores arrive piece by piece."""

from __future__ import annotations

import numpy as np


class TopScores:
    """Up to ``k`` highest scores of each query, equal ones by smaller id; scores below ``floor`` don't count."""

    def __init__(self, n_queries: int, k: int, floor: int):
        self.k = k
        self.least = np.full(n_queries, floor, np.int64)  # what a further score must reach
        self.query, self.score, self.id = (np.empty(0, np.int64) for _ in range(3))

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in a matrix of scores, ``queries`` by ``ids``."""
        least = self.least[queries]
        if scores.shape[1] > self.k:
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        row, column = np.nonzero(scores >= least[:, None])
        if not len(row):
            return
        query = np.concatenate((self.query, queries[row]))
        score = np.concatenate((self.score, scores[row, column]))
        found = np.concatenate((self.id, ids[column]))
        order = np.lexsort((found, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = order[rank < self.k]
        self.query, self.score, self.id = query[rank < self.k], score[best], found[best]
        full = rank == self.k - 1
        self.least[query[full]] = score[order[full]]
