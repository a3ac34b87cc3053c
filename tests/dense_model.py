"""Brute-force, dense-matrix reference implementation of the factor model and its evaluation."""

import math
from collections import defaultdict

import numpy as np


class DenseModel:
    def __init__(self, ratings, n_factors=50):
        self.visitors, self.items = (
            sorted({row[axis] for row in ratings}) for axis in (0, 1)
        )
        self.row = {visitor: i for i, visitor in enumerate(self.visitors)}
        self.col = {item: i for i, item in enumerate(self.items)}
        self.matrix = np.zeros((len(self.visitors), len(self.items)))
        for visitor, item, rating, *_ in ratings:
            self.matrix[self.row[visitor], self.col[item]] = rating
        rank = min(n_factors, min(self.matrix.shape) - 1)
        u, sigmas, vt = np.linalg.svd(self.matrix, full_matrices=False)
        self.sigmas = np.where(sigmas < sigmas[0] * 1e-6, 0, sigmas)[:rank]
        self.scores = u[:, :rank] * self.sigmas @ vt[:rank]

    def score(self, visitor, item):
        return self.scores[self.row[visitor], self.col[item]]

    def top_ten(self, visitor, seen):
        ranked_indices = np.argsort(-self.scores[self.row[visitor]], kind="stable")
        return [self.items[i] for i in ranked_indices if self.items[i] not in seen][:10]


def items_by_visitor(ratings, *splits):
    items = defaultdict(set)
    for visitor, item, _, split in ratings:
        if split in splits:
            items[visitor].add(item)
    return items


def mean_metrics(model, ratings):
    """Return the number of evaluated visitors and mean precision@10, recall@10 and NDCG@10."""
    train = items_by_visitor(ratings, "train")
    results = []
    gains = [1 / math.log2(rank + 1) for rank in range(1, 11)]
    for visitor, relevant in items_by_visitor(ratings, "test").items():
        if visitor in model.row:
            ranked = zip(model.top_ten(visitor, train[visitor]), gains)
            hits = [gain for item, gain in ranked if item in relevant]
            ndcg = sum(hits) / sum(gains[: len(relevant)])
            results.append((len(hits) / 10, len(hits) / len(relevant), ndcg))
    return len(results), np.mean(results, axis=0).tolist()
