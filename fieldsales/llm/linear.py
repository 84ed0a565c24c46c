"""Sparse logistic regression on a bounded sample, and additive scores for texts.

A row is the set of 64-bit hashes of its features.  Models keep only features
seen in several sample rows, so a model's size is bounded by the sample's.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

import numpy as np
import xxhash


@dataclass
class Model:
    bias: float = 0.0
    weights: dict[int, float] = field(default_factory=dict)


def hash_features(names: Iterable[bytes]) -> list[int]:
    return [xxhash.xxh64_intdigest(n) for n in names]


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def find_places(names: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Places in the sorted ``names`` of those features that it holds."""
    if not len(names):
        return np.array([], np.int32)
    at = np.minimum(np.searchsorted(names, features), len(names) - 1)
    return at[names[at] == features].astype(np.int32)


def fit(rows: list[np.ndarray], labels: np.ndarray, min_rows: int = 4, **options) -> Model:
    """Fit a model to 0/1 labels on the features that at least ``min_rows`` rows have."""
    names, seen = np.unique(np.concatenate([*rows, np.array([], np.uint64)]), return_counts=True)
    names = names[seen >= min_rows]
    return fit_places(names, [find_places(names, r) for r in rows], labels, **options)


def _flat(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and places of all entries."""
    return (np.repeat(np.arange(len(rows)), [len(r) for r in rows]),
            np.concatenate([*rows, np.array([], np.int32)]))


def fit_places(names: np.ndarray, rows: list[np.ndarray], labels: np.ndarray,
               changes: list[tuple[np.ndarray, np.ndarray]] = (), keep_equal: float = 1.0, only_adds: bool = False,
               epochs: int = 12, rate: float = 0.3, sparse: float = 2e-4, seed: int = 5) -> Model:
    """Fit a model to rows that list the places of their features in ``names``.

    ``changes`` holds (places lost, places gained) of rows rewritten in a way that
    must not matter; ``keep_equal`` weighs the squared change of their scores.
    With ``only_adds``, no feature speaks against label 1.  With labels of one
    kind only, every score is that label's share.
    """
    labels = np.asarray(labels, float)
    if not 0 < labels.sum() < len(labels):
        return Model(bias=8.0 if len(labels) and labels.all() else -8.0)
    lost, gained = (_flat([c[i] for c in changes]) for i in (0, 1))
    change_row, change_column = np.concatenate([lost[0], gained[0]]).astype(int), np.concatenate([lost[1], gained[1]])
    sign = np.repeat([-1.0, 1.0], [len(lost[0]), len(gained[0])])

    rng, n = np.random.default_rng(seed), len(names)
    weights, bias, past, past_bias = np.zeros(n), 0.0, np.full(n, 1e-8), 1e-8
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 256)):
            within, at = _flat([rows[i] for i in batch])
            error = sigmoid(bias + np.bincount(within, weights[at], len(batch))) - labels[batch]
            slope = np.bincount(at, error[within], n) / len(batch)
            if len(change_row):
                moved = np.bincount(change_row, sign * weights[change_column])
                slope += 2 * keep_equal * np.bincount(change_column, sign * moved[change_row], n) / len(moved)
            past += slope ** 2
            step = rate / np.sqrt(past)
            weights -= step * slope
            weights = np.sign(weights) * np.maximum(0, np.abs(weights) - step * sparse)
            if only_adds:
                weights = np.maximum(0, weights)
            past_bias += error.mean() ** 2
            bias -= rate * error.mean() / np.sqrt(past_bias)
    used = np.nonzero(weights)[0]
    return Model(float(bias), dict(zip(names[used].tolist(), weights[used].tolist())))


class WordScores(dict):
    """Weight of each word: the sum over its features.  Words are worked out once and forgotten when too many."""

    def __init__(self, model: Model, features: Callable[[bytes], Iterable[bytes]], most: int = 500_000):
        super().__init__()
        self._weights, self._features, self._most = model.weights, features, most

    def __missing__(self, word: bytes) -> float:
        if len(self) >= self._most:
            self.clear()
        score = self[word] = sum(self._weights.get(h, 0.0) for h in hash_features(self._features(word)))
        return score
