"""A linear-chain conditional random field with two labels, fitted with NumPy.

Label 1 of an item scores ``features @ weights``, label 0 scores nothing, and
each pair of neighbouring labels scores ``moves[before, after]``. ``fit``
maximises the conditional likelihood of labelled sequences by gradient steps
over forward and backward sums; ``decode`` finds the best labels of a sequence
(Viterbi).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ChainModel:
    weights: np.ndarray
    moves: np.ndarray

    def decode(self, scores: Sequence[float]) -> list[int]:
        """The best labels for items whose label 1 scores ``scores``; a tie goes to label 1."""
        (a00, a01), (a10, a11) = self.moves.tolist()
        best0 = best1 = 0.0
        back = []
        for i, score in enumerate(scores):
            if i:
                to0, to1 = best1 + a10 >= best0 + a00, best1 + a11 >= best0 + a01
                back.append((to0, to1))
                best0, best1 = (
                    best1 + a10 if to0 else best0 + a00,
                    (best1 + a11 if to1 else best0 + a01) + score,
                )
            else:
                best1 = score
        if not len(scores):
            return []
        labels = [int(best1 >= best0)]
        for step in reversed(back):
            labels.append(int(step[labels[-1]]))
        return labels[::-1]


def _expectations(scores, moves, mask):
    """Label-1 probabilities and expected pair counts of padded sequences.

    Forward and backward sums are scaled to 1 at each item, so that long
    sequences stay in range.
    """
    n, length = scores.shape
    items = np.stack([np.ones_like(scores), np.exp(np.clip(scores, -30, 30))], axis=2)
    step = np.exp(np.clip(moves, -30, 30))
    ahead, behind = np.full((n, length, 2), 0.5), np.full((n, length, 2), 0.5)
    ahead[:, 0] = items[:, 0] / items[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        x = (ahead[:, t - 1] @ step) * items[:, t]
        ahead[:, t] = x / x.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(length - 2, -1, -1):
        on = mask[:, t + 1]
        right = items[:, t + 1] * behind[:, t + 1]
        joint = ahead[on, t, :, None] * step * right[on, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        x = right @ step.T
        behind[:, t] = np.where(on[:, None], x / x.sum(axis=1, keepdims=True), 0.5)
    both = ahead * behind
    return both[:, :, 1] / both.sum(axis=2) * mask, pairs


def fit(
    sequences: Sequence[np.ndarray],
    labels: Sequence[np.ndarray],
    steps: int = 300,
    rate: float = 0.1,
    penalty: float = 1e-3,
) -> ChainModel:
    """Fit the model to sequences of feature rows and their 0/1 labels."""
    width, length = sequences[0].shape[1], max(map(len, sequences))
    x = np.zeros((len(sequences), length, width))
    y = np.zeros((len(sequences), length))
    mask = np.zeros((len(sequences), length), dtype=bool)
    for i, (rows, marks) in enumerate(zip(sequences, labels, strict=True)):
        x[i, : len(rows)], y[i, : len(rows)], mask[i, : len(rows)] = rows, marks, True
    both = mask[:, 1:]
    seen = np.array(
        [
            [((y[:, :-1] == a) & (y[:, 1:] == b) & both).sum() for b in (0, 1)]
            for a in (0, 1)
        ],
        dtype=float,
    )
    theta = np.zeros(width + 4)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        ones, pairs = _expectations(x @ theta[:width], theta[width:].reshape(2, 2), mask)
        slope = np.concatenate(
            [np.tensordot((y - ones) * mask, x, axes=2), (seen - pairs).ravel()]
        ) / mask.sum() - penalty * theta
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        theta += rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return ChainModel(theta[:width], theta[width:].reshape(2, 2))
