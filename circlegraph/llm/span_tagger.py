"""A linear-chain conditional random field with two tags, over coded tokens.

Tokens come as small whole numbers: 0 for an ordinary token, higher for
tokens with more evidence. Tag 1 marks an offending token. Sequences have
``LENGTH`` tokens; shorter ones are filled up with ordinary tokens.
"""

from __future__ import annotations

import numpy as np

LENGTH = 64
LEVELS = 8


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class SpanTagger:
    """Weights: one per evidence level, one for evidence beside a token, and the changes 0-1, 1-0, 1-1 of tag."""

    def __init__(self) -> None:
        self.weights = np.zeros(LEVELS + 4)
        self.weights[0] = -3

    def _emission(self, codes: np.ndarray) -> np.ndarray:
        return self.weights[codes] + self.weights[LEVELS] * self._beside(codes)

    @staticmethod
    def _beside(codes: np.ndarray) -> np.ndarray:
        some = (codes > 0).astype(float)
        out = np.zeros(codes.shape)
        out[:, 1:] += some[:, :-1]
        out[:, :-1] += some[:, 1:]
        return out

    def _forward_backward(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Marginals of tag 1, and the mean number of each change of tag per sequence."""
        n, length = codes.shape
        lift = np.exp(np.clip(self._emission(codes), -30, 30))
        to1, to0, stay = np.exp(self.weights[LEVELS + 1 :])
        ahead = np.empty((length, n, 2))
        a0, a1 = np.ones(n), np.zeros(n)  # every sequence starts beside an ordinary token
        for t in range(length):
            b0, b1 = a0 + a1 * to0, (a0 * to1 + a1 * stay) * lift[:, t]
            total = b0 + b1
            a0, a1 = b0 / total, b1 / total
            ahead[t, :, 0], ahead[t, :, 1] = a0, a1
        ones = np.empty((n, length))
        moves = np.zeros((n, 3))
        c0, c1 = np.ones(n), np.ones(n)
        for t in range(length - 1, -1, -1):
            p0, p1 = ahead[t, :, 0] * c0, ahead[t, :, 1] * c1
            ones[:, t] = p1 / (p0 + p1)
            e1 = lift[:, t] * c1
            before0, before1 = (ahead[t - 1, :, 0], ahead[t - 1, :, 1]) if t else (np.ones(n), np.zeros(n))
            pairs = before0 * c0, before0 * to1 * e1, before1 * to0 * c0, before1 * stay * e1
            total = sum(pairs)
            for k in range(3):
                moves[:, k] += pairs[k + 1] / total
            c0, c1 = c0 + to1 * e1, to0 * c0 + stay * e1
            total = c0 + c1
            c0, c1 = c0 / total, c1 / total
        return ones, moves

    def marginals(self, codes: np.ndarray) -> np.ndarray:
        return self._forward_backward(codes)[0]

    def fit(self, codes: np.ndarray, tags: np.ndarray, counts: np.ndarray, steps: int = 200) -> SpanTagger:
        """Maximise the likelihood of ``tags``; ``counts`` says how often each sequence occurs."""
        each = counts / counts.sum()
        beside = self._beside(codes)
        before = np.concatenate([np.zeros((len(tags), 1), tags.dtype), tags[:, :-1]], axis=1)
        seen = np.column_stack([((before == a) & (tags == b)).sum(axis=1) for a, b in ((0, 1), (1, 0), (1, 1))])
        mean, square = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for step in range(1, steps + 1):
            ones, moves = self._forward_backward(codes)
            rest = (tags - ones) * each[:, None]
            slope = np.concatenate([
                np.bincount(codes.ravel(), rest.ravel(), LEVELS), [(rest * beside).sum()], each @ (seen - moves)])
            slope -= 1e-4 * self.weights
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            self.weights += 0.2 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        return self
