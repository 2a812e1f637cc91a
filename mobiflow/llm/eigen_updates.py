"""Eigendecomposition of a scatter matrix, kept current while vectors arrive.

A :class:`Spectrum` holds the eigenvalues and eigenvectors of the sum of
``(x - mean)(x - mean)'`` over the vectors seen so far.  One more vector changes
that sum by a rank-one term, after which the new eigenvalues are the roots of
the secular equation

    1 + rho * sum(z[i]**2 / (old[i] - new)) = 0

with one root between any two neighbouring old values.  Directions that the
term does not touch, and all but one of those with equal old values, keep
their eigenvalue (deflation).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_EPS = np.finfo(float).eps


def _roots(old: np.ndarray, z2: np.ndarray, rho: float) -> np.ndarray:
    """Gaps ``old[i] - new[j]`` (row j, column i) for the roots of the secular equation.

    ``old`` rises strictly and no ``z2`` is zero.  Each root is sought from the
    nearer of its two neighbours, which keeps small gaps exact, by a rational
    curve through both neighbours; a step out of the root's bracket halves it.
    """
    k = len(old)
    width = np.append(np.diff(old), rho * z2.sum())
    gaps = old[None, :] - old[:, None]
    middle = 1 / rho + (z2 / (gaps - width[:, None] / 2)).sum(axis=1)
    right = (middle < 0) & (np.arange(k) < k - 1)  # the root lies nearer to the neighbour above
    gaps[right] -= width[right, None]
    low = np.where(right, -width / 2, np.where(middle < 0, width / 2, 0.0))
    high = np.where(right, 0.0, np.where(middle < 0, width, width / 2))
    root = (low + high) / 2
    rows, ones = np.arange(k), np.ones(k)
    below = np.tri(k)
    after = np.minimum(rows + 1, k - 1)
    for _ in range(60):
        delta = gaps - root[:, None]
        terms = z2 / delta
        value = 1 / rho + terms @ ones
        terms /= delta
        slope = terms @ ones
        left, up = delta[rows, rows], delta[rows, after]
        up[-1] = left[-1] + width[-1]
        low, high = np.where(value < 0, root, low), np.where(value < 0, high, root)
        slope_below = (terms * below) @ ones
        a = (left + up) * value - left * up * slope
        b = left * up * value
        c = value - left * slope_below - up * (slope - slope_below)
        spread = np.sqrt(np.abs(a * a - 4 * b * c))
        step = np.where(a <= 0, (a - spread) / (2 * c), 2 * b / (a + spread))
        moved = root + step
        moved = np.where((moved >= low) & (moved <= high), moved, (low + high) / 2)
        done = np.abs(moved - root) <= 1e-8 * np.abs(root)  # the error left is about the square of the last step
        root = moved
        if done.all():
            break
    return gaps - root[:, None]


@dataclass
class Spectrum:
    """Vectors seen (``n``), their exact sums, and the rising eigenvalues and eigenvectors (columns) of their scatter."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def add(self, x: np.ndarray) -> None:
        """Take in one more vector of integers."""
        if self.n:
            self._update(self.n / (self.n + 1), x - self.sums / self.n)
        self.n += 1
        self.sums = self.sums + x

    def merge(self, other: Spectrum) -> None:
        """Take in all vectors of another spectrum, by one update for each of its directions and one for the means."""
        if self.n and other.n:
            self._update(self.n * other.n / (self.n + other.n), other.sums / other.n - self.sums / self.n)
        for value, vector in zip(other.values, other.vectors.T, strict=True):
            self._update(value, vector)
        self.n += other.n
        self.sums = self.sums + other.sums

    def _update(self, rho: float, v: np.ndarray) -> None:
        """Add ``rho * v v'`` to the scatter."""
        z = v @ self.vectors
        length2 = z @ z
        rho = rho * length2
        if rho <= 0:
            return
        z /= np.sqrt(length2)
        tolerance = 8 * _EPS * max(self.values[-1], rho)
        moving = np.flatnonzero(np.abs(z) * rho > tolerance)
        if (np.diff(self.values[moving]) * np.abs(z[moving[1:]] * z[moving[:-1]]) <= tolerance).any():
            self._turn_equal(z, moving, tolerance)
            moving = moving[np.abs(z[moving]) * rho > tolerance]
        if len(moving) == 0:
            return
        old, part = self.values[moving], z[moving]
        with np.errstate(divide="ignore", invalid="ignore"):
            gaps = _roots(old, part * part, rho)
        # Weights for which these roots are exact make the new vectors orthogonal, however close the roots lie.
        ratio = gaps / (old[None, :] - old[:, None] + np.eye(len(old)))
        weights = np.copysign(np.sqrt(np.abs(np.prod(ratio, axis=0))), part)
        turned = (weights / gaps).T
        turned /= np.sqrt((turned * turned).sum(axis=0))
        self.vectors[:, moving] = self.vectors[:, moving] @ turned
        self.values[moving] = old - np.diagonal(gaps)
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def _turn_equal(self, z: np.ndarray, moving: np.ndarray, tolerance: float) -> None:
        """Turn directions with nearly equal eigenvalues so that only the last of them has a part in ``z``."""
        for i, k in zip(moving[:-1], moving[1:], strict=True):
            length = np.hypot(z[i], z[k])
            cos, sin = z[k] / length, z[i] / length
            if (self.values[k] - self.values[i]) * abs(cos * sin) > tolerance:
                continue
            first, second = self.vectors[:, i].copy(), self.vectors[:, k]
            self.vectors[:, i], self.vectors[:, k] = cos * first - sin * second, sin * first + cos * second
            low, high = self.values[i], self.values[k]
            self.values[i], self.values[k] = cos**2 * low + sin**2 * high, sin**2 * low + cos**2 * high
            z[i], z[k] = 0.0, length
