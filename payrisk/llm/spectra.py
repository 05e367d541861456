"""The spectrum of a covariance, kept up to date vector by vector.

A spectrum is the count and mean of the vectors so far and the eigenvalues and -vectors of
their scatter (covariance times count). One more vector, or one direction of another
spectrum, changes the scatter by a rank-one term; the new eigenvalues are the roots of
the secular equation. Directions that the term does not touch, and all but one of equal
eigenvalues, are left out of it (deflation).
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def secular_roots(d: np.ndarray, z2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of 1 + sum(z2 / (d - x)) for rising ``d`` and positive ``z2``, each as (nearest pole, distance).

    Root i lies between d[i] and d[i + 1], the last one within sum(z2) above d[-1].
    """
    rows, total = np.arange(len(d)), z2.sum()
    above = np.append(d[1:], d[-1] + total)
    right = 1 + (z2 / (d - (d + above)[:, None] / 2)).sum(axis=1) < 0
    right[-1] = False
    pole = rows + right
    gap = d - d[pole][:, None]
    half = (above - d) / 2
    low, high = np.where(right, -half, 0.0), np.where(right, 0.0, half)
    high[-1] = total
    x = (low + high) / 2
    # The poles to either side, as seen from the nearest one; the last root has none above it.
    left = gap[rows, rows]
    beyond = np.append(gap[rows[:-1], rows[1:]], 2 * total)
    lower = rows <= rows[:, None]
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        for _ in range(60):
            inverse = 1 / (gap - x[:, None])
            slope = inverse * inverse
            value = 1 + inverse @ z2
            low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
            # Each side's sum is matched in value and slope by one pole; the root of the two comes next.
            t = slope @ z2
            slope *= lower
            s = slope @ z2
            t -= s
            t[-1] = 0.0
            before, after = left - x, beyond - x
            c = value - s * before - t * after
            p, q = s * before * before, t * after * after
            b = c * (before + after) + p + q
            e = c * before * after + p * after + q * before
            root = np.sqrt(np.maximum(b * b - 4 * c * e, 0.0))
            new = x + np.where(b > 0, 2 * e / (b + root), (b - root) / (2 * c))
            # Steps shrink quadratically: after one this small, the next would not be seen.
            near = np.abs(new - x) <= 1e-8 * np.abs(x)
            x = np.where(near | (new > low) & (new < high), new, (low + high) / 2)
            if near.all():
                break
    return pole, x


class Spectrum:
    """``n`` vectors with ``mean``; their scatter is vectors @ diag(values) @ vectors.T, values rising."""

    def __init__(self, n: int, mean: np.ndarray, values: np.ndarray, vectors: np.ndarray):
        self.n, self.mean, self.values, self.vectors = n, mean, values, vectors

    @classmethod
    def empty(cls, dimensions: int) -> "Spectrum":
        return cls(0, np.zeros(dimensions), np.zeros(dimensions), np.eye(dimensions))

    def _add_term(self, v: np.ndarray) -> None:
        """Add the outer product of ``v`` with itself to the scatter."""
        d, u = self.values, self.vectors
        z = v @ u
        size = z @ z
        if size == 0:
            return
        near = 8 * EPS * (d[-1] + size)
        # Equal eigenvalues: turn their directions so that only one of them meets v.
        group = np.flatnonzero(np.diff(d) <= near)
        if len(group):
            u, d = u.copy(), d.copy()
            for block in np.split(group, np.flatnonzero(np.diff(group) > 1) + 1):
                a, b = block[0], block[-1] + 2
                w = z[a:b].copy()
                norm = np.sqrt(w @ w)
                if norm > 0:
                    w[-1] += np.copysign(norm, w[-1])
                    u[:, a:b] -= np.outer(u[:, a:b] @ w, 2 / (w @ w) * w)
                    z[a:b - 1], z[b - 1] = 0.0, -np.copysign(norm, z[b - 1])
                d[a:b] = d[a:b].mean()
        met = np.flatnonzero(np.abs(z) * np.sqrt(size) > near)
        if not len(met):
            return
        dm, zm = d[met], z[met]
        pole, x = secular_roots(dm, zm * zm)
        # Distances of every root to every pole, without cancellation.
        apart = (dm - dm[pole][:, None]) - x[:, None]
        # The term for which these roots are exact keeps the vectors orthogonal.
        ratio = -apart / np.where(np.eye(len(dm), dtype=bool), 1.0, dm - dm[:, None])
        exact = np.sqrt(np.abs(np.prod(ratio, axis=0)))
        q = np.copysign(exact, zm) / apart
        q /= np.sqrt((q * q).sum(axis=1))[:, None]
        values, vectors = d.copy(), u.copy()
        values[met] = dm[pole] + x
        vectors[:, met] = u[:, met] @ q.T
        order = np.argsort(values, kind="stable")
        self.values, self.vectors = values[order], vectors[:, order]

    def add(self, x: np.ndarray) -> None:
        """Take in one more vector."""
        apart = x - self.mean
        self._add_term(apart * np.sqrt(self.n / (self.n + 1)))
        self.n += 1
        self.mean = self.mean + apart / self.n

    def merge(self, other: "Spectrum") -> None:
        """Take in all vectors of ``other``, one of its directions after the other."""
        if not other.n:
            return
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self._add_term(np.sqrt(value) * vector)
        n, apart = self.n + other.n, other.mean - self.mean
        self._add_term(apart * np.sqrt(self.n * other.n / n))
        self.mean = self.mean + apart * (other.n / n)
        self.n = n
