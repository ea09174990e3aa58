"""Epsilon grid order for unit vectors (Böhm, Braunmüller, Krebs and Kriegel, 2001) and its task-local similarity join.

Unit vectors with cosine similarity of at least c are at most epsilon = sqrt(2 - 2c) apart. Sorting by cell in a grid of
that width places nearby vectors in a small number of intervals. Two intervals need no pairwise comparison if their
bounding boxes on the grid axes are more than epsilon apart, or if their bounding balls prove that every pair matches.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations_with_replacement, product
from typing import NamedTuple, Self

import numpy as np

# Margin by which a bound must clear epsilon, so that rounding error cannot misclassify a pair.
TOLERANCE = 1e-7
# Maximum interval size to compare with a single matrix multiplication.
LEAF_ROWS = 256
# Break ties within a cell using progressively finer grids, which keeps dense clusters together.
_REFINEMENTS = (1, 2, 4)


@dataclass(frozen=True)
class Grid:
    """A grid on orthonormal `axes` (one per column) for finding pairs with similarity of at least `cosine`."""

    cosine: float
    origin: np.ndarray
    axes: np.ndarray

    @property
    def epsilon(self) -> float:
        """The maximum distance between linked unit vectors, which is also the cell width."""
        return math.sqrt(2 - 2 * self.cosine)

    def coordinates(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Project unit vectors onto the grid axes. The projection never increases distances."""
        return (unit_vectors - self.origin) @ self.axes

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the cell indices that form each vector's sort key."""
        scaled = self.coordinates(unit_vectors) / self.epsilon
        return np.hstack([np.floor(scaled * factor) for factor in _REFINEMENTS]).astype(
            np.int32
        )


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to a magnitude near 1 by a power of two. This is exact and keeps squared values in range."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length."""
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Bounds(NamedTuple):
    """An interval's bounding box on the grid axes and its bounding ball in the full vector space."""

    low: np.ndarray
    high: np.ndarray
    centre: np.ndarray
    radius: float

    @classmethod
    def around(
        cls,
        low: np.ndarray,
        high: np.ndarray,
        centre: np.ndarray,
        radius: np.ndarray | float,
    ) -> Self:
        """Merge multiple bounds, one per row, into bounds that enclose them all."""
        centroid = centre.mean(axis=0)
        return cls(
            low.min(axis=0),
            high.max(axis=0),
            centroid,
            (np.linalg.norm(centre - centroid, axis=1) + radius).max(),
        )

    def nearest(self, other: Self) -> float:
        """Return a lower bound on the distance between vectors of the two intervals."""
        return np.linalg.norm(
            np.maximum(np.maximum(self.low - other.high, other.low - self.high), 0)
        )

    def farthest(self, other: Self) -> float:
        """Return an upper bound on the distance between vectors of the two intervals."""
        return np.linalg.norm(self.centre - other.centre) + self.radius + other.radius


class _Interval:
    """A contiguous range of `rows` in a sorted sequence."""

    def __init__(
        self, unit_vectors: np.ndarray, points: np.ndarray, rows: np.ndarray
    ) -> None:
        self._parts = unit_vectors, points, rows
        self.rows = rows
        self.bounds = Bounds.around(points, points, unit_vectors, 0)

    @cached_property
    def halves(self) -> list["_Interval"]:
        if len(self.rows) <= LEAF_ROWS:
            return [self]
        return list(
            map(_Interval, *[np.array_split(array, 2) for array in self._parts])
        )

    @cached_property
    def rough_units(self) -> np.ndarray:
        return self._parts[0].astype(np.float32)


class BlockJoin:
    """Similarity join over intervals of weighted vectors, without materialising the matching pairs.

    `links` accumulates each vector's total neighbour weight, and `roots` identifies its connected component.
    """

    def __init__(self, grid: Grid, vectors: np.ndarray, weights: np.ndarray) -> None:
        self._grid = grid
        self._vectors = rescale_vectors(vectors)
        self._weights = weights
        self._squares = (self._vectors**2).sum(axis=1)
        self._parents = np.arange(len(vectors))
        self.links = np.zeros(len(vectors), np.int64)
        self.compared = 0

    def interval(self, rows: np.ndarray) -> _Interval:
        """Build an interval from row indices given in grid order."""
        unit_vectors = normalise_vectors(self._vectors[rows])
        return _Interval(unit_vectors, self._grid.coordinates(unit_vectors), rows)

    def join(self, interval: _Interval, other: _Interval) -> None:
        """Find the links between two disjoint intervals. Pass the same interval twice for a self-join."""
        if interval.bounds.nearest(other.bounds) > self._grid.epsilon + TOLERANCE:
            return
        if interval.bounds.farthest(other.bounds) < self._grid.epsilon - TOLERANCE:
            self._link_all(interval.rows, other.rows)
        elif max(len(interval.rows), len(other.rows)) <= LEAF_ROWS:
            self._compare(interval, other)
        else:
            pairs = (
                combinations_with_replacement(interval.halves, 2)
                if interval is other
                else product(interval.halves, other.halves)
            )
            for pair in pairs:
                self.join(*pair)

    def roots(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's union-find root, which is the smallest index in its connected component."""
        roots = self._parents[rows]
        while ((parents := self._parents[roots]) != roots).any():
            self._parents[rows] = roots = parents
        return roots

    def _link_all(self, rows: np.ndarray, other_rows: np.ndarray) -> None:
        self.links[rows] += self._weights[other_rows].sum()
        self.links[other_rows] += (
            -self._weights[rows] if rows is other_rows else self._weights[rows].sum()
        )
        all_rows = np.concatenate([rows, other_rows])
        self._unite(all_rows, np.full_like(all_rows, rows[0]))

    def _compare(self, interval: _Interval, other: _Interval) -> None:
        """Prefilter in single precision with a margin for rounding error, then verify candidates in double precision."""
        self.compared += len(interval.rows) * len(other.rows)
        error_margin = (self._vectors.shape[1] + 4) * float(np.finfo(np.float32).eps)
        is_candidate = (
            interval.rough_units @ other.rough_units.T
            >= self._grid.cosine - error_margin
        )
        if interval is other:
            is_candidate = np.triu(is_candidate, 1)
        if not is_candidate.any():
            return
        rows = interval.rows[is_candidate.any(axis=1)]
        other_rows = other.rows[is_candidate.any(axis=0)]
        norm_products = np.sqrt(
            np.outer(self._squares[rows], self._squares[other_rows])
        )
        linked = (
            self._vectors[rows] @ self._vectors[other_rows].T / norm_products
            >= self._grid.cosine
        )
        if interval is other:
            linked &= rows[:, None] < other_rows
        self.links[rows] += linked @ self._weights[other_rows]
        self.links[other_rows] += self._weights[rows] @ linked
        row_idx, col_idx = np.nonzero(
            linked & (self.roots(rows)[:, None] != self.roots(other_rows))
        )
        self._unite(rows[row_idx], other_rows[col_idx])

    def _unite(self, rows: np.ndarray, other_rows: np.ndarray) -> None:
        while len(rows):
            rows, other_rows = np.sort(
                [self.roots(rows), self.roots(other_rows)], axis=0
            )
            np.minimum.at(self._parents, other_rows, rows)
            rows, other_rows = rows[rows != other_rows], other_rows[rows != other_rows]
