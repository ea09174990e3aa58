"""Multi-probe LSH: hash tables of p-stable projections and their query probe sequences (Lv et al., 2007).

Each table projects a point onto a few Gaussian directions and quantizes each projection into equal-width slots, which
together identify the bucket. A neighbour outside the query's bucket most likely crossed a slot boundary near the query,
so the other buckets are probed in order of the sum of squared distances to the crossed boundaries.

Maximum inner product search reduces to nearest neighbour search by lifting onto a sphere (Neyshabur and Srebro, 2015).
"""

import heapq
from dataclasses import dataclass
from typing import Self

import numpy as np

# Quantization width for points on the unit sphere.
SLOT_WIDTH = 3.0
# Default number of candidate buckets to probe per table, including the query's own bucket.
NUM_PERTURBATIONS = 256


def perturbation_sets(projections: int, max_sets: int) -> np.ndarray:
    """Return the sets of boundaries most likely to be crossed on average, best first, as rows of 0/1 indicators.

    Column j is the query's j-th nearest boundary. The j-th nearest and j-th farthest boundaries are opposite ends of
    the same slot, so no set contains both.
    """
    num_boundaries = 2 * projections
    expected_scores = ((np.arange(num_boundaries) + 1) / (num_boundaries + 1)) ** 2
    sets = [()]
    heap = [(expected_scores[0], (0,))] if projections else []
    while heap and len(sets) < max_sets:
        _, crossed = heapq.heappop(heap)
        if not any(num_boundaries - 1 - boundary in crossed for boundary in crossed):
            sets.append(crossed)
        if (next_boundary := crossed[-1] + 1) < num_boundaries:
            for successor in (
                (*crossed[:-1], next_boundary),
                (*crossed, next_boundary),
            ):
                heapq.heappush(
                    heap, (expected_scores[list(successor)].sum(), successor)
                )
    return np.array(
        [np.isin(np.arange(num_boundaries), crossed) for crossed in sets], np.int64
    )


@dataclass(frozen=True)
class LshTables:
    """Random parameters of the LSH tables. `radius` is the maximum norm of the indexed points.

    A bucket id is the table's salt plus the dot product of its slots and `strides`, modulo 2^64, so crossing a
    boundary adds or subtracts one stride.
    """

    radius: float
    directions: np.ndarray
    shifts: np.ndarray
    strides: np.ndarray
    salts: np.ndarray
    perturbations: np.ndarray

    @classmethod
    def draw(
        cls,
        dimensions: int,
        radius: float,
        tables: int,
        projections: int,
        seed: int,
        num_perturbations: int = NUM_PERTURBATIONS,
    ) -> Self:
        """Generate random tables. With zero projections each table has a single bucket, so the search is exact."""
        rng = np.random.default_rng(seed)
        directions = rng.standard_normal((dimensions + 1, tables, projections))
        shifts = rng.random((tables, projections))
        strides = rng.integers(2**63, size=(tables, projections))
        salts = rng.integers(2**63, size=tables)
        return cls(
            radius,
            directions,
            shifts,
            strides,
            salts,
            perturbation_sets(projections, num_perturbations),
        )

    def _positions(self, lifted_points: np.ndarray) -> np.ndarray:
        return (
            np.tensordot(lifted_points, self.directions, 1) / SLOT_WIDTH + self.shifts
        )

    def _names(self, positions: np.ndarray) -> np.ndarray:
        return self.salts + (np.floor(positions).astype(np.int64) * self.strides).sum(
            axis=2
        )

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return each point's bucket id in each table."""
        scaled = points / self.radius
        extra_coordinate = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        return self._names(self._positions(np.column_stack([scaled, extra_coordinate])))

    def probes(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's probe sequence: bucket ids from all tables, by descending estimated hit probability."""
        unit_queries = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        positions = self._positions(
            np.column_stack([unit_queries, np.zeros(len(queries))])
        )
        distances = np.concatenate([positions % 1, 1 - positions % 1], axis=2)
        deltas = np.broadcast_to(
            np.concatenate([-self.strides, self.strides], axis=1), distances.shape
        )
        nearest_first = np.argsort(distances, axis=2, kind="stable")
        scores = np.take_along_axis(
            distances, nearest_first, 2
        ) ** 2 @ self.perturbations.T.astype(np.float64)
        bucket_ids = (
            self._names(positions)[..., None]
            + np.take_along_axis(deltas, nearest_first, 2) @ self.perturbations.T
        )
        order = np.argsort(scores.reshape(len(queries), -1), axis=1)
        return np.take_along_axis(bucket_ids.reshape(len(queries), -1), order, 1)
