"""Singular values and right singular vectors of a small square matrix, computed via bidiagonalisation.

Singular values use the dqds algorithm (Fernando and Parlett, 1994). Its only subtractions are the shifts, so even the
smallest values have high relative accuracy. Singular vectors use twisted factorisations (Dhillon and Parlett,
2004). Both operate on `q` and `e`, the squared diagonal and superdiagonal entries.
"""

import numpy as np

EPSILON = float(np.finfo(np.float64).eps)
# Relative perturbation of the shift for a repeated singular value, making it about equidistant from all copies.
_TIE_OFFSET = 1e-12


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factorise a square matrix as U B V' by Householder reflections. Return B's diagonal and superdiagonal, and V."""
    work = matrix.astype(np.float64)
    basis = np.eye(len(matrix))
    for step in range(len(work)):
        reflector = _householder_vector(work[step:, step])
        work[step:, step:] -= np.outer(reflector, reflector @ work[step:, step:])
        reflector = _householder_vector(work[step, step + 1 :])
        for columns in (work[step:, step + 1 :], basis[:, step + 1 :]):
            columns -= np.outer(columns @ reflector, reflector)
    return np.diag(work), np.diag(work, 1), basis


def _householder_vector(vector: np.ndarray) -> np.ndarray:
    """Return the Householder vector v such that I - vv' zeroes all but the first entry of `vector`."""
    if not vector[1:].any():
        return np.zeros_like(vector)
    reflector = vector / np.abs(vector).max()
    reflector[0] += np.copysign(np.linalg.norm(reflector), reflector[0])
    return reflector * np.sqrt(2 / (reflector @ reflector))


def singular_values(diagonal: np.ndarray, superdiagonal: np.ndarray) -> np.ndarray:
    """Return the singular values of an upper bidiagonal matrix in descending order.

    Each sweep subtracts a shift from all squared values, and the shift must stay below the smallest. A sweep's minimum
    pivot is an upper bound on that value. Each success narrows the safety margin; a failed shift becomes the new bound.
    """
    squared_values = []
    blocks = [((diagonal**2).tolist(), (superdiagonal**2).tolist(), 0.0)]
    while blocks:
        q, e, total_shift = blocks.pop()
        if not e:
            squared_values += [total_shift + value for value in q]
            continue
        upper_bound, margin = min(q), 0.5
        while (split := _find_deflation_index(q, e, total_shift)) is None:
            shift = (
                (1 - margin) * upper_bound
                if upper_bound > EPSILON * total_shift
                else 0.0
            )
            if sweep_result := _dqds_sweep(q, e, shift, EPSILON * total_shift):
                q, e, min_pivot = sweep_result
                total_shift, upper_bound, margin = (
                    total_shift + shift,
                    min(min_pivot, upper_bound - shift),
                    max(margin / 8, 1e-6),
                )
            else:
                upper_bound, margin = shift, 0.5
        blocks += [
            (q[: split + 1], e[:split], total_shift),
            (q[split + 1 :], e[split + 1 :], total_shift),
        ]
    return np.sqrt(sorted(squared_values, reverse=True))


def _find_deflation_index(
    q: list[float], e: list[float], total_shift: float
) -> int | None:
    """Return an index where splitting the matrix preserves its singular values to within rounding error, or None."""
    if e[-1] <= EPSILON**2 * (total_shift + q[-1]):
        return len(e) - 1
    return e.index(min_e) if (min_e := min(e)) <= EPSILON**2 * total_shift else None


def _dqds_sweep(
    q: list[float], e: list[float], shift: float, tolerance: float
) -> tuple[list[float], list[float], float] | None:
    """Apply one dqds transform. Return the new `q`, `e` and the minimum pivot, or None if the shift is too large."""
    new_q, new_e = [], []
    min_pivot = pivot = q[0] - shift
    for coupling, next_q in zip(e, q[1:], strict=True):
        if pivot < 0:
            return None
        if not shift and pivot <= tolerance:
            pivot = 0.0
        new_q.append(pivot + coupling)
        new_e.append(next_q * (coupling / new_q[-1]))
        pivot = next_q * (pivot / new_q[-1]) - shift
        min_pivot = min(min_pivot, pivot)
    return ([*new_q, pivot], new_e, min_pivot) if pivot >= 0 else None


def right_singular_vectors(
    diagonal: np.ndarray, superdiagonal: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return orthonormal right singular vectors as columns for the leading singular values, which must be positive."""
    size = len(diagonal)
    vectors = np.zeros((size, len(values)))
    for index, value in enumerate(values):
        factorisation = _TwistedFactorisation(diagonal, superdiagonal, value**2)
        vector = factorisation.solution(int(np.abs(factorisation.residuals).argmin()))
        vector = _orthogonalise(vectors, vector / np.linalg.norm(vector))
        if np.linalg.norm(vector) < 0.5:
            # Repeated singular value: the best twist index is already used. The others span the rest of its subspace.
            factorisation = _TwistedFactorisation(
                diagonal, superdiagonal, value**2 * (1 + _TIE_OFFSET)
            )
            inverse = (
                np.column_stack([factorisation.solution(row) for row in range(size)])
                / factorisation.residuals
            )
            candidates = _orthogonalise(vectors, inverse)
            vector = _orthogonalise(
                vectors,
                inverse @ candidates[:, np.linalg.norm(candidates, axis=0).argmax()],
            )
        vectors[:, index] = vector / np.linalg.norm(vector)
    return vectors


def _orthogonalise(basis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Orthogonalise `vectors` against `basis`. A second Gram-Schmidt pass corrects rounding error from the first."""
    for _ in range(2):
        vectors = vectors - basis @ (basis.T @ vectors)
    return vectors


class _TwistedFactorisation:
    """Top-down and bottom-up factorisations of B'B - shift * I, which can be combined at any twist index."""

    def __init__(
        self, diagonal: np.ndarray, superdiagonal: np.ndarray, shift: float
    ) -> None:
        q = diagonal**2
        e = superdiagonal**2
        couplings = diagonal[:-1] * superdiagonal
        tiny = EPSILON**2 * shift
        forward = np.full(len(q), -shift)
        backward = q - shift
        self._lower = np.empty(len(e))
        self._upper = np.empty(len(e))
        for row in range(len(e)):
            pivot = (q[row] + forward[row]) or tiny
            self._lower[row], forward[row + 1] = (
                couplings[row] / pivot,
                forward[row] / pivot * e[row] - shift,
            )
        for row in reversed(range(len(e))):
            pivot = (e[row] + backward[row + 1]) or tiny
            self._upper[row], backward[row] = (
                couplings[row] / pivot,
                backward[row + 1] / pivot * q[row] - shift,
            )
        self.residuals = forward + backward + shift
        self.residuals[self.residuals == 0] = tiny

    def solution(self, row: int) -> np.ndarray:
        """Solve for z such that z[row] = 1 and (B'B - shift * I) z is zero except for the residual at `row`."""
        return np.concatenate(
            [
                np.cumprod(-self._lower[:row][::-1])[::-1],
                [1.0],
                np.cumprod(-self._upper[row:]),
            ]
        )
