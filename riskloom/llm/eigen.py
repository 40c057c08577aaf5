"""Partial eigendecomposition of a symmetric matrix, computing only the leading eigenpairs.

Householder reflections reduce the matrix to tridiagonal form. Bisection on Sturm counts then finds the requested
eigenvalues, and inverse iteration finds their eigenvectors (Golub and Van Loan, "Matrix Computations", chapter 8).
"""

from typing import NamedTuple

import numpy as np

_EPSILON = np.finfo(float).eps
# Minimum eigenvalue gap, relative to the norm, at which inverse iteration needs no explicit reorthogonalisation.
_CLUSTER_GAP = 1e-3
# Bisection shifts are accurate enough that one solve nearly converges. Further iterations refine clustered vectors.
_INVERSE_ITERATIONS = 4


class Tridiagonal(NamedTuple):
    """A symmetric tridiagonal matrix, stored as its main diagonal (`diagonal`) and off-diagonal (`beside`)."""

    diagonal: np.ndarray
    beside: np.ndarray

    @property
    def norm(self) -> float:
        """The infinity norm (maximum absolute row sum), which bounds every eigenvalue."""
        abs_off_diagonal = np.abs(np.pad(self.beside, 1))
        return float(
            (np.abs(self.diagonal) + abs_off_diagonal[:-1] + abs_off_diagonal[1:]).max()
        )

    def count_below(self, shifts: np.ndarray) -> np.ndarray:
        """Count the eigenvalues below each shift (the Sturm count) from the shifted matrix's negative pivots."""
        min_pivot = _EPSILON**2 * self.norm
        counts = np.zeros(len(shifts), np.int64)
        pivots = np.ones(len(shifts))
        for value, off_diagonal_sq in zip(self.diagonal, np.append(0, self.beside**2)):
            pivots = value - shifts - off_diagonal_sq / pivots
            pivots[np.abs(pivots) < min_pivot] = -min_pivot
            counts += pivots < 0
        return counts

    def solve_shifted(self, shift: float, rhs: np.ndarray) -> np.ndarray:
        """Solve (T - shift) x = rhs by Gaussian elimination with partial pivoting. Near-zero pivots are perturbed."""
        size, min_pivot = len(rhs), _EPSILON * self.norm
        # Each row stores its three band entries, left-aligned, followed by its right-hand side.
        rows = np.column_stack(
            [
                np.append(0, self.beside),
                self.diagonal - shift,
                np.append(self.beside, 0),
                rhs,
            ]
        )
        rows[0, :3] = *rows[0, 1:3], 0
        for row in range(size):
            row_pair = rows[row : row + 2]
            row_pair[:] = row_pair[np.argsort(-np.abs(row_pair[:, 0]), kind="stable")]
            row_pair[0, 0] = np.copysign(
                max(abs(row_pair[0, 0]), min_pivot), row_pair[0, 0]
            )
            for lower_row in row_pair[1:]:
                lower_row -= lower_row[0] / row_pair[0, 0] * row_pair[0]
                lower_row[:3] = *lower_row[1:3], 0
        solution = np.zeros(size + 2)
        for row in reversed(range(size)):
            solution[row] = (
                rows[row, 3] - rows[row, 1:3] @ solution[row + 1 : row + 3]
            ) / rows[row, 0]
        return solution[:size]


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `k` largest eigenvalues in descending order, and their unit eigenvectors as rows.

    Each eigenvector's sign is chosen so that its largest-magnitude component is positive.
    """
    k = min(k, len(matrix))
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(k), np.eye(k, len(matrix))
    tridiagonal, reflectors = tridiagonalise(matrix / scale)
    eigenvalues = largest_eigenvalues(tridiagonal, k)
    vectors = eigenvectors(tridiagonal, eigenvalues)
    for reflector in reversed(reflectors):
        tail = vectors[:, -len(reflector) :]
        tail -= 2 * np.outer(tail @ reflector, reflector)
    dominant_components = np.take_along_axis(
        vectors, np.abs(vectors).argmax(axis=1, keepdims=True), axis=1
    )
    return eigenvalues * scale, vectors * np.sign(dominant_components)


def tridiagonalise(matrix: np.ndarray) -> tuple[Tridiagonal, list[np.ndarray]]:
    """Return a tridiagonal matrix with the same eigenvalues, and the unit Householder vectors used in the reduction.

    Each reflection zeroes one column below the subdiagonal and acts on the last `len(reflector)` coordinates.
    """
    work, reflectors = matrix.astype(float), []
    for column in range(len(work) - 2):
        subcolumn = work[column + 1 :, column]
        submatrix = work[column + 1 :, column + 1 :]
        if not subcolumn[1:].any():
            continue
        # Choose the sign opposite to the first entry to avoid cancellation in the Householder vector.
        reflector = subcolumn.copy()
        alpha = -np.copysign(np.hypot.reduce(subcolumn), subcolumn[0])
        reflector[0] -= alpha
        reflector = _normalise(reflector)
        matvec = submatrix @ reflector
        update = np.outer(reflector, 2 * (matvec - (reflector @ matvec) * reflector))
        submatrix -= update + update.T
        subcolumn[0] = alpha
        reflectors.append(reflector)
    return Tridiagonal(work.diagonal().copy(), work.diagonal(-1).copy()), reflectors


def largest_eigenvalues(matrix: Tridiagonal, k: int) -> np.ndarray:
    """Find the `k` largest eigenvalues to machine precision by vectorized bisection, one interval per eigenvalue."""
    ascending_ranks = len(matrix.diagonal) - 1 - np.arange(k)
    low = np.full(k, -2 * matrix.norm)
    high = np.full(k, 2 * matrix.norm)
    while (
        high - low > _EPSILON * (np.abs(low) + np.abs(high) + _EPSILON * matrix.norm)
    ).any():
        midpoint = (low + high) / 2
        is_above = matrix.count_below(midpoint) <= ascending_ranks
        low = np.where(is_above, midpoint, low)
        high = np.where(is_above, high, midpoint)
    return (low + high) / 2


def eigenvectors(matrix: Tridiagonal, eigenvalues: np.ndarray) -> np.ndarray:
    """Compute unit eigenvectors for descending `eigenvalues` by inverse iteration, orthogonalising within clusters."""
    rng = np.random.default_rng(0)
    vectors = np.zeros((len(eigenvalues), len(matrix.diagonal)))
    cluster_start, shift = 0, np.inf
    for index, eigenvalue in enumerate(eigenvalues):
        if shift - eigenvalue > _CLUSTER_GAP * matrix.norm:
            cluster_start = index
        # Perturb equal shifts, which would otherwise keep converging to the first eigenvector found.
        shift = min(eigenvalue, shift - 10 * _EPSILON * abs(eigenvalue))
        cluster = vectors[cluster_start:index]
        vector = rng.standard_normal(vectors.shape[1])
        for _ in range(_INVERSE_ITERATIONS):
            vector = matrix.solve_shifted(shift, vector)
            # The second Gram-Schmidt pass removes the cancellation error left by the first.
            for _ in range(2):
                vector = _normalise(vector - (cluster @ vector) @ cluster)
        vectors[index] = vector
    return vectors


def _normalise(vector: np.ndarray) -> np.ndarray:
    scaled = vector / np.abs(vector).max()
    return scaled / np.linalg.norm(scaled)
