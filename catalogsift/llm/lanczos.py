"""Truncated SVD of a tall matrix using Golub-Kahan-Lanczos bidiagonalisation.

The matrix X stays partitioned by row. Iterations alternate between u = Xv and v = Xᵀu, and each
new vector is orthogonalised against all previous vectors on its side. This gives XV = UB with a
small bidiagonal B, whose SVD is computed on the driver.

Both products in an iteration share one pass over the rows. A left vector has one entry per row, so
it is never materialised: tasks compute their slice of u = Xw from a small coefficient vector w.
Each iteration processes a block of vectors (Golub, Luk and Overton, 1981), which divides the number
of passes by the block size and makes B block bidiagonal. Block size 1 is the standard recurrence.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Convergence threshold for a component's residual, relative to the largest singular value.
TOLERANCE = 1e-13
# Directions with a norm below this fraction of the norm of X are treated as rounding noise.
RANK_TOLERANCE = 1e-7

_MAX_SPREAD = 1e3

# Maps a block W of coefficient vectors to PᵀP and XᵀP, where P = XW.
MatrixProductsFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


class Spectrum(NamedTuple):
    """Descending singular ``values``, right singular ``vectors`` as columns, and the matrix B."""

    values: np.ndarray
    vectors: np.ndarray
    bidiagonal: np.ndarray


def compute_truncated_svd(
    products_fn: MatrixProductsFn,
    n_cols: int,
    norm: float,
    k: int,
    block_size: int,
    seed: int = 0,
) -> Spectrum:
    """Compute the top ``k`` singular values of a matrix given its width and Frobenius ``norm``.

    Negligible values are omitted. In the worst case, iteration continues until V spans the full
    space.
    """
    rng = np.random.default_rng(seed)
    right_basis = coeffs = xt_u = block = np.zeros((n_cols, 0))
    spectrum = Spectrum(np.zeros(0), right_basis, np.zeros((0, 0)))
    while norm > 0 and right_basis.shape[1] < n_cols:
        block = _next_right_block(
            block, right_basis, min(block_size, n_cols - right_basis.shape[1]), rng
        )
        right_basis = np.hstack([right_basis, block])

        new_coeffs, block = _next_left_block(
            products_fn, block, coeffs, xt_u, RANK_TOLERANCE * norm
        )
        coeffs = np.hstack([coeffs, new_coeffs])
        xt_u = np.hstack([xt_u, block])

        bidiagonal = xt_u.T @ right_basis
        b_left, values, b_right = np.linalg.svd(bidiagonal, full_matrices=False)
        spectrum = Spectrum(values[:k], right_basis @ b_right[:k].T, bidiagonal)
        residuals = xt_u @ b_left[:, :k] - spectrum.vectors * spectrum.values
        if len(values) >= k and _has_converged(spectrum.values, residuals, block_size):
            break
    return spectrum


def _next_left_block(
    products_fn: MatrixProductsFn,
    block: np.ndarray,
    coeffs: np.ndarray,
    xt_u: np.ndarray,
    noise: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return W and XᵀU for the orthonormal block U = XW that X·block adds to the left basis.

    The existing left basis is X·coeffs, and ``xt_u`` is Xᵀ times that basis.
    """
    for _ in range(2):
        block = block - coeffs @ (xt_u.T @ block)
    gram, xt_p = products_fn(block)
    eigvals, eigvecs = np.linalg.eigh(gram)
    eigvals, eigvecs = eigvals[eigvals > noise**2], eigvecs[:, eigvals > noise**2]
    normaliser = eigvecs / np.sqrt(eigvals)
    if noise and len(eigvals) and eigvals[-1] > _MAX_SPREAD * eigvals[0]:
        # An ill-conditioned Gram matrix loses precision in small directions; repeat at unit norm.
        return _next_left_block(products_fn, block @ normaliser, coeffs, xt_u, noise=0)
    return block @ normaliser, xt_p @ normaliser


def _next_right_block(
    candidates: np.ndarray,
    prev_basis: np.ndarray,
    block_size: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Orthonormalise candidates against ``prev_basis``, using random vectors if they run out."""
    basis, pending = prev_basis, list(candidates.T)
    while basis.shape[1] < prev_basis.shape[1] + block_size:
        vector = pending.pop(0) if pending else rng.standard_normal(len(basis))
        vector = vector / np.linalg.norm(vector)
        for _ in range(2):
            vector -= basis @ (basis.T @ vector)
        if (norm := np.linalg.norm(vector)) > TOLERANCE:
            basis = np.column_stack([basis, vector / norm])
    return basis[:, prev_basis.shape[1] :]


def _has_converged(values: np.ndarray, residuals: np.ndarray, block_size: int) -> bool:
    """Return whether all singular values have converged and none can have undetected repeats.

    The recurrence finds at most ``block_size`` copies of a repeated singular value.
    """
    run_ends = values[block_size - 1 : -1]
    may_repeat = np.isclose(
        values[: len(run_ends)], run_ends, rtol=RANK_TOLERANCE, atol=0
    )
    return (
        np.linalg.norm(residuals, axis=0).max() <= TOLERANCE * values[0]
        and not may_repeat.any()
    )
