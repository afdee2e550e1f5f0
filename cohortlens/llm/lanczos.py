"""Matrix-free Golub-Kahan-Lanczos bidiagonalisation of a tall matrix X.

Each iteration computes left vectors u from right vectors v via X v, then the next right vectors via
X'u. X is bidiagonal in these two bases, and the singular values of that small matrix quickly
converge to the largest ones of X. Both bases are fully reorthogonalised. Three adaptations suit
distributed execution:

- Each iteration processes a block of vectors (Golub, Luk and Overton, 1981), so the matrix is block
  bidiagonal. This takes fewer passes over the rows and recovers repeated singular values with their
  multiplicity. A block size of one gives the standard recurrence.
- A left vector has one element per row, so it is stored as the short coefficient vector c with
  u = X c. Each task computes its own elements on demand, so only the rows persist between passes.
- X is implicitly augmented with the rows of a scaled identity matrix (damping). This leaves the
  right singular vectors unchanged and keeps c bounded when X is rank-deficient.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Squared singular values below this fraction of the largest are indistinguishable from rounding error.
ZERO_TOLERANCE = 1e-11

# Takes a block of column vectors c and returns X'u and u'u, where u = X c.
MatrixProductsFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class TruncatedSVD:
    """Descending singular `values`, right `vectors` as columns, and the underlying `bidiagonal`."""

    values: np.ndarray
    vectors: np.ndarray
    bidiagonal: np.ndarray


def compute_truncated_svd(
    products_fn: MatrixProductsFn,
    n_cols: int,
    n_components: int,
    sum_of_squares: float,
    n_oversamples: int = 4,
    tolerance: float = 1e-13,
) -> TruncatedSVD:
    """Compute the `n_components` largest nonzero singular values of X and their right vectors.

    X has `n_cols` columns and squared Frobenius norm `sum_of_squares`. Iteration stops when every
    vector's relative residual is within `tolerance`, or at the latest when the basis spans all
    columns. Each block has `n_oversamples` extra vectors, which are cheap compared with scanning
    the rows.
    """
    n_components = min(n_components, n_cols)
    if not (n_components and sum_of_squares):
        return TruncatedSVD(np.zeros(0), np.zeros((n_cols, 0)), np.zeros((0, 0)))
    damping = sum_of_squares / n_cols
    left_coeffs = left_products = np.zeros((n_cols, 0))
    right_basis = _orthonormalize_block(
        left_coeffs,
        np.random.default_rng(0).normal(size=(n_cols, n_components + n_oversamples)),
    )
    bidiagonal = np.zeros((0, right_basis.shape[1]))
    while True:
        n_left = left_coeffs.shape[1]
        n_right = right_basis.shape[1]
        block = right_basis[:, n_left:]
        for _ in range(2):
            block = block - left_coeffs @ (left_products.T @ block)
        product, gram = products_fn(block)
        alpha = np.linalg.cholesky(gram + damping * block.T @ block).T
        alpha_inv = np.linalg.inv(alpha)
        product = (product + damping * block) @ alpha_inv
        left_coeffs = np.hstack([left_coeffs, block @ alpha_inv])
        left_products = np.hstack([left_products, product])

        next_block = _orthonormalize_block(right_basis, product)
        beta = product.T @ next_block
        bidiagonal = np.pad(
            bidiagonal, [(0, n_right - n_left), (0, next_block.shape[1])]
        )
        bidiagonal[n_left:, n_left:] = np.hstack([alpha, beta])

        p, damped_values, qt = np.linalg.svd(bidiagonal[:, :n_right])
        squared_values = damped_values[:n_components] ** 2 - damping
        is_nonzero = squared_values > ZERO_TOLERANCE * damped_values[0] ** 2
        residuals = damped_values[:n_components] * np.linalg.norm(
            beta.T @ p[n_left:, :n_components], axis=0
        )
        if (
            residuals
            <= tolerance * np.where(is_nonzero, squared_values, damped_values[0] ** 2)
        ).all():
            vectors = right_basis @ qt[:n_components][is_nonzero].T
            return TruncatedSVD(
                np.sqrt(squared_values[is_nonzero]), vectors, bidiagonal[:, :n_right]
            )
        right_basis = np.hstack([right_basis, next_block])


def _orthonormalize_block(basis: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Orthonormalise `block` against `basis`, replacing linearly dependent columns with new directions."""
    return np.linalg.qr(np.hstack([basis, block]))[0][:, basis.shape[1] :]
