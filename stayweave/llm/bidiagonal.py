"""Golub-Kahan-Lanczos bidiagonalisation of a tall, row-distributed matrix X.

The recurrences `alpha u = X v - beta u'` and `beta v' = X^T u - alpha v` alternate to produce
orthonormal U and V with `X V = U B` for a small upper bidiagonal B. Both bases use full
reorthogonalisation. The SVD of B then yields that of X.

Right vectors have one entry per column and are held by the caller. Left vectors have one entry per
row and are never transferred or materialised: each is represented as `X p` for known coefficients
`p`, from which each task computes its own slice. A single pass over the rows therefore computes
both matrix-vector products of an iteration.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Takes `p`, computes `u = X p`, and returns `u . u` and `X^T u`.
ProductsFn = Callable[[np.ndarray], tuple[float, np.ndarray]]

# Residuals below this fraction of the matrix norm are treated as rounding noise.
_ZERO_TOLERANCE = 1e-14


def leading_singular_pairs(
    products_fn: ProductsFn, num_cols: int, sum_of_squares: float, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` singular values, descending, and their right singular vectors as rows.

    Numerically zero values are omitted. A single Lanczos run finds a repeated singular value only
    once, so the iteration restarts from random vectors, deflating the converged ones, until a run
    no longer improves the top `k`.

    X is implicitly augmented with a scaled identity block. This damping preserves the right
    singular vectors, shifts all squared singular values equally, and keeps the coefficients small
    even if X is rank-deficient.
    """
    damping = sum_of_squares / max(num_cols, 1)
    frobenius_norm = np.sqrt(sum_of_squares)

    def damped_products(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        sq_norm, xt_u = products_fn(coefficients)
        return (
            sq_norm + damping * coefficients @ coefficients,
            xt_u + damping * coefficients,
        )

    rng = np.random.default_rng(0)
    noise_floor = 100 * _ZERO_TOLERANCE * sum_of_squares
    sq_values = np.empty(0)
    vectors = np.empty((0, num_cols))
    while sum_of_squares and len(sq_values) < num_cols:
        kth_sq_value = np.sort(sq_values)[-k] if len(sq_values) >= k else 0
        num_pairs = max(k - len(sq_values), 1)
        values, new_vectors = _run(
            damped_products,
            rng.normal(size=num_cols),
            vectors,
            num_pairs,
            _ZERO_TOLERANCE * frobenius_norm,
        )
        sq_values = np.append(sq_values, values**2 - damping)
        vectors = np.vstack([vectors, new_vectors])
        if values[0] ** 2 - damping <= kth_sq_value + noise_floor:
            break
    top_indices = np.argsort(-sq_values)[: min(k, (sq_values > noise_floor).sum())]
    return np.sqrt(sq_values[top_indices]), vectors[top_indices]


def _run(
    products_fn: ProductsFn,
    v0: np.ndarray,
    locked_vectors: np.ndarray,
    num_pairs: int,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Iterate until the leading `num_pairs` singular pairs orthogonal to `locked_vectors` converge.

    Return all converged pairs. Once the basis spans more than half of the remaining subspace, the
    run continues to completion, which takes fewer passes than a restart.
    """
    subspace_dim = len(v0) - len(locked_vectors)
    # One row per iteration: V, the coefficients of U, and the products of X^T with U.
    v_basis = u_coefficients = xt_u_rows = locked_vectors[:0]
    alphas, betas = [], []
    v = _orthogonalize(locked_vectors, v0)
    coefficients = v = v / np.linalg.norm(v)
    while True:
        sq_norm, xt_u = products_fn(coefficients)
        # Since U is X times its coefficients, U^T u can be computed from X^T u.
        projections = u_coefficients @ xt_u
        alphas.append(np.sqrt(sq_norm - projections @ projections))
        v_basis = np.vstack([v_basis, v])
        u_coefficients = np.vstack(
            [u_coefficients, (coefficients - projections @ u_coefficients) / alphas[-1]]
        )
        xt_u_rows = np.vstack(
            [xt_u_rows, (xt_u - projections @ xt_u_rows) / alphas[-1]]
        )

        v = _orthogonalize(
            np.vstack([locked_vectors, v_basis]), xt_u_rows[-1] - alphas[-1] * v
        )
        beta = np.linalg.norm(v) if len(v_basis) < subspace_dim else 0.0
        bidiag_u, values, bidiag_vt = np.linalg.svd(np.diag(alphas) + np.diag(betas, 1))
        converged = beta * abs(bidiag_u[-1]) <= tolerance
        stop_early = (
            num_pairs <= len(v_basis) <= subspace_dim / 2
            and converged[:num_pairs].all()
        )
        if stop_early or converged.all():
            return values[converged], bidiag_vt[converged] @ v_basis
        betas.append(beta)
        v = v / beta
        coefficients = v - beta * u_coefficients[-1]


def _orthogonalize(basis: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Orthogonalise `vector` against the orthonormal rows of `basis` using Gram-Schmidt.

    A second pass removes the rounding error left by the first.
    """
    for _ in range(2):
        vector = vector - basis @ vector @ basis
    return vector
