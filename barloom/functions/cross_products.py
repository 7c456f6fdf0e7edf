"""Lagged cross-products of several price series, used to test any pair for cointegration.

The residual of a hedge regression is a linear combination of two prices. Every sum of products in
the augmented Dickey-Fuller regression is therefore a quadratic form in the prices' cross-products,
regardless of the slope or which leg is the primary. One matrix per lag covers all pairs of series
with the same timestamps, in both directions.

The normal equations are almost a Toeplitz matrix of those lags. They differ only by the boundary
rows at each end of the series, and the terms in the residual's level telescope. Summary size is
therefore linear rather than quadratic in the lag count, and consecutive summaries can be merged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# The shape of each array in the summary of one pair.
PAIR_SHAPES = {
    "mean": (2,),
    "low": (2,),
    "high": (2,),
    "scatter": (2, 2),
    "lagged": (-1, 2, 2),
    "head": (-1, 2),
    "tail": (-1, 2),
}
PAIR_TYPE = (
    "struct<n: bigint, "
    + ", ".join(f"{name}: array<double>" for name in PAIR_SHAPES)
    + ">"
)
# Normal equations lose a digit of precision per order of magnitude that their smallest eigenvalue
# is below the terms that cancel in them. Below this ratio they are treated as ill-conditioned.
MIN_RCOND = 1e-6


@dataclass(frozen=True)
class CrossProducts:
    """Summary statistics for `n` consecutive rows of prices, with one column per series.

    `scatter` holds the cross-products of deviations from the `mean`, and `lagged[k]` those of the
    first differences at lag `k`. `head` and `tail` are the first and last rows.
    """

    n: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    scatter: np.ndarray
    lagged: np.ndarray
    head: np.ndarray
    tail: np.ndarray

    @classmethod
    def of(cls, prices: np.ndarray, lags: int) -> CrossProducts:
        """Summarise a non-empty price matrix for regressions with up to `lags` lags."""
        prices = np.asfortranarray(prices)
        mean = prices.mean(axis=0)
        boundary_rows = (prices[: lags + 1], prices[-lags - 1 :])
        extremes = (prices.min(axis=0), prices.max(axis=0))
        deviations = prices - mean
        products = (deviations.T @ deviations, _lagged_products(prices, lags))
        return cls(len(prices), mean, *extremes, *products, *boundary_rows)

    @classmethod
    def from_record(cls, record: dict) -> CrossProducts:
        return cls(
            record["n"],
            *(record[name].reshape(shape) for name, shape in PAIR_SHAPES.items()),
        )

    def as_record(self) -> dict:
        """Serialise the summary of one pair to a `PAIR_TYPE` record."""
        return {"n": self.n} | {
            name: getattr(self, name).ravel() for name in PAIR_SHAPES
        }

    def pair(self, primary: int, partner: int) -> CrossProducts:
        """Extract the summary of the `primary` and `partner` series, in that order."""
        legs = [primary, partner]
        vectors = (self.mean[legs], self.low[legs], self.high[legs])
        products = (self.scatter[legs][:, legs], self.lagged[:, legs][:, :, legs])
        return CrossProducts(
            self.n, *vectors, *products, self.head[:, legs], self.tail[:, legs]
        )

    def then(self, other: CrossProducts) -> CrossProducts:
        """Merge this summary with `other`, whose rows must immediately follow these."""
        n = self.n + other.n
        lags = len(self.lagged) - 1
        delta = other.mean - self.mean
        boundary = _lagged_products(np.vstack([self.tail, other.head]), lags)
        cross_terms = (
            boundary
            - _lagged_products(self.tail, lags)
            - _lagged_products(other.head, lags)
        )
        return CrossProducts(
            n,
            self.mean + delta * (other.n / n),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n * other.n / n),
            self.lagged + other.lagged + cross_terms,
            np.vstack([self.head, other.head])[: lags + 1],
            np.vstack([self.tail, other.tail])[-lags - 1 :],
        )

    def residual_summary(self, slope: float, lags: int) -> dict | None:
        """Build one pair's input to `unit_root.solve_adf`, or return None if ill-conditioned."""
        weights = np.array([1.0, -slope])
        head = (self.head[: lags + 1] - self.mean) @ weights
        tail = (self.tail[-lags - 1 :] - self.mean) @ weights
        products = self.lagged[: lags + 1] @ weights @ weights
        equations = _normal_equations(
            products, weights @ self.scatter @ weights, head, tail
        )

        level_ss, diff_ss = (
            weights**2 @ matrix.diagonal() for matrix in (self.scatter, self.lagged[0])
        )
        scale = np.sqrt([level_ss, *[diff_ss] * (lags + 1)])
        scaled = equations / np.outer(scale, scale)
        if not np.isfinite(scaled).all() or np.linalg.eigvalsh(scaled)[0] < MIN_RCOND:
            return None
        return {"head": head, "factor": (np.linalg.cholesky(scaled).T * scale).ravel()}


def _lagged_products(prices: np.ndarray, lags: int) -> np.ndarray:
    diffs = np.diff(prices, axis=0)
    num_series = prices.shape[1]
    products = np.zeros((lags + 1, num_series, num_series))
    for lag in range(min(lags + 1, len(diffs))):
        products[lag] = diffs[lag:].T @ diffs[: len(diffs) - lag]
    return products


def _normal_equations(
    products: np.ndarray, sum_squares: float, head: np.ndarray, tail: np.ndarray
) -> np.ndarray:
    """Compute the Gram matrix of `[e[t-1], d[t-1] .. d[t-K], d[t]]` over all complete rows.

    `products[k]` sums `d[t] * d[t-k]` and `sum_squares` sums `e[t] ** 2`, both over the whole
    series. `head` and `tail` are its first and last `K + 1` residuals.
    """
    lags = len(products) - 1
    offsets = np.arange(lags + 1)
    padding = np.zeros(lags)
    # Zero-padding the series would give a Toeplitz matrix. Subtract the extra rows that it adds.
    padded_ends = (
        np.concatenate([padding, np.diff(head)]),
        np.concatenate([np.diff(tail), padding]),
    )
    extra_rows = np.vstack(
        [sliding_window_view(end, lags + 1)[:, ::-1] for end in padded_ends]
    )
    diff_gram = (
        products[abs(offsets[:, np.newaxis] - offsets)] - extra_rows.T @ extra_rows
    )

    # e[t-1] is e[t-k-1] plus k differences, and 2 * e[s-1] * d[s] = e[s]**2 - e[s-1]**2 - d[s]**2.
    telescoped = (tail[::-1] ** 2 - head[::-1] ** 2 - diff_gram.diagonal()) / 2
    equations = np.empty((lags + 2, lags + 2))
    equations[0, 0] = sum_squares - head[:-1] @ head[:-1] - tail[-1] ** 2
    equations[0, 1:] = equations[1:, 0] = telescoped + np.triu(diff_gram)[1:].sum(
        axis=0
    )
    equations[1:, 1:] = diff_gram
    order = [0, *range(2, lags + 2), 1]
    return equations[order][:, order]
