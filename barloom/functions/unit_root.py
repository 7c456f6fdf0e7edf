"""Augmented Dickey-Fuller (ADF) regression on residuals, computed from mergeable summaries.

With `d[t] = e[t] - e[t-1]`, the test regresses `d[t]` on `e[t-1]` and up to `K` lagged differences.
The QR factor `R` of the matrix `[e[t-1], d[t-1] .. d[t-K], d[t]]` is sufficient to solve least
squares for every lag count. Factorising stacked `R` factors gives the factor of all their rows,
so each segment of a long series can be reduced independently.
"""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

SUMMARY_TYPE = "struct<head: array<double>, factor: array<double>>"
RESULT_TYPE = "struct<lags: int, tau: double, p_value: double>"

# MacKinnon's (1994) approximation of the Engle-Granger p-value for two series and a constant: the
# valid range of tau, the cutoff between the polynomials, and their coefficients from degree 0 up.
TAU_MIN, TAU_SWITCH, TAU_MAX = -18.86, -2.62, 0.92
SMALL_P_POLYNOMIAL = (2.92, 1.5012, 0.039796)
LARGE_P_POLYNOMIAL = (2.1945, 0.64695, -0.29198, -0.042377)

# A column is collinear with the preceding ones if its relative residual norm is at most this.
RANK_TOLERANCE = 1e-9
CHUNK_ROWS = 4096


def schwert_max_lags(n: int) -> int:
    """Return the maximum lag count for `n` observations, using Schwert's (1989) rule."""
    return math.ceil(12 * (n / 100) ** 0.25)


def summarise_segment(
    row_no: np.ndarray, residuals: np.ndarray, first_row: int, n: int
) -> dict:
    """Summarise one segment of a series of `n` residuals, starting at `first_row`.

    Earlier rows are warm-up for the lags. `head` stores the start of the series, which only
    regressions with fewer lags can use.
    """
    lags = schwert_max_lags(n)
    residuals = residuals[np.argsort(row_no)]
    start = max(first_row - lags - 1 - row_no.min(), 0)
    r_factor = np.zeros((lags + 2, lags + 2))
    for offset in range(start, len(residuals) - lags - 1, CHUNK_ROWS):
        chunk = residuals[offset : offset + CHUNK_ROWS + lags + 1]
        r_factor = _compute_r_factor(r_factor, _build_regression_matrix(chunk, lags))
    return {
        "head": residuals[: lags + 1 if first_row == 0 else 0],
        "factor": r_factor.ravel(),
    }


def merge(summaries: list[dict]) -> dict:
    """Merge the summaries of consecutive segments."""
    if len(summaries) == 1:
        return summaries[0]
    r_factor = _compute_r_factor(
        *(_to_square_matrix(summary["factor"]) for summary in summaries)
    )
    return {"head": summaries[0]["head"], "factor": r_factor.ravel()}


def solve_adf(summary: dict, n: int) -> dict | None:
    """Select the lag count by AIC, refit on all usable rows, and test the `e[t-1]` coefficient.

    Return None if the regression with the most lags is singular or fits perfectly.
    """
    r_factor = _to_square_matrix(summary["factor"])
    max_lags = schwert_max_lags(n)
    if not np.all(
        np.abs(r_factor.diagonal()) > RANK_TOLERANCE * np.linalg.norm(r_factor, axis=0)
    ):
        return None
    rss = np.cumsum(r_factor[:0:-1, -1] ** 2)[::-1]
    lags = int(
        np.argmin((n - 1 - max_lags) * np.log(rss) + 2 * np.arange(max_lags + 1))
    )

    rows = np.vstack(
        [
            r_factor[:, [*range(lags + 1), -1]],
            _build_regression_matrix(summary["head"], lags),
        ]
    )
    # With e[t-1] as the last regressor, its t-statistic follows from R's bottom-right 2x2 block.
    (pivot, projection), (_, residual_norm) = _compute_r_factor(
        rows[:, [*range(1, lags + 1), 0, -1]]
    )[-2:, -2:]
    tau = float(
        np.sign(pivot) * projection / abs(residual_norm) * math.sqrt(n - 2 - 2 * lags)
    )
    return {"lags": lags, "tau": tau, "p_value": p_value(tau)}


def p_value(tau: float) -> float:
    """The probability of so low a statistic if the two series are not cointegrated."""
    if not TAU_MIN <= tau <= TAU_MAX:
        return float(tau > TAU_MAX)
    polynomial = SMALL_P_POLYNOMIAL if tau <= TAU_SWITCH else LARGE_P_POLYNOMIAL
    z_score = sum(
        coefficient * tau**degree for degree, coefficient in enumerate(polynomial)
    )
    return math.erfc(-z_score / math.sqrt(2)) / 2


def _build_regression_matrix(residuals: np.ndarray, lags: int) -> np.ndarray:
    """Build a row `[e[t-1], d[t-1] .. d[t-lags], d[t]]` for every `t` with enough history."""
    if len(residuals) < lags + 2:
        return np.empty((0, lags + 2))
    diffs = sliding_window_view(np.diff(residuals), lags + 1)[:, ::-1]
    return np.column_stack([residuals[lags:-1], diffs[:, 1:], diffs[:, 0]])


def _compute_r_factor(*matrices: np.ndarray) -> np.ndarray:
    return np.linalg.qr(np.vstack(matrices), mode="r")


def _to_square_matrix(values: np.ndarray) -> np.ndarray:
    return values.reshape(math.isqrt(len(values)), -1)
