"""GARCH(1,1) per series: the variance follows v' = omega + alpha * r² + beta * v (Bollerslev, 1986)."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.models.histories import to_padded_matrices
from ratemill.operators.returns import compute_log_returns
from ratemill.operators.series import collect_series_histories
from ratemill.schemas import SERIES_KEY

FIT_COLUMNS = ("omega", "alpha", "beta", "cost", "next_volatility")

# Grid of initial (omega, alpha, beta) values, for returns scaled to a mean square of 1.
INITIAL_PARAMS = np.array(
    [
        (1 - alpha - beta, alpha, beta)
        for alpha in (0, 0.05, 0.1, 0.15)
        for beta in (0, 0.5, 0.7, 0.8)
    ]
)
STEP_SIZES = np.array([1, 0.3, 0.1, 0.01])
SCORING_STEPS = 10
MIN_OMEGA = 1e-8
MAX_PERSISTENCE = 0.9999


def fit_garch(rates: DataFrame, min_returns: int = 100) -> DataFrame:
    """Fit each series' non-zero percent log returns by quasi-maximum likelihood and forecast its next volatility.

    `cost` is the mean of ln(v) + r² / v, with the initial variance set to the mean squared return.
    """
    returns = compute_log_returns(rates).where(F.col("log_return") != 0)
    histories = collect_series_histories(returns, F.col("log_return") * 100).where(
        F.size("values") >= min_returns
    )
    fit_udf = F.pandas_udf(
        _fit_batch, ", ".join(f"{name} double" for name in FIT_COLUMNS)
    )
    fitted_df = histories.select(
        *SERIES_KEY,
        F.size("values").alias("return_count"),
        fit_udf("values").alias("fit"),
    )
    return fitted_df.select(*SERIES_KEY, "return_count", "fit.*")


def _fit_batch(histories: pd.Series) -> pd.DataFrame:
    """Fit each series from its best initial parameters. Observations have equal weight, and padding has zero weight."""
    results = pd.DataFrame(np.nan, histories.index, FIT_COLUMNS)
    for labels, returns, lengths in to_padded_matrices(histories):
        mean_square = (returns**2).sum(axis=0) / lengths
        squares = returns**2 / mean_square
        weights = (np.arange(len(squares))[:, None] < lengths) / lengths
        params, cost = _select_best_params(
            np.repeat(INITIAL_PARAMS[:, :, None], len(labels), axis=2), squares, weights
        )
        for _ in range(SCORING_STEPS):
            step = _fisher_scoring_step(params, squares, weights)
            candidates = [
                _constrain_params(params + step_size * step) for step_size in STEP_SIZES
            ]
            params, cost = _select_best_params(
                np.stack([params, *candidates]), squares, weights
            )
        omega, alpha, beta = params
        next_variance = _linear_recurrence(omega + alpha * squares, beta, 1)[
            lengths, np.arange(len(labels))
        ]
        results.loc[labels] = np.column_stack(
            [
                omega * mean_square,
                alpha,
                beta,
                cost + np.log(mean_square),
                np.sqrt(next_variance * mean_square),
            ]
        )
    return results


def _linear_recurrence(
    inputs: np.ndarray, beta: np.ndarray, initial: float
) -> np.ndarray:
    """Compute the sequence y[0] = initial, y[t + 1] = inputs[t] + beta * y[t]."""
    sequence = np.concatenate([np.full_like(inputs[:1], initial), inputs])
    for t in range(len(inputs)):
        sequence[t + 1] += beta * sequence[t]
    return sequence


def _select_best_params(
    candidates: np.ndarray, squares: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each series' lowest-cost parameters and their cost. `candidates` has shape (candidate, param, series)."""
    omega, alpha, beta = candidates.swapaxes(0, 1)
    variances = _linear_recurrence(omega + alpha * squares[:, None], beta, 1)[:-1]
    costs = np.einsum(
        "tcs,ts->cs", np.log(variances) + squares[:, None] / variances, weights
    )
    return np.take_along_axis(candidates, costs.argmin(axis=0)[None, None], axis=0)[
        0
    ], costs.min(axis=0)


def _fisher_scoring_step(
    params: np.ndarray, squares: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute a Fisher scoring step. Parameters at an active lower bound are held fixed so the others can update."""
    omega, alpha, beta = params
    variances = _linear_recurrence(omega + alpha * squares, beta, 1)[:-1]
    regressors = np.stack([np.ones_like(squares), squares, variances], axis=1)
    jacobian = _linear_recurrence(regressors, beta, 0)[:-1] / variances[:, None]
    score = np.einsum("tps,ts->ps", jacobian, weights * (squares / variances - 1))
    is_free = (params > MIN_OMEGA) | (score > 0)
    jacobian *= is_free
    fisher_information = np.einsum(
        "tps,tqs->spq", jacobian * weights[:, None], jacobian
    )
    return np.einsum(
        "spq,qs->ps",
        np.linalg.pinv(fisher_information, hermitian=True),
        score * is_free,
    )


def _constrain_params(params: np.ndarray) -> np.ndarray:
    omega, alpha, beta = np.maximum(params, [[MIN_OMEGA], [0], [0]])
    scale = MAX_PERSISTENCE / np.maximum(alpha + beta, MAX_PERSISTENCE)
    return np.stack([omega, alpha * scale, beta * scale])
