"""Volatility regime detection per series, using a two-state hidden Markov model fitted with the Baum-Welch algorithm."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.functions.rolling import RATE_SERIES
from ratemill.models.histories import to_padded_matrices
from ratemill.operators.series import collect_series_histories
from ratemill.schemas import SERIES_KEY

FIT_SCHEMA = (
    "calm_volatility double, turbulent_volatility double, chances array<double>"
)
ITERATIONS = 25

# Clip returns at this multiple of the series' return scale, so that one mistyped price does not form its own regime.
MAX_MOVE = 12

# Transition prior, equivalent to one observed switch in this many days. Prevents spurious switching in short series.
PRIOR_REGIME_DAYS = 40

# The return scale is the median absolute non-zero return, shrunk towards this percentage with this pseudo-count.
PRIOR_MOVE_PCT, PRIOR_MOVES = 0.4, 30


def label_regimes(rates: DataFrame, limit_deviations: float = 2) -> DataFrame:
    """Label each rate `calm` or `turbulent`, with the turbulent probability and a regime-specific alert limit.

    Labels use the series' full history, including later days. A day with a zero or null return (a weekend, a peg, a
    missing price) counts as unobserved and is inferred from the surrounding days. The fewer non-zero returns a series
    has, the more its fit relies on priors typical of exchange rates. A series with none is labelled `unmoved` and has
    a null probability, volatility and limit.
    """
    log_price = F.log(F.when(F.col("rate_per_unit") > 0, F.col("rate_per_unit")))
    returns = rates.withColumn(
        "return_pct", (log_price - RATE_SERIES.previous(log_price)) * 100
    )
    histories = collect_series_histories(returns, F.col("return_pct"))

    fitted = histories.withColumn(
        "fit", F.pandas_udf(_fit_batch, FIT_SCHEMA)("values")
    ).select("*", "fit.*")
    daily_rows = F.inline(
        F.arrays_zip("dates", "values", F.coalesce("chances", F.array()))
    )
    is_turbulent = F.col("turbulent_probability") > 0.5
    volatility = F.when(is_turbulent, F.col("turbulent_volatility")).otherwise(
        F.col("calm_volatility")
    )
    return fitted.select(
        "*", daily_rows.alias("rate_date", "return_pct", "turbulent_probability")
    ).select(
        *SERIES_KEY,
        "rate_date",
        "return_pct",
        F.when(is_turbulent, "turbulent")
        .when(~is_turbulent, "calm")
        .otherwise("unmoved")
        .alias("regime"),
        "turbulent_probability",
        volatility.alias("regime_volatility"),
        (volatility * limit_deviations).alias("alert_limit_pct"),
    )


def _fit_batch(histories: pd.Series) -> pd.DataFrame:
    histories = histories.map(np.nan_to_num)
    fits = dict.fromkeys(histories.index, (None, None, None))
    for labels, returns, lengths in to_padded_matrices(
        histories[histories.map(np.count_nonzero) > 0]
    ):
        variances, posteriors = _baum_welch(returns, lengths)
        for series_index, label in enumerate(labels):
            calm_state, turbulent_state = np.argsort(variances[:, series_index])
            volatilities = np.sqrt(
                variances[[calm_state, turbulent_state], series_index]
            )
            fits[label] = (
                *volatilities,
                posteriors[: lengths[series_index], turbulent_state, series_index],
            )
    return pd.DataFrame(
        fits.values(), columns=["calm_volatility", "turbulent_volatility", "chances"]
    )


def _baum_welch(
    returns: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model and return variances of shape (state, series) and posteriors of shape (day, state, series)."""
    is_observed = (returns != 0)[:, None]
    median_abs_return = np.nanmedian(
        np.where(returns != 0, np.abs(returns), np.nan), axis=0
    )
    prior_weight = PRIOR_MOVES / (PRIOR_MOVES + np.count_nonzero(returns, axis=0))
    return_scale = (
        median_abs_return ** (1 - prior_weight) * PRIOR_MOVE_PCT**prior_weight
    )
    squared_returns = np.minimum(np.abs(returns), MAX_MOVE * return_scale)[:, None] ** 2
    has_next_day = (np.arange(1, len(returns))[:, None] < lengths)[:, None]
    prior_variances = np.outer([1, 6], return_scale**2)
    variances = prior_variances
    switch_prob = np.full_like(prior_variances, 1 / PRIOR_REGIME_DAYS)
    for _ in range(ITERATIONS):
        log_likelihood = (
            -0.5 * (np.log(variances) + squared_returns / variances) * is_observed
        )
        posteriors, expected_switches = _forward_backward(
            np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True)),
            switch_prob,
        )
        variances = ((posteriors * squared_returns).sum(axis=0) + prior_variances) / (
            (posteriors * is_observed).sum(axis=0) + 1
        )
        state_occupancy = (posteriors[:-1] * has_next_day).sum(axis=0)
        switch_prob = ((expected_switches * has_next_day).sum(axis=0) + 1) / (
            state_occupancy + PRIOR_REGIME_DAYS
        )
    return variances, posteriors


def _forward_backward(
    likelihood: np.ndarray, switch_prob: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the daily posterior probabilities of being in each state and of switching out of it by the next day."""
    stay_prob = 1 - switch_prob
    forward = likelihood.copy()
    backward = np.ones_like(likelihood)
    for day in range(1, len(likelihood)):
        forward[day] *= (
            forward[day - 1] * stay_prob + (forward[day - 1] * switch_prob)[::-1]
        )
        forward[day] /= forward[day, 0] + forward[day, 1]
    for day in range(len(likelihood) - 1, 0, -1):
        future_likelihood = likelihood[day] * backward[day]
        backward[day - 1] = (
            stay_prob * future_likelihood + switch_prob * future_likelihood[::-1]
        ) / (future_likelihood[0] + future_likelihood[1])
    posteriors = forward * backward
    posteriors /= posteriors.sum(axis=1, keepdims=True)
    future_likelihood = (likelihood * backward)[1:]
    return posteriors, posteriors[:-1] * switch_prob * future_likelihood[:, ::-1] / (
        stay_prob * future_likelihood + switch_prob * future_likelihood[:, ::-1]
    )
