"""Forecast each series' next price with a robust linear model pooled across all series."""

from datetime import date
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.frames import checkpoint_df
from ratemill.functions.rolling import RATE_SERIES
from ratemill.models.outlook import clamp, with_activity, with_forecast_signals
from ratemill.operators.returns import filter_positive_prices
from ratemill.schemas import SERIES_KEY

# Absolute log returns: a source's quote noise, a large market move, and the threshold for a suspected bad quote.
NOISE, LARGE_MOVE, SLIP = 0.002, 0.02, 0.04

# Upper bound on the log return between any two prices that the rate table can store.
MAX_MOVE = 24.0

IRLS_ITERATIONS = 4

# L2 regularisation for collinear features, as a fraction of each feature's diagonal entry in the Gram matrix.
RIDGE_PENALTY = 1e-4

# Strength of the zero-return prior, in pseudo-observations with features and residuals of magnitude `NOISE`.
PRIOR_ROWS = 100


def forecast_next_rates(rates: DataFrame, test_from: date) -> DataFrame:
    """Train on positive prices before `test_from` and forecast each remaining one from data up to the previous day.

    With less training data, the forecast shrinks towards the previous price.
    """
    features = _build_features()
    features_df = checkpoint_df(
        with_forecast_signals(filter_positive_prices(rates))
        .withColumn("previous_rate", RATE_SERIES.previous("rate_per_unit"))
        .where(F.col("previous_rate").isNotNull())
        .transform(with_activity)
        .withColumns(features)
        .select(
            *SERIES_KEY,
            "rate_date",
            "previous_rate",
            F.col("rate_per_unit").alias("actual_rate"),
            "move",
            *features,
        )
    )
    predicted_return = _fit_least_absolute(
        features_df.where(F.col("rate_date") < test_from), list(features)
    )
    forecast = F.col("previous_rate") * F.exp(clamp(predicted_return, MAX_MOVE))
    test_df = features_df.where(F.col("rate_date") >= test_from)
    return test_df.select(
        *SERIES_KEY,
        "rate_date",
        "previous_rate",
        "actual_rate",
        forecast.alias("forecast_rate"),
    )


def _build_features() -> dict[str, Column]:
    reversion = F.col("pull")
    last_return = F.col("last_move")
    activity = F.col("activity")
    is_bad_quote = (F.abs(last_return) > SLIP) & (
        F.abs(reversion + last_return) < F.abs(last_return) / 2
    )
    signal_weight = F.when(is_bad_quote, 0.0).otherwise(activity)
    return {
        "small_pull": signal_weight * clamp(reversion, NOISE),
        "large_pull": signal_weight * clamp(reversion, LARGE_MOVE),
        "weekend_pull": signal_weight
        * clamp(reversion, LARGE_MOVE)
        * F.col("weekend").cast("int"),
        "own_momentum": signal_weight * clamp(last_return, LARGE_MOVE),
        "market_momentum": signal_weight * clamp(F.col("market_move"), LARGE_MOVE),
        "slip_reversal": F.when(is_bad_quote, reversion).otherwise(0.0),
    }


def _fit_least_absolute(train_df: DataFrame, feature_cols: list[str]) -> Column:
    """Fit an approximate least absolute deviations predictor of `move` using iteratively reweighted least squares.

    Ordinary least squares would be dominated by a few mistyped prices. Each iteration runs a single aggregation.
    """
    predicted = F.lit(0.0)
    for _ in range(IRLS_ITERATIONS):
        weight = 1 / F.greatest(F.abs(F.col("move") - predicted), F.lit(NOISE / 2))
        coefficients = _fit_weighted_least_squares(
            train_df.withColumn("weight", weight), feature_cols
        )
        predicted = sum(
            F.col(name) * value
            for name, value in zip(feature_cols, coefficients, strict=True)
        )
    return predicted


def _fit_weighted_least_squares(
    train_df: DataFrame, feature_cols: list[str]
) -> list[float]:
    """Return the weighted least squares coefficients for `move`.

    Spark aggregates the normal equations, whose size depends only on the number of features.
    """
    columns = [*feature_cols, "move"]
    sum_exprs = [
        f"sum(weight * {left} * {right})"
        for left, right in combinations_with_replacement(columns, 2)
    ]
    sums = np.zeros((len(columns), len(columns)))
    sums[np.triu_indices_from(sums)] = [
        total or 0.0 for total in train_df.selectExpr(*sum_exprs).first()
    ]
    upper, moments = sums[:-1, :-1], sums[:-1, -1]
    gram = (
        upper
        + np.triu(upper, 1).T
        + np.diag(RIDGE_PENALTY * upper.diagonal() + PRIOR_ROWS * NOISE)
    )
    return np.linalg.solve(gram, moments).tolist()
